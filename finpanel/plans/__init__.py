"""Job plans: the panel build, warehouse typing, reports, dashboards and refresh jobs."""
