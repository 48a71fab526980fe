"""finpanel: company financial-statement analytics on Spark.

The package turns landed vendor statement payloads or raw statement tables into a cleaned
company-by-period panel with KPIs, types it into a warehouse star (a company dimension and a
fact table), and builds analysis reports, data-quality audits and dashboard datasets from it.
Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL expressions, so
Catalyst plans the whole job and the work is distributed over the cluster.

Layout:

- ``functions``: column expressions (number parsing, exact decimal rounding, labels).
- ``operators``: panel cleaning, KPIs, latest-period selection, distributed ranking and
  quantile buckets, peer comparison, audits and warehouse typing.
- ``sources``: raw tables, landed payloads, CSV and JDBC sinks, versioned table publishing.
- ``plans``: the panel build, the reports, dashboard datasets and the refresh jobs.
- ``streaming``: continuous ingestion of landed payloads.
- ``jobs``: one entry point per named job, taking ``(spark, source_dir)``.
"""

__version__ = "0.1.0"
