"""DataFrame -> DataFrame operators of the panel, the warehouse and the analyses."""
