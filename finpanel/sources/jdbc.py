"""Append the warehouse tables to an external relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FACT_BATCH_ROWS = 50


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    batch_rows: int = FACT_BATCH_ROWS,
    max_connections: int | None = None,
) -> None:
    """Append ``df`` to ``table`` in batches of ``batch_rows`` rows per insert round trip.

    Connection details (``url``, user, password, driver) come from the caller; nothing is
    stored here. ``max_connections`` caps the writing tasks so the database is not flooded.
    """
    out = df.coalesce(max_connections) if max_connections else df
    props = {**properties, "batchsize": str(batch_rows)}
    out.write.jdbc(url, table, mode="append", properties=props)


def load_star_jdbc(
    companies: DataFrame, financials: DataFrame, url: str, properties: dict[str, str],
    batch_rows: int = FACT_BATCH_ROWS,
) -> None:
    """Dimension rows first, then the fact rows in batches."""
    write_jdbc(companies, url, "companies", properties, batch_rows)
    write_jdbc(financials, url, "financials", properties, batch_rows)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> DataFrame:
    return spark.read.jdbc(url, table, properties=properties)
