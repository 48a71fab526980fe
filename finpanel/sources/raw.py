"""Readers for the raw input tables of the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from finpanel.schema import STATEMENT_TABLES

RAW_TABLES = list(STATEMENT_TABLES.values()) + ["company_profiles", "metric_map"]
PAYLOAD_TABLES = ["statement_payloads", "universe", "metric_map"]


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One Parquet table of a source folder, ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def read_raw_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The three raw statement tables, company profiles and the metric map."""
    return {name: read_table(spark, source_dir, name) for name in RAW_TABLES}


def metric_rows(metric_map: DataFrame) -> list[dict]:
    """The metric map, which names the panel's columns, as a list of dicts on the driver."""
    return [r.asDict() for r in metric_map.select("vendor_name", "column_name", "statement", "required").collect()]
