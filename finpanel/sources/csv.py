"""CSV export and typed read-back of the panel, and raw tables kept as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from finpanel.schema import PANEL_DDL, STATEMENT_TABLES, vendor_column

# Text must round-trip exactly: fields are quoted where needed with quotes doubled inside,
# a NULL is an empty unquoted field and empty text is a quoted "", and surrounding white
# space is kept. On reading, only an unquoted empty field stands for NULL: the reader maps
# it to a NUL character first, which no text field consists of.
COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with one header row, replacing earlier output at ``path``."""
    df.write.mode("overwrite").options(**COMMON).option("nullValue", "").option("emptyValue", '""').csv(path)


def _reader(spark: SparkSession):
    return (
        spark.read.options(**COMMON)
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
    )


def read_csv(spark: SparkSession, path: str, schema: str = PANEL_DDL) -> DataFrame:
    """Read CSV written by ``write_csv`` with an explicit schema (no inference)."""
    return _reader(spark).schema(schema).csv(path)


def read_text_table(spark: SparkSession, path: str) -> DataFrame:
    """A raw CSV table as text, its columns named by the header in lower case with underscores.

    Quoted fields may hold line breaks, so a file is read by one task; large tables should be
    kept as a folder of files.
    """
    df = _reader(spark).csv(path)
    return df.toDF(*[vendor_column(c) for c in df.columns])


def read_raw_csv(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The three statement tables and the profiles (``company_info.csv``) of a CSV folder."""
    base = source_dir.rstrip("/")
    tables = {
        t: read_text_table(spark, f"{base}/{t}.csv").withColumn("fiscal_year", F.col("fiscal_year").cast("date"))
        for t in STATEMENT_TABLES.values()
    }
    return tables | {"company_profiles": read_text_table(spark, f"{base}/company_info.csv")}
