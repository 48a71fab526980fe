"""Intermediate tables in the shared folder, so that a lost executor never loses them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from finpanel.sources.storage import shared_dir


def written(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet under ``spark.checkpoint.dir`` and read back.

    Later steps start from the written rows. The files belong to the cluster's checkpoint
    folder and are cleaned with it, since results may still read them.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
