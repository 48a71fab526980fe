"""Tables merged by company: rows in hash buckets of the symbol, found through one manifest.

A batch writes the new content of the buckets it changes to a new folder. The manifest says
which folder holds each bucket of each table, and replacing this one file makes the whole
batch visible at once. A bucket that became empty leaves the manifest, and a stop before
the switch leaves the tables as they were.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from finpanel.sources import storage


class BucketedTables:
    """The tables of one manifest under ``root``.

    ``buckets`` is fixed when the manifest is first written; later runs use the recorded
    number. ``applied`` is the last batch mark committed, or None.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.spark, self.root = spark, root.rstrip("/")
        text = storage.read_text(spark, f"{self.root}/_MANIFEST")
        state = json.loads(text) if text else {"buckets": buckets, "applied": None, "tables": {}}
        self.buckets, self.applied, self.tables = state["buckets"], state["applied"], state["tables"]
        self.version = storage.new_version()

    def bucket(self) -> F.Column:
        """Hash bucket of the symbol."""
        return F.pmod(F.xxhash64("symbol"), F.lit(self.buckets)).cast("int")

    def touched(self, rows: DataFrame) -> list[int]:
        """Buckets of the symbols in ``rows``."""
        return [r[0] for r in rows.select(self.bucket()).distinct().collect()]

    def read(self, name: str, only: list[int] | None = None) -> DataFrame | None:
        """A table, or only some of its buckets; None before its first write."""
        if name not in self.tables:
            return None
        table = self.tables[name]
        schema = StructType.fromJson(table["schema"])
        paths = [path for b, path in table["paths"].items() if only is None or int(b) in only]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def replace(self, name: str, rows: DataFrame, touched: list[int]) -> None:
        """Write ``rows`` as the whole content of the ``touched`` buckets; seen by others after ``commit``.

        Rows are spread by (bucket, symbol), so a large bucket is written by several tasks.
        """
        folder = f"{self.root}/{name}/v={self.version}"
        rows.withColumn("bucket", self.bucket()).repartitionByRange("bucket", "symbol").write.partitionBy("bucket").parquet(folder)
        paths = dict(self.tables.get(name, {"paths": {}})["paths"])
        for b in touched:
            path = f"{folder}/bucket={b}"
            if storage.path_exists(self.spark, path):
                paths[str(b)] = path
            else:
                paths.pop(str(b), None)
        self.tables[name] = {"schema": rows.schema.jsonValue(), "paths": paths}

    def commit(self, applied: int | None = None) -> None:
        """Make everything replaced visible, together with the mark of the batch."""
        self.applied = applied
        state = {"buckets": self.buckets, "applied": applied, "tables": self.tables}
        storage.write_text(self.spark, f"{self.root}/_MANIFEST", json.dumps(state))
