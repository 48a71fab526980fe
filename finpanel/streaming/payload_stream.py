"""Streaming ingestion of landed payloads into current long statement rows.

Two streaming queries read the landing folder:

- *fetches*: usable fetches are reduced per (symbol, kind) to the latest one with a
  stateful ``max_by`` aggregation (state in the checkpoint, so restarts resume exactly and
  lateness of any size is accepted; state holds one fetch per symbol and kind). Each
  micro-batch's updated winners replace that key's rows in the current statement table.
  The table is kept in hash buckets of the symbol: a micro-batch writes the new content of
  the buckets it touches and switches the table's manifest, together with the epoch's
  number, so an epoch replayed after a stop is applied once.
- *rejects*: unusable payload rows go to an append-only quarantine with the file sink's
  exactly-once commit log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from finpanel.schema import STATEMENTS
from finpanel.sources import payloads as pl
from finpanel.sources import storage
from finpanel.sources.bucketed import BucketedTables

CURRENT = "current"


def _store(spark: SparkSession, root: str, buckets: int = 64) -> BucketedTables:
    return BucketedTables(spark, f"{root.rstrip('/')}/{CURRENT}", buckets)


def _apply_epoch(root: str, buckets: int):
    def apply(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        store = _store(spark, root, buckets)
        if store.applied is not None and store.applied >= epoch_id:
            return  # this epoch was already applied before a restart
        scratch = f"{store.root}/_staging/{store.version}"
        winners = batch.select("symbol", "kind", "_w.fetch_id", "_w.fetched_at", "_w.payload")
        winners.write.parquet(f"{scratch}/updated")
        updated = spark.read.schema(winners.schema).parquet(f"{scratch}/updated")
        touched = store.touched(updated)
        rows = pl.explode_items(updated.filter(F.col("kind").isin(*STATEMENTS))).select(*pl.LONG_COLUMNS)
        old = store.read("statements", touched)
        if old is not None:
            keys = updated.select("symbol", F.col("kind").alias("statement"))
            rows = old.join(keys, ["symbol", "statement"], "left_anti").unionByName(rows)
        store.replace("statements", rows, touched)
        store.commit(epoch_id)
        storage.remove_own(spark, scratch)

    return apply


def start_payload_stream(
    spark: SparkSession,
    landing_dir: str,
    universe: DataFrame,
    output_root: str,
    checkpoint_root: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    buckets: int = 64,
) -> list[StreamingQuery]:
    """Start the fetch and reject streams over the landing folder; returns both queries.

    ``available_now`` processes everything landed so far and stops; otherwise the queries
    keep running and pick up new files as they land.
    """
    reader = spark.readStream.schema(pl.PAYLOAD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(landing_dir)
    classified = pl.classify(stream, universe)
    winners = pl.usable(classified, pl.KINDS).groupBy("symbol", "kind").agg(
        F.max_by(F.struct("fetch_id", "fetched_at", "payload"), pl.fetch_order()).alias("_w")
    )
    base = checkpoint_root.rstrip("/")
    w = winners.writeStream.outputMode("update").foreachBatch(_apply_epoch(output_root, buckets)).option(
        "checkpointLocation", f"{base}/fetches"
    )
    r = pl.rejects(classified).writeStream.outputMode("append").format("parquet").option(
        "checkpointLocation", f"{base}/rejects"
    ).option("path", f"{output_root.rstrip('/')}/ingest_rejects")
    if available_now:
        w, r = w.trigger(availableNow=True), r.trigger(availableNow=True)
    return [w.start(), r.start()]


def run_until_caught_up(queries: list[StreamingQuery]) -> None:
    """Wait for available-now queries to finish, surfacing any failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))


def current_statements(spark: SparkSession, output_root: str) -> DataFrame:
    """The current long statement rows the stream has produced."""
    rows = _store(spark, output_root).read("statements")
    if rows is None:
        return spark.createDataFrame([], "symbol string, statement string, fiscal_year date, metric string, value double")
    return rows.select(*pl.LONG_COLUMNS)


def quarantined(spark: SparkSession, output_root: str) -> DataFrame:
    """Rejected payload rows quarantined by the stream."""
    return spark.read.parquet(f"{output_root.rstrip('/')}/ingest_rejects")
