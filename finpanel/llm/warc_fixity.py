"""Fixity audit of web archives: find the records in which two replicas differ.

Records are hashed and the hashes joined into a tree over byte offsets: a leaf covers a
fixed range of a file, each higher node sixteen ranges, the root the whole file. Replicas
with equal roots are equal. Where roots differ, the audit goes down only into the branches
that differ, until it reaches the damaged records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window as W, functions as F

from finpanel.llm.scratch import written

RANGE_BYTES = 1 << 16
FAN_OUT = 16
#: Pages to a file when pages are written as an archive.
PAGES_PER_FILE = 1000


def records(pages: DataFrame) -> DataFrame:
    """Pages as WARC resource records: file, page_id and the bytes of the record, not yet in order.

    A file holds consecutive page ids. A null html gives a record with an empty body, and
    pages without an id are spread by a hash of the record over files of their own, with
    negative numbers. Equal records without an id share a file.
    """
    unnamed_files = max(1, -(-pages.filter("page_id is null").count() // PAGES_PER_FILE))
    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    head = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("none")),
        F.lit(">\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")), F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(body).cast("string"), F.lit("\r\n\r\n"),
    )
    record = F.concat(F.encode(head, "UTF-8"), body, F.encode(F.lit("\r\n\r\n"), "UTF-8"))
    unnamed = -1 - F.pmod(F.xxhash64(record), F.lit(unnamed_files))
    return pages.select(
        F.coalesce(F.floor(F.col("page_id") / PAGES_PER_FILE), unnamed).alias("file"), "page_id", record.alias("record"),
    )


def placed(hashed: DataFrame) -> DataFrame:
    """``hashed`` (file, page_id, digest, n_bytes) with each record's byte ``offset`` in its file.

    Only the columns given are shuffled, so an audit that needs no record bytes moves none.
    """
    ahead = W.partitionBy("file").orderBy("page_id", "digest").rowsBetween(W.unboundedPreceding, -1)
    return hashed.withColumn("offset", F.coalesce(F.sum("n_bytes").over(ahead), F.lit(0)).cast("long"))


def archive(pages: DataFrame) -> DataFrame:
    """The archive of ``pages``: file, offset, page_id and the bytes of each record."""
    hashed = records(pages).withColumns({"digest": F.sha2("record", 256), "n_bytes": F.octet_length("record")})
    return placed(hashed).select("file", "offset", "page_id", "record")


def _nodes(below: DataFrame, width: int) -> DataFrame:
    """Nodes (file, node, digest) over ``width`` places of the level below, in order."""
    return below.groupBy("file", F.floor(F.col("node") / width).alias("parent")).agg(
        F.sha2(F.array_join(F.transform(
            F.array_sort(F.collect_list(F.struct("node", "digest"))), lambda x: F.concat_ws(":", x["node"], x["digest"])
        ), "\n"), 256).alias("digest")
    ).withColumnRenamed("parent", "node")


def _tree(replica: DataFrame, levels: int) -> list[DataFrame]:
    """Digests of the records and of every level above them, up to one root per file."""
    digest = F.sha2("record", 256) if "record" in replica.columns else F.col("digest")
    out = [written(replica.select("file", F.col("offset").alias("node"), digest.alias("digest")).distinct())]
    for level in range(levels):
        out.append(written(_nodes(out[-1], RANGE_BYTES if level == 0 else FAN_OUT)))
    return out


def audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records that differ: file, offset, and ``status`` changed, missing or extra in the replica.

    Both tables have file, offset (long) and record (binary), or in its place the SHA-256 of
    the stored bytes as ``digest``. Equal rows count once. Equal replicas, empty ones too,
    give no rows.
    """
    last = original.select("offset").unionAll(replica.select("offset")).agg(F.max("offset")).first()[0] or 0
    levels, reach = 1, RANGE_BYTES
    while reach <= last:
        levels, reach = levels + 1, reach * FAN_OUT
    ours, theirs = _tree(original, levels), _tree(replica, levels)
    suspects = None
    for level in range(levels, -1, -1):
        sides = [ours[level], theirs[level]]
        if suspects is not None:
            width = RANGE_BYTES if level == 0 else FAN_OUT
            parents = suspects.select("file", F.col("node").alias("parent"))
            sides = [
                side.withColumn("parent", F.floor(F.col("node") / width)).join(parents, ["file", "parent"], "left_semi").drop("parent")
                for side in sides
            ]
        left, right = (side.withColumnRenamed("digest", name) for side, name in zip(sides, ("ours", "theirs")))
        suspects = left.join(right, ["file", "node"], "full").filter(~F.col("ours").eqNullSafe(F.col("theirs"))).distinct()
    status = F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "extra").otherwise("changed")
    return suspects.select("file", F.col("node").alias("offset"), status.alias("status")).distinct()
