"""Shared storage: the cluster's checkpoint folder, lineage cuts and published tables.

Intermediate results that must survive executor loss are written under the shared folder
named by ``spark.checkpoint.dir``. Published tables are versioned folders with a pointer
file, so readers see either the old or the new version, never a partial one.
"""

from __future__ import annotations

import json
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster, from ``spark.checkpoint.dir``.

    A cluster must name one (it has to be reachable from every executor). Only a local-mode
    session without the setting gets a fresh temporary folder, as a test run would.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        return d
    sc = spark.sparkContext
    sc_dir = sc.getCheckpointDir()
    if sc_dir:
        return sc_dir
    if sc.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="run-")
        sc.setCheckpointDir(local)
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir is not set; it must name a folder shared by the cluster")


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark))
    return df.checkpoint(eager=True)


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _jvm_fs(spark, path)
    return bool(fs.exists(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically: write beside it, then rename over it."""
    fs, p, jvm = _jvm_fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    ctx = jvm.org.apache.hadoop.fs.FileContext.getFileContext(p.toUri(), conf)
    opts = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    opts[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    ctx.rename(tmp, p, opts)


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p, jvm = _jvm_fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder that the calling job created itself in this run."""
    fs, p, _ = _jvm_fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def new_version() -> str:
    return uuid.uuid4().hex


def commit_group(spark: SparkSession, root: str, group: str, version: str, names: list[str]) -> None:
    """Make a set of tables current together through one pointer for the whole group."""
    write_text(spark, f"{root.rstrip('/')}/{group}/_CURRENT", json.dumps({"version": version, "tables": names}))


def read_group_table(spark: SparkSession, root: str, group: str, name: str) -> DataFrame:
    meta = read_text(spark, f"{root.rstrip('/')}/{group}/_CURRENT")
    if meta is None:
        raise FileNotFoundError(f"no published version of {group}")
    version = json.loads(meta)["version"]
    return spark.read.parquet(f"{root.rstrip('/')}/{group}/v={version}/{name}")
