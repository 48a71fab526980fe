"""Cross-site boilerplate: lines that appear on many distinct sites are removed.

Every line hash gets a HyperLogLog sketch of the sites it was seen on, built per task and
merged by aggregation, so a line found in a third of all documents costs one small sketch
per task. Estimates well above or below the threshold decide at once; lines near it are
counted exactly. All steps are DataFrame operations.

The lines of a text copied to many sites are on many sites too, but they are no boilerplate.
Where such lines make up most of a document, only those go that also stand on many sites
next to text of the page's own. Copies thus stay whole for near-duplicate removal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from finpanel.llm.scratch import written

MIN_SITES = 10
#: Sketch size as a power of two; its standard error is about 1.04 / sqrt(2**LOG_REGISTERS).
LOG_REGISTERS = 10
#: Estimates within this share of the threshold are counted exactly (over four standard errors).
NEAR = 0.15


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _plain(line: Column) -> Column:
    """A line without outer spaces and case."""
    return F.lower(F.trim(F.regexp_replace(line, r"[\r\t]", " ")))


def _line_key(line: Column) -> Column:
    """Hash of a line without outer spaces and case; null for a blank line."""
    plain = _plain(line)
    return F.when(plain != "", F.xxhash64(plain))


def _line_table(docs: DataFrame) -> DataFrame:
    """(_text_key, site, lines) with the key and size of each distinct line that isn't blank."""
    plain = F.transform(_lines(F.col("text")), _plain)
    lines = F.transform(F.array_distinct(F.filter(plain, lambda x: x != "")), lambda x: F.struct(
        F.xxhash64(x).alias("line_key"), F.length(x).alias("size")))
    return written(docs.select(
        F.xxhash64("text").alias("_text_key"), F.coalesce(F.xxhash64("source"), F.lit(0)).alias("site"), lines.alias("lines"),
    ))


def _widespread(seen: DataFrame, min_sites: int) -> DataFrame:
    """(line_key, sites) of the lines that ``seen`` (site, line_key) has on at least ``min_sites`` sites."""
    spread = written(
        seen.groupBy("line_key").agg(F.hll_sketch_agg("site", LOG_REGISTERS).alias("sketch"))
        .select("line_key", F.hll_sketch_estimate("sketch").alias("sites"))
        .filter(F.col("sites") >= int(min_sites * (1 - NEAR)))
    )
    clear = F.col("sites") > min_sites * (1 + NEAR) + 1
    exact = (
        seen.join(spread.filter(~clear).select("line_key"), "line_key", "left_semi").distinct()
        .groupBy("line_key").agg(F.count(F.lit(1)).alias("sites")).filter(F.col("sites") >= min_sites)
    )
    return spread.filter(clear).unionAll(exact)


def boilerplate_lines(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """(line_key, sites) of the lines seen on at least ``min_sites`` distinct sources.

    Rows with a null source count as one further site.
    """
    return _widespread(_line_table(docs).select("site", F.explode("lines.line_key").alias("line_key")), min_sites)


def _cut_lines(docs: DataFrame, min_sites: int) -> DataFrame:
    """(_text_key, _shared): the keys of the lines to cut from each text that has any."""
    table = _line_table(docs)
    shared = _widespread(table.select("site", F.explode("lines.line_key").alias("line_key")), min_sites).select("line_key")

    def total(lines: str) -> Column:
        return F.aggregate(lines, F.lit(0), lambda n, x: n + x["size"])

    held = written(
        table.select("_text_key", total("lines").alias("whole"), F.explode("lines").alias("line"))
        .select("_text_key", "whole", "line.*").join(shared, "line_key")
        .groupBy("_text_key").agg(F.any_value("whole").alias("whole"), F.collect_set(F.struct("line_key", "size")).alias("lines"))
        .select("_text_key", F.col("lines.line_key").alias("_shared"), (2 * total("lines") <= F.col("whole")).alias("own"))
    )
    own, copied = held.filter("own").select("_text_key", "_shared"), held.filter("not own")
    beside_own = table.select("_text_key", "site").distinct().join(own, "_text_key").select(
        "site", F.explode("_shared").alias("line_key"))
    furniture = _widespread(beside_own, min_sites).select("line_key")
    return own.unionAll(
        copied.select("_text_key", F.explode("_shared").alias("line_key")).join(furniture, "line_key")
        .groupBy("_text_key").agg(F.collect_set("line_key").alias("_shared"))
    )


def without_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` with cross-site boilerplate lines cut from ``text``, and ``lines_removed`` added.

    Every occurrence goes; all other lines keep their order and exact form. A document made
    up mostly of lines found on many sites is taken for a copy: it loses only lines that
    ``min_sites`` sites have next to mostly other text. Null and empty texts stay as they
    are. Needs ``text`` and ``source``; other columns pass through, but a column named
    ``lines_removed`` is replaced.
    """
    held = _cut_lines(docs, min_sites)
    lines = _lines(F.col("text"))
    keep = F.filter(lines, lambda line: ~F.coalesce(F.array_contains("_shared", _line_key(line)), F.lit(False)))
    out = docs.withColumn("_text_key", F.xxhash64("text")).join(held, "_text_key", "left").withColumn("_keep", keep)
    removed = F.when(F.col("_shared").isNull(), 0).otherwise(F.size(lines) - F.size("_keep"))
    return out.withColumns({
        "lines_removed": removed.cast("long"),
        "text": F.when(F.col("_shared").isNull(), F.col("text")).otherwise(F.array_join("_keep", "\n")),
    }).drop("_text_key", "_shared", "_keep")


def cleaned(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` without boilerplate lines and with ``n_chars`` brought up to date; columns unchanged."""
    out = without_boilerplate(docs.withColumnRenamed("lines_removed", "_lines_removed"), min_sites)
    changed = F.when(F.col("lines_removed") > 0, F.char_length("text").cast(docs.schema["n_chars"].dataType))
    out = out.withColumn("n_chars", F.coalesce(changed, F.col("n_chars"))).drop("lines_removed")
    return out.withColumnRenamed("_lines_removed", "lines_removed").select(docs.columns)
