"""Landed vendor payloads: classification, latest usable fetch, statements and profiles.

A payload row is one fetch of one kind for one symbol. A fetch is *usable* when its symbol
is exactly a universe symbol, its kind is known, its status is 'ok' and its body parses as a
JSON object. Per symbol and kind only the latest usable fetch counts (greatest fetched_at,
then greatest fetch_id); redelivered copies repeat a fetch exactly and change nothing.

The latest fetch is chosen with ``max_by`` in a grouped aggregation, so the choice is
combined map-side and a symbol with very many fetches does not concentrate in one task,
and no join back to the payloads is needed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import (
    LongType, StringType, StructField, StructType, TimestampType,
)

from finpanel.functions.maps import lookup_default
from finpanel.schema import STATEMENTS, STATEMENT_TABLES

PAYLOAD_SCHEMA = StructType([
    StructField("fetch_id", LongType()),
    StructField("symbol", StringType()),
    StructField("kind", StringType()),
    StructField("status", StringType()),
    StructField("payload", StringType()),
    StructField("fetched_at", TimestampType()),
    StructField("landed_at", TimestampType()),
])

UNIVERSE_SCHEMA = StructType([StructField("symbol", StringType()), StructField("name", StringType())])

KINDS = STATEMENTS + ["info"]
OBJECT = "map<string,string>"
PERIOD_ITEMS = "map<string,double>"

#: Keys of the wide statements put together.
WIDE_KEYS = ["symbol", "statement", "fiscal_year"]
LONG_COLUMNS = ["symbol", "statement", "fiscal_year", "metric", "value"]


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Landed payload rows, read with the declared schema."""
    return spark.read.schema(PAYLOAD_SCHEMA).parquet(path)


def read_universe(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(UNIVERSE_SCHEMA).parquet(path)


def is_object(payload: F.Column) -> F.Column:
    """Whether a text is one JSON object and nothing else.

    Read as the only item of an array, so that text after the object is noticed.
    """
    items = F.from_json(F.concat(F.lit("["), payload, F.lit("]")), f"array<{OBJECT}>", {"allowSingleQuotes": "false"})
    return F.coalesce((F.size(items) == 1) & F.get(items, F.lit(0)).isNotNull() & F.regexp_like(payload, F.lit(r"\}\s*$")), F.lit(False))


def classify(payloads: DataFrame, universe: DataFrame) -> DataFrame:
    """Payload rows with ``reason``: NULL for usable fetches, else the first reason to reject.

    Reasons, in order: 'not_in_universe', 'unknown_kind', 'fetch_failed', 'bad_json'.
    """
    members = universe.select("symbol").distinct().withColumn("_member", F.lit(True))
    tagged = payloads.join(members, "symbol", "left")
    reason = (
        F.when(F.col("_member").isNull(), F.lit("not_in_universe"))
        .when(~F.col("kind").isin(*KINDS) | F.col("kind").isNull(), F.lit("unknown_kind"))
        .when(F.coalesce(F.col("status") != "ok", F.lit(True)), F.lit("fetch_failed"))
        .when(~is_object(F.col("payload")), F.lit("bad_json"))
    )
    return tagged.withColumn("reason", reason).drop("_member")


def rejects(classified: DataFrame) -> DataFrame:
    """Rejected payload rows (each redelivered copy too) with the reason."""
    return classified.filter(F.col("reason").isNotNull()).select("fetch_id", "symbol", "kind", "reason")


def usable(classified: DataFrame, kinds: list[str] = STATEMENTS) -> DataFrame:
    return classified.filter(F.col("reason").isNull() & F.col("kind").isin(*kinds))


def fetch_order() -> F.Column:
    """Order of fetches: later fetched_at wins, then the greater fetch_id."""
    return F.struct(F.col("fetched_at"), F.col("fetch_id"))


def latest_fetches(usable_rows: DataFrame) -> DataFrame:
    """The latest usable fetch per (symbol, kind): fetch_id, fetched_at and payload."""
    w = F.max_by(F.struct("fetch_id", "fetched_at", "payload"), fetch_order())
    return usable_rows.groupBy("symbol", "kind").agg(w.alias("_w")).select(
        "symbol", "kind", "_w.fetch_id", "_w.fetched_at", "_w.payload"
    )


def explode_items(fetches: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Long statement rows of fetches: one per period label and item carried.

    The body is first read as an object of raw values, then each period body separately, so
    one malformed period does not discard the others. fiscal_year is the date in the
    label's first ten characters; JSON null items keep a NULL value, absent items give no row.
    """
    periods = fetches.select(
        "symbol", F.col("kind").alias("statement"), *keep,
        F.explode(F.from_json("payload", OBJECT)).alias("_label", "_body"),
    )
    items = periods.select(
        "symbol", "statement", *keep,
        F.try_to_date(F.substring("_label", 1, 10), "yyyy-MM-dd").alias("fiscal_year"),
        F.explode(F.from_json("_body", PERIOD_ITEMS)).alias("metric", "value"),
    )
    return items.filter(F.col("fiscal_year").isNotNull())


def collect_statements(payloads: DataFrame, universe: DataFrame) -> DataFrame:
    """Long statement rows from the latest usable fetch of each universe symbol and kind."""
    latest = latest_fetches(usable(classify(payloads, universe)))
    return explode_items(latest).select(*LONG_COLUMNS)


def metric_column() -> F.Column:
    """Wide column of a vendor metric: lower case, spaces as underscores, as ``vendor_column`` does.

    Spellings that differ only in that share a column. A metric named like a key gets an
    underscore at its end.
    """
    name = F.lower(F.replace("metric", F.lit(" "), F.lit("_")))
    return F.when(name.isin(*WIDE_KEYS), F.concat(name, F.lit("_"))).otherwise(name)


def statement_metrics(long_rows: DataFrame) -> dict[str, list[str]]:
    """The metric columns of each statement kind's wide table."""
    out: dict[str, list[str]] = {s: [] for s in STATEMENTS}
    for r in long_rows.select("statement", metric_column().alias("column")).distinct().collect():
        out.setdefault(r["statement"], []).append(r["column"])
    return {k: sorted(v) for k, v in out.items()}


def wide_statement(long_rows: DataFrame, statement: str, columns: list[str]) -> DataFrame:
    """One row per (symbol, fiscal_year) and one double column per metric of a statement.

    ``columns`` comes from ``statement_metrics``; names are those of the raw statement
    tables, so the panel build reads either. Where two spellings of a metric meet in one
    row, a value wins over NULL.
    """
    rows = long_rows.filter(F.col("statement") == statement)
    if not columns:
        return rows.select("symbol", "fiscal_year").limit(0)
    rows = rows.withColumn("_column", metric_column())
    return rows.groupBy("symbol", "fiscal_year").pivot("_column", columns).agg(F.max("value"))


def statement_union(wide: dict[str, DataFrame], listed: list[str]) -> DataFrame:
    """The wide statements of all kinds as one table: symbol, statement, fiscal_year, then the metrics.

    Columns are matched by name, and a metric that a kind lacks is NULL there. The ``listed``
    metrics come first and always exist; every other metric that arrived follows by name.
    """
    tagged = [df.withColumn("statement", F.lit(kind)) for kind, df in wide.items()]
    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)
    union = union.withColumns({c: F.lit(None).cast("double") for c in listed if c not in union.columns})
    more = sorted(c for c in union.columns if c not in listed and c not in WIDE_KEYS)
    return union.select(*WIDE_KEYS, *listed, *(F.col(f"`{c.replace('`', '``')}`") for c in more))


def collect_profiles(payloads: DataFrame, universe: DataFrame) -> DataFrame:
    """One profile per universe symbol from its latest usable info fetch.

    sector, industry and country default to 'Unknown' and currency to 'USD' only when the
    key is absent; an explicit null stays NULL. A symbol without a usable info fetch keeps
    only symbol and name.
    """
    return profiles_from_latest(latest_fetches(usable(classify(payloads, universe), ["info"])), universe)


def profiles_from_latest(latest: DataFrame, universe: DataFrame) -> DataFrame:
    """Profiles of the universe from already chosen latest fetches (info rows are used)."""
    info = latest.filter(F.col("kind") == "info")
    parsed = info.select("symbol", F.from_json("payload", OBJECT).alias("_m"))
    joined = universe.select("symbol", "name").join(parsed, "symbol", "left")
    return joined.select("symbol", "name", *profile_columns(F.col("_m")))


def profile_columns(m: F.Column) -> list[F.Column]:
    """The profile fields of a parsed info payload, with defaults only for absent keys."""
    cap = F.element_at(m, F.lit("marketCap")).try_cast("decimal(38,18)")
    whole = F.when(cap == F.floor(cap), cap.try_cast("long"))
    return [
        lookup_default(m, "sector", "Unknown").alias("sector"),
        lookup_default(m, "industry", "Unknown").alias("industry"),
        lookup_default(m, "country", "Unknown").alias("country"),
        F.when(m.isNotNull(), whole).alias("market_cap"),
        lookup_default(m, "financialCurrency", "USD").alias("currency"),
    ]


def collect_counts(long_rows: DataFrame, universe: DataFrame) -> DataFrame:
    """Rows and companies of each raw table the collection writes."""
    spark = long_rows.sparkSession
    names = spark.createDataFrame(
        [(k, STATEMENT_TABLES[k]) for k in STATEMENTS], "statement string, table_name string"
    )
    per = long_rows.select("statement", "symbol", "fiscal_year").distinct().groupBy("statement").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("symbol").alias("companies")
    )
    stmts = names.join(per, "statement", "left").select(
        "table_name", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("companies", F.lit(0)).cast("long").alias("companies"),
    )
    info = universe.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("company_info").alias("table_name"), "rows", F.col("rows").alias("companies")
    )
    return stmts.unionByName(info)


def all_usable_items(payloads: DataFrame, universe: DataFrame) -> DataFrame:
    """Items of every usable statement fetch (not only the latest), with fetch_id and time."""
    return explode_items(usable(classify(payloads, universe)), keep=["fetch_id", "fetched_at"])


def restated_values(payloads: DataFrame, universe: DataFrame) -> DataFrame:
    """Statement items carried with two or more distinct non-NULL values across fetches."""
    items = all_usable_items(payloads, universe)
    per_fetch = items.groupBy("symbol", "statement", "fiscal_year", "metric", "fetch_id").agg(
        F.first("value").alias("value")
    )
    g = per_fetch.groupBy("symbol", "statement", "fiscal_year", "metric").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_distinct("value").alias("distinct_values"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
    )
    return g.filter(F.col("distinct_values") >= 2)


def universe_fetch_gaps(payloads: DataFrame, universe: DataFrame) -> DataFrame:
    """Universe symbols and kinds with no usable fetch: tries, and the last try's status."""
    classified = classify(payloads, universe)
    stats = classified.groupBy("symbol", "kind").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.max_by("status", fetch_order()).alias("last_status"),
        F.max(F.col("reason").isNull().cast("int")).alias("_usable"),
    )
    wanted = universe.select("symbol", F.explode(F.array(*[F.lit(k) for k in KINDS])).alias("kind"))
    joined = wanted.join(stats, ["symbol", "kind"], "left")
    return joined.filter(F.coalesce(F.col("_usable"), F.lit(0)) == 0).select(
        "symbol", "kind", F.coalesce("fetches", F.lit(0)).cast("long").alias("fetches"), "last_status"
    )


def upsert_items(current: DataFrame | None, items: DataFrame) -> DataFrame:
    """Merge fetch items into a keyed long table: per key the latest fetch carrying it wins.

    Keys are (symbol, statement, fiscal_year, metric). Keys a fetch does not carry keep their
    stored row. The merge is a max over (fetched_at, fetch_id), so applying the same fetches
    again changes nothing.
    """
    cols = ["symbol", "statement", "fiscal_year", "metric", "value", "fetch_id", "fetched_at"]
    merged = items.select(*cols) if current is None else current.select(*cols).unionByName(items.select(*cols))
    win = F.max_by(F.struct("value", "fetch_id", "fetched_at"), fetch_order())
    return merged.groupBy("symbol", "statement", "fiscal_year", "metric").agg(win.alias("_w")).select(
        "symbol", "statement", "fiscal_year", "metric", "_w.value", "_w.fetch_id", "_w.fetched_at"
    )


def fetch_latency(payloads: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """Landing delay per payload kind: rows, mean and greatest delay, rows later than a bound.

    The delay of a row is landed_at minus fetched_at in seconds; every landed row counts,
    redelivered copies included, since each one went through the landing path.
    """
    delay = (F.unix_micros("landed_at") - F.unix_micros("fetched_at")) / F.lit(1e6)
    return payloads.groupBy("kind").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(delay).alias("mean_delay_sec"),
        F.max(delay).alias("max_delay_sec"),
        F.count_if(delay > late_seconds).alias("late_rows"),
    )
