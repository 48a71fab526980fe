"""Named jobs over a folder of corpus tables: ``documents``, ``labels``, ``benchmark``, ...

Each takes (spark, source_dir), works on the whole tables and returns its full result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from finpanel.llm import (
    decontaminate, html_wrappers, lexical_search, line_spread, mixing, near_copies, ngram_join, pair_ranking, repeats,
    top_k, toxicity,
)
from finpanel.llm.labelled import fold

#: Weights of the sources in code point order, repeating.
SOURCE_WEIGHTS = [5.0, 2.0, 1.0]


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the share of the item found."""
    return decontaminate.leaks(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mixture of 150% of the corpus takes from each document.

    One row per document: doc_id, size, source_size, target (of its source) and taken.
    """
    placed, spans = mixing.mixture_spans(table(spark, source_dir, "documents"), SOURCE_WEIGHTS, share=1.5)
    taken = spans.groupBy("source_no", "start").agg(F.sum(F.col("to_word") - F.col("from_word")).alias("taken"))
    taken = taken.select(F.col("source_no").alias("_no"), F.col("start").alias("_start"), "taken")
    match = (F.col("source_no") == F.col("_no")) & (F.col("start") == F.col("_start")) & (F.col("size") > 0)
    return placed.join(taken, match, "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


def near_copy_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups on two-word shingles: doc_id, n_shingles, component_id, kept."""
    groups = near_copies.near_copies(table(spark, source_dir, "documents"), width=2, percent=80)
    return groups.select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document; labels of one fold in five are held out of the fit."""
    docs, labels = table(spark, source_dir, "documents"), table(spark, source_dir, "labels")
    model = pair_ranking.fit(docs, labels.filter(fold(F.col("doc_id"), 5) != 0))
    return docs.select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), model.score(F.col("text")).alias("score")
    ).withColumn("predicted", (F.col("score") >= pair_ranking.ACCEPT_FROM).cast("int"))


def line_boilerplate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents without cross-site boilerplate lines: doc_id, lines_removed and the text left."""
    return line_spread.without_boilerplate(table(spark, source_dir, "documents")).select("doc_id", "lines_removed", "text")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest rows by inner product for every twentieth vector id."""
    vectors = table(spark, source_dir, "embeddings").select("vec_id", top_k.quantised(F.col("embedding")).alias("vector"))
    return top_k.top_k(vectors, F.col("vec_id") % 20 == 0, k=20)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The article text of every page, with its length in characters."""
    texts = html_wrappers.main_text(table(spark, source_dir, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document; labels of one fold in three are held out of the fit."""
    docs, labels = table(spark, source_dir, "documents"), table(spark, source_dir, "labels")
    scores = toxicity.fit(docs, labels.filter(fold(F.col("doc_id"), 3) != 1)).score(docs)
    return scores.select(
        "doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "score",
        (F.col("score") >= toxicity.TOXIC_FROM).cast("int").alias("predicted"),
    )


def repeated_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents without 100-byte strings that start earlier: sizes, spans and digest of what is left."""
    return repeats.without_repeats(table(spark, source_dir, "documents")).drop("kept")


def shared_ngram_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that share at least 85% of their four-word shingles: doc_id, n_shingles, component_id."""
    return ngram_join.similar_documents(table(spark, source_dir, "documents"), width=4, percent=85)


def benchmark_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 documents that match the words of each benchmark item best."""
    return lexical_search.ranked(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"), k=20)
