"""The operators with production settings, as jobs taking ``(spark, tables_dir)``.

Tables: ``documents (doc_id, text, lang, source)``, ``labels (doc_id, quality, toxic)``,
``benchmark (item_id, text)`` and ``embeddings (vec_id, embedding)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from continuum.llm import (
    content_sort,
    curves,
    decontamination,
    grading,
    licenses,
    personal_data,
    pieces,
    pitman_yor,
    repeats,
    simhash,
    toxicity,
)
from continuum.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _fold(folds: int) -> Column:
    """The fold of a document, from its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def score_language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log10 probability under a Pitman-Yor model learned from six of seven folds."""
    held_out = _fold(7) == 2
    scores = pitman_yor.score_texts(_table(spark, tables_dir, "documents"), ~held_out)
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                         "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity")


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named in every document: phrases by place, labels of phrases and of notices, and a score."""
    found = licenses.scan_licenses(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    phrases = F.filter("licenses", lambda p: p["is_phrase"])
    starts = F.transform(phrases, lambda p: p["start"].cast("long"))

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(phrases).alias("base_labels"), labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda p: p["coverage"])), F.lit(0.0)).alias("score"))


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages that stand in documents, single words replaced or not."""
    found = decontamination.find_overlaps(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), F.col("doc_id"))
    return found.withColumnRenamed("key", "doc_id")


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data and secrets of every document: counts and a digest of the fixed patterns' spans, and all spans."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", personal_data.find_personal_data(docs).alias("spans"))
    base = F.filter("spans", lambda s: s["is_base"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, ("email", "ip", "card", "phone")), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are connected by steps of at most two bits."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    return curves.nearest_neighbors(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def ratings(labels: DataFrame) -> DataFrame:
    """Graded ratings from the labels: 0 for low quality, 1 for good but toxic texts, 2 for the rest."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    return labels.select("doc_id", grade.alias("grade"))


def grade_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's expected grade, and its probability of reaching grades 1 and 2."""
    docs = _table(spark, tables_dir, "documents")
    model = grading.train_grades(docs, ratings(_table(spark, tables_dir, "labels")))
    tails = F.col("graded.tails")
    return docs.select("doc_id", grading.grade(model).alias("graded")).select(
        "doc_id", F.col("graded.expected").alias("expected_grade"), F.get(tails, F.lit(0)).alias("at_least_1"),
        F.get(tails, F.lit(1)).alias("at_least_2"), (F.get(tails, F.lit(0)) >= 0.5).alias("selected"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, learned from four of five folds; ``flagged`` uses its language's own threshold."""
    docs, held_out = _table(spark, tables_dir, "documents"), _fold(5) == 0
    net, cuts = toxicity.train_toxicity(docs, _table(spark, tables_dir, "labels").where(~held_out))
    cut = F.coalesce(*[F.when(F.col("lang") == name, value) for name, value in sorted(cuts.items())], F.lit(0.5))
    return docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), toxicity.toxicity(net).alias("score"), "lang").select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), (F.col("score") >= cut).alias("flagged"))


def drop_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's bytes left after passages of 50 bytes that an earlier document holds are removed."""
    return repeats.drop_repeats(_table(spark, tables_dir, "documents"), 50, digest=True)


def encode_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as SentencePiece ids."""
    return pieces.encode(_table(spark, tables_dir, "documents"), pieces.read_vocabulary())


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays of all with the same text, the one with the largest id."""
    found = content_sort.exact_duplicates(_table(spark, tables_dir, "documents"), keep_largest=True)
    return found.withColumnRenamed("digest", "text_sha256")
