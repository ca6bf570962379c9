"""From raw documents to encoded training data, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns the rows it keeps, with the columns
of ``documents``; the last returns the encoded texts.  Every result is stored as Parquet and
read again as the next stage's input, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from continuum.llm import decontamination, grading, personal_data, pieces, simhash
from continuum.llm.queries import ratings
from continuum.session import work_path
from continuum.tables import table_path


def select_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that more likely than not have the lowest grade."""
    return grading.drop_low_grades(docs, ratings(spark.read.parquet(table_path(tables_dir, "labels"))))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data and secrets by their kind."""
    return personal_data.redact(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts as SentencePiece ids."""
    return pieces.encode(docs, pieces.read_vocabulary())


STAGES = [
    ("quality classifier", select_quality),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("PII", redact_personal_data),
    ("SentencePiece encoding", encode_pieces),
]


def stored_stages(spark: SparkSession, tables_dir: str, stages: list) -> Iterator[tuple[str, DataFrame]]:
    """Apply the stages to the table ``documents`` in turn and yield each one's name and stored result."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in stages:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        yield name, docs


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the encoded texts."""
    *_, (_, encoded) = stored_stages(spark, tables_dir, STAGES)
    return encoded


def corpus_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and bytes of text that each stage leaves of every source and language.

    Stage 0 is the table itself.  Encoding neither drops documents nor changes texts, so it has
    no row.  Groups of which nothing is left keep their rows, and null sources and languages are
    groups of their own.
    """
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    stages = [("input", documents), *stored_stages(spark, tables_dir, STAGES[:-1])]
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    counted = [docs.groupBy("source", "lang").agg(F.count("*").alias("documents"), F.sum(size).alias("bytes")).withColumn("stage_no", F.lit(i))
               for i, (_, docs) in enumerate(stages)]

    def left_at(stage: int, column: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("stage_no") == stage, F.col(column))), F.lit(0)).alias(column)

    groups = reduce(DataFrame.unionByName, counted).groupBy("source", "lang").agg(F.array(*[
        F.struct(F.lit(i).alias("stage_no"), F.lit(name).alias("stage"), left_at(i, "documents"), left_at(i, "bytes"))
        for i, (name, _) in enumerate(stages)]).alias("stages"))
    first = F.col("stages")[0]
    return groups.select("source", "lang", F.inline("stages"), first["documents"].alias("input_documents"), first["bytes"].alias("input_bytes"))
