"""From raw documents to training tokens.

Five stages follow each other: toxic documents go, lines that many sites share go, of
near-duplicate documents one stays, documents that hold benchmark passages go, and the
rest is encoded.  Every stage is written as Parquet and read again by the next
one, so a lost executor costs part of one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm import decontamination, lines, pieces, queries, simhash, toxicity
from wardflow.llm.common import stored


def _row() -> Column:
    """Names a document by id and text, since ids may be repeated."""
    return F.xxhash64(F.col("doc_id"), F.col("text"))


def without_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep documents that are toxic less likely than not."""
    tagger = queries.toxicity_tagger(docs, queries.table(spark, tables, "labels"))
    return toxicity.toxic_spans(docs, tagger).where("score < 0.5").select("doc.*")


def without_shared_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take lines that stand on ten sites or more out of the texts."""
    cut = lines.without_boilerplate(docs, min_sites=10).select("doc.*")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of each group of near-duplicates keep the document with the smallest id."""
    keyed = docs.withColumn("row", _row())
    groups = simhash.near_duplicates(keyed.select(F.col("row").alias("doc_id"), "text"), shingle=3, most=3)
    ids = keyed.select("row", "doc_id").join(groups.select(F.col("doc_id").alias("row"), "component_id"), "row")
    first = ids.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")).select("first.row")
    return keyed.join(first, "row").dropDuplicates(["row"]).select(docs.columns)


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a ten-word phrase of a benchmark item."""
    keyed = docs.withColumn("row", _row())
    benchmark = queries.table(spark, tables, "benchmark")
    matches = decontamination.benchmark_matches(keyed.select(F.col("row").alias("doc_id"), "text"), benchmark, window=queries.BENCHMARK_WINDOW)
    leaks = matches.where("n_hit > 0").select(F.col("doc_id").alias("row"))
    return keyed.join(leaks, "row", "left_anti").select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """SentencePiece ids of every text that is left."""
    return pieces.encode_documents(docs, queries.piece_model())


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_shared_lines),
    ("near-duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_leaks),
    ("encoding", encoded),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the ``documents`` table in the folder ``tables``."""
    docs = queries.table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
