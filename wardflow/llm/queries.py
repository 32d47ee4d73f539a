"""The text operators applied to the tables of a folder.

Each query takes ``(spark, tables)`` and returns one row for each document, query or
record.  Long results (texts, token ids) come as checksums, so that two runs are easy
to compare; the operators themselves return the texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm import clusters, collocations, decontamination, hilbert, lines, mixing, nearest, passages, pieces, simhash, suffixes, toxicity

SHARDS = 24
BENCHMARK_WINDOW = 10
#: Further words that a near phrase of a benchmark item may hold.
BENCHMARK_SLACK = 2


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def piece_model(folder: str | None = None) -> bytes:
    """The SentencePiece model in ``folder`` or, by default, in ``TOKENIZER_DIR``."""
    return pieces.load_model(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def held_out() -> F.Column:
    """One document in five, by checksum of its id, whose label no model sees."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0


def toxicity_tagger(docs: DataFrame, labels: DataFrame) -> toxicity.Tagger:
    return toxicity.fit_toxicity(docs, labels.where(~held_out()))


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, tables, "documents"), shingle=3, most=3)


def similar_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, among all embeddings."""
    return nearest.nearest_neighbours(table(spark, tables, "embeddings"), F.col("vec_id") % 20 == 0, most=20)


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labelled ones."""
    docs = table(spark, tables, "documents").select("doc_id", "text")
    tagged = toxicity.toxic_spans(docs, toxicity_tagger(docs, table(spark, tables, "labels")))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return tagged.select("doc.doc_id", "score", predicted, "spans").select("doc_id", held_out().alias("held_out"), "score", "predicted", "spans")


def repeated_passages_removed(spark: SparkSession, tables: str) -> DataFrame:
    """Documents without the passages of 35 words or more that occur twice."""
    kept = passages.without_repeated_passages(table(spark, tables, "documents"), window=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Words of every document that stand in a ten-word phrase of a benchmark item, and
    the number of further items with a phrase that has words put in between."""
    docs, benchmark = table(spark, tables, "documents"), table(spark, tables, "benchmark")
    matches = decontamination.benchmark_matches(docs, benchmark, window=BENCHMARK_WINDOW, slack=BENCHMARK_SLACK)
    return decontamination.match_digests(matches)


def token_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """SentencePiece token ids of every document, and the text that they decode to."""
    return pieces.coding_digests(table(spark, tables, "documents"), piece_model())


def repeated_strings_removed(spark: SparkSession, tables: str) -> DataFrame:
    """Documents without the strings of 100 bytes or more that started earlier."""
    kept = suffixes.without_repeated_strings(table(spark, tables, "documents"), window=100)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))


def boilerplate_lines_removed(spark: SparkSession, tables: str) -> DataFrame:
    """Documents without the lines that stand on ten sites or more."""
    kept = lines.without_boilerplate(table(spark, tables, "documents").select("doc_id", "text", "source"), min_sites=10)
    return kept.select("doc.doc_id", "n_lines", "n_removed", "doc.text")


def hilbert_sharding(spark: SparkSession, tables: str) -> DataFrame:
    """Shard and slot of every document along a Hilbert curve through its metadata."""
    docs = hilbert.hilbert_shards(table(spark, tables, "documents"), SHARDS, ["size", "lang", "source"])
    law, grown = F.lit("rows").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return docs.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown, "curve")


def embedding_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Eight k-means clusters of the embeddings on a grid of 1/1024."""
    found = clusters.vector_clusters(table(spark, tables, "embeddings"), clusters=8, rounds=10, size=64)
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256")
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest)


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words a mix with a share for every source takes from each document."""
    return mixing.source_mix(table(spark, tables, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def phrase_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The 2000 strongest phrases of two to five words in each language."""
    return collocations.collocations(table(spark, tables, "documents"), longest=5, least=100, most=2000)
