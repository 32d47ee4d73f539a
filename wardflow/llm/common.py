"""Helpers shared by the text operators.

A text is known by a row key made of its ``doc_id`` and a hash of its text, so a
repeated ``doc_id`` with another text is another document, and a row that is
repeated exactly shares the results of its twin.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NO_ID = -(2**63)


def shared_folder(spark: SparkSession) -> str:
    """Folder for intermediate tables that all executors see: the checkpoint
    directory of the session, or its warehouse where none is set."""
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.sql.warehouse.dir")
    )


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back, which cuts
    the lineage: later stages no longer depend on the executors that made it."""
    path = os.path.join(shared_folder(df.sparkSession), f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_of(column: str = "text") -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def row_key(text: str = "text", doc_id: str = "doc_id") -> list[Column]:
    """The two columns ``key_id`` and ``key_text`` that name a row; neither is ever null."""
    return [
        F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("key_id"),
        F.hash(text_of(text)).alias("key_text"),
    ]


def keyed_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` (never null) and the row key; other columns are left out."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text"), *row_key())


def slices(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of rows whose sizes add up to about ``most`` at the most;
    a larger row gets a range of its own."""
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield start, stop
        start = stop


def byte_slices(batches, column: str = "text", field: str | None = None, most: int = 4 << 20):
    """Cut Arrow batches so that the texts of each part hold about ``most`` bytes;
    yields the part and its texts as bytes, null ones empty.  ``field`` names the
    text in a struct column."""
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column))
        texts = (texts.field(field) if field else texts).cast(pa.large_binary()).fill_null(b"")
        sizes = np.diff(np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)) if len(texts) else np.zeros(0, int)
        for start, stop in slices(sizes, most):
            yield batch.slice(start, stop - start), texts.slice(start, stop - start).to_pylist()
