"""Shared pieces of the streaming jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import _locate, schema_of


def source_stream(spark: SparkSession, tables_path: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A file stream over a source table (a file or a folder of files) with its declared schema."""
    path, fmt = _locate(tables_path, name)
    reader = spark.readStream.schema(schema_of(name)).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if path.endswith(f".{fmt}") and not _is_dir(spark, path):
        # A single-file table: watch its folder and pick the file by name.
        return reader.option("pathGlobFilter", os.path.basename(path)).load(os.path.dirname(path))
    return reader.load(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory())


def run_available(query_builder, checkpoint: str):
    """Run a streaming query over everything available now and wait for it."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q
