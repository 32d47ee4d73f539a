"""Infusion runs maintained from a stream of infusion records.

State is the table of runs: intervals ``[run_start, run_end]`` with a row
count per stay and drug.  Each micro-batch adds its records as one-point
intervals and re-sessionizes only the buckets of the stays and drugs in it: intervals
sorted by start begin a new run when they start more than the gap after the
latest end so far.  A late record inside or between runs therefore joins or
merges them exactly as the batch rule would.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.timecols import MICROS_PER_HOUR
from ..sources.buckets import BucketedState
from .common import run_available, source_stream

KEYS = ["hospitalization_id", "med_category"]
STATE = "hospitalization_id bigint, med_category string, run_start timestamp, run_end timestamp, n_rows bigint"


def sessionize_intervals(intervals: DataFrame, max_gap_hours: float = 1.0) -> DataFrame:
    """Merge intervals per key into runs separated by gaps over ``max_gap_hours``."""
    order = Window.partitionBy(*KEYS).orderBy("run_start", "run_end")
    prev_end = F.max("run_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.unix_micros("run_start") - F.unix_micros(prev_end)
    new = F.coalesce(gap > F.lit(int(max_gap_hours * MICROS_PER_HOUR)), F.lit(True)).cast("int")
    marked = intervals.withColumn("_new", new).withColumn("_run", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    runs = marked.groupBy(*KEYS, "_run").agg(F.min("run_start").alias("run_start"), F.max("run_end").alias("run_end"), F.sum("n_rows").alias("n_rows"))
    return runs.drop("_run")


def _state(spark: SparkSession, root: str) -> BucketedState:
    return BucketedState(spark, root, STATE, KEYS)


def infusion_runs_stream(spark: SparkSession, tables_path: str, state_root: str, max_gap_hours: float = 1.0,
                         files_per_batch: int | None = None):
    """Take in every infusion record that is new since the last run."""
    state = _state(spark, state_root)

    def take_in(batch: DataFrame, batch_id: int) -> None:
        timed = batch.where(F.col("admin_dttm").isNotNull() & F.col("med_category").isNotNull())
        points = timed.groupBy(*KEYS, "admin_dttm").agg(F.count("*").alias("n_rows"))
        points = points.select(*KEYS, F.col("admin_dttm").alias("run_start"), F.col("admin_dttm").alias("run_end"), "n_rows")
        state.update(points, batch_id, lambda runs: sessionize_intervals(runs, max_gap_hours))

    stream = source_stream(spark, tables_path, "medication_admin_continuous", files_per_batch)
    return run_available(stream.writeStream.foreachBatch(take_in), os.path.join(state_root, "checkpoint"))


def infusion_runs_result(spark: SparkSession, state_root: str) -> DataFrame:
    """The current runs."""
    hours = (F.unix_micros("run_end") - F.unix_micros("run_start")) / F.lit(float(MICROS_PER_HOUR))
    return _state(spark, state_root).read().select(*KEYS, "run_start", "run_end", "n_rows", hours.alias("run_hours"))
