"""Per-stay hourly vital statistics maintained from a stream of vitals rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.timecols import SITE_TZ, hour_key
from ..operators.clean import bound_by_category
from ..sources.buckets import BucketedState
from .common import run_available, source_stream

GROUP = ["hospitalization_id", "recorded_date", "recorded_hour", "vital_category"]
STATE = (
    "hospitalization_id bigint, recorded_date date, recorded_hour int, vital_category string, n_values bigint, sum_value double, "
    "min_value double, max_value double"
)


def partial_hourly_vitals(rows: DataFrame, tz: str = SITE_TZ) -> DataFrame:
    """Mergeable partial statistics (count, sum, min, max) per stay, local hour and category."""
    v = bound_by_category(rows, rules.VITAL_BOUNDS)
    v = v.select("hospitalization_id", *hour_key("recorded_dttm", tz), "vital_category", "vital_value")
    return v.groupBy(*GROUP).agg(
        F.count("vital_value").alias("n_values"),
        F.sum("vital_value").alias("sum_value"),
        F.min("vital_value").alias("min_value"),
        F.max("vital_value").alias("max_value"),
    )


def merge_partials(partials: DataFrame) -> DataFrame:
    """Statistics of the same hour as one row."""
    return partials.groupBy(*GROUP).agg(
        F.sum("n_values").alias("n_values"), F.sum("sum_value").alias("sum_value"), F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )


def _state(spark: SparkSession, root: str) -> BucketedState:
    return BucketedState(spark, root, STATE, ["hospitalization_id", "recorded_date"])


def hourly_vitals_stream(spark: SparkSession, tables_path: str, state_root: str, tz: str = SITE_TZ, files_per_batch: int | None = None):
    """Take in every vitals row that is new since the last run."""
    state = _state(spark, state_root)

    def take_in(batch: DataFrame, batch_id: int) -> None:
        state.update(partial_hourly_vitals(batch, tz), batch_id, merge_partials)

    stream = source_stream(spark, tables_path, "vitals", files_per_batch)
    return run_available(stream.writeStream.foreachBatch(take_in), os.path.join(state_root, "checkpoint"))


def hourly_vitals_result(spark: SparkSession, state_root: str) -> DataFrame:
    """The current hourly statistics."""
    average = F.when(F.col("n_values") > 0, F.col("sum_value") / F.col("n_values")).alias("avg_value")
    return _state(spark, state_root).read().select(*GROUP, "n_values", "min_value", "max_value", average)
