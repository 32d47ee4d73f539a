"""Clinical rows dated far outside their stay.

A mistyped year would stretch a stay's hourly grid over thousands of empty hours.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timecols import add_hours

ID = "hospitalization_id"
KEPT = "kept"


def stay_limits(stays: DataFrame, margin_days: int = 30, most_days: int = 400) -> DataFrame:
    """``earliest`` and ``latest`` plausible time of each stay: ``margin_days`` around it, but
    at most ``most_days`` after admission, which is also the end without a usable discharge."""
    one = stays.groupBy(ID).agg(F.min("admission_dttm").alias("_in"), F.max("discharge_dttm").alias("_out"))
    end = add_hours("_in", F.lit(24 * most_days))
    after = F.when(F.col("_out") >= F.col("_in"), add_hours("_out", F.lit(24 * margin_days)))
    return one.select(ID, add_hours("_in", F.lit(-24 * margin_days)).alias("earliest"), F.least(end, after).alias("latest"))


def label_stray_rows(rows: DataFrame, limits: DataFrame, times: Sequence[str]) -> DataFrame:
    """Add ``reason``: ``early`` if any of the ``times`` lies before the stay's limits, else
    ``late`` if one lies after them, ``no_stay`` without a stay, and ``kept`` otherwise.
    Null times don't count; repeated rows stay repeated."""
    known = limits.select(F.col(ID).alias("_stay"), "earliest", "latest")
    joined = rows.join(known, F.col(ID) == F.col("_stay"), "left")
    reason = (
        F.when(F.col("_stay").isNull(), "no_stay")
        .when(F.least(*map(F.col, times), F.col("earliest")) < F.col("earliest"), "early")
        .when(F.greatest(*map(F.col, times), F.col("latest")) > F.col("latest"), "late")
        .otherwise(KEPT)
    )
    return joined.withColumn("reason", reason).drop("_stay", "earliest", "latest")


def stray_summary(labelled: DataFrame, times: Sequence[str]) -> DataFrame:
    """Rows set aside per stay and reason, with the least and greatest of all their times."""
    first, last = (f(*map(F.col, times), F.lit(None).cast("timestamp")) for f in (F.least, F.greatest))
    found = labelled.where(F.col("reason") != KEPT).groupBy(ID, "reason")
    return found.agg(F.count("*").alias("n_rows"), F.min(first).alias("first_dttm"), F.max(last).alias("last_dttm"))
