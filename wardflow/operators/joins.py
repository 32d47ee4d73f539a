"""Joins: id maps, interval joins, as-of picks and panel extension."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timecols import MICROS_PER_HOUR, micros_between, wall_of_key
from .timeseries import HOUR_KEY, relative_clock

PANEL_KEY = ["encounter_block", "recorded_date", "recorded_hour"]


def attach_blocks(events: DataFrame, id_map: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``encounter_block`` to stay-level rows through the stay-to-block map."""
    return events.join(id_map.select("hospitalization_id", "encounter_block"), "hospitalization_id", how)


def events_in_window(
    events: DataFrame,
    windows: DataFrame,
    ts_col: str,
    lookback_hours: float = 0.0,
    key: str = "encounter_block",
    start: str = "start_dttm",
    stop: str = "stop_dttm",
) -> DataFrame:
    """Interval join: same key and ``start - lookback <= t <= stop`` (inclusive).

    An equi-join on the key with a range residual, so Spark shuffles (or
    broadcasts) by the key and filters inside the join.
    """
    lo = F.timestamp_micros(F.unix_micros(F.col(start)) - F.lit(int(lookback_hours * MICROS_PER_HOUR)))
    w = windows.select(key, start, stop)
    return events.join(w, key).where((F.col(ts_col) >= lo) & (F.col(ts_col) <= F.col(stop)))


def events_in_days(events: DataFrame, days: DataFrame, ts_col: str, lookback_hours: float = 0.0, key: str = "encounter_block") -> DataFrame:
    """Events with the ``day`` of their entity in which they count, from 1.

    Day d runs from ``start_dttm`` + 24 (d - 1) h to ``start_dttm`` + 24 d h, both ends
    included, and reaches back by the look-back; ``days`` has ``n_days`` for each key.
    The days of an event follow from its time, so long stays don't meet all their days.
    """
    df = events.join(days.select(key, "start_dttm", "n_days"), key)
    after = micros_between(F.col("start_dttm"), F.col(ts_col))
    day = 24 * MICROS_PER_HOUR
    first = F.greatest(F.ceil(after / day), F.lit(1))
    last = F.least(F.floor((after + int(lookback_hours * MICROS_PER_HOUR)) / day) + 1, F.col("n_days"))
    df = df.withColumns({"_first": first.cast("int"), "_last": last.cast("int")}).where("_first <= _last")
    return df.withColumn("day", F.explode(F.sequence("_first", "_last"))).drop("_first", "_last", "start_dttm", "n_days")


def nearest_baseline(
    long_df: DataFrame,
    anchors: DataFrame,
    categories: Iterable[str],
    key: str = "encounter_block",
    anchor: str = "block_vent_start_dttm",
    ts: str = "recorded_dttm",
    category: str = "vital_category",
    value: str = "vital_value",
) -> DataFrame:
    """Per key and category, the latest non-null value at or before the anchor,
    else the earliest after it; equal times take the smaller value.  One row per
    anchor key with one column per category."""
    cand = long_df.where(F.col(category).isin(list(categories)) & F.col(value).isNotNull()).join(
        anchors.select(key, anchor), key
    )
    after = F.col(ts) > F.col(anchor)
    dist = F.abs(micros_between(F.col(anchor), F.col(ts)))
    rank = F.struct(after.alias("a"), dist.alias("d"), F.col(value).alias("v"))
    aggs = [
        F.min_by(F.when(F.col(category) == c, F.col(value)), F.when(F.col(category) == c, rank)).alias(c)
        for c in categories
    ]
    picked = cand.groupBy(key).agg(*aggs)
    return anchors.select(key).join(picked, key, "left")


def nearest_location(
    adt: DataFrame, anchors: DataFrame, key: str = "encounter_block", anchor: str = "block_vent_start_dttm"
) -> DataFrame:
    """The ward movement whose entry time is closest to the anchor (either side),
    as one whole row; ties by earlier entry, smaller stay id, location name."""
    cols = ["hospitalization_id", "hospital_id", "in_dttm", "out_dttm", "location_category", "location_name"]
    cand = adt.where(F.col("in_dttm").isNotNull()).join(anchors.select(key, anchor), key)
    rank = F.struct(
        F.abs(micros_between(F.col(anchor), F.col("in_dttm"))).alias("d"),
        F.col("in_dttm").alias("t"),
        F.col("hospitalization_id").alias("h"),
        F.col("location_name").isNull().alias("n"),
        F.col("location_name").alias("l"),
    )
    best = cand.groupBy(key).agg(F.min_by(F.struct(*cols), rank).alias("r"))
    return best.select(key, *[F.col(f"r.{c}").alias(c) for c in cols])


def extended_hours(grid: DataFrame, addons: Sequence[DataFrame]) -> DataFrame:
    """Hour keys of ``grid`` extended with each add-on in turn, and the ``step`` that adds
    each (0 for the grid's own).

    A step appends add-on hours later than the panel's last hour ``L`` and fills
    the hours between ``L`` and the first appended one.  ``L`` after step k is
    simply the latest hour of the grid and add-ons 1..k, so all steps come from one
    pass over the hours of each block.
    """
    one_hour, step, wall = F.expr("INTERVAL 1 HOUR"), F.col("step"), F.col("_w")
    tables = [grid.select(*PANEL_KEY), *[a.select(*PANEL_KEY).distinct() for a in addons]]
    hours = reduce(DataFrame.unionByName, [t.withColumn("step", F.lit(i)) for i, t in enumerate(tables)]).withColumn("_w", wall_of_key())
    block = Window.partitionBy("encounter_block")
    hours = hours.withColumns({f"_l{i}": F.max(F.when(step <= i, wall)).over(block) for i in range(len(tables))})
    before = F.get(F.array(*[F.col(f"_l{i}") for i in range(len(tables))]), step - 1)
    hours = hours.select(*PANEL_KEY, "step", "_w", before.alias("_l"), F.col("_l0").isNotNull().alias("_in")).where((step == 0) | (F.col("_in") & (wall > F.col("_l"))))
    first = (step > 0) & (wall == F.min("_w").over(Window.partitionBy("encounter_block", "step")))
    hours = hours.withColumn("_gap", F.when(first & (wall > F.col("_l") + one_hour), F.sequence(F.col("_l") + one_hour, wall - one_hour, one_hour)))
    added = F.array_append(F.coalesce(F.transform("_gap", lambda w: F.struct(F.to_date(w).alias("d"), F.hour(w).alias("h"))), F.array()), F.struct(F.col("recorded_date").alias("d"), F.col("recorded_hour").alias("h")))
    return hours.select("encounter_block", "step", F.explode(added).alias("_k")).select(
        "encounter_block", F.col("_k.d").alias("recorded_date"), F.col("_k.h").alias("recorded_hour"), "step"
    )


def panel_keys(grid: DataFrame, addons: Sequence[DataFrame]) -> list[DataFrame]:
    """The hour keys of :func:`extended_hours` after every step."""
    hours = extended_hours(grid, addons)
    return [hours.where(F.col("step") <= i).select(*PANEL_KEY) for i in range(1, len(addons) + 1)]


def extend_panel(base: DataFrame, addon: DataFrame, key: str = "encounter_block", cool_off: int = 4) -> DataFrame:
    """Left-join an hourly add-on onto a panel, appending add-on hours after the
    panel's last hour and filling the hours up to the first appended one;
    other add-on hours off the panel are dropped.  The clock is renumbered."""
    keys = panel_keys(base, [addon])[-1].distinct()
    base_cols = [c for c in base.columns if c not in ("time_from_vent", "time_from_vent_adjusted")]
    out = keys.join(base.select(*base_cols), [key, *HOUR_KEY], "left").join(addon, [key, *HOUR_KEY], "left")
    return relative_clock(out, key, HOUR_KEY, cool_off)
