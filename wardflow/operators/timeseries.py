"""Entity timelines: stay stitching, hourly grids, clocks and gap fills.

Every order-dependent operator takes explicit ordering columns; ordered
windows are always partitioned by an entity id so that they run in parallel
across entities and share one exchange when applied in sequence.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timecols import MICROS_PER_HOUR, SITE_TZ, hour_key, micros_between, utc_hour_floor
from . import scan
from .clean import dedupe_by_key
from .scan import order_cols

HOUR_KEY = ["recorded_date", "recorded_hour"]


def running(part: Sequence[str], order: Sequence, reverse: bool = False, lookback: int | None = None):
    lo = Window.unboundedPreceding if lookback is None else -lookback
    return Window.partitionBy(*part).orderBy(*order_cols(order, reverse)).rowsBetween(lo, Window.currentRow)


def ordered(part: Sequence[str], order: Sequence, reverse: bool = False):
    return Window.partitionBy(*part).orderBy(*order_cols(order, reverse))


# ----------------------------------------------------------------------------- stays and blocks


def stitch_stays(stays: DataFrame, gap_hours: float = 6.0) -> DataFrame:
    """Link each patient's consecutive stays into encounter blocks.

    Per patient, stays in (admission, id) order join the previous stay's block
    when ``admission - previous discharge < gap_hours`` (overlaps link; a null
    previous discharge or admission does not).  Chains link whole, and
    ``encounter_block`` is the id of the chain's first stay.  Stays without a
    patient form their own blocks.  Exact repeated rows count once.
    """
    stays = dedupe_by_key(stays, ["hospitalization_id"], ["admission_dttm"])
    order = ["admission_dttm", "hospitalization_id"]
    w = ordered(["patient_id"], order)
    prev_dis = F.lag("discharge_dttm").over(w)
    links = (
        F.col("patient_id").isNotNull()
        & prev_dis.isNotNull()
        & F.col("admission_dttm").isNotNull()
        & (micros_between(prev_dis, F.col("admission_dttm")) < F.lit(int(gap_hours * MICROS_PER_HOUR)))
    )
    starts = stays.withColumn("_start", ~F.coalesce(links, F.lit(False)))
    return starts.withColumn(
        "encounter_block",
        F.last(F.when(F.col("_start"), F.col("hospitalization_id")), ignorenulls=True).over(running(["patient_id"], order)),
    ).drop("_start")


def stay_hospital(adt: DataFrame) -> DataFrame:
    """Per stay, the hospital of its ward movement with the latest entry time."""
    return (
        adt.where(F.col("hospital_id").isNotNull())
        .groupBy("hospitalization_id")
        .agg(F.max_by("hospital_id", F.struct("in_dttm", "hospital_id")).alias("hospital_id"))
    )


def summarize_blocks(stitched: DataFrame, adt: DataFrame) -> DataFrame:
    """One row per block: span, last disposition, hospital and age, sorted stay ids.

    Disposition, age and hospital come from the latest stay (by admission,
    then id) that has a non-null value.
    """
    s = stitched.join(stay_hospital(adt), "hospitalization_id", "left")
    latest = F.struct("admission_dttm", "hospitalization_id")

    def last_non_null(c: str) -> Column:
        return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), latest)).alias(c)

    return s.groupBy("encounter_block").agg(
        F.min("patient_id").alias("patient_id"),
        F.min("admission_dttm").alias("admission_dttm"),
        F.max("discharge_dttm").alias("discharge_dttm"),
        last_non_null("discharge_category"),
        last_non_null("hospital_id"),
        last_non_null("age_at_admission"),
        F.sort_array(F.collect_set("hospitalization_id")).alias("hospitalization_ids"),
    )


# ----------------------------------------------------------------------------- hourly grids


def relative_clock(df: DataFrame, part: str = "encounter_block", order: Sequence = HOUR_KEY, cool_off: int = 4) -> DataFrame:
    """``time_from_vent``: 0-based row rank; ``time_from_vent_adjusted``: -1 in the cool-off."""
    tfv = (F.row_number().over(ordered([part], order)) - 1).cast("int")
    return df.withColumn("time_from_vent", tfv).withColumn(
        "time_from_vent_adjusted",
        F.when(F.col("time_from_vent") < cool_off, F.lit(-1)).otherwise(F.col("time_from_vent") - cool_off).cast("int"),
    )


def hourly_grid(
    spans: DataFrame,
    start: str = "block_vent_start_dttm",
    stop: str = "block_last_vital_dttm",
    key: str = "encounter_block",
    tz: str = SITE_TZ,
    cool_off: int = 4,
) -> DataFrame:
    """Hourly steps ``start + k h <= stop`` (start keeps its minutes), as distinct
    site-local hours, with the relative clock.  Empty when stop precedes start."""
    n = F.floor(micros_between(F.col(start), F.col(stop)) / F.lit(MICROS_PER_HOUR)).cast("long")
    # A few spans make very many hours.  Without a number of its own, Spark would take the small
    # table of spans as one task; dealt by block, the hours need no further shuffle.
    spread = spans.repartition(4 * spans.sparkSession.sparkContext.defaultParallelism, key)
    steps = spread.where(F.col(stop) >= F.col(start)).select(
        key, F.col(start).alias("_a"), F.explode(F.sequence(F.lit(0).cast("long"), n)).alias("_k")
    )
    ts = F.timestamp_micros(F.unix_micros("_a") + F.col("_k") * F.lit(MICROS_PER_HOUR))
    hours = steps.select(key, *hour_key(ts, tz)).distinct()
    return relative_clock(hours, key, HOUR_KEY, cool_off)


def event_span_grid(events: DataFrame, ts_col: str, key: str = "encounter_block", tz: str = SITE_TZ) -> DataFrame:
    """Every UTC hour from an entity's first to last event, as distinct local hours."""
    span = events.groupBy(key).agg(
        utc_hour_floor(F.min(ts_col)).alias("_a"), utc_hour_floor(F.max(ts_col)).alias("_b")
    )
    n = (micros_between(F.col("_a"), F.col("_b")) / F.lit(MICROS_PER_HOUR)).cast("long")
    steps = span.where(F.col("_a").isNotNull()).select(
        key, "_a", F.explode(F.sequence(F.lit(0).cast("long"), n)).alias("_k")
    )
    ts = F.timestamp_micros(F.unix_micros("_a") + F.col("_k") * F.lit(MICROS_PER_HOUR))
    return steps.select(key, *hour_key(ts, tz)).distinct()


# ----------------------------------------------------------------------------- fills


def fill_forward(df: DataFrame, part: Sequence[str], order: Sequence, cols: Iterable[str], limit: int | None = None) -> DataFrame:
    """Carry the last non-null value forward within ``part``; with ``limit`` the
    value reaches at most ``limit`` rows ahead."""
    w = running(part, order, lookback=limit)
    return df.withColumns({c: F.last(F.col(c), ignorenulls=True).over(w) for c in cols})


def fill_down_up(df: DataFrame, part: Sequence[str], order: Sequence, cols: Iterable[str]) -> DataFrame:
    """Forward fill, then fill leading nulls from the first later value.

    The backward pass is a running frame over the reversed order, which Spark
    evaluates incrementally (an unbounded-following frame is recomputed per row).
    """
    cols = list(cols)
    fwd = running(part, order)
    bwd = running(part, order, reverse=True)
    staged = df.withColumns({f"__f_{c}": F.last(F.col(c), ignorenulls=True).over(fwd) for c in cols})
    staged = staged.withColumns({f"__b_{c}": F.last(F.col(c), ignorenulls=True).over(bwd) for c in cols})
    return staged.withColumns({c: F.coalesce(F.col(f"__f_{c}"), F.col(f"__b_{c}")) for c in cols}).drop(
        *[f"__f_{c}" for c in cols], *[f"__b_{c}" for c in cols]
    )


def sticky_flag(df: DataFrame, part: Sequence[str], order: Sequence, col: str) -> DataFrame:
    """1 from the first row where the flag is 1 onward, else 0."""
    return df.withColumn(col, F.coalesce(F.max(F.col(col)).over(running(part, order)), F.lit(0)).cast("int"))


def lookback_value(df: DataFrame, part: Sequence[str], order: Sequence, col: str, n: int = 6, out: str | None = None) -> DataFrame:
    """The value exactly ``n`` rows earlier in the partition, else 0."""
    return df.withColumn(out or f"{col}_lag{n}", F.coalesce(F.lag(F.col(col), n).over(ordered(part, order)), F.lit(0.0)))


def infusion_runs(
    meds: DataFrame,
    drugs: Iterable[str] | None = None,
    max_gap_hours: float = 1.0,
    part: Sequence[str] = ("hospitalization_id", "med_category"),
    ts: str = "admin_dttm",
) -> DataFrame:
    """Split infusion records into runs per entity and drug.

    The gap test and run numbering are chunked scans (:mod:`.scan`), so one
    entity with a very long record is spread over many tasks.

    A record more than ``max_gap_hours`` after the previous one starts a new
    run (exactly the gap continues it); repeated times count once.  Gives
    ``run_start``, ``run_end``, ``run_hours``, ``n_rows`` (records, repeats
    included) and ``longest_run_hours`` per entity and drug.
    """
    part = list(part)
    if drugs is not None:
        meds = meds.where(F.col("med_category").isin(list(drugs)))
    times = meds.where(F.col(ts).isNotNull()).groupBy(*part, ts).agg(F.count("*").alias("_n"))
    times = scan.neighbours(scan.add_chunk(times, ts), part, [ts], [ts])
    gap = micros_between(F.col(f"_prev_{ts}"), F.col(ts))
    new = F.coalesce(gap > F.lit(int(max_gap_hours * MICROS_PER_HOUR)), F.lit(True)).cast("int")
    runs = (
        scan.running_sum(times, part, [ts], new, "_run")
        .groupBy(*part, "_run")
        .agg(F.min(ts).alias("run_start"), F.max(ts).alias("run_end"), F.sum("_n").alias("n_rows"))
        .withColumn("run_hours", micros_between(F.col("run_start"), F.col("run_end")) / F.lit(float(MICROS_PER_HOUR)))
    )
    return runs.withColumn("longest_run_hours", F.max("run_hours").over(Window.partitionBy(*part))).drop("_run")
