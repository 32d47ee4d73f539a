"""Cohort selection: adult admissions, ventilated stays, spans, exclusions, outcomes."""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timecols import SITE_TZ, local_wall
from .clean import dedupe_by_key
from .timeseries import fill_forward


def adult_admissions(
    stays: DataFrame,
    start: str | None = "2018-01-01",
    end: str | None = "2024-12-31",
    min_age: int = 18,
    tz: str = SITE_TZ,
) -> DataFrame:
    """Stays with age >= ``min_age`` admitted between ``start`` 00:00 and ``end``
    00:00 site-local wall time (inclusive).  ``None`` skips a date bound; null
    age or admission drops the stay; repeated stays collapse to one row."""
    stays = dedupe_by_key(stays, ["hospitalization_id"], ["admission_dttm"])
    cond = F.col("age_at_admission") >= min_age
    wall = local_wall("admission_dttm", tz)
    if start is not None:
        cond = cond & (wall >= F.to_timestamp_ntz(F.lit(f"{start} 00:00:00")))
    if end is not None:
        cond = cond & (wall <= F.to_timestamp_ntz(F.lit(f"{end} 00:00:00")))
    return stays.where(cond & F.col("admission_dttm").isNotNull())


def ventilated_stays(resp: DataFrame, id_map: DataFrame) -> DataFrame:
    """Stays of ``id_map`` with a charted device category containing 'imv'."""
    imv = resp.where(F.lower(F.col("device_category")).contains("imv")).select("hospitalization_id")
    return id_map.select("hospitalization_id", "encounter_block").join(imv, "hospitalization_id", "left_semi")


def ventilation_spans(log: DataFrame, vitals: DataFrame) -> DataFrame:
    """Per block, first and last IMV time of the repaired log and first and last
    vital time; blocks whose IMV start equals its end, or without vitals, drop."""
    imv = (
        log.where((F.col("device_category") == "imv") & ~F.col("is_scaffold"))
        .groupBy("encounter_block")
        .agg(F.min("recorded_dttm").alias("block_vent_start_dttm"), F.max("recorded_dttm").alias("block_vent_end_dttm"))
        .where(F.col("block_vent_start_dttm") != F.col("block_vent_end_dttm"))
    )
    vt = vitals.groupBy("encounter_block").agg(
        F.min("recorded_dttm").alias("block_first_vital_dttm"), F.max("recorded_dttm").alias("block_last_vital_dttm")
    )
    return imv.join(vt.where(F.col("block_first_vital_dttm").isNotNull()), "encounter_block")


def short_ventilation(grid: DataFrame, hourly_vent: DataFrame, min_hours: int = 4, window: int = 72, older: bool = False) -> DataFrame:
    """Blocks with fewer than ``min_hours`` ventilated hours at clock 0 to ``window - 1``.

    ``hourly_on_vent`` is joined by hour key and filled forward per block.  The
    older rule counts adjusted clock 0 to ``window - 1`` and excludes at most 2 hours.
    """
    key = ["encounter_block", "recorded_date", "recorded_hour"]
    df = grid.join(hourly_vent.select(*key, "hourly_on_vent"), key, "left")
    df = fill_forward(df, ["encounter_block"], ["time_from_vent"], ["hourly_on_vent"])
    clock = "time_from_vent_adjusted" if older else "time_from_vent"
    counted = df.groupBy("encounter_block").agg(
        F.count_if(F.col(clock).between(0, window - 1) & (F.col("hourly_on_vent") == 1)).alias("vent_hours")
    )
    limit = 2 if older else min_hours - 1
    return counted.where(F.col("vent_hours") <= limit)


def tracheostomy_at_start(grid: DataFrame, hourly_vent: DataFrame, older: bool = False, window: int = 72) -> DataFrame:
    """Blocks with a tracheostomy at clock 0 (older rule: at any adjusted clock 0 to ``window - 1``)."""
    key = ["encounter_block", "recorded_date", "recorded_hour"]
    df = grid.join(hourly_vent.select(*key, "hourly_trach"), key, "left")
    at = F.col("time_from_vent_adjusted").between(0, window - 1) if older else (F.col("time_from_vent") == 0)
    return df.where(at & (F.coalesce(F.col("hourly_trach"), F.lit(0)) == 1)).select("encounter_block").distinct()


def long_paralysis(runs: DataFrame, stays: DataFrame, min_hours: float = 4.0) -> DataFrame:
    """Stays of ``stays`` with a paralytic run of at least ``min_hours``, with their longest run."""
    return (
        runs.join(stays.select("hospitalization_id").distinct(), "hospitalization_id", "left_semi")
        .groupBy("hospitalization_id")
        .agg(F.max("run_hours").alias("longest_run_hours"))
        .where(F.col("longest_run_hours") >= min_hours)
    )


def block_outcomes(spans: DataFrame, blocks: DataFrame, patients: DataFrame) -> DataFrame:
    """Death flag and final outcome time per block.

    Dead when the disposition is expired or hospice; a death before discharge
    also counts and then sets the outcome time, which is otherwise the last vital.
    """
    df = spans.select("encounter_block", "block_last_vital_dttm").join(
        blocks.select("encounter_block", "patient_id", "discharge_dttm", "discharge_category"), "encounter_block", "left"
    ).join(patients.select("patient_id", "death_dttm"), "patient_id", "left")
    died_early = F.col("death_dttm").isNotNull() & F.coalesce(F.col("death_dttm") < F.col("discharge_dttm"), F.lit(False))
    dead = F.coalesce(F.lower(F.col("discharge_category")).isin("expired", "hospice"), F.lit(False)) | died_early
    return df.select(
        "encounter_block",
        "discharge_dttm",
        "discharge_category",
        "death_dttm",
        "block_last_vital_dttm",
        F.when(died_early, F.col("death_dttm")).otherwise(F.col("block_last_vital_dttm")).alias("final_outcome_dttm"),
        dead.cast("int").alias("is_dead"),
    )


def key_differences(a: DataFrame, b: DataFrame, key: str = "encounter_block", names=("grid_only", "ventilation_only")) -> DataFrame:
    """Keys found in only one of two tables, labelled by side."""
    ka, kb = a.select(key).distinct(), b.select(key).distinct()
    return ka.join(kb, key, "left_anti").withColumn("side", F.lit(names[0])).unionByName(
        kb.join(ka, key, "left_anti").withColumn("side", F.lit(names[1]))
    )


def first_patient_rows(patients: DataFrame) -> DataFrame:
    """One patient row per id, chosen as in :func:`dedupe_by_key`."""
    return dedupe_by_key(patients, ["patient_id"], ["death_dttm"])
