"""Organ-failure score bands and the dialysis window on hand-built rows (made up for the test)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wardflow.operators import clean, hourly, severity
from wardflow.plans import core

WORST = (
    "encounter_block bigint, fio2_max double, resp_support_max string, po2_arterial_min double, pao2_imputed_min double, "
    "spo2_min double, creatinine_max double, bilirubin_total_max double, platelet_count_min double, map_min double, "
    "gcs_total_min double, norepinephrine_max double, epinephrine_max double, dopamine_max double, dobutamine_max double"
)


def _scores(spark, **values):
    row = {f.split(" ")[0]: None for f in WORST.split(", ")}
    row.update(encounter_block=1, **values)
    df = spark.createDataFrame([tuple(row.values())], WORST)
    return severity.organ_scores(df).first()


def test_coagulation_and_respiratory_bands(spark):
    assert _scores(spark, platelet_count_min=40.0).sofa_coag == 3
    assert _scores(spark, po2_arterial_min=75.0, fio2_max=0.5, resp_support_max="imv").sofa_resp == 3
    assert _scores(spark, po2_arterial_min=75.0, fio2_max=0.5, resp_support_max="face mask").sofa_resp == 0
    assert _scores(spark, po2_arterial_min=150.0, fio2_max=0.5, resp_support_max="face mask").sofa_resp == 1


@pytest.mark.parametrize(
    "values,expected",
    [
        ({"dopamine_max": 16.0}, 4), ({"norepinephrine_max": 0.1}, 3), ({"norepinephrine_max": 0.11}, 4),
        ({"dobutamine_max": 1.0}, 2), ({"map_min": 69.0}, 1), ({}, 0),
    ],
)
def test_cardiovascular_bands(spark, values, expected):
    assert _scores(spark, **values).sofa_cv_97 == expected


@pytest.mark.parametrize("gcs,expected", [(5.0, 4), (6.0, 3), (9.0, 3), (10.0, 2), (13.0, 1), (15.0, 0)])
def test_coma_bands(spark, gcs, expected):
    assert _scores(spark, gcs_total_min=gcs).sofa_cns == expected


def test_dialysis_window_includes_exactly_72_hours_before(spark):
    t0 = dt.datetime(2021, 5, 1, 12, 0)
    windows = spark.createDataFrame([(1, t0, t0 + dt.timedelta(hours=24)), (2, t0, t0 + dt.timedelta(hours=24))],
                                    "encounter_block bigint, start_dttm timestamp, stop_dttm timestamp")
    crrt = spark.createDataFrame([(1, t0 - dt.timedelta(hours=72)), (2, t0 - dt.timedelta(hours=73))], "encounter_block bigint, recorded_dttm timestamp")
    scores = spark.createDataFrame([(b, 0, 0, 0, 0, 0, 0) for b in (1, 2)], "encounter_block bigint, " + ", ".join(f"{c} int" for c in severity.SCORES))
    out = {r.encounter_block: r.sofa_renal for r in severity.sofa_total(scores, crrt, windows).collect()}
    assert out == {1: 4, 2: 0}


def test_paralytic_flags_include_rocuronium(spark):
    meds = spark.createDataFrame(
        [(1, dt.datetime(2021, 5, 1, 15, 10), "rocuronium", 5.0), (1, dt.datetime(2021, 5, 1, 16, 10), "vecuronium", 0.0)],
        "encounter_block bigint, admin_dttm timestamp, med_category string, med_dose double",
    )
    flags = {r.recorded_hour: r.paralytics_flag for r in hourly.hourly_drug_flags(meds, ["cisatracurium", "vecuronium", "rocuronium"], "paralytics_flag").collect()}
    assert flags == {10: 1, 11: 0}


def test_per_kg_vasopressin_multiplies_by_weight(spark):
    df = spark.createDataFrame([("vasopressin", 0.5, "milliunits/kg/min", 80.0)], "med_category string, med_dose double, med_dose_unit string, weight_kg double")
    assert clean.convert_doses(df).first().med_dose_converted == 0.04


def test_a_weight_of_zero_gives_no_dose_per_kg(spark):
    rows = [("norepinephrine", 8.0, "mcg/min", 0.0), ("norepinephrine", 0.1, "mcg/kg/min", 0.0), ("norepinephrine", 8.0, "mcg/min", 80.0)]
    doses = clean.convert_doses(spark.createDataFrame(rows, "med_category string, med_dose double, med_dose_unit string, weight_kg double"))
    assert [r.med_dose_converted for r in doses.collect()] == [None, 0.1, 0.1]


def test_days_share_their_boundaries_and_carry_weight(spark):
    t0 = dt.datetime(2021, 5, 1, 12, 0)

    def at(hours: float) -> dt.datetime:
        return t0 + dt.timedelta(hours=hours)

    spans = spark.createDataFrame([(1, t0, at(96)), (2, t0, at(-1))], "encounter_block bigint, block_vent_start_dttm timestamp, block_last_vital_dttm timestamp")
    days = severity.scoring_days(spans)
    assert {r.encounter_block: r.n_days for r in days.collect()} == {1: 5, 2: 1}
    times = [(1, at(h)) for h in (-1, 0, 23.9, 24, 60, 96, 119, 121)]
    events = spark.createDataFrame(times, "encounter_block bigint, recorded_dttm timestamp")
    found = sorted((r.recorded_dttm, r.day) for r in severity.in_windows(events, days, "recorded_dttm").collect())
    assert found == [(at(0), 1), (at(23.9), 1), (at(24), 1), (at(24), 2), (at(60), 3), (at(96), 4), (at(96), 5), (at(119), 5)]
    dialysis = severity.in_windows(events.limit(1), days, "recorded_dttm", 72.0)
    assert sorted(r.day for r in dialysis.collect()) == [1, 2, 3]
    vitals = spark.createDataFrame([(1, at(30), "weight_kg", 80.0), (1, at(73), "weight_kg", 90.0)], "encounter_block bigint, recorded_dttm timestamp, vital_category string, vital_value double")
    assert sorted((r.day, r.weight_kg) for r in severity.window_weight(vitals, days).collect()) == [(2, 80.0), (3, 80.0), (4, 90.0), (5, 90.0)]


def test_first_day_scores_equal_the_daily_ones(spark, sf0001):
    daily = core.daily_organ_scores(spark, sf0001)
    first = core.sofa_total(spark, sf0001)
    one = daily.where("day = 1").drop("day")
    assert first.exceptAll(one).count() == 0 and one.exceptAll(first).count() == 0 and first.count() > 0
    assert daily.where("day > 1").count() > first.count()
    assert daily.groupBy("encounter_block", "day").count().where("count > 1").count() == 0
