"""Hand-built cases for the operators' documented rules.

All rows here are made up for the tests: small ids and round timestamps
chosen to sit exactly on each rule's edges.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wardflow.operators import clean, cohort, eligibility, joins, survival, timeseries
from wardflow.operators.hourly import derive_map

T0 = dt.datetime(2021, 3, 1, 10, 0)


def h(x: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=x)


def test_stitch_links_whole_chains_with_strict_gap(spark):
    rows = [
        (1, 11, h(0), h(10)), (1, 12, h(11), h(20)), (1, 13, h(21), h(30)),  # 1 h gaps: one chain
        (1, 14, h(36), h(40)),  # exactly 6 h after 13: new block
        (2, 21, h(0), h(10)), (2, 22, h(5), h(8)),  # overlap links
        (3, 31, h(0), None), (3, 32, h(1), h(2)),  # null previous discharge does not link
        (None, 41, h(0), h(1)), (None, 42, h(1), h(2)),  # no patient: own blocks
        (1, 11, h(0), h(10)),  # exact repeat counts once
    ]
    df = spark.createDataFrame(rows, "patient_id bigint, hospitalization_id bigint, admission_dttm timestamp, discharge_dttm timestamp")
    got = {r.hospitalization_id: r.encounter_block for r in timeseries.stitch_stays(df).collect()}
    assert got == {11: 11, 12: 11, 13: 11, 14: 14, 21: 21, 22: 21, 31: 31, 32: 32, 41: 41, 42: 42}


def test_dedupe_keeps_one_whole_row(spark):
    rows = [(1, "a", h(0), None, "icu", "z"), (1, "a", h(0), h(2), "ward", "b"), (1, "a", h(0), h(2), "icu", "c")]
    df = spark.createDataFrame(rows, "hospitalization_id bigint, hospital_id string, in_dttm timestamp, out_dttm timestamp, location_category string, location_name string")
    out = clean.dedupe_by_key(df, ["hospitalization_id", "hospital_id", "in_dttm"], ["out_dttm"]).collect()
    assert len(out) == 1 and (out[0].location_category, out[0].location_name) == ("icu", "c")


def test_adult_window_uses_local_midnights(spark):
    # 2024-12-31 06:00 UTC is 00:00 Central (inside); 06:01 UTC is after the end midnight.
    rows = [(1, 1, dt.datetime(2024, 12, 31, 6, 0), 40), (1, 2, dt.datetime(2024, 12, 31, 6, 1), 40),
            (1, 3, dt.datetime(2018, 1, 1, 5, 59), 40), (1, 4, dt.datetime(2018, 1, 1, 6, 0), 17), (1, 5, dt.datetime(2018, 1, 1, 6, 0), None)]
    df = spark.createDataFrame(rows, "patient_id bigint, hospitalization_id bigint, admission_dttm timestamp, age_at_admission int")
    kept = {r.hospitalization_id for r in cohort.adult_admissions(df).collect()}
    assert kept == {1}


def test_bounds_and_rescale(spark):
    df = spark.createDataFrame([(40.0,), (50.0,), (0.3,)], "fio2_set double")
    assert sorted(r.fio2_set for r in clean.rescale_fio2(df).collect()) == [0.3, 0.4, 0.5]
    df = spark.createDataFrame([(0.3,), (0.4,), (1.5,)], "fio2_set double")
    assert sorted(r.fio2_set for r in clean.rescale_fio2(df).collect()) == [0.3, 0.4, 1.5]
    v = spark.createDataFrame([("spo2", 59.0), ("spo2", 60.0), ("spo2", 100.0), ("temp_c", 37.0), ("SpO2", 90.0)], "vital_category string, vital_value double")
    got = sorted((r.vital_category, -1.0 if r.vital_value is None else r.vital_value) for r in clean.bound_by_category(v).collect())
    assert got == [("spo2", -1.0), ("spo2", 60.0), ("spo2", 100.0)]


def test_dose_conversion_example(spark):
    df = spark.createDataFrame(
        [("norepinephrine", 8.0, "mcg/min", 80.0), ("vasopressin", 2.4, "units/hr", None), ("vasopressin", 40.0, "milli-units/min", None),
         ("norepinephrine", 8.0, "mcg/min", None), ("angiotensin", 20.0, "ng/kg/min", None), ("dopamine", 5.0, "MCG/KG/MIN ", 70.0)],
        "med_category string, med_dose double, med_dose_unit string, weight_kg double",
    )
    got = [r.med_dose_converted for r in clean.convert_doses(df).collect()]
    assert got == [0.1, 0.04, 0.04, None, 0.02, None]


def test_fio2_completion(spark):
    df = spark.createDataFrame(
        [(None, None, 2.0, None, None), (None, None, 2.5, None, None), (None, 0.21, None, None, None), ("imv", None, None, 5.0, 400.0)],
        "device_category string, fio2_set double, lpm_set double, peep_set double, tidal_volume_set double",
    ).withColumn("mode_category", F.lit(None).cast("string"))
    out = clean.complete_fio2(clean.classify_device(df)).collect()
    assert [r.device_class for r in out] == ["nasal cannula", "nasal cannula", "room air", "imv"]
    assert [round(r.fio2_full, 9) if r.fio2_full is not None else None for r in out] == [0.32, 0.34, 0.21, None]


def test_hourly_grid_keeps_anchor_minutes(spark):
    spans = spark.createDataFrame([(1, dt.datetime(2021, 6, 1, 15, 45), dt.datetime(2021, 6, 1, 18, 10)), (2, h(5), h(1))],
                                  "encounter_block bigint, block_vent_start_dttm timestamp, block_last_vital_dttm timestamp")
    out = timeseries.hourly_grid(spans).orderBy("time_from_vent").collect()
    # 15:45-18:10 UTC is 10:45-13:10 Central daylight time.
    assert [(r.recorded_hour, r.time_from_vent, r.time_from_vent_adjusted) for r in out] == [(10, 0, -1), (11, 1, -1), (12, 2, -1)]


def test_extend_panel_example(spark):
    d = dt.date(2021, 6, 1)
    base = spark.createDataFrame([(1, d, hr) for hr in range(3)], "encounter_block bigint, recorded_date date, recorded_hour int")
    base = timeseries.relative_clock(base)
    addon = spark.createDataFrame([(1, d, 5, 0.1), (1, d, 8, 0.2), (1, d, 1, 0.3)], "encounter_block bigint, recorded_date date, recorded_hour int, ne_calc_last double")
    out = joins.extend_panel(base, addon).orderBy("time_from_vent").collect()
    assert [r.recorded_hour for r in out] == [0, 1, 2, 3, 4, 5, 8]
    assert out[-1].time_from_vent == 6 and out[1].ne_calc_last == 0.3 and out[3].ne_calc_last is None


def test_infusion_runs_gap_rule(spark):
    rows = [(1, "vecuronium", h(0)), (1, "vecuronium", h(1)), (1, "vecuronium", h(1)), (1, "vecuronium", h(2) + dt.timedelta(seconds=1))]
    df = spark.createDataFrame(rows, "hospitalization_id bigint, med_category string, admin_dttm timestamp")
    out = sorted((r.run_hours, r.n_rows, r.longest_run_hours) for r in timeseries.infusion_runs(df).collect())
    assert out == [(0.0, 1, 1.0), (1.0, 3, 1.0)]


def test_interval_join_edges(spark):
    w = spark.createDataFrame([(1, h(100), h(124))], "encounter_block bigint, start_dttm timestamp, stop_dttm timestamp")
    ev = spark.createDataFrame([(1, h(28)), (1, h(27)), (1, h(124)), (1, h(124.001))], "encounter_block bigint, recorded_dttm timestamp")
    got = sorted(r.recorded_dttm for r in joins.events_in_window(ev, w, "recorded_dttm", 72.0).collect())
    assert got == [h(28), h(124)]


def test_derive_map_same_instant_only(spark):
    rows = [(1, 1, h(0), "sbp", 120.0), (1, 1, h(0), "dbp", 60.0), (1, 1, h(1), "sbp", 120.0), (1, 1, h(1) + dt.timedelta(seconds=1), "dbp", 60.0),
            (1, 1, h(0), "map", 99.0)]
    df = spark.createDataFrame(rows, "encounter_block bigint, hospitalization_id bigint, recorded_dttm timestamp, vital_category string, vital_value double")
    maps = [r.vital_value for r in derive_map(df).where("vital_category = 'map'").collect()]
    assert maps == [80.0]


@pytest.mark.parametrize("ne,ne6,expected", [(0.15, 0.10, 0), (0.15, 0.15, 1), (0.10, 0.0, 1), (None, 0.0, 1), (0.25, 0.25, 0)])
def test_team_ne_rule(spark, ne, ne6, expected):
    cols = ["avg_map", "max_sbp", "min_heart_rate", "max_heart_rate", "min_respiratory_rate", "max_respiratory_rate", "min_spo2",
            "lactate", "min_fio2_set", "max_peep_set", "min_peep_set", "red_meds_flag"]
    df = spark.createDataFrame([(ne, ne6)], "ne_calc_last double, last_ne_dose_last_6_hours double").select(
        "*", *[F.lit(None).cast("double").alias(c) for c in cols]
    )
    assert eligibility.component_flags(df).first().team_ne_flag == expected


def test_consensus_identities(spark, sf001):
    from wardflow.plans.study import study

    f = study(spark, sf001).flagged
    assert f.where("all_green_no_red_yellow != 0 or yellow_all_green != 0 or all_yellow_no_red_green != 0").count() == 0
    assert f.where("any_yellow_or_green_no_red != no_red").count() == 0
    assert f.where("gate_weekday > gate_business or gate_business > gate_all_hours").count() == 0
    assert f.where("yellow_resp_spo2_flag != green_resp_spo2_flag").count() == 0


def test_cumulative_incidence_example(spark):
    ev = spark.createDataFrame([("r", "f", 4.0, 1), ("r", "f", 5.0, 2), ("r", "f", 6.0, 1), ("r", "f", 8.0, 3)], "run string, flag string, time double, status int")
    cif = {r.time: r for r in survival.cumulative_incidence(ev).collect()}
    assert abs(cif[4.0].estimate - 0.25) < 1e-12 and abs(cif[6.0].estimate - 0.5) < 1e-12
    assert abs(cif[6.0].variance - 0.0625) < 1e-12
    assert survival.median_time(survival.cumulative_incidence(ev)).first().median_time == 6.0
    # Two ranges give the same curve as many.
    small = {r.time: r for r in survival.cumulative_incidence(ev, ranges=2).collect()}
    assert all(abs(small[t].estimate - cif[t].estimate) < 1e-12 and abs(small[t].variance - cif[t].variance) < 1e-12 for t in cif)


def test_censor_at_horizon(spark):
    ev = spark.createDataFrame([(72.0, 1), (90.0, 2), (10.0, 1)], "t_event double, outcome int")
    got = [(r.time, r.status) for r in survival.censor_at_horizon(ev, 72.0).collect()]
    assert got == [(72.0, 0), (72.0, 2), (10.0, 1)]


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_site_hours_do_not_depend_on_the_session_zone(spark, session_zone):
    from wardflow.functions.timecols import hour_key

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        df = spark.createDataFrame(
            [(1, 1509862620), (2, 1509866220), (3, 1710059400)], "k int, epoch long"
        ).select("k", F.timestamp_seconds("epoch").alias("ts"))
        got = {r.k: (str(r.recorded_date), r.recorded_hour) for r in df.select("k", *hour_key("ts")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    # 06:17 and 07:17 UTC on 2017-11-05 are both 01:17 in Chicago; 2024-03-10 08:30 UTC is 03:30.
    assert got == {1: ("2017-11-05", 1), 2: ("2017-11-05", 1), 3: ("2024-03-10", 3)}
