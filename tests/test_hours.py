"""Cohort exclusions, hourly tables and fills on rows made up for the tests.

Times are UTC in March 2021, before the clock change: local hours are six hours earlier.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wardflow.operators import cohort, hourly, joins, timeseries

T0 = dt.datetime(2021, 3, 1, 16, 0)  # 10:00 local
DAY = dt.date(2021, 3, 1)
KEY = "encounter_block bigint, recorded_date date, recorded_hour int"


def at(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def test_short_ventilation_counts_filled_hours(spark):
    hours = [(b, DAY, h, h) for b in (1, 2, 3) for h in range(8)]
    grid = spark.createDataFrame(hours, f"{KEY}, time_from_vent int").selectExpr("*", "if(time_from_vent < 4, -1, time_from_vent - 4) as time_from_vent_adjusted")
    # Block 1: hours 0 to 2 on the ventilator; block 2: one more through the fill; block 3: none.
    vent = spark.createDataFrame([(1, DAY, 0, 1), (1, DAY, 3, 0), (2, DAY, 1, 1), (2, DAY, 5, 0)], f"{KEY}, hourly_on_vent int")
    assert {tuple(r) for r in cohort.short_ventilation(grid, vent).select("encounter_block", "vent_hours").collect()} == {(1, 3), (3, 0)}
    assert {r.encounter_block for r in cohort.short_ventilation(grid, vent, older=True).collect()} == {1, 2, 3}
    trach = spark.createDataFrame([(1, DAY, 0, 1), (2, DAY, 1, 1), (2, DAY, 5, 1), (3, DAY, 0, None)], f"{KEY}, hourly_trach int")
    assert [r.encounter_block for r in cohort.tracheostomy_at_start(grid, trach).collect()] == [1]
    assert [r.encounter_block for r in cohort.tracheostomy_at_start(grid, trach, older=True).collect()] == [2]


def test_long_paralysis_from_four_hours_on(spark):
    runs = spark.createDataFrame([(1, 4.0), (1, 6.0), (2, 3.99), (3, 9.0)], "hospitalization_id bigint, run_hours double")
    stays = spark.createDataFrame([(1,), (1,), (2,)], "hospitalization_id bigint")
    assert [tuple(r) for r in cohort.long_paralysis(runs, stays).collect()] == [(1, 6.0)]


def test_outcomes(spark):
    spans = spark.createDataFrame([(b, at(50)) for b in range(1, 6)], "encounter_block bigint, block_last_vital_dttm timestamp")
    blocks = [(1, 1, at(60), "Home"), (2, 2, at(60), "Expired"), (3, 3, at(60), "HOSPICE"), (4, 4, at(60), None), (5, 5, at(60), "Home")]
    blocks = spark.createDataFrame(blocks, "encounter_block bigint, patient_id bigint, discharge_dttm timestamp, discharge_category string")
    deaths = spark.createDataFrame([(4, at(55)), (5, at(60))], "patient_id bigint, death_dttm timestamp")
    found = {r.encounter_block: (r.is_dead, r.final_outcome_dttm) for r in cohort.block_outcomes(spans, blocks, deaths).collect()}
    assert found == {1: (0, at(50)), 2: (1, at(50)), 3: (1, at(50)), 4: (1, at(55)), 5: (0, at(50))}


def test_ventilated_stays_and_spans(spark):
    charted = spark.createDataFrame([(1, "IMV"), (2, "nippv"), (3, None)], "hospitalization_id bigint, device_category string")
    stays = spark.createDataFrame([(i, 10 * i) for i in (1, 2, 3)], "hospitalization_id bigint, encounter_block bigint")
    assert [r.encounter_block for r in cohort.ventilated_stays(charted, stays).collect()] == [10]
    log = [(1, at(1), "imv", False), (1, at(3), "imv", False), (1, at(9), "imv", True), (2, at(1), "imv", False), (3, at(1), "imv", False), (3, at(2), "imv", False)]
    log = spark.createDataFrame(log, "encounter_block bigint, recorded_dttm timestamp, device_category string, is_scaffold boolean")
    vitals = spark.createDataFrame([(1, at(0)), (1, at(20)), (2, at(0))], "encounter_block bigint, recorded_dttm timestamp")
    (r,) = cohort.ventilation_spans(log, vitals).collect()
    assert (r.encounter_block, r.block_vent_start_dttm, r.block_vent_end_dttm, r.block_last_vital_dttm) == (1, at(1), at(3), at(20))


def test_blocks_take_their_last_known_values(spark):
    stays = [(1, 7, 11, at(0), at(5), "Home", 60), (1, 7, 12, at(6), at(9), None, None)]
    stays = spark.createDataFrame(stays, "encounter_block bigint, patient_id bigint, hospitalization_id bigint, admission_dttm timestamp, discharge_dttm timestamp, discharge_category string, age_at_admission int")
    adt = spark.createDataFrame([(11, "a", at(0)), (12, "c", at(7)), (12, "b", at(6))], "hospitalization_id bigint, hospital_id string, in_dttm timestamp")
    (r,) = timeseries.summarize_blocks(stays, adt).collect()
    assert (r.admission_dttm, r.discharge_dttm, r.discharge_category, r.hospital_id, r.age_at_admission, r.hospitalization_ids) == (at(0), at(9), "Home", "c", 60, [11, 12])


def test_hourly_vitals_and_lactate(spark):
    vitals = [(1, at(0), "sbp", 100.0), (1, at(0.5), "sbp", 120.0), (1, at(0.5), "sbp", 120.0), (1, at(1), "spo2", 97.0), (1, at(1), "other", 1.0)]
    found = hourly.hourly_vitals(spark.createDataFrame(vitals, "encounter_block bigint, recorded_dttm timestamp, vital_category string, vital_value double")).orderBy("recorded_hour").collect()
    assert [(r.recorded_hour, r.min_sbp, r.max_sbp, r.avg_sbp, r.max_spo2) for r in found] == [(10, 100.0, 120.0, pytest.approx(340 / 3), None), (11, None, None, None, 97.0)]
    # The anchor is at 10:30: both results of that hour are equally near, and the earlier one counts.
    labs = [(1, at(0.25), "lactate", 3.0), (1, at(0.75), "lactate", 1.0), (1, at(1.5), "lactate", 5.0), (1, at(1.5), "lactate", 4.0), (1, None, "lactate", 9.0), (1, at(0.5), "ph", 7.0)]
    labs = spark.createDataFrame(labs, "encounter_block bigint, lab_result_dttm timestamp, lab_category string, lab_value_numeric double")
    anchors = spark.createDataFrame([(1, at(0.5))], "encounter_block bigint, block_vent_start_dttm timestamp")
    assert {(r.recorded_hour, r.lactate) for r in hourly.hourly_lab_nearest(labs, anchors).collect()} == {(10, 3.0), (11, 4.0)}
    assert {(r.recorded_hour, r.lactate) for r in hourly.hourly_lab_nearest(labs, anchors, max_hours=0.5).collect()} == {(10, 1.0)}


def test_hourly_ventilation_carries_the_tracheostomy(spark):
    log = [(0, 0.4, None, 1), (0.2, 0.6, 1, 0), (1, None, None, 0), (2, None, 0, 0)]
    log = [(1, 11, at(h), False, fio2, None, None, None, trach, vent) for h, fio2, trach, vent in log]
    schema = "encounter_block bigint, hospitalization_id bigint, recorded_dttm timestamp, is_scaffold boolean, fio2_set double, peep_set double, lpm_set double, resp_rate_obs double, tracheostomy int, on_vent int"
    found = hourly.hourly_ventilation(spark.createDataFrame(log, schema)).orderBy("recorded_hour").collect()
    assert [(r.min_fio2_set, r.max_fio2_set, r.hourly_trach, r.hourly_on_vent) for r in found] == [(0.4, 0.6, 1, 1), (None, None, 1, 0), (None, None, 0, 0)]


def test_doses_and_their_norepinephrine_equivalent(spark):
    doses = [(1, at(0), "norepinephrine", 0.3), (1, at(0.5), "norepinephrine", 0.2), (1, at(0.5), "norepinephrine", 0.1), (1, at(0.2), "vasopressin", 0.04), (1, at(2), "dopamine", 5.0)]
    doses = spark.createDataFrame(doses, "encounter_block bigint, admin_dttm timestamp, med_category string, med_dose_converted double")
    by_hour = hourly.hourly_doses(doses)
    found = {(r.recorded_hour, r.med_category): (r.dose_min, r.dose_max, r.dose_first, r.dose_last) for r in by_hour.collect()}
    assert found[10, "norepinephrine"] == (0.1, 0.3, 0.3, 0.1) and found[12, "norepinephrine"] == (0, 0, 0, 0)
    span = timeseries.event_span_grid(doses, "admin_dttm")
    last = {r.recorded_hour: r.ne_calc_last for r in hourly.pressor_equivalent(by_hour, span).collect()}
    assert last == pytest.approx({10: 0.1 + 0.04 * 2.5, 11: 0.1 + 0.04 * 2.5, 12: 0.05})


def test_panel_gaps_are_filled_by_column(spark):
    rows = [[1, DAY + dt.timedelta(days=i // 24), i % 24, i, i - 4, None, None, None, None, None, None] for i in range(30)]
    rows[0][5], rows[2][6], rows[2][7], rows[3][8], rows[3][9] = 2.0, 0.5, 1, 1, 80.0
    panel = spark.createDataFrame([tuple(r) for r in rows], f"{KEY}, time_from_vent int, time_from_vent_adjusted int, lactate double, ne_calc_last double, hourly_trach int, hourly_on_vent int, avg_map double, red_meds_flag int")
    found = hourly.impute_panel(panel).orderBy("time_from_vent").collect()
    assert [i for i, r in enumerate(found) if r.lactate == 2.0] == list(range(25))
    assert [i for i, r in enumerate(found) if r.ne_calc_last == 0.5] == list(range(2, 30))
    assert [i for i, r in enumerate(found) if r.last_ne_dose_last_6_hours == 0.5] == list(range(8, 30)) and found[0].last_ne_dose_last_6_hours == 0
    assert [i for i, r in enumerate(found) if r.hourly_trach == 1] == list(range(2, 30)) and found[0].hourly_trach == 0
    assert [i for i, r in enumerate(found) if r.hourly_on_vent == 1] == [3] and {r.avg_map for r in found} == {80.0} and {r.red_meds_flag for r in found} == {0}


def test_nearest_size_and_ward(spark):
    anchors = spark.createDataFrame([(1, at(0)), (2, at(0))], "encounter_block bigint, block_vent_start_dttm timestamp")
    vitals = [(1, at(-10), "weight_kg", 80.0), (1, at(0.1), "weight_kg", 90.0), (1, at(5), "height_cm", 180.0), (1, at(4), "height_cm", 175.0), (1, at(4), "height_cm", 170.0)]
    vitals = spark.createDataFrame(vitals, "encounter_block bigint, recorded_dttm timestamp, vital_category string, vital_value double")
    found = joins.nearest_baseline(vitals, anchors, ["weight_kg", "height_cm"]).orderBy("encounter_block").collect()
    assert [tuple(r) for r in found] == [(1, 80.0, 170.0), (2, None, None)]
    adt = [(1, 12, "h", at(2), None, "icu", "b"), (1, 11, "h", at(-2), None, "ward", "z"), (1, 11, "h", at(-2), None, "ward", "y"), (1, 10, "h", None, None, "icu", "a")]
    adt = spark.createDataFrame(adt, "encounter_block bigint, hospitalization_id bigint, hospital_id string, in_dttm timestamp, out_dttm timestamp, location_category string, location_name string")
    (r,) = joins.nearest_location(adt, anchors).collect()
    assert (r.hospitalization_id, r.location_name) == (11, "y")


def test_blocks_found_on_one_side_only(spark):
    a, b = (spark.createDataFrame([(i,) for i in ids], "encounter_block bigint") for ids in ([1, 1, 2], [2, 3]))
    assert {tuple(r) for r in cohort.key_differences(a, b).collect()} == {(1, "grid_only"), (3, "ventilation_only")}


def test_hours_of_a_small_table_of_spans_are_made_by_many_tasks(spark):
    spans = spark.createDataFrame([(b, at(0), at(2)) for b in range(40)], "encounter_block bigint, block_vent_start_dttm timestamp, block_last_vital_dttm timestamp")
    hours = timeseries.hourly_grid(spans.coalesce(1)).withColumn("task", F.spark_partition_id())
    assert hours.count() == 120
    assert hours.select("task").distinct().count() > 4
