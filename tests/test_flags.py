"""Every threshold of the mobilisation rules, on hours made up for the tests."""

from __future__ import annotations

import datetime as dt

from wardflow.operators import eligibility as el

#: An hour in which a patient is well and every rule can be evaluated.
WELL = {
    "encounter_block": 1, "recorded_date": dt.date(2022, 3, 2), "recorded_hour": 10, "time_from_vent_adjusted": 3,
    "hourly_trach": 0, "paralytics_flag": 0, "red_meds_flag": 0, "avg_map": 80.0, "max_sbp": 120.0, "min_heart_rate": 80.0, "max_heart_rate": 90.0,
    "min_respiratory_rate": 14.0, "max_respiratory_rate": 18.0, "min_spo2": 97.0, "lactate": 1.0, "min_fio2_set": 0.4, "min_peep_set": 5.0,
    "max_peep_set": 5.0, "ne_calc_last": 0.05, "last_ne_dose_last_6_hours": 0.05,
}
SCHEMA = ", ".join(f"{c} {'date' if c == 'recorded_date' else 'double' if isinstance(v, float) else 'int'}" for c, v in WELL.items())

#: Flag, changed measurements, expected value: both sides of each limit, and missing values.
CASES = [
    ("patel_map_flag", {"avg_map": 65.0}, 1), ("patel_map_flag", {"avg_map": 64.9}, 0), ("patel_map_flag", {"avg_map": 110.0}, 1),
    ("patel_map_flag", {"avg_map": 110.1}, 0), ("patel_map_flag", {"avg_map": None}, 0), ("patel_map_flag", {"avg_map": 65 - 1e-12}, 1),
    ("patel_sbp_flag", {"max_sbp": 200.0}, 1), ("patel_sbp_flag", {"max_sbp": 201.0}, 0), ("patel_sbp_flag", {"max_sbp": None}, 1),
    ("patel_pulse_flag", {"min_heart_rate": 40.0}, 1), ("patel_pulse_flag", {"min_heart_rate": 39.0}, 0), ("patel_pulse_flag", {"max_heart_rate": 130.0}, 1),
    ("patel_pulse_flag", {"max_heart_rate": 131.0}, 0), ("patel_pulse_flag", {"max_heart_rate": None}, 0),
    ("patel_resp_rate_flag", {"min_respiratory_rate": 5.0}, 1), ("patel_resp_rate_flag", {"min_respiratory_rate": 4.0}, 0),
    ("patel_resp_rate_flag", {"max_respiratory_rate": 40.0}, 1), ("patel_resp_rate_flag", {"max_respiratory_rate": 41.0}, 0),
    ("patel_resp_rate_flag", {"min_respiratory_rate": None}, 0),
    ("patel_spo2_flag", {"min_spo2": 88.0}, 1), ("patel_spo2_flag", {"min_spo2": 87.0}, 0), ("patel_spo2_flag", {"min_spo2": None}, 1),
    ("red_resp_spo2_flag", {"min_spo2": 89.0}, 1), ("red_resp_spo2_flag", {"min_spo2": 90.0}, 0), ("red_resp_spo2_flag", {"min_spo2": None}, 1),
    ("red_map_flag", {"avg_map": 64.9}, 1), ("red_map_flag", {"avg_map": 65.0}, 0), ("red_map_flag", {"avg_map": None}, 1),
    ("red_high_support_flag", {"ne_calc_last": 0.3}, 0), ("red_high_support_flag", {"ne_calc_last": 0.31}, 1), ("red_high_support_flag", {"ne_calc_last": None}, 0),
    ("red_hypertensive_flag", {"max_sbp": 201.0, "red_meds_flag": 1}, 1), ("red_hypertensive_flag", {"max_sbp": 200.0, "red_meds_flag": 1}, 0),
    ("red_hypertensive_flag", {"avg_map": 110.1, "red_meds_flag": 1}, 1), ("red_hypertensive_flag", {"avg_map": 110.0, "red_meds_flag": 1}, 0),
    ("red_hypertensive_flag", {"max_sbp": 201.0}, 0),
    ("red_pulse_high_flag", {"max_heart_rate": 151.0}, 1), ("red_pulse_high_flag", {"max_heart_rate": 150.0}, 0), ("red_pulse_high_flag", {"max_heart_rate": None}, 0),
    ("red_pulse_low_flag", {"min_heart_rate": 39.0}, 1), ("red_pulse_low_flag", {"min_heart_rate": 40.0}, 0), ("red_pulse_low_flag", {"min_heart_rate": None}, 1),
    ("yellow_resp_spo2_flag", {"min_spo2": 90.0}, 1), ("yellow_resp_spo2_flag", {"min_spo2": 89.0}, 0), ("yellow_resp_spo2_flag", {"min_spo2": None}, 1),
    ("yellow_fio2_flag", {"min_fio2_set": 0.6}, 0), ("yellow_fio2_flag", {"min_fio2_set": 0.61}, 1), ("yellow_fio2_flag", {"min_fio2_set": None}, 0),
    ("yellow_resp_rate_flag", {"max_respiratory_rate": 30.0}, 0), ("yellow_resp_rate_flag", {"max_respiratory_rate": 31.0}, 1),
    ("yellow_peep_flag", {"min_peep_set": 10.0}, 0), ("yellow_peep_flag", {"min_peep_set": 11.0}, 1), ("yellow_peep_flag", {"min_peep_set": None}, 0),
    ("yellow_map_flag", {"ne_calc_last": 0.1}, 1), ("yellow_map_flag", {"ne_calc_last": 0.3}, 1), ("yellow_map_flag", {"ne_calc_last": 0.09}, 0),
    ("yellow_map_flag", {"ne_calc_last": 0.31}, 0), ("yellow_map_flag", {"ne_calc_last": 0.2, "avg_map": 64.0}, 0), ("yellow_map_flag", {"ne_calc_last": None}, 0),
    ("yellow_pulse_flag", {"min_heart_rate": 120.0}, 1), ("yellow_pulse_flag", {"min_heart_rate": 119.0}, 0), ("yellow_pulse_flag", {"min_heart_rate": 150.0}, 1),
    ("yellow_pulse_flag", {"min_heart_rate": 151.0}, 0), ("yellow_lactate_flag", {"lactate": 4.0}, 0), ("yellow_lactate_flag", {"lactate": 4.1}, 1),
    ("green_resp_spo2_flag", {"min_spo2": 90.0}, 1), ("green_resp_spo2_flag", {"min_spo2": 89.0}, 0), ("green_resp_spo2_flag", {"min_spo2": None}, 1),
    ("green_resp_rate_flag", {"max_respiratory_rate": 30.0}, 1), ("green_resp_rate_flag", {"max_respiratory_rate": 31.0}, 0),
    ("green_fio2_flag", {"min_fio2_set": 0.6}, 1), ("green_fio2_flag", {"min_fio2_set": 0.61}, 0), ("green_fio2_flag", {"min_fio2_set": None}, 1),
    ("green_peep_flag", {"min_peep_set": 10.0}, 1), ("green_peep_flag", {"min_peep_set": 11.0}, 0), ("green_peep_flag", {"min_peep_set": None}, 1),
    ("green_map_flag", {"ne_calc_last": 0.09}, 1), ("green_map_flag", {"ne_calc_last": 0.1}, 0), ("green_map_flag", {"avg_map": 64.0}, 0),
    ("green_map_flag", {"avg_map": 64.0, "ne_calc_last": None}, 1), ("green_pulse_flag", {"min_heart_rate": 119.0}, 1), ("green_pulse_flag", {"min_heart_rate": 120.0}, 0),
    ("green_lactate_flag", {"lactate": 4.0}, 0), ("green_lactate_flag", {"lactate": 3.9}, 1), ("green_lactate_flag", {"lactate": None}, 1),
    ("green_hr_flag", {"min_heart_rate": 40.0}, 0), ("green_hr_flag", {"min_heart_rate": 41.0}, 1), ("green_hr_flag", {"min_heart_rate": None}, 1),
    ("team_fio2_flag", {"min_fio2_set": 0.6}, 1), ("team_fio2_flag", {"min_fio2_set": 0.61}, 0), ("team_peep_flag", {"max_peep_set": 16.0}, 1),
    ("team_peep_flag", {"max_peep_set": 17.0}, 0), ("team_resp_rate_flag", {"max_respiratory_rate": 45.0}, 1), ("team_resp_rate_flag", {"max_respiratory_rate": 46.0}, 0),
    ("team_pulse_flag", {"max_heart_rate": 150.0}, 1), ("team_pulse_flag", {"max_heart_rate": 151.0}, 0), ("team_lactate_flag", {"lactate": 4.0}, 1),
    ("team_lactate_flag", {"lactate": 4.1}, 0),
    # A well patient is eligible only while the gates are open.
    ("patel_flag", {}, 1), ("team_flag", {}, 1), ("all_green_no_red", {}, 1), ("green_resp_flag", {}, 1), ("green_cardio_flag", {}, 1),
    ("patel_flag", {"hourly_trach": 1}, 0), ("patel_flag", {"paralytics_flag": 1}, 0), ("patel_flag", {"time_from_vent_adjusted": -1}, 0),
    ("patel_flag", {"recorded_hour": 8}, 1), ("patel_flag", {"recorded_hour": 7}, 0), ("patel_flag", {"recorded_hour": 16}, 1), ("patel_flag", {"recorded_hour": 17}, 0),
    ("patel_flag_all_hours", {"recorded_hour": 17}, 1), ("patel_flag_weekday", {}, 1), ("patel_flag_weekday", {"recorded_date": dt.date(2022, 3, 5)}, 0),
    ("patel_resp_flag", {"avg_map": None}, 1), ("patel_cardio_flag", {"avg_map": None}, 0), ("patel_resp_flag", {"min_spo2": 87.0}, 0),
    ("green_resp_flag", {"lactate": 5.0}, 1), ("green_cardio_flag", {"lactate": 5.0}, 0), ("green_resp_flag", {"min_peep_set": 11.0}, 0),
]


def test_each_flag_on_both_sides_of_its_limits(spark):
    rows = [tuple((WELL | changed | {"encounter_block": i}).values()) for i, (_, changed, _) in enumerate(CASES)]
    found = {r.encounter_block: r for r in el.flag_panel(spark.createDataFrame(rows, SCHEMA)).collect()}
    wrong = [(flag, changed, found[i][flag]) for i, (flag, changed, expected) in enumerate(CASES) if found[i][flag] != expected]
    assert not wrong


def test_an_hour_without_measurements_is_not_eligible(spark):
    kept = {"encounter_block", "recorded_date", "recorded_hour", "time_from_vent_adjusted", "hourly_trach", "paralytics_flag", "red_meds_flag"}
    row = tuple(v if c in kept else None for c, v in WELL.items())
    (r,) = el.flag_panel(spark.createDataFrame([row], SCHEMA)).collect()
    assert (r.patel_flag, r.any_red, r.all_green_no_red) == (0, 1, 0)


def test_flags_are_stored_as_bits_and_read_back_unchanged(spark):
    hours = [tuple((WELL | {"encounter_block": i} | changed).values()) for i, (_, changed, _) in enumerate(CASES)]
    flagged = el.flag_panel(spark.createDataFrame(hours, SCHEMA))
    packed = el.pack_flags(flagged)
    assert len(packed.columns) == len(WELL) + 2
    read = el.unpack_flags(packed)
    assert read.dtypes == flagged.dtypes
    assert read.orderBy("encounter_block").collect() == flagged.orderBy("encounter_block").collect()
