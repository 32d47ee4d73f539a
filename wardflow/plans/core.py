"""Queries over the cleaning, cohort, respiratory and hourly-panel operators.

Every function takes ``(spark, tables_path)`` and returns a lazy DataFrame
with the documented columns.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.timecols import SITE_TZ
from ..operators import clean, cohort, hourly, joins, quarantine, respiratory, severity, timeseries
from ..sources.tables import read_table
from .study import ID, KEY, study

PANEL_KEY = joins.PANEL_KEY

# Reference SQL (DuckDB dialect, tables as views by name) for queries whose
# result plain SQL states exactly; tests compare each query with its statement.

VITALS_SUBSET_SQL = """
SELECT hospitalization_id, recorded_dttm, vital_category, vital_value
FROM vitals WHERE vital_category IN ('heart_rate', 'map', 'spo2')
"""

BOUNDED_VITALS_SQL = """
SELECT hospitalization_id, recorded_dttm, vital_category,
       CASE WHEN vital_value BETWEEN b.lo AND b.hi THEN vital_value END AS vital_value
FROM vitals v JOIN (VALUES ('height_cm', 76.0, 255.0), ('weight_kg', 20.0, 1100.0), ('spo2', 60.0, 100.0),
                           ('map', 0.0, 150.0), ('dbp', 0.0, 200.0), ('sbp', 0.0, 300.0),
                           ('heart_rate', 0.0, 300.0), ('respiratory_rate', 0.0, 60.0)) b(cat, lo, hi)
  ON v.vital_category = b.cat
"""

SITE_LOCAL_VITALS_SQL = """
SELECT hospitalization_id, recorded_dttm, timezone('US/Central', recorded_dttm) AS recorded_local,
       CAST(timezone('US/Central', recorded_dttm) AS DATE) AS recorded_date,
       CAST(hour(timezone('US/Central', recorded_dttm)) AS INTEGER) AS recorded_hour,
       isodow(timezone('US/Central', recorded_dttm)) <= 5 AS is_weekday, vital_category, vital_value
FROM vitals
"""

ADULT_ADMISSIONS_SQL = """
SELECT DISTINCT patient_id, hospitalization_id, admission_dttm, discharge_dttm, age_at_admission, discharge_category
FROM hospitalization
WHERE age_at_admission >= 18
  AND timezone('US/Central', admission_dttm) >= TIMESTAMP '2018-01-01 00:00:00'
  AND timezone('US/Central', admission_dttm) <= TIMESTAMP '2024-12-31 00:00:00'
"""

STITCHED_STAYS_SQL = """
WITH h AS (SELECT DISTINCT * FROM hospitalization),
o AS (SELECT *, lag(discharge_dttm) OVER (PARTITION BY patient_id ORDER BY admission_dttm, hospitalization_id) AS prev_dis FROM h),
s AS (SELECT *, CASE WHEN patient_id IS NOT NULL AND prev_dis IS NOT NULL AND admission_dttm IS NOT NULL
                      AND admission_dttm - prev_dis < INTERVAL 6 HOUR THEN 0 ELSE 1 END AS is_start FROM o),
c AS (SELECT *, sum(is_start) OVER (PARTITION BY patient_id ORDER BY admission_dttm, hospitalization_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS chain FROM s)
SELECT patient_id, hospitalization_id,
       first_value(hospitalization_id) OVER (PARTITION BY patient_id, chain ORDER BY admission_dttm, hospitalization_id) AS encounter_block
FROM c
"""

PARALYTIC_RUNS_SQL = """
WITH t AS (SELECT DISTINCT hospitalization_id, med_category, admin_dttm FROM medication_admin_continuous
           WHERE med_category IN ('cisatracurium', 'vecuronium') AND admin_dttm IS NOT NULL),
g AS (SELECT *, CASE WHEN admin_dttm - lag(admin_dttm) OVER w <= INTERVAL 1 HOUR THEN 0 ELSE 1 END AS is_new FROM t
      WINDOW w AS (PARTITION BY hospitalization_id, med_category ORDER BY admin_dttm)),
r AS (SELECT *, sum(is_new) OVER (PARTITION BY hospitalization_id, med_category ORDER BY admin_dttm
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM g),
s AS (SELECT hospitalization_id, med_category, min(admin_dttm) AS run_start, max(admin_dttm) AS run_end,
             epoch_us(max(admin_dttm) - min(admin_dttm)) / 3600e6 AS run_hours
      FROM r GROUP BY hospitalization_id, med_category, run)
SELECT *, max(run_hours) OVER (PARTITION BY hospitalization_id, med_category) AS longest_run_hours FROM s
"""


def load_source_tables(spark: SparkSession, path: str) -> DataFrame:
    """Vitals rows of heart rate, MAP and SpO2 (exact labels), all columns, no limit."""
    return read_table(spark, path, "vitals", filters={"vital_category": ["heart_rate", "map", "spo2"]})


def normalize_types(spark: SparkSession, path: str) -> DataFrame:
    """The respiratory log with text ids, lower-case labels and clean doubles."""
    return clean.normalize_types(read_table(spark, path, "respiratory_support"), ids_as_text=True)


def site_local_time(spark: SparkSession, path: str) -> DataFrame:
    """Vitals with site-local wall time, date, hour and weekday flag."""
    v = clean.to_site_time(read_table(spark, path, "vitals"), "recorded_dttm", SITE_TZ)
    return v.select(
        "hospitalization_id", "recorded_dttm", "recorded_local", "recorded_date", "recorded_hour", "is_weekday",
        "vital_category", "vital_value",
    )


def dedupe_by_key(spark: SparkSession, path: str) -> DataFrame:
    """Ward movements, one whole row per (stay, hospital, entry time)."""
    return study(spark, path).adt


def null_outliers(spark: SparkSession, path: str) -> DataFrame:
    """Respiratory settings of ventilated stays with out-of-bounds values blanked."""
    s = study(spark, path)
    df = clean.null_outliers(respiratory.prepare(s.resp_vent_raw.withColumn("device_as_charted", F.col("device_category"))))
    return df.select(ID, "recorded_dttm", F.col("device_as_charted").alias("device_category"), "fio2_set", "lpm_set", "resp_rate_set", "peep_set", "resp_rate_obs")


def bound_vitals(spark: SparkSession, path: str) -> DataFrame:
    """All vitals of the eight bounded categories with out-of-range values blanked."""
    return clean.bound_by_category(read_table(spark, path, "vitals"), rules.VITAL_BOUNDS)


def rescale_fio2(spark: SparkSession, path: str) -> DataFrame:
    """Respiratory rows of ventilated stays with percent FiO2 made a fraction."""
    s = study(spark, path)
    df = clean.rescale_fio2(clean.normalize_types(s.resp_vent_raw, lower=()))
    return df.select(ID, "recorded_dttm", "device_category", "fio2_set")


def impute_fio2_from_flow(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the repaired log whose FiO2 was imputed from the cannula flow, per flow."""
    return clean.imputed_fio2_counts(study(spark, path).respiratory_log).select(
        "lpm_set", "imputed_fio2", F.col("n_rows").cast("long")
    )


def _raw_support_rows(spark: SparkSession, path: str) -> DataFrame:
    return clean.rescale_fio2(clean.normalize_types(read_table(spark, path, "respiratory_support")))


def classify_device(spark: SparkSession, path: str) -> DataFrame:
    """Raw respiratory rows with the inferred device class for scoring."""
    df = clean.classify_device(_raw_support_rows(spark, path))
    return df.select(ID, "recorded_dttm", "device_category", "mode_category", "fio2_set", "lpm_set", "device_class")


def complete_fio2(spark: SparkSession, path: str) -> DataFrame:
    """Raw respiratory rows with FiO2 completed for scoring."""
    df = clean.complete_fio2(clean.null_outliers(clean.classify_device(_raw_support_rows(spark, path))))
    return df.select(ID, "recorded_dttm", "device_class", "fio2_set", "lpm_set", "fio2_full")


def recode_race(spark: SparkSession, path: str) -> DataFrame:
    """One row per patient with the recoded race group."""
    return clean.recode_race(study(spark, path).patients).select("patient_id", "race_category", "race_group")


def stitch_stays(spark: SparkSession, path: str) -> DataFrame:
    """Every stay with its encounter block."""
    return timeseries.stitch_stays(read_table(spark, path, "hospitalization")).select("patient_id", ID, KEY)


def summarize_blocks(spark: SparkSession, path: str) -> DataFrame:
    """One summary row per block of adult in-window stays."""
    return study(spark, path).blocks.select(
        KEY, "patient_id", "admission_dttm", "discharge_dttm", "discharge_category", "hospital_id", "age_at_admission",
        "hospitalization_ids",
    )


def adult_admissions(spark: SparkSession, path: str) -> DataFrame:
    """Adult stays admitted inside the study window."""
    return study(spark, path).adult_stays.select(
        "patient_id", ID, "admission_dttm", "discharge_dttm", "age_at_admission", "discharge_category"
    )


def ventilated_stays(spark: SparkSession, path: str) -> DataFrame:
    """Cohort stays with a charted IMV device, with their block."""
    return study(spark, path).vent_stays.select(ID, KEY)


def ventilation_spans(spark: SparkSession, path: str) -> DataFrame:
    """Per block: first and last IMV time and first and last vital time."""
    return study(spark, path).spans.select(
        KEY, "block_vent_start_dttm", "block_vent_end_dttm", "block_first_vital_dttm", "block_last_vital_dttm"
    )


def block_outcomes(spark: SparkSession, path: str) -> DataFrame:
    """Death flag and final outcome time per block."""
    return study(spark, path).outcomes


def modal_device_labels(spark: SparkSession, path: str) -> DataFrame:
    """Fallback device and mode names from the ventilated stays' log."""
    s = study(spark, path)
    return respiratory.modal_labels(respiratory.prepare(s.resp_vent_raw)).select("label", "value", F.col("n_rows").cast("long"))


def infer_missing_device(spark: SparkSession, path: str) -> DataFrame:
    """Respiratory rows after the four device-inference passes."""
    return study(spark, path).inferred_log.select(ID, "recorded_dttm", "device_name", "device_category", "mode_name", "mode_category")


def resolve_device_collisions(spark: SparkSession, path: str) -> DataFrame:
    """Rows after dropping NIPPV and device-less duplicates at shared timestamps."""
    return respiratory.resolve_collisions(study(spark, path).inferred_log).select(
        ID, "recorded_dttm", "device_category", "device_name", "mode_category"
    )


def drop_respiratory_artifacts(spark: SparkSession, path: str) -> DataFrame:
    """One charted row per (stay, time) after artifact removal."""
    return study(spark, path).cleaned_log.select(
        ID, "recorded_dttm", "device_category", "device_name", "mode_category", "mode_name", "tracheostomy", "fio2_set", "peep_set"
    )


def respiratory_hour_markers(spark: SparkSession, path: str) -> DataFrame:
    """Cleaned rows plus hourly marker rows."""
    s = study(spark, path)
    return respiratory.add_hour_markers(s.cleaned_log, s.resp_vent_raw).select(ID, "recorded_dttm", "is_scaffold", "device_category")


def respiratory_episodes(spark: SparkSession, path: str) -> DataFrame:
    """Filled labels and the four nested episode ids."""
    return study(spark, path).episodes_log.select(
        ID, "recorded_dttm", "is_scaffold", "device_category", "device_name", "mode_category", "mode_name",
        "device_cat_id", "device_id", "mode_cat_id", "mode_name_id",
    )


def respiratory_setting_rules(spark: SparkSession, path: str) -> DataFrame:
    """Episodes with the room-air and tidal-volume rules applied."""
    return respiratory.apply_setting_rules(study(spark, path).episodes_log).select(
        ID, "recorded_dttm", "is_scaffold", "device_category", "mode_category", "fio2_set", "tidal_volume_set"
    )


def fill_respiratory_settings(spark: SparkSession, path: str) -> DataFrame:
    """Settings filled inside the finest episodes; tracheostomy carried forward."""
    df = respiratory.fill_settings(respiratory.apply_setting_rules(study(spark, path).episodes_log))
    return df.select(ID, "recorded_dttm", "is_scaffold", "device_category", "mode_category", "tracheostomy", *respiratory.FILL_SETTINGS)


def repair_respiratory_log(spark: SparkSession, path: str) -> DataFrame:
    """The repaired respiratory state log of the ventilated stays (a stage table)."""
    return study(spark, path).respiratory_log.select(
        ID, KEY, "recorded_dttm", "is_scaffold", "device_category", "mode_category", "tracheostomy", "on_vent",
        "fio2_set", "lpm_set", "peep_set", "resp_rate_obs",
    )


def hourly_ventilation(spark: SparkSession, path: str) -> DataFrame:
    """Per block-hour setting ranges and tracheostomy / on-vent flags."""
    return study(spark, path).hourly_ventilation


def hourly_grid(spark: SparkSession, path: str) -> DataFrame:
    """Per block, local hours from the anchor to the last vital with the clock."""
    return study(spark, path).grid


def exclude_short_ventilation(spark: SparkSession, path: str) -> DataFrame:
    """Blocks with fewer than four ventilated hours in the first 72 clock hours."""
    return study(spark, path).short_vent.select(KEY, F.col("vent_hours").cast("long"))


def exclude_tracheostomy(spark: SparkSession, path: str) -> DataFrame:
    """Blocks on a tracheostomy at the first clock hour."""
    return study(spark, path).trach_start


def grid_coverage_diff(spark: SparkSession, path: str) -> DataFrame:
    """Blocks in the grid without ventilation hours, and the reverse."""
    s = study(spark, path)
    vent = s.hourly_ventilation.join(s.spans.select(KEY), KEY, "left_semi")
    return cohort.key_differences(s.grid, vent)


def extend_panel(spark: SparkSession, path: str) -> DataFrame:
    """The grid extended with the norepinephrine-equivalent hours."""
    s = study(spark, path)
    out = joins.extend_panel(s.grid, s.ne_hourly.select(*PANEL_KEY, "ne_calc_last"))
    return out.select(*PANEL_KEY, "time_from_vent", "time_from_vent_adjusted", "ne_calc_last")


def event_span_grid(spark: SparkSession, path: str) -> DataFrame:
    """Per block, every local hour from the first to the last vasopressor dose."""
    return study(spark, path).dose_span_grid


def derive_map(spark: SparkSession, path: str) -> DataFrame:
    """Bounded cohort vitals with MAP derived from same-instant SBP and DBP."""
    return study(spark, path).derived_vitals.select(KEY, ID, "recorded_dttm", "vital_category", "vital_value")


def hourly_vitals(spark: SparkSession, path: str) -> DataFrame:
    """Per grid hour, min, max and mean of eight vitals."""
    s = study(spark, path)
    return s.grid.select(*PANEL_KEY).join(s.hourly_vitals, PANEL_KEY, "left")


def convert_pressor_doses(spark: SparkSession, path: str) -> DataFrame:
    """Rate-based vasopressor doses converted to standard units and bounded."""
    return study(spark, path).pressor_doses


def hourly_doses(spark: SparkSession, path: str) -> DataFrame:
    """Per block-hour and vasopressor: min, max, first and last dose."""
    return study(spark, path).hourly_doses


def norepinephrine_equivalent(spark: SparkSession, path: str) -> DataFrame:
    """Per block-hour norepinephrine-equivalent dose, carried between doses."""
    return study(spark, path).ne_hourly


def hourly_drug_flags(spark: SparkSession, path: str) -> DataFrame:
    """Per block-hour antihypertensive and paralytic infusion flags."""
    s = study(spark, path)
    df = hourly.hourly_drug_flags(s.meds_cohort, rules.ANTIHYPERTENSIVES + rules.PARALYTICS, None, s.tz)
    return df.withColumns(
        {
            "red_meds_flag": F.greatest(*[F.col(f"{d}_flag") for d in rules.ANTIHYPERTENSIVES]),
            "paralytics_flag": F.greatest(*[F.col(f"{d}_flag") for d in rules.PARALYTICS]),
        }
    )


def hourly_lactate(spark: SparkSession, path: str) -> DataFrame:
    """Per block-hour the lactate nearest the ventilation anchor."""
    return study(spark, path).lactate_hourly


def baseline_body_size(spark: SparkSession, path: str) -> DataFrame:
    """Per block, weight and height nearest the anchor and the BMI."""
    return study(spark, path).body_size.select(KEY, "weight_kg", "height_cm", "bmi")


def nearest_ward(spark: SparkSession, path: str) -> DataFrame:
    """Per block, the ward movement entered closest to the anchor."""
    s = study(spark, path)
    adt = joins.attach_blocks(s.adt, s.vent_stays)
    return joins.nearest_location(adt, s.spans)


def events_in_window(spark: SparkSession, path: str) -> DataFrame:
    """Dialysis rows inside each block's scoring window with a 72-hour look-back."""
    s = study(spark, path)
    if s.dialysis is None:
        return spark.createDataFrame([], f"{KEY} bigint, {ID} bigint, recorded_dttm timestamp, start_dttm timestamp, stop_dttm timestamp")
    return joins.events_in_window(s.dialysis, s.windows, "recorded_dttm", 72.0).select(KEY, ID, "recorded_dttm", "start_dttm", "stop_dttm")


def infusion_runs(spark: SparkSession, path: str) -> DataFrame:
    """Continuous paralytic runs per stay and drug."""
    meds = read_table(spark, path, "medication_admin_continuous")
    return timeseries.infusion_runs(meds, rules.RUN_PARALYTICS).select(
        ID, "med_category", "run_start", "run_end", "run_hours", "longest_run_hours"
    )


def exclude_long_paralysis(spark: SparkSession, path: str) -> DataFrame:
    """Older rule: ventilated stays with a paralytic run of four hours or more."""
    s = study(spark, path)
    runs = timeseries.infusion_runs(s.table("medication_admin_continuous"), rules.RUN_PARALYTICS)
    return cohort.long_paralysis(runs, s.vent_stays)


def hourly_panel(spark: SparkSession, path: str) -> DataFrame:
    """The raw hourly panel of retained blocks (a stage table)."""
    return study(spark, path).panel


def impute_panel(spark: SparkSession, path: str) -> DataFrame:
    """The hourly panel after gap filling."""
    return study(spark, path).imputed


def ne_six_hour_lookback(spark: SparkSession, path: str) -> DataFrame:
    """Per panel row, the equivalent dose six rows earlier."""
    return study(spark, path).imputed.select(KEY, "time_from_vent", "ne_calc_last", "last_ne_dose_last_6_hours")


def worst_labs(spark: SparkSession, path: str) -> DataFrame:
    s = study(spark, path)
    return severity.worst_labs(s.scoring_tables["labs"], s.windows)


def worst_vitals(spark: SparkSession, path: str) -> DataFrame:
    s = study(spark, path)
    return severity.worst_vitals(s.vitals_cohort, s.windows)


def worst_gcs(spark: SparkSession, path: str) -> DataFrame:
    s = study(spark, path)
    return severity.worst_gcs(s.scoring_tables["patient_assessments"], s.windows)


def peak_pressors(spark: SparkSession, path: str) -> DataFrame:
    s = study(spark, path)
    return severity.peak_pressors(s.scoring_tables["medication_admin_continuous"], s.vitals_cohort, s.windows)


def peak_support(spark: SparkSession, path: str) -> DataFrame:
    s = study(spark, path)
    return severity.peak_support(s.scoring_tables["respiratory_support"], s.windows)


def organ_scores(spark: SparkSession, path: str) -> DataFrame:
    return study(spark, path).organ_scores.select(KEY, "p_f", "p_f_imputed", "s_f", *severity.SCORES)


def sofa_total(spark: SparkSession, path: str) -> DataFrame:
    return study(spark, path).sofa.select(KEY, *severity.SCORES, "sofa_total")


def daily_organ_scores(spark: SparkSession, path: str) -> DataFrame:
    """Organ failure scores for every day on the ventilator, each scored as :func:`sofa_total` scores the first."""
    s = study(spark, path)
    days = severity.scoring_days(s.spans)
    scores = severity.organ_scores(severity.worst_values(s.scoring_tables, days))
    return severity.sofa_total(scores, s.dialysis, days).select(KEY, "day", *severity.SCORES, "sofa_total")


CLINICAL_TIMES = {
    "vitals": ["recorded_dttm"], "labs": ["lab_order_dttm", "lab_result_dttm"], "medication_admin_continuous": ["admin_dttm"],
    "respiratory_support": ["recorded_dttm"], "patient_assessments": ["recorded_dttm"], "crrt_therapy": ["recorded_dttm"],
}


def quarantine_stray_times(spark: SparkSession, path: str) -> DataFrame:
    """Clinical rows dated far outside their stay, per table, stay and reason.

    Each table is written once in parts by ``reason``: the part ``kept`` holds the rows to
    go on with, the others those set aside.
    """
    s = study(spark, path)
    limits, parts = quarantine.stay_limits(s.table("hospitalization")), []
    for name, times in CLINICAL_TIMES.items():
        if name == "crrt_therapy" and not s.has_dialysis:
            continue
        folder = os.path.join(s.outputs, "checked", name)
        rows = quarantine.label_stray_rows(s.table(name), limits, times)
        rows.write.mode("overwrite").partitionBy("reason").parquet(folder)
        checked = spark.read.schema(rows.schema).parquet(folder)
        parts.append(quarantine.stray_summary(checked, times).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)
