"""Queries over the flagged panel, the event table and the descriptive tables.

Every function takes ``(spark, tables_path)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import rules
from ..operators import clean, eligibility as el, failures as fa, hourly, joins, pooling, predictors, profile, reports, severity, survival
from ..operators.severity import SCORES
from ..operators.joins import PANEL_KEY
from ..sources.stages import export_csv, export_json
from .study import ID, KEY, Study, study

DISPLAY_FLAGS = {"Patel": "patel_flag", "TEAM": "team_flag", "Yellow": "any_yellow_or_green_no_red", "Green": "all_green"}
ALL_HOURS = {
    "Patel": "patel_flag_all_hours", "TEAM": "team_flag_all_hours",
    "Yellow": "any_yellow_or_green_no_red_all_hours", "Green": "all_green_no_red_all_hours",
}
# Reference SQL (DuckDB dialect) for the unit audit; tests compare the query with it.
UNIT_VALIDITY_SQL = """
WITH ok(med_category, med_dose_unit) AS (VALUES
  ('norepinephrine', 'mcg/kg/min'), ('norepinephrine', 'mcg/kg/hr'), ('norepinephrine', 'mg/kg/hr'), ('norepinephrine', 'mcg/min'), ('norepinephrine', 'mg/hr'),
  ('epinephrine', 'mcg/kg/min'), ('epinephrine', 'mcg/kg/hr'), ('epinephrine', 'mg/kg/hr'), ('epinephrine', 'mcg/min'), ('epinephrine', 'mg/hr'),
  ('phenylephrine', 'mcg/kg/min'), ('phenylephrine', 'mcg/kg/hr'), ('phenylephrine', 'mg/kg/hr'), ('phenylephrine', 'mcg/min'), ('phenylephrine', 'mg/hr'),
  ('dopamine', 'mcg/kg/min'), ('dopamine', 'mcg/kg/hr'), ('dopamine', 'mg/kg/hr'), ('dopamine', 'mcg/min'), ('dopamine', 'mg/hr'),
  ('dobutamine', 'mcg/kg/min'), ('dobutamine', 'mcg/kg/hr'), ('dobutamine', 'mg/kg/hr'), ('dobutamine', 'mcg/min'), ('dobutamine', 'mg/hr'),
  ('metaraminol', 'mg/hr'), ('metaraminol', 'mcg/min'),
  ('angiotensin', 'ng/kg/min'), ('angiotensin', 'ng/kg/hr'),
  ('vasopressin', 'units/min'), ('vasopressin', 'units/hr'), ('vasopressin', 'milliunits/min'), ('vasopressin', 'milliunits/hr'),
  ('vasopressin', 'milli-units/kg/hr'), ('vasopressin', 'milli-units/min'), ('vasopressin', 'milli-units/hr'),
  ('vasopressin', 'milli-units/kg/h'), ('vasopressin', 'milliunits/kg/h'), ('vasopressin', 'milli-units/kg/min'),
  ('vasopressin', 'milliunits/kg/min'))
SELECT m.med_category, m.med_dose_unit, count(*) AS n_rows,
       CASE WHEN bool_or(ok.med_category IS NOT NULL) THEN 'Valid'
            WHEN m.med_category IN (SELECT med_category FROM ok) THEN 'Not an acceptable unit'
            ELSE 'Not a vasoactive' END AS unit_validity
FROM medication_admin_continuous m
LEFT JOIN ok ON ok.med_category = m.med_category AND ok.med_dose_unit = m.med_dose_unit
WHERE m.med_category IS NOT NULL AND m.med_dose_unit IS NOT NULL
GROUP BY m.med_category, m.med_dose_unit
"""

CONSENSUS_REPORTED = [c for c in el.CONSENSUS_OUT if c not in ("all_green_no_red_yellow", "yellow_all_green", "all_yellow_no_red_green", "any_yellow_no_red_green")]


def _flagged(spark: SparkSession, path: str) -> DataFrame:
    return study(spark, path).flagged


def _exported(s: Study, name: str, build) -> DataFrame:
    """A report kept as a stage table and exported as CSV tagged with the site's name."""
    report = s.stages.get_or_write(f"report_{name}", build)
    export_csv(report, os.path.join(s.outputs, "reports", name), s.site)
    return report


# ----------------------------------------------------------------------------- flags


def eligibility_gates(spark: SparkSession, path: str) -> DataFrame:
    return _flagged(spark, path).select(*PANEL_KEY, "time_from_vent", *el.GATES)


def patel_flags(spark: SparkSession, path: str) -> DataFrame:
    return _flagged(spark, path).select(*PANEL_KEY, *el.PATEL_OUT)


def team_flags(spark: SparkSession, path: str) -> DataFrame:
    return _flagged(spark, path).select(*PANEL_KEY, *el.TEAM_OUT)


def red_flags(spark: SparkSession, path: str) -> DataFrame:
    return _flagged(spark, path).select(*PANEL_KEY, *el.RED)


def yellow_flags(spark: SparkSession, path: str) -> DataFrame:
    return _flagged(spark, path).select(*PANEL_KEY, *el.YELLOW)


def green_flags(spark: SparkSession, path: str) -> DataFrame:
    return _flagged(spark, path).select(*PANEL_KEY, *el.GREEN_OUT)


def consensus_flags(spark: SparkSession, path: str) -> DataFrame:
    return _flagged(spark, path).select(*PANEL_KEY, *CONSENSUS_REPORTED)


# ----------------------------------------------------------------------------- eligibility reports


def eligibility_summary(spark: SparkSession, path: str) -> DataFrame:
    crit = {c: (ALL_HOURS[c], fa.NEVER_FLAGS[c]) for c in ALL_HOURS}
    return reports.eligibility_summary(_flagged(spark, path), crit, {"72h": 72, "all": None})


def daily_trend(spark: SparkSession, path: str) -> DataFrame:
    return reports.daily_trend(_flagged(spark, path), DISPLAY_FLAGS)


def eligible_fraction_ecdf(spark: SparkSession, path: str) -> DataFrame:
    return reports.eligible_fraction_ecdf(_flagged(spark, path), ALL_HOURS)


def hour_of_day_profile(spark: SparkSession, path: str) -> DataFrame:
    flags = ["patel_flag_all_hours", "team_flag_all_hours", "any_yellow_or_green_no_red_all_hours", "all_green_all_hours", "all_green_no_red_all_hours"]
    return reports.hour_of_day_profile(_flagged(spark, path), flags)


def mean_hours_by_day(spark: SparkSession, path: str) -> DataFrame:
    s = study(spark, path)
    return reports.mean_hours_by_day(s.flagged, s.spans, list(DISPLAY_FLAGS.values()), {"all": None, "72h": 72}, tz=s.tz)


def flag_totals(spark: SparkSession, path: str) -> DataFrame:
    flags = el.PATEL_OUT + el.TEAM_OUT + el.RED + el.YELLOW + el.GREEN_OUT + CONSENSUS_REPORTED
    return reports.flag_totals(_flagged(spark, path), flags)


def criteria_agreement(spark: SparkSession, path: str) -> DataFrame:
    return reports.criteria_agreement(_flagged(spark, path), list(DISPLAY_FLAGS.values()))


def criteria_discordance(spark: SparkSession, path: str) -> DataFrame:
    return reports.criteria_discordance(_flagged(spark, path), el.PATEL)


def first_hour_spectrum(spark: SparkSession, path: str) -> DataFrame:
    green = el.GREEN + ["green_resp_flag", "green_cardio_flag"]
    yellow = el.YELLOW + ["yellow_resp_flag", "yellow_cardio_flag"]
    return reports.first_hour_spectrum(_flagged(spark, path), green, yellow)


def weekday_sensitivity(spark: SparkSession, path: str) -> DataFrame:
    crit = {c: (f, f"{f}_weekday") for c, f in DISPLAY_FLAGS.items()}
    return reports.weekday_sensitivity(_flagged(spark, path), crit)


def organ_system_failures(spark: SparkSession, path: str) -> DataFrame:
    crit = {"Patel": ("patel_resp_flag", "patel_cardio_flag"), "TEAM": ("team_resp_flag", "team_cardio_flag"), "Green": ("green_resp_flag", "green_cardio_flag")}
    return reports.organ_system_failures(_flagged(spark, path), crit)


def block_digest(spark: SparkSession, path: str) -> DataFrame:
    s = study(spark, path)
    per = s.flagged.groupBy(KEY).agg(
        F.count("*").alias("n_hours"),
        *[F.min(F.when(F.col(f) == 1, F.col("time_from_vent"))).alias(c) for c, f in DISPLAY_FLAGS.items()],
    )
    stack = ", ".join(f"'{c}', '{f}', `{c}`" for c, f in DISPLAY_FLAGS.items())
    long = per.select(KEY, "n_hours", F.expr(f"stack({len(DISPLAY_FLAGS)}, {stack}) as (criterion, flag, first_eligible_hour)"))
    ev = s.events.select(F.col("flag"), KEY, "outcome")
    label = F.when(F.col("outcome") == 1, "eligible").when(F.col("outcome") == 2, "died").when(F.col("outcome") == 3, "discharged")
    return (
        long.join(ev, ["flag", KEY], "left")
        .join(s.blocks.select(KEY, "hospitalization_ids"), KEY, "left")
        .join(s.outcomes.select(KEY, "discharge_category"), KEY, "left")
        .join(s.spans.select(KEY, "block_first_vital_dttm", "block_last_vital_dttm"), KEY, "left")
        .select(
            KEY, "criterion", "hospitalization_ids", "discharge_category", "block_first_vital_dttm", "block_last_vital_dttm",
            F.col("n_hours").cast("long"), F.col("first_eligible_hour").isNotNull().cast("int").alias("ever_eligible"),
            F.col("first_eligible_hour").cast("int"), label.alias("outcome_label"),
        )
    )


# ----------------------------------------------------------------------------- failure attribution


def _never(spark, path):
    return fa.never_eligible(_flagged(spark, path))


def _discharged_first(spark: SparkSession, path: str, green_flag: str) -> DataFrame:
    flags = {"Patel": "patel_flag", "TEAM": "team_flag", "Yellow": "any_yellow_or_green_no_red", "Green": green_flag}
    ev = study(spark, path).events
    crit = F.create_map(*[x for c, f in flags.items() for x in (F.lit(f), F.lit(c))])
    return ev.where(F.col("flag").isin(list(flags.values())) & (F.col("outcome") == 3)).select(
        crit[F.col("flag")].alias("criterion"), KEY
    )


def component_failure_rates(spark: SparkSession, path: str) -> DataFrame:
    return fa.component_failure_rates(_flagged(spark, path), _never(spark, path)).drop("pos")


def ever_failed_share(spark: SparkSession, path: str) -> DataFrame:
    comps = {"Patel": el.PATEL, "TEAM": el.TEAM, "Yellow": el.YELLOW, "Green": el.GREEN}
    return fa.ever_failed_share(_flagged(spark, path), _discharged_first(spark, path, "all_green"), comps)


def failure_dispositions(spark: SparkSession, path: str) -> DataFrame:
    return fa.failure_dispositions(_discharged_first(spark, path, "all_green_no_red"), study(spark, path).outcomes)


def barrier_prevalence(spark: SparkSession, path: str) -> DataFrame:
    return fa.barrier_prevalence(_flagged(spark, path), _never(spark, path), list(fa.NEVER_FLAGS))


def business_hour_exposure(spark: SparkSession, path: str) -> DataFrame:
    return fa.business_hour_exposure(_flagged(spark, path), _never(spark, path), list(fa.NEVER_FLAGS))


def primary_blocker(spark: SparkSession, path: str) -> DataFrame:
    return fa.primary_blocker(_flagged(spark, path), _never(spark, path))


def primary_blocker_summary(spark: SparkSession, path: str) -> DataFrame:
    """How many never-eligible blocks have each component as their main barrier; also exported."""
    return _exported(study(spark, path), "primary_blocker_summary", lambda: fa.blocker_shares(primary_blocker(spark, path)))


def discharge_failure_analysis(spark: SparkSession, path: str) -> DataFrame:
    """Why blocks without a tracheostomy went home before they were eligible.

    Exports the ranked components and, for all blocks discharged first, their business
    hours, how many had a tracheostomy, and how many had no, some or only business hours.
    """
    s = study(spark, path)
    discharged = _discharged_first(spark, path, "all_green_no_red")
    trach = F.max(F.coalesce(F.col("hourly_trach"), F.lit(0)) == 1).alias("had_trach")
    hours = s.flagged.groupBy(KEY).agg(F.count("*").alias("n_hours"), F.count_if(F.col("recorded_hour").between(8, 16)).alias("business_hours"), trach)
    blocks = discharged.join(hours, KEY).withColumn("business_share", F.col("business_hours") / F.col("n_hours"))
    blocks = _exported(s, "discharged_business_hours", lambda: blocks)
    _exported(s, "discharged_tracheostomy", lambda: blocks.groupBy("criterion", "had_trach").agg(F.count("*").alias("n_blocks")))
    kind = F.when(F.col("business_share") == 0, "none").when(F.col("business_share") == 1, "only").otherwise("some")
    _exported(s, "discharged_exposure", lambda: blocks.groupBy("criterion", kind.alias("business_hours")).agg(F.count("*").alias("n_blocks")))
    population = blocks.where(~F.col("had_trach")).select("criterion", KEY)
    return _exported(s, "discharge_failure_analysis", lambda: fa.ranked_failures(s.flagged, population))


def failure_combinations(spark: SparkSession, path: str) -> DataFrame:
    return fa.failure_combinations(_flagged(spark, path), _never(spark, path))


def combination_concentration(spark: SparkSession, path: str) -> DataFrame:
    never = _never(spark, path)
    return fa.combination_concentration(fa.failure_combinations(_flagged(spark, path), never), never, list(fa.NEVER_FLAGS))


def failure_overview(spark: SparkSession, path: str) -> DataFrame:
    flagged, never = _flagged(spark, path), _never(spark, path)
    return fa.failure_overview(flagged, never, fa.component_failure_rates(flagged, never), list(fa.NEVER_FLAGS))


def explain_hours(spark: SparkSession, path: str) -> DataFrame:
    return fa.explain_hours(_flagged(spark, path))


def top_reasons(spark: SparkSession, path: str) -> DataFrame:
    return fa.top_reasons(_flagged(spark, path))


# ----------------------------------------------------------------------------- time to event


def competing_events(spark: SparkSession, path: str) -> DataFrame:
    return study(spark, path).events


def censor_at_horizon(spark: SparkSession, path: str) -> DataFrame:
    return survival.censor_at_horizon(study(spark, path).events, 72.0).select("flag", KEY, "time", "status")


def event_runs(events: DataFrame) -> DataFrame:
    """The three analysis runs stacked: all days unbounded, all days at 72 h, weekdays at 72 h."""
    business = events.where(F.col("flag").isin(survival.BUSINESS_FLAGS))
    weekday = events.where(F.col("flag").isin(survival.WEEKDAY_FLAGS))
    return (
        survival.uncensored(business).withColumn("run", F.lit("all"))
        .unionByName(survival.censor_at_horizon(business, 72.0).withColumn("run", F.lit("all_72h")))
        .unionByName(survival.censor_at_horizon(weekday, 72.0).withColumn("run", F.lit("weekday_72h")))
    )


def cumulative_incidence(spark: SparkSession, path: str) -> DataFrame:
    """Incidence curves of every run, kept as a stage table for the medians."""
    s = study(spark, path)
    return s.stages.get_or_write("incidence_curves", lambda: survival.cumulative_incidence(event_runs(s.events)))


def median_time_to_eligibility(spark: SparkSession, path: str) -> DataFrame:
    med = survival.median_time(cumulative_incidence(spark, path))
    med = med.withColumn("criterion", F.regexp_replace("flag", "_weekday$", ""))
    wide = med.groupBy("criterion").agg(
        *[F.max(F.when(F.col("run") == r, F.col("median_time"))).alias(f"median_{r}") for r in ("all", "all_72h", "weekday_72h")]
    )
    shift = F.col("median_weekday_72h") - F.col("median_all_72h")
    base = spark.createDataFrame([(f,) for f in survival.BUSINESS_FLAGS], "criterion string")
    return base.join(wide, "criterion", "left").select(
        "criterion", F.col("median_all").cast("double"), F.col("median_all_72h").cast("double"), F.col("median_weekday_72h").cast("double"),
        shift.cast("double").alias("shift_hours"),
        (F.lit(100.0) * shift / F.when(F.col("median_all_72h") != 0, F.col("median_all_72h"))).alias("pct_change"),
    )


def outcome_counts(spark: SparkSession, path: str) -> DataFrame:
    return survival.outcome_counts(study(spark, path).events)


REGRESSION_LEVELS = ["patel_flag", "team_flag", "any_yellow_or_green_no_red", "all_green_no_red"]


RUNS = ["all", "all_72h", "weekday_72h"]


def regression_rows(events: DataFrame) -> DataFrame:
    """Event rows of the compared criteria in each run, with the criterion as ``group``."""
    runs = event_runs(events).withColumn("group", F.regexp_replace("flag", "_weekday$", ""))
    return runs.where(F.col("group").isin(REGRESSION_LEVELS))


def regression_fits(events: DataFrame) -> list[tuple[str, dict]]:
    rows = regression_rows(events)
    return [(run, survival.fine_gray(rows.where(F.col("run") == run).select("group", "time", "status"), REGRESSION_LEVELS)) for run in RUNS]


def subhazard_regression(spark: SparkSession, path: str) -> DataFrame:
    fits = regression_fits(study(spark, path).events)
    rows = [(run, t["term"], t["coef"], t["se"], t["hazard_ratio"], fit["n"], fit["n_events"]) for run, fit in fits for t in fit["terms"]]
    return spark.createDataFrame(rows, "run string, term string, coef double, se double, hazard_ratio double, n bigint, n_events bigint")


#: Covariates of the predictor models as SQL; null where a trait is unknown.
PREDICTORS = {
    "age_10": "age_at_admission / 10",
    "female": "case lower(trim(sex_category)) when 'female' then 1 when 'male' then 0 end",
    "black": "if(race_group = 'Missing', null, int(race_group = 'Black'))",
    "other": "if(race_group = 'Missing', null, int(race_group = 'Other'))",
    "sofa_total": "sofa_total",
}


def eligibility_predictors(spark: SparkSession, path: str) -> DataFrame:
    """Which traits of patients go with becoming eligible sooner within 72 hours, per criterion.

    Death and discharge compete.  Blocks without one of the traits are left out.
    """
    traits = block_features(spark, path).select(KEY, *[F.expr(trait).cast("double").alias(name) for name, trait in PREDICTORS.items()]).dropna()
    flags = list(fa.NEVER_FLAGS.values())
    events = censor_at_horizon(spark, path).where(F.col("flag").isin(flags)).withColumnRenamed("flag", "criterion")
    return predictors.hazard_predictors(events.join(traits, KEY), "criterion", flags, list(PREDICTORS))


def pooled_hospital_hazards(spark: SparkSession, path: str) -> DataFrame:
    """The eligibility model fitted in each hospital alone, and its coefficients pooled.

    Each hospital's coefficients, covariance and counts are kept as JSON, one object per
    hospital and run; the pooled figures come from these files.
    """
    s = study(spark, path)
    hospitals = s.blocks.where(F.col("hospital_id").isNotNull()).select(KEY, "hospital_id")
    rows = regression_rows(s.events).join(hospitals, KEY)
    fits = pooling.site_fits(rows, REGRESSION_LEVELS, by=["hospital_id", "run"])
    folder = os.path.join(s.outputs, "hospital_fits")
    export_json(fits, folder, single_file=False)
    shared = spark.read.schema(fits.schema).json(folder)
    return pooling.pooled_effects(shared, "run", RUNS, REGRESSION_LEVELS[1:]).withColumnRenamed("n_sites", "n_hospitals")


def hospital_comparison(spark: SparkSession, path: str) -> DataFrame:
    """Blocks eligible within 72 hours per hospital and criterion, against the number expected
    from their severity on the first day."""
    s = study(spark, path)
    hospitals = s.blocks.where(F.col("hospital_id").isNotNull()).select(KEY, "hospital_id")
    blocks = s.retained.join(hospitals, KEY).join(s.sofa.select(KEY, "sofa_total"), KEY, "left")
    events = survival.censor_at_horizon(s.events.where(F.col("flag").isin(REGRESSION_LEVELS)), 72.0)
    return reports.compared_sites(events.join(blocks, KEY), "flag", "hospital_id", "sofa_total").withColumnRenamed("flag", "criterion")


# ----------------------------------------------------------------------------- profiling and descriptive tables


def distinct_counts(spark: SparkSession, path: str) -> DataFrame:
    return profile.distinct_counts(study(spark, path).stitched, {"n_patients": "patient_id", "n_stays": ID, "n_blocks": KEY})


def numeric_summary(spark: SparkSession, path: str) -> DataFrame:
    return profile.numeric_summary(study(spark, path).bounded_vitals, "vital_value", ["vital_category"])


def dose_summary(spark: SparkSession, path: str) -> DataFrame:
    return profile.dose_summary(study(spark, path).meds_cohort)


def pooled_hospital_summaries(spark: SparkSession, path: str) -> DataFrame:
    """Vitals and drug doses over all hospitals, from summaries that each hospital shares instead of rows."""
    s = study(spark, path)
    doses = s.meds_cohort.where(F.col("med_category").isin(rules.SUMMARY_DRUGS) & F.col("med_dose_unit").isNotNull())
    vitals = s.bounded_vitals.select(KEY, F.lit("vital").alias("source"), F.col("vital_category").alias("category"), F.lit("").alias("unit"), F.col("vital_value").alias("value"))
    doses = doses.select(KEY, F.lit("dose").alias("source"), F.col("med_category").alias("category"), F.col("med_dose_unit").alias("unit"), F.col("med_dose").alias("value"))
    hospitals = s.blocks.where(F.col("hospital_id").isNotNull()).select(KEY, "hospital_id")
    by = ["source", "category", "unit"]
    shared = pooling.value_summaries(vitals.unionByName(doses).join(hospitals, KEY), "value", ["hospital_id", *by])
    folder = os.path.join(s.outputs, "hospital_summaries")
    shared.write.mode("overwrite").partitionBy("hospital_id").parquet(folder)
    return pooling.pooled_summaries(spark.read.parquet(folder), by).withColumnRenamed("n_sites", "n_hospitals")


def unit_audit(spark: SparkSession, path: str) -> DataFrame:
    return profile.unit_audit(study(spark, path).table("medication_admin_continuous"))


def grouped_histogram(spark: SparkSession, path: str) -> DataFrame:
    return profile.grouped_histogram(study(spark, path).pressor_doses, "med_dose_converted", "med_category", 30)


def duplicate_audit(spark: SparkSession, path: str) -> DataFrame:
    s = study(spark, path)
    return profile.duplicate_audit(
        {"hospitalization": (s.table("hospitalization"), [ID]), "adt": (s.table("adt"), [ID, "hospital_id", "in_dttm"])}
    )


def timeline_audit(spark: SparkSession, path: str) -> DataFrame:
    s = study(spark, path)
    return profile.timeline_audit(s.spans, s.blocks, s.outcomes)


PANEL_CLOCK = set(PANEL_KEY) | {"time_from_vent", "time_from_vent_adjusted"}


def fill_missingness(spark: SparkSession, path: str) -> DataFrame:
    s = study(spark, path)
    cols = [c for c in s.panel.columns if c not in PANEL_CLOCK]
    before = profile.null_percentages(s.panel, cols).withColumnRenamed("pct", "pct_null_before")
    after = profile.null_percentages(s.flagged, cols).withColumnRenamed("pct", "pct_null_after")
    return before.join(after, "column_name")


NEVER_MEASURED = {
    "patel": ["avg_map", "max_sbp", "min_heart_rate", "max_heart_rate", "min_respiratory_rate", "max_respiratory_rate", "min_spo2", "min_map", "max_map", "min_sbp"],
    "team": ["max_heart_rate", "lactate", "ne_calc_last", "min_fio2_set", "max_peep_set", "max_resp_rate_obs"],
    "yellow": ["min_spo2", "min_fio2_set", "max_resp_rate_obs", "min_peep_set", "avg_map", "ne_calc_last", "min_heart_rate", "lactate", "max_sbp", "red_meds_flag", "min_map", "max_map"],
    "green": ["min_spo2", "min_fio2_set", "max_resp_rate_obs", "min_peep_set", "avg_map", "ne_calc_last", "min_heart_rate", "lactate", "max_sbp", "red_meds_flag", "min_map", "max_map"],
}


def never_measured(spark: SparkSession, path: str) -> DataFrame:
    return profile.never_measured(study(spark, path).panel, NEVER_MEASURED)


def block_rollup(spark: SparkSession, path: str) -> DataFrame:
    flagged = _flagged(spark, path)
    out = None
    for mode in ("whole", "72h", "baseline"):
        part = profile.block_rollup(flagged, mode)
        out = part if out is None else out.unionByName(part)
    return out.select(KEY, "mode", *[f"ever_{f}" for f in profile.ROLLUP_FLAGS], "max_ne", "mean_peep", "mean_fio2")


def block_rollup_custom(spark: SparkSession, path: str, flag_hours: str = "time_from_vent <= 72", value_hours: str = "time_from_vent <= 72") -> DataFrame:
    """Block roll-up over the hours that meet the caller's two conditions (SQL over panel columns)."""
    flags = [f"ever_{f}" for f in profile.ROLLUP_FLAGS]
    rolled = profile.block_rollup(_flagged(spark, path), "custom", flag_filter=F.expr(flag_hours), value_filter=F.expr(value_hours))
    return rolled.dropna("all", subset=flags).fillna(0, subset=flags).drop("mode")


def block_features(spark: SparkSession, path: str) -> DataFrame:
    s = study(spark, path)
    ward = joins.nearest_location(joins.attach_blocks(s.adt, s.vent_stays), s.spans).select(KEY, "location_category")
    pat = clean.recode_race(s.patients).select("patient_id", "sex_category", "race_group", "ethnicity_category")
    return (
        s.retained.join(s.blocks.select(KEY, "patient_id", "age_at_admission"), KEY, "left")
        .join(pat, "patient_id", "left")
        .join(ward, KEY, "left")
        .join(s.outcomes.select(KEY, "is_dead"), KEY, "left")
        .join(s.sofa.select(KEY, *SCORES, "sofa_total"), KEY, "left")
        .select(KEY, "patient_id", "age_at_admission", "sex_category", "race_group", "ethnicity_category", "location_category", "is_dead",
                *SCORES, "sofa_total")
    )


def table_one(spark: SparkSession, path: str) -> DataFrame:
    feats = block_features(spark, path)
    roll = profile.block_rollup(_flagged(spark, path), "72h")
    df = feats.join(roll, KEY, "left")
    subsets = {"All": F.lit(True), **{f: F.col(f"ever_{f}") == 1 for f in profile.ROLLUP_FLAGS}}
    return profile.table_one(df, subsets)


def table_one_first_hour(spark: SparkSession, path: str) -> DataFrame:
    """Descriptive table of blocks at their first qualifying hour under each criterion."""
    rows = profile.first_hour_rows(_flagged(spark, path))
    feats = block_features(spark, path)
    df = rows.join(feats, KEY, "left")
    return profile.table_one_first_hour(
        df, ["sex_category", "race_group", "ethnicity_category", "is_dead"],
        ["age_at_admission", *profile.FIRST_HOUR_VALUES], profile.SCORE_COLUMNS,
    )


SUMMARISED_SETTINGS = ["fio2_set", "peep_set", "lpm_set", "resp_rate_set", "resp_rate_obs", "tidal_volume_set", "pressure_support_set",
                       "peak_inspiratory_pressure_set"]


def respiratory_settings_summary(spark: SparkSession, path: str) -> DataFrame:
    """Repaired respiratory settings summarised per device, mode and setting (charted rows only)."""
    log = study(spark, path).respiratory_log.where(~F.col("is_scaffold"))
    stack = ", ".join(f"'{c}', `{c}`" for c in SUMMARISED_SETTINGS)
    long = log.select("device_category", "mode_category", F.expr(f"stack({len(SUMMARISED_SETTINGS)}, {stack}) as (setting, value)"))
    return profile.numeric_summary(long, "value", ["device_category", "mode_category", "setting"])


def approx_vital_quantiles(spark: SparkSession, path: str) -> DataFrame:
    v = clean.bound_by_category(study(spark, path).table("vitals"), rules.VITAL_BOUNDS)
    return profile.approx_quantiles(v, "vital_value", "vital_category")


DEVICE_SETTINGS = ["fio2_set", "peep_set", "lpm_set", "resp_rate_set", "resp_rate_obs"]


def device_settings_summary(spark: SparkSession, path: str) -> DataFrame:
    """Charted ventilator settings per device before any repair, for all adult stays; also exported."""
    s = study(spark, path)
    rows = s.table("respiratory_support").join(s.adult_stays.select(ID), ID, "left_semi")
    rows = clean.rescale_fio2(clean.normalize_types(rows, lower=["device_category"]))
    cells = F.array(*[F.struct(F.lit(c).alias("variable"), F.col(c).alias("value")) for c in DEVICE_SETTINGS])
    long = rows.select("device_category", F.inline(cells))
    return _exported(s, "device_settings_summary", lambda: profile.numeric_summary(long, "value", ["device_category", "variable"]))


def source_readiness(spark: SparkSession, path: str) -> DataFrame:
    """Whether each category that the study needs is there and spelled as the study matches it."""
    s = study(spark, path)
    parts = [
        profile.category_readiness(s.table(name), category, value, required).select(F.lit(name).alias("table_name"), "*")
        for name, (category, value, required) in rules.REQUIRED_CATEGORIES.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def oxygenation_missingness(spark: SparkSession, path: str) -> DataFrame:
    """Share of scored blocks without each first-day oxygenation ratio."""
    return severity.missing_ratios(study(spark, path).organ_scores)


def panel_join_audit(spark: SparkSession, path: str) -> DataFrame:
    """Rows, blocks and repeated hour keys after each step of the panel's assembly."""
    s = study(spark, path)
    return hourly.audit_panel(s.grid, s.hourly_ventilation, s.excluded_blocks, s.hourly_vitals, s.addons)
