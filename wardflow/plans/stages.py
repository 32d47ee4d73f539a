"""The three study stages end to end, the attrition table and the streaming jobs.

Stage outputs are written under ``<output root>/<site>``; a rerun overwrites
them.  Stage two starts from stage one's written tables and stage three from
stage two's event table, so each can rerun alone after a stop.
"""

from __future__ import annotations

import json
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import survival
from ..sources.stages import export_csv, export_set, path_exists
from ..streaming import hourly_vitals_result, hourly_vitals_stream, infusion_runs_result, infusion_runs_stream
from . import analysis
from .study import ID, KEY, study

REQUIRED_PANEL = [
    "encounter_block", "recorded_date", "recorded_hour", "time_from_vent", "time_from_vent_adjusted", "hourly_trach", "hourly_on_vent",
    "paralytics_flag", "red_meds_flag", "avg_map", "max_sbp", "min_heart_rate", "max_heart_rate", "min_respiratory_rate",
    "max_respiratory_rate", "min_spo2", "min_fio2_set", "max_peep_set", "min_peep_set", "ne_calc_last", "lactate",
]


def output_root(spark: SparkSession, path: str) -> str:
    return study(spark, path).outputs


def event_table(spark: SparkSession, path: str) -> str:
    """Folder of the event table that stage two writes and stage three reads; new input has its own."""
    return os.path.join(study(spark, path).stages.root, "event_table")


def attrition_counts(spark: SparkSession, path: str) -> DataFrame:
    """Distinct stays and blocks kept and lost at each cohort step."""
    s = study(spark, path)
    final = s.retained
    hosp = s.hospitalization
    lactate_blocks = s.blocked("labs").where(F.col("lab_category") == "lactate").select(KEY).join(final, KEY, "left_semi")
    steps = {
        "stays_total": hosp.select(ID),
        "stays_adult": hosp.where(F.col("age_at_admission") >= s.min_age).select(ID),
        "stays_adult_in_window": s.adult_stays.select(ID),
        "blocks_stitched": s.stitched.select(KEY),
        "blocks_ventilated": s.vent_stays.select(KEY),
        "blocks_with_vent_span": s.spans.select(KEY),
        "blocks_short_vent": s.short_vent.select(KEY),
        "blocks_trach": s.trach_start.select(KEY),
        "blocks_final": final,
        "blocks_with_vitals": s.vitals_cohort.select(KEY).join(final, KEY, "left_semi"),
        "blocks_with_pressors": s.pressor_doses.select(KEY).join(final, KEY, "left_semi"),
        "blocks_with_lactate": lactate_blocks,
    }
    keys = reduce(DataFrame.unionByName, [df.select(F.lit(name).alias("metric"), F.col(df.columns[0]).alias("key")) for name, df in steps.items()])
    found = keys.groupBy("metric").agg(F.count_distinct("key").alias("value"))
    counts = found.agg(*[F.coalesce(F.max(F.when(F.col("metric") == name, F.col("value"))), F.lit(0)).alias(name) for name in steps])
    counts = counts.withColumn("stays_linked", F.col("stays_adult_in_window") - F.col("blocks_stitched"))
    order = list(steps)[:4] + ["stays_linked"] + list(steps)[4:]
    return counts.select(F.inline(F.array(*[F.struct(F.lit(name).alias("metric"), F.col(name).alias("value")) for name in order])))


def cohort_stage(spark: SparkSession, path: str) -> DataFrame:
    """Stage one: clean, stitch, select the cohort, build the panel and score it.

    Writes the hourly panel (a stage table), block outcomes, block features
    with severity scores and the attrition counts (CSV tagged with the site).
    Returns one row per retained block.
    """
    s = study(spark, path)
    out = output_root(spark, path)
    panel = s.panel
    n_hours = panel.groupBy(KEY).agg(F.count("*").cast("int").alias("n_hours"))
    result = (
        n_hours.join(s.spans.select(KEY, "block_vent_start_dttm", "block_last_vital_dttm"), KEY)
        .join(s.blocks.select(KEY, "patient_id"), KEY, "left")
        .join(s.sofa.select(KEY, "sofa_total"), KEY, "left")
        .join(s.outcomes.select(KEY, "is_dead", "final_outcome_dttm"), KEY, "left")
        .select(KEY, "patient_id", "block_vent_start_dttm", "block_last_vital_dttm", "n_hours", "sofa_total", "is_dead", "final_outcome_dttm")
    )
    export_csv(analysis.panel_join_audit(spark, path), os.path.join(out, "panel_join_audit"), s.site)  # fails if an hour key repeats
    s.outcomes.join(s.retained, KEY, "left_semi").write.mode("overwrite").parquet(os.path.join(out, "block_outcomes"))
    analysis.block_features(spark, path).write.mode("overwrite").parquet(os.path.join(out, "block_features"))
    export_csv(attrition_counts(spark, path), os.path.join(out, "attrition_counts"), s.site)
    export_csv(analysis.fill_missingness(spark, path), os.path.join(out, "fill_missingness"), s.site)
    result.write.mode("overwrite").parquet(os.path.join(out, "cohort"))
    return spark.read.parquet(os.path.join(out, "cohort"))


def eligibility_stage(spark: SparkSession, path: str) -> DataFrame:
    """Stage two: impute the panel, evaluate every rule set, write reports and events.

    Reads stage one's panel back, checks its required columns, writes the
    flagged panel, the event table partitioned by criterion and the report
    tables as site-tagged CSV.  Returns the event rows.
    """
    s = study(spark, path)
    out = output_root(spark, path)
    missing = [c for c in REQUIRED_PANEL if c not in s.panel.columns]
    if missing:
        raise ValueError(f"hourly panel lacks required columns {missing}")
    events = s.events.withColumnRenamed("flag", "criterion")
    events_path = event_table(spark, path)
    events.write.mode("overwrite").partitionBy("criterion").parquet(events_path)
    for name in ("eligibility_summary", "failure_overview", "flag_totals", "daily_trend"):
        export_csv(getattr(analysis, name)(spark, path), os.path.join(out, "reports", name), s.site)
    # One file per criterion, from a single pass over the flagged panel.
    export_csv(analysis.component_failure_rates(spark, path), os.path.join(out, "reports", "component_failure_rates"), s.site,
               partition_by=["criterion"])
    ev = spark.read.parquet(events_path)
    return ev.select("criterion", KEY, "time_eligibility", "time_death", "time_discharge_alive", "t_event", "outcome")


def competing_risk_stage(spark: SparkSession, path: str) -> DataFrame:
    """Stage three: curves, medians, outcome counts and the Fine-Gray model from the event table."""
    s = study(spark, path)
    out = output_root(spark, path)
    events_path = event_table(spark, path)
    if not path_exists(spark, os.path.join(events_path, "_SUCCESS")):
        eligibility_stage(spark, path)
    ev = spark.read.schema(
        "encounter_block bigint, time_eligibility double, time_death double, time_discharge_alive double, t_event double, outcome int, criterion string"
    ).parquet(events_path).withColumnRenamed("criterion", "flag")
    runs = analysis.event_runs(ev)
    curves = analysis.cumulative_incidence(spark, path)
    export_csv(curves, os.path.join(out, "competing_risk", "cumulative_incidence"), s.site)
    medians = survival.median_time(curves)
    fits = analysis.regression_fits(ev)
    for run, fit in fits:
        payload = {"run": run, "coef": {t["term"]: t["coef"] for t in fit["terms"]}, "var": fit["covariance"], "n": fit["n"], "events": fit["n_events"]}
        write_json_object(spark, payload, os.path.join(out, "competing_risk", f"subhazard_{run}"))
    counts = runs.groupBy("run", "flag").agg(
        F.count("*").alias("n"), *[F.count_if(F.col("status") == k).alias(c) for k, c in enumerate(("n_censored", "n_eligible", "n_died", "n_discharged"))]
    )
    result = counts.join(medians, ["run", "flag"], "left").select(
        "run", F.regexp_replace("flag", "_weekday$", "").alias("criterion"), F.col("n").cast("long"), F.col("median_time").cast("double"),
        *[F.col(c).cast("long") for c in ("n_censored", "n_eligible", "n_died", "n_discharged")],
    )
    export_csv(analysis.median_time_to_eligibility(spark, path), os.path.join(out, "competing_risk", "median_times"), s.site)
    return result


SITE_REPORTS = [
    "numeric_summary", "dose_summary", "device_settings_summary", "respiratory_settings_summary", "fill_missingness", "never_measured",
    "table_one", "ever_failed_share", "failure_dispositions", "discharge_failure_analysis", "barrier_prevalence", "business_hour_exposure",
    "component_failure_rates", "primary_blocker", "primary_blocker_summary", "failure_combinations", "combination_concentration",
    "failure_overview", "outcome_counts", "eligibility_summary", "daily_trend", "hour_of_day_profile", "organ_system_failures",
    "mean_hours_by_day", "criteria_discordance", "weekday_sensitivity", "cumulative_incidence", "median_time_to_eligibility",
]


def export_site_results(spark: SparkSession, path: str) -> DataFrame:
    """Run the whole study and write every report to the site's ``results`` folder.

    All reports are computed and kept as stage tables first; only then are those of an
    earlier run replaced.  So a run that fails leaves the earlier results whole.
    Returns the rows written to each report.
    """
    s = study(spark, path)
    build = {"attrition_counts": attrition_counts} | {name: getattr(analysis, name) for name in SITE_REPORTS}
    reports = {name: s.stages.get_or_write(f"result_{name}", lambda f=f: f(spark, path)) for name, f in build.items()}
    return export_set(spark, reports, os.path.join(s.outputs, "results"), s.site).select("report", "n_rows")


def write_json_object(spark: SparkSession, payload: dict, path: str) -> None:
    """Write one JSON object (coefficients, covariance, n, event counts) as a one-line text file."""
    spark.createDataFrame([(json.dumps(payload),)], "value string").coalesce(1).write.mode("overwrite").text(path)


def stream_root(spark: SparkSession, path: str, name: str) -> str:
    """Folder of a stream's state.  It goes by the tables' folder, not by their contents,
    so that the stream goes on when files are added."""
    s = study(spark, path)
    return os.path.join(s.stages.base, "wardflow-streams", s.folder_key, name)


def streaming_hourly_vitals(spark: SparkSession, path: str) -> DataFrame:
    """Hourly vital statistics maintained by a restartable stream over the vitals table."""
    root = stream_root(spark, path, "hourly_vitals")
    hourly_vitals_stream(spark, path, root)
    return hourly_vitals_result(spark, root)


def streaming_infusion_runs(spark: SparkSession, path: str) -> DataFrame:
    """Infusion runs maintained by a restartable stream over the infusion table."""
    root = stream_root(spark, path, "infusion_runs")
    infusion_runs_stream(spark, path, root)
    return infusion_runs_result(spark, root)
