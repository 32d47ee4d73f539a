"""The study pipeline as lazily built, stage-materialised DataFrames.

:class:`Study` wires the operators from the raw extracts to the flagged panel
and the event table.  Intermediate results are plain lazy DataFrames; the
heavy products (steps of the respiratory repair, raw hourly panel, flagged
panel) are written once as stage tables under the session's checkpoint
directory and read back, which cuts the lineage, lets later stages rerun
alone and keeps every report query's plan small.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.timecols import SITE_TZ
from ..operators import clean, cohort, eligibility, hourly, joins, respiratory, severity, survival, timeseries
from ..sources.stages import StageStore, input_state, qualified
from ..sources.tables import SCHEMAS, read_table, table_exists

ID = "hospitalization_id"
KEY = "encounter_block"


class Study:
    """One site's study over the tables under ``tables_path``.

    ``only`` limits the work to some blocks (``encounter_block``).  What is taken from a
    whole table, such as the commonest device labels, still comes from all of them.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables_path: str,
        tz: str = SITE_TZ,
        start: str | None = "2018-01-01",
        end: str | None = "2024-12-31",
        min_age: int = 18,
        gap_hours: float = 6.0,
        site: str = "site",
        stage_root: str | None = None,
        only: DataFrame | None = None,
    ):
        self.spark = spark
        self.folder_key = hashlib.sha1(qualified(spark, tables_path).encode()).hexdigest()[:12]
        self.path = tables_path
        self.tz = tz
        self.start, self.end, self.min_age, self.gap_hours = start, end, min_age, gap_hours
        self.site = site
        self.only = only
        key = f"{input_state(spark, tables_path, SCHEMAS)}|{tz}|{start}|{end}|{min_age}|{gap_hours}"
        if only is not None:
            key += f"|{uuid.uuid4().hex}"  # the stages of some blocks serve this run alone
        # ``wardflow.stage.root`` (a session setting) places stage tables elsewhere
        # under shared storage, e.g. to time a run from scratch.
        self.stages = StageStore(spark, key, stage_root or spark.conf.get("wardflow.stage.root", None))

    @property
    def outputs(self) -> str:
        """Folder of the site's exported results; it stays the same when the tables change,
        so that a rerun replaces what an earlier one wrote."""
        return os.path.join(self.stages.base, "wardflow-outputs", self.folder_key, self.site)

    # ------------------------------------------------------------------ sources

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path, name)

    @cached_property
    def has_dialysis(self) -> bool:
        return table_exists(self.path, "crrt_therapy")

    @cached_property
    def hospitalization(self) -> DataFrame:
        return clean.dedupe_by_key(self.table("hospitalization"), [ID], ["admission_dttm"])

    @cached_property
    def patients(self) -> DataFrame:
        return cohort.first_patient_rows(self.table("patient"))

    @cached_property
    def adt(self) -> DataFrame:
        return clean.dedupe_by_key(self.table("adt"), [ID, "hospital_id", "in_dttm"], ["out_dttm"])

    # ------------------------------------------------------------------ stays and blocks

    @cached_property
    def adult_stays(self) -> DataFrame:
        return cohort.adult_admissions(self.hospitalization, self.start, self.end, self.min_age, self.tz)

    @cached_property
    def stitched(self) -> DataFrame:
        """Adult in-window stays with their encounter block."""
        return timeseries.stitch_stays(self.adult_stays, self.gap_hours)

    @cached_property
    def id_map(self) -> DataFrame:
        return self.stitched.select("patient_id", ID, KEY)

    @cached_property
    def blocks(self) -> DataFrame:
        return timeseries.summarize_blocks(self.stitched, self.adt)

    @cached_property
    def vent_stays(self) -> DataFrame:
        """Ventilated cohort stays and their block: the stays that feed every measurement."""
        return self.stages.get_or_write(
            "ventilated_stays", lambda: cohort.ventilated_stays(self.table("respiratory_support"), self.id_map)
        )

    @cached_property
    def chosen_stays(self) -> DataFrame:
        return self.vent_stays if self.only is None else self.vent_stays.join(self.only, KEY, "left_semi")

    def _chosen(self, rows: DataFrame) -> DataFrame:
        return rows if self.only is None else rows.join(self.chosen_stays.select(ID), ID, "left_semi")

    def blocked(self, name: str) -> DataFrame:
        """Rows of a clinical table for ventilated cohort stays, with their block."""
        return joins.attach_blocks(self.table(name), self.chosen_stays)

    # ------------------------------------------------------------------ respiratory log

    @cached_property
    def resp_vent_raw(self) -> DataFrame:
        return self.table("respiratory_support").join(self.vent_stays.select(ID), ID, "left_semi")

    @cached_property
    def inferred_log(self) -> DataFrame:
        """Respiratory rows with inferred devices."""
        prepared = respiratory.prepare(self.resp_vent_raw)
        return self.stages.get_or_write(
            "respiratory_inferred", lambda: respiratory.infer_device(self._chosen(prepared), respiratory.modal_labels(prepared))
        )

    @cached_property
    def cleaned_log(self) -> DataFrame:
        """One charted respiratory row per stay and time."""
        return self.stages.get_or_write(
            "respiratory_cleaned", lambda: respiratory.drop_artifacts(respiratory.resolve_collisions(self.inferred_log))
        )

    @cached_property
    def episodes_log(self) -> DataFrame:
        """Cleaned rows and hour markers with numbered episodes."""
        return self.stages.get_or_write(
            "respiratory_episodes", lambda: respiratory.nested_episodes(respiratory.add_hour_markers(self.cleaned_log, self._chosen(self.resp_vent_raw)))
        )

    @cached_property
    def respiratory_log(self) -> DataFrame:
        return self.stages.get_or_write("respiratory_log", lambda: respiratory.repaired(self.episodes_log, self.vent_stays))

    # ------------------------------------------------------------------ spans and grid

    @cached_property
    def vitals_cohort(self) -> DataFrame:
        return self.blocked("vitals")

    @cached_property
    def spans(self) -> DataFrame:
        return self.stages.get_or_write("spans", lambda: cohort.ventilation_spans(self.respiratory_log, self.vitals_cohort))

    @cached_property
    def grid(self) -> DataFrame:
        return self.stages.get_or_write("grid", lambda: timeseries.hourly_grid(self.spans, tz=self.tz))

    @cached_property
    def hourly_ventilation(self) -> DataFrame:
        return self.stages.get_or_write(
            "hourly_ventilation",
            lambda: hourly.hourly_ventilation(self.respiratory_log.join(self.spans.select(KEY), KEY, "left_semi"), self.tz),
        )

    @cached_property
    def short_vent(self) -> DataFrame:
        return cohort.short_ventilation(self.grid, self.hourly_ventilation)

    @cached_property
    def trach_start(self) -> DataFrame:
        return cohort.tracheostomy_at_start(self.grid, self.hourly_ventilation)

    # ------------------------------------------------------------------ hourly features

    @cached_property
    def bounded_vitals(self) -> DataFrame:
        v = self.vitals_cohort.join(self.spans.select(KEY), KEY, "left_semi")
        return clean.bound_by_category(v, rules.VITAL_BOUNDS)

    @cached_property
    def body_size(self) -> DataFrame:
        b = joins.nearest_baseline(self.bounded_vitals, self.spans, ["weight_kg", "height_cm"])
        return self.stages.get_or_write("body_size", lambda: b.withColumn("bmi", F.col("weight_kg") / F.pow(F.col("height_cm") / 100.0, 2)))

    @cached_property
    def derived_vitals(self) -> DataFrame:
        return hourly.derive_map(self.bounded_vitals)

    @cached_property
    def hourly_vitals(self) -> DataFrame:
        return self.stages.get_or_write("hourly_vitals", lambda: hourly.hourly_vitals(self.derived_vitals, tz=self.tz))

    @cached_property
    def meds_cohort(self) -> DataFrame:
        return self.blocked("medication_admin_continuous").join(self.spans.select(KEY), KEY, "left_semi")

    @cached_property
    def pressor_doses(self) -> DataFrame:
        m = clean.keep_rate_doses(self.meds_cohort.where(F.col("med_category").isin(rules.PRESSORS)))
        m = m.join(self.body_size.select(KEY, "weight_kg"), KEY, "left")
        m = clean.convert_doses(m, "weight_kg", rules.PRESSORS)
        m = clean.bound_by_category(m, rules.PRESSOR_BOUNDS, "med_category", "med_dose_converted", mode="drop")
        cols = [KEY, ID, "admin_dttm", "med_category", "med_dose", "med_dose_unit", "med_dose_converted"]
        return self.stages.get_or_write("pressor_doses", lambda: m.select(*cols))

    @cached_property
    def hourly_doses(self) -> DataFrame:
        return hourly.hourly_doses(self.pressor_doses, tz=self.tz)

    @cached_property
    def dose_span_grid(self) -> DataFrame:
        return timeseries.event_span_grid(self.pressor_doses, "admin_dttm", tz=self.tz)

    @cached_property
    def ne_hourly(self) -> DataFrame:
        return self.stages.get_or_write("ne_hourly", lambda: hourly.pressor_equivalent(self.hourly_doses, self.dose_span_grid))

    @cached_property
    def antihypertensive_flags(self) -> DataFrame:
        return self.stages.get_or_write(
            "antihypertensive_flags", lambda: hourly.hourly_drug_flags(self.meds_cohort, rules.ANTIHYPERTENSIVES, "red_meds_flag", self.tz)
        )

    @cached_property
    def paralytic_flags(self) -> DataFrame:
        return self.stages.get_or_write(
            "paralytic_flags", lambda: hourly.hourly_drug_flags(self.meds_cohort, rules.PARALYTICS, "paralytics_flag", self.tz)
        )

    @cached_property
    def lactate_hourly(self) -> DataFrame:
        labs = self.blocked("labs").join(self.spans.select(KEY), KEY, "left_semi")
        return self.stages.get_or_write("lactate_hourly", lambda: hourly.hourly_lab_nearest(labs, self.spans, tz=self.tz))

    # ------------------------------------------------------------------ panel

    @cached_property
    def excluded_blocks(self) -> DataFrame:
        return self.stages.get_or_write(
            "excluded_blocks", lambda: self.short_vent.select(KEY).unionByName(self.trach_start.select(KEY)).distinct()
        )

    def build_panel(self) -> DataFrame:
        return hourly.assemble_panel(
            self.grid,
            self.hourly_ventilation,
            self.excluded_blocks,
            self.hourly_vitals,
            list(self.addons.values()),
        )

    @property
    def addons(self) -> dict[str, DataFrame]:
        """Hourly tables that may extend the panel, in the order in which they join it."""
        return {
            "vasopressors": self.ne_hourly,
            "antihypertensives": self.antihypertensive_flags,
            "paralytics": self.paralytic_flags,
            "lactate": self.lactate_hourly,
        }

    @cached_property
    def panel(self) -> DataFrame:
        return self.stages.get_or_write("hourly_panel", self.build_panel, wide=True)

    @cached_property
    def retained(self) -> DataFrame:
        return self.panel.select(KEY).distinct()

    @cached_property
    def imputed(self) -> DataFrame:
        return hourly.impute_panel(self.panel)

    @cached_property
    def flagged(self) -> DataFrame:
        packed = self.stages.get_or_write("flagged_panel", lambda: eligibility.pack_flags(eligibility.flag_panel(self.imputed)), wide=True)
        return eligibility.unpack_flags(packed)

    # ------------------------------------------------------------------ outcomes and scores

    @cached_property
    def outcomes(self) -> DataFrame:
        return self.stages.get_or_write("outcomes", lambda: cohort.block_outcomes(self.spans, self.blocks, self.patients))

    @cached_property
    def windows(self) -> DataFrame:
        return severity.scoring_windows(self.spans)

    @cached_property
    def scoring_tables(self) -> dict:
        return {
            "respiratory_support": self.blocked("respiratory_support"),
            "labs": self.blocked("labs"),
            "vitals": self.vitals_cohort,
            "patient_assessments": self.blocked("patient_assessments"),
            "medication_admin_continuous": self.blocked("medication_admin_continuous"),
        }

    @cached_property
    def dialysis(self) -> DataFrame | None:
        return self.blocked("crrt_therapy") if self.has_dialysis else None

    @cached_property
    def organ_scores(self) -> DataFrame:
        return severity.organ_scores(severity.worst_values(self.scoring_tables, self.windows))

    @cached_property
    def sofa(self) -> DataFrame:
        return self.stages.get_or_write("sofa", lambda: severity.sofa_total(self.organ_scores, self.dialysis, self.windows))

    # ------------------------------------------------------------------ time to event

    @cached_property
    def events(self) -> DataFrame:
        """One competing-risk row per retained block and flag (all ten flags)."""
        return self.stages.get_or_write(
            "events",
            lambda: survival.competing_events(self.flagged, self.outcomes, self.spans, survival.EVENT_FLAGS),
        )


_STUDIES: dict = {}


def study(spark: SparkSession, tables_path: str, **kwargs) -> Study:
    """The process-wide :class:`Study` for a session, the tables as they are now and parameters."""
    state = input_state(spark, tables_path, SCHEMAS)
    key = (spark.sparkContext.applicationId, id(spark), state, spark.conf.get("wardflow.stage.root", None), tuple(sorted(kwargs.items())))
    if key not in _STUDIES:
        _STUDIES[key] = Study(spark, tables_path, **kwargs)
    return _STUDIES[key]
