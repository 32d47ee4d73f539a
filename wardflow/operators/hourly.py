"""Hourly aggregation onto the block panel and gap filling.

Every source is aggregated to one row per (block, local date, local hour)
before it meets the panel, so joins always see small, unique keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import rules
from ..functions.timecols import SITE_TZ, hour_key, micros_between
from . import ordered as by_block
from .joins import PANEL_KEY, extended_hours, panel_keys
from .timeseries import HOUR_KEY, fill_forward, ordered, relative_clock, running

VENT_STATS = ["fio2_set", "peep_set", "lpm_set", "resp_rate_obs"]


def hourly_ventilation(log: DataFrame, tz: str = SITE_TZ) -> DataFrame:
    """Per block-hour: min and max of the main settings, tracheostomy (filled
    forward per block, else 0) and on-ventilator flags as maxima."""
    order = ["recorded_dttm", "is_scaffold", "hospitalization_id"]
    df = fill_forward(log.select("encounter_block", *order, *VENT_STATS, "tracheostomy", "on_vent"), ["encounter_block"], order, ["tracheostomy"])
    df = df.select("encounter_block", *hour_key("recorded_dttm", tz), *VENT_STATS, "tracheostomy", "on_vent")
    aggs = []
    for c in VENT_STATS:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    aggs += [
        F.max(F.coalesce(F.col("tracheostomy"), F.lit(0))).cast("int").alias("hourly_trach"),
        F.max("on_vent").cast("int").alias("hourly_on_vent"),
    ]
    return df.groupBy(*PANEL_KEY).agg(*aggs)


def derive_map(vitals: DataFrame, replace: bool = True) -> DataFrame:
    """Replace charted MAP with (SBP + 2 DBP) / 3 from values charted at the same instant.

    ``replace=False`` is the older rule: derive only when the table has no MAP rows.
    """
    keys = [c for c in ("encounter_block", "hospitalization_id", "recorded_dttm") if c in vitals.columns]
    pair = vitals.where(F.col("vital_category").isin("sbp", "dbp")).groupBy(*keys).agg(
        F.avg(F.when(F.col("vital_category") == "sbp", F.col("vital_value"))).alias("_s"),
        F.avg(F.when(F.col("vital_category") == "dbp", F.col("vital_value"))).alias("_d"),
    )
    derived = pair.where(F.col("_s").isNotNull() & F.col("_d").isNotNull()).select(
        *keys, F.lit("map").alias("vital_category"), ((F.col("_s") + F.lit(2.0) * F.col("_d")) / F.lit(3.0)).alias("vital_value")
    )
    others = vitals.where(~F.coalesce(F.col("vital_category") == "map", F.lit(False)))
    out = others.unionByName(derived.select(*others.columns))
    if replace:
        return out
    has_map = vitals.where(F.col("vital_category") == "map").select(F.count("*")).scalar()
    return vitals.where(has_map > 0).unionByName(out.where(has_map == 0))


def hourly_vitals(vitals: DataFrame, categories: Sequence[str] = rules.HOURLY_VITALS, tz: str = SITE_TZ) -> DataFrame:
    """Per block-hour, ``min_``, ``max_`` and ``avg_`` of each vital category."""
    df = vitals.where(F.col("vital_category").isin(list(categories))).select(
        "encounter_block", *hour_key("recorded_dttm", tz), "vital_category", "vital_value"
    )
    aggs = []
    for v in categories:
        val = F.when(F.col("vital_category") == v, F.col("vital_value"))
        aggs += [F.min(val).alias(f"min_{v}"), F.max(val).alias(f"max_{v}"), F.avg(val).alias(f"avg_{v}")]
    return df.groupBy(*PANEL_KEY).agg(*aggs)


def hourly_doses(doses: DataFrame, drugs: Sequence[str] = rules.PRESSORS, tz: str = SITE_TZ) -> DataFrame:
    """Per block-hour and drug: min, max, first and last converted dose.

    First and last follow ``admin_dttm`` with ties to the smaller dose.  A drug
    absent in an hour where another drug was given gets 0 in all four.
    """
    df = doses.select("encounter_block", *hour_key("admin_dttm", tz), "med_category", "admin_dttm", "med_dose_converted")
    v = F.col("med_dose_converted")
    per = df.groupBy(*PANEL_KEY, "med_category").agg(
        F.min(v).alias("dose_min"),
        F.max(v).alias("dose_max"),
        F.min_by(v, F.struct("admin_dttm", v)).alias("dose_first"),
        F.max_by(v, F.struct(F.col("admin_dttm").alias("t"), (-v).alias("nv"))).alias("dose_last"),
    )
    hours = per.select(*PANEL_KEY).distinct().select(*PANEL_KEY, F.explode(F.array(*[F.lit(d) for d in drugs])).alias("med_category"))
    stats = ["dose_min", "dose_max", "dose_first", "dose_last"]
    return hours.join(per, [*PANEL_KEY, "med_category"], "left").select(
        *PANEL_KEY, "med_category", *[F.coalesce(F.col(s), F.lit(0.0)).alias(s) for s in stats]
    )


def ne_expression(values: dict) -> F.Column:
    """Norepinephrine equivalent from per-drug columns, summed in the stated term order."""
    total = None
    for drug, op, w in rules.NE_TERMS:
        if drug not in values:
            continue
        term = values[drug] * F.lit(w) if op == "mul" else values[drug] / F.lit(w)
        total = term if total is None else total + term
    return total


def pressor_equivalent(hourly: DataFrame, span_grid: DataFrame) -> DataFrame:
    """``ne_calc_min/max/first/last`` per block-hour of ``span_grid``, with hours
    lacking doses carrying the latest earlier values of the block."""
    wide = hourly.groupBy(*PANEL_KEY).agg(
        *[
            F.max(F.when(F.col("med_category") == d, F.col(f"dose_{s}"))).alias(f"{d}_{s}")
            for s in ("min", "max", "first", "last")
            for d in rules.PRESSORS
        ]
    )
    ne = wide.select(
        *PANEL_KEY,
        *[ne_expression({d: F.col(f"{d}_{s}") for d in rules.PRESSORS}).alias(f"ne_calc_{s}") for s in ("min", "max", "first", "last")],
    )
    cols = [f"ne_calc_{s}" for s in ("min", "max", "first", "last")]
    df = span_grid.join(ne, PANEL_KEY, "left").withColumn("_has", F.col("ne_calc_last").isNotNull())
    # Carry whole rows: take every value from the latest earlier hour that had doses.
    w = running(["encounter_block"], HOUR_KEY)
    carried = F.last(F.when(F.col("_has"), F.struct(*cols)), ignorenulls=True).over(w)
    return df.withColumn("_c", carried).select(*PANEL_KEY, *[F.col(f"_c.{c}").alias(c) for c in cols])


def hourly_drug_flags(meds: DataFrame, drugs: Sequence[str], name: str | None = None, tz: str = SITE_TZ,
                      positive_dose: bool = True) -> DataFrame:
    """Per block-hour with any row of ``drugs``: ``<drug>_flag`` is 1 when any dose
    in the hour is > 0, and ``name`` (if given) is the maximum of those flags.

    ``positive_dose=False`` is the older rule: any charted row counts, whatever the dose.
    """
    df = meds.where(F.col("med_category").isin(list(drugs))).select(
        "encounter_block", *hour_key("admin_dttm", tz), "med_category", "med_dose"
    )
    given = F.coalesce(F.col("med_dose") > 0, F.lit(False)) if positive_dose else F.lit(True)
    aggs = [F.max(F.when((F.col("med_category") == d) & given, 1).otherwise(0)).alias(f"{d}_flag") for d in drugs]
    out = df.groupBy(*PANEL_KEY).agg(*aggs)
    if name:
        out = out.withColumn(name, F.greatest(*[F.col(f"{d}_flag") for d in drugs]))
    return out


def hourly_lab_nearest(labs: DataFrame, anchors: DataFrame, category: str = "lactate", out: str = "lactate",
                       max_hours: float | None = None, tz: str = SITE_TZ) -> DataFrame:
    """Per block-hour, the result nearest the block anchor (ties: earlier time, smaller value).

    ``max_hours`` keeps results from 0 to that many hours after the anchor (older rule).
    """
    df = labs.where(
        (F.col("lab_category") == category) & F.col("lab_value_numeric").isNotNull() & F.col("lab_result_dttm").isNotNull()
    ).join(anchors.select("encounter_block", "block_vent_start_dttm"), "encounter_block")
    if max_hours is not None:
        h = micros_between(F.col("block_vent_start_dttm"), F.col("lab_result_dttm")) / F.lit(3.6e9)
        df = df.where(h.between(0, max_hours))
    dist = F.abs(micros_between(F.col("block_vent_start_dttm"), F.col("lab_result_dttm")))
    v = F.col("lab_value_numeric")
    return df.select("encounter_block", *hour_key("lab_result_dttm", tz), dist.alias("_d"), "lab_result_dttm", v.alias("_v")).groupBy(
        *PANEL_KEY
    ).agg(F.min_by("_v", F.struct("_d", "lab_result_dttm", "_v")).alias(out))


def assemble_panel(
    grid: DataFrame,
    ventilation: DataFrame,
    excluded_blocks: DataFrame,
    vitals: DataFrame,
    addons: Sequence[DataFrame],
    cool_off: int = 4,
) -> DataFrame:
    """The raw hourly panel, as if built step by step:

    1. grid extended with the ventilation hours; 2. excluded blocks dropped;
    3. vitals joined on the hours of the grid; 4. each add-on in turn
    extends the panel past its end.  The final hour set and its clock are computed
    first from the narrow key tables (:func:`extended_hours`); each feature table is
    then joined once on the unique hour key.
    """
    hours = extended_hours(grid, [ventilation, *addons]).groupBy(*PANEL_KEY).agg(F.min("step").alias("_step"))
    keys = hours.join(excluded_blocks.select("encounter_block"), "encounter_block", "left_anti")
    panel = relative_clock(keys, "encounter_block", HOUR_KEY, cool_off)
    for table in (ventilation, vitals, *addons):
        panel = panel.join(table, PANEL_KEY, "left")
    measured = [c for c in vitals.columns if c not in PANEL_KEY]
    panel = panel.withColumns({c: F.when(F.col("_step") == 0, F.col(c)) for c in measured}).drop("_step")
    # The joins leave repeated keys side by side; the panel then fails before it is stored.
    repeated = F.row_number().over(ordered(PANEL_KEY, PANEL_KEY)) > 1
    clock = F.when(repeated, F.raise_error(F.lit("hour keys repeat in the panel")).cast("int")).otherwise(F.col("time_from_vent"))
    return panel.withColumn("time_from_vent", clock)


def audit_panel(grid: DataFrame, ventilation: DataFrame, excluded_blocks: DataFrame, vitals: DataFrame,
                addons: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, blocks and repeated hour keys after each step of :func:`assemble_panel`.

    Reading the result fails if the panel or a table that joins it repeats an hour key.
    """
    extended = panel_keys(grid, [ventilation, *addons.values()])
    keep = excluded_blocks.select("encounter_block")

    def joined(keys: DataFrame, table: DataFrame) -> DataFrame:
        return keys.join(table.select(*PANEL_KEY), PANEL_KEY, "left")

    first = joined(extended[0], ventilation)
    kept = [keys.join(keep, "encounter_block", "left_anti") for keys in extended]
    steps = {"grid": grid, "ventilation": first, "exclusions": kept[0], "vitals": joined(kept[0], vitals)}
    steps |= {name: joined(keys, addon) for (name, addon), keys in zip(addons.items(), kept[1:])}
    parts = []
    for number, (name, rows) in enumerate(steps.items(), start=1):
        counts = rows.agg(F.count("*").alias("n_rows"), F.count_distinct("encounter_block").alias("n_blocks"), F.count_distinct(*PANEL_KEY).alias("n_keys"))
        parts.append(counts.select(F.lit(number).alias("step_no"), F.lit(name).alias("step"), "n_rows", "n_blocks", (F.col("n_rows") - F.col("n_keys")).alias("n_repeated_keys")))
    repeated = F.when(F.col("n_repeated_keys") == 0, F.col("n_repeated_keys")).otherwise(
        F.raise_error(F.concat(F.lit("hour keys repeat in the panel after step "), F.col("step"))).cast("long")
    )
    return reduce(DataFrame.unionByName, parts).withColumn("n_repeated_keys", repeated)


FLAG_SUFFIX = "_flag"


def impute_panel(panel: DataFrame, lactate_rows: int = 24, lookback_rows: int = 6) -> DataFrame:
    """Column-specific gap filling per block, in clock order.

    Drug flags and ``hourly_on_vent``: null -> 0.  ``lactate``: last value within
    the current and previous ``lactate_rows`` rows.  ``ne_calc_last``: forward
    only.  ``hourly_trach``: 1 from its first 1 onward.  Other measurements:
    forward, then backward.  Adds ``last_ne_dose_last_6_hours``.
    """
    keys = set(PANEL_KEY) | {"time_from_vent", "time_from_vent_adjusted"}
    flags = [c for c in panel.columns if c.endswith(FLAG_SUFFIX)] + ["hourly_on_vent"]
    special = set(flags) | {"lactate", "ne_calc_last", "hourly_trach"}
    measures = [c for c in panel.columns if c not in keys and c not in special]

    def fill_gaps(rows: dict, new_block: np.ndarray) -> None:
        start, number = by_block.run_starts(new_block), np.arange(len(new_block))
        rows.update({c: rows[c].fill_null(0) for c in flags})
        rows["lactate"] = by_block.fill(rows["lactate"], np.maximum(start, number - lactate_rows))
        rows["ne_calc_last"] = by_block.fill(rows["ne_calc_last"], start)
        rows["hourly_trach"] = by_block.fill(pc.if_else(pc.greater(rows["hourly_trach"], 0), rows["hourly_trach"], None), start).fill_null(0)
        rows.update({c: by_block.fill_both(rows[c], new_block) for c in measures})
        earlier = number - lookback_rows
        rows["last_ne_dose_last_6_hours"] = rows["ne_calc_last"].take(pa.array(earlier, mask=earlier < start)).fill_null(0.0)

    df = panel.withColumns({c: F.col(c).cast("int") for c in flags})
    return by_block.by_entity(df, "encounter_block", ["time_from_vent"], fill_gaps, {"last_ne_dose_last_6_hours": T.DoubleType()})
