"""Organ failure score (SOFA) from the worst values in a scoring window.

Each source is reduced to one row per block inside the window with a single
grouped aggregate; the six organ scores are then a projection.  The windows are
either one per block (:func:`scoring_windows`) or every day of a block
(:func:`scoring_days`); with days, all results have one row per block and ``day``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.timecols import add_hours, hours_between
from . import clean
from .joins import events_in_days, events_in_window
from .timeseries import fill_forward

KEY = "encounter_block"


def scoring_windows(spans: DataFrame, hours: float = 24.0) -> DataFrame:
    """``start_dttm`` = anchor, ``stop_dttm`` = anchor + ``hours`` per block."""
    return spans.select(
        KEY, F.col("block_vent_start_dttm").alias("start_dttm"), add_hours("block_vent_start_dttm", F.lit(hours)).alias("stop_dttm")
    )


def scoring_days(spans: DataFrame) -> DataFrame:
    """``start_dttm`` = anchor and ``n_days``, the days that start at or before the last vital (at least 1)."""
    hours = hours_between(F.col("block_vent_start_dttm"), F.col("block_last_vital_dttm"))
    days = F.greatest(F.floor(hours / 24) + 1, F.lit(1)).cast("int")
    return spans.select(KEY, F.col("block_vent_start_dttm").alias("start_dttm"), days.alias("n_days"))


def _daily(windows: DataFrame) -> bool:
    return "n_days" in windows.columns


def _keys(windows: DataFrame) -> list[str]:
    return [KEY, "day"] if _daily(windows) else [KEY]


def in_windows(events: DataFrame, windows: DataFrame, ts_col: str, lookback_hours: float = 0.0) -> DataFrame:
    """Events of each window; with days, one row for every ``day`` in which an event counts."""
    return (events_in_days if _daily(windows) else events_in_window)(events, windows, ts_col, lookback_hours)


def worst_labs(labs: DataFrame, windows: DataFrame) -> DataFrame:
    """Max creatinine and bilirubin, min platelets and PaO2, timed by order time."""
    df = clean.bound_by_category(labs, rules.SCORE_LAB_BOUNDS, "lab_category", "lab_value_numeric", mode="drop")
    df = in_windows(df.where(F.col("lab_order_dttm").isNotNull()), windows, "lab_order_dttm")
    def v(c: str) -> Column:
        return F.when(F.col("lab_category") == c, F.col("lab_value_numeric"))

    return df.groupBy(*_keys(windows)).agg(
        F.max(v("creatinine")).alias("creatinine_max"),
        F.max(v("bilirubin_total")).alias("bilirubin_total_max"),
        F.min(v("platelet_count")).alias("platelet_count_min"),
        F.min(v("po2_arterial")).alias("po2_arterial_min"),
    )


def pao2_from_spo2(spo2: Column) -> Column:
    """PaO2 imputed from SpO2 (percent) below 97 by the inverted dissociation curve."""
    s = spo2 / F.lit(100.0)
    a = F.lit(11700.0) / (F.lit(1.0) / s - F.lit(1.0))
    b = F.sqrt(F.lit(50.0 ** 3) + a * a)
    return F.when(spo2 < 97, F.cbrt(b + a) - F.cbrt(b - a))


def worst_vitals(vitals: DataFrame, windows: DataFrame) -> DataFrame:
    """Lowest charted MAP (>= 30), lowest SpO2 (60 to 100) and lowest PaO2 imputed from SpO2."""
    cat, v = F.col("vital_category"), F.col("vital_value")
    df = vitals.where(((cat == "map") & (v >= 30)) | ((cat == "spo2") & v.between(60, 100)))
    df = in_windows(df, windows, "recorded_dttm")
    spo2 = F.when(cat == "spo2", v)
    return df.groupBy(*_keys(windows)).agg(
        F.min(F.when(cat == "map", v)).alias("map_min"),
        F.min(spo2).alias("spo2_min"),
        F.min(pao2_from_spo2(spo2)).alias("pao2_imputed_min"),
    )


def worst_gcs(assessments: DataFrame, windows: DataFrame) -> DataFrame:
    """Lowest total coma score in the window (no range check)."""
    df = assessments.where((F.col("assessment_category") == "gcs_total") & F.col("numerical_value").isNotNull())
    return in_windows(df, windows, "recorded_dttm").groupBy(*_keys(windows)).agg(F.min("numerical_value").alias("gcs_total_min"))


def window_weight(vitals: DataFrame, windows: DataFrame) -> DataFrame:
    """The first non-null weight in the window (earliest, then smaller value); a day
    without one has that of the nearest earlier day."""
    w = vitals.where((F.col("vital_category") == "weight_kg") & F.col("vital_value").isNotNull())
    weights = in_windows(w, windows, "recorded_dttm").groupBy(*_keys(windows)).agg(
        F.min_by("vital_value", F.struct("recorded_dttm", "vital_value")).alias("weight_kg")
    )
    if not _daily(windows):
        return weights
    days = windows.select(KEY, F.explode(F.sequence(F.lit(1), "n_days")).alias("day"))
    filled = fill_forward(days.join(weights, [KEY, "day"], "left"), [KEY], ["day"], ["weight_kg"])
    return filled.where(F.col("weight_kg").isNotNull())


def peak_pressors(meds: DataFrame, vitals: DataFrame, windows: DataFrame) -> DataFrame:
    """Highest converted dose of each scored drug in the window, using the
    window's first weight; blocks without a weight get no row."""
    df = in_windows(meds.where(F.col("med_category").isin(rules.SCORED_PRESSORS)), windows, "admin_dttm")
    df = clean.convert_doses(df.join(window_weight(vitals, windows), _keys(windows)), "weight_kg", rules.SCORED_PRESSORS)
    return df.groupBy(*_keys(windows)).agg(
        *[F.max(F.when(F.col("med_category") == d, F.col("med_dose_converted"))).alias(f"{d}_max") for d in rules.SCORED_PRESSORS]
    )


def support_rows(resp: DataFrame, windows: DataFrame) -> DataFrame:
    """Raw respiratory rows in the window, classified, bounded and FiO2-completed."""
    df = in_windows(resp, windows, "recorded_dttm")
    df = clean.rescale_fio2(clean.normalize_types(df), by="day" if _daily(windows) else None)
    return clean.complete_fio2(clean.null_outliers(clean.classify_device(df)))


def peak_support(resp: DataFrame, windows: DataFrame) -> DataFrame:
    """Maximum completed FiO2 and the most intensive device class in the window."""
    rank = F.array_position(F.array(*[F.lit(d) for d in rules.DEVICE_RANK]), F.col("device_class"))
    return support_rows(resp, windows).groupBy(*_keys(windows)).agg(
        F.max("fio2_full").alias("fio2_max"),
        F.min_by(F.col("device_class"), F.when(rank > 0, rank)).alias("resp_support_max"),
    )


def _band(value: Column, bands, above: bool = False) -> Column:
    expr = None
    for score, limit in bands:
        cond = (value >= limit) if above else (value < limit)
        expr = F.when(cond, F.lit(score)) if expr is None else expr.when(cond, F.lit(score))
    return expr.otherwise(F.lit(0))


def organ_scores(worst: DataFrame) -> DataFrame:
    """Oxygenation ratios and six organ scores (0 to 4; first matching band wins; missing is 0)."""
    fio2 = F.col("fio2_max")

    def ratio(c: str) -> Column:
        return F.when(fio2 != 0, F.col(c) / fio2)

    df = worst.withColumns({"p_f": ratio("po2_arterial_min"), "p_f_imputed": ratio("pao2_imputed_min"), "s_f": ratio("spo2_min")})
    dop, dob = F.col("dopamine_max"), F.col("dobutamine_max")
    epi, ne = F.col("epinephrine_max"), F.col("norepinephrine_max")

    def in_low(c: Column) -> Column:
        return (c > 0) & (c <= 0.1)

    cv = (
        F.when((dop > 15) | (epi > 0.1) | (ne > 0.1), F.lit(4))
        .when((dop > 5) | in_low(epi) | in_low(ne), F.lit(3))
        .when(((dop > 0) & (dop <= 5)) | (dob > 0), F.lit(2))
        .when(F.col("map_min") < 70, F.lit(1))
        .otherwise(F.lit(0))
    )
    supported = F.coalesce(F.col("resp_support_max").isin("imv", "nippv", "cpap"), F.lit(False))

    def resp_band(pf: Column) -> Column:
        return (
            F.when(supported & (pf < 100), F.lit(4))
            .when(supported & (pf < 200), F.lit(3))
            .when((pf >= 200) & (pf < 300), F.lit(2))
            .when((pf >= 300) & (pf < 400), F.lit(1))
            .otherwise(F.lit(0))
        )

    gcs = F.col("gcs_total_min")
    cns = (
        F.when(gcs < 6, F.lit(4))
        .when(gcs.between(6, 9), F.lit(3))
        .when(gcs.between(10, 12), F.lit(2))
        .when(gcs.between(13, 14), F.lit(1))
        .otherwise(F.lit(0))
    )
    return df.withColumns(
        {
            "sofa_cv_97": cv,
            "sofa_coag": _band(F.col("platelet_count_min"), [(4, 20), (3, 50), (2, 100), (1, 150)]),
            "sofa_liver": _band(F.col("bilirubin_total_max"), [(4, 12), (3, 6), (2, 2), (1, 1.2)], above=True),
            "sofa_resp": F.greatest(resp_band(F.col("p_f")), resp_band(F.col("p_f_imputed"))),
            "sofa_cns": cns,
            "sofa_renal": _band(F.col("creatinine_max"), [(4, 5), (3, 3.5), (2, 2), (1, 1.2)], above=True),
        }
    ).withColumns({c: F.col(c).cast("int") for c in SCORES})


RATIOS = ["p_f", "p_f_imputed", "s_f"]


def missing_ratios(scores: DataFrame) -> DataFrame:
    """Per oxygenation ratio, the scored blocks for which it is missing (a null share if there are no blocks)."""
    counts = scores.agg(F.count("*").alias("n_blocks"), *[F.count_if(F.col(r).isNull()).alias(r) for r in RATIOS])
    cells = F.array(*[F.struct(F.lit(r).alias("ratio"), F.col(r).alias("n_missing")) for r in RATIOS])
    return counts.select("n_blocks", F.inline(cells)).select(
        "ratio", "n_blocks", "n_missing", F.try_divide("n_missing", "n_blocks").alias("missing_share")
    )


SCORES = ["sofa_cv_97", "sofa_coag", "sofa_liver", "sofa_resp", "sofa_cns", "sofa_renal"]


def worst_values(tables: dict, windows: DataFrame) -> DataFrame:
    """Peak support left-joined with the other worst values (blocks without a
    respiratory row in the window are absent)."""
    out = peak_support(tables["respiratory_support"], windows)
    for part in (
        worst_labs(tables["labs"], windows),
        worst_vitals(tables["vitals"], windows),
        worst_gcs(tables["patient_assessments"], windows),
        peak_pressors(tables["medication_admin_continuous"], tables["vitals"], windows),
    ):
        out = out.join(part, _keys(windows), "left")
    return out


def sofa_total(scores: DataFrame, dialysis: DataFrame | None, windows: DataFrame, lookback_hours: float = 72.0) -> DataFrame:
    """Dialysis in ``[start - lookback, stop]`` forces the renal score to 4; adds ``sofa_total``."""
    df = scores
    if dialysis is not None:
        on = in_windows(dialysis, windows, "recorded_dttm", lookback_hours).select(*_keys(windows)).distinct().withColumn("_crrt", F.lit(True))
        df = df.join(on, _keys(windows), "left").withColumn(
            "sofa_renal", F.when(F.col("_crrt"), F.lit(4)).otherwise(F.col("sofa_renal")).cast("int")
        ).drop("_crrt")
    total = F.col(SCORES[0])
    for c in SCORES[1:]:
        total = total + F.col(c)
    return df.withColumn("sofa_total", total.cast("int"))
