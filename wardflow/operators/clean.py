"""Projections, filters and value cleaning."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.timecols import SITE_TZ, is_weekday, local_wall

RESP_LABELS = ["device_name", "device_category", "mode_name", "mode_category"]
RESP_SETTINGS = [
    "fio2_set", "lpm_set", "resp_rate_set", "peep_set", "resp_rate_obs", "tidal_volume_set",
    "pressure_control_set", "pressure_support_set", "peak_inspiratory_pressure_set",
]


def clean_double(c) -> Column:
    """A double with NaN (and unparsable text) turned into null."""
    col = F.col(c) if isinstance(c, str) else c
    d = col.try_cast("double")
    return F.when(~F.isnan(d), d)


def normalize_types(
    df: DataFrame,
    lower: Iterable[str] = RESP_LABELS,
    numeric: Iterable[str] = RESP_SETTINGS,
    ids_as_text: bool = False,
) -> DataFrame:
    """Lower-case label columns and make measurements doubles with NaN as null.

    With ``ids_as_text`` every ``*_id`` column becomes its decimal text.
    Idempotent: applying it twice gives the same rows.
    """
    out = {}
    for c in lower:
        if c in df.columns:
            out[c] = F.lower(F.col(c))
    for c in numeric:
        if c in df.columns:
            out[c] = clean_double(c)
    if ids_as_text:
        for c in df.columns:
            if c.endswith("_id"):
                out[c] = F.col(c).cast("string")
    return df.withColumns(out)


def to_site_time(df: DataFrame, ts_col: str, tz: str = SITE_TZ, prefix: str = "recorded") -> DataFrame:
    """Add the site-local wall time, date, hour and a Monday-to-Friday flag."""
    wall = local_wall(ts_col, tz)
    return (
        df.withColumn(f"{prefix}_local", wall)
        .withColumn(f"{prefix}_date", F.to_date(F.col(f"{prefix}_local")))
        .withColumn(f"{prefix}_hour", F.hour(F.col(f"{prefix}_local")))
        .withColumn("is_weekday", is_weekday(F.col(f"{prefix}_date")))
    )


def _nulls_last(c: str) -> Column:
    return F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v"))


def dedupe_by_key(df: DataFrame, keys: list[str], order: list[str] | None = None) -> DataFrame:
    """Keep one whole row per key: the first by ``order`` (nulls last), then by
    every other column ascending with nulls last.

    Written as a ``min`` over a struct so the choice is a partial (map-side)
    aggregate: a hot key never lands whole in one task.
    """
    order = list(order or [])
    rest = [c for c in df.columns if c not in keys and c not in order]
    sort_key = F.struct(*[_nulls_last(c).alias(f"k{i}") for i, c in enumerate(order + rest)])
    payload = F.struct(*[F.col(c) for c in df.columns if c not in keys])
    best = df.groupBy(*keys).agg(F.min(F.struct(sort_key.alias("s"), payload.alias("p"))).alias("best"))
    return best.select(*keys, *[F.col(f"best.p.{c}").alias(c) for c in df.columns if c not in keys]).select(
        *df.columns
    )


def null_outliers(df: DataFrame, bounds: Mapping[str, tuple[float, float]] = rules.RESP_BOUNDS) -> DataFrame:
    """Blank values outside inclusive ``[lo, hi]``; nothing is clamped or dropped."""
    return df.withColumns(
        {c: F.when(F.col(c).between(lo, hi), F.col(c)) for c, (lo, hi) in bounds.items() if c in df.columns}
    )


def _literal_map(d: Mapping) -> Column:
    items = []
    for k, v in d.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def bound_by_category(
    df: DataFrame,
    bounds: Mapping[str, tuple[float, float]] = rules.VITAL_BOUNDS,
    category: str = "vital_category",
    value: str = "vital_value",
    mode: str = "null",
) -> DataFrame:
    """Per-category inclusive bounds on a long table.

    Rows whose category has no bounds are dropped.  ``mode='null'`` blanks an
    out-of-range value and keeps the row; ``mode='drop'`` also removes rows with
    a null or out-of-range value.
    """
    lo = F.try_element_at(_literal_map({k: v[0] for k, v in bounds.items()}), F.col(category))
    hi = F.try_element_at(_literal_map({k: v[1] for k, v in bounds.items()}), F.col(category))
    kept = df.where(F.col(category).isin(list(bounds)))
    inside = F.col(value).between(lo, hi)
    if mode == "null":
        return kept.withColumn(value, F.when(inside, F.col(value)))
    if mode == "drop":
        return kept.where(inside)
    raise ValueError(f"unknown mode {mode!r}")


def rescale_fio2(df: DataFrame, col: str = "fio2_set", by: str | None = None) -> DataFrame:
    """Divide values above 1 by 100 when the table-wide mean shows percent charting.

    The mean is a scalar subquery that Spark evaluates once and inlines.  With ``by``
    each value of that column, which has few, goes by a mean of its own.
    """
    if by is None:
        percent = df.select(F.avg(col)).scalar() > 1
    else:
        df = df.join(df.groupBy(by).agg((F.avg(col) > 1).alias("_percent")), by, "left")
        percent = F.col("_percent")
    return df.withColumn(col, F.when(percent & (F.col(col) > 1), F.col(col) / 100.0).otherwise(F.col(col))).drop("_percent")


def cannula_fio2(lpm: Column) -> Column:
    """FiO2 for a whole nasal-cannula flow of 1 to 10 L/min, else null."""
    whole = (lpm == F.floor(lpm)) & lpm.between(1, 10)
    return F.when(whole, F.try_element_at(_literal_map(rules.CANNULA_FIO2), lpm.cast("int")))


def impute_fio2_from_flow(df: DataFrame) -> DataFrame:
    """Fill null FiO2 on nasal-cannula rows from a whole flow of 1 to 10 L/min.

    Adds ``fio2_imputed`` (true where a value was filled).
    """
    guess = F.when(
        (F.col("device_category") == "nasal cannula") & F.col("fio2_set").isNull(), cannula_fio2(F.col("lpm_set"))
    )
    return df.withColumn("fio2_imputed", guess.isNotNull()).withColumn("fio2_set", F.coalesce("fio2_set", guess))


def imputed_fio2_counts(df: DataFrame) -> DataFrame:
    """Rows imputed per flow value, from the output of :func:`impute_fio2_from_flow`."""
    return (
        df.where("fio2_imputed")
        .groupBy("lpm_set")
        .agg(F.first("fio2_set").alias("imputed_fio2"), F.count("*").alias("n_rows"))
    )


def classify_device(df: DataFrame) -> DataFrame:
    """Infer a missing device category from the row's own mode and settings (``device_class``)."""
    cat, mode = F.col("device_category"), F.col("mode_category")
    fio2, lpm = F.col("fio2_set"), F.col("lpm_set")
    no_vent_settings = F.col("peep_set").isNull() & F.col("tidal_volume_set").isNull()
    inferred = (
        F.when(mode.isin(rules.VENT_MODES), F.lit("imv"))
        .when(no_vent_settings & (fio2 == 0.21) & lpm.isNull(), F.lit("room air"))
        .when(no_vent_settings & fio2.isNull() & (lpm == 0), F.lit("room air"))
        .when(no_vent_settings & fio2.isNull() & (lpm > 0) & (lpm <= 20), F.lit("nasal cannula"))
        .when(no_vent_settings & fio2.isNull() & (lpm > 20), F.lit("high flow nc"))
    )
    return df.withColumn("device_class", F.coalesce(cat, inferred))


def complete_fio2(df: DataFrame) -> DataFrame:
    """``fio2_full``: charted FiO2, else 0.21 on room air, else 0.24 + 0.04 x LPM on a cannula."""
    cls = F.col("device_class")
    return df.withColumn(
        "fio2_full",
        F.coalesce(
            F.col("fio2_set"),
            F.when(cls == "room air", F.lit(0.21)),
            F.when((cls == "nasal cannula") & F.col("lpm_set").isNotNull(), F.lit(0.24) + F.lit(0.04) * F.col("lpm_set")),
        ),
    )


def recode_race(df: DataFrame, col: str = "race_category", out: str = "race_group") -> DataFrame:
    """Black, White or Other for the listed exact labels; anything else Missing."""
    return df.withColumn(out, F.coalesce(F.try_element_at(_literal_map(rules.RACE_GROUPS), F.col(col)), F.lit("Missing")))


def keep_rate_doses(meds: DataFrame) -> DataFrame:
    """Non-null doses whose unit, lower-cased, contains ``/hr`` or ``/min``."""
    unit = F.lower(F.col("med_dose_unit"))
    return meds.where(F.col("med_dose").isNotNull() & (unit.contains("/hr") | unit.contains("/min")))


def _unit_table(drugs: Iterable[str]) -> tuple[Column, Column]:
    factor, power = {}, {}
    for drug in drugs:
        for unit, (f, p) in rules.DOSE_UNITS[drug].items():
            factor[f"{drug}|{unit}"] = f
            power[f"{drug}|{unit}"] = p
    return _literal_map(factor), _literal_map(power)


def convert_doses(meds: DataFrame, weight: str = "weight_kg", drugs: Iterable[str] | None = None) -> DataFrame:
    """``med_dose_converted``: the dose in its drug's standard unit, rounded to 5 places.

    Units are matched lower-cased and untrimmed ('milli-units' reads as
    'milliunits').  Weight-based units need ``weight``; an unknown unit or a
    missing needed weight gives null, and so does a weight of 0 to divide by.
    """
    drugs = list(drugs or rules.DOSE_UNITS)
    fmap, pmap = _unit_table(drugs)
    unit = F.replace(F.lower(F.col("med_dose_unit")), F.lit("milli-units"), F.lit("milliunits"))
    key = F.concat_ws("|", F.col("med_category"), unit)
    factor = F.try_element_at(fmap, key)
    power = F.try_element_at(pmap, key)
    w = F.col(weight)
    scaled = (
        F.when(power == 0, F.col("med_dose") * factor)
        .when(power == -1, F.col("med_dose") * F.try_divide(factor, w))
        .when(power == 1, F.col("med_dose") * (factor * w))
    )
    return meds.withColumn("med_dose_converted", F.round(scaled, 5))
