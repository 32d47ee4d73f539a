"""Profiling, audits and descriptive tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.timecols import local_wall
from . import scan

KEY = "encounter_block"


def distinct_counts(df: DataFrame, cols: Mapping[str, str]) -> DataFrame:
    """Exact distinct non-null counts, one column per output name."""
    return df.agg(*[F.count_distinct(F.col(c)).cast("long").alias(name) for name, c in cols.items()])


QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def value_counts(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """How often each value occurs in each group, null included, as a stored table: all
    statistics then come from it, and the rows are read once.  Rows with a null key are left out."""
    counts = df.dropna(subset=list(by)).groupBy(*by, F.col(value).cast("double").alias("_value"))
    return scan.cut(counts.agg(F.count("*").alias("_n")))


def exact_quantiles(df: DataFrame, value: str, by: Sequence[str], probs: Mapping[str, float] = QUARTILES) -> DataFrame:
    """Exact quantiles per group, linear between neighbours, one column per name in ``probs``.

    Groups without a value, or with a null key, have no row.
    """
    return quantiles_of_counts(value_counts(df, value, by), by, probs)


def quantiles_of_counts(counts: DataFrame, by: Sequence[str], probs: Mapping[str, float] = QUARTILES) -> DataFrame:
    """The quantiles of :func:`exact_quantiles` from :func:`value_counts`.

    Counts are added up over ranges of values, so no task holds all values of a group.
    """
    by = list(by)
    counts = counts.where(F.col("_value").isNotNull())
    upto = scan.running_sums(scan.add_ranges(counts, by, "_value"), by, ["_value"], {"_upto": F.col("_n")})
    placed = upto.join(counts.groupBy(*by).agg(F.sum("_n").alias("_size")), by)
    parts, results = [], []
    for name, p in probs.items():
        at = (F.col("_size") - 1) * F.lit(float(p))
        parts += [
            F.min(F.when(F.col("_upto") > F.floor(at), F.col("_value"))).alias(f"_low_{name}"),
            F.min(F.when(F.col("_upto") > F.ceil(at), F.col("_value"))).alias(f"_high_{name}"),
            F.max(at - F.floor(at)).alias(f"_part_{name}"),
        ]
        low, high, part = (F.col(f"_{k}_{name}") for k in ("low", "high", "part"))
        results.append(F.when(low == high, low).otherwise((1 - part) * low + part * high).alias(name))
    return placed.groupBy(*by).agg(*parts).select(*by, *results)


def numeric_summary(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Per group: non-null count, nulls, min, exact quartiles (linear interpolation), mean and max.

    Rows with a null key are left out.
    """
    counts, v, n = value_counts(df, value, by), F.col("_value"), F.col("_n")
    known = F.coalesce(F.sum(F.when(v.isNotNull(), n)), F.lit(0))
    summary = counts.groupBy(*by).agg(
        known.alias("n"), (F.sum("_n") - known).alias("n_missing"), F.min(v).alias("min"), F.max(v).alias("max"),
        F.try_divide(F.sum(v * n), known).alias("mean"),
    )
    return summary.join(quantiles_of_counts(counts, by), list(by), "left").select(
        *by, "n", "n_missing", "min", "q1", "median", "q3", "mean", "max"
    )


def dose_summary(meds: DataFrame, drugs: Sequence[str] = rules.SUMMARY_DRUGS) -> DataFrame:
    """Per drug and unit as written: rows, missing doses, range and quartiles."""
    by = ["med_category", "med_dose_unit"]
    found = numeric_summary(meds.where(F.col("med_category").isin(list(drugs))), "med_dose", by)
    return found.select(*by, (F.col("n") + F.col("n_missing")).alias("n_rows"), "n_missing", "min", "q1", "median", "q3", "max", (F.col("n") == 0).alias("all_missing"))


def unit_audit(meds: DataFrame, units: Mapping[str, Sequence[str]] = rules.AUDIT_UNITS) -> DataFrame:
    """Rows per drug and unit (exact text), labelled by unit validity."""
    counts = meds.where(F.col("med_category").isNotNull() & F.col("med_dose_unit").isNotNull()).groupBy("med_category", "med_dose_unit").agg(
        F.count("*").cast("long").alias("n_rows")
    )
    pairs = F.array(*[F.lit(f"{d}|{u}") for d, us in units.items() for u in us])
    key = F.concat_ws("|", "med_category", "med_dose_unit")
    label = (
        F.when(F.array_contains(pairs, key), F.lit("Valid"))
        .when(F.col("med_category").isin(list(units)), F.lit("Not an acceptable unit"))
        .otherwise(F.lit("Not a vasoactive"))
    )
    return counts.withColumn("unit_validity", label)


def grouped_histogram(df: DataFrame, value: str, by: str, bins: int = 30) -> DataFrame:
    """Equal-width bin counts over each group's own range (maximum in the last bin)."""
    rng = df.groupBy(by).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    b = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col(value) - F.col("_lo")) / width) + 1, F.lit(bins))
    ).cast("int")
    counts = df.where(F.col(value).isNotNull()).join(rng, by).withColumn("bin", b).groupBy(by, "bin", "_lo", "_hi").agg(
        F.count("*").cast("long").alias("n")
    )
    lo = F.col("_lo") + (F.col("bin") - 1) * width
    hi = F.when(F.col("bin") == bins, F.col("_hi")).otherwise(F.col("_lo") + F.col("bin") * width)
    return counts.select(by, "bin", lo.alias("bin_lo"), F.when(F.col("_hi") == F.col("_lo"), F.col("_hi")).otherwise(hi).alias("bin_hi"), "n")


def duplicate_audit(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Key values occurring more than once, per table, with the surplus rows."""
    parts = []
    for name, (df, keys) in tables.items():
        as_text = [F.coalesce(iso_utc(F.col(k)) if dict(df.dtypes)[k].startswith("timestamp") else F.col(k).cast("string"), F.lit("")) for k in keys]
        parts.append(
            df.groupBy(*keys).agg(F.count("*").alias("n_rows")).where(F.col("n_rows") > 1).select(
                F.lit(name).alias("table_name"), F.concat_ws("|", *as_text).alias("key_value"), F.col("n_rows").cast("long"),
                (F.col("n_rows") - 1).cast("long").alias("surplus"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def iso_utc(ts: Column) -> Column:
    """ISO-8601 text of an instant in UTC, with microseconds only when non-zero."""
    wall = local_wall(ts, "UTC")
    base = F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss")
    return F.when(F.pmod(F.unix_micros(ts), F.lit(1_000_000)) != 0, F.concat(base, F.date_format(wall, ".SSSSSS"))).otherwise(base)


def category_readiness(df: DataFrame, category: str, value: str, required: Sequence[str]) -> DataFrame:
    """Per required category (lower case): rows spelled exactly so, their stays and missing
    values, and rows that match only after ignoring case and outer blanks."""
    name = F.lower(F.trim(F.col(category)))
    exact = F.col(category) == F.col("category")
    v = F.col(value)
    found = df.withColumn("category", name).where(name.isin(list(required))).groupBy("category").agg(
        F.count_if(exact).alias("n_rows"),
        F.count_distinct(F.when(exact, F.col("hospitalization_id"))).alias("n_stays"),
        F.count_if(exact & (v.isNull() | F.isnan(v))).alias("n_without_value"),
        F.count_if(~exact).alias("n_misspelled"),
    )
    wanted = df.sparkSession.createDataFrame([(c,) for c in required], "category string")
    return wanted.join(found, "category", "left").fillna(0)


def null_percentages(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Percent of null values per column, long format."""
    aggs = df.agg(F.count("*").alias("_n"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    return aggs.select(F.expr(f"stack({len(cols)}, {stack}) as (column_name, _nulls)"), "_n").select(
        "column_name", (F.lit(100.0) * F.col("_nulls") / F.col("_n")).alias("pct")
    )


def never_measured(panel: DataFrame, variables: Mapping[str, Sequence[str]]) -> DataFrame:
    """Per rule set and variable, percent of blocks where the variable is always null."""
    allv = sorted({v for vs in variables.values() for v in vs})
    per = panel.groupBy(KEY).agg(*[F.count(F.col(v)).alias(v) for v in allv])
    agg = per.agg(F.count("*").alias("_n"), *[F.count_if(F.col(v) == 0).alias(v) for v in allv])
    rows = ", ".join(f"'{rs}', '{v}', `{v}`" for rs, vs in variables.items() for v in vs)
    n = sum(len(vs) for vs in variables.values())
    return agg.select(F.expr(f"stack({n}, {rows}) as (rule_set, variable, _never)"), "_n").select(
        "rule_set", "variable", (F.lit(100.0) * F.col("_never") / F.col("_n")).alias("pct_blocks_never")
    )


ROLLUP_FLAGS = ["patel_flag", "team_flag", "any_yellow_or_green_no_red", "all_green", "all_green_no_red"]


def block_rollup(flagged: DataFrame, mode: str, flags: Sequence[str] = ROLLUP_FLAGS, horizon: int = 72, flag_filter: Column | None = None,
                 value_filter: Column | None = None) -> DataFrame:
    """One row per block: ever-eligible flags, peak NE dose and mean PEEP and FiO2.

    Modes: ``whole`` (all rows); ``72h`` (flags within the horizon, values over
    the whole stay); ``baseline`` (flags within the horizon, values at clock 0);
    ``custom`` (caller's filters for flags and values).
    """
    within = F.col("time_from_vent") <= horizon
    if mode == "whole":
        ff, vf = F.lit(True), F.lit(True)
    elif mode == "72h":
        ff, vf = within, F.lit(True)
    elif mode == "baseline":
        ff, vf = within, F.col("time_from_vent") == 0
    elif mode == "custom":
        ff, vf = (flag_filter if flag_filter is not None else F.lit(True)), (value_filter if value_filter is not None else F.lit(True))
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return flagged.groupBy(KEY).agg(
        *[F.max(F.when(ff, F.col(f))).cast("int").alias(f"ever_{f}") for f in flags],
        F.max(F.when(vf, F.col("ne_calc_last"))).alias("max_ne"),
        F.avg(F.when(vf, F.col("max_peep_set"))).alias("mean_peep"),
        F.avg(F.when(vf, F.col("min_fio2_set"))).alias("mean_fio2"),
    ).withColumn("mode", F.lit(mode))


def timeline_audit(spans: DataFrame, blocks: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Counts of blocks with missing or impossible timeline fields."""
    df = spans.join(blocks.select(KEY, "admission_dttm", "discharge_dttm"), KEY, "left").join(
        outcomes.select(KEY, "death_dttm"), KEY, "left"
    )
    gap = (F.unix_micros("block_last_vital_dttm") - F.unix_micros("death_dttm")) / F.lit(3.6e9)
    death_before = F.coalesce(F.col("death_dttm") < F.col("block_last_vital_dttm"), F.lit(False))
    agg = df.agg(
        F.count_if(F.col("admission_dttm").isNull()).alias("null_admission"),
        F.count_if(F.col("discharge_dttm").isNull()).alias("null_discharge"),
        F.count_if(F.col("block_last_vital_dttm") < F.col("block_vent_start_dttm")).alias("last_vital_before_anchor"),
        F.count_if(death_before).alias("death_before_last_vital"),
        F.max(F.when(death_before, gap)).alias("_gap"),
    )
    checks = ["null_admission", "null_discharge", "last_vital_before_anchor", "death_before_last_vital"]
    stack = ", ".join(f"'{c}', `{c}`" for c in checks)
    return agg.select(F.expr(f"stack(4, {stack}) as (check_name, n_blocks)"), "_gap").select(
        "check_name", F.col("n_blocks").cast("long"),
        F.when(F.col("check_name") == "death_before_last_vital", F.col("_gap")).alias("max_gap_hours"),
    )


def approx_quantiles(df: DataFrame, value: str, by: str, probs: Sequence[float] = (0.25, 0.5, 0.75), accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate quantiles per group (a mergeable sketch, one pass).

    ``percentile_approx`` with accuracy 10000 has a relative rank error of
    1/10000, well inside a 1% rank tolerance, and returns observed values.
    """
    q = F.percentile_approx(F.col(value), list(probs), accuracy)
    return df.where(F.col(value).isNotNull()).groupBy(by).agg(F.count("*").cast("long").alias("n"), q.alias("_q")).select(
        by, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")
    )


TABLE_ONE_CATEGORICAL = ["sex_category", "race_group", "ethnicity_category", "location_category", "is_dead"]
TABLE_ONE_CONTINUOUS = [
    "age_at_admission", "sofa_cv_97", "sofa_coag", "sofa_liver", "sofa_resp", "sofa_cns", "sofa_renal", "sofa_total",
    "max_ne", "mean_peep", "mean_fio2",
]


def table_one(blocks: DataFrame, subsets: Mapping[str, Column], categorical: Sequence[str] = TABLE_ONE_CATEGORICAL,
              continuous: Sequence[str] = TABLE_ONE_CONTINUOUS, pressor: str = "max_ne") -> DataFrame:
    """Descriptive table for overlapping subsets of blocks, long format.

    Rows: ``n`` per subset; ``n (%)`` per level of each categorical variable
    (null shown as 'Missing'); ``median [Q1, Q3]`` per continuous variable;
    vasopressor status (> 0, = 0, missing).  Subset membership is exploded so
    all subsets are summarised by one grouped aggregate each.
    """
    member = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in subsets.items()]))
    df = blocks.withColumn("subset", F.explode(member))
    df = df.withColumn(
        "vasopressor_status",
        F.when(F.col(pressor) > 0, F.lit("> 0")).when(F.col(pressor) == 0, F.lit("= 0")).otherwise(F.lit("Missing")),
    )
    sizes = df.groupBy("subset").agg(F.count("*").alias("n_subset"))
    cats = list(categorical) + ["vasopressor_status"]
    stack = ", ".join(f"'{c}', cast(`{c}` as string)" for c in cats)
    levels = df.select("subset", F.expr(f"stack({len(cats)}, {stack}) as (variable, level)")).withColumn(
        "level", F.coalesce("level", F.lit("Missing"))
    )
    cat_rows = levels.groupBy("subset", "variable", "level").agg(F.count("*").alias("n")).join(sizes, "subset").select(
        "subset", "variable", "level", F.col("n").cast("long"), (F.lit(100.0) * F.col("n") / F.col("n_subset")).alias("pct"),
        F.lit(None).cast("double").alias("median"), F.lit(None).cast("double").alias("q1"), F.lit(None).cast("double").alias("q3"),
    )
    cstack = ", ".join(f"'{c}', cast(`{c}` as double)" for c in continuous)
    vals = df.select("subset", F.expr(f"stack({len(continuous)}, {cstack}) as (variable, value)"))
    by = ["subset", "variable"]
    cont_rows = vals.groupBy(*by).agg(F.count("value").cast("long").alias("n")).join(exact_quantiles(vals, "value", by), by, "left").select("subset", "variable", F.lit(None).cast("string").alias("level"), "n", F.lit(None).cast("double").alias("pct"), "median", "q1", "q3")
    n_rows = sizes.select("subset", F.lit("n").alias("variable"), F.lit(None).cast("string").alias("level"), F.col("n_subset").cast("long").alias("n"),
                          F.lit(100.0).alias("pct"), *[F.lit(None).cast("double").alias(c) for c in ("median", "q1", "q3")])
    out = n_rows.unionByName(cat_rows).unionByName(cont_rows)
    summary = F.when(
        F.col("median").isNotNull(),
        F.format_string("%.1f [%.1f, %.1f]", F.col("median"), F.col("q1"), F.col("q3")),
    ).otherwise(F.format_string("%d (%.1f%%)", F.col("n"), F.coalesce(F.col("pct"), F.lit(0.0))))
    return out.withColumn("summary", summary)


FIRST_HOUR_VALUES = ["ne_calc_min", "max_peep_set", "min_fio2_set"]
FIRST_HOUR_SUBSETS = {
    "All Encounters": None,
    "Patel Criteria": "patel_flag",
    "TEAM Criteria": "team_flag",
    "Yellow Criteria": "any_yellow_or_green_no_red",
    "Green Criteria": "all_green",
}
SCORE_COLUMNS = ["sofa_cv_97", "sofa_coag", "sofa_renal", "sofa_liver", "sofa_resp", "sofa_cns", "sofa_total"]


def first_hour_rows(flagged: DataFrame, subsets: Mapping[str, str | None] = FIRST_HOUR_SUBSETS,
                    values: Sequence[str] = FIRST_HOUR_VALUES) -> DataFrame:
    """Per block and subset, the panel values at the block's first qualifying hour
    (the first hour at all for a subset without a flag); one aggregate pass."""
    row = F.struct(*[F.col(v) for v in values])
    aggs = [
        F.min_by(row if flag is None else F.when(F.col(flag) == 1, row), F.when(F.lit(True) if flag is None else F.col(flag) == 1, F.col("time_from_vent"))).alias(f"s{i}")
        for i, flag in enumerate(subsets.values())
    ]
    per = flagged.groupBy(KEY).agg(*aggs)
    stack = ", ".join(f"'{name}', `s{i}`" for i, name in enumerate(subsets))
    long = per.select(KEY, F.expr(f"stack({len(subsets)}, {stack}) as (subset, v)")).where(F.col("v").isNotNull())
    return long.select(KEY, "subset", *[F.col(f"v.{v}").alias(v) for v in values])


def table_one_first_hour(rows: DataFrame, categorical: Sequence[str], normal: Sequence[str], skewed: Sequence[str]) -> DataFrame:
    """Descriptive table per subset: ``n (%)`` per level, ``mean (SD)`` for roughly
    normal variables and ``median [Q1, Q3]`` for skewed ones (scores), long format."""
    sizes = rows.groupBy("subset").agg(F.count("*").alias("n_subset"))
    stack = ", ".join(f"'{c}', cast(`{c}` as string)" for c in categorical)
    levels = rows.select("subset", F.expr(f"stack({len(categorical)}, {stack}) as (variable, level)")).withColumn(
        "level", F.coalesce("level", F.lit("Missing"))
    )
    none = F.lit(None).cast("double")
    cat_rows = levels.groupBy("subset", "variable", "level").agg(F.count("*").alias("n")).join(sizes, "subset").select(
        "subset", "variable", "level", F.col("n").cast("long"), (F.lit(100.0) * F.col("n") / F.col("n_subset")).alias("pct"),
        none.alias("mean"), none.alias("sd"), none.alias("median"), none.alias("q1"), none.alias("q3"),
    )
    cont = list(normal) + list(skewed)
    cstack = ", ".join(f"'{c}', cast(`{c}` as double)" for c in cont)
    vals = rows.select("subset", F.expr(f"stack({len(cont)}, {cstack}) as (variable, value)"))
    num_rows = vals.groupBy("subset", "variable").agg(
        F.count("value").cast("long").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"),
    ).join(exact_quantiles(vals, "value", ["subset", "variable"]), ["subset", "variable"], "left").select("subset", "variable", F.lit(None).cast("string").alias("level"), "n", none.alias("pct"), "mean", "sd", "median", "q1", "q3")
    out = cat_rows.unionByName(num_rows)
    is_skewed = F.col("variable").isin(list(skewed))
    summary = (
        F.when(F.col("level").isNotNull(), F.format_string("%d (%.1f%%)", F.col("n"), F.col("pct")))
        .when(is_skewed, F.format_string("%.1f [%.1f, %.1f]", F.col("median"), F.col("q1"), F.col("q3")))
        .otherwise(F.format_string("%.2f (%.2f)", F.col("mean"), F.coalesce(F.col("sd"), F.lit(0.0))))
    )
    return out.withColumn("summary", summary)
