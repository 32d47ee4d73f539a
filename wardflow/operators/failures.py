"""Failure attribution for blocks that never (or not yet) became eligible.

Components carry a polarity: most are "met" when 1, while barriers
(tracheostomy, paralytics) and red flags are met when 0.  Everything is
reduced per (criterion, block) in one aggregate over the stacked panel.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from . import eligibility as el
from . import scan
from .profile import exact_quantiles

KEY = "encounter_block"
NEGATIVE = set(el.RED) | {"any_red", "hourly_trach", "paralytics_flag"}
BARRIERS = ["hourly_trach", "paralytics_flag"]

# Components examined for never-eligible blocks, in tie-break order.
FAILURE_COMPONENTS: dict[str, list[str]] = {
    "Patel": el.PATEL + ["patel_resp_flag", "patel_cardio_flag"] + BARRIERS,
    "TEAM": el.TEAM + BARRIERS,
    "Yellow": BARRIERS + el.RED + el.YELLOW + el.GREEN,
    "Green": BARRIERS + el.GREEN,
}
# Overall flag defining "never eligible" per criterion.
NEVER_FLAGS = {"Patel": "patel_flag", "TEAM": "team_flag", "Yellow": "any_yellow_or_green_no_red", "Green": "all_green_no_red"}


def met(c: str) -> Column:
    """The component is satisfied in the row."""
    return (F.col(c) == 0) if c in NEGATIVE else (F.col(c) == 1)


def never_eligible(flagged: DataFrame, flags: Mapping[str, str] = NEVER_FLAGS) -> DataFrame:
    """``(criterion, encounter_block)`` of blocks whose flag is never 1."""
    aggs = [F.max(F.col(f)).alias(c) for c, f in flags.items()]
    per = flagged.groupBy(KEY).agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}`" for c in flags)
    return per.select(KEY, F.expr(f"stack({len(flags)}, {stack}) as (criterion, ever)")).where(
        F.coalesce(F.col("ever"), F.lit(0)) != 1
    ).select("criterion", KEY)


def _component_table(flagged: DataFrame, population: DataFrame, components: Mapping[str, Sequence[str]], agg) -> DataFrame:
    """Per criterion, block and component: ``agg(c)`` over the block's rows, long format.

    The panel is aggregated once for the components of all criteria.
    """
    used = list(dict.fromkeys(c for comps in components.values() for c in comps))
    per = flagged.groupBy(KEY).agg(F.count("*").alias("_rows"), *[agg(c).alias(c) for c in used])

    def cells(comps: Sequence[str]) -> Column:
        return F.array(*[F.struct(F.lit(i).alias("pos"), F.lit(c).alias("component"), F.col(c).alias("value")) for i, c in enumerate(comps)])

    own = F.coalesce(*[F.when(F.col("criterion") == crit, cells(comps)) for crit, comps in components.items()])
    return population.join(per, KEY).select("criterion", KEY, "_rows", F.inline(own))


def _population_sizes(population: DataFrame, criteria: Sequence[str]) -> DataFrame:
    spark = population.sparkSession
    crits = spark.createDataFrame([(c, i) for i, c in enumerate(criteria)], "criterion string, _order int")
    sizes = population.groupBy("criterion").agg(F.count("*").alias("n_pop"))
    return crits.join(sizes, "criterion", "left").select("criterion", "_order", F.coalesce("n_pop", F.lit(0)).alias("n_pop"))


def component_failure_rates(flagged: DataFrame, population: DataFrame, components: Mapping[str, Sequence[str]] = FAILURE_COMPONENTS) -> DataFrame:
    """Per criterion and component: share of the population's hours failed,
    and the blocks (count and share) that never met it."""
    per = _component_table(flagged, population, components, lambda c: F.count_if(met(c)))
    out = per.groupBy("criterion", "pos", "component").agg(
        F.sum(F.col("_rows") - F.col("value")).alias("_failed"),
        F.sum("_rows").alias("_hours"),
        F.count_if(F.col("value") == 0).alias("n_blocks_never_met"),
        F.count("*").alias("_n"),
    )
    return out.select(
        "criterion", "component", "pos",
        (F.col("_failed") / F.col("_hours")).alias("frac_hours_failed"),
        F.col("n_blocks_never_met").cast("long"),
        (F.col("n_blocks_never_met") / F.col("_n")).alias("frac_blocks_never_met"),
    )


def ever_failed_share(flagged: DataFrame, population: DataFrame, components: Mapping[str, Sequence[str]]) -> DataFrame:
    """Share of the population's blocks in which each component was ever 0,
    criteria side by side over the union of components (0 where unused)."""
    all_comps = []
    for comps in components.values():
        all_comps += [c for c in comps if c not in all_comps]
    per = _component_table(flagged, population, components, lambda c: F.max(F.when(F.col(c) == 0, 1).otherwise(0)))
    failed = per.groupBy("criterion", "component").agg(F.sum("value").alias("n_blocks"))
    sizes = _population_sizes(population, list(components))
    spark = flagged.sparkSession
    cells = spark.createDataFrame([(c, k) for c in all_comps for k in components], "component string, criterion string")
    return (
        cells.join(failed, ["criterion", "component"], "left")
        .join(sizes, "criterion", "left")
        .select(
            "component", "criterion",
            F.coalesce("n_blocks", F.lit(0)).cast("long").alias("n_blocks"),
            F.when(F.col("n_pop") > 0, F.coalesce("n_blocks", F.lit(0)) / F.col("n_pop")).otherwise(F.lit(0.0)).alias("share"),
        )
    )


def primary_blocker(flagged: DataFrame, population: DataFrame, components: Mapping[str, Sequence[str]] = FAILURE_COMPONENTS) -> DataFrame:
    """The component whose first met hour is latest (ties: earlier in the list);
    ``never_achieved`` when no component is ever met."""
    per = _component_table(flagged, population, components, lambda c: F.min(F.when(met(c), F.col("time_from_vent"))))
    best = per.groupBy("criterion", KEY).agg(
        F.max_by(F.struct("component", "value"), F.when(F.col("value").isNotNull(), F.struct(F.col("value"), (-F.col("pos")).alias("p")))).alias("b")
    )
    return best.select(
        "criterion", KEY,
        F.coalesce(F.col("b.component"), F.lit("never_achieved")).alias("primary_blocker"),
        F.col("b.value").cast("int").alias("blocker_hour"),
    )


def blocker_shares(blockers: DataFrame) -> DataFrame:
    """Blocks per primary blocker and their share of the criterion's never-eligible blocks."""
    counts = blockers.groupBy("criterion", "primary_blocker").agg(F.count("*").alias("n_blocks"))
    totals = counts.groupBy("criterion").agg(F.sum("n_blocks").alias("_all"))
    return counts.join(totals, "criterion").select("criterion", "primary_blocker", "n_blocks", (F.col("n_blocks") / F.col("_all")).alias("share"))


#: Components and combined flags examined for blocks discharged before they were eligible.
DISCHARGE_COMPONENTS = {
    "Patel": [*FAILURE_COMPONENTS["Patel"], "patel_flag"],
    "TEAM": FAILURE_COMPONENTS["TEAM"],
    "Yellow": [
        *FAILURE_COMPONENTS["Yellow"], "any_red", "any_yellow", "any_green", "all_green", "all_green_no_red", "all_green_no_red_yellow",
        "all_yellow_no_red_green", "any_yellow_no_red_green", "any_yellow_or_green_no_red", "yellow_resp_flag", "yellow_cardio_flag",
        "yellow_all_green", "yellow_not_all_green",
    ],
    "Green": [*FAILURE_COMPONENTS["Green"], "all_green_no_red"],
}


def ranked_failures(flagged: DataFrame, population: DataFrame) -> DataFrame:
    """Failed hours and never-met components in percent, ranked by blocks that never met them."""
    rates = component_failure_rates(flagged, population, DISCHARGE_COMPONENTS)
    w = Window.partitionBy("criterion").orderBy(F.col("n_blocks_never_met").desc(), "pos")  # a few dozen components each
    return rates.select(
        "criterion", "component", (F.lit(100.0) * F.col("frac_hours_failed")).alias("pct_hours_failed"), "n_blocks_never_met",
        (F.lit(100.0) * F.col("frac_blocks_never_met")).alias("pct_blocks_never_met"), F.row_number().over(w).alias("rank"),
    )


def failure_combinations(flagged: DataFrame, population: DataFrame, components: Mapping[str, Sequence[str]] = FAILURE_COMPONENTS) -> DataFrame:
    """Blocks per pattern of components ever failed, with a readable signature and rank."""
    per = _component_table(flagged, population, components, lambda c: F.max(F.when(met(c), 0).otherwise(1)))
    sig = per.groupBy("criterion", KEY).agg(
        F.sort_array(F.collect_list(F.struct("pos", F.concat_ws(":", "component", F.col("value").cast("string")).alias("s")))).alias("parts")
    ).select("criterion", KEY, F.array_join(F.transform("parts", lambda x: x["s"]), "|").alias("signature"))
    sizes = _population_sizes(population, list(components))
    counts = sig.groupBy("criterion", "signature").agg(F.count("*").alias("n_blocks"))
    # Most patterns are rare and their number grows with the blocks, so the ranking is shared out.
    order = ["_fewer", "signature"]
    ranged = scan.add_sorted_ranges(counts.withColumn("_fewer", -F.col("n_blocks")), ["criterion"], order)
    ranked = scan.running_sums(ranged, ["criterion"], order, {"rank": F.lit(1)}).join(sizes, "criterion")
    return ranked.select("criterion", "signature", "n_blocks", (F.col("n_blocks") / F.col("n_pop")).alias("share"), F.col("rank").cast("int").alias("rank"))


def combination_concentration(combos: DataFrame, population: DataFrame, criteria: Sequence[str]) -> DataFrame:
    """Number of patterns, the commonest one and how many cover half the failing blocks."""
    sizes = _population_sizes(population, criteria)
    ranged = scan.add_ranges(scan.cut(combos), ["criterion"], "rank")
    run = scan.running_sums(ranged, ["criterion"], ["rank"], {"_upto": F.col("n_blocks")}).join(sizes, "criterion")
    per = run.groupBy("criterion").agg(
        F.count("*").alias("unique_combinations"),
        F.min_by("signature", "rank").alias("most_common_combination"),
        F.min_by("n_blocks", "rank").alias("most_common_count"),
        (F.count_if(2 * F.col("_upto") <= F.col("n_pop")) + 1).alias("combinations_affecting_50pct"),
    )
    return sizes.join(per, "criterion", "left").select(
        "criterion",
        F.col("n_pop").cast("long").alias("total_failed_blocks"),
        F.coalesce("unique_combinations", F.lit(0)).cast("long").alias("unique_combinations"),
        F.coalesce("most_common_combination", F.lit("none")).alias("most_common_combination"),
        F.coalesce("most_common_count", F.lit(0)).cast("long").alias("most_common_count"),
        F.coalesce("combinations_affecting_50pct", F.lit(1)).cast("long").alias("combinations_affecting_50pct"),
    )


def failure_overview(flagged: DataFrame, population: DataFrame, rates: DataFrame, criteria: Sequence[str]) -> DataFrame:
    """Share of blocks never eligible and the component most often never met."""
    n_blocks = flagged.select(KEY).distinct().agg(F.count("*").alias("n_blocks"))
    worst = rates.groupBy("criterion").agg(
        F.max_by(F.struct("component", "frac_blocks_never_met"), F.struct("frac_blocks_never_met", (-F.col("pos")).alias("p"))).alias("w")
    )
    sizes = _population_sizes(population, criteria)
    return (
        sizes.join(n_blocks)
        .join(worst, "criterion", "left")
        .select(
            "criterion", F.col("n_blocks").cast("long"),
            (F.col("n_pop") / F.when(F.col("n_blocks") > 0, F.col("n_blocks"))).alias("failed_share"),
            F.when(F.col("n_pop") > 0, F.col("w.component")).alias("worst_component"),
            F.when(F.col("n_pop") > 0, F.col("w.frac_blocks_never_met")).alias("worst_share"),
        )
    )


def barrier_prevalence(flagged: DataFrame, population: DataFrame, criteria: Sequence[str]) -> DataFrame:
    """Blocks, hours and barrier counts of the population per criterion."""
    per = flagged.groupBy(KEY).agg(
        F.count("*").alias("_h"), F.max(F.col("hourly_trach") == 1).alias("_t"), F.max(F.col("paralytics_flag") == 1).alias("_p")
    )
    df = population.join(per, KEY)
    agg = df.groupBy("criterion").agg(
        F.sum("_h").alias("n_hours"), F.count_if("_t").alias("n_trach_blocks"), F.count_if(~F.col("_t")).alias("n_no_trach_blocks"),
        F.count_if("_p").alias("n_paralytic_blocks"),
    )
    sizes = _population_sizes(population, criteria)
    return sizes.join(agg, "criterion", "left").select(
        "criterion", F.col("n_pop").cast("long").alias("n_blocks"),
        F.coalesce("n_hours", F.lit(0)).cast("long").alias("n_hours"),
        (F.col("n_hours") / F.when(F.col("n_pop") > 0, F.col("n_pop"))).alias("hours_per_block"),
        F.coalesce("n_trach_blocks", F.lit(0)).cast("long").alias("n_trach_blocks"),
        F.coalesce("n_no_trach_blocks", F.lit(0)).cast("long").alias("n_no_trach_blocks"),
        F.coalesce("n_paralytic_blocks", F.lit(0)).cast("long").alias("n_paralytic_blocks"),
    )


def business_hour_exposure(flagged: DataFrame, population: DataFrame, criteria: Sequence[str]) -> DataFrame:
    """Share of each population block's hours in business hours, summarised."""
    per = flagged.groupBy(KEY).agg((F.count_if(F.col("recorded_hour").between(8, 16)) / F.count("*")).alias("share"))
    df = population.join(per, KEY)
    agg = df.groupBy("criterion").agg(
        F.count_if(F.col("share") == 0).alias("n_never"), F.count_if((F.col("share") > 0) & (F.col("share") < 1)).alias("n_mixed"),
        F.count_if(F.col("share") == 1).alias("n_only"), F.avg("share").alias("mean_share"),
    )
    sizes = _population_sizes(population, criteria)
    median = exact_quantiles(df, "share", ["criterion"], {"median_share": 0.5})
    return sizes.join(agg, "criterion", "left").join(median, "criterion", "left").select(
        "criterion", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_never", "n_mixed", "n_only")], "median_share", "mean_share"
    )


def failure_dispositions(population: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Blocks per discharge category (as written) with percent, per criterion."""
    df = population.join(outcomes.select(KEY, "discharge_category"), KEY).where(F.col("discharge_category").isNotNull())
    counts = df.groupBy("criterion", "discharge_category").agg(F.count_distinct(KEY).alias("n_blocks"))
    totals = df.groupBy("criterion").agg(F.count_distinct(KEY).alias("_t"))
    return counts.join(totals, "criterion").select(
        "criterion", "discharge_category", F.col("n_blocks").cast("long"), (F.lit(100.0) * F.col("n_blocks") / F.col("_t")).alias("pct")
    )


def _reason_name(c: str, prefix: str) -> str:
    return c[len(prefix):-len("_flag")] if c.startswith(prefix) and c.endswith("_flag") else c


# Criteria of the per-hour explanations: overall business flag and components.
EXPLAIN = {
    "patel": ("patel_flag", el.PATEL),
    "team": ("team_flag", el.TEAM),
    "green": ("all_green", el.GREEN),
    "yellow": ("any_yellow_or_green_no_red", el.YELLOW),
}


def explain_hours(flagged: DataFrame, criteria: Mapping[str, tuple[str, Sequence[str]]] = EXPLAIN) -> DataFrame:
    """A text label per block-hour and criterion saying why it is or is not eligible."""
    parts = []
    for crit, (flag, comps) in criteria.items():
        reasons = [F.when(F.col(c) == 0, F.lit(_reason_name(c, f"{crit}_").upper())) for c in comps]
        reasons += [F.when(F.col("hourly_trach") == 1, F.lit("TRACH")), F.when(F.col("paralytics_flag") == 1, F.lit("PARALYTICS"))]
        if crit in ("green", "yellow"):
            reasons.append(F.when(F.col("any_red") == 1, F.lit("RED_FLAGS")))
        failed = F.array_compact(F.array(*reasons))
        label = (
            F.when(~F.col("recorded_hour").between(8, 16), F.lit("Outside business hours"))
            .when(F.col(flag) == 1, F.lit("Eligible"))
            .when(F.size(failed) > 0, F.concat(F.lit("Failed: "), F.array_join(failed, ", ")))
            .otherwise(F.lit("Not Eligible (Check data)"))
        )
        parts.append(flagged.select(F.lit(crit).alias("criterion"), KEY, "time_from_vent", label.alias("label")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def top_reasons(flagged: DataFrame, criteria: Mapping[str, tuple[str, Sequence[str]]] = EXPLAIN, k: int = 5) -> DataFrame:
    """For never-eligible blocks, the ``k`` conditions failed in the most hours.

    Conditions are named as in :func:`explain_hours` (``MAP``, ``TRACH``, ...);
    red flags keep their name without the flag suffix (``RED_MAP``).
    """
    parts = []
    for crit, (flag, comps) in criteria.items():
        conds = [(_reason_name(c, f"{crit}_").upper(), F.col(c) == 0) for c in comps]
        conds += [("TRACH", F.col("hourly_trach") == 1), ("PARALYTICS", F.col("paralytics_flag") == 1)]
        if crit in ("green", "yellow"):
            conds += [(_reason_name(c, "").upper(), F.col(c) == 1) for c in el.RED]
        per = flagged.groupBy(KEY).agg(F.max(flag).alias("_ever"), *[F.count_if(e).alias(f"_c{i}") for i, (_, e) in enumerate(conds)])
        per = per.where(F.coalesce(F.col("_ever"), F.lit(0)) != 1)
        stack = ", ".join(f"{i}, '{n}', `_c{i}`" for i, (n, _) in enumerate(conds))
        long = per.select(KEY, F.expr(f"stack({len(conds)}, {stack}) as (pos, condition, failed_hours)")).where(F.col("failed_hours") > 0)
        parts.append(long.withColumn("criterion", F.lit(crit)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    w = Window.partitionBy("criterion", KEY).orderBy(F.col("failed_hours").desc(), F.col("pos").asc())
    ranked = out.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("criterion", KEY, "rank", "condition", F.col("failed_hours").cast("long"))
