"""Eligibility reports over the flagged panel.

Each report is one or two grouped aggregates over the flagged panel; several
criteria are evaluated in one pass by stacking (criterion, flag value) pairs
with ``stack`` rather than running one job per criterion.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timecols import SITE_TZ, local_wall, wall_of_key
from . import scan

KEY = "encounter_block"


def business(hours: tuple[int, int] = (8, 16)) -> Column:
    """Local hour inside the business range (inclusive)."""
    return F.col("recorded_hour").between(*hours)


def stack_criteria(df: DataFrame, criteria: Mapping[str, Sequence[str] | str], keep: Sequence[str], names: Sequence[str] = ("flag",)) -> DataFrame:
    """One row per input row and criterion: ``criterion`` and its flag column(s)."""
    items = []
    for crit, cols in criteria.items():
        cols = [cols] if isinstance(cols, str) else list(cols)
        items.append(f"'{crit}', " + ", ".join(f"`{c}`" for c in cols))
    out_cols = ", ".join(["criterion", *names])
    expr = f"stack({len(items)}, {', '.join(items)}) as ({out_cols})"
    return df.select(*keep, F.expr(expr))


def eligibility_summary(flagged: DataFrame, criteria: Mapping[str, tuple[str, str]], horizons: Mapping[str, int | None]) -> DataFrame:
    """Blocks, hours and business hours eligible per criterion and horizon.

    ``criteria`` maps a name to (all-hours flag, business flag); a horizon of
    ``None`` keeps every row, otherwise rows with ``time_from_vent <= h``.
    """
    per_block = {}
    for horizon, most in horizons.items():
        within = F.lit(True) if most is None else F.col("time_from_vent") <= most
        per_block |= {f"{horizon} h": within, f"{horizon} bh": within & business()}
        for name, (every, in_business) in criteria.items():
            per_block[f"{horizon} {name} eh"] = within & (F.col(every) == 1)
            per_block[f"{horizon} {name} ebh"] = within & business() & (F.col(in_business) == 1)
    blocks = flagged.groupBy(KEY).agg(*[F.count_if(rows).alias(name) for name, rows in per_block.items()])
    totals = blocks.agg(*[F.sum(f"`{n}`").alias(n) for n in per_block], *[F.count_if(F.col(f"`{n}`") > 0).alias(f"{n} blocks") for n in per_block])
    columns = ["total_blocks", "eligible_blocks", "total_hours", "eligible_hours", "total_business_hours", "eligible_business_hours"]

    def cell(horizon: str, name: str) -> Column:
        own = f"{horizon} {name}"
        sources = [f"{horizon} h blocks", f"{own} eh blocks", f"{horizon} h", f"{own} eh", f"{horizon} bh", f"{own} ebh"]
        return F.struct(F.lit(horizon).alias("horizon"), F.lit(name).alias("criterion"), *[F.col(f"`{s}`").alias(c) for s, c in zip(sources, columns)])

    out = totals.select(F.inline(F.array(*[cell(h, c) for h in horizons for c in criteria]))).where("total_blocks > 0")

    def pct(a: str, b: str) -> Column:
        return F.lit(100.0) * F.col(a) / F.when(F.col(b) != 0, F.col(b))

    return out.select(
        "horizon", "criterion",
        F.col("total_blocks").cast("long"), F.col("eligible_blocks").cast("long"), pct("eligible_blocks", "total_blocks").alias("pct_blocks"),
        F.col("total_hours").cast("long"), F.col("eligible_hours").cast("long"), pct("eligible_hours", "total_hours").alias("pct_hours"),
        F.col("total_business_hours").cast("long"), F.col("eligible_business_hours").cast("long"),
        pct("eligible_business_hours", "total_business_hours").alias("pct_business_hours"),
    )


def daily_trend(flagged: DataFrame, criteria: Mapping[str, str], max_clock: int = 168) -> DataFrame:
    """Eligible share of business hours per ventilation day (clock div 24)."""
    rows = flagged.where(F.col("time_from_vent") <= max_clock)
    long = stack_criteria(rows, criteria, ["time_from_vent", "recorded_hour"])
    out = long.groupBy("criterion", (F.col("time_from_vent") / 24).cast("int").alias("day")).agg(
        F.count_if(business()).alias("business_hours"), F.count_if(business() & (F.col("flag") == 1)).alias("eligible_hours")
    )
    return out.select(
        "criterion", "day", F.col("business_hours").cast("long"), F.col("eligible_hours").cast("long"),
        (F.col("eligible_hours") / F.when(F.col("business_hours") > 0, F.col("business_hours"))).alias("share"),
    )


def eligible_fraction_ecdf(flagged: DataFrame, criteria: Mapping[str, str]) -> DataFrame:
    """Distribution over blocks of the eligible share of their hours."""
    shares = flagged.groupBy(KEY).agg(*[F.avg(flag).alias(flag) for flag in criteria.values()])
    counts = stack_criteria(shares, criteria, [], ("fraction",)).groupBy("criterion", "fraction").agg(F.count("*").alias("n_blocks"))
    counts = scan.cut(counts)
    totals = counts.groupBy("criterion").agg(F.sum("n_blocks").alias("_all"))
    # Nearly every block can have a fraction of its own, so the running sum is shared out.
    upto = scan.running_sums(scan.add_ranges(counts, ["criterion"], "fraction"), ["criterion"], ["fraction"], {"_upto": F.col("n_blocks")})
    return upto.join(totals, "criterion").select("criterion", "fraction", "n_blocks", (F.col("_upto") / F.col("_all")).alias("cum_share"))


def hour_of_day_profile(flagged: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Distinct eligible blocks at each local hour 0-23, zero-filled, per flag."""
    long = stack_criteria(flagged, {f: f for f in flags}, [KEY, "recorded_hour"])
    counts = long.where(F.col("flag") == 1).groupBy(F.col("criterion").alias("flag"), "recorded_hour").agg(
        F.count_distinct(KEY).alias("n_blocks")
    )
    spark = flagged.sparkSession
    cells = spark.createDataFrame([(f, h) for f in flags for h in range(24)], "flag string, recorded_hour int")
    return cells.join(counts, ["flag", "recorded_hour"], "left").select(
        "flag", "recorded_hour", F.coalesce("n_blocks", F.lit(0)).cast("long").alias("n_blocks")
    )


def mean_hours_by_day(flagged: DataFrame, anchors: DataFrame, flags: Sequence[str], horizons: Mapping[str, int | None],
                      days: Sequence[int] = (1, 2, 3), tz: str = SITE_TZ) -> DataFrame:
    """Mean eligible business hours per block on ventilation days 1-3.

    ``calendar_day`` is the floor of elapsed 24-hour periods between the anchor
    and the hour, in local wall time, plus one.
    """
    df = flagged.join(anchors.select(KEY, "block_vent_start_dttm"), KEY)
    elapsed = F.timestamp_diff("MICROSECOND", local_wall("block_vent_start_dttm", tz), wall_of_key())
    df = df.withColumn("calendar_day", (F.floor(elapsed / F.lit(86_400_000_000)) + 1).cast("int"))
    parts = []
    for hname, h in horizons.items():
        rows = df if h is None else df.where(F.col("time_from_vent") <= h)
        rows = rows.where(F.col("calendar_day").isin(list(days)))
        long = stack_criteria(rows, {f: f for f in flags}, [KEY, "calendar_day"])
        parts.append(
            long.groupBy("criterion", "calendar_day").agg(
                F.count_distinct(KEY).alias("n_blocks"), F.count_if(F.col("flag") == 1).alias("_e")
            ).withColumn("horizon", F.lit(hname))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("horizon", "criterion", "calendar_day", F.col("n_blocks").cast("long"), (F.col("_e") / F.col("n_blocks")).alias("mean_hours"))


def flag_totals(flagged: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Hours in which each flag is 1."""
    sums = flagged.agg(*[F.count_if(F.col(f) == 1).alias(f) for f in flags])
    stack = ", ".join(f"'{f}', `{f}`" for f in flags)
    return sums.select(F.expr(f"stack({len(flags)}, {stack}) as (flag, n_hours)")).select("flag", F.col("n_hours").cast("long"))


def criteria_agreement(flagged: DataFrame, flags: Sequence[str]) -> DataFrame:
    return flagged.groupBy(*flags).agg(F.count("*").cast("long").alias("n_hours"))


def criteria_discordance(flagged: DataFrame, components: Sequence[str], fail: str = "patel_flag", pass_: str = "team_flag") -> DataFrame:
    """In hours failing ``fail`` and passing ``pass_``, failures per component."""
    d = flagged.where((F.col(fail) == 0) & (F.col(pass_) == 1))
    sums = d.agg(F.count("*").alias("_n"), *[F.count_if(F.col(c) == 0).alias(c) for c in components])
    stack = ", ".join(f"'{c}', `{c}`" for c in components)
    return sums.select(F.expr(f"stack({len(components)}, {stack}) as (component, n_failed)"), F.col("_n").alias("n_discordant")).select(
        "component", F.col("n_failed").cast("long"), F.col("n_discordant").cast("long")
    )


def first_hour_spectrum(flagged: DataFrame, green: Sequence[str], yellow: Sequence[str], flag: str = "any_yellow_or_green_no_red") -> DataFrame:
    """Counts and shares of green and yellow conditions at each block's first eligible hour."""
    def total(cols):
        out = None
        for c in cols:
            out = F.col(c) if out is None else out + F.col(c)
        return out

    first = flagged.where(F.col(flag) == 1).groupBy(KEY).agg(
        F.min_by(F.struct(F.col("time_from_vent").alias("t"), total(green).alias("g"), total(yellow).alias("y")), F.col("time_from_vent")).alias("r")
    )
    g, y = F.col("r.g"), F.col("r.y")
    s = g + y
    return first.select(
        KEY, F.col("r.t").alias("time_from_vent"), g.cast("int").alias("n_green"), y.cast("int").alias("n_yellow"),
        F.when(s > 0, y / s).otherwise(F.lit(0.0)).alias("yellow_frac"), F.when(s > 0, g / s).otherwise(F.lit(0.0)).alias("green_frac"),
    )


def weekday_sensitivity(flagged: DataFrame, criteria: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Eligible business hours on all days versus weekdays only."""
    long = stack_criteria(flagged, criteria, [], ("all_flag", "wk_flag"))
    out = long.groupBy("criterion").agg(
        F.count_if(F.col("all_flag") == 1).alias("all_days_hours"), F.count_if(F.col("wk_flag") == 1).alias("weekday_hours")
    )
    diff = F.col("weekday_hours") - F.col("all_days_hours")
    return out.select(
        "criterion", F.col("all_days_hours").cast("long"), F.col("weekday_hours").cast("long"), diff.cast("long").alias("difference"),
        (F.lit(100.0) * diff / F.when(F.col("all_days_hours") != 0, F.col("all_days_hours"))).alias("pct_change"),
    )


def organ_system_failures(flagged: DataFrame, criteria: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Mean over blocks of the percent of hours failing each organ system."""
    long = stack_criteria(flagged, criteria, [KEY], ("resp", "cardio"))
    r0, c0 = F.col("resp") == 0, F.col("cardio") == 0
    per = long.groupBy("criterion", KEY).agg(
        F.count("*").alias("_n"),
        F.count_if(r0 & ~c0).alias("_ro"), F.count_if(c0 & ~r0).alias("_co"), F.count_if(r0 & c0).alias("_b"),
        F.count_if(r0 | c0).alias("_a"), F.count_if(~r0 & ~c0).alias("_m"),
    )

    def pct(c: str, rounded: bool = True) -> Column:
        v = F.lit(100.0) * F.col(c) / F.col("_n")
        return F.round(v, 3) if rounded else v

    per = per.select("criterion", KEY, pct("_ro").alias("pct_resp_only"), pct("_co").alias("pct_cardio_only"), pct("_b").alias("pct_both"),
                     pct("_a", False).alias("pct_any"), pct("_m").alias("pct_met"))
    return per.groupBy("criterion").agg(
        F.count("*").cast("long").alias("n_blocks"),
        *[F.avg(c).alias(c) for c in ("pct_resp_only", "pct_cardio_only", "pct_both", "pct_any", "pct_met")],
    )


def compared_sites(events: DataFrame, criterion: str, site: str, severity: str) -> DataFrame:
    """Eligible blocks (``status`` 1) per criterion and site against their expected number.

    A block is expected to be eligible as often as all blocks of its severity; a missing
    severity is a group of its own.  ``ratio`` compares both numbers, and ``pct_adjusted``
    applies it to the share over all sites.
    """
    cells = events.groupBy(criterion, severity, site).agg(F.count("*").alias("n"), F.count_if(F.col("status") == 1).alias("hits"))
    group = Window.partitionBy(criterion, severity)
    cells = cells.withColumn("expected", F.col("n") * F.sum("hits").over(group) / F.sum("n").over(group))
    sites = cells.groupBy(criterion, site).agg(F.sum("n").alias("n_blocks"), F.sum("hits").alias("n_eligible"), F.sum("expected").alias("n_expected"))
    every = Window.partitionBy(criterion)
    share = 100 * F.sum("n_eligible").over(every) / F.sum("n_blocks").over(every)
    ratio = F.try_divide("n_eligible", "n_expected")
    return sites.select(
        criterion, site, "n_blocks", "n_eligible", (100 * F.col("n_eligible") / F.col("n_blocks")).alias("pct_eligible"),
        "n_expected", ratio.alias("ratio"), (ratio * share).alias("pct_adjusted"),
    )
