"""Time to first eligible hour with death and live discharge as competing risks.

The event table has one row per block and flag.  Curves are Aalen-Johansen
estimates computed with running sums over the distinct event times of each
(run, flag) group.  The Fine-Gray model is fitted from per-(time, group)
counts: Spark reduces the rows to risk-set and event counts per distinct
event time, which are bounded by the number of distinct clock hours, and a
small Newton solve runs on those counts.
"""

from __future__ import annotations

import bisect
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timecols import hours_between
from . import scan

BUSINESS_FLAGS = ["patel_flag", "team_flag", "any_yellow_or_green_no_red", "all_green", "all_green_no_red"]
WEEKDAY_FLAGS = [f"{f}_weekday" for f in BUSINESS_FLAGS]
EVENT_FLAGS = BUSINESS_FLAGS + WEEKDAY_FLAGS
Z975 = 1.959964


def competing_events(flagged: DataFrame, outcomes: DataFrame, spans: DataFrame, flags: Sequence[str] = EVENT_FLAGS) -> DataFrame:
    """Per block and flag: first eligible clock value, fractional hours from the
    anchor to death or live discharge, the earliest of them and its outcome
    (1 eligible, 2 died, 3 discharged alive; ties in that order)."""
    firsts = flagged.groupBy("encounter_block").agg(
        *[F.min(F.when(F.col(f) == 1, F.col("time_from_vent"))).cast("double").alias(f) for f in flags]
    )
    stack = ", ".join(f"'{f}', `{f}`" for f in flags)
    long = firsts.select("encounter_block", F.expr(f"stack({len(flags)}, {stack}) as (flag, time_eligibility)"))
    h = hours_between(F.col("block_vent_start_dttm"), F.col("final_outcome_dttm"))
    base = outcomes.select("encounter_block", "final_outcome_dttm", "is_dead").join(
        spans.select("encounter_block", "block_vent_start_dttm"), "encounter_block"
    )
    base = base.select(
        "encounter_block",
        F.when(F.col("is_dead") == 1, h).alias("time_death"),
        F.when(F.col("is_dead") == 0, h).alias("time_discharge_alive"),
    )
    df = long.join(base, "encounter_block", "left")
    t = F.least("time_eligibility", "time_death", "time_discharge_alive")
    df = df.withColumn("t_event", t)
    outcome = (
        F.when(F.col("time_eligibility") == F.col("t_event"), F.lit(1))
        .when(F.col("time_death") == F.col("t_event"), F.lit(2))
        .otherwise(F.lit(3))
    )
    return df.withColumn("outcome", outcome.cast("int")).select(
        "flag", "encounter_block", "time_eligibility", "time_death", "time_discharge_alive", "t_event", "outcome"
    )


def censor_at_horizon(events: DataFrame, max_h: float = 72.0, cause: int = 1) -> DataFrame:
    """``time = min(t_event, max_h)``; the cause at or after the horizon becomes
    censored (0); other outcomes keep their status at the horizon."""
    late = (F.col("outcome") == cause) & (F.col("t_event") >= max_h)
    return events.withColumns(
        {"time": F.least(F.col("t_event"), F.lit(float(max_h))), "status": F.when(late, F.lit(0)).otherwise(F.col("outcome")).cast("int")}
    )


def uncensored(events: DataFrame) -> DataFrame:
    return events.withColumns({"time": F.col("t_event"), "status": F.col("outcome").cast("int")})


def cumulative_incidence(events: DataFrame, groups: Sequence[str] = ("run", "flag"), cause: int = 1, ranges: int = 32) -> DataFrame:
    """Aalen-Johansen cumulative incidence of ``cause`` with a delta-method
    variance and a 95% band clipped to [0, 1], one row per event time.

    Input columns: ``groups``, ``time``, ``status`` (0 censored).  The squared
    differences of the variance are expanded into running sums.  These are
    two-level scans (:mod:`.scan`) over ``ranges`` of time that hold about as many
    distinct times each, so a group is spread over as many tasks.
    """
    g = list(groups)
    per_time = events.where(F.col("time").isNotNull()).groupBy(*g, "time").agg(
        F.count("*").alias("_rows"),
        F.count_if(F.col("status") > 0).alias("d"),
        F.count_if(F.col("status") == cause).alias("e"),
    )
    per_time = scan.cut(scan.add_ranges(scan.cut(per_time), g, "time", ranges))  # the events are read once
    order = ["time"]
    totals = per_time.groupBy(*g).agg(F.sum("_rows").alias("_total"))
    df = scan.running_sums(per_time, g, order, {"_before": F.col("_rows")}, exclusive=True)
    df = df.join(totals, g).withColumn("n", F.col("_total") - F.col("_before")).where(F.col("d") > 0)
    # S just before each time: product of (1 - d/n) over earlier event times (0 once any factor is 0).
    zero = F.when(F.col("d") == F.col("n"), 1).otherwise(0)
    logs = F.when(F.col("d") < F.col("n"), F.log(F.lit(1.0) - F.col("d") / F.col("n"))).otherwise(F.lit(0.0))
    df = scan.running_sums(df, g, order, {"_zb": zero, "_lb": logs}, exclusive=True)
    df = df.withColumn("s_prev", F.when(F.col("_zb") > 0, F.lit(0.0)).otherwise(F.exp(F.col("_lb"))))
    n, d, e, sp = F.col("n"), F.col("d"), F.col("e"), F.col("s_prev")
    df = scan.cut(scan.running_sums(df, g, order, {"estimate": sp * e / n}))
    a = F.when(n > d, d / (n * (n - d))).otherwise(F.lit(0.0))
    fj = F.col("estimate")
    df = scan.running_sums(
        df, g, order,
        {
            "S_a": a,
            "S_fa": fj * a,
            "S_ffa": fj * fj * a,
            "S_dd": sp * sp * e * (n - e) / (n * n * n),
            "S_se": sp * e / (n * n),
            "S_fse": fj * sp * e / (n * n),
        },
    )
    ft = F.col("estimate")
    var = ft * ft * F.col("S_a") - F.lit(2.0) * ft * F.col("S_fa") + F.col("S_ffa") + F.col("S_dd") - F.lit(2.0) * (ft * F.col("S_se") - F.col("S_fse"))
    df = df.withColumn("variance", F.greatest(var, F.lit(0.0)))
    half = F.lit(Z975) * F.sqrt(F.col("variance"))
    return df.select(
        *g,
        F.col("time").cast("double").alias("time"),
        "estimate",
        "variance",
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), ft - half)).alias("lower"),
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), ft + half)).alias("upper"),
    )


def median_time(curves: DataFrame, groups: Sequence[str] = ("run", "flag")) -> DataFrame:
    """First time at which the curve, rounded to 9 places, reaches 0.5 (null if never)."""
    return curves.groupBy(*groups).agg(F.min(F.when(F.round("estimate", 9) >= 0.5, F.col("time"))).alias("median_time"))


def outcome_counts(events: DataFrame, flags: Sequence[str] = BUSINESS_FLAGS) -> DataFrame:
    """Flag by outcome counts with zero cells, and the percent who died first."""
    ev = events.where(F.col("flag").isin(list(flags)))
    counts = ev.groupBy("flag", "outcome").agg(F.count("*").alias("n_blocks"))
    totals = ev.groupBy("flag").agg(
        (F.lit(100.0) * F.count_if(F.col("outcome") == 2) / F.count("*")).alias("pct_died_before_eligibility")
    )
    spark = events.sparkSession
    cells = spark.createDataFrame([(f, o) for f in flags for o in (1, 2, 3)], "flag string, outcome int")
    return (
        cells.join(counts, ["flag", "outcome"], "left")
        .join(totals, "flag", "left")
        .select("flag", "outcome", F.coalesce("n_blocks", F.lit(0)).cast("long").alias("n_blocks"), "pct_died_before_eligibility")
    )


def fine_gray(
    stacked: DataFrame, levels: Sequence[str], cause: int = 1, tol: float = 1e-9, max_iter: int = 100
) -> dict:
    """Fit a Fine-Gray subdistribution hazard model on group dummies against
    ``levels[0]``, with censoring weights 1 (rows of competing causes stay at
    risk).  Breslow ties; robust sandwich covariance.

    ``stacked`` has columns ``group``, ``time``, ``status``.  Only counts per
    (group, time, status) reach the driver; their number is bounded by the
    number of distinct event hours, not by the number of rows.
    """
    # Rows of competing causes stay at risk for good, so their times do not
    # matter; dropping them keeps the collected counts bounded by the distinct
    # event and censoring times of the cause.
    kept_time = F.when(F.col("status").isin(0, cause), F.col("time"))
    rows = stacked.groupBy("group", kept_time.alias("time"), "status").agg(F.count("*").alias("n")).collect()
    return fine_gray_from_counts(rows, levels, cause, tol, max_iter)


def has_single_maximum(events: np.ndarray, risk: np.ndarray) -> bool:
    """Whether the likelihood of group effects has one finite maximum.

    ``events`` and ``risk`` count the rows of each group at each event time.  An event in
    one group while another is at risk speaks against a lower effect of the first.  If
    such comparisons lead from every group to every other, no effect can run away;
    otherwise some groups only ever win, or are never compared.
    """
    k = events.shape[1]
    beats = np.eye(k, dtype=bool)
    for won, there in zip(events > 0, risk > 0):
        beats |= won[:, None] & there[None, :]
    for _ in range(k):
        beats = beats | (beats.astype(int) @ beats.astype(int) > 0)
    return bool(beats.all())


def fine_gray_from_counts(rows: Sequence, levels: Sequence[str], cause: int = 1, tol: float = 1e-9, max_iter: int = 100) -> dict:
    """The fit of :func:`fine_gray` from rows of ``group``, ``time``, ``status`` and their number ``n``.

    Groups without an event have null coefficients, and so have all groups when the
    likelihood of the others has no single finite maximum, as without a baseline event.
    """
    k = len(levels)
    idx = {g: i for i, g in enumerate(levels)}
    n_g = np.zeros(k)
    leave: dict[float, np.ndarray] = {}
    events: dict[float, np.ndarray] = {}
    for r in rows:
        gi = idx[r["group"]]
        n_g[gi] += r["n"]
        if r["status"] in (0, cause) and r["time"] is not None:
            leave.setdefault(float(r["time"]), np.zeros(k))[gi] += r["n"]
        if r["status"] == cause:
            events.setdefault(float(r["time"]), np.zeros(k))[gi] += r["n"]
    times = sorted(events)
    leave_times = sorted(leave)
    # At-risk count per group at each event time: size minus rows (status 0 or cause) ending earlier.
    risk = []
    cum = np.zeros(k)
    li = 0
    for t in times:
        while li < len(leave_times) and leave_times[li] < t:
            cum += leave[leave_times[li]]
            li += 1
        risk.append(n_g - cum)
    E = np.array([events[t] for t in times]) if times else np.zeros((0, k))
    R = np.array(risk) if times else np.zeros((0, k))
    has_events = E.sum(axis=0) > 0
    free = [i for i in range(1, k) if has_events[i]]
    compared = [0, *free]
    if not has_single_maximum(E[:, compared], R[:, compared]):
        free = []
    beta = np.zeros(k)
    n_total, n_events = int(n_g.sum()), int(E.sum())
    converged = False
    info = np.zeros((len(free), len(free)))

    def likelihood(b: np.ndarray) -> float:
        return float((E @ b).sum() - (E.sum(axis=1) * np.log(R @ np.exp(b))).sum())

    for _ in range(max_iter):
        w = R * np.exp(beta)[None, :]
        s0 = w.sum(axis=1)
        valid = s0 > 0
        p = np.where(valid[:, None], w / np.where(valid, s0, 1.0)[:, None], 0.0)
        d = E.sum(axis=1)
        U = (E - d[:, None] * p).sum(axis=0)[free]
        info = np.zeros((len(free), len(free)))
        for j in range(len(times)):
            pj = p[j, free]
            info += d[j] * (np.diag(pj) - np.outer(pj, pj))
        if len(free) == 0:
            converged = True
            break
        step = np.zeros(k)
        step[free] = np.linalg.solve(info, U)
        now = likelihood(beta)
        while np.max(np.abs(step)) > tol and likelihood(beta + step) < now - 1e-9 * abs(now):
            step /= 2  # a full step from far away can overshoot
        beta += step
        # The score itself keeps a rounding error that grows with the row count.
        if np.max(np.abs(step)) < tol:
            converged = True
            break
    if not converged:
        raise ArithmeticError(f"the regression did not settle within {max_iter} steps")
    cov = np.full((k - 1, k - 1), np.nan)
    se = np.full(k - 1, np.nan)
    if free and converged:
        inv = np.linalg.inv(info)
        # Score residuals are constant per (group, status class, time): sum them with counts.
        w = R * np.exp(beta)[None, :]
        s0 = w.sum(axis=1)
        p = w / s0[:, None]
        d = E.sum(axis=1)
        zbar = p[:, free]
        eye = np.eye(k)[:, free]
        # dM compensator increments per group and time: d * r_g / s0 * (Z_g - zbar)
        comp = np.zeros((len(times), k, len(free)))
        for j in range(len(times)):
            for g in range(k):
                comp[j, g] = d[j] * np.exp(beta[g]) / s0[j] * (eye[g] - zbar[j])
        cumcomp = np.cumsum(comp, axis=0)
        meat = np.zeros((len(free), len(free)))
        tpos = {t: j for j, t in enumerate(times)}
        for r in rows:
            g = idx[r["group"]]
            s, t, cnt = r["status"], r["time"], r["n"]
            if s in (0, cause):
                if t is None:
                    continue
                j = bisect.bisect_right(times, float(t)) - 1
                c = cumcomp[j, g] if j >= 0 else np.zeros(len(free))
                eta = -c
                if s == cause:
                    eta = eta + (eye[g] - zbar[tpos[float(t)]])
            else:
                eta = -cumcomp[-1, g] if times else np.zeros(len(free))
            meat += cnt * np.outer(eta, eta)
        v = inv @ meat @ inv
        for a, fa in enumerate(free):
            for b, fb in enumerate(free):
                cov[fa - 1, fb - 1] = v[a, b]
        se = np.sqrt(np.diag(cov))
    terms = []
    for i in range(1, k):
        ok = i in free and converged
        coef = float(beta[i]) if ok else None
        terms.append(
            {
                "term": levels[i],
                "coef": coef,
                "se": float(se[i - 1]) if ok and not math.isnan(se[i - 1]) else None,
                "hazard_ratio": math.exp(coef) if coef is not None else None,
            }
        )
    return {
        "terms": terms,
        "covariance": [[None if math.isnan(x) else float(x) for x in row] for row in cov],
        "n": n_total,
        "n_events": n_events,
        "converged": converged,
    }
