"""Subdistribution hazards with several covariates, fitted on Spark.

Rows with equal covariates, time and status are counted once.  Each Newton step then
takes one aggregate over these counts, weighted by the current effects; only sums per
fit and time come back, so the work grows with the distinct rows and the driver holds
a few numbers for each hour.  Rows of competing causes stay at risk for good.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import scan

#: Half the width of a 95 % interval, in standard errors.
NORMAL_95 = 1.959964
RESULT = "term string, coef double, se double, hazard_ratio double, lower double, upper double, n bigint, n_events bigint"


class Fit:
    """State of one fit: its effects, the last step and the sums at the effects."""

    def __init__(self, size: int):
        self.effects, self.step, self.best = np.zeros(size), np.zeros(size), -math.inf
        self.n = self.n_events = 0
        self.settled = self.failed = False

    def take(self, rows: Sequence, tol: float) -> None:
        """Move on by a Newton step from sums per time, or half a step back if the last one overshot."""
        k = len(self.effects)
        rows = sorted(rows, key=lambda r: math.inf if r["time"] is None else r["time"])
        self.times = [r["time"] for r in rows]
        events = np.array([r["events"] for r in rows], float)
        table = np.array([r["sums"] for r in rows])
        at_risk = np.cumsum(table[::-1], axis=0)[::-1]
        mean = at_risk[:, 1 : k + 1] / at_risk[:, :1]
        square = np.zeros((len(rows), k, k))
        for at, (i, j) in enumerate(combinations_with_replacement(range(k), 2), start=k + 1):
            square[:, i, j] = square[:, j, i] = at_risk[:, at] / at_risk[:, 0]
        seen = np.array([r["seen"] for r in rows])
        self.n, self.n_events = sum(r["n"] for r in rows), int(events.sum())
        now = float(seen.sum(axis=0) @ self.effects - events @ np.log(at_risk[:, 0]))
        if now < self.best - 1e-9 * abs(self.best):
            self.step = self.step / 2
            self.effects = self.effects - self.step
            return
        self.best, self.mean = now, mean
        self.hazard = np.cumsum(events / at_risk[:, 0])
        self.drift = np.cumsum((events / at_risk[:, 0])[:, None] * mean, axis=0)
        self.information = np.einsum("t,tij->ij", events, square - mean[:, :, None] * mean[:, None, :])
        if not self.n_events or np.linalg.cond(self.information) > 1e12:
            self.failed = True
            return
        self.step = np.linalg.solve(self.information, (seen - events[:, None] * mean).sum(axis=0))
        self.settled = bool(np.abs(self.step).max() < tol)
        if not self.settled:
            self.effects = self.effects + self.step


def hazard_predictors(rows: DataFrame, by: str, fits: Sequence[str], terms: Sequence[str], cause: int = 1, tol: float = 1e-8, most_steps: int = 40) -> DataFrame:
    """Effects of ``terms`` on the hazard of ``cause``, one model for each of ``fits``.

    ``rows`` has ``by``, ``time``, ``status`` (0 is censored) and the terms as numbers
    without nulls.  Ties follow Breslow, standard errors are robust.  A likelihood without
    a single finite maximum shows in steps that never settle or in an information matrix
    that degenerates; statistics are then null, counts stay.
    """
    spark, k = rows.sparkSession, len(terms)
    values = [F.col(t).cast("double").alias(t) for t in terms]
    kept_time = F.when(F.col("status").isin(0, cause), F.col("time")).alias("time")
    counts = scan.cut(rows.select(by, kept_time, "status", *values).groupBy(by, "time", "status", *terms).agg(F.count("*").alias("n")))
    state = {name: Fit(k) for name in fits}
    hit = F.col("status") == cause
    products = [F.lit(1.0), *[F.col(t) for t in terms], *[F.col(a) * F.col(b) for a, b in combinations_with_replacement(terms, 2)]]

    def weighted(names: Sequence[str]) -> DataFrame:
        effects = spark.createDataFrame([(name, state[name].effects.tolist()) for name in names], f"{by} string, _effects array<double>")
        line = sum((F.col(t) * F.col("_effects")[i] for i, t in enumerate(terms)), F.lit(0.0))
        return counts.join(F.broadcast(effects), by).withColumn("_risk", F.exp(line))  # a row for each fit

    for _ in range(most_steps):
        going = [name for name, fit in state.items() if not fit.settled and not fit.failed]
        if not going:
            break
        sums = weighted(going).groupBy(by, "time").agg(
            F.sum("n").alias("n"), F.sum(F.when(hit, F.col("n")).otherwise(0)).alias("events"),
            F.array(*[F.sum(F.when(hit, F.col("n") * F.col(t)).otherwise(0.0)) for t in terms]).alias("seen"),
            F.array(*[F.sum(F.col("n") * F.col("_risk") * p) for p in products]).alias("sums"),
        ).collect()
        for name in going:
            own = [r for r in sums if r[by] == name]
            if own:
                state[name].take(own, tol)
            else:
                state[name].failed = True

    settled = [name for name, fit in state.items() if fit.settled]
    errors = {}
    if settled:
        path = [(name, t, float(fit.hazard[i]), fit.drift[i].tolist(), fit.mean[i].tolist()) for name in settled for fit in [state[name]] for i, t in enumerate(fit.times)]
        path = spark.createDataFrame([(n, None if t is None else float(t), *rest) for n, t, *rest in path], "_fit string, _at double, _hazard double, _drift array<double>, _mean array<double>")
        joined = weighted(settled).join(F.broadcast(path), (F.col(by) == F.col("_fit")) & F.col("time").cast("double").eqNullSafe(F.col("_at")))  # a row for each fit and hour
        residual = [F.when(hit, F.col(t) - F.col("_mean")[i]).otherwise(0.0) - F.col("_risk") * (F.col(t) * F.col("_hazard") - F.col("_drift")[i]) for i, t in enumerate(terms)]
        spread = joined.groupBy(by).agg(F.array(*[F.sum(F.col("n") * a * b) for a in residual for b in residual]).alias("spread"))
        for r in spread.collect():
            inverse = np.linalg.inv(state[r[by]].information)
            errors[r[by]] = np.sqrt(np.diag(inverse @ np.array(r["spread"]).reshape(k, k) @ inverse))
    out = []
    for name, fit in state.items():
        for i, term in enumerate(terms):
            found = [None] * 5
            if name in errors:
                coef, se = float(fit.effects[i]), float(errors[name][i])
                found = [coef, se, math.exp(coef), math.exp(coef - NORMAL_95 * se), math.exp(coef + NORMAL_95 * se)]
            out.append((name, term, *found, fit.n, fit.n_events))
    return spark.createDataFrame(out, f"{by} string, {RESULT}")
