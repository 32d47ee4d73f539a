"""Competing-risk estimators against direct row-level NumPy versions."""

from __future__ import annotations

import numpy as np
import pandas as pd

from wardflow.operators import survival
from wardflow.plans import analysis
from wardflow.plans.study import study

LEVELS = ["patel_flag", "team_flag", "any_yellow_or_green_no_red", "all_green_no_red"]


def fine_gray_rows(time: np.ndarray, status: np.ndarray, group: np.ndarray, k: int):
    """Row-level Fine-Gray fit (censoring weights 1, Breslow ties) and sandwich covariance."""
    Z = np.eye(k)[group][:, 1:]
    beta = np.zeros(k - 1)
    ev_times = np.unique(time[status == 1])
    for _ in range(100):
        r = np.exp(Z @ beta)
        U = np.zeros(k - 1)
        info = np.zeros((k - 1, k - 1))
        for t in ev_times:
            at_risk = (time >= t) | (status >= 2)
            d = ((time == t) & (status == 1)).sum()
            w = r * at_risk
            s0 = w.sum()
            zbar = (w[:, None] * Z).sum(0) / s0
            zz = (w[:, None, None] * Z[:, :, None] * Z[:, None, :]).sum(0) / s0
            U += Z[(time == t) & (status == 1)].sum(0) - d * zbar
            info += d * (zz - np.outer(zbar, zbar))
        if np.abs(U).max() < 1e-10:
            break
        beta += np.linalg.solve(info, U)
    r = np.exp(Z @ beta)
    eta = np.zeros_like(Z)
    for i in range(len(time)):
        if status[i] == 1:
            at_risk = (time >= time[i]) | (status >= 2)
            w = r * at_risk
            eta[i] += Z[i] - (w[:, None] * Z).sum(0) / w.sum()
        for t in ev_times:
            if time[i] >= t or status[i] >= 2:
                at_risk = (time >= t) | (status >= 2)
                w = r * at_risk
                d = ((time == t) & (status == 1)).sum()
                eta[i] -= d * r[i] / w.sum() * (Z[i] - (w[:, None] * Z).sum(0) / w.sum())
    inv = np.linalg.inv(info)
    return beta, inv @ (eta.T @ eta) @ inv


def test_fine_gray_matches_row_level(spark):
    # Made-up event rows: four groups, ties, competing events and horizon censoring.
    rng = np.random.default_rng(7)
    n = 160
    group = rng.integers(0, 4, n)
    time = rng.integers(1, 30, n).astype(float)
    status = rng.choice([0, 1, 1, 2, 3], n)
    pdf = pd.DataFrame({"group": [LEVELS[g] for g in group], "time": time, "status": status.astype(int)})
    fit = survival.fine_gray(spark.createDataFrame(pdf), LEVELS)
    beta, cov = fine_gray_rows(time, status, group, 4)
    np.testing.assert_allclose([t["coef"] for t in fit["terms"]], beta, rtol=1e-7, atol=1e-9)
    np.testing.assert_allclose(np.array(fit["covariance"]), cov, rtol=1e-6, atol=1e-10)
    assert fit["n"] == n and fit["n_events"] == int((status == 1).sum())


def test_cumulative_incidence_matches_row_level(spark, sf001):
    ev = study(spark, sf001).events
    runs = analysis.event_runs(ev)
    got = survival.cumulative_incidence(runs).toPandas()
    pdf = runs.toPandas()
    for (run, flag), rows in pdf.groupby(["run", "flag"]):
        t, s = rows.time.to_numpy(), rows.status.to_numpy()
        surv, cif = 1.0, 0.0
        curve = got[(got.run == run) & (got.flag == flag)].set_index("time").sort_index()
        for tj in np.unique(t[s > 0]):
            n = (t >= tj).sum()
            d = ((t == tj) & (s > 0)).sum()
            e = ((t == tj) & (s == 1)).sum()
            cif += surv * e / n
            surv *= 1 - d / n
            assert abs(curve.loc[tj, "estimate"] - cif) < 1e-9


def test_fine_gray_does_not_depend_on_the_number_of_rows():
    # Made-up counts per time and group, once as they are and once as ten billion rows.
    rows = [(LEVELS[g], float(t), s, 3 + (5 * g + 7 * t + 2 * s) % 11) for g in range(4) for t in range(1, 9) for s in (0, 1, 2)]
    total = sum(r[3] for r in rows)

    def fit(scale: int) -> list[float]:
        counts = [{"group": g, "time": t, "status": s, "n": n * scale} for g, t, s, n in rows]
        return [t["coef"] for t in survival.fine_gray_from_counts(counts, LEVELS)["terms"]]

    np.testing.assert_allclose(fit(10**10 // total), fit(1), rtol=1e-7, atol=1e-9)


def _counts(cells: dict) -> list[dict]:
    return [{"group": LEVELS[g], "time": float(t), "status": s, "n": n} for (g, t, s), n in cells.items()]


def test_fits_without_a_finite_maximum_have_null_coefficients():
    # Made-up sites: no event in the baseline group; one group always first, so its effect has no end.
    no_baseline = {(0, 5, 2): 4, (1, 1, 1): 3, (2, 2, 1): 3, (3, 3, 1): 2, (3, 1, 0): 2}
    always_first = {(0, 5, 1): 3, (1, 1, 1): 3, (2, 5, 1): 3, (3, 5, 1): 2}
    for cells in (no_baseline, always_first):
        fit = survival.fine_gray_from_counts(_counts(cells), LEVELS)
        assert [t["coef"] for t in fit["terms"]] == [None] * 3
        assert fit["n"] == sum(cells.values())
    one_missing = {(0, 2, 1): 3, (0, 4, 1): 2, (1, 1, 1): 3, (1, 4, 1): 3, (2, 2, 1): 3, (2, 5, 1): 1, (3, 5, 3): 2}
    assert [t["coef"] is None for t in survival.fine_gray_from_counts(_counts(one_missing), LEVELS)["terms"]] == [False, False, True]
    assert survival.fine_gray_from_counts([], LEVELS)["n"] == 0
