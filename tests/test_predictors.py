"""Hazard models with covariates against other ways to fit them, on random rows made up for the tests."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from wardflow.operators import survival
from wardflow.operators.predictors import hazard_predictors


def random_rows(n: int = 600) -> pd.DataFrame:
    rng = np.random.default_rng(4)
    df = pd.DataFrame({"group": rng.choice(["a", "b", "c"], n), "age": rng.integers(2, 9, n) / 1.0, "status": rng.choice([0, 1, 1, 2, 3], n)})
    df["time"] = np.ceil(rng.exponential(20, n) * np.where(df.group == "b", 0.5, 1) * np.exp(-0.1 * df.age)).clip(0, 72)
    return df.assign(b=(df.group == "b") * 1.0, c=(df.group == "c") * 1.0, model="m")


def test_groups_get_the_effects_of_the_group_model(spark):
    rows = spark.createDataFrame(random_rows())
    fit = survival.fine_gray(rows, ["a", "b", "c"])
    found = hazard_predictors(rows, "model", ["m"], ["b", "c"]).collect()
    assert [(r.term, r.n, r.n_events) for r in found] == [(t, fit["n"], fit["n_events"]) for t in ("b", "c")]
    for r, expected in zip(found, fit["terms"]):
        assert (r.coef, r.se, r.hazard_ratio) == pytest.approx((expected["coef"], expected["se"], expected["hazard_ratio"]), rel=1e-6)


def test_effects_are_where_the_row_level_score_is_zero(spark):
    df = random_rows()
    found = hazard_predictors(spark.createDataFrame(df), "model", ["m"], ["age", "b"]).collect()
    z, effects, score = df[["age", "b"]].to_numpy(), np.array([r.coef for r in found]), 0
    for i in np.flatnonzero(df.status == 1):
        at_risk = ((df.time >= df.time[i]) | (df.status > 1)).to_numpy()
        w = np.exp(z[at_risk] @ effects)
        score = score + z[i] - w @ z[at_risk] / w.sum()
    np.testing.assert_allclose(score, 0, atol=1e-6)
    assert all(r.lower < r.hazard_ratio < r.upper for r in found)


def test_models_without_a_finite_maximum_keep_their_counts(spark):
    df = random_rows()
    df.loc[(df.b == 1) & (df.status == 1), "status"] = 0  # no event in group b
    found = hazard_predictors(spark.createDataFrame(df), "model", ["m", "empty"], ["age", "b"]).collect()
    assert [(r.model, r.coef, r.se, r.n) for r in found] == [("m", None, None, len(df))] * 2 + [("empty", None, None, 0)] * 2
    assert found[0].n_events == (df.status == 1).sum()
