"""Audits, quantiles and failure reports on made-up rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from wardflow.operators import failures, hourly, profile, severity

DAY = dt.date(2021, 6, 1)
HOURS = "encounter_block bigint, recorded_date date, recorded_hour int"


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    groups = {"even": np.round(rng.normal(size=400), 2), "tied": np.repeat([1.0, 2.0], [7, 2]), "one": np.array([4.5])}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("one", None), ("none", None), (None, 1.0)]
    got = {r.g: (r.q1, r.median, r.q3) for r in profile.exact_quantiles(spark.createDataFrame(rows, "g string, v double"), "v", ["g"]).collect()}
    assert set(got) == set(groups)
    for g, values in groups.items():
        np.testing.assert_allclose(got[g], np.quantile(values, [0.25, 0.5, 0.75]), rtol=1e-12)


def test_panel_audit_counts_each_step_and_stops_at_repeated_hours(spark):
    def hours(*keys):
        return spark.createDataFrame([(b, DAY, h) for b, h in keys], HOURS)

    grid, excluded = hours((1, 1), (1, 2), (2, 1)), spark.createDataFrame([(2,)], "encounter_block bigint")
    vitals, lactate = hours((1, 1), (1, 9)), hours((1, 4))
    steps = hourly.audit_panel(grid, hours((1, 2), (1, 3)), excluded, vitals, {"lactate": lactate}).orderBy("step_no").collect()
    assert [(r.step, r.n_rows, r.n_blocks, r.n_repeated_keys) for r in steps] == [
        ("grid", 3, 2, 0), ("ventilation", 4, 2, 0), ("exclusions", 3, 1, 0), ("vitals", 3, 1, 0), ("lactate", 4, 1, 0),
    ]
    with pytest.raises(Exception, match="repeat in the panel after step lactate"):
        hourly.audit_panel(grid, hours((1, 2)), excluded, vitals, {"lactate": hours((1, 1), (1, 1))}).collect()


def test_missing_ratios(spark):
    rows = [(1.0, None, 2.0), (None, None, 2.0)]
    schema = "p_f double, p_f_imputed double, s_f double"
    got = {r.ratio: (r.n_blocks, r.n_missing, r.missing_share) for r in severity.missing_ratios(spark.createDataFrame(rows, schema)).collect()}
    assert got == {"p_f": (2, 1, 0.5), "p_f_imputed": (2, 2, 1.0), "s_f": (2, 0, 0.0)}
    assert {r.missing_share for r in severity.missing_ratios(spark.createDataFrame([], schema)).collect()} == {None}


def test_category_readiness(spark):
    rows = [(1, "map", 1.0), (1, "map", None), (2, "MAP ", 1.0), (2, "spo2", float("nan")), (3, "mean map", 1.0), (3, None, 1.0)]
    df = spark.createDataFrame(rows, "hospitalization_id bigint, vital_category string, vital_value double")
    got = {r[0]: tuple(r[1:]) for r in profile.category_readiness(df, "vital_category", "vital_value", ["map", "spo2", "sbp"]).collect()}
    assert got == {"map": (2, 1, 1, 1), "spo2": (1, 1, 1, 0), "sbp": (0, 0, 0, 0)}


def test_blocker_shares(spark):
    rows = [("TEAM", 1, "team_ne_flag"), ("TEAM", 2, "team_ne_flag"), ("TEAM", 3, "never_achieved"), ("Green", 1, "hourly_trach")]
    df = spark.createDataFrame(rows, "criterion string, encounter_block bigint, primary_blocker string")
    got = {(r.criterion, r.primary_blocker): (r.n_blocks, round(r.share, 6)) for r in failures.blocker_shares(df).collect()}
    assert got == {("TEAM", "team_ne_flag"): (2, 0.666667), ("TEAM", "never_achieved"): (1, 0.333333), ("Green", "hourly_trach"): (1, 1.0)}
