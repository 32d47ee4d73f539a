"""Profiling queries against direct pandas computations on the small tables."""

from __future__ import annotations

import numpy as np

from wardflow.plans import analysis
from wardflow.plans.study import study


def test_numeric_summary_matches_pandas(spark, sf001):
    got = analysis.numeric_summary(spark, sf001).toPandas().set_index("vital_category").sort_index()
    rows = study(spark, sf001).bounded_vitals.toPandas()
    g = rows.groupby("vital_category")["vital_value"]
    assert (got["n"] == g.count()).all()
    assert (got["n_missing"] == g.apply(lambda s: s.isna().sum())).all()
    for q, col in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
        np.testing.assert_allclose(got[col].to_numpy(), g.quantile(q).to_numpy(), rtol=1e-12)
    np.testing.assert_allclose(got["mean"].to_numpy(), g.mean().to_numpy(), rtol=1e-12)


def test_eligibility_summary_matches_pandas(spark, sf001):
    got = analysis.eligibility_summary(spark, sf001).toPandas().set_index(["horizon", "criterion"])
    f = study(spark, sf001).flagged.toPandas()
    for horizon, rows in (("all", f), ("72h", f[f.time_from_vent <= 72])):
        bus = rows.recorded_hour.between(8, 16)
        row = got.loc[(horizon, "Patel")]
        assert row.total_hours == len(rows)
        assert row.eligible_hours == int((rows.patel_flag_all_hours == 1).sum())
        assert row.eligible_business_hours == int(((rows.patel_flag == 1) & bus).sum())
        assert row.eligible_blocks == int(rows.groupby("encounter_block").patel_flag_all_hours.max().eq(1).sum())


def test_primary_blocker_rule(spark, sf001):
    got = analysis.primary_blocker(spark, sf001).toPandas()
    f = study(spark, sf001).flagged.toPandas()
    comps = ["team_pulse_flag", "team_lactate_flag", "team_ne_flag", "team_fio2_flag", "team_peep_flag", "team_resp_rate_flag",
             "hourly_trach", "paralytics_flag"]
    never = f.groupby("encounter_block").team_flag.max()
    for block in never[never != 1].index:
        rows = f[f.encounter_block == block]
        firsts = []
        for pos, c in enumerate(comps):
            met = rows[c] == (0 if c in ("hourly_trach", "paralytics_flag") else 1)
            if met.any():
                firsts.append((rows.time_from_vent[met].min(), -pos, c))
        expected = max(firsts)[2] if firsts else "never_achieved"
        row = got[(got.criterion == "TEAM") & (got.encounter_block == block)].iloc[0]
        assert row.primary_blocker == expected


def test_first_hour_rows_pick_the_first_qualifying_hour(spark, sf001):
    from wardflow.operators import profile

    f = study(spark, sf001).flagged
    got = profile.first_hour_rows(f).where("subset = 'Patel Criteria'").toPandas().set_index("encounter_block").sort_index()
    rows = f.toPandas()
    hit = rows[rows.patel_flag == 1].sort_values("time_from_vent").groupby("encounter_block").first().sort_index()
    assert list(got.index) == list(hit.index)
    np.testing.assert_allclose(got.max_peep_set.to_numpy(dtype=float), hit.max_peep_set.to_numpy(dtype=float), equal_nan=True)


def test_missingness_after_the_fills_is_read_from_the_flagged_panel(spark, sf001):
    plan = analysis.fill_missingness(spark, sf001)._jdf.queryExecution().toString()
    assert "MapInArrow" not in plan  # the gaps aren't filled a second time
