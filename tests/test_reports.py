"""Reports over a panel of random flags, made up for the tests, against pandas."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from wardflow.operators import eligibility as el
from wardflow.operators import failures, reports

FLAGS = sorted({*el.PATEL_OUT, *el.TEAM_OUT, *el.RED, *el.YELLOW, *el.GREEN_OUT, *el.CONSENSUS_OUT, "hourly_trach", "paralytics_flag"})
CRITERIA = {"Patel": "patel_flag", "Green": "all_green_no_red"}


@pytest.fixture(scope="module")
def rows() -> pd.DataFrame:
    rng = np.random.default_rng(3)
    hours = [(block, clock) for block in range(60) for clock in range(5 + 3 * (block % 40))]
    df = pd.DataFrame(hours, columns=["encounter_block", "time_from_vent"])
    df["recorded_hour"] = (df.time_from_vent + df.encounter_block) % 24
    df["recorded_date"] = [dt.date(2022, 3, 1) + dt.timedelta(days=int(t) // 24) for t in df.time_from_vent]
    # Components repeat within a block, so that patterns of failures occur more than once.
    kind = df.encounter_block % 7
    for i, flag in enumerate(FLAGS):
        df[flag] = np.where(kind < 3, (kind + i) % 2, rng.integers(0, 2, len(df)))
    for flag in CRITERIA.values():
        df.loc[df.encounter_block % 3 > 0, flag] = 0
    return df


@pytest.fixture(scope="module")
def panel(spark, rows):
    return spark.createDataFrame(rows).cache()


def sorted_rows(frame) -> list[tuple]:
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in frame)


def in_business(df: pd.DataFrame) -> pd.Series:
    return df.recorded_hour.between(8, 16)


def test_summary_per_criterion_and_horizon(panel, rows):
    got = {(r.horizon, r.criterion): r for r in reports.eligibility_summary(panel, {"Patel": ("patel_flag_all_hours", "patel_flag")}, {"72h": 72, "all": None}).collect()}
    for horizon, df in {"72h": rows[rows.time_from_vent <= 72], "all": rows}.items():
        r, hit = got.pop((horizon, "Patel")), df[df.patel_flag_all_hours == 1]
        assert (r.total_blocks, r.eligible_blocks, r.total_hours, r.eligible_hours) == (df.encounter_block.nunique(), hit.encounter_block.nunique(), len(df), len(hit))
        assert (r.total_business_hours, r.eligible_business_hours) == (in_business(df).sum(), (in_business(df) & (df.patel_flag == 1)).sum())
        assert r.pct_hours == pytest.approx(100 * len(hit) / len(df))
    assert not got
    assert reports.eligibility_summary(panel.limit(0), {"Patel": ("patel_flag_all_hours", "patel_flag")}, {"all": None}).count() == 0


def test_distribution_of_eligible_fractions(panel, rows):
    expected = []
    for name, flag in CRITERIA.items():
        counts = rows.groupby("encounter_block")[flag].mean().value_counts().sort_index()
        expected += [(name, f, n, c) for f, n, c in zip(counts.index, counts, counts.cumsum() / counts.sum())]
    assert sorted_rows(reports.eligible_fraction_ecdf(panel, CRITERIA).collect()) == sorted_rows(expected)


def test_patterns_of_failures_and_their_concentration(panel, rows):
    components = {"Patel": el.PATEL[:3] + ["hourly_trach"], "Green": el.GREEN[:4]}
    never = failures.never_eligible(panel, CRITERIA)
    combos = failures.failure_combinations(panel, never, components)
    expected, concentration = [], []
    for name, flag in CRITERIA.items():
        df = rows[rows.groupby("encounter_block")[flag].transform("max") == 0]
        # Tracheostomy is a barrier: it fails where it is 1.
        failed = pd.DataFrame({c: (df[c] == (1 if c == "hourly_trach" else 0)).astype(int) for c in components[name]}).groupby(df.encounter_block).max()
        counts = failed.apply(lambda r: "|".join(f"{c}:{r[c]}" for c in components[name]), axis=1).value_counts()
        ranked = sorted(counts.items(), key=lambda x: (-x[1], x[0]))
        expected += [(name, s, n, n / len(failed), i) for i, (s, n) in enumerate(ranked, start=1)]
        half = sum(2 * upto <= len(failed) for upto in np.cumsum([n for _, n in ranked])) + 1
        concentration.append((name, len(failed), len(ranked), *ranked[0], half))
    assert sorted_rows(combos.collect()) == sorted_rows(expected)
    assert sorted_rows(failures.combination_concentration(combos, never, list(CRITERIA)).collect()) == sorted_rows(concentration)


def test_daily_trend(panel, rows):
    df = rows[rows.time_from_vent <= 168]
    expected = []
    for name, flag in CRITERIA.items():
        for day, part in df.groupby(df.time_from_vent // 24):
            n, hits = in_business(part).sum(), (in_business(part) & (part[flag] == 1)).sum()
            expected.append((name, day, n, hits, hits / n))
    assert sorted_rows(reports.daily_trend(panel, CRITERIA).collect()) == sorted_rows(expected)


def test_blocks_at_each_hour_of_the_day(panel, rows):
    hit = rows[rows.patel_flag == 1].groupby("recorded_hour").encounter_block.nunique()
    assert sorted_rows(reports.hour_of_day_profile(panel, ["patel_flag"]).collect()) == [("patel_flag", h, hit.get(h, 0)) for h in range(24)]


def test_totals_agreement_and_discordance(panel, rows):
    flags = ["patel_flag", "team_flag"]
    assert sorted_rows(reports.flag_totals(panel, flags).collect()) == [(f, rows[f].sum()) for f in flags]
    assert sorted_rows(reports.criteria_agreement(panel, flags).collect()) == sorted((*k, n) for k, n in rows.groupby(flags).size().items())
    apart = rows[(rows.patel_flag == 0) & (rows.team_flag == 1)]
    assert sorted_rows(reports.criteria_discordance(panel, el.PATEL).collect()) == sorted((c, (apart[c] == 0).sum(), len(apart)) for c in el.PATEL)


def test_conditions_at_the_first_eligible_hour(panel, rows):
    first = rows[rows.any_yellow_or_green_no_red == 1].sort_values("time_from_vent").groupby("encounter_block").first()
    green, yellow = first[el.GREEN].sum(axis=1), first[el.YELLOW].sum(axis=1)
    both = (green + yellow).replace(0, 1)
    expected = list(zip(first.index, first.time_from_vent, green, yellow, yellow / both, green / both))
    assert sorted_rows(reports.first_hour_spectrum(panel, el.GREEN, el.YELLOW).collect()) == sorted_rows(expected)


def test_weekdays_and_organ_systems(panel, rows):
    (r,) = reports.weekday_sensitivity(panel, {"Patel": ("patel_flag", "patel_flag_weekday")}).collect()
    every, week = rows.patel_flag.sum(), rows.patel_flag_weekday.sum()
    assert (r.all_days_hours, r.weekday_hours, r.difference) == (every, week, week - every) and r.pct_change == pytest.approx(100 * (week - every) / every)
    (r,) = reports.organ_system_failures(panel, {"Patel": ("patel_resp_flag", "patel_cardio_flag")}).collect()
    lungs, heart = rows.patel_resp_flag == 0, rows.patel_cardio_flag == 0

    def mean_percent(hit: pd.Series) -> float:
        return 100 * hit.groupby(rows.encounter_block).mean().mean()

    assert (r.pct_resp_only, r.pct_cardio_only, r.pct_both) == pytest.approx([mean_percent(lungs & ~heart), mean_percent(heart & ~lungs), mean_percent(lungs & heart)], abs=1e-3)
    assert (r.pct_any, r.pct_met) == pytest.approx([mean_percent(lungs | heart), mean_percent(~lungs & ~heart)], abs=1e-3)
