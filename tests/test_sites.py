"""Stray times, shared summaries, site comparison and exported reports, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
from pyspark.sql import functions as F

from wardflow.operators import quarantine, reports
from wardflow.sources.stages import export_set
from wardflow.sources.tables import read_text_table

T0 = dt.datetime(2021, 3, 1, 8, 0)


def day(n: float) -> dt.datetime:
    return T0 + dt.timedelta(days=n)


def test_stray_rows_are_set_aside_at_the_limits(spark):
    stays = [(1, T0, day(10)), (1, T0, day(10)), (2, T0, None), (3, T0, day(-1)), (4, T0, day(390))]
    limits = quarantine.stay_limits(spark.createDataFrame(stays, "hospitalization_id bigint, admission_dttm timestamp, discharge_dttm timestamp"))
    second = dt.timedelta(seconds=1)
    rows = {
        (1, day(-30), None): "kept", (1, day(-30) - second, day(500)): "early", (1, day(40), day(-30)): "kept", (1, None, day(40) + second): "late",
        (2, day(400), None): "kept", (2, day(400) + second, None): "late", (3, day(399), None): "kept", (4, day(401), None): "late",
        (9, T0, T0): "no_stay", (9, None, None): "no_stay", (1, None, None): "kept",
    }
    table = spark.createDataFrame([r for r in rows for _ in range(2)], "hospitalization_id bigint, ordered timestamp, resulted timestamp")
    found = quarantine.label_stray_rows(table, limits, ["ordered", "resulted"])
    assert sorted(map(str, found.collect())) == sorted(str(r) for r in spark.createDataFrame([(*r, why) for r, why in rows.items() for _ in range(2)], found.schema).collect())
    summary = {(r.hospitalization_id, r.reason): (r.n_rows, r.first_dttm, r.last_dttm) for r in quarantine.stray_summary(found, ["ordered", "resulted"]).collect()}
    assert summary[9, "no_stay"] == (4, T0, T0) and summary[1, "early"] == (2, day(-30) - second, day(500))
    assert sum(n for n, _, _ in summary.values()) == 2 * sum(why != "kept" for why in rows.values())


def test_sites_are_compared_at_equal_severity(spark):
    # Site A has the mild cases, where three of four are eligible; B has as many hits as its severe ones predict.
    cells = {("A", 2): "1110", ("B", 2): "1", ("B", None): "10", ("A", 9): "0", ("B", 9): "00"}
    rows = [("f", site, severity, int(s)) for (site, severity), hits in cells.items() for s in hits]
    found = reports.compared_sites(spark.createDataFrame(rows, "flag string, site string, severity int, status int"), "flag", "site", "severity")
    a, b = found.orderBy("site").collect()
    assert (a.n_blocks, a.n_eligible, b.n_blocks, b.n_eligible) == (5, 3, 5, 2)
    np.testing.assert_allclose([a.n_expected, b.n_expected], [4 * 4 / 5, 4 / 5 + 1])
    np.testing.assert_allclose([a.ratio, a.pct_adjusted], [3 / 3.2, 3 / 3.2 * 50])
    none = reports.compared_sites(spark.createDataFrame([("f", "A", 1, 0)], "flag string, site string, severity int, status int"), "flag", "site", "severity").first()
    assert none.ratio is None and none.pct_adjusted is None


def test_exported_reports_read_back_and_replace_earlier_ones(spark, tmp_path):
    texts = ['a, "b"', "line\nbreak", "carriage\r\nreturn", " blank ", "plain"]
    first = spark.createDataFrame([(t, i, [i]) for i, t in enumerate(texts)], "label string, n int, parts array<int>")
    for rows in (first, first.where("n > 2")):
        manifest = export_set(spark, {"labels": rows, "nothing": first.limit(0)}, str(tmp_path), "north")
        assert {r.report: r.n_rows for r in manifest.collect()} == {"labels": rows.count(), "nothing": 0}
        back = read_text_table(spark, str(tmp_path / "labels"), line_breaks=True)
        assert back.columns == ["label", "n", "parts", "site_name"]
        assert sorted(r.label for r in back.collect()) == sorted(r.label for r in rows.collect())
        assert back.where(F.col("site_name") != "north").count() == 0
    assert sorted(os.listdir(tmp_path)) == ["labels", "manifest", "nothing"]
    assert "label" in (next((tmp_path / "nothing").glob("part*")).read_text())
