"""Assembly of the hourly panel on rows made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from wardflow.operators import hourly

HOURS = "encounter_block bigint, recorded_date date, recorded_hour int"


def _panel(spark, lactate_hours):
    day = dt.date(2022, 3, 1)

    def table(hours, column: str):
        return spark.createDataFrame([(1, day, h, 1.0) for h in hours], f"{HOURS}, {column} double")

    grid = table([3, 4, 5], "x").drop("x")
    excluded = spark.createDataFrame([], "encounter_block bigint")
    return hourly.assemble_panel(grid, table([3, 4], "min_peep_set"), excluded, table([4], "avg_map"), [table(lactate_hours, "lactate")])


def test_panel_runs_on_to_the_last_added_hour(spark):
    rows = _panel(spark, [2, 5, 8]).orderBy("recorded_hour").collect()
    assert [(r.recorded_hour, r.time_from_vent, r.lactate) for r in rows] == [(3, 0, None), (4, 1, None), (5, 2, 1.0), (6, 3, None), (7, 4, None), (8, 5, 1.0)]


def test_repeated_hour_key_stops_the_panel(spark, tmp_path):
    with pytest.raises(Exception, match="hour keys repeat"):
        _panel(spark, [5, 5]).write.parquet(str(tmp_path / "panel"))
    assert not (tmp_path / "panel" / "_SUCCESS").exists()
