"""Source reading: declared schema, Parquet or CSV, filters, limits and errors.

The CSV rows are made up for the test.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from wardflow.functions.timecols import instant_of_text
from wardflow.sources.tables import import_extract, read_table, write_text_table


def _csv_folder() -> str:
    folder = tempfile.mkdtemp(prefix="csv-tables-")
    with open(os.path.join(folder, "vitals.csv"), "w") as fh:
        fh.write("hospitalization_id,recorded_dttm,vital_category,vital_value\n")
        fh.write("1,2021-01-01 10:00:00,heart_rate,80\n")
        fh.write("2,2021-01-01 11:00:00,MAP,65.5\n")
        fh.write("3,2021-01-01 12:00:00,spo2,not a number\n")
        fh.write("4,2021-01-01 12:00:00,,97\n")
    return folder


def test_csv_reads_with_declared_types(spark):
    df = read_table(spark, _csv_folder(), "vitals")
    assert dict(df.dtypes) == {"hospitalization_id": "bigint", "recorded_dttm": "timestamp", "vital_category": "string", "vital_value": "double"}
    assert df.count() == 4
    assert df.where("hospitalization_id = 3").first().vital_value is None


def test_filters_match_exactly_and_nulls_never_match(spark):
    folder = _csv_folder()
    assert read_table(spark, folder, "vitals", filters={"vital_category": ["heart_rate", "map", None]}).count() == 1
    assert read_table(spark, folder, "vitals", filters={"vital_category": "MAP"}).count() == 1
    assert read_table(spark, folder, "vitals", filters={"vital_category": None}).count() == 0
    assert read_table(spark, folder, "vitals", columns=["hospitalization_id"], limit=2).count() == 2


def test_missing_table_and_unknown_format_fail(spark):
    folder = _csv_folder()
    with pytest.raises(FileNotFoundError):
        read_table(spark, folder, "labs")
    with pytest.raises(ValueError):
        read_table(spark, folder, "vitals", fmt="json")


def test_parquet_filter_reaches_the_scan(spark, sf001):
    df = read_table(spark, sf001, "vitals", columns=["hospitalization_id", "vital_value"], filters={"vital_category": ["spo2"]})
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(vital_category" in plan or "PushedFilters: [IsNotNull(vital_category), EqualTo(vital_category" in plan
    assert "ReadSchema: struct<hospitalization_id:bigint,vital_category:string,vital_value:double>" in plan


# Made-up wall times in US/Central and their instants, the days of the clock changes included.
WALL_TIMES = {
    "2023-07-01 12:00:00.000000": "2023-07-01 17:00:00",
    "2023-11-05 01:30:00": "2023-11-05 06:30:00",
    "2023-11-05 02:00:00": "2023-11-05 08:00:00",
    "2023-03-12 01:59:59.999999": "2023-03-12 07:59:59.999999",
    "2023-03-12 02:00": "2023-03-12 08:00:00",
    "2023-03-12 02:30:00": "2023-03-12 08:00:00",
    "2023-03-12 03:00:00": "2023-03-12 08:00:00",
    " 2023-01-01T00:00:00.25 ": "2023-01-01 06:00:00.25",
    "2023-07-01 12:00:00Z": "2023-07-01 12:00:00",
    "2023-07-01 12:00:00+02:00": "2023-07-01 10:00:00",
    "2023-07-01 12:00:00 Europe/Paris": "2023-07-01 10:00:00",
    "2023-07-01": "2023-07-01 05:00:00",
    "yesterday": None,
    "": None,
}


@pytest.mark.parametrize("zone", ["UTC", "US/Central", "Asia/Tokyo"])
def test_local_times_do_not_depend_on_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t, None if i is None else i + "Z") for t, i in WALL_TIMES.items()], "text string, instant string")
        wrong = df.where(~instant_of_text("text").eqNullSafe(F.col("instant").cast("timestamp")))
        assert wrong.collect() == []
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_half_hour_clock_change(spark):
    # Lord Howe Island skips the half hour after 2:00 on this day.
    df = spark.createDataFrame([("2023-10-01 02:10:00",)], "text string")
    assert df.select(F.unix_seconds(instant_of_text("text", "Australia/Lord_Howe"))).first()[0] == 1696087800


def test_extract_comes_back_unchanged(spark, tmp_path):
    texts = ['a, "b"', " two  blanks ", "line\nbreak", "carriage\r\nreturn", '""', "", None, "\\N ", "é\\"]
    rows = [(i, "2023-07-01 12:00:00", t, v) for i, t in enumerate(texts) for v in (0.1 + 0.2, None, -0.0, 1e-300)] + [(1, None, "x", 1.0)] * 2
    df = spark.createDataFrame(rows, "id bigint, at string, label string, value double").repartition(3)
    path = str(tmp_path / "extract")
    write_text_table(df, path, null_text="\\N")
    back = import_extract(spark, path, "id bigint, at string, at_dttm timestamp, label string, value double", {"at_dttm": "at"}, null_text="\\N")
    assert sorted(map(str, back.drop("at_dttm").collect())) == sorted(map(str, df.collect()))
    assert back.where("at_dttm = timestamp'2023-07-01 17:00:00Z'").count() == len(rows) - 2
    with pytest.raises(ValueError):
        import_extract(spark, path, "other string")
