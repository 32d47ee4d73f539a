"""One pass over whole entities in order, on rows made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow.operators import ordered


def test_fills_and_run_numbers_span_batches(spark):
    # Entity 0 is longer than a batch; its value at row 10 reaches its last row, but not entity 1.
    rows = spark.range(130_000).select(
        (F.col("id") >= 120_000).cast("long").alias("entity"), F.col("id").alias("at"),
        F.when(F.col("id") == 10, 7.0).alias("ahead"), F.when(F.col("id") == 119_999, 8.0).alias("both"), F.floor(F.col("id") / 60_000).alias("label"),
    )

    def step(columns, new):
        start = ordered.run_starts(new)
        columns["ahead"], columns["both"] = ordered.fill(columns["ahead"], start), ordered.fill_both(columns["both"], new)
        columns["run"] = ordered.run_numbers(new | ordered.changes(columns["label"]), start)

    found = ordered.by_entity(rows, "entity", ["at"], step, {"run": T.IntegerType()})
    counts = found.groupBy("entity", "run").agg(F.count("*"), F.count("ahead"), F.count("both")).collect()
    assert {tuple(r) for r in counts} == {(0, 1, 60_000, 59_990, 60_000), (0, 2, 60_000, 60_000, 60_000), (1, 1, 10_000, 0, 0)}
