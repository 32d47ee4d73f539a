"""Stage tables follow their input and ignore unfinished copies."""

from __future__ import annotations

import os

from wardflow.sources.stages import StageStore, input_state, scratch_table


def test_stage_is_built_once_and_leaves_no_scratch(spark, tmp_path):
    store = StageStore(spark, "made up", str(tmp_path))
    os.makedirs(os.path.join(store.root, "numbers", "0-unfinished"))  # what a stopped run leaves
    scratch = []

    def build():
        scratch.append(scratch_table(spark.range(5)))
        return scratch[-1]

    assert store.get_or_write("numbers", build).count() == 5
    assert store.get_or_write("numbers", build).count() == 5
    assert len(scratch) == 1
    assert not any(os.path.exists(f.removeprefix("file:")) for f in scratch[0].inputFiles())


def test_more_rows_under_the_same_path_are_other_input(spark, tmp_path):
    table = str(tmp_path / "vitals.parquet")
    spark.range(5).write.parquet(table)
    before = input_state(spark, str(tmp_path), ["vitals", "labs"])
    assert before == input_state(spark, str(tmp_path), ["vitals", "labs"])
    spark.range(5).write.mode("append").parquet(table)
    assert before != input_state(spark, str(tmp_path), ["vitals", "labs"])


def test_wide_rows_are_built_with_code_that_the_jvm_compiles(spark, tmp_path):
    limit, seen = "spark.sql.codegen.hugeMethodLimit", []
    before = spark.conf.get(limit)

    def build():
        rows = spark.range(3)
        seen.append(int(spark.conf.get(limit)))
        return rows

    assert StageStore(spark, "wide rows", str(tmp_path)).get_or_write("rows", build).count() == 3
    assert seen == [8000] and spark.conf.get(limit) == before


def test_panels_are_built_with_code_that_the_jvm_compiles_soon(spark, tmp_path):
    names, seen = ["spark.sql.codegen.hugeMethodLimit", "spark.sql.execution.arrow.maxBytesPerBatch"], []
    before = [spark.conf.get(n) for n in names]

    def build():
        seen.extend(spark.conf.get(n) for n in names)
        return spark.range(3)

    assert StageStore(spark, "panel", str(tmp_path)).get_or_write("rows", build, wide=True).count() == 3
    assert seen == ["2000", str(2**31 - 1)] and [spark.conf.get(n) for n in names] == before
