"""Ordered scans over an entity's rows, split into time chunks.

A window partitioned only by an entity id runs each entity in one task, so a
single very long entity (one stay with a large share of all rows) would
serialise the job.  These helpers evaluate the usual sequential window
functions - previous/next row, last non-null value forward or backward, and a
running sum - in two levels instead: first inside ``(entity, chunk)`` where the
chunk is a time bucket of the leading order column, then across chunks from a
small per-chunk summary (one row per entity and chunk) whose carry is joined
back.  Every step keeps the rows hash-partitioned by ``(entity, chunk)``, so a
hot entity is spread over as many tasks as it has chunks.

The order list must start with the timestamp the chunk is derived from.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timecols import MICROS_PER_HOUR
from ..sources.stages import scratch_table

def order_cols(order: Sequence, reverse: bool = False) -> list[Column]:
    """Sort expressions from names or ``(name, 'nulls_last')`` pairs, optionally reversed."""
    out = []
    for item in order:
        name, nulls_last = (item, False) if isinstance(item, str) else (item[0], item[1] == "nulls_last")
        c = F.col(name)
        if not reverse:
            out.append(c.asc_nulls_last() if nulls_last else c.asc_nulls_first())
        else:
            out.append(c.desc_nulls_first() if nulls_last else c.desc_nulls_last())
    return out


CHUNK = "_chunk"
RN = "_rn"


def add_chunk(df: DataFrame, ts: str, hours: float = 24.0) -> DataFrame:
    """Add the time-bucket column ``_chunk`` (whole ``hours`` since the epoch)."""
    return df.withColumn(CHUNK, F.floor(F.unix_micros(F.col(ts)) / F.lit(hours * MICROS_PER_HOUR)).cast("long"))


def add_ranges(df: DataFrame, part: Sequence[str], value: str, ranges: int = 32) -> DataFrame:
    """Add ``_chunk`` as ranges of ``value`` that hold about the same number of rows of an entity.

    The borders come from a mergeable sketch; they only share out the work, so results
    do not depend on them.  Entity columns must not be null.
    """
    borders = F.percentile_approx(value, [i / ranges for i in range(1, ranges)], 1000)
    cuts = df.groupBy(*part).agg(borders.alias("_cuts"))
    chunk = F.size(F.filter("_cuts", lambda c: c < F.col(value))).cast("long")
    return df.join(cuts, list(part)).withColumn(CHUNK, chunk).drop("_cuts")


def add_sorted_ranges(df: DataFrame, part: Sequence[str], order: Sequence) -> DataFrame:
    """Add ``_chunk`` as ranges of the whole order, for orders that one value doesn't settle.

    The rows are written with their range, so later steps agree on it.
    """
    ranged = df.repartitionByRange(*part, *order_cols(order))
    return cut(ranged.withColumn(CHUNK, F.spark_partition_id().cast("long")))


def _local(part: Sequence[str], order: Sequence, reverse: bool = False, frame: bool = True):
    w = Window.partitionBy(*part, CHUNK).orderBy(*order_cols(order, reverse))
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow) if frame else w


def _across(part: Sequence[str], reverse: bool = False):
    o = F.col(CHUNK).desc() if reverse else F.col(CHUNK).asc()
    return Window.partitionBy(*part).orderBy(o).rowsBetween(Window.unboundedPreceding, -1)


def _with_position(df: DataFrame, part: Sequence[str], order: Sequence) -> DataFrame:
    return df.withColumn(RN, F.row_number().over(_local(part, order, frame=False)))


def neighbours(df: DataFrame, part: Sequence[str], order: Sequence, cols: Iterable[str], prefix=("_prev_", "_next_")) -> DataFrame:
    """Add the previous and next row's value of each column (null at the entity's ends)."""
    cols = list(cols)
    df = _with_position(df, part, order)
    w = _local(part, order, frame=False)
    df = df.withColumns({f"{prefix[0]}{c}": F.lag(c).over(w) for c in cols} | {f"{prefix[1]}{c}": F.lead(c).over(w) for c in cols})
    row = F.struct(*[F.col(c) for c in cols])
    summ = df.groupBy(*part, CHUNK).agg(F.max_by(row, F.col(RN)).alias("__sc_last"), F.min_by(row, F.col(RN)).alias("__sc_first"), F.max(RN).alias("__sc_n"))
    ordered_chunks = Window.partitionBy(*part).orderBy(CHUNK)
    summ = summ.select(*part, CHUNK, "__sc_n", F.lag("__sc_last").over(ordered_chunks).alias("__sc_pl"), F.lead("__sc_first").over(ordered_chunks).alias("__sc_nf"))
    df = df.join(summ, [*part, CHUNK], "left")
    first, last = F.col(RN) == 1, F.col(RN) == F.col("__sc_n")
    df = df.withColumns(
        {f"{prefix[0]}{c}": F.when(first, F.col(f"__sc_pl.{c}")).otherwise(F.col(f"{prefix[0]}{c}")) for c in cols}
        | {f"{prefix[1]}{c}": F.when(last, F.col(f"__sc_nf.{c}")).otherwise(F.col(f"{prefix[1]}{c}")) for c in cols}
    )
    return df.drop("__sc_n", "__sc_pl", "__sc_nf", RN)


def fill(df: DataFrame, part: Sequence[str], order: Sequence, cols: Iterable[str], reverse: bool = False, suffix: str = "") -> DataFrame:
    """Last non-null value up to each row (``reverse``: first non-null from it on).

    Writes ``<col><suffix>`` (the column itself when ``suffix`` is empty).
    """
    cols = list(cols)
    df = _with_position(df, part, order)
    w = _local(part, order, reverse)
    df = df.withColumns({f"_f_{c}": F.last(F.col(c), ignorenulls=True).over(w) for c in cols})
    pick = F.min_by if reverse else F.max_by
    summ = df.groupBy(*part, CHUNK).agg(*[pick(F.col(f"_f_{c}"), F.col(RN)).alias(f"_e_{c}") for c in cols])
    across = _across(part, reverse)
    summ = summ.select(*part, CHUNK, *[F.last(F.col(f"_e_{c}"), ignorenulls=True).over(across).alias(f"_c_{c}") for c in cols])
    df = df.join(summ, [*part, CHUNK], "left")
    df = df.withColumns({f"{c}{suffix}": F.coalesce(F.col(f"_f_{c}"), F.col(f"_c_{c}")) for c in cols})
    return df.drop(RN, *[f"_f_{c}" for c in cols], *[f"_c_{c}" for c in cols])


def running_sum(df: DataFrame, part: Sequence[str], order: Sequence, col: Column, out: str) -> DataFrame:
    """Running sum of ``col`` (an integer expression) up to each row."""
    df = df.withColumn("_v", col)
    df = df.withColumn("_s", F.sum("_v").over(_local(part, order)))
    summ = df.groupBy(*part, CHUNK).agg(F.sum("_v").alias("_t"))
    summ = summ.select(*part, CHUNK, F.coalesce(F.sum("_t").over(_across(part)), F.lit(0)).alias("_carry"))
    df = df.join(summ, [*part, CHUNK], "left")
    return df.withColumn(out, (F.col("_s") + F.col("_carry")).cast("int")).drop("_v", "_s", "_carry")


def fill_within(df: DataFrame, part: Sequence[str], order: Sequence, group: Sequence[str], cols: Iterable[str]) -> DataFrame:
    """Forward then backward fill inside contiguous groups, in one pass.

    ``group`` columns must be non-decreasing along the order (running counts),
    so the nearest non-null value of the same group is found by carrying the
    pair (group, value) over the whole entity in both directions and keeping it
    when its group matches the row's.
    """
    cols = list(cols)
    df = _with_position(df.withColumn("_g", F.struct(*[F.col(g) for g in group])), part, order)
    pair = {c: F.when(F.col(c).isNotNull(), F.struct(F.col("_g").alias("g"), F.col(c).alias("v"))) for c in cols}
    fwd, bwd = _local(part, order), _local(part, order, reverse=True)
    df = df.withColumns({f"_fw_{c}": F.last(p, ignorenulls=True).over(fwd) for c, p in pair.items()})
    df = df.withColumns({f"_bw_{c}": F.last(p, ignorenulls=True).over(bwd) for c, p in pair.items()})
    summ = df.groupBy(*part, CHUNK).agg(
        *[F.max_by(F.col(f"_fw_{c}"), F.col(RN)).alias(f"_el_{c}") for c in cols],
        *[F.min_by(F.col(f"_bw_{c}"), F.col(RN)).alias(f"_ef_{c}") for c in cols],
    )
    before, after = _across(part), _across(part, reverse=True)
    summ = summ.select(
        *part, CHUNK,
        *[F.last(F.col(f"_el_{c}"), ignorenulls=True).over(before).alias(f"_cf_{c}") for c in cols],
        *[F.last(F.col(f"_ef_{c}"), ignorenulls=True).over(after).alias(f"_cb_{c}") for c in cols],
    )
    df = df.join(summ, [*part, CHUNK], "left")

    def same_group(p: Column) -> Column:
        return F.when(p["g"] == F.col("_g"), p["v"])

    df = df.withColumns(
        {
            c: F.coalesce(
                same_group(F.coalesce(F.col(f"_fw_{c}"), F.col(f"_cf_{c}"))), same_group(F.coalesce(F.col(f"_bw_{c}"), F.col(f"_cb_{c}")))
            )
            for c in cols
        }
    )
    return df.drop("_g", RN, *[f"_{k}_{c}" for k in ("fw", "bw", "cf", "cb") for c in cols])


def change_count(df: DataFrame, part: Sequence[str], order: Sequence, key: Column, out: str) -> DataFrame:
    """Running count of changes of ``key`` along the order, starting at 1 on each
    entity's first row, in one pass.

    Per chunk the summary keeps the first and last key and the number of
    changes inside the chunk; whether the chunk's first row is a change depends
    only on the previous chunk's last key.
    """
    df = _with_position(df.withColumn("_k", key), part, order)
    w = _local(part, order, frame=False)
    inner = F.when((F.col(RN) > 1) & ~F.col("_k").eqNullSafe(F.lag("_k").over(w)), 1).otherwise(0)
    df = df.withColumn("_i", inner).withColumn("_is", F.sum("_i").over(_local(part, order)))
    summ = df.groupBy(*part, CHUNK).agg(
        F.min_by("_k", F.col(RN)).alias("_first"), F.max_by("_k", F.col(RN)).alias("_last"), F.sum("_i").alias("_inner")
    )
    by_chunk = Window.partitionBy(*part).orderBy(CHUNK)
    first_change = F.coalesce((~F.col("_first").eqNullSafe(F.lag("_last").over(by_chunk))).cast("int"), F.lit(1))
    summ = summ.select(*part, CHUNK, first_change.alias("_fc"), "_inner")
    summ = summ.select(*part, CHUNK, "_fc", F.coalesce(F.sum(F.col("_fc") + F.col("_inner")).over(_across(part)), F.lit(0)).alias("_carry"))
    df = df.join(summ, [*part, CHUNK], "left")
    return df.withColumn(out, (F.col("_is") + F.col("_fc") + F.col("_carry")).cast("int")).drop("_k", RN, "_i", "_is", "_fc", "_carry")


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back, ending its lineage.

    The two-level scans join each step with a summary of itself, so a chain of
    them doubles the plan at every step; cutting every few steps keeps plans
    small and makes the written step survive executor loss.
    """
    return scratch_table(df)


def running_sums(df: DataFrame, part: Sequence[str], order: Sequence, sums: dict, exclusive: bool = False) -> DataFrame:
    """Running sums of several numeric expressions in one pass (``{out: expr}``).

    ``exclusive`` sums the rows strictly before each row.  The order must be
    total within an entity for the exclusive form to be well defined.
    """
    names = list(sums)
    df = df.withColumns({f"_v_{n}": e for n, e in sums.items()})
    local = _local(part, order)
    df = df.withColumns({f"_s_{n}": F.sum(f"_v_{n}").over(local) for n in names})
    summ = df.groupBy(*part, CHUNK).agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in names])
    summ = summ.select(*part, CHUNK, *[F.coalesce(F.sum(f"_t_{n}").over(_across(part)), F.lit(0)).alias(f"_c_{n}") for n in names])
    df = df.join(summ, [*part, CHUNK], "left")
    own = {n: F.col(f"_v_{n}") if exclusive else F.lit(0) for n in names}
    df = df.withColumns({n: F.col(f"_s_{n}") + F.col(f"_c_{n}") - own[n] for n in names})
    return df.drop(*[f"_{k}_{n}" for k in ("v", "s", "c") for n in names])
