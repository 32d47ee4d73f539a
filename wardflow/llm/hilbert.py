"""Shards in Hilbert-curve order.

Several metadata columns are quantised to a few bits each, every row gets its
index on the Hilbert curve through that grid, and the rows in curve order are cut
into runs.  Rows of one shard are then close in all of the dimensions, so a filter
on any of them skips most shards.

All steps are built-in Spark functions.  The order of all rows is found in two
levels: ranges of the order are written out with their number, rows are counted
within a range, and the few range totals give each range its offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow.llm.common import stored, text_of


def _curve_steps(dims: int) -> list[tuple[int, int]]:
    """One step of the curve for each (state, cell): the cell's rank and the next state.

    A state is an entry corner and an axis; inside a cell the curve is the same
    curve, turned so that it enters at that corner and leaves along that axis.
    """
    full = (1 << dims) - 1

    def turned(x: int, by: int) -> int:
        by %= dims
        return ((x << by) | (x >> (dims - by))) & full

    gray = [i ^ (i >> 1) for i in range(1 << dims)]
    rank = {g: i for i, g in enumerate(gray)}
    ones = [next((k for k in range(dims) if not i >> k & 1), 0) for i in range(1 << dims)]
    steps = []
    for entry in range(1 << dims):
        for axis in range(dims):
            for cell in range(1 << dims):
                w = rank[turned(cell ^ entry, dims - axis - 1)]
                corner = 0 if w == 0 else gray[2 * ((w - 1) // 2)]
                along = 0 if w == 0 else ones[w - 1] if w % 2 == 0 else ones[w]
                new_entry = entry ^ turned(corner, axis + 1)
                steps.append((w, new_entry * dims + (axis + along + 1) % dims))
    return steps


def curve_index(cells: list[Column], bits: int) -> Column:
    """Index on the Hilbert curve of a grid point with ``bits`` bits in each dimension."""
    dims = len(cells)
    if not 2 <= dims <= 4:
        raise ValueError("the curve runs through 2 to 4 dimensions")
    steps = _curve_steps(dims)
    ranks, states = (F.array(*[F.lit(s[i]) for s in steps]) for i in (0, 1))
    points = F.array(*[c.cast("int") for c in cells])

    def step(acc: Column, level: Column) -> Column:
        cell = F.aggregate(points, F.lit(0), lambda a, p: a * 2 + F.call_function("shiftright", p, level).bitwiseAND(1))
        at = acc["state"] * (1 << dims) + cell
        return F.struct((acc["index"] * (1 << dims) + F.get(ranks, at)).alias("index"), F.get(states, at).alias("state"))

    start = F.struct(F.lit(0).cast("long").alias("index"), F.lit(0).alias("state"))
    return F.aggregate(F.sequence(F.lit(bits - 1), F.lit(0)), start, step, lambda acc: acc["index"])


def quantised(df: DataFrame, columns: list[str], bits: int) -> list[Column]:
    """Grid coordinate of each column: numbers by their approximate quantiles over
    all rows, other types by a hash; null is 0."""
    numbers = [c for c in columns if isinstance(df.schema[c].dataType, T.NumericType)]
    parts = 1 << bits
    shares = [i / parts for i in range(1, parts)]
    cuts = df.agg(*[F.percentile_approx(c, shares, 10 * parts).alias(c) for c in numbers]).first() if numbers else {}
    cells = []
    for c in columns:
        if c in numbers:
            edges = F.array(*[F.lit(float(x)) for x in sorted(set(cuts[c] or []))]).cast("array<double>")
            value = F.col(c).cast("double")
            cell = F.size(F.filter(edges, lambda e: e < value))
        else:
            cell = F.pmod(F.xxhash64(F.col(c).cast("string")), F.lit(parts))
        cells.append(F.when(F.col(c).isNull(), F.lit(0)).otherwise(cell).cast("int"))
    return cells


def ranked(df: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place``, the gapless place from 0 of each row in the order, without ever
    sorting all rows in one task.  Rows alike in all order columns may swap places."""
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cut = stored(df.repartitionByRange(parts, *order).withColumn("range_no", F.spark_partition_id()), "ranges")
    totals = cut.groupBy("range_no").agg(F.count("*").alias("range_rows"))
    before = F.sum("range_rows").over(Window.orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select("range_no", F.coalesce(before, F.lit(0)).alias("range_start"))
    inside = F.row_number().over(Window.partitionBy("range_no").orderBy(*order)) - 1
    return (
        cut.withColumn("inside", inside)
        .join(offsets, "range_no")
        .withColumn("place", F.col("range_start") + F.col("inside"))
        .drop("range_no", "range_start", "inside")
    )


def hilbert_shards(docs: DataFrame, shards: int, columns: list[str], bits: int = 5) -> DataFrame:
    """Put all rows into ``shards`` shards of equal row counts (at most one apart).

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 8), ``text_crc32``,
    ``curve`` (the Hilbert index), ``shard`` and ``slot`` (the gapless place in the
    shard, from 0).  ``columns`` are the dimensions; ``size`` may be one of them.
    Null or empty texts have size 8 and checksum 0, null dimensions lie at the
    grid's edge, repeated rows each get a slot, and an empty table gives no rows.
    """
    kept = [c for c in columns if c != "size"]
    meta = stored(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            (F.octet_length(text_of()) + 8).cast("long").alias("size"),
            F.crc32(text_of()).alias("text_crc32"),
            *[F.col(c).alias(f"dim_{c}") for c in kept],
        ),
        "metadata",
    )
    dims = ["size" if c == "size" else f"dim_{c}" for c in columns]
    on_curve = meta.select("doc_id", "size", "text_crc32", curve_index(quantised(meta, dims, bits), bits).alias("curve"))
    rows = max(1, meta.count())
    placed = ranked(on_curve, ["curve", "text_crc32", "doc_id"])
    shard = F.expr(f"int(place * {shards} div {rows})")
    first = F.expr(f"(shard * {rows}L + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard).withColumn("slot", (F.col("place") - first).cast("long")).drop("place")
