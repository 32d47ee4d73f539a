"""Approximate nearest neighbours with multiprobe p-stable hashing.

A hash function projects a vector on a random normal direction and cuts the line
into cells of one width.  Several of them name a bucket, and every table has its own
functions.  A neighbour that is not in the query's bucket lies most likely just
across the nearest cell borders.  So a query visits further buckets in order of
the squared distances to the borders that it would have to cross.  A query that has
met too few vectors by then is compared with all of them.

Largest inner products are found as smallest distances: vectors are scaled to length
one at most and get one more component that brings them to length one.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.common import stored

#: Vectors of a bucket and queries to it are compared in blocks of this size.
BLOCK = 1024


class Hashing:
    """Hash functions of all tables, and the order in which a query visits buckets."""

    def __init__(self, size: int, longest: float, tables: int, hashes: int, width: float, seed: int):
        draw = np.random.default_rng(seed)
        self.longest, self.tables, self.width = longest, tables, width
        self.directions = draw.normal(size=(tables, size + 1, hashes))
        self.shifts = draw.uniform(0, width, (tables, hashes))
        self.names = draw.integers(1, 2**62, (tables, hashes)) * 2 + 1
        self.steps = np.array(list(product((0, -1, 1), repeat=hashes)))

    def places(self, table: int, unit: np.ndarray) -> np.ndarray:
        return (unit @ self.directions[table] + self.shifts[table]) / self.width

    def bucket(self, table: int, cells: np.ndarray) -> np.ndarray:
        return (cells.astype(np.int64) * self.names[table]).sum(axis=-1)

    def index(self, vectors: np.ndarray) -> np.ndarray:
        """Bucket of each vector in each table."""
        short = vectors / self.longest
        rest = np.sqrt(np.maximum(0, 1 - (short**2).sum(axis=1, keepdims=True)))
        unit = np.hstack([short, rest])
        return np.stack([self.bucket(t, np.floor(self.places(t, unit))) for t in range(self.tables)], axis=1)

    def probes(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """Buckets that each query visits in each table, the likeliest first."""
        unit = np.hstack([vectors / np.linalg.norm(vectors, axis=1, keepdims=True), np.zeros((len(vectors), 1))])
        found = []
        for t in range(self.tables):
            places = self.places(t, unit)
            cells = np.floor(places)
            below = places - cells
            cost = below**2 @ (self.steps == -1).T + (1 - below) ** 2 @ (self.steps == 1).T
            best = np.argsort(cost, axis=1, kind="stable")[:, :count]
            found.append(self.bucket(t, cells[:, None, :] + self.steps[best]))
        return np.stack(found, axis=1)


def _matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    values = batch.column(column)
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def _identity(vector: str) -> Column:
    """Names a vector by its components."""
    return F.struct(F.xxhash64(vector), F.hash(vector))


def _best(found: DataFrame, group: str, most: int) -> DataFrame:
    order = Window.partitionBy(group).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most)


def _searched(table: pa.Table, vectors: pa.Table, most: int) -> pa.Table:
    """The best vectors of a cell for each of its queries, by exact inner products."""
    names = pa.schema([("query", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
    if not table.num_rows or not vectors.num_rows:
        return names.empty_table()
    vectors = vectors.sort_by("vec_id")
    query, ids = table.column("query").to_numpy(), vectors.column("vec_id").to_numpy()
    left, right = (np.stack(t.column("vector").to_numpy()).astype(np.float64) for t in (table, vectors))
    scores = np.zeros((len(left), len(right)))
    for a, b in zip(left.T, right.T):  # one order of addition for all pairs, so equal vectors get equal scores
        scores += a[:, None] * b
    best = np.argsort(-scores, axis=1, kind="stable")[:, :most]
    return pa.table([np.repeat(query, best.shape[1]), ids[best].ravel(), np.take_along_axis(scores, best, axis=1).ravel()], schema=names)


def _compared(visits: DataFrame, entries: DataFrame, most: int) -> DataFrame:
    """The ``most`` best vectors that each query meets in its buckets, with their ``place``.

    ``visits`` holds ``table``, ``bucket``, ``query`` and ``vector``, ``entries`` the same
    with ``vec_id``.  Large buckets are compared in blocks, each pair of blocks on its own.
    """
    key = ["table", "bucket"]
    parts = lambda df, name: df.groupBy(*key).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    blocks = parts(entries, "blocks").join(parts(visits, "query_blocks"), key)
    own = lambda c, n: F.pmod(F.xxhash64(c), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    entries = entries.join(blocks, key).withColumn("block", own("vec_id", "blocks")).withColumn("query_block", every("query_blocks"))
    visits = visits.join(blocks, key).withColumn("query_block", own("query", "query_blocks")).withColumn("block", every("blocks"))
    cell = [*key, "block", "query_block"]
    found = visits.select(*cell, "query", "vector").groupBy(*cell).cogroup(entries.select(*cell, "vec_id", "vector").groupBy(*cell))
    found = found.applyInArrow(lambda a, b: _searched(a, b, most), "query long, vec_id long, score double")
    return _best(found.distinct(), "query", most)


def nearest_neighbours(
    vectors: DataFrame, queries: Column, most: int = 20, tables: int = 4, hashes: int = 4, width: float = 1.5, probes: int = 30, seed: int = 1
) -> DataFrame:
    """For each row that ``queries`` selects, the ``most`` other rows with the largest inner product.

    ``vectors`` holds ``vec_id`` and ``embedding``.  Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``, the inner product in double precision; ties go
    to the smaller ``vec_id``.  Every row is indexed.  Which of them a query
    meets depends on its ``probes`` in each of the ``tables``; more of either find
    more of the true neighbours, and more ``hashes`` or a smaller ``width`` make
    buckets smaller.  A query gets fewer than ``most`` rows only if there are no more.

    Null or zero vectors, vectors with null or non-finite components or of another
    length than most have, and rows without an id take no part.  Of many
    equal vectors only those with the smallest ids can be among the nearest, so the
    others are not indexed.  Queries with equal vectors are searched once.
    """
    value = F.col("embedding").cast("array<double>")
    sound = F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    clean = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), value.alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks")).where(sound)
    clean = stored(clean.withColumn("same", _identity("vector")), "vectors")
    sizes = clean.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.max(F.expr("aggregate(vector, 0D, (a, x) -> a + x * x)")).alias("longest"))
    usual = sizes.orderBy(F.desc("n"), "size").first()
    out = "query_id long, rank int, vec_id long, score double"
    if usual is None:
        return vectors.sparkSession.createDataFrame([], out)
    clean = clean.where(F.size("vector") == usual["size"])
    hashing = Hashing(usual["size"], float(np.sqrt(usual["longest"])), tables, hashes, width, seed)

    def index(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                buckets = hashing.index(_matrix(part, "vector"))
                for t in range(tables):
                    yield pa.RecordBatch.from_arrays([pa.array([t] * len(part), pa.int32()), pa.array(buckets[:, t]), part.column("vec_id"), part.column("vector")], ["table", "bucket", "vec_id", "vector"])

    def visit(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 128):
                part = batch.slice(start, 128)
                for t, buckets in enumerate(hashing.probes(_matrix(part, "vector"), probes).transpose(1, 0, 2)):
                    at = pa.array(np.repeat(np.arange(len(part)), buckets.shape[1]))
                    yield pa.RecordBatch.from_arrays([pa.array([t] * len(at), pa.int32()), pa.array(buckets.ravel()), part.column("query").take(at), part.column("vector").take(at)], ["table", "bucket", "query", "vector"])

    copies = Window.partitionBy("same").orderBy("vec_id")
    first = clean.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= most + 1).select("vec_id", "vector")
    asking = clean.where("asks")
    # Equal queries share one search, named by the smallest of their ids.
    names = asking.groupBy("same").agg(F.min("vec_id").alias("query"))
    distinct = asking.join(names, (asking["vec_id"] == names["query"]) & (asking["same"] == names["same"])).select("query", "vector").dropDuplicates(["query"])

    entries = stored(first.mapInArrow(index, "table int, bucket long, vec_id long, vector array<double>"), "buckets")
    visits = stored(distinct.mapInArrow(visit, "table int, bucket long, query long, vector array<double>"), "probes")
    met = stored(_compared(visits, entries, most + 1), "met")
    # A query may meet itself, so it needs one more than it returns, or every vector there is.
    wanted = min(most + 1, entries.where("table = 0").count())
    enough = met.groupBy("query").count().where(F.col("count") >= wanted)
    short = stored(distinct.join(enough, "query", "left_anti"), "short")
    if not short.isEmpty():
        one = [F.lit(0).alias("table"), F.lit(0).cast("long").alias("bucket")]
        rest = _compared(short.select(*one, "query", "vector"), entries.where("table = 0").select(*one, "vec_id", "vector"), most + 1)
        met = met.join(enough, "query", "left_semi").unionByName(rest)

    nearest = met.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("nearest"))
    each = asking.select(F.col("vec_id").alias("query_id"), "same").join(names, "same").join(nearest, "query")
    others = F.slice(F.filter("nearest", lambda n: n["vec_id"] != F.col("query_id")), 1, most)
    return each.distinct().select("query_id", F.posexplode(others).alias("at", "n")).select("query_id", (F.col("at") + 1).alias("rank"), "n.vec_id", "n.score")
