"""Near-duplicate documents by SimHash fingerprints.

Fingerprints are 64 bits, seen as a ring of four 16-bit segments.  If two of them
differ in at most three bits, then from some segment on the differences stay
within their share of the budget: none in the first segment, at most one in the
first two, at most two in the first three.  The index uses this twice.  Pairs meet
only if they share a whole segment and half of the next one (one bit can spoil
only one half), and a pair that meets must pass the chain of segments before its
full distance is taken.

Pairs are compared inside a task, in blocks of limited size, and leave it only if
they connect two fingerprints that nothing in the block connected before.  So a
group of many alike documents costs a few rows, not its square.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.common import byte_slices, stored, text_of

SEGMENT = 16
SEGMENTS = 4


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a text as a signed 64-bit number; 0 for a text without words."""
    words = text.lower().split()  # on bytes, both know ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    n = max(1, len(words) - shingle + 1)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[: n - 1])).tolist()
    stops = (ends[min(shingle, len(words)) - 1 :] - 1).tolist()
    hashes = np.fromiter([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, stops)], np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 15):
        ones += np.unpackbits(hashes[i : i + (1 << 15), None].view(np.uint8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every whole text."""

    def run(batches):
        for part, texts in byte_slices(batches):
            prints = pa.array([fingerprint(t, shingle) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), prints], ["doc_id", "fingerprint"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text"))
    return texts.mapInArrow(run, "doc_id long, fingerprint long")



def _close(a: np.ndarray, b: np.ndarray, first: np.ndarray, most: int) -> np.ndarray:
    """Pairs within ``most`` bits whose segments from ``first`` on stay in budget."""
    turn = (first * SEGMENT).astype(np.uint64)
    apart = a ^ b
    apart = (apart >> turn) | (apart << ((np.uint64(64) - turn) & np.uint64(63)))
    ok = np.arange(len(a))
    for segments in range(1, SEGMENTS + 1):
        part = apart[ok] & np.uint64((1 << (SEGMENT * segments)) - 1)
        ok = ok[np.bitwise_count(part) <= segments * most // SEGMENTS]
    return ok


def _connecting(cell: np.ndarray, prints: np.ndarray, first: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Pairs of rows that join up all close rows of each cell; rows are sorted by cell."""
    parent = np.arange(len(cell))
    pairs = []

    def top(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    at = np.arange(len(cell) - 1)
    step = 1
    while len(at):
        at = at[at + step < len(cell)]
        at = at[cell[at] == cell[at + step]]
        while not np.array_equal(up := parent[parent], parent):
            parent = up
        apart = at[parent[at] != parent[at + step]]
        near = apart[_close(prints[apart], prints[apart + step], first[apart], most)]
        for i in near.tolist():
            a, b = top(i), top(i + step)
            if a != b:
                parent[max(a, b)] = min(a, b)
                pairs.append((i, i + step))
        step += 1
    return pairs


def fingerprint_links(prints: DataFrame, most: int = 3, block: int = 2048) -> DataFrame:
    """Links ``a``, ``b`` between different fingerprints, enough to connect all that
    lie within ``most`` bits.  ``prints`` holds each ``fingerprint`` once."""
    if not 0 <= most < SEGMENTS:
        raise ValueError(f"four segments find distances of up to {SEGMENTS - 1} bits")
    fp = F.col("fingerprint")

    def bits(start: int, n: int):
        start %= 64
        return F.shiftrightunsigned(fp, start).bitwiseAND((1 << n) - 1)

    keys = [
        F.struct(F.lit(2 * i + half).alias("table"), (bits(i * SEGMENT, SEGMENT) * 256 + bits((i + 1) * SEGMENT + 8 * half, 8)).alias("key"))
        for i in range(SEGMENTS)
        for half in (0, 1)
    ]
    entries = prints.select("fingerprint", F.inline(F.array(*keys)))
    groups = entries.groupBy("table", "key").count().where("count > 1").withColumn("blocks", F.ceil(F.col("count") / block).cast("int"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    cells = entries.join(groups, ["table", "key"]).withColumn("own", own).withColumn("other", other)
    # A row of block i meets block j in cell (min(i, j), max(i, j)), so each pair of blocks has one cell.
    cells = cells.select("table", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fingerprint")
    cell = ["table", "key", "low", "high"]
    sorted_cells = cells.repartition(*cell).sortWithinPartitions(*cell, "fingerprint")

    def run(batches):
        kept = None

        def links(table: pa.Table):
            columns = [table.column(c).to_numpy() for c in cell]
            new = np.any([c[1:] != c[:-1] for c in columns], axis=0)
            values = table.column("fingerprint").to_numpy().view(np.uint64)
            pairs = np.array(_connecting(np.concatenate(([0], np.cumsum(new))), values, columns[0] // 2, most), np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(values[pairs[:, i]].view(np.int64)) for i in (0, 1)], ["a", "b"])

        for batch in chain(batches, [None]):
            if batch is not None and not batch.num_rows:
                continue
            rows = pa.Table.from_batches([b for b in (kept, batch) if b is not None]) if kept is not None or batch is not None else None
            if rows is None:
                return
            rows = rows.combine_chunks()
            if batch is None:
                yield links(rows)
                return
            last = np.all([rows.column(c).to_numpy() == rows.column(c)[-1].as_py() for c in cell], axis=0)
            cut = int(np.argmax(last))  # the last cell may go on in the next batch
            if cut:
                yield links(rows.slice(0, cut))
            kept = rows.slice(cut).combine_chunks().to_batches()[0]

    return sorted_cells.mapInArrow(run, "a long, b long").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it is linked to, for all
    nodes of the links ``a``, ``b``.

    Two kinds of rounds take turns: every node passes its smallest neighbour on to
    its larger neighbours, then to its smaller ones.  Long chains of links shrink to
    stars in a number of rounds that grows with the logarithm of their length.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        edges = stored(small.select("e.*").where("u <> v").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = now


def near_duplicates(docs: DataFrame, shingle: int = 3, most: int = 3) -> DataFrame:
    """Fingerprint and duplicate group of every document.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest ``doc_id`` that can be reached by links between fingerprints that
    differ in at most ``most`` bits.  Words are runs of non-blank characters in
    lower case; a text of fewer than ``shingle`` words is one shingle.  Null, empty
    and blank texts have fingerprint 0 and link like any other; repeated rows fall
    in one group; a null ``doc_id`` gets a group but never names one.
    """
    each = stored(fingerprints(docs, shingle), "fingerprints")
    prints = each.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    joined = components(fingerprint_links(prints, most)).select(F.col("node").alias("fingerprint"), "component")
    grouped = prints.join(joined, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    names = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(names, "component").select("fingerprint", "component_id")
    text = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return each.join(named, "fingerprint").select("doc_id", text.alias("fingerprint"), "component_id")
