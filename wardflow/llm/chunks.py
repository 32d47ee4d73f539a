"""Repeated content across a corpus, found without moving the texts.

Documents are packed into chunks of a few megabytes.  To learn which of its keys
(hashes of word or byte windows) also occur elsewhere, a chunk sends each distinct
key once to the task in charge of the key's range.  That task answers with one bit
for each key.  So a passage that stands in a third of all documents costs its range
one key for each chunk, and answers stay small.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.common import NO_ID, byte_slices, stored, text_of

#: Texts of a chunk; its hashes take several times as much memory.
CHUNK_BYTES = 4 << 20
BLOCK = 1 << 18
WIDEST = 4096
BASE = 0x9E3779B97F4A7C15


def _powers(base: int) -> np.ndarray:
    factors = np.full(BLOCK + WIDEST, base % 2**64, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


POWERS, INVERSES = _powers(BASE), _powers(pow(BASE, -1, 2**64))


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` values, the same wherever the run stands."""
    n = max(0, len(values) - width + 1)
    out = np.empty(n, np.uint64)
    for at in range(0, n, BLOCK):
        part = values[at : at + BLOCK + width - 1]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * POWERS[: len(part)], out=sums[1:])
        found = (sums[width:] - sums[:-width]) * INVERSES[: len(sums) - width]
        out[at : at + len(found)] = mixed(found)
    return out


def covered(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Places that lie in a window of ``width`` from one of the start places."""
    edges = np.zeros(size + 1, np.int32)
    np.add.at(edges, starts, 1)
    np.add.at(edges, np.minimum(starts + width, size), -1)
    return np.cumsum(edges[:-1]) > 0


@dataclass
class Chunk:
    """Texts of some documents, joined by line feeds, and where each of them lies."""

    number: int
    doc_ids: list
    starts: np.ndarray
    stops: np.ndarray
    data: bytes


def text_chunks(docs: DataFrame) -> DataFrame:
    """The texts as a stored table of compressed chunks.  Within a chunk, documents
    are in order of ``doc_id``, null first; null texts are empty."""

    def pack(batches):
        number = TaskContext.get().partitionId() << 32
        squeeze = zstandard.ZstdCompressor(3).compress
        for part, texts in byte_slices(batches, most=CHUNK_BYTES):
            ids = part.column("doc_id").to_pylist()
            order = sorted(range(len(ids)), key=lambda i: NO_ID if ids[i] is None else ids[i])
            texts = [texts[i] for i in order]
            row = {"chunk": number, "doc_ids": [ids[i] for i in order], "sizes": [len(t) for t in texts], "body": squeeze(b"\n".join(texts))}
            number += 1
            yield pa.RecordBatch.from_pylist([row], schema)

    schema = pa.schema([("chunk", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("body", pa.binary())])
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text"))
    return stored(texts.mapInArrow(pack, "chunk long, doc_ids array<long>, sizes array<long>, body binary"), "chunks")


def opened(batches, *more: str) -> Iterator[tuple]:
    """Each chunk with the values of the further columns."""
    expand = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            sizes = np.array(row.column("sizes")[0].as_py(), np.int64)
            starts = np.cumsum(sizes + 1) - sizes - 1
            chunk = Chunk(row.column("chunk")[0].as_py(), row.column("doc_ids")[0].as_py(), starts, starts + sizes, expand(row.column("body")[0].as_py()))
            yield chunk, *[row.column(c)[0].as_py() for c in more]


def range_count(chunks: DataFrame, most: int) -> int:
    """Number of key ranges for which each gets the keys of about ``most`` bytes of text."""
    total = chunks.agg(F.sum(F.expr("aggregate(sizes, 0L, (a, s) -> a + s)"))).first()[0] or 0
    return int(max(1, -(-total // most)))


def range_of(keys: np.ndarray, ranges: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)


def range_cuts(keys: np.ndarray, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """Ranges in use and where each of them starts in the sorted keys."""
    return np.unique(range_of(keys, ranges), return_index=True)


def asked(chunks: DataFrame, ask: Callable, answer: Callable, columns: str, name: str) -> DataFrame:
    """Send questions from chunks to key ranges and gather the answers of each chunk.

    ``ask`` maps Arrow batches of chunks to rows of ``range``, ``chunk`` and
    ``columns``; ``answer`` maps the rows of one range to ``range``, ``chunk`` and
    ``bits``.  Returns ``chunk`` and the column ``name``, its bits in order of range.
    """
    questions = chunks.mapInArrow(ask, f"range int, chunk long, {columns}")
    answers = questions.groupBy("range").applyInArrow(answer, "range int, chunk long, bits binary")
    each = answers.groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("range", "bits"))).alias(name))
    return stored(each.select("chunk", F.col(f"{name}.bits").alias(name)), "answers")


def repeated_keys(chunks: DataFrame, keys_of: Callable, ranges: int, name: str, exact: bool, more: tuple[str, ...] = ()) -> DataFrame:
    """Which keys of a chunk occur more than once in the corpus.

    ``keys_of(chunk, *more)`` gives the keys of a chunk and which of them are
    anchors; a key counts as repeated only if one of its places is an anchor.  Keys
    are compared by 32 bits within their range, or 64 if ``exact``.  Read the
    answers with :func:`repeated`.
    """
    kind = np.uint64 if exact else np.uint32

    def ask(batches):
        for chunk, *values in opened(batches, *more):
            keys, anchors = keys_of(chunk, *values)
            if not len(keys):
                continue
            distinct, place, count = np.unique(keys, return_inverse=True, return_counts=True)
            anchor = np.zeros(len(distinct), bool)
            anchor[place[anchors]] = True
            used, cuts = range_cuts(distinct, ranges)
            ends = [*cuts[1:], len(distinct)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(used.astype(np.int32)),
                    pa.array([chunk.number] * len(used), pa.int64()),
                    pa.array([distinct[a:b].astype(kind).tobytes() for a, b in zip(cuts, ends)], pa.binary()),
                    pa.array([np.packbits([anchor[a:b], count[a:b] > 1]).tobytes() for a, b in zip(cuts, ends)], pa.binary()),
                ],
                ["range", "chunk", "keys", "marks"],
            )

    def answer(table: pa.Table) -> pa.Table:
        keys = [np.frombuffer(k, kind) for k in table.column("keys").to_pylist()]
        marks = [np.unpackbits(np.frombuffer(m, np.uint8), count=2 * len(k)).reshape(2, -1) for m, k in zip(table.column("marks").to_pylist(), keys)]
        anchor, many = np.concatenate(marks, axis=1).astype(bool)
        distinct, place, count = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
        count[place[many]] += 1
        anchored = np.zeros(len(distinct), bool)
        anchored[place[anchor]] = True
        found = np.split(((count > 1) & anchored)[place], np.cumsum([len(k) for k in keys])[:-1])
        bits = pa.array([np.packbits(f).tobytes() for f in found], pa.binary())
        return pa.table([table.column("range"), table.column("chunk"), bits], names=["range", "chunk", "bits"])

    return asked(chunks, ask, answer, "keys binary, marks binary", name)


def repeated(keys: np.ndarray, answers: list[bytes] | None, ranges: int) -> np.ndarray:
    """For each key of a chunk, whether the answers call it repeated."""
    if not len(keys):
        return np.zeros(0, bool)
    distinct, place = np.unique(keys, return_inverse=True)
    cuts = range_cuts(distinct, ranges)[1]
    sizes = np.diff([*cuts, len(distinct)])
    return np.concatenate([np.unpackbits(np.frombuffer(a, np.uint8), count=n) for a, n in zip(answers, sizes, strict=True)]).astype(bool)[place]
