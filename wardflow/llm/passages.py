"""Passages of many words that stand more than once in a corpus.

Every document is cut into blocks of words that do not overlap, the anchors.  They
are about half as long as a passage, so any passage holds one of them whole.  Each
rolling window of that length is looked up among the anchors of all documents.
Around a hit, the windows of full passage length are then compared exactly, and
runs of repeated windows make the maximal repeats.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardflow.llm.chunks import BYTE_VALUES, POWERS, Chunk, covered, mixed, opened, range_count, repeated, repeated_keys, text_chunks, window_hashes

#: Bytes of text whose keys go to one range; a word takes four or eight bytes there.
RANGE_BYTES = 32 << 20
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
SPELLING = np.where(SPACES, np.uint64(0), BYTE_VALUES)


def chunk_words(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash of each word of a chunk, and each document's first word and number of words."""
    data = np.frombuffer(chunk.data, np.uint8)
    inside = ~SPACES[data]
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1 if len(data) else np.zeros(0, np.int64)
    if len(data) and inside[0]:
        starts = np.concatenate(([0], starts))
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(chunk.starts), np.int64), np.zeros(len(chunk.starts), np.int64)
    data = data[starts[0] :]
    place = np.arange(len(data)) - np.repeat(starts - starts[0], np.diff(np.append(starts, starts[0] + len(data))))
    spelled = SPELLING[data] * POWERS[place % len(POWERS)]
    first = np.searchsorted(starts, chunk.starts)
    return mixed(np.add.reduceat(spelled, starts - starts[0])), first, np.searchsorted(starts, chunk.stops) - first


def _window_starts(first: np.ndarray, count: np.ndarray, window: int, total: int) -> np.ndarray:
    """Words of a chunk from which a whole window lies in one document."""
    edges = np.zeros(total + 1, np.int32)
    long = count >= window
    np.add.at(edges, first[long], 1)
    np.add.at(edges, (first + count)[long] - window + 1, -1)
    return np.cumsum(edges[:-1]) > 0


def without_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Take every passage of ``window`` words or more that occurs twice out of all texts.

    A word goes if any ``window`` consecutive words around it also start elsewhere,
    in another document or the same one; all occurrences go, the first included.
    Words are runs of non-blank characters.  Returns ``doc_id``, ``n_words``,
    ``n_removed`` and ``text``, the kept words joined by single spaces.

    Null, empty and blank texts have no words and an empty result; shorter texts
    stay whole; repeated rows repeat each other's text; other columns are ignored.
    """
    if not 2 <= window <= 4096:
        raise ValueError("a passage has 2 to 4096 words")
    block = (window + 1) // 2
    chunks = text_chunks(docs)
    ranges = range_count(chunks, RANGE_BYTES)

    def probes(chunk: Chunk):
        """Rolling windows of block length in documents that can hold a passage; anchors are the documents' own blocks."""
        words, first, count = chunk_words(chunk)
        room = _window_starts(first, np.where(count >= window, count, 0), block, len(words))
        at = np.flatnonzero(room)
        within = at - np.repeat(first, count)[at]
        return window_hashes(words, block)[at], within % block == 0, at, (words, first, count)

    def around_hits(chunk: Chunk, hits: list[bytes] | None):
        """Windows of full length that hold a hit."""
        keys, _, at, (words, first, count) = probes(chunk)
        hit = np.zeros(len(words) + 1, np.int64)
        hit[at[repeated(keys, hits, ranges)] + 1] = 1
        hit = np.cumsum(hit)
        starts = np.flatnonzero(_window_starts(first, count, window, len(words)))
        starts = starts[hit[starts + window - block + 1] > hit[starts]]
        return window_hashes(words, window)[starts], starts, first, count

    near = repeated_keys(chunks, lambda c: probes(c)[:2], ranges, "hits", exact=False)
    chunks = chunks.join(near, "chunk", "left")

    def whole(chunk: Chunk, hits: list[bytes] | None):
        keys = around_hits(chunk, hits)[0]
        return keys, np.ones(len(keys), bool)

    full = repeated_keys(chunks, whole, ranges, "repeats", exact=True, more=("hits",))

    def cut(batches):
        for chunk, hits, repeats in opened(batches, "hits", "repeats"):
            keys, starts, first, count = around_hits(chunk, hits)
            gone = covered(starts[repeated(keys, repeats, ranges)], window, int(count.sum()))
            sums = np.concatenate(([0], np.cumsum(gone)))
            removed = sums[first + count] - sums[first]
            texts = []
            for a, b, f, n, r in zip(chunk.starts, chunk.stops, first, count, removed):
                words = chunk.data[a:b].split()
                texts.append(b" ".join(compress(words, ~gone[f : f + n]) if r else words))
            yield pa.RecordBatch.from_arrays(
                [pa.array(chunk.doc_ids, pa.int64()), pa.array(count), pa.array(removed.astype(np.int64)), pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "text"],
            )

    return chunks.join(full, "chunk", "left").mapInArrow(cut, "doc_id long, n_words long, n_removed long, text string")
