"""Repeated byte strings, found by prefix-free parsing and suffix sorting.

A rolling hash picks trigger places, by content alone: the smallest hash in reach of
each window of the wanted length.  All windows with the same trigger make a phrase.
Phrases overlap, so every window lies whole in one phrase, and equal windows lie at
the same distance from equal triggers.  This gives

* a parse: the phrases of each document, in order;
* a dictionary: each distinct phrase once, at its first place in the corpus.

Highly repetitive text has a small dictionary.  Only that is suffix-sorted, up to the
wanted length.  Laid out in corpus order, it shows for every window whether an equal
one starts earlier; the parse carries this to all other places of a phrase.

A trigger inside a common line has a new phrase for each surrounding.  The windows of
such triggers are dealt out one by one, by their own hashes, over all ranges.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.chunks import BYTE_VALUES, Chunk, asked, covered, mixed, opened, range_count, range_cuts, repeated, repeated_keys, text_chunks, window_hashes
from wardflow.llm.common import NO_ID

#: Bytes of text whose phrases go to one range.
RANGE_BYTES = 8 << 20
#: Bytes of the dictionary that are suffix-sorted at a time; phrases of one trigger stay together.
SORTED_BYTES = 2 << 20
#: Bytes of each chunk in which common triggers are looked for.
SAMPLE_BYTES = 64 << 10
PLACES = np.dtype([("doc", "<i8"), ("at", "<i4"), ("trigger", "<u2"), ("windows", "<u2")])


def parse(chunk: Chunk, window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Phrases of a chunk: first window, number of windows, trigger place and trigger hash."""
    none = np.zeros(0, np.int64)
    edges = np.zeros(len(chunk.data) + 1, np.int32)
    long = chunk.stops - chunk.starts >= window
    np.add.at(edges, chunk.starts[long], 1)
    np.add.at(edges, chunk.stops[long] - window + 1, -1)
    starts = np.flatnonzero(np.cumsum(edges))
    if not len(starts):
        return none, none, none, none.astype(np.uint64)
    hashes = window_hashes(BYTE_VALUES[np.frombuffer(chunk.data, np.uint8)], gram)
    # Hash above, place below: the minimum is the leftmost place of the smallest hash.
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    reach, width = window - gram + 1, 1
    while 2 * width <= reach:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = reach - width
    least = np.minimum(least[: len(least) - rest], least[rest:])
    trigger = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.concatenate(([0], np.flatnonzero(trigger[1:] != trigger[:-1]) + 1))
    # Triggers have small hashes; mixed again, they spread evenly over the ranges.
    return starts[new], np.diff(np.append(new, len(starts))), trigger[new], mixed(hashes[trigger[new]])


def common_triggers(chunks: DataFrame, window: int, gram: int) -> np.ndarray:
    """Hashes of the triggers whose distinct phrases have more than ``SORTED_BYTES``
    together, as estimated from a part of every chunk."""

    def sample(batches):
        for (chunk,) in opened(batches):
            at = int(np.random.default_rng(chunk.number).integers(0, max(1, len(chunk.data) - SAMPLE_BYTES + 1)))
            data = chunk.data[at : at + SAMPLE_BYTES]
            start, count, _, hashes = parse(Chunk(chunk.number, [None], np.array([0]), np.array([len(data)]), data), window, gram)
            if len(start):
                ends = window_hashes(BYTE_VALUES[np.frombuffer(data, np.uint8)], window)
                phrase = ends[start] + np.uint64(3) * ends[start + count - 1]
                size = (count + window - 1) * (len(chunk.data) / len(data))
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(phrase.view(np.int64)), pa.array(size)], ["trigger", "phrase", "size"])

    phrases = chunks.mapInArrow(sample, "trigger long, phrase long, size double").groupBy("trigger", "phrase").agg(F.max("size").alias("size"))
    common = phrases.groupBy("trigger").agg(F.sum("size").alias("size")).where(F.col("size") > SORTED_BYTES)
    return np.array([t for t, _ in common.collect()], np.int64).view(np.uint64)


def window_classes(data: bytes, starts: np.ndarray, width: int) -> np.ndarray:
    """Rank of the ``width`` bytes from each start in the order of all such strings;
    equal strings get equal ranks.  Known order is doubled from 8 bytes on."""
    text = np.frombuffer(data + bytes(width), np.uint8).astype(np.uint64)
    first = np.zeros(len(text) - 7, np.uint64)
    for i in range(8):
        first |= text[i : i + len(first)] << np.uint64(8 * (7 - i))
    rank, known = np.unique(first, return_inverse=True)[1].astype(np.uint64), 8
    while 2 * known <= width:
        rank = np.unique((rank[:-known] << np.uint64(32)) | rank[known:], return_inverse=True)[1].astype(np.uint64)
        known *= 2
    ends = rank[starts + width - known]
    return (rank[starts] << np.uint64(32)) | ends


def _together(triggers: list[bytes], sizes: list[int]) -> Iterator[list[int]]:
    """Phrases that share their trigger with another one, in parts of limited size."""
    many = {t for t, n in Counter(triggers).items() if n > 1}
    part, size = [], 0
    order = sorted((i for i, t in enumerate(triggers) if t in many), key=triggers.__getitem__)
    for i, before in zip(order, [None, *order]):
        if size > SORTED_BYTES and triggers[i] != triggers[before]:
            yield sorted(part)
            part, size = [], 0
        part.append(i)
        size += sizes[i]
    if part:
        yield sorted(part)


def started_earlier(phrases: list[bytes], triggers: list[bytes], windows: np.ndarray, window: int) -> np.ndarray:
    """For each window of the distinct phrases, given in corpus order, whether an equal one starts earlier."""
    ends = np.cumsum(windows)
    found = np.zeros(int(windows.sum()), bool)
    for part in _together(triggers, [len(p) for p in phrases]):
        sizes = np.array([len(phrases[i]) for i in part])
        count = windows[part]
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        classes = window_classes(b"".join([phrases[i] for i in part]), np.repeat(np.cumsum(sizes) - sizes, count) + within, window)
        later = np.ones(len(classes), bool)
        later[np.unique(classes, return_index=True)[1]] = False
        found[np.repeat((ends - windows)[part], count) + within] = later
    return found


def without_repeated_strings(docs: DataFrame, window: int = 100, gram: int = 32) -> DataFrame:
    """Take every string of ``window`` bytes or more that started earlier out of all texts.

    A byte goes if any ``window`` consecutive bytes around it, within one document,
    also start earlier: in a document with a smaller ``doc_id``, or before in the
    same one.  First occurrences stay.  Returns ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (removed runs) and ``text``, the kept bytes as binary,
    since a cut may fall inside a character.

    Null texts count as empty and shorter texts stay whole.  A null ``doc_id`` comes
    first, and rows with the same ``doc_id`` follow each other in any order, so one
    of several repeated rows keeps its text.  Other columns are ignored.  Strings are
    compared byte by byte, and around very common triggers by 64-bit hashes.
    """
    if not gram < window <= 4096 or window < 16:
        raise ValueError("a repeated string has 16 to 4096 bytes, more than a trigger")
    chunks = text_chunks(docs)
    ranges, phrase_ranges = range_count(chunks, 8 * RANGE_BYTES), range_count(chunks, RANGE_BYTES)

    def triggers(chunk: Chunk):
        hashes = parse(chunk, window, gram)[3]
        return hashes, np.ones(len(hashes), bool)

    def repeated_phrases(chunk: Chunk, parsed: tuple, hits: list[bytes] | None):
        """Phrases with a repeated trigger: their places, which of them are the first of
        their kind in the chunk, in order of trigger hash, and that hash.  Common
        triggers are left out."""
        start, count, trigger, hashes = parsed
        hit = repeated(hashes, hits, ranges)
        hit &= ~np.isin(hashes, common)
        start, count, trigger, hashes = start[hit], count[hit], trigger[hit], hashes[hit]
        seen: dict[tuple[int, bytes], int] = {}
        own = [seen.setdefault(chunk.data[a:b], i) == i for i, (a, b) in enumerate(zip(start.tolist(), (start + count + window - 1).tolist()))]
        first = np.flatnonzero(np.array(own, bool))
        return start, count, trigger, first[np.argsort(hashes[first], kind="stable")], hashes

    def common_windows(chunk: Chunk, parsed: tuple) -> tuple[np.ndarray, np.ndarray]:
        """Places of the windows around common triggers, and their hashes."""
        start, count, _, hashes = parsed
        often = np.isin(hashes, common)
        size = count[often]
        places = np.repeat(start[often] - (np.cumsum(size) - size), size) + np.arange(size.sum())
        return places, window_hashes(BYTE_VALUES[np.frombuffer(chunk.data, np.uint8)], window)[places] if len(places) else none

    def repeated_windows(chunk: Chunk, parsed: tuple, hits: list[bytes] | None):
        """Of these windows those that occur again: their places, distinct hashes in order and where each comes first."""
        places, hashes = common_windows(chunk, parsed)
        places, hashes = (x[repeated(hashes, hits, phrase_ranges)] for x in (places, hashes))
        return places, *np.unique(hashes, return_index=True)

    none = np.zeros(0, np.uint64)
    hits = repeated_keys(chunks, triggers, ranges, "hits", exact=False)
    common = common_triggers(chunks, window, gram)
    texts, chunks = chunks, chunks.join(hits, "chunk", "left")

    def ask(batches):
        for chunk, hit in opened(batches, "hits"):
            start, count, trigger, first, hashes = repeated_phrases(chunk, parse(chunk, window, gram), hit)
            if not len(first):
                continue
            doc = np.searchsorted(chunk.starts, start[first], side="right") - 1
            places = np.empty(len(first), PLACES)
            places["doc"] = np.array([NO_ID if d is None else d for d in chunk.doc_ids], np.int64)[doc]
            places["at"] = start[first] - chunk.starts[doc]
            places["trigger"] = trigger[first] - start[first]
            places["windows"] = count[first]
            phrases = [chunk.data[a:b] for a, b in zip(start[first].tolist(), (start + count + window - 1)[first].tolist())]
            used, cuts = range_cuts(hashes[first], phrase_ranges)
            ends = [*cuts[1:], len(first)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(used.astype(np.int32)),
                    pa.array([chunk.number] * len(used), pa.int64()),
                    pa.array([places[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
                    pa.array([b"".join(phrases[a:b]) for a, b in zip(cuts, ends)], pa.binary()),
                ],
                ["range", "chunk", "places", "phrases"],
            )

    def answer(table: pa.Table) -> pa.Table:
        each = [np.frombuffer(p, PLACES) for p in table.column("places").to_pylist()]
        places = np.concatenate(each)
        chunk = np.repeat(table.column("chunk").to_numpy(), [len(p) for p in each])
        stops = [np.cumsum(p["windows"] + np.int64(window - 1)) for p in each]
        phrases = [body[a:b] for body, stop in zip(table.column("phrases").to_pylist(), stops) for a, b in zip([0, *stop.tolist()], stop.tolist())]
        first: dict[bytes, int] = {}
        for i in np.lexsort((places["at"], chunk, places["doc"])).tolist():
            first.setdefault(phrases[i], i)
        kept = np.fromiter(first.values(), np.int64, len(first))
        windows = places["windows"].astype(np.int64)
        trigger = [p[t : t + gram] for p, t in zip(first, places["trigger"][kept].tolist())]
        later = started_earlier(list(first), trigger, windows[kept], window)
        found = np.ones(int(windows.sum()), bool)
        begin = (np.cumsum(windows) - windows)[kept]
        count = windows[kept]
        found[np.repeat(begin - (np.cumsum(count) - count), count) + np.arange(count.sum())] = later
        sizes = [int(p["windows"].sum()) for p in each]
        bits = pa.array([np.packbits(f).tobytes() for f in np.split(found, np.cumsum(sizes)[:-1])], pa.binary())
        return pa.table([table.column("range"), table.column("chunk"), bits], names=["range", "chunk", "bits"])

    def ask_windows(batches):
        for chunk, again in opened(batches, "again"):
            single, keys, at = repeated_windows(chunk, parse(chunk, window, gram), again)
            if not len(single):
                continue
            ids = np.array([NO_ID if d is None else d for d in chunk.doc_ids], np.int64)
            docs = ids[np.searchsorted(chunk.starts, single[at], side="right") - 1]
            used, cuts = range_cuts(keys, phrase_ranges)
            ends = [*cuts[1:], len(keys)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(used.astype(np.int32)),
                    pa.array([chunk.number] * len(used), pa.int64()),
                    pa.array([keys[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
                    pa.array([docs[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
                ],
                ["range", "chunk", "keys", "docs"],
            )

    def answer_windows(table: pa.Table) -> pa.Table:
        each = [np.frombuffer(k, np.uint64) for k in table.column("keys").to_pylist()]
        keys, docs = np.concatenate(each), np.concatenate([np.frombuffer(d, np.int64) for d in table.column("docs").to_pylist()])
        sizes = [len(k) for k in each]
        order = np.lexsort((np.repeat(table.column("chunk").to_numpy(), sizes), docs, keys))
        found = np.zeros(len(keys), bool)
        found[order[1:]] = keys[order[1:]] == keys[order[:-1]]
        bits = pa.array([np.packbits(f).tobytes() for f in np.split(found, np.cumsum(sizes)[:-1])], pa.binary())
        return pa.table([table.column("range"), table.column("chunk"), bits], names=["range", "chunk", "bits"])

    later = asked(chunks, ask, answer, "places binary, phrases binary", "later")
    told = chunks.join(later, "chunk", "left")
    if len(common):  # most of these windows occur once; short keys find the others, and only those ask which place is first
        again = repeated_keys(texts, lambda c: (keys := common_windows(c, parse(c, window, gram))[1], np.ones(len(keys), bool)), phrase_ranges, "again", exact=False)
        single = asked(texts.join(again, "chunk"), ask_windows, answer_windows, "keys binary, docs binary", "single")
        told = told.join(again.join(single, "chunk", "left"), "chunk", "left")
    else:
        told = told.withColumns({c: F.lit(None).cast("array<binary>") for c in ("again", "single")})

    def cut(batches):
        for chunk, hit, bits, again, single_bits in opened(batches, "hits", "later", "again", "single"):
            parsed = parse(chunk, window, gram)
            start, count, _, first, hashes = repeated_phrases(chunk, parsed, hit)
            gone = np.zeros(len(chunk.data), bool)
            if again:
                single, keys, at = repeated_windows(chunk, parsed, again)
                later = np.ones(len(single), bool)
                later[at] = repeated(keys, single_bits, phrase_ranges)
                gone |= covered(single[later], window, len(chunk.data))
            if len(start):
                cuts = range_cuts(hashes[first], phrase_ranges)[1]
                sizes = np.add.reduceat(count[first], cuts)
                told = np.concatenate([np.unpackbits(np.frombuffer(b, np.uint8), count=n) for b, n in zip(bits, sizes, strict=True)]).astype(bool)
                # A phrase that stood before in the chunk repeats as a whole.
                ends = np.cumsum(count)
                repeats = np.ones(int(ends[-1]), bool)
                own = count[first]
                repeats[np.repeat((ends - count)[first] - (np.cumsum(own) - own), own) + np.arange(own.sum())] = told
                windows = np.repeat(start - (ends - count), count) + np.arange(ends[-1])
                gone |= covered(windows[repeats], window, len(chunk.data))
            sums = np.concatenate(([0], np.cumsum(gone)))
            opens = np.concatenate(([0], np.cumsum(gone & ~np.concatenate(([False], gone[:-1])))))
            removed = sums[chunk.stops] - sums[chunk.starts]
            data = np.frombuffer(chunk.data, np.uint8)
            texts = [data[a:b][~gone[a:b]].tobytes() if r else chunk.data[a:b] for a, b, r in zip(chunk.starts, chunk.stops, removed)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(chunk.doc_ids, pa.int64()), pa.array(chunk.stops - chunk.starts), pa.array(removed), pa.array(opens[chunk.stops] - opens[chunk.starts]), pa.array(texts, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "text"],
            )

    return told.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, text binary")
