"""Benchmark leaks in documents, found with a positional inverted index.

The index is cut by document: each of its rows covers a few megabytes of text and
holds, for every benchmark term in them, the sorted list of its positions.  A
phrase is looked up from its rarest term on: the position lists of its terms,
shifted by their place in the phrase, are intersected until none is left.  Nothing
is shuffled, and a row of the index is searched on its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.common import byte_slices, stored, text_of

# ASCII letters in lower case, digits and all bytes of other characters make words.
WORD_BYTES = bytes(b if 48 <= b < 58 or 97 <= b < 123 or b > 127 else b + 32 if 65 <= b < 91 else 32 for b in range(256))
INDEX_COLUMNS = "doc_ids array<long>, n_words array<int>, terms array<int>, n_places array<int>, places binary"


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


class Phrases:
    """The windows of a benchmark as lists of term numbers, each with its items."""

    def __init__(self, items: list[tuple[str, str | None]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        found: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            terms = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words_of((text or "").encode())]
            for i in range(max(1, len(terms) - window + 1) if terms else 0):
                found.setdefault(tuple(terms[i : i + window]), set()).add(item)
        self.phrases = list(found)
        self.items = [found[p] for p in self.phrases]
        self.longest = max(map(len, self.phrases), default=1)


def positional_index(docs: DataFrame, phrases: Phrases, gap: int) -> DataFrame:
    """Position lists of the benchmark's terms over all documents.  Positions count
    words over the documents of a row, with ``gap`` free places between documents."""
    vocabulary = phrases.vocabulary

    def run(batches):
        for part, texts in byte_slices(batches):
            n_words, places, terms, start = [], [], [], 0
            for text in texts:
                words = words_of(text)
                found = np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int32, len(words))
                at = np.flatnonzero(found >= 0)
                places.append(at + start)
                terms.append(found[at])
                n_words.append(len(words))
                start += len(words) + gap
            term, place = np.concatenate(terms), np.concatenate(places).astype(np.int32)
            order = np.argsort(term, kind="stable")
            used, sizes = np.unique(term, return_counts=True)
            yield pa.RecordBatch.from_pylist(
                [{"doc_ids": part.column("doc_id").to_pylist(), "n_words": n_words, "terms": used, "n_places": sizes, "places": place[order].tobytes()}],
                pa.schema([("doc_ids", pa.list_(pa.int64())), ("n_words", pa.list_(pa.int32())), ("terms", pa.list_(pa.int32())), ("n_places", pa.list_(pa.int32())), ("places", pa.binary())]),
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text"))
    return texts.mapInArrow(run, INDEX_COLUMNS)


def exact_places(lists: list[np.ndarray], order: list[int]) -> np.ndarray:
    """Start places of a phrase, from the position list of each of its words."""
    starts = lists[order[0]] - order[0]
    for i in order[1:]:
        at = np.searchsorted(lists[i], starts + i)
        at[at == len(lists[i])] = 0
        starts = starts[lists[i][at] == starts + i]
        if not len(starts):
            break
    return starts


def near_places(lists: list[np.ndarray], anchor: int, most: int) -> np.ndarray:
    """First places of the shortest ordered spans around the anchor word that hold
    all words of the phrase within ``most`` words."""
    first = last = lists[anchor]
    for i in range(anchor + 1, len(lists)):
        at = np.searchsorted(lists[i], last, side="right")
        keep = at < len(lists[i])
        first, last = first[keep], lists[i][at[keep]]
        close = last - first < most
        first, last = first[close], last[close]
    for i in range(anchor - 1, -1, -1):
        at = np.searchsorted(lists[i], first) - 1
        keep = at >= 0
        first, last = lists[i][at[keep]], last[keep]
        close = last - first < most
        first, last = first[close], last[close]
    return np.unique(first)


def _search(row: dict, phrases: Phrases, rarity: np.ndarray, slack: int, gap: int) -> Iterator[dict]:
    n_words = np.array(row["n_words"], np.int64)
    begins = np.cumsum(n_words + gap) - n_words - gap
    places = np.frombuffer(row["places"], np.int32).astype(np.int64)
    lists = dict(zip(row["terms"], np.split(places, np.cumsum(row["n_places"])[:-1])))
    edges = np.zeros(int((n_words + gap).sum()) + 1, np.int32)
    exact: list[set[str]] = [set() for _ in n_words]
    near: list[set[str]] = [set() for _ in n_words]
    for phrase, items in zip(phrases.phrases, phrases.items):
        found = [lists.get(t) for t in phrase]
        if any(f is None for f in found):
            continue
        order = sorted(range(len(phrase)), key=lambda i: rarity[phrase[i]])
        starts = exact_places(found, order)
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + len(phrase), -1)
        for d in set(np.searchsorted(begins, starts, side="right") - 1):
            exact[d] |= items
        if slack:
            for d in set(np.searchsorted(begins, near_places(found, order[0], len(phrase) + slack), side="right") - 1):
                near[d] |= items
    covered = np.concatenate(([0], np.cumsum(np.cumsum(edges) > 0)))
    hits = covered[begins + n_words] - covered[begins]
    for d, doc_id in enumerate(row["doc_ids"]):
        yield {"doc_id": doc_id, "n_words": int(n_words[d]), "n_hit": int(hits[d]), "items": sorted(exact[d]), "near_items": sorted(near[d] - exact[d])}


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10, slack: int = 0, most_benchmark_bytes: int = 64 << 20) -> DataFrame:
    """Words of each document that lie in a phrase of a benchmark item.

    A phrase is ``window`` consecutive words of an item, or a whole shorter item.
    Returns a row for every document: ``doc_id``, ``n_words``, ``n_hit``, ``items``
    (ids, as text, of the items with an exact phrase, sorted) and ``near_items``
    (further items whose phrase occurs in order with up to ``slack`` words between).

    Null or empty texts have no words and hit nothing; items without words are left
    out; repeated rows give repeated results.  The benchmark goes to every task, so
    its size is checked first: above ``most_benchmark_bytes`` an error asks to pass
    it in parts.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("string").alias("text")).where("item is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > most_benchmark_bytes:
        raise ValueError(f"the benchmark has {size} bytes of text; pass it in parts of up to {most_benchmark_bytes}")
    phrases = Phrases([tuple(r) for r in items.collect()], window)
    gap = phrases.longest + slack
    index = stored(positional_index(docs, phrases, gap), "positions")
    counts = index.select(F.explode(F.arrays_zip("terms", "n_places")).alias("t")).groupBy("t.terms").agg(F.sum("t.n_places").alias("n"))
    rarity = np.zeros(len(phrases.vocabulary) + 1, np.int64)
    for term, n in counts.collect():  # at most one row for each word of the benchmark
        rarity[term] = n
    result = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("near_items", pa.list_(pa.string()))])

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                yield pa.RecordBatch.from_pylist(list(_search(batch.slice(i, 1).to_pylist()[0], phrases, rarity, slack, gap)), result)

    return index.mapInArrow(run, "doc_id long, n_words long, n_hit long, items array<string>, near_items array<string>")


def match_digests(matches: DataFrame) -> DataFrame:
    """The matches with the item list as its size and checksum."""
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )
