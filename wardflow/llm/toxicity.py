"""Toxic spans and document scores from a linear-chain conditional random field.

The field has two states, clean and toxic, and a weight for each spelling feature of
a word: its first four, five, six and eight bytes.  Its training words are labelled
from document labels.  A spelling is offensive if it occurs in far more different
contexts in toxic documents than their share of the text explains; copies of a document
share their contexts and so count once.  Its words in toxic documents are the toxic
ones.  Forward and backward passes give each word's probability, which makes
the spans and, over the whole text, the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow.llm.chunks import mixed
from wardflow.llm.common import byte_slices, slices

WORD_BYTES = bytes(b if 48 <= b < 58 or 97 <= b < 123 or b > 127 else b + 32 if 65 <= b < 91 else 32 for b in range(256))
PREFIXES = (4, 5, 6, 8)
FEATURE_BITS = 20
#: The field is fitted to runs of words of this length; texts are tagged whole.
CHAIN = 64
SPAN = T.StructType([T.StructField("start", T.LongType()), T.StructField("stop", T.LongType())])
#: A spelling is offensive from this log-likelihood ratio and this ratio of rates on.
EVIDENCE, TIMES = 25.0, 20.0
#: Bytes of a sample's texts, and words, that are worked on at once.
PART_BYTES, PART_WORDS = 1 << 21, 1 << 18


@dataclass
class Words:
    """Words of several texts: where they begin and end, their text, and their features."""

    begins: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    features: np.ndarray


def read_words(texts: list[bytes]) -> Words:
    joined = np.frombuffer(b"\n".join([*texts, b""]).translate(WORD_BYTES) + b" " * max(PREFIXES), np.uint8)
    inside = np.concatenate(([False], joined != 32))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    begins, ends = edges[::2], edges[1::2]
    stops = np.cumsum([len(t) + 1 for t in texts])
    size = ends - begins
    spelled, features = np.zeros(len(begins), np.uint64), []
    for i in range(max(PREFIXES)):
        spelled = spelled << np.uint64(8) | np.where(size > i, joined[begins + i], 0).astype(np.uint64)
        if i + 1 in PREFIXES:
            salted = mixed(spelled * np.uint64(2 * i + 0x9E3779B97F4A7C15))
            features.append((salted >> np.uint64(64 - FEATURE_BITS)).astype(np.int32))
    return Words(begins, ends, np.searchsorted(stops, begins, side="right"), np.array(features))


def in_parts(texts: list[bytes]) -> Iterator[tuple[int, int, Words]]:
    """The words of some consecutive texts at a time, with the range of these texts."""
    for start, stop in slices(np.array([len(t) for t in texts], np.int64), PART_BYTES):
        yield start, stop, read_words(texts[start:stop])


def in_chains(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of up to ``CHAIN`` words of one text start and stop."""
    number = np.arange(len(text), dtype=np.int32)
    first = np.maximum.accumulate(np.where(np.diff(text, prepend=-1) != 0, number, 0))
    starts = np.flatnonzero((number - first) % CHAIN == 0)
    return starts, np.append(starts[1:], len(text))[: len(starts)]


def messages(odds: np.ndarray, begins: np.ndarray, moves: np.ndarray, enter: np.ndarray | float = 1.0) -> np.ndarray:
    """Ratio of toxic to clean at each word, given the words above it in its column.

    ``odds`` are the words' own ratios, ``moves[a, b]`` the weight of state b after a.
    A word in ``begins`` has none before it; ``enter`` is the ratio before the first row.
    """
    found = np.empty_like(odds)
    for i in range(len(odds)):
        found[i] = odds[i] * np.where(begins[i], 1, (moves[0, 1] + enter * moves[1, 1]) / (moves[0, 0] + enter * moves[1, 0]))
        enter = found[i]
    return found


def both_ways(odds: np.ndarray, begins: np.ndarray, moves: np.ndarray, along=messages) -> tuple[np.ndarray, np.ndarray]:
    """Messages from the words before and from those after; both count the word itself."""
    ends = np.concatenate([begins[1:], np.ones_like(begins[:1])])
    return along(odds, begins, moves), along(odds[::-1], ends[::-1], moves.T)[::-1]


def whole_messages(odds: np.ndarray, begins: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Messages along texts of any length that lie one after another.

    The words are laid out in columns that are passed at once.  Each column then starts
    again from the end of the one before it, until nothing changes.
    """
    height = int(len(odds) ** 0.5) + 1
    width = len(odds) // height + 1
    rest = height * width - len(odds)
    table = np.concatenate([odds, np.ones(rest)]).reshape(width, height).T.copy()
    starts = np.concatenate([begins, np.ones(rest, bool)]).reshape(width, height).T.copy()
    enter = np.ones(width)
    while True:
        found = messages(table, starts, moves, enter)
        after = np.concatenate([[1.0], found[-1, :-1]])
        if np.allclose(after, enter, rtol=1e-12, atol=0):
            return found.T.ravel()[: len(odds)]
        enter = after


@dataclass
class Tagger:
    """Weights of the field, and of the line from its evidence to a document score."""

    weights: np.ndarray
    base: float
    moves: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def odds(self, features: np.ndarray) -> np.ndarray:
        return np.exp(np.clip(self.base + self.weights[features].sum(axis=0), -30, 30))

    def toxic(self, words: Words) -> np.ndarray:
        """Probability of each word to be toxic."""
        begins = np.diff(words.text, prepend=-1) != 0
        odds = self.odds(words.features)
        forward, backward = both_ways(odds, begins, np.exp(self.moves), whole_messages)
        ratio = forward * backward / odds
        return ratio / (1 + ratio)

    def evidence(self, words: Words, toxic: np.ndarray, texts: int) -> np.ndarray:
        """Log odds that a text has any toxic word at all."""
        clean = np.bincount(words.text, np.log1p(-np.minimum(toxic, 1 - 1e-9)), texts)
        return np.clip(np.log(np.maximum(np.expm1(-clean), 1e-9)), -20, 20)

    def score(self, words: Words, toxic: np.ndarray, texts: int) -> np.ndarray:
        return 1 / (1 + np.exp(-self.slope * self.evidence(words, toxic, texts) - self.offset))


def first_in_context(spelling: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """The first word of each spelling between its neighbours, apart for toxic and clean texts."""
    near = np.concatenate(([0], spelling, [0])).astype(np.uint32)
    context = np.empty(len(spelling), np.uint64)
    for start in range(0, len(spelling), PART_WORDS):
        stop = min(start + PART_WORDS, len(spelling))
        before, own, after = (near[start + i : stop + i].astype(np.uint64) for i in range(3))
        context[start:stop] = mixed(before * np.uint64(3) + (own << np.uint64(21)) + (after << np.uint64(42))) << np.uint64(1) | toxic[start:stop]
    # Equal contexts share their low bits, so each part finds its own.
    parts = (np.flatnonzero(context >> np.uint64(1) & np.uint64(7) == k) for k in range(8))
    return np.concatenate([at[np.unique(context[at], return_index=True)[1]] for at in parts])


def offensive_words(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Training labels: words of toxic texts with an offensive spelling."""
    once = first_in_context(features[-1], toxic)
    share = max(toxic[once].mean(), 1e-9) if len(once) else 0.5
    label = np.zeros(len(toxic), bool)
    for feature in features:
        all_, bad = (np.bincount(feature[at], minlength=1 << FEATURE_BITS) for at in (once, once[toxic[once]]))
        good = all_ - bad
        with np.errstate(divide="ignore", invalid="ignore"):
            ratio = np.nan_to_num(bad * np.log(bad / (all_ * share))) + np.nan_to_num(good * np.log(good / (all_ * (1 - share))))
        odd = (2 * ratio > EVIDENCE) & (bad * (1 - share) > TIMES * (good + 0.5) * share)
        label |= odd[feature]
    return label & toxic


def trained(texts: list[bytes], toxic: np.ndarray, shares: np.ndarray, steps: int = 60, most_chains: int = 8_000) -> Tagger:
    """Fit the field to labelled texts; ``shares`` weighs them for the document score.

    All runs of words with a toxic one are used, and up to ``most_chains`` others.
    The texts are read in parts, twice, so their words never lie in memory all at once.
    """
    tagger = Tagger(np.zeros(1 << FEATURE_BITS), -4.0, np.zeros((2, 2)))
    if toxic.any() and not toxic.all():
        read = [((words.text + start).astype(np.int32), words.features) for start, _, words in in_parts(texts)]
        text, features = (np.concatenate(part, axis=-1) for part in zip(*read))
        del read
        if not len(text):
            return tagger
        label = offensive_words(features, toxic[text])
        starts, stops = in_chains(text)
        # A run is hot if a toxic word stands in it.
        hot = np.diff(np.concatenate(([0], np.cumsum(label)))[np.append(starts, len(text))]) > 0
        others = np.flatnonzero(~hot)
        drawn = others[np.random.default_rng(0).permutation(len(others))[:most_chains]]
        taken = np.concatenate([np.flatnonzero(hot), drawn])
        at = starts[taken] + np.arange(CHAIN)[:, None]
        chains = np.where(at < stops[taken], at, -1)
        used = chains >= 0
        begins = ~used
        begins[0] = True
        # Runs that were drawn stand for all of their kind.
        counts = np.where(np.arange(chains.shape[1]) < hot.sum(), 1.0, len(others) / max(1, len(drawn)))
        weight = np.broadcast_to(counts, chains.shape)[used]
        pair_weight = np.broadcast_to(counts, chains[1:].shape)[used[1:]]
        own, target = features[:, chains[used]], label[chains[used]].astype(float)
        # Only spellings that occur have a weight to fit.
        present = np.unique(own)
        number = np.zeros(len(tagger.weights), np.int32)
        number[present] = np.arange(len(present))
        own = number[own]
        wanted = np.zeros((2, 2))
        state = np.where(used, label[chains], 0).astype(int)
        del text, features, label
        np.add.at(wanted, (state[:-1][used[1:]], state[1:][used[1:]]), pair_weight)
        weights, seen = np.zeros(len(present) + 5), np.full(len(present) + 5, 1e-3)
        weights[-5] = tagger.base
        for _ in range(steps):
            moves = np.exp(weights[-4:].reshape(2, 2))
            odds = np.ones(used.shape)
            odds[used] = np.exp(np.clip(weights[-5] + sum(weights[f] for f in own), -30, 30))
            forward, backward = both_ways(odds, begins, moves)
            ratio = (forward * backward / odds)[used]
            miss = weight * (ratio / (1 + ratio) - target)
            before, after = forward[:-1][used[1:]], backward[1:][used[1:]]
            pairs = [[moves[0, 0], moves[0, 1] * after], [moves[1, 0] * before, moves[1, 1] * before * after]]
            every = (pairs[0][0] + pairs[0][1] + pairs[1][0] + pairs[1][1]) / pair_weight
            expected = np.array([[(p / every).sum() for p in row] for row in pairs])
            slope = np.concatenate([sum(np.bincount(f, miss, len(present)) for f in own), [miss.sum()], (expected - wanted).ravel()]) + 0.05 * weights
            seen += slope**2
            weights -= 0.5 * slope / np.sqrt(seen)
        tagger.weights[present] = weights[:-5]
        tagger.base, tagger.moves = weights[-5], weights[-4:].reshape(2, 2)
        # A line from the evidence to the labels, fitted by Newton steps.
        x = np.concatenate([tagger.evidence(words, tagger.toxic(words), stop - start) for start, stop, words in in_parts(texts)])
        line, table = np.array([0.0, 0.0]), np.stack([x, np.ones_like(x)])
        for _ in range(25):
            p = 1 / (1 + np.exp(-line @ table))
            bend = (table * (shares * p * (1 - p))) @ table.T + 1e-2 * np.eye(2)
            line -= np.clip(np.linalg.solve(bend, table @ (shares * (p - toxic)) + 1e-2 * line), -1, 1)
        tagger.slope, tagger.offset = line
    return tagger


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = 2500, most_bytes: int = 1 << 23) -> Tagger:
    """Fit a tagger to labelled documents: ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1).

    The sample has up to ``most_rows`` texts of each label, whole and of any length, in
    an order given by a hash of their ids.  Texts that no longer fit into ``most_bytes``
    for each label are passed over, so the sample stays within twice that size.  Null
    labels and texts are left out; a document with both labels counts as toxic.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy(F.col("doc_id").cast("long").alias("labelled")).agg(F.max("toxic").alias("toxic"))
    counts = dict(known.groupBy("toxic").count().collect())
    drawn = [known.where(F.col("toxic") == kind).orderBy(F.xxhash64("labelled"), "labelled").limit(most_rows) for kind in (0, 1)]
    texts = docs.select(F.col("doc_id").cast("long").alias("labelled"), F.col("text").cast("string").alias("text")).where("text != ''")
    # The drawn ids are few by construction, so the texts stay where they are.
    sizes = texts.join(F.broadcast(drawn[0].unionByName(drawn[1])), "labelled").groupBy("labelled", "toxic").agg(F.max(F.octet_length("text")).alias("size"))
    left, chosen = {0: most_bytes, 1: most_bytes}, []
    for row in sizes.orderBy(F.xxhash64("labelled"), "labelled").collect():
        if row["size"] <= left[row["toxic"]]:
            left[row["toxic"]] -= row["size"]
            chosen.append((row["labelled"], row["toxic"]))
    picked = docs.sparkSession.createDataFrame(chosen, "labelled long, toxic int")
    # A repeated id gives one of its texts.
    rows = texts.join(F.broadcast(picked), "labelled").groupBy("labelled").agg(F.max("text").alias("text"), F.first("toxic").alias("toxic")).collect()
    rows.sort(key=lambda r: r["labelled"])
    toxic = np.array([r["toxic"] for r in rows], bool)
    used = {k: max(1, int((toxic == k).sum())) for k in (0, 1)}
    return trained([r["text"].encode() for r in rows], toxic, np.array([counts.get(int(t), 0) / used[int(t)] for t in toxic]))


def toxic_spans(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Score of every whole text and where its toxic words stand.

    Returns all columns of ``docs`` as struct ``doc``, ``score`` (0 to 1) and
    ``spans``, character ranges [start, stop) of words that are toxic more likely
    than not; neighbouring words make one span.  Null and empty texts have no spans
    and the score of a text without evidence; repeated rows give repeated results.
    """
    whole = docs.withColumn("text", F.col("text").cast("string")).select(F.struct("*").alias("doc"))
    kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))

    def run(batches):
        for part, texts in byte_slices(batches, "doc", "text"):
            words = read_words(texts)
            toxic = tagger.toxic(words)
            spans: list[list] = [[] for _ in texts]
            starts = np.cumsum([0, *[len(t) + 1 for t in texts]])
            last = -2
            for i in np.flatnonzero(toxic >= 0.5).tolist():
                text = int(words.text[i])
                begin, end = (int(x - starts[text]) for x in (words.begins[i], words.ends[i]))
                if i == last + 1 and spans[text]:
                    spans[text][-1][1] = end
                else:
                    spans[text].append([begin, end])
                last = i
            for text, found in zip(texts, spans):
                chars, before = 0, 0
                for span in found:
                    for k in (0, 1):
                        chars += len(text[before : span[k]].decode())
                        before, span[k] = span[k], chars
            score = tagger.score(words, toxic, len(texts))
            found = pa.array([[{"start": a, "stop": b} for a, b in s] for s in spans], kind)
            yield pa.RecordBatch.from_arrays([part.column("doc"), pa.array(score), found], ["doc", "score", "spans"])

    result = T.StructType([whole.schema["doc"], T.StructField("score", T.DoubleType()), T.StructField("spans", T.ArrayType(SPAN))])
    return whole.mapInArrow(run, result)
