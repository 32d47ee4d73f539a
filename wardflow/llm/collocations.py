"""Phrases whose words occur together far more often than apart.

Texts become runs of word numbers, packed into chunks.  Phrases are counted by length:
a phrase can only be frequent if the phrase without its last word and the one without
its first word are.  Frequent phrases have numbers too, so a longer phrase is a pair of
numbers, packed into one integer of few bits.

A chunk counts its own phrases in a counting quotient filter and sends each range of
quotients to the task in charge of it.  That task merges the sorted filters, adds up the
counters and answers with the numbers of the phrases that turned out frequent.  Counts
are exact; a phrase costs a range one counter for each chunk, however common it is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm import counters
from wardflow.llm.common import byte_slices, stored, text_of

#: Text of a chunk, and text whose phrases go to one range.
CHUNK_BYTES, RANGE_BYTES = 8 << 20, 16 << 20
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
WORD, BLANK, BREAK = 0, 1, 2
KINDS = np.full(256, WORD, np.uint8)
KINDS[list(b" \t")] = BLANK
KINDS[list(b".,;:!?\n\x0b\x0c\r")] = BREAK


def _squeezed(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes: all lowest bytes first, then the next ones, which are mostly zero."""
    return zstandard.ZstdCompressor(1).compress(values.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes())


def _opened(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<i4").ravel().astype(np.int64)


def _interleaved(sizes: np.ndarray) -> np.ndarray:
    """Codes from 1 for words that are listed by range: the first of each range, then the
    second ones and so on.  Ranges list common words first, so these get small codes."""
    rank = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    codes = np.empty(len(rank), np.int64)
    codes[np.argsort(rank, kind="stable")] = np.arange(1, len(rank) + 1)
    return codes


def word_codes(data: bytes) -> tuple[np.ndarray, pa.Array, int]:
    """Text as codes of its words from 1, with a 0 wherever a piece ends; the distinct
    words in order of code; and the number of words."""
    text = np.frombuffer(data.translate(LOWER), np.uint8)
    kinds = KINDS[text]
    edges = np.flatnonzero(np.diff(np.concatenate(([0], kinds == WORD, [0])).astype(np.int8)))
    starts, stops = edges[::2], edges[1::2]
    offsets = np.concatenate(([0], np.cumsum(stops - starts))).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(text[kinds == WORD])]).dictionary_encode()
    piece = np.cumsum(kinds == BREAK)[starts]
    place = np.arange(len(starts)) + np.cumsum(np.diff(piece, prepend=piece[:1]) > 0)
    codes = np.zeros(place[-1] + 1 if len(place) else 0, np.int32)
    codes[place] = words.indices.to_numpy(zero_copy_only=False) + 1
    return codes, words.dictionary, len(starts)


def _word_chunks(docs: DataFrame, ranges: int) -> DataFrame:
    """Chunks of one language each with their codes and, for each range, the distinct words in it."""

    def read(batches):
        number = TaskContext.get().partitionId() << 32
        for part, texts in byte_slices(batches, most=CHUNK_BYTES):
            langs = part.column("lang").to_pylist()
            for lang in sorted(set(langs)):
                codes, words, n = word_codes(b"\n".join(t for t, own in zip(texts, langs) if own == lang))
                counts = np.bincount(codes, minlength=len(words) + 1)[1:]
                at = np.fromiter((xxhash.xxh32_intdigest(w.as_buffer()) * ranges >> 32 for w in words), np.int64, len(words))
                order = np.lexsort((-counts, at))
                used, cuts = np.unique(at[order], return_index=True)
                code = np.zeros(len(words) + 1, np.int64)
                code[order + 1] = _interleaved(np.diff([*cuts, len(words)]))
                edges = pa.array([*cuts, len(words)], pa.int32())
                lists = [pa.ListArray.from_arrays(edges, v) for v in (words.take(pa.array(order)), pa.array(counts[order]))]
                asked = pa.StructArray.from_arrays([pa.array(used, pa.int32()), *lists], fields=list(question))
                row = [pa.array([lang]), pa.array([number]), pa.array([n]), pa.array([_squeezed(code[codes])], pa.binary())]
                yield pa.RecordBatch.from_arrays([*row, pa.ListArray.from_arrays(pa.array([0, len(used)], pa.int32()), asked)], schema=schema)
                number += 1

    question = pa.struct([("range", pa.int32()), ("words", pa.list_(pa.binary())), ("counts", pa.list_(pa.int64()))])
    schema = pa.schema([("lang", pa.string()), ("chunk", pa.int64()), ("n_words", pa.int64()), ("words", pa.binary()), ("asked", pa.list_(question))])
    texts = docs.select(text_of().alias("text"), F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    kinds = "lang string, chunk long, n_words long, words binary, asked array<struct<range int, words array<binary>, counts array<long>>>"
    return stored(texts.mapInArrow(read, kinds), "word-chunks")


ANSWER = "lang string, range int, chunk long, ids binary, id long, head long, last long, word binary, a long"
ANSWER_FIELDS = [("lang", pa.string()), ("range", pa.int32()), ("chunk", pa.int64()), ("ids", pa.binary()), ("id", pa.int64()), ("head", pa.int64()), ("last", pa.int64()), ("word", pa.binary()), ("a", pa.int64())]


def _answers(table: pa.Table, ids: list[np.ndarray], frequent: dict) -> pa.Table:
    """One row with numbers for each chunk that asked, and one for each frequent phrase."""
    lang, at = table.column("lang")[0].as_py(), table.column("range")[0].as_py()
    to_chunks = {"chunk": table.column("chunk").to_pylist(), "ids": [_squeezed(i) for i in ids]}
    parts = []
    for values, n in ((to_chunks, len(ids)), (frequent, len(frequent["id"]))):
        known = {"lang": [lang] * n, "range": [at] * n} | values
        parts.append(pa.table([pa.array(known[k], kind) if k in known else pa.nulls(n, kind) for k, kind in ANSWER_FIELDS], names=[k for k, _ in ANSWER_FIELDS]))
    return pa.concat_tables(parts)


def _numbered(counts: np.ndarray, least: int, ranges: int, at: int) -> np.ndarray:
    """Numbers from 1 of the counts of ``least`` or more, 0 for the others; no other range uses them."""
    frequent = counts >= least
    return np.where(frequent, (np.cumsum(frequent) - 1) * ranges + at + 1, 0)


def _merged_words(least: int, ranges: int):
    def merge(table: pa.Table) -> pa.Table:
        lists, counts = table.column("words").combine_chunks(), table.column("counts").combine_chunks()
        words = lists.flatten().dictionary_encode()
        place = words.indices.to_numpy(zero_copy_only=False)
        total = np.zeros(len(words.dictionary), np.int64)
        np.add.at(total, place, counts.flatten().to_numpy(zero_copy_only=False))
        common = np.argsort(-total, kind="stable")
        ids = np.empty_like(total)
        ids[common] = _numbered(total[common], least, ranges, table.column("range")[0].as_py())
        kept = np.flatnonzero(ids)
        sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
        frequent = {"id": ids[kept], "word": words.dictionary.take(pa.array(kept)), "a": total[kept]}
        return _answers(table, np.split(ids[place], np.cumsum(sizes)[:-1]), frequent)

    return merge


def _merged_filters(least: int, ranges: int, bits: int, word_bits: int):
    def merge(table: pa.Table) -> pa.Table:
        filters = [counters.unpack(f) for f in table.column("filter").to_pylist()]
        mixed, total = counters.merge(filters)
        ids = _numbered(total, least, ranges, table.column("range")[0].as_py())
        kept = np.flatnonzero(ids)
        keys = counters.Permutation(bits).restore(mixed[kept])
        frequent = {"id": ids[kept], "head": (keys >> np.uint64(word_bits)).astype(np.int64), "last": (keys & np.uint64(2**word_bits - 1)).astype(np.int64), "a": total[kept]}
        return _answers(table, [ids[np.searchsorted(mixed, own)] for own, _ in filters], frequent)

    return merge


def _phrase_keys(words: np.ndarray, heads: np.ndarray, length: int, word_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where a phrase of ``length`` words may be frequent, and its packed key there.

    ``heads`` has the number of the frequent phrase one word shorter that starts at each place."""
    size = max(0, len(words) - length + 1)
    at = np.flatnonzero((heads[:size] > 0) & (heads[1 : size + 1] > 0))
    return at, heads[at].astype(np.uint64) << np.uint64(word_bits) | words[at + length - 1].astype(np.uint64)


def _candidates(words: np.ndarray, heads: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Only the words of the phrases that start at ``at``.  Heads that start no such phrase
    and end none become 0, so that phrases which move together do not form new ones."""
    kept, used = np.zeros(len(words), bool), np.zeros(len(words), bool)
    for i in range(length):
        kept[at + i] = True
    used[at] = used[at + 1] = True
    return words[kept], np.where(used, heads, 0)[kept]


def _phrase_chunks(chunks: DataFrame, answers: DataFrame, length: int, sizes: list[int], ranges: int) -> DataFrame:
    """Apply the answers for phrases of ``length - 1`` words, and count those of ``length`` words.

    ``sizes`` has the bits of a phrase's number for each length so far."""
    ids = answers.where("chunk is not null").groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("range", "ids"))).alias("answers"))
    word_bits = sizes[0]
    mix = counters.Permutation(sizes[-1] + word_bits)

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                answers = [np.zeros(0, np.int64), *(_opened(a["ids"]) for a in row["answers"] or [])]
                given, words = np.concatenate(answers), _opened(row["words"])
                if length == 2:  # the answers are for words
                    ids = np.zeros(len(given) + 1, np.int64)
                    ids[_interleaved(np.array([len(a) for a in answers]))] = given
                    words = heads = ids[words]
                else:
                    last = words if length == 3 else _opened(row["heads"])
                    at, keys = _phrase_keys(words, last, length - 1, word_bits)
                    keys = counters.Permutation(sizes[-2] + word_bits).mix(keys)
                    heads = np.zeros(len(words), np.int64)
                    heads[at] = given[np.unique(keys, return_inverse=True)[1]] if len(at) else 0
                at, keys = _phrase_keys(words, heads, length, word_bits)
                mixed, counts = np.unique(mix.mix(keys), return_counts=True)
                used, cuts = np.unique(mix.ranges(mixed, ranges), return_index=True)
                filters = [{"range": int(r), "filter": counters.pack(mixed[a:b], counts[a:b], mix.bits)} for r, a, b in zip(used, cuts, [*cuts[1:], len(mixed)])]
                kept = {"lang": row["lang"], "chunk": row["chunk"], "words": _squeezed(words), "asked": filters}
                if length > 2:
                    words, heads = _candidates(words, heads, at, length)
                    kept |= {"words": _squeezed(words), "heads": _squeezed(heads)}
                yield pa.RecordBatch.from_pylist([kept], schema)

    question = pa.struct([("range", pa.int32()), ("filter", pa.binary())])
    schema = pa.schema([("lang", pa.string()), ("chunk", pa.int64()), ("words", pa.binary()), ("heads", pa.binary()), ("asked", pa.list_(question))])
    known = [c for c in ("lang", "chunk", "words", "heads") if c in chunks.columns]
    asked = chunks.select(*known).join(ids, "chunk", "left").mapInArrow(read, "lang string, chunk long, words binary, heads binary, asked array<struct<range int, filter binary>>")
    return stored(asked, "phrase-chunks")


def frequent_phrases(docs: DataFrame, longest: int = 5, least: int = 100) -> tuple[DataFrame, DataFrame]:
    """Exact counts of the phrases that occur ``least`` times or more, and word totals.

    The first table has ``lang``, ``phrase`` (its words in lower case, joined by spaces),
    ``length`` and ``a``; the second ``lang`` and ``n``, the number of all its words.
    """
    total = docs.agg(F.sum(F.octet_length(text_of()))).first()[0] or 0
    ranges = int(max(8, -(-total // RANGE_BYTES)))
    first = chunks = _word_chunks(docs, ranges)
    merge, phrases, sizes = _merged_words(least, ranges), [], []
    for length in range(1, longest + 1):
        questions = chunks.select("lang", "chunk", F.inline("asked"))
        answers = stored(questions.groupBy("lang", "range").applyInArrow(merge, ANSWER), "answers")
        found = answers.where("id is not null")
        if length == 1:
            words = found.select("lang", "id", F.col("word").cast("string").alias("phrase"), "a")
            phrases.append(words)
        else:
            heads = phrases[-1].select("lang", F.col("id").alias("head"), F.col("phrase").alias("start"))
            ends = words.select("lang", F.col("id").alias("last"), F.col("phrase").alias("end"))
            named = found.select("lang", "id", "head", "last", "a").join(heads, ["lang", "head"]).join(ends, ["lang", "last"])
            phrases.append(stored(named.select("lang", "id", F.concat_ws(" ", "start", "end").alias("phrase"), "a"), "phrases"))
        sizes.append(int(found.agg(F.max("id")).first()[0] or 1).bit_length())
        if sizes[-1] + sizes[0] > 64:
            raise ValueError("too many frequent phrases for keys of 64 bits; raise the least count")
        if length < longest:
            chunks = _phrase_chunks(chunks, answers, length + 1, sizes, ranges)
            merge = _merged_filters(least, ranges, sizes[-1] + sizes[0], sizes[0])
    every = phrases[0].select("lang", "phrase", F.lit(1).alias("length"), "a")
    for length, more in enumerate(phrases[1:], 2):
        every = every.unionByName(more.select("lang", "phrase", F.lit(length).alias("length"), "a"))
    return every, first.groupBy("lang").agg(F.sum("n_words").alias("n"))


def _cut_scores(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Candidates with the counts of both parts at their weakest cut and its score."""
    words = F.split("phrase", " ")

    def part(start: Column | int, size: Column | int) -> Column:
        return F.array_join(F.slice(words, start, size), " ")

    cuts = phrases.where("length > 1").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
    cuts = cuts.withColumn("left", part(1, F.col("k"))).withColumn("right", part(F.col("k") + 1, F.col("length") - F.col("k")))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("a").alias(count)), ["lang", side])
    exact = {c: F.col(c).cast("decimal(18,0)") for c in ("a", "n", "l", "r")}
    score = F.call_function("div", exact["a"] * 1000 * exact["n"], exact["l"] * exact["r"])
    scored = cuts.join(totals, "lang").select("lang", "phrase", "length", "a", "n", F.struct(score.alias("score"), "k", "l", "r").alias("cut"))
    weakest = scored.groupBy("lang", "phrase", "length", "a", "n").agg(F.min("cut").alias("cut"))
    return weakest.select("lang", "phrase", "length", "a", "cut.l", "cut.r", "n", "cut.score")


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, absorbed: int = 100, most: int = 2000) -> DataFrame:
    """The ``most`` strongest phrases of 2 to ``longest`` words in each language.

    A phrase must occur ``least`` times.  Cut in two, it scores a*n*1000 / (l*r), rounded
    down, with the counts a of the phrase, l and r of its parts and n of all words; its
    weakest cut counts, the earlier one at equal scores.  A phrase is left out if a longer
    one around it has at least ``absorbed`` percent of its count.  Returns ``lang``,
    ``rank`` (by score, count, phrase), ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Phrases lie within pieces, which end at ``.,;:!?`` and line ends; A-Z count as a-z.
    Null and empty texts have no words, a null language is ``und``, repeated rows count
    each time, and other columns are ignored.
    """
    phrases, totals = frequent_phrases(docs, longest, least)
    scored = _cut_scores(phrases, totals)
    # If a phrase lies in one that is longer by several words, those in between are as frequent as that one.
    words = F.split("phrase", " ")
    shorter = F.array(F.slice(words, 1, F.col("length") - 1), F.slice(words, 2, F.col("length") - 1))
    inner = phrases.where("length > 2").select("lang", F.explode(shorter).alias("words"), F.col("a").alias("around"))
    inner = inner.groupBy("lang", F.array_join("words", " ").alias("phrase")).agg(F.max("around").alias("around"))
    kept = scored.join(inner, ["lang", "phrase"], "left").where(F.coalesce(F.col("around") * 100 < F.col("a") * absorbed, F.lit(True)))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # The best of each part first, so that no task ranks all phrases of a language.
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    best = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= most)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= most)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
