"""Repeated passages and strings against direct counts over all windows.

The texts are made up for the tests.
"""

import random
from collections import Counter

import pytest

from wardflow.llm import chunks, suffixes
from wardflow.llm.passages import without_repeated_passages
from wardflow.llm.suffixes import without_repeated_strings


def made_up_texts(seed: int) -> list[tuple[int | None, str | None]]:
    pick = random.Random(seed)
    word = lambda: "".join(pick.choice("abcdé ") for _ in range(pick.randint(1, 6)))
    shared = [" ".join(word() for _ in range(pick.randint(10, 90))) for _ in range(6)]
    texts = []
    for i in range(60):
        parts = [pick.choice(shared) if pick.random() < 0.4 else " ".join(word() for _ in range(pick.randint(0, 60))) for _ in range(pick.randint(0, 6))]
        texts.append((i * 7 % 60, pick.choice([" ", "\n", "\t "]).join(parts)))
    texts += [(100, texts[3][1]), (101, texts[3][1]), (102, None), (103, ""), (104, " \n\x0b\x0c\r"), (105, "a" * 500), (106, "x y " * 200), (107, "　 " * 90)]
    return texts


def passages_by_count(texts, window):
    words = {i: (t or "").encode().split() for i, t in texts}
    seen = Counter(tuple(w[i : i + window]) for w in words.values() for i in range(len(w) - window + 1))
    result = {}
    for doc, w in words.items():
        gone = {j for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for j in range(i, i + window)}
        result[doc] = (len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode())
    return result


def strings_by_scan(texts, window):
    seen, result = set(), {}
    for doc, text in sorted(texts, key=lambda t: t[0]):
        data, gone = (text or "").encode(), set()
        for i in range(len(data) - window + 1):
            if data[i : i + window] in seen:
                gone |= set(range(i, i + window))
            seen.add(data[i : i + window])
        result[doc] = (len(data), len(gone), sum(j - 1 not in gone for j in gone), bytes(b for j, b in enumerate(data) if j not in gone))
    return result


@pytest.fixture(params=[4 << 20, 3000], ids=["one-chunk", "many-chunks"])
def chunk_bytes(request, monkeypatch):
    monkeypatch.setattr(chunks, "CHUNK_BYTES", request.param)
    monkeypatch.setattr("wardflow.llm.passages.RANGE_BYTES", 20_000)
    monkeypatch.setattr("wardflow.llm.suffixes.RANGE_BYTES", 9_000)


@pytest.mark.parametrize("window", [35, 4])
def test_passages_match_a_count_of_all_windows(spark, chunk_bytes, window):
    texts = made_up_texts(1)
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    found = without_repeated_passages(docs, window).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == passages_by_count(texts, window)


@pytest.mark.parametrize("window", [100, 40])
def test_strings_match_a_scan_in_corpus_order(spark, chunk_bytes, window):
    texts = made_up_texts(2)
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    found = without_repeated_strings(docs, window).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.text)) for r in found} == strings_by_scan(texts, window)


def test_phrases_around_a_common_line_do_not_meet_in_one_group(spark, chunk_bytes, monkeypatch):
    pick = random.Random(6)
    line = "".join(pick.choice("abcdefgh ") for _ in range(70))
    around = ["".join(pick.choice("abcdefgh ") for _ in range(150)) for _ in range(150)]
    texts = [(i, f"{pick.choice(around)}{line}{pick.choice(around)}") for i in range(200)]
    sort = suffixes.started_earlier

    def limited(phrases, triggers, windows, window):
        sizes = Counter()
        for phrase, trigger in zip(phrases, triggers):
            sizes[trigger] += len(phrase)
        assert max(sizes.values(), default=0) <= 8000
        return sort(phrases, triggers, windows, window)

    monkeypatch.setattr(suffixes, "started_earlier", limited)
    monkeypatch.setattr(suffixes, "SORTED_BYTES", 4000)
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    found = without_repeated_strings(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.text)) for r in found} == strings_by_scan(texts, 100)


@pytest.mark.parametrize("operator", [without_repeated_passages, without_repeated_strings])
def test_odd_rows(spark, operator):
    schema = "doc_id long, text string, chunk string, hits int"
    assert operator(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, None, "a", 1), (None, "one two", None, None), (5, "w " * 80, "c", 2), (5, "w " * 80, "c", 2)]
    found = operator(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id is None, r.text is None) for r in found) == [(False, False)] * 2 + [(True, False)] * 2


def test_one_of_two_repeated_rows_keeps_its_text(spark):
    text = " ".join(map(str, range(200)))
    found = without_repeated_strings(spark.createDataFrame([(1, text), (1, text)], "doc_id long, text string")).collect()
    assert sorted(len(r.text) for r in found) == [0, len(text)]
