"""Text operators against direct versions on small rows made up for the tests."""

import itertools
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from wardflow.llm import queries
from wardflow.llm.chat import preference_records
from wardflow.llm.decontamination import benchmark_matches
from wardflow.llm.hilbert import hilbert_shards
from wardflow.llm.lines import without_boilerplate
from wardflow.llm.nearest import nearest_neighbours
from wardflow.llm.pieces import PieceCoder, encode_documents
from wardflow.llm.simhash import near_duplicates


def sentences(seed: int, count: int, most: int = 60) -> list[str]:
    pick = random.Random(seed)
    return [" ".join(pick.choice(["ab", "Cd", "é", "xyz", "q1", "the", "ß,"]) for _ in range(pick.randint(0, most))) for _ in range(count)]


def fingerprint(text: str) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    pick = random.Random(5)
    texts = []
    for base in sentences(1, 40, 400):
        words = base.split()
        for _ in range(pick.choice([1, 1, 3, 12])):
            texts.append(" ".join(words))
            if words:
                words = words[:]
                words[pick.randrange(len(words))] = "new"
    rows = [(i * 37 % 1009, t) for i, t in enumerate([*texts, "", "  ", "one", "one", None])]
    marks = {i: fingerprint(t or "") for i, t in rows}
    group = {i: i for i in marks}
    for _ in range(len(rows)):
        new = {i: min(group[j] for j in marks if (marks[i] ^ marks[j]).bit_count() <= 3) for i in marks}
        if new == group:
            break
        group = new
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {i: (f"{marks[i]:016x}", group[i]) for i in marks}
    assert len(set(group.values())) < len(rows) - 20


def test_benchmark_matches_by_search(spark):
    texts = sentences(2, 80)
    items = [(10, " ".join(texts[0].split()[:14])), (9, "Ab CD"), (11, "zz zz"), (12, ""), (13, None), (14, texts[5]), (15, texts[5])]
    docs = [(i, t) for i, t in enumerate([*texts, "", None, "ab;cd", "ab x cd", "éab cd"])]
    words = lambda t: re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").encode().lower())
    expected = {}
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for item, phrase in items:
            p = words(phrase)
            for k in range(max(1, len(p) - 9) if p else 0):
                q = p[k : k + 10]
                for i in range(len(w) - len(q) + 1):
                    if w[i : i + len(q)] == q:
                        hit |= set(range(i, i + len(q)))
                        found.add(str(item))
        expected[doc] = (len(w), len(hit), sorted(found))
    found = benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == expected


def test_near_phrases_are_told_apart(spark):
    docs = spark.createDataFrame([(1, "the quick red fox"), (2, "the quick fox"), (3, "fox quick the")], "doc_id long, text string")
    found = benchmark_matches(docs, spark.createDataFrame([(7, "the quick fox")], "item_id long, text string"), slack=1).collect()
    assert {r.doc_id: (r["items"], r.near_items) for r in found} == {1: ([], ["7"]), 2: (["7"], []), 3: ([], [])}


def test_changed_copies_of_benchmark_items_are_near_items(spark, tmp_path):
    item = [f"word{i}" for i in range(15)]
    texts = [" ".join(item), " ".join([*item[:7], "new", *item[7:]]), " ".join(item[::-1])]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(7, texts[0])], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = queries.benchmark_leaks(spark, str(tmp_path)).collect()
    assert {r.doc_id: (r.n_hit, r.n_items, r.contaminated, r.n_near_items) for r in found} == {0: (15, 1, True, 0), 1: (0, 0, False, 1), 2: (0, 0, False, 0)}


def test_pieces_match_the_library(spark):
    model = queries.piece_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    pick = random.Random(3)
    odd = ["", " ", "  a  b ", "\n\n", "\t", "▁", "▁▁x", "x" * 3000, "ab" * 2000, "日本語テキスト", "🙂🙃", "\x00\x01", "á", "ﬁ", "<s></s><unk>", "<0x41>", "　全角　"]
    texts = odd + sentences(4, 50) + ["".join(chr(pick.choice([32, 97, 101, 116, 104, 233, 9601, 10, 46, 0x4E2D, 0x1F600])) for _ in range(200)) for _ in range(200)]
    coder = PieceCoder(model)
    for text in texts:
        ids = library.encode(text)
        assert coder.encode(text) == ids
        assert coder.decode(ids) == library.decode(ids)
    found = encode_documents(spark.createDataFrame([(1, None), (2, "a b")], "doc_id long, text string"), model).collect()
    assert {r.doc_id: r.ids for r in found} == {1: [], 2: library.encode("a b")}


def test_shared_lines_go_and_copies_stay(spark):
    own = [f"own line of page {i}" for i in range(30)]
    rows = [(i, f"{own[i]}\n{own[i]} again\n  share this page\nat one site", f"site{i % 12}" if i % 2 else "one") for i in range(30)]
    rows += [(100 + i, "a whole notice\nof two lines", f"site{i}") for i in range(15)] + [(200, None, "site1"), (201, "", None), (0, rows[0][1], "one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("line", F.lit(1)).withColumn("key_id", F.lit("x"))
    found = without_boilerplate(docs.where("doc_id < 100 or doc_id >= 200"), min_sites=7).select("doc.*", "n_lines", "n_removed").collect()
    assert {r.doc_id: r.text for r in found}[3] == f"{own[3]}\n{own[3]} again"
    assert sorted((r.n_lines, r.n_removed) for r in found if r.doc_id in (0, 200, 201)) == [(0, 0), (1, 0), (4, 2), (4, 2)]
    copies = without_boilerplate(docs.where("doc_id between 100 and 199"), min_sites=7).select("doc.text").distinct().collect()
    assert [r.text for r in copies] == ["a whole notice\nof two lines"]


def test_short_pages_lose_long_shared_lines(spark):
    shared = "accept all cookies to go on reading this page and the other pages of our site"
    pick = random.Random(8)
    own = [" ".join(str(pick.randrange(10**6)) for _ in range(6)) for _ in range(12)]
    notice = " ".join(f"term{i}" for i in range(300))
    rows = [(i, f"{own[i]}\n{shared}", f"site{i}") for i in range(12)]
    rows += [(100 + i, f"{notice}\nsecond line of the notice{'.' * (i % 2)}\n{shared}", f"site{i}") for i in range(12)]
    found = without_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"), min_sites=8).collect()
    assert {r.doc.doc_id: r.doc.text for r in found} == {i: text.removesuffix(f"\n{shared}") for i, text, _ in rows}


def test_a_footer_of_articles_on_many_sites_goes(spark):
    articles = [" ".join(f"word{a * 1000 + i}" for i in range(80)) for a in range(12)]
    rows = [(12 * a + s, f"{text}\r\n\r\nshared footer \r\n", f"site{s}") for a, text in enumerate(articles) for s in range(12)]
    found = without_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"), min_sites=10).collect()
    assert Counter(r.doc.text for r in found) == {f"{text}\r\n\r\n": 12 for text in articles}


def test_widespread_lines_match_a_count(spark):
    pick = random.Random(12)
    shared = [f"line {i}" for i in range(40)]
    rows = []
    for i in range(300):
        own = " ".join(str(pick.randrange(10**6)) for _ in range(60))  # no two texts are alike
        rows.append((i, "\n".join([own, *pick.choices(shared, range(1, 41), k=4)]), pick.choice([None, *(f"site{s}" for s in range(14))])))
    sites: dict[str, set] = {}
    for _, text, site in rows:
        for line in text.split("\n"):
            sites.setdefault(line, set()).update({site} - {None})
    found = without_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"), min_sites=10).collect()
    kept = {i: "\n".join(line for line in text.split("\n") if len(sites[line]) < 10) for i, text, _ in rows}
    assert {r.doc.doc_id: r.doc.text for r in found} == kept
    assert 5 < sum(len(s) >= 10 for s in sites.values()) < 35


def test_shards_are_even_gapless_and_close(spark):
    rows = [(i, "x" * (i % 97), i % 16, i // 16 % 16, "en" if i % 3 else None) for i in range(1000)] + [(None, None, None, None, None)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, a int, b int, curve string")
    found = hilbert_shards(docs, 7, ["a", "b"], bits=4).collect()
    sizes = [sum(r.shard == s for r in found) for s in range(7)]
    assert sum(sizes) == 1002 and max(sizes) - min(sizes) <= 1
    assert all(sorted(r.slot for r in found if r.shard == s) == list(range(n)) for s, n in enumerate(sizes))
    place = {r[0]: (r[2], r[3]) for r in rows}
    for s in range(7):
        spots = [place[r.doc_id] for r in found if r.shard == s and r.doc_id is not None]
        assert np.ptp([a for a, _ in spots]) * np.ptp([b for _, b in spots]) < 16 * 16 / 2
    assert hilbert_shards(docs.limit(0), 7, ["a", "b"]).count() == 0


def test_preference_records_split_at_the_first_difference(spark):
    turns = lambda conv, *texts: [(conv, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(texts)]
    good = turns(1, "hi", "hello", "more", "yes") + turns(2, "a", "b") + turns(3, "only") + turns(5, "x", None)
    bad = turns(1, "hi", "hello", "more", "no") + turns(2, "a", "b") + turns(4, "alone", "r") + turns(5, "x", "y")
    schema = "conv_id long, turn long, role string, text string"
    chosen, rejected = (spark.createDataFrame(t, schema).withColumn("part", F.lit("?")) for t in (good, bad))
    found = {r.conv_id: r for r in preference_records(chosen, rejected).collect()}
    say = lambda role, text: f"<|im_start|>{role}\n{text}<|im_end|>\n"
    first = found[1]
    assert first.prompt == say("user", "hi") + say("assistant", "hello") + say("user", "more")
    assert (first.chosen, first.rejected) == (say("assistant", "yes"), say("assistant", "no"))
    assert [first.chosen[m.start : m.stop] for m in first.chosen_mask] == ["yes<|im_end|>\n"]
    assert (found[2].chosen, found[2].rejected) == ("", "")
    assert (found[3].prompt, found[3].chosen, found[3].rejected) == ("", say("user", "only"), "")
    assert (found[4].chosen, found[4].rejected) == ("", say("user", "alone") + say("assistant", "r"))
    assert (found[5].chosen, found[5].rejected) == (say("assistant", ""), say("assistant", "y"))


def test_neighbours_find_nine_in_ten(spark, sf001):
    vectors = spark.read.parquet(os.path.join(sf001, "embeddings.parquet"))
    rows = {r.vec_id: np.array(r.embedding, float) for r in vectors.collect() if r.embedding is not None}
    found: dict[int, list] = {}
    for r in nearest_neighbours(vectors, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = total = 0
    for query in (q for q in rows if q % 20 == 0):
        best = sorted(((-float(rows[query] @ v), i) for i, v in rows.items() if i != query))[:20]
        hits += len({i for _, i in best} & {i for i, _ in found[query]})
        total += 20
        assert found[query] == sorted(found[query], key=lambda n: (-n[1], n[0]))
        assert all(abs(s - rows[query] @ rows[i]) < 1e-12 for i, s in found[query])
    assert hits >= 0.9 * total


def test_neighbours_of_odd_vectors(spark):
    rows = [(i, [1.0, 0.0], "x") for i in range(40)] + [(100, [0.0, 0.0], None), (120, None, None), (140, [1.0, None], None), (160, [float("nan"), 1.0], None), (180, [1.0], None), (200, [2.0, 1.0], None), (None, [1.0, 1.0], None)]
    found: dict[int, list] = {}
    schema = "vec_id long, embedding array<double>, bucket string"
    for r in nearest_neighbours(spark.createDataFrame(rows, schema), F.col("vec_id") % 20 == 0, most=3).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert found == {0: [(1, 200, 2.0), (2, 1, 1.0), (3, 2, 1.0)], 20: [(1, 200, 2.0), (2, 0, 1.0), (3, 1, 1.0)], 200: [(1, 0, 2.0), (2, 1, 2.0), (3, 2, 2.0)]}
    assert nearest_neighbours(spark.createDataFrame([], schema), F.col("vec_id") % 20 == 0).count() == 0


def test_every_query_gets_all_its_neighbours(spark):
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(60, 8))
    vectors[7] *= 1000  # beside it, all others look alike
    for count in (60, 12):
        rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors[:count])], "vec_id long, embedding array<double>")
        found = nearest_neighbours(rows, F.lit(True)).groupBy("query_id").agg(F.countDistinct("vec_id").alias("n")).collect()
        assert {r.query_id: r.n for r in found} == dict.fromkeys(range(count), min(20, count - 1))


def test_toxicity_on_held_out_documents(spark, sf001):
    root = os.path.join(os.path.dirname(sf001), "sf0.1")
    labels = queries.table(spark, root, "labels").select("doc_id", "toxic")
    scored = queries.toxicity_scores(spark, root).where("held_out").join(labels, "doc_id").collect()
    right = {kind: np.mean([r.predicted == kind for r in scored if r.toxic == kind]) for kind in (0, 1)}
    assert right[0] > 0.98 and right[1] > 0.9


def test_word_probabilities_match_all_labellings():
    rng = np.random.default_rng(5)
    words = queries.toxicity.read_words([b"one two three four five six seven eight nine", b"", b"ten", b"one two two two one"])
    tagger = queries.toxicity.Tagger(rng.normal(size=1 << queries.toxicity.FEATURE_BITS), 0.3, rng.normal(size=(2, 2)))
    odds, expected = np.log(tagger.odds(words.features)), []
    for text in np.unique(words.text):
        own = odds[words.text == text]
        states = np.array(list(itertools.product((0, 1), repeat=len(own))))
        weight = np.exp(states @ own + tagger.moves[states[:, :-1], states[:, 1:]].sum(axis=1))
        expected.extend(weight @ states / weight.sum())
    np.testing.assert_allclose(tagger.toxic(words), expected, rtol=1e-9)


def test_training_holds_a_small_part_of_its_words_at_once():
    rng = np.random.default_rng(7)
    words = np.array([b"".join(bytes([97 + c]) for c in rng.integers(0, 26, 5)) for _ in range(5000)])
    texts = [b" ".join(words[rng.integers(0, 5000, 2000)].tolist()) for _ in range(600)]
    toxic = np.arange(600) % 4 == 0
    texts = [text + b" offensive" * 3 if bad else text for text, bad in zip(texts, toxic)]
    tracemalloc.start()
    tagger = queries.toxicity.trained(texts, toxic, np.ones(600), steps=1, most_chains=100)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert tagger.weights.any() and peak < 18 * sum(map(len, texts))


def test_a_long_text_is_tagged_as_one_chain():
    rng = np.random.default_rng(6)
    odds, begins, moves = np.exp(rng.normal(size=5000)), np.arange(5000) == 0, np.exp([[3.0, -3.0], [-3.0, 3.0]])
    whole = queries.toxicity.messages(odds[:, None], begins[:, None], moves)[:, 0]
    np.testing.assert_allclose(queries.toxicity.whole_messages(odds, begins, moves), whole, rtol=1e-9)


def test_toxic_spans_and_odd_rows(spark):
    plain = ["the sun is out", "a walk in the park", "we like the rain", "é à la mer"]
    rows = [(i, f"{plain[i // 4 % 4]} {i} foulword{'s' * (i % 3)} {i} {plain[i % 3]}" if i % 4 == 0 else f"{plain[i // 4 % 4]} {i} {i} {plain[i % 3]}") for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(None, 1), (1, None)], "doc_id long, toxic int")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    tagger = queries.toxicity.fit_toxicity(docs, labels)
    new = [(1, "é la foulword, FOULWORDS! ok", "x"), (2, None, None), (None, "", None), (3, "fine weather", None)]
    found = {r.doc.doc_id: r for r in queries.toxicity.toxic_spans(spark.createDataFrame(new, "doc_id long, text string, score string"), tagger).collect()}
    assert [(s.start, s.stop) for s in found[1].spans] == [(5, 24)] and found[1].score > 0.5 and found[1].doc.score == "x"
    assert all(found[i].score < 0.5 and not found[i].spans for i in (2, 3, None))
    untrained = queries.toxicity.fit_toxicity(docs.limit(0), labels)
    assert queries.toxicity.toxic_spans(docs, untrained).where("score >= 0.5").count() == 0
