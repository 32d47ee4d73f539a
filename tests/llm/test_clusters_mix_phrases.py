"""Clusters, source mix and collocations against direct versions on small rows made up for the tests."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from wardflow.llm.clusters import neighbour_lists, nearest_centroids, vector_clusters
from wardflow.llm.collocations import collocations
from wardflow.llm.counters import Permutation, merge, pack, unpack
from wardflow.llm.mixing import source_mix


def direct_clusters(rows, k, rounds):
    rows = [(i, [int(np.floor(float(np.float32(x)) * 1024)) for x in v]) for i, v in rows]
    start = sorted(rows, key=lambda r: (hashlib.sha256(f"3:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))[:k]
    centroids = [v for _, v in start]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[v for _, v in rows if nearest(v)[1] == i] for i in range(len(centroids))]
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    return Counter((i, nearest(v)[1], nearest(v)[0]) for i, v in rows), centroids


def test_clusters_match_a_search_of_all_centroids(spark):
    pick = random.Random(3)
    rows = [(i, [pick.choice([-1, 0, 1]) * 0.25 + pick.random() / 4 for _ in range(4)]) for i in range(150)]
    rows += [rows[3], rows[3], (7, rows[9][1]), (None, [0.0, 0.0, 0.0, 0.0])]  # repeated rows, a repeated id, no id
    odd = [(500, None), (501, [0.1]), (502, [0.1, None, 0.2, 0.3]), (503, [float("nan"), 0.0, 0.0, 0.0]), (504, [float("inf"), 0.0, 0.0, 0.0])]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows + odd], "vec_id long, embedding array<float>, cluster int")
    found = vector_clusters(table, clusters=6, rounds=4, size=4).collect()
    expected, centroids = direct_clusters(rows, 6, 4)
    assert Counter((r.vec_id, r.cluster, r.distance) for r in found) == expected
    assert all(r.centroid == centroids[r.cluster] for r in found)
    assert {r.inertia for r in found} == {sum(d * n for (_, _, d), n in expected.items())}


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.1, 0.1])], "vec_id long, embedding array<float>")
    assert {r.distance for r in vector_clusters(table, clusters=8, rounds=2, size=2).collect()} == {0}
    assert vector_clusters(table.limit(0), clusters=8, rounds=2, size=2).collect() == []
    with pytest.raises(Exception, match="too large"):
        vector_clusters(spark.createDataFrame([(1, [1e9, 0.0])], table.schema), size=2).collect()


def test_orchard_search_settles_ties_by_number():
    grid = np.random.default_rng(1).integers(-3, 4, (400, 2))
    centroids = np.random.default_rng(2).integers(-3, 4, (25, 2))  # some are alike
    nearest, distance = nearest_centroids(grid, centroids, neighbour_lists(centroids))
    gaps = ((grid[:, None] - centroids[None]) ** 2).sum(2)
    assert (nearest == gaps.argmin(1)).all() and (distance == gaps.min(1)).all()


def direct_targets(sizes, most=3):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: 1 + i % 3 for i, s in enumerate(names)}
    total, ended = sum(sizes.values()), set()
    while True:
        free = sum(w for s, w in weight.items() if s not in ended)
        share = (total - sum(most * sizes[s] for s in ended)) / free if free else 0
        more = {s for s in names if s not in ended and weight[s] * share > most * sizes[s]}
        if not more:
            return {s: most * sizes[s] if s in ended else weight[s] * share for s in names}
        ended |= more


def test_mix_meets_its_targets(spark):
    pick = random.Random(8)
    names = ["a", "b", "ä", "Z", "", None, "tiny"]
    rows = [(i, " ".join(["w"] * int(pick.paretovariate(0.9))), names[i % 6] if i % 3 else "a") for i in range(3000)]
    rows += [(9000, "one two", "tiny"), (9001, None, "none"), (9002, " \n", "none"), (9003, "x", "a"), (9003, "x", "a")]
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, source string, size string").repartition(5)
    found = source_mix(table).collect()
    assert Counter(r.doc_id for r in found) == Counter(r[0] for r in rows)
    sizes, taken = Counter(), Counter()
    for r in found:
        assert r.taken in {r.size * k for k in range(4)}
        sizes[r.source] += r.size
        taken[r.source] += r.taken
    for source, target in direct_targets(sizes).items():
        assert {round(r.target, 6) for r in found if r.source == source} == {round(target, 6)}
        assert abs(taken[source] - target) <= max(1, 0.002 * target), source
    again = source_mix(table.repartition(3)).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, found))
    assert source_mix(table.limit(0)).collect() == []


def test_longer_texts_are_repeated_more_often(spark):
    rows = [(i, "w " * (10 if i % 2 else 1000), "a" if i < 2000 else "b") for i in range(2300)]
    found = [r for r in source_mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect() if r.source == "a"]
    kept = {size: np.mean([r.copies for r in found if r.size == size]) for size in (10, 1000)}
    assert kept[10] < 0.7 * kept[1000]


@pytest.mark.parametrize("bits", [1, 7, 20, 33, 64])
def test_filters_lose_nothing(bits):
    random_keys = np.random.default_rng(bits)
    mix = Permutation(bits)
    parts, expected = [], Counter()
    for n in (0, 1, 40, 3000):
        keys = np.unique(random_keys.integers(0, 2**bits - 1, n, np.uint64, endpoint=True))
        counts = random_keys.choice([1, 2, 254, 255, 10**12], len(keys))
        mixed = mix.mix(keys)
        order = np.argsort(mixed)
        parts.append(unpack(pack(mixed[order], counts[order], bits)))
        expected.update(dict(zip(keys.tolist(), counts.tolist())))
    keys, counts = merge(parts)
    assert dict(zip(mix.restore(keys).tolist(), counts.tolist())) == expected


def direct_collocations(rows, least, most):
    counts, totals = {}, Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = re.findall(rb"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, 6):
                counts.setdefault(lang, Counter()).update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        long = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in long.items():
            score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            inside = any(b >= a and len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in long.items())
            if not inside:
                found.append((-score, -a, b" ".join(p), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(found)[:most], 1):
            out.append((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("least, most", [(4, 2000), (8, 15)])
def test_collocations_match_direct_counts(spark, least, most):
    pick = random.Random(least)
    vocabulary = ["New", "york", "é", "Times", "the", "of", "a\x00b", "x-y", "ß"]
    pieces = [" ".join(pick.choices(vocabulary, range(1, 10), k=pick.randint(0, 9))) for _ in range(300)]
    texts = [pick.choice(pieces) + pick.choice([", ", "  ", "\t", "\r\n", "."]) + pick.choice(pieces) for _ in range(500)]
    rows = [(t, pick.choice(["en", "en", "de", None, "und"])) for t in texts] + [(None, "en"), ("", "fr"), (" . ", None), (texts[0], "en")] * 3
    table = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, score int").repartition(4)
    found = sorted(map(tuple, collocations(table, least=least, most=most).collect()))
    assert found == direct_collocations(rows, least, most)
    assert len({r[0] for r in found}) == 3


def test_collocations_of_nothing(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
