"""Hard negatives, vector groups and importance resampling against brute-force versions.

All vectors and texts here are made up for the tests.
"""

import math
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from tallyhouse.llm import hard_negatives, importance, similar_vectors

VECTORS = "vec_id long, embedding array<double>, label int, home string, cell int"
NAN = float("nan")


def rows_of(points, labels, first=0):
    plain = lambda p: p if p is None else [x if x is None else float(x) for x in p]
    return [(first + i, plain(p), l, "x", None) for i, (p, l) in enumerate(zip(points, labels))]


@pytest.fixture(scope="module")
def points():
    """Groups of near copies of 2 to 120 vectors, chains, exact copies and vectors on their own."""
    pick = np.random.default_rng(5)
    centres = pick.normal(size=(12, 16))
    near = [c + pick.normal(size=(n, 16)) * 0.08 for c, n in zip(centres, (120, 60, 9, 5, 2, 2, 2, 2, 2, 2, 2, 2))]
    chain = [np.eye(16)[0] * math.cos(t) + np.eye(16)[1] * math.sin(t) for t in np.arange(0, 3, 0.3)]
    return np.vstack([*near, chain, pick.normal(size=(80, 16)), centres[:3], centres[:3] * 7])


ODD = [(None, 1), ([0.0] * 16, 1), ([NAN] * 16, 1), ([None] * 16, 1), ([1.0, 2.0], 1), ([1.0, 2.0], 1), ([], 1), ([1.0] * 16, None), ([1e200] * 16, 1)]


def linked_by_brute_force(rows, cosine):
    usable = [r[1] is not None and r[2] is not None and r[0] is not None and any(r[1]) and all(x is not None and math.isfinite(x) for x in r[1]) for r in rows]
    units = [np.array(r[1]) / max(map(abs, r[1])) if ok else None for r, ok in zip(rows, usable)]
    close = lambda a, b: a.shape == b.shape and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= cosine
    n, low, links = len(rows), [r[0] for r in rows], [0] * len(rows)
    pairs = [(i, j) for i in range(n) for j in range(i) if usable[i] and usable[j] and rows[i][2] == rows[j][2] and close(units[i], units[j])]
    for i, j in pairs:
        links[i] += 1
        links[j] += 1
    for _ in range(n):
        before = list(low)
        for i, j in pairs:
            low[i] = low[j] = min(low[i], low[j])
        if low == before:
            break
    return sorted(((r[0], k, l, l == r[0]) for r, k, l in zip(rows, links, low)), key=str)


@pytest.mark.parametrize("settings", [
    similar_vectors.Closeness(), similar_vectors.Closeness(sampled=30, block=20), similar_vectors.Closeness(block=7, ball_members=10_000),
])
def test_vector_groups_match_all_pairs(spark, points, settings):
    labels = np.random.default_rng(6).choice([1, 1, 1, 2], len(points)).tolist()
    rows = rows_of(points, labels) + rows_of(*zip(*ODD), first=1000)
    found = similar_vectors.find(spark.createDataFrame(rows, VECTORS), settings=settings)
    assert found.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert sorted(map(tuple, found.collect()), key=str) == linked_by_brute_force(rows, 0.93)


def test_vector_groups_of_repeated_and_keyless_rows(spark):
    rows = [(5, [1.0, 0.0], 1, "x", 1), (5, [1.0, 0.0], 1, "x", 1), (3, [1.0, 0.1], 1, "x", 1), (None, [1.0, 0.0], 1, "x", 1), (9, [-1.0, 0.0], 1, "x", 1)]
    found = similar_vectors.find(spark.createDataFrame(rows, VECTORS)).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(5, 2, 3, False), (5, 2, 3, False), (3, 2, 3, True), (None, 0, None, True), (9, 0, 9, True)], key=str)
    assert similar_vectors.find(spark.createDataFrame([], VECTORS)).count() == 0


def negatives_by_brute_force(rows, every, settings):
    whole = {r[0]: (r[2], np.floor(np.array(r[1]) * settings.scale)) for r in rows if r[1] and r[2] is not None and all(x is not None and math.isfinite(x) for x in r[1])}
    found = []
    for anchor, (label, vector) in whole.items():
        if anchor % every:
            continue
        scored = sorted((-int(v @ vector), i, l) for i, (l, v) in whole.items() if i != anchor and v.shape == vector.shape)
        for s, positive, _ in [x for x in scored if x[2] == label][: settings.positives]:
            window = [x for x in scored if x[2] != label and settings.least * -s <= 100 * -x[0] <= settings.most * -s]
            found += [(anchor, positive, k + 1, x[1], -s, -x[0]) for k, x in enumerate(window[: settings.negatives])]
    return sorted(found)


@pytest.mark.parametrize("settings", [hard_negatives.Mining(), hard_negatives.Mining(scale=3, negatives=4, block_anchors=5, block_vectors=40)])
def test_hard_negatives_match_brute_force(spark, points, settings):
    """With a small scale many scores are equal, so that ties decide."""
    labels = np.random.default_rng(7).integers(0, 3, len(points)).tolist()
    rows = rows_of(points, labels) + rows_of([p for p, _ in ODD[:-1]], [l for _, l in ODD[:-1]], first=1000)
    table = spark.createDataFrame(rows, VECTORS)
    found = hard_negatives.mine(table, table.vec_id % 10 == 0, settings=settings)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    expected = negatives_by_brute_force(rows, 10, settings)
    assert len(expected) > 100 and sorted(map(tuple, found.collect())) == expected


def test_hard_negatives_of_repeated_anchors_and_empty_tables(spark):
    rows = [(0, [1.0, 0.0], 1, "x", 1)] * 3 + [(1, [1.0, 0.0], 1, "x", 1), (2, [0.75, 0.5], 2, "x", 1), (2, [0.75, 0.5], 2, "x", 1), (None, [0.75, 0.5], 2, "x", 1)]
    table = spark.createDataFrame(rows, VECTORS)
    found = hard_negatives.mine(table, table.vec_id == 0).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 1, 2, 65536, 49152), (0, 1, 2, 2, 65536, 49152)]
    empty = table.limit(0)
    assert hard_negatives.mine(empty, empty.vec_id == 0).count() == 0


def test_crcs_of_features_of_any_length():
    features = [b"", b"a", b"zebra", "é日本".encode(), b"abcde", b"x" * 3000, b"a"]
    assert importance.crc32s(features).tolist() == [zlib.crc32(f) for f in features] and len(importance.crc32s([])) == 0


@pytest.mark.parametrize("words", [1, 2])
def test_resampling_matches_its_definition(spark, words):
    settings = importance.Resampling(words=words, buckets=50, least_words=3, percent=25)
    pick = np.random.default_rng(8)
    texts = [" ".join(pick.choice(["Red", "blue!", "é9", "sea-salt", "TREE"], n)) for n in pick.integers(0, 12, 90)]
    docs = [(i, t, "x", 1) for i, t in enumerate([*texts, None, "", "  ", "İ\x7f x" * 20_000, "a b c", "a b c"])]
    target = ["red sea tree", "Red tree é9 tree", None]
    features = lambda text: [
        " ".join(run) for w in [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))]
        for n in range(1, words + 1) for run in zip(*(w[i:] for i in range(n)))
    ]
    buckets = lambda text: [zlib.crc32(f.encode()) % 50 for f in features(text)]
    corpus, wanted = Counter(b for d in docs for b in buckets(d[1])), Counter(b for t in target for b in buckets(t))
    s, t = sum(corpus.values()), sum(wanted.values())
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + 50) / ((corpus[b] + 1) * (t + 50)))) for b in range(50)]
    expected, able = {}, []
    for i, text, *_ in docs:
        found = buckets(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        expected[i] = [i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
        if len([f for f in features(text) if " " not in f]) >= 3:
            able.append(i)
    for rank, i in enumerate(sorted(able, key=lambda i: (-expected[i][3], i))[: len(able) // 4]):
        expected[i][4] = rank + 1
    table = spark.createDataFrame(docs, "doc_id long, text string, score string, rank int")
    result = importance.resample(table, spark.createDataFrame([(t,) for t in target], "text string"), settings=settings)
    assert result.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(list, result.collect())) == sorted(expected.values())


def test_resampling_of_repeated_and_keyless_rows_and_empty_tables(spark):
    rows = [(None, "a b c"), (1, "a b c"), (1, "a b c")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = importance.resample(table, table, settings=importance.Resampling(least_words=1, percent=100)).collect()
    assert sorted(r.rank for r in found) == [1, 2, 3] and sorted(str(r.doc_id) for r in found) == ["1", "1", "None"]
    assert importance.resample(table.limit(0), table).count() == 0
    assert {r.weight for r in importance.resample(table, table.limit(0)).collect()} <= set(range(-10_000, 10_000))
