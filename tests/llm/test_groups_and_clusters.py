"""Odd sketch near-duplicates, vector clusters and spelling variants against brute force.

All texts, words and vectors are made up for the tests.
"""

import hashlib
import os
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from roster.llm import clustering, jobs, odd_sketch, spelling

LETTERS = "abcdefgh"


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def edited(r, words, edits):
    words = list(words)
    for _ in range(edits):
        words[r.randrange(len(words))] = f"new{r.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    r = random.Random(3)
    base = [f"w{r.randrange(10**5)}" for _ in range(200)]
    rows = [(i, edited(r, base, r.randrange(14))) for i in range(150)]
    rows += [(1000 + i, " ".join(base)) for i in range(30)]
    rows += [(2000 + i, " ".join(r.choice(LETTERS) for _ in range(r.randint(1, 12)))) for i in range(60)]
    rows += [(3000, None), (3001, ""), (3002, " \t\n"), (3003, "One"), (3004, "one"), (None, "a null id"), (None, None)]
    rows += [(None, "null ids only"), (None, "null  ids only"), rows[0], (7, "another text of the same id")]
    return [*rows, (3005, edited(r, [f"v{i % 977}" for i in range(30_000)], 50))]


@pytest.mark.parametrize("most_sets", [2048, 20])
def test_similar_groups(spark, texts, most_sets):
    sets = [shingles(t) for _, t in texts]
    root = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        common = len(sets[a] & sets[b])
        if sets[a] and sets[b] and 100 * common >= 85 * (len(sets[a]) + len(sets[b]) - common):
            low, high = sorted((root[a], root[b]))
            root = [low if x == high else x for x in root]
    least = {x: min((texts[i][0] for i, y in enumerate(root) if y == x and texts[i][0] is not None), default=None) for x in root}
    expected = Counter((i, len(s), least[x]) for (i, _), s, x in zip(texts, sets, root, strict=True))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts], "doc_id long, text string, node string, band int").repartition(3)
    assert Counter(map(tuple, odd_sketch.similar_groups(docs, most_sets=most_sets).collect())) == expected
    assert odd_sketch.similar_groups(docs.limit(0)).count() == 0


def test_sketches_keep_pairs_at_the_limit():
    r = np.random.default_rng(1)
    for size in (20, 200, 2000, 20_000):
        for _ in range(50):
            common = int(size * 0.85)
            grams = np.unique(r.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2))
            sets = [grams, np.sort(r.permutation(grams)[:common])]
            (a, n_a), (b, n_b) = map(odd_sketch.odd_sketch, sets)
            apart = (int.from_bytes(a) ^ int.from_bytes(b)).bit_count()
            sizes, samples = np.array([len(sets[1])]), np.array([n_b])
            assert apart <= odd_sketch.most_odd_bits(sizes, samples, len(sets[0]), n_a, common / size)[0]


def lloyd(rows, clusters, rounds, dims):
    """Plain k-means in whole numbers."""
    kept = [(i, np.floor(np.array(v, float) * 256).astype(int)) for i, v in rows if v is not None and len(v) == dims and all(x is not None and np.isfinite(x) for x in v)]
    points = np.array([p for _, p in kept])
    order = sorted(range(len(kept)), key=lambda i: (kept[i][0] is None, hashlib.sha256(f"s{kept[i][0]}".encode()).hexdigest(), kept[i][1].tolist()))
    centroids = points[order[:clusters]]
    for _ in range(rounds):
        near = ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
        centroids = np.array([points[near == j].sum(0) // (near == j).sum() if (near == j).any() else c for j, c in enumerate(centroids)])
    squared = ((points[:, None] - centroids) ** 2).sum(2)
    near, away = squared.argmin(1), squared.min(1)
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return Counter((i, int(j), int(d), int(away[near == j].sum()), int(away.sum()), names[j]) for (i, _), j, d in zip(kept, near, away, strict=True))


@pytest.mark.parametrize("clusters", [1, 6, 400])
def test_vector_clusters(spark, clusters):
    r = np.random.default_rng(5)
    centres = r.normal(size=(5, 8))
    rows = [(i, (centres[i % 5] + 0.3 * r.normal(size=8)).tolist()) for i in range(300)]
    rows += [(400 + i, rows[0][1]) for i in range(100)] + [rows[1], (None, rows[2][1]), (501, [300.0] * 8)]
    rows += [(600, None), (601, []), (602, [1.0] * 7), (603, [None] * 8), (604, [float("nan")] * 8), (605, [float("inf")] * 8)]
    schema = "vec_id long, embedding array<double>, cluster string, point int"
    vectors = spark.createDataFrame([(i, v, "x", 0) for i, v in rows], schema).repartition(3)
    found = clustering.cluster_vectors(vectors, clusters, 5, dims=8, salt="s")
    assert Counter(map(tuple, found.collect())) == lloyd(rows, clusters, 5, 8)
    assert clustering.cluster_vectors(vectors.limit(0), clusters, 5, dims=8).count() == 0


def test_vectors_too_large_for_exact_distances_are_cut(spark):
    vectors = spark.createDataFrame([(1, [1e300, 0.0]), (2, [-1e300, 0.0])], "vec_id long, embedding array<double>")
    assert {r["distance"] for r in clustering.cluster_vectors(vectors, 2, 2, dims=2).collect()} == {0}


def variants(words, shortest, ratio):
    """Near words by comparing all."""
    count = {w: n for w, n in Counter(words).items() if w is not None and len(w) >= shortest and n >= 2}
    near = {w: [v for v in count if spelling.one_edit_apart(w, v)] for w in count}
    form = {w: min(near[w], key=lambda v: (-count[v], v)) for w in count if near[w]}
    form = {w: v for w, v in form.items() if count[v] >= ratio * count[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), count.get(form.get(w))) for w, n in count.items()}


@pytest.mark.parametrize("most_rows", [8192, 25])
def test_spelling_variants(spark, monkeypatch, most_rows):
    r = random.Random(8)
    stems = ["".join(r.choice("abc") for _ in range(r.randint(6, 9))) for _ in range(120)]
    words = [w + r.choice(["", "", "a", "b"]) for w in stems for _ in range(r.choice([1, 3, 40, 500]))]
    words += [None, "", "short", "é" * 7, "é" * 7, "é" * 8, "é" * 8] + ["x" * 90, "x" * 91, "x" * 80 + "y" + "x" * 9] * 2
    near_words = spelling.near_words
    monkeypatch.setattr(spelling, "near_words", lambda counts: near_words(counts, list_size=5, most_rows=most_rows))
    found = spelling.spelling_variants(spark.createDataFrame([(w, 1) for w in words], "word string, n int"), ratio=3)
    assert {tuple(row) for row in found.collect()} == variants(words, 7, 3)
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_one_edit():
    assert spelling.one_edit_apart("abc", "abd") and spelling.one_edit_apart("abc", "ab") and spelling.one_edit_apart("bc", "abc")
    assert not any(spelling.one_edit_apart(*p) for p in (("abc", "abc"), ("abc", "acb"), ("abc", "a"), ("abcd", "bcde")))


def test_letter_runs(spark):
    docs = spark.createDataFrame([(1, "Don't ÉTÉ2x Naïve_word"), (2, None), (3, "")], "doc_id long, text string")
    assert sorted(r["run"] for r in spelling.letter_runs(docs).collect()) == sorted(["don", "t", "ÉtÉ", "x", "naïve", "word"])
    assert [r["run"] for r in spelling.letter_runs(docs, shortest=5).collect()] == ["naïve"]


def test_jobs_over_odd_rows(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding").collect()
    found = jobs.vector_clusters(spark, root)
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert found.count() == len(vectors)
    groups = jobs.similar_document_groups(spark, root)
    assert groups.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    sizes = {r["doc_id"]: len(shingles(r["text"])) for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    rows = groups.collect()
    assert {r["doc_id"]: r["n_shingles"] for r in rows} == sizes
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)
