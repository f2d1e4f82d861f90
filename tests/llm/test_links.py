"""Near-duplicate joins against brute force, on small rows made up here."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellcast.llm.components import connected_components
from cellcast.llm.jaccard import least_matches, text_links
from cellcast.llm.lattice import e8_cells, embedding_links


def components(n, pairs):
    label = list(range(n))
    for _ in range(n):
        for i, j in pairs:
            label[i] = label[j] = min(label[i], label[j])
    return label


def varied_texts():
    rnd = random.Random(3)
    base = [[f"w{rnd.randrange(900)}" for _ in range(rnd.choice([12, 80, 200]))] for _ in range(30)]
    texts = []
    for words in base:
        for _ in range(rnd.randrange(1, 7)):
            copy = list(words)
            for _ in range(rnd.randrange(4)):
                copy[rnd.randrange(len(copy))] = f"w{rnd.randrange(900)}"
            texts.append(" ".join(copy))
    return [*texts, texts[0], texts[0].upper(), "one two", "one  two!", "", None, "!!", "one two three four five " * 3000]


def test_text_links_equal_brute_force(spark):
    texts = varied_texts()
    sets = []
    for text in texts:
        words = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else {("text", text or "")})
    pairs = [
        (i, j) for i in range(len(sets)) for j in range(i) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]) - 1e-9
    ]
    want = components(len(sets), pairs)
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, node string")
    got = {r.doc_id: r for r in text_links(rows).collect()}
    assert len(got) == len(texts) and len(pairs) > 30
    assert [got[i].class_id for i in range(len(texts))] == want
    assert [got[i].n_links for i in range(len(texts))] == [sum(i in p for p in pairs) for i in range(len(texts))]
    assert all(r.kept == (r.class_id == i) for i, r in got.items())


def test_rows_without_id_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, "a b c d e f"), (1, "a b c d e f"), (None, None)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.class_id, r.n_links, r.kept) for r in text_links(rows).collect())
    assert got == [(0, None, 0, True), (0, None, 0, True), (1, 1, 0, True)]
    assert text_links(rows.limit(0)).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert embedding_links(vectors).count() == 0


def test_pruning_keeps_likely_pairs():
    for n in (16, 64):
        least = least_matches(n, 0.8, 1e-6)
        draws = np.random.default_rng(0).binomial(n, 0.8, 100_000)
        assert 0 < least < 0.8 * n and (draws < least).mean() < 1e-3


def test_e8_cells_are_nearest_lattice_points():
    x = np.random.default_rng(1).normal(size=(300, 8))
    near, other, _ = e8_cells(x)
    assert ((near % 2).std(axis=1) == 0).all() and (near.sum(axis=1) % 4 == 0).all()
    distance = ((x - near / 2) ** 2).sum(axis=1)
    assert (distance <= 1 + 1e-9).all() and (distance <= ((x - other / 2) ** 2).sum(axis=1) + 1e-9).all()


def test_embedding_links_recall_and_exactness(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(150, 64))
    vectors = [b + rng.normal(size=64) * rng.choice([0.02, 0.2, 0.31]) for b in base for _ in range(4)]
    vectors += [vectors[0], vectors[0] * 3, np.zeros(64), np.full(64, np.nan), np.full(64, np.inf)]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + [(9001, None), (9002, []), (9003, [None] * 64)]
    v = np.array(vectors[:-3])
    v /= np.linalg.norm(v, axis=1)[:, None]
    near = np.triu(v @ v.T >= 0.95, 1).sum()
    got = embedding_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert len(got) == len(rows)
    found = sum(r.n_links for r in got) / 2
    assert 0.97 * near <= found <= near
    assert all(r.n_links == 0 and r.kept for r in got if r.vec_id >= len(vectors) - 3)


@pytest.mark.parametrize("kind", ["path", "star", "random"])
def test_connected_components(spark, kind):
    rnd = random.Random(2)
    n = 60
    pairs = {
        "path": [(i, i + 1) for i in range(n - 1)],
        "star": [(n - 1, i) for i in range(0, n - 1, 2)],
        "random": [(rnd.randrange(n), rnd.randrange(n)) for _ in range(40)],
    }[kind]
    want = components(n, pairs)
    got = dict(connected_components(spark.createDataFrame([*pairs, (3, 3)], "node long, label long")).collect())
    assert got == {i: want[i] for i in range(n) if any(i in p and p[0] != p[1] for p in pairs)}


def test_hot_bucket_is_cut_into_blocks(spark):
    """1,300 near copies share all buckets, so groups of two blocks are compared."""
    words = [f"w{k}" for k in range(300)]
    rows = spark.range(1300).select(
        F.col("id").alias("doc_id"), F.concat(F.lit(" ".join(words) + " x"), F.col("id").cast("string")).alias("text")
    )
    got = text_links(rows).agg(F.min("n_links"), F.max("n_links"), F.max("class_id")).first()
    assert tuple(got) == (1299, 1299, 0)


def test_vectors_of_each_length_are_linked(spark):
    rows = [(0, [1.0, 2.0, 3.0]), (1, [1.0, 2.0, 3.0, 0.0]), (2, [1.0, 2.0, 3.0, 0.01]), (3, [2.0, 4.0, 6.0]), (4, [5.0]), (5, [3.0]), (6, [1.0, 2.0, 3.0])]
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert got == {0: (2, 0), 3: (2, 0), 6: (2, 0), 1: (1, 1), 2: (1, 1), 4: (1, 4), 5: (1, 4)}
