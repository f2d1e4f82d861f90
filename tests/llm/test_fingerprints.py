"""Fingerprints against exact Jaccard similarities, on texts made up here."""

import random

from pyspark.sql import functions as F
from test_links import components, varied_texts

from cellcast.llm.fingerprints import VALUES, likeness, near_copies, with_fingerprints


def shingle_sets(texts):
    sets = []
    for text in texts:
        words = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else {("text", text or "")})
    return sets


def test_likeness_is_near_the_similarity(spark):
    texts = [*varied_texts(), "??", None]
    others = [*texts[1:], texts[0]]
    rows = spark.createDataFrame([(i, a, b, "x") for i, (a, b) in enumerate(zip(texts, others))], "n int, text string, other string, fingerprint string")
    got = with_fingerprints(rows.repartition(3), ["text", "other"]).withColumn("like", likeness("text", "other")).orderBy("n").collect()
    assert all(len(r.text) == 4 * VALUES and r.fingerprint == "x" for r in got)
    by_text = {}
    for r, a, b in zip(got, texts, others, strict=True):
        assert by_text.setdefault(a or "", r.text) == r.text and by_text.setdefault(b or "", r.other) == r.other
    exact = [len(a & b) / len(a | b) for a, b in zip(shingle_sets(texts), shingle_sets(others))]
    assert all(abs(r.like - e) < 0.2 and (e < 1 or r.like == 1) for r, e in zip(got, exact, strict=True))
    assert abs(sum(r.like - e for r, e in zip(got, exact, strict=True))) < 0.02 * len(got)
    assert len(set(by_text.values())) > 80


def test_near_copies_equal_brute_force(spark):
    texts = varied_texts()
    sets = shingle_sets(texts)
    pairs = [(i, j) for i in range(len(sets)) for j in range(i) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]) - 1e-9]
    rows = spark.createDataFrame([*((i, t, "x") for i, t in enumerate(texts)), (None, texts[0], "x")], "doc_id long, text string, node string")
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_copies(rows).collect()}
    want = components(len(texts), pairs)
    assert got == {i: (want[i], sum(i in p for p in pairs)) for i in range(len(texts))}


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert with_fingerprints(empty).count() == 0 and near_copies(empty).count() == 0
