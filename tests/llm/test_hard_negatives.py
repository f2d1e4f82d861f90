"""Hard negatives against comparing all rows, on vectors made up here."""

from math import floor, inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellcast.llm import hard_negatives as module
from cellcast.llm.hard_negatives import RTree, hard_negatives, packed


def by_hand(rows, every):
    rows = [
        (i, label, [floor(256 * x) for x in v]) for i, v, label in rows
        if i is not None and label is not None and v and all(x is not None and abs(x) < inf for x in v)
    ]
    out = set()
    for anchor, own, v in rows:
        if anchor % every:
            continue
        scores = sorted((-sum(a * b for a, b in zip(v, w)), i, label) for i, label, w in rows if len(w) == len(v) and i != anchor)
        for p, positive, _ in [s for s in scores if s[2] == own][:5]:
            fit = [(s, i) for s, i, label in scores if label != own and 80 * -p <= 100 * -s <= 100 * -p]
            out |= {(anchor, positive, n, i, -p, -s) for n, (s, i) in enumerate(fit[:5], 1)}
    return out


@pytest.mark.parametrize("tile", [4096, 100])
def test_equal_to_comparing_all_rows(spark, monkeypatch, tile):
    for name in ("TILE", "BLOCK"):
        monkeypatch.setattr(module, name, tile)
    monkeypatch.setattr(module, "LEAF", 8)
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((5, 6))
    rows = [(i, (centres[i % 5] + rng.standard_normal(6) * 0.6).round(2).tolist(), (i + i // 9) % 4) for i in range(600)]
    rows += [(600 + i, rows[0][1], i % 3) for i in range(150)]  # ties
    rows += [(800, None, 1), (805, [1.0, nan], 1), (810, [1.0, None], 1), (815, [inf] * 6, 1), (820, [], 1), (825, rows[0][1], None), (None, rows[0][1], 1)]
    rows += [(900 + i, [0.5 * i, 1.0], i % 2) for i in range(20)] + [(1000, [0.0] * 6, 1)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, tile string")
    got = [tuple(r) for r in hard_negatives(df, F.col("vec_id") % 5 == 0).collect()]
    assert len(got) == len(set(got)) > 500
    assert set(got) == by_hand(rows, 5)


def test_tree_holds_every_row_once():
    rows = np.random.default_rng(1).integers(-9, 9, (1000, 3)).astype(float)
    assert sorted(np.concatenate(packed(rows, 7)).tolist()) == list(range(1000))
    tree = RTree(np.arange(1000), rows)
    low, high = tree.bounds(rows[:4])
    scores = rows[:4] @ rows.T
    assert (low[:, -1] <= scores.min(axis=1)).all() and (high[:, -1] >= scores.max(axis=1)).all()


def test_empty_table(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives(empty, F.lit(True)).count() == 0
