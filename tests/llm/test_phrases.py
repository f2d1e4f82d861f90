"""Collocations against counting in plain Python, on texts made up here."""

import random
import re
from collections import Counter

from cellcast.llm.phrases import collocations


def by_hand(rows, least, folded, top):
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in (1, 2, 3, 4) for i in range(len(words) - k + 1))
    found = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    out = {}
    for (lang, *words), a in found.items():
        inside = any(
            lang == p[0] and len(p) - 1 > len(words) and 100 * b >= folded * a
            and any(list(p[i : i + len(words)]) == words for i in range(1, len(p) - len(words) + 1))
            for p, b in found.items()
        )
        if not inside:
            parts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
            score, _, left, right = min((2000000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(parts))
            out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return {
        (lang, rank, p[2].decode(), -p[1], p[3], p[4], total[lang], -p[0])
        for lang, phrases in out.items() for rank, p in enumerate(sorted(phrases)[:top], 1)
    }


def odd_rows():
    rnd = random.Random(5)
    words = ["a", "b", "New", "york", "é", "d'un", "x y", "漢字", "on", "the"]
    rows = [
        (rnd.choice(["en", "fr", None]), "".join(rnd.choice(words) + rnd.choice([" ", " ", "  ", "\t", ". ", "\n", ", new york city "]) for _ in range(rnd.randrange(40))))
        for _ in range(300)
    ]
    return [*rows, *rows[:50], ("en", None), ("en", ""), ("de", " ,.\n"), ("en", "to be or not to be " * 900), ("en", "a"), ("fr", "b.")]


def test_collocations_equal_counting_by_hand(spark):
    rows = odd_rows()
    df = spark.createDataFrame([(*r, "x") for r in rows], "lang string, text string, n string").repartition(5)
    for least, folded, top in ((5, 80, 2000), (3, 50, 20)):
        got = {tuple(r) for r in collocations(df, least=least, folded=folded, top=top).collect()}
        assert got == by_hand(rows, least, folded, top) and len(got) > 30


def test_long_texts_are_counted_in_parts(spark, monkeypatch):
    import numpy as np
    import pyarrow as pa

    from cellcast.llm import phrases

    rows = odd_rows()

    def counts(limit):
        found = Counter()
        texts = pa.array([t for _, t in rows])
        for row, data, starts in phrases._chunks(texts, limit):
            _, _, edges, n = phrases.count_edges(data, starts, np.zeros(len(starts), dtype=np.int64))
            for phrase, times in zip(edges.to_pylist(), n.tolist(), strict=True):
                found[phrase] += times
        return found

    assert counts(40) == counts(1 << 20)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
