"""License phrases and notices in texts: an exact set-similarity join of text blocks with templates.

A block is a run of words. The words of templates are ordered by how often they occur in all texts,
rarest first. A block that holds enough of a template must hold one of its first words (prefix
filter), enough template words in all (length filter), and enough of them from the first common word
on (positional filter); what remains is counted exactly.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What stands between words: ASCII characters other than letters and digits.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Phrases whose words must stand one after the other.
PHRASES = (
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
)

#: Opening words of common license notices.
NOTICES = (
    (
        "apache",
        "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license",
    ),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
)

#: Share of a notice's distinct words that a block must hold.
CONTAINMENT = 0.8

#: Words from one block to the next; a block is twice as long, so that any shorter passage is in one.
STRIDE = 32


def text_words(text: Column) -> Column:
    """Words of a text; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS), "")


def ascii_lower(text: Column) -> Column:
    """A text with only A-Z in lower case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(text, upper, upper.lower())


def _strings(values: list[str]) -> Column:
    return F.array(*map(F.lit, values)) if values else F.array().cast("array<string>")


def find_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: tuple[tuple[str, str], ...] = PHRASES,
    notices: tuple[tuple[str, str], ...] = NOTICES,
    containment: float = CONTAINMENT,
) -> DataFrame:
    """License labels of whole texts, one row per input row.

    ``phrases`` and ``notices`` are pairs of a label and lower-case words, ``STRIDE`` words at most. A
    phrase counts at each place where its words stand one after the other; a notice counts where a
    block holds ``containment`` of its distinct words. Returns the id, ``n_words``, ``n_base`` (places
    of phrases), ``first_word`` and ``last_word`` (smallest and largest start, from 0, or null),
    ``base_labels`` (of phrases), ``labels`` (of both; distinct, sorted, comma-joined, or empty) and
    ``score`` (largest share of a phrase or notice found, or 0). Null and empty texts have no words.
    Other columns are left out; equal rows have equal results.
    """
    templates = [(label, words.split(), 1.0, True) for label, words in phrases]
    templates += [(label, words.split(), containment, False) for label, words in notices]
    # The quicker lower() also changes other letters: good enough to count words and to drop most texts.
    roughly = text_words(F.lower("text"))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    # As many counts as the templates have words.
    vocabulary = {w for _, t, _, _ in templates for w in t}
    counts = dict(
        rows.select(F.explode(roughly).alias("word")).where(F.col("word").isin(*vocabulary)).groupBy("word").count().collect()
    )
    ordered = sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))
    prefixes, entries = set(), []
    for n, (label, text, share, phrase) in enumerate(templates):
        rare_first = [w for w in ordered if w in text]
        least = ceil(share * len(rare_first) - 1e-9)
        for at, word in enumerate(rare_first[: len(rare_first) - least + 1]):
            prefixes.add(word)
            columns = {
                "template": F.lit(n),
                "label": F.lit(label),
                "phrase": _strings(text if phrase else []),
                "members": _strings(rare_first),
                "least": F.lit(least),
                "word": F.lit(word),
                "at": F.lit(at),
            }
            entries.append(F.struct(*(c.alias(k) for k, c in columns.items())))
    index = docs.sparkSession.range(1).select(F.inline(F.array(*entries)))

    key = F.struct("id", F.xxhash64("text").alias("text"), F.length("text").alias("length"))
    blocks = (
        rows.where(F.arrays_overlap(roughly, _strings(sorted(prefixes))))
        .select(key.alias("key"), text_words(ascii_lower(F.col("text"))).alias("words"))
        .where(F.size("words") > 0)
        .select("key", "words", F.explode(F.sequence(F.lit(0), F.size("words") - 1, F.lit(STRIDE))).alias("start"))
        .select("key", "start", F.slice("words", F.col("start") + 1, 2 * STRIDE).alias("block"))
        .withColumn("known", F.array_intersect(_strings(ordered), "block"))  # rarest first
    )
    left_of_template = F.size("members") - F.col("at")
    left_of_block = F.size("known") - F.col("place")
    common = F.size(F.array_intersect("known", "members"))
    size = F.size("phrase")
    found = (
        blocks.select("*", F.posexplode("known").alias("place", "word"))
        .join(F.broadcast(index), "word")  # a few rows per template
        .where((F.size("known") >= F.col("least")) & (F.least(left_of_template, left_of_block) >= F.col("least")))
        # Each pair of block and template is taken at its first common word only.
        .where(~F.arrays_overlap(F.slice("known", 1, F.col("place")), F.slice("members", 1, F.col("at"))))
        .withColumn("common", common)
        .where("common >= least")
        .withColumn(
            "places",
            F.when(
                size > 0,
                F.filter(
                    F.sequence(F.lit(0), F.lit(STRIDE - 1)), lambda k: F.slice("block", k + 1, size) == F.col("phrase")
                ),
            ),
        )
        .where("places is null or size(places) > 0")
        .select(
            "key",
            "template",
            "label",
            (size > 0).alias("base"),
            (F.col("common") / F.size("members")).alias("share"),
            F.explode_outer("places").alias("place"),
            "start",
        )
        .withColumn("place", F.col("start") + F.col("place"))
        .drop("start")
        .distinct()
        .groupBy("key")
        .agg(
            F.count("place").alias("n_base"),
            F.min("place").cast("long").alias("first_word"),
            F.max("place").cast("long").alias("last_word"),
            F.collect_set(F.when(F.col("base"), F.col("label"))).alias("base_labels"),
            F.collect_set("label").alias("labels"),
            F.max("share").alias("score"),
        )
    )
    return (
        rows.select("id", key.alias("row"), F.size(text_words(F.col("text"))).cast("long").alias("n_words"))
        .join(found, F.col("row").eqNullSafe(F.col("key")), "left")
        .select(
            F.col("id").alias(id_col),
            "n_words",
            F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
            "first_word",
            "last_word",
            *(F.coalesce(F.array_join(F.sort_array(c), ","), F.lit("")).alias(c) for c in ("base_labels", "labels")),
            F.coalesce("score", F.lit(0.0)).alias("score"),
        )
    )
