"""Near-duplicate texts: a Jaccard join on word shingles with Bayesian candidate pruning.

Texts that agree on a band of MinHash values are candidates. Further MinHash values are compared a
few at a time, and a pair is dropped as soon as the posterior probability that its similarity
reaches the threshold falls below a tolerance. The exact similarity decides about the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.llm.buckets import comparison_groups, first_meeting, linked_nodes, pairs_to_compare
from cellcast.llm.components import connected_components
from cellcast.llm.wordhash import mix, pieces, shingle_hashes, word_hashes
from cellcast.llm.workers import returning_memory
from cellcast.session import reliable_checkpoint

#: A pair of similarity 0.8 misses all bands with a probability of 3 in 100,000.
BANDS = 20
BAND_VALUES = 4
#: MinHash values for pruning, and how many are compared at a time.
PRUNING_VALUES = 64
STEP = 16


def _multipliers(count: int, seed: int) -> np.ndarray:
    return (mix(np.arange(count, dtype=np.uint64) + np.uint64(seed)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def min_hashes(shingles: np.ndarray, bounds: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """MinHash values (texts x multipliers); texts without shingles have zeros."""
    values = np.zeros((len(bounds) - 1, len(multipliers)), dtype=np.uint32)
    filled = np.flatnonzero(np.diff(bounds))
    if len(filled):
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        for k, factor in enumerate(multipliers):
            values[filled, k] = np.minimum.reduceat(short * factor, bounds[:-1][filled])
    return values


def band_keys(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A bucket key for each text and band."""
    values = min_hashes(shingles, bounds, _multipliers(BANDS * BAND_VALUES, 1)).astype(np.uint64)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(values), BANDS))
    for k in range(BAND_VALUES):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + values[:, k::BAND_VALUES])
    return keys.view(np.int64)


def least_matches(compared: int, threshold: float, tolerance: float) -> int:
    """Fewest equal MinHash values of ``compared`` with which a pair stays a candidate.

    With a uniform prior, the posterior of the similarity after m matches of n is Beta(m+1, n-m+1);
    its mass above the threshold is the chance of at most m successes in n+1 draws.
    """
    mass = 0.0
    for m in range(compared + 1):
        mass += comb(compared + 1, m) * threshold**m * (1 - threshold) ** (compared + 1 - m)
        if mass >= tolerance:
            return m
    return compared + 1


def text_links(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = 0.8,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Links texts whose sets of five-word shingles have a Jaccard similarity of ``threshold`` or more.

    Returns one row per input row: the id, ``class_id`` (smallest id reachable by links, its own
    included), ``n_links`` (other rows linked directly) and ``kept`` (its own id is that smallest).

    Words are runs of letters, digits and non-ASCII characters in either case; a text of fewer than
    five words is one shingle. Equal texts are linked. Null texts are empty; texts without words link
    only with texts equal to them. Rows without an id link with nothing, have a null class and are
    kept. Ids should be unique; rows that share one count as one node. Other columns are left out. An
    empty table gives an empty result.
    """
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    ).withColumn("key", F.unhex(F.md5("text")))
    # Equal texts are compared once, and count as often as they occur.
    distinct = (
        rows.where("id is not null")
        .groupBy("key")
        .agg(F.min("id").alias("node"), F.count("*").alias("copies"), F.first("text").alias("text"))
    )
    least = [(n, least_matches(n, threshold, tolerance)) for n in range(STEP, PRUNING_VALUES + 1, STEP)]

    @returning_memory
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, starts in pieces(batch["text"]):
                shingles, bounds = shingle_hashes(*word_hashes(data, starts))
                some = np.flatnonzero(np.diff(bounds))
                buckets = band_keys(shingles, bounds)[some].ravel()
                key = batch["key"].slice(first, end - first).take(pa.array(np.repeat(some, BANDS)))
                yield pa.RecordBatch.from_arrays([pa.array(buckets), key], ["bucket", "key"])

    def compare(table: pa.Table, bounds: np.ndarray) -> Iterator[tuple]:
        sets, bands, values = [], [], []
        for _, _, data, starts in pieces(table["text"]):
            shingles, cuts = shingle_hashes(*word_hashes(data, starts))
            bands.append(band_keys(shingles, cuts))
            values.append(min_hashes(shingles, cuts, _multipliers(PRUNING_VALUES, 1001)))
            sets += [np.unique(x) for x in np.split(shingles, cuts[1:-1])]
        bands, values = np.concatenate(bands)[:, :, None], np.concatenate(values)
        buckets = table["bucket"].to_numpy()
        for start, end in zip(bounds[:-1], bounds[1:], strict=True):
            i, j = np.nonzero(pairs_to_compare(table, start, end))
            matches = 0
            for upto, fewest in least:
                part = values[start:end, upto - STEP : upto]
                matches = matches + (part[i] == part[j]).sum(axis=1)
                likely = matches >= fewest
                i, j, matches = i[likely], j[likely], matches[likely]
            if len(i):
                own = first_meeting(buckets[start], bands[start:end][i], bands[start:end][j])
                i, j = i[own], j[own]
                near = similar(sets[start:end], i, j, threshold)
                yield start, end, i[near], j[near]

    groups = comparison_groups(distinct.mapInArrow(keyed, "bucket long, key binary"), "key")
    links = reliable_checkpoint(linked_nodes(groups.join(distinct, "key"), compare))
    classes = rows.where("id is not null").groupBy("key").agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    totals = links.groupBy("node").agg(F.sum("links").alias("links"))
    known = (
        classes.join(totals, "node", "left")
        .join(connected_components(links), "node", "left")
        .select(
            "key",
            F.coalesce("component", "node").alias("class_id"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        )
    )
    linked = F.col("id").isNotNull()
    return (
        rows.select("id", "key")
        .join(known, "key", "left")
        .select(
            F.col("id").alias(id_col),
            F.when(linked, F.col("class_id")).alias("class_id"),
            F.when(linked, F.col("n_links")).otherwise(0).alias("n_links"),
            F.coalesce(F.col("id") == F.col("class_id"), F.lit(True)).alias("kept"),
        )
    )


def similar(sets: list[np.ndarray], i: np.ndarray, j: np.ndarray, threshold: float) -> np.ndarray:
    """Whether the sets at positions ``i`` and ``j`` (``i`` in order) reach the Jaccard threshold."""
    near = np.zeros(len(i), dtype=bool)
    if not len(i):
        return near
    used = np.unique(np.concatenate([i, j]))
    sizes = np.array([len(sets[k]) for k in used])
    ids = np.unique(np.concatenate([sets[k] for k in used]), return_inverse=True)[1]
    ids = dict(zip(used.tolist(), np.split(ids, np.cumsum(sizes)[:-1]), strict=True))
    inside = np.zeros(max(int(x.max()) for x in ids.values() if len(x)) + 1, dtype=bool)
    last = None
    for n, (a, b) in enumerate(zip(i.tolist(), j.tolist(), strict=True)):
        if a != last:
            if last is not None:
                inside[ids[last]] = False
            inside[ids[a]] = True
            last = a
        both = int(np.count_nonzero(inside[ids[b]]))
        near[n] = both >= threshold * (len(ids[a]) + len(ids[b]) - both) - 1e-9
    return near
