"""Comparing rows that share a hash bucket, in groups of bounded size.

A node (a text or a vector) carries one or more bucket keys for each of several hash tables. Two
nodes meet when they share a key. Buckets are cut into blocks of about ``BLOCK`` nodes, and each
group holds one pair of blocks, so that a bucket with a third of all nodes is spread over many
tasks. A group's links are summed per node at once; pairs are never written out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.llm.workers import returning_memory

#: Nodes of one bucket that stand in one block.
BLOCK = 512

GROUP = ["bucket", "low", "high"]

LINK_SCHEMA = "node long, links long, label long"


def comparison_groups(members: DataFrame, node: str = "node") -> DataFrame:
    """Blocks to compare, from one row of ``bucket`` and the ``node`` column per node and key.

    Returns that column and ``bucket, low, high, block`` for buckets of two nodes or more; a group ``(bucket,
    low, high)`` has the nodes of blocks ``low`` and ``high`` of the bucket.
    """
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK)
    return (
        members.join(sizes, "bucket")
        .withColumn("block", F.pmod(F.xxhash64(node), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select(
            node,
            "bucket",
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
            "block",
        )
    )


def linked_nodes(rows: DataFrame, compare: Callable[[pa.Table, np.ndarray], Iterator[tuple]]) -> DataFrame:
    """Links found in groups of ``rows``, summed per group and node.

    ``compare(table, bounds)`` gets whole groups (``bounds``: their starts and the end) and yields
    for each group its first row, end row and the linked pairs as two arrays of positions in it.
    ``rows`` needs ``copies`` beside the columns of ``comparison_groups``: how many input rows a node
    stands for. Returns ``node, links, label``: rows linked to, and the smallest node of the linked
    part of the group.
    """

    def links(table: pa.Table, bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
        nodes, copies = table["node"].to_numpy(), table["copies"].to_numpy()
        found = [
            summed_links(nodes[start:end], copies[start:end], i, j)
            for start, end, i, j in compare(table, bounds)
            if len(i)
        ]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], ["node", "links", "label"])

    @returning_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if rest is not None:
                table = pa.concat_tables([rest, table])
            keys = [table[c].to_numpy() for c in GROUP]
            starts = np.flatnonzero(np.any([k[1:] != k[:-1] for k in keys], axis=0)) + 1
            if len(starts):
                yield from links(table.slice(0, starts[-1]).combine_chunks(), np.concatenate([[0], starts]))
                table = table.slice(starts[-1])
            rest = table
        if rest is not None and len(rest):
            yield from links(rest.combine_chunks(), np.array([0, len(rest)]))

    return rows.repartition(*GROUP).sortWithinPartitions(*GROUP).mapInArrow(run, LINK_SCHEMA)


def pairs_to_compare(table: pa.Table, start: int, end: int) -> np.ndarray:
    """Which pairs of a group's rows belong to it: all of one block, or those between two blocks."""
    block = table["block"].to_numpy()[start:end]
    if table["low"][start].as_py() == table["high"][start].as_py():
        return np.triu(np.ones((len(block), len(block)), dtype=bool), 1)
    return np.triu(block[:, None] != block, 1)


def first_meeting(bucket: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Whether ``bucket`` is the first that two nodes share, for each row of keys (pairs x tables x keys).

    Each pair is thus counted in one bucket only, however many it shares.
    """
    table = int(np.argmax((left[0] == bucket).any(axis=1)))
    first = np.ones(len(left), dtype=bool)
    for t in range(table + 1):
        for i in range(left.shape[2]):
            for j in range(right.shape[2]):
                met = left[:, t, i] == right[:, t, j]
                first &= ~(met if t < table else met & (left[:, t, i] < bucket))
    return first


def summed_links(nodes: np.ndarray, copies: np.ndarray, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, ...]:
    """Links of a group's nodes, from pairs of positions: the linked nodes, how many rows each links
    to, and the smallest node of its part of the group's graph."""
    links = np.bincount(i, copies[j], len(nodes)) + np.bincount(j, copies[i], len(nodes))
    label = nodes.copy()
    while len(i):
        least = np.minimum(label[i], label[j])
        after = label.copy()
        np.minimum.at(after, i, least)
        np.minimum.at(after, j, least)
        if (after == label).all():
            break
        label = after
    linked = np.flatnonzero(links)
    return nodes[linked], links[linked].astype(np.int64), label[linked]
