"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Rows are dealt to tiles of one label, and each tile packs its rows into an R-tree (sort-tile-recursive).
A node's bounding box gives an interval for the inner product of an anchor with any row below it,
summed over the coordinates. A best-first queue takes the node with the highest bound next, leaves
out nodes outside of the score window, and stops at a bound strictly below the k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellcast.session import reliable_checkpoint

#: Rows of a tile and anchors of a block, on average. A task holds one of each.
TILE = BLOCK = 4096
LEAF = 128
FANOUT = 8

_GROUP = ["dims", "label", "tile", "block"]


def packed(rows: np.ndarray, size: int = LEAF) -> list[np.ndarray]:
    """Row numbers of leaves of up to ``size`` rows: slabs along one coordinate, cut along the next, and so on.

    The coordinates in which the rows differ most come first.
    """
    dims = np.argsort(-rows.var(axis=0), kind="stable")

    def cut(rest: np.ndarray, depth: int) -> Iterator[np.ndarray]:
        leaves = ceil(len(rest) / size)
        if leaves <= 1 or depth == len(dims):
            yield from (rest[i : i + size] for i in range(0, len(rest), size))
            return
        slab = size * ceil(leaves / ceil(leaves ** (1 / (len(dims) - depth))))
        rest = rest[np.argsort(rows[rest, dims[depth]], kind="stable")]
        for i in range(0, len(rest), slab):
            yield from cut(rest[i : i + slab], depth + 1)

    return list(cut(np.arange(len(rows)), 0))


class RTree:
    """Rows under bounding boxes: nodes 0 to ``len(leaves) - 1`` are the leaves, the last is the root."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray) -> None:
        self.ids, self.rows, self.leaves = ids, rows, packed(rows)
        low = [rows[leaf].min(axis=0) for leaf in self.leaves]
        high = [rows[leaf].max(axis=0) for leaf in self.leaves]
        self.children: dict[int, range] = {}
        level = range(len(low))
        while len(level) > 1:
            for i in range(level.start, level.stop, FANOUT):
                below = range(i, min(i + FANOUT, level.stop))
                self.children[len(low)] = below
                low.append(np.min(low[below.start : below.stop], axis=0))
                high.append(np.max(high[below.start : below.stop], axis=0))
            level = range(level.stop, len(low))
        self.low, self.high = np.array(low), np.array(high)

    def bounds(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest inner product of each anchor with any row below each node."""
        up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
        return up @ self.low.T + down @ self.high.T, up @ self.high.T + down @ self.low.T

    def best(self, anchor: np.ndarray, bounds: tuple, window: tuple, k: int, own: int, scored: dict) -> list[tuple]:
        """The ``k`` rows with the highest scores inside ``window``, as (-score, id); ``own`` is left out.

        ``scored`` keeps the anchor's scores by leaf for its next window.
        """
        least, most = window
        low, high = bounds
        found: list[tuple] = []
        queue = [(-high[-1], len(high) - 1)]
        while queue:
            bound, node = heappop(queue)
            if -bound < least or len(found) == k and -bound < -found[-1][0]:
                break
            if node in self.children:
                for child in self.children[node]:
                    if high[child] >= least and low[child] <= most:
                        heappush(queue, (-high[child], child))
                continue
            if node not in scored:
                scored[node] = self.rows[self.leaves[node]] @ anchor
            scores, ids = scored[node], self.ids[self.leaves[node]]
            floor = max(least, -found[-1][0]) if len(found) == k else least
            at = np.flatnonzero((scores >= floor) & (scores <= most) & (ids != own))
            if len(at):
                at = at[np.lexsort((ids[at], -scores[at]))[:k]]
                found = sorted([*found, *zip((-scores[at]).tolist(), ids[at].tolist(), strict=True)])[:k]
        return found


def _matrix(column: pa.ChunkedArray, dims: int) -> np.ndarray:
    """Vectors of whole numbers, as floats where all their inner products are exact in these."""
    values = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
    return values.astype(float) if np.abs(values).max(initial=0) < (2**52 / dims) ** 0.5 else values


def _search(rows: DataFrame, anchors: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each tile for each window of the anchors sent to it.

    ``anchors`` has ``windows``, an array of ``least, most``. Returns ``anchor_id, most, id, score``.
    """
    names = ["anchor_id", "most", "id", "score"]

    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        out = []
        if len(rows) and len(anchors):
            dims = rows["dims"][0].as_py()
            tree, vectors = RTree(rows["id"].to_numpy(), _matrix(rows["vector"], dims)), _matrix(anchors["vector"], dims)
            bounds = tree.bounds(vectors)
            for i, (own, windows) in enumerate(zip(anchors["id"].to_pylist(), anchors["windows"].to_pylist(), strict=True)):
                scored: dict = {}
                for w in windows:
                    edges = (w["least"], w["most"])
                    best = tree.best(vectors[i], (bounds[0][i], bounds[1][i]), edges, k, own, scored)
                    out += [(own, w["most"], id_, int(-score)) for score, id_ in best]
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*out, strict=True) if out else [[]] * 4)], names)

    # Both come from one table; new column ids keep them apart.
    anchors = anchors.select(*(F.col(c).alias(c) for c in anchors.columns))
    return rows.groupBy(*_GROUP).cogroup(anchors.groupBy(*_GROUP)).applyInArrow(run, ", ".join(f"{c} long" for c in names))


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    scale: float = 256.0,
) -> DataFrame:
    """For each anchor and positive, the best rows of other labels within a window below the positive's score.

    Each component ``x`` becomes ``floor(scale * x)``; a score is the inner product with the anchor, a whole
    number of 64 bits. Higher scores come first, then smaller ids. An anchor's positives are its first
    ``positives`` other rows of the same label. A positive's negatives are the first ``negatives`` rows of
    another label whose score is at least ``least_percent`` percent of the positive's and not above it.

    Returns ``anchor_id, positive_id, rank`` (from 1), ``negative_id, positive_score, negative_score``. Rows
    take no part if their id, label or vector is null, if the vector is empty or a component is null, NaN or
    infinite. Vectors are compared with those of the same length only. Ids should be unique: an anchor skips
    all rows of its own id, and of anchors that share one, any one counts. An empty table gives an empty result.
    """
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(usable & (F.size(vector_col) > 0) & F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.size(vector_col).alias("dims"),
        whole.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    rows = reliable_checkpoint(rows)
    sizes = rows.groupBy("dims", "label").agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    blocks = max(1, ceil(rows.where("is_anchor").count() / BLOCK))
    in_tiles = rows.drop("is_anchor").join(sizes, ["dims", "label"]).select(
        "dims", "label", "id", "vector", F.pmod(F.xxhash64("id"), "tiles").alias("tile"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
    )
    anchors = rows.where("is_anchor").dropDuplicates(["id"]).select(
        "dims", F.col("label").alias("own_label"), "id", "vector", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block")
    )
    tiles = sizes.select("dims", "label", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).alias("tile"))

    def first(found: DataFrame, k: int) -> DataFrame:
        best = Window.partitionBy("anchor_id", "most").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    everything = F.array(F.struct(F.lit(-(2**63)).alias("least"), F.lit(2**63 - 1).alias("most")))
    alike = anchors.withColumn("windows", everything).join(tiles, "dims").where("own_label = label").drop("own_label")
    close = reliable_checkpoint(first(_search(in_tiles, alike, positives), positives).drop("most", "rank"))
    least = F.ceil(F.col("score").cast("decimal(20,0)") * least_percent / 100).cast("long")
    windows = close.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set(F.struct(least.alias("least"), F.col("score").alias("most"))).alias("windows"))
    unlike = anchors.join(windows, "id").join(tiles, "dims").where("own_label <> label").drop("own_label")
    far = first(_search(in_tiles, unlike, negatives), negatives)
    return close.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("most")).join(far, ["anchor_id", "most"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"),
        F.col("most").alias("positive_score"), F.col("score").alias("negative_score"),
    )
