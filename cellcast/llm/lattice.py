"""Near-duplicate embeddings by lattice hashing.

Unit vectors are projected at random to eight dimensions at a time and decoded to the nearest point
of the E8 lattice; a hash table's cell is named by the points of two projections. Each vector also
probes the neighbouring cell it is closest to. Vectors that meet in a cell are compared by cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.llm.buckets import comparison_groups, first_meeting, linked_nodes, pairs_to_compare
from cellcast.llm.components import connected_components
from cellcast.llm.wordhash import mix
from cellcast.session import reliable_checkpoint

#: Share of the smallest linked pairs (cosine 0.95) found: 0.37 a table, over 0.99 with all.
TABLES = 12
PROJECTIONS = 2
#: Length of a unit vector's random coordinate in lattice units.
SCALE = 0.5


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """Nearest point with whole coordinates of even sum."""
    near = np.rint(x)
    off = x - near
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    worst = np.abs(off[odd]).argmax(axis=1)
    near[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
    return near


def e8_cells(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest E8 lattice point of each row of eight numbers, doubled to whole numbers; a near
    neighbour of it from the other half of the lattice; how much farther that one is."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    to_whole, to_half = ((x - whole) ** 2).sum(axis=1), ((x - half) ** 2).sum(axis=1)
    first = (to_whole <= to_half)[:, None]
    points = np.where(first, whole, half), np.where(first, half, whole)
    return (points[0] * 2).astype(np.int64), (points[1] * 2).astype(np.int64), np.abs(to_whole - to_half)


def _hashed(points: np.ndarray, salt: int) -> np.ndarray:
    total = np.full(len(points), salt, dtype=np.uint64)
    for column in points.T:
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + column.astype(np.uint64))
    return total


def lattice_keys(unit: np.ndarray, tables: int, scale: float) -> np.ndarray:
    """Cell keys of unit vectors: vectors x tables x (own cell, probed neighbour)."""
    rng = np.random.default_rng(unit.shape[1])
    keys = np.empty((len(unit), tables, 2), dtype=np.int64)
    for t in range(tables):
        near, next_, gaps = zip(
            *(e8_cells(unit @ (rng.standard_normal((unit.shape[1], 8)) * scale)) for _ in range(PROJECTIONS)), strict=True
        )
        own = [_hashed(p, 2 * t * PROJECTIONS + k) for k, p in enumerate(near)]
        probe = [_hashed(p, 2 * t * PROJECTIONS + k) for k, p in enumerate(next_)]
        moved = np.argmin(gaps, axis=0)  # the projection that lies nearest to a border
        keys[:, t, 0] = mix(sum(own)).view(np.int64)
        keys[:, t, 1] = mix(sum(np.where(moved == k, probe[k], own[k]) for k in range(PROJECTIONS))).view(np.int64)
    return keys


def unit_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Vectors of finite numbers, not all zero, at length 1 in double precision.

    Yields for each number of components the rows that have it, and their vectors.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = pc.list_value_length(column).to_numpy()
    for dims in np.unique(sizes):
        rows = np.flatnonzero(sizes == dims)
        same = column if len(rows) == len(sizes) else column.take(pa.array(rows))
        found = same.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, dims)
        found = found / np.abs(found).max(axis=1, keepdims=True)
        yield rows, found / np.linalg.norm(found, axis=1, keepdims=True)


def embedding_links(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    threshold: float = 0.95,
    tables: int = TABLES,
    scale: float = SCALE,
) -> DataFrame:
    """Links every vector to those within ``threshold`` cosine and groups what is linked.

    Returns one row per input row: the id, ``n_links`` (other rows linked directly), ``component_id``
    (smallest id reachable by links, its own included) and ``kept`` (its own id is that smallest).

    Equal vectors are linked. Vectors of different lengths aren't. Vectors that are null, empty or zero, or hold
    a null, NaN or infinity link with nothing, nor do rows without an id, whose component is null;
    these rows are kept. Ids should be unique; vectors that share one count as one node, whose
    links are added up. Other columns are left out. An empty table gives an empty result.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    usable = (
        F.col("id").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0)
    )
    # Equal vectors are compared once, and count as often as they occur.
    distinct = rows.where(usable).groupBy("vector").agg(F.min("id").alias("node"), F.count("*").alias("copies"))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, unit in unit_vectors(batch["vector"]):
                keys = lattice_keys(unit, tables, scale).reshape(len(rows), -1)
                nodes = np.repeat(batch["node"].to_numpy()[rows], keys.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), pa.array(nodes)], ["bucket", "node"])

    def compare(table: pa.Table, bounds: np.ndarray) -> Iterator[tuple]:
        keys = np.empty((len(table), tables, 2), dtype=np.int64)
        at, dims, units = np.empty(len(table), dtype=np.int64), np.empty(len(table), dtype=np.int64), {}
        for rows, unit in unit_vectors(table["vector"]):
            keys[rows] = lattice_keys(unit, tables, scale)
            at[rows], dims[rows] = np.arange(len(rows)), unit.shape[1]
            units[unit.shape[1]] = unit
        buckets = table["bucket"].to_numpy()
        for start, end in zip(bounds[:-1], bounds[1:], strict=True):
            near = np.zeros((end - start, end - start), dtype=bool)
            for size in np.unique(dims[start:end]):  # one, unless keys of two lengths happen to be equal
                same = np.flatnonzero(dims[start:end] == size)
                unit = units[size][at[start:end][same]]
                near[np.ix_(same, same)] = unit @ unit.T >= threshold
            i, j = np.nonzero(near & pairs_to_compare(table, start, end))
            if len(i):
                own = first_meeting(buckets[start], keys[start:end][i], keys[start:end][j])
                yield start, end, i[own], j[own]

    groups = comparison_groups(distinct.mapInArrow(keyed, "bucket long, node long"))
    links = reliable_checkpoint(linked_nodes(groups.join(distinct, "node"), compare))
    totals = links.groupBy("node").agg(F.sum("links").alias("links"))
    return (
        rows.withColumn("usable", usable)
        .join(distinct.withColumn("usable", F.lit(True)), ["usable", "vector"], "left")
        .join(totals, "node", "left")
        .join(connected_components(links), "node", "left")
        .select(
            F.col("id").alias(id_col),
            (F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "node", "id").alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
    )
