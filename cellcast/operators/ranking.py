"""Ranks and exact quantiles within groups that may be very large.

A window ``partitionBy(group).orderBy(value)`` sends a whole group to one task, and the exact
``percentile`` aggregate keeps all of a group's values in one buffer.  When one group may hold a
third of all rows, neither is acceptable.  Here the rows are range-partitioned on
``(group, order)`` instead, so a large group is spread over many sorted partitions; each
partition numbers its rows locally and a small table of per-partition counts gives the offsets
that turn local numbers into ranks within the group.  Quantiles then pick the rows at the needed
ranks with an equi-join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellcast.session import reliable_checkpoint

# monotonically_increasing_id keeps the partition index in the bits above this one.
_PARTITION_SHIFT = 33


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null matches null (group keys such as a missing district)."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_rk_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_rk_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_rk_{k}" for k in keys])


def rank_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    rank_col: str = "rank",
    count_col: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add the 1-based position of each row within its group, ordered by ``order_cols``.

    ``order_cols`` must order the rows of a group totally (add a unique key to break ties), so the
    ranks are the same on every run.  When ``count_col`` is given, the group size is added too.
    """
    group_cols = list(group_cols)
    order = _cols(order_cols)
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_keys = _cols(group_cols) + order
    # The range bounds come from a sample, so a second run could cut the rows elsewhere. The numbered
    # rows are stored, and both the counts and the ranks are taken from that one numbering.
    ranged = reliable_checkpoint(
        df.repartitionByRange(n, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("_row_id", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_row_id", _PARTITION_SHIFT))
    )
    # One row per (group, partition) chunk: bounded by partitions times groups, not by rows.
    chunks = ranged.groupBy(*group_cols, "_part").agg(
        F.min("_row_id").alias("_first_id"), F.count("*").alias("_chunk_rows")
    )
    w = Window.partitionBy(*group_cols).orderBy("_part")
    chunks = chunks.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_chunk_rows").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    )
    if count_col:
        chunks = chunks.withColumn(count_col, F.sum("_chunk_rows").over(Window.partitionBy(*group_cols)))
    keep = [*group_cols, "_part", "_first_id", "_offset"] + ([count_col] if count_col else [])
    out = join_null_safe(ranged, chunks.select(*keep), [*group_cols, "_part"])
    out = out.withColumn(
        rank_col, (F.col("_offset") + F.col("_row_id") - F.col("_first_id") + 1).cast("int")
    )
    return out.drop("_row_id", "_part", "_first_id", "_offset")


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: dict[str, float],
    tie_cols: Sequence[str] = (),
) -> DataFrame:
    """Quantiles of ``value_col`` per group with linear interpolation at position ``q * (n - 1)``.

    Null values are ignored; groups without values get no row.  Returns the group columns, ``n``
    and one column per entry of ``probs``.  ``tie_cols`` should make the order total.
    """
    group_cols = list(group_cols)
    values = df.where(F.col(value_col).isNotNull()).select(*group_cols, value_col, *tie_cols)
    ranked = rank_within_groups(
        values, group_cols, [value_col, *tie_cols], rank_col="_r", count_col="_n"
    ).select(*group_cols, F.col(value_col).alias("_v"), "_r", "_n")
    # Positions needed per group: two neighbouring ranks per quantile (a few rows per group).
    sizes = ranked.select(*group_cols, "_n").distinct()
    needed = []
    for name, q in probs.items():
        pos = F.lit(float(q)) * (F.col("_n") - 1)
        needed.append(
            sizes.select(
                *group_cols,
                "_n",
                F.lit(name).alias("_q"),
                pos.alias("_pos"),
                (F.floor(pos) + 1).cast("int").alias("_lo"),
                (F.ceil(pos) + 1).cast("int").alias("_hi"),
            )
        )
    targets = needed[0]
    for t in needed[1:]:
        targets = targets.unionByName(t)
    lo = ranked.select(*group_cols, F.col("_r").alias("_lo"), F.col("_v").alias("_vlo"))
    hi = ranked.select(*group_cols, F.col("_r").alias("_hi"), F.col("_v").alias("_vhi"))
    picked = join_null_safe(join_null_safe(targets, lo, [*group_cols, "_lo"]), hi, [*group_cols, "_hi"])
    picked = picked.select(
        *group_cols,
        "_n",
        "_q",
        (F.col("_vlo") + (F.col("_pos") - (F.col("_lo") - 1)) * (F.col("_vhi") - F.col("_vlo"))).alias(
            "_val"
        ),
    )
    pivot = picked.groupBy(*group_cols, F.col("_n").alias("n")).agg(
        *[F.max(F.when(F.col("_q") == name, F.col("_val"))).alias(name) for name in probs]
    )
    return pivot
