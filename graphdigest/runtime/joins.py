"""Equi-joins that handle skewed join keys.

A side is broadcast only if it was staged and its measured size is within the session's threshold.
Otherwise, hot keys are split. Joins that add no rows use adaptive query execution (AQE), or salting
when it is disabled. Joins that multiply rows are always salted, because small inputs can produce a huge
output for a single key, and AQE sees only the input sizes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructType

from graphdigest.runtime.seeking import sought
from graphdigest.runtime.sieve import MAX_BLOOM_FILTER_KEYS, add_bloom_filter_flag
from graphdigest.runtime.staging import StagedFrame, create_local_dataframe, stage
from graphdigest.runtime.threads import together

JoinSide = DataFrame | StagedFrame
JoinKey = str | Sequence[str]

# How many rows one key may produce before it is split across tasks.
SLICE_ROWS_SETTING = "spark.graphdigest.sliceRows"
DEFAULT_SLICE_ROWS = 100_000

# Target number of output rows per task in a planned join.
ROWS_PER_TASK = 2_000_000
MAX_TASKS = 100_000

# Target number of rows for a task that must hold them all in memory to sort or group them.
HELD_ROWS = 500_000

# Salt grid cells are hash-partitioned, so use several small cells per task to balance the load.
CELLS_PER_TASK = 8


class JoinLayout(NamedTuple):
    """The task count of a join and the salt grid dimensions of its hot keys, if any."""

    tasks: int
    hot: DataFrame | None


def get_parallelism(spark: SparkSession) -> int:
    """Return enough tasks to keep all cores busy, capped at the session's shuffle partition count."""
    return min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        2 * spark.sparkContext.defaultParallelism,
    )


def get_task_count_for_rows(spark: SparkSession, rows: float) -> int:
    """Return a task count for ``rows`` that keeps per-task memory constant as the input grows."""
    return max(get_parallelism(spark), min(math.ceil(rows / HELD_ROWS), MAX_TASKS))


def _is_skew_join_enabled(spark: SparkSession) -> bool:
    config_keys = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")
    return all(
        spark.conf.get(config_key).lower() == "true" for config_key in config_keys
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _get_key_columns(on: JoinKey) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _to_dataframe(side: JoinSide) -> DataFrame:
    return side.frame if isinstance(side, StagedFrame) else side


def _ensure_staged(side: JoinSide) -> StagedFrame:
    return side if isinstance(side, StagedFrame) else stage(side)


def _is_small(side: JoinSide) -> bool:
    return isinstance(side, StagedFrame) and side.is_small


def _row_hash_sql(frame: DataFrame) -> str:
    """Return SQL that hashes a row's content, so partitioning is deterministic across task retries."""
    hashable_columns = [
        f"`{field.name}`"
        for field in frame.schema
        if not isinstance(field.dataType, MapType)
    ]
    return f"xxhash64({', '.join(hashable_columns)})"


def broadcast_if_small(side: JoinSide) -> DataFrame:
    """Return the side's DataFrame, with a broadcast or sort-merge hint if its size was measured.

    Without a hint, Spark relies on a size estimate that ignores exploded rows and can be far too low.
    """
    if isinstance(side, StagedFrame):
        return side.frame.hint("broadcast" if side.is_small else "merge")
    return side


def lookup_join(
    rows: DataFrame,
    table: JoinSide,
    on: JoinKey,
    how: str = "inner",
    isolate: bool = True,
) -> DataFrame:
    """Join ``rows`` to a lookup table that has at most one row per key.

    ``isolate`` gives the join its own shuffle at the cost of an extra column. It is unnecessary if no
    upstream or downstream step uses the same key.
    """
    key_columns = _get_key_columns(on)
    if _is_small(table):
        return rows.join(F.broadcast(table.frame), key_columns, how)
    if not _is_skew_join_enabled(rows.sparkSession):
        return salted_join(
            rows,
            _to_dataframe(table),
            key_columns,
            plan_join(rows, _to_dataframe(table), key_columns),
            how,
        )
    if not isolate:
        return rows.join(broadcast_if_small(table), key_columns, how)
    # Spark splits a skewed partition only if the join has its own shuffle on both sides and no
    # downstream step relies on its partitioning. An extra join key that nothing else uses ensures both.
    route_sql = f"hash({', '.join(key_columns)}) AS _route"
    lookup_df = broadcast_if_small(table).selectExpr("*", route_sql)
    return (
        rows.selectExpr("*", route_sql)
        .join(lookup_df, [*key_columns, "_route"], how)
        .drop("_route")
    )


def semi_join(
    rows: DataFrame, filter_keys: JoinSide, on: JoinKey, exact: bool = True
) -> DataFrame:
    """Return the rows whose key occurs in ``filter_keys``, which may contain duplicates.

    The distinct keys are measured first, since broadcasting a small key set avoids shuffling ``rows``. With
    ``exact=False``, larger sets that fit in a Bloom filter also avoid the shuffle, but allow some false positives.
    """
    key_columns = _get_key_columns(on)
    keys = filter_keys.select(*key_columns)
    keys = keys if _is_small(keys) else stage(_to_dataframe(keys).distinct())
    if exact or keys.is_small or keys.rows > MAX_BLOOM_FILTER_KEYS:
        return lookup_join(rows, keys, key_columns, "semi")
    return (
        add_bloom_filter_flag(rows, keys, key_columns[-1])
        .where("may_be_wanted")
        .drop("may_be_wanted")
    )


def semi_join_with_pushdown(
    rows: DataFrame, filter_keys: JoinSide, on: JoinKey
) -> DataFrame:
    """Like ``semi_join``, but push small key sets down to the scan to skip pages in files sorted by the key."""
    return semi_join(
        sought(rows, _to_dataframe(filter_keys), _get_key_columns(on)[-1]),
        filter_keys,
        on,
    )


def _count_rows_per_key(left: DataFrame, right: DataFrame, key: list[str]) -> DataFrame:
    """Count rows per key as ``lefts`` and ``rights``, each at least 1 so their product includes unmatched rows."""
    if left is right:
        tagged_df = left.selectExpr(*key, "1 AS in_left", "1 AS in_right")
    else:
        tagged_df = union_all(
            left.selectExpr(*key, "1 AS in_left"),
            right.selectExpr(*key, "1 AS in_right"),
        )
    return tagged_df.groupBy(*key).agg(
        F.expr("greatest(count(in_left), 1D) AS lefts"),
        F.expr("greatest(count(in_right), 1D) AS rights"),
    )


def _compute_salt_grid(
    cell_count: int, left_count: float, right_count: float
) -> tuple[int, int]:
    """Return the salt bucket counts per side that give about ``cell_count`` cells with minimal row replication."""
    left_buckets = min(
        cell_count, math.ceil(math.sqrt(cell_count * left_count / right_count))
    )
    return left_buckets, math.ceil(cell_count / left_buckets)


def plan_join(
    left: DataFrame, right: DataFrame, on: JoinKey, held: bool = False
) -> JoinLayout:
    """Choose a task count from the join's output size, and compute a salt grid for each hot key.

    A join that adds no rows has to sort every row it outputs. Set ``held`` to give such a join smaller tasks.
    """
    return plan_join_from_counts(
        _count_rows_per_key(left, right, _get_key_columns(on)), on, held
    )


def plan_join_from_counts(
    counts: DataFrame, on: JoinKey, held: bool = False
) -> JoinLayout:
    """Like ``plan_join``, given precomputed row counts: the key columns followed by ``lefts`` and ``rights``."""
    spark = counts.sparkSession
    key_columns = _get_key_columns(on)
    skew_threshold = int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))
    # Every key contributes to the null group, which holds the grand total. Only hot keys also get their own group.
    groups_sql = f"explode(IF(lefts * rights > {skew_threshold}, array(NULL, struct({', '.join(key_columns)})), array(NULL))) AS heavy"
    # Any key outside the top MAX_TASKS has less than one task's share of the rows and needs no splitting.
    key_stats = (
        counts.selectExpr("lefts", "rights", groups_sql)
        .groupBy("heavy")
        .agg(
            F.expr("sum(lefts * rights) AS rows"),
            F.expr("max(lefts) AS lefts"),
            F.expr("max(rights) AS rights"),
        )
        .orderBy(F.expr("-rows"))
        .take(MAX_TASKS + 1)
    )
    total_rows = key_stats[0].rows if key_stats else 0
    task_count = max(
        get_parallelism(spark), min(math.ceil(total_rows / ROWS_PER_TASK), MAX_TASKS)
    )
    task_count = get_task_count_for_rows(spark, total_rows) if held else task_count
    rows_per_cell = max(skew_threshold, total_rows / (CELLS_PER_TASK * task_count))
    salt_grids = [
        (
            *hot_key,
            *_compute_salt_grid(
                math.ceil(row_count / rows_per_cell), left_count, right_count
            ),
        )
        for hot_key, row_count, left_count, right_count in key_stats
        if hot_key is not None and row_count > rows_per_cell
    ]
    schema = (
        StructType(counts.schema.fields[: len(key_columns)])
        .add("_left_slices", "long")
        .add("_right_slices", "long")
    )
    return JoinLayout(
        task_count,
        create_local_dataframe(spark, salt_grids, schema) if salt_grids else None,
    )


def _add_salt_columns(
    frame: DataFrame, hot_keys_df: DataFrame, key: list[str], own: str, other: str
) -> DataFrame:
    """Assign each row to one salt bucket on its own side and replicate it across the other side's buckets."""
    aliases = {name: f"_hot_{name}" for name in key}
    # Use null-safe equality: null keys never match in the final join, but they can still cause skew.
    is_hot = F.expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in aliases.items())
    )
    return (
        frame.join(F.broadcast(hot_keys_df.withColumnsRenamed(aliases)), is_hot, "left")
        .selectExpr(
            "*",
            f"IF({own}_slices IS NULL, 0, pmod({_row_hash_sql(frame)}, {own}_slices)) AS {own}_slice",
            f"explode(sequence(0L, coalesce({other}_slices, 1) - 1)) AS {other}_slice",
        )
        .drop("_left_slices", "_right_slices", *aliases.values())
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: JoinKey,
    layout: JoinLayout,
    how: str = "inner",
) -> DataFrame:
    """Join two DataFrames, distributing each hot key in ``layout`` across its salt grid.

    For non-inner joins, ``right`` must have one row per key so that no left row is replicated.
    The partition count is fixed, since coalescing small input partitions would undo the salting.
    """
    key_columns, salt_columns = _get_key_columns(on), []
    if layout.hot is not None:
        left = _add_salt_columns(left, layout.hot, key_columns, "_left", "_right")
        right = _add_salt_columns(right, layout.hot, key_columns, "_right", "_left")
        salt_columns = ["_left_slice", "_right_slice"]
    left, right = (
        side.repartition(layout.tasks, *key_columns, *salt_columns)
        for side in (left, right)
    )
    return left.join(right.hint("merge"), key_columns + salt_columns, how).drop(
        *salt_columns
    )


def many_to_many_join(
    left: JoinSide, right: JoinSide, on: JoinKey, scatter: bool = True
) -> DataFrame:
    """Inner join two inputs that may both have many rows per key.

    If one side is small, it is broadcast and the other is repartitioned by row hash; pass
    ``scatter=False`` if that side is already evenly distributed. Otherwise both sides are staged, since they
    are read once to find the hot keys and again for the salted join.
    """
    key_columns = _get_key_columns(on)
    if not (_is_small(left) or _is_small(right)):
        left, right = together(
            _to_dataframe(left).sparkSession,
            partial(_ensure_staged, left),
            partial(_ensure_staged, right),
        )
    for build_side, probe_side in ((right, left), (left, right)):
        if _is_small(build_side):
            probe_df = _to_dataframe(probe_side)
            if scatter:
                probe_df = probe_df.repartition(
                    get_parallelism(probe_df.sparkSession),
                    F.expr(_row_hash_sql(probe_df)),
                )
            return probe_df.join(F.broadcast(build_side.frame), key_columns)
    left = _to_dataframe(left)
    right = _to_dataframe(right)
    return salted_join(left, right, key_columns, plan_join(left, right, key_columns))
