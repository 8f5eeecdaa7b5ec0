"""Top-k selection (global or per group), global row numbering and per-group cumulative offsets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphdigest.runtime.joins import lookup_join
from graphdigest.runtime.staging import keep, stage

# Groups with more rows than this are summed in hash buckets of roughly this size.
CELL_ROWS = 100_000


def top_n_per_group(
    frame: DataFrame, order: Sequence[str], count: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``count`` rows per group, ascending by the SQL in ``order``, with a 1-based ``rank``.

    Each task emits only its local top rows, so even a very large group does not overload a single task.
    """
    partition_clause = f"PARTITION BY {', '.join(per)}" if per else ""
    if not per:
        frame = frame.orderBy(*map(F.expr, order)).limit(count)
    ranked = frame.selectExpr(
        f"row_number() OVER ({partition_clause} ORDER BY {', '.join(order)}) AS rank",
        "*",
    )
    return ranked.where(f"rank <= {count}") if per else ranked


def with_global_row_number(frame: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``place``, a 1-based global row number, ascending by the SQL in ``order``.

    Range partitions are numbered independently. Only their row counts are combined: one row per shuffle partition.
    """
    partitioned = keep(
        frame.repartitionByRange(*map(F.expr, order)).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    partition_sizes = partitioned.groupBy("_range").count()
    offsets = partition_sizes.selectExpr(
        "_range", "sum(count) OVER (ORDER BY _range) - count AS _skipped"
    )
    row_number_sql = f"_skipped + row_number() OVER (PARTITION BY _range ORDER BY {', '.join(order)}) AS place"
    return partitioned.join(F.broadcast(offsets), "_range").selectExpr(
        *frame.columns, row_number_sql
    )


def with_offsets(frame: DataFrame, per: str, member: str, weight: str) -> DataFrame:
    """Add ``start``, the exclusive prefix sum of the SQL expression ``weight`` within each group.

    Row order depends only on the values of ``member``, which must be unique within a group. No task sorts more than
    one hash bucket of a large group. ``frame`` is read up to three times, so it should be staged.
    """
    large_group_sizes = frame.groupBy(per).count().where(f"count > {CELL_ROWS}")
    large_groups = stage(
        large_group_sizes.selectExpr(per, f"ceil(count / {CELL_ROWS}) AS _cells")
    )
    with_bucket_offsets = frame.selectExpr("*", "0L AS _cell", "0L AS _skipped")
    if large_groups.rows:
        bucketed = lookup_join(frame, large_groups, per, "left").selectExpr(
            "*", f"pmod(xxhash64({member}), _cells) AS _cell"
        )
        bucket_totals = (
            bucketed.where("_cell IS NOT NULL")
            .groupBy(per, "_cell")
            .agg(F.expr(f"sum({weight}) AS total"))
        )
        offset_sql = (
            f"sum(total) OVER (PARTITION BY {per} ORDER BY _cell) - total AS _skipped"
        )
        with_bucket_offsets = lookup_join(
            bucketed,
            stage(bucket_totals.selectExpr(per, "_cell", offset_sql)),
            [per, "_cell"],
            "left",
        )
    running_total_sql = f"sum({weight}) OVER (PARTITION BY {per}, _cell ORDER BY {member} ROWS UNBOUNDED PRECEDING)"
    return with_bucket_offsets.selectExpr(
        *frame.columns,
        f"coalesce(_skipped, 0) + {running_total_sql} - {weight} AS start",
    )
