"""Range-partitioning helpers for computing over a global ordering without shuffling all rows to one task.

The ordering is split into one range per shuffle partition. Window functions run within each range, and only
one row per range is ever collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def range_count(spark: SparkSession) -> int:
    """Return the number of ranges, which is the session's shuffle partition count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_range_bounds(docs: DataFrame, n_ranges: int | None = None) -> list[int]:
    """Split non-null ``doc_id`` values into similarly sized ranges and return their sorted, inclusive upper bounds."""
    ids = (
        docs.select("doc_id")
        .dropna()
        .repartitionByRange(n_ranges or range_count(docs.sparkSession), "doc_id")
    )
    partitioned_ids = ids.withColumn("part", F.spark_partition_id())
    return sorted(
        bound
        for _, bound in partitioned_ids.groupBy("part").agg(F.max("doc_id")).collect()
    )


def id_range(doc_id: Column, upper_bounds: Sequence[int]) -> Column:
    """Return an id's range index by binary search over the bounds from ``compute_range_bounds``. Null maps to 0."""
    bounds = F.expr(
        f"CAST(array({', '.join(f'{bound}L' for bound in upper_bounds)}) AS array<bigint>)"
    )
    strides = F.lit([1 << bit for bit in range(len(upper_bounds).bit_length(), -1, -1)])

    def advance(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(bounds, index + stride - 1) < doc_id, index + stride
        ).otherwise(index)

    return F.aggregate(strides, F.lit(0), advance)


def sum_before(
    value: Column | str,
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
) -> Column:
    """Return the running sum of ``value`` within each window partition, excluding the current row."""
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value).over(window), F.lit(0))


def compute_range_offsets(df: DataFrame, value: Column | str) -> DataFrame:
    """Return a broadcast lookup of each range's ``part`` and ``part_start``, the sum of ``value`` in earlier ranges."""
    totals = df.groupBy("part").agg(F.sum(value).alias("total"))
    return F.broadcast(
        totals.select("part", sum_before("total", ["part"]).alias("part_start"))
    )
