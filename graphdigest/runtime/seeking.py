"""Key lookups in Parquet files that use predicate pushdown to avoid a full scan.

Parquet stores min/max statistics for every page and row group. If files are sorted by a column and have small
pages, an equality predicate for each lookup value lets Spark's reader skip nearly everything else.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter

from graphdigest.runtime.staging import new_staging_path

# Maximum number of values in a pushed-down filter. More would read a large share of the pages anyway.
MAX_SOUGHT_VALUES = 500

PAGE_ROWS = 512
ROW_GROUP_ROWS = 65_536


def build_sorted_writer(df: DataFrame, *sort_columns: str) -> DataFrameWriter:
    """Return a writer for Parquet files that are each sorted by ``sort_columns``, with small pages and row groups."""
    parquet_options = {
        "parquet.page.row.count.limit": PAGE_ROWS,
        "parquet.block.row.count.limit": ROW_GROUP_ROWS,
    }
    return df.sortWithinPartitions(*sort_columns).write.options(**parquet_options)


def write_sorted_copy(df: DataFrame, *sort_columns: str) -> DataFrame:
    """Write a sorted, range-partitioned copy to the staging folder and read it back for repeated lookups."""
    path = new_staging_path(df.sparkSession, "sorted")
    build_sorted_writer(df.repartitionByRange(*sort_columns), *sort_columns).parquet(
        path
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def equals_any_sql(column: str, values: Sequence[int | str]) -> str:
    """Return SQL that ORs one equality per value. The page index would use only the min and max of an ``IN`` list."""
    if len(values) > 1:
        mid = len(values) // 2
        return f"({equals_any_sql(column, values[:mid])} OR {equals_any_sql(column, values[mid:])})"
    if not values:
        return "false"
    literal = (
        f"CAST(X'{values[0].encode().hex()}' AS string)"
        if isinstance(values[0], str)
        else f"{values[0]}L"
    )
    return f"{column} = {literal}"


def sought(df: DataFrame, keys_df: DataFrame, column: str) -> DataFrame:
    """Filter ``column`` to the values in ``keys_df`` with a predicate that can be pushed down to the scan.

    Return ``df`` unfiltered if there are more than ``MAX_SOUGHT_VALUES`` distinct values.
    """
    values = [
        value
        for (value,) in keys_df.select(column)
        .dropna()
        .distinct()
        .take(MAX_SOUGHT_VALUES + 1)
    ]
    return (
        df
        if len(values) > MAX_SOUGHT_VALUES
        else df.where(equals_any_sql(column, values))
    )
