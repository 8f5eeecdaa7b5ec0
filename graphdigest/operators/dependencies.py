"""Discover unique columns and inclusion dependencies in tables with no declared keys.

Columns are never joined pairwise. All tables are unpivoted into an inverted index from each distinct value to the
columns containing it, and values are then counted per column set. See Kruse, Papenbrock and Naumann, "Scaling Out the
Discovery of Inclusion Dependencies" (2015). Each table is scanned once, and all counts are exact.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from graphdigest.runtime.joins import lookup_join, union_all
from graphdigest.runtime.staging import keep, create_local_dataframe, stage

# Minimum fraction of a column's distinct values that a unique column must contain to count as an inclusion.
MIN_SHARE = 0.9


@dataclass(frozen=True)
class KeyProfile:
    """Key profiling results for a set of tables. Both DataFrames scale with the schema, not the data.

    ``columns`` has ``table_name``, ``column_name``, ``row_count``, ``distinct_values`` and ``is_unique`` for every
    integer and string column. ``inclusions`` pairs a source column with each unique column that includes it.
    """

    columns: DataFrame
    inclusions: DataFrame


def rename_columns_by_position(df: DataFrame) -> DataFrame:
    """Rename the columns to ``c0``, ``c1`` and so on, to avoid quoting and name collisions."""
    return df.toDF(*(f"c{i}" for i in range(len(df.columns))))


def _unpivot_tables(tables: Mapping[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Return a numbered list of the integer and string columns, and their values unpivoted to ``number`` or ``text``."""
    spark = next(iter(tables.values())).sparkSession
    columns = []
    cell_dfs = [
        create_local_dataframe(spark, [], "column_no int, number bigint, text string")
    ]
    for table_name, df in tables.items():
        structs = []
        for i, field in enumerate(df.schema):
            if isinstance(field.dataType, (IntegralType, StringType)):
                alias = f"c{i}"
                number, text = (
                    ("NULL", alias)
                    if isinstance(field.dataType, StringType)
                    else (alias, "NULL")
                )
                structs.append(
                    f"struct({len(columns)} AS column_no, bigint({number}) AS number, string({text}) AS text)"
                )
                columns.append((len(columns), table_name, field.name))
        if structs:
            cell_dfs.append(
                rename_columns_by_position(df).selectExpr(
                    f"inline(array({', '.join(structs)}))"
                )
            )
    return create_local_dataframe(
        spark, columns, "column_no int, table_name string, column_name string"
    ), union_all(*cell_dfs)


def _count_values_by_column_set(cells: DataFrame) -> DataFrame:
    """Count distinct ``values`` and their ``rows`` per column and exact set of containing columns (``holders``).

    Values are aggregated per column first, so ``holders`` has at most one entry per column, even for frequent values.
    """
    value_counts = cells.groupBy("number", "text", "column_no").agg(
        F.expr("count(*) AS rows")
    )
    index = value_counts.groupBy("number", "text").agg(
        F.expr("sort_array(collect_list(struct(column_no, rows))) AS held")
    )
    exploded = index.selectExpr(
        "number IS NULL AND text IS NULL AS is_null",
        "held.column_no holders",
        "inline(held)",
    )
    agg_exprs = F.expr("count(*) AS values"), F.expr("sum(rows) AS rows")
    return keep(exploded.groupBy("is_null", "holders", "column_no").agg(*agg_exprs))


def _strip_prefix(column: str) -> str:
    return f"substring({column}, instr({column}, '_') + 1)"


def profile_keys(
    tables: Mapping[str, DataFrame], min_share: float = MIN_SHARE
) -> KeyProfile:
    """Find unique, non-null columns and the columns with at least ``min_share`` of their distinct values in them.

    Integers are compared regardless of width, and strings must match exactly. Small integers match many keys by
    chance, so ``is_foreign_key`` is true only if the column names match after their first underscore, if any.
    """
    if not tables or not 0 <= min_share <= 1:
        raise ValueError(
            "Finding keys takes at least one table, and a share between 0 and 1."
        )
    column_names, cells = _unpivot_tables(tables)
    set_counts = _count_values_by_column_set(cells)
    totals = set_counts.groupBy("column_no").agg(
        F.expr("sum(rows) AS row_count"),
        F.expr("sum(IF(is_null, 0, values)) AS distinct_values"),
    )
    column_stats = column_names.join(totals, "column_no", "left").fillna(0)
    columns = stage(
        column_stats.selectExpr("*", "row_count = distinct_values AS is_unique")
    )

    cooccurrences = set_counts.where("NOT is_null").selectExpr(
        "*", "column_no AS source_no", "explode(holders) AS target_no"
    )
    overlaps = cooccurrences.where("source_no != target_no").groupBy(
        "source_no", "target_no"
    )
    pairs = overlaps.agg(
        F.expr("sum(values) AS shared_values"), F.expr("sum(rows) AS linked_rows")
    )
    for side, candidates in (
        ("source", columns),
        ("target", columns.where("is_unique")),
    ):
        metadata_exprs = (
            f"column_no {side}_no",
            f"table_name {side}_table",
            f"column_name {side}_column",
        )
        pairs = lookup_join(
            pairs,
            candidates.select(*metadata_exprs, f"distinct_values {side}_values"),
            f"{side}_no",
        )
    inclusions = pairs.where(
        f"shared_values / source_values >= {min_share!r}D"
    ).selectExpr(
        *("source_table", "source_column", "target_table", "target_column"),
        *("source_values", "shared_values", "target_values", "linked_rows"),
        f"{_strip_prefix('source_column')} = {_strip_prefix('target_column')} AS is_foreign_key",
    )
    return KeyProfile(columns.frame.drop("column_no"), keep(inclusions))
