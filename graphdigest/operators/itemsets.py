"""Frequent itemset mining. Itemsets have the columns ``items`` (sorted ascending) and ``freq``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphdigest.operators.adjacency import GRAPH_COLUMN, graph_key, per_graph_value_sql
from graphdigest.runtime.joins import get_parallelism, lookup_join, semi_join, union_all
from graphdigest.runtime.staging import ALL_ROWS, StagedFrame, stage, stage_parts
from graphdigest.settings import DegreeBand

# Maximum basket size for which enumerating every subset is feasible.
MAX_ENUMERATED_ITEMS = 12
COPIES_PER_CHUNK = 100_000

# Above MAX_LONG_BASKETS long baskets, it is cheaper to count pairs first and prune subsets that cannot be frequent.
LONG_BASKET_ITEMS = 7
MAX_LONG_BASKETS = 1_000

# Maximum number of ids to inline in an IN predicate; longer lists use a semi join.
MAX_INLINE_ITEMS = 20_000


def _with_copies(baskets: DataFrame) -> DataFrame:
    """Default the optional ``copies`` column (baskets per row) to 1. Negative values retract baskets."""
    return (
        baskets
        if "copies" in baskets.columns
        else baskets.selectExpr("*", "1L AS copies")
    )


def item_counts(baskets: DataFrame) -> DataFrame:
    """Return each ``item`` with the number of baskets that contain it as ``freq``."""
    basket_items = _with_copies(baskets).selectExpr("*", "explode(items) AS item")
    return basket_items.groupBy(*graph_key(baskets), "item").agg(
        F.expr("sum(copies) AS freq")
    )


def filter_basket_items(baskets: DataFrame, allowed_items: DataFrame) -> DataFrame:
    """Filter each basket to the node ids in the ``item`` column of ``allowed_items``, and drop empty baskets.

    The columns other than ``items`` must uniquely identify a basket.
    """
    key_columns = [column for column in baskets.columns if column != "items"]
    item_rows = (
        allowed_items.selectExpr("item").orderBy("item").take(MAX_INLINE_ITEMS + 1)
    )
    if len(item_rows) <= MAX_INLINE_ITEMS:
        predicate = (
            f"item IN ({', '.join(f'{row.item}L' for row in item_rows)})"
            if item_rows
            else "false"
        )
        return baskets.selectExpr(
            *key_columns, f"filter(items, item -> {predicate}) AS items"
        ).where("size(items) > 0")
    basket_items = semi_join(
        baskets.selectExpr(*key_columns, "explode(items) AS item"),
        allowed_items,
        "item",
    )
    return basket_items.groupBy(*key_columns).agg(
        F.expr("sort_array(collect_list(item)) AS items")
    )


def explode_subsets(frame: DataFrame, items: str = "items") -> DataFrame:
    """Explode a non-empty array into one row per non-empty ``subset``, preserving item order."""
    masks = frame.selectExpr(
        "*", f"explode(sequence(1L, shiftleft(1L, size({items})) - 1)) AS _mask"
    )
    return masks.selectExpr(
        "* EXCEPT (_mask)",
        f"filter({items}, (item, i) -> getbit(_mask, i) = 1) AS subset",
    )


def _candidate_subsets(merged_baskets: DataFrame, min_count_sql: str) -> DataFrame:
    """Return each basket's singletons and every larger ``subset`` whose pairs are all frequent."""
    graph_columns = graph_key(merged_baskets)
    pair_key = [*graph_columns, "low", "high"]
    # The merged baskets are small but expensive to process, so they must not stay in a single partition.
    repartitioned = merged_baskets.repartition(
        get_parallelism(merged_baskets.sparkSession), "items", "copies"
    )
    low_items = repartitioned.selectExpr("*", "posexplode(items) AS (place, low)")
    pairs = low_items.selectExpr(
        "*", "explode(slice(items, place + 2, size(items))) AS high"
    )
    frequent_pairs = (
        pairs.groupBy(*pair_key)
        .agg(F.expr("sum(copies) AS freq"))
        .where(f"freq >= {min_count_sql}")
    )
    pairs_agg = F.expr("collect_list(array(low, high)) AS links")
    basket_pairs = (
        lookup_join(pairs, stage(frequent_pairs), pair_key)
        .groupBy(*graph_columns, "items", "copies")
        .agg(pairs_agg)
    )

    extendable_sql = "filter(found, subset -> forall(subset, held -> array_contains(links, array(held, item))))"
    extended_sql = f"concat(found, transform({extendable_sql}, subset -> array_append(subset, item)))"
    subsets_sql = f"explode(aggregate(items, array(slice(items, 1, 0)), (found, item) -> {extended_sql})) AS subset"
    return union_all(
        merged_baskets.selectExpr(
            *graph_columns,
            "copies",
            "explode(transform(items, item -> array(item))) AS subset",
        ),
        basket_pairs.selectExpr(*graph_columns, "copies", subsets_sql).where(
            "size(subset) > 1"
        ),
    )


def frequent_itemsets(
    baskets: DataFrame,
    min_counts: Sequence[int],
    band: DegreeBand = DegreeBand(),
    counts: DataFrame | None = None,
) -> DataFrame:
    """Return the node itemsets that meet their graph's minimum support count in ``min_counts``.

    Infrequent nodes are removed, identical baskets are merged, and the remaining subsets are counted. If many
    baskets are still long, only subsets whose pairs are all frequent are counted. The number of passes is
    independent of itemset size, and no task receives all the baskets of a hub. ``baskets`` is read twice,
    so it should be staged unless its item ``counts`` are provided.
    """
    graph_columns = graph_key(baskets)
    min_count_sql = per_graph_value_sql(min_counts)
    frequent_items = (item_counts(baskets) if counts is None else counts).where(
        f"freq >= {min_count_sql}"
    )
    pruned_baskets = _with_copies(filter_basket_items(baskets, frequent_items))
    merged_baskets = (
        pruned_baskets.groupBy(*graph_columns, "items")
        .agg(F.expr("sum(copies) AS copies"))
        .where("copies > 0")
    )
    if band.highest >= MAX_ENUMERATED_ITEMS and min_counts:
        return _run_fp_growth_per_graph(_explode_copies(merged_baskets), min_counts)
    all_baskets, long_baskets = stage_parts(
        merged_baskets, ALL_ROWS, f"size(items) >= {LONG_BASKET_ITEMS}"
    )
    subsets = (
        _candidate_subsets(all_baskets.frame, min_count_sql)
        if long_baskets.rows > MAX_LONG_BASKETS
        else explode_subsets(all_baskets.frame)
    )
    subset_counts = subsets.groupBy(*graph_columns, "subset").agg(
        F.expr("sum(copies) AS freq")
    )
    return subset_counts.where(f"freq >= {min_count_sql}").selectExpr(
        *graph_columns, "subset AS items", "freq"
    )


def run_fp_growth(baskets: StagedFrame, min_count: int) -> DataFrame:
    """Mine the frequent itemsets of one graph with FP-growth, which supports any basket length and item type."""
    if max(min_count, 1) > baskets.rows:
        return baskets.frame.selectExpr("items", "0L AS freq").limit(0)
    # Subtract 0.5 so that MLlib's ceiling yields exactly the intended minimum count.
    min_support = (max(min_count, 1) - 0.5) / baskets.rows
    fp_growth = FPGrowth(
        minSupport=min_support,
        numPartitions=get_parallelism(baskets.frame.sparkSession),
    )
    return fp_growth.fit(baskets.frame).freqItemsets.selectExpr(
        "sort_array(items) AS items", "freq"
    )


def _explode_copies(merged_baskets: DataFrame) -> DataFrame:
    """Replicate each basket ``copies`` times, in chunks distributed across partitions."""
    chunks = merged_baskets.selectExpr(
        "*", f"explode(sequence(0L, copies - 1, {COPIES_PER_CHUNK}L)) AS done"
    )
    repartitioned = chunks.repartition(
        get_parallelism(merged_baskets.sparkSession), "items", "done"
    )
    explode_sql = (
        f"explode(sequence(1L, least(copies - done, {COPIES_PER_CHUNK}))) AS copy"
    )
    return repartitioned.selectExpr(*graph_key(merged_baskets), "items", explode_sql)


def _run_fp_growth_per_graph(
    baskets: DataFrame, min_counts: Sequence[int]
) -> DataFrame:
    if not graph_key(baskets):
        return run_fp_growth(stage(baskets), min_counts[0])
    return union_all(
        *(
            run_fp_growth(
                stage(baskets.where(f"{GRAPH_COLUMN} = {graph_id}")), count
            ).withColumn(GRAPH_COLUMN, F.lit(graph_id))
            for graph_id, count in enumerate(min_counts)
        )
    )


def closed_itemsets(itemsets: DataFrame) -> DataFrame:
    """Return the closed itemsets, flagging those with no frequent superset as ``is_maximal``.

    An itemset is closed if no proper superset has the same ``freq``. Support never increases as an
    itemset grows, so it is enough to check supersets with one more item.
    """
    subsets = itemsets.selectExpr(
        "items", "freq", "explode(array_append(items, NULL)) AS left_out"
    ).selectExpr(
        "IF(left_out IS NULL, items, array_remove(items, left_out)) AS items",
        "IF(left_out IS NULL, freq, NULL) AS own",
        "IF(left_out IS NULL, NULL, freq) AS larger",
    )
    frequencies = subsets.groupBy("items").agg(
        F.expr("max(own) AS freq"), F.expr("max(larger) AS larger")
    )
    return frequencies.where("freq > coalesce(larger, 0)").selectExpr(
        "items", "freq", "larger IS NULL AS is_maximal"
    )


def frequent_nodes(baskets: StagedFrame, one_in: int = 500) -> DataFrame:
    """Return each ``node_id`` with support of at least ``1 / one_in``, its exact ``freq`` and the ``basket_count``."""
    frequent_items = item_counts(baskets.frame).where(
        f"freq * {one_in} >= {baskets.rows}"
    )
    return frequent_items.selectExpr(
        "item AS node_id", "freq", f"{baskets.rows}L AS basket_count"
    )
