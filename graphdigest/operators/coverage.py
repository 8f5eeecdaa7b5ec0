"""Mine rules at the exact highest support that meets a node coverage target, however low that support is.

A node's level is the count of the most frequent rule containing it. To cover ``k`` nodes, the required support count
is the ``k``-th highest level, so this is top-k mining. Pair counts give a lower and an upper bound on every level.
The search moves the support threshold between those bounds and mines only the nodes that can still reach it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphdigest.operators.baskets import node_baskets
from graphdigest.operators.itemsets import frequent_itemsets, item_counts
from graphdigest.operators.rules import (
    RULE_COLUMNS,
    RULE_NODES,
    RULE_SCHEMA,
    derive_rules,
)
from graphdigest.runtime.joins import lookup_join
from graphdigest.runtime.staging import StagedFrame, keep, create_local_dataframe, stage
from graphdigest.runtime.threads import together
from graphdigest.settings import MiningSettings

COVERAGE_SCHEMA = (
    "node_count bigint, basket_count bigint, target_nodes bigint, meets_target boolean, mined_at array<bigint>,"
    " min_count bigint, min_support double, rule_node_count bigint"
)


class CoverageSearch(NamedTuple):
    """The selected support, if any meets the target, and the count thresholds at which the baskets were mined."""

    node_count: int
    basket_count: int
    target_nodes: int
    meets_target: bool
    mined_at: list[int]
    min_count: int | None = None
    min_support: float | None = None
    rule_node_count: int = 0


@dataclass(frozen=True)
class Coverage:
    """The search result and the rules at the selected support. ``rules`` is empty if no support meets the target."""

    search: CoverageSearch
    rules: DataFrame

    def search_report(self) -> DataFrame:
        """Return a single-row DataFrame with the fields of ``CoverageSearch``."""
        return create_local_dataframe(
            self.rules.sparkSession, [self.search], COVERAGE_SCHEMA
        )


def _kth_highest(nodes: DataFrame, column: str, k: int) -> tuple[int, int]:
    """Return the ``k``-th highest value of ``column`` and the node count at or above it; zeros if under ``k`` nodes.

    Only distinct values are sorted. They are basket counts, so ``B`` baskets produce ``O(sqrt(B))`` of them.
    """
    histogram = nodes.groupBy(column).count()
    cumulative = histogram.selectExpr(
        column, f"sum(count) OVER (ORDER BY {column} DESC) AS nodes"
    ).where(f"nodes >= {k}")
    return tuple(cumulative.orderBy("nodes").first() or (0, 0))


def _level_bounds(
    baskets: DataFrame, items: StagedFrame, min_confidence: float
) -> DataFrame:
    """Return level bounds ``at_least`` and ``at_most`` for each ``item`` in a pair that occurs in two or more baskets.

    A rule is never more frequent than any pair it contains, which gives the upper bound. A pair is itself a rule if
    its rarer node implies the other with at least ``min_confidence``, which gives the lower bound.
    """
    exploded = baskets.selectExpr("items", "posexplode(items) AS (place, low)")
    pairs = exploded.selectExpr(
        "low", "explode(slice(items, place + 2, size(items))) AS high"
    )
    pairs = (
        pairs.groupBy("low", "high").agg(F.expr("count(*) AS freq")).where("freq > 1")
    )
    for side in ("low", "high"):
        pairs = lookup_join(
            pairs, items.select(f"item AS {side}", f"freq AS {side}_freq"), side
        )
    is_rule = f"freq / least(low_freq, high_freq) >= {min_confidence!r}D"
    by_item = pairs.selectExpr("*", "explode(array(low, high)) AS item").groupBy("item")
    return keep(
        by_item.agg(
            F.expr(f"max(IF({is_rule}, freq, 0)) AS at_least"),
            F.expr("max(freq) AS at_most"),
        )
    )


def mine_baskets_to_coverage(
    baskets: StagedFrame, node_count: int, settings: MiningSettings = MiningSettings()
) -> Coverage:
    """Find the highest integer support count at which the mined rules cover the target fraction of nodes.

    A threshold that misses the target becomes the new exclusive upper bound. Each threshold is at least half the
    upper bound, so the baskets are never mined below half the final count, and are usually mined only once.
    """
    spark = baskets.frame.sparkSession
    target = max(1, math.ceil(settings.coverage * node_count))
    sizes = (node_count, baskets.rows, target)
    items = stage(item_counts(baskets.frame))
    thresholds = []
    bounds = _level_bounds(baskets.frame, items, settings.min_confidence)
    (lower_bound, _), (upper_bound, _) = together(
        spark,
        lambda: _kth_highest(bounds, "at_least", target),
        lambda: _kth_highest(bounds, "at_most", target),
    )
    upper_bound = max(upper_bound, int(items.rows >= target))
    while upper_bound:
        thresholds.append(threshold := max(lower_bound, upper_bound // 2 + 1))
        candidates = (
            bounds.selectExpr("item", "at_most AS freq")
            if threshold > 1
            else items.frame
        )
        itemsets = stage(
            frequent_itemsets(baskets.frame, [threshold], settings.band, candidates)
        )
        rules = derive_rules(itemsets, [baskets.rows], settings.min_confidence)
        rule_nodes = rules.selectExpr("freq", f"explode({RULE_NODES}) AS node_id")
        min_count, covered_count = _kth_highest(
            rule_nodes.groupBy("node_id").agg(F.expr("max(freq) AS level")),
            "level",
            target,
        )
        if min_count:
            search = CoverageSearch(
                *sizes,
                True,
                thresholds,
                min_count,
                min_count / baskets.rows,
                covered_count,
            )
            return Coverage(
                search, rules.where(f"freq >= {min_count}").selectExpr(*RULE_COLUMNS)
            )
        upper_bound = threshold - 1
    return Coverage(
        CoverageSearch(*sizes, False, thresholds),
        create_local_dataframe(spark, [], RULE_SCHEMA),
    )


def mine_to_coverage(
    nodes: DataFrame, edges: DataFrame, settings: MiningSettings = MiningSettings()
) -> Coverage:
    """Mine rules from a graph to meet ``settings.coverage``. The configured support steps are ignored."""
    baskets, node_count = together(
        edges.sparkSession,
        lambda: stage(node_baskets(edges, settings.band)),
        nodes.count,
    )
    return mine_baskets_to_coverage(baskets, node_count, settings)
