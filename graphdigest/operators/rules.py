"""Association rules: generation from frequent itemsets, ranking, pruning and prediction."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphdigest.operators.adjacency import graph_key, per_graph_value_sql
from graphdigest.operators.baskets import label_baskets
from graphdigest.operators.components import with_component_ids
from graphdigest.operators.itemsets import (
    frequent_itemsets,
    run_fp_growth,
    filter_basket_items,
    explode_subsets,
)
from graphdigest.operators.ranking import top_n_per_group
from graphdigest.runtime.joins import many_to_many_join, lookup_join, semi_join
from graphdigest.runtime.staging import StagedFrame, stage
from graphdigest.settings import TOP_RULES, FixedSupport

RULE_COLUMNS = ("antecedent", "consequent", "confidence", "lift", "support")
RULE_SCHEMA = "antecedent array<bigint>, consequent bigint, confidence double, lift double, support double"
RULE_RANK_ORDER = ("-lift", "antecedent", "consequent")
RULE_NODES = "array_append(antecedent, consequent)"


def derive_rules(
    itemsets: StagedFrame, basket_counts: Sequence[int], min_confidence: float
) -> DataFrame:
    """Generate the single-consequent rules that meet ``min_confidence`` from frequent itemsets.

    Each rule has confidence, lift and support, plus the exact counts ``freq`` and ``antecedent_freq``.
    """
    graph_cols = graph_key(itemsets.frame)
    basket_count = per_graph_value_sql(basket_counts)
    candidates = itemsets.frame.selectExpr(
        "*", "explode(items) AS consequent"
    ).selectExpr(
        *graph_cols,
        "freq",
        "consequent",
        "array_remove(items, consequent) AS antecedent",
        "array(consequent) AS alone",
    )
    for items_col, freq_col in (
        ("antecedent", "antecedent_freq"),
        ("alone", "consequent_freq"),
    ):
        candidates = lookup_join(
            candidates,
            itemsets.select(
                *graph_cols, f"items AS {items_col}", f"freq AS {freq_col}"
            ),
            [*graph_cols, items_col],
        )
    return candidates.where(
        f"freq / antecedent_freq >= {min_confidence!r}D"
    ).selectExpr(
        *graph_cols,
        "antecedent",
        "consequent",
        "freq / antecedent_freq AS confidence",
        f"(freq / antecedent_freq) / (consequent_freq / {basket_count}) AS lift",
        f"freq / {basket_count} AS support",
        "freq",
        "antecedent_freq",
    )


def fixed_support_itemsets(
    baskets: StagedFrame, support: FixedSupport = FixedSupport()
) -> DataFrame:
    """Mine frequent itemsets from one graph's baskets at the given minimum support."""
    return frequent_itemsets(baskets.frame, [support.min_count(baskets.rows)])


def fixed_support_rules(
    baskets: StagedFrame, support: FixedSupport = FixedSupport()
) -> DataFrame:
    """Mine rules from one graph's baskets at the given minimum support and confidence."""
    return derive_rules(
        stage(fixed_support_itemsets(baskets, support)),
        [baskets.rows],
        support.min_confidence,
    )


def label_rules(
    nodes: DataFrame,
    edges: DataFrame,
    min_support: float = 0.1,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Mine rules between labels and edge types, which are useful even when no individual node is frequent."""
    baskets = stage(label_baskets(nodes, edges))
    itemsets = stage(run_fp_growth(baskets, math.ceil(min_support * baskets.rows)))
    return derive_rules(itemsets, [baskets.rows], min_confidence)


def top_rules(rules: DataFrame, count: int = TOP_RULES) -> DataFrame:
    """Return the top rules by lift with their ``rank``, breaking ties by ascending node ids."""
    return top_n_per_group(rules, RULE_RANK_ORDER, count)


def rule_node_roles(rules: DataFrame) -> DataFrame:
    """Return the antecedent and consequent rule counts and the ``max_lift`` for each ``node_id``."""
    node_rules = rules.selectExpr(
        "consequent", "lift", f"explode({RULE_NODES}) AS node_id"
    )
    return node_rules.groupBy("node_id").agg(
        F.expr("count_if(node_id != consequent) AS antecedent_rules"),
        F.expr("count_if(node_id = consequent) AS consequent_rules"),
        F.expr("max(lift) AS max_lift"),
    )


def rule_groups(rules: DataFrame) -> DataFrame:
    """Return the rule graph's connected components: ``node_id``, ``group_id``, ``group_size`` and ``rule_count``."""
    rule_edges = rules.selectExpr(
        "explode(antecedent) AS src_id", "consequent AS dst_id"
    )
    members = with_component_ids(rule_node_roles(rules), rule_edges).frame
    groups = members.groupBy("component_id").agg(
        F.expr("sum(consequent_rules) AS rule_count")
    )
    return lookup_join(members, groups, "component_id").selectExpr(
        "node_id",
        "component_id AS group_id",
        "component_size AS group_size",
        "rule_count",
    )


def minimal_rules(rules: StagedFrame) -> DataFrame:
    """Drop rules where a proper subset of the antecedent predicts the consequent with equal or higher confidence."""
    proper_subsets = explode_subsets(rules.frame, "antecedent").where(
        "size(subset) < size(antecedent)"
    )
    subset_rules = rules.select(
        "antecedent AS subset",
        "consequent",
        "freq AS part_hits",
        "antecedent_freq AS part_freq",
    )
    # Cross-multiply to compare confidences exactly. Use decimals because the products can overflow 64 bits.
    redundant = lookup_join(
        proper_subsets, subset_rules, ["subset", "consequent"]
    ).where(
        "CAST(part_hits AS decimal(19)) * antecedent_freq >= CAST(freq AS decimal(19)) * part_freq"
    )
    return rules.frame.join(
        redundant.selectExpr("antecedent", "consequent"),
        ["antecedent", "consequent"],
        "anti",
    )


def strongest_rules_by_node(rules: DataFrame, count: int) -> StagedFrame:
    """Return, for each ``node_id``, the top ``count`` rules by lift that contain it."""
    node_rules = rules.selectExpr("*", f"explode({RULE_NODES}) AS node_id")
    return stage(
        top_n_per_group(node_rules, RULE_RANK_ORDER, count, per=["node_id"]).drop(
            "rank"
        )
    )


def strongest_rules_by_key(
    keyed_nodes: DataFrame, rules: DataFrame, key_col: str, count: int
) -> DataFrame:
    """Rank, for each value of ``key_col``, the top ``count`` rules that contain any of its nodes.

    A key's top rules must be among the top rules of its nodes, so the rest are pruned before the join.
    """
    top_node_rules = strongest_rules_by_node(rules, count)
    candidates = many_to_many_join(
        keyed_nodes.selectExpr(key_col, "node_id"),
        top_node_rules,
        "node_id",
        scatter=False,
    )
    return top_n_per_group(
        candidates.drop("node_id").distinct(), RULE_RANK_ORDER, count, per=[key_col]
    )


def predict_links(baskets: DataFrame, rules: StagedFrame) -> DataFrame:
    """Predict a link from a node to a rule's consequent when its basket has the antecedent but not the consequent.

    Basket subsets are equi-joined to antecedents, so a basket is only paired with rules that it matches.
    """
    filtered_baskets = filter_basket_items(
        baskets, rules.frame.selectExpr(f"explode({RULE_NODES}) AS item").distinct()
    )
    by_antecedent = rules.select(
        "antecedent AS subset", "consequent AS predicted_id", "confidence"
    )
    matches = many_to_many_join(
        explode_subsets(filtered_baskets), by_antecedent, "subset", scatter=False
    )
    return (
        matches.where("NOT array_contains(items, predicted_id)")
        .groupBy("node_id", "predicted_id")
        .agg(F.expr("max(confidence) AS confidence"), F.expr("count(*) AS rule_count"))
    )


def validate_on_holdout(
    baskets: StagedFrame, support: FixedSupport = FixedSupport(), folds: int = 5
) -> DataFrame:
    """Hold out baskets whose ``node_id`` is a multiple of ``folds`` to evaluate rules mined from the rest."""
    is_held_out = f"node_id % {folds} = 0"
    rules = stage(
        fixed_support_rules(stage(baskets.frame.where(f"NOT {is_held_out}")), support)
    )
    train_rules = rules.select(
        "antecedent", "consequent", "confidence", f"sort_array({RULE_NODES}) AS whole"
    )
    rule_itemsets = stage(
        train_rules.frame.selectExpr("explode(array(antecedent, whole)) AS subset")
    )
    test_baskets = filter_basket_items(
        baskets.frame.where(is_held_out),
        rule_itemsets.frame.selectExpr("explode(subset) AS item").distinct(),
    )
    basket_counts = test_baskets.groupBy("items").agg(F.expr("count(*) AS copies"))
    subset_counts = (
        semi_join(explode_subsets(basket_counts), rule_itemsets, "subset")
        .groupBy("subset")
        .agg(F.expr("sum(copies) AS seen"))
    )
    scored = lookup_join(
        train_rules.frame,
        subset_counts.toDF("antecedent", "matches"),
        "antecedent",
        "left",
    )
    return lookup_join(
        scored, subset_counts.toDF("whole", "hits"), "whole", "left"
    ).selectExpr(
        "antecedent",
        "consequent",
        "confidence AS train_confidence",
        "coalesce(matches, 0) AS test_matches",
        "coalesce(hits, 0) AS test_hits",
        "coalesce(hits, 0) / matches AS test_confidence",
    )
