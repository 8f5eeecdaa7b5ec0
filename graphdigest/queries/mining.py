"""Reports on baskets, frequent itemsets and association rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphdigest.graph import StoredGraph
from graphdigest.operators import itemsets, rules
from graphdigest.operators.baskets import node_baskets, sample_baskets
from graphdigest.operators.ranking import top_n_per_group
from graphdigest.operators.rules import (
    RULE_COLUMNS,
    fixed_support_itemsets,
    fixed_support_rules,
)
from graphdigest.plans.general import COVERAGE_RULES, store_coverage, store_mining
from graphdigest.runtime.staging import StagedFrame, new_staging_path, keep, stage
from graphdigest.settings import FixedSupport, MiningSettings
from graphdigest.sources.tables import Tables

RAREST_ITEMSETS_LIMIT = 100
PREVIEW_BASKETS = 200_000
PREVIEW_SUPPORT = FixedSupport(min_baskets=1, one_in=500)


def baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Build a basket from the neighbourhood of each node with 2 to 9 neighbours."""
    return node_baskets(Tables(spark, folder).edges)


def _staged_baskets(spark: SparkSession, folder: str) -> StagedFrame:
    return stage(baskets(spark, folder))


def approx_frequent_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find the nodes that occur frequently in baskets. Only these nodes can appear in rules."""
    return itemsets.frequent_nodes(_staged_baskets(spark, folder)).withColumnRenamed(
        "freq", "approx_count"
    )


def frequent_itemsets(
    spark: SparkSession, folder: str, support: FixedSupport = FixedSupport()
) -> DataFrame:
    """Mine all frequent itemsets of nodes at a fixed minimum support."""
    return fixed_support_itemsets(_staged_baskets(spark, folder), support)


def closed_itemsets(
    spark: SparkSession, folder: str, support: FixedSupport = FixedSupport()
) -> DataFrame:
    """Return the closed frequent itemsets, and flag the maximal ones."""
    return itemsets.closed_itemsets(frequent_itemsets(spark, folder, support))


def association_rules(
    spark: SparkSession, folder: str, support: FixedSupport = FixedSupport()
) -> DataFrame:
    """Mine rules at fixed support and confidence thresholds, skipping the support search."""
    return fixed_support_rules(_staged_baskets(spark, folder), support).selectExpr(
        *RULE_COLUMNS
    )


def minimal_rules(
    spark: SparkSession, folder: str, support: FixedSupport = FixedSupport()
) -> DataFrame:
    """Prune rules made redundant by a simpler rule, to avoid repetition in summaries."""
    mined_rules = stage(fixed_support_rules(_staged_baskets(spark, folder), support))
    return rules.minimal_rules(mined_rules).selectExpr(*RULE_COLUMNS)


def sampled_rules(
    spark: SparkSession, folder: str, sample_size: int = PREVIEW_BASKETS
) -> DataFrame:
    """Preview the rules of a very large graph from a uniform sample of its baskets."""
    sample = sample_baskets(_staged_baskets(spark, folder), sample_size)
    return fixed_support_rules(sample, PREVIEW_SUPPORT).selectExpr(
        "antecedent", "consequent", "confidence", "support"
    )


def validate_rules_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Mine rules from 80% of the baskets and validate them on the held-out 20%."""
    return rules.validate_on_holdout(_staged_baskets(spark, folder))


def label_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Mine rules over labels and edge types, for graphs too large to cover with node-level rules."""
    tables = Tables(spark, folder)
    return rules.label_rules(tables.nodes, tables.edges).selectExpr(*RULE_COLUMNS)


def mine_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Mine and store the rules at the highest support at which they cover 2% of all nodes."""
    return store_mining(
        StoredGraph(spark, folder), new_staging_path(spark, "mining")
    ).read("rules")


def mine_to_coverage(
    spark: SparkSession, folder: str, settings: MiningSettings = MiningSettings()
) -> DataFrame:
    """Mine rules at the exact highest support that covers 2% of all nodes, even beyond the search's step limit."""
    return store_coverage(
        StoredGraph(spark, folder, settings), new_staging_path(spark, "mining")
    ).read(COVERAGE_RULES)


def support_search(spark: SparkSession, folder: str) -> DataFrame:
    """Report the minimum support selected by the search, and whether it met the coverage target."""
    return StoredGraph(spark, folder).mining.search_report()


def rule_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rules and rule nodes at every support threshold that the search can reach."""
    return StoredGraph(spark, folder).mining.coverage_by_step()


def top_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 50 mined rules by lift."""
    return rules.top_rules(StoredGraph(spark, folder).rules)


def rarest_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 least frequent itemsets that meet the tuned minimum support."""
    return top_n_per_group(
        StoredGraph(spark, folder).mining.itemsets,
        ["freq", "items"],
        RAREST_ITEMSETS_LIMIT,
    )


def rule_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the nodes that appear in the mined rules, with their roles."""
    return rules.rule_node_roles(StoredGraph(spark, folder).rules)


def node_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the display name and cleaned properties of each rule node."""
    return StoredGraph(spark, folder).profiles


def rule_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the rule nodes into connected components, linking nodes that share a rule."""
    return rules.rule_groups(keep(StoredGraph(spark, folder).rules))


def predict_missing_links(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the mined rules to the baskets to predict each node's missing neighbours."""
    mining = StoredGraph(spark, folder).mining
    return rules.predict_links(mining.baskets, stage(mining.rules))
