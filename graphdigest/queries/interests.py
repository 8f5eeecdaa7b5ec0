"""Reports on user-entered interests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphdigest.graph import StoredGraph
from graphdigest.operators import recommendations, sizes
from graphdigest.operators.interests import (
    current_seeds,
    get_active_interests,
    build_interest_profiles,
    look_up_interests,
)
from graphdigest.operators.lottery import sample_loose_paths
from graphdigest.operators.paths import with_captions
from graphdigest.operators.rules import strongest_rules_by_key
from graphdigest.operators.spelling import suggest_spellings
from graphdigest.plans import registration
from graphdigest.plans.indexing import build_index
from graphdigest.runtime.staging import StagedFrame, new_staging_path, keep, stage
from graphdigest.settings import SAMPLE_PATHS
from graphdigest.sources.graph_index import GraphIndex
from graphdigest.sources.store import Store

RULES_PER_USER = 5


def _stage_seeds(graph: StoredGraph, *property_names: str) -> StagedFrame:
    return graph.while_preparing(
        lambda: stage(current_seeds(graph.tables.events, graph.names)), *property_names
    )


def index_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Index the graph for point lookups, and return the lookup result for every name using only the index."""
    build_index(
        StoredGraph(spark, folder), index_path := new_staging_path(spark, "index")
    )
    return GraphIndex.open(spark, index_path).names()


def interest_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the matching node count and canonical name of each entered interest."""
    graph = StoredGraph(spark, folder)
    lookup_results = look_up_interests(graph.tables.events, graph.name_index)
    return lookup_results.selectExpr(
        "event_id", "user_id", "node_count", "actual_name", "is_valid"
    ).distinct()


def interest_spelling_hints(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a canonical name for each interest that is unmatched because of a single typo."""
    graph = StoredGraph(spark, folder)
    return suggest_spellings(graph.tables.events, graph.name_index)


def register_interests(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and store all interests, and return each user's active interests by label, with canonical names."""
    graph = StoredGraph(spark, folder)
    store = Store.open(spark, new_staging_path(spark, "interests"))
    store = registration.register_interests(graph, graph.tables.events, store)
    return build_interest_profiles(registration.stored_interests(store))


def interest_seeds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the seed nodes for personalised summaries: the nodes that match each user's active interests."""
    graph = StoredGraph(spark, folder)
    return current_seeds(graph.tables.events, graph.names)


def recommend_interests(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend five new interests per user, holding out every fifth user's latest interest for validation."""
    graph = StoredGraph(spark, folder)
    active_interests = keep(get_active_interests(graph.tables.events, graph.name_index))
    return recommendations.recommend_interests(
        recommendations.hold_out_latest(active_interests)
    )


def user_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five mined rules that involve each user's interests."""
    graph = StoredGraph(spark, folder)
    top_user_rules = strongest_rules_by_key(
        _stage_seeds(graph, "rule_nodes").frame, graph.rules, "user_id", RULES_PER_USER
    )
    return top_user_rules.selectExpr(
        "user_id", "rank", "antecedent", "consequent", "lift"
    )


def summary_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Count the paths that each user's summary would contain in each mode, before it is requested."""
    graph = StoredGraph(spark, folder)
    seeds = _stage_seeds(graph, "rule_nodes")
    return sizes.summary_sizes(
        graph.edges, graph.tables.events, seeds, graph.rule_nodes
    )


def representative_paths(
    spark: SparkSession, folder: str, sample_size: int = SAMPLE_PATHS, seed: int = 0
) -> DataFrame:
    """Uniformly sample the paths of each user's loose summary, even when there are too many to enumerate."""
    graph = StoredGraph(spark, folder)
    return with_captions(
        stage(sample_loose_paths(graph.edges, _stage_seeds(graph), sample_size, seed)),
        graph.captions_of,
    )


def approx_loose_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct node count of each user's loose summary."""
    graph = StoredGraph(spark, folder)
    return sizes.estimate_loose_reach(graph.edges, _stage_seeds(graph))
