"""Queries that build and report on the general summary of a graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphdigest.functions.properties import sorted_properties
from graphdigest.graph import StoredGraph
from graphdigest.operators import shapes
from graphdigest.operators.centrality import page_rank
from graphdigest.operators.nodes import node_captions, with_label_and_name
from graphdigest.operators.paths import connecting_paths
from graphdigest.operators.prompts import format_rule_lines
from graphdigest.operators.rules import top_rules
from graphdigest.operators.supernodes import LEVELS
from graphdigest.operators.views import connecting_nodes, connecting_size, path_hops
from graphdigest.plans.general import (
    SUPEREDGES,
    export_subgraph,
    coarsen_summary,
    named_top_rules,
    store_summary,
    summary_prompt,
    summary_text,
)
from graphdigest.plans.presenting import DRAWN_NODES, present_summary
from graphdigest.runtime.staging import new_staging_path, stage
from graphdigest.sources.tables import EDGES


def general_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return all one- and two-hop paths that connect the nodes of the mined rules."""
    return store_summary(
        StoredGraph(spark, folder), new_staging_path(spark, "summary")
    ).read("paths")


def present_stored_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Store the summary, render a visualisation and text from the stored data only, and return the rendered nodes."""
    store_summary(
        StoredGraph(spark, folder), summary_path := new_staging_path(spark, "summary")
    )
    return present_summary(
        spark, summary_path, new_staging_path(spark, "presentation")
    ).read(DRAWN_NODES)


def summary_size(spark: SparkSession, folder: str) -> DataFrame:
    """Count the paths, nodes and edges of the summary without materialising it, to decide how to render it."""
    graph = StoredGraph(spark, folder)
    return connecting_size(graph.edges, graph.rule_nodes)


def summary_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the summary's nodes with their labels and names, for visualisation."""
    graph = StoredGraph(spark, folder).prepare("rule_nodes", "naming")
    path_nodes = connecting_nodes(graph.edges, graph.rule_nodes)
    return with_label_and_name(path_nodes, node_captions(graph.nodes, graph.naming))


def summary_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hops of every summary path, for visualisation."""
    graph = StoredGraph(spark, folder)
    return path_hops(
        graph.stored("paths") or connecting_paths(graph.spokes, graph.rule_nodes)
    )


def summary_subgraph(spark: SparkSession, folder: str) -> DataFrame:
    """Store the summary as a standalone property graph, and return its edges."""
    store = export_subgraph(
        StoredGraph(spark, folder), new_staging_path(spark, "subgraph")
    )
    return store.read(EDGES).withColumn("props", sorted_properties())


def summary_supernodes(
    spark: SparkSession, folder: str, levels: int = LEVELS
) -> DataFrame:
    """Merge similar summary nodes into supernodes at several levels of detail, and return superedges with counts."""
    return coarsen_summary(
        StoredGraph(spark, folder), new_staging_path(spark, "supernodes"), levels
    ).read(SUPEREDGES)


def summary_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Count the summary's paths by their sequence of labels and edge types."""
    graph = StoredGraph(spark, folder)
    return shapes.path_patterns(graph.nodes, graph.edges, graph.rule_nodes)


def summary_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much of the graph the mining input and the summary cover, per node type."""
    graph = StoredGraph(spark, folder)
    return shapes.summary_coverage(graph.nodes, graph.edges, graph.mining)


def summary_node_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Score the summary's nodes by PageRank, to choose which to render when the summary is too large."""
    graph = StoredGraph(spark, folder)
    return page_rank(graph.edges, graph.rule_nodes)


def rule_node_links(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the summary into a small weighted graph with one edge per connected pair of rule nodes."""
    graph = StoredGraph(spark, folder)
    return shapes.anchor_links(graph.edges, graph.rule_nodes)


def rule_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Return the path patterns that connect the antecedent to the consequent of each top rule."""
    graph = StoredGraph(spark, folder)
    return shapes.rule_evidence(graph.edges, stage(top_rules(graph.rules)))


def rule_text(spark: SparkSession, folder: str) -> DataFrame:
    """Format the top rules as prompt lines."""
    return format_rule_lines(top_rules(StoredGraph(spark, folder).rules))


def rule_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Format each top rule as a sentence that uses node names instead of ids."""
    named_rules = named_top_rules(StoredGraph(spark, folder))
    return named_rules.selectExpr(
        "rank", "antecedent_names", "consequent_name", "confidence", "lift", "sentence"
    )


def summary_context(spark: SparkSession, folder: str) -> DataFrame:
    """Build the prompt for the summary text: top rules, node profiles, sample paths and instructions."""
    return summary_prompt(StoredGraph(spark, folder))


def general_summary_text(spark: SparkSession, folder: str) -> DataFrame:
    """Write two to four paragraphs on the mined associations, their strength and the paths behind them."""
    return summary_text(StoredGraph(spark, folder))
