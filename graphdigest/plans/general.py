"""Build the general summary of a graph: association rules, the paths between rule nodes, and summary text."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphdigest.graph import Graph
from graphdigest.operators.coverage import mine_to_coverage
from graphdigest.operators.nodes import node_kinds, nodes_with_ids
from graphdigest.operators.paths import with_captions
from graphdigest.operators.prompts import build_prompts
from graphdigest.operators.prose import build_general_text, verbalize_rules
from graphdigest.operators.rules import top_rules
from graphdigest.operators.samples import first_connecting_paths
from graphdigest.operators.shapes import rule_evidence
from graphdigest.operators.supernodes import LEVELS, coarsen_graph
from graphdigest.operators.views import connecting_edges
from graphdigest.plans.presenting import PRESENTED_TABLES
from graphdigest.runtime.staging import keep, stage
from graphdigest.runtime.threads import together
from graphdigest.settings import TextLengths
from graphdigest.sources.store import Store, overwrite
from graphdigest.sources.tables import EDGES, NODES, reset_graph

COARSENED_TABLES = MEMBERS, SUPERNODES, SUPEREDGES = (
    "supernode_members",
    "supernodes",
    "superedges",
)

# All tables written by the mining, summary and presentation jobs. A new run replaces them all.
RESULT_TABLES = (
    "search",
    "itemsets",
    "rules",
    "profiles",
    "paths",
    *PRESENTED_TABLES,
    *COARSENED_TABLES,
)

# Output tables of the exact support search. They can grow with the graph, so no summary is built on them.
COVERAGE_SEARCH = "coverage_search"
COVERAGE_RULES = "coverage_rules"

log = logging.getLogger(__name__)


def _write_mining(graph: Graph, store: Store) -> Store:
    profiles, mining = graph.profiles, graph.mining
    log.info(
        "Mined with support %s and confidence %s.",
        mining.search.min_support,
        mining.search.min_confidence,
    )
    return store.noting(**graph.origin()).writing(
        search=overwrite(mining.search_report()),
        itemsets=overwrite(mining.itemsets),
        rules=overwrite(mining.rules),
        profiles=overwrite(profiles),
    )


def store_mining(graph: Graph, output: str) -> Store:
    """Replace the results in ``output`` with ``search`` (the thresholds), ``itemsets``, ``rules`` and ``profiles``."""
    return _write_mining(
        graph, Store.open(graph.spark, output).without(*RESULT_TABLES)
    ).commit()


def store_summary(graph: Graph, output: str) -> Store:
    """Write the same tables as ``store_mining`` plus the summary's ``paths``, in one commit."""
    store = Store.open(graph.spark, output).without(*RESULT_TABLES)
    paths_store, mining_store = together(
        graph.spark,
        lambda: store.writing(paths=overwrite(graph.paths)),
        lambda: _write_mining(graph, store),
    )
    return mining_store.having(paths_store.tables).commit()


def store_coverage(graph: Graph, output: str) -> Store:
    """Store the exact highest support that meets the coverage target (or that none does) and the resulting rules."""
    coverage = mine_to_coverage(graph.nodes, graph.edges, graph.settings)
    search = coverage.search
    log.info("Highest support that meets the target: %s.", search.min_support or "none")
    search_cols = {
        name: F.lit(getattr(search, name)).cast("long")
        for name in ("min_count", "rule_node_count")
    }
    tables = {
        COVERAGE_SEARCH: coverage.search_report(),
        COVERAGE_RULES: coverage.rules.withColumns(search_cols),
    }
    return Store.open(graph.spark, output).commit(
        **{name: overwrite(df) for name, df in tables.items()}
    )


def coarsen_summary(graph: Graph, output: str, levels: int = LEVELS) -> Store:
    """Store the summary as supernodes and weighted superedges at each level of detail, without enumerating paths."""
    coarsened = coarsen_graph(
        node_kinds(graph.nodes),
        connecting_edges(graph.edges.drop("props"), graph.rule_nodes),
        levels,
    )
    writes = map(overwrite, (coarsened.members, coarsened.groups, coarsened.links))
    return Store.open(graph.spark, output).commit(**dict(zip(COARSENED_TABLES, writes)))


def export_subgraph(graph: Graph, output: str) -> Store:
    """Store the summary's edges and nodes as a standalone graph that any job accepts as input."""
    edges = connecting_edges(graph.edges, graph.rule_nodes)
    store = reset_graph(Store.open(graph.spark, output)).writing(
        **{EDGES: overwrite(edges)}
    )
    endpoints = store.read(EDGES).selectExpr(
        "explode(array(src_id, dst_id)) AS node_id"
    )
    return store.commit(**{NODES: overwrite(nodes_with_ids(graph.nodes, endpoints))})


def named_top_rules(graph: Graph) -> DataFrame:
    """Return the top-ranked rules, each with its node names and a descriptive sentence."""
    names = graph.profiles.drop("props")
    return verbalize_rules(top_rules(graph.rules), names)


def summary_prompt(graph: Graph) -> DataFrame:
    """Return a single LLM prompt for describing the general summary."""
    profiles = graph.profiles
    sample = stage(first_connecting_paths(graph.spokes, graph.rule_nodes))
    paths = with_captions(sample, graph.captions_of)
    return build_prompts(top_rules(graph.rules), profiles, paths)


def summary_text(graph: Graph, lengths: TextLengths = TextLengths()) -> DataFrame:
    """Return one row with a few paragraphs describing the mined associations and their supporting paths."""
    ranked_rules = graph.while_preparing(
        lambda: stage(top_rules(graph.rules)), "naming"
    )
    named_rules, evidence = together(
        graph.spark,
        lambda: keep(verbalize_rules(ranked_rules.frame, graph.profiles.drop("props"))),
        lambda: rule_evidence(
            graph.edges, ranked_rules.where(f"rank <= {lengths.stated_rules}")
        ),
    )
    return build_general_text(graph.rules, named_rules, evidence, lengths)
