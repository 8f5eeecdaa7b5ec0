"""Personalised summaries for a request log, based on each user's interests as of the request time."""

from __future__ import annotations

from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from graphdigest.graph import StoredGraph
from graphdigest.operators.nodes import with_label_and_name
from graphdigest.operators.prompts import TextGenerator
from graphdigest.operators.requests import (
    HAS_KNOWN_MODE,
    WANTS_TEXT,
    SeededRequests,
    distinct_requests,
    has_mode,
)
from graphdigest.operators.views import request_hops, request_nodes
from graphdigest.plans import writing
from graphdigest.plans.personalized import (
    paths_within_summary,
    request_paths,
    request_prompts,
    request_texts,
    sample_paths,
    seed_requests,
)
from graphdigest.plans.serving import REPORTS, serve_requests
from graphdigest.runtime.staging import new_staging_path
from graphdigest.settings import Mode
from graphdigest.sources.store import Store


def _load_graph_and_requests(
    spark: SparkSession, folder: str, condition: str, *property_names: str
) -> tuple[StoredGraph, SeededRequests]:
    """Resolve seed nodes for the requests matching ``condition`` while the named graph properties are computed."""
    graph = StoredGraph(spark, folder)

    def build_seeded_requests() -> SeededRequests:
        return seed_requests(
            graph,
            graph.tables.events,
            distinct_requests(graph.tables.requests).where(condition),
        )

    return graph, graph.while_preparing(build_seeded_requests, *property_names)


def strict_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return all edges incident to the seed nodes of each strict request."""
    return request_paths(
        *_load_graph_and_requests(spark, folder, has_mode(Mode.STRICT), "captions")
    )


def loose_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return all one- and two-hop paths from the seed nodes of each loose request."""
    return request_paths(
        *_load_graph_and_requests(spark, folder, has_mode(Mode.LOOSE), "captions")
    )


def association_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return all short paths among the seed nodes and rule nodes for each association request."""
    return request_paths(
        *_load_graph_and_requests(
            spark, folder, has_mode(Mode.ASSOCIATION), "spokes", "captions"
        )
    )


def personalized_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the summary paths for every request according to its mode, without storing them."""
    return request_paths(
        *_load_graph_and_requests(spark, folder, HAS_KNOWN_MODE, "spokes", "captions")
    )


def association_anchors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the nodes that each association summary connects: the request's seeds and all rule nodes."""
    graph, requests = _load_graph_and_requests(
        spark, folder, has_mode(Mode.ASSOCIATION), "rule_nodes"
    )
    return requests.anchors(graph.rule_nodes)


def serve_summary_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the summary of every request, and report its status and size."""
    graph = StoredGraph(spark, folder)
    store = Store.open(spark, new_staging_path(spark, "requests"))
    serve = partial(
        serve_requests, graph, graph.tables.events, graph.tables.requests, store
    )
    return graph.while_preparing(serve, "spokes").read(REPORTS)


def personalized_view_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the nodes of each request's summary with their labels and names, for visualisation."""
    graph, requests = _load_graph_and_requests(
        spark, folder, HAS_KNOWN_MODE, "rule_nodes", "captions"
    )
    nodes = with_label_and_name(
        request_nodes(graph.edges, requests, graph.rule_nodes),
        graph.captions,
        isolate=False,
    )
    return nodes.selectExpr("request_id", "node_id", "label", "name", "is_seed")


def personalized_view_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hops of each request's summary with their traversal counts, for visualisation."""
    graph, requests = _load_graph_and_requests(
        spark, folder, HAS_KNOWN_MODE, "rule_nodes"
    )
    return request_hops(graph.edges, requests, graph.rule_nodes)


def personalize_within_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate strict and loose requests against the general summary only, to show where interests overlap it."""
    return paths_within_summary(
        *_load_graph_and_requests(
            spark, folder, has_mode(Mode.STRICT, Mode.LOOSE), "rule_nodes"
        )
    ).drop("user_id")


def path_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 50 paths of each request's summary as evidence for its text."""
    return sample_paths(
        *_load_graph_and_requests(spark, folder, HAS_KNOWN_MODE, "rule_nodes")
    )


def personalized_context(spark: SparkSession, folder: str) -> DataFrame:
    """Build a prompt for each request that asks for text output."""
    return request_prompts(
        *_load_graph_and_requests(spark, folder, WANTS_TEXT, "rule_nodes")
    )


def personalized_text(spark: SparkSession, folder: str) -> DataFrame:
    """Generate a short summary text for each request that asks for one."""
    return request_texts(
        *_load_graph_and_requests(spark, folder, WANTS_TEXT, "rule_nodes")
    )


def _dry_run_generator(prompt: str) -> str:
    """Stub a language model: return the prompt's SHA-256 digest, and raise for about one in eight prompts."""
    digest = sha256(prompt.encode()).hexdigest()
    if digest[0] in "01":
        raise RuntimeError(f"The stand-in writer refuses the prompt {digest}.")
    return digest


def write_summary_texts(
    spark: SparkSession, folder: str, generator: TextGenerator = _dry_run_generator
) -> DataFrame:
    """Generate text for the general summary and for each request that asks for it. Defaults to a dry run."""
    prompts = writing.summary_prompts(
        *_load_graph_and_requests(spark, folder, WANTS_TEXT, "rule_nodes")
    )
    return writing.write_summary_texts(
        prompts, generator, new_staging_path(spark, "texts")
    )
