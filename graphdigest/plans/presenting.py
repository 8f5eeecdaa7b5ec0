"""Build visualisation tables and text from a stored general summary without recomputing it from the graph."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphdigest.functions.naming import caption_label, caption_name
from graphdigest.graph import StoredGraph
from graphdigest.operators.paths import with_captions
from graphdigest.operators.prose import build_general_text, verbalize_rules
from graphdigest.operators.rules import rule_node_roles, top_rules
from graphdigest.operators.shapes import path_routes, count_routes_per_rule
from graphdigest.operators.views import path_hops, path_node_counts, walked_hops
from graphdigest.runtime.joins import lookup_join
from graphdigest.runtime.staging import create_local_dataframe, stage
from graphdigest.runtime.threads import together
from graphdigest.settings import TextLengths
from graphdigest.sources.datasets import DatasetFolders
from graphdigest.sources.store import Store, overwrite
from graphdigest.sources.tables import Tables

DRAWN_NODES = "drawn_nodes"
DRAWN_EDGES = "drawn_edges"
WALKED_HOPS = "walked_hops"
TEXT = "summary_text"
PRESENTED_TABLES = (DRAWN_NODES, DRAWN_EDGES, WALKED_HOPS, TEXT)

# Key in the root folder's store notes that lists the datasets with no dump.
DATASETS_WITHOUT_DUMP = "datasets_without_dump"

_SUMMARY_TABLES = {"rules", "profiles", "paths"}
_HOP_SCHEMA = (
    "edge_id bigint, source_id bigint, target_id bigint, edge_type string,"
    " source_caption string, target_caption string, walks bigint"
)


class NoSummaryError(FileNotFoundError):
    """Raised when a folder's summary is missing, or is stale because its graph has been replaced."""


def _get_missing_reason(store: Store) -> str | None:
    if not _SUMMARY_TABLES <= store.tables.keys():
        return f"{store.folder.location} holds no summary."
    graph_folder = store.notes.get("graph_folder")
    graph_stamp = store.notes.get("graph_stamp")
    graph = (
        Tables(store.folder.spark, graph_folder) if graph_folder else Tables.of(store)
    )
    if graph_stamp and graph.graph_stamp() != graph_stamp:
        return f"{store.folder.location} holds no summary of the graph that is now in {graph.folder.location}."
    return None


def has_summary(store: Store) -> bool:
    """Return whether the store contains an up-to-date summary of its own graph."""
    return (
        _SUMMARY_TABLES <= store.tables.keys()
        and store.notes.get("graph_stamp") == Tables.of(store).graph_stamp()
    )


def open_summary(spark: SparkSession, folder: str) -> Store:
    """Open the store containing a summary's ``rules``, ``profiles`` and ``paths`` tables, which may be empty."""
    store = Store.open(spark, folder)
    if reason := _get_missing_reason(store):
        raise NoSummaryError(reason)
    return store


def _read_captioned_paths(summary: Store) -> DataFrame:
    """Read the stored paths. For incrementally updated summaries, add captions from the nodes in the same store."""
    paths = summary.read("paths")
    if "path_nodes" in paths.columns:
        return paths
    graph = StoredGraph(paths.sparkSession, summary.folder.location)
    return with_captions(
        stage(paths.selectExpr("*", "CAST(NULL AS array<string>) AS path_nodes")),
        graph.captions_of,
    )


def _build_drawn_nodes(summary: Store, paths: DataFrame) -> DataFrame:
    """Return each node on the paths with its label, name, path count, rule count and profile."""
    rule_counts = rule_node_roles(summary.read("rules")).selectExpr(
        "node_id", "antecedent_rules + consequent_rules AS rules"
    )
    rule_node_profiles = stage(
        rule_counts.join(summary.read("profiles"), "node_id", "left")
    )
    nodes = lookup_join(path_node_counts(paths), rule_node_profiles, "node_id", "left")
    return nodes.withColumns(
        {"label": caption_label("caption"), "name": caption_name("caption")}
    ).selectExpr(
        "node_id",
        "label",
        "name",
        "path_count",
        "coalesce(rules, 0) AS rule_count",
        "display_name",
        "props",
    )


def _build_summary_text(
    summary: Store, paths: DataFrame, lengths: TextLengths
) -> DataFrame:
    """Build the same text as ``general.summary_text`` using only the stored tables."""
    rules = summary.read("rules")
    verbalized_rules = stage(
        verbalize_rules(top_rules(rules), summary.read("profiles").drop("props"))
    )
    route_counts = count_routes_per_rule(
        path_routes(paths), verbalized_rules.where(f"rank <= {lengths.stated_rules}")
    )
    return build_general_text(rules, verbalized_rules.frame, route_counts, lengths)


def _write_presentation(
    summary: Store,
    output: Store,
    lengths: TextLengths,
    **hop_views: Callable[[DataFrame], DataFrame],
) -> Store:
    paths = _read_captioned_paths(summary)
    nodes, text = together(
        paths.sparkSession,
        lambda: _build_drawn_nodes(summary, paths),
        lambda: _build_summary_text(summary, paths, lengths),
    )
    tables = {DRAWN_NODES: nodes, TEXT: text} | {
        name: build_view(paths) for name, build_view in hop_views.items()
    }
    return output.without(*PRESENTED_TABLES).commit(
        **{name: overwrite(df) for name, df in tables.items()}
    )


def present_summary(
    spark: SparkSession, folder: str, output: str, lengths: TextLengths = TextLengths()
) -> Store:
    """Write the visualisation nodes, hops and text for the summary in ``folder`` in a single commit."""
    return _write_presentation(
        open_summary(spark, folder),
        Store.open(spark, output),
        lengths,
        **{DRAWN_EDGES: path_hops},
    )


@dataclass(frozen=True)
class Presentations:
    """A ``status`` report per selected ``dataset``, with a ``reason`` when ``missing``, and the combined hops."""

    report: DataFrame
    hops: DataFrame


def present_datasets(
    spark: SparkSession,
    folder: str,
    output: str,
    datasets: Sequence[str] | None = None,
    lengths: TextLengths = TextLengths(),
) -> Presentations:
    """Write presentation tables for ``datasets`` (default: all in ``folder``), each to a subfolder of ``output``.

    Each dataset gets ``drawn_nodes``, ``walked_hops`` and ``summary_text``, even if it has no rules. A dataset with no
    dump, or a summary older than its graph or catalog, is reported as missing and its presentation tables are dropped.
    """
    summary_folders = DatasetFolders(spark, folder)
    output_folders = DatasetFolders(spark, output)
    datasets_without_dump = Store.open(spark, folder).notes.get(
        DATASETS_WITHOUT_DUMP, []
    )
    names = sorted(
        {*summary_folders.names(), *datasets_without_dump}
        if datasets is None
        else set(datasets)
    )

    def present_dataset(dataset: str) -> tuple[Store, str | None]:
        summary = summary_folders.open(dataset)
        output_store = output_folders.open(dataset)
        if reason := (
            f"{dataset!r} has no dump."
            if dataset in datasets_without_dump
            else _get_missing_reason(summary)
        ):
            return (
                output_store.without(*PRESENTED_TABLES).commit()
                if TEXT in output_store
                else output_store
            ), reason
        return (
            _write_presentation(
                summary, output_store, lengths, **{WALKED_HOPS: walked_hops}
            ),
            None,
        )

    results = together(spark, *(partial(present_dataset, dataset) for dataset in names))
    rows = [
        (i, names[i], "missing" if reason else "presented", reason)
        for i, (_, reason) in enumerate(results)
    ]
    report = create_local_dataframe(
        spark, rows, "graph_no int, dataset string, status string, reason string"
    )
    hops = output_folders.read(
        [store for store, _ in results], [WALKED_HOPS], _HOP_SCHEMA
    )
    dataset_hops = F.broadcast(report.select("graph_no", "dataset")).join(
        hops, "graph_no"
    )
    return Presentations(
        report.drop("graph_no"), dataset_hops.drop("graph_no", "table")
    )
