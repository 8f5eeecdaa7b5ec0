"""Publish a graph and its catalog as a new dataset dump, in the format that the loading jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from graphdigest.functions.records import IDENTITY_FIELDS, format_record, parse_record
from graphdigest.graph import StoredGraph
from graphdigest.operators.catalog import (
    LABEL_HEADER,
    declared_labels,
    declared_properties,
    discover_edge_types,
)
from graphdigest.operators.components import find_missing_endpoints
from graphdigest.runtime.files import ScratchFolder, escape_glob
from graphdigest.runtime.joins import lookup_join, union_all
from graphdigest.sources.catalog_files import (
    build_edge_catalog_files,
    build_node_catalog_files,
    find_user_catalog_file,
    publish_catalog,
)
from graphdigest.sources.dump_files import DUMP_SUFFIX
from graphdigest.sources.store import Store
from graphdigest.sources.tables import CATALOG, Tables


def _catalog_files(graph: StoredGraph) -> dict[str, DataFrame]:
    """Return the lines of the graph's catalog files without headers, deriving them if needed."""
    tables = graph.tables
    if "edge_types" in tables:
        files = {"edge_types": tables["edge_types"].where("line_no > 1")}
    else:
        files = build_edge_catalog_files(discover_edge_types(graph.nodes, graph.edges))
    if CATALOG in tables.store or "node_labels" not in tables:
        return files | build_node_catalog_files(graph.catalog)
    labels = tables["node_labels"].where(f"label != '{LABEL_HEADER}'")
    return files | {
        "node_labels": labels,
        "node_types": tables["node_types"].where("line_no > 1"),
    }


def _missing_catalog_files(graph: StoredGraph, target: Tables) -> dict[str, DataFrame]:
    """Return the catalog files with no user-provided version. Raise if user-provided files differ from the graph's."""

    def parse_catalogs(lines: dict[str, DataFrame]) -> DataFrame:
        labels = declared_labels(lines["node_labels"], lines["node_types"])
        return union_all(labels, declared_properties(lines["edge_types"], "edge_type"))

    files = _catalog_files(graph)
    if user_files := {
        kind: target[kind]
        for kind in files
        if find_user_catalog_file(target.folder, kind)
    }:
        renumbered_files = {
            kind: lines.withColumn("line_no", lines.line_no + 2)
            for kind, lines in files.items()
        }
        combined = parse_catalogs(renumbered_files).union(
            parse_catalogs(renumbered_files | user_files)
        )
        if not combined.groupBy(*combined.columns).count().where("count = 1").isEmpty():
            raise FileExistsError(
                f"{target.folder.location} has its own catalog files, which are not the graph's."
            )
    return {kind: lines for kind, lines in files.items() if kind not in user_files}


def _flag_dangling_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    missing = find_missing_endpoints(edges, nodes)
    for endpoint in ("src", "dst"):
        edges = lookup_join(
            edges,
            missing.select(f"node_id AS {endpoint}_id", f"true AS lacks_{endpoint}"),
            f"{endpoint}_id",
            "left",
        )
    return edges.selectExpr("*", "coalesce(lacks_src, lacks_dst, false) AS is_dangling")


def export_graph(
    graph: StoredGraph, root: str, dataset: str, file_name: str
) -> DataFrame:
    """Write the new dump ``root/dataset/file_name`` and the dataset's catalog files.

    The dump is a folder of text files so that executors can write it in parallel. It is renamed into place only when
    complete, and no other dump is modified. The result has ``kind``, ``element_id``, ``status`` and ``line_text`` for
    each line read back (``written``) and for each edge skipped because of a missing endpoint (``dangling``).

    User-provided catalog files are preserved if they match the graph's catalog. Otherwise nothing is written.
    """
    if not file_name.endswith(DUMP_SUFFIX) or any(
        name[:1] in "._" or "/" in name for name in (dataset, file_name)
    ):
        raise ValueError(
            f"The loading jobs would not find a dump {file_name!r} in a dataset {dataset!r}."
        )
    store = Store.open(graph.spark, f"{root}/{dataset}")
    if store.folder.exists(file_name):
        raise FileExistsError(
            f"{store.folder / file_name} exists, and a dump is never replaced."
        )
    files = _missing_catalog_files(graph, Tables.of(store))

    edges = _flag_dangling_edges(graph.edges, graph.nodes)
    edge_line = format_record(
        "edge", "edge_id AS id", "src_id AS src", "dst_id AS dst", "edge_type AS type"
    )
    node_lines = graph.nodes.select(
        format_record("node", "node_id AS id", "labels").alias("line_text")
    )
    with ScratchFolder(graph.spark, store.folder.location) as scratch:
        node_lines.union(edges.where("NOT is_dangling").select(edge_line)).write.text(
            scratch / "lines"
        )
        publish_catalog(store, files, file_name)
        store.folder.publish(f"{scratch.name}/lines", file_name)

    written_lines = graph.spark.read.text(
        f"{root}/{escape_glob(f'{dataset}/{file_name}')}"
    ).toDF("line_text")
    return union_all(
        written_lines.withColumn(
            "record", parse_record("line_text", IDENTITY_FIELDS)
        ).selectExpr(
            "record.kind", "record.id AS element_id", "'written' AS status", "line_text"
        ),
        edges.where("is_dangling").selectExpr(
            "'edge' AS kind", "edge_id AS element_id", "'dangling' AS status"
        ),
    )
