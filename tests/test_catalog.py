"""Tests for catalog files and the display names and captions derived from them."""

import csv

import pytest

from graphdigest import Graph, StoredGraph, Tables
from graphdigest.operators.catalog import declared_properties
from graphdigest.operators.nodes import describe_nodes, display_names
from graphdigest.plans.catalogs import (
    export_edge_catalog,
    export_node_catalog,
    store_catalog,
)
from tests import worlds
from tests.support import collect_multiset, frame, collect_tuples, write_tables


def test_display_names_and_captions_use_different_fallbacks(cinema):
    names = dict(collect_tuples(display_names(cinema.nodes, cinema.naming)))
    captions = dict(collect_tuples(cinema.captions.frame))
    assert {node: (names[node], captions[node]) for node in (2, 5, 6, 9, 11, 12)} == {
        2: ("O'Bo", "Person:O'Bo"),
        5: (None, "Person:Unknown"),
        6: ("Dawn: Part 1", "Film:Dawn: Part 1"),
        9: ("Eve", "Director:Eve"),
        11: ("Unknown", "Ghost:11"),
        12: ("Unknown", None),
    }


def test_csv_files_are_read_by_position_and_in_line_order(spark, tmp_path):
    csv_dir = tmp_path / "files"
    graph_dir = tmp_path / "graph"
    csv_dir.mkdir()
    (csv_dir / "node_labels.csv").write_text(
        "label,count\nFilm,2\nlabel\nPerson,5\n City\nFilm\n"
    )
    (csv_dir / "films_node_types.csv").write_text(
        'Person,"[header]"\nPerson,"[hair,\n name]"\nFilm,"[id, title]"\nFilm,[id]\n'
    )
    (csv_dir / "films_edge_types.csv").write_text(
        'a,b,c,d\nIN,x,y,[old]\nIN,x,y,"[since,\t""by""]"\n,,,[]\nNEAR,,,\n'
    )
    write_tables(
        graph_dir,
        {"graph_nodes": worlds.CINEMA_NODES, "graph_edges": worlds.CINEMA_EDGES},
    )

    store_catalog(Tables(spark, csv_dir), graph_dir)

    assert sorted(
        collect_tuples(StoredGraph(spark, graph_dir).catalog), key=lambda row: row[1]
    ) == [
        ("Film", 0, ("id", "title"), "title"),
        ("Person", 1, ("hair", "name"), "name"),
        (" City", 2, (), None),
    ]
    edge_types = declared_properties(Tables(spark, csv_dir)["edge_types"], "edge_type")
    assert dict(collect_tuples(edge_types)) == {"IN": ("since", '"by"'), "NEAR": ()}


def test_discovered_catalogs_round_trip_through_csv(spark, odd_folder, tmp_path):
    tables = Tables(spark, odd_folder)
    labels = export_node_catalog(tables.nodes, tmp_path)
    edge_types = export_edge_catalog(tables.nodes, tables.edges, tmp_path)

    exported_tables = Tables(spark, tmp_path)
    assert collect_multiset(
        store_catalog(exported_tables, tmp_path).read("catalog")
    ) == collect_multiset(labels.drop("node_count"))
    edge_properties = declared_properties(exported_tables["edge_types"], "edge_type")
    assert collect_multiset(edge_properties) == collect_multiset(
        edge_types.select("edge_type", "properties")
    )
    with next(tmp_path.glob("catalog=*/edge_types.csv")).open() as file:
        assert next(csv.reader(file)) == [
            "edge_type",
            "source_label",
            "target_label",
            "property_list",
        ]


def test_export_can_be_rerun_and_warns_about_unrepresentable_names(
    spark, cinema, tmp_path
):
    export_node_catalog(cinema.nodes, tmp_path)
    updated_nodes = frame(
        spark,
        [(1, ["New"], {"a,b": "1", "title": "T"}), (2, ["label"], {})],
        "graph_nodes",
    )
    with pytest.warns(UserWarning, match="'New.a,b', 'label'"):
        export_node_catalog(updated_nodes, tmp_path)
    catalog = store_catalog(Tables(spark, tmp_path), tmp_path).read("catalog")
    assert collect_tuples(catalog.select("label", "default_property")) == [
        ("New", "title")
    ]


def test_large_catalog_produces_same_names_as_small_catalog(spark, odd_folder):
    base_graph = StoredGraph(spark, odd_folder)
    unused_labels = spark.range(10_001).selectExpr(
        "'Kind ' || id AS label", "int(id - 20000) AS pos", "'x' default_property"
    )
    padded_graph = Graph(
        base_graph.nodes,
        base_graph.edges,
        unused_labels.unionByName(base_graph.catalog.drop("properties")),
    )
    assert collect_multiset(padded_graph.captions.frame) == collect_multiset(
        base_graph.captions.frame
    )
    assert collect_multiset(padded_graph.names) == collect_multiset(base_graph.names)
    assert collect_multiset(
        display_names(padded_graph.nodes, padded_graph.naming)
    ) == collect_multiset(display_names(base_graph.nodes, base_graph.naming))


def test_export_does_not_overwrite_conflicting_catalog_file(cinema, tmp_path):
    (tmp_path / "node_labels.csv").write_text("label\nMine\n")
    with pytest.raises(FileExistsError):
        export_node_catalog(cinema.nodes, tmp_path)
    assert (tmp_path / "node_labels.csv").read_text() == "label\nMine\n"


def test_single_and_multi_graph_captions_match_without_catalog(spark, odd_folder):
    tables = Tables(spark, odd_folder)
    graph = Graph(tables.nodes, tables.edges)
    descriptions = describe_nodes(tables.nodes.selectExpr("*", "0 AS graph_no"), {})
    assert collect_multiset(
        descriptions.select("node_id", "caption")
    ) == collect_multiset(graph.captions.frame)
    assert collect_multiset(
        descriptions.select("node_id", "display_name")
    ) == collect_multiset(display_names(graph.nodes, graph.naming))
