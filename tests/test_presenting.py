"""Tests for rendering stored summaries without the source graph, and for exporting graphs as dumps."""

import json
from collections import Counter

import pytest

from graphdigest import MiningSettings, StoredGraph, Tables
from graphdigest.plans import exporting
from graphdigest.plans.datasets import summarize_datasets
from graphdigest.plans.general import store_mining, store_summary, summary_text
from graphdigest.plans.loading import load_datasets
from graphdigest.plans.presenting import (
    TEXT,
    NoSummaryError,
    present_datasets,
    present_summary,
)
from graphdigest.queries.catalogs import catalog_edge_types, load_catalog
from graphdigest.runtime.files import Folder
from graphdigest.sources.datasets import DatasetFolders
from graphdigest.sources.dump_files import Dump
from tests import worlds
from tests.support import collect_multiset, stated, collect_tuples, write_tables


@pytest.fixture
def cinema_graph(spark, tmp_path):
    # Synthetic text covering the different kinds of line break.
    nodes = [
        *worlds.CINEMA_NODES,
        (2**63 - 1, ["Note"], {"text": 'a\r\nb\x85 "\\\x00', "gone": None}),
    ]
    tables = {"graph_nodes": nodes, "graph_edges": worlds.CINEMA_EDGES}
    return StoredGraph(spark, write_tables(tmp_path / "graph", tables))


def test_summary_is_missing_until_stored_and_invalidated_by_graph_change(
    spark, cinema_graph, tmp_path
):
    def read_stored_rules(settings=MiningSettings()):
        return StoredGraph(
            spark, tmp_path / "graph", settings, results=tmp_path / "summary"
        ).stored("rules")

    store_mining(cinema_graph, tmp_path / "summary")
    with pytest.raises(NoSummaryError):
        present_summary(spark, tmp_path / "summary", tmp_path / "shown")

    store_summary(cinema_graph, tmp_path / "summary")
    assert (
        read_stored_rules() is not None
        and read_stored_rules(MiningSettings(min_confidence=0.9)) is None
    )

    write_tables(tmp_path / "graph", {"graph_edges": worlds.CINEMA_EDGES[1:]})
    assert read_stored_rules() is None
    with pytest.raises(NoSummaryError):
        present_summary(spark, tmp_path / "summary", tmp_path / "shown")


def test_every_element_is_exported_or_reported_as_dangling(on_odd, odd_world):
    def make_record(kind, element_id, props, **fields):
        return {
            "kind": kind,
            "id": element_id,
            **fields,
            "props": {k: v for k, v in props.items() if v is not None},
        }

    expected = {
        ("node", n): make_record("node", n, props, labels=labels)
        for n, labels, props in odd_world["graph_nodes"]
    }
    for n, src, dst, edge_type, props in odd_world["graph_edges"]:
        endpoints_exist = ("node", src) in expected and ("node", dst) in expected
        expected["edge", n] = (
            make_record("edge", n, props, src=src, dst=dst, type=edge_type)
            if endpoints_exist
            else None
        )
    rows = on_odd["export_dataset"]
    assert (
        len(rows) == len(expected)
        and {row[:2]: row[3] and json.loads(row[3]) for row in rows} == expected
    )
    assert (
        Counter(row[2] for row in rows)["dangling"]
        == list(expected.values()).count(None)
        > 0
    )


def test_exported_catalog_round_trips(spark, odd_folder, tmp_path):
    exporting.export_graph(StoredGraph(spark, odd_folder), tmp_path, "odd", "v1.dump")
    for query in (load_catalog, catalog_edge_types):
        assert collect_multiset(query(spark, tmp_path / "odd")) == stated(
            odd_folder, query.__name__
        )


def test_dump_round_trips_and_failed_export_leaves_no_dump(
    spark, cinema_graph, tmp_path, monkeypatch
):
    root = tmp_path / "dumps"
    report = collect_tuples(
        exporting.export_graph(cinema_graph, root, "films", "v1.dump")
    )
    assert all(len(line.splitlines()) == 1 for *_, line in report)
    with pytest.raises(FileExistsError):
        exporting.export_graph(cinema_graph, root, "films", "v1.dump")
    monkeypatch.setattr(exporting, "publish_catalog", None)
    with pytest.raises(TypeError):
        exporting.export_graph(cinema_graph, root, "films", "v2.dump")

    dumps = Tables(spark, root).dumps
    assert dumps.listing() == {"films": [Dump("films", "v1.dump")]}
    assert len(
        collect_multiset(dumps.lines_of(dumps.latest()).select("line_id"))
    ) == len(report)
    assert collect_tuples(load_datasets(dumps, tmp_path / "loaded")) == [
        ("films", "v1.dump", "loaded", 13, 13, 0)
    ]
    loaded = Tables(spark, tmp_path / "loaded/dataset=films")
    assert collect_multiset(loaded.edges) == collect_multiset(cinema_graph.edges)
    assert max(loaded.nodes.collect()).props == {
        "text": max(cinema_graph.nodes.collect()).props["text"]
    }


def test_export_preserves_matching_catalog_and_writes_nothing_on_conflict(
    spark, cinema_graph, tmp_path
):
    (catalog_path := tmp_path / "dumps/films/node_labels.csv").parent.mkdir(
        parents=True
    )
    catalog_path.write_text("label\nFilm\n")
    with pytest.raises(FileExistsError):
        exporting.export_graph(cinema_graph, tmp_path / "dumps", "films", "v1.dump")
    assert list(catalog_path.parent.iterdir()) == [catalog_path]

    catalog_path.write_text(
        "\n".join(
            [
                "label",
                "City",
                "Director",
                "Film",
                "Film",
                "Ghost",
                "Note",
                "Person",
                "Tag",
            ]
        )
    )
    exporting.export_graph(cinema_graph, tmp_path / "dumps", "films", "v1.dump")
    assert collect_multiset(
        load_catalog(spark, catalog_path.parent)
    ) == collect_multiset(cinema_graph.catalog.drop("node_count"))


def test_catalog_is_published_atomically_with_dump(
    spark, cinema_graph, odd_folder, tmp_path, monkeypatch
):
    def fail_on_dump_publish(folder, draft, name):
        if name.endswith(".dump"):
            raise InterruptedError
        original_publish(folder, draft, name)

    exporting.export_graph(StoredGraph(spark, odd_folder), tmp_path, "films", "v1.dump")
    original_publish = Folder.publish
    monkeypatch.setattr(Folder, "publish", fail_on_dump_publish)
    with pytest.raises(InterruptedError):
        exporting.export_graph(cinema_graph, tmp_path, "films", "v2.dump")
    assert collect_multiset(load_catalog(spark, tmp_path / "films")) == stated(
        odd_folder, "load_catalog"
    )
    assert not list(tmp_path.glob("films/scratch-*"))


def test_present_datasets_uses_per_dataset_catalogs_and_reports_missing(
    spark, tmp_path, monkeypatch
):
    def write_input(name, lines):
        (path := tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(lines))

    def present(*args):
        with monkeypatch.context() as patch:
            patch.setattr("graphdigest.operators.mining.mine_baskets", None)
            result = present_datasets(
                spark, tmp_path / "summaries", tmp_path / "shown", *args
            )
        return {row[0]: row[1] for row in collect_tuples(result.report)}, set(
            collect_tuples(result.hops[["dataset", "source_caption"]])
        )

    for name in ("own", "no catalog"):
        write_input(f"{name}/v1.dump", worlds.make_clique_lines(3))
    write_input("own/node_labels.csv", ["label", "Film"])
    write_input("lonely/v1.dump", [worlds.node_line(1)])
    write_input("void/notes.txt", [])
    source = Tables(spark, tmp_path / "in").dumps
    output_folders = DatasetFolders(spark, tmp_path / "shown")
    summarize_datasets(source, tmp_path / "summaries")

    statuses, captions = present()
    assert statuses == {
        "own": "presented",
        "no catalog": "presented",
        "lonely": "presented",
        "void": "missing",
    }
    prefixes = {"own": "Person:", "no catalog": "Person:Member "}
    assert captions == {
        (dataset, f"{prefix}{n}")
        for dataset, prefix in prefixes.items()
        for n in range(3)
    }
    assert "no association rules" in output_folders.open("lonely").read(TEXT).first()[0]
    graph = StoredGraph(
        spark, DatasetFolders(spark, tmp_path / "summaries").location("no catalog")
    )
    assert graph.stored("rules") and collect_tuples(
        output_folders.open("no catalog").read(TEXT)
    ) == collect_tuples(summary_text(graph))

    write_input("own/node_labels.csv", ["label", "Film", "Person"])
    summarize_datasets(source, tmp_path / "summaries")
    load_datasets(source, tmp_path / "summaries", ["no catalog"])
    statuses, captions = present(["own", "no catalog", "unheard of"])
    assert statuses == {
        "own": "presented",
        "no catalog": "missing",
        "unheard of": "missing",
    }
    assert (
        captions == {("own", "Person:Unknown")}
        and not output_folders.open("no catalog").tables
    )
