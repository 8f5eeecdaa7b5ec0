"""Indexed queries match full-graph queries while scanning only the relevant neighborhood. All names are fictional."""

import pytest

from graphdigest import Graph, GraphIndex, Mode, Store, StoredGraph
from graphdigest.plans import indexing, serving
from graphdigest.plans.indexing import (
    build_index,
    indexed_summary,
    look_up_events,
    look_up_name,
)
from graphdigest.plans.personalized import summarize_interests
from graphdigest.sources import graph_index
from graphdigest.sources.graph_index import IndexNotFoundError
from graphdigest.streaming.requests import answer_requests
from tests import worlds
from tests.events import recorded
from tests.support import collect_multiset, stated, collect_tuples, write_tables

PERSON_COUNT = 300_000
CINEMA_TABLES = {"graph_nodes": worlds.CINEMA_NODES, "graph_edges": worlds.CINEMA_EDGES}


@pytest.fixture(scope="module")
def odd_index(strained, odd_folder, tmp_path_factory):
    build_index(
        StoredGraph(strained, odd_folder), folder := tmp_path_factory.mktemp("index")
    )
    return GraphIndex.open(strained.newSession(), folder)


@pytest.fixture(scope="module")
def large(spark, tmp_path_factory):
    """Build an indexed graph where each person has two KNOWS edges and a third of them link to one LIVES_IN hub."""
    folder = tmp_path_factory.mktemp("large")
    people = spark.range(PERSON_COUNT)
    nodes = people.selectExpr(
        "id AS node_id",
        "array('Person') AS labels",
        "map('name', 'Person ' || id) AS props",
    )
    knows_edges = people.selectExpr(
        "id edge_id",
        "id src_id",
        f"(id * 7 + 1) % {PERSON_COUNT} dst_id",
        "'KNOWS' edge_type",
    )
    edges = knows_edges.union(
        people.where("id % 3 = 0").selectExpr("-1 - id", "id", "-1", "'LIVES_IN'")
    )
    nodes.write.parquet(str(folder / "graph_nodes.parquet"))
    edges.write.parquet(str(folder / "graph_edges.parquet"))
    build_index(StoredGraph(spark, folder), folder)
    return folder


@pytest.mark.parametrize("mode", [Mode.STRICT, Mode.LOOSE])
def test_indexed_summary_matches_unindexed_summary(spark, odd_folder, odd_index, mode):
    interests = {
        "Person": ["ada", "O'BO", "星影 🎬", "", "a\\b\n", "${env:HOME}", None],
        "City": ["town 10"],
        "No": ["x"],
    }
    expected = collect_multiset(
        summarize_interests(StoredGraph(spark, odd_folder), interests, mode)
    )
    assert (
        expected
        and collect_multiset(indexed_summary(odd_index, interests, mode)) == expected
    )
    assert indexed_summary(odd_index, {}, mode).isEmpty()


@pytest.mark.parametrize("most_sought", [2, 500], ids=["joined", "sought"])
def test_indexed_name_lookup_matches_reference(
    odd_folder, odd_index, monkeypatch, most_sought
):
    monkeypatch.setattr(graph_index, "MAX_SOUGHT_VALUES", most_sought)
    lookup_df = look_up_events(
        odd_index, StoredGraph(odd_index.store.folder.spark, odd_folder).tables.events
    )
    result_df = lookup_df.select(
        "event_id", "user_id", "node_count", "actual_name", "is_valid"
    ).distinct()
    assert collect_multiset(result_df) == stated(odd_folder, "interest_lookup")


def test_name_lookup_reads_one_page_on_hit_and_no_row_groups_on_miss(
    spark, large, tmp_path
):
    index = GraphIndex.open(spark, large)
    with recorded(spark, tmp_path) as hit_metrics:
        assert collect_tuples(look_up_name(index, "Person", "PERSON 12345")) == [
            (1, "Person 12345", True, 3, PERSON_COUNT // 3 + 4)
        ]
    with recorded(spark, tmp_path) as miss_metrics:
        assert collect_tuples(look_up_name(index, "Person", "Person 12345 ")) == [
            (0, None, False, 0, 0)
        ]
    assert 0 < sum(hit_metrics.rows_per_task("FileScan")) < PERSON_COUNT / 200
    assert sum(miss_metrics.rows_per_task("FileScan")) == 0


@pytest.mark.parametrize(("mode", "paths"), [(Mode.STRICT, 2), (Mode.LOOSE, 5)])
def test_small_request_scans_under_five_percent_of_edges(
    spark, large, tmp_path, mode, paths
):
    with recorded(spark, tmp_path) as metrics:
        assert (
            len(
                summarize_interests(
                    StoredGraph(spark, large), {"Person": ["person 1000"]}, mode
                ).collect()
            )
            == paths
        )
    assert 0 < sum(metrics.rows_per_task("FileScan")) < PERSON_COUNT / 20


def test_small_micro_batch_scans_under_five_percent_of_edges(spark, large, tmp_path):
    users = (i * 7919 % 50_000 for i in range(50_000))
    events = [
        (event_id, user, worlds.START, "add", "Person", "person 1000")
        for event_id, user in enumerate(users)
    ]
    requests = [
        (n, 7, worlds.START, mode, None) for n, mode in enumerate(["Strict", "Loose"])
    ]
    graph = StoredGraph(
        spark,
        write_tables(large, {"interest_events": events, "summary_requests": requests}),
    )
    graph.prepare("naming")
    writer = answer_requests(
        graph,
        graph.tables.events,
        graph.tables.stream("summary_requests"),
        str(tmp_path / "out"),
    )
    with recorded(spark, tmp_path) as metrics:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        metrics.streams.add(str(query.runId))
    assert Store.open(spark, tmp_path / "out").read(serving.PATHS).count() == 7
    assert 0 < sum(metrics.rows_per_task("FileScan")) < PERSON_COUNT / 20


def test_hub_hops_are_split_across_files(spark, large):
    hops = GraphIndex.open(spark, large).hops_from(spark.range(-1, 0).toDF("node_id"))
    rows_per_file = [
        count
        for _, count in collect_tuples(
            hops.selectExpr("input_file_name() AS file").groupBy("file").count()
        )
    ]
    assert sum(rows_per_file) == PERSON_COUNT // 3 and len(rows_per_file) > 1


def test_indexing_shuffles_and_joins_each_hop_only_twice(shuffling, tmp_path):
    nodes = shuffling.range(100).selectExpr(
        "id AS node_id", "array('Person') labels", "map('name', string(id)) props"
    )
    # Half of all edges point to node 0, and there are no self-loops.
    edge_exprs = (
        "id AS edge_id",
        "1 + id % 49 AS src_id",
        "id % 2 * (50 + id % 50) AS dst_id",
        "'KNOWS' AS edge_type",
    )
    graph = Graph(nodes, shuffling.range(20_000).selectExpr(*edge_exprs)).prepare(
        "naming"
    )
    hop_count = 40_000
    with recorded(shuffling, tmp_path) as metrics:
        hops = build_index(graph, tmp_path / "index").store.read(graph_index.HOPS)
    captions_match = "node_caption = 'Person:' || node_id AND neighbor_caption = 'Person:' || neighbor_id"
    assert hops.count() == hops.where(captions_match).distinct().count() == hop_count
    assert 2 * hop_count <= metrics.shuffled_rows < 2.1 * hop_count
    assert sum(metrics.rows_per_task("Join", "Inner")) == 2 * hop_count
    assert max(metrics.received_rows) < hop_count / 4


@pytest.mark.parametrize("exact", [True, False], ids=["exact", "with others"])
def test_large_batch_shuffles_only_requested_hops(shuffling, large, tmp_path, exact):
    index = GraphIndex.open(shuffling, large)
    start_nodes = shuffling.range(0, PERSON_COUNT, 100).toDF("node_id")
    with recorded(shuffling, tmp_path) as metrics:
        actual = collect_multiset(
            index.hops_from(start_nodes)
            if exact
            else index.hops_from(start_nodes, exact=False)
        )
    expected = collect_multiset(
        index.store.read(graph_index.HOPS)
        .where("node_id % 100 = 0")
        .drop("neighbor_degree")
    )
    assert (
        expected
        and {hop: count for hop, count in actual.items() if exact or hop in expected}
        == expected
    )
    assert 0 < metrics.shuffled_rows < PERSON_COUNT / 10


def test_incomplete_or_stale_index_is_treated_as_missing(spark, tmp_path, monkeypatch):
    def open_graph():
        return StoredGraph(spark, tmp_path / "graph", results=tmp_path / "index")

    def assert_index_missing():
        assert open_graph().index is None
        with pytest.raises(IndexNotFoundError):
            GraphIndex.open(spark, tmp_path / "index")

    write_tables(tmp_path / "graph", CINEMA_TABLES)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(indexing, "_answers", None)
        build_index(open_graph(), tmp_path / "index")
    assert_index_missing()

    for updated_tables in (
        {"graph_edges": worlds.CINEMA_EDGES[1:]},
        {"node_labels": [(2, "Film")], "node_types": []},
    ):
        build_index(open_graph(), tmp_path / "index")
        assert open_graph().index is not None
        write_tables(tmp_path / "graph", updated_tables)
        assert_index_missing()
