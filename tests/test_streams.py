"""Tests that streaming results match batch results regardless of arrival order, batching and restarts."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from graphdigest import Store, StoredGraph, Tables
from graphdigest.plans import loading, serving
from graphdigest.plans.registration import stored_interests
from graphdigest.settings import MiningSettings
from graphdigest.sources.store import append
from graphdigest.streaming import dumps, edges, interests
from graphdigest.streaming.batches import run_available_now, into_store
from graphdigest.streaming.requests import answer_requests
from tests.support import stated, collect_tuples, write_table
from tests.worlds import edge_line, make_edge_rows, node_line

# Each stream's input table and result reader, keyed by the name of the SQL query that defines its final result.
STREAMS = {
    "serve_summary_requests": (
        "summary_requests",
        lambda store: store.read(serving.REPORTS),
    ),
    "stream_dump_ingest": ("dump_lines", dumps.snapshot_status),
    "stream_rule_refresh": ("graph_edges", edges.published_rules),
    "stream_baskets": ("graph_edges", edges.stored_baskets),
    "stream_interest_validation": ("interest_events", interests.stored_answers),
    "stream_interest_profiles": ("interest_events", stored_interests),
    "stream_interest_trends": ("interest_events", interests.stored_trends),
}


def deliver(spark, folder, table, batches, job) -> Store:
    """Write one input file per batch, restarting the stream for each, and return the output store."""
    for batch_id, rows in enumerate(batches):
        write_table(
            folder / "in" / f"{table}.parquet" / f"{batch_id}.parquet", table, rows
        )
        run_available_now(
            job(Tables(spark, folder / "in").stream(table), str(folder / "out"))
        )
    return Store.open(spark, folder / "out")


@pytest.fixture(scope="module")
def finished(spark, odd_world, odd_folder, tmp_path_factory):
    """Feed each stream the edge-case rows in three randomly ordered batches and yield futures for the output stores."""
    graph = StoredGraph(spark, odd_folder)
    jobs = {
        "serve_summary_requests": partial(answer_requests, graph, graph.tables.events),
        "stream_dump_ingest": dumps.ingest_dumps,
        "stream_rule_refresh": partial(edges.refresh_rules, graph.nodes),
        "stream_baskets": edges.track_baskets,
        "stream_interest_validation": partial(interests.answer_interests, graph),
        "stream_interest_profiles": partial(interests.track_profiles, graph),
        "stream_interest_trends": partial(interests.count_trends, graph),
    }
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = {}
        for name, (table, _) in STREAMS.items():
            rows = Random(1).sample(odd_world[table], len(odd_world[table]))
            batches = [rows[start::3] for start in range(3)]
            futures[name] = pool.submit(
                deliver,
                spark,
                tmp_path_factory.mktemp(name),
                table,
                batches,
                jobs[name],
            )
        yield futures


def test_late_arriving_lines_update_earlier_validation_results(spark, tmp_path):
    def make_row(line_id, text):
        return line_id, "one", "a.dump", text

    batches = [
        [
            make_row(5, node_line(1, ["Late"])),
            make_row(6, edge_line(7, 1, 1)),
            make_row(8, edge_line(8, 1, 2)),
        ],
        [
            make_row(1, node_line(1, ["First"])),
            make_row(2, edge_line(7, 1, 404)),
            make_row(9, node_line(2)),
        ],
    ]
    store = deliver(spark, tmp_path, "dump_lines", batches, dumps.ingest_dumps)
    assert dict(
        collect_tuples(store.read(dumps.NODES).select("node_id", "labels"))
    ) == {1: ("First",), 2: ("Person",)}
    assert collect_tuples(store.read(dumps.EDGES).select("edge_id")) == [(8,)]
    rejected = dict(
        collect_tuples(store.read(loading.QUARANTINE).select("line_id", "reason"))
    )
    assert rejected == {2: "dangling", 5: "duplicate", 6: "duplicate"}
    pending = collect_tuples(
        store.read(dumps.PENDING_LINES).select("line_id", "about_edge", "about_id")
    )
    assert sorted(pending) == [(2, False, 1), (2, False, 404), (2, True, 7)]


def test_rule_refresh_includes_late_arriving_hubs(spark, tmp_path):
    def make_hub_edges(src_ids, *hubs):
        return make_edge_rows([(src_id, hub) for src_id in src_ids for hub in hubs])

    job = partial(
        edges.refresh_rules,
        spark.range(200),
        settings=MiningSettings(start_support=0.1, max_steps=0),
    )
    batches = [
        make_hub_edges(range(100), -1, -2),
        make_hub_edges(range(100, 102), -3, -4),
        make_hub_edges(range(102, 112), -3, -4),
    ]
    rules = edges.published_rules(deliver(spark, tmp_path, "graph_edges", batches, job))
    expected_support = {-1: 100 / 112, -2: 100 / 112, -3: 12 / 112, -4: 12 / 112}
    assert (
        dict(collect_tuples(rules.select("consequent", "support"))) == expected_support
    )


@pytest.mark.parametrize(
    "committed", [False, True], ids=["before its commit", "after its commit"]
)
def test_interrupted_batch_is_committed_exactly_once(spark, tmp_path, committed):
    def commit_batch(batch, store):
        store.commit(seen=append(batch.select("edge_id")))

    def fail_batch(batch, store):
        if committed:
            commit_batch(batch, store)
        raise InterruptedError

    write_table(
        tmp_path / "graph_edges.parquet",
        "graph_edges",
        make_edge_rows([(1, 2), (2, 3)]),
    )
    source = Tables(spark, tmp_path).stream("graph_edges")
    output = str(tmp_path / "out")
    with pytest.raises(StreamingQueryException):
        run_available_now(into_store(source, output, fail_batch))
    run_available_now(into_store(source, output, commit_batch))
    assert sorted(collect_tuples(Store.open(spark, output).read("seen"))) == [
        (0,),
        (1,),
    ]


def test_event_deduplication_uses_rocksdb_state_store(finished):
    state_dir = Path(
        finished["stream_interest_validation"].result().folder / "_progress/state"
    )
    assert any(state_dir.rglob("*.changelog")) and not any(state_dir.rglob("*.delta"))
