"""Tests that bound the rows scanned, staged and shuffled across all steps of a job."""

from functools import partial

import pyarrow.parquet as pq
import pytest

from graphdigest import Graph, Mode, Store
from graphdigest.operators.interests import current_seeds
from graphdigest.plans.personalized import (
    request_paths,
    build_single_request,
    summarize_interests,
)
from graphdigest.plans.registration import register_interests
from graphdigest.queries import find_queries
from graphdigest.streaming import dumps, edges, interests
from graphdigest.streaming.batches import run_available_now
from tests.events import recorded

EVENT_EXPRS = (
    "id AS event_id",
    "id AS user_id",
    "timestamp_seconds(id) AS event_time",
    "'add' AS action",
    "'Person' label",
)


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("general_summary", 2),
        ("serve_summary_requests", 4),
        ("path_sample", 3),
        ("personalized_text", 2),
    ],
)
def test_edges_are_scanned_once_per_hop(spark, data_dir, tmp_path, name, scans):
    with recorded(spark, tmp_path) as metrics:
        find_queries()[name](spark, str(data_dir / "sf0.001")).write.format(
            "noop"
        ).mode("overwrite").save()
    edge_count = pq.read_metadata(data_dir / "sf0.001/graph_edges.parquet").num_rows
    assert (
        edge_count
        <= sum(metrics.rows_per_task("FileScan", "src_id"))
        <= scans * edge_count
    )
    assert not any(
        metrics.rows_per_task(operator)
        for operator in ("Cartesian", "NestedLoop", "Python")
    )


def test_single_strict_request_does_not_materialize_all_nodes(spark, cinema, tmp_path):
    unrelated_nodes = spark.range(100, 5_100).selectExpr(
        "id AS node_id", "array('Person') labels", "map('name', 'X') props"
    )
    graph = Graph(cinema.nodes.union(unrelated_nodes), cinema.edges, cinema.catalog)
    with recorded(spark, tmp_path) as metrics:
        assert (
            len(summarize_interests(graph, {"Person": ["Cy"]}, Mode.STRICT).collect())
            == 2
        )
    assert (
        0 < sum(metrics.rows_per_task("Scan ExistingRDD")) + metrics.shuffled_rows < 100
    )


def test_join_on_hot_name_key_is_distributed_across_tasks(spark, tmp_path):
    events = spark.range(400).selectExpr(*EVENT_EXPRS, "'Ada' AS typed_name")
    names = spark.range(0, 20_000, numPartitions=1).selectExpr(
        "id AS node_id", "'Person' label", "'ada' name_key"
    )
    with recorded(spark, tmp_path) as metrics:
        assert (
            current_seeds(events.checkpoint(), names.checkpoint()).count()
            == 400 * 20_000
        )
    assert 0 < max(metrics.rows_per_task("Join", "Inner")) < 400 * 20_000 / 3


def test_stream_builds_general_summary_once(spark, cinema, tmp_path):
    graph = Graph(cinema.nodes, cinema.edges, cinema.catalog)
    summary_request = build_single_request(graph, {}, Mode.ASSOCIATION)
    join_row_counts = []
    for _ in range(2):
        with recorded(spark, tmp_path) as metrics:
            assert (
                request_paths(graph, summary_request, keep_general=True).count() == 82
            )
        join_row_counts.append(sum(metrics.rows_per_task("Join", "ends_at_anchor")))
    assert join_row_counts == [82, 0]


# Column expressions that generate synthetic input rows from `id`, keyed by stream.
ROWS = {
    "dumps": (
        "id AS line_id",
        "'d' AS dataset",
        "'a.dump' AS file_name",
        "to_json(('node' AS kind, id)) AS line_text",
    ),
    "edges": ("id DIV 2 AS src_id", "-1 - id AS dst_id"),
    "events": (*EVENT_EXPRS, "'Cy' AS typed_name"),
}


@pytest.mark.parametrize("job", ["dumps", "baskets", "rules", "profiles", "trends"])
def test_small_batch_shuffle_is_bounded_regardless_of_store_size(
    spark, cinema, tmp_path, monkeypatch, job
):
    def apply_as_batch(rows, output, apply, mode=None):
        apply(rows, Store.open(spark, output))

    for module in (dumps, edges, interests):
        monkeypatch.setattr(module, "into_store", apply_as_batch)
    stream_name, run_job = {
        "dumps": ("dumps", dumps.ingest_dumps),
        "baskets": ("edges", edges.track_baskets),
        "rules": ("edges", partial(edges.refresh_rules, cinema.nodes)),
        "profiles": ("events", partial(interests.track_profiles, cinema)),
        "trends": ("events", partial(interests.count_trends, cinema)),
    }[job]

    def process_batch(start_id, end_id):
        run_job(
            spark.range(start_id, end_id).selectExpr(*ROWS[stream_name]),
            str(tmp_path / "out"),
        )

    process_batch(0, 6_000)
    process_batch(6_000, 12_000)
    with recorded(spark, tmp_path) as metrics:
        process_batch(11_998, 12_002)
    assert 0 < metrics.shuffled_rows < 300


@pytest.mark.parametrize("job", ["dumps", "profiles"])
def test_small_batch_scans_only_a_fraction_of_stored_rows(spark, cinema, tmp_path, job):
    stream_name, apply_batch = (
        ("dumps", dumps._ingest_batch)
        if job == "dumps"
        else ("events", partial(register_interests, cinema))
    )
    apply_batch(
        spark.range(100_000).selectExpr(*ROWS[stream_name]),
        Store.open(spark, tmp_path / "out"),
    )
    with recorded(spark, tmp_path) as metrics:
        apply_batch(
            spark.range(49_998, 50_002).selectExpr(*ROWS[stream_name]),
            Store.open(spark, tmp_path / "out"),
        )
    assert 0 < sum(metrics.rows_per_task("FileScan")) < 100_000 / 10


def test_late_arriving_node_scans_only_matching_dangling_edges(spark, tmp_path):
    edge_expr = "to_json(('edge' AS kind, id, id AS src, id AS dst, 'KNOWS' AS type)) AS line_text"
    dumps._ingest_batch(
        spark.range(100_000).selectExpr(*ROWS["dumps"][:-1], edge_expr),
        Store.open(spark, tmp_path / "out"),
    )
    late_nodes = spark.range(50_000, 50_002).selectExpr(
        "id + 100000 AS line_id", *ROWS["dumps"][1:]
    )
    with recorded(spark, tmp_path) as metrics:
        dumps._ingest_batch(late_nodes, Store.open(spark, tmp_path / "out"))
    assert 0 < sum(metrics.rows_per_task("FileScan")) < 100_000 / 10
    assert dumps.snapshot_status(Store.open(spark, tmp_path / "out")).first()[2:5] == (
        2,
        2,
        99_998,
    )


def test_incremental_rule_refresh_scans_few_stored_baskets(spark, tmp_path):
    input_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")

    def append_edges_and_build_writer(source_nodes, *hubs):
        batch_df = source_nodes.selectExpr(
            "id AS src_id", f"explode(CAST(array{hubs} AS array<bigint>)) AS dst_id"
        )
        batch_df.write.mode("append").parquet(input_dir)
        return edges.refresh_rules(
            spark.range(10),
            spark.readStream.schema(batch_df.schema).parquet(input_dir),
            output_dir,
        )

    run_available_now(append_edges_and_build_writer(spark.range(100_000), -1, -2))
    with recorded(spark, tmp_path) as metrics:
        query = (
            append_edges_and_build_writer(spark.range(99_998, 100_002), -1, -3)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        metrics.streams.add(str(query.runId))

    assert 0 < sum(metrics.rows_per_task("FileScan")) < 100_000 / 20
    confidences = {
        rule.consequent: rule.confidence
        for rule in edges.published_rules(Store.open(spark, output_dir)).collect()
    }
    assert confidences == {-1: 1.0, -2: 100_000 / 100_002}


def test_baskets_resume_from_state_store_with_bounded_hub_state(spark, tmp_path):
    input_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")

    def process_batch(batch_df):
        batch_df.write.mode("append").parquet(input_dir)
        writer = edges.track_baskets(
            spark.readStream.schema(batch_df.schema).parquet(input_dir), output_dir
        )
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query

    # Node n has n neighbours, with many parallel edges to one of them. Node 0 is a hub.
    edge_offsets = spark.range(300).selectExpr(
        "id AS src_id", "explode(sequence(-200, IF(id = 0, 20000, id))) AS place"
    )
    process_batch(
        edge_offsets.selectExpr(
            "src_id", "-100000 * src_id - greatest(place, 1) AS dst_id"
        )
    )
    with recorded(spark, tmp_path) as metrics:
        query = process_batch(
            spark.range(1, 10, 8).selectExpr("id AS src_id", "0L AS dst_id")
        )
        metrics.streams.add(str(query.runId))

    assert (
        sum(metrics.rows_per_task("FileScan")) < 10
        and query.lastProgress.stateOperators[0].numRowsUpdated == 3
    )
    basket_sizes = {
        node: len(items)
        for node, items in edges.stored_baskets(Store.open(spark, output_dir)).collect()
    }
    assert basket_sizes == {1: 3} | {node: node + 1 for node in range(2, 9)}
    state_df = spark.read.format("statestore").load(f"{output_dir}/_progress")
    assert state_df.selectExpr("max(length(value.buf))").first()[0] < 512


def test_trends_resume_from_state_store_and_update_only_affected_keys(
    spark, cinema, tmp_path
):
    input_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")

    def process_batch(start_id, end_id):
        batch_df = spark.range(start_id, end_id).selectExpr(*ROWS["events"])
        batch_df = batch_df.withColumn("user_id", batch_df.user_id % 12_001)
        batch_df.write.mode("append").parquet(input_dir)
        writer = interests.count_trends(
            cinema,
            spark.readStream.schema(batch_df.schema).parquet(input_dir),
            output_dir,
        )
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query

    process_batch(0, 12_000)
    with recorded(spark, tmp_path) as metrics:
        query = process_batch(11_998, 12_002)
        metrics.streams.add(str(query.runId))
    assert 0 < metrics.shuffled_rows < 300
    updated_row_counts = {
        operator.operatorName: operator.numRowsUpdated
        for operator in query.lastProgress.stateOperators
    }
    assert updated_row_counts == {"dedupe": 3, "stateStoreSave": 1}
    store = Store.open(spark, output_dir)
    assert list(store.tables) == ["trends"]
    assert [row[2:] for row in interests.stored_trends(store).collect()] == [
        ("Cy", 12_002, 12_001)
    ]
