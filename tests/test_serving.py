"""Tests that stored summary sizes are exact and cheap to compute."""

from graphdigest import Store
from graphdigest.plans import serving
from graphdigest.sources.store import STORED_FILE_SQL
from tests.events import recorded
from tests.support import collect_multiset, frame, collect_tuples
from tests.worlds import START


def sizes(paths):
    return sorted(
        collect_tuples(
            serving._partial_size_counts(paths)
            .groupBy("request_id")
            .sum("path_count", "node_count", "edge_count")
        )
    )


def test_distinct_counts_handle_ids_of_any_magnitude_and_sign(spark):
    ids = [-(2**63), -65, -64, -1, 1, 31, 32, 63, 64, 2**32, 2**32 + 64, 2**63 - 1]
    rows = [(1, [0, element_id], [element_id]) for element_id in ids * 2] + [
        (2, [0, 1], [None]),
        (2, [0, 1, 0], [None, 0]),
    ]
    paths = spark.createDataFrame(
        rows, "request_id bigint, node_ids array<bigint>, edge_ids array<bigint>"
    )
    assert sizes(paths) == [(1, 24, 13, 12), (2, 2, 2, 2)]


def test_large_summary_counts_are_aggregated_before_shuffle(spark, tmp_path):
    paths = spark.range(1, 50_001).selectExpr(
        "1L AS request_id", "array(0, id) AS node_ids", "array(id) AS edge_ids"
    )
    with recorded(spark, tmp_path) as metrics:
        assert sizes(paths) == [(1, 50_000, 50_001, 50_000)]
    assert 0 < metrics.shuffled_rows < 50_000 / 10


def serve_test_requests(graph, output_dir, requests):
    """Serve (request_id, mode) pairs for a test user who is interested in Ada."""
    events_df = frame(
        graph.spark, [(1, 1, START, "add", "Person", "Ada")], "interest_events"
    )
    requests_df = frame(
        graph.spark,
        [(request_id, 1, START, mode, None) for request_id, mode in requests],
        "summary_requests",
    )
    return serving.serve_requests(
        graph, events_df, requests_df, Store.open(graph.spark, output_dir)
    )


def test_request_files_are_indexed_without_an_extra_scan(spark, cinema, tmp_path):
    with recorded(spark, tmp_path) as metrics:
        store = serve_test_requests(
            cinema, tmp_path / "out", [(1, "Strict"), (2, "Loose")]
        )
    assert [
        serving.read_request_summary(store, request_id).count() for request_id in (1, 2)
    ] == [3, 13]
    assert sum(metrics.rows_per_task("FileScan", "request_id")) == 2 * (3 + 13)


def test_file_index_and_sizes_handle_null_and_duplicate_request_ids(cinema, tmp_path):
    requests = [
        (None, "Strict"),
        (1, "Strict"),
        (1, "Strict"),
        (2, "Strict"),
        (2, None),
        (3, "odd"),
    ]
    store = serve_test_requests(cinema, tmp_path, requests)
    request_files = (
        store.read(serving.PATHS)
        .selectExpr("request_id", "input_file_name() AS file")
        .distinct()
    )
    assert collect_multiset(store.read(serving.PATH_FILES)) == collect_multiset(
        request_files.selectExpr("request_id", STORED_FILE_SQL)
    )
    reports = store.read(serving.REPORTS).select(
        "request_id", "path_count", "node_count", "edge_count"
    )
    assert collect_multiset(reports) == {
        (None, 0, 0, 0): 1,
        (1, 3, 4, 3): 1,
        (2, 16, 11, 13): 2,
        (3, None, None, None): 1,
    }
