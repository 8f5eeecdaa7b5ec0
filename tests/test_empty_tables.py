"""Jobs complete successfully on empty input tables."""

import pytest

from tests.support import CachedQueryRunner, write_tables

JOBS = [
    "serve_summary_requests",
    "general_summary",
    "present_stored_summary",
    "export_dataset",
    "personalized_text",
    "recommend_interests",
    "summarize_datasets",
    "summary_node_rank",
    "distance_to_rule_nodes",
    "rule_node_distances",
    "graph_components",
    "label_rules",
    "load_dataset",
    "register_interests",
    "stream_dump_ingest",
    "index_graph",
    "mine_to_coverage",
    "archive_snapshots",
    "discover_table_graph",
    "summary_supernodes",
    "update_summary",
    "representative_paths",
    "present_datasets",
]


@pytest.fixture(scope="module")
def on_nothing(spark, odd_world, tmp_path_factory):
    with CachedQueryRunner(
        spark,
        write_tables(tmp_path_factory.mktemp("empty"), dict.fromkeys(odd_world, ())),
    ) as runner:
        runner.start(*JOBS, "support_search")
        yield runner


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_no_rows(on_nothing, name):
    assert on_nothing[name] == []


def test_support_search_converges_immediately_on_empty_graph(on_nothing):
    assert on_nothing["support_search"] == [(0, 0, 0, True, 0.1, 0.5, 0, 0)]
