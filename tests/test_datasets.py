"""Tests for dump validation and for loading and summarising datasets across interruptions and reruns."""

from collections import Counter

import pytest

from graphdigest import StoredGraph, Tables
from graphdigest.plans import datasets
from graphdigest.plans.loading import QUARANTINE, load_datasets, quarantine_dumps
from graphdigest.plans.snapshots import latest_elements
from graphdigest.sources.datasets import DatasetFolders
from graphdigest.sources.dump_files import Dump, DumpTable, DumpNotFoundError
from tests.support import collect_multiset, make_dump_source, collect_tuples
from tests.worlds import make_clique_lines, edge_line, node_line

# Valid and intentionally corrupt lines, each with its expected rejection reason (None if valid).
VALIDATION_CASES = [
    (edge_line(1, 1, 2), None),
    (' {"id": 1, "kind": "n\\u006fde"} ', None),
    (node_line(2), None),
    (node_line(2, ["Other"]), "duplicate"),
    (edge_line(2, 1, 3), "dangling"),
    (edge_line(2, 1, 2), "duplicate"),
    (edge_line(1, 8, 9), "duplicate"),
    (None, "malformed"),
    ("", "malformed"),
    ("null", "malformed"),
    (node_line(3)[:-1], "malformed"),
    (node_line(3) + " x", "malformed"),
    (node_line(3) + "]", "malformed"),
    (node_line(3) + "," + node_line(4), "malformed"),
    (f"[{node_line(3)}]", "malformed"),
    ("{'kind': 'node', 'id': 3}", "malformed"),
    ("{}", "unknown_kind"),
    ('{"kind": "Node", "id": 3}', "unknown_kind"),
    (node_line("3"), "incomplete"),
    (node_line(3.5), "incomplete"),
    (node_line(2**63), "incomplete"),
    (edge_line(5, 1, 2, None), "incomplete"),
    (edge_line(5, 2, 2), None),
]


def test_quarantines_rejected_lines_with_text_and_first_reason(spark, tmp_path):
    store = quarantine_dumps(
        make_dump_source(
            spark, {("one", "a.dump"): [text for text, _ in VALIDATION_CASES]}
        ),
        tmp_path,
    )
    expected = Counter(
        (line_id, *case) for line_id, case in enumerate(VALIDATION_CASES) if case[1]
    )
    assert (
        collect_multiset(
            store.read(QUARANTINE).select("line_id", "line_text", "reason")
        )
        == expected
    )


def test_decodes_escapes_and_keeps_last_value_of_duplicate_property(spark):
    # Synthetic input.
    text = '{"kind": "node", "id": 1, "src": 2, "props": {"a": "old", "b": "\\u00e9\\n", "a": "new"}}'
    (node,) = latest_elements(
        make_dump_source(spark, {("one", "a.dump"): [text]}), "one"
    ).collect()
    assert (node.labels, node.src_id, node.props) == (
        [],
        None,
        {"a": "new", "b": "é\n"},
    )


def test_raises_when_dataset_has_no_dump(spark):
    with pytest.raises(DumpNotFoundError):
        latest_elements(
            make_dump_source(spark, {("one", "a.dump.tmp"): make_clique_lines(2)}),
            "one",
        )


def test_load_overwrites_only_selected_datasets_with_a_dump(spark, tmp_path):
    load_datasets(
        make_dump_source(
            spark, {(name, "v1.dump"): make_clique_lines(3) for name in "abc"}
        ),
        tmp_path,
    )
    new_files = {
        ("a", "v2.dump"): [node_line(9)],
        ("b", "v2.bak"): make_clique_lines(2),
        ("c", "v2.dump"): make_clique_lines(2),
    }
    report = load_datasets(make_dump_source(spark, new_files), tmp_path, ["a", "b"])

    assert sorted(collect_tuples(report)) == [
        ("a", "v2.dump", "loaded", 1, 0, 0),
        ("b", None, "no_dump", None, None, None),
    ]
    stored_datasets = [
        Tables(spark, DatasetFolders(spark, tmp_path).location(name)) for name in "abc"
    ]
    assert [
        (tables.nodes.count(), tables.edges.count()) for tables in stored_datasets
    ] == [(1, 0), (3, 3), (3, 3)]


def test_lists_only_latest_dump_per_dataset_with_many_dumps(spark):
    lines = spark.range(150_000).selectExpr(
        "id AS line_id", "string(id % 2) AS dataset", "id || '.dump' AS file_name"
    )
    assert DumpTable(lines).latest() == [
        Dump("0", "99998.dump"),
        Dump("1", "99999.dump"),
    ]


def test_text_files_preserve_line_order_across_splits(spark, tmp_path):
    session = spark.newSession()
    lines = ["", "", *make_clique_lines(9)]
    session.conf.set("spark.sql.files.maxPartitionBytes", "400")
    dump = Dump("a b+[c]", "v1.dump")
    (tmp_path / dump.dataset).mkdir()
    tmp_path.joinpath(*dump).write_text("\n".join(lines) + "\n")
    (tmp_path / "empty").mkdir()

    dump_source = Tables(session, tmp_path).dumps

    assert dump_source.listing() == {dump.dataset: [dump], "empty": []}
    lines_by_id = dict(
        collect_tuples(dump_source.lines_of([dump]).select("line_id", "line_text"))
    )
    assert [text for _, text in sorted(lines_by_id.items())] == lines


def test_summarize_resumes_after_interruption_and_drops_stale_results(
    spark, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    folders = DatasetFolders(spark, tmp_path)
    files = {
        ("a", "v1.dump"): make_clique_lines(3),
        ("b", "v1.dump"): make_clique_lines(4),
    }
    datasets.summarize_datasets(make_dump_source(spark, files), tmp_path)
    unchanged_store = folders.open("b")
    assert collect_multiset(unchanged_store.read("paths")) == collect_multiset(
        StoredGraph(spark, folders.location("b")).paths
    )

    updated_source = make_dump_source(
        spark, files | {("a", "v1.dump"): [node_line(node) for node in range(6)]}
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(datasets, "mine_graphs", raise_interrupted)
        datasets.summarize_datasets(updated_source, tmp_path)
    assert "rules" not in folders.open("a") and "paths" not in folders.open("a")

    report = datasets.summarize_datasets(updated_source, tmp_path)
    assert sorted(collect_tuples(report)) == [
        ("a", "v1.dump", 6, 0, 10, False, 0, 0, 0),
        ("b", "v1.dump", 4, 4, 0, True, 28, 4, 36),
    ]
    assert folders.open("b").number == unchanged_store.number
