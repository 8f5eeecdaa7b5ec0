"""Tests for the snapshot archive, whose typed partitions can be read in place of the raw dumps."""

import pytest

from graphdigest import SnapshotArchive, Tables
from graphdigest.plans.snapshots import latest_elements
from graphdigest.sources.dump_files import Dump, DumpNotFoundError
from tests.events import recorded
from tests.support import CachedQueryRunner, make_dump_source, stated, collect_tuples
from tests.worlds import make_clique_lines, node_line


def test_archive_query_results_match_raw_dumps(spark, odd_folder, tmp_path):
    SnapshotArchive.open(spark, tmp_path).updated(Tables(spark, odd_folder).dumps)
    query_names = [
        "snapshot_latest",
        "snapshot_diff",
        "snapshot_replace",
        "load_dataset",
        "dump_quarantine",
        "rule_drift",
    ]
    with CachedQueryRunner(spark, tmp_path) as runner:
        runner.start(*query_names)
        for name in query_names:
            assert sorted(runner[name], key=repr) == sorted(
                stated(odd_folder, name).elements(), key=repr
            )


def test_latest_snapshot_read_prunes_other_partitions(spark, tmp_path):
    files = {
        ("a", "v10.dump"): make_clique_lines(9),
        ("a", "v9.dump"): make_clique_lines(3),
        ("b", "v9.dump"): make_clique_lines(9),
        ("c", "x"): ["?"],
    }
    SnapshotArchive.open(spark, tmp_path / "archive").updated(
        make_dump_source(spark, files)
    )
    archive = Tables(spark, tmp_path / "archive").dumps
    with recorded(spark, tmp_path) as metrics:
        latest_df = latest_elements(archive, "a")
        assert len(latest_df.collect()) == 6
    assert all(
        "/dataset=a/snapshot=v9.dump/" in path for path in latest_df.inputFiles()
    )
    assert (sum(metrics.rows_per_task("FileScan")), metrics.shuffled_rows) == (6, 0)
    with pytest.raises(DumpNotFoundError):
        latest_elements(archive, "c")


def test_empty_snapshot_overwrites_only_its_own_partition(spark, tmp_path, monkeypatch):
    files = {("a", "v1.dump"): make_clique_lines(3), ("b", "v1.dump"): [node_line(7)]}
    archive = SnapshotArchive.open(spark, tmp_path).updated(
        make_dump_source(spark, files)
    )
    with monkeypatch.context() as patch:
        patch.setattr("graphdigest.sources.dump_files.check_lines", None)
        assert archive.updated(make_dump_source(spark, files)).store.number == 1

    # Intentionally malformed input.
    updated_archive = archive.updated(
        make_dump_source(spark, {("a", "v1.dump"): ["{cut off"]})
    )
    assert updated_archive.latest() == [Dump("a", "v1.dump"), Dump("b", "v1.dump")]
    assert collect_tuples(
        latest_elements(updated_archive).select("dataset", "element_id")
    ) == [("b", 7)]
    assert latest_elements(archive, "a").count() == 6
