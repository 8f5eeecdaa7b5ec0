"""Tests for Store, which commits changes to the tables in an output folder atomically."""

import pytest

from graphdigest.runtime.staging import new_staging_path, scratch_folder
from graphdigest.sources import store as store_module
from graphdigest.sources.store import DELETED_COLUMN, Store, append, overwrite, upsert
from tests.support import frame, collect_tuples


def ids(store, table_name):
    return sorted(row[0] for row in collect_tuples(store.read(table_name)))


def test_overwrite_and_append(spark, tmp_path):
    first_snapshot = Store.open(spark, tmp_path).commit(
        kept=append(spark.range(2)), swapped=overwrite(spark.range(2))
    )
    first_snapshot.commit(
        kept=append(spark.range(5, 6)), swapped=overwrite(spark.range(0))
    )
    reopened = Store.open(spark, tmp_path)
    assert (ids(reopened, "kept"), ids(reopened, "swapped")) == ([0, 1, 5], [])
    assert collect_tuples(reopened.read_last_write("kept")) == [(5,)]
    assert ids(first_snapshot, "swapped") == [
        0,
        1,
    ], "a reader keeps the state that it opened"
    assert [path.split("/")[-2] for path in reopened.unused_versions()] == [
        "table=swapped"
    ]


def test_failed_commit_leaves_all_tables_unchanged(spark, tmp_path):
    store = Store.open(spark, tmp_path).commit(
        nodes=overwrite(spark.range(1)), edges=overwrite(spark.range(1))
    )
    failing_df = spark.range(1).selectExpr(
        "IF(id = 0, raise_error('stopped'), id) AS id"
    )
    with pytest.raises(Exception, match="stopped"):
        store.commit(nodes=overwrite(spark.range(7, 9)), edges=overwrite(failing_df))
    reopened = Store.open(spark, tmp_path)
    assert (ids(reopened, "nodes"), ids(reopened, "edges")) == ([0], [0])


def test_open_finds_latest_commit_and_stale_writer_fails(spark, tmp_path):
    stale = store = Store.open(spark, tmp_path)
    for version in range(1, 12):
        store = store.noting(last=version).commit()
        assert Store.open(spark, tmp_path).notes == {"last": version}
    with pytest.raises(FileExistsError):
        stale.commit()


def test_upserts_and_deletes_survive_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_VERSIONS", 2)
    store, expected = Store.open(spark, tmp_path), {}
    for changes in (
        {1: "a", 2: "b"},
        {1: None, 3: "c"},
        {2: "B", 9: None},
        {1: "again", 3: None},
    ):
        rows = [(key, value, value is None) for key, value in changes.items()]
        store = store.commit(
            items=upsert(
                frame(spark, rows, f"id int, value string, {DELETED_COLUMN} boolean"),
                "id",
            )
        )
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert sorted(collect_tuples(store.read("items"))) == sorted(expected.items())
        assert len(store.tables["items"].versions) <= 2


def test_small_deltas_are_compacted_without_rewriting_large_base_version(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_VERSIONS", 2)
    store = Store.open(spark, tmp_path).commit(items=upsert(spark.range(50_000), "id"))
    (base_version,) = store.tables["items"].versions
    for key in range(3):
        store = store.commit(
            items=upsert(
                spark.range(key, key + 1).selectExpr("id", f"true AS {DELETED_COLUMN}"),
                "id",
            )
        )
    assert store.tables["items"].versions[:-1] == [base_version]
    assert sorted(
        collect_tuples(store.read_matching("items", spark.range(5), "id"))
    ) == [(3,), (4,)]


def test_appends_are_compacted_unless_compaction_is_disabled(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_VERSIONS", 2)
    store = Store.open(spark, tmp_path)
    written_versions = []
    for _ in range(5):
        store = store.commit(
            log=append(spark.range(2)), indexed=append(spark.range(2), folds=False)
        )
        written_versions.append(store.tables["indexed"].versions[-1])
    assert ids(store, "log") == ids(store, "indexed") == [0] * 5 + [1] * 5
    assert (
        len(store.tables["log"].versions) <= 2
        and store.tables["indexed"].versions == written_versions
    )
    assert spark.read.option("mergeSchema", "true").parquet(
        *store.folders("log")
    ).columns == ["id"]


def test_folders_returns_current_paths_for_external_readers(spark, tmp_path):
    store = (
        Store.open(spark, tmp_path)
        .commit(rows=overwrite(spark.range(3)))
        .commit(rows=overwrite(spark.range(1)))
    )
    assert collect_tuples(spark.read.parquet(*store.folders("rows"))) == [(0,)]


def test_reading_missing_table_raises_unless_schema_is_given(spark, tmp_path):
    store = Store.open(spark, tmp_path)
    assert collect_tuples(store.read("absent", "id int")) == []
    with pytest.raises(FileNotFoundError):
        store.read("absent")


def test_staging_and_scratch_paths_are_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_staging_path(spark, "job").startswith(f"{checkpoint_dir}/job-")
    with scratch_folder(spark) as scratch:
        scratch.create_text("note", "text")
        assert (
            scratch.location.startswith(checkpoint_dir)
            and scratch.read_text("note") == "text"
        )
    assert not scratch.exists("note")
