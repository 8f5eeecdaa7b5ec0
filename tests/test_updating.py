"""Tests that an incrementally updated summary matches a full rebuild."""

from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from graphdigest import Store, StoredGraph
from graphdigest.operators.deltas import (
    PATH_IDENTITY,
    incident_edges,
    path_changes,
    diff_versions,
)
from graphdigest.plans import updating
from graphdigest.plans.datasets import summarize_datasets
from graphdigest.plans.presenting import present_datasets
from graphdigest.runtime.staging import stage
from graphdigest.sources.datasets import DatasetFolders
from graphdigest.sources.dump_files import Dump
from tests import brute_force
from tests.events import recorded
from tests.support import collect_multiset, make_dump_source, frame
from tests.worlds import make_clique_lines, edge_line, node_line

NODES = st.integers(0, 4)
EDGES = st.dictionaries(
    st.integers(0, 11), st.tuples(NODES, NODES, st.sampled_from("AB")), min_size=3
)
ANCHORS = st.sets(NODES, min_size=2)


def summary(edges, anchors):
    paths = brute_force.paths(
        [(edge_id, *edge) for edge_id, edge in edges.items()], anchors, anchors
    )
    return {
        (nodes, edge_ids, tuple(edges[edge_id][2] for edge_id in edge_ids))
        for nodes, edge_ids in paths
    }


@given(shared=EDGES, old=EDGES, new=EDGES, old_anchors=ANCHORS, new_anchors=ANCHORS)
def test_path_changes_match_diff_of_full_summaries(
    spark, shared, old, new, old_anchors, new_anchors
):
    shared = {-1 - edge_id: edge for edge_id, edge in shared.items()}
    old, new = old | shared | {99: (0, 1, "A")}, new | shared | {99: (1, 0, "A")}
    schema = "edge_id long, src_id long, dst_id long, edge_type string"
    anchors_df = stage(
        diff_versions(
            *(
                frame(spark, zip(nodes), "node_id long")
                for nodes in (old_anchors, new_anchors)
            )
        )
    )
    version_dfs = (
        frame(spark, [(edge_id, *edge) for edge_id, edge in edges.items()], schema)
        for edges in (old, new)
    )
    edges_df = diff_versions(
        *(incident_edges(version_df, anchors_df) for version_df in version_dfs)
    )
    before = summary(old, old_anchors)
    after = summary(new, new_anchors)
    expected = [("added", *path) for path in after - before] + [
        ("removed", *path) for path in before - after
    ]
    assert collect_multiset(path_changes(edges_df, anchors_df)) == Counter(expected)


def test_shuffled_rows_scale_with_delta_not_graph_size(spark, tmp_path):
    edge_exprs = (
        "id AS edge_id",
        "id DIV 2 AS src_id",
        "-1 - id % 2 AS dst_id",
        "'IN' AS edge_type",
    )
    edges_df = spark.range(400_000).selectExpr(
        *edge_exprs, "id != 10 AS in_old", "id != 21 AS in_new"
    )
    anchors_df = stage(
        spark.range(-2, 0).selectExpr(
            "id AS node_id", "true AS in_old", "true AS in_new"
        )
    )
    with recorded(spark, tmp_path) as metrics:
        change_counts = Counter(
            row.change_type for row in path_changes(edges_df, anchors_df).collect()
        )
    assert change_counts == {"added": 2, "removed": 2}
    assert metrics.shuffled_rows + sum(metrics.rows_per_task("Scan ExistingRDD")) < 50


def test_update_commits_only_changes_atomically_and_matches_full_rebuild(
    spark, tmp_path, monkeypatch
):
    v1_files = {("a", "v1.dump"): make_clique_lines(5)}
    v2_lines = [
        node_line(0, props={"name": "Renamed"}),
        *make_clique_lines(5),
        node_line(5),
        edge_line(50, 5, 0),
    ]
    source = make_dump_source(spark, v1_files | {("a", "v2.dump"): v2_lines})
    folders = DatasetFolders(spark, tmp_path / "kept")
    summarize_datasets(make_dump_source(spark, v1_files), tmp_path / "kept")
    before = folders.open("a")

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Store, "commit", None)
        updating.update_summaries(source, tmp_path / "kept")
    assert folders.open("a").tables == before.tables

    changes = updating.update_summaries(source, tmp_path / "kept").collect()
    summarize_datasets(source, tmp_path / "fresh")
    after = folders.open("a")
    rebuilt = DatasetFolders(spark, tmp_path / "fresh").open("a")
    assert after.tables["paths"].versions[:1] == before.tables["paths"].versions
    assert (
        0 < len(changes) == rebuilt.read("paths").count() - before.read("paths").count()
    )
    assert collect_multiset(after.read("paths")) == collect_multiset(
        rebuilt.read("paths").select(*PATH_IDENTITY)
    )
    assert all(
        collect_multiset(after.read(name)) == collect_multiset(rebuilt.read(name))
        for name in ("rules", "profiles", "search")
    )
    assert collect_multiset(
        StoredGraph(spark, folders.location("a")).paths
    ) == collect_multiset(rebuilt.read("paths"))
    hops_dfs = [
        present_datasets(spark, tmp_path / name, tmp_path / name).hops
        for name in ("kept", "fresh")
    ]
    assert collect_multiset(hops_dfs[0]) == collect_multiset(hops_dfs[1])

    assert updating.update_summaries(source, tmp_path / "kept").isEmpty()
    assert folders.open("a").tables["paths"] == after.tables["paths"]
    assert updating.apply_dumps(
        source, tmp_path / "kept", [Dump("a", "v2.dump")]
    ).isEmpty()
    assert collect_multiset(folders.open("a").read("paths")) == collect_multiset(
        after.read("paths")
    )

    overwritten_source = make_dump_source(spark, {("a", "v2.dump"): [node_line(1)]})
    assert (
        updating.update_summaries(overwritten_source, tmp_path / "kept").count()
        == rebuilt.read("paths").count()
    )
    assert (
        folders.open("a").read("paths").isEmpty()
        and folders.open("a").read("rules").isEmpty()
    )
