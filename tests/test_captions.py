"""Tests that a caption table too large to broadcast is joined to paths without skew."""

from collections import Counter

from graphdigest.operators.paths import with_captions
from graphdigest.runtime import joins
from graphdigest.runtime.staging import stage
from tests.events import recorded
from tests.support import collect_multiset, frame

PATH_SCHEMA = "rank int, node_ids array<long>, edge_ids array<long>, path_nodes array<string>, relationships array<string>"


def test_caption_join_avoids_skew_from_hub_and_short_paths(
    shuffling, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "HELD_ROWS", 2_000, raising=False)
    shuffling.conf.set(joins.SLICE_ROWS_SETTING, "200")
    shuffling.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    # All paths start at hub node 0, and half of them have a single edge. Node 7 has no caption.
    walks = [
        (n, (0, 1 + n % 500, 501 + n % 700)[: 2 + n % 2], (n, -n)[: 1 + n % 2])
        for n in range(20_000)
    ]
    paths = [
        (rank, node_ids, edge_ids, None, ("IN", None)[: len(edge_ids)])
        for rank, node_ids, edge_ids in walks
    ]

    def get_captions(node_ids):
        return (
            node_ids.frame.distinct()
            .where("node_id != 7")
            .selectExpr("node_id", "'N:' || node_id AS caption")
        )

    with recorded(shuffling, tmp_path) as metrics:
        actual = collect_multiset(
            with_captions(stage(frame(shuffling, paths, PATH_SCHEMA)), get_captions)
        )
    assert actual == Counter(
        (
            rank,
            node_ids,
            edge_ids,
            tuple(None if node == 7 else f"N:{node}" for node in node_ids),
            edge_types,
        )
        for rank, node_ids, edge_ids, _, edge_types in paths
    )
    assert max(metrics.received_rows) < len(paths) / 2
