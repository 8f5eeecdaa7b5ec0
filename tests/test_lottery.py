"""Sampled paths are valid, distinct, reproducible and uniform, even when there are too many paths to enumerate."""

import math
from collections import Counter, defaultdict

from graphdigest.operators import ranking
from graphdigest.operators.lottery import sample_loose_paths
from graphdigest.runtime.staging import stage
from tests import brute_force
from tests.events import recorded
from tests.support import collect_multiset, frame, collect_tuples
from tests.worlds import make_edge_rows

SEED_SCHEMA = "user_id long, node_id long"

# A hub with a self-loop, a parallel edge and an attached chain, so the number of paths per hop is highly skewed.
SKEWED_EDGES = make_edge_rows(
    [(0, leaf) for leaf in range(20)] + [(1, 0), (1, 30), (30, 31), (2, 40)]
)


def test_samples_ranked_and_captioned_paths_per_user(on_odd, odd_world):
    seeds = defaultdict(list)
    samples_by_user = defaultdict(list)
    for user, node in on_odd.stated("interest_seeds"):
        seeds[user].append(node)
    for user, *row in sorted(on_odd["representative_paths"]):
        samples_by_user[user].append(row)
    captions = dict(list(on_odd.stated("node_captions")))
    edge_types = {row[0]: row[3] for row in odd_world["graph_edges"]}
    all_paths = {
        user: brute_force.paths(odd_world["graph_edges"], nodes)
        for user, nodes in seeds.items()
    }
    assert samples_by_user.keys() == {
        user for user, paths in all_paths.items() if paths
    }
    for user, rows in samples_by_user.items():
        paths = sorted(
            {(nodes, edge_ids) for _, _, nodes, edge_ids, *_ in rows}
            & set(all_paths[user])
        )
        assert len(paths) == min(50, len(all_paths[user]))
        assert rows == [
            [
                rank,
                len(all_paths[user]),
                nodes,
                edge_ids,
                tuple(map(captions.get, nodes)),
                tuple(map(edge_types.get, edge_ids)),
            ]
            for rank, (nodes, edge_ids) in enumerate(paths, 1)
        ]


def test_paths_and_path_pairs_are_sampled_uniformly(spark, monkeypatch):
    monkeypatch.setattr(ranking, "CELL_ROWS", 2)
    user_count = 20_000
    paths = brute_force.paths(SKEWED_EDGES, [0, 1, 31])
    seeds = stage(
        frame(
            spark,
            [(user, node) for user in range(user_count) for node in (0, 1, 31, 99)],
            SEED_SCHEMA,
        )
    )
    sampled_df = sample_loose_paths(
        frame(spark, SKEWED_EDGES, "graph_edges"), seeds, count=2
    )
    rows = [
        row[2:]
        for row in sorted(
            collect_tuples(sampled_df.select("user_id", "rank", "node_ids", "edge_ids"))
        )
    ]
    assert sorted(set(rows)) == paths and len(rows) == 2 * user_count

    for observed, outcome_count in (
        (Counter(rows), len(paths)),
        (Counter(zip(rows[::2], rows[1::2])), math.comb(len(paths), 2)),
    ):
        expected = observed.total() / outcome_count
        chi_square = (
            sum(count**2 / expected for count in observed.values()) - observed.total()
        )
        assert abs(chi_square - outcome_count) < 4 * math.sqrt(2 * outcome_count)


def test_sample_depends_on_random_seed_but_not_row_order(spark, strained):
    def sample_paths(session, edges, random_seed):
        seeds = stage(frame(session, [(1, 0), (1, 1), (2, 31)], SEED_SCHEMA))
        return collect_multiset(
            sample_loose_paths(
                frame(session, edges, "graph_edges"), seeds, 5, random_seed
            )
        )

    baseline = sample_paths(spark, SKEWED_EDGES, 1)
    assert (
        baseline
        == sample_paths(strained, SKEWED_EDGES[::-1], 1)
        != sample_paths(spark, SKEWED_EDGES, 2)
    )
    assert Counter(row[0] for row in baseline) == {1: 5, 2: 2}


def test_sampling_shuffle_scales_with_hop_count_not_path_count(spark, tmp_path):
    leaf_count = 150_000
    edges = spark.range(leaf_count).selectExpr(
        "id AS edge_id", "id AS src_id", "-1L AS dst_id", "'IN' AS edge_type"
    )
    with recorded(spark, tmp_path) as metrics:
        sampled_rows = sample_loose_paths(
            edges, stage(edges.selectExpr("7L AS user_id", "src_id AS node_id"))
        ).collect()
    assert len({tuple(row.edge_ids) for row in sampled_rows}) == 50 and {
        row.path_count for row in sampled_rows
    } == {leaf_count**2}
    assert metrics.shuffled_rows < 20 * leaf_count


def test_each_sample_is_shuffled_once_per_hop_and_once_for_ranking(shuffling, tmp_path):
    user_count = 2_000
    seeds = stage(
        frame(
            shuffling,
            [(user, node) for user in range(user_count) for node in (0, 1, 2, 31)],
            SEED_SCHEMA,
        )
    )
    with recorded(shuffling, tmp_path) as metrics:
        assert (
            stage(
                sample_loose_paths(frame(shuffling, SKEWED_EDGES, "graph_edges"), seeds)
            ).rows
            == 50 * user_count
        )
    assert metrics.shuffled_rows < 4 * 50 * user_count
