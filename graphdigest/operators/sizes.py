"""Compute the size of each user's summary without materializing it.

Many users have the same hubs as seeds, so values that depend only on a seed are computed once per seed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphdigest.operators.adjacency import adjacency, hops_from
from graphdigest.operators.paths import flag_hops_to_nodes
from graphdigest.operators.ranking import top_n_per_group
from graphdigest.runtime.joins import (
    get_parallelism,
    many_to_many_join,
    get_task_count_for_rows,
    lookup_join,
    semi_join,
    union_all,
)
from graphdigest.runtime.staging import ALL_ROWS, StagedFrame, stage, stage_parts
from graphdigest.runtime.threads import together

# A seed is treated as shared if replicating its neighbours for each user would add more rows than this.
# Only the most expensive seeds qualify. This only affects performance: counts are exact either way.
SHARED_SEED_ROWS = 2_000
MAX_SHARED_SEEDS = 1_000

# Up to this many shared seeds per user are looked up individually; above that, the neighbour join runs first.
FEW_SHARED_SEEDS = 16

# 4,096 registers per sketch give a standard error of 1.6%.
HLL_LG_CONFIG_K = 12

# Sketches above this size are broadcast candidates. The count limit applies separately to hubs and seeds.
LARGE_SKETCH_BYTES = 256
MAX_SHARED_SKETCHES = 1_000

# A full sketch uses about as much memory as this many rows of ids.
ROWS_PER_SKETCH = 16


def _closed_neighborhoods(edges: DataFrame, nodes: StagedFrame) -> DataFrame:
    """Return one row per hop from the distinct ``nodes`` (``edges`` = 1) and one per node (``itself`` = 1)."""
    return union_all(
        hops_from(edges, nodes).selectExpr(
            "node_id", "neighbor_id", "1L AS edges", "0L AS itself"
        ),
        nodes.frame.selectExpr(
            "node_id", "node_id AS neighbor_id", "0L AS edges", "1L AS itself"
        ),
    )


def _degrees(edges: DataFrame, rule_nodes: StagedFrame) -> DataFrame:
    """Return each ``neighbor_id`` with its edge count (``degree``) and its edge count to rule nodes (``spokes``)."""
    hops = flag_hops_to_nodes(adjacency(edges), rule_nodes, "to_rule_node")
    return hops.groupBy(F.expr("node_id AS neighbor_id")).agg(
        F.expr("count(*) AS degree"), F.expr("count(to_rule_node) AS spokes")
    )


def _count_paths_per_seed(
    edges: DataFrame, seed_nodes: StagedFrame, degrees: StagedFrame
) -> DataFrame:
    """Count each seed's ``strict`` and ``loose`` paths, and its paths to and from rule nodes."""
    totals = (
        lookup_join(_closed_neighborhoods(edges, seed_nodes), degrees, "neighbor_id")
        .groupBy("node_id")
        .agg(
            F.expr("sum(edges) AS strict"),
            F.expr("sum(edges * degree) AS loose"),
            F.expr("2 * sum(spokes) AS to_rule_nodes"),
        )
    )
    return lookup_join(totals, seed_nodes, "node_id")


def _count_paths_to_shared_seeds(
    junctions: StagedFrame, shared_by_user: StagedFrame, shared_neighbors: StagedFrame
) -> DataFrame:
    """Count paths in both directions between each user's regular seeds and shared seeds (``held``).

    These paths pass through a node in the closed neighbourhoods of both a regular seed and a shared seed.
    """
    user_junctions = lookup_join(
        junctions.frame,
        shared_by_user.select("user_id", "size(held) AS held_count"),
        "user_id",
    )
    has_few_shared = f"held_count <= {FEW_SHARED_SEEDS}"
    user_seeds = shared_by_user.frame.selectExpr(
        "user_id", "size(held) AS held_count", "explode(held) AS node_id"
    )
    joined_on_user = many_to_many_join(
        junctions, user_seeds.where(has_few_shared), "user_id"
    )
    joined_on_neighbor = many_to_many_join(
        user_junctions.where(f"NOT {has_few_shared}"), shared_neighbors, "neighbor_id"
    )
    path_count = F.expr("2 * sum(meeting * (edges + itself)) AS paths")
    return union_all(
        lookup_join(joined_on_user, shared_neighbors, ["node_id", "neighbor_id"])
        .groupBy("user_id")
        .agg(path_count),
        lookup_join(
            joined_on_neighbor.groupBy("user_id", "node_id").agg(path_count),
            user_seeds,
            ["user_id", "node_id"],
            "semi",
        ).drop("node_id"),
    )


def _count_paths_among_shared_seeds(
    shared_by_user: StagedFrame, shared_neighbors: StagedFrame
) -> DataFrame:
    """Count paths once per pair of shared seeds, then join the counts to users who have both seeds."""
    other_neighbors = shared_neighbors.select(
        "neighbor_id", "node_id AS other_id", "edges + itself AS ways"
    )
    pair_counts = (
        many_to_many_join(shared_neighbors, other_neighbors, "neighbor_id")
        .groupBy("node_id", "other_id")
        .agg(F.expr("sum(edges * (ways - IF(node_id = other_id, 1, 0))) AS paths"))
    )
    user_seeds = shared_by_user.frame.selectExpr("*", "explode(held) AS node_id")
    repartitioned = user_seeds.repartition(
        get_parallelism(user_seeds.sparkSession), "user_id", "node_id"
    )
    pairs = repartitioned.selectExpr("user_id", "node_id", "explode(held) AS other_id")
    return lookup_join(pairs, pair_counts, ["node_id", "other_id"]).selectExpr(
        "user_id", "paths"
    )


def _count_paths_among_seeds(
    seeds: DataFrame, shared_nodes: StagedFrame, neighborhoods: StagedFrame
) -> DataFrame:
    """Return partial counts (``user_id``, ``paths``) that sum to the number of paths between a user's seeds.

    A junction node with ``d`` edges from the seeds contributes ``d * (d - 1)`` two-edge paths, plus ``d``
    one-edge paths if it is itself a seed. Regular seeds are aggregated per user and junction. The neighbours
    of a shared seed are never replicated per user.
    """
    spark = seeds.sparkSession

    def aggregate_junctions() -> StagedFrame:
        user_neighbors = many_to_many_join(
            lookup_join(seeds, shared_nodes, "node_id", "anti"),
            neighborhoods,
            "node_id",
        )
        agg_exprs = F.expr("sum(edges) AS meeting"), F.expr("sum(itself) AS is_seed")
        return stage(user_neighbors.groupBy("user_id", "neighbor_id").agg(*agg_exprs))

    shared_seed_lists = (
        semi_join(seeds, shared_nodes, "node_id")
        .groupBy("user_id")
        .agg(F.expr("collect_list(node_id) AS held"))
    )
    junctions, shared_by_user, shared_neighbors = together(
        spark,
        aggregate_junctions,
        lambda: stage(shared_seed_lists),
        lambda: stage(semi_join(neighborhoods.frame, shared_nodes, "node_id")),
    )
    regular_counts = junctions.frame.selectExpr(
        "user_id", "meeting * (meeting - 1 + is_seed) AS paths"
    )
    if not shared_nodes.rows:
        return regular_counts
    return union_all(
        regular_counts,
        _count_paths_to_shared_seeds(junctions, shared_by_user, shared_neighbors),
        _count_paths_among_shared_seeds(shared_by_user, shared_neighbors),
    )


def summary_sizes(
    edges: DataFrame, users: DataFrame, seeds: StagedFrame, rule_nodes: StagedFrame
) -> DataFrame:
    """Return one row per ``user_id`` in ``users``, with its seed count and exact path counts for all three modes.

    An association summary contains paths among rule nodes, paths between rule nodes and the user's private
    seeds (seeds that are not rule nodes), and paths among the private seeds.
    """
    spark = edges.sparkSession
    flagged_seeds = lookup_join(
        seeds.frame, rule_nodes.select("node_id", "true AS in_rule"), "node_id", "left"
    )
    distinct_seeds = flagged_seeds.groupBy(
        "node_id", F.expr("in_rule IS NULL AS is_private")
    ).agg(F.expr("count(*) AS users"))
    degrees, (seed_nodes, private_nodes) = together(
        spark,
        lambda: stage(_degrees(edges, rule_nodes)),
        lambda: stage_parts(distinct_seeds, ALL_ROWS, "is_private"),
    )
    grouped_neighbors = _closed_neighborhoods(edges, private_nodes).groupBy(
        "node_id", "neighbor_id"
    )
    per_seed, neighborhoods = together(
        spark,
        lambda: stage(_count_paths_per_seed(edges, seed_nodes, degrees)),
        lambda: stage(
            grouped_neighbors.agg(
                F.expr("sum(edges) AS edges"), F.expr("sum(itself) AS itself")
            )
        ),
    )
    replication_cost = "double(users - 1) * strict"
    expensive_seeds = per_seed.frame.where(
        f"is_private AND {replication_cost} > {SHARED_SEED_ROWS}"
    )
    shared_nodes = stage(
        top_n_per_group(
            expensive_seeds, [f"-{replication_cost}", "node_id"], MAX_SHARED_SEEDS
        ).selectExpr("node_id")
    )

    partial_counts = union_all(
        users.selectExpr("user_id"),
        lookup_join(seeds.frame, per_seed, "node_id", "left").selectExpr(
            "user_id",
            "node_id",
            "strict",
            "loose",
            "IF(is_private, to_rule_nodes, 0) AS paths",
        ),
        _count_paths_among_seeds(
            flagged_seeds.where("in_rule IS NULL").drop("in_rule"),
            shared_nodes,
            neighborhoods,
        ),
    )
    middle_nodes = flag_hops_to_nodes(degrees.frame, rule_nodes, "in_rule")
    general_path_count = middle_nodes.agg(
        F.expr("coalesce(sum(spokes * (spokes - IF(in_rule, 0, 1))), 0)")
    ).scalar()
    sizes = partial_counts.groupBy("user_id").agg(
        F.expr("count(node_id) AS seed_count"),
        F.expr("coalesce(sum(strict), 0) AS strict_paths"),
        F.expr("coalesce(sum(loose), 0) AS loose_paths"),
        F.expr("coalesce(sum(paths), 0) AS association_paths"),
    )
    return sizes.withColumn(
        "association_paths", sizes.association_paths + general_path_count
    )


def _top_by_cost(sketches: DataFrame, key: str, cost_expr: str) -> StagedFrame:
    """Return the top rows by the SQL ``cost_expr``, capped so they can be broadcast regardless of graph size."""
    return stage(
        top_n_per_group(sketches, [f"-({cost_expr})", key], MAX_SHARED_SKETCHES).drop(
            "rank"
        )
    )


def _merge_sketches(
    sketches: DataFrame, references: StagedFrame, shared: DataFrame, per: str, rows: int
) -> DataFrame:
    """Merge each ``per`` group's ``sketches`` with the ``shared`` sketches listed for it in ``references``.

    The shared sketches are broadcast-joined after the shuffle. ``rows`` bounds the row count of ``sketches``.
    """
    num_partitions = get_task_count_for_rows(
        shared.sparkSession, rows + ROWS_PER_SKETCH * references.rows
    )
    repartitioned = union_all(sketches, references.frame).repartition(
        num_partitions, per
    )
    join_keys = [name for name in shared.columns if name != "sketch"]
    joined = repartitioned.join(
        F.broadcast(shared.withColumnRenamed("sketch", "shared")), join_keys, "left"
    )
    return joined.groupBy(per).agg(
        F.expr("hll_union_agg(coalesce(sketch, shared)) AS sketch")
    )


def _seed_sketches(
    edges: DataFrame, seeds: StagedFrame
) -> tuple[StagedFrame, DataFrame]:
    """Return each seed's adjacent ``hubs`` and merged ``sketch`` of non-hub neighbourhoods, plus the hub sketches."""
    first_hops = stage(
        hops_from(edges, seeds).selectExpr("node_id", "neighbor_id").distinct()
    )
    neighbor_sketches = stage(
        hops_from(edges, first_hops.select("neighbor_id AS node_id"))
        .selectExpr(
            "node_id AS middle", "explode(array(node_id, neighbor_id)) AS reached"
        )
        .groupBy(F.expr("middle AS neighbor_id"))
        .agg(
            F.expr(f"hll_sketch_agg(reached, {HLL_LG_CONFIG_K}) AS sketch"),
            F.expr("count(*) AS mentions"),
        )
    )
    hubs = _top_by_cost(
        neighbor_sketches.frame.where(f"length(sketch) > {LARGE_SKETCH_BYTES}"),
        "neighbor_id",
        "mentions",
    ).frame
    hub_ids = hubs.selectExpr("neighbor_id", "neighbor_id AS hub_id")
    flagged_hops = first_hops.frame.join(F.broadcast(hub_ids), "neighbor_id", "left")
    combined = union_all(
        lookup_join(
            flagged_hops.where("hub_id IS NULL"), neighbor_sketches, "neighbor_id"
        ),
        flagged_hops.where("hub_id IS NOT NULL"),
    )
    agg_exprs = F.expr("hll_union_agg(sketch) AS sketch"), F.expr(
        "collect_list(hub_id) AS hubs"
    )
    return stage(combined.groupBy("node_id").agg(*agg_exprs)), hubs.selectExpr(
        "neighbor_id AS hub_id", "sketch"
    )


def estimate_loose_reach(edges: DataFrame, seeds: StagedFrame) -> DataFrame:
    """For each user with seeds, estimate the distinct node count within two hops of them as ``approx_nodes``.

    Each neighbourhood becomes a HyperLogLog sketch of bounded size, which is merged per seed and then per user. The
    sketches of the largest hubs and most expensive seeds are broadcast, so only their ids are shuffled for each
    seed and user. This only affects performance: every sketch is merged either way.
    """
    per_seed, hub_sketches = _seed_sketches(edges, seeds)
    user_counts = seeds.frame.groupBy("node_id").agg(F.expr("count(*) AS users"))
    seed_sizes = per_seed.frame.selectExpr(
        "*", f"length(sketch) + {LARGE_SKETCH_BYTES} * size(hubs) AS bytes"
    )
    large_seeds = seed_sizes.where(f"bytes > {LARGE_SKETCH_BYTES}").join(
        user_counts.where("users > 1"), "node_id"
    )
    shared_seeds = _top_by_cost(large_seeds, "node_id", "(users - 1) * bytes")
    hub_references = stage(
        shared_seeds.frame.selectExpr("node_id", "explode(hubs) AS hub_id")
    )
    merged_seed_sketches = stage(
        _merge_sketches(
            shared_seeds.frame.select("node_id", "sketch"),
            hub_references,
            hub_sketches,
            "node_id",
            shared_seeds.rows,
        )
    )
    shared = union_all(
        merged_seed_sketches.frame.selectExpr("true AS is_seed", "node_id", "sketch"),
        hub_sketches.selectExpr("false AS is_seed", "hub_id AS node_id", "sketch"),
    )

    flagged_seeds = seeds.frame.join(
        F.broadcast(shared_seeds.frame.selectExpr("node_id", "true AS is_seed")),
        "node_id",
        "left",
    )
    regular_seeds = stage(
        lookup_join(flagged_seeds.where("is_seed IS NULL"), per_seed, "node_id", "left")
    )
    references = union_all(
        flagged_seeds.where("is_seed").select("user_id", "is_seed", "node_id"),
        regular_seeds.frame.selectExpr(
            "user_id", "false AS is_seed", "explode(hubs) AS node_id"
        ),
    )
    regular_sketches = regular_seeds.frame.groupBy("user_id").agg(
        F.expr("hll_union_agg(sketch) AS sketch")
    )
    user_sketches = _merge_sketches(
        regular_sketches,
        stage(references.distinct()),
        shared,
        "user_id",
        regular_seeds.rows,
    )
    estimates = user_sketches.selectExpr(
        "user_id", "hll_sketch_estimate(sketch) AS nodes"
    )
    combined = union_all(seeds.frame.selectExpr("user_id", "1 AS seed"), estimates)
    return combined.groupBy("user_id").agg(
        F.expr("count(seed) AS seed_count"), F.expr("max(nodes) AS approx_nodes")
    )
