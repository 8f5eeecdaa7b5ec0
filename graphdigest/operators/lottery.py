"""Sample each user's loose paths uniformly without enumerating them.

Node degrees give the number of paths that start with each hop and at each seed, which defines a contiguous index over
a user's paths. Sample indices (the ``ticket`` column) are drawn without replacement, and each is resolved to a seed,
a first hop and a second hop. The cost scales with the number of hops and samples, not the number of paths.
See Zhao et al., "Random Sampling over Joins Revisited" (2018).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphdigest.operators import ranking
from graphdigest.operators.adjacency import adjacency
from graphdigest.operators.paths import hop_pairs_to_paths
from graphdigest.runtime.joins import (
    broadcast_if_small,
    get_task_count_for_rows,
    lookup_join,
    union_all,
)
from graphdigest.runtime.sieve import add_bloom_filter_flag
from graphdigest.runtime.staging import StagedFrame, keep, stage
from graphdigest.runtime.threads import together
from graphdigest.settings import SAMPLE_PATHS

# A cell of hops is replicated when its sample count exceeds this multiple of its hop capacity.
SAMPLES_PER_HOP = 2

# Sort key that orders hop pairs by their paths' node and edge ids. A pair that reuses its edge is a one-edge path.
_PAIR_ORDER = (
    "node_id",
    "neighbor_id",
    "edge_id != next_edge_id",
    "next_id",
    "edge_id",
    "next_edge_id",
)


def _draw_sample_indices(
    weighted_seeds: StagedFrame, count: int, random_seed: int
) -> tuple[StagedFrame, StagedFrame]:
    """Return each user's ``path_count`` and sample indices, each relative to the start of its seed node's range.

    Distinct indices are drawn with Floyd's algorithm, using a hash as the source of randomness. They are joined
    to the seeds as one array per user.
    """
    spark = weighted_seeds.frame.sparkSession
    random_index_sql = f"pmod(xxhash64({random_seed}L, user_id, top), top + 1)"
    indices_sql = f"""aggregate(sequence(greatest(path_count - {count}, 0), path_count - 1), CAST(array() AS array<bigint>),
        (drawn, top) -> array_append(drawn, IF(array_contains(drawn, {random_index_sql}), top, {random_index_sql}))) AS numbers"""
    path_counts = weighted_seeds.frame.groupBy("user_id").agg(
        F.expr("sum(weight) AS path_count")
    )
    repartitioned = path_counts.repartition(
        get_task_count_for_rows(spark, weighted_seeds.rows), F.xxhash64("user_id")
    )
    user_indices, seed_ranges = together(
        spark,
        lambda: stage(repartitioned.selectExpr("*", indices_sql)),
        lambda: ranking.with_offsets(
            weighted_seeds.frame, "user_id", "node_id", "weight"
        ),
    )
    candidates = lookup_join(seed_ranges, user_indices, "user_id").selectExpr(
        "*", "explode(numbers) AS number"
    )
    samples = candidates.selectExpr("*", "number - start AS ticket").where(
        "ticket >= 0 AND ticket < weight"
    )
    return user_indices.select("user_id", "path_count"), stage(
        samples.select("user_id", "node_id", "ticket")
    )


def _prefilter_by_nodes(df: DataFrame, nodes: StagedFrame) -> DataFrame:
    """Filter to the ``node_id`` values in ``nodes`` with a Bloom filter, avoiding a shuffle.

    False positives are possible, but a node's rows are always either all kept or all dropped.
    """
    return (
        add_bloom_filter_flag(df, nodes, "node_id")
        .where("may_be_wanted")
        .drop("may_be_wanted")
    )


def _assign_cells(samples: DataFrame, hops: DataFrame) -> DataFrame:
    """For nodes whose hops are split into cells, assign each sample a ``cell`` and make its index relative to it.

    The range join uses bins (``slot``) as wide as the node's largest cell, so each cell overlaps at most two bins.
    """
    cell_weights = (
        hops.where("cell IS NOT NULL")
        .groupBy("node_id", "cell")
        .agg(F.expr("sum(weight) AS total"))
    )
    cell_ranges = cell_weights.selectExpr(
        "*",
        "sum(total) OVER (PARTITION BY node_id ORDER BY cell) - total AS skipped",
        "max(total) OVER (PARTITION BY node_id) AS span",
    )
    cells = stage(
        cell_ranges.selectExpr(
            "*",
            "explode(sequence(skipped DIV span, (skipped + total - 1) DIV span)) AS slot",
        )
    )
    with_span = lookup_join(
        samples, cells.where("skipped = 0").select("node_id", "span"), "node_id", "left"
    )
    binned_samples = with_span.selectExpr("*", "ticket DIV span AS slot")
    candidates = binned_samples.join(
        broadcast_if_small(cells), ["node_id", "span", "slot"], "left"
    )
    reindexed = candidates.withColumn("ticket", F.expr("ticket - coalesce(skipped, 0)"))
    return reindexed.where("cell IS NULL OR ticket >= 0 AND ticket < total").select(
        *samples.columns, "cell"
    )


def _resolve_sample_hops(
    samples: StagedFrame, node_stats: StagedFrame, hops: DataFrame
) -> DataFrame:
    """Add the ``hop`` from each sample's node whose range contains its index, and make the index relative to that hop.

    Each hop covers ``weight`` indices. Hop offsets are computed and matched to samples in a single shuffle. To handle
    skew, a hub's hops are split into cells and heavily sampled cells are replicated, so tasks sort only bounded groups.
    """
    spark = hops.sparkSession
    cell_size = ranking.CELL_ROWS
    cell_count_sql = f"IF(degree > {cell_size}, ceil(degree / {cell_size}), NULL)"
    replica_count_sql = (
        f"ceil(tickets / {SAMPLES_PER_HOP * cell_size} / coalesce({cell_count_sql}, 1))"
    )
    salt_factors = node_stats.frame.selectExpr(
        "node_id", f"{cell_count_sql} AS cells", f"{replica_count_sql} AS copies"
    )
    skewed_nodes, (hop_count,) = together(
        spark,
        lambda: stage(salt_factors.where("cells > 1 OR copies > 1")),
        node_stats.frame.agg(F.sum("degree")).first,
    )
    samples_df = samples.frame
    partition_key = ["node_id"]
    if skewed_nodes.rows:
        hops = lookup_join(hops, skewed_nodes, "node_id", "left").selectExpr(
            "*", "pmod(xxhash64(edge_id), cells) AS cell"
        )
        samples_df = lookup_join(
            _assign_cells(samples_df, hops), skewed_nodes, "node_id", "left"
        )
        salt_exprs = (
            "* EXCEPT (cell, cells, copy, copies)",
            "coalesce(cell * copies, 0) + coalesce(copy, 0) AS part",
        )
        samples_df = samples_df.selectExpr(
            "*", "pmod(xxhash64(user_id, ticket), copies) AS copy"
        ).selectExpr(*salt_exprs)
        hops = hops.selectExpr(
            "*", "explode_outer(sequence(0L, copies - 1)) AS copy"
        ).selectExpr(*salt_exprs)
        partition_key.append("part")

    def build_cumulative_window(order_by: str) -> str:
        return f"OVER (PARTITION BY {', '.join(partition_key)} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING)"

    hop_sql = "IF(ticket IS NULL, struct(start, neighbor_id, edge_id, edge_type), NULL)"
    return (
        union_all(hops, samples_df)
        .repartition(
            get_task_count_for_rows(spark, samples.rows + (hop_count or 0)),
            *partition_key,
        )
        .selectExpr(
            "*", f"sum(weight) {build_cumulative_window('edge_id')} - weight AS start"
        )
        .selectExpr(
            *samples.frame.columns,
            f"last({hop_sql}, true) {build_cumulative_window('coalesce(ticket, start), ticket')} AS hop",
        )
        .where("ticket IS NOT NULL")
        .withColumn("ticket", F.expr("ticket - hop.start"))
    )


def sample_loose_paths(
    edges: DataFrame,
    seeds: StagedFrame,
    count: int = SAMPLE_PATHS,
    random_seed: int = 0,
) -> DataFrame:
    """Sample ``count`` paths per ``user_id`` from the distinct ``seeds``, or all paths if there are fewer.

    Sampling is uniform without replacement and depends only on ``random_seed`` and the user's own paths. The paths
    have no captions. They include the user's exact ``path_count`` and are ranked by their node and edge ids.
    """
    if count < 1:
        raise ValueError("A sample must hold at least one path.")
    hops = adjacency(edges).drop("is_forward")
    degrees = stage(hops.groupBy("node_id").agg(F.expr("count(*) AS degree")))

    def compute_node_stats(samples: StagedFrame) -> StagedFrame:
        sample_counts = samples.frame.groupBy("node_id").agg(
            F.expr("count(*) AS tickets")
        )
        return stage(sample_counts.join(broadcast_if_small(degrees), "node_id"))

    neighbor_weights = degrees.select("node_id AS neighbor_id", "degree AS weight")
    first_hops = keep(
        lookup_join(_prefilter_by_nodes(hops, seeds), neighbor_weights, "neighbor_id")
    )
    seed_weights = stage(
        first_hops.groupBy("node_id").agg(F.expr("sum(weight) AS weight"))
    )
    path_counts, samples = _draw_sample_indices(
        stage(lookup_join(seeds.frame, seed_weights, "node_id")), count, random_seed
    )

    # Store each sample's first hop reversed, so that it reuses the columns of the hops it is unioned with.
    reversed_hop = (
        "hop.neighbor_id AS node_id",
        "node_id AS neighbor_id",
        "hop.edge_id",
        "hop.edge_type",
    )
    midpoint_samples = stage(
        _resolve_sample_hops(
            samples, compute_node_stats(samples), first_hops
        ).selectExpr("user_id", "ticket", *reversed_hop)
    )
    midpoint_stats = compute_node_stats(midpoint_samples)
    hop_pairs = _resolve_sample_hops(
        midpoint_samples,
        midpoint_stats,
        _prefilter_by_nodes(hops, midpoint_stats).selectExpr("*", "1L AS weight"),
    ).selectExpr(
        "user_id",
        "neighbor_id AS node_id",
        "node_id AS neighbor_id",
        "edge_id",
        "edge_type",
        "hop.neighbor_id AS next_id",
        "hop.edge_id AS next_edge_id",
        "hop.edge_type AS next_edge_type",
    )
    pairs_by_user = hop_pairs.repartition(
        get_task_count_for_rows(edges.sparkSession, midpoint_samples.rows), "user_id"
    )
    ranked = ranking.top_n_per_group(pairs_by_user, _PAIR_ORDER, count, per=["user_id"])
    return hop_pairs_to_paths(
        ranked.join(broadcast_if_small(path_counts), "user_id"),
        "user_id",
        "rank",
        "path_count",
    )
