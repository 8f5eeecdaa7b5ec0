"""Build summary paths: one edge or two distinct consecutive edges, traversed in either direction.

A path consists of four arrays in traversal order: ``node_ids``, ``edge_ids``, ``path_nodes`` (captions) and
``relationships`` (edge types). There are far more paths than hops, so hops are filtered and captioned
first. The many-to-many join that expands them runs last, and its output is never shuffled.

``captions`` is a staged frame of ``node_id`` and ``caption``, or ``None`` to leave all captions null.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphdigest.operators.adjacency import graph_key, hops_from
from graphdigest.operators.requests import SeededRequests
from graphdigest.runtime.joins import (
    broadcast_if_small,
    many_to_many_join,
    get_task_count_for_rows,
    plan_join_from_counts,
    lookup_join,
    semi_join,
    plan_join,
    salted_join,
    union_all,
)
from graphdigest.runtime.staging import StagedFrame, stage
from graphdigest.runtime.threads import together

PATH_COLUMNS = ("node_ids", "edge_ids", "path_nodes", "relationships")
REQUEST_KEY = ("request_id", "user_id")

# Number of consecutive staged paths batched into one caption lookup.
PATHS_PER_BLOCK = 64


def _filter_captions(
    nodes: StagedFrame, captions: StagedFrame | None
) -> StagedFrame | None:
    """Filter a large captions table to ``nodes``, so that captions for a few hubs can be joined without a shuffle."""
    if captions is None or captions.is_small:
        return captions
    return stage(
        semi_join(captions.frame, nodes, [*graph_key(captions.frame), "node_id"])
    )


def _prefix_caption_columns(captions: StagedFrame, prefix: str) -> StagedFrame:
    return captions.select(
        *graph_key(captions.frame),
        f"node_id AS {prefix}_id",
        f"caption AS {prefix}_caption",
    )


def join_captions(
    df: DataFrame, captions: StagedFrame | None, *prefixes: str
) -> DataFrame:
    """Add ``<prefix>_caption`` by joining on ``<prefix>_id``, for each of ``prefixes``."""
    if captions is None:
        return df
    for prefix in prefixes:
        df = lookup_join(
            df,
            _prefix_caption_columns(captions, prefix),
            [*graph_key(captions.frame), f"{prefix}_id"],
            "left",
        )
    return df


def flag_hops_to_nodes(
    hops: DataFrame, nodes: StagedFrame, flag_column: str, *extra_keys: str
) -> DataFrame:
    """Add ``flag_column``, which is true for hops that end at one of ``nodes`` and null otherwise."""
    return lookup_join(
        hops,
        nodes.select(*extra_keys, "node_id AS neighbor_id", f"true AS {flag_column}"),
        [*extra_keys, "neighbor_id"],
        "left",
    )


def _caption(hops: DataFrame, prefix: str) -> str:
    return (
        f"{prefix}_caption" if f"{prefix}_caption" in hops.columns else "string(NULL)"
    )


def _path_parts(hops: DataFrame) -> dict[str, tuple[str, str]]:
    """Map each path column to the SQL for its first-hop and second-hop array elements."""
    return {
        "node_ids": ("node_id, neighbor_id", "next_id"),
        "edge_ids": ("edge_id", "next_edge_id"),
        "path_nodes": (
            f"{_caption(hops, 'node')}, {_caption(hops, 'neighbor')}",
            _caption(hops, "next"),
        ),
        "relationships": ("edge_type", "next_edge_type"),
    }


def as_second_hops(
    hops: DataFrame, *extra_keys: str, backwards: bool = False
) -> DataFrame:
    """Rename hop columns for a join to first hops on ``neighbor_id``, reversing the hops if ``backwards`` is set."""
    source, target = ("neighbor", "node") if backwards else ("node", "neighbor")
    return hops.selectExpr(
        *extra_keys,
        f"{source}_id AS neighbor_id",
        f"{target}_id AS next_id",
        f"{_caption(hops, target)} AS next_caption",
        "edge_id AS next_edge_id",
        "edge_type AS next_edge_type",
    )


def one_edge_paths(hops: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert each hop to a one-edge path."""
    return hops.selectExpr(
        *extra_columns,
        *(
            f"array({first}) AS {name}"
            for name, (first, _) in _path_parts(hops).items()
        ),
    )


def hop_pairs_to_paths(hop_pairs: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert joined pairs of first and second hops to paths.

    Backtracking over the same edge is not a valid two-edge path. Each first hop has exactly one such pair,
    which represents its one-edge path, so a single join produces paths of both lengths.
    """
    array_exprs = [
        f"IF(edge_id = next_edge_id, array({first}), array({first}, {second})) AS {name}"
        for name, (first, second) in _path_parts(hop_pairs).items()
    ]
    return hop_pairs.selectExpr(*extra_columns, *array_exprs)


def connecting_paths(
    edges: DataFrame, anchors: StagedFrame, captions: StagedFrame | None = None
) -> DataFrame:
    """Return all paths whose endpoints are both in the distinct ``anchors``, in both directions.

    Both halves of such a path are hops from an anchor, so only those hops are self-joined on ``neighbor_id``.
    The cost of a hub depends on how many of its edges lead to anchors, not on its total degree.
    """
    graph_columns = graph_key(edges)
    join_key = [*graph_columns, "neighbor_id"]
    anchor_hops = hops_from(edges, anchors)
    join_plan, anchor_captions = together(
        edges.sparkSession,
        lambda: plan_join(anchor_hops, anchor_hops, join_key),
        lambda: _filter_captions(anchors, captions),
    )
    captioned_hops = join_captions(anchor_hops, anchor_captions, "node")
    first_hops = flag_hops_to_nodes(
        captioned_hops, anchors, "ends_at_anchor", *graph_columns
    )
    if captions is not None:
        # Join on the unsalted key, so that the self-join below can reuse this shuffle.
        first_hops = first_hops.join(
            broadcast_if_small(_prefix_caption_columns(captions, "neighbor")),
            join_key,
            "left",
        )
    hop_pairs = salted_join(
        first_hops,
        as_second_hops(captioned_hops, *graph_columns, backwards=True),
        join_key,
        join_plan,
    )
    return hop_pairs_to_paths(
        hop_pairs.where("edge_id != next_edge_id OR ends_at_anchor"), *graph_columns
    )


def seed_hops(
    edges: DataFrame,
    seeds: StagedFrame,
    captions: StagedFrame | None = None,
    sieve: bool = False,
) -> DataFrame:
    """Join each row of ``seeds`` to the hops from its node. A shared seed's hops are captioned only once.

    With ``sieve``, the hops are selected by an approximate prefilter, avoiding an extra shuffle. The result is the same.
    """
    hops = join_captions(hops_from(edges, seeds, exact=not sieve), captions, "neighbor")
    if captions is None or captions.is_small:
        return many_to_many_join(
            join_captions(hops, captions, "node"), seeds, "node_id"
        )
    # When the caption join needs a shuffle, it is cheaper to join to the seeds than to each of their hops.
    return many_to_many_join(
        hops,
        stage(join_captions(seeds.frame, _filter_captions(seeds, captions), "node")),
        "node_id",
    )


def strict_paths(
    edges: DataFrame, seeds: StagedFrame, captions: StagedFrame | None = None
) -> DataFrame:
    """Return the one-edge paths that start at each request's seeds."""
    return one_edge_paths(
        seed_hops(edges, seeds.select(*REQUEST_KEY, "node_id"), captions), *REQUEST_KEY
    )


def loose_paths(
    edges: DataFrame,
    seeds: StagedFrame,
    captions: StagedFrame | None = None,
    first_hops: DataFrame | None = None,
) -> DataFrame:
    """Return all paths that start at each request's seeds, reusing precomputed ``first_hops`` if provided."""
    request_hops = stage(
        seed_hops(
            edges if first_hops is None else first_hops,
            seeds.select(*REQUEST_KEY, "node_id"),
            captions,
        )
    )
    next_hops = join_captions(
        hops_from(edges, request_hops.select("neighbor_id AS node_id")),
        captions,
        "neighbor",
    )
    return hop_pairs_to_paths(
        many_to_many_join(request_hops, as_second_hops(next_hops), "neighbor_id"),
        *REQUEST_KEY,
    )


def request_specific_paths(
    first_hops: DataFrame,
    seeds: StagedFrame,
    rule_hops: DataFrame,
    rule_nodes: StagedFrame,
    captions: StagedFrame | None = None,
    thin: Callable[..., DataFrame] = lambda hops, *join_key: hops,
) -> DataFrame:
    """Return the paths in each request's association summary that are not in the general summary.

    These paths connect a seed that is not a rule node to a seed or a rule node.
    ``first_hops`` contains the hops from the seeds, and ``rule_hops`` those from the rule nodes.
    Callers that need only some paths can prune the hops with ``thin``, which receives them and their join key columns.
    """
    non_rule_seeds = stage(
        lookup_join(
            seeds.frame.selectExpr(*REQUEST_KEY, "node_id"),
            rule_nodes,
            "node_id",
            "anti",
        )
    )
    hops = thin(
        seed_hops(first_hops, non_rule_seeds, captions), "request_id", "neighbor_id"
    )
    hops = flag_hops_to_nodes(hops, non_rule_seeds, "ends_at_seed", "request_id")
    request_hops, rule_captions = together(
        rule_hops.sparkSession,
        lambda: stage(flag_hops_to_nodes(hops, rule_nodes, "ends_at_rule_node")),
        lambda: _filter_captions(rule_nodes, captions),
    )

    hops_to_seeds = as_second_hops(request_hops.frame, "request_id", backwards=True)
    seed_hop_pairs = many_to_many_join(
        request_hops, hops_to_seeds, ["request_id", "neighbor_id"]
    )

    matched_rule_hops = join_captions(
        thin(semi_join(rule_hops, request_hops, "neighbor_id"), "neighbor_id"),
        rule_captions,
        "node",
    )
    paths_to_rule_nodes = union_all(
        one_edge_paths(request_hops.frame.where("ends_at_rule_node"), *REQUEST_KEY),
        hop_pairs_to_paths(
            many_to_many_join(
                request_hops,
                as_second_hops(matched_rule_hops, backwards=True),
                "neighbor_id",
            ),
            *REQUEST_KEY,
        ),
    )
    bidirectional_paths = paths_to_rule_nodes.selectExpr(
        "*", "explode(array(false, true)) AS flipped"
    ).selectExpr(
        *REQUEST_KEY,
        *(f"IF(flipped, reverse({name}), {name}) AS {name}" for name in PATH_COLUMNS),
    )
    return union_all(
        hop_pairs_to_paths(
            seed_hop_pairs.where("edge_id != next_edge_id OR ends_at_seed"),
            *REQUEST_KEY,
        ),
        bidirectional_paths,
    )


def fan_out_to_requests(paths: DataFrame, start_nodes: StagedFrame) -> DataFrame:
    """Replicate each path, within its current partition, for the requests that have its first node in ``start_nodes``."""
    keyed_paths = paths.selectExpr("node_ids[0] AS node_id", *PATH_COLUMNS)
    return many_to_many_join(
        keyed_paths, start_nodes, "node_id", scatter=False
    ).selectExpr(*REQUEST_KEY, *PATH_COLUMNS)


def shared_paths(
    general_paths: DataFrame, requests: SeededRequests, rule_nodes: StagedFrame
) -> DataFrame:
    """Fan out the paths between rule nodes, which are computed once, to every association request."""
    return fan_out_to_requests(
        general_paths, stage(requests.with_rule_nodes(rule_nodes))
    )


def _block_captions(
    blocks: DataFrame,
    visit_counts: StagedFrame,
    captions: StagedFrame,
    num_partitions: int,
) -> DataFrame:
    """Return the node ``_ids`` and their ``_captions`` as parallel arrays for each ``_block`` of paths."""
    join_plan = plan_join_from_counts(
        visit_counts.frame.selectExpr("node_id", "visits AS lefts", "1 AS rights"),
        "node_id",
        held=True,
    )
    captioned_nodes = salted_join(
        blocks.selectExpr("_block", "explode(node_ids) AS node_id"),
        captions.frame,
        "node_id",
        join_plan,
    )
    return (
        captioned_nodes.repartition(num_partitions, "_block")
        .distinct()
        .groupBy("_block")
        .agg(F.expr("collect_list(struct(node_id, caption)) AS found"))
        .selectExpr("_block", "found.node_id AS _ids", "found.caption AS _captions")
    )


def _join_captions_in_blocks(
    paths: StagedFrame, visit_counts: StagedFrame, captions: StagedFrame
) -> DataFrame:
    """Populate ``path_nodes`` from captions too large to broadcast, shuffling the paths only once.

    Only the node ids of each block of paths are joined to the captions, producing one caption array per block. This
    avoids skew from hubs and from the null third node of one-edge paths. Staged paths keep their row order, so block
    assignment is deterministic across retries.
    """
    columns = paths.frame.columns
    num_partitions = get_task_count_for_rows(paths.frame.sparkSession, 3 * paths.rows)
    blocks = paths.frame.selectExpr(
        "*", f"monotonically_increasing_id() DIV {PATHS_PER_BLOCK} AS _block"
    )
    # Flattening these short arrays into scalar columns greatly reduces the shuffle size.
    max_lengths = {"node_ids": 3, "edge_ids": 2, "relationships": 2}
    flat_exprs = [name for name in columns if name not in PATH_COLUMNS]
    array_exprs = {}
    for name in (name for name in columns if name in max_lengths):
        element_columns = [f"_{name}{index}" for index in range(max_lengths[name])]
        flat_exprs += [
            f"get({name}, {index}) AS {column}"
            for index, column in enumerate(element_columns)
        ]
        array_exprs[name] = (
            f"slice(array({', '.join(element_columns)}), 1, {max_lengths[name]} - _short) AS {name}"
        )
    captions_sql = ", ".join(
        f"get(_captions, int(array_position(_ids, _node_ids{index})) - 1)"
        for index in range(3)
    )
    array_exprs["path_nodes"] = (
        f"slice(array({captions_sql}), 1, 3 - _short) AS path_nodes"
    )
    flat_paths = blocks.selectExpr(
        "_block", "3 - size(node_ids) AS _short", *flat_exprs
    ).repartition(num_partitions, "_block")
    flat_paths = flat_paths.join(
        _block_captions(blocks, visit_counts, captions, num_partitions).hint("merge"),
        "_block",
        "left",
    )
    return flat_paths.selectExpr(*(array_exprs.get(name, name) for name in columns))


def with_captions(
    paths: StagedFrame, get_captions: Callable[[StagedFrame], DataFrame]
) -> DataFrame:
    """Populate ``path_nodes`` on existing paths, looking up only visited nodes. This is cheaper for sampled paths."""
    visits = paths.frame.selectExpr("explode(node_ids) AS node_id")
    visit_counts = stage(visits.groupBy("node_id").agg(F.expr("count(*) AS visits")))
    captions = stage(get_captions(visit_counts.select("node_id")))
    if not captions.is_small:
        return _join_captions_in_blocks(paths, visit_counts, captions)
    prefixes = ("first", "second", "third")
    keyed_paths = paths.frame.selectExpr(
        "*",
        *(
            f"get(node_ids, {index}) AS {prefix}_id"
            for index, prefix in enumerate(prefixes)
        ),
    )
    path_nodes_sql = "slice(array(first_caption, second_caption, third_caption), 1, size(node_ids)) AS path_nodes"
    columns = [
        path_nodes_sql if name == "path_nodes" else name for name in paths.frame.columns
    ]
    return join_captions(keyed_paths, captions, *prefixes).selectExpr(*columns)
