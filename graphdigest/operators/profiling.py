"""Graph-wide profiling by label, edge type and property. Each profile is pre-aggregated before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphdigest.functions.naming import EXPLODE_LABELS_SQL
from graphdigest.functions.properties import is_placeholder
from graphdigest.operators.adjacency import with_neighbor_counts
from graphdigest.operators.nodes import node_kinds
from graphdigest.runtime.joins import (
    CELLS_PER_TASK,
    lookup_join,
    plan_join,
    salted_join,
    union_all,
)
from graphdigest.runtime.staging import stage

PERCENTILES = (25, 50, 75, 90, 99)

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# 16,384 registers per sketch give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def graph_size(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return one row with the counts of nodes, unlabelled nodes, edges and self-loops."""
    elements = union_all(
        nodes.selectExpr("size(labels) = 0 AS unlabelled"),
        edges.selectExpr("src_id = dst_id AS loop"),
    )
    return elements.selectExpr(
        "count(unlabelled) AS node_count",
        "count_if(unlabelled) AS unlabelled_nodes",
        "count(loop) AS edge_count",
        "count_if(loop) AS self_loops",
    )


def schema_graph(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Count edges and distinct source and target nodes per source kind, edge type and target kind.

    The task count scales with the edge count and hub edges are salted, so per-task data stays bounded as the graph
    grows. Non-hub nodes are counted within a single task; only hub ids are shuffled again for deduplication.
    """
    kinds = stage(node_kinds(nodes))
    join_plan = plan_join(
        edges.selectExpr("stack(2, src_id, dst_id) AS node_id"),
        kinds.frame,
        "node_id",
        held=True,
    )
    edges = edges.select("src_id", "dst_id", "edge_type")
    for id_col, kind_col in (("src_id", "source_kind"), ("dst_id", "target_kind")):
        edges = edges.withColumnRenamed(id_col, "node_id")
        if kinds.is_small:
            edges = lookup_join(edges, kinds, "node_id", "left")
        else:
            edges = salted_join(edges, kinds.frame, "node_id", join_plan, "left")
        edges = edges.selectExpr(
            "* EXCEPT (node_id, node_kind)",
            f"node_id AS {id_col}",
            f"nvl(node_kind, '') AS {kind_col}",
        )

    group_cols = ("source_kind", "edge_type", "target_kind")
    endpoints_sql = "stack(2, true, src_id, false, dst_id) AS (is_source, node_id)"
    endpoints = edges.selectExpr(
        *group_cols, "xxhash64(src_id, dst_id) AS salt", endpoints_sql
    )
    if join_plan.hot is None:
        endpoints = endpoints.selectExpr("*", "bigint(NULL) AS hub_id")
    else:
        endpoints = endpoints.join(
            F.broadcast(join_plan.hot.selectExpr("node_id", "node_id AS hub_id")),
            "node_id",
            "left",
        )
    return (
        endpoints.withColumn(
            "salt",
            F.expr(
                f"IF(hub_id IS NULL, 0, pmod(salt, {join_plan.tasks * CELLS_PER_TASK}))"
            ),
        )
        .repartition(join_plan.tasks, "node_id", "salt")
        .groupBy(*group_cols, "is_source", "hub_id", "node_id", "salt")
        .agg(F.expr("count(*) AS edges"))
        .groupBy(*group_cols, "is_source", "hub_id")
        .agg(
            F.expr("sum(edges) AS edges"),
            F.expr("IF(hub_id IS NULL, count(node_id), 1) AS nodes"),
        )
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(edges) FILTER (WHERE is_source) AS edge_count"),
            F.expr("sum(nodes) FILTER (WHERE is_source) AS source_nodes"),
            F.expr("sum(nodes) FILTER (WHERE NOT is_source) AS target_nodes"),
        )
    )


def property_completeness(nodes: DataFrame) -> DataFrame:
    """Count the nodes with a known, placeholder or missing value per label and property."""
    # Append a null entry to each node to get the node count per label in the same pass.
    entries = nodes.selectExpr("props", EXPLODE_LABELS_SQL).selectExpr(
        "label", "inline(array_append(map_entries(props), NULL)) AS (property, value)"
    )
    counts = (
        entries.where("property IS NULL OR value IS NOT NULL")
        .groupBy("label", "property")
        .agg(
            F.expr("count(*) AS present"),
            F.count_if(is_placeholder("value")).alias("unknown_count"),
        )
    )
    totals = counts.selectExpr("*", "max(present) OVER (PARTITION BY label) AS nodes")
    return totals.where("property IS NOT NULL").selectExpr(
        "label",
        "property",
        "present - unknown_count AS known_count",
        "unknown_count",
        "nodes - present AS missing_count",
        "(present - unknown_count) / nodes AS known_share",
    )


def estimate_property_cardinality(nodes: DataFrame) -> DataFrame:
    """Return the non-null value count and approximate distinct count per label and property."""
    labelled = nodes.selectExpr("props", EXPLODE_LABELS_SQL)
    values = labelled.selectExpr("label", "explode(props) AS (property, value)").where(
        "value IS NOT NULL"
    )
    # Hash the values first because the HLL sketch ignores empty strings.
    estimate_sql = (
        f"hll_sketch_estimate(hll_sketch_agg(xxhash64(value), {HLL_LG_CONFIG_K}))"
    )
    return values.groupBy("label", "property").agg(
        F.expr("count(*) AS value_count"),
        F.expr(f"least({estimate_sql}, count(*)) AS approx_distinct"),
    )


def estimate_degree_quantiles(
    nodes: DataFrame, edges: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate the ``degree`` (distinct neighbour count) at each ``percentile`` per node kind."""
    fractions_sql = ", ".join(f"{percentile / 100!r}D" for percentile in percentiles)
    degree_stats = (
        with_neighbor_counts(node_kinds(nodes), edges)
        .groupBy("node_kind")
        .agg(
            F.expr("count(*) AS node_count"),
            F.expr(
                f"percentile_approx(neighbor_count, array({fractions_sql}), {QUANTILE_ACCURACY}) AS degrees"
            ),
        )
    )
    explode_sql = f"inline(arrays_zip(array({', '.join(map(str, percentiles))}), degrees)) AS (percentile, degree)"
    return degree_stats.selectExpr("*", explode_sql).selectExpr(
        "node_kind", "percentile", "node_count", "degree"
    )
