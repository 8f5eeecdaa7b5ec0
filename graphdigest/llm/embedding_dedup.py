"""Find near-duplicate embeddings with a tiled all-pairs cosine similarity join in PCA order.

1. Deduplicate identical vectors and compute the principal axes from the covariance of the distinct vectors.
2. Unit vectors with cosine similarity ``t`` are ``sqrt(2 - 2t)`` apart. Split each oversized cell into strips of that
   width along the next axis, and replicate each vector to neighboring cells within that distance. See Shim,
   Srikant and Agrawal, "High-dimensional Similarity Joins" (1997).
3. Group each cell's primary vectors and replicas into tiles of bounded size. Each task accumulates dot products axis
   by axis, prunes pairs that cannot reach the threshold, and returns each vector's link count and local leader.
4. Compute the connected components of the vector-to-leader edges to get the duplicate groups.

Every similar pair is compared in exactly one tile, so no link is missed or counted twice. Pairs are never
materialized as rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphdigest.llm.batches import make_arrow_udf
from graphdigest.llm.cosine_tiles import (
    TOLERANCE,
    PrincipalAxes,
    as_matrix,
    second_moments,
)
from graphdigest.llm.minhash import find_component_leaders
from graphdigest.operators.components import with_component_ids
from graphdigest.runtime.files import Folder
from graphdigest.runtime.joins import lookup_join, union_all
from graphdigest.runtime.staging import StagedFrame, keep, scratch_folder, stage
from graphdigest.runtime.workers import add_library_to_worker_path

# Maximum number of axes used to partition cells, and minimum strip width along each axis.
PARTITION_AXES = 32
MIN_STRIP_WIDTH = 1 / 16

_LINKS_SCHEMA = pa.schema(dict.fromkeys(["node_id", "leader", "links"], pa.int64()))


@dataclass(frozen=True)
class CosineSettings:
    """Settings for linking vectors whose cosine similarity is at least ``threshold``.

    A tile holds two blocks of about ``block_vectors`` vectors. They are multiplied in batches of at most
    ``run_vectors``, so large blocks reduce shuffling without quadratic memory growth.
    """

    threshold: float = 0.98
    block_vectors: int = 8192
    run_vectors: int = 1024

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(self.block_vectors, self.run_vectors) < 1:
            raise ValueError(
                f"The threshold must be in (0, 1] and the sizes positive, got {self}."
            )


def _hash_vectors(vectors: DataFrame, within: str | None) -> DataFrame:
    """Return ``vec_id``, ``vector``, the initial ``cell`` and a ``digest``, which is null for unlinkable rows."""
    rows = vectors.select(
        "vec_id",
        F.col("embedding").alias("vector"),
        (F.col(within) if within else F.lit(0)),
    )
    is_valid = """scope IS NOT NULL AND exists(vector, x -> x != 0)
        AND forall(vector, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"""
    return rows.toDF("vec_id", "vector", "scope").selectExpr(
        "vec_id",
        "vector",
        "to_json(struct(scope, size(vector) AS width)) AS cell",
        f"IF({is_valid}, unhex(sha2(to_json(struct(scope, vector)), 256)), NULL) AS digest",
    )


def _fit_principal_axes(nodes: DataFrame) -> PrincipalAxes:
    """Fit PCA to all vectors of the most common dimension, collecting only one moment matrix to the driver."""
    top_dims = (
        nodes.groupBy(F.size("vector").alias("width"))
        .count()
        .orderBy(F.desc("count"), "width")
        .take(1)
    )
    if not top_dims:
        return PrincipalAxes(np.zeros((0, 0)))
    dim = top_dims[0].width
    add_library_to_worker_path(nodes.sparkSession)
    vectors = nodes.select("vector").where(F.size("vector") == dim)
    partial_moments = vectors.mapInArrow(
        partial(second_moments, dim), "row long, column long, moment double"
    )
    totals = (
        partial_moments.groupBy("row", "column")
        .agg(F.sum("moment").alias("moment"))
        .toArrow()
    )
    moments = np.zeros((dim + 1, dim + 1))
    moments[totals["row"].to_numpy(), totals["column"].to_numpy()] = totals[
        "moment"
    ].to_numpy()
    return PrincipalAxes.from_moments(moments)


def _split_on_next_axis(assignments: DataFrame, radius: float) -> DataFrame:
    """Assign each vector to a strip along the next axis and replicate it to adjacent strips within ``radius``.

    ``gap`` is the vector's squared distance from the cell. A primary vector (``resides``) is only replicated to the
    next higher strip, to avoid comparing a pair twice.
    """
    width = max(radius, MIN_STRIP_WIDTH)
    strips = assignments.selectExpr(
        "*",
        f"(leading[0] - middle) / {width!r}D AS strip",
        "explode(array(-1, 0, 1)) AS step",
    )
    boundary_distance = (
        f"abs(step) * {width!r}D * (floor(strip) + IF(step > 0, 1, 0) - strip)"
    )
    reassigned = strips.where("step >= 0 OR NOT resides").selectExpr(
        "node_id",
        "concat(cell, '/', floor(strip) + step) AS cell",
        "resides AND step = 0 AS resides",
        f"gap + pow({boundary_distance}, 2) AS gap",
        f"slice(leading, 2, {PARTITION_AXES}) AS leading",
    )
    return reassigned.where(F.col("gap") <= radius**2)


def _assign_cells(
    nodes: DataFrame, axes: PrincipalAxes, settings: CosineSettings, scratch: Folder
) -> DataFrame:
    """Return one row per ``node_id`` and ``cell``. ``resides`` is true in the primary cell and false for replicas."""
    project_udf = make_arrow_udf(
        nodes.sparkSession, partial(axes.leading, PARTITION_AXES), "array<double>"
    )
    projected = nodes.select(
        "node_id", "cell", project_udf(F.col("vector")).alias("leading")
    )
    pending = keep(projected.selectExpr("*", "true AS resides", "0D AS gap"), scratch)
    finalized = []
    while True:
        cells = (
            pending.where("resides")
            .selectExpr("cell", "get(leading, 0) AS along")
            .groupBy("cell")
        )
        cell_stats = cells.agg(
            F.expr(
                f"count(*) > {settings.block_vectors} AND max(along) - min(along) > {TOLERANCE} AS splits"
            ),
            F.expr("percentile_approx(along, 0.5, 100) AS middle"),
        )
        oversized = stage(cell_stats.where("splits").drop("splits"), scratch)
        if not oversized.rows:
            return union_all(*finalized, pending).select("node_id", "cell", "resides")
        finalized.append(lookup_join(pending, oversized, "cell", "anti"))
        pending = keep(
            _split_on_next_axis(
                lookup_join(pending, oversized, "cell"),
                math.sqrt(2 - 2 * settings.threshold + TOLERANCE),
            ),
            scratch,
        )


def _assign_tiles(assignments: DataFrame, cells: StagedFrame) -> DataFrame:
    """Hash-partition each cell into blocks and pair the blocks into tiles.

    Primary vectors go to the first ``own`` blocks and replicas to the next ``other`` blocks. Replica blocks are never
    paired with each other.
    """
    block = "IF(resides, pmod(xxhash64(node_id), own), own + pmod(xxhash64(node_id), other)) AS block"
    partner = "explode(sequence(0L, IF(resides, own + other, own) - 1)) AS partner"
    paired = lookup_join(assignments, cells, "cell").selectExpr("*", block, partner)
    tile_key = (
        "cell",
        "least(block, partner) AS low",
        "greatest(block, partner) AS high",
    )
    return paired.selectExpr(*tile_key, "block", "node_id", "copies", "vector")


def _link_similar_vectors(
    axes: PrincipalAxes, threshold: float, left: pa.Table, right: pa.Table
) -> pa.Table:
    """Compare two batches, or one with itself, and return each linked vector's ``links`` count and ``leader``."""
    combined = left if left is right else pa.concat_tables([left, right])
    matrix = as_matrix(combined["vector"].combine_chunks())
    right_offset = len(combined) - len(right)
    rows, columns = axes.close_pairs(
        matrix[: len(left)], matrix[right_offset:], threshold
    )
    adjacency = np.zeros((len(combined), len(combined)), bool)
    adjacency[rows, columns + right_offset] = adjacency[
        columns + right_offset, rows
    ] = True
    np.fill_diagonal(adjacency, False)
    matched = np.flatnonzero(adjacency.any(axis=1))
    copies = combined["copies"].to_numpy()
    node_ids = combined["node_id"].to_numpy()[matched]
    link_counts = np.array([copies[adjacency[i]].sum() for i in matched], np.int64)
    return pa.table(
        {
            "node_id": node_ids,
            "leader": node_ids[
                find_component_leaders(adjacency[np.ix_(matched, matched)])
            ],
            "links": link_counts,
        }
    )


def _compare_tile(
    axes: PrincipalAxes, settings: CosineSettings, tile: pa.Table
) -> pa.Table:
    def split_block(block: pa.Scalar) -> list[pa.Table]:
        rows = tile.filter(pc.equal(tile["block"], block))
        return [
            rows.slice(start, settings.run_vectors)
            for start in range(0, len(rows), settings.run_vectors)
        ]

    low, high = tile["low"][0], tile["high"][0]
    batch_pairs = (
        combinations_with_replacement(split_block(low), 2)
        if low == high
        else product(split_block(low), split_block(high))
    )
    results = [
        _LINKS_SCHEMA.empty_table(),
        *(
            _link_similar_vectors(axes, settings.threshold, *pair)
            for pair in batch_pairs
        ),
    ]
    totals = (
        pa.concat_tables(results)
        .group_by(["node_id", "leader"], use_threads=False)
        .aggregate([("links", "sum")])
    )
    return totals.rename_columns({"links_sum": "links"})


def _compute_similarity_links(
    nodes: DataFrame, settings: CosineSettings, scratch: Folder
) -> DataFrame:
    spark = nodes.sparkSession
    axes = _fit_principal_axes(nodes)
    assignments = _assign_cells(nodes, axes, settings, scratch)
    broadcast_axes = spark.sparkContext.broadcast(axes)
    cell_sizes = assignments.groupBy("cell").agg(
        F.count_if("resides").alias("residents"), F.count("*").alias("vectors")
    )
    cells = cell_sizes.where("residents > 0 AND vectors > 1").selectExpr(
        "cell",
        f"ceil(residents / {settings.block_vectors}) AS own",
        f"ceil((vectors - residents) / {settings.block_vectors}) AS other",
    )

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(broadcast_axes.value, settings, tile)

    tiles = _assign_tiles(
        lookup_join(
            assignments, nodes.select("node_id", "copies", "vector"), "node_id"
        ),
        stage(cells, scratch),
    )
    links = tiles.groupBy("cell", "low", "high").applyInArrow(
        compare, "node_id long, links long, leader long"
    )
    return keep(links, scratch)


def _find_duplicate_groups(
    rows: DataFrame, settings: CosineSettings, scratch: Folder
) -> StagedFrame:
    """Return ``digest``, ``n_links`` and the group's ``least_id`` for each vector with an exact or near duplicate."""
    agg_exprs = [
        "first(cell) AS cell",
        "first(vector) AS vector",
        "min(vec_id) AS vec_id",
        "count(*) AS copies",
    ]
    distinct = (
        rows.where("digest IS NOT NULL").groupBy("digest").agg(*map(F.expr, agg_exprs))
    )
    nodes = keep(
        distinct.withColumn("node_id", F.monotonically_increasing_id()), scratch
    )
    links = _compute_similarity_links(nodes, settings, scratch)
    degrees = stage(
        links.groupBy("node_id").agg(F.sum("links").alias("links")), scratch
    )
    link_counts = lookup_join(nodes, degrees, "node_id", "left").selectExpr(
        "node_id", "digest", "vec_id", "copies - 1 + coalesce(links, 0) AS n_links"
    )
    edges = links.where("node_id != leader").selectExpr(
        "node_id AS src_id", "leader AS dst_id"
    )
    members = with_component_ids(link_counts.where("n_links > 0"), edges).frame
    min_ids = members.groupBy("component_id").agg(F.min("vec_id").alias("least_id"))
    return stage(
        lookup_join(members, min_ids, "component_id").select(
            "digest", "n_links", "least_id"
        )
    )


def link_embeddings(
    vectors: DataFrame,
    within: str | None = None,
    settings: CosineSettings = CosineSettings(),
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each (``vec_id``, ``embedding``) input row.

    Two rows are linked if their vectors have the same dimension, their double-precision cosine similarity is at least
    the threshold, and they share a non-null value in the ``within`` column, if given. ``n_links`` is the number of
    other rows a row is linked to. ``component_id`` is the minimum id in its connected component, and ``kept`` marks
    the rows with that id.

    Null, empty and zero vectors, and vectors with null or non-finite elements, are never linked. Duplicate rows are
    linked to each other and get the same result. A row with a null id is never kept and never supplies a component id.
    Other columns are ignored. Empty input returns no rows.

    Exact link counts take quadratic time in the number of distinct near duplicates in a group. That work is
    distributed over tiles of bounded size.
    """
    hashed = _hash_vectors(vectors, within)
    with scratch_folder(vectors.sparkSession) as scratch:
        groups = _find_duplicate_groups(hashed, settings, scratch)
    return lookup_join(
        hashed.select("vec_id", "digest"), groups, "digest", "left"
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(least_id, vec_id) AS component_id",
        "coalesce(vec_id = coalesce(least_id, vec_id), false) AS kept",
    )
