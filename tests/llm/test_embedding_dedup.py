"""Tests that tiled cosine similarity search exactly matches an all-pairs comparison. All vectors are synthetic."""

import math
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from graphdigest.llm import embedding_dedup, queries
from graphdigest.llm.cosine_tiles import PrincipalAxes, second_moments
from graphdigest.llm.embedding_dedup import CosineSettings, link_embeddings
from tests import brute_force
from tests.events import recorded
from tests.llm.texts import add_conflicting_columns
from tests.support import collect_multiset, frame
from tests.worlds import make_edge_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_dedup(rows, threshold=0.98):
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= threshold)
        & (labels[:, None] == labels)
        & ~np.eye(len(rows), dtype=bool)
    )
    edges = make_edge_rows(ids[np.argwhere(np.triu(adjacency))].tolist())
    component_ids = {
        node: min_id
        for node, min_id, _ in brute_force.find_connected_components(
            set(ids.tolist()), edges
        )
    }
    return Counter(
        (n, degree, component_ids[n], n == component_ids[n])
        for n, degree in zip(ids.tolist(), adjacency.sum(axis=1).tolist())
    )


def make_clustered_vectors(count, dim, seed=1):
    """Generate noisy clusters with cosine similarities around 0.98, plus duplicates. One holds a third of the rows."""
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(count // 8, dim)) * np.linspace(2, 0.2, dim)
    row_centroids = centroids[
        np.where(rng.random(count) < 1 / 3, 0, rng.integers(len(centroids), size=count))
    ]
    vectors = row_centroids + rng.normal(size=row_centroids.shape) * rng.uniform(
        0.05, 0.3, size=(count, 1)
    )
    vectors[-20:] = vectors[0]
    return [
        (int(n), vector.tolist(), int(n % 5 == 0))
        for n, vector in zip(rng.permutation(count), vectors)
    ]


@pytest.mark.parametrize(("width", "threshold"), [(3, 0.98), (40, 0.98), (150, 0.96)])
def test_tiled_comparison_matches_brute_force(strained, width, threshold):
    rows = make_clustered_vectors(500, width)
    expected = brute_force_dedup(rows, threshold)
    assert max(row[1] for row in expected) > 40 and sum(row[3] for row in expected) > 5
    assert (
        collect_multiset(
            link_embeddings(
                frame(strained, rows, VECTOR_SCHEMA),
                "label",
                CosineSettings(threshold, 60, 25),
            )
        )
        == expected
    )


def test_transitive_matches_form_one_component(spark):
    rows = [(100 - n, [math.cos(0.19 * n), math.sin(0.19 * n)], 0) for n in range(25)]
    actual = collect_multiset(
        link_embeddings(
            frame(spark, rows, VECTOR_SCHEMA), settings=CosineSettings(block_vectors=3)
        )
    )
    assert actual == brute_force_dedup(rows) and {row[2] for row in actual} == {76}


def test_tile_size_stays_bounded_for_collinear_vectors(spark, tmp_path):
    rows = [(n, [3.0 * n, 4.0 * n], 0) for n in range(1, 201)]
    with recorded(spark, tmp_path) as metrics:
        actual = collect_multiset(
            link_embeddings(
                frame(spark, rows, VECTOR_SCHEMA), settings=CosineSettings(1.0, 20, 7)
            )
        )
    assert actual == Counter((n, 199, 1, n == 1) for n in range(1, 201))
    assert sum(metrics.rows_per_task("Generate", "partner")) == 200 * 10


def test_prunes_distant_cell_pairs(spark, tmp_path):
    vectors = np.random.default_rng(4).normal(size=(6_000, 3))
    vectors_df = frame(
        spark,
        [(n, vector.tolist(), 0) for n, vector in enumerate(vectors)],
        VECTOR_SCHEMA,
    )
    with recorded(spark, tmp_path) as metrics:
        link_embeddings(vectors_df, settings=CosineSettings(0.9999, 50))
    assert (
        sum(metrics.rows_per_task("Generate", "partner"))
        < 6_000 * 4
        < 6_000 * 6_000 / 50
    )


def test_principal_axes_prune_most_candidate_pairs(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(400, 300)) * np.where(np.arange(300) >= 280, 1, 0.02)
    axes = embedding_dedup._fit_principal_axes(
        frame(spark, zip(vectors.tolist()), "vector array<double>")
    )
    assert np.abs(axes.basis[:280, :16]).max() < 0.05
    assert len(axes.hopeful_pairs(vectors, vectors, 0.98)[0]) == 400
    assert (
        len(PrincipalAxes(np.eye(300, 128)).hopeful_pairs(vectors, vectors, 0.98)[0])
        > 150_000
    )


def test_second_moments_are_empty_for_empty_partition():
    assert [
        len(batch)
        for batch in second_moments(4, iter([pa.record_batch({"vector": []})]))
    ] == [0]


def test_handles_edge_case_rows(strained):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [(10 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (30, [1.0, 1.0], None),
        (31, [1.0, 1.0], None),
        (32, [1.0, 1.0], 2),
        (33, [1.0, 1.0, 0.0], 1),
    ]
    expected_singletons = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    rows += [
        (5, [1.0, 1.0], 1),
        (5, [1.0, 1.0], 1),
        (None, [1e300, 1e300], 1),
        (7, [1e-300, 1.1e-300], 1),
    ]
    rows += [(None, [1.0, -1.0], 1), (40, [1.0] * 5_000, 1), (41, [2.0] * 5_000, 1)]
    expected_linked = [
        (5, 3, 5, True),
        (5, 3, 5, True),
        (None, 3, 5, False),
        (7, 3, 5, False),
    ]
    expected_linked += [(None, 0, None, False), (40, 1, 40, True), (41, 1, 40, False)]
    vectors_df = frame(strained, rows, VECTOR_SCHEMA).selectExpr(
        "*", "label AS scope", "1 AS vector", "2 AS n_links"
    )
    assert collect_multiset(
        link_embeddings(add_conflicting_columns(vectors_df), "scope")
    ) == Counter(expected_singletons + expected_linked)


def test_empty_input(spark):
    assert link_embeddings(frame(spark, [], VECTOR_SCHEMA), "label").collect() == []


def test_report_matches_reference_sql(spark, sample_folder, tmp_path):
    embeddings_df = spark.read.parquet(f"{sample_folder}/embeddings.parquet")
    perturb_expr = "transform(embedding, (x, i) -> float(x * (1 + 0.3 * sin(i * vec_id)))) AS embedding"
    embeddings_df.union(
        embeddings_df.selectExpr("vec_id + 1000", perturb_expr, "label")
    ).write.parquet(str(tmp_path / "embeddings.parquet"))
    with duckdb.connect() as conn:
        conn.sql(
            f"CREATE VIEW embeddings AS FROM '{tmp_path}/embeddings.parquet/*.parquet'"
        )
        expected = conn.sql(queries.EMBEDDING_COMPONENTS_SQL).fetchall()
    assert 50 < sum(not is_canonical for *_, is_canonical in expected) < 450
    assert collect_multiset(
        queries.embedding_near_duplicates(spark, str(tmp_path))
    ) == Counter(expected)
