"""Test that corpus jobs that number, sort or partition rows return the same result after shuffle output is lost."""

import pytest

import corpus_pipeline
from graphdigest.llm import queries
from tests.losses import assert_recovers


@pytest.mark.parametrize(
    "report",
    [
        queries.curriculum_mix,
        queries.hash_shards,
        queries.huffman_token_files,
        queries.near_duplicate_classes,
        queries.embedding_near_duplicates,
        corpus_pipeline.run,
    ],
)
def test_recovers_from_lost_shuffle_output(spark, data_dir, tmp_path, report):
    assert_recovers(spark, report, data_dir / "sf0.001", tmp_path)
