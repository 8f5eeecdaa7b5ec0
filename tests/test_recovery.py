"""Tests that jobs return the same rows after losing shuffle output mid-run."""

import pytest

from graphdigest.queries.datasets import load_dataset
from graphdigest.queries.general import general_summary
from graphdigest.queries.interests import index_graph
from graphdigest.queries.relational import edges_from_keys
from tests.losses import assert_recovers


@pytest.mark.parametrize(
    "query", [load_dataset, general_summary, edges_from_keys, index_graph]
)
def test_recovers_from_lost_shuffle_output(spark, data_dir, tmp_path, query):
    assert_recovers(spark, query, data_dir / "sf0.001", tmp_path)
