"""Tests that condensed baskets yield the same frequent itemsets as full baskets and detect when they cannot."""

import math
from collections import Counter
from dataclasses import replace
from itertools import combinations
from random import Random

import pytest

from graphdigest.operators import itemsets
from graphdigest.operators.condensing import CondensedBaskets
from graphdigest.runtime.staging import keep, create_local_dataframe, stage
from graphdigest.settings import MiningSettings
from tests.support import collect_tuples

SETTINGS = MiningSettings(start_support=0.1, max_steps=0)


def table(spark, baskets):
    return create_local_dataframe(
        spark, list(baskets.items()), "node_id bigint, items array<bigint>"
    )


def build_condensed_baskets(spark, baskets):
    condensed = CondensedBaskets.of(stage(table(spark, baskets)), SETTINGS)
    return replace(condensed, sets=keep(condensed.sets))


def make_random_baskets(seed, node_ids):
    """Build one basket per node, containing the node itself, up to three of five hubs, and one rare node."""
    rng = Random(seed)
    return {
        node_id: sorted(
            [
                *rng.sample(range(-5, 0), rng.randrange(4)),
                rng.randrange(-90, -10),
                node_id,
            ]
        )
        for node_id in node_ids
    }


def reference_itemsets(baskets):
    subsets = (
        subset
        for items in baskets.values()
        for size in range(1, 6)
        for subset in combinations(items, size)
    )
    return {
        subset: freq
        for subset, freq in Counter(subsets).items()
        if freq >= math.ceil(0.1 * len(baskets))
    }


def mined(condensed):
    return dict(collect_tuples(condensed.mine(1, SETTINGS).itemsets))


@pytest.mark.parametrize(
    "inline_items", [itemsets.MAX_INLINE_ITEMS, 0], ids=["listed", "joined"]
)
def test_itemsets_stay_exact_after_basket_inserts_updates_and_deletes(
    strained, monkeypatch, inline_items
):
    monkeypatch.setattr(itemsets, "MAX_INLINE_ITEMS", inline_items)
    unchanged = make_random_baskets(1, range(150))
    old = make_random_baskets(2, range(150, 200))
    new = make_random_baskets(3, range(170, 260))

    condensed = build_condensed_baskets(strained, unchanged | old).replacing(
        table(strained, old), table(strained, new)
    )
    condensed = replace(condensed, sets=keep(condensed.sets))

    assert condensed.basket_count == 240 and mined(condensed) == reference_itemsets(
        unchanged | new
    )
    tracked_items = {
        item for items, _ in collect_tuples(condensed.sets) for item in items
    }
    untracked_counts = Counter(
        item
        for items in (unchanged | new).values()
        for item in items
        if item not in tracked_items
    )
    assert 0 < max(untracked_counts.values()) <= condensed.ceiling


def test_detects_untracked_item_becoming_frequent_across_batches(spark):
    baskets = {node_id: [-1, node_id] for node_id in range(100)}
    condensed = build_condensed_baskets(spark, baskets)
    results = []
    for start_id in (100, 106):
        new = {node_id: [-2, node_id] for node_id in range(start_id, start_id + 6)}
        condensed = condensed.replacing(table(spark, {}), table(spark, new))
        baskets = baskets | new
        results.append(
            (condensed.suffices(SETTINGS), (-2,) in reference_itemsets(baskets))
        )

    assert results == [(True, False), (False, True)]
    with pytest.raises(ValueError, match="unwatched"):
        mined(condensed)


def test_detects_untracked_item_becoming_frequent_after_deletes(spark):
    retained = {node_id: [-2, node_id] for node_id in range(4)}
    deleted = {node_id: [-1, node_id] for node_id in range(4, 100)}
    condensed = build_condensed_baskets(spark, retained | deleted).replacing(
        table(spark, deleted), table(spark, {})
    )
    assert condensed.basket_count == 4 and not condensed.suffices(SETTINGS)


def test_empty_input_yields_no_itemsets(spark):
    assert mined(build_condensed_baskets(spark, {})) == {}
