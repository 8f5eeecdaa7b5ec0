"""Condensed baskets for rule mining that can be updated incrementally without rescanning the full baskets.

Only nodes that reach half the lowest support threshold are tracked, so their number does not grow with the graph.
Baskets are filtered to the tracked nodes, and duplicates are merged. A single upper bound covers the counts of all
untracked nodes. While it stays below the support threshold, the condensed baskets yield exactly the same rules as the
full baskets. See Hong, Wang and Tao, "A New Incremental Data Mining Algorithm Using Pre-large Itemsets" (2001).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphdigest.operators.itemsets import item_counts, filter_basket_items
from graphdigest.operators.mining import MiningResult, mine_baskets
from graphdigest.runtime.joins import lookup_join, union_all
from graphdigest.runtime.staging import StagedFrame, keep, stage
from graphdigest.settings import MiningSettings

# Fraction of the lowest support a node needs to be tracked. Lower values store more sets but need fewer rebuilds.
TRACKED_SHARE = 0.5


def _merge_duplicate_baskets(baskets: DataFrame) -> DataFrame:
    return (
        baskets.groupBy("items")
        .agg(F.expr("sum(copies) AS copies"))
        .where("copies > 0")
    )


@dataclass(frozen=True)
class CondensedBaskets:
    """The distinct ``sets`` of tracked nodes across ``basket_count`` baskets, with columns ``items`` and ``copies``.

    ``ceiling`` is an upper bound on the number of baskets containing any one untracked node.
    """

    sets: DataFrame
    basket_count: int
    ceiling: int

    @classmethod
    def of(
        cls, baskets: StagedFrame, settings: MiningSettings = MiningSettings()
    ) -> CondensedBaskets:
        """Condense rows of ``node_id`` and ``items``. The result always satisfies ``suffices(settings)``."""
        min_tracked_count = max(
            math.ceil(TRACKED_SHARE * settings.supports()[-1] * baskets.rows), 1
        )
        tracked = item_counts(baskets.frame).where(f"freq >= {min_tracked_count}")
        filtered = filter_basket_items(baskets.frame, tracked).selectExpr(
            "items", "1L AS copies"
        )
        return cls(
            _merge_duplicate_baskets(filtered), baskets.rows, min_tracked_count - 1
        )

    def replacing(self, old: DataFrame, new: DataFrame) -> CondensedBaskets:
        """Return a copy with ``old`` baskets removed and ``new`` ones added. ``old`` must already be included."""
        changes = keep(
            union_all(
                old.selectExpr("*", "-1L AS copies"),
                new.selectExpr("*", "1L AS copies"),
            )
        )
        tracked = stage(self.sets.selectExpr("explode(items) AS item").distinct())
        untracked = lookup_join(item_counts(changes), tracked, "item", "anti")
        deltas = union_all(changes.select("copies"), untracked.select("freq"))
        count_delta, max_increase = deltas.selectExpr(
            "coalesce(sum(copies), 0)", "greatest(max(freq), 0)"
        ).first()
        sets = _merge_duplicate_baskets(
            union_all(self.sets, filter_basket_items(changes, tracked.frame))
        )
        return CondensedBaskets(
            sets, self.basket_count + count_delta, self.ceiling + max_increase
        )

    def suffices(self, settings: MiningSettings = MiningSettings()) -> bool:
        """Return True if no untracked node can be frequent. Otherwise, a rebuild from the full baskets is required."""
        return self.ceiling < max(
            math.ceil(settings.supports()[-1] * self.basket_count), 1
        )

    def mine(
        self, node_count: int, settings: MiningSettings = MiningSettings()
    ) -> MiningResult:
        """Run the support search. ``sets`` is read twice, so it should be materialised first."""
        if not self.suffices(settings):
            raise ValueError(
                "An unwatched node may be frequent at this support; condense the baskets anew."
            )
        keyed_sets = self.sets.selectExpr("*", "items AS watched_items")
        return mine_baskets(keyed_sets, [self.basket_count], [node_count], settings)
