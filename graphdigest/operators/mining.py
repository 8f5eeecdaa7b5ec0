"""Mining with a tuned support: the highest at which the rules mention enough of the graph."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphdigest.operators.adjacency import GRAPH_COLUMN, graph_key, per_graph_value_sql
from graphdigest.operators.baskets import node_baskets
from graphdigest.operators.itemsets import frequent_itemsets
from graphdigest.operators.rules import RULE_COLUMNS, RULE_NODES, derive_rules
from graphdigest.runtime.joins import union_all
from graphdigest.runtime.staging import StagedFrame, create_local_dataframe, stage
from graphdigest.runtime.threads import together
from graphdigest.settings import MiningSettings


class SupportSearchResult(NamedTuple):
    """Where the support search of one graph ended. It has not converged if it ran out of steps."""

    node_count: int
    basket_count: int
    step: int
    converged: bool
    min_support: float
    min_confidence: float
    min_count: int
    rule_node_count: int


SEARCH_SCHEMA = (
    "node_count bigint, basket_count bigint, step int, converged boolean,"
    " min_support double, min_confidence double, min_count bigint, rule_node_count bigint"
)


@dataclass(frozen=True)
class MiningResult:
    """The results of mining one graph, or several side by side.

    The ``candidate_`` frames hold what is frequent at the lowest support that the search can reach.
    A candidate node's ``freq`` is that of the most frequent rule that mentions it.
    """

    settings: MiningSettings
    searches: Sequence[SupportSearchResult]
    baskets: DataFrame
    candidate_itemsets: StagedFrame
    candidate_rules: DataFrame
    candidate_nodes: StagedFrame

    @property
    def _at_chosen_support(self) -> str:
        return f"freq >= {per_graph_value_sql([search.min_count for search in self.searches])}"

    @property
    def search(self) -> SupportSearchResult:
        """The outcome of the search, for a single graph."""
        (only,) = self.searches
        return only

    @property
    def itemsets(self) -> DataFrame:
        """The frequent sets at the chosen support."""
        return self.candidate_itemsets.frame.where(self._at_chosen_support)

    @property
    def rules(self) -> DataFrame:
        """The rules at the chosen support."""
        chosen = self.candidate_rules.where(self._at_chosen_support)
        return chosen.selectExpr(*graph_key(chosen), *RULE_COLUMNS)

    @property
    def rule_nodes(self) -> StagedFrame:
        """The distinct ``node_id`` on either side of those rules."""
        chosen = self.candidate_nodes.where(self._at_chosen_support)
        return chosen.select(*graph_key(chosen.frame), "node_id")

    def search_report(self) -> DataFrame:
        """Return one row per graph with the fields of ``Search``."""
        rows = [(number, *search) for number, search in enumerate(self.searches)]
        report = create_local_dataframe(
            self.candidate_rules.sparkSession,
            rows,
            f"{GRAPH_COLUMN} int, {SEARCH_SCHEMA}",
        )
        return report if graph_key(self.candidate_rules) else report.drop(GRAPH_COLUMN)

    def coverage_by_step(self) -> DataFrame:
        """Return, for a single graph, the rules and rule nodes at every step that the search can reach."""
        search, steps = self.search, []
        for step, support in enumerate(self.settings.supports()):
            min_count = math.ceil(support * search.basket_count)
            nodes = f"count_if(node_freq >= {min_count})"
            steps.append(
                f"""struct({step} AS step, {support!r}D AS min_support, {min_count}L AS min_count,
                    count_if(rule_freq >= {min_count}) AS rule_count, {nodes} AS rule_node_count,
                    {nodes} >= {self.settings.coverage * search.node_count!r}D AS meets_target)"""
            )
        found = union_all(
            self.candidate_rules.selectExpr("freq AS rule_freq"),
            self.candidate_nodes.frame.selectExpr("freq AS node_freq"),
        )
        return found.agg(F.expr(f"array({', '.join(steps)}) AS steps")).selectExpr(
            "inline(steps)"
        )


def _choose_step(
    settings: MiningSettings, node_count: int, basket_count: int, covered: Sequence[int]
) -> SupportSearchResult:
    """Pick the first step whose rules cover the target. The last step is taken without being tried."""
    last = settings.max_steps
    step = next(
        (
            step
            for step in range(last)
            if covered[step] >= settings.coverage * node_count
        ),
        last,
    )
    support = settings.supports()[step]
    min_count = math.ceil(support * basket_count)
    return SupportSearchResult(
        node_count,
        basket_count,
        step,
        step < last,
        support,
        settings.min_confidence,
        min_count,
        covered[step],
    )


def mine_baskets(
    baskets: DataFrame,
    basket_counts: Sequence[int],
    node_counts: Sequence[int],
    settings: MiningSettings,
) -> MiningResult:
    """Run the support search over stored baskets, given each graph's numbers of baskets and nodes.

    Confidence and lift do not depend on the support, so the rules of every step are those of the last
    step with a high enough count. The baskets are therefore mined once, not once per step.
    """
    graph = graph_key(baskets)
    min_counts = [
        [math.ceil(support * count) for count in basket_counts]
        for support in settings.supports()
    ]
    itemsets = stage(frequent_itemsets(baskets, min_counts[-1], settings.band))
    rules = derive_rules(itemsets, basket_counts, settings.min_confidence)
    mentions = rules.selectExpr(*graph, "freq", f"explode({RULE_NODES}) AS node_id")
    nodes = stage(mentions.groupBy(*graph, "node_id").agg(F.expr("max(freq) AS freq")))

    per_step = ", ".join(
        f"count_if(freq >= {per_graph_value_sql(counts)})" for counts in min_counts
    )
    counted = nodes.frame.coalesce(1) if nodes.is_small else nodes.frame
    tallies = (
        counted.groupBy(*graph).agg(F.expr(f"array({per_step}) AS covered")).collect()
    )
    covered = {tally[GRAPH_COLUMN] if graph else 0: tally.covered for tally in tallies}
    searches = [
        _choose_step(
            settings,
            node_count,
            basket_count,
            covered.get(number, [0] * len(min_counts)),
        )
        for number, (node_count, basket_count) in enumerate(
            zip(node_counts, basket_counts)
        )
    ]
    return MiningResult(settings, searches, baskets, itemsets, rules, nodes)


def mine_graph(
    nodes: DataFrame, edges: DataFrame, settings: MiningSettings = MiningSettings()
) -> MiningResult:
    """Mine the rules of one graph from the neighbourhoods of its nodes."""
    baskets, node_count = together(
        edges.sparkSession,
        lambda: stage(node_baskets(edges, settings.band)),
        nodes.count,
    )
    return mine_baskets(baskets.frame, [baskets.rows], [node_count], settings)


def mine_graphs(
    nodes: DataFrame,
    edges: DataFrame,
    graph_count: int,
    settings: MiningSettings = MiningSettings(),
) -> MiningResult:
    """Mine ``graph_count`` graphs in the same jobs, each with a support search of its own."""

    def rows_per_graph(frame: DataFrame) -> list[int]:
        counts = dict(frame.groupBy(GRAPH_COLUMN).count().collect())
        return [counts.get(number, 0) for number in range(graph_count)]

    baskets, node_counts = together(
        edges.sparkSession,
        lambda: stage(node_baskets(edges, settings.band)),
        lambda: rows_per_graph(nodes),
    )
    return mine_baskets(
        baskets.frame, rows_per_graph(baskets.frame), node_counts, settings
    )
