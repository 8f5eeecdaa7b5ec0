"""Requests for personalised summaries, with their modes and seeds."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphdigest.operators.adjacency import hops_from
from graphdigest.runtime.joins import union_all
from graphdigest.runtime.staging import StagedFrame, keep
from graphdigest.settings import DEFAULT_MODE, Mode


def has_mode(*modes: Mode) -> str:
    """Return a SQL predicate that matches requests in any of the given modes."""
    return f"used_mode IN ({', '.join(repr(mode.value) for mode in modes)})"


# SQL predicates on the output of ``distinct_requests``.
HAS_KNOWN_MODE = has_mode(*Mode)
WANTS_TEXT = f"verbalize AND {HAS_KNOWN_MODE}"


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate redelivered requests and add ``used_mode``: ``summary_mode`` as given, or the default if null."""
    return requests.distinct().selectExpr(
        "*", f"coalesce(summary_mode, '{DEFAULT_MODE}') AS used_mode"
    )


@dataclass(frozen=True)
class SeededRequests:
    """Deduplicated requests, the known modes that occur among them, and their seeds.

    A seed is a ``node_id`` with the ``request_id``, ``user_id`` and ``used_mode`` of its request.
    """

    requests: StagedFrame
    modes: Sequence[Mode]
    seeds: StagedFrame

    def in_mode(self, *modes: Mode) -> SeededRequests:
        """Return the requests in the given modes."""
        predicate = has_mode(*modes)
        matching_modes = [mode for mode in self.modes if mode in modes]
        return SeededRequests(
            self.requests.where(predicate), matching_modes, self.seeds.where(predicate)
        )

    def with_rule_nodes(self, rule_nodes: StagedFrame) -> DataFrame:
        """Return the cross product of requests and rule nodes, with each rule node as ``node_id``.

        The rule nodes are collected into a single array. Its length is at most the basket size divided by the
        minimum support, regardless of graph size: 5,766 with the default settings.
        """
        rule_node_ids = rule_nodes.frame.agg(F.expr("collect_list(node_id)")).scalar()
        requests_with_nodes = self.requests.frame.withColumn(
            "rule_nodes", rule_node_ids
        )
        return requests_with_nodes.selectExpr(
            "request_id", "user_id", "explode(rule_nodes) AS node_id"
        )

    def hops_from_anchors(
        self, edges: DataFrame, rule_nodes: StagedFrame, exact: bool = True
    ) -> DataFrame:
        """Fetch the hops from all seeds and rule nodes in one scan, allowing a few false positives unless ``exact``."""
        anchors = union_all(
            self.seeds.frame.select("node_id"), rule_nodes.frame.select("node_id")
        )
        return keep(hops_from(edges, anchors, exact))

    def anchors(self, rule_nodes: StagedFrame) -> DataFrame:
        """Return the nodes each request's association summary connects, with ``is_seed`` and ``is_rule_node`` flags."""
        roles = union_all(
            self.seeds.frame.selectExpr("request_id", "node_id", "true AS seed"),
            self.with_rule_nodes(rule_nodes).selectExpr(
                "request_id", "node_id", "false AS seed"
            ),
        )
        return roles.groupBy("request_id", "node_id").agg(
            F.expr("bool_or(seed) AS is_seed"),
            F.expr("bool_or(NOT seed) AS is_rule_node"),
        )
