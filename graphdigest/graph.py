"""A property graph and the derived tables shared by most jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict
from functools import partial
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession

from graphdigest.functions.naming import Naming
from graphdigest.operators.adjacency import hops_from
from graphdigest.operators.catalog import declared_labels, discover_labels
from graphdigest.operators.mining import MiningResult, mine_graph
from graphdigest.operators.nodes import (
    name_index,
    node_captions,
    node_names,
    node_profiles,
    nodes_with_ids,
)
from graphdigest.operators.paths import connecting_paths
from graphdigest.operators.rules import rule_node_roles
from graphdigest.runtime.joins import JoinSide
from graphdigest.runtime.sieve import add_bloom_filter_flag
from graphdigest.runtime.staging import StagedFrame, keep, stage
from graphdigest.runtime.threads import ThreadSafeCachedProperty, together
from graphdigest.settings import MiningSettings
from graphdigest.sources.graph_index import INDEX_NOTE, GraphIndex
from graphdigest.sources.store import Store
from graphdigest.sources.tables import CATALOG, Tables

Result = TypeVar("Result")


class Graph:
    """Nodes (``node_id``, ``labels``, ``props``) and edges (``edge_id``, ``src_id``, ``dst_id``, ``edge_type``).

    Derived tables are computed lazily and cached, so one instance can serve many summaries.
    Create a new instance when the data changes. Requests are served from ``index`` if it is set.
    """

    def __init__(
        self,
        nodes: DataFrame,
        edges: DataFrame,
        catalog: DataFrame | None = None,
        settings: MiningSettings = MiningSettings(),
    ) -> None:
        self.spark = nodes.sparkSession
        self.nodes = nodes
        self.edges = edges
        self.settings = settings
        self._catalog = catalog
        self.index: GraphIndex | None = None

    def _declared_catalog(self) -> DataFrame | None:
        return self._catalog

    def origin(self) -> dict[str, Any]:
        """Return the lineage metadata to record with stored results."""
        return {
            "settings": asdict(self.settings),
            "graph_folder": None,
            "graph_stamp": None,
        }

    def stored(self, table_name: str) -> DataFrame | None:
        """Return the result stored by a previous run for the same graph and settings, if any."""
        return None

    @ThreadSafeCachedProperty
    def catalog(self) -> DataFrame:
        """The ordered labels and their naming properties, inferred from the nodes if no catalog is declared."""
        declared = self._declared_catalog()
        return discover_labels(self.nodes) if declared is None else declared

    @ThreadSafeCachedProperty
    def naming(self) -> Naming:
        """The node naming expressions built from the catalog."""
        return Naming.from_catalog(self.catalog)

    @ThreadSafeCachedProperty
    def captions(self) -> StagedFrame:
        """The caption of every node."""
        return stage(node_captions(self.nodes, self.naming))

    def captions_of(self, node_ids: JoinSide) -> DataFrame:
        """Return captions for the given nodes. Captions are computed before any shuffle to avoid moving properties."""
        if isinstance(node_ids, StagedFrame) and not node_ids.is_small:
            candidates = add_bloom_filter_flag(self.nodes, node_ids, "node_id").where(
                "may_be_wanted"
            )
            return nodes_with_ids(
                keep(node_captions(candidates, self.naming)), node_ids
            )
        return node_captions(nodes_with_ids(self.nodes, node_ids), self.naming)

    @ThreadSafeCachedProperty
    def names(self) -> DataFrame:
        """The lookup keys for each ``node_id``: ``label`` and lowercased ``name_key``."""
        return node_names(self.nodes, self.naming)

    @ThreadSafeCachedProperty
    def name_index(self) -> StagedFrame:
        """The node count and stored spelling for each lookup key in ``names``."""
        return stage(name_index(self.names))

    @ThreadSafeCachedProperty
    def mining(self) -> MiningResult:
        """The full results of the support threshold search."""
        return mine_graph(self.nodes, self.edges, self.settings)

    @ThreadSafeCachedProperty
    def rules(self) -> DataFrame:
        """The association rules at the tuned support threshold."""
        return self.stored("rules") or self.mining.rules

    @ThreadSafeCachedProperty
    def rule_nodes(self) -> StagedFrame:
        """The nodes that appear in ``rules``."""
        return (
            stage(rule_node_roles(self.rules).select("node_id"))
            if self.stored("rules")
            else self.mining.rule_nodes
        )

    @ThreadSafeCachedProperty
    def spokes(self) -> DataFrame:
        """The hops starting at rule nodes, used to build all paths between them."""
        return keep(hops_from(self.edges, self.rule_nodes))

    @ThreadSafeCachedProperty
    def profiles(self) -> DataFrame:
        """The display name and cleaned properties of each rule node."""
        return self.stored("profiles") or node_profiles(
            self.nodes, self.prepare("rule_nodes", "naming").rule_nodes, self.naming
        )

    @ThreadSafeCachedProperty
    def paths(self) -> DataFrame:
        """The general summary: the captioned one- and two-hop paths that connect the rule nodes."""
        return self.stored("paths") or connecting_paths(
            self.prepare("spokes", "captions").spokes, self.rule_nodes, self.captions
        )

    @ThreadSafeCachedProperty
    def kept_paths(self) -> DataFrame:
        """A materialized copy of ``paths``, for jobs that read it repeatedly."""
        return self.stored("paths") or keep(self.paths)

    def prepare(self, *property_names: str) -> Graph:
        """Compute the named cached properties concurrently."""
        together(self.spark, *(partial(getattr, self, name) for name in property_names))
        return self

    def while_preparing(
        self, action: Callable[[], Result], *property_names: str
    ) -> Result:
        """Run ``action`` and return its result, computing the named cached properties concurrently."""
        return together(self.spark, action, partial(self.prepare, *property_names))[0]


class StoredGraph(Graph):
    """A graph loaded from a directory of tables, along with its catalog if present.

    Rules, profiles, paths and any index in ``results`` (by default, the graph's directory) are reused rather than
    recomputed, unless the graph, its catalog or the settings have changed since they were written.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: MiningSettings = MiningSettings(),
        results: str | None = None,
    ) -> None:
        self.tables = Tables(spark, folder)
        self._stamp = self.tables.graph_stamp()
        self._results = (
            self.tables.store if results is None else Store.open(spark, results)
        )
        super().__init__(self.tables.nodes, self.tables.edges, settings=settings)
        for store in (self.tables.store, self._results):
            if store.notes.get(INDEX_NOTE, {}).get("graph_stamp") == self._stamp:
                self.index = GraphIndex(store)

    def origin(self) -> dict[str, Any]:
        """Extend the lineage metadata with the graph's location and version stamp."""
        return super().origin() | {
            "graph_folder": self.tables.folder.address(),
            "graph_stamp": self._stamp,
        }

    def stored(self, table_name: str) -> DataFrame | None:
        """Return a stored result if its version stamp and settings match. Location is ignored, as the graph may move.

        Keyed tables are excluded because incrementally maintained paths have no captions.
        """
        metadata = self._results.notes
        table = self._results.tables.get(table_name)
        is_current = (metadata.get("graph_stamp"), metadata.get("settings")) == (
            self._stamp,
            asdict(self.settings),
        )
        return (
            self._results.read(table_name)
            if is_current and table and not table.key
            else None
        )

    def _declared_catalog(self) -> DataFrame | None:
        if CATALOG in self.tables.store:
            return self.tables.store.read(CATALOG)
        if "node_labels" in self.tables:
            return declared_labels(
                self.tables["node_labels"], self.tables["node_types"]
            )
        return None
