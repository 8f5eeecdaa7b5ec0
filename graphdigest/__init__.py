"""Summarize large property graphs with Spark."""

from graphdigest.graph import Graph, StoredGraph
from graphdigest.settings import (
    DegreeBand,
    FixedSupport,
    MiningSettings,
    Mode,
    TextLengths,
)
from graphdigest.sources.archive import SnapshotArchive
from graphdigest.sources.graph_index import GraphIndex
from graphdigest.sources.store import Store
from graphdigest.sources.tables import Tables

__all__ = [
    "DegreeBand",
    "FixedSupport",
    "Graph",
    "GraphIndex",
    "MiningSettings",
    "Mode",
    "SnapshotArchive",
    "Store",
    "StoredGraph",
    "Tables",
    "TextLengths",
]
