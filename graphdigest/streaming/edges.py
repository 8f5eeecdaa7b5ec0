"""Streaming jobs over the edges of a growing graph.

A streaming aggregation maintains one small entry per node in Spark's state store. The entry is enough to derive the
node's basket, stays bounded for hubs, and does not depend on arrival order. A batch updates only the entries of its
own nodes, and each task partially aggregates a hub's edges before the shuffle.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from graphdigest.operators.adjacency import symmetrize_links
from graphdigest.operators.baskets import basket_items_sql
from graphdigest.operators.condensing import CondensedBaskets
from graphdigest.operators.rules import RULE_SCHEMA
from graphdigest.runtime.staging import scratch_folder, stage
from graphdigest.settings import DegreeBand, MiningSettings
from graphdigest.sources.store import DELETED_COLUMN, Store, overwrite, upsert
from graphdigest.streaming.batches import into_store

# Above this degree the sketch purges its counters based on a sample, so their sum no longer proves they are exact.
MAX_BAND_DEGREE = 256

_BASKET_SCHEMA = "node_id bigint, items array<bigint>"


def _aggregate_neighbors(edges: DataFrame, band: DegreeBand) -> DataFrame:
    """Return each ``node_id`` that has reached the degree band with its exact ``neighbors``, or null if above the band.

    A set would grow without bound for hubs. A frequent-items sketch has bounded counters that stay exact until it
    is full, which takes more than twice the neighbours the band allows. At that point at least half of the counters
    are purged, and the reported counts no longer sum to the node's hop count.
    """
    if band.highest > MAX_BAND_DEGREE:
        raise ValueError(
            f"A stream keeps baskets of at most {MAX_BAND_DEGREE} neighbours."
        )
    top_k = F.expr(
        f"approx_top_k(neighbor_id, {band.highest}, {2 * band.highest + 4}) AS listed"
    )
    neighbor_counts = (
        symmetrize_links(edges)
        .groupBy("node_id")
        .agg(top_k, F.expr("count(*) AS hops"))
    )
    is_complete_sql = (
        "aggregate(listed.count, 0L, (total, count) -> total + count) = hops"
    )
    neighbors = neighbor_counts.selectExpr(
        "node_id", f"IF({is_complete_sql}, sort_array(listed.item), NULL) AS neighbors"
    )
    return neighbors.where(f"neighbors IS NULL OR size(neighbors) >= {band.lowest}")


def _build_basket_updates(updated_nodes: DataFrame) -> DataFrame:
    """Return the basket of each updated node, marked for deletion if the node has left the degree band."""
    return updated_nodes.selectExpr(
        "node_id",
        f"{basket_items_sql('neighbors')} AS items",
        f"neighbors IS NULL AS {DELETED_COLUMN}",
    )


def track_baskets(
    edges: DataFrame, output: str, band: DegreeBand = DegreeBand()
) -> DataStreamWriter:
    """Maintain the baskets table: add a node's basket when it enters the degree band, and delete it when it leaves.

    Each batch upserts only the baskets of its own nodes, without reading stored baskets.
    """

    def upsert_baskets(updated_nodes: DataFrame, store: Store) -> None:
        store.commit(baskets=upsert(_build_basket_updates(updated_nodes), "node_id"))

    return into_store(
        _aggregate_neighbors(edges, band), output, upsert_baskets, mode="update"
    )


def stored_baskets(store: Store) -> DataFrame:
    """Read the baskets written by ``track_baskets`` or ``refresh_rules``."""
    return store.read("baskets", _BASKET_SCHEMA)


def _read_condensed_baskets(store: Store) -> CondensedBaskets:
    return CondensedBaskets(
        store.read("condensed"), store.notes["basket_count"], store.notes["ceiling"]
    )


def _write_baskets(
    store: Store, updated_nodes: DataFrame, settings: MiningSettings
) -> Store:
    """Upsert a batch's baskets, and write a condensed representation sufficient for mining all baskets."""
    basket_updates = _build_basket_updates(updated_nodes)
    condensed = None
    if "condensed" in store:
        previous_baskets = store.read_matching("baskets", updated_nodes, "node_id")
        condensed = _read_condensed_baskets(store).replacing(
            previous_baskets,
            basket_updates.where(f"NOT {DELETED_COLUMN}").drop(DELETED_COLUMN),
        )
    store = store.writing(baskets=upsert(basket_updates, "node_id"))
    with scratch_folder(updated_nodes.sparkSession) as scratch:
        if condensed is None or not condensed.suffices(settings):
            condensed = CondensedBaskets.of(
                stage(stored_baskets(store), scratch), settings
            )
        store = store.writing(condensed=overwrite(condensed.sets))
    return store.noting(basket_count=condensed.basket_count, ceiling=condensed.ceiling)


def refresh_rules(
    nodes: DataFrame,
    edges: DataFrame,
    output: str,
    settings: MiningSettings = MiningSettings(),
) -> DataStreamWriter:
    """After each batch, rerun the support search from scratch and publish the baskets and rules for all edges so far.

    Each batch looks up the previous baskets of its own nodes and mines the condensed baskets. All baskets are scanned
    only when a node previously far below the support threshold may have become frequent. Edges are never reread.
    """
    get_node_count = cache(nodes.count)

    def publish_rules(updated_nodes: DataFrame, store: Store) -> None:
        store = _write_baskets(store, updated_nodes, settings)
        mining_result = _read_condensed_baskets(store).mine(get_node_count(), settings)
        store.commit(
            rules=overwrite(mining_result.rules),
            search=overwrite(mining_result.search_report()),
        )

    return into_store(
        _aggregate_neighbors(edges, settings.band), output, publish_rules, mode="update"
    )


def published_rules(store: Store) -> DataFrame:
    """Read the latest rules published by ``refresh_rules``."""
    return store.read("rules", RULE_SCHEMA)
