"""Incrementally update each dataset's stored general summary from new snapshots.

Each dump is a full snapshot, so it is loaded and mined in full. Paths can far outnumber edges, so only added and
removed paths are computed and written. They are stored without captions, since renaming a hub node would otherwise
change all of its paths. ``plans.presenting`` adds the captions when building the visualisation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from functools import partial
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphdigest.operators.adjacency import GRAPH_COLUMN
from graphdigest.operators.deltas import (
    PATH_IDENTITY,
    incident_edges,
    path_changes,
    diff_versions,
)
from graphdigest.operators.mining import mine_graphs
from graphdigest.operators.rules import RULE_NODES, RULE_SCHEMA
from graphdigest.plans.datasets import (
    reset_summary,
    list_dumps,
    mining_tables,
    describe_stored_nodes,
    find_unloaded_dumps,
)
from graphdigest.plans.loading import with_dataset_catalog, write_dumps
from graphdigest.plans.presenting import has_summary
from graphdigest.runtime.joins import union_all
from graphdigest.runtime.staging import StagedFrame, keep, create_local_dataframe, stage
from graphdigest.runtime.threads import together
from graphdigest.settings import MiningSettings
from graphdigest.sources.datasets import DatasetFolders
from graphdigest.sources.dump_files import Dump, SnapshotSource, build_dump_lookup
from graphdigest.sources.store import DELETED_COLUMN, Store, upsert
from graphdigest.sources.tables import EDGES, NODES, SCHEMAS, reset_graph

# Table of the paths added and removed by a dataset's most recently applied dump.
CHANGES = "path_changes"

_CHANGE_SCHEMA = "change_type string, node_ids array<bigint>, edge_ids array<bigint>, relationships array<string>"


def _compute_path_changes(
    folders: DatasetFolders,
    earlier: Sequence[Store],
    edges: DataFrame,
    rule_nodes: StagedFrame,
) -> DataFrame:
    old_rule_nodes = folders.read(earlier, ["rules"], RULE_SCHEMA).selectExpr(
        GRAPH_COLUMN, f"explode({RULE_NODES}) AS node_id"
    )
    rule_node_diff = stage(diff_versions(old_rule_nodes, rule_nodes.frame))
    old_edges = folders.read(earlier, [EDGES], SCHEMAS[EDGES])
    return path_changes(
        keep(
            diff_versions(
                incident_edges(old_edges, rule_node_diff),
                incident_edges(edges, rule_node_diff),
            )
        ),
        rule_node_diff,
    )


def _commit(earlier: Store, written: Store) -> Store:
    """Merge the written changes into the previous paths and commit them with the new graph and its rules."""
    changes = written.read(CHANGES).selectExpr(
        *PATH_IDENTITY, f"change_type = 'removed' AS {DELETED_COLUMN}"
    )
    target_store = written.having(
        {"paths": earlier.tables["paths"]} if "paths" in earlier else {}
    )
    return target_store.commit(paths=upsert(changes, *PATH_IDENTITY))


def apply_dumps(
    source: SnapshotSource,
    output: str,
    dumps: Sequence[Dump],
    settings: MiningSettings = MiningSettings(),
) -> DataFrame:
    """Apply one dump per dataset to the stored summaries and return the added and removed paths.

    A dataset with no stored summary starts from an empty one. Each dataset's graph, rules, profiles and paths commit
    atomically, so an interruption leaves either the old or the new summary. Reapplying the same dump changes no paths.
    """
    if not dumps or len({dump.dataset for dump in dumps}) < len(dumps):
        raise ValueError("Name at least one dump, and at most one per dataset.")
    spark = source.spark
    folders = DatasetFolders(source.spark, output)
    existing_stores = (folders.open(dump.dataset) for dump in dumps)
    previous_stores = [
        store if has_summary(store) else reset_graph(store) for store in existing_stores
    ]
    loaded_stores = write_dumps(source, folders, dumps)

    nodes, edges = (
        folders.read(loaded_stores, [name], SCHEMAS[name]) for name in (NODES, EDGES)
    )
    mining_result, node_descriptions = together(
        spark,
        lambda: mine_graphs(nodes, edges, len(dumps), settings),
        lambda: describe_stored_nodes(nodes, loaded_stores),
    )
    tables = mining_tables(mining_result, node_descriptions) | {
        CHANGES: _compute_path_changes(
            folders, previous_stores, edges, mining_result.rule_nodes
        )
    }
    uncommitted_stores = folders.writing_tables(
        [reset_summary(store, settings) for store in loaded_stores], tables
    )
    stores = together(
        spark,
        *(
            partial(_commit, *store_pair)
            for store_pair in zip(previous_stores, uncommitted_stores)
        ),
    )
    changes = folders.read(stores, [CHANGES], _CHANGE_SCHEMA).join(
        F.broadcast(build_dump_lookup(spark, dumps)), GRAPH_COLUMN
    )
    return changes.select("dataset", "file_name", "change_type", *PATH_IDENTITY)


def _list_pending_dumps(
    source: SnapshotSource,
    output: str,
    datasets: Sequence[str] | None,
    settings: MiningSettings,
) -> list[list[Dump]]:
    """List each dataset's dumps newer than the stored one, falling back to that dump if it or its summary is stale."""
    folders = DatasetFolders(source.spark, output)
    queues = []
    current_stores = {}
    for dumps in list_dumps(source, output, datasets, last=None):
        latest_dump, store = dumps[-1], folders.open(dumps[-1].dataset)
        if newer_dumps := [
            dump for dump in dumps if dump.file_name > store.notes.get("file_name", "")
        ]:
            queues.append(newer_dumps)
        elif latest_dump.file_name == store.notes["file_name"]:
            is_summarized = has_summary(store) and store.notes["settings"] == asdict(
                settings
            )
            if (
                is_summarized
                and with_dataset_catalog(source, latest_dump.dataset, store) is store
            ):
                current_stores[latest_dump] = store
            else:
                queues.append([latest_dump])
    return queues + [[dump] for dump in find_unloaded_dumps(source, current_stores)]


def update_summaries(
    source: SnapshotSource,
    output: str,
    datasets: Sequence[str] | None = None,
    settings: MiningSettings = MiningSettings(),
) -> DataFrame:
    """Apply all pending dumps in order and return the path changes from each.

    Each batch processes the next dump of every dataset in shared Spark jobs. Reruns resume from the last committed dump.
    """
    batches = (
        [dump for dump in batch if dump]
        for batch in zip_longest(
            *_list_pending_dumps(source, output, datasets, settings)
        )
    )
    empty_df = create_local_dataframe(
        source.spark, [], f"dataset string, file_name string, {_CHANGE_SCHEMA}"
    )
    return union_all(
        empty_df, *(apply_dumps(source, output, batch, settings) for batch in batches)
    )
