"""Load raw dumps and store a general summary for every dataset in one restartable run."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame

from graphdigest.functions.naming import Naming
from graphdigest.operators.adjacency import GRAPH_COLUMN, hops_from
from graphdigest.operators.mining import SEARCH_SCHEMA, MiningResult, mine_graphs
from graphdigest.operators.nodes import describe_nodes, nodes_with_ids
from graphdigest.operators.paths import connecting_paths
from graphdigest.plans.general import RESULT_TABLES
from graphdigest.plans.loading import with_dataset_catalog, write_dumps
from graphdigest.plans.presenting import DATASETS_WITHOUT_DUMP, has_summary
from graphdigest.runtime.staging import StagedFrame, keep, stage
from graphdigest.runtime.threads import together
from graphdigest.settings import MiningSettings
from graphdigest.sources.datasets import DatasetFolders
from graphdigest.sources.dump_files import Dump, SnapshotSource, build_dump_lookup
from graphdigest.sources.store import Store
from graphdigest.sources.tables import CATALOG, EDGES, NODES, SCHEMAS, Tables


def list_dumps(
    source: SnapshotSource,
    output: str,
    datasets: Sequence[str] | None,
    last: int | None,
) -> list[list[Dump]]:
    """Return dumps grouped by dataset. Datasets with none are recorded in ``output`` to be reported as missing."""
    listing = source.listing(datasets, last)
    root_store = Store.open(source.spark, output)
    previously_missing = root_store.notes.get(DATASETS_WITHOUT_DUMP, [])
    if (
        missing := sorted(
            name for name in {*previously_missing, *listing} if not listing.get(name)
        )
    ) != previously_missing:
        root_store.noting(**{DATASETS_WITHOUT_DUMP: missing}).commit()
    return [dumps for dumps in listing.values() if dumps]


def find_unloaded_dumps(
    source: SnapshotSource, stores: dict[Dump, Store]
) -> list[Dump]:
    """Return the dumps not yet loaded into their stores. Only those matching the stored file name are fingerprinted."""
    same_name_dumps = [
        dump
        for dump, store in stores.items()
        if store.notes.get("file_name") == dump.file_name
    ]
    fingerprints = source.fingerprints(same_name_dumps)
    return [
        dump
        for dump, store in stores.items()
        if dump not in fingerprints or fingerprints[dump] != store.notes["fingerprint"]
    ]


def describe_stored_nodes(nodes: DataFrame, stores: Sequence[Store]) -> DataFrame:
    """Describe each store's nodes using its stored catalog, falling back to one inferred from the nodes."""
    catalogs = {
        graph_id: store.read(CATALOG)
        for graph_id, store in enumerate(stores)
        if CATALOG in store
    }
    return describe_nodes(
        nodes,
        {
            graph_id: Naming.from_catalog(catalog)
            for graph_id, catalog in catalogs.items()
        },
    )


def mining_tables(
    mining: MiningResult, described_nodes: DataFrame
) -> dict[str, DataFrame]:
    """Return the search, rules and profiles tables stored alongside a summary's paths."""
    profiles = nodes_with_ids(described_nodes, mining.rule_nodes).drop("caption")
    return {
        "search": mining.search_report(),
        "rules": mining.rules,
        "profiles": profiles,
    }


def reset_summary(store: Store, settings: MiningSettings) -> Store:
    """Return a store state without result tables, whose next commit records its own graph as the results' source."""
    origin = {
        "settings": asdict(settings),
        "graph_folder": None,
        "graph_stamp": Tables.of(store).graph_stamp(),
    }
    return store.without(*RESULT_TABLES).noting(**origin)


def _summarize(
    folders: DatasetFolders, stores: Sequence[Store], settings: MiningSettings
) -> list[Store]:
    nodes, edges = (
        folders.read(stores, [name], SCHEMAS[name]) for name in (NODES, EDGES)
    )

    def build_captions() -> tuple[DataFrame, StagedFrame]:
        described_nodes = describe_stored_nodes(nodes, stores)
        return described_nodes, stage(
            described_nodes.select(GRAPH_COLUMN, "node_id", "caption")
        )

    mining, (described_nodes, captions), cleared_stores = together(
        folders.spark,
        lambda: mine_graphs(nodes, edges, len(stores), settings),
        build_captions,
        lambda: [reset_summary(store, settings) for store in stores],
    )
    paths = connecting_paths(
        keep(hops_from(edges, mining.rule_nodes)), mining.rule_nodes, captions
    )
    pending_stores = folders.writing_tables(
        cleared_stores, mining_tables(mining, described_nodes) | {"paths": paths}
    )
    return [store.commit() for store in pending_stores]


def _is_summary_complete(store: Store, settings: MiningSettings) -> bool:
    """Check for a full summary built with ``settings``. Incrementally updated paths have a key and lack captions."""
    return (
        has_summary(store)
        and store.notes["settings"] == asdict(settings)
        and not store.tables["paths"].key
    )


def summarize_datasets(
    source: SnapshotSource,
    output: str,
    datasets: Sequence[str] | None = None,
    settings: MiningSettings = MiningSettings(),
) -> DataFrame:
    """Load, mine and summarise the latest dump of each dataset, and return a report with one row per dataset.

    All datasets share the same Spark jobs, but each has its own support search, optional catalog files and folder.
    A dataset is committed after loading and again after summarising, so a rerun performs only the steps that are
    missing for the current dump, catalog and settings.
    """
    spark = source.spark
    folders = DatasetFolders(source.spark, output)
    stores = {
        dump: folders.open(dump.dataset)
        for (dump,) in list_dumps(source, output, datasets, last=1)
    }
    changed_dumps = find_unloaded_dumps(source, stores)
    stores |= {
        dump: store.commit()
        for dump, store in zip(
            changed_dumps, write_dumps(source, folders, changed_dumps)
        )
    }
    for dump, store in stores.items():
        if (
            updated_store := with_dataset_catalog(source, dump.dataset, store)
        ) is not store:
            stores[dump] = updated_store.commit()
    if pending_dumps := [
        dump
        for dump, store in stores.items()
        if not _is_summary_complete(store, settings)
    ]:
        stores |= zip(
            pending_dumps,
            _summarize(folders, [stores[dump] for dump in pending_dumps], settings),
        )

    dumps, stores = list(stores), list(stores.values())
    report = build_dump_lookup(spark, dumps).join(
        folders.read(stores, ["search"], SEARCH_SCHEMA), GRAPH_COLUMN
    )
    return report.join(
        folders.row_counts(stores, rule_count="rules", path_count="paths"), GRAPH_COLUMN
    ).selectExpr(
        "dataset",
        "file_name",
        "node_count",
        "basket_count",
        "step",
        "converged",
        "rule_count",
        "rule_node_count",
        "path_count",
    )
