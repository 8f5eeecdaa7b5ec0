"""Load dump files into stored graphs, one per dataset."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphdigest.operators.adjacency import GRAPH_COLUMN
from graphdigest.operators.catalog import declared_labels
from graphdigest.runtime.staging import create_local_dataframe, scratch_folder
from graphdigest.runtime.threads import together
from graphdigest.sources.datasets import DatasetFolders
from graphdigest.sources.dump_files import Dump, SnapshotSource, build_dump_lookup
from graphdigest.sources.store import Store, overwrite
from graphdigest.sources.tables import (
    CATALOG,
    EDGES,
    NODES,
    SCHEMAS,
    Tables,
    reset_graph,
)

QUARANTINE = "rejected_lines"

_LOADED_COLUMNS = {
    NODES: ("node_id", "labels", "props"),
    EDGES: ("edge_id", "src_id", "dst_id", "edge_type", "props"),
    QUARANTINE: ("line_id", "file_name", "line_text", "reason"),
}


def _write_graph_tables(
    folders: DatasetFolders, stores: Sequence[Store], records: DataFrame
) -> list[Store]:
    """Write each store's nodes, edges and rejected lines in a single pass over the validated ``records``."""
    routed_records = records.selectExpr(
        GRAPH_COLUMN,
        f"IF(reason IS NULL, IF(kind = 'node', '{NODES}', '{EDGES}'), '{QUARANTINE}') AS table",
        "IF(kind = 'node', element_id, NULL) AS node_id",
        "IF(kind = 'edge', element_id, NULL) AS edge_id",
        *("labels", "src_id", "dst_id", "edge_type", "props"),
        *(
            f"IF(reason IS NULL, NULL, {column}) AS {column}"
            for column in _LOADED_COLUMNS[QUARANTINE]
        ),
    )
    return folders.writing(stores, routed_records, _LOADED_COLUMNS)


def with_dataset_catalog(source: SnapshotSource, dataset: str, store: Store) -> Store:
    """Add the catalog from the dataset's files to the next commit. Return ``store`` itself if nothing has changed."""
    folder = source.catalog_folder(dataset)
    if folder is None or "node_labels" not in (tables := Tables(source.spark, folder)):
        return store
    if (catalog_stamp := tables.graph_stamp()) == store.notes.get("catalog_stamp"):
        return store
    node_types = (
        tables["node_types"]
        if "node_types" in tables
        else create_local_dataframe(source.spark, [], SCHEMAS["node_types"])
    )
    catalog = declared_labels(tables["node_labels"], node_types)
    return store.noting(catalog_stamp=catalog_stamp).writing(
        **{CATALOG: overwrite(catalog)}
    )


def _open_store_for_dump(
    source: SnapshotSource, folders: DatasetFolders, dump: Dump
) -> Store:
    """Open a dataset's store so that its next commit records ``dump`` as the source and drops all previous results."""
    store = reset_graph(folders.open(dump.dataset)).noting(
        file_name=dump.file_name, fingerprint=None
    )
    return with_dataset_catalog(source, dump.dataset, store)


def write_dumps(
    source: SnapshotSource, folders: DatasetFolders, dumps: Sequence[Dump]
) -> list[Store]:
    """Validate and write one dump per dataset. Each replaces the stored graph once its returned store is committed."""
    if not dumps:
        return []
    spark = source.spark
    with scratch_folder(spark) as scratch:
        validated, stores = together(
            spark,
            lambda: source.checked(dumps, scratch),
            lambda: [_open_store_for_dump(source, folders, dump) for dump in dumps],
        )
        stores, fingerprints = together(
            spark,
            lambda: _write_graph_tables(folders, stores, validated.records),
            validated.fingerprints,
        )
    return [
        store.noting(fingerprint=fingerprints[dump])
        for dump, store in zip(dumps, stores)
    ]


def load_datasets(
    source: SnapshotSource, output: str, datasets: Sequence[str] | None = None
) -> DataFrame:
    """Load the latest dump of each given dataset (all by default), and return a report with one row per dataset.

    A dataset without a dump gets the status ``no_dump``, and its stored data is left unchanged.
    """
    spark = source.spark
    folders = DatasetFolders(source.spark, output)
    listing = source.listing(datasets, last=1)
    dumps = [dataset_dumps[-1] for dataset_dumps in listing.values() if dataset_dumps]
    stores = [store.commit() for store in write_dumps(source, folders, dumps)]

    status_rows = [(graph_id, *dump, "loaded") for graph_id, dump in enumerate(dumps)]
    status_rows += [
        (None, dataset, None, "no_dump")
        for dataset, dataset_dumps in listing.items()
        if not dataset_dumps
    ]
    report = create_local_dataframe(
        spark,
        status_rows,
        f"{GRAPH_COLUMN} int, dataset string, file_name string, status string",
    )
    counts = folders.row_counts(
        stores, node_count=NODES, edge_count=EDGES, rejected_lines=QUARANTINE
    )
    return report.join(counts, GRAPH_COLUMN, "left").drop(GRAPH_COLUMN)


def replay_snapshots(
    source: SnapshotSource, output: str, datasets: Sequence[str] | None = None
) -> DataFrame:
    """Load each dataset's dumps in order, and report node and edge counts before and after each load.

    All dumps are validated together, then loaded in batches: every dataset's first dump, then its second, and so on.
    """
    spark = source.spark
    folders = DatasetFolders(source.spark, output)
    batches = [
        [dump for dump in batch if dump]
        for batch in zip_longest(*source.listing(datasets).values())
    ]
    dumps = [dump for batch in batches for dump in batch]
    stores_before, stores_after = [], []
    with scratch_folder(spark) as scratch:
        records = source.checked(dumps, scratch).records
        for batch in batches:
            file_records = records.where(
                F.col("file_name").isin([dump.file_name for dump in batch])
            )
            batch_records = file_records.where(
                f"{GRAPH_COLUMN} BETWEEN {len(stores_after)} AND {len(stores_after) + len(batch) - 1}"
            )
            stores = [_open_store_for_dump(source, folders, dump) for dump in batch]
            stores_before += [folders.open(dump.dataset) for dump in batch]
            pending_stores = _write_graph_tables(
                folders,
                stores,
                batch_records.withColumn(
                    GRAPH_COLUMN, F.expr(f"{GRAPH_COLUMN} - {len(stores_after)}")
                ),
            )
            stores_after += [store.commit() for store in pending_stores]

    loads = build_dump_lookup(spark, dumps).selectExpr(
        "*", f"rank() OVER (PARTITION BY dataset ORDER BY {GRAPH_COLUMN}) AS load_no"
    )
    return (
        loads.join(
            folders.row_counts(stores_before, nodes_before=NODES, edges_before=EDGES),
            GRAPH_COLUMN,
        )
        .join(
            folders.row_counts(stores_after, node_count=NODES, edge_count=EDGES),
            GRAPH_COLUMN,
        )
        .drop(GRAPH_COLUMN)
    )


def quarantine_dumps(
    source: SnapshotSource, output: str, datasets: Sequence[str] | None = None
) -> Store:
    """Validate every dump, not only the latest, and store the rejected lines with their text and rejection reason."""
    dumps = [
        dump
        for dataset_dumps in source.listing(datasets).values()
        for dump in dataset_dumps
    ]
    with scratch_folder(source.spark) as scratch:
        rejected = source.checked(dumps, scratch, ids_only=True).rejected
        quarantine_df = rejected.selectExpr(
            "line_id", "dataset", "file_name", "line_text", "reason"
        )
        return Store.open(source.spark, output).commit(
            **{QUARANTINE: overwrite(quarantine_df)}
        )
