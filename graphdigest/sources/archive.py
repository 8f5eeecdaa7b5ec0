"""Archive snapshots as typed Parquet so that each dump is parsed and validated only once.

Each snapshot is stored under ``dataset=<name>/snapshot=<file>``, partitioned by ``kind`` into nodes, edges and rejected
lines. Re-archiving a dump replaces only its own partition, even if the new one is empty. This uses a commit because
Spark's dynamic partition overwrite is not atomic and leaves stale rows in partitions that receive no new data.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphdigest.runtime.files import Folder
from graphdigest.runtime.staging import create_local_dataframe, scratch_folder
from graphdigest.sources.datasets import folder_key
from graphdigest.sources.dump_files import ValidatedDumps, Dump, SnapshotSource
from graphdigest.sources.store import (
    Store,
    TableMetadata,
    new_version_id,
    get_version_path,
)

# Name of the snapshots table, and of the commit metadata entry that lists each dataset's catalog folder and dumps.
SNAPSHOTS = "snapshots"

_VALUE_SCHEMA = (
    "element_id bigint, labels array<string>, src_id bigint, dst_id bigint, edge_type string,"
    " props map<string, string>, line_id bigint, line_text string, reason string"
)
_PARTITION_COLUMNS = ["dataset", "snapshot", "kind"]
_SCHEMA = ", ".join([_VALUE_SCHEMA, *(f"{name} string" for name in _PARTITION_COLUMNS)])


def _build_partition_lookup(spark: SparkSession, dumps: Sequence[Dump]) -> DataFrame:
    """Return a broadcast lookup table of each dump's ``graph_no``, partition values and unescaped names."""
    rows = [
        (graph_no, *map(folder_key, dump), *dump) for graph_no, dump in enumerate(dumps)
    ]
    schema = "graph_no int, dataset string, snapshot string, dataset_name string, file_name string"
    return F.broadcast(create_local_dataframe(spark, rows, schema))


class SnapshotArchive(SnapshotSource):
    """Snapshots archived in a store. Any job that reads raw dumps also accepts an archive."""

    def __init__(self, store: Store) -> None:
        self.spark, self.store = store.folder.spark, store
        self._datasets: Mapping[str, Any] = store.notes.get(SNAPSHOTS, {})

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> SnapshotArchive:
        """Open the archive in ``folder``. A new folder gives an empty archive."""
        return cls(Store.open(spark, folder))

    def _entry(self, dump: Dump) -> Mapping[str, str]:
        return (
            self._datasets.get(dump.dataset, {})
            .get("dumps", {})
            .get(dump.file_name, {})
        )

    def _files(
        self, datasets: Sequence[str] | None, last: int | None
    ) -> Iterable[tuple[str, str | None]]:
        for dataset in (
            self._datasets.keys()
            if datasets is None
            else self._datasets.keys() & set(datasets)
        ):
            for file_name in sorted(self._datasets[dataset]["dumps"])[
                -(last or 0) :
            ] or [None]:
                yield dataset, file_name

    def catalog_folder(self, dataset: str) -> str | None:
        """Return the catalog folder recorded from the dataset's source."""
        return self._datasets.get(dataset, {}).get("catalog_folder")

    def fingerprints(self, dumps: Sequence[Dump]) -> dict[Dump, str]:
        """Return the fingerprints recorded when the dumps were archived."""
        return {dump: self._entry(dump)["fingerprint"] for dump in dumps}

    def checked(
        self,
        dumps: Sequence[Dump],
        scratch: Folder | None = None,
        ids_only: bool = False,
    ) -> ValidatedDumps:
        """Read only the partitions for ``dumps``, without parsing, staging or shuffling."""
        relative_paths = [
            f"{get_version_path(SNAPSHOTS, self._entry(dump)['version'])}"
            f"/dataset={folder_key(dump.dataset)}/snapshot={folder_key(dump.file_name)}"
            for dump in dumps
        ]
        paths = [
            self.store.folder / path
            for path in relative_paths
            if self.store.folder.exists(path)
        ]
        reader = self.spark.read.schema(_SCHEMA).option(
            "basePath", self.store.folder / f"table={SNAPSHOTS}"
        )
        archived_df = (
            reader.parquet(*paths)
            if paths
            else create_local_dataframe(self.spark, [], _SCHEMA)
        )
        records_df = archived_df.join(
            _build_partition_lookup(self.spark, dumps), _PARTITION_COLUMNS[:2]
        ).drop(*_PARTITION_COLUMNS[:2], "version")
        records_df = records_df.withColumnRenamed("dataset_name", "dataset")
        rejected_df = records_df.where("kind = 'rejected'").drop("kind")
        return ValidatedDumps(
            records_df.where("kind != 'rejected'"),
            rejected_df,
            lambda: self.fingerprints(dumps),
        )

    def _write(
        self, source: SnapshotSource, dumps: Sequence[Dump]
    ) -> dict[Dump, dict[str, str]]:
        """Validate dumps, write them as a new version and return the commit metadata for each."""
        version = new_version_id()
        value_columns = create_local_dataframe(self.spark, [], _VALUE_SCHEMA).columns
        with scratch_folder(self.spark) as scratch:
            validated = source.checked(dumps, scratch)
            records_df = validated.records.selectExpr(
                "graph_no",
                "IF(reason IS NULL, kind, 'rejected') AS kind",
                *value_columns,
            )
            output_df = records_df.join(
                _build_partition_lookup(self.spark, dumps), "graph_no"
            ).select(*value_columns, *_PARTITION_COLUMNS)
            output_df.write.parquet(
                self.store.folder / get_version_path(SNAPSHOTS, version),
                partitionBy=_PARTITION_COLUMNS,
            )
            return {
                dump: {"version": version, "fingerprint": fingerprint}
                for dump, fingerprint in validated.fingerprints().items()
            }

    def updated(
        self, source: SnapshotSource, datasets: Sequence[str] | None = None
    ) -> SnapshotArchive:
        """Archive the new and modified dumps of ``datasets`` (all by default) in a single commit.

        Snapshots removed from the source are retained, so raw dumps can be expired once they are archived.
        """
        listing = source.listing(datasets)
        source_dumps = [dump for dumps in listing.values() for dump in dumps]
        archived_dumps = [dump for dump in source_dumps if self._entry(dump)]
        unchanged_dumps = {
            dump
            for dump, fingerprint in source.fingerprints(archived_dumps).items()
            if fingerprint == self._entry(dump)["fingerprint"]
        }
        changed_dumps = [dump for dump in source_dumps if dump not in unchanged_dumps]

        metadata = dict(self._datasets)
        for dataset in listing:
            dumps = dict(metadata.get(dataset, {}).get("dumps", {}))
            metadata[dataset] = {
                "catalog_folder": source.catalog_folder(dataset),
                "dumps": dumps,
            }
        for dump, entry in (
            self._write(source, changed_dumps) if changed_dumps else {}
        ).items():
            metadata[dump.dataset]["dumps"][dump.file_name] = entry
        if metadata == self._datasets and SNAPSHOTS in self.store:
            return self
        versions = sorted(
            {
                entry["version"]
                for dataset in metadata.values()
                for entry in dataset["dumps"].values()
            }
        )
        table = TableMetadata.of(
            create_local_dataframe(self.spark, [], _SCHEMA), versions
        )
        return SnapshotArchive(
            self.store.having({SNAPSHOTS: table})
            .noting(**{SNAPSHOTS: metadata})
            .commit()
        )
