"""An output folder of versioned Parquet tables with atomic multi-table commits.

Spark's overwrite mode truncates a table first and handles one table at a time, so an interrupted job can
leave new edges alongside old nodes. Here every write goes to a new ``table=<name>/version=<id>`` folder, and
a small numbered manifest in ``_commits`` then records which versions make up each table. Readers use the
latest manifest, so they never see superseded or uncommitted data. A folder supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from graphdigest.runtime.files import Folder
from graphdigest.runtime.joins import JoinKey, JoinSide, semi_join_with_pushdown
from graphdigest.runtime.seeking import build_sorted_writer
from graphdigest.runtime.staging import create_local_dataframe
from graphdigest.runtime.threads import together

# Optional tombstone column that marks a key for deletion in the changes passed to ``upsert``.
DELETED_COLUMN = "_deleted"

# SQL that converts the ``file`` column to the relative path expected by ``Store.read_files``.
STORED_FILE_SQL = "substring_index(file, '/version=', -1)"

# Readers list and merge all versions of a table, so the newest are compacted once this count is exceeded.
MAX_VERSIONS = 16


@dataclass(frozen=True)
class TableWrite:
    """A pending write to one table in a commit. Created by ``overwrite``, ``append`` or ``upsert``."""

    rows: DataFrame
    keeps_earlier: bool
    key: Sequence[str] = ()
    folds: bool = True


def overwrite(rows: DataFrame) -> TableWrite:
    """Replace the table's contents with ``rows``."""
    return TableWrite(rows, keeps_earlier=False)


def append(rows: DataFrame, folds: bool = True) -> TableWrite:
    """Append ``rows`` to the table. ``folds=False`` disables compaction, so an index can rely on stable file paths."""
    return TableWrite(rows, keeps_earlier=True, folds=folds)


def upsert(changes: DataFrame, *key: str) -> TableWrite:
    """Insert, update or delete one row per key. Only the changes are written, not the whole table."""
    return TableWrite(changes, keeps_earlier=True, key=key)


@dataclass(frozen=True)
class TableMetadata:
    """A table's schema, versions and key columns, as recorded in a commit."""

    schema: dict[str, Any]
    versions: Sequence[str]
    key: Sequence[str] = ()

    @classmethod
    def of(
        cls, rows: DataFrame, versions: Sequence[str], key: Sequence[str] = ()
    ) -> TableMetadata:
        """Build table metadata from the schema of ``rows`` and the given versions."""
        fields = [column for column in rows.schema if column.name != DELETED_COLUMN]
        return cls(
            StructType(fields).toNullable().jsonValue(), list(versions), list(key)
        )


def new_version_id() -> str:
    """Return a unique version id."""
    return f"v{uuid.uuid4().hex}"


def get_version_path(name: str, version: str) -> str:
    """Return the path of a table version, relative to the store root."""
    return f"table={name}/version={version}"


def _get_commit_path(number: int) -> str:
    return f"_commits/{number:010d}.json"


@dataclass(frozen=True)
class Store:
    """A snapshot of an output folder's tables and metadata (``notes``) at one commit, unaffected by later commits."""

    folder: Folder
    number: int = 0
    tables: Mapping[str, TableMetadata] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> Store:
        """Load the latest committed snapshot of a folder; a new folder has no tables."""
        folder = Folder(spark, location)
        # Commit numbers are contiguous, so an exponential search finds the latest without listing them all.
        latest, stride = 0, 1
        while stride:
            if folder.exists(_get_commit_path(latest + stride)):
                latest, stride = latest + stride, stride * 2
            else:
                stride //= 2
        if not latest:
            return cls(folder)
        manifest = json.loads(folder.read_text(_get_commit_path(latest)))
        return cls(
            folder,
            latest,
            {
                name: TableMetadata(**table)
                for name, table in manifest["tables"].items()
            },
            manifest["notes"],
        )

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def without(self, *names: str) -> Store:
        """Return a snapshot whose next commit drops the named tables."""
        return replace(
            self,
            tables={
                name: table for name, table in self.tables.items() if name not in names
            },
        )

    def noting(self, **notes: Any) -> Store:
        """Return a snapshot whose next commit also records these JSON values as metadata."""
        return replace(self, notes={**self.notes, **notes})

    def having(self, written_tables: Mapping[str, TableMetadata]) -> Store:
        """Return a snapshot whose next commit includes these tables, whose versions are already written."""
        return replace(self, tables={**self.tables, **written_tables})

    def writing(self, **writes: TableWrite) -> Store:
        """Write the named tables. Until committed, the changes are visible only in the returned snapshot."""
        jobs = [partial(self._write, name, write) for name, write in writes.items()]
        return self.having(dict(zip(writes, together(self.folder.spark, *jobs))))

    def read(
        self, name: str, fallback_schema: str | StructType | None = None
    ) -> DataFrame:
        """Read a table. If it is missing, return an empty DataFrame with ``fallback_schema``, or raise without one."""
        if name in self.tables:
            return self._read(name, self.tables[name])
        if fallback_schema is None:
            raise FileNotFoundError(f"{self.folder.location} holds no table {name!r}.")
        return create_local_dataframe(self.folder.spark, [], fallback_schema)

    def read_part(
        self, name: str, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Read the rows of a keyed table that pass ``filter_fn``, without shuffling the others.

        The filter runs before versions are merged, so it must keep either all versions of a key or none.
        """
        return self._read(name, self.tables[name], filter_fn)

    def read_matching(self, name: str, lookup_keys: JoinSide, on: JoinKey) -> DataFrame:
        """Read the rows that match ``lookup_keys`` on the join key ``on``, skipping most data if the keys are few."""
        return self.read_part(
            name, lambda rows: semi_join_with_pushdown(rows, lookup_keys, on)
        )

    def folders(self, name: str) -> list[str]:
        """Return the Parquet folders that currently make up an unkeyed table, for external readers."""
        if self.tables[name].key:
            raise ValueError(
                f"The folders of the keyed table {name!r} hold changes, which only a store can merge."
            )
        return [
            self.folder / get_version_path(name, version)
            for version in self.tables[name].versions
        ]

    def read_last_write(self, name: str) -> DataFrame:
        """Read only the rows added by the latest write to a table with compaction disabled."""
        return self._read(
            name, replace(self.tables[name], versions=self.tables[name].versions[-1:])
        )

    def read_files(self, name: str, files: Sequence[str]) -> DataFrame:
        """Read only the given files of an unkeyed table."""
        return self._read(name, replace(self.tables[name], versions=files))

    def commit(self, **writes: TableWrite) -> Store:
        """Write the named tables and publish all changes atomically. Fails if another writer committed first."""
        new_store = replace(self.writing(**writes), number=self.number + 1)
        manifest = {
            "tables": {name: asdict(table) for name, table in new_store.tables.items()},
            "notes": new_store.notes,
        }
        self.folder.create_text(
            _get_commit_path(new_store.number), json.dumps(manifest)
        )
        return new_store

    def unused_versions(self) -> list[str]:
        """List the superseded and uncommitted version folders, for a retention job to expire."""
        referenced_paths = {
            get_version_path(name, version)
            for name, table in self.tables.items()
            for version in table.versions
        }
        existing_paths = [
            f"{table}/{version}"
            for table in self.folder.matches("table=*")
            for version in self.folder.matches(f"{table}/version=*")
        ]
        return [
            self.folder / name
            for name in existing_paths
            if name not in referenced_paths
        ]

    def _last_changes(
        self,
        name: str,
        table: TableMetadata,
        filter_fn: Callable[[DataFrame], DataFrame] | None,
    ) -> DataFrame:
        schema = StructType.fromJson(table.schema)
        schema = (
            schema.add("_commit", "long").add(DELETED_COLUMN, "boolean")
            if table.key
            else schema
        )
        paths = [
            self.folder / get_version_path(name, version) for version in table.versions
        ]
        reader = self.folder.spark.read.schema(schema).option(
            "basePath", self.folder / f"table={name}"
        )
        rows = (
            reader.parquet(*paths)
            if paths
            else create_local_dataframe(self.folder.spark, [], schema)
        )
        rows = filter_fn(rows) if filter_fn else rows
        if table.key and len(paths) > 1:
            row_num_sql = f"row_number() OVER (PARTITION BY {', '.join(table.key)} ORDER BY _commit DESC NULLS LAST)"
            rows = (
                rows.selectExpr("*", f"{row_num_sql} AS _age")
                .where("_age = 1")
                .drop("_age")
            )
        return rows

    def _read(
        self,
        name: str,
        table: TableMetadata,
        filter_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        rows = self._last_changes(name, table, filter_fn)
        active_rows = rows.where(f"{DELETED_COLUMN} IS NOT TRUE") if table.key else rows
        return active_rows.selectExpr(
            *(column["name"] for column in table.schema["fields"])
        )

    def _write(self, name: str, write: TableWrite) -> TableMetadata:
        rows = (
            write.rows.selectExpr("*", f"{self.number + 1}L AS _commit")
            if write.key
            else write.rows
        )
        previous_versions = (
            self.tables[name].versions
            if write.keeps_earlier and name in self.tables
            else []
        )
        table = TableMetadata.of(
            write.rows,
            [*previous_versions, self._save(name, rows, write.key)],
            write.key,
        )
        return (
            self._folded(name, table)
            if write.folds and len(table.versions) > MAX_VERSIONS
            else table
        )

    def _folded(self, name: str, table: TableMetadata) -> TableMetadata:
        """Compact the newest versions into one.

        To limit write amplification, an older version is included only once the newer ones together reach its size.
        """
        sizes = [
            self.folder.size(get_version_path(name, version))
            for version in table.versions
        ]
        start_index = next(
            (i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )
        merged_rows = self._last_changes(
            name, replace(table, versions=table.versions[start_index:]), None
        ).drop("version")
        # A tombstone must be retained while an older version may still contain its key.
        retained_rows = (
            merged_rows.where(f"{DELETED_COLUMN} IS NOT TRUE")
            if table.key and not start_index
            else merged_rows
        )
        return replace(
            table,
            versions=[
                *table.versions[:start_index],
                self._save(name, retained_rows, table.key),
            ],
        )

    def _save(self, name: str, rows: DataFrame, key: Sequence[str]) -> str:
        version = new_version_id()
        writer = build_sorted_writer(rows, *key) if key else rows.write
        writer.parquet(self.folder / get_version_path(name, version))
        return version
