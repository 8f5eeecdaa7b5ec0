"""Read the input tables in a folder with explicit schemas."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from graphdigest.runtime.files import escape_glob
from graphdigest.sources.archive import SNAPSHOTS, SnapshotArchive
from graphdigest.sources.catalog_files import find_catalog_file, read_catalog_file
from graphdigest.sources.dump_files import (
    DUMP_LINE_SCHEMA,
    DumpFolders,
    DumpTable,
    SnapshotSource,
)
from graphdigest.sources.store import Store

NODES = "graph_nodes"
EDGES = "graph_edges"
CATALOG = "catalog"

SCHEMAS = {
    NODES: "node_id bigint, labels array<string>, props map<string, string>",
    EDGES: "edge_id bigint, src_id bigint, dst_id bigint, edge_type string, props map<string, string>",
    "node_labels": "line_no bigint, label string",
    "node_types": "line_no bigint, label string, property_list string",
    "edge_types": "line_no bigint, edge_type string, source_label string, target_label string, property_list string",
    "dump_lines": DUMP_LINE_SCHEMA,
    "interest_events": (
        "event_id bigint, user_id bigint, event_time timestamp, action string, label string, typed_name string"
    ),
    "summary_requests": (
        "request_id bigint, user_id bigint, requested_at timestamp, summary_mode string, verbalize boolean"
    ),
    "region": "r_regionkey bigint, r_name string",
    "nation": "n_nationkey bigint, n_name string, n_regionkey bigint",
    "customer": "c_custkey bigint, c_name string, c_nationkey bigint, c_mktsegment string",
    "supplier": "s_suppkey bigint, s_name string, s_nationkey bigint",
    "part": "p_partkey bigint, p_name string, p_brand string",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_orderpriority string",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_linenumber bigint",
}


def reset_graph(store: Store) -> Store:
    """Return the initial snapshot for a new graph, dropping all metadata and every table except a declared catalog."""
    return replace(
        store.without(*(name for name in store.tables if name != CATALOG)), notes={}
    )


class Tables:
    """A folder of input tables.

    A table is either a ``<name>.parquet`` file or folder, or was committed to the folder by one of this
    library's jobs. A catalog may also be provided as CSV files, and dumps as folders of text files.
    """

    def __init__(
        self, spark: SparkSession, location: str, store: Store | None = None
    ) -> None:
        self.spark = spark
        self.store = store or Store.open(spark, location)
        self.folder = self.store.folder

    @classmethod
    def of(cls, store: Store) -> Tables:
        """Return the tables in a store's folder as of the given snapshot, whether or not it is committed."""
        return cls(store.folder.spark, store.folder.location, store)

    def __contains__(self, name: str) -> bool:
        return (
            name in self.store
            or self.folder.exists(f"{name}.parquet")
            or bool(find_catalog_file(self.store, name))
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.store:
            return self.store.read(name).selectExpr(
                *StructType.fromDDL(SCHEMAS[name]).names
            )
        if self.folder.exists(f"{name}.parquet"):
            return self.spark.read.schema(SCHEMAS[name]).parquet(
                self.folder / f"{name}.parquet"
            )
        if csv_file := find_catalog_file(self.store, name):
            return read_catalog_file(self.spark, self.folder / csv_file, name)
        raise FileNotFoundError(f"{self.folder.location} holds no table {name!r}.")

    def _stamp(self, name: str) -> str | None:
        if name in self.store:
            return ",".join(self.store.tables[name].versions)
        file = (
            f"{name}.parquet"
            if self.folder.exists(f"{name}.parquet")
            else find_catalog_file(self.store, name)
        )
        return (
            file and f"{file},{self.folder.size(file)},{self.folder.changed_at(file)}"
        )

    def graph_stamp(self) -> list[str | None]:
        """Return a fingerprint that changes whenever the graph or its catalog is replaced. Reads only metadata."""
        return [
            self._stamp(name)
            for name in (NODES, EDGES, CATALOG, "node_labels", "node_types")
        ]

    @property
    def nodes(self) -> DataFrame:
        """The nodes of the graph."""
        return self[NODES]

    @property
    def edges(self) -> DataFrame:
        """The typed, directed edges of the graph."""
        return self[EDGES]

    @property
    def events(self) -> DataFrame:
        """The event log of interests that users added and cleared."""
        return self["interest_events"]

    @property
    def requests(self) -> DataFrame:
        """The log of requests for personalised summaries."""
        return self["summary_requests"]

    @property
    def dumps(self) -> SnapshotSource:
        """The source of other graphs' dumps: an archive, a table of dump lines, or else text files in subfolders."""
        if SNAPSHOTS in self.store:
            return SnapshotArchive(self.store)
        return (
            DumpTable(self["dump_lines"])
            if "dump_lines" in self
            else DumpFolders(self.spark, self.folder.location)
        )

    def as_found(self, names: Sequence[str] | None = None) -> dict[str, DataFrame]:
        """Read the named Parquet tables (default: all) with inferred schemas."""
        names = names or [
            file.removesuffix(".parquet") for file in self.folder.matches("*.parquet")
        ]
        return {
            name: self.spark.read.parquet(self.folder / escape_glob(f"{name}.parquet"))
            for name in names
        }

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read ``<name>.parquet`` as a stream that picks up files as they are added."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The streaming file source accepts a single file only as a glob pattern.
        path = f"{name}.parquet"
        return reader.parquet(
            self.folder / (path if self.folder.is_folder(path) else f"{{{path}}}")
        )
