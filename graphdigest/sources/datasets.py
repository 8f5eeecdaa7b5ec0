"""An output folder with one store per dataset, all written and read by shared Spark jobs."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from graphdigest.runtime.files import Folder
from graphdigest.runtime.joins import union_all
from graphdigest.runtime.staging import create_local_dataframe
from graphdigest.sources.store import (
    Store,
    TableMetadata,
    new_version_id,
    get_version_path,
)

_PARTITION_COLUMNS = ["dataset", "table", "version"]


def folder_key(name: str) -> str:
    """Escape a name so that it contains only path-safe characters."""
    return (
        re.sub(r"^_|[^A-Za-z0-9_.-]", lambda match: f"~{ord(match[0]):x}~", name) or "~"
    )


def _decode_dataset_name(key: str) -> str:
    return (
        ""
        if key == "~"
        else re.sub(r"~([0-9a-f]+)~", lambda match: chr(int(match[1], 16)), key)
    )


def _get_dataset_key(store: Store) -> str:
    return store.folder.location.rpartition("/dataset=")[2]


class DatasetFolders:
    """Per-dataset stores located at ``<root>/dataset=<name>``.

    DataFrames that span datasets include ``graph_no``, the index of each row's store in the ``stores``
    argument. This keeps the number of Spark jobs independent of the number of datasets.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Folder(spark, root)

    def location(self, dataset: str) -> str:
        """Return a dataset's folder path, which can be used as input to any single-graph job."""
        return self.root / f"dataset={folder_key(dataset)}"

    def names(self) -> list[str]:
        """Return the names of the datasets that have a folder."""
        return [
            _decode_dataset_name(folder.removeprefix("dataset="))
            for folder in self.root.matches("dataset=*")
        ]

    def open(self, dataset: str) -> Store:
        """Return the last committed state of a dataset."""
        return Store.open(self.spark, self.location(dataset))

    def writing(
        self,
        stores: Sequence[Store],
        rows: DataFrame,
        columns: Mapping[str, Sequence[str]],
    ) -> list[Store]:
        """Overwrite the tables named in ``columns`` in every store. Tables with no data in ``rows`` become empty.

        Rows are routed by their ``table`` column. All tables share a single write, so each file also contains
        the other tables' columns, which are null and hidden by the store. No store changes until it is committed.
        """
        if not stores:
            return []
        version = new_version_id()
        dataset_keys_df = create_local_dataframe(
            self.spark,
            list(enumerate(map(_get_dataset_key, stores))),
            "graph_no int, dataset string",
        )
        value_columns = dict.fromkeys(
            column for column_names in columns.values() for column in column_names
        )
        output_df = rows.selectExpr(
            "graph_no", "table", f"'{version}' AS version", *value_columns
        )
        output_df.join(F.broadcast(dataset_keys_df), "graph_no").drop(
            "graph_no"
        ).write.parquet(
            self.root.location, mode="append", partitionBy=_PARTITION_COLUMNS
        )
        projections = {
            name: rows.selectExpr(*column_names)
            for name, column_names in columns.items()
        }

        def build_table_metadata(store: Store, name: str) -> TableMetadata:
            return TableMetadata.of(
                projections[name],
                (
                    [version]
                    if store.folder.exists(get_version_path(name, version))
                    else []
                ),
            )

        return [
            store.having({name: build_table_metadata(store, name) for name in columns})
            for store in stores
        ]

    def writing_tables(
        self, stores: Sequence[Store], tables: Mapping[str, DataFrame]
    ) -> list[Store]:
        """Like ``writing``, but with one DataFrame per table."""
        combined_df = union_all(
            *(df.selectExpr("*", f"'{name}' AS table") for name, df in tables.items())
        )
        return self.writing(
            stores,
            combined_df,
            {name: df.drop("graph_no").columns for name, df in tables.items()},
        )

    def read(
        self,
        stores: Sequence[Store],
        table_names: Sequence[str],
        schema: str | None = None,
    ) -> DataFrame:
        """Read tables from all stores in one scan, returning ``graph_no``, ``table`` and the columns in ``schema``."""
        partitions = [
            (graph_no, _get_dataset_key(store), name, version)
            for graph_no, store in enumerate(stores)
            for name in table_names
            if name in store
            for version in store.tables[name].versions
        ]
        read_schema = StructType.fromDDL(schema) if schema else StructType()
        if not partitions:
            return create_local_dataframe(
                self.spark,
                [],
                read_schema.add("graph_no", "integer").add("table", "string"),
            )
        for column in _PARTITION_COLUMNS:
            read_schema.add(column, "string")
        paths = {
            self.root / f"dataset={key}/{get_version_path(name, version)}"
            for _, key, name, version in partitions
        }
        df = (
            self.spark.read.schema(read_schema)
            .option("basePath", self.root.location)
            .parquet(*sorted(paths))
        )
        partitions_df = create_local_dataframe(
            self.spark,
            partitions,
            "graph_no int, dataset string, table string, version string",
        )
        return df.join(F.broadcast(partitions_df), _PARTITION_COLUMNS).drop(
            "dataset", "version"
        )

    def row_counts(self, stores: Sequence[Store], **tables: str) -> DataFrame:
        """Return row counts per ``graph_no``. Each keyword argument maps an output column to the table to count."""
        all_stores_df = self.spark.range(0, len(stores), numPartitions=1).selectExpr(
            "int(id) AS graph_no"
        )
        df = self.read(stores, list(tables.values())).unionByName(
            all_stores_df, allowMissingColumns=True
        )
        count_exprs = [
            F.expr(f"count_if(table = '{name}') AS {column}")
            for column, name in tables.items()
        ]
        return df.groupBy("graph_no").agg(*count_exprs)
