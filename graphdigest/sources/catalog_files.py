"""Read and publish a catalog's three CSV files: node labels, node types and edge types."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphdigest.functions.properties import format_property_list
from graphdigest.runtime.files import Folder
from graphdigest.runtime.staging import scratch_folder
from graphdigest.sources.store import Store, new_version_id

# The columns of each file, in order.
CATALOG_COLUMNS = {
    "node_labels": ("label",),
    "node_types": ("label", "property_list"),
    "edge_types": ("edge_type", "source_label", "target_label", "property_list"),
}

# Commit metadata key for the catalog files that the library has published in the folder, by kind.
PUBLISHED_FILES = "catalog_files"

# Commit metadata key for newer files that take effect only once the dump they describe exists.
PENDING_FILES = "awaited_catalog_files"

_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_catalog_file(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read a catalog CSV file of the given kind and add ``line_no``; the header is line 1.

    A multi-line CSV file is never split, so one task reads it and numbers its rows in file order.
    """
    columns = CATALOG_COLUMNS[kind]
    raw_df = spark.read.csv(
        str(path),
        ", ".join(f"{name} string" for name in columns),
        multiLine=True,
        **_CSV_OPTIONS,
    )
    return raw_df.selectExpr(
        "monotonically_increasing_id() + 1 AS line_no",
        *(f"nullif({name}, '') AS {name}" for name in columns),
    )


def find_user_catalog_file(folder: Folder, kind: str) -> str | None:
    """Find a user-provided catalog file, whose name may be prefixed with the dataset name."""
    matches = folder.matches(f"{{,*_}}{kind}.csv")
    if len(matches) > 1:
        raise ValueError(
            f"{folder.location} holds several files for {kind!r}: {matches}."
        )
    return matches[0] if matches else None


def _get_published_files(store: Store) -> dict[str, str]:
    dump, pending_files = store.notes.get(PENDING_FILES) or (None, {})
    return store.notes.get(PUBLISHED_FILES, {}) | (
        pending_files if dump and store.folder.exists(dump) else {}
    )


def find_catalog_file(store: Store, kind: str) -> str | None:
    """Return the catalog file name for ``kind``, preferring a user-provided file over the latest published one."""
    if kind not in CATALOG_COLUMNS:
        return None
    return find_user_catalog_file(store.folder, kind) or _get_published_files(
        store
    ).get(kind)


def _to_csv_text(lines_df: DataFrame, kind: str) -> str:
    with scratch_folder(lines_df.sparkSession) as scratch:
        sorted_df = (
            lines_df.coalesce(1)
            .sortWithinPartitions("line_no")
            .select(*CATALOG_COLUMNS[kind])
        )
        sorted_df.write.csv(scratch / kind, header=True, quoteAll=True, **_CSV_OPTIONS)
        (part_file,) = scratch.matches(f"{kind}/part-*.csv")
        return scratch.read_text(f"{kind}/{part_file}")


def publish_catalog(
    store: Store, files: Mapping[str, DataFrame], dump: str | None = None
) -> Store:
    """Write catalog files and publish them in one commit. ``files`` maps each kind to its rows, with ``line_no``.

    Each run writes to a new ``catalog=<version>`` folder. A user-provided file would take precedence and is never
    overwritten, so finding one raises ``FileExistsError``. Files that describe a pending ``dump`` take effect only
    once it exists under its final name, so the catalog and the dump become visible atomically.
    """
    if user_file := next(
        filter(None, (find_user_catalog_file(store.folder, kind) for kind in files)),
        None,
    ):
        raise FileExistsError(f"{store.folder / user_file} already holds a catalog.")
    version = new_version_id()
    paths = {kind: f"catalog={version}/{kind}.csv" for kind in files}
    for kind, lines_df in files.items():
        store.folder.create_text(paths[kind], _to_csv_text(lines_df, kind))
    published_files = _get_published_files(store) | ({} if dump else paths)
    return store.noting(
        **{PUBLISHED_FILES: published_files, PENDING_FILES: dump and (dump, paths)}
    ).commit()


def build_node_catalog_files(catalog_df: DataFrame) -> dict[str, DataFrame]:
    """Format a label catalog (one row per label) as rows for the node labels and node types files."""
    lines_df = catalog_df.withColumns(
        {"line_no": F.col("pos"), "property_list": format_property_list("properties")}
    )
    return {"node_labels": lines_df, "node_types": lines_df}


def build_edge_catalog_files(catalog_df: DataFrame) -> dict[str, DataFrame]:
    """Format an edge-type catalog as rows for the edge types file, joining each endpoint's labels with ``|``."""
    column_exprs = {
        "line_no": F.expr("row_number() OVER (ORDER BY edge_type)"),
        "source_label": F.expr("nullif(array_join(source_labels, '|'), '')"),
        "target_label": F.expr("nullif(array_join(target_labels, '|'), '')"),
        "property_list": format_property_list("properties"),
    }
    return {"edge_types": catalog_df.withColumns(column_exprs)}
