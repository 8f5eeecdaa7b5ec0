"""Dataset dump sources: list dump files, select the latest snapshot, and read its lines."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphdigest.operators.dumps import check_lines, line_heads, parse_lines
from graphdigest.runtime.files import Folder, escape_glob
from graphdigest.runtime.joins import lookup_join, union_all
from graphdigest.runtime.staging import StagedFrame, keep, create_local_dataframe, stage

DUMP_SUFFIX = ".dump"
DUMP_LINE_SCHEMA = "line_id bigint, dataset string, file_name string, line_text string"


class DumpNotFoundError(FileNotFoundError):
    """Raised when an explicitly requested dataset has no dump."""


class Dump(NamedTuple):
    """One snapshot of a dataset."""

    dataset: str
    file_name: str


def build_dump_lookup(spark: SparkSession, dumps: Sequence[Dump]) -> DataFrame:
    """Return the ``dataset`` and ``file_name`` of each dump, with its list index as ``graph_no``."""
    rows = [(graph_no, *dump) for graph_no, dump in enumerate(dumps)]
    return create_local_dataframe(
        spark, rows, "graph_no int, dataset string, file_name string"
    )


@dataclass(frozen=True)
class ValidatedDumps:
    """Validated dumps, each identified by ``graph_no``, its index in the requested list.

    ``kept`` holds valid nodes and edges as typed rows. ``rejected`` holds the other lines with text and ``reason``.
    """

    kept: DataFrame
    rejected: DataFrame
    fingerprints: Callable[[], dict[Dump, str]]

    @property
    def records(self) -> DataFrame:
        """The union of valid and rejected rows; ``reason`` is null for valid rows."""
        return union_all(self.kept, self.rejected)


class SnapshotSource(ABC):
    """Base class for sources that hold snapshots of multiple datasets."""

    spark: SparkSession

    @abstractmethod
    def _files(
        self, datasets: Sequence[str] | None, last: int | None
    ) -> Iterable[tuple[str, str | None]]:
        """Yield the dataset and file name of all dumps, or of the ``last`` N per dataset.

        A file name of ``None`` marks a dataset that may have no dumps.
        """

    @abstractmethod
    def checked(
        self, dumps: Sequence[Dump], scratch: Folder, ids_only: bool = False
    ) -> ValidatedDumps:
        """Return the validated records of the dumps. With ``ids_only``, only their ids are guaranteed.

        The result is readable for as long as ``scratch`` exists.
        """

    @abstractmethod
    def fingerprints(self, dumps: Sequence[Dump]) -> dict[Dump, str]:
        """Fingerprint each dump's name and content, so a file overwritten under the same name is detected as new."""

    def catalog_folder(self, dataset: str) -> str | None:
        """Return the folder that may contain dataset-specific catalog files."""
        return None

    def listing(
        self, datasets: Sequence[str] | None = None, last: int | None = None
    ) -> dict[str, list[Dump]]:
        """List the dumps of the given datasets (default: all), sorted by code point: ``v9`` follows ``v10``.

        The listing is job metadata, like Spark's own input file list. ``last`` keeps only the last N per dataset.
        """
        files = list(self._files(datasets, last))
        dumps_by_dataset = {
            dataset: []
            for dataset in sorted(datasets or {dataset for dataset, _ in files})
        }
        for dump in sorted(
            Dump(dataset, name) for dataset, name in files if name is not None
        ):
            dumps_by_dataset[dump.dataset].append(dump)
        return dumps_by_dataset

    def latest(self, datasets: Sequence[str] | None = None) -> list[Dump]:
        """Return the latest dump of each dataset that has one."""
        return [dumps[-1] for dumps in self.listing(datasets, last=1).values() if dumps]


def _compute_fingerprints(dumps: Sequence[Dump], hashed: DataFrame) -> dict[Dump, str]:
    digests = dict(
        hashed.groupBy("graph_no")
        .agg(F.expr("concat(count(*), ':', bit_xor(line_hash))"))
        .collect()
    )
    return {
        dump: f"{dump.file_name}:{digests.get(graph_no)}"
        for graph_no, dump in enumerate(dumps)
    }


class DumpSource(SnapshotSource):
    """Snapshots stored as JSON lines, which are parsed and validated on every use."""

    @abstractmethod
    def _lines(self, dumps: Sequence[Dump]) -> DataFrame:
        """Return the lines of the given dumps, possibly along with lines of other dumps."""

    def _hashed_lines(self, dumps: Sequence[Dump]) -> DataFrame:
        return self.lines_of(dumps).selectExpr(
            "*", "xxhash64(line_id, line_text) AS line_hash"
        )

    def checked(
        self, dumps: Sequence[Dump], scratch: Folder, ids_only: bool = False
    ) -> ValidatedDumps:
        """Parse and hash each line in a single pass, so fingerprinting does not need the raw text."""
        lines = check_lines(
            self._hashed_lines(dumps),
            scratch,
            parse=line_heads if ids_only else parse_lines,
        )
        return ValidatedDumps(
            lines.kept(),
            lines.rejected(),
            partial(_compute_fingerprints, dumps, lines.parsed),
        )

    def fingerprints(self, dumps: Sequence[Dump]) -> dict[Dump, str]:
        """Hash the lines without parsing them."""
        return _compute_fingerprints(dumps, self._hashed_lines(dumps)) if dumps else {}

    def lines_of(self, dumps: Sequence[Dump]) -> DataFrame:
        """Return the lines of the given dumps, with each dump's list index as ``graph_no``."""
        return self._lines(dumps).join(
            F.broadcast(build_dump_lookup(self.spark, dumps)), ["dataset", "file_name"]
        )


class DumpTable(DumpSource):
    """Dumps stored in a table with one row per line."""

    def __init__(self, lines: DataFrame) -> None:
        self.spark = lines.sparkSession
        self.lines = lines

    def _files(
        self, datasets: Sequence[str] | None, last: int | None
    ) -> Iterable[tuple[str, str | None]]:
        lines = (
            self.lines
            if datasets is None
            else self.lines.where(F.col("dataset").isin(list(datasets)))
        )
        files = lines.selectExpr(
            "dataset",
            f"IF(endswith(file_name, '{DUMP_SUFFIX}'), file_name, NULL) AS file_name",
        )
        row_num = F.expr(
            "row_number() OVER (PARTITION BY dataset ORDER BY file_name DESC)"
        )
        return (
            files.distinct()
            .withColumn("age", row_num)
            .where(f"age <= {last}" if last else "true")
            .drop("age")
            .collect()
        )

    def _lines(self, dumps: Sequence[Dump]) -> DataFrame:
        """Filter by file name, so predicate pushdown can skip most other dumps."""
        return self.lines.where(
            F.col("file_name").isin(sorted({dump.file_name for dump in dumps}))
        )


class DumpFolders(DumpSource):
    """Dumps stored as ``<root>/<dataset>/*.dump``, each a text file or a folder of ``part-*`` text files."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Folder(spark, root)

    def _files(
        self, datasets: Sequence[str] | None, last: int | None
    ) -> Iterable[tuple[str, str | None]]:
        dataset_folders = [
            name for name in self.root.matches("[^._]*") if self.root.is_folder(name)
        ]
        if not dataset_folders:
            raise FileNotFoundError(
                f"{self.root.location} holds neither a table of dump lines nor dataset folders."
            )
        for dataset in (
            dataset_folders
            if datasets is None
            else set(dataset_folders) & set(datasets)
        ):
            for name in self.root.matches(f"{escape_glob(dataset)}/*{DUMP_SUFFIX}")[
                -(last or 0) :
            ] or [None]:
                yield dataset, name

    def _lines(self, dumps: Sequence[Dump]) -> DataFrame:
        """Assign each line an id: the byte offset of its input split in the dump, plus its position in that split.

        Ids increase monotonically within a dump, and no task has to see more than one split. They depend on
        Spark's split boundaries, so the lines are staged to keep the ids stable across later scans.
        """
        if not dumps:
            return create_local_dataframe(self.spark, [], DUMP_LINE_SCHEMA)
        paths = [self.root / escape_glob("/".join(dump)) for dump in dumps]
        lines = self.spark.read.text(paths).selectExpr(
            "value AS line_text",
            "_metadata.file_path AS path",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS read_order",
        )
        row_num_sql = (
            "row_number() OVER (PARTITION BY path, split_start ORDER BY read_order)"
        )
        numbered_lines = lines.selectExpr(
            "*", f"split_start + {row_num_sql} - IF(split_start = 0, 1, 0) AS place"
        )
        return keep(
            lookup_join(numbered_lines, self._file_starts(paths), "path").selectExpr(
                "file_start + place AS line_id", "dataset", "file_name", "line_text"
            )
        )

    def catalog_folder(self, dataset: str) -> str:
        """Return the dataset folder, where catalog files are stored alongside the dumps."""
        return f"{self.root.address()}/{dataset}"

    def _file_starts(self, paths: Sequence[str]) -> StagedFrame:
        """Return each file's ``path``, the dump it belongs to, and its starting byte offset within that dump."""
        files = (
            self.spark.read.format("binaryFile")
            .load(list(paths))
            .selectExpr("_metadata.file_path path", "length")
        )
        dump_path_sql = f"IF(endswith(path, '{DUMP_SUFFIX}'), path, regexp_replace(path, '/[^/]*$', ''))"
        path_parts_sql = f"split(url_decode(replace({dump_path_sql}, '+', '%2B')), '/')"
        return stage(
            files.selectExpr(
                "path",
                f"element_at({path_parts_sql}, -2) AS dataset",
                f"element_at({path_parts_sql}, -1) AS file_name",
                f"sum(length) OVER (PARTITION BY {dump_path_sql} ORDER BY path) - length AS file_start",
            )
        )
