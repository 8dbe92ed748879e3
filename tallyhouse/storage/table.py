"""Versioned Parquet tables with atomic commits.

Each change is written to a new directory, and a single commit log record then lists the directories
that make up the table. A failed write is never committed, and a DataFrame from `read` is a snapshot
that later writes don't affect. Each table supports only one writer at a time.

    <target>/<table>/_versions/0000000002.json
    <target>/<table>/<write>/outcome=stored[/part=<value>]/*.parquet
    <target>/<table>/<write>/outcome=rejected[/part=<value>]/*.parquet
"""

from collections.abc import Collection, Iterable
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from tallyhouse.session import set_default_conf, temporary_default_conf
from tallyhouse.sizing import ensure_min_parallelism
from tallyhouse.storage import files
from tallyhouse.storage.files import OwnedFolder, list_names
from tallyhouse.storage.journal import CommitLog
from tallyhouse.storage.spec import COPIES_COLUMN, REASONS_COLUMN, TableSpec

# DataFrames that include this column are partitioned by it on write.
PARTITION_COLUMN = "part"

_VERSIONS_DIR = "_versions"
_COMMIT_MARKERS_DIR = "_published"
_STORED_DIR = "outcome=stored"
_REJECTED_DIR = "outcome=rejected"
# Maximum concurrent file writers per task. At this limit Spark falls back to sorting the remaining rows by partition.
_OPEN_FILES_PER_TASK = 16


class MissingTable(LookupError):
    """Raised when a table was never created or has been dropped."""


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: str | None = None
    folders: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)


@dataclass(frozen=True)
class Draft:
    """An uncommitted table version: readable through this object, but invisible to other readers until published."""

    table: "StoredTable"
    folders: list[str]
    notes: dict

    def read(self) -> DataFrame:
        return self.table._scan(self.folders, [_STORED_DIR])

    def screened(self) -> DataFrame:
        return self.table._scan(self.folders, [_STORED_DIR, _REJECTED_DIR])

    def __add__(self, other: "Draft") -> "Draft":
        return Draft(self.table, self.folders + other.folders, self.notes | other.notes)

    def noting(self, **notes) -> "Draft":
        return replace(self, notes=self.notes | notes)

    def all_or_nothing(self) -> "Draft":
        """Return a draft with only the rejected rows if there are any, or an identical draft otherwise."""
        return replace(
            self,
            folders=_filter_by_outcome(self.folders, [_REJECTED_DIR]) or self.folders,
        )

    def publish(self) -> None:
        self.table._publish(self.table._latest(), self.folders, self.notes)


class StoredTable:
    """A versioned table in a target directory, with a quarantine table for its rejected rows.

    The write methods take a DataFrame with the table's columns. Validated (screened) rows also have
    `reasons` and `copies`, and those with non-null `reasons` are quarantined. Keyword arguments are
    saved as commit metadata (`notes`) atomically with the data, so a job can checkpoint its progress.
    """

    def __init__(self, spark: SparkSession, target_dir: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.path = f"{target_dir}/{spec.name}"
        self._target_dir = target_dir
        self._journal = CommitLog(spark, f"{self.path}/{_VERSIONS_DIR}")
        self._written: list[OwnedFolder] = []

    def exists(self) -> bool:
        return self._latest().schema is not None

    def notes(self) -> dict:
        return self._latest().notes

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the stored rows of the whole table or of the given partitions."""
        return self._scan(self._folders(partitions), [_STORED_DIR])

    def rejected(self) -> DataFrame:
        """Read the rejected rows with their `copies` and `reasons` columns."""
        return self._scan(self._folders(None), [_REJECTED_DIR])

    def screened(self, partitions: Collection | None = None) -> DataFrame:
        """Read both stored and rejected rows, with the metadata columns needed to write them back."""
        return self._scan(self._folders(partitions), [_STORED_DIR, _REJECTED_DIR])

    def stored_count(self) -> DataFrame:
        """Return a single-row DataFrame with the `stored_rows` count, read from the Parquet footers."""
        set_default_conf(self.spark, "spark.sql.parquet.aggregatePushdown", "true")
        # Only the V2 Parquet data source supports aggregate pushdown, and it isn't the default.
        with temporary_default_conf(
            self.spark, "spark.sql.sources.useV1SourceList", ""
        ):
            count_df = self.read().groupBy().count()
        # The pushed-down count is null if all files are empty, although the optimizer treats it as non-nullable.
        return count_df.agg(coalesce(F.sum("count"), lit(0)).alias("stored_rows"))

    def is_partitioned(self) -> bool:
        """Return whether every row was written to a partition."""
        return _all_partitioned(self._folders(None))

    def size(self, partitions: Collection | None = None) -> int:
        """Return the total file size in bytes of the whole table or of the given partitions."""
        return sum(
            files.size(self.spark, f"{self.path}/{data_dir}")
            for data_dir in self._folders(partitions)
        )

    def create(self) -> "StoredTable":
        """Create an empty table if it doesn't exist."""
        if not self.exists():
            self.truncate()
        return self

    def truncate(self) -> None:
        """Empty the table, creating it if it doesn't exist."""
        self._publish(self._latest(), [], {})

    def replace(self, df: DataFrame, **notes) -> None:
        """Overwrite all rows and commit metadata."""
        self._publish(self._latest(), self._write(df), notes)

    def append(self, df: DataFrame, **notes) -> None:
        version = self._latest()
        self._publish(version, version.folders + self._write(df), version.notes | notes)

    def draft(self, df: DataFrame) -> Draft:
        """Stage a full overwrite, as in `replace`, and return it for the caller to publish."""
        return Draft(self, self._write(df), {})

    def unchanged(self) -> Draft:
        """Return the current rows and commit metadata as a draft that other drafts can be added to."""
        version = self._latest()
        return Draft(self, version.folders, version.notes)

    def discard(self, draft: Draft) -> None:
        """Delete the files of an abandoned draft, except those that the current version references."""
        unused_write_ids = _get_write_ids(draft.folders) - _get_write_ids(
            self._latest().folders
        )
        for write_dir in (
            write_dir
            for write_dir in self._written
            if write_dir.name in unused_write_ids
        ):
            write_dir.remove()

    def replace_partitions(
        self, partitions: Collection, df: DataFrame, **notes
    ) -> None:
        """Overwrite the given partitions with `df`. Rows that belong to other partitions are appended to them."""
        version = self._latest()
        replaced_dirs = set(_filter_by_partition(version.folders, partitions))
        retained_dirs = [
            data_dir for data_dir in version.folders if data_dir not in replaced_dirs
        ]
        self._publish(version, retained_dirs + self._write(df), version.notes | notes)

    def compact(self) -> None:
        """Compact the small files left by repeated appends, preserving the rows and commit metadata."""
        self.replace(self.screened().hint("rebalance"), **self.notes())

    def drop(self) -> None:
        """Drop the table and delete the files written through this instance.

        Files from earlier runs become unreferenced and are listed by `unused_folders`.
        """
        next_version = self._latest().number + 1
        self._journal.write(next_version, asdict(_Version(next_version)))
        while self._written:
            self._written.pop().remove()

    def unused_folders(self) -> list[str]:
        """List the directories that the current version doesn't reference, for a retention policy to clean up."""
        used_dirs = _get_write_ids(self._latest().folders) | {_VERSIONS_DIR}
        return [
            f"{self.path}/{name}"
            for name in list_names(self.spark, self.path)
            if name not in used_dirs
        ]

    def _latest(self) -> _Version:
        return _get_current_version(self.spark, self._target_dir, self._journal)

    def _publish(
        self,
        previous: _Version,
        data_dirs: list[str],
        notes: dict,
        commit_id: str | None = None,
    ) -> None:
        version = _Version(
            previous.number + 1, self.spec.schema.simpleString(), data_dirs, notes
        )
        pending_commit = (
            {"signal": commit_id, "until_then": asdict(previous)} if commit_id else {}
        )
        self._journal.write(version.number, asdict(version) | pending_commit)

    def _folders(self, partitions: Collection | None) -> list[str]:
        version = self._latest()
        if version.schema is None:
            raise MissingTable(self.path)
        return (
            version.folders
            if partitions is None
            else _filter_by_partition(version.folders, partitions)
        )

    def _scan(self, data_dirs: list[str], outcomes: list[str]) -> DataFrame:
        schema = self.spec.schema
        if _REJECTED_DIR in outcomes:
            schema = schema.add(COPIES_COLUMN, LongType()).add(
                REASONS_COLUMN, ArrayType(StringType())
            )
        paths = [
            f"{self.path}/{data_dir}"
            for data_dir in _filter_by_outcome(data_dirs, outcomes)
        ]
        if not paths:
            # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins with it.
            return self.spark.createDataFrame([], schema).limit(0)
        return ensure_min_parallelism(self.spark.read.schema(schema).parquet(*paths))

    def _write(self, df: DataFrame) -> list[str]:
        """Write stored and rejected rows in one pass, and return the directories that contain them."""
        write_dir = OwnedFolder(self.spark, self.path)
        self._written.append(write_dir)
        if self.spec.partition_by:
            df = df.withColumn(PARTITION_COLUMN, col(self.spec.partition_by))
        columns = [*self.spec.columns, *{PARTITION_COLUMN}.intersection(df.columns)]
        if REASONS_COLUMN in df.columns:
            df = df.select(*columns, COPIES_COLUMN, REASONS_COLUMN)
            root = write_dir.name
            partition_columns = {
                "outcome": when(isnull(REASONS_COLUMN), "stored").otherwise("rejected")
            }
        else:
            df = df.select(*columns)
            root = f"{write_dir.name}/{_STORED_DIR}"
            partition_columns = {}
        if PARTITION_COLUMN in columns:
            # Without this every task would write a small file into every partition. Unlike
            # repartitioning, rebalancing splits a partition that is too large for one task.
            df = df.hint("rebalance", PARTITION_COLUMN)
            partition_columns[PARTITION_COLUMN] = col(PARTITION_COLUMN)
        if partition_columns:
            set_default_conf(
                df.sparkSession,
                "spark.sql.maxConcurrentOutputFileWriters",
                str(_OPEN_FILES_PER_TASK),
            )
            df = df.withColumns(partition_columns)
        if self.spec.sort_by:
            df = df.sortWithinPartitions(*partition_columns, *self.spec.sort_by)
        df.write.partitionBy(*partition_columns).parquet(f"{self.path}/{root}")

        leaf_dirs = [root]
        for column in partition_columns:
            leaf_dirs = [
                f"{leaf_dir}/{name}"
                for leaf_dir in leaf_dirs
                for name in list_names(self.spark, f"{self.path}/{leaf_dir}")
                if name.startswith(f"{column}=")
            ]
        return leaf_dirs


def publish_atomically(
    spark: SparkSession, target_dir: str, drafts: Iterable[Draft]
) -> None:
    """Atomically publish drafts of several tables in one target, using a shared commit marker written last."""
    commit_id = uuid4().hex
    for draft in drafts:
        draft.table._publish(
            draft.table._latest(), draft.folders, draft.notes, commit_id
        )
    files.create_text_file(spark, f"{target_dir}/{_COMMIT_MARKERS_DIR}/{commit_id}", "")


def _get_current_version(
    spark: SparkSession, target_dir: str, commit_log: CommitLog
) -> _Version:
    record = commit_log.latest() or {}
    commit_id = record.pop("signal", None)
    previous_record = record.pop("until_then", None)
    if commit_id and not files.exists(
        spark, f"{target_dir}/{_COMMIT_MARKERS_DIR}/{commit_id}"
    ):
        record = previous_record | {"number": record["number"]}
    return _Version(**record)


def _get_write_ids(data_dirs: list[str]) -> set[str]:
    return {data_dir.partition("/")[0] for data_dir in data_dirs}


def _filter_by_outcome(data_dirs: list[str], outcomes: list[str]) -> list[str]:
    return [data_dir for data_dir in data_dirs if data_dir.split("/")[1] in outcomes]


def _all_partitioned(data_dirs: list[str]) -> bool:
    return all("/part=" in data_dir for data_dir in data_dirs)


def _filter_by_partition(data_dirs: list[str], partitions: Collection) -> list[str]:
    if not _all_partitioned(data_dirs):
        raise ValueError("the table was last written without partitions")
    partition_values = {str(value) for value in partitions}
    return [
        data_dir
        for data_dir in data_dirs
        if unquote(data_dir.rpartition("/part=")[2]) in partition_values
    ]


def save(df: DataFrame, target_dir: str, name: str) -> DataFrame:
    """Save `df` as the table `name`, overwriting any previous version, and read it back."""
    table = StoredTable(
        df.sparkSession, target_dir, TableSpec.from_schema(name, df.schema)
    )
    table.replace(df)
    return table.read()


def read_table(spark: SparkSession, target_dir: str, name: str) -> DataFrame:
    """Read a stored table by name, using the schema of its current version."""
    schema = _get_current_version(
        spark, target_dir, CommitLog(spark, f"{target_dir}/{name}/{_VERSIONS_DIR}")
    ).schema
    if schema is None:
        raise MissingTable(f"{target_dir}/{name}")
    return StoredTable(
        spark, target_dir, TableSpec.from_schema(name, StructType.fromDDL(schema))
    ).read()
