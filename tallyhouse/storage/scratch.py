"""Scratch space in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import temporary_default_conf
from tallyhouse.storage.files import OwnedFolder


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/tallyhouse"


def generate_scratch_path(spark: SparkSession) -> str:
    """Return a unique path for the tables or models of a job that has no target directory."""
    return OwnedFolder(spark, _get_scratch_root(spark)).path


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch files that last until the application exits, and read them back.

    This truncates the lineage and gives the optimizer accurate size statistics, so the result is
    broadcast if and only if it is small.
    """
    spark = rows.sparkSession
    scratch_dir = OwnedFolder(spark, _get_scratch_root(spark))
    rows.write.parquet(scratch_dir.path)
    scratch_dir.remove_on_exit()
    return spark.read.schema(rows.schema).parquet(scratch_dir.path)


@contextmanager
def temporary_materialization(
    spark: SparkSession, rows: DataFrame
) -> Iterator[DataFrame]:
    """Like `materialize`, but for loops: the files are read with `spark` and deleted when the block exits."""
    scratch_dir = OwnedFolder(spark, _get_scratch_root(spark))
    try:
        rows.write.parquet(scratch_dir.path)
        yield spark.read.schema(rows.schema).parquet(scratch_dir.path)
    finally:
        scratch_dir.remove()


class Workspace:
    """Manages a multi-step job's intermediate tables, deleting them on release or when the `with` block exits.

    Each step's shuffle files are cleaned up as soon as its table is written, so peak disk usage
    depends on the largest step rather than the sum of all steps.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: dict[DataFrame, OwnedFolder] = {}

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        self.release(*self._folders)

    def store(self, rows: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
        """Materialize `rows` and read them back, then release the `replacing` table if one is given."""
        scratch_dir = OwnedFolder(self._spark, _get_scratch_root(self._spark))
        try:
            with temporary_default_conf(
                self._spark,
                "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
                "true",
            ):
                rows.write.parquet(scratch_dir.path)
        except Exception:
            scratch_dir.remove()
            raise
        materialized_df = self._spark.read.schema(rows.schema).parquet(scratch_dir.path)
        self._folders[materialized_df] = scratch_dir
        if replacing is not None:
            self.release(replacing)
        return materialized_df

    def release(self, *dfs: DataFrame) -> None:
        """Delete intermediate tables that will not be read again."""
        for df in dfs:
            self._folders.pop(df).remove()

    def keep(self, rows: DataFrame) -> DataFrame:
        """Retain a result beyond the `with` block until the application exits, materializing it if needed."""
        materialized_df = rows if rows in self._folders else self.store(rows)
        self._folders.pop(materialized_df).remove_on_exit()
        return materialized_df
