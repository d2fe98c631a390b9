"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import RLock

from pyspark.sql import DataFrame, SparkSession

from barcast.cluster.files import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_cleanup_config_lock = RLock()

_scoped_folders: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scoped_folders", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(TemporaryFolder(spark, tempfile.gettempdir(), "barcast").path)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared folder and return its path. It lasts until its :func:`scratch_scope` or the app ends."""
    folder = TemporaryFolder(spark, get_shared_folder(spark), f"barcast-{purpose}")
    if (scope_folders := _scoped_folders.get()) is not None:
        scope_folders.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in this scope on exit, so they do not accumulate in long-running jobs.

    DataFrames that read from these folders must not be used outside the scope.
    """
    folders = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files as soon as each query ends instead of waiting for garbage collection."""
    with _cleanup_config_lock:
        previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
        try:
            yield
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write a DataFrame to a shared Parquet table and read it back, so it is computed only once.

    The table survives executor loss and allows column pruning downstream. To keep it beyond the current
    :func:`scratch_scope`, pass an empty ``folder`` created before entering the scope.
    """
    path = f"{folder or create_scratch_folder(df.sparkSession, 'table')}/rows"
    df.write.option("parquet.enable.dictionary", False).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_large_rows(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Like :func:`materialize`, but for multi-megabyte rows, which are written and read roughly one at a time."""
    path = f"{folder or create_scratch_folder(df.sparkSession, 'packed')}/rows"
    options = {
        "parquet.block.size": 8 << 20,
        "parquet.page.size.row.check.min": 1,
        "parquet.enable.dictionary": False,
    }
    with freeing_shuffles(df.sparkSession):
        df.write.options(**options).parquet(path, compression="none")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a small, iteratively updated DataFrame to the shared folder to truncate its lineage."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()
