"""Stage intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from terraloom.filesystem import TemporaryFolder
from terraloom.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_scoped_folders: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "made_in_scope", default=None
)


def shared_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    return tempfile.gettempdir()


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared folder, deleted when the enclosing `scratch_scope` (or else the application) exits."""
    folder = TemporaryFolder(spark, shared_root(spark))
    if (tracked_folders := _scoped_folders.get()) is not None:
        tracked_folders.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this scope's scratch folders on exit so they don't accumulate in a long-running application."""
    tracked_folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            folder.remove()


def stage(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Materialize `rows` as Parquet in a scratch folder and read the result back.

    This truncates the lineage and gives the planner accurate size statistics, so a staged table is broadcast
    if it is small and shuffled otherwise. `options` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    path = f"{scratch_folder(spark)}/rows"
    rows.write.options(**(options or {})).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
