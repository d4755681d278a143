"""Helpers for persisting intermediate results so they survive executor loss."""

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from playledger.sources.files import HadoopFileSystem, ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the scratch folder shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="playledger-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        folder = f"file://{temp_dir.name}"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to the shared folder as Parquet and read them back, so they are computed only once.

    Besides truncating the lineage, this gives Spark accurate size statistics and enables column pruning.
    """
    return _written(rows, new_folder(rows.sparkSession, "rows"))


def _written(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` in the shared folder. Unlike `materialize`, this preserves partitioning and order."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def _save_with_metrics(
    save: Callable[[DataFrame], DataFrame], rows: DataFrame, measures: dict
) -> tuple[DataFrame, dict]:
    observation = Observation()
    saved_df = save(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in measures.items())
        )
    )
    return saved_df, observation.get


def checkpoint_with(rows: DataFrame, **measures: Column) -> tuple[DataFrame, dict]:
    """Checkpoint `rows` and compute the named aggregate metrics in the same pass."""
    return _save_with_metrics(checkpoint, rows, measures)


def materialize_with_metrics(
    rows: DataFrame, **measures: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and compute the named aggregate metrics in the same pass."""
    return _save_with_metrics(materialize, rows, measures)


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` and count them in the same pass."""
    materialized_df, metrics = materialize_with_metrics(rows, rows_written=F.count("*"))
    return materialized_df, metrics["rows_written"]


class IterationCheckpointer:
    """Materializes each iteration's state, deleting the previous state's files once the new one is written."""

    def __init__(self):
        self._latest: ManagedFolder | None = None

    def advance(self, rows: DataFrame, **measures: Column) -> tuple[DataFrame, dict]:
        """Like `materialize_with_metrics`, but the DataFrame returned by the previous call becomes unreadable."""
        shared_folder = get_shared_folder(rows.sparkSession)
        folder = HadoopFileSystem(rows.sparkSession, shared_folder).new_folder(
            shared_folder, "state-"
        )
        state = _save_with_metrics(
            lambda observed_df: _written(observed_df, folder.path), rows, measures
        )
        if self._latest:
            self._latest.discard()
        self._latest = folder
        return state


def get_task_count(materialized_df: DataFrame) -> int:
    """Return a task count suited to a materialized DataFrame's size: one per file, and at least one."""
    return max(len(materialized_df.inputFiles()), 1)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the context. Lineage is preserved, so lost blocks are recomputed.

    The cache is populated eagerly. Otherwise concurrent jobs would each compute it, and without accurate
    size statistics Spark would shuffle data it could broadcast.
    """
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()
