"""Spark session setup and scratch space management on shared cluster storage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tradeflow.sources.folder import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Keep the last value of a duplicate JSON key instead of failing to parse the message.
    DUPLICATE_KEYS_SETTING: "true",
    # Let Spark clean up batch job checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # One streaming micro-batch compiles more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for every column expression slows down query planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scoped_folders: ContextVar[list[Folder] | None] = ContextVar(
    "scoped_folders", default=None
)


def build_session(
    app_name: str = "tradeflow", options: dict[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's preferred defaults, overridden by ``options``."""
    config = {**SESSION_DEFAULTS, **(options or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, or one per core if unset in local mode."""
    if is_local(spark) and spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the root scratch folder accessible to all executors.

    ``spark.checkpoint.dir`` or the context's checkpoint directory must be set, except in local
    mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if path is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        path = tempfile.mkdtemp(prefix="tradeflow-")
        Folder(spark, path).remove_on_exit()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a unique folder under the shared folder and return its path.

    It is removed when the current `scratch_scope` exits, or at application exit if there is none.
    """
    folder = Folder(spark, get_shared_folder(spark)) / f"{prefix}-{uuid.uuid4().hex}"
    folder.create()
    if (scope := _scoped_folders.get()) is None:
        folder.remove_on_exit()
    else:
        scope.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, remove the scratch folders and checkpoints this thread created in the block."""
    created_folders: list[Folder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so the result survives executor loss."""
    get_shared_folder(df.sparkSession)
    checkpointed_df = df.checkpoint()
    if (scope := _scoped_folders.get()) is not None:
        path = (
            checkpointed_df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get()
        )
        scope.append(Folder(df.sparkSession, path))
    return checkpointed_df


def stage_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet so that Spark plans joins using its actual size.

    In contrast, `checkpointed` inherits the plan's size estimate, which multiplies with each join.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'staged')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition an under-partitioned batch scan across all cores before costly per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or 2 * df.rdd.getNumPartitions() > num_cores:
        return df
    return df.repartition(num_cores)
