"""Intermediate tables, stored in the shared checkpoint directory to survive executor loss."""

import tempfile
from collections.abc import Callable, Iterable, Sequence
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wattloom.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# For tables with one row per reading: smaller files than the default codec, at a similar speed.
ZSTD_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

_run_folders: dict[tuple[str, str], str] = {}
_step_scratch_paths: ContextVar[list[str]] = ContextVar("paths_of_step")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path accessible to all executors and valid until the application exits."""
    cache_key = spark.sparkContext.applicationId, get_checkpoint_folder(spark)
    if cache_key not in _run_folders:
        _run_folders[cache_key] = filesystem.make_run_folder(
            spark, get_checkpoint_folder(spark)
        )
    path = f"{_run_folders[cache_key]}/{purpose}-{uuid4().hex[:12]}"
    _step_scratch_paths.get([]).append(path)
    return path


def materialize(
    frame: DataFrame, purpose: str, partition_by: Sequence[str] = (), **options: str
) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, to avoid recomputing it on each use.

    This truncates the lineage like `checkpoint()`. It also preserves column pruning and gives
    Spark accurate size statistics for planning broadcast joins.
    """
    return write_table(
        frame, scratch_path(frame.sparkSession, purpose), partition_by, **options
    )


def materialize_step(step: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """Materialize the result of `step`, then delete the intermediate tables it created.

    This keeps a long job from accumulating the intermediate tables of earlier steps.
    """
    token = _step_scratch_paths.set(scratch_paths := [])
    try:
        frame = step()
    finally:
        _step_scratch_paths.reset(token)
    result_df = materialize(frame, purpose)
    for path in scratch_paths:
        filesystem.remove_from_run_folder(frame.sparkSession, path)
    return result_df


def write_table(
    frame: DataFrame, path: str, partition_by: Sequence[str] = (), **options: str
) -> DataFrame:
    """Overwrite the Parquet table at `path` and read it back, with partition columns last.

    `options` are passed to the Parquet writer.
    """
    filesystem.require_safe_overwrite(frame.sparkSession, path)
    frame.write.options(**options).mode("overwrite").partitionBy(*partition_by).parquet(
        path
    )
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def no_dictionary_options(columns: Iterable[str]) -> dict[str, str]:
    """Return writer options that disable dictionary encoding for `columns`.

    Use for high-cardinality columns, where building a dictionary only slows the write.
    """
    return {f"parquet.enable.dictionary#{name}": "false" for name in columns}


def no_statistics_options(columns: Iterable[str]) -> dict[str, str]:
    """Return writer options that disable Parquet min/max and size statistics for `columns`.

    Use for columns that span their full range in every page. No page can be skipped, so collecting
    statistics would only add write overhead for each value.
    """
    stat_types = "column", "size"
    return {
        f"parquet.{stat_type}.statistics.enabled#{name}": "false"
        for name in columns
        for stat_type in stat_types
    }


def ensure_checkpoint_folder(spark: SparkSession) -> None:
    """Set the checkpoint directory if unset, so iterative algorithms can truncate their lineage."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(scratch_path(spark, "checkpoints"))


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the temp directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
    )
