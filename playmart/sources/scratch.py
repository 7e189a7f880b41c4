"""Store intermediate results in the shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from playmart.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="playmart-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's checkpoint subdirectory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_dir(spark)}/playmart-{app_id}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame, split_by: str | None = None) -> DataFrame:
    """Compute ``rows`` once, write them as Parquet and read them back.

    Like ``checkpoint``, this truncates the lineage. It also gives the planner accurate size
    statistics and enables column pruning and, with ``split_by``, partition pruning on that column.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    rows.write.parquet(path, mode="errorifexists", partitionBy=split_by)
    cleanup = _cleanup.get()
    if cleanup is not None:
        fs, hadoop_path = files.resolve_hadoop_path(spark, path)
        cleanup.callback(lambda: fs.delete(hadoop_path, True))
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_intermediates() -> Iterator[None]:
    """On exit, delete the directories that ``materialize`` created within the block.

    Also works as a decorator. Anything that outlives the block must not read those directories.
    """
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield
