"""Stage intermediate tables in the cluster's shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import tempfile
from functools import cache
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from policyloom.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory in local mode only."""
    context = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or context.getCheckpointDir()
    ):
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return _get_local_temp_dir()


@cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="policyloom-")


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{shared_folder(spark)}/{name}-{uuid4().hex}"


def materialise(
    df: DataFrame, path: str | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write `df` to shared storage and read it back, so it is computed only once.

    Unlike a cache, this survives executor loss. Unlike a checkpoint, it is columnar and gives the optimiser
    size statistics. Without `path`, the files are left in the shared directory, so omit it only for final
    results. Use a `Workspace` for intermediate data.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "rows")
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


class Workspace(Folder):
    """A staging directory for a single run. This is the only data the library ever deletes.

    It has a generated name inside the shared directory. Resumable runs pass a `run_id` so that every attempt
    uses the same directory. When used as a context manager, the directory is deleted on exit.
    """

    def __init__(self, spark: SparkSession, run_id: str | None = None):
        name = uuid4().hex if run_id is None else sha256(run_id.encode()).hexdigest()
        super().__init__(spark, f"{shared_folder(spark)}/staging-{name}")

    def stage(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Materialise `df` for the lifetime of the workspace."""
        return materialise(df, f"{self.path}/{uuid4().hex}", partition_by)

    def remove(self) -> None:
        self._file_system.delete(self._at(), True)

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()
