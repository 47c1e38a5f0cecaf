"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession

from cvelake.functions.sql import columns
from cvelake.sources.files import temporary_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_STAGING_DIR_KEY = "cvelake.staging.folder"
_staging_dir_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be accessible to every executor.

    Only a local session may leave it unset, in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    with _staging_dir_lock:
        checkpoint_dir = sc.getCheckpointDir()
        shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
        if not shared_dir:
            if sc.master != "local" and not sc.master.startswith("local["):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that the whole cluster shares"
                )
            shared_dir = tempfile.mkdtemp(prefix="cvelake-")
        if not checkpoint_dir:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/cvelake-{uuid.uuid4().hex}"


def stage(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` to the shared directory, truncating its lineage."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def stage_table(
    frame: DataFrame, partition_by: str | None = None, **options: str
) -> DataFrame:
    """Materialize `frame` as Parquet, which costs more to write than `stage` but supports column pruning.

    A checkpoint inherits the optimizer's size estimate. A written table has accurate size statistics, so
    Spark broadcasts it exactly when it is small, before the other side of a join has been shuffled.
    `partition_by` enables partition pruning on that column. `options` are passed to the writer.
    """
    spark = frame.sparkSession
    staging_dir = spark.sparkContext.getLocalProperty(_STAGING_DIR_KEY)
    path = (
        f"{staging_dir}/{uuid.uuid4().hex}" if staging_dir else new_scratch_dir(spark)
    )
    frame.write.options(**options).parquet(path, partitionBy=partition_by)
    staged_df = spark.read.schema(frame.schema).parquet(path)
    return staged_df.select(frame.columns) if partition_by else staged_df


def stage_with_metrics(
    frame: DataFrame, options: Mapping[str, str] | None = None, **metrics: str
) -> tuple[DataFrame, dict]:
    """Return the `stage_table` result and named aggregate metrics, observed during the write without an extra scan."""
    observation = Observation()
    return (
        stage_table(frame.observe(observation, *columns(**metrics)), **(options or {})),
        observation.get,
    )


@contextmanager
def releasing_staged(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables staged within the block, including by its concurrent actions."""
    sc = spark.sparkContext
    previous_dir = sc.getLocalProperty(_STAGING_DIR_KEY)
    with temporary_folder(spark, get_shared_dir(spark)) as staging_dir:
        sc.setLocalProperty(_STAGING_DIR_KEY, staging_dir)
        try:
            yield
        finally:
            sc.setLocalProperty(_STAGING_DIR_KEY, previous_dir)
