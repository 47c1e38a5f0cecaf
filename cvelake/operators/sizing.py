"""Size estimates and the broadcast, partitioning and bucketing decisions based on them."""

import re

from pyspark.sql import DataFrame

MIN_BYTES_PER_TASK = 32 << 10
MIN_BUCKETS = 16


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. PySpark has no public API for this."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether `df` is within the session's auto-broadcast join threshold."""
    return estimated_bytes(df) <= get_bytes_setting(
        df, "spark.sql.autoBroadcastJoinThreshold"
    )


def repartition_if_needed(
    df: DataFrame, key: str, source_df: DataFrame | None = None
) -> DataFrame:
    """Repartition `df` by a unique `key` and sort within partitions if `source_df` can't keep all cores busy.

    Intended for steps that cost far more than shuffling their input, since a small Parquet file is read
    by a single task. Does nothing if the source is large, has a file per core or is streaming.
    """
    source_df = df if source_df is None else source_df
    if source_df.isStreaming:
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(source_df)
    num_partitions = min(num_cores, size_bytes // MIN_BYTES_PER_TASK)
    is_large = size_bytes >= num_cores * get_bytes_setting(
        df, "spark.sql.files.maxPartitionBytes"
    )
    if is_large or num_partitions <= 1 or num_partitions <= len(source_df.inputFiles()):
        return df
    return df.repartition(num_partitions, key).sortWithinPartitions(key)


def bucket_count(
    df: DataFrame, size_bytes: int | None = None, least: int = MIN_BUCKETS
) -> int:
    """Return the bucket count that makes each bucket about one input partition, for `df` or a given `size_bytes`."""
    size_bytes = estimated_bytes(df) if size_bytes is None else size_bytes
    return max(
        least,
        -(-size_bytes // get_bytes_setting(df, "spark.sql.files.maxPartitionBytes")),
    )


def shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions in the session of `df`."""
    get_conf = df.sparkSession.conf.get
    initial_partitions = get_conf(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    aqe_flags = (
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.coalescePartitions.enabled",
    )
    use_initial = initial_partitions and all(
        get_conf(flag).lower() == "true" for flag in aqe_flags
    )
    return int(
        initial_partitions if use_initial else get_conf("spark.sql.shuffle.partitions")
    )


def get_bytes_setting(df: DataFrame, conf_key: str) -> int:
    """Parse a Spark size setting such as `10MB`, `64k` or `-1` into a number of bytes."""
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)i?b?", df.sparkSession.conf.get(conf_key).strip().lower()
    ).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
