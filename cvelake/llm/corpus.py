"""Shared Spark helpers for the corpus operators: input column selection and staging of intermediate tables."""

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cvelake.operators.staging import releasing_staged, new_scratch_dir, stage_table
from cvelake.session import with_settings

_WRITE_CONF = {
    # Shuffle files are never reused once a table is written, so keep only the current step's files on disk.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}


def sanitize_text(column: str | Column = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and the sanitized `text`, dropping other columns to avoid name collisions in operators."""
    return documents.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))


def use_write_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply the settings for writing a job step, including skew join handling and shuffle file cleanup."""
    return with_settings(spark, _WRITE_CONF)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to shared storage and read it back, so that the result survives executor loss.

    Joining a materialized table also reshuffles both sides, which lets AQE split skewed partitions.
    It can't do so when one side comes directly from an aggregation on the join key.
    """
    with use_write_conf(df.sparkSession):
        return stage_table(df)


def materialize_with_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Like `materialize(build_fn())`, but delete the intermediate tables staged by `build_fn` once the result is written."""
    path = new_scratch_dir(spark)
    with releasing_staged(spark):
        result = build_fn()
        with use_write_conf(spark):
            result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)
