"""Replay a stored table through a streaming job in its original arrival order."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cvelake.functions.sql import columns
from cvelake.operators.numbering import with_row_number
from cvelake.operators.staging import releasing_staged
from cvelake.sources import files

# Each row group is read by a single task, so a batch with few files needs small row groups to use all cores.
# They are too small to benefit from dictionary encoding.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(2 << 20),
    "parquet.enable.dictionary": "false",
}


def replay(
    rows: DataFrame,
    arrival: str,
    deliveries: int,
    folder: str,
    start: Callable[[DataFrame], StreamingQuery],
) -> None:
    """Split `rows` into equal batches by the integer column `arrival` and run the job after each batch lands.

    Given `n` distinct values, the value with zero-based rank `r` goes to batch `deliveries * r // n + 1`, so
    duplicate rows arrive together. `start` receives the stream and must return a query that stops once it
    has caught up. Each run resumes from the previous checkpoint, as scheduled runs would. The batches are
    persisted in `folder`, so calling this again with the same folder resumes an interrupted replay.
    """
    spark = rows.sparkSession
    prepare_deliveries(rows, arrival, deliveries, folder)
    for batch_number in range(1, deliveries + 1):
        pending_path = f"{folder}/waiting/delivery={batch_number}"
        landing_path = f"{folder}/landed/{batch_number}"
        if files.exists(spark, pending_path):
            files.rename(spark, pending_path, landing_path)
        elif not files.exists(spark, landing_path):
            rows.limit(0).write.parquet(landing_path)
        start(
            spark.readStream.schema(rows.schema).parquet(f"{folder}/landed/*")
        ).awaitTermination()


def prepare_deliveries(
    rows: DataFrame, arrival: str, deliveries: int, folder: str
) -> None:
    """Write the `replay` batches to `folder` unless they exist. Can run in advance, concurrently with other work."""
    spark = rows.sparkSession
    if not files.exists(spark, f"{folder}/waiting"):
        temp_path = f"{folder}/draft-{uuid.uuid4().hex}"
        batched = rows.selectExpr(
            "*", f"{_batch_number_expr(rows, arrival, deliveries)} AS delivery"
        )
        batched.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(
            temp_path, partitionBy="delivery"
        )
        files.make_dirs(spark, f"{folder}/landed")
        files.rename(spark, temp_path, f"{folder}/waiting")


def _batch_number_expr(rows: DataFrame, arrival: str, deliveries: int) -> str:
    with releasing_staged(rows.sparkSession):
        ranked = with_row_number(rows.select(arrival).distinct(), [arrival], "rank")
        batch_columns = columns(
            delivery=f"{deliveries} * (rank - 1) div {max(ranked.count(), 1)} + 1"
        )
        upper_bounds = sorted(ranked.groupBy(*batch_columns).max(arrival).collect())
    return (
        f"CASE {' '.join(f'WHEN {arrival} <= {bound} THEN {batch_number}' for batch_number, bound in upper_bounds)} END"
        if upper_bounds
        else "1"
    )
