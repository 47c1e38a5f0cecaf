"""Exactly-once micro-batch processing with `foreachBatch`."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cvelake.functions.sql import literal, alias_expressions
from cvelake.jobs.runs import log
from cvelake.operators.parallel import side_by_side
from cvelake.operators.staging import releasing_staged
from cvelake.schemas import BATCH_RANGES
from cvelake.sources.warehouse import Warehouse


def follow(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    handler: Callable[[DataFrame, str], object],
    every: str | None = None,
    output_mode: str = "append",
    in_order_of: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `handler(rows, tag)` per micro-batch, checkpointed in the warehouse under `name`.

    After a restart, Spark replays the unfinished batch with the same tag. `Table.append` is idempotent
    per tag, so tables already written by the first attempt are not written again.
    `every` is a trigger interval such as `5 minutes`; without it, the query stops once it has caught up.
    For jobs that keep the first row per key, `in_order_of` names the id column that must increase across batches.
    """

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        query_id = rows.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        tag = f"{query_id}.{batch_id}"
        order_checks = (
            [partial(_record_batch_range, warehouse, name, rows, in_order_of, tag)]
            if in_order_of
            else []
        )
        with releasing_staged(warehouse.spark):
            side_by_side(warehouse.spark, partial(handler, rows, tag), *order_checks)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.start(checkpointLocation=warehouse.folder("streams", name).path)


@contextmanager
def state_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Temporarily override the shuffle partition count so that queries started in the block use `count` state stores."""
    config_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(config_key)
    spark.conf.set(config_key, count)
    try:
        yield
    finally:
        spark.conf.set(config_key, original_value)


def _record_batch_range(
    warehouse: Warehouse, name: str, rows: DataFrame, id_column: str, tag: str
) -> None:
    """Record the batch's id range in `batch_ranges` and warn if it starts below the maximum id of earlier batches."""
    table = warehouse[BATCH_RANGES]
    (previous_max_id,) = (
        table.read()
        .filter(f"stream = {literal(name)}")
        .selectExpr("max(highest_id)")
        .first()
    )
    range_exprs = dict(lowest_id=f"min({id_column})", highest_id=f"max({id_column})")
    is_out_of_order = f"(min({id_column}) < {literal(previous_max_id)}) IS TRUE"
    range_df = rows.selectExpr(
        *alias_expressions(
            stream=literal(name),
            batch=literal(tag),
            **range_exprs,
            out_of_order=is_out_of_order,
        )
    )
    write_result = table.append(range_df, tag)
    if previous_max_id is not None and write_result.rows.first().out_of_order:
        log.warning(
            "%s: batch %s goes back behind %s %d, so later rows may have won",
            name,
            tag,
            id_column,
            previous_max_id,
        )
