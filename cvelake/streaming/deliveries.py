"""Event-time processing for jobs that must classify every record as on time or late.

Each micro-batch has a watermark (`horizon`): the maximum event time of earlier batches, truncated to
milliseconds, minus the allowed lateness. A record at or before the watermark is late. This matches
Spark's definition, but Spark drops late rows without identifying them, applies the watermark one batch
late when batches run back to back, and processes a batch's rows in arbitrary order. A job therefore
has two steps:

1. A batch step uses the watermark to account for late records and reduces the rest to one row per
   key, so hot keys cause no skew downstream.
2. A `StatefulStep` runs Spark's watermarked operator on those rows and lets it evict expired state
   before the next micro-batch.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cvelake.functions.sql import literal
from cvelake.jobs.runs import report_result
from cvelake.operators.sizing import shuffle_partitions
from cvelake.schemas import TableSpec
from cvelake.sources import files
from cvelake.sources.warehouse import Warehouse
from cvelake.streaming.batches import follow

ALLOWED_LATENESS = timedelta(hours=24)

_MILLISECOND = timedelta(milliseconds=1)


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch's `rows` and watermark (`horizon`). Its `tag` is stable across replays."""

    rows: DataFrame
    tag: str
    number: int
    horizon: datetime | None
    lateness: timedelta

    def is_late(self, time_column: str) -> str:
        return f"(({time_column} <= {literal(self.horizon)}) IS TRUE)"


class BatchResult(NamedTuple):
    """The maximum event time of a batch's on-time records (`latest`) and the metrics to log (`figures`)."""

    latest: datetime | None
    figures: dict[str, int]


def process_micro_batches(
    records: DataFrame,
    warehouse: Warehouse,
    log_spec: TableSpec,
    handler: Callable[[MicroBatch], BatchResult],
    lateness: timedelta,
    every: str | None,
) -> StreamingQuery:
    """Call `handler` for each micro-batch, then log it. The latest log entry persists the watermark across restarts."""
    if lateness < timedelta() or lateness % _MILLISECOND:
        raise ValueError(
            "the lateness must be a whole number of milliseconds, and not negative"
        )
    log_table = warehouse[log_spec]

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        if log_table.tagged(tag):
            return
        last_entry = (
            log_table.read_loads(log_table.folder.current()[-1:])
            .orderBy("delivery", ascending=False)
            .first()
        )
        batch_number, watermark = (
            (last_entry.delivery + 1, last_entry.next_horizon)
            if last_entry
            else (1, None)
        )
        max_time, metrics = handler(
            MicroBatch(batch_df, tag, batch_number, watermark, lateness)
        )
        candidate_watermark = (
            max_time
            and max_time
            - timedelta(microseconds=max_time.microsecond % 1000)
            - lateness
        )
        next_watermark = max(
            filter(None, (watermark, candidate_watermark)), default=None
        )
        log_entry = log_table.append_row(
            tag,
            delivery=batch_number,
            horizon=watermark,
            next_horizon=next_watermark,
            **metrics,
        )
        report_result(log_spec.name, log_entry.rows, delivery=batch_number, **metrics)

    return follow(records, warehouse, log_spec.name, process_batch, every)


@dataclass(frozen=True)
class StatefulStep:
    """Runs a stateful streaming `operator` on rows watermarked by `event_time` and appends its output to `target`.

    `stores` is the number of state store partitions and defaults to the shuffle partition count.
    The number is fixed by the first micro-batch.
    """

    warehouse: Warehouse
    target: TableSpec
    operator: Callable[[DataFrame], DataFrame]
    stores: int | None = None

    def run(
        self, batch: MicroBatch, df: DataFrame, time_column: str
    ) -> tuple[DataFrame, int]:
        """Process `df` exactly once, even if `batch` is replayed, and return the output and the state row count."""
        self._enqueue(batch, df)
        table = self.warehouse[self.target]
        session = self._session
        session.conf.set(
            "spark.sql.shuffle.partitions", self.stores or shuffle_partitions(df)
        )

        def append_output(output_df: DataFrame, _: int) -> None:
            # Spark commits the new state only when the batch is consumed, so a replayed batch must be consumed too.
            write_result = table.write(output_df, "append", batch.tag)
            if write_result.count and not table.tagged(batch.tag):
                write_result.publish()

        # Stored timestamps are UTC regardless of the session time zone, and Spark's watermark starts at the Unix epoch.
        event_time_expr = f"greatest(timestamp(string({time_column}) || 'Z'), timestamp_micros(1)) AS event_time"
        input_stream = (
            session.readStream.schema(df.schema)
            .parquet(f"{self._folder}/queue/*")
            .selectExpr("*", event_time_expr)
        )
        output_stream = self.operator(
            input_stream.withWatermark(
                "event_time", f"{batch.lateness // _MILLISECOND} milliseconds"
            )
        )
        writer = output_stream.writeStream.foreachBatch(append_output).trigger(
            availableNow=True
        )
        query = writer.start(
            outputMode="append", checkpointLocation=f"{self._folder}/state"
        )
        query.awaitTermination()

        emitted_df = table.read_loads(
            [load for load in table.folder.published() if load.tag == batch.tag]
        )
        state_row_counts = [
            state.numRowsTotal
            for progress in query.recentProgress
            for state in progress.stateOperators
        ]
        return emitted_df, state_row_counts[-1]

    @cached_property
    def _session(self) -> SparkSession:
        """A separate session that inherits the job's state store config.

        No-data micro-batches are enabled because state eviction requires one after each data batch.
        """
        session = self.warehouse.spark.newSession()
        for key, value in self.warehouse.spark.conf.getAll.items():
            if key.startswith("spark.sql.streaming.stateStore."):
                session.conf.set(key, value)
        session.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", True)
        return session

    @property
    def _folder(self) -> str:
        return self.warehouse.folder("streams", self.target.name).path

    def _enqueue(self, batch: MicroBatch, df: DataFrame) -> None:
        """Write `df` to the operator's input queue.

        A replay writes an empty file instead, which triggers a batch that completes any interrupted state eviction.
        """
        spark = self.warehouse.spark
        attempt_id = uuid.uuid4().hex
        dir_name = str(batch.number)
        if files.exists(spark, f"{self._folder}/queue/{dir_name}"):
            df = df.limit(0)
            dir_name = f"{dir_name}-{attempt_id}"
        df.write.parquet(f"{self._folder}/drafts/{attempt_id}")
        files.make_dirs(spark, f"{self._folder}/queue")
        files.rename(
            spark,
            f"{self._folder}/drafts/{attempt_id}",
            f"{self._folder}/queue/{dir_name}",
        )
