"""Helpers for loading query inputs from a snapshot."""

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from cvelake.operators.staging import new_scratch_dir
from cvelake.plans.gold import Gold
from cvelake.reports.scope import Scope
from cvelake.schemas import TableSpec
from cvelake.sources.snapshot import Snapshot
from cvelake.sources.warehouse import Warehouse

# Snapshot queries use the snapshot date instead of the current date.
SNAPSHOT_DAY = date(2025, 10, 17)
SNAPSHOT_TIME = datetime.combine(SNAPSHOT_DAY, time())


def read(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    return Snapshot(spark, data_dir).read(spec)


def gold_of(spark: SparkSession, data_dir: str) -> Gold:
    return Gold(Snapshot(spark, data_dir).read)


def load_scope(spark: SparkSession, data_dir: str) -> Scope:
    return Scope(gold_of(spark, data_dir), SNAPSHOT_DAY)


def working_copy(
    spark: SparkSession,
    data_dir: str,
    *tables_to_copy: TableSpec,
    empty: Sequence[TableSpec] = ()
) -> Warehouse:
    """Create a scratch warehouse with `tables_to_copy` from the snapshot and an empty table per spec in `empty`."""
    return Warehouse(spark, new_scratch_dir(spark), data_dir, tables_to_copy).create(
        empty
    )
