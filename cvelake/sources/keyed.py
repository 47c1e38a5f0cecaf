"""Table copies optimized for lookups by `cve_id`.

Each copy is a bucketed Spark table, sorted by ID, with Parquet Bloom filters and small pages. Small
lookups use bucket pruning and page skipping. Large lookups repartition the requested IDs to match
the buckets, so the stored rows are never shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cvelake.errors import SchemaError
from cvelake.functions.sql import literal, literals
from cvelake.operators.sizing import bucket_count
from cvelake.operators.staging import stage_table
from cvelake.sources import files
from cvelake.sources.loads import Load, VersionedDirectory
from cvelake.sources.warehouse import SMALL_PAGE_OPTIONS

# Up to this many IDs are pushed down as a scan filter; larger requests use a semi join.
MAX_PUSHDOWN_IDS = 1000

_PARQUET_OPTIONS = SMALL_PAGE_OPTIONS | {
    "parquet.block.size": str(32 << 20),
    "parquet.bloom.filter.enabled#cve_id": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}


@dataclass(frozen=True)
class Request:
    """A lookup request: a DataFrame of distinct `cve_id` values, also collected in `listed` if few enough to push down."""

    ids: DataFrame
    listed: list[str] | None

    @classmethod
    def of(
        cls, spark: SparkSession, ids: DataFrame | Sequence[str | None]
    ) -> "Request":
        """Build a request, deduplicating IDs and dropping nulls. IDs are case-sensitive and are not trimmed."""
        if not isinstance(ids, DataFrame):
            ids = spark.createDataFrame(
                pa.table({"cve_id": pa.array(ids, pa.string())})
            )
        distinct_ids = stage_table(ids.select("cve_id").dropna().distinct())
        collected_ids = [row.cve_id for row in distinct_ids.take(MAX_PUSHDOWN_IDS + 1)]
        return cls(
            distinct_ids,
            collected_ids if len(collected_ids) <= MAX_PUSHDOWN_IDS else None,
        )


@dataclass(frozen=True)
class KeyedStore:
    """Bucketed table copies stored under `location`, readable from any Spark session."""

    spark: SparkSession
    location: str

    def write(self, name: str, rows: DataFrame) -> None:
        """Write all `rows` unchanged, replacing the previous copy. Large buckets are split across multiple tasks."""
        num_buckets = bucket_count(rows)
        directory = self._folder(name)
        load = directory.next_load("replace", tag=str(num_buckets))
        rebalanced = rows.selectExpr(
            "*", f"pmod(hash(cve_id), {num_buckets}) AS _bucket"
        ).hint("rebalance", "_bucket")
        writer = (
            rebalanced.drop("_bucket")
            .write.bucketBy(num_buckets, "cve_id")
            .sortBy("cve_id")
            .options(**_PARQUET_OPTIONS)
        )
        writer.saveAsTable(
            _table_name(name, load),
            "parquet",
            path=files.qualify_path(self.spark, directory.path_of(load)),
        )
        directory.publish(load)

    def fetch(self, name: str, request: Request) -> DataFrame:
        """Return the full rows for the requested CVEs."""
        rows, num_buckets = self._open(name)
        if request.listed is not None:
            return rows.filter(f"cve_id IN ({literals(request.listed or [None])})")
        return rows.join(
            request.ids.repartition(num_buckets, "cve_id"), "cve_id", "left_semi"
        ).select(rows.columns)

    def _open(self, name: str) -> tuple[DataFrame, int]:
        """Return the table and its bucket count. Spark only reads bucketing metadata from its catalog, so register it first."""
        directory = self._folder(name)
        if not (loads := directory.current()):
            raise SchemaError(f"there is no copy of {name} for lookups")
        table = _table_name(name, loads[0])
        num_buckets = int(loads[0].tag)
        if not self.spark.catalog.tableExists(table):
            path = files.qualify_path(self.spark, directory.path_of(loads[0]))
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {table} ({self.spark.read.parquet(path).schema.toDDL()}) USING parquet "
                f"CLUSTERED BY (cve_id) SORTED BY (cve_id) INTO {num_buckets} BUCKETS LOCATION {literal(path)}"
            )
        return self.spark.table(table), num_buckets

    def _folder(self, name: str) -> VersionedDirectory:
        return VersionedDirectory(self.spark, f"{self.location}/{name}")


def _table_name(name: str, load: Load) -> str:
    return f"{name}_by_id_{load.attempt}"
