"""Writable warehouse tables, stored as Parquet under `<root>/<layer>/<table>`."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from copy import copy
from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession

from cvelake.errors import SchemaError
from cvelake.functions.cvss import (
    VECTOR_COMPONENTS_EXPR,
    base_metric_exprs,
    is_in_family,
)
from cvelake.functions.sql import columns, literal, alias_expressions
from cvelake.operators.parallel import side_by_side
from cvelake.operators.sizing import bucket_count, estimated_bytes, is_broadcastable
from cvelake.operators.skew import KeySkew
from cvelake.operators.staging import releasing_staged, new_scratch_dir, stage_table
from cvelake.plans.totals import with_cve_totals
from cvelake.schemas import (
    BRIDGE,
    DIM_CVE,
    DIM_PRODUCTS,
    DIM_VENDOR,
    FACTS,
    FAMILY_FACTS,
    OTHER_FACTS,
    NO_DICTIONARY_OPTIONS,
    WAREHOUSE_TABLES,
    TableSpec,
    to_ddl,
)
from cvelake.sources import files
from cvelake.sources.loads import Load, VersionedDirectory, write_and_count
from cvelake.sources.snapshot import Snapshot

_FAMILY_BY_TABLE = {spec: family for family, spec in FAMILY_FACTS.items()}
_DEFAULT_TAG = "load"
# Parquet page skipping works on row ranges, so the narrow sort column also needs few rows per page.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "2000"}
# A table is rebucketed once the required bucket count reaches this multiple of the current count.
_MAX_GROWTH_FACTOR = 4
# A revision uses a bulk merge if it affects every bucket and averages at least this many keys per bucket.
_BULK_KEY_THRESHOLD = 64
# Part names in the manifest of a bulk merge.
_KEPT, _CHANGED = "kept", "changed"

_Parts = dict[str, str | None]


@dataclass(frozen=True)
class Written:
    """The result of a table write. `removed` is the number of existing rows that a revision just removed."""

    table: "Table"
    load: Load
    count: int
    changes_table: bool = True
    removed: int = 0

    @cached_property
    def rows(self) -> DataFrame:
        return self.table.read_loads([self.load])

    @property
    def size_bytes(self) -> int:
        return files.get_size_bytes(
            self.table.folder.spark, self.table.folder.path_of(self.load)
        )

    def publish(self) -> "Written":
        if self.changes_table:
            self.table.folder.publish(self.load)
        return self


@dataclass(frozen=True)
class Table:
    """A versioned table made up of loads applied on top of optional initial `base` rows."""

    spec: TableSpec
    folder: VersionedDirectory
    base: Callable[[], DataFrame] | None = None

    def read(self) -> DataFrame:
        """Read the currently published version. Later loads don't affect the returned DataFrame."""
        loads = self.folder.current()
        paths = self.paths_of(loads)
        if not self.builds_on_base(loads):
            return self._scan(paths, self.spec.types)
        base_df = self.spec.conform(self.base())
        return (
            base_df.unionByName(self._scan(paths, self.spec.types))
            if paths
            else base_df
        )

    def paths_of(self, loads: list[Load]) -> list[str]:
        """Return the Parquet directories that make up the table, given its current `loads`."""
        buckets = self._buckets(loads)
        return [
            *self._below(buckets.values()),
            *map(self.folder.path_of, loads[1:] if buckets else loads),
        ]

    def builds_on_base(self, loads: list[Load]) -> bool:
        return self.base is not None and all(load.mode == "append" for load in loads)

    def lookup(self, ids: DataFrame, *column_names: str) -> DataFrame:
        """Return the key columns and `column_names` of the rows whose key appears in `ids`."""
        key_columns = list(self.spec.key)
        return (
            self.read()
            .select(*key_columns, *column_names)
            .join(ids.select(key_columns).distinct(), key_columns, "left_semi")
        )

    def read_loads(self, loads: list[Load]) -> DataFrame:
        """Read the rows written by the given loads."""
        return self._scan(list(map(self.folder.path_of, loads)), self.spec.types)

    def write(self, df: DataFrame, mode: str, tag: str = _DEFAULT_TAG) -> Written:
        """Write `df` in `replace` or `append` mode without publishing it."""
        return self._write(self.folder.next_load(mode, tag), df)

    def revise(
        self, df: DataFrame, ids: DataFrame | None = None, tag: str = _DEFAULT_TAG
    ) -> Written:
        """Replace the rows whose key is in `ids` (by default, the keys of `df`) with `df`, without publishing.

        The changes are staged and then merged into the hash buckets of their keys. Only those buckets
        are rewritten, so a read remains a single plain scan regardless of the number of revisions. The
        first revision after a replacement buckets the whole table.

        A bulk revision gains nothing from bucketing, so it only copies the retained rows and, like a
        replacement, defers bucketing to the next small revision.
        """
        changes = self.write(df, "revise", tag)
        keys_df = (changes.rows if ids is None else ids).selectExpr(
            *(
                f"cast({name} AS {data_type}) AS {name}"
                for name, data_type in self._key_types.items()
            )
        )
        loads = self.folder.current()
        existing_df = self.read()
        observation = Observation()
        required_buckets = bucket_count(
            existing_df, estimated_bytes(existing_df) + changes.size_bytes
        )
        keys_df = keys_df.observe(
            observation,
            *columns(buckets=f"size(collect_set({self._bucket(required_buckets)}))"),
        )
        key_count = write_and_count(keys_df, self._ids_path(changes.load))
        if not key_count:
            return Written(self, changes.load, changes.count, changes_table=False)
        is_bulk = (
            key_count >= _BULK_KEY_THRESHOLD * required_buckets
            and observation.get["buckets"] == required_buckets
        )
        manifest, removed_count = (
            self._merge_bulk(changes, existing_df)
            if is_bulk
            else self._merge(changes, existing_df, loads, required_buckets)
        )
        self.folder.list_parts(changes.load, manifest)
        return Written(self, changes.load, changes.count, removed=removed_count)

    def ids_in(self, loads: list[Load]) -> DataFrame:
        """Return the keys inserted, updated or deleted by the given appends and revisions."""
        return self._scan(list(map(self._ids_path, loads)), self._key_types)

    def replace(self, df: DataFrame) -> Written:
        return self.write(df, "replace").publish()

    def append(self, df: DataFrame, tag: str | None = None) -> Written:
        """Append rows. `tag` is an idempotency key: reusing it returns the earlier write instead of writing again."""
        if tag is None:
            return self.write(df, "append").publish()
        return self.tagged(tag) or self.write(df, "append", tag).publish()

    def upsert(self, df: DataFrame, tag: str) -> Written:
        """Like `append`, but replace existing rows that have the same key."""
        return self.tagged(tag) or self.revise(df, tag=tag).publish()

    def append_row(self, tag: str, **values: int | str | date | None) -> Written:
        """Append a single row, such as a log entry."""
        row_exprs = alias_expressions(
            **{name: literal(value) for name, value in values.items()}
        )
        return self.append(
            self.folder.spark.range(1, numPartitions=1).selectExpr(*row_exprs), tag
        )

    def tagged(self, tag: str) -> Written | None:
        for load in self.folder.published():
            if load.tag == tag:
                return Written(self, load, self.read_loads([load]).count())
        return None

    def compact(self) -> Written:
        """Rewrite the table as a single load that no longer depends on the base or on earlier loads.

        Raises `ConflictError` and leaves the table unchanged if another load is published concurrently.
        """
        return self._write(self.folder.next_load("replace"), self.read()).publish()

    def _write(self, load: Load, df: DataFrame) -> Written:
        output_df = self.spec.conform(df)
        partition_by = self.spec.partition_by
        if partition_by:
            output_df = output_df.hint("rebalance", partition_by)
        if self.spec.sort_by:
            output_df = output_df.sortWithinPartitions(self.spec.sort_by)
        count = write_and_count(
            output_df,
            self.folder.path_of(load),
            partitionBy=partition_by,
            **self._layout,
        )
        # An empty append must still be published if it is tagged, so that the tag is recorded.
        return Written(
            self,
            load,
            count,
            changes_table=count > 0
            or (load.mode, load.tag) != ("append", _DEFAULT_TAG),
        )

    def _merge(
        self,
        changes: Written,
        existing_df: DataFrame,
        loads: list[Load],
        required_buckets: int,
    ) -> tuple[_Parts, int]:
        """Rewrite the buckets that contain a changed key or an appended row.

        Returns the updated manifest and the number of removed rows.
        """
        spark = self.folder.spark
        buckets = self._buckets(loads)
        ids = self.ids_in([changes.load])
        if _KEPT in buckets or required_buckets >= _MAX_GROWTH_FACTOR * len(buckets):
            buckets = dict.fromkeys(map(str, range(required_buckets)))
            affected_buckets = list(buckets)
        else:
            affected_buckets = self._buckets_of(
                ids.union(self.ids_in(loads[1:])), len(buckets)
            )
            existing_df = self._scan(
                [
                    *self._below(map(buckets.get, affected_buckets)),
                    *self.paths_of(loads[1:]),
                ],
                self.spec.types,
            )

        retained_df, count_removed = self._without(existing_df, ids)
        merged_df = changes.rows.unionByName(retained_df).selectExpr(
            "*", f"{self._bucket(len(buckets))} AS bucket"
        )
        sorted_df = merged_df.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket", self.spec.sort_by or ids.columns[0]
        )
        target_dir = f"{changes.load.name}_buckets"
        count = write_and_count(
            sorted_df, *self._below([target_dir]), partitionBy="bucket", **self._layout
        )
        bucket_dirs = (
            name
            for name in files.list_dir(spark, *self._below([target_dir]))
            if name.startswith("bucket=")
        )
        rewritten_buckets = {
            name.removeprefix("bucket="): f"{target_dir}/{name}" for name in bucket_dirs
        }
        return buckets | dict.fromkeys(
            affected_buckets
        ) | rewritten_buckets, count_removed(count - changes.count)

    def _merge_bulk(
        self, changes: Written, existing_df: DataFrame
    ) -> tuple[_Parts, int]:
        """Copy the retained rows to a new part and reuse the already written changes as a second part.

        Each task writes all its input to one file, so small files don't accumulate. If the keys are too large to
        broadcast, they are first filtered to those already in the table, so new keys alone never shuffle full rows.
        """
        target_dir = f"{changes.load.name}_{_KEPT}"
        ids = self.ids_in([changes.load])
        with releasing_staged(self.folder.spark):
            if not is_broadcastable(ids):
                ids = stage_table(
                    existing_df.select(ids.columns)
                    .distinct()
                    .join(ids.distinct(), ids.columns, "left_semi")
                )
            retained_df, count_removed = self._without(existing_df, ids)
            retained_df = self.spec.conform(retained_df)
            if self.spec.sort_by:
                retained_df = retained_df.sortWithinPartitions(self.spec.sort_by)
            count = write_and_count(
                retained_df, *self._below([target_dir]), **self._layout
            )
        return {_KEPT: target_dir, _CHANGED: changes.load.name}, count_removed(count)

    def _without(
        self, existing_df: DataFrame, ids: DataFrame
    ) -> tuple[DataFrame, Callable[[int], int]]:
        """Anti-join `existing_df` against `ids`.

        Returns the retained rows and a function that, once they are written, maps their count to the removed row count.
        """
        observation = Observation()
        observed_df = existing_df.observe(observation, *columns(rows="count(*)"))

        def count_removed(retained_count: int) -> int:
            # Spark drops an observation when it prunes a subplan that turns out to be empty.
            return (
                observation.get["rows"] - retained_count
                if retained_count
                else existing_df.count()
            )

        # Keys can only be skewed in a table whose first column is a separate row id rather than part of the key.
        if existing_df.columns[0] in self.spec.key:
            return (
                observed_df.join(ids, list(self.spec.key), "left_anti"),
                count_removed,
            )
        return (
            KeySkew(existing_df, *self.spec.key, existing_df.columns[0]).join(
                observed_df, ids, "left_anti"
            ),
            count_removed,
        )

    def _bucket(self, num_buckets: int) -> str:
        return f"string(pmod(xxhash64({', '.join(self.spec.key)}), {num_buckets}))"

    def _buckets_of(self, ids: DataFrame, num_buckets: int) -> list[str]:
        return [
            bucket
            for (bucket,) in ids.selectExpr(self._bucket(num_buckets))
            .distinct()
            .collect()
        ]

    @property
    def _key_types(self) -> dict[str, str]:
        return {name: self.spec.types[name] for name in self.spec.key}

    @property
    def _layout(self) -> dict[str, str]:
        return NO_DICTIONARY_OPTIONS | (SMALL_PAGE_OPTIONS if self.spec.sort_by else {})

    def _buckets(self, loads: list[Load]) -> _Parts:
        return (
            self.folder.parts_of(loads[0])
            if loads and loads[0].mode == "revise"
            else {}
        )

    def _below(self, relative_paths: Iterable[str | None]) -> list[str]:
        return [f"{self.folder.path}/{path}" for path in relative_paths if path]

    def _ids_path(self, load: Load) -> str:
        return self.folder.path_of(load) + ("_ids" if load.mode == "revise" else "")

    def _scan(self, paths: list[str], column_types: dict[str, str]) -> DataFrame:
        if paths:
            return self.folder.spark.read.schema(to_ddl(column_types)).parquet(*paths)
        null_columns = ", ".join(
            f"cast(NULL AS {data_type}) AS {name}"
            for name, data_type in column_types.items()
        )
        return self.folder.spark.sql(f"SELECT {null_columns} LIMIT 0")


class Warehouse:
    """The collection of tables under one root directory.

    With a `base` snapshot, the tables in `cloned_specs` start as shallow clones of the snapshot's tables.
    The snapshot files are read in place and never modified, so no data is copied, but the same `base`
    must be passed whenever that root is opened.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base: str | None = None,
        cloned_specs: Sequence[TableSpec] = WAREHOUSE_TABLES,
    ) -> None:
        self.spark = spark
        self.root = root
        self.base = Snapshot(spark, base) if base else None
        self._copied = {*cloned_specs} if base else set()
        if self._copied >= _FAMILY_BY_TABLE.keys():
            self._copied.add(OTHER_FACTS)
        self._checked: set[TableSpec] = set()
        self._last_loads: Mapping[str, int] = {}

    def __getitem__(self, spec: TableSpec) -> Table:
        read_base = partial(self._base_rows, spec) if spec in self._copied else None
        return Table(spec, self.folder(spec.layer, spec.name), read_base)

    def folder(self, layer: str, name: str) -> VersionedDirectory:
        return VersionedDirectory(
            self.spark, f"{self.root}/{layer}/{name}", self._last_loads.get(name)
        )

    def after(self, last_loads: Mapping[str, int]) -> "Warehouse":
        """Return a time-travel view that reads each named table as of the given load number."""
        historical_view = copy(self)
        historical_view._last_loads = last_loads
        return historical_view

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table. Vendor and product totals are computed from the current bridge table."""
        if spec not in (DIM_VENDOR, DIM_PRODUCTS):
            return self.stored(spec)
        vendors, products = with_cve_totals(
            *map(self.stored, (DIM_VENDOR, DIM_PRODUCTS, BRIDGE, DIM_CVE))
        )
        return spec.conform(vendors if spec is DIM_VENDOR else products)

    def stored(self, spec: TableSpec) -> DataFrame:
        """Read a table's rows as they were written. `cvss_facts` is the union of all fact tables."""
        if spec is FACTS:
            fact_dfs = [
                self[fact_spec].read().selectExpr(*FACTS.types)
                for fact_spec in (*_FAMILY_BY_TABLE, OTHER_FACTS)
            ]
            return reduce(DataFrame.unionByName, fact_dfs)
        return self[spec].read()

    def create(self, specs: Sequence[TableSpec] = WAREHOUSE_TABLES) -> "Warehouse":
        """Create the given tables (by default, those of all layers) if they don't exist."""
        for spec in specs:
            self[spec].folder.create()
        return self

    def import_snapshot(self, snapshot_path: str) -> None:
        """Overwrite the tables of all layers with full copies from a snapshot, which can be deleted afterwards."""
        source = Warehouse(self.spark, new_scratch_dir(self.spark), snapshot_path)
        source.check(*WAREHOUSE_TABLES)
        specs = (*WAREHOUSE_TABLES, OTHER_FACTS)
        write_tasks = [
            partial(self[spec].write, source.stored(spec), "replace") for spec in specs
        ]
        for write_result in side_by_side(self.spark, *write_tasks):
            write_result.publish()

    def check(self, *specs: TableSpec) -> None:
        """Validate the given tables and raise `SchemaError` listing any missing tables and columns."""
        unchecked_specs = [spec for spec in specs if spec not in self._checked]
        actual_columns = side_by_side(
            self.spark,
            *(partial(self.stored_columns, spec) for spec in unchecked_specs),
        )
        validate_schemas(dict(zip(unchecked_specs, actual_columns)))
        self._checked.update(unchecked_specs)

    def stored_columns(self, spec: TableSpec) -> list[str] | None:
        """Return the columns of the oldest files in the table's current version, or None if the table is missing."""
        table = self[spec]
        loads = table.folder.current()
        if table.builds_on_base(loads):
            return self.base.stored_columns(FACTS if spec in _FAMILY_BY_TABLE else spec)
        if loads:
            return self.spark.read.parquet(table.folder.path_of(loads[0])).columns
        return list(spec.types) if table.folder.exists() else None

    def _base_rows(self, spec: TableSpec) -> DataFrame:
        if spec is DIM_CVE:
            return self.base.read(spec).selectExpr(
                "*", "year(published_date) AS cve_year"
            )
        if spec is OTHER_FACTS:
            return self.base.read(FACTS).filter(
                f"({is_in_family('cvss_version', *FAMILY_FACTS)}) IS NOT TRUE"
            )
        if spec not in _FAMILY_BY_TABLE:
            return self.base.read(spec)
        family = _FAMILY_BY_TABLE[spec]
        facts = (
            self.base.read(FACTS)
            .filter(is_in_family("cvss_version", family))
            .selectExpr("*", VECTOR_COMPONENTS_EXPR)
        )
        return facts.selectExpr("*", *alias_expressions(**base_metric_exprs(family)))


def validate_schemas(columns_by_spec: Mapping[TableSpec, list[str] | None]) -> None:
    """Check stored columns against the declared schemas and raise `SchemaError` listing everything that is missing."""
    errors = []
    for spec, actual_columns in columns_by_spec.items():
        if actual_columns is None:
            errors.append(f"{spec.layer} table {spec.name} is missing")
        elif missing_columns := [
            name for name in spec.required if name not in actual_columns
        ]:
            errors.append(
                f"{spec.layer} table {spec.name} lacks the columns {', '.join(missing_columns)}"
            )
    if errors:
        raise SchemaError("; ".join(errors))
