"""Load silver into the gold star schema by full rebuild, insert-only load or upsert.

Independent tables are written in parallel. Publishing starts only after all writes finish, with
dimensions first, so a run interrupted at any point can be completed by rerunning it.
"""

from collections.abc import Iterable
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame

from cvelake.defaults import utc_now
from cvelake.errors import NoDataError
from cvelake.functions.sql import literal
from cvelake.jobs.runs import JobResult, ignore_replace_request, report_result
from cvelake.operators.keys import filter_new_rows
from cvelake.operators.parallel import side_by_side
from cvelake.operators.projection import with_columns
from cvelake.operators.staging import releasing_staged, stage, stage_table
from cvelake.plans import audit, star
from cvelake.plans.entries import product_entries, score_entries
from cvelake.plans.gold import Gold
from cvelake.plans.silver import get_latest_published
from cvelake.schemas import (
    BRIDGE,
    DIM_CVE,
    DIM_PRODUCTS,
    DIM_SOURCE,
    DIM_VENDOR,
    FAMILY_FACTS,
    GOLD_TABLES,
    OTHER_FACTS,
    SILVER,
    TableSpec,
)
from cvelake.sources.warehouse import Warehouse, Written

MODES = ("replace", "insert_only", "revise")
# Upserts append new dimension members. After this many loads, they are compacted into the dimension's buckets.
MOST_DIMENSION_LOADS = 16

_IS_NEW = "stored_id IS NULL"
_PER_CVE_TABLES = (*FAMILY_FACTS.values(), OTHER_FACTS, BRIDGE)


def load_gold(
    warehouse: Warehouse,
    mode: str = "replace",
    limit: int | None = None,
    run_time: datetime | None = None,
) -> JobResult:
    """Load all of silver, or its `limit` most recently published rows, using one of `MODES`."""
    loaders = dict(zip(MODES, (replace_gold, add_to_gold, revise_gold)))
    if mode not in loaders:
        raise ValueError(f"mode must be one of {', '.join(MODES)}, not {mode!r}")
    warehouse.check(SILVER, *GOLD_TABLES)
    silver = warehouse.read(SILVER)
    if limit is not None:
        silver = stage(get_latest_published(silver, limit).selectExpr(*silver.columns))
    return loaders[mode](warehouse, silver, run_time=run_time)


def replace_gold(
    warehouse: Warehouse, silver: DataFrame, run_time: datetime | None = None
) -> JobResult:
    """Rebuild all eight tables from `silver` and return each table's row count and distinct CVE count."""
    warehouse.check(*GOLD_TABLES)
    if silver.isEmpty():
        raise NoDataError("silver is empty, so gold stays as it is")
    writes, violations = _StarSchemaLoader(
        warehouse, silver, run_time, stored=None
    ).load_all()
    if not (other_facts := warehouse.stored(OTHER_FACTS)).isEmpty():
        warehouse[OTHER_FACTS].replace(other_facts.filter("false"))
    size_counters = {f"{spec.name}_columns": len(spec.types) for spec in GOLD_TABLES}
    size_counters |= {
        f"{written.table.spec.name}_bytes": written.size_bytes for written in writes
    }
    summary = audit.cve_coverage(
        {written.table.spec: written.rows for written in writes}
    )
    return report_result(
        "replace gold",
        summary,
        **_get_row_counts(writes, "rows"),
        **size_counters,
        **violations,
    )


def add_to_gold(
    warehouse: Warehouse,
    silver: DataFrame,
    run_time: datetime | None = None,
    replace: bool = False,
) -> JobResult:
    """Insert the `silver` data missing from gold and return each table's row counts before and after."""
    ignore_replace_request("gold", replace)
    warehouse.check(*GOLD_TABLES)
    tables_before = {spec: warehouse.stored(spec) for spec in GOLD_TABLES}
    writes, violations = _StarSchemaLoader(
        warehouse, silver, run_time, Gold(warehouse.stored)
    ).load_all()
    inserted_branches = " ".join(
        f"WHEN '{written.table.spec.name}' THEN {written.count}L" for written in writes
    )
    summary = audit.row_counts(tables_before).selectExpr(
        "table_name",
        "row_count AS rows_before",
        f"CASE table_name {inserted_branches} END AS inserted",
    )
    summary = summary.selectExpr("*", "rows_before + inserted AS rows_after")
    return report_result(
        "add to gold", summary, **_get_row_counts(writes, "inserted"), **violations
    )


def revise_gold(
    warehouse: Warehouse, silver: DataFrame, run_time: datetime | None = None
) -> JobResult:
    """Upsert CVEs that are new or have a later `last_modified` than in gold, replacing their fact and bridge rows.

    Returns every CVE with its `merge_action` and a summary of its current gold data. Only buckets with changed
    CVEs are written. `dim_cve` is published last, so a rerun after a failure detects and reprocesses the same CVEs.
    """
    warehouse.check(*GOLD_TABLES)
    stored = Gold(warehouse.stored)
    joined_df = silver.join(
        stored.cves.selectExpr("cve_id", "struct(last_modified) AS old"),
        "cve_id",
        "left",
    )
    newer_df = joined_df.filter("old IS NULL OR last_modified > old.last_modified")
    changed_df = stage_table(
        with_columns(newer_df, merge_action="if(old IS NULL, 'inserted', 'updated')")
    )
    action_counts = dict(changed_df.groupBy("merge_action").count().collect())
    counters = {f"{spec.name}_inserted": 0 for spec in GOLD_TABLES} | {
        f"{spec.name}_removed": 0 for spec in _PER_CVE_TABLES
    }
    if action_counts:
        counters |= replace_cves(warehouse, changed_df, run_time)
    counters |= {
        f"dim_cve_{action}": action_counts.get(action, 0)
        for action in ("inserted", "updated")
    }
    return report_result(
        "revise gold",
        _build_revision_summary(Gold(warehouse.stored), changed_df),
        **counters,
    )


def replace_cves(
    warehouse: Warehouse, silver: DataFrame, run_time: datetime | None = None
) -> dict[str, int]:
    """Overwrite all gold data for the CVEs in the staged `silver` rows, regardless of dates, and return counters.

    The operation is idempotent, so an interrupted attempt can safely be retried.
    """
    stored = Gold(warehouse.stored).pinned()
    stale_facts = warehouse.stored(OTHER_FACTS).join(silver, "cve_id", "left_semi")
    loader = _StarSchemaLoader(warehouse, silver, run_time, stored, revising=True)
    count_stale_facts = audit.row_counts({OTHER_FACTS: stale_facts}).first
    ((cve_write, *other_writes), violations), stale_stats = loader.together(
        loader.write_all, count_stale_facts
    )
    if stale_stats.row_count:
        warehouse[OTHER_FACTS].revise(stale_facts.filter("false"), silver).publish()
    removed_counts = {
        written.table.spec: written.removed for written in other_writes
    } | {OTHER_FACTS: stale_stats.row_count}
    counters = {
        f"{spec.name}_removed": removed_counts[spec] for spec in _PER_CVE_TABLES
    }
    return (
        counters
        | _get_row_counts(
            [*_publish_writes(other_writes), cve_write.publish()], "inserted"
        )
        | violations
    )


def extend_sources(
    warehouse: Warehouse, silver: DataFrame, run_time: datetime | None = None
) -> JobResult:
    """Insert new rating sources and return the full dimension with an `is_new` flag."""
    warehouse.check(DIM_SOURCE)
    stored = Gold(warehouse.stored)
    written = (
        _StarSchemaLoader(warehouse, silver, run_time, stored).write_sources().publish()
    )
    dimension = stored.sources.selectExpr("*", "false AS is_new").union(
        written.rows.selectExpr(*stored.sources.columns, "true")
    )
    return report_result("extend sources", dimension, inserted=written.count)


def extend_products(
    warehouse: Warehouse, silver: DataFrame, run_time: datetime | None = None
) -> JobResult:
    """Insert new vendors and products and return the IDs of every vendor-product pair in `silver`."""
    warehouse.check(DIM_VENDOR, DIM_PRODUCTS)
    loader = _StarSchemaLoader(warehouse, silver, run_time, Gold(warehouse.stored))
    id_mapping = loader.product_dimension.selectExpr(
        "vendor_key",
        "product_key",
        "stored_vendor_id",
        "stored_id AS stored_product_id",
        "vendor_id",
        "product_id",
    )
    return report_result(
        "extend products",
        id_mapping,
        **_get_row_counts(_publish_writes(loader.write_catalog()), "inserted"),
    )


def append_facts(
    warehouse: Warehouse, silver: DataFrame, run_time: datetime | None = None
) -> JobResult:
    """Insert new ratings, publishing their sources first, and return the inserted score entries."""
    warehouse.check(DIM_SOURCE, *FAMILY_FACTS.values())
    loader = _StarSchemaLoader(warehouse, silver, run_time, Gold(warehouse.stored))
    _, *fact_writes = _publish_writes(loader.write_ratings())
    input_counts = dict(loader.scores.groupBy("family").count().collect())
    counters = {}
    for family, written in zip(FAMILY_FACTS, fact_writes):
        counters |= {
            f"{family}_inserted": written.count,
            f"{family}_skipped": input_counts.get(family, 0) - written.count,
        }
    return report_result("append facts", loader.facts, **counters)


class _StarSchemaLoader:
    """Runs the steps of one gold load. Overwrites the tables if `stored` is None, otherwise appends to them.

    If `revising` is set, the CVEs in `silver` replace all existing rows for those CVEs.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        silver: DataFrame,
        run_time: datetime | None,
        stored: Gold | None,
        revising: bool = False,
    ) -> None:
        self.warehouse = warehouse
        self.silver = silver
        self.run_time = run_time or utc_now()
        self.stored = stored
        self.revising = revising
        self.together = partial(side_by_side, warehouse.spark)

    @cached_property
    def scores(self) -> DataFrame:
        return star.stage_entries(score_entries(self.silver), partition_by="family")

    @cached_property
    def products(self) -> DataFrame:
        return star.stage_entries(product_entries(self.silver))

    @cached_property
    def sources(self) -> DataFrame:
        return star.build_source_dimension(self.scores, self.stored)

    @cached_property
    def pairs(self) -> DataFrame:
        return star.build_product_dimension(self.products, self.stored)

    @cached_property
    def vendors(self) -> DataFrame:
        return star.build_vendor_dimension(self.pairs, self.stored)

    @cached_property
    def product_dimension(self) -> DataFrame:
        return star.product_dimension(self.pairs, self.vendors)

    @cached_property
    def facts(self) -> DataFrame:
        fact_rows = star.build_fact_rows(
            self.scores, self.sources, self.stored, self.revising
        )
        return fact_rows if self.stored is None or self.revising else stage(fact_rows)

    def load_all(self) -> tuple[list[Written], dict[str, int]]:
        """Write and publish all tables, and count the entries that violate a range or length constraint."""
        writes, violations = self.write_all()
        return _publish_writes(writes), violations

    def write_all(self) -> tuple[list[Written], dict[str, int]]:
        """Like `load_all`, but without publishing. The first write returned is `dim_cve`."""
        with releasing_staged(self.warehouse.spark):
            self.together(lambda: self.scores, lambda: self.products)
            cve_write, rating_writes, link_writes, violations = self.together(
                self.write_cves,
                self.write_ratings,
                self.write_links,
                self.count_violations,
            )
        return [cve_write, *rating_writes, *link_writes], violations

    def write_cves(self) -> Written:
        cves = star.build_cve_dimension(self.silver, self.run_time)
        write_all_rows = self.stored is None or self.revising
        return self._write(
            DIM_CVE,
            (
                cves
                if write_all_rows
                else filter_new_rows(cves, self.stored.cves, ["cve_id"])
            ),
        )

    def write_sources(self) -> Written:
        return self._write(DIM_SOURCE, self.sources.filter(_IS_NEW))

    def write_ratings(self) -> list[Written]:
        fact_writers = (
            partial(
                self._write,
                spec,
                star.build_family_facts(
                    self.facts.filter(f"family = {literal(family)}"), family
                ),
            )
            for family, spec in FAMILY_FACTS.items()
        )
        return self.together(self.write_sources, *fact_writers)

    def write_catalog(self) -> list[Written]:
        """Write new vendors and products. Totals require all entries, so only a full rebuild stores them."""
        excluded_columns = () if self.stored is None else DIM_VENDOR.optional
        return self.together(
            partial(
                self._write,
                DIM_VENDOR,
                self.vendors.filter(_IS_NEW).drop(*excluded_columns),
            ),
            partial(
                self._write,
                DIM_PRODUCTS,
                self.product_dimension.filter(_IS_NEW).drop(*excluded_columns),
            ),
        )

    def write_links(self) -> list[Written]:
        build_bridge_rows = partial(
            star.bridge_rows, self.products, self.pairs, self.stored, self.revising
        )
        dimension_writes, bridge_write = self.together(
            self.write_catalog, lambda: self._write(BRIDGE, build_bridge_rows())
        )
        return [*dimension_writes, bridge_write]

    def count_violations(self) -> dict[str, int]:
        violations = audit.score_violations(self.scores).union(
            audit.product_violations(self.products)
        )
        return {
            f"violating_{rule}": count
            for rule, count in violations.groupBy("rule_name").count().collect()
        }

    def _write(self, spec: TableSpec, df: DataFrame) -> Written:
        output_df = df.selectExpr("*", f"{literal(self.run_time)} AS created_at")
        table = self.warehouse[spec]
        if self.revising and "cve_id" in spec.types:
            return table.revise(output_df, self.silver)
        if self.revising and len(table.folder.current()) >= MOST_DIMENSION_LOADS:
            return table.revise(output_df)
        return table.write(output_df, "replace" if self.stored is None else "append")


def _build_revision_summary(gold: Gold, changed_df: DataFrame) -> DataFrame:
    summary = audit.cve_summary(gold)
    joined_df = summary.join(
        changed_df.select("cve_id", "merge_action"), "cve_id", "left"
    )
    return joined_df.selectExpr(
        "cve_id", "nvl(merge_action, 'unchanged') AS merge_action", *summary.columns[1:]
    )


def _publish_writes(writes: Iterable[Written]) -> list[Written]:
    return [
        written.publish()
        for written in sorted(
            writes, key=lambda written: GOLD_TABLES.index(written.table.spec)
        )
    ]


def _get_row_counts(writes: Iterable[Written], suffix: str) -> dict[str, int]:
    return {f"{written.table.spec.name}_{suffix}": written.count for written in writes}
