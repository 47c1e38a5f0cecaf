"""Publish the dashboard views and gold tables to a catalog where other tools can query them by name."""

from collections.abc import Callable
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame

from cvelake.defaults import PRIMARY_SOURCE
from cvelake.functions.sql import literal, alias_expressions
from cvelake.jobs.runs import JobResult, logged_run, report_result
from cvelake.operators.parallel import side_by_side
from cvelake.operators.staging import releasing_staged, stage_table
from cvelake.plans.gold import Gold
from cvelake.plans.star import build_family_facts
from cvelake.plans.totals import with_cve_totals
from cvelake.reports.scope import Scope
from cvelake.reports.views import GOLD_VIEWS
from cvelake.schemas import (
    BRIDGE,
    DIM_CVE,
    DIM_PRODUCTS,
    DIM_SOURCE,
    DIM_VENDOR,
    FAMILY_FACTS,
)
from cvelake.sources import files
from cvelake.sources.catalog import Catalog
from cvelake.sources.warehouse import Warehouse


def get_default_catalog(warehouse: Warehouse) -> Catalog:
    """Return the catalog that a warehouse publishes to by default."""
    return Catalog(warehouse.spark, f"{warehouse.root}/reports")


def publish_views(
    warehouse: Warehouse, gold: Gold, today: date, primary_source: str = PRIMARY_SOURCE
) -> JobResult:
    """Materialize every view from a single snapshot of `gold` and return their sizes.

    If any view fails, none is published, and the failure is logged in `job_runs`.
    """
    catalog = get_default_catalog(warehouse)
    with logged_run(warehouse, "publish_views") as run, releasing_staged(
        warehouse.spark
    ):
        run.counters |= catalog.replace(
            _get_view_builders(gold.pinned(), today, primary_source)
        )
    stats_df = _collect_relation_stats(catalog, list(GOLD_VIEWS)).rows
    summary = stats_df.selectExpr(
        "relation_name AS view_name", "row_count", "column_count"
    )
    return report_result("publish views", summary, **run.counters)


def publish_catalog(
    catalog: Catalog, gold: Gold, today: date, primary_source: str = PRIMARY_SOURCE
) -> JobResult:
    """Replace the eight gold tables and all views in `catalog` from one snapshot of `gold` and return their sizes."""
    gold = gold.pinned()
    with releasing_staged(catalog.spark):
        row_counts = catalog.replace(
            _get_table_builders(gold) | _get_view_builders(gold, today, primary_source)
        )
    stats = _collect_relation_stats(catalog, list(row_counts))
    return report_result(
        "publish catalog",
        stats.rows,
        **{f"{name}_rows": n for name, n in row_counts.items()},
        **stats.counters,
    )


def read_view(warehouse: Warehouse, name: str) -> DataFrame:
    """Read the most recently published version of a view."""
    return get_default_catalog(warehouse).read(name)


def _get_view_builders(
    gold: Gold, today: date, primary_source: str
) -> dict[str, Callable[[], DataFrame]]:
    scope = Scope(gold, today, primary_source).staged()
    return {name: partial(view, scope) for name, view in GOLD_VIEWS.items()}


def _get_table_builders(gold: Gold) -> dict[str, Callable[[], DataFrame]]:
    vendors, products = with_cve_totals(
        *map(gold.read, (DIM_VENDOR, DIM_PRODUCTS, BRIDGE, DIM_CVE)), keep=stage_table
    )
    tables = {DIM_CVE: gold.cves, DIM_VENDOR: vendors, DIM_PRODUCTS: products}
    tables |= {spec: gold.read(spec) for spec in (DIM_SOURCE, BRIDGE)}
    tables |= {
        spec: build_family_facts(gold.facts, family)
        for family, spec in FAMILY_FACTS.items()
    }
    return {spec.name: partial(spec.conform, df) for spec, df in tables.items()}


def _collect_relation_stats(catalog: Catalog, names: list[str]) -> JobResult:
    """Read each relation by name and return its stats, with column counts and sizes in bytes as counters."""
    stats_dfs = []
    counters = {}
    locations = catalog.locations()
    for name, df in zip(
        names,
        side_by_side(catalog.spark, *(partial(catalog.read, name) for name in names)),
    ):
        column_count = len(df.columns)
        size_bytes = files.get_size_bytes(catalog.spark, locations[name])
        kind = "view" if name in GOLD_VIEWS else "table"
        linked_cves_expr = (
            "nvl(sum(total_cves), 0)"
            if name in (DIM_VENDOR.name, DIM_PRODUCTS.name)
            else "bigint(NULL)"
        )
        metrics = alias_expressions(
            row_count="count(*)",
            linked_cves=linked_cves_expr,
            column_count=str(column_count),
            size_bytes=f"{size_bytes}L",
        )
        stats_dfs.append(
            df.selectExpr(
                *alias_expressions(
                    relation_name=literal(name), relation_kind=literal(kind)
                ),
                *metrics,
            )
        )
        counters |= {f"{name}_columns": column_count, f"{name}_bytes": size_bytes}
    return JobResult(reduce(DataFrame.union, stats_dfs), counters)
