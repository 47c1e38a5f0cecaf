"""Incrementally refresh the published yearly, monthly and vendor views.

Each catalog version holds the views, their mergeable aggregate state and a checkpoint of the gold load
numbers they reflect. A refresh derives the next version from the current one and any newer loads, then
publishes it atomically, so an interruption at any point never loses or double-counts a change.
"""

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame

from cvelake.defaults import PRIMARY_SOURCE, utc_now
from cvelake.functions.sql import literal, alias_expressions
from cvelake.jobs.runs import JobResult, report_result
from cvelake.operators.parallel import side_by_side
from cvelake.operators.staging import releasing_staged
from cvelake.plans.gold import Gold, stage_distinct_ids
from cvelake.reports.mergeable import (
    INCREMENTAL_VIEWS,
    RefreshResult,
    ViewState,
    count_links,
)
from cvelake.reports.scope import Scope
from cvelake.schemas import GOLD_TABLES
from cvelake.sources.catalog import Catalog
from cvelake.sources.warehouse import Warehouse

_SUMMARIZED_LOADS_NAME = "summarized_loads"


def refresh_views(
    warehouse: Warehouse, catalog: Catalog, primary_source: str = PRIMARY_SOURCE
) -> JobResult:
    """Apply inserted and updated CVEs to the views, and return the load numbers the views now reflect.

    A CVE's previous contribution is read from gold as of the last refresh, so superseded loads must be
    retained until the next one. The views are fully rebuilt on the first run, after a gold table is replaced,
    and when the primary source changes. If gold hasn't changed, no data is written.
    """
    warehouse.check(*GOLD_TABLES)
    # Read in reverse load order so that foreign keys resolve even while a load is being published.
    latest_loads = {
        spec.name: warehouse[spec].folder.last_number()
        for spec in reversed(GOLD_TABLES)
    }
    checkpoint = (
        catalog.read(_SUMMARIZED_LOADS_NAME).first().asDict()
        if catalog.has(_SUMMARIZED_LOADS_NAME)
        else {}
    )
    has_same_source = checkpoint.pop("primary_source", None) == primary_source
    is_checkpoint_valid = has_same_source and all(
        checkpoint[name] <= load_number for name, load_number in latest_loads.items()
    )
    if is_checkpoint_valid and checkpoint == latest_loads:
        catalog.update_script()
        return report_result(
            "refresh views", catalog.read(_SUMMARIZED_LOADS_NAME), rebuilt=0
        )

    def get_scope_as_of(load_numbers: Mapping[str, int]) -> Scope:
        return Scope(
            Gold(warehouse.after(load_numbers).stored), utc_now().date(), primary_source
        )

    with releasing_staged(warehouse.spark):
        current_scope = get_scope_as_of(latest_loads)
        changed_ids_df = (
            _get_changed_cve_ids(warehouse.after(latest_loads), checkpoint)
            if is_checkpoint_valid
            else None
        )
        summaries, counters = (
            _build_summaries(current_scope)
            if changed_ids_df is None
            else _merge(
                catalog, get_scope_as_of(checkpoint), current_scope, changed_ids_df
            )
        )
        checkpoint_exprs = alias_expressions(
            **{
                name: literal(value)
                for name, value in dict(
                    latest_loads, primary_source=primary_source
                ).items()
            }
        )
        builders = _get_relation_builders(summaries, current_scope.gold)
        catalog.replace(
            builders
            | {
                _SUMMARIZED_LOADS_NAME: partial(
                    warehouse.spark.range(1, numPartitions=1).selectExpr,
                    *checkpoint_exprs,
                )
            }
        )
    return report_result(
        "refresh views",
        catalog.read(_SUMMARIZED_LOADS_NAME),
        rebuilt=int(changed_ids_df is None),
        **counters,
    )


def _get_changed_cve_ids(
    warehouse: Warehouse, checkpoint: Mapping[str, int]
) -> DataFrame | None:
    """Return the CVE ids loaded since `checkpoint`, or None if a table was replaced and any CVE may have changed."""
    changed_id_dfs = []
    for spec in GOLD_TABLES:
        new_loads = [
            load
            for load in warehouse[spec].folder.published()
            if load.number > checkpoint[spec.name]
        ]
        if any(load.mode == "replace" for load in new_loads):
            return None
        if "cve_id" in spec.types:
            changed_id_dfs.append(warehouse[spec].ids_in(new_loads))
    return reduce(DataFrame.union, changed_id_dfs)


def _build_summaries(scope: Scope) -> tuple[dict[str, ViewState], dict[str, int]]:
    spark = scope.gold.cves.sparkSession
    scope, link_counts = side_by_side(
        spark, scope.with_staged_mix, partial(count_links, scope.gold)
    )
    tasks = (
        partial(view.summarize, scope, link_counts)
        for view in INCREMENTAL_VIEWS.values()
    )
    return dict(zip(INCREMENTAL_VIEWS, side_by_side(spark, *tasks))), {}


def _merge(
    catalog: Catalog,
    previous_scope: Scope,
    current_scope: Scope,
    changed_ids_df: DataFrame,
) -> tuple[dict[str, ViewState], dict[str, int]]:
    def filter_to_changed(scope: Scope) -> Scope:
        return scope.only(distinct_ids).with_staged_mix()

    def refresh_view(name: str) -> RefreshResult:
        view = INCREMENTAL_VIEWS[name]
        stored_state = ViewState(
            catalog.read(f"{name}_totals"), view.reach and catalog.read(f"{name}_reach")
        )
        return view.refresh(stored_state, before, after, current_scope, link_deltas)

    distinct_ids = stage_distinct_ids(changed_ids_df)
    before, after = side_by_side(
        catalog.spark,
        partial(filter_to_changed, previous_scope),
        partial(filter_to_changed, current_scope),
    )
    link_deltas = count_links(after.gold, less=before.gold)
    results = side_by_side(
        catalog.spark, *(partial(refresh_view, name) for name in INCREMENTAL_VIEWS)
    )
    summaries, counters = {}, {}
    for name, (summary, changed_count, rescanned_count) in zip(
        INCREMENTAL_VIEWS, results
    ):
        summaries[name] = summary
        counters |= {
            f"{name}_changed_groups": changed_count,
            f"{name}_rescanned_groups": rescanned_count,
        }
    return summaries, counters


def _get_relation_builders(
    summaries: Mapping[str, ViewState], gold: Gold
) -> dict[str, Callable[[], DataFrame]]:
    relations = {}
    for name, (totals, reach) in summaries.items():
        relations |= {
            name: INCREMENTAL_VIEWS[name].show(totals, gold),
            f"{name}_totals": totals,
            f"{name}_reach": reach,
        }
    return {
        name: partial(df.hint, "rebalance")
        for name, df in relations.items()
        if df is not None
    }
