"""Incrementally maintain and search the persisted index of silver's JSON values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cvelake.jobs.derived import refresh_incrementally
from cvelake.jobs.runs import JobResult, report_result
from cvelake.operators.sizing import repartition_if_needed
from cvelake.plans.json_search import JsonSearch, containing, leaf_index
from cvelake.plans.native_json import ALLOW_DUPLICATE_KEYS_CONF, with_native_json
from cvelake.schemas import JSON_INDEX, NATIVE_SILVER, SILVER
from cvelake.session import with_settings
from cvelake.sources.warehouse import Warehouse


def refresh_json_index(warehouse: Warehouse) -> JobResult:
    """Refresh the native JSON copy of silver, then the index of its values, and return the index.

    Only CVEs inserted or updated since the last run are parsed and indexed.
    """
    warehouse.check(SILVER)
    native_table = warehouse[NATIVE_SILVER]
    with with_settings(warehouse.spark, ALLOW_DUPLICATE_KEYS_CONF):
        parsed_count = refresh_incrementally(
            native_table,
            warehouse[SILVER],
            lambda df: with_native_json(repartition_if_needed(df, "cve_id")),
        )
    indexed_count = refresh_incrementally(
        warehouse[JSON_INDEX], native_table, leaf_index
    )
    return report_result(
        "refresh JSON index",
        warehouse.read(JSON_INDEX),
        parsed_cves=parsed_count,
        indexed_values=indexed_count,
    )


def search_json_index(
    warehouse: Warehouse, searches: Sequence[JsonSearch]
) -> DataFrame:
    """Run `containing` against the persisted index, without reading any JSON."""
    warehouse.check(JSON_INDEX)
    return containing(warehouse.read(JSON_INDEX), searches)
