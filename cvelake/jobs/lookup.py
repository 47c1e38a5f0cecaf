"""Look up CVEs across all layers using table copies keyed by CVE ID."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from cvelake.functions.sql import columns, alias_expressions
from cvelake.operators.parallel import side_by_side
from cvelake.schemas import BRIDGE, BRONZE, DIM_CVE, FACTS, SILVER, TableSpec
from cvelake.sources.keyed import KeyedStore, Request
from cvelake.sources.warehouse import Warehouse

KEYED_TABLES = (BRONZE, SILVER, DIM_CVE, FACTS, BRIDGE)


def get_keyed_store(warehouse: Warehouse) -> KeyedStore:
    return KeyedStore(warehouse.spark, f"{warehouse.root}/by_id")


def write_keyed_tables(
    store: KeyedStore, read_table: Callable[[TableSpec], DataFrame]
) -> None:
    """Copy every table that references CVEs into `store`. Lookups use this snapshot until it is rewritten."""
    side_by_side(
        store.spark,
        *(partial(store.write, spec.name, read_table(spec)) for spec in KEYED_TABLES),
    )


def lookup_cves(store: KeyedStore, request: Request) -> DataFrame:
    """Return one row per requested ID, found or not, with its title and date per layer and fact and bridge totals.

    Fact and bridge rows are counted even if the ID is missing from `dim_cve`. All five tables are filtered
    to the requested IDs before joining.
    """
    result_df = request.ids
    for spec in (BRONZE, SILVER, DIM_CVE):
        layer_columns = {
            f"in_{spec.layer}": "true",
            f"{spec.layer}_title": "title",
            f"{spec.layer}_modified": "last_modified",
        }
        result_df = result_df.join(
            store.fetch(spec.name, request).selectExpr(
                "cve_id", *alias_expressions(**layer_columns)
            ),
            "cve_id",
            "left",
        )
    fact_aggs = dict(fact_count="count(*)", max_cvss_score="max(cvss_score)")
    bridge_aggs = dict(bridge_count="count(*)")
    for spec, aggs in ((FACTS, fact_aggs), (BRIDGE, bridge_aggs)):
        totals = store.fetch(spec.name, request).groupBy("cve_id").agg(*columns(**aggs))
        result_df = result_df.join(totals, "cve_id", "left")
    filled_df = result_df.fillna(False).fillna(0, ["fact_count", "bridge_count"])
    return filled_df.selectExpr("* EXCEPT (max_cvss_score)", "max_cvss_score")
