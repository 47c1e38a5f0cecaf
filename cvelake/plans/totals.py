"""Compute vendor and product totals from the bridge table.

Append-only loads cannot keep stored totals up to date, so readers get these recomputed totals instead.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from cvelake.functions.sql import columns
from cvelake.schemas import DIM_PRODUCTS, DIM_VENDOR

# Aggregates over the rows that reference a vendor or product, and their rollups over partial totals.
ENTRY_AGGREGATES = dict(
    total_cves="count(*)",
    first_cve_date="min(published_date)",
    last_cve_date="max(published_date)",
)
ROLLUP_AGGREGATES = dict(
    total_cves="sum(total_cves)",
    first_cve_date="min(first_cve_date)",
    last_cve_date="max(last_cve_date)",
)


def with_cve_totals(
    vendors_df: DataFrame,
    products_df: DataFrame,
    bridge_df: DataFrame,
    cves_df: DataFrame,
    keep: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> tuple[DataFrame, DataFrame]:
    """Return all vendors and all products with the count and date range of their CVE links.

    A link counts only if its CVE, product and vendor all exist. Both results derive from the same
    per-product totals, which a caller that reads both can stage by passing `keep`.
    """
    vendors_df = vendors_df.select(*DIM_VENDOR.required)
    products_df = products_df.select(*DIM_PRODUCTS.required)
    dated_links_df = bridge_df.join(
        cves_df.select("cve_id", "published_date"), "cve_id"
    )
    product_totals_df = keep(
        products_df.join(
            dated_links_df.groupBy("product_id").agg(*columns(**ENTRY_AGGREGATES)),
            "product_id",
            "left",
        )
    )
    vendor_totals_df = product_totals_df.groupBy("vendor_id").agg(
        *columns(total_products="count(*)", **ROLLUP_AGGREGATES)
    )
    validated_totals_df = product_totals_df.join(
        vendors_df.selectExpr("vendor_id", "true AS has_vendor"), "vendor_id", "left"
    ).selectExpr(
        *DIM_PRODUCTS.required,
        *(f"if(has_vendor, {name}, NULL) AS {name}" for name in ENTRY_AGGREGATES),
    )
    return (
        vendors_df.join(vendor_totals_df, "vendor_id", "left").fillna(
            0, ["total_products", "total_cves"]
        ),
        validated_totals_df.fillna(0, ["total_cves"]),
    )
