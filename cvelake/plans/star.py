"""Build the star schema from silver.

Each step takes the existing gold tables as `stored`, if any. Without them it builds its table from scratch;
with them, dimension members are matched by name, existing surrogate keys are preserved and new keys start
after the highest in use. A key referenced only by an orphaned foreign key still counts as in use, since
reassigning it would link that row to an unrelated member.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from cvelake.functions.cvss import (
    VECTOR_COMPONENTS_EXPR,
    base_metric_exprs,
    get_version_family,
    is_in_family,
)
from cvelake.functions.sql import columns, literal, alias_expressions
from cvelake.functions.text import normalize_name, normalize_spaces
from cvelake.operators.numbering import assign_surrogate_keys
from cvelake.operators.projection import with_columns
from cvelake.operators.skew import KeySkew, salted_join
from cvelake.operators.staging import stage_table
from cvelake.plans.entries import vendor_product_key
from cvelake.plans.gold import Gold
from cvelake.plans.totals import ENTRY_AGGREGATES, ROLLUP_AGGREGATES
from cvelake.schemas import CVE_COLUMN_TYPES

DEFAULT_TITLE = "Unknown"


def stage_entries(entries_df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Assign each entry a unique `entry_id` and stage the result, so parsing runs once and the ids stay stable."""
    return stage_table(
        entries_df.selectExpr("*", "monotonically_increasing_id() + 1 AS entry_id"),
        partition_by,
    )


def build_cve_dimension(silver_df: DataFrame, run_time: datetime) -> DataFrame:
    """Select silver's CVE columns, filling in defaults where gold does not allow nulls."""
    published_expr = f"coalesce(published_date, {literal(run_time)})"
    return with_columns(
        silver_df.selectExpr(*CVE_COLUMN_TYPES),
        title=f"coalesce(title, '{DEFAULT_TITLE}')",
        published_date=published_expr,
        last_modified=f"coalesce(last_modified, {published_expr})",
        loaded_at=f"coalesce(loaded_at, {literal(run_time)})",
        source_identifier=f"nullif({normalize_spaces('source_identifier')}, '')",
        cve_year=f"year({published_expr})",
    )


def build_source_dimension(
    scores_df: DataFrame, stored: Gold | None = None
) -> DataFrame:
    """Return the distinct sources in the score entries, assigning new surrogate keys in name order."""
    source_names_df = scores_df.select("source_name").distinct()
    if stored is None:
        return assign_surrogate_keys(
            source_names_df, "source_name", "source_id", ["source_name"]
        )
    max_id = stored.highest_rating_ids["source_id"]
    return assign_surrogate_keys(
        source_names_df,
        "source_name",
        "source_id",
        ["source_name"],
        stored.sources,
        max_id,
    )


def aggregate_product_totals(products: DataFrame) -> DataFrame:
    """Aggregate product entries per vendor-product pair; `total_cves` counts entries, including duplicates.

    Entries are compared in load order. A pair's `first_entry` determines its spelling and surrogate key order.
    """
    load_order_fields = (
        "loaded_at IS NULL AS undated, loaded_at, cve_id, entry_position"
    )
    pairs = products.groupBy("pair_key").agg(
        *columns(
            first_entry=f"min(struct({load_order_fields}, vendor_name, product_name))",
            **ENTRY_AGGREGATES,
        )
    )
    key_exprs = alias_expressions(
        vendor_key="lower(first_entry.vendor_name)",
        product_key="lower(first_entry.product_name)",
    )
    return pairs.selectExpr("pair_key", *key_exprs, "first_entry", *ENTRY_AGGREGATES)


def build_product_dimension(
    products: DataFrame, stored: Gold | None = None
) -> DataFrame:
    """Assign a `product_id` to each pair returned by `aggregate_product_totals`."""
    pairs = aggregate_product_totals(products)
    if stored is None:
        return assign_surrogate_keys(pairs, "pair_key", "product_id", ["first_entry"])
    max_id = stored.highest_link_ids["product_id"]
    return assign_surrogate_keys(
        pairs,
        "pair_key",
        "product_id",
        ["first_entry"],
        _get_stored_products(stored, products),
        max_id,
    )


def build_vendor_dimension(pairs: DataFrame, stored: Gold | None = None) -> DataFrame:
    """Return vendors with totals and `vendor_id`, rolled up from `aggregate_product_totals` instead of the entries."""
    vendors_df = pairs.groupBy("vendor_key").agg(
        *columns(
            first_entry="min(first_entry)",
            total_products="count(*)",
            **ROLLUP_AGGREGATES,
        )
    )
    vendors_df = vendors_df.selectExpr("*", "first_entry.vendor_name")
    if stored is None:
        return assign_surrogate_keys(
            vendors_df, "vendor_key", "vendor_id", ["first_entry"]
        )
    existing_df = stored.vendors.selectExpr(
        "vendor_id", f"{normalize_name('vendor_name')} AS vendor_key"
    )
    max_id = stored.highest_link_ids["vendor_id"]
    return assign_surrogate_keys(
        vendors_df, "vendor_key", "vendor_id", ["first_entry"], existing_df, max_id
    )


def product_dimension(pairs: DataFrame, vendors_df: DataFrame) -> DataFrame:
    """Add `product_name`, `vendor_id` and `stored_vendor_id` to the output of `build_product_dimension`."""
    vendor_ids_df = vendors_df.selectExpr(
        "vendor_key", "vendor_id", "stored_id AS stored_vendor_id"
    )
    named_products_df = pairs.selectExpr(
        "* EXCEPT (first_entry, pair_key)", "first_entry.product_name"
    )
    return salted_join(named_products_df, vendor_ids_df, "vendor_key", "product_id")


def bridge_rows(
    products: DataFrame,
    pairs: DataFrame,
    stored: Gold | None = None,
    revising: bool = False,
) -> DataFrame:
    """Build one row per CVE and pair from staged product entries, skipping links already in gold unless `revising`."""
    links_df = products.groupBy("cve_id", "pair_key").agg(
        *columns(entry_id="min(entry_id)")
    )
    max_id = 0 if stored is None else stored.highest_link_ids["bridge_id"]
    if stored is not None and not revising:
        stored_links_df = stage_table(
            stored.bridge_with(_stage_distinct_keys(products, "cve_id"), "left_semi")
        )
        existing_df = salted_join(
            stored_links_df,
            _get_stored_products(stored, products),
            "product_id",
            "bridge_id",
        )
        links_df = links_df.join(
            existing_df.select("cve_id", "pair_key").distinct(),
            ["cve_id", "pair_key"],
            "left_anti",
        )
    product_ids_df = pairs.select("pair_key", "vendor_key", "product_key", "product_id")
    joined_df = KeySkew(products, "pair_key", "entry_id").join(links_df, product_ids_df)
    return joined_df.selectExpr("*", f"{max_id} + entry_id AS bridge_id")


def build_fact_rows(
    scores_df: DataFrame,
    sources_df: DataFrame,
    stored: Gold | None = None,
    revising: bool = False,
) -> DataFrame:
    """Add `fact_id` and `source_id` to staged score entries, skipping ratings already in gold unless `revising`.

    Ratings are matched on CVE, CVSS family, source and vector, regardless of score. Duplicates within
    the incoming entries are retained.
    """
    new_scores_df = scores_df
    max_id = 0 if stored is None else stored.highest_rating_ids["fact_id"]
    if stored is not None and not revising:
        stored_facts_df = stage_table(
            stored.facts_with(_stage_distinct_keys(scores_df, "cve_id"), "left_semi")
        )
        existing_df = salted_join(
            stored_facts_df, stored.sources, "source_id", "fact_id"
        ).selectExpr(
            "cve_id",
            "source_name",
            "cvss_vector",
            f"{get_version_family('cvss_version')} AS family",
        )
        new_scores_df = scores_df.join(
            existing_df.distinct(), existing_df.columns, "left_anti"
        )
    joined_df = KeySkew(scores_df, "source_name", "entry_id").join(
        new_scores_df, sources_df.select("source_name", "source_id")
    )
    return joined_df.selectExpr("*", f"{max_id} + entry_id AS fact_id")


def build_family_facts(scores_df: DataFrame, family: str) -> DataFrame:
    """Filter score entries or fact rows to one CVSS family and parse its base metrics into columns."""
    facts_df = scores_df.filter(is_in_family("cvss_version", family)).selectExpr(
        "*", VECTOR_COMPONENTS_EXPR
    )
    return facts_df.selectExpr(
        "* EXCEPT (pieces)", *alias_expressions(**base_metric_exprs(family))
    )


def _stage_distinct_keys(entries_df: DataFrame, key: str) -> DataFrame:
    """Stage the distinct keys so their size is known, which avoids sketching or shuffling gold for a small load."""
    return stage_table(entries_df.select(key).distinct())


def _get_stored_products(stored: Gold, products: DataFrame) -> DataFrame:
    """Return the stored products of the vendors referenced by the product entries."""
    vendors_df = stored.vendors.selectExpr(
        "vendor_id", f"{normalize_name('vendor_name')} AS vendor_key"
    )
    referenced_vendors_df = stage_table(
        vendors_df.join(
            products.select("vendor_key").distinct(), "vendor_key", "left_semi"
        )
    )
    pair_key_expr = vendor_product_key("vendor_key", normalize_name("product_name"))
    return stored.products_by_vendor.join(
        stored.products, referenced_vendors_df
    ).selectExpr("product_id", f"{pair_key_expr} AS pair_key")
