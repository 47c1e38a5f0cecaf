"""Queries that build, incrementally load and audit the gold star schema."""

from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from cvelake.functions.cvss import (
    FAMILIES,
    VECTOR_COMPONENTS_EXPR,
    all_metric_exprs,
    base_metric_exprs,
)
from cvelake.functions.sql import literal, alias_expressions
from cvelake.jobs.gold import append_facts, extend_products, extend_sources, load_gold
from cvelake.jobs.inventory import build_table_inventory
from cvelake.jobs.lookup import lookup_cves, get_keyed_store, write_keyed_tables
from cvelake.jobs.refresh import refresh
from cvelake.jobs.staged import load_staged
from cvelake.jobs.yearly import count_published_since, write_year_partitions
from cvelake.plans import audit, entries, star
from cvelake.plans.gold import Gold
from cvelake.plans.totals import ENTRY_AGGREGATES
from cvelake.queries.inputs import SNAPSHOT_TIME, gold_of, read, working_copy
from cvelake.schemas import (
    BRONZE,
    DIM_CVE,
    DIM_PRODUCTS,
    DIM_SOURCE,
    DIM_VENDOR,
    FAMILY_FACTS,
    GOLD_TABLES,
    ID_LIST,
    SCRAPED_RECORDS,
    SILVER,
    SNAPSHOT_TABLES,
    STAGED_GOLD,
)
from cvelake.sources.keyed import Request
from cvelake.sources.snapshot import Snapshot

TWO_YEARS_AGO = SNAPSHOT_TIME.replace(year=SNAPSHOT_TIME.year - 2)

_SUBSCORE_COLUMNS = ("cvss_exploitability_score", "cvss_impact_score")


def silver_to_gold_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the eight gold tables from silver and return their row counts and distinct CVE counts."""
    return load_gold(
        working_copy(spark, data_dir, SILVER, empty=GOLD_TABLES), run_time=SNAPSHOT_TIME
    ).rows


def silver_to_gold_insert_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the silver records missing from gold and return each table's row count before and after."""
    warehouse = working_copy(spark, data_dir, SILVER, *GOLD_TABLES)
    return load_gold(warehouse, "insert_only", run_time=SNAPSHOT_TIME).rows


def apply_revisions_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally upsert new and revised silver CVEs into gold and return a per-CVE summary of gold."""
    return load_gold(
        working_copy(spark, data_dir, SILVER, *GOLD_TABLES),
        "revise",
        run_time=SNAPSHOT_TIME,
    ).rows


def load_staged_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged data into empty gold tables, quarantining constraint violations, and return each row's outcome."""
    return load_staged(
        working_copy(spark, data_dir, empty=GOLD_TABLES),
        read(spark, data_dir, STAGED_GOLD),
    ).rows


def lookup_cves_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all layers to the keyed store, then look up the CVEs in the ID list and those published since yesterday."""
    store = get_keyed_store(working_copy(spark, data_dir))
    write_keyed_tables(store, partial(read, spark, data_dir))
    is_recent = f"published_date >= {literal(SNAPSHOT_TIME - timedelta(days=1))}"
    requests = dict(
        listed=read(spark, data_dir, ID_LIST),
        last_day=read(spark, data_dir, SILVER).filter(is_recent),
    )
    result_dfs = (
        lookup_cves(store, Request.of(spark, ids_df)).selectExpr(
            f"{literal(name)} AS request_name", "*"
        )
        for name, ids_df in requests.items()
    )
    return reduce(DataFrame.union, result_dfs)


def store_by_publication_year(
    spark: SparkSession, data_dir: str, recent_since: datetime = TWO_YEARS_AGO
) -> DataFrame:
    """Write silver, the CVE dimension and the CVSS facts partitioned by year, and return per-partition statistics."""
    warehouse = working_copy(spark, data_dir)
    stats_df = write_year_partitions(
        warehouse, read(spark, data_dir, SILVER), gold_of(spark, data_dir)
    ).rows
    return stats_df.join(
        count_published_since(warehouse, recent_since),
        ["table_name", "cve_year"],
        "left",
    ).fillna(0, "recent_rows")


def scheduled_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the scraped records, rebuild silver and gold, and return each table's row count."""
    warehouse = working_copy(spark, data_dir, BRONZE, empty=[SILVER, *GOLD_TABLES])
    return refresh(warehouse, read(spark, data_dir, SCRAPED_RECORDS)).rows


def build_dim_cve(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Build the CVE dimension, filling the columns that gold requires."""
    return star.build_cve_dimension(read(spark, data_dir, SILVER), run_time).selectExpr(
        "* EXCEPT (remotely_exploit, source_identifier)",
        "remotely_exploit",
        "source_identifier",
    )


def build_dim_cvss_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the CVSS source dimension, assigning surrogate keys in name order."""
    return star.build_source_dimension(_read_score_entries(spark, data_dir)).select(
        "source_id", "source_name"
    )


def build_dim_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vendor dimension, deduplicating vendor names case-insensitively."""
    vendors_df = star.build_vendor_dimension(
        star.aggregate_product_totals(_read_product_entries(spark, data_dir))
    )
    return vendors_df.select(
        "vendor_id", "vendor_name", "total_products", *ENTRY_AGGREGATES
    )


def build_dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension with a foreign key to the vendor dimension."""
    vendor_products_df = star.build_product_dimension(
        _read_product_entries(spark, data_dir)
    )
    products_df = star.product_dimension(
        vendor_products_df, star.build_vendor_dimension(vendor_products_df)
    )
    return products_df.select(
        "product_id", "vendor_id", "vendor_key", "product_name", *ENTRY_AGGREGATES
    )


def build_cve_product_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table with one row per distinct CVE-product pair."""
    product_entries_df = star.stage_entries(_read_product_entries(spark, data_dir))
    bridge_df = star.bridge_rows(
        product_entries_df, star.build_product_dimension(product_entries_df)
    )
    return bridge_df.select("cve_id", "vendor_key", "product_key", "product_id")


def build_cvss_v2_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the CVSS 2.0 facts with their six base metrics."""
    return _facts(spark, data_dir, "v2").drop("cvss_version")


def build_cvss_v3_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the CVSS 3.0 and 3.1 facts with their eight base metrics."""
    return _facts(spark, data_dir, "v3")


def build_cvss_v4_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the CVSS 4.0 facts with nine base metrics."""
    return _facts(spark, data_dir, "v4").drop("cvss_version", *_SUBSCORE_COLUMNS)


def cvss_vector_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each CVSS vector into one row per metric, including metrics that gold does not store."""
    return entries.vector_metrics(_read_score_entries(spark, data_dir))


def cvss_vector_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each CVSS vector into one column per metric, leaving the columns of other CVSS families null."""
    metric_exprs = {
        name: f"if(family = '{family}', {expr}, NULL)"
        for family in FAMILIES
        for name, expr in all_metric_exprs(family).items()
    }
    vectors_df = _read_score_entries(spark, data_dir).selectExpr(
        "*", VECTOR_COMPONENTS_EXPR
    )
    return vectors_df.selectExpr(
        "cve_id", "entry_position", "cvss_version", *alias_expressions(**metric_exprs)
    )


def gold_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver entries that would violate a range or length constraint in gold."""
    return audit.score_violations(_read_score_entries(spark, data_dir)).union(
        audit.product_violations(_read_product_entries(spark, data_dir))
    )


def extend_source_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new CVSS sources from silver into gold and return the full dimension."""
    return extend_sources(
        working_copy(spark, data_dir, DIM_SOURCE), read(spark, data_dir, SILVER)
    ).rows


def extend_product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new vendors and products into gold and return the IDs of every vendor-product pair in silver."""
    return extend_products(
        working_copy(spark, data_dir, DIM_VENDOR, DIM_PRODUCTS),
        read(spark, data_dir, SILVER),
    ).rows


def append_new_cvss_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the CVSS facts missing from gold and return the inserted rows."""
    warehouse = working_copy(spark, data_dir, DIM_SOURCE, *FAMILY_FACTS.values())
    inserted_df = append_facts(warehouse, read(spark, data_dir, SILVER)).rows
    return inserted_df.select(
        "cve_id",
        "entry_position",
        "source_name",
        "cvss_version",
        "cvss_vector",
        "cvss_score",
    )


def unmapped_fact_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per CVSS family, the ratings whose source is missing from the source dimension."""
    return audit.unmapped_sources(
        _read_score_entries(spark, data_dir), read(spark, data_dir, DIM_SOURCE)
    )


def gold_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check gold for orphaned foreign keys, out-of-range scores, duplicate ratings and unreferenced rows."""
    return audit.check_integrity(gold_of(spark, data_dir))


def gold_key_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check gold's unique key, not-null and length constraints."""
    return audit.check_key_constraints(gold_of(spark, data_dir))


def staged_gold_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate a star schema staged without constraints against all gold rules before it is loaded."""
    return audit.check_all_rules(Gold(Snapshot(spark, data_dir).read_staged))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count CVE IDs by their presence in the ID list, bronze, silver and gold, to show where CVEs drop out."""
    layers = dict(in_list=ID_LIST, in_bronze=BRONZE, in_silver=SILVER, in_gold=DIM_CVE)
    return audit.reconcile_layers(
        **{name: read(spark, data_dir, spec) for name, spec in layers.items()}
    )


def warehouse_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each table against its declared schema and report its rows and columns."""
    return build_table_inventory(Snapshot(spark, data_dir), SNAPSHOT_TABLES)


def _read_score_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return entries.score_entries(read(spark, data_dir, SILVER))


def _read_product_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return entries.product_entries(read(spark, data_dir, SILVER))


def _facts(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    return star.build_family_facts(
        _read_score_entries(spark, data_dir), family
    ).selectExpr(
        "cve_id",
        "entry_position",
        "source_name",
        "cvss_version",
        "cvss_score",
        "cvss_severity",
        "cvss_vector",
        *base_metric_exprs(family),
        *_SUBSCORE_COLUMNS,
    )
