"""Queries that load the silver layer and report on its data quality."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cvelake.jobs.backfill import backfill_silver
from cvelake.jobs.imports import import_records
from cvelake.jobs.json_search import search_json_index, refresh_json_index
from cvelake.jobs.silver import (
    load_silver,
    upsert_silver,
    write_native_silver,
    write_typed_silver,
)
from cvelake.plans import native_json, silver
from cvelake.plans.bronze import with_entry_counts
from cvelake.plans.json_search import JsonSearch
from cvelake.queries.inputs import read, working_copy
from cvelake.reports import quality
from cvelake.schemas import (
    BRONZE,
    CLEANED_COLUMN_TYPES,
    ID_LIST,
    IMPORTED_RECORDS,
    SCRAPED_RECORDS,
    SILVER,
    SITE_PAGES,
)

UPSERT_TIME = datetime(2025, 10, 19)
# In order: critical in CVSS 3.1; rated in both 3.1 and 4.0; rated both critical and medium; empty vendor name.
JSON_SEARCHES = (
    JsonSearch("cvss_scores", '[{"version": "CVSS 3.1", "severity": "CRITICAL"}]'),
    JsonSearch("cvss_scores", '[{"version": "CVSS 3.1"}, {"version": "CVSS 4.0"}]'),
    JsonSearch("cvss_scores", '[{"severity": "CRITICAL"}, {"severity": "MEDIUM"}]'),
    JsonSearch("affected_products", '[{"vendor": ""}]'),
)


def bronze_to_silver_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile and clean all bronze records into a new silver table and return it."""
    return load_silver(
        working_copy(spark, data_dir, BRONZE, empty=[SILVER])
    ).rows.selectExpr(*CLEANED_COLUMN_TYPES)


def bronze_to_silver_insert_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the cleaned bronze rows missing from silver and return the full table with an `inserted` flag."""
    warehouse = working_copy(spark, data_dir, BRONZE, SILVER)
    existing_df = warehouse.read(SILVER).selectExpr(
        *CLEANED_COLUMN_TYPES, "false AS inserted"
    )
    return existing_df.union(
        load_silver(warehouse, "insert_only").rows.selectExpr(
            *CLEANED_COLUMN_TYPES, "true"
        )
    )


def silver_upsert_revisions(
    spark: SparkSession, data_dir: str, run_time: datetime = UPSERT_TIME
) -> DataFrame:
    """Upsert bronze into silver, keeping the latest revision of each CVE, and return the full table."""
    merged_df = load_silver(
        working_copy(spark, data_dir, BRONZE, SILVER), "upsert", run_time=run_time
    ).rows
    return merged_df.drop(
        "source_identifier", "affected_products", "cvss_scores", "url", "record_id"
    )


def backfill_pages_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing CVEs in the ID list from stored pages via bronze and return the new silver rows."""
    ids_df = read(spark, data_dir, ID_LIST)
    pages_df = read(spark, data_dir, SITE_PAGES)
    inserted_df = backfill_silver(
        working_copy(spark, data_dir, BRONZE, SILVER), ids_df, pages_df
    ).rows
    with_counts_df = with_entry_counts(inserted_df.selectExpr(*CLEANED_COLUMN_TYPES))
    return with_counts_df.drop(
        "predicted_category", "loaded_at", "affected_products", "cvss_scores"
    )


def import_records_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load imported records into bronze and silver, parsing free-form dates, and return each new CVE's outcome."""
    return import_records(
        working_copy(spark, data_dir, BRONZE, SILVER),
        read(spark, data_dir, IMPORTED_RECORDS),
    ).rows


def silver_json_to_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver with typed arrays instead of JSON strings and return each CVE's product and score arrays."""
    typed_df = write_typed_silver(working_copy(spark, data_dir, SILVER)).rows
    return typed_df.select("cve_id", "affected_products", "cvss_scores")


def silver_native_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver with native JSON instead of JSON strings and return that copy flattened to paths and values."""
    return native_json.flatten_json(
        write_native_silver(working_copy(spark, data_dir, SILVER)).rows
    )


def silver_json_containment(
    spark: SparkSession, data_dir: str, searches: Sequence[JsonSearch] = JSON_SEARCHES
) -> DataFrame:
    """Index silver's JSON values, then find the CVEs that contain each pattern using only the index."""
    warehouse = working_copy(spark, data_dir, SILVER)
    refresh_json_index(warehouse)
    return search_json_index(warehouse, searches)


def revise_json_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the JSON index, upsert bronze into silver, reindex only the changed CVEs and return the index."""
    warehouse = working_copy(spark, data_dir, SILVER)
    refresh_json_index(warehouse)
    upsert_silver(warehouse, read(spark, data_dir, BRONZE), UPSERT_TIME)
    return refresh_json_index(warehouse).rows


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scraped records dropped by each cleaning rule and the records retained."""
    return silver.summarize_cleaning(read(spark, data_dir, SCRAPED_RECORDS))


def newest_silver_records(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """Return the most recently published silver rows, which a row-limited gold load would select."""
    projected_df = read(spark, data_dir, SILVER).select(
        "cve_id", "title", "category", "published_date", "url"
    )
    return silver.get_latest_published(projected_df, count)


def silver_stats_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completeness statistics for silver CVEs by year."""
    return quality.stats_by_year(read(spark, data_dir, SILVER))


def silver_stats_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate silver CVEs by labelled category."""
    return quality.stats_by_category(read(spark, data_dir, SILVER))


def silver_missing_cvss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver CVEs with no CVSS ratings."""
    return quality.find_cves_missing_json(read(spark, data_dir, SILVER), "cvss_scores")


def silver_missing_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver CVEs with no affected products."""
    return quality.find_cves_missing_json(
        read(spark, data_dir, SILVER), "affected_products"
    )


def category_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of category labels against stored predictions."""
    return quality.confusion_matrix(read(spark, data_dir, SILVER))


def prediction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the coverage and accuracy of the stored predictions."""
    return quality.prediction_stats(read(spark, data_dir, SILVER))


def prediction_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five prediction metrics as rows with descriptions."""
    return quality.prediction_report(read(spark, data_dir, SILVER))


def top_predicted_categories(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Return the most frequently predicted categories."""
    return quality.get_top_predictions(read(spark, data_dir, SILVER), count)
