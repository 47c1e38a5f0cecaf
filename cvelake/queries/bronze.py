"""Queries for loading, backing up, reading and profiling the bronze table."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from cvelake.jobs.backfill import backfill_bronze
from cvelake.jobs.bronze import load_records, restore_files
from cvelake.jobs.search import (
    build_index,
    search_phrases,
    refresh_index,
    collect_stop_words,
)
from cvelake.operators.projection import with_timestamps
from cvelake.operators.staging import new_scratch_dir
from cvelake.plans import bronze, profile, search
from cvelake.plans.date_recovery import recover_dates
from cvelake.queries.inputs import SNAPSHOT_DAY, read, working_copy
from cvelake.schemas import (
    BRONZE,
    DATA_FILES,
    DESCRIPTION_INDEX,
    ID_LIST,
    IMPORTED_RECORDS,
    RECORD_FIELDS,
    SCRAPED_RECORDS,
    SITE_PAGES,
    STOP_WORDS,
)
from cvelake.sources.backups import (
    read_landing_backup_blocks,
    read_backup,
    write_backup,
)
from cvelake.sources.snapshot import Snapshot

SEARCH_QUERIES = ("heap overflow", "sql injection", "session fixation", "kernel memory")
SEARCH_PHRASES = (
    "heap buffer overflow",
    "buffer heap",
    "SQL injections",
    "denial of service",
    "use after free",
    "reading records of other tenants",
    "the login forms",
    "of the",
)

# The live feed shows the previous day's CVEs within this score range.
FEED_DAY = SNAPSHOT_DAY - timedelta(days=1)
FEED_SCORE_RANGE = (3.0, 10.0)


def load_records_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the first scraped record for each CVE missing from bronze and return the inserted rows."""
    load_result = load_records(
        working_copy(spark, data_dir, BRONZE), read(spark, data_dir, SCRAPED_RECORDS)
    )
    return bronze.with_entry_counts(load_result.rows.selectExpr(*RECORD_FIELDS))


def backfill_pages_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill bronze with missing CVEs from the ID list using stored detail pages and return the inserted rows."""
    ids_df = read(spark, data_dir, ID_LIST)
    pages_df = read(spark, data_dir, SITE_PAGES)
    return _replace_lists_with_counts(
        backfill_bronze(working_copy(spark, data_dir, BRONZE), ids_df, pages_df).rows
    )


def restore_bronze_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore CVEs missing from bronze using the landing zone's CSV backups and return the inserted rows."""
    backups = read_landing_backup_blocks(read(spark, data_dir, DATA_FILES))
    return _replace_lists_with_counts(
        restore_files(working_copy(spark, data_dir, BRONZE), backups).rows
    )


def export_backup_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all scraped records to a CSV backup and return the rows read back from it."""
    backup_dir = new_scratch_dir(spark)
    write_backup(
        bronze.with_record_fields(read(spark, data_dir, SCRAPED_RECORDS)), backup_dir
    )
    return read_backup(spark, backup_dir)


def live_feed_selection(
    spark: SparkSession, data_dir: str, day: date = FEED_DAY
) -> DataFrame:
    """Rank the given day's CVEs with scores from 3 to 10, newest first."""
    return bronze.daily_feed(read(spark, data_dir, BRONZE), day, *FEED_SCORE_RANGE)


def newest_bronze_records(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """Return the most recently published bronze rows, which a row-limited silver load would select."""
    return bronze.get_latest_published(read(spark, data_dir, BRONZE), count).selectExpr(
        "recency_rank",
        "cve_id",
        "title",
        "category",
        "published_at AS published_date",
        "url",
    )


def listed_bronze_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter bronze to the CVEs in the ID list for selective reprocessing."""
    return bronze.filter_by_ids(
        read(spark, data_dir, BRONZE), read(spark, data_dir, ID_LIST)
    )


def parse_record_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each bronze row's published and last-modified date strings into timestamps."""
    parsed_df = with_timestamps(
        read(spark, data_dir, BRONZE),
        published_at="published_date",
        modified_at="last_modified",
    )
    return parsed_df.select("cve_id", "published_at", "modified_at")


def recover_fuzzy_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse dates in all scraped and imported records, falling back to fuzzy parsing for unrecognized formats."""
    output_columns = ("record_id", "date_field", "parsed_at", "outcome")
    scraped_df, imported_df = (
        recover_dates(read(spark, data_dir, spec)).selectExpr(
            f"'{spec.name}' AS table_name", *output_columns
        )
        for spec in (SCRAPED_RECORDS, IMPORTED_RECORDS)
    )
    return scraped_df.union(imported_df)


def recover_imported_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the manually entered dates in imported records to preview how an import would interpret them."""
    return recover_dates(read(spark, data_dir, IMPORTED_RECORDS))


def profile_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of the bronze table's size, date range and coverage."""
    return profile.overview(read(spark, data_dir, BRONZE))


def profile_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts for the bronze columns that contain nulls."""
    return profile.missing_values(read(spark, data_dir, BRONZE))


def profile_column_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size in bytes of each string column in bronze."""
    return profile.column_sizes(read(spark, data_dir, BRONZE))


def profile_top_categories(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Rank the most frequent categories in bronze."""
    return profile.top_categories(read(spark, data_dir, BRONZE), count)


def profile_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate CVE IDs in the scraped records."""
    return profile.duplicate_ids(read(spark, data_dir, SCRAPED_RECORDS))


def description_keyword_search(
    spark: SparkSession, data_dir: str, searches: Sequence[str] = SEARCH_QUERIES
) -> DataFrame:
    """Find the bronze descriptions that contain every keyword in a search query."""
    return search.keyword_matches(read(spark, data_dir, BRONZE), searches)


def description_full_text_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store an inverted index of bronze descriptions using English stemming."""
    return build_index(
        working_copy(spark, data_dir), read(spark, data_dir, BRONZE)
    ).rows


def description_index_search(
    spark: SparkSession,
    data_dir: str,
    searches: Sequence[str] = SEARCH_QUERIES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Search the stemmed index (`overflow` matches `overflows`), building it only if none is provided or stored."""
    if index is None:
        stored_columns = Snapshot(spark, data_dir).stored_columns(DESCRIPTION_INDEX)
        index = (
            read(spark, data_dir, DESCRIPTION_INDEX)
            if stored_columns
            else description_full_text_index(spark, data_dir)
        )
    return search.index_matches(index, searches)


def description_phrase_search(
    spark: SparkSession, data_dir: str, phrases: Sequence[str] = SEARCH_PHRASES
) -> DataFrame:
    """Build and store the index with the snapshot's stop words, then run an index-only stemmed phrase search."""
    warehouse = working_copy(spark, data_dir)
    build_index(
        warehouse,
        read(spark, data_dir, BRONZE),
        collect_stop_words(read(spark, data_dir, STOP_WORDS)),
    )
    return search_phrases(warehouse, phrases)


def extend_description_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index bronze, load the scraped records, incrementally index the new CVEs and return the full index."""
    warehouse = working_copy(spark, data_dir, BRONZE)
    refresh_index(warehouse)
    load_records(warehouse, read(spark, data_dir, SCRAPED_RECORDS))
    return refresh_index(warehouse).rows


def _replace_lists_with_counts(rows: DataFrame) -> DataFrame:
    return bronze.with_entry_counts(rows.selectExpr(*RECORD_FIELDS)).drop(
        "affected_products", "cvss_scores"
    )
