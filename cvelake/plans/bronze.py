"""Bronze layer: lightly normalised scraped records, one per CVE. Dates remain strings."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cvelake.functions.json_text import (
    parse_entries,
    count_entries,
    rename_entry_key,
    valid_json_or_empty_array,
)
from cvelake.functions.numbers import extract_numeric_text
from cvelake.functions.sql import literal
from cvelake.functions.text import clean_id, clean_text, parse_boolean
from cvelake.operators.numbering import with_row_number, top_ranked
from cvelake.operators.projection import evaluate_once, with_columns, with_timestamps
from cvelake.operators.staging import stage
from cvelake.schemas import RECORD_FIELDS

# Column names used for `source_identifier` in older records.
LEGACY_SOURCE_COLUMNS = ("legacy_source", "source")

_TEXT_COLUMNS = (
    "title",
    "description",
    "published_date",
    "last_modified",
    "source_identifier",
    "category",
    "url",
)


def with_record_fields(records: DataFrame) -> DataFrame:
    """Add any missing record fields and `record_id` as nulls. A null source falls back to the legacy columns."""
    existing_columns = set(records.columns)
    field_exprs = {
        name: f"string({name if name in existing_columns else 'NULL'})"
        for name in RECORD_FIELDS
    }
    field_exprs["record_id"] = (
        "record_id" if "record_id" in existing_columns else "bigint(NULL)"
    )
    source_exprs = [
        field_exprs["source_identifier"],
        *(name for name in LEGACY_SOURCE_COLUMNS if name in existing_columns),
    ]
    field_exprs["source_identifier"] = f"coalesce({', '.join(source_exprs)})"
    return with_columns(records, **field_exprs).drop(*LEGACY_SOURCE_COLUMNS)


def with_clean_ids(records: DataFrame) -> DataFrame:
    """Trim `cve_id`, setting it to null for records without an id."""
    return with_columns(records, cve_id=clean_id("cve_id"))


def filter_records_with_id(records: DataFrame) -> DataFrame:
    """Trim `cve_id` and drop records without an id."""
    return with_clean_ids(records).filter("cve_id IS NOT NULL")


def normalise(records: DataFrame) -> DataFrame:
    """Trim text, parse the remote flag, replace invalid JSON and rename the legacy source key in CVSS scores."""
    cleaned_df = with_columns(
        records,
        **{name: clean_text(name) for name in _TEXT_COLUMNS},
        remotely_exploit=parse_boolean("remotely_exploit"),
        affected_products=valid_json_or_empty_array("affected_products"),
        cvss_scores=valid_json_or_empty_array("cvss_scores"),
    )
    return with_columns(
        cleaned_df,
        cvss_scores=rename_entry_key("cvss_scores", "source", "source_identifier"),
    )


def from_page_records(records: DataFrame) -> DataFrame:
    """Serialise the array columns of records extracted from pages to JSON, matching the standard record schema."""
    return with_columns(
        records,
        affected_products="to_json(affected_products)",
        cvss_scores="to_json(cvss_scores)",
    )


def with_entry_counts(df: DataFrame) -> DataFrame:
    return with_columns(
        df,
        score_entries=count_entries("cvss_scores"),
        product_entries=count_entries("affected_products"),
    )


def get_latest_published(bronze: DataFrame, limit: int) -> DataFrame:
    """Return the most recently published rows by parsed date, adding `recency_rank` and `published_at`."""
    parsed_df = with_timestamps(bronze, published_at="published_date")
    return top_ranked(
        parsed_df, [F.desc_nulls_last("published_at"), "cve_id"], limit, "recency_rank"
    )


def filter_by_ids(bronze: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose `cve_id` is in `ids`. Duplicates in `ids` have no effect."""
    return bronze.join(ids.select("cve_id").distinct(), "cve_id", "left_semi")


def daily_feed(
    bronze: DataFrame, day: date, lower_bound: float, upper_bound: float
) -> DataFrame:
    """Return the CVEs published on `day` whose maximum score is within the bounds, ranked newest first."""
    parsed_df = with_timestamps(bronze, published_date="published_date")
    scores_expr = f"transform({parse_entries('cvss_scores', ['score'])}.score, score -> double({extract_numeric_text('score')}))"
    scored_df = evaluate_once(
        parsed_df.filter(f"date(published_date) = {literal(day)}"),
        max_score=f"array_max({scores_expr})",
    )
    in_range_df = scored_df.filter(F.col("max_score").between(lower_bound, upper_bound))
    feed_df = stage(
        in_range_df.select("cve_id", "title", "published_date", "max_score")
    )
    return with_row_number(
        feed_df, [F.desc("published_date"), "cve_id"], "feed_rank"
    ).select("feed_rank", *feed_df.columns)
