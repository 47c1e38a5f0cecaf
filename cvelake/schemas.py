"""Schema definitions for all tables."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from cvelake.errors import SchemaError
from cvelake.functions.cvss import FAMILIES, base_metric_exprs
from cvelake.functions.json_text import PRODUCT_FIELDS, SCORE_FIELDS

STRING = "string"
BIGINT = "bigint"
TIMESTAMP_NTZ = "timestamp_ntz"
SCORE_TYPE = "decimal(3,1)"


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's name, schema and storage layout.

    `optional` columns are written by this library but may be missing from externally loaded data.
    An upsert replaces all rows that share a `key` value.
    A table with `partition_by` is partitioned by that column and is only ever overwritten.
    With `sort_by`, each file is sorted by that column so that filters on it skip most Parquet pages.
    """

    layer: str
    name: str
    required: dict[str, str]
    optional: dict[str, str] = field(default_factory=dict)
    key: tuple[str, ...] = ("cve_id",)
    partition_by: str | None = None
    sort_by: str | None = None

    @property
    def types(self) -> dict[str, str]:
        return self.required | self.optional

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the declared columns in schema order, filling missing columns with null."""
        existing_columns = set(df.columns)
        return df.selectExpr(
            *(
                f"cast({name if name in existing_columns else 'NULL'} AS {dtype}) AS {name}"
                for name, dtype in self.types.items()
            )
        )


def to_ddl(types: dict[str, str]) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in types.items())


def require_columns(df: DataFrame, dataset_name: str, *names: str) -> None:
    existing_columns = set(df.columns)
    missing = [name for name in names if name not in existing_columns]
    if missing:
        raise SchemaError(f"{dataset_name} lacks the columns {', '.join(missing)}")


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, STRING)


def _struct_array_type(fields: tuple[str, ...]) -> str:
    return f"array<struct<{to_ddl(_string_columns(*fields))}>>"


# The fields of a scraped record, in CSV backup column order.
SCALAR_FIELDS = (
    "cve_id",
    "title",
    "description",
    "published_date",
    "last_modified",
    "remotely_exploit",
    "source_identifier",
    "category",
)
LIST_FIELDS = ("affected_products", "cvss_scores")
RECORD_FIELDS = (*SCALAR_FIELDS, *LIST_FIELDS, "url")
# These columns have high cardinality, so Parquet would build a dictionary only to fall back to plain encoding.
NO_DICTIONARY_OPTIONS = {
    f"parquet.enable.dictionary#{name}": "false"
    for name in ("title", "description", *LIST_FIELDS, "url")
}

DATA_FILES = TableSpec(
    "landing",
    "data_files",
    dict(file_name=STRING, modified_at=TIMESTAMP_NTZ, file_bytes="binary"),
)
ID_LIST = TableSpec(
    "landing",
    "cve_id_list",
    _string_columns("cve_id", "published", "last_modified", "source_identifier", "url"),
)
SITE_PAGES = TableSpec(
    "landing",
    "site_pages",
    dict(
        fetch_id=BIGINT,
        url=STRING,
        page_kind=STRING,
        fetched_at=TIMESTAMP_NTZ,
        http_status="int",
        html=STRING,
    ),
)
SCRAPED_RECORDS = TableSpec(
    "landing",
    "scraped_records",
    dict(record_id=BIGINT, scraped_at=TIMESTAMP_NTZ)
    | _string_columns(*RECORD_FIELDS, "legacy_source"),
)
IMPORTED_RECORDS = TableSpec("landing", "imported_records", SCRAPED_RECORDS.required)
STOP_WORDS = TableSpec("landing", "stop_words", _string_columns("word"))

BRONZE = TableSpec(
    "bronze",
    "cve_details",
    _string_columns(*RECORD_FIELDS)
    | dict(remotely_exploit="boolean", loaded_at=TIMESTAMP_NTZ),
    optional=dict(record_id=BIGINT, loaded_by=STRING),
)

CVE_COLUMN_TYPES = _string_columns(
    "cve_id", "title", "description", "category", "predicted_category"
) | dict(
    published_date=TIMESTAMP_NTZ,
    last_modified=TIMESTAMP_NTZ,
    loaded_at=TIMESTAMP_NTZ,
    remotely_exploit="boolean",
    source_identifier=STRING,
)
CLEANED_COLUMN_TYPES = CVE_COLUMN_TYPES | _string_columns(
    "affected_products", "cvss_scores", "url"
)

SILVER = TableSpec(
    "silver",
    "cve_cleaned",
    CLEANED_COLUMN_TYPES | dict(created_at=TIMESTAMP_NTZ, updated_at=TIMESTAMP_NTZ),
    optional=dict(record_id=BIGINT, merge_action=STRING),
)
TYPED_SILVER = TableSpec(
    "silver",
    "cve_typed",
    SILVER.required
    | dict(
        affected_products=_struct_array_type(PRODUCT_FIELDS),
        cvss_scores=_struct_array_type(SCORE_FIELDS),
    ),
)
NATIVE_SILVER = TableSpec(
    "silver",
    "cve_native",
    SILVER.required
    | dict.fromkeys(LIST_FIELDS, "variant")
    | _string_columns(*(f"invalid_{name}" for name in LIST_FIELDS)),
)

_CVE_TOTAL_COLUMNS = dict(
    total_cves=BIGINT, first_cve_date=TIMESTAMP_NTZ, last_cve_date=TIMESTAMP_NTZ
)

DIM_CVE = TableSpec(
    "gold",
    "dim_cve",
    CVE_COLUMN_TYPES | dict(created_at=TIMESTAMP_NTZ),
    optional=dict(cve_year="int"),
    sort_by="cve_year",
)
DIM_SOURCE = TableSpec(
    "gold",
    "dim_cvss_source",
    dict(source_id=BIGINT, source_name=STRING, created_at=TIMESTAMP_NTZ),
    key=("source_id",),
)
DIM_VENDOR = TableSpec(
    "gold",
    "dim_vendor",
    dict(vendor_id=BIGINT, vendor_name=STRING, created_at=TIMESTAMP_NTZ),
    optional=dict(total_products=BIGINT) | _CVE_TOTAL_COLUMNS,
    key=("vendor_id",),
)
DIM_PRODUCTS = TableSpec(
    "gold",
    "dim_products",
    dict(
        product_id=BIGINT,
        vendor_id=BIGINT,
        product_name=STRING,
        created_at=TIMESTAMP_NTZ,
    ),
    optional=_CVE_TOTAL_COLUMNS,
    key=("product_id",),
)
BRIDGE = TableSpec(
    "gold",
    "bridge_cve_products",
    dict(bridge_id=BIGINT, cve_id=STRING, product_id=BIGINT, created_at=TIMESTAMP_NTZ),
)

# A snapshot stores all CVSS scores in one fact table; a warehouse has one per CVSS family, with parsed metrics.
FACTS = TableSpec(
    "gold",
    "cvss_facts",
    dict(
        fact_id=BIGINT,
        cve_id=STRING,
        source_id=BIGINT,
        cvss_version=STRING,
        cvss_score=SCORE_TYPE,
        cvss_severity=STRING,
        cvss_vector=STRING,
        cvss_exploitability_score=SCORE_TYPE,
        cvss_impact_score=SCORE_TYPE,
        created_at=TIMESTAMP_NTZ,
    ),
)
FAMILY_FACTS = {
    family: TableSpec(
        "gold",
        f"cvss_{family}",
        FACTS.required,
        optional=_string_columns(*base_metric_exprs(family)),
    )
    for family in FAMILIES
}
# Scores with an unknown CVSS family. Loads never produce them, but a snapshot may contain some.
OTHER_FACTS = TableSpec("gold", "cvss_other", FACTS.required)

# In load order: referenced tables come before the tables that reference them.
GOLD_TABLES = (
    DIM_CVE,
    DIM_SOURCE,
    DIM_VENDOR,
    DIM_PRODUCTS,
    *FAMILY_FACTS.values(),
    BRIDGE,
)
WAREHOUSE_TABLES = (BRONZE, SILVER, *GOLD_TABLES)
SNAPSHOT_TABLES = (
    BRONZE,
    SILVER,
    DIM_CVE,
    DIM_SOURCE,
    DIM_VENDOR,
    DIM_PRODUCTS,
    FACTS,
    BRIDGE,
)

# The whole star schema in one staging table, loaded without constraints. `table_name` is each row's target gold table.
STAGED_GOLD = TableSpec(
    "landing",
    "staged_gold",
    dict(row_id=BIGINT, table_name=STRING)
    | {
        name: dtype
        for spec in SNAPSHOT_TABLES
        if spec.layer == "gold"
        for name, dtype in spec.required.items()
    },
)
QUARANTINE = TableSpec(
    "operations", "gold_quarantine", STAGED_GOLD.required | dict(outcome=STRING)
)
STAGED_OUTCOMES = TableSpec(
    "operations",
    "staged_outcomes",
    dict(row_id=BIGINT, table_name=STRING, outcome=STRING),
)

_PUBLICATION_DATE_COLUMNS = dict(published_date=TIMESTAMP_NTZ, cve_year="int")
BY_YEAR = {
    spec: TableSpec(
        "yearly",
        f"{spec.name}_by_year",
        spec.required | _PUBLICATION_DATE_COLUMNS,
        partition_by="cve_year",
    )
    for spec in (SILVER, DIM_CVE, FACTS)
}

TITLE_MODEL = TableSpec(
    "models",
    "title_model",
    dict(
        category=STRING,
        token=STRING,
        token_count=BIGINT,
        class_rows=BIGINT,
        class_tokens=BIGINT,
        vocabulary_size=BIGINT,
        log_prior="double",
        log_likelihood="double",
        class_rank=BIGINT,
    ),
)
DESCRIPTION_INDEX = TableSpec(
    "search",
    "description_index",
    dict(
        term=STRING,
        cve_id=STRING,
        occurrences="int",
        first_position="int",
        positions="array<int>",
    ),
)
INDEXED_TITLES = TableSpec(
    "search", "indexed_titles", _string_columns("cve_id", "title")
)
UNINDEXED_WORDS = TableSpec("search", "unindexed_words", STOP_WORDS.required)
JSON_INDEX = TableSpec(
    "search",
    "json_index",
    _string_columns(
        "cve_id", "json_column", "shape", "path", "value_type", "text_value"
    )
    | dict(number_value="double"),
    sort_by="text_value",
)
JOB_RUNS = TableSpec(
    "operations",
    "job_runs",
    dict(
        job=STRING,
        started_at=TIMESTAMP_NTZ,
        finished_at=TIMESTAMP_NTZ,
        succeeded="boolean",
        error=STRING,
        counters="map<string,double>",
    ),
)
BATCH_RANGES = TableSpec(
    "operations",
    "batch_ranges",
    dict(
        stream=STRING,
        batch=STRING,
        lowest_id=BIGINT,
        highest_id=BIGINT,
        out_of_order="boolean",
    ),
)
POLL_COUNTERS = (
    "total_found",
    "already_known",
    "failed",
    "already_loaded",
    "scraped",
    "bronze_inserted",
    "not_inserted",
    "gold_inserted",
)
POLL_LOG = TableSpec(
    "operations",
    "poll_log",
    dict(fetch_id=BIGINT, fetched_at=TIMESTAMP_NTZ)
    | dict.fromkeys(POLL_COUNTERS, BIGINT),
)
FAILED_URLS = TableSpec(
    "operations",
    "failed_urls",
    dict(fetch_id=BIGINT, result_position="int", cve_id=STRING, url=STRING),
)
POLLED_URLS = TableSpec("live", "polled_urls", _string_columns("url"))

DAILY_SIGHTINGS = TableSpec(
    "live",
    "daily_sightings",
    dict(
        cve_id=STRING,
        scrape_day="date",
        record_id=BIGINT,
        scraped_at=TIMESTAMP_NTZ,
        title=STRING,
    ),
)
LATEST_REVISIONS = TableSpec(
    "live",
    "latest_revisions",
    dict(cve_id=STRING, record_id=BIGINT, last_modified=TIMESTAMP_NTZ)
    | _string_columns("title", "description", "cvss_scores")
    | dict(updated_at=TIMESTAMP_NTZ),
)
PUBLICATION_TRENDS = TableSpec(
    "live",
    "publication_trends",
    dict(
        grain=STRING,
        period_start="date",
        total_cves=BIGINT,
        remote_cves=BIGINT,
        critical_cves=BIGINT,
        high_cves=BIGINT,
    ),
    key=("grain", "period_start"),
)
SEEN_PRODUCTS = TableSpec(
    "live", "seen_products", _string_columns("vendor_key", "product_key")
)
VENDOR_TOTALS = TableSpec(
    "live",
    "vendor_totals",
    dict(vendor_key=STRING, vendor_id=BIGINT, total_products=BIGINT)
    | _CVE_TOTAL_COLUMNS,
    key=("vendor_key",),
)
SEEN_IDS = TableSpec(
    "live", "seen_ids", dict(cve_id=STRING, period_start=TIMESTAMP_NTZ)
)
INGEST_COUNTERS = TableSpec(
    "live",
    "ingest_counters",
    dict(
        period_start=TIMESTAMP_NTZ,
        received=BIGINT,
        rejected=BIGINT,
        inserted=BIGINT,
        skipped=BIGINT,
    ),
    key=("period_start",),
)
CRITICAL_ALERTS = TableSpec(
    "live",
    "critical_alerts",
    dict(
        cve_id=STRING,
        vendor_id=BIGINT,
        vendor_name=STRING,
        fact_id=BIGINT,
        cvss_score=SCORE_TYPE,
        published_date=TIMESTAMP_NTZ,
        affected_products=BIGINT,
    ),
)
REVISION_LOG = TableSpec(
    "operations",
    "revision_log",
    dict(
        batch=STRING,
        applied_at=TIMESTAMP_NTZ,
        received=BIGINT,
        rejected=BIGINT,
        outdated=BIGINT,
        inserted=BIGINT,
        updated=BIGINT,
    ),
)

_MICRO_BATCH_COLUMNS = dict(
    delivery="int", horizon=TIMESTAMP_NTZ, next_horizon=TIMESTAMP_NTZ
)
SIGHTING_OUTCOMES = ("no_id", "late", "repeat", "passed")
PASSED_RECORDS = TableSpec(
    "live", "passed_records", SCRAPED_RECORDS.required | dict(delivery="int")
)
SIGHTINGS = TableSpec(
    "live",
    "sightings",
    dict(
        record_id=BIGINT,
        delivery="int",
        cve_id=STRING,
        scraped_at=TIMESTAMP_NTZ,
        outcome=STRING,
    ),
)
SIGHTING_LOG = TableSpec(
    "operations",
    "sighting_log",
    _MICRO_BATCH_COLUMNS
    | dict.fromkeys([*SIGHTING_OUTCOMES, "remembered_ids"], BIGINT),
)
ON_TIME_COUNTS = dict(
    on_time_records=BIGINT, critical_records=BIGINT, high_records=BIGINT
)
CLOSED_WEEKS = TableSpec(
    "live", "closed_weeks", dict(week_start="date") | ON_TIME_COUNTS
)
WEEKLY_ARRIVALS = TableSpec(
    "operations",
    "weekly_arrivals",
    dict(delivery="int")
    | CLOSED_WEEKS.required
    | dict(late_records=BIGINT, latest=TIMESTAMP_NTZ),
)
INTAKE_LOG = TableSpec(
    "operations",
    "intake_log",
    _MICRO_BATCH_COLUMNS
    | dict(on_time=BIGINT, late=BIGINT, closed_weeks=BIGINT, open_weeks=BIGINT),
)

ALL_TABLES = (
    *WAREHOUSE_TABLES,
    TYPED_SILVER,
    TITLE_MODEL,
    DESCRIPTION_INDEX,
    JOB_RUNS,
    DAILY_SIGHTINGS,
    LATEST_REVISIONS,
    PUBLICATION_TRENDS,
    SEEN_PRODUCTS,
    VENDOR_TOTALS,
    SEEN_IDS,
    INGEST_COUNTERS,
    CRITICAL_ALERTS,
    BATCH_RANGES,
    POLL_LOG,
    FAILED_URLS,
    POLLED_URLS,
    OTHER_FACTS,
    *BY_YEAR.values(),
    NATIVE_SILVER,
    QUARANTINE,
    STAGED_OUTCOMES,
    INDEXED_TITLES,
    UNINDEXED_WORDS,
    REVISION_LOG,
    PASSED_RECORDS,
    SIGHTINGS,
    SIGHTING_LOG,
    CLOSED_WEEKS,
    WEEKLY_ARRIVALS,
    INTAKE_LOG,
    JSON_INDEX,
)
