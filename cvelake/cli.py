"""Command-line interface. See `python -m cvelake --help`."""

import argparse
import logging
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from datetime import date, datetime, timedelta
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from cvelake import schemas
from cvelake.defaults import ALL_YEARS, PRIMARY_SOURCE, SITE_URL, SLICE_YEARS, utc_now
from cvelake.errors import ConflictError, NoDataError, SchemaError
from cvelake.jobs import (
    backfill,
    bronze,
    gold,
    id_lists,
    json_search,
    lookup,
    predictions,
    search,
    silver,
)
from cvelake.jobs.adhoc import run_statement
from cvelake.jobs.imports import import_records
from cvelake.jobs.inventory import build_table_inventory
from cvelake.jobs.publish import get_default_catalog, publish_catalog
from cvelake.jobs.refresh import refresh
from cvelake.jobs.runs import logged_run
from cvelake.jobs.staged import load_staged
from cvelake.jobs.view_refresh import refresh_views
from cvelake.jobs.yearly import published_between, write_year_partitions
from cvelake.operators.staging import releasing_staged
from cvelake.plans import audit, native_json, profile
from cvelake.plans.bronze import with_record_fields
from cvelake.plans.gold import Gold
from cvelake.plans.json_search import JsonSearch
from cvelake.queries import discover_queries
from cvelake.reports.scope import Scope
from cvelake.session import build_session
from cvelake.sources.backups import write_backup
from cvelake.sources.catalog import Catalog
from cvelake.sources.csv_files import read_csv
from cvelake.sources.feeds import FEED_PATTERN
from cvelake.sources.files import read_files
from cvelake.sources.keyed import Request
from cvelake.sources.snapshot import Snapshot
from cvelake.sources.warehouse import Warehouse
from cvelake.streaming.alerts import alert_vendors
from cvelake.streaming.deliveries import ALLOWED_LATENESS
from cvelake.streaming.poll import follow_searches
from cvelake.streaming.records import (
    count_ingest,
    drop_repeats,
    ingest,
    keep_latest_revisions,
)
from cvelake.streaming.repeats import suppress_repeats
from cvelake.streaming.replay import replay
from cvelake.streaming.revisions import apply_revisions
from cvelake.streaming.silver import grow_vendor_totals, track_publications
from cvelake.streaming.weeks import close_weeks, compute_weekly_intake

TABLES = {spec.name: spec for spec in schemas.ALL_TABLES}
YEAR_PARTITIONED_TABLES = {spec.name: spec for spec in schemas.BY_YEAR}
KEYED_TABLES = [spec.name for spec in lookup.KEYED_TABLES]

# Streaming jobs and their source tables.
STREAMING_JOBS = {
    "ingest": (ingest, schemas.SCRAPED_RECORDS),
    "drop-repeats": (drop_repeats, schemas.SCRAPED_RECORDS),
    "latest-revisions": (keep_latest_revisions, schemas.SCRAPED_RECORDS),
    "counters": (count_ingest, schemas.SCRAPED_RECORDS),
    "publications": (track_publications, schemas.SILVER),
    "vendors": (grow_vendor_totals, schemas.SILVER),
    "alerts": (alert_vendors, schemas.FACTS),
    "revisions": (apply_revisions, schemas.SCRAPED_RECORDS),
}
WATERMARKED_JOBS = {"repeats": suppress_repeats, "weeks": close_weeks}

parser = argparse.ArgumentParser(
    prog="cvelake",
    description="Load and query a warehouse of software vulnerabilities.",
)
parser.add_argument("--warehouse", dest="root", help="the folder of the warehouse")
parser.add_argument("--master", help="the Spark master, unless spark-submit names it")
parser.add_argument(
    "--output",
    help="write a resulting table to this new Parquet folder instead of printing it",
)
parser.add_argument("--rows", type=int, default=40, help="how many rows to print")
_subparsers = parser.add_subparsers(required=True, metavar="COMMAND")


class CommandContext(argparse.Namespace):
    """Parsed arguments, with lazy access to the Spark session, the warehouse and the landing tables."""

    @cached_property
    def spark(self) -> SparkSession:
        return build_session(self.master)

    @cached_property
    def warehouse(self) -> Warehouse:
        if not self.root:
            parser.error("this command needs --warehouse")
        return Warehouse(self.spark, self.root)

    def landed(self, spec: schemas.TableSpec) -> DataFrame:
        return Snapshot(self.spark, self.landing).read(spec)

    def arriving(self, spec: schemas.TableSpec) -> DataFrame:
        return Snapshot(self.spark, self.landing).stream(spec, self.files_per_batch)


def main(argv: Sequence[str] | None = None) -> None:
    options = parser.parse_args(argv, CommandContext())
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cvelake").setLevel(logging.INFO)
    try:
        with releasing_staged(options.spark) if options.root else nullcontext():
            _output_result(options.run(options), options)
    except (ConflictError, NoDataError, SchemaError) as error:
        parser.exit(1, f"cvelake: {error}\n")


def _output_result(result: DataFrame | None, options: CommandContext) -> None:
    if result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(options.rows, truncate=60)


def _define_argument(name: str, help_text: str, **kwargs) -> tuple[str, dict]:
    return name, dict(help=help_text, **kwargs)


def _register_command(name: str, *arguments: tuple[str, dict]) -> Callable:
    def decorator(handler: Callable[[CommandContext], DataFrame | None]) -> Callable:
        subparser = _subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for arg_name, kwargs in arguments:
            subparser.add_argument(arg_name, **kwargs)
        subparser.set_defaults(run=handler)
        return handler

    return decorator


def _parse_year_range(text: str) -> range:
    first, _, last = text.partition("-")
    return range(int(first), int(last or first) + 1)


def _parse_hours(text: str) -> timedelta:
    return timedelta(seconds=round(3600 * float(text)))


_LANDING_ARG = _define_argument(
    "landing", "the folder that holds the input as <table>.parquet"
)
_ID_LIST_ARG = _define_argument("ids", "the id list, as CSV with a header")
_TARGET_ARG = _define_argument("target", "where to write the CSV")
_SITE_URL_ARG = _define_argument(
    "--site-url", "the address of the vulnerability site", default=SITE_URL
)
_LIMIT_ARG = _define_argument(
    "--limit", "take only this many of the latest published rows", type=int
)
_SCOPE_ARGS = (
    _define_argument(
        "--today",
        "the day that reports count back from",
        type=date.fromisoformat,
        default=utc_now().date(),
    ),
    _define_argument(
        "--primary-source", "whose v2 and v3 ratings count", default=PRIMARY_SOURCE
    ),
)
_TRIGGER_ARGS = (
    _define_argument(
        "--every",
        "keep running at this interval, like '5 minutes'; by default stop when caught up",
    ),
    _define_argument(
        "--files-per-batch", "the most files that one batch takes", type=int
    ),
)


@_register_command("queries")
def _list_queries(options: CommandContext) -> None:
    """List the queries that run on a snapshot."""
    print(
        "\n".join(
            f"{name}: {query.__doc__}" for name, query in discover_queries().items()
        )
    )


@_register_command(
    "query",
    _define_argument(
        "name", "one of `queries`", choices=discover_queries(), metavar="name"
    ),
    _define_argument("data", "the snapshot"),
)
def _query(options: CommandContext) -> DataFrame:
    """Run a query on a snapshot."""
    return discover_queries()[options.name](options.spark, options.data)


@_register_command("init")
def _init_tables(options: CommandContext) -> None:
    """Create the empty tables of all layers."""
    options.warehouse.create()


@_register_command(
    "import",
    _define_argument("snapshot", "a snapshot with the tables of all three layers"),
)
def _import_snapshot(options: CommandContext) -> None:
    """Replace bronze, silver and gold with the tables of a snapshot."""
    options.warehouse.import_snapshot(options.snapshot)


@_register_command(
    "feeds",
    _define_argument("archives", "the folder of feeds, zipped or not"),
    _TARGET_ARG,
    _define_argument(
        "--years",
        "like 2002-2025; by default all",
        type=_parse_year_range,
        default=ALL_YEARS,
    ),
    _SITE_URL_ARG,
)
def _export_feed_ids(options: CommandContext) -> None:
    """Extract a CVE id list from feed archives."""
    archives = read_files(options.spark, [options.archives], FEED_PATTERN)
    id_lists.export_feed_ids(archives, options.target, options.years, options.site_url)


@_register_command(
    "slice",
    _ID_LIST_ARG,
    _TARGET_ARG,
    _define_argument(
        "--years", "like 2020-2024", type=_parse_year_range, default=SLICE_YEARS
    ),
)
def _export_year_slice(options: CommandContext) -> None:
    """Filter an id list to a range of years."""
    id_lists.export_year_slice(
        read_csv(options.spark, options.ids), options.target, options.years
    )


@_register_command("load", _LANDING_ARG)
def _load_bronze(options: CommandContext) -> None:
    """Insert scraped records into bronze."""
    bronze.load_records(options.warehouse, options.landed(schemas.SCRAPED_RECORDS))


@_register_command("advisories", _LANDING_ARG)
def _import_advisories(options: CommandContext) -> DataFrame:
    """Load imported records into bronze and silver, parsing their free-text dates."""
    return import_records(
        options.warehouse, options.landed(schemas.IMPORTED_RECORDS)
    ).rows


@_register_command(
    "backfill",
    _ID_LIST_ARG,
    _LANDING_ARG,
    _define_argument(
        "--to", "the last layer", choices=["bronze", "silver"], default="silver"
    ),
)
def _run_backfill(options: CommandContext) -> None:
    """Backfill the listed CVEs from stored pages."""
    job = (
        backfill.backfill_silver if options.to == "silver" else backfill.backfill_bronze
    )
    job(
        options.warehouse,
        read_csv(options.spark, options.ids),
        options.landed(schemas.SITE_PAGES),
    )


@_register_command("backup", _LANDING_ARG, _TARGET_ARG)
def _backup_records(options: CommandContext) -> None:
    """Back up scraped records as CSV."""
    write_backup(
        with_record_fields(options.landed(schemas.SCRAPED_RECORDS)), options.target
    )


@_register_command(
    "restore", _define_argument("location", "a CSV backup, or a folder of them")
)
def _restore_backup(options: CommandContext) -> None:
    """Insert backed-up records into bronze."""
    bronze.restore_backup(options.warehouse, options.location)


@_register_command("profile")
def _profile_bronze(options: CommandContext) -> None:
    """Print a data profile of bronze."""
    bronze_df = options.warehouse.read(schemas.BRONZE)
    profile.overview(bronze_df).show(vertical=True)
    for report_df in (
        profile.missing_values(bronze_df),
        profile.column_sizes(bronze_df),
        profile.top_categories(bronze_df, 5),
    ):
        report_df.show(options.rows, truncate=False)


@_register_command(
    "silver",
    _define_argument("--mode", "how to load", choices=silver.MODES, default="replace"),
    _LIMIT_ARG,
)
def _load_silver(options: CommandContext) -> None:
    """Clean bronze records and load them into silver."""
    silver.load_silver(options.warehouse, options.mode, options.limit)


@_register_command(
    "gold",
    _define_argument("--mode", "how to load", choices=gold.MODES, default="replace"),
    _LIMIT_ARG,
)
def _load_gold(options: CommandContext) -> DataFrame:
    """Load silver into the star schema."""
    return gold.load_gold(options.warehouse, options.mode, options.limit).rows


@_register_command("load-staged", _LANDING_ARG)
def _load_staged(options: CommandContext) -> DataFrame:
    """Replace gold with a staged star schema, and quarantine rows that violate a constraint."""
    outcomes_df = load_staged(
        options.warehouse, options.landed(schemas.STAGED_GOLD)
    ).rows
    return (
        outcomes_df.groupBy("table_name", "outcome")
        .count()
        .orderBy("table_name", "outcome")
    )


@_register_command("refresh", _LANDING_ARG)
def _refresh_layers(options: CommandContext) -> DataFrame:
    """Load scraped records, then rebuild silver and gold."""
    return refresh(options.warehouse, options.landed(schemas.SCRAPED_RECORDS)).rows


@_register_command(
    "publish",
    _define_argument(
        "--target", "where to publish; by default `reports` in the warehouse"
    ),
    *_SCOPE_ARGS,
)
def _publish_catalog(options: CommandContext) -> DataFrame:
    """Publish gold and the dashboard views to a catalog that other tools can read."""
    warehouse = options.warehouse
    warehouse.check(*schemas.GOLD_TABLES)
    catalog = (
        Catalog(options.spark, options.target)
        if options.target
        else get_default_catalog(warehouse)
    )
    with logged_run(warehouse, "publish") as run:
        published = publish_catalog(
            catalog, Gold(warehouse.stored), options.today, options.primary_source
        )
        return run.record("catalog", published).rows


@_register_command("refresh-views", _SCOPE_ARGS[1])
def _refresh_views(options: CommandContext) -> None:
    """Incrementally refresh the published yearly, monthly and vendor views from changed CVEs."""
    refresh_views(
        options.warehouse,
        get_default_catalog(options.warehouse),
        options.primary_source,
    )


@_register_command("by-id")
def _write_keyed_tables(options: CommandContext) -> None:
    """Write copies of bronze, silver and gold optimized for lookups by CVE id."""
    options.warehouse.check(*schemas.WAREHOUSE_TABLES)
    lookup.write_keyed_tables(
        lookup.get_keyed_store(options.warehouse), options.warehouse.stored
    )


@_register_command(
    "lookup",
    _define_argument("ids", "CVE ids", nargs="*"),
    _define_argument("--list", "take the ids from this CSV instead"),
    _define_argument("--table", "fetch this table's whole rows", choices=KEYED_TABLES),
)
def _lookup_cves(options: CommandContext) -> DataFrame:
    """Look up CVEs in every layer, using the tables written by `by-id`."""
    store = lookup.get_keyed_store(options.warehouse)
    request = Request.of(
        options.spark,
        read_csv(options.spark, options.list) if options.list else options.ids,
    )
    return (
        store.fetch(options.table, request)
        if options.table
        else lookup.lookup_cves(store, request)
    )


@_register_command("native-json")
def _write_native_json(options: CommandContext) -> None:
    """Write a copy of silver with its JSON columns stored as native values."""
    silver.write_native_silver(options.warehouse)


@_register_command(
    "json-value",
    _define_argument("column", "the JSON column", choices=schemas.LIST_FIELDS),
    _define_argument("pointer", "a JSON Pointer, like /0/vendor"),
)
def _extract_json_value(options: CommandContext) -> DataFrame:
    """Extract the value at a JSON Pointer from the table written by `native-json`."""
    options.warehouse.check(schemas.NATIVE_SILVER)
    return native_json.extract_at_pointer(
        options.warehouse.read(schemas.NATIVE_SILVER), options.column, options.pointer
    )


@_register_command("json-index")
def _refresh_json_index(options: CommandContext) -> None:
    """Refresh the native JSON copy of silver and the index of its JSON values."""
    json_search.refresh_json_index(options.warehouse)


@_register_command(
    "json-search",
    _define_argument("column", "the JSON column", choices=schemas.LIST_FIELDS),
    _define_argument(
        "patterns", 'each some JSON, like [{"severity": "HIGH"}]', nargs="+"
    ),
)
def _search_json(options: CommandContext) -> DataFrame:
    """Find CVEs whose JSON contains a pattern, using the index built by `json-index`."""
    return json_search.search_json_index(
        options.warehouse,
        [JsonSearch(options.column, pattern) for pattern in options.patterns],
    )


@_register_command("by-year")
def _partition_by_year(options: CommandContext) -> DataFrame:
    """Write copies of silver, the CVEs and the ratings, partitioned by year."""
    warehouse = options.warehouse
    warehouse.check(schemas.SILVER, *schemas.GOLD_TABLES)
    return write_year_partitions(
        warehouse, warehouse.read(schemas.SILVER), Gold(warehouse.stored)
    ).rows


@_register_command(
    "between",
    _define_argument("table", "the table", choices=YEAR_PARTITIONED_TABLES),
    _define_argument("--start", "the first moment", type=datetime.fromisoformat),
    _define_argument("--end", "the moment after the last", type=datetime.fromisoformat),
)
def _read_date_range(options: CommandContext) -> DataFrame:
    """Read the rows published in a date range from a table written by `by-year`."""
    return published_between(
        options.warehouse,
        YEAR_PARTITIONED_TABLES[options.table],
        options.start,
        options.end,
    )


@_register_command(
    "sql",
    _define_argument("statement", "Spark SQL over the tables and views"),
    _define_argument(
        "--live",
        "compute views from gold even if they are published",
        action="store_true",
    ),
    *_SCOPE_ARGS,
)
def _run_sql(options: CommandContext) -> DataFrame:
    """Run SQL on the warehouse."""
    scope = Scope(Gold(options.warehouse.stored), options.today, options.primary_source)
    return run_statement(options.warehouse, options.statement, scope, options.live)


@_register_command(
    "classify", _define_argument("examples", "CSV with the columns title and category")
)
def _train_classifier(options: CommandContext) -> DataFrame:
    """Train the title model and report its accuracy."""
    return predictions.evaluate_title_model(
        options.warehouse, read_csv(options.spark, options.examples)
    )


@_register_command("predict")
def _predict(options: CommandContext) -> None:
    """Fill in missing predicted categories in silver."""
    predictions.fill_predictions(options.warehouse)


@_register_command(
    "index",
    _define_argument("--rebuild", "index all of bronze anew", action="store_true"),
)
def _refresh_text_index(options: CommandContext) -> None:
    """Add new bronze descriptions to the full-text index."""
    search.refresh_index(options.warehouse, options.rebuild)


@_register_command(
    "search", _define_argument("searches", "each a few words", nargs="+")
)
def _search_words(options: CommandContext) -> DataFrame:
    """Search the full-text index for words in any order."""
    return search.search_words(options.warehouse, options.searches).orderBy(
        "hit_count", ascending=False
    )


@_register_command("phrase", _define_argument("phrases", "each a few words", nargs="+"))
def _search_phrases(options: CommandContext) -> DataFrame:
    """Search the full-text index for phrases."""
    return search.search_phrases(options.warehouse, options.phrases).orderBy(
        "match_count", ascending=False
    )


@_register_command("poll", _LANDING_ARG, *_TRIGGER_ARGS, _SITE_URL_ARG)
def _poll_search_pages(options: CommandContext) -> None:
    """Stream search result pages into bronze, silver and gold."""
    pages_spec = schemas.SITE_PAGES
    query = follow_searches(
        options.arriving(pages_spec),
        lambda: options.landed(pages_spec),
        options.warehouse,
        options.every,
        options.site_url,
    )
    query.awaitTermination()


@_register_command(
    "stream",
    _define_argument("name", "the streaming job", choices=STREAMING_JOBS),
    _LANDING_ARG,
    *_TRIGGER_ARGS,
)
def _run_stream(options: CommandContext) -> None:
    """Run one of the other streaming jobs."""
    start_query, spec = STREAMING_JOBS[options.name]
    start_query(
        options.arriving(spec), options.warehouse, options.every
    ).awaitTermination()


@_register_command(
    "watch",
    _define_argument("name", "the streaming job", choices=WATERMARKED_JOBS),
    _LANDING_ARG,
    _define_argument(
        "--lateness",
        "how many hours late a record may come",
        type=_parse_hours,
        default=ALLOWED_LATENESS,
    ),
    _define_argument(
        "--replay",
        "feed the landed records once, in this many deliveries, instead of following them",
        type=int,
    ),
    *_TRIGGER_ARGS,
)
def _run_watermarked_stream(options: CommandContext) -> None:
    """Run a streaming job whose state is bounded by a watermark."""
    job = partial(
        WATERMARKED_JOBS[options.name],
        warehouse=options.warehouse,
        lateness=options.lateness,
    )
    if options.replay:
        replay_dir = options.warehouse.folder("replays", options.name).path
        replay(
            options.landed(schemas.SCRAPED_RECORDS),
            "record_id",
            options.replay,
            replay_dir,
            job,
        )
    else:
        job(
            options.arriving(schemas.SCRAPED_RECORDS), every=options.every
        ).awaitTermination()


@_register_command("intake")
def _show_weekly_intake(options: CommandContext) -> DataFrame:
    """Show the closed and open weekly windows of `watch weeks`, with their late records."""
    return compute_weekly_intake(options.warehouse).orderBy("week_start")


@_register_command("inventory")
def _list_tables(options: CommandContext) -> DataFrame:
    """Check the tables of all layers and list their sizes."""
    return build_table_inventory(options.warehouse, schemas.WAREHOUSE_TABLES)


@_register_command("audit")
def _audit_gold(options: CommandContext) -> DataFrame:
    """Validate gold's key, range and limit constraints."""
    return audit.check_all_rules(Gold(options.warehouse.stored))


@_register_command(
    "compact", _define_argument("table", "the table", choices=TABLES, metavar="table")
)
def _compact_table(options: CommandContext) -> None:
    """Compact a table's small incremental loads into one."""
    options.warehouse[TABLES[options.table]].compact()
