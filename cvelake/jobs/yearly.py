"""Year-partitioned table copies that let date-range reports use partition pruning."""

from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame

from cvelake.functions.sql import columns, literal
from cvelake.jobs.runs import JobResult, report_result
from cvelake.operators.parallel import side_by_side
from cvelake.operators.projection import with_columns
from cvelake.plans.gold import Gold
from cvelake.schemas import BY_YEAR, DIM_CVE, FACTS, SILVER, TableSpec
from cvelake.sources.warehouse import Warehouse


def write_year_partitions(
    warehouse: Warehouse, silver: DataFrame, gold: Gold
) -> JobResult:
    """Overwrite the partitioned copies of silver, the CVE dimension and the ratings, and return per-year statistics.

    Each rating uses its CVE's published date. Rows without a date go to the null year partition.
    """
    dated_facts_df = gold.facts_with(
        gold.cves.select("cve_id", "published_date"), "left"
    )
    write_tasks = (
        partial(
            warehouse[BY_YEAR[spec]].write,
            with_columns(df, cve_year="year(published_date)"),
            "replace",
        )
        for spec, df in {
            SILVER: silver,
            DIM_CVE: gold.cves,
            FACTS: dated_facts_df,
        }.items()
    )
    copies = dict(
        zip(
            BY_YEAR,
            [
                written.publish()
                for written in side_by_side(warehouse.spark, *write_tasks)
            ],
        )
    )
    yearly_stats_df = (
        _union_tables({spec: written.rows for spec, written in copies.items()})
        .groupBy("table_name", "cve_year")
        .agg(
            *columns(
                row_count="count(*)",
                cve_count="count(DISTINCT cve_id)",
                first_published="min(published_date)",
                last_published="max(published_date)",
            )
        )
    )
    return report_result(
        "store by year",
        yearly_stats_df,
        **{spec.name: written.count for spec, written in copies.items()},
    )


def published_between(
    warehouse: Warehouse,
    spec: TableSpec,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Read the rows published in `[start, end)` from the year-partitioned copy of `spec`."""
    df = warehouse.read(BY_YEAR[spec]).filter("cve_year IS NOT NULL")
    if start:
        df = df.filter(
            f"cve_year >= {start.year} AND published_date >= {literal(start)}"
        )
    if end:
        df = df.filter(
            f"cve_year <= {(end - timedelta.resolution).year} AND published_date < {literal(end)}"
        )
    return df


def read_gold_between(
    warehouse: Warehouse, start: datetime | None = None, end: datetime | None = None
) -> Gold:
    """Return gold filtered to the CVEs published in `[start, end)` and their ratings, for use with any report."""
    read_date_range = partial(published_between, warehouse, start=start, end=end)
    return Gold(
        lambda spec: (
            spec.conform(read_date_range(spec))
            if spec in BY_YEAR
            else warehouse.stored(spec)
        )
    )


def count_published_since(warehouse: Warehouse, start: datetime) -> DataFrame:
    """Count the rows published on or after `start` as `recent_rows`, per table and year."""
    recent_df = _union_tables(
        {spec: published_between(warehouse, spec, start) for spec in BY_YEAR}
    )
    return recent_df.groupBy("table_name", "cve_year").agg(
        *columns(recent_rows="count(*)")
    )


def _union_tables(tables: dict[TableSpec, DataFrame]) -> DataFrame:
    common_columns = ("cve_year", "cve_id", "published_date")
    labeled_dfs = (
        df.selectExpr(f"{literal(spec.name)} AS table_name", *common_columns)
        for spec, df in tables.items()
    )
    return reduce(DataFrame.union, labeled_dfs)
