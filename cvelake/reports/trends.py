"""Time series reports by CVE publication date."""

from datetime import date

from pyspark.sql import DataFrame

from cvelake.functions.cvss import FAMILIES
from cvelake.functions.sql import columns, case_when, literal, alias_expressions
from cvelake.plans.gold import Gold
from cvelake.plans.silver import UNLABELLED_CATEGORY
from cvelake.reports.scope import (
    Scope,
    mean_score_expr,
    scored_row_sum_expr,
    severity_count_exprs,
)

CALENDAR_START = date(2010, 1, 1)
HEATMAP_MONTHS = 24
PERCENTILES = (25, 50, 75, 95)

# Weekly risk levels, evaluated in order; the first matching condition applies.
WEEK_RISK_LEVELS = {
    "Very High Risk": "critical_count > 10",
    "High Risk": "critical_count > 5",
    "Elevated Risk": "high_count > 20",
}

# HyperLogLog sketches with 2**14 registers have a standard error of 0.8 percent.
HLL_PRECISION_BITS = 14

_IN_CALENDAR = f"published_date >= {literal(CALENDAR_START)}"


def by_year(scope: Scope) -> DataFrame:
    """Aggregate CVEs by publication year, with coverage, mean score and severity counts per CVSS family."""
    measures = dict(
        total_cves="count(*)",
        categorized_cves=f"count_if(category != '{UNLABELLED_CATEGORY}')",
        remote_exploit_cves="count_if(remotely_exploit)",
    )
    for family in FAMILIES:
        tenths_sum, score_count, high_count, critical_count = (
            f"sum({scored_row_sum_expr(measure, 'facts', [family])})"
            for measure in ("tenths", "scores", "high", "critical")
        )
        measures[f"cves_with_{family}"] = f"count_if({family}_facts > 0)"
        measures[f"avg_cvss_{family}_score"] = (
            f"try_divide({tenths_sum}, 10 * {score_count})"
        )
        if family != "v4":
            measures |= {
                f"high_severity_{family}": high_count,
                f"critical_severity_{family}": critical_count,
            }
    measures |= dict(
        first_cve_date="min(published_date)", last_cve_date="max(published_date)"
    )
    return scope.mix.groupBy("cve_year").agg(*columns(**measures))


def monthly(scope: Scope) -> DataFrame:
    """Aggregate CVE volume, severity and distinct affected vendors and products by month.

    Severity counts and the mean score weight each CVE by its number of bridge rows. The weights and
    distinct counts read the same bridge rows and columns, so they share one scan and shuffle.
    """
    gold = scope.gold
    links = gold.bridge_with(
        with_month_start(gold.cves).select("cve_id", "month_start")
    )
    bridge_counts = links.groupBy("cve_id").agg(
        *columns(bridge_rows="count(product_id)")
    )
    weighted_cves = (
        with_month_start(scope.mix)
        .join(bridge_counts, "cve_id", "left")
        .fillna(1, ["bridge_rows"])
    )
    monthly_totals = weighted_cves.groupBy("month_start").agg(
        *columns(
            cve_year="year(month_start)",
            month_num="month(month_start)",
            total_cves="count(*)",
            remote_cves="count_if(remotely_exploit)",
            **severity_count_exprs("{}_count", times="bridge_rows"),
            avg_cvss_score=mean_score_expr(times="bridge_rows"),
        )
    )
    affected_products = links.select("month_start", "product_id").distinct()
    distinct_counts = (
        affected_products.join(gold.catalog, "product_id", "left")
        .groupBy("month_start")
        .agg(
            *columns(
                affected_vendors_count="count(DISTINCT vendor_id)",
                affected_products_count="count(vendor_id)",
            )
        )
    )
    return monthly_totals.join(distinct_counts, "month_start", "left").fillna(
        0, distinct_counts.columns[1:]
    )


def weekly_heatmap(scope: Scope) -> DataFrame:
    """Aggregate the last two years of CVEs by week and assign each week a risk level.

    A week that spans a year boundary can produce two rows.
    """
    recent_cves = scope.recent_mix(HEATMAP_MONTHS).selectExpr(
        "*", "trunc(date(published_date), 'week') AS week_start"
    )
    weekly_totals = recent_cves.groupBy("week_start", "cve_year").agg(
        *columns(
            week_number="weekofyear(week_start)",
            total_cves="count(*)",
            **severity_count_exprs("{}_count"),
            avg_cvss_score=mean_score_expr(),
        )
    )
    return weekly_totals.selectExpr(
        "*", f"{case_when(WEEK_RISK_LEVELS, otherwise='Normal')} AS risk_level"
    )


def build_calendar(scope: Scope) -> DataFrame:
    """Build a daily calendar through `scope.today`, with daily and month-to-date scored row counts."""
    per_day = scope.mix.filter(_IN_CALENDAR).groupBy(
        *columns(calendar_date="date(published_date)")
    )
    daily_counts = _date_range(scope, "day", "calendar_date").join(
        per_day.agg(*columns(day_cves="sum(scored_rows)")), "calendar_date", "left"
    )
    sunday_start_week = (
        "(dayofyear(calendar_date) + dayofweek(trunc(calendar_date, 'year')) + 5) div 7"
    )
    return daily_counts.fillna(0).selectExpr(
        "calendar_date",
        *alias_expressions(
            calendar_year="year(calendar_date)",
            month_num="month(calendar_date)",
            month_name="date_format(calendar_date, 'MMMM')",
            quarter_name="concat('Q', quarter(calendar_date))",
            year_month="date_format(calendar_date, 'yyyy-MM')",
            week_num=f"int({sunday_start_week})",
        ),
        "day_cves",
        "sum(day_cves) OVER (PARTITION BY trunc(calendar_date, 'month') ORDER BY calendar_date) AS month_to_date_cves",
    )


def compute_yoy_growth(gold: Gold) -> DataFrame:
    """Compute year-over-year growth in CVE count, or 0 if the previous calendar year has no CVEs."""
    yearly_counts = gold.cves.groupBy("cve_year").agg(*columns(total_cves="count(*)"))
    previous_year_count = "sum(total_cves) OVER (ORDER BY cve_year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
    return yearly_counts.selectExpr(
        "*", f"coalesce({previous_year_count}, 0) AS previous_year_cves"
    ).selectExpr(
        "*",
        "coalesce(try_divide(total_cves - previous_year_cves, previous_year_cves), 0) AS growth",
    )


def compute_moving_average(scope: Scope) -> DataFrame:
    """Compute monthly CVE counts with the month-over-month change and three-month moving average.

    The unpartitioned window processes only one row per month.
    """
    per_month = with_month_start(scope.gold.cves).groupBy("month_start")
    monthly_counts = _date_range(scope, "month", "month_start").join(
        per_month.agg(*columns(total_cves="count(*)")), "month_start", "left"
    )
    return monthly_counts.fillna(0).selectExpr(
        "*",
        *alias_expressions(
            month_change="total_cves - lag(total_cves) OVER (ORDER BY month_start)",
            moving_avg_3m="avg(total_cves) OVER (ORDER BY month_start ROWS 2 PRECEDING)",
            in_last_12_months=f"month_start > {scope.months_ago(12)}",
        ),
    )


def estimate_distinct_counts(gold: Gold) -> DataFrame:
    """Estimate distinct linked CVEs, vendors and products per month, per year and overall.

    HyperLogLog sketches are built once per month, then merged for the yearly and overall estimates.
    """
    id_columns = dict(cves="cve_id", vendors="vendor_id", products="product_id")
    monthly_sketches = (
        gold.links(with_month_start(gold.cves))
        .groupBy("month_start")
        .agg(
            *columns(
                links="count(*)",
                **{
                    name: f"hll_sketch_agg({key}, {HLL_PRECISION_BITS})"
                    for name, key in id_columns.items()
                },
            )
        )
    )
    periods = "array(date_format(month_start, 'yyyy-MM'), date_format(month_start, 'yyyy'), 'all')"
    estimates = {
        f"approx_{name}": f"hll_sketch_estimate(hll_union_agg({name}))"
        for name in id_columns
    }
    return (
        monthly_sketches.selectExpr("*", f"explode({periods}) AS period")
        .groupBy("period")
        .agg(*columns(link_count="sum(links)", **estimates))
    )


def compute_score_percentiles(gold: Gold) -> DataFrame:
    """Compute exact score percentiles per year and CVSS version.

    A score has under 2,000 possible values, so a histogram is as small as a sketch and is exact.
    """
    scored_facts = gold.facts_with(gold.cves.select("cve_id", "cve_year")).filter(
        "cvss_score IS NOT NULL"
    )
    histogram = (
        scored_facts.groupBy("cve_year", "cvss_version", "cvss_score")
        .count()
        .selectExpr(
            "*",
            "sum(count) OVER (PARTITION BY cve_year, cvss_version ORDER BY cvss_score) AS reached",
            "sum(count) OVER (PARTITION BY cve_year, cvss_version) AS total",
        )
    )
    percentile_exprs = {
        f"p{pct}": f"min(cvss_score) FILTER (WHERE 100 * reached >= {pct} * total)"
        for pct in PERCENTILES
    }
    return histogram.groupBy("cve_year", "cvss_version").agg(
        *columns(
            fact_count="sum(count)",
            min_score="min(cvss_score)",
            **percentile_exprs,
            max_score="max(cvss_score)",
        )
    )


def with_month_start(cves: DataFrame) -> DataFrame:
    """Filter to CVEs published on or after `CALENDAR_START` and add a `month_start` column."""
    return cves.filter(_IN_CALENDAR).selectExpr(
        "*", "trunc(date(published_date), 'month') AS month_start"
    )


def _date_range(scope: Scope, interval_unit: str, column_name: str) -> DataFrame:
    end_date = literal(max(scope.today, CALENDAR_START))
    dates_expr = f"explode(sequence({literal(CALENDAR_START)}, {end_date}, INTERVAL 1 {interval_unit})) AS {column_name}"
    return scope.gold.cves.sparkSession.sql(f"SELECT {dates_expr}")
