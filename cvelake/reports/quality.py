"""Data quality reports for the silver layer: completeness and category prediction accuracy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cvelake.functions.json_text import is_non_empty_json
from cvelake.functions.numbers import percent
from cvelake.functions.sql import columns, literal, alias_expressions
from cvelake.operators.projection import with_global_aggregate

# Rows of the prediction report: (metric name, `prediction_stats` column, description).
REPORT_METRICS = (
    ("Total CVEs", "total_cves", "Rows in silver"),
    ("CVEs with Predictions", "predicted_count", "Rows that have a predicted category"),
    (
        "Prediction Rate (%)",
        "prediction_rate",
        "Share of all rows that have a prediction",
    ),
    ("Exact Matches", "matches", "Rows whose prediction equals their label"),
    ("Model Accuracy (%)", "accuracy", "Share of the predictions that equal the label"),
)


def stats_by_year(silver: DataFrame) -> DataFrame:
    """Count CVEs per year: in total, remotely exploitable, and with scores, products or a prediction."""
    return silver.groupBy(*columns(cve_year="year(published_date)")).agg(
        *columns(
            total_cves="count(*)",
            remotely_exploitable="count_if(remotely_exploit)",
            with_cvss=f"count_if({is_non_empty_json('cvss_scores')})",
            with_products=f"count_if({is_non_empty_json('affected_products')})",
            with_prediction="count(predicted_category)",
        )
    )


def stats_by_category(silver: DataFrame) -> DataFrame:
    return silver.groupBy("category").agg(
        *columns(
            total_cves="count(*)",
            first_cve_date="min(published_date)",
            last_cve_date="max(published_date)",
            remotely_exploitable="count_if(remotely_exploit)",
            with_prediction="count(predicted_category)",
        )
    )


def find_cves_missing_json(silver: DataFrame, json_column: str) -> DataFrame:
    """Return the CVEs whose `json_column` is not a non-empty JSON array or object."""
    return silver.filter(f"NOT {is_non_empty_json(json_column)}").selectExpr(
        "cve_id",
        "title",
        "published_date",
        "category",
        "predicted_category",
        "source_identifier",
    )


def confusion_matrix(silver: DataFrame) -> DataFrame:
    """Count CVEs per (label, prediction) pair, with each pair's percentage of all predictions."""
    predictions = silver.filter("predicted_category IS NOT NULL")
    pairs = predictions.groupBy(
        *columns(original_category="category"), "predicted_category"
    )
    return _with_percentage(pairs.agg(*columns(cve_count="count(*)")), predictions)


def get_top_predictions(silver: DataFrame, limit: int) -> DataFrame:
    """Return the most frequently predicted categories, with their percentage of all predictions."""
    predictions = silver.filter("predicted_category IS NOT NULL")
    category_stats = predictions.groupBy("predicted_category").agg(
        *columns(
            cve_count="count(*)",
            first_seen="min(published_date)",
            last_seen="max(published_date)",
        )
    )
    top_categories = _with_percentage(
        category_stats.orderBy(F.desc("cve_count"), "predicted_category").limit(limit),
        predictions,
    )
    return top_categories.selectExpr(
        "predicted_category", "cve_count", "percentage", "first_seen", "last_seen"
    )


def prediction_stats(silver: DataFrame) -> DataFrame:
    """Return prediction coverage and accuracy in one row. A prediction for an unlabelled CVE counts as incorrect."""
    prediction_count = "count(predicted_category)"
    match_count = "count_if(category = predicted_category)"
    return silver.selectExpr(
        *alias_expressions(
            total_cves="count(*)",
            predicted_count=prediction_count,
            unpredicted_count=f"count(*) - {prediction_count}",
            prediction_rate=percent(prediction_count, "count(*)"),
            matches=match_count,
            accuracy=percent(match_count, prediction_count),
        )
    )


def prediction_report(silver: DataFrame) -> DataFrame:
    """Unpivot `prediction_stats` into one row per entry in `REPORT_METRICS`."""
    row_exprs = (
        f"{literal(name)}, double({column}), {literal(description)}"
        for name, column, description in REPORT_METRICS
    )
    stack_expr = f"stack({len(REPORT_METRICS)}, {', '.join(row_exprs)}) AS (metric, metric_value, description)"
    return prediction_stats(silver).selectExpr(stack_expr)


def _with_percentage(counts: DataFrame, population: DataFrame) -> DataFrame:
    with_total = with_global_aggregate(counts, "total", "count(*)", over=population)
    return with_total.selectExpr(
        *counts.columns, f"{percent('cve_count', 'total')} AS percentage"
    )
