"""Silver layer: bronze rows with an id, two parseable dates and CVSS data."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cvelake.functions.fuzzy_dates import parse_fuzzy_timestamp
from cvelake.functions.json_text import (
    PRODUCT_FIELDS,
    SCORE_FIELDS,
    parse_entries,
    classify_json,
)
from cvelake.functions.numbers import percent
from cvelake.functions.sql import columns, case_when, let, literal, alias_expressions
from cvelake.functions.text import is_blank
from cvelake.operators.numbering import top_ranked
from cvelake.operators.projection import evaluate_once, with_columns, with_timestamps
from cvelake.plans.bronze import with_clean_ids
from cvelake.schemas import SILVER

UNLABELLED_CATEGORY = "undefined"

_DATE_SOURCE_COLUMNS = dict(published_at="published_date", modified_at="last_modified")

# Cleaning rules in evaluation order; a removed row is attributed to the first rule it matches.
REMOVAL_RULES = {
    "blank_ids": is_blank("cve_id"),
    "invalid_dates": "published_at IS NULL OR modified_at IS NULL",
    "without_cvss": "scores_kind = 'empty'",
}


def apply_quality_checks(
    bronze_df: DataFrame, recover_dates: bool = False, is_normalised: bool = False
) -> DataFrame:
    """Add the columns shared by profiling and cleaning: parsed dates, JSON classifications and `removed_by`.

    With `recover_dates`, text in an unknown date format is fuzzy-parsed; `recovered_dates` counts the successes.
    `is_normalised` indicates that the rows come directly from `normalise`, which has already validated their JSON.
    """
    parsed_df = with_timestamps(bronze_df, **_DATE_SOURCE_COLUMNS).selectExpr(
        "*", "0 AS recovered_dates"
    )
    if recover_dates:
        recovery_exprs = {
            f"found_{name}": f"nvl2({name}, NULL, {parse_fuzzy_timestamp(source_col)})"
            for name, source_col in _DATE_SOURCE_COLUMNS.items()
        }
        parsed_df = with_columns(
            evaluate_once(parsed_df, **recovery_exprs),
            **{
                name: f"coalesce({name}, found_{name})" for name in _DATE_SOURCE_COLUMNS
            },
            recovered_dates=" + ".join(
                f"int({name} IS NOT NULL)" for name in recovery_exprs
            ),
        )
    classified_df = evaluate_once(
        parsed_df, scores_kind=classify_json("cvss_scores", is_normalised)
    )
    return classified_df.selectExpr(
        "*",
        *alias_expressions(
            products_kind=classify_json("affected_products", is_normalised),
            removed_by=case_when(REMOVAL_RULES),
        ),
    )


def removal_count_exprs() -> dict[str, str]:
    """Return aggregate expressions that count the quality-checked rows removed by each rule."""
    return {rule: f"count_if(removed_by = '{rule}')" for rule in REMOVAL_RULES}


def build_silver_rows(checked_df: DataFrame, run_time: datetime) -> DataFrame:
    """Build new silver rows from the rows that passed all quality checks."""
    return SILVER.conform(
        with_columns(
            checked_df.filter("removed_by IS NULL"),
            category=f"coalesce(nullif(category, ''), '{UNLABELLED_CATEGORY}')",
            published_date="published_at",
            last_modified="modified_at",
            affected_products="if(products_kind = 'filled', affected_products, NULL)",
            cvss_scores="if(scores_kind = 'filled', cvss_scores, NULL)",
            created_at=literal(run_time),
            updated_at=literal(run_time),
        )
    )


def summarize_cleaning(records_df: DataFrame) -> DataFrame:
    """Count the raw records each rule would remove, deduplicating to the first record per id."""
    rule_flags_df = apply_quality_checks(with_clean_ids(records_df)).selectExpr(
        "cve_id",
        "record_id",
        *alias_expressions(
            **{rule: f"removed_by <=> '{rule}'" for rule in REMOVAL_RULES}
        ),
    )
    per_id_df = rule_flags_df.groupBy("cve_id").agg(
        *columns(
            copies="count(*)",
            **{rule: f"min_by({rule}, record_id)" for rule in REMOVAL_RULES},
        )
    )
    counts_df = per_id_df.selectExpr(
        *alias_expressions(
            initial_rows="coalesce(sum(copies), 0)",
            blank_ids="coalesce(sum(copies) FILTER (WHERE blank_ids), 0)",
            duplicate_rows="coalesce(sum(copies - 1) FILTER (WHERE NOT blank_ids), 0)",
            invalid_dates="count_if(invalid_dates)",
            without_cvss="count_if(without_cvss)",
            final_rows=f"count_if(NOT ({' OR '.join(REMOVAL_RULES)}))",
        )
    )
    return counts_df.selectExpr(
        "*", f"{percent('final_rows', 'initial_rows')} AS quality_pct"
    )


def detect_changes(stored_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Return the candidates that are new or more recent than their stored row, tagged with `merge_action`.

    Updated rows preserve their predicted category and creation time.
    """
    preserved_cols = ("predicted_category", "created_at")
    existing_df = stored_df.selectExpr(
        "cve_id", f"struct(last_modified, {', '.join(preserved_cols)}) AS old"
    )
    joined_df = candidates_df.join(existing_df, "cve_id", "left")
    return with_columns(
        joined_df.filter(
            "old.last_modified IS NULL OR last_modified > old.last_modified"
        ),
        **{name: f"if(old IS NULL, {name}, old.{name})" for name in preserved_cols},
        merge_action="if(old IS NULL, 'inserted', 'updated')",
    )


def union_unchanged_rows(changed_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Union the changed rows with the remaining stored rows, whose `merge_action` is set to `unchanged`."""
    unchanged_df = with_columns(
        stored_df.join(changed_df.select("cve_id"), "cve_id", "left_anti"),
        merge_action="'unchanged'",
    )
    return changed_df.unionByName(unchanged_df)


def with_typed_arrays(silver_df: DataFrame) -> DataFrame:
    """Parse the two JSON columns into arrays of structs, using null when there are no entries."""
    field_exprs = {name: f"entry.{name}" for name in SCORE_FIELDS}
    field_exprs["source_identifier"] = "coalesce(entry.source_identifier, entry.source)"
    scores_expr = _entry_array_expr("cvss_scores", [*SCORE_FIELDS, "source"])
    return with_columns(
        silver_df,
        affected_products=_entry_array_expr("affected_products", PRODUCT_FIELDS),
        cvss_scores=f"transform({scores_expr}, entry -> struct({', '.join(alias_expressions(**field_exprs))}))",
    )


def get_latest_published(silver_df: DataFrame, count: int) -> DataFrame:
    """Return the `count` most recently published rows with their `recency_rank`."""
    return top_ranked(
        silver_df,
        [F.desc_nulls_last("published_date"), "cve_id"],
        count,
        "recency_rank",
    )


def _entry_array_expr(json_col: str, fields: list[str] | tuple[str, ...]) -> str:
    return let(
        "found",
        f"array_compact({parse_entries(json_col, fields)})",
        "if(size(found) > 0, found, NULL)",
    )
