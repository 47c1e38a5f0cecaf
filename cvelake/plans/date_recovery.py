"""Fallback parsing for dates that the cleaning step cannot parse."""

from pyspark.sql import DataFrame

from cvelake.functions.fuzzy_dates import parse_fuzzy_timestamp
from cvelake.functions.sql import case_when
from cvelake.functions.text import clean_id
from cvelake.operators.projection import evaluate_once, with_timestamps


def recover_dates(records: DataFrame) -> DataFrame:
    """Return one row per record and date field, with the parsed timestamp and the parsing `outcome`.

    The outcome is `known_spelling` (a known format), `recovered` (from free text), `missing` or `unrecoverable`.
    The more expensive fuzzy parsing only runs on text that matches no known format.
    """
    raw_dates_df = records.select(
        "record_id", "cve_id", "published_date", "last_modified"
    ).distinct()
    unpivoted_df = raw_dates_df.unpivot(
        ["record_id", "cve_id"],
        ["published_date", "last_modified"],
        "date_field",
        "date_text",
    )
    strict_parsed_df = with_timestamps(unpivoted_df, known_at="date_text")
    outcome_expr = case_when(
        {
            "known_spelling": "known_at IS NOT NULL",
            "recovered": "parsed_at IS NOT NULL",
            "missing": f"{clean_id('date_text')} IS NULL",
        },
        otherwise="unrecoverable",
    )
    recovered_df = evaluate_once(
        strict_parsed_df,
        parsed_at=f"coalesce(known_at, {parse_fuzzy_timestamp('date_text')})",
    )
    return recovered_df.selectExpr(
        *unpivoted_df.columns, "parsed_at", f"{outcome_expr} AS outcome"
    )
