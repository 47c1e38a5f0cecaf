"""Explode silver's valid product and score entries into one row each for the star schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cvelake.functions.cvss import (
    FAMILIES,
    VECTOR_COMPONENTS_EXPR,
    get_version_family,
    is_in_family,
    metric_name,
    extract_component_keys,
    extract_component_values,
)
from cvelake.functions.json_text import SCORE_FIELDS, parse_entries
from cvelake.functions.numbers import score
from cvelake.functions.sql import literal, alias_expressions
from cvelake.functions.text import NO_BREAK_SPACE, is_blank, normalize_spaces, trim
from cvelake.operators.sizing import repartition_if_needed

MAX_SOURCE_NAME_LENGTH = 100
UNKNOWN_SOURCE = "unknown"

IS_VALID_PRODUCT = f"NOT {is_blank('entry.vendor')} AND NOT {is_blank('entry.product')}"
IS_VALID_SCORE = (
    f"{is_in_family('entry.version', *FAMILIES)} AND NOT {is_blank('entry.vector')}"
)


def vendor_product_key(vendor_key: str, product_key: str) -> str:
    """Build a composite join key. The separator is a no-break space, which normalised names never contain."""
    return f"concat({vendor_key}, {literal(NO_BREAK_SPACE)}, {product_key})"


def product_entries(silver: DataFrame) -> DataFrame:
    """Return the entries that have both a vendor and a product, with normalised names and lower-case keys."""
    passthrough_columns = ("cve_id", "loaded_at", "published_date")
    valid_df = _explode_entries(
        silver, passthrough_columns, "affected_products", ["vendor", "product"]
    ).filter(IS_VALID_PRODUCT)
    return (
        valid_df.selectExpr(
            *passthrough_columns,
            "entry_position",
            *alias_expressions(
                vendor_name=normalize_spaces("entry.vendor"),
                product_name=normalize_spaces("entry.product"),
            ),
        )
        .selectExpr(
            "*",
            "lower(vendor_name) AS vendor_key",
            "lower(product_name) AS product_key",
        )
        .selectExpr(
            "*", f"{vendor_product_key('vendor_key', 'product_key')} AS pair_key"
        )
    )


def score_entries(silver: DataFrame) -> DataFrame:
    """Return the entries that have a known version and a vector, with typed scores and the source name."""
    source_expr = normalize_spaces(
        "if(entry.source_identifier != '', entry.source_identifier, entry.source)"
    )
    source_name_expr = trim(f"left({source_expr}, {MAX_SOURCE_NAME_LENGTH})")
    valid_df = _explode_entries(
        silver, ["cve_id"], "cvss_scores", [*SCORE_FIELDS, "source"]
    ).filter(IS_VALID_SCORE)
    return valid_df.selectExpr(
        "cve_id",
        "entry_position",
        *alias_expressions(
            family=get_version_family("entry.version"),
            source_name=f"coalesce(nullif({source_name_expr}, ''), '{UNKNOWN_SOURCE}')",
            cvss_version="entry.version",
            score_text="entry.score",
            cvss_score=score("entry.score"),
            cvss_severity="entry.severity",
            cvss_vector=normalize_spaces("entry.vector"),
            cvss_exploitability_score=score("entry.exploitability_score"),
            cvss_impact_score=score("entry.impact_score"),
        ),
    )


def valid_scores(*fields: str) -> str:
    """Build an array expression of a row's valid score entries, for measures that don't need them exploded."""
    return f"filter({parse_entries('cvss_scores', ['version', 'vector', *fields])}, entry -> {IS_VALID_SCORE})"


def vector_metrics(scores: DataFrame) -> DataFrame:
    """Return one row per score entry and metric, including optional metric groups. Requires no shuffle."""
    reversed_components_df = scores.selectExpr(
        "cve_id", "entry_position", "family", VECTOR_COMPONENTS_EXPR
    ).selectExpr(
        "*",
        *alias_expressions(
            keys=f"reverse({extract_component_keys('family')})",
            texts=f"reverse({extract_component_values()})",
        ),
    )
    metrics_df = reversed_components_df.selectExpr(
        "*", "explode(array_distinct(keys)) AS key"
    ).selectExpr(
        "cve_id",
        "entry_position",
        *alias_expressions(
            metric_name=metric_name("family", "key"),
            metric_value="element_at(texts, int(array_position(keys, key)))",
        ),
    )
    return metrics_df.filter("metric_name IS NOT NULL")


def _explode_entries(
    silver: DataFrame,
    passthrough_columns: Sequence[str],
    column: str,
    fields: Sequence[str],
) -> DataFrame:
    exploded_df = repartition_if_needed(silver, "cve_id").selectExpr(
        *passthrough_columns,
        f"posexplode({parse_entries(column, fields)}) AS (index, entry)",
    )
    return exploded_df.selectExpr(
        *passthrough_columns, "index + 1 AS entry_position", "entry"
    )
