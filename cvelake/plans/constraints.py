"""Validate externally built rows against the gold layer's constraints.

Each row is assigned the first `outcome` that applies:

- `required`, `length`, `version`, `range`, `metric_length`: a value violates a column constraint.
- `reference`: a foreign key references a row that isn't loaded, so rejections cascade.
- `repeated_id`, `repeated_key`: a row with a lower `row_id` passed the earlier checks and has the same id
  or natural key.
- `loaded`: the row passed all checks.

Nulls only violate `required`. Values are compared exactly and are never corrected.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from cvelake.functions.cvss import (
    FAMILIES,
    VECTOR_COMPONENTS_EXPR,
    get_version_family,
    is_in_family,
)
from cvelake.functions.sql import columns, case_when
from cvelake.functions.text import normalize_spaces
from cvelake.operators.projection import with_columns
from cvelake.operators.skew import KeySkew
from cvelake.operators.staging import stage_table
from cvelake.plans.audit import KEY_CONSTRAINTS, has_long_metric
from cvelake.schemas import (
    BRIDGE,
    DIM_CVE,
    DIM_PRODUCTS,
    DIM_SOURCE,
    DIM_VENDOR,
    FACTS,
    TableSpec,
)

LOADED = "loaded"
# A column has the same length limit in every table.
MAX_LENGTHS = {
    name: limit
    for *_, limits in KEY_CONSTRAINTS.values()
    for name, limit in limits.items()
}
MAX_LENGTHS["cvss_version"] = 10

# The tables that each table references. A foreign key has the same name as its parent's id column.
PARENT_TABLES = {
    DIM_CVE: (),
    DIM_SOURCE: (),
    DIM_VENDOR: (),
    DIM_PRODUCTS: (DIM_VENDOR,),
    FACTS: (DIM_CVE, DIM_SOURCE),
    BRIDGE: (DIM_CVE, DIM_PRODUCTS),
}


def judge(
    spec: TableSpec, rows: DataFrame, judged: Mapping[TableSpec, DataFrame]
) -> DataFrame:
    """Validate `rows` against the constraints of `spec`, returning `row_id`, the id column and `outcome`.

    `judged` must hold the validation results of the parent tables. The rows are scanned once, after which
    only their keys are shuffled.
    """
    unique_keys = KEY_CONSTRAINTS[spec][0]
    key_columns = dict.fromkeys(
        [
            *(name for key in unique_keys for name in key),
            *map(_get_id_column, PARENT_TABLES[spec]),
        ]
    )
    if spec is FACTS:
        rows = with_columns(
            rows, cvss_vector=normalize_spaces("cvss_vector")
        ).selectExpr("*", VECTOR_COMPONENTS_EXPR)
    results_df = staged_df = stage_table(
        rows.selectExpr(
            "row_id", *key_columns, f"{case_when(_value_rules(spec))} AS outcome"
        )
    )
    for parent in PARENT_TABLES[spec]:
        parent_ids_df = (
            judged[parent]
            .filter(f"outcome = '{LOADED}'")
            .selectExpr(_get_id_column(parent), "true AS passes")
        )
        results_df = _reject_failing_rows(
            KeySkew(staged_df, _get_id_column(parent), "row_id").join(
                results_df, parent_ids_df, "left"
            ),
            "reference",
        )
    for key, outcome in zip(unique_keys, ("repeated_id", "repeated_key")):
        results_df = _reject_failing_rows(
            _flag_first_per_key(
                results_df if results_df is staged_df else stage_table(results_df), key
            ),
            outcome,
        )
    return stage_table(
        results_df.select("row_id", _get_id_column(spec), "outcome").fillna(
            LOADED, "outcome"
        )
    )


def _get_id_column(spec: TableSpec) -> str:
    return next(iter(spec.required))


def _value_rules(spec: TableSpec) -> dict[str, str]:
    not_null_columns, cvss_rules = KEY_CONSTRAINTS[spec][1], {}
    if spec is FACTS:
        not_null_columns = [*not_null_columns, "cvss_version"]
        cvss_rules = dict(
            version=f"NOT {is_in_family('cvss_version', *FAMILIES)}",
            range="cvss_score NOT BETWEEN 0 AND 10",
            metric_length=has_long_metric(get_version_family("cvss_version")),
        )
    return dict(
        required=" OR ".join(f"{name} IS NULL" for name in not_null_columns),
        length=" OR ".join(
            f"length({name}) > {limit}"
            for name, limit in MAX_LENGTHS.items()
            if name in spec.required
        ),
        **cvss_rules,
    )


def _flag_first_per_key(results_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Flag the first valid row per key. Joining back on `row_id` avoids skew from heavily duplicated keys."""
    first_rows_df = (
        results_df.filter("outcome IS NULL")
        .groupBy(*key_columns)
        .agg(*columns(row_id="min(row_id)"))
    )
    return results_df.join(
        first_rows_df.selectExpr("row_id", "true AS passes"), "row_id", "left"
    )


def _reject_failing_rows(results_df: DataFrame, outcome: str) -> DataFrame:
    return with_columns(
        results_df, outcome=f"nvl(outcome, if(passes, NULL, '{outcome}'))"
    ).drop("passes")
