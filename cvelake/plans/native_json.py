"""Parse and query silver's JSON columns as `VARIANT` values, which preserve all keys, nesting and value types.

Paths within a value are JSON Pointers (RFC 6901): `/0/vendor` is the key `vendor` of the first
element, the empty pointer is the whole value, and `~0` and `~1` escape `~` and `/` in a key.
"""

import re
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cvelake.functions.json_text import is_valid_json
from cvelake.functions.sql import literal, lookup, alias_expressions
from cvelake.operators.projection import evaluate_once, with_columns
from cvelake.operators.staging import stage
from cvelake.schemas import LIST_FIELDS

# Without this setting, Spark rejects objects with duplicate keys.
ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Maps Spark type names to JSON types. All other Spark types are numeric.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY": "array",
    "OBJECT": "object",
}
# Enough to flatten an array of flat objects in one pass.
_LEVELS_PER_PASS = 3


def with_native_json(silver: DataFrame) -> DataFrame:
    """Parse both JSON columns as `VARIANT`. Must run with `ALLOW_DUPLICATE_KEYS_CONF` set.

    Text that isn't strict JSON, or exceeds Spark's size or depth limits, becomes null and is
    preserved in `invalid_<column>`. A JSON null remains a variant value rather than a SQL NULL.
    """
    parse_exprs = {
        f"_{name}": f"if({is_valid_json(name)}, try_parse_json({name}), NULL)"
        for name in LIST_FIELDS
    }
    return with_columns(
        evaluate_once(silver, **parse_exprs),
        **{name: f"_{name}" for name in LIST_FIELDS},
        **{f"invalid_{name}": f"nvl2(_{name}, NULL, {name})" for name in LIST_FIELDS},
    ).drop(*parse_exprs)


def extract_at_pointer(variant_df: DataFrame, column: str, pointer: str) -> DataFrame:
    """Return `cve_id` and the `value` (scalar or subtree) at `pointer` in `column`, omitting CVEs without one."""
    root, *segments = pointer.split("/")
    if root:
        raise ValueError(
            f"a JSON Pointer is empty or starts with a slash, unlike {pointer!r}"
        )
    values_df = variant_df.selectExpr("cve_id", f"{column} AS value")
    for segment in segments:
        key = literal(segment.replace("~1", "/").replace("~0", "~"))
        lookup_exprs = [
            f"try_element_at(try_cast(value AS map<string, variant>), {key})"
        ]
        if re.fullmatch("0|[1-9][0-9]{0,8}", segment):
            lookup_exprs.insert(0, f"try_variant_get(value, '$[{segment}]')")
        values_df = values_df.selectExpr(
            "cve_id", f"coalesce({', '.join(lookup_exprs)}) AS value"
        )
    return evaluate_once(values_df, value="value").filter("value IS NOT NULL")


def flatten_json(variant_df: DataFrame, position_marker: str = "") -> DataFrame:
    """Flatten both columns to one row per scalar, JSON null and empty container at any depth, without a shuffle.

    Each row has `cve_id`, `json_column`, `path`, `value_type`, and `text_value` or `number_value` where
    applicable. Invalid JSON produces one row of type `invalid`, and a null column produces no rows.
    Array indices in a path are prefixed with `position_marker` to distinguish them from numeric keys.
    """
    stack_args = ", ".join(f"'{name}', {name}, invalid_{name}" for name in LIST_FIELDS)
    stack_expr = (
        f"stack({len(LIST_FIELDS)}, {stack_args}) AS (json_column, node, invalid)"
    )
    roots_df = variant_df.selectExpr("cve_id", stack_expr, "'' AS path")
    key_columns = ("cve_id", "json_column", "path")
    result_dfs = [
        roots_df.filter("invalid IS NOT NULL").selectExpr(
            *key_columns, "'invalid'", "invalid", "double(NULL)"
        )
    ]
    nodes_df = roots_df.filter("node IS NOT NULL").drop("invalid")
    type_expr = lookup(
        "substring_index(schema_of_variant(node), '<', 1)",
        _JSON_TYPES,
        otherwise="number",
    )
    value_exprs = alias_expressions(
        text_value="if(value_type IN ('string', 'boolean'), string(node), NULL)",
        number_value="if(value_type = 'number', double(node), NULL)",
    )
    while True:
        for _ in range(_LEVELS_PER_PASS):
            nodes_df = _explode_children(nodes_df, position_marker)
        leaves_df = nodes_df.filter("is_leaf").selectExpr(
            *key_columns, "node", f"{type_expr} AS value_type"
        )
        result_dfs.insert(
            0, leaves_df.selectExpr(*key_columns, "value_type", *value_exprs)
        )
        nodes_df = stage(nodes_df.filter("NOT is_leaf"))
        if nodes_df.isEmpty():
            return reduce(DataFrame.union, result_dfs)


def _explode_children(nodes_df: DataFrame, position_marker: str) -> DataFrame:
    """Explode each container into its children. Nodes without children are kept and flagged with `is_leaf`."""
    children_df = nodes_df.lateralJoin(
        nodes_df.sparkSession.tvf.variant_explode_outer(F.col("node").outer())
    )
    segment_expr = f"nvl(replace(replace(key, '~', '~0'), '/', '~1'), {literal(position_marker)} || string(pos))"
    child_exprs = alias_expressions(
        path=f"nvl(path || '/' || {segment_expr}, path)",
        node="nvl2(pos, value, node)",
        is_leaf="pos IS NULL",
    )
    return children_df.selectExpr("cve_id", "json_column", *child_exprs)
