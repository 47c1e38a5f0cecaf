"""Finding the CVEs whose JSON contains a pattern, like `[{"version": "CVSS 3.1", "severity": "HIGH"}]`.

An object contains a pattern if it has each of its keys with a value that contains the pattern's. An array
does if each element of the pattern is contained in some element of its own, in any order. A scalar contains
an equal one of its type, and numbers compare as doubles. So the example asks for both values in one rating.

The index has a row per leaf of each value. A leaf's *shape* is its path without the positions in arrays,
which a pattern leaves open. A search reads only the rows with the shapes and values that it names.
"""

import json
from collections.abc import Iterator, Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame

from cvelake.functions.sql import columns, literal, literals, alias_expressions
from cvelake.plans.native_json import flatten_json
from cvelake.schemas import LIST_FIELDS

# Prefix for array indices. It can't collide with a key, since a JSON Pointer only allows 0 or 1 after a tilde.
_POSITION_MARKER = "~#"
_VALUE_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    float: "number",
    type(None): "null",
}
_ROUTE_SCHEMA = "struct<search_column string, pattern string, route array<struct<node int, members int>>>"


class JsonSearch(NamedTuple):
    """A `pattern`, given as a JSON string, to search for in one of silver's two JSON columns."""

    column: str
    pattern: str


def leaf_index(native: DataFrame) -> DataFrame:
    """Add `shape` to the `flatten_json` rows, sorted so that searches skip most files and common values span several."""
    leaves_df = flatten_json(native, _POSITION_MARKER).filter("value_type != 'invalid'")
    # Adding zero normalises -0.0 to 0.0, which Parquet filters would otherwise treat as different values.
    index_exprs = alias_expressions(
        shape=f"regexp_replace(path, '{_POSITION_MARKER}[0-9]+', '{_POSITION_MARKER}')",
        number_value="number_value + 0",
    )
    index_df = leaves_df.selectExpr("* EXCEPT (number_value)", *index_exprs)
    return index_df.orderBy("text_value", "number_value", "shape", "cve_id")


def containing(index_df: DataFrame, searches: Sequence[JsonSearch]) -> DataFrame:
    """Return one row of `json_column`, `pattern` and `cve_id` per search and matching CVE.

    Null and invalid JSON never match. `{}` matches every object and `[]` matches every array.

    Each leaf match has a `route`: the pattern nodes from the root to that leaf. Matches are rolled up one
    level at a time, and a container is kept only if all children of its pattern node matched. This takes
    one shuffle per level of the deepest pattern, regardless of the number of searches.
    """
    node_ids = count()
    predicates = []
    route_exprs = []
    max_depth = 0
    for column, pattern in dict.fromkeys(searches):
        if column not in LIST_FIELDS:
            raise ValueError(
                f"the JSON columns are {' and '.join(LIST_FIELDS)}, not {column!r}"
            )
        for predicate, route in _iter_pattern_leaves(
            json.loads(pattern, parse_int=float, parse_constant=_reject_json_constant),
            "",
            node_ids,
        ):
            node_structs = ", ".join(f"struct({literals(node)})" for node in route)
            predicates.append(f"(json_column = {literal(column)} AND {predicate})")
            route_exprs.append(
                f"if({predicates[-1]}, struct({literals((column, pattern))}, array({node_structs})), NULL)"
            )
            max_depth = max(max_depth, len(route))
    matched_routes_expr = f"array_compact(cast(array({', '.join(route_exprs)}) AS array<{_ROUTE_SCHEMA}>))"
    matches_df = index_df.filter(" OR ".join(predicates) or "false").selectExpr(
        "cve_id", "path", f"inline({matched_routes_expr})"
    )
    for level in range(max_depth, 1, -1):
        matches_df = _roll_up_matches(matches_df, level)
    return matches_df.selectExpr(
        "search_column AS json_column", "pattern", "cve_id"
    ).distinct()


def _iter_pattern_leaves(
    value: object, shape: str, node_ids: Iterator[int]
) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """Yield each pattern leaf's index predicate and its route from the root, as (node id, child count) pairs."""
    if isinstance(value, dict):
        children = [
            (key.replace("~", "~0").replace("/", "~1"), child)
            for key, child in value.items()
        ]
    else:
        children = (
            [(_POSITION_MARKER, child) for child in value]
            if isinstance(value, list)
            else []
        )
    node = next(node_ids), len(children)
    if not children:
        yield _containment_predicate(value, shape), [node]
    for segment, child in children:
        yield from (
            (predicate, [node, *route])
            for predicate, route in _iter_pattern_leaves(
                child, f"{shape}/{segment}", node_ids
            )
        )


def _containment_predicate(value: object, shape: str) -> str:
    """Build a predicate for index rows that match `value` at `shape`. Any descendant leaf implies a container's type."""
    value_type = _VALUE_TYPES[type(value)]
    matches_shape_and_type = f"shape = {literal(shape)} AND value_type = '{value_type}'"
    is_descendant, is_in_array = (
        f"startswith(shape, {literal(shape + suffix)})"
        for suffix in ("/", f"/{_POSITION_MARKER}")
    )
    match value_type:
        case "object":
            return (
                f"({matches_shape_and_type} OR {is_descendant} AND NOT {is_in_array})"
            )
        case "array":
            return f"({matches_shape_and_type} OR {is_in_array})"
        case "number":
            return f"{matches_shape_and_type} AND text_value IS NULL AND number_value = double('{value + 0}')"
        case "null":
            return f"{matches_shape_and_type} AND text_value IS NULL"
    return f"{matches_shape_and_type} AND text_value = {literal(value if value_type == 'string' else json.dumps(value))}"


def _roll_up_matches(matches_df: DataFrame, level: int) -> DataFrame:
    """Replace matches whose route has `level` nodes with their fully matched parents. Shorter routes pass through."""
    parents_df = matches_df.selectExpr(
        "search_column",
        "pattern",
        "cve_id",
        *alias_expressions(
            path=f"substring_index(path, '/', least(size(route), {level - 1}))",
            route=f"slice(route, 1, {level - 1})",
            member=f"get(route, {level - 1}).node",
        ),
    )
    child_counts_df = parents_df.groupBy(parents_df.columns[:-1]).agg(
        *columns(arrived="size(collect_set(member))")
    )
    return child_counts_df.filter("arrived IN (0, element_at(route, -1).members)").drop(
        "arrived"
    )


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} isn't JSON")
