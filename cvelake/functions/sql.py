"""Helpers for building SQL expressions."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal(value: str | int | float | date | None) -> str:
    """Format `value` as a SQL literal. A datetime becomes a timestamp without time zone."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        return f"'{escaped}'"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    return repr(value)


def literals(values: Iterable) -> str:
    """Format `values` as comma-separated literals for `IN (...)` and `array(...)`."""
    return ", ".join(literal(value) for value in values)


def alias_expressions(**expressions: str) -> list[str]:
    """Build aliased expression strings for `selectExpr`."""
    return [f"{expression} AS {name}" for name, expression in expressions.items()]


def columns(**expressions: str) -> list[Column]:
    """Build aliased columns for `groupBy`, `agg` and `observe`."""
    return [F.expr(expression) for expression in alias_expressions(**expressions)]


def case_when(conditions: Mapping[str, str], otherwise: str | None = None) -> str:
    """Build a CASE expression that returns the first label whose condition is true."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}"
        for label, condition in conditions.items()
    )
    return f"CASE {branches} ELSE {literal(otherwise)} END"


def lookup(code: str, labels: Mapping[str, str], otherwise: str | None = None) -> str:
    """Map `code` to its label. Unknown and null codes map to `otherwise`."""
    branches = " ".join(
        f"WHEN {literal(key)} THEN {literal(label)}" for key, label in labels.items()
    )
    return f"CASE {code} {branches} ELSE {literal(otherwise)} END"


def let(name: str, value: str, body: str) -> str:
    """Bind `value` to `name` within `body`, so that `value` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"
