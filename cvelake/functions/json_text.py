"""Expressions for parsing the irregular JSON in the `affected_products` and `cvss_scores` columns.

The *entries* of such a column are the objects in its array, or a single non-empty object.
Spark's JSON parsers stop after the first value and ignore trailing content, so the text is validated
by wrapping it in both an object and an array, each of which must close correctly. Trailing content
that could extend or close one wrapper is a syntax error in the other, so only a single valid value
passes both checks. The common case, an array of flat objects with string values, takes a fast path:
it is validated by one regex and needs no wrapper.
"""

from collections.abc import Sequence

from cvelake.functions.sql import case_when, literal, alias_expressions

PRODUCT_FIELDS = ("id", "vendor", "product")
SCORE_FIELDS = (
    "score",
    "version",
    "severity",
    "vector",
    "exploitability_score",
    "impact_score",
    "source_identifier",
)

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_ARRAY_START = literal(r"^\s*\[")
_NON_EMPTY_OBJECT = literal(r'^\s*\{\s*"')
_NON_EMPTY_CONTAINER = literal(r"^\s*[\[{]\s*+[^\]}]")
_NULL_OR_EMPTY = literal(r"^\s*(?:null|\[\s*\]|\{\s*\})")

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_MEMBER = literal(r'"\s*+:\s*+[-\d]')
_NEXT_NUMBER = literal(rf'\G((?:[^"\d-]++|{_STRING})*+)([-\d][\d.eE+-]*+)')
_JSON_TOKEN = literal(rf'{_STRING}(?:\s*+:\s*+)?|[\[\]{{}}]|[^"\[\]{{}}]++')

_OPTIONAL_WHITESPACE = r"[ \t\r\n]*+"
_UNESCAPED = r'[^"\\\x00-\x1f]*+'
_VALID_STRING = rf'"{_UNESCAPED}(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{{4}}){_UNESCAPED})*+"'
_STRING_MEMBER = rf'{_OPTIONAL_WHITESPACE}"\w{{1,99}}+":{_OPTIONAL_WHITESPACE}(?:{_VALID_STRING}|null){_OPTIONAL_WHITESPACE}'
_FLAT_OBJECT = rf"{_OPTIONAL_WHITESPACE}\{{{_STRING_MEMBER}(?:,{_STRING_MEMBER})*+\}}{_OPTIONAL_WHITESPACE}"
_FLAT_ARRAY = literal(rf"^\[(?:{_FLAT_OBJECT}(?:,{_FLAT_OBJECT})*+)?+\]\z")


def is_valid_json(text: str) -> str:
    return f"if({text} RLIKE {_FLAT_ARRAY}, true, {_parses_in_array(text)} AND {_parses_in_object(text)})"


def classify_json(text: str, is_checked: bool = False) -> str:
    """Return `empty` for null, invalid JSON, `null`, `[]` and `{}`; otherwise `filled` or `scalar`.

    If `is_checked` is set, validation is skipped and the text must already be null or valid JSON.
    """
    is_invalid = f"{text} IS NULL" if is_checked else f"NOT {is_valid_json(text)}"
    is_empty = f"{text} RLIKE {_NULL_OR_EMPTY} OR {is_invalid}"
    return case_when(
        {"empty": is_empty, "filled": f"{text} RLIKE {_NON_EMPTY_CONTAINER}"},
        otherwise="scalar",
    )


def is_non_empty_json(text: str) -> str:
    """Check for a valid, non-empty array or object, regardless of its contents."""
    return f"({text} RLIKE {_NON_EMPTY_CONTAINER} AND {is_valid_json(text)})"


def valid_json_or_empty_array(text: str) -> str:
    """Replace invalid JSON with `[]`, preserving nulls."""
    return f"if({text} IS NULL OR {is_valid_json(text)}, {text}, '[]')"


def parse_array_entries(text: str, fields: Sequence[str]) -> str:
    """Parse a JSON array into structs of string fields, with null for non-object elements.

    Numbers keep their original formatting. Parsing with a struct schema fails on arrays that contain
    non-objects, so only those arrays are split first and parsed element by element.
    """
    # With string contents blanked out, an element starts with a brace only if it is an object.
    elements, masked_elements = (
        f"from_json({json_expr}, 'array<string>')"
        for json_expr in (
            _quote_numbers(text),
            f"""regexp_replace({text}, {literal(_STRING)}, '""')""",
        )
    )
    parsed_element = f"if(startswith(shape, '{{'), from_json(element, '{_struct_type(fields)}'), NULL)"
    mixed_array = f"if({_parses_in_object(text)}, zip_with({elements}, {masked_elements}, (element, shape) -> {parsed_element}), NULL)"
    typed_array = _parse_json(text, f"array<{_struct_type(fields)}>")
    return f"""(CASE
        WHEN {text} RLIKE {_FLAT_ARRAY} THEN from_json({text}, 'array<{_struct_type(fields)}>')
        WHEN {text} RLIKE {_ARRAY_START} AND {_parses_in_array(text)} THEN coalesce({typed_array}, {mixed_array}) END)"""


def parse_entries(text: str, fields: Sequence[str]) -> str:
    """Like `parse_array_entries`, but treat a single non-empty object as a one-element array."""
    singleton_array = f"array({_parse_json(text, _struct_type(fields))})"
    return f"if({text} RLIKE {_NON_EMPTY_OBJECT} AND {is_valid_json(text)}, {singleton_array}, {parse_array_entries(text, fields)})"


def count_entries(text: str) -> str:
    return f"coalesce(array_size(array_compact({parse_entries(text, ['id'])})), 0)"


def rename_entry_key(text: str, old_key: str, new_key: str) -> str:
    """Rename `old_key` to `new_key` in each array object that lacks `new_key`. `text` must be valid JSON."""
    is_old_key, is_new_key = (
        f"(s.depth = 2 AND piece RLIKE {literal(rf'^"{key}"\s*:')})"
        for key in (old_key, new_key)
    )
    depth = "s.depth + int(piece IN ('[', '{')) - int(piece IN (']', '}'))"

    def build_state(
        depth: str,
        output: str,
        original: str = "''",
        renamed: str = "''",
        has_new_key: str = "false",
    ) -> str:
        return f"struct({', '.join(alias_expressions(depth=depth, done=output, kept=original, renamed=renamed, has_new=has_new_key))})"

    # Buffer both the original and the renamed text of the current element until it closes.
    renamed = f"""s.renamed || if({is_old_key}, '"{new_key}":', piece)"""
    inside_state = build_state(
        depth, "s.done", "s.kept || piece", renamed, f"s.has_new OR {is_new_key}"
    )
    outside_state = build_state(
        depth, "s.done || if(s.has_new, s.kept, s.renamed) || piece"
    )
    merge_fn = f"(s, piece) -> if({depth} > 1, {inside_state}, {outside_state})"
    rewritten = f"aggregate(regexp_extract_all({text}, {_JSON_TOKEN}, 0), {build_state('0', "''")}, {merge_fn}).done"
    return f"""if(contains({text}, '"{old_key}"') AND {text} RLIKE {_ARRAY_START}, {rewritten}, {text})"""


def _struct_type(fields: Sequence[str]) -> str:
    return f"struct<{','.join(f'{field}:string' for field in fields)}>"


def _parses_in_object(text: str) -> str:
    wrapped = f"""concat('{{"$value":', {text}, ',"$closed":true}}')"""
    return f"from_json({wrapped}, '`$closed` boolean', {_STRICT_JSON_OPTIONS}).`$closed` IS TRUE"


def _parses_in_array(text: str) -> str:
    return _parses_in_object(f"concat('[', {text}, ']')")


def _quote_numbers(text: str) -> str:
    """Quote numbers to preserve their formatting; Spark would otherwise reserialize `7.50` as `7.5`."""
    return f"""if({text} RLIKE {_NUMBER_MEMBER}, regexp_replace({text}, {_NEXT_NUMBER}, '$1"$2"'), {text})"""


def _parse_json(text: str, data_type: str) -> str:
    """Parse `text` as `data_type`, or return null if it is invalid inside a wrapper object or has another type."""
    wrapped = f"""concat('[{{"$value":', {_quote_numbers(text)}, '}}]')"""
    return f"get(from_json({wrapped}, 'array<struct<`$value`:{data_type}>>', {_STRICT_JSON_OPTIONS}), 0).`$value`"
