"""SQL expressions for trimming scraped text, handling null placeholders and parsing booleans."""

from collections.abc import Sequence
from functools import reduce

from cvelake.functions.sql import literal, literals

NO_BREAK_SPACE = "\u00a0"

# Every character with the Unicode White_Space property.
WHITESPACE_CHARS = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Strings that exporters write for missing values.
NULL_PLACEHOLDERS = ("nan", "None")

# Accepted lowercase values of the "remotely exploitable" flag.
TRUE_VALUES = (
    "true",
    "yes",
    "yes !",
    "y",
    "1",
    "remote",
    "remotely exploitable",
    "available",
)
FALSE_VALUES = (
    "false",
    "no",
    "n",
    "0",
    "local",
    "not remotely exploitable",
    "unavailable",
    "na",
    "n/a",
    "-",
    "",
)


def trim(text: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    return f"btrim({text}, {literal(WHITESPACE_CHARS)})"


def normalize_spaces(text: str) -> str:
    """Replace no-break spaces with regular spaces, then trim."""
    return trim(f"replace({text}, {literal(NO_BREAK_SPACE)}, ' ')")


def is_blank(text: str) -> str:
    return f"(coalesce({trim(text)}, '') = '')"


def normalize_name(name: str) -> str:
    """Normalize a vendor or product name for comparison."""
    return f"lower({normalize_spaces(name)})"


def clean_text(text: str) -> str:
    """Trim the text and convert placeholders to null. Empty strings are preserved."""
    return reduce(
        lambda acc, placeholder: f"nullif({acc}, '{placeholder}')",
        NULL_PLACEHOLDERS,
        trim(text),
    )


def clean_id(text: str) -> str:
    """Trim an ID, returning null if it is empty or a placeholder."""
    return (
        f"if({trim(text)} IN ('', {literals(NULL_PLACEHOLDERS)}), NULL, {trim(text)})"
    )


def parse_boolean(
    text: str,
    true_words: Sequence[str] = TRUE_VALUES,
    false_words: Sequence[str] = FALSE_VALUES,
) -> str:
    """Parse a boolean case-insensitively, returning null for unrecognized values."""
    normalized = f"lower({trim(text)})"
    return (
        f"CASE WHEN {normalized} IN ({literals(true_words)}) THEN true "
        f"WHEN {normalized} IN ({literals(false_words)}) THEN false END"
    )


def words(text: str, shortest: int = 1) -> str:
    """Tokenize the lowercased text into runs of a-z and 0-9 with a minimum length of `shortest`."""
    return f"regexp_extract_all(lower({text}), '[a-z0-9]{{{shortest},}}', 0)"
