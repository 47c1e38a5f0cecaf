"""The two known spellings of a date: `Sept. 7, 2024, 9:15 p.m.` and ISO 8601."""

from cvelake.functions.sql import literal, literals
from cvelake.functions.text import trim

MONTHS = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)
MONTH_NAME_PATTERN = "|".join([*MONTHS, "sept", *(month[:3] for month in MONTHS)])

_YEAR = r"(?!0000)\d{4}"
_TIME_PATTERN = r"(0?[1-9]|1[0-2])(?::([0-5]\d))? (?:a|(p))\.?m\.?|(noon)|midnight"
_SITE_DATE_PATTERN = (
    rf"({MONTH_NAME_PATTERN})\.? (\d\d?), ({_YEAR})(?:, (?:{_TIME_PATTERN}))?"
)
_ISO_DATE_PATTERN = rf"({_YEAR}-\d\d-\d\d)(?:[t ](\d\d:\d\d:[0-5]\d(?:\.\d+)?))?"

# The last alternative matches any other text and leaves every capture group empty.
_DATE_OR_FALLBACK_PATTERN = rf"(?is)^(?:{_SITE_DATE_PATTERN}|{_ISO_DATE_PATTERN}|.*)\z"
_PARTS_REPLACEMENT = "$1,$2,$3,0$4,0$5,$6$7,$8 $9"


def month_number(name: str) -> str:
    """Map an English month name to 1-12 by its first three letters, or to 0 if it is not recognized."""
    abbreviations = literals(month[:3] for month in MONTHS)
    return f"int(array_position(array({abbreviations}), lower(left({name}, 3))))"


def nullify_site_format(text: str) -> str:
    """Replace dates in the site's format, detected by its comma, with null."""
    return f"if(contains({text}, ','), NULL, {text})"


def extract_date_parts(text: str) -> str:
    """Split a date string into the array that `timestamp_from_parts` expects, using a single regex match."""
    return f"split(regexp_replace({trim(text)}, {literal(_DATE_OR_FALLBACK_PATTERN)}, '{_PARTS_REPLACEMENT}'), ',')"


def timestamp_from_parts(parts: str) -> str:
    """Build a `timestamp_ntz` from date parts, or null for unrecognized formats and invalid dates."""
    month, day, year, hour, minute, pm_marker, iso = (
        f"{parts}[{index}]" for index in range(7)
    )
    hour_of_day = f"int({hour}) % 12 + if({pm_marker} = '', 0, 12)"
    return f"""CASE
        WHEN {month} != '' THEN try_make_timestamp_ntz(
            int({year}), {month_number(month)}, int({day}), {hour_of_day}, int({minute}), 0)
        WHEN {iso} != ' ' THEN try_cast({iso} AS timestamp_ntz) END"""


def period_start(timestamp: str, hours: int) -> str:
    """Truncate `timestamp` to the start of its `hours`-hour window, with windows aligned to midnight."""
    midnight = f"cast(date({timestamp}) AS timestamp_ntz)"
    return f"timestampadd(HOUR, hour({timestamp}) div {hours} * {hours}, {midnight})"
