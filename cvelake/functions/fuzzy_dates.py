"""Expressions for parsing timestamps from free text, such as `Updated Tue, 7th Sep 2024 at 21:15 +0200`.

The parser returns null rather than guessing. Day, month and year are all required, and every other
token must match the grammar. An unrecognized token could be a time or a time zone, so it yields null.
"""

from cvelake.functions.dates import MONTH_NAME_PATTERN, month_number
from cvelake.functions.sql import let, literal

# UTC offsets in minutes for unambiguous time zone abbreviations. BST, CST, IST and the like are ambiguous.
TIMEZONE_OFFSET_MINUTES = {
    "z": 0,
    "ut": 0,
    "utc": 0,
    "gmt": 0,
    "wet": 0,
    "west": 60,
    "cet": 60,
    "cest": 120,
    "eet": 120,
    "eest": 180,
    "est": -300,
    "edt": -240,
    "mst": -420,
    "mdt": -360,
    "pst": -480,
    "pdt": -420,
    "akst": -540,
    "akdt": -480,
    "hst": -600,
    "hkt": 480,
    "sgt": 480,
    "jst": 540,
    "kst": 540,
    "aest": 600,
    "aedt": 660,
    "nzst": 720,
    "nzdt": 780,
}

_YEAR = r"([1-9]\d{3})"
# A stricter pattern for formats with little context to identify a number as a year.
_PLAUSIBLE_YEAR = r"((?:19|20)\d\d)"
_DAY = r"(\d\d?)(?:st|nd|rd|th)?"
_MONTH = rf"(?<![a-z])({MONTH_NAME_PATTERN})"
_DATE_SEPARATOR = r"[ ,./-]{0,4}"

# Date patterns, each with the capture group indexes of its year, month and day.
# Numeric dates are parsed month first, falling back to day first only if that is invalid.
_DATE_FORMATS = (
    (rf"{_YEAR}[-/.](\d\d?)[-/.](\d\d?)", (1, 2, 3)),
    (rf"{_MONTH}{_DATE_SEPARATOR}{_DAY}(?!\d){_DATE_SEPARATOR}{_YEAR}", (3, 1, 2)),
    (
        rf"(?<!\d:){_DAY}{_DATE_SEPARATOR}(?:of )?{_MONTH}{_DATE_SEPARATOR}{_YEAR}",
        (3, 2, 1),
    ),
    (
        rf"{_PLAUSIBLE_YEAR}{_DATE_SEPARATOR}{_MONTH}{_DATE_SEPARATOR}{_DAY}+(?!:|{_DATE_SEPARATOR}\d{{4}})",
        (1, 2, 3),
    ),
    (rf"(\d\d?)[-/.](\d\d?)[-/.]{_YEAR}", (3, 1, 2)),
    (rf"(\d\d?)[-/.](\d\d?)[-/.]{_YEAR}", (3, 2, 1)),
    (rf"(?<!-){_PLAUSIBLE_YEAR}(\d\d)(\d\d)", (1, 2, 3)),
)
_ANY_DATE = rf"(?<!\d)(?:{'|'.join(dict.fromkeys(date_format for date_format, _ in _DATE_FORMATS))})(?!\d)"

# (pattern, replacement) pairs that normalize alternative time notations.
_NORMALIZATION_RULES = (
    (r"[\h\v@#]+", " "),
    (r"[\u2212\u2013](?=\d)", "-"),
    (r"\b(?:12(?::00)? )?noon\b", "12 pm"),
    (r"\b(?:12(?::00)? )?midnight\b", "12 am"),
    (r"(?<=\d{8}t)(\d\d)(\d\d)(\d\d)(?!\d)", "$1:$2:$3"),
    (r"(?<=\d{8}t)(\d\d)(\d\d)(?!\d)", "$1:$2"),
    (r"(?<![\d.:])(\d\d?)\.(\d\d ?[ap]\.?m\b)", "$1:$2"),
    (
        rf"{_MONTH} {_DAY} (\d\d?:[\d:]+(?: [a-z]{{1,4}}| [+-]\d{{4}})?) {_PLAUSIBLE_YEAR}",
        "$1 $2 $4 $3",
    ),
)

_MERIDIEM = r" ?([ap])\.?m\b\.?"
_TIMEZONE_NAME = rf"({'|'.join(TIMEZONE_OFFSET_MINUTES)})(?![a-z])"
_UTC_OFFSET = r"(?:(?:utc|gmt) ?|(?=[+-]\d\d))([+-])(1[0-4]|0?\d)(?::?([0-5]\d))?"
_TIME_PATTERN = (
    r"(?<![\d:])(\d\d?)(?=:\d\d| ?[ap]\.?m\b)(?::(\d\d)(?::(\d\d(?:\.\d{1,6})?)(?:(?<=\.\d{6})\d+)?)?)?+"
    rf"(?:{_MERIDIEM})?+(?:[ ,(]*(?:{_UTC_OFFSET}|{_TIMEZONE_NAME}))?+"
)

# Placeholders used below: `@` for the selected date, `#` for the adjacent time and `##` for a time with a zone.
_WEEKDAY = r"(?:mon|tues?|wed(?:nes)?|thu(?:rs?)?|fri|sat(?:ur)?|sun)(?:day)?\b"
_ADJACENT_TIME = (
    r"(?:(?<=@t|@[ ,(-]{1,3}|@[ ,]{1,2}(?:at|around) )"
    rf"|(?=[^@;]{{3,24}}?[ ,]+(?:on )?(?:{_WEEKDAY}[ ,.]+)?(?:the )?@)){_TIME_PATTERN}"
)

# Words that indicate a time of day or time zone, label an identifier, or start a clause.
_NUMBER_WORDS = "one|two|three|four|five|six|seven|eight|nine|ten|eleven|twelve|[a-z]+teen|twenty|thirty|forty|fifty"
_TIME_WORDS = (
    "half|quarter|past|o?clock|hours?|hrs?|uhr|heures?|horas?|pm|morning|forenoon|midday|lunch(?:time)?|afternoon"
    "|evening|(?:to|over)?night|dawn|dusk|sunrise|sunset|eod|local|time|(?:time)?zone|pacific|eastern"
)
_IDENTIFIER_LABELS = "advisory|bug|build|bulletin|case|id|issue|item|no|nr|number|patch|ref|release|rev|revision|ticket|version"
_CLAUSE_START_WORDS = "according|and|as|because|but|by|for|not|on|per|see|since|still|to|via|when|with|(?!united)[a-z]{3,}ed"

# Tokens that are safe to ignore because they are known not to express a time.
_SEPARATOR_CHAR = r"[^\p{L}\p{N}@#]"
_NON_TIME_WORD = rf"(?!(?:{_NUMBER_WORDS}|{_TIME_WORDS}|{_TIMEZONE_NAME}|[abci]st)(?!\p{{L}}))\p{{L}}++"
_IDENTIFIER = rf"(?:{_IDENTIFIER_LABELS})[ .:]*+\d[\d.-]*+|(?!at)\p{{L}}{{2,}}+-\d[\w-]*+|v\d[\d.]*+|\d{{7,}}+"
_QUANTITY = rf"(?<!\bat )(?:\d++|{_NUMBER_WORDS}) (?!{_WEEKDAY})(?=\p{{L}}{{3,}}s\b){_NON_TIME_WORD}"
_IGNORABLE_TEXT = (
    rf"(?:{_SEPARATOR_CHAR}|{_ANY_DATE}|{_IDENTIFIER}|{_QUANTITY}|{_NON_TIME_WORD})*+"
)

# Any word directly after a time could be its time zone, as could a short word or an area/city after a date.
_CLAUSE_START = rf"(?:{_CLAUSE_START_WORDS}|{_WEEKDAY})\b"
_AFTER_TIME_LOOKAHEAD = rf"(?={_SEPARATOR_CHAR}*+(?:$|{_CLAUSE_START})|[)\]]?[;.] (?:\p{{L}}++ ){{1,3}}{_CLAUSE_START})"
_AFTER_DATE_LOOKAHEAD = rf"(?!{_SEPARATOR_CHAR}*+(?!{_CLAUSE_START})(?:[a-z]{{1,4}}+(?! \p{{L}})\b|[a-z]++/[a-z]))"
_DATE_TIME_SEPARATOR = (
    rf"(?:{_SEPARATOR_CHAR}|{_WEEKDAY}|at\b|around\b|on\b|the\b|t\b)*+"
)
_DATE_TIME_PATTERN = rf"@{_DATE_TIME_SEPARATOR}##|##{_DATE_TIME_SEPARATOR}@|(?:@{_DATE_TIME_SEPARATOR}#|#{_DATE_TIME_SEPARATOR}@){_AFTER_TIME_LOOKAHEAD}|@{_AFTER_DATE_LOOKAHEAD}"
_FULL_TEXT_PATTERN = rf"^{_IGNORABLE_TEXT}(?:(?<=^|release |date/)time:? )?(?:{_DATE_TIME_PATTERN}){_IGNORABLE_TEXT}$"


def parse_fuzzy_timestamp(text: str) -> str:
    """Parse the first valid date in `text` as a UTC timestamp, using the adjacent time or defaulting to midnight."""
    normalized = f"lower({text})"
    for pattern, replacement in _NORMALIZATION_RULES:
        normalized = (
            f"regexp_replace({normalized}, {literal(pattern)}, '{replacement}')"
        )
    parsed_date = f"coalesce({', '.join(_parse_date_with_format('spelt', *date_format) for date_format in _DATE_FORMATS)})"
    candidates = f"transform(regexp_extract_all(plain, {literal(_ANY_DATE)}, 0), spelt -> struct(spelt, {parsed_date} AS day))"
    date_masked = (
        "overlay(plain, '@', instr(plain, chosen.spelt), length(chosen.spelt))"
    )
    time_placeholder = f"if(clock RLIKE {literal(f'[+-]|{_TIMEZONE_NAME}')}, '##', '#')"
    datetime_masked = f"if(clock = '', rest, overlay(rest, {time_placeholder}, instr(rest, clock), length(clock)))"
    matches_grammar = f"{datetime_masked} RLIKE {literal(_FULL_TEXT_PATTERN)}"
    timestamp = f"if({matches_grammar}, cast(chosen.day AS timestamp_ntz) + {_parse_time_interval('clock')}, NULL)"
    bound_timestamp = let(
        "rest",
        date_masked,
        let("clock", f"regexp_extract(rest, {literal(_ADJACENT_TIME)}, 0)", timestamp),
    )
    return let(
        "plain",
        normalized,
        let(
            "chosen",
            f"get(filter({candidates}, found -> found.day IS NOT NULL), 0)",
            bound_timestamp,
        ),
    )


def _parse_time_interval(time_text: str) -> str:
    """Parse a time as an interval from midnight UTC: zero if it is empty, and null if it is invalid."""
    hour, minute, second, meridiem, sign, offset_hours, offset_minutes, zone = (
        f"regexp_extract({time_text}, {literal(_TIME_PATTERN)}, {group})"
        for group in range(1, 9)
    )
    hours = f"""CASE {meridiem} WHEN '' THEN {_to_int_or_zero(hour)} WHEN 'p' THEN {_to_int_or_zero(hour)} % 12 + 12
        ELSE if({_to_int_or_zero(hour)} <= 12, {_to_int_or_zero(hour)} % 12, NULL) END"""
    seconds = f"cast('0' || {second} AS decimal(8,6))"
    zone_cases = " ".join(
        f"WHEN '{name}' THEN {minutes}"
        for name, minutes in TIMEZONE_OFFSET_MINUTES.items()
    )
    offset = f"if({sign} = '-', -1, 1) * (60 * {_to_int_or_zero(offset_hours)} + {_to_int_or_zero(offset_minutes)})"
    return f"""CASE WHEN {_to_int_or_zero(hour)} < 24 AND {_to_int_or_zero(minute)} < 60 AND {seconds} < 60
        THEN make_dt_interval(0, {hours}, {_to_int_or_zero(minute)} - CASE {zone} {zone_cases} ELSE {offset} END, {seconds}) END"""


def _parse_date_with_format(
    date_text: str, date_format: str, groups: tuple[int, int, int]
) -> str:
    pattern = literal(f"^{date_format}$")
    year, month, day = (
        f"regexp_extract({date_text}, {pattern}, {group})" for group in groups
    )
    month = f"if({month} RLIKE '^[0-9]', {month}, string({month_number(month)}))"
    return f"if({date_text} RLIKE {pattern}, try_cast(concat_ws('-', {year}, {month}, {day}) AS date), NULL)"


def _to_int_or_zero(digits: str) -> str:
    return f"int('0' || {digits})"
