"""Tests for the SQL expression builders, using synthetic and deliberately malformed input."""

import json
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cvelake.functions import cvss, json_text, numbers, text
from cvelake.functions.fuzzy_dates import parse_fuzzy_timestamp
from cvelake.functions.markup import decode_obfuscated_email
from cvelake.functions.sql import literal
from cvelake.operators.projection import with_timestamps
from tests.odd_tables import obfuscate_email
from tests.tables import evaluate_expression, create_text_df

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)

json_values = st.recursive(
    st.sampled_from([None, True, False, 9.0, 7.25])
    | st.integers(-99, 99)
    | st.text('a{["\\: 1.0', max_size=6),
    lambda children: st.lists(children, max_size=4)
    | st.dictionaries(st.sampled_from(["id", "old", "new"]), children),
    max_leaves=8,
)


def check(spark, expression, cases):
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, list(cases)))) == cases
    )


def parse_dates(spark, texts):
    return [
        row.parsed
        for row in with_timestamps(
            create_text_df(spark, texts), parsed="text"
        ).collect()
    ]


def test_literal_escapes_quotes_backslashes_and_variables(spark):
    special_text = "it's \\d \\' ${spark.app.name} \\% \n\u00a0"
    assert evaluate_expression(spark, literal(special_text), [""]) == [special_text]


def test_trim_handles_unicode_whitespace(spark):
    check(
        spark,
        text.trim("text"),
        {"\u2003\n a\u00a0b\u00a0\t": "a\u00a0b", "\u200bx": "\u200bx", None: None},
    )
    check(
        spark, text.normalize_spaces("text"), {" a\u00a0b\u00a0": "a b", "\u00a0": ""}
    )


def test_placeholders_become_null(spark):
    check(
        spark,
        text.clean_text("text"),
        {" nan ": None, "None": None, "NaN": "NaN", " ": "", None: None},
    )
    check(spark, text.clean_id("text"), {" ": None, " None": None, " CVE-1 ": "CVE-1"})


def test_parse_boolean_variants(spark):
    check(
        spark,
        text.parse_boolean("text"),
        {
            "Yes !": True,
            " TRUE ": True,
            "": False,
            "N/A": False,
            "maybe": None,
            None: None,
        },
    )
    check(
        spark,
        text.parse_boolean("text", true_words=["oui"]),
        {"Yes !": None, "Oui": True},
    )


def test_scores_round_half_away_from_zero(spark):
    valid = {
        "7.55": "7.6",
        " -0.05 ": "-0.1",
        "10": "10.0",
        "+3.": "3.0",
        ".5": "0.5",
        "99.94": "99.9",
    }
    invalid = dict.fromkeys(
        ["99.95", "1e1", "7,5", "N/A", "", ".", "٣", "9" * 50, None]
    )
    check(
        spark,
        numbers.score("text"),
        {raw: Decimal(value) for raw, value in valid.items()} | invalid,
    )


def test_ratio_rounds_half_up(spark):
    assert evaluate_expression(
        spark, numbers.ratio("201", "bigint(text)"), ["200", "0"]
    ) == [1.01, None]


def test_parses_supported_date_formats(spark):
    cases = {
        "Oct. 17, 2025, 11:15 p.m.": datetime(2025, 10, 17, 23, 15),
        " sept 7, 2025, 9 PM\u00a0": datetime(2025, 9, 7, 21),
        "March 7, 2025, 12:05 a.m.": datetime(2025, 3, 7, 0, 5),
        "May 1, 2020, noon": datetime(2020, 5, 1, 12),
        "May 1, 2020, midnight": datetime(2020, 5, 1),
        "Feb. 29, 2024": datetime(2024, 2, 29),
        "2025-10-17T23:15:00.250": datetime(2025, 10, 17, 23, 15, 0, 250000),
        "2025-10-17": datetime(2025, 10, 17),
    }
    assert parse_dates(spark, list(cases)) == list(cases.values())


def test_unsupported_formats_and_invalid_dates_return_null(spark):
    texts = [
        None,
        "",
        "soon",
        "Feb. 29, 2023",
        "Octo 1, 2020",
        "May 1, 20",
        "May 1, 2020, 0 a.m.",
        "May 1, 2020, 9:60 p.m.",
        "May 1, 2020, 21:15",
        "2020-1-1",
        "2020-01-01T10:00",
        "2020-01-01T10:00:00Z",
        "2020-01-01 10:00:60",
        "0000-01-01",
        "2020-01-01\nx",
        "a,b,c,d,e,f,g,h",
        "May  1, 2020",
        "May 1,2020",
        "May 1, 2020, 9:15pm",
    ]
    assert parse_dates(spark, texts) == [None] * len(texts)


def test_timestamp_in_session_timezone_dst_gap_is_preserved(spark, settings):
    settings({"spark.sql.session.timeZone": "America/New_York"})
    assert parse_dates(spark, ["March 10, 2024, 2:30 a.m."]) == [
        datetime(2024, 3, 10, 2, 30)
    ]


@few_examples
@given(
    st.lists(
        st.datetimes(datetime(1999, 1, 1), datetime(2100, 1, 1)),
        min_size=20,
        max_size=40,
    )
)
def test_formatted_timestamps_round_trip(spark, timestamps):
    truncated = [ts.replace(second=0, microsecond=0) for ts in timestamps]
    texts = [f"{ts:%B %d, %Y, %I:%M %p}" for ts in truncated] + [
        ts.isoformat() for ts in timestamps
    ]
    assert parse_dates(spark, texts) == truncated + timestamps


def test_fuzzy_timestamp_extracts_dates_from_free_text(spark):
    expected_ts = datetime(2024, 9, 7, 21, 15)
    cases = {
        "updated sat, 7th sep 2024 at 23:15 +0200": expected_ts,
        "published on september 7 2024 9:15pm": expected_ts,
        "2024/09/07 21:15": expected_ts,
        "2024-09-07t21:15:00z": expected_ts,
        "2024-09-07t16:15:00.5-05:00": expected_ts.replace(microsecond=500000),
        "sat sep  7 21:15:00 utc 2024": expected_ts,
        "21:15, 07-sep-2024": expected_ts,
        "the 7th of september, 2024, around noon": datetime(2024, 9, 7, 12),
        "2024 sep 7": datetime(2024, 9, 7),
        "9/7/2024": datetime(2024, 9, 7),
        "17.10.2025": datetime(2025, 10, 17),
        "20240907": datetime(2024, 9, 7),
    } | dict.fromkeys(
        [
            "pending",
            "may 2020",
            "sept 7",
            "feb. 30, 2024",
            "cve-2024-20240907",
            "7 sep 2024 25:00",
            None,
        ]
    )
    check(spark, parse_fuzzy_timestamp("text"), cases)


def test_fuzzy_timestamp_parses_timezones_and_time_formats_and_uses_first_valid_date(
    spark,
):
    equivalent_texts = [
        "Sat, 07 Sep 2024 17:15:00 EDT",
        "7 Sep 2024 23:15 UTC+2",
        "8 Sep 2024 2:45 GMT+5:30",
        "20240907T211500Z",
        "Sep 7 2024 9.15 pm",
        "[20240908T0615+09:00]",
        "Disclosed 9/7/2024 1.15 p.m. UTC-8.",
        "7 Sep 2024, 23:15 (CEST)",
        "9:15pm on Saturday, the 7th of September 2024",
        "2024-13-45, corrected 2024-09-07 at\u00a021:15",
        "first seen 7 Sep 2024 21:15, still open",
        "Sept. 7th, 2024 9:15 PM Z; fix planned for 3 March 2026",
        "Advisory 4471902836 of 2024.9.7 21:15 (per the maker)",
        "Sat Sep 7 23:15:00 +0200 2024",
    ]
    cases = dict.fromkeys(equivalent_texts, datetime(2024, 9, 7, 21, 15))
    check(
        spark,
        parse_fuzzy_timestamp("text"),
        cases | {"9/7/2024; fix planned for 2026-03-03": datetime(2024, 9, 7)},
    )


def test_fuzzy_timestamp_returns_null_for_unrecognized_time_or_timezone(spark):
    times = [
        "21:15 BST",
        "9:15 pm IST",
        "21:15 (CST)",
        "21:15 MSK",
        "21:15 Europe/Berlin",
        "21:15 local time",
        "21:15 +2500",
        "21:15 EST+2",
        "21:15 UTC+15",
        "21.15",
        "21h15",
        "at 2115",
        "at 9",
        "9 o'clock",
        "in the evening",
        "21:61",
        "21:15:60",
        "21:1",
        "21:155",
        "13:15 a.m.",
        "EDT",
        "BST",
        "21:15 or 22:15",
        "; fixed 9 Sep 2024 10:00",
    ]
    check(
        spark,
        parse_fuzzy_timestamp("text"),
        dict.fromkeys(f"7 Sep 2024 {time}" for time in times),
    )


def test_fuzzy_timestamp_returns_null_for_input_outside_grammar(spark):
    texts = [
        *(
            f"7 Sep 2024 21:15{zone}"
            for zone in (" (MSK)", ", MSK", " (Pacific)", " (Berlin)", "; New York")
        ),
        "7 Sep 2024 21:15 Москва",
        "21.15 on 7 Sep 2024",
        "7 Sep 2024, half past nine",
        "7 Sep 2024 at nine",
        "7 Sep 2024 (MSK)",
        "2115 hrs 7 Sep 2024",
        "7 Sep 2024 21時15分",
        "21:15 on 7 Sep 2024 (Tokyo)",
        "7 Sep 2024 Europe/Berlin",
    ]
    check(spark, parse_fuzzy_timestamp("text"), dict.fromkeys(texts))


def test_fuzzy_timestamp_ignores_non_temporal_text(spark):
    texts = [
        "CVE-2023-4471 of 7 Sep 2024",
        "Ticket #4711, 7 Sep 2024",
        "7 Sep 2024 (draft)",
        "3 reports since 7 Sep 2024",
        "7 Sep 2024 vendor advisory for v2.1",
        "Release time: 7 Sep 2024",
        "Veröffentlicht am 7 Sep 2024",
    ]
    cases = dict.fromkeys(texts, datetime(2024, 9, 7)) | {
        "7 Sep 1850": datetime(1850, 9, 7)
    }
    check(
        spark,
        parse_fuzzy_timestamp("text"),
        cases | {"7 Sep 2024 23:15 CEST Berlin": datetime(2024, 9, 7, 21, 15)},
    )


def test_fuzzy_timestamp_applies_timezone_after_punctuation_or_returns_null(spark):
    utc_offset_minutes = {
        "UTC": 0,
        "CEST": 120,
        "pdt": -420,
        "+0530": 330,
        "GMT-3": -180,
        "UTC +1": 60,
        "MSK": 180,
        "WIB": 420,
        "Berlin": 120,
        "New York": -240,
        "Asia/Tokyo": 540,
        "Moscow time": 180,
        "in Lima": -300,
        "+9": 540,
        "NDT": -150,
    }
    dates = ["7 Sep 2024", "9/7/2024,"]
    times = ["21:15", "9.15 pm", "21:15:00"]
    zone_templates = [" %s", ", %s", " (%s)", " [%s].", "; %s", " - %s", "/%s", ". %s"]
    cases = {
        f"{date} {time}{template % zone}": datetime(2024, 9, 7, 21, 15)
        - timedelta(minutes=offset)
        for date, time, template, (zone, offset) in product(
            dates, times, zone_templates, utc_offset_minutes.items()
        )
    }
    actual = dict(
        zip(
            cases,
            evaluate_expression(spark, parse_fuzzy_timestamp("text"), list(cases)),
        )
    )
    assert {raw: ts for raw, ts in actual.items() if ts not in (None, cases[raw])} == {}
    assert sum(ts is not None for ts in actual.values()) >= 100


def test_classify_json(spark):
    empty = [
        None,
        "",
        "nan",
        "null",
        " [ ] ",
        "{}",
        "{bad",
        "[1] x",
        "[1]]",
        "['a']",
        "[NaN]",
        '["a\nb"]',
        "1,2",
    ]
    cases = dict.fromkeys(empty, "empty") | {
        "5": "scalar",
        '"[]"': "scalar",
        " [0]": "filled",
        '{"a":null}': "filled",
    }
    check(spark, json_text.classify_json("text"), cases)
    check(
        spark,
        json_text.is_non_empty_json("text"),
        {raw: kind == "filled" for raw, kind in cases.items()},
    )


def test_parse_entries_preserves_positions_and_number_formatting(spark):
    cases = {
        '[{"id": 9.0}, {"id": "a", "id": "b"}]': ["9.0", "b"],
        '[1, {"id": 9.0}, "{\\"id\\": 1}", [{"id": 2}], {"ID": 3}]': [
            None,
            "9.0",
            None,
            None,
            None,
        ],
        ' {"id": 7}': ["7"],
        '{"id": 1}, {"id": 2}': None,
        '[{"id": 1}] trailing': None,
        "{}": None,
        "5": None,
    }
    check(spark, f"{json_text.parse_entries('text', ['id'])}.id", cases)


@few_examples
@given(st.lists(json_values, min_size=30, max_size=60))
def test_count_entries_on_arbitrary_json(spark, values):
    lists = [value if isinstance(value, list) else [value or 0] for value in values]
    expected = [sum(isinstance(item, dict) for item in items) for items in lists]
    assert (
        evaluate_expression(
            spark, json_text.count_entries("text"), list(map(json.dumps, values))
        )
        == expected
    )


@few_examples
@given(
    st.lists(st.lists(json_values, max_size=4) | json_values, min_size=30, max_size=60)
)
def test_rename_entry_key_changes_only_target_key(spark, values):
    def rename_key(item):
        should_rename = isinstance(item, dict) and "new" not in item
        return (
            {key.replace("old", "new"): member for key, member in item.items()}
            if should_rename
            else item
        )

    expected = [
        list(map(rename_key, value)) if isinstance(value, list) else value
        for value in values
    ]
    actual = evaluate_expression(
        spark,
        json_text.rename_entry_key("text", "old", "new"),
        list(map(json.dumps, values)),
    )
    assert list(map(json.loads, actual)) == expected


def test_malformed_json_matches_python_parser(spark):
    elements = [
        '{"id": 7.50}',
        '{"id":0.0004,"n":-0}',
        '{"id": 12345678.5}',
        '{"id": 1E+2}',
        '{"id": "1", "id": "2"}',
        "{}",
        '{"x": {"id": 3}, "id": "a\\": 4"}',
        '"{\\"id\\": 5}"',
        '""',
        "1",
        "null",
        '[{"id": 6}]',
    ]
    docs = [
        *elements,
        *(f"[{', '.join(pair)}]" for pair in product(elements, repeat=2)),
    ]
    suffixes = [
        "",
        " ",
        ",1",
        ',"x":1',
        "]",
        "}",
        '},{"x":1',
        ',"$closed":true}',
        '],"$closed":true}',
        "}]",
    ]
    suffixes.append(',"$value":[]')
    texts = [doc + suffix for doc in docs for suffix in suffixes]
    texts += [
        mutated
        for doc in docs
        for pos in range(len(doc))
        for mutated in (doc[:pos], doc[:pos] + doc[pos + 1 :])
    ]

    def parse_with_python(raw):
        try:
            value = json.loads(raw, parse_float=str, parse_int=str)
        except ValueError:
            return False, None
        entries = (
            value
            if isinstance(value, list)
            else [value] if value and isinstance(value, dict) else None
        )
        return True, entries and [
            item.get("id") if isinstance(item, dict) else None for item in entries
        ]

    result_expr = f"struct({json_text.is_valid_json('text')}, {json_text.parse_entries('text', ['id'])}.id)"
    check(spark, result_expr, {raw: parse_with_python(raw) for raw in texts})


def test_flat_arrays_with_single_character_edits_match_python_parser(spark):
    doc = r'[{"id": "a\"\\é\n", "n":null}, {"id":null}, {"id": "}, {", "id": "軟"}]'
    chars = ["", " ", "\t", "\n", "\f", "\x00", " ", *"\"'\\,:[]{}g"]
    edits = product(range(len(doc) + 1), (0, 1), chars)
    texts = [
        doc[:pos] + char + doc[pos + num_deleted :] for pos, num_deleted, char in edits
    ]
    texts += ["[]", json.dumps([{"id": "\n" * 20_000}] + [{"id": "x"}] * 20_000)]

    def parse_with_python(raw):
        try:
            return True, [item.get("id") for item in json.loads(raw)]
        except ValueError:
            return False, None

    result_expr = f"struct({json_text.is_valid_json('text')}, {json_text.parse_entries('text', ['id'])}.id)"
    check(spark, result_expr, {raw: parse_with_python(raw) for raw in texts})


def test_classify_json_skips_parsing_for_validated_input(spark):
    kind_expr = json_text.classify_json("text", is_checked=True)
    check(
        spark,
        kind_expr,
        dict.fromkeys([None, "null", " [ ] ", "{}"], "empty")
        | {'"[]"': "scalar", " [0]": "filled"},
    )
    assert "from_json" not in kind_expr


def test_rename_entry_key_preserves_duplicate_keys_and_number_formatting(spark):
    raw = '[1, {"a": 1, "a": 7.50}, {"old": {"old": 1E2}}, {"old": 1, "new": 2}, ["old"], "old"]'
    check(
        spark,
        json_text.rename_entry_key("text", "old", "new"),
        {raw: raw.replace('"old": {', '"new":{')},
    )


@pytest.mark.parametrize("family", cvss.FAMILIES)
def test_extracts_metric_from_cvss_vector(spark, family):
    cases = {
        "CVSS:3.1/AV:N/AC:L": "N",
        "AV:N/\tAV : L\u00a0": "L",
        "AV:": "",
        " AV:a : b /x": "a : b",
    }
    cases |= {
        "AV": None,
        None: None,
        "MAV:N/A V:N": None,
        "AV:N/av:P": "P" if family == "v4" else "N",
    }
    vectors_df = (
        create_text_df(spark, list(cases))
        .toDF("cvss_vector")
        .selectExpr(cvss.VECTOR_COMPONENTS_EXPR)
    )
    assert [
        row[0]
        for row in vectors_df.selectExpr(cvss.extract_metric(family, "AV")).collect()
    ] == list(cases.values())


def test_decodes_obfuscated_email_with_any_key(spark):
    encoded = {
        obfuscate_email(" zoé@a.example", key).upper(): "zoé@a.example"
        for key in (0, 0x40, 0xFF)
    }
    check(
        spark,
        decode_obfuscated_email("text"),
        encoded | dict.fromkeys(["", "5a", "5a3", "zz00", None], ""),
    )
