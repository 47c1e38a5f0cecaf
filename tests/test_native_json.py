"""Tests for native JSON (VARIANT) columns, checked against Python's parser. The malformed inputs are synthetic."""

import json

import pytest

from cvelake.jobs.silver import write_native_silver
from cvelake.plans.native_json import (
    ALLOW_DUPLICATE_KEYS_CONF,
    flatten_json,
    extract_at_pointer,
)
from cvelake.queries import silver
from cvelake.schemas import LIST_FIELDS, NATIVE_SILVER, SILVER
from cvelake.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, collect_sorted_values
from tests.tables import make_silver_row, create_df, read_rows

VALID_JSON = [
    '[{"vendor": " a ", "unknown": {"deep": [[], {}, [null, true, [[[1e2]]]]]}}, "7", 7, 7]',
    '{"a": 1, "A": 2, "a": {"b": 1, "b": false}, "": 3, "a/b~": 4, "0": 5,"it\'s \\"x\\"": "\\u00e9\\n\\ud83d\\ude42"}',
    "[-0, 0.1, 7.50, 12345678901234567890123, 1.5e-300, 0.1234567890123456789012345678901234567890]",
    " null ",
    '"text"',
    '""',
    "5",
    "[]",
    "{ }",
    '{"vendor": null}',
]
INVALID_JSON = [
    "",
    " ",
    "nan",
    "NaN",
    "[Infinity]",
    "{bad",
    "[1] x",
    "1 2",
    "['a']",
    "[1,]",
    "01",
    '["a\nb"]',
    "[1]]",
]


def refuse(constant):
    raise ValueError(constant)


def expected_leaves(rows):
    def walk(value, path):
        if value and isinstance(value, dict | list):
            for key, member in (
                value.items() if isinstance(value, dict) else enumerate(value)
            ):
                yield from walk(
                    member, f"{path}/{str(key).replace('~', '~0').replace('/', '~1')}"
                )
        elif isinstance(value, str | bool):
            yield path, *(
                ("string", value)
                if isinstance(value, str)
                else ("boolean", json.dumps(value))
            ), None
        elif isinstance(value, int | float):
            yield path, "number", None, float(value)
        else:
            yield path, {dict: "object", list: "array"}.get(
                type(value), "null"
            ), None, None

    output_columns = (
        "cve_id",
        "json_column",
        "path",
        "value_type",
        "text_value",
        "number_value",
    )
    for row, column in (
        (row, column)
        for row in rows
        for column in LIST_FIELDS
        if row[column] is not None
    ):
        try:
            leaves = walk(json.loads(row[column], parse_constant=refuse), "")
        except ValueError:
            leaves = [("", "invalid", row[column], None)]
        yield from (
            dict(zip(output_columns, (row["cve_id"], column, *leaf))) for leaf in leaves
        )


@pytest.fixture(scope="module")
def odd_copy(spark, tmp_path_factory):
    rows = [
        make_silver_row(str(key), affected_products=text, cvss_scores=None)
        for key, text in enumerate(VALID_JSON + INVALID_JSON)
    ]
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("native")))
    warehouse[SILVER].replace(create_df(spark, SILVER, rows).coalesce(1))
    return rows, write_native_silver(warehouse).counters, warehouse.read(NATIVE_SILVER)


def test_snapshot_json_values_round_trip(run, snapshot):
    assert_same_rows(
        run(silver.silver_native_json),
        list(expected_leaves(read_rows(snapshot, SILVER))),
    )


def test_valid_json_round_trips_and_invalid_json_is_quarantined(spark, odd_copy):
    rows, counters, native_df = odd_copy
    assert_same_rows(flatten_json(native_df), list(expected_leaves(rows)))
    assert counters == dict(
        loaded=len(rows),
        invalid_affected_products=len(INVALID_JSON),
        invalid_cvss_scores=0,
    )
    assert all(spark.conf.get(name) == "false" for name in ALLOW_DUPLICATE_KEYS_CONF)


def test_parquet_stores_json_as_variant_and_preserves_other_columns(
    spark, odd_copy, capsys
):
    rows, _, native_df = odd_copy
    stored_df = spark.read.parquet(*native_df.inputFiles())
    assert [dict(stored_df.dtypes)[name] for name in LIST_FIELDS] == [
        "variant",
        "variant",
    ]
    other_columns = [name for name in SILVER.required if name not in LIST_FIELDS]
    assert_same_rows(
        stored_df.select(other_columns),
        [{name: row.get(name) for name in other_columns} for row in rows],
    )
    flatten_json(native_df).explain()
    assert "Exchange" not in capsys.readouterr().out


@pytest.mark.parametrize(
    "pointer, expected",
    [
        ("/0/unknown/deep/2/1", [("0", "true")]),
        ("/0/unknown/deep/0", [("0", "[]")]),
        ("/a", [("1", '{"b":false}')]),
        ("/a~1b~0", [("1", "4")]),
        ("/", [("1", "3")]),
        ('/it\'s "x"', [("1", '"é\\n🙂"')]),
        ("/1", [("0", '"7"'), ("2", "0.1")]),
        ("/vendor", [("9", "null")]),
        ("/01", []),
    ],
)
def test_json_pointer_extracts_scalar_or_subtree(odd_copy, pointer, expected):
    actual_df = extract_at_pointer(
        odd_copy[2], "affected_products", pointer
    ).selectExpr("cve_id", "to_json(value)")
    assert collect_sorted_values(actual_df) == expected


def test_numeric_pointer_segment_matches_array_index_or_object_key(odd_copy):
    assert collect_sorted_values(
        extract_at_pointer(odd_copy[2], "affected_products", "/0"), "cve_id"
    ) == ["0", "1", "2"]
    assert extract_at_pointer(odd_copy[2], "affected_products", "").count() == len(
        VALID_JSON
    )
    with pytest.raises(ValueError, match="starts with a slash"):
        extract_at_pointer(odd_copy[2], "affected_products", "vendor")


def test_keys_common_to_all_rows_preserve_case_and_mixed_types(spark, warehouse):
    texts = (
        json.dumps(
            [{"id": key, "ID": str(key), "": key / 8, "a.b c": [key, "x"][key % 2]}]
        )
        for key in range(200)
    )
    rows = [
        make_silver_row(str(key), affected_products=text, cvss_scores=text[1:-1])
        for key, text in enumerate(texts)
    ]
    warehouse[SILVER].replace(create_df(spark, SILVER, rows).coalesce(1))
    assert_same_rows(
        flatten_json(write_native_silver(warehouse).rows), list(expected_leaves(rows))
    )
