"""Tests for JSON index containment search, checked against a recursive Python implementation on synthetic JSON."""

import json
import random

import pytest

from cvelake.errors import SchemaError
from cvelake.jobs.json_search import search_json_index, refresh_json_index
from cvelake.plans.json_search import JsonSearch
from cvelake.schemas import JSON_INDEX, LIST_FIELDS, SILVER
from cvelake.sources.warehouse import SMALL_PAGE_OPTIONS, Warehouse
from tests.compare import assert_same_rows, collect_sorted_values
from tests.tables import make_silver_row, create_df

SCALARS = [None, True, False, 0, 1, 7.5, "1", "true", "", "it's \\ ${é}"]
KEYS = ["a", "A", "0", "", "~#", "a/b"]
RATINGS = {
    "together": '[{"version": "3.1", "severity": "HIGH", "score": 7.50}, {"version": "2.0"}]',
    "apart": '[{"version": "2.0", "severity": "HIGH", "score": "7.5"}, {"version": "3.1"}]',
    "keyed": '{"0": {"version": "3.1", "severity": "HIGH"}, "zero": 1, "zero": -0e0}',
    "broken": '[{"version": "3.1"',
    "absent": None,
}


def json_contains(value, pattern):
    if type(value) is not type(pattern):
        return False
    if isinstance(pattern, dict):
        return all(
            key in value and json_contains(value[key], member)
            for key, member in pattern.items()
        )
    if isinstance(pattern, list):
        return all(
            any(json_contains(element, member) for element in value)
            for member in pattern
        )
    return value == pattern


def generate_random_json(rng, depth):
    if not depth or rng.random() < 0.2:
        return rng.choice(SCALARS)
    members = [generate_random_json(rng, depth - 1) for _ in range(rng.randrange(4))]
    return members if rng.random() < 0.5 else dict(zip(rng.sample(KEYS, 3), members))


def sample_json_subset(rng, value):
    if isinstance(value, dict):
        return {
            key: sample_json_subset(rng, member)
            for key, member in value.items()
            if rng.random() < 0.6
        }
    if isinstance(value, list):
        return [
            sample_json_subset(rng, member)
            for member in reversed(value)
            if rng.random() < 0.6
        ]
    return value


@pytest.fixture(scope="module")
def indexed(spark, tmp_path_factory):
    rng = random.Random(2)
    values = {str(key): generate_random_json(rng, 4) for key in range(300)}
    rows = [
        make_silver_row(key, affected_products=json.dumps(value), cvss_scores=None)
        for key, value in values.items()
    ]
    rows += [
        make_silver_row(key, affected_products=None, cvss_scores=text)
        for key, text in RATINGS.items()
    ]
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("json_index")))
    warehouse[SILVER].replace(create_df(spark, SILVER, rows).coalesce(1))
    refresh_json_index(warehouse)
    return warehouse, values


def test_random_patterns_match_reference_implementation(indexed):
    (warehouse, values), rng = indexed, random.Random(3)
    patterns = [sample_json_subset(rng, values[str(key)]) for key in range(25)] + [
        generate_random_json(rng, 2) for _ in range(15)
    ]
    pattern_texts = list(map(json.dumps, patterns))
    expected = [
        dict(json_column="affected_products", pattern=text, cve_id=key)
        for text in set(pattern_texts)
        for key, value in values.items()
        if json_contains(
            *(json.loads(doc, parse_int=float) for doc in (json.dumps(value), text))
        )
    ]
    assert len(expected) > len(values)
    assert_same_rows(
        search_json_index(
            warehouse, [JsonSearch("affected_products", text) for text in pattern_texts]
        ),
        expected,
    )


def test_search_requires_keys_in_same_object_and_matching_types(indexed):
    expected = {
        '[{"version": "3.1", "severity": "HIGH"}]': ["together"],
        '[{"version": "3.1"}, {"severity": "HIGH"}, {"version": "3.1"}]': [
            "apart",
            "together",
        ],
        '[{"score": 75e-1}]': ["together"],
        '[{"score": "7.5"}]': ["apart"],
        '{"0": {}, "zero": 0}': ["keyed"],
        '{"zero": 1}': [],
        "[]": ["apart", "together"],
        "null": [],
    }
    matches_df = search_json_index(
        indexed[0], [JsonSearch("cvss_scores", pattern) for pattern in expected]
    )
    assert collect_sorted_values(matches_df, "pattern", "cve_id") == sorted(
        (text, key) for text in expected for key in expected[text]
    )
    assert all("/search/" in path for path in matches_df.inputFiles())


def test_selective_search_scans_one_parquet_page(spark, warehouse, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    constants = dict(
        json_column="affected_products",
        shape="/vendor",
        path="/vendor",
        value_type="string",
    )
    literal_exprs = (f"'{value}' AS {name}" for name, value in constants.items())
    vendors_df = spark.range(60_000, numPartitions=1).selectExpr(
        "id AS cve_id", "if(id % 3 = 0, 0, id) AS text_value"
    )
    warehouse[JSON_INDEX].replace(vendors_df.selectExpr("*", *literal_exprs))
    matches_df = search_json_index(
        warehouse, [JsonSearch("affected_products", '{"vendor": "40001"}')]
    )
    assert [row.cve_id for row in matches_df.collect()] == ["40001"]
    scan = matches_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().get("numOutputRows").get().value() <= int(
        SMALL_PAGE_OPTIONS["parquet.page.row.count.limit"]
    )


def test_empty_search_list_invalid_searches_and_missing_index(indexed, warehouse):
    assert search_json_index(indexed[0], []).isEmpty()
    for search in (
        JsonSearch("title", "[]"),
        *(JsonSearch(LIST_FIELDS[0], text) for text in ("", "[NaN]", "{'a': 1}")),
    ):
        with pytest.raises(ValueError):
            search_json_index(indexed[0], [search])
    with pytest.raises(SchemaError, match="json_index is missing"):
        search_json_index(warehouse, [])
