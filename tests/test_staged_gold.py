"""Compare the constraint-checked load of a staged star schema with a row-by-row reference implementation."""

from collections import Counter, defaultdict

from cvelake import schemas
from cvelake.jobs.staged import load_staged
from cvelake.queries import gold
from cvelake.sources.snapshot import Snapshot
from tests.compare import assert_same_rows, collect_sorted_values
from tests.tables import read_rows

# Constraints per table, parent tables first: (required columns with the primary key first, foreign keys, natural key).
RULES = {
    schemas.DIM_CVE: ("cve_id title published_date last_modified loaded_at", "", ""),
    schemas.DIM_SOURCE: ("source_id source_name", "", "source_name"),
    schemas.DIM_VENDOR: ("vendor_id vendor_name", "", "vendor_name"),
    schemas.DIM_PRODUCTS: (
        "product_id vendor_id product_name",
        "vendor_id",
        "vendor_id product_name",
    ),
    schemas.FACTS: (
        "fact_id cve_id source_id cvss_version cvss_vector",
        "cve_id source_id",
        "",
    ),
    schemas.BRIDGE: (
        "bridge_id cve_id product_id",
        "cve_id product_id",
        "cve_id product_id",
    ),
}
MAX_LENGTHS = dict(
    cve_id=20,
    category=50,
    predicted_category=50,
    source_name=100,
    vendor_name=255,
    product_name=255,
)
MAX_LENGTHS |= dict(cvss_version=10, cvss_severity=10)
METRICS = {"CVSS 2.0": "AV AC Au C I A", "CVSS 4.0": "AV AT AC VC VI VA SC SI SA"}
METRICS |= dict.fromkeys(["CVSS 3.0", "CVSS 3.1"], "AV AC PR UI S C I A")


def get_rating_violation(row):
    if row["cvss_version"] not in METRICS:
        return "version"
    if not 0 <= (row["cvss_score"] or 0) <= 10:
        return "range"
    is_v4 = row["cvss_version"] == "CVSS 4.0"
    parts = [part.partition(":") for part in row["cvss_vector"].split("/")]
    metrics = {
        (key.upper() if is_v4 else key).strip(): value.strip()
        for key, colon, value in parts
        if colon
    }
    if any(
        len(metrics.get(key, "")) > 1 + (is_v4 and key == "AC")
        for key in METRICS[row["cvss_version"]].split()
    ):
        return "metric_length"


def validate_row_by_row(rows):
    outcomes = {row["row_id"]: "no_twin" for row in rows}
    loaded_ids = defaultdict(set)
    seen_ids = set()
    seen_keys = set()
    for spec, rule in RULES.items():
        (primary_key, *required), foreign_keys, natural_key = map(str.split, rule)
        staged_rows = (
            row for row in rows if row["table_name"] == f"staged_{spec.name}"
        )
        for row in sorted(staged_rows, key=lambda row: row["row_id"]):
            key = (spec, *(row[name] for name in natural_key or ["row_id"]))
            if any(row[name] is None for name in (primary_key, *required)):
                outcome = "required"
            elif any(
                len(row[name] or "") > limit
                for name, limit in MAX_LENGTHS.items()
                if name in spec.required
            ):
                outcome = "length"
            elif spec is schemas.FACTS and get_rating_violation(row):
                outcome = get_rating_violation(row)
            elif any(row[name] not in loaded_ids[name] for name in foreign_keys):
                outcome = "reference"
            else:
                outcome = (
                    "repeated_id"
                    if (spec, row[primary_key]) in seen_ids
                    else "repeated_key" if key in seen_keys else "loaded"
                )
                seen_ids.add((spec, row[primary_key]))
            if outcome == "loaded":
                seen_keys.add(key)
                loaded_ids[primary_key].add(row[primary_key])
            outcomes[row["row_id"]] = outcome
    return outcomes


def test_outcomes_match_row_by_row_validation(run, snapshot):
    rows = read_rows(snapshot, schemas.STAGED_GOLD)
    table_names = {row["row_id"]: row["table_name"] for row in rows}
    expected = [
        dict(row_id=key, table_name=table_names[key], outcome=outcome)
        for key, outcome in validate_row_by_row(rows).items()
    ]
    assert_same_rows(run(gold.load_staged_gold), expected)


def test_loads_valid_rows_and_quarantines_invalid_rows_unchanged(
    spark, odd_snapshot, warehouse
):
    rows = read_rows(odd_snapshot, schemas.STAGED_GOLD)
    validated_rows = [
        row | dict(outcome=outcome)
        for row, outcome in zip(rows, validate_row_by_row(rows).values())
    ]
    assert len({row["outcome"] for row in validated_rows}) == 10
    for _ in range(2):
        counters = load_staged(
            warehouse, Snapshot(spark, odd_snapshot).read(schemas.STAGED_GOLD)
        ).counters
    assert_same_rows(
        warehouse.read(schemas.QUARANTINE),
        [row for row in validated_rows if row["outcome"] != "loaded"],
    )
    for spec in RULES:
        staged_rows = [
            row for row in validated_rows if row["table_name"] == f"staged_{spec.name}"
        ]
        loaded_rows = [
            {name: row[name] for name in spec.required}
            for row in staged_rows
            if row["outcome"] == "loaded"
        ]
        assert_same_rows(warehouse.stored(spec).select(*spec.required), loaded_rows)
        for outcome, count in Counter(row["outcome"] for row in staged_rows).items():
            assert counters[f"staged_{spec.name}_{outcome}"] == count
    assert None not in collect_sorted_values(
        warehouse.stored(schemas.DIM_CVE), "cve_year"
    )
