"""Tests for silver load and prediction jobs, using synthetic records."""

import logging
from datetime import datetime

import pytest

from cvelake.errors import NoDataError, SchemaError
from cvelake.jobs.imports import import_records
from cvelake.jobs.predictions import (
    evaluate_title_model,
    fill_predictions,
    train_title_model,
)
from cvelake.jobs.silver import add_to_silver, load_silver, write_typed_silver
from cvelake.plans import classifier
from cvelake.queries import discover_queries
from cvelake.schemas import BRONZE, SCRAPED_RECORDS, SILVER, TITLE_MODEL
from cvelake.sources.snapshot import Snapshot
from tests.compare import assert_same_rows, collect_sorted_values
from tests.tables import (
    make_silver_row,
    create_df,
    add_record_metadata,
    record,
    write_rows,
)

RUN_TIME = datetime(2025, 1, 2)


def overwrite_table(warehouse, spec, *rows):
    warehouse[spec].replace(create_df(warehouse.spark, spec, list(rows)))


def create_titles_df(spark, *rows):
    numbered_rows = [(i, *row) for i, row in enumerate(rows)]
    return spark.createDataFrame(numbered_rows, "id int, title string, category string")


def test_replace_profiles_input_and_counts_rejections_per_rule(warehouse, caplog):
    caplog.set_level(logging.INFO, "cvelake")
    overwrite_table(warehouse, SILVER, make_silver_row("CVE-0"))
    invalid_records = (
        record(" "),
        record("CVE-2", last_modified="soon", ratings=[]),
        record("CVE-3", cvss_scores="{bad"),
    )
    overwrite_table(warehouse, BRONZE, record("CVE-1"), *invalid_records)
    assert load_silver(warehouse, run_time=RUN_TIME).counters == dict(
        profiled=4,
        blank_ids=1,
        invalid_dates=1,
        without_cvss=1,
        cleaned=1,
        loaded=1,
        prediction_rate=0,
    )
    assert (
        "with_cvss_pct=50.0" in caplog.text and "missing_description=4" in caplog.text
    )
    assert collect_sorted_values(
        warehouse.read(SILVER), "cve_id", "created_at", "updated_at"
    ) == [("CVE-1", RUN_TIME, RUN_TIME)]


@pytest.mark.parametrize("rows", [[], [record("CVE-1", ratings=[])]])
def test_replace_preserves_silver_when_no_valid_rows_remain(warehouse, rows):
    overwrite_table(warehouse, SILVER, make_silver_row("CVE-0"))
    if rows:
        overwrite_table(warehouse, BRONZE, *rows)
    with pytest.raises(NoDataError):
        load_silver(warehouse)
    assert collect_sorted_values(warehouse.read(SILVER), "cve_id") == ["CVE-0"]


def test_limit_selects_latest_rows_by_parsed_date(warehouse):
    dates = ["Sept. 1, 2020", "April 1, 2024", "unknown", "2022-01-01"]
    overwrite_table(
        warehouse,
        BRONZE,
        *(record(f"CVE-{i}", published_date=text) for i, text in enumerate(dates)),
    )
    assert collect_sorted_values(load_silver(warehouse, limit=2).rows, "cve_id") == [
        "CVE-1",
        "CVE-3",
    ]


def test_rejects_unknown_load_mode(warehouse):
    with pytest.raises(ValueError, match="insert_only"):
        load_silver(warehouse, "append")


def test_insert_only_ignores_replace_flag(warehouse, caplog):
    overwrite_table(
        warehouse,
        SILVER,
        make_silver_row("CVE-0"),
        make_silver_row("CVE-1", title="stored"),
    )
    overwrite_table(warehouse, BRONZE, record("CVE-1"), record("CVE-2"))
    counters = add_to_silver(warehouse, warehouse.read(BRONZE), replace=True).counters
    assert (counters["inserted"], counters["skipped"]) == (1, 1)
    assert "request to replace it is ignored" in caplog.text
    assert load_silver(warehouse, "insert_only").counters["inserted"] == 0
    assert collect_sorted_values(warehouse.read(SILVER), "title") == [
        "Flaw CVE-0",
        "Flaw CVE-2",
        "stored",
    ]


def test_upsert_replaces_entire_rows_and_is_idempotent(warehouse):
    overwrite_table(
        warehouse,
        SILVER,
        make_silver_row("CVE-1", last_modified=None, url="old"),
        make_silver_row("CVE-2", url="same age"),
    )
    overwrite_table(
        warehouse, BRONZE, *(record(f"CVE-{i}", url="new") for i in (1, 2, 3))
    )
    first_run = load_silver(warehouse, "upsert", run_time=RUN_TIME)
    assert first_run.counters == dict(inserted=1, updated=1, unchanged=1)
    assert collect_sorted_values(first_run.rows, "cve_id", "url") == [
        ("CVE-1", "new"),
        ("CVE-2", "same age"),
        ("CVE-3", "new"),
    ]
    second_run = load_silver(warehouse, "upsert")
    assert second_run.counters == dict(inserted=0, updated=0, unchanged=3)
    assert (
        warehouse[SILVER].read_loads(warehouse[SILVER].folder.published()[-1:]).count()
        == 2
    )
    assert_same_rows(
        second_run.rows.drop("merge_action"), first_run.rows.drop("merge_action")
    )


def test_import_recovers_free_form_dates_but_regular_load_does_not(
    spark, warehouse, stop_before
):
    free_form_fields = dict(published_date="7th Sep 2024 9.15 pm EDT")
    expected_ts = datetime(2024, 9, 8, 1, 15)
    overwrite_table(warehouse, SILVER, make_silver_row("known"))
    stop_before(SILVER)
    with pytest.raises(InterruptedError):
        import_records(
            warehouse,
            create_df(
                spark,
                SCRAPED_RECORDS,
                add_record_metadata(record("stopped", **free_form_fields)),
            ),
        )
    assert load_silver(warehouse, "insert_only").counters["invalid_dates"] == 1

    rows = [
        record("free", **free_form_fields),
        record("known", **free_form_fields),
        record("unrated", ratings=[]),
        record(" "),
    ]
    rows += [
        record("vague", last_modified="7 Sep 2024 21:15 IST", **free_form_fields),
        record("vague"),
    ]
    records_df = create_df(spark, SCRAPED_RECORDS, add_record_metadata(*rows) * 2)
    result = import_records(warehouse, records_df)
    assert collect_sorted_values(
        result.rows,
        "cve_id",
        "record_id",
        "published_date",
        "recovered_dates",
        "outcome",
    ) == [
        ("free", 1, expected_ts, 1, "inserted"),
        ("known", 2, expected_ts, 1, "known"),
        ("unrated", 3, datetime(2024, 5, 1), 0, "without_cvss"),
        ("vague", 5, expected_ts, 1, "invalid_dates"),
    ]
    assert [
        result.counters[f"silver_{name}"] for name in ("rescued", "inserted", "skipped")
    ] == [2, 1, 1]
    assert collect_sorted_values(
        warehouse.read(SILVER).filter(f"published_date = '{expected_ts}'"), "cve_id"
    ) == ["free", "stopped"]
    assert import_records(warehouse, records_df).rows.isEmpty()


def test_malformed_json_is_handled_consistently_across_queries(spark, tmp_path):
    entry_template = '{"version": "CVSS 3.1", "vector": "AV:N", "score": %s}'
    duplicate_key_entry = entry_template % '"1", "score": "2"'
    payloads = dict(
        extended=f'[{entry_template % 9}],"x":1',
        reopened=f'[{entry_template % 9}]}},{{"x":1',
        numbers=f"[{entry_template % '7.50'}, {entry_template % '0.0004'}, {entry_template % '12345678.5'}]",
        mixed=f"[1, {duplicate_key_entry}, {entry_template % 3}]",
    )
    write_rows(
        tmp_path,
        SILVER,
        [
            make_silver_row(cve_id, cvss_scores=payload)
            for cve_id, payload in payloads.items()
        ],
    )

    def run_query(query_name, *columns):
        return collect_sorted_values(
            discover_queries()[query_name](spark, str(tmp_path)), *columns
        )

    assert run_query("silver_missing_cvss", "cve_id") == ["extended", "reopened"]
    typed_scores = run_query("silver_json_to_typed", "cvss_scores.score")
    assert typed_scores == [None, None, ["2", "3"], ["7.50", "0.0004", "12345678.5"]]
    assert run_query("build_cvss_v3_facts", "cvss_score") == [None, 0, 2, 3, 7.5]
    assert run_query("gold_constraint_violations", "rule_name", "entry_position") == [
        ("score_range", 3)
    ]


def test_typed_silver_preserves_other_columns(warehouse):
    overwrite_table(
        warehouse,
        SILVER,
        make_silver_row("CVE-1", ("Acme", "Hub"), url=" x ", created_at=RUN_TIME),
    )
    other_columns = [
        name
        for name in SILVER.required
        if name not in ("affected_products", "cvss_scores")
    ]
    assert_same_rows(
        write_typed_silver(warehouse).rows.select(other_columns),
        warehouse.read(SILVER).select(other_columns),
    )


def test_fill_predictions_accepts_custom_predictor(warehouse):
    rows = (
        make_silver_row("CVE-1", description="!"),
        make_silver_row("CVE-2", predicted_category=""),
        make_silver_row("CVE-3"),
    )
    overwrite_table(warehouse, SILVER, *rows)
    result = fill_predictions(
        warehouse,
        lambda df: df.selectExpr(
            "cve_id", "title || description AS predicted_category"
        ),
        RUN_TIME,
    )
    assert result.counters["prediction_rate"] == 100
    assert collect_sorted_values(
        warehouse.read(SILVER), "predicted_category", "updated_at"
    ) == [
        ("", None),
        ("Flaw CVE-1!", RUN_TIME),
        ("Unknown", RUN_TIME),
    ]


def test_stored_model_predicts_and_breaks_ties_by_first_seen_class(spark, warehouse):
    train_df = create_titles_df(
        spark, ("SQL in login", "Zeta"), ("XSS in search", "Alpha")
    )
    train_title_model(warehouse, classifier.filter_labelled(train_df), "id")
    cases = {
        "xss": "Alpha",
        "never seen": "Zeta",
        "sql xss": "Zeta",
        "the of a": "Unknown",
        None: "Unknown",
    }
    titles_df = create_titles_df(spark, *cases.items()).drop("category")
    predictions_df = classifier.predict(titles_df, warehouse.read(TITLE_MODEL), "id")
    assert collect_sorted_values(predictions_df, "id", "predicted_category") == list(
        enumerate(cases.values())
    )


def test_predict_selects_best_class_across_blocks(spark, warehouse):
    num_classes = 2 * classifier.CLASSES_PER_BLOCK + 3
    train_df = create_titles_df(
        spark, *((f"word{i} group{i % 7}", f"Class {-i}") for i in range(num_classes))
    )
    model_df = train_title_model(warehouse, train_df, "id").rows
    cases = {f"word{i}": f"Class {-i}" for i in range(num_classes)} | {
        "group5": "Class -5",
        "new": "Class 0",
    }
    predictions_df = classifier.predict(
        create_titles_df(spark, *cases.items()).drop("category"), model_df, "id"
    )
    assert collect_sorted_values(predictions_df, "id", "predicted_category") == list(
        enumerate(cases.values())
    )


def test_class_without_tokens_can_be_predicted(spark, warehouse):
    model_df = train_title_model(
        warehouse,
        create_titles_df(spark, ("one two three", "Wordy"), (None, "Mute")),
        "id",
    ).rows
    assert collect_sorted_values(
        model_df.filter("category = 'Mute'"), "token", "token_count", "log_likelihood"
    ) == [(None, 0, None)]
    titles_df = create_titles_df(spark, ("one unseen word", None)).drop("category")
    assert collect_sorted_values(
        classifier.predict(titles_df, model_df, "id"), "predicted_category"
    ) == ["Mute"]


def test_training_requires_category_column_and_labelled_rows(spark, warehouse):
    unlabelled_df = create_titles_df(spark, ("a title", " Unknown"), ("another", None))
    with pytest.raises(SchemaError, match="category"):
        evaluate_title_model(warehouse, unlabelled_df.drop("category"))
    with pytest.raises(NoDataError):
        evaluate_title_model(warehouse, unlabelled_df)


def test_model_generalises_to_held_out_titles(spark, warehouse, medium_snapshot):
    labelled_df = classifier.filter_labelled(
        Snapshot(spark, medium_snapshot).read(SCRAPED_RECORDS).distinct()
    )
    is_held_out = "pmod(xxhash64(title), 4) = 0"
    model_df = train_title_model(
        warehouse, labelled_df.filter(f"NOT {is_held_out}"), "record_id"
    ).rows
    held_out_df = labelled_df.filter(is_held_out).selectExpr(
        "record_id", "title", "category AS label", "1 AS copies"
    )
    metrics = classifier.compute_accuracy(
        classifier.predict(held_out_df, model_df, "record_id")
    ).first()
    majority_class_count = max(
        collect_sorted_values(held_out_df.groupBy("label").count(), "count")
    )
    assert metrics.correct_rows > 2 * majority_class_count
