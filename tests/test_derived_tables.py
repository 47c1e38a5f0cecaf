"""Tests for incremental index refreshes, including comparisons with full rebuilds."""

import pytest

from cvelake.jobs.derived import refresh_incrementally
from cvelake.jobs.json_search import search_json_index, refresh_json_index
from cvelake.jobs.search import build_index, search_phrases, refresh_index
from cvelake.plans.json_search import JsonSearch, leaf_index
from cvelake.plans.native_json import ALLOW_DUPLICATE_KEYS_CONF, with_native_json
from cvelake.plans.search import inverted_index
from cvelake.queries import bronze, silver
from cvelake.queries.inputs import working_copy
from cvelake.schemas import (
    BRONZE,
    DESCRIPTION_INDEX,
    INDEXED_TITLES,
    JSON_INDEX,
    NATIVE_SILVER,
    SILVER,
)
from tests.compare import assert_same_rows, collect_sorted_values
from tests.tables import make_silver_row, create_df


def test_refresh_processes_only_changed_cves_unless_source_is_replaced(
    spark, warehouse
):
    source = warehouse[BRONZE]
    target = warehouse[INDEXED_TITLES]

    def make_bronze_df(**titles):
        return create_df(
            spark,
            BRONZE,
            [dict(cve_id=cve_id, title=title) for cve_id, title in titles.items()],
        ).coalesce(1)

    def refresh_and_collect():
        row_count = refresh_incrementally(
            target, source, lambda changed_df: changed_df.filter("title != ''")
        )
        return row_count, collect_sorted_values(target.read(), "title")

    assert refresh_and_collect() == (0, [])
    source.append(make_bronze_df(a="a1", b="b1"))
    source.append(make_bronze_df(c="c1"))
    assert refresh_and_collect() == (3, ["a1", "b1", "c1"])
    assert refresh_and_collect()[0] == 0 and len(target.folder.published()) == 2
    source.append(make_bronze_df(d="d1"))
    source.upsert(make_bronze_df(a="a2", b="", d="d2"), "revision")
    assert refresh_and_collect() == (2, ["a2", "c1", "d2"])
    source.replace(make_bronze_df(e="e1"))
    assert refresh_and_collect() == (1, ["e1"])


def test_interrupted_index_refresh_resumes_with_stored_stop_words(
    spark, warehouse, stop_before
):
    def append_cve(cve_id):
        warehouse[BRONZE].append(
            create_df(
                spark, BRONZE, [dict(cve_id=cve_id, description="the heap of")]
            ).coalesce(1)
        )

    append_cve("old")
    build_index(warehouse, warehouse.read(BRONZE), stop_words=["of"])
    refresh_index(warehouse)
    append_cve("new")
    stop_before(DESCRIPTION_INDEX)
    with pytest.raises(InterruptedError):
        refresh_index(warehouse)
    assert refresh_index(warehouse).counters == dict(cves=0, postings=2)
    assert collect_sorted_values(
        search_phrases(warehouse, ["the heaps"]), "cve_id", "match_count"
    ) == [("new", 1), ("old", 1)]


def test_updated_cve_matches_only_new_values_after_interrupted_refresh(
    spark, warehouse, stop_before
):
    warehouse[SILVER].append(
        create_df(
            spark, SILVER, [make_silver_row(cve_id, ("Old", "x")) for cve_id in "abc"]
        ).coalesce(1)
    )
    refresh_json_index(warehouse)
    updated_rows = [
        make_silver_row("a", ("New", "x")),
        make_silver_row("b", affected_products=None, cvss_scores=None),
    ]
    warehouse[SILVER].upsert(
        create_df(spark, SILVER, updated_rows).coalesce(1), "revision"
    )
    stop_before(JSON_INDEX)
    with pytest.raises(InterruptedError):
        refresh_json_index(warehouse)
    assert refresh_json_index(warehouse).counters == dict(
        parsed_cves=0, indexed_values=7
    )
    old_search, new_search = (
        JsonSearch("affected_products", f'[{{"vendor": "{vendor}"}}]')
        for vendor in ("Old", "New")
    )
    matches = collect_sorted_values(
        search_json_index(warehouse, [old_search, new_search]), "cve_id", "pattern"
    )
    assert matches == [("a", new_search.pattern), ("c", old_search.pattern)]


def test_incremental_full_text_index_matches_full_rebuild(
    spark, small_snapshot, monkeypatch
):
    warehouse = working_copy(spark, small_snapshot, BRONZE)
    monkeypatch.setattr(bronze, "working_copy", lambda *_: warehouse)
    incremental_df = bronze.extend_description_index(spark, small_snapshot)
    assert [load.mode for load in warehouse[DESCRIPTION_INDEX].folder.published()] == [
        "replace",
        "append",
    ]
    assert_same_rows(incremental_df, inverted_index(warehouse.read(BRONZE)))


def test_incremental_json_index_matches_full_rebuild(
    spark, small_snapshot, monkeypatch, settings
):
    warehouse = working_copy(spark, small_snapshot, SILVER)
    monkeypatch.setattr(silver, "working_copy", lambda *_: warehouse)
    incremental_df = silver.revise_json_index(spark, small_snapshot)
    assert [load.mode for load in warehouse[JSON_INDEX].folder.published()] == [
        "replace",
        "revise",
    ]
    settings(ALLOW_DUPLICATE_KEYS_CONF)
    native_df = (
        warehouse[NATIVE_SILVER].replace(with_native_json(warehouse.read(SILVER))).rows
    )
    assert_same_rows(incremental_df, leaf_index(native_df))
