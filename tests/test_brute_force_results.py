"""Check queries that have no reference SQL against brute-force implementations or expected invariants."""

import json
import re
from collections import Counter, defaultdict
from datetime import datetime

from cvelake import schemas
from cvelake.operators.stemming import stem
from cvelake.plans.search import ENGLISH_STOP_WORDS
from cvelake.queries import bronze, dashboards, gold, landing, silver, streams
from cvelake.queries.expected import load_expected_sql, prepend_shared_ctes
from cvelake.reports.views import GOLD_VIEWS
from tests import brute_force
from tests.compare import (
    assert_same_rows,
    open_snapshot,
    collect_rows,
    run_sql,
    collect_sorted_values,
)
from tests.tables import read_rows

JSON_COLUMNS = ("affected_products", "cvss_scores")


def query_shared_relation(snapshot, name):
    return run_sql(snapshot, prepend_shared_ctes(f"SELECT * FROM {name}")).to_pylist()


def drop_columns(rows, *columns):
    return [
        {name: value for name, value in row.items() if name not in columns}
        for row in rows
    ]


def get_deduplicated_feed_rows(snapshot):
    rows = [
        row | {"year": year}
        for _, year, file_rows in brute_force.read_feed_files(snapshot)
        for row in file_rows or []
    ]
    return list({row["cve_id"]: row for row in reversed(rows)}.values())


def get_listing_cve_id(row):
    return (
        row["url"].rstrip("/").split("/")[-1]
        if row["cve_id"] is None
        else row["cve_id"]
    )


def build_backfill_rows(snapshot, *existing_tables):
    existing_ids = brute_force.read_cve_ids(snapshot, *existing_tables)
    pages_by_url = brute_force.get_first_page_by_url(snapshot)
    id_rows = (
        row
        for row in read_rows(snapshot, schemas.ID_LIST)
        if row["url"] in pages_by_url
    )
    urls = {
        row["url"] for row in id_rows if get_listing_cve_id(row) not in existing_ids
    }
    pending_pages = sorted(
        (pages_by_url[url] for url in urls), key=lambda page: page["fetch_id"]
    )
    return brute_force.build_bronze_rows(
        snapshot, map(brute_force.page_record, pending_pages)
    )


def get_term_positions(snapshot):
    positions = defaultdict(list)
    for row in read_rows(snapshot, schemas.BRONZE):
        for position, word in enumerate(
            map(str.lower, re.findall(r"[^\W_]+", row["description"] or "")), 1
        ):
            if word not in ENGLISH_STOP_WORDS:
                positions[stem(word), row["cve_id"]].append(position)
    return positions


def test_feed_archives_to_id_list(run, snapshot):
    expected = [
        row | {"url": f"{brute_force.SITE_URL}/vuln/detail/{row['cve_id']}"}
        for row in get_deduplicated_feed_rows(snapshot)
    ]
    assert_same_rows(
        run(landing.feed_archives_to_id_list), drop_columns(expected, "year")
    )


def test_feed_year_report(run, snapshot):
    files = defaultdict(list)
    first_seen_counts = Counter(
        row["year"] for row in get_deduplicated_feed_rows(snapshot)
    )
    for _, year, rows in brute_force.read_feed_files(snapshot):
        files[year].append(rows)
    expected = [
        dict(
            feed_year=year,
            files=len(files[year]),
            missing=not files[year],
            failed_files=files[year].count(None),
            id_rows=sum(map(len, filter(None, files[year]))),
            first_seen_ids=first_seen_counts[year],
        )
        for year in range(2002, 2026)
    ]
    assert_same_rows(run(landing.feed_year_report), expected)


def test_feed_oldest_cves(run, snapshot):
    parsed_rows = [
        row | {"published": brute_force.timestamp(row["published"])}
        for row in get_deduplicated_feed_rows(snapshot)
    ]
    oldest = sorted(
        parsed_rows, key=lambda row: (row["published"] or datetime.max, row["cve_id"])
    )[:5]
    expected = [row | {"age_rank": rank} for rank, row in enumerate(oldest, 1)]
    assert_same_rows(
        run(landing.feed_oldest_cves), drop_columns(expected, "year", "last_modified")
    )


def test_feed_unreadable_archives(run, snapshot):
    expected = [
        (name, year)
        for name, year, rows in brute_force.read_feed_files(snapshot)
        if rows is None
    ]
    assert (
        collect_sorted_values(
            run(landing.feed_unreadable_archives), "file_name", "feed_year"
        )
        == expected
    )


def test_search_result_links(run, snapshot):
    assert_same_rows(
        run(landing.search_result_links),
        list(brute_force.parse_search_results(snapshot)),
    )


def test_page_record_fields(run, snapshot):
    expected = [
        brute_force.parse_page_fields(page)
        for page in brute_force.pages(snapshot, "detail")
    ]
    assert_same_rows(run(landing.page_record_fields), expected)


def test_page_cvss_entries(run, snapshot):
    expected = [
        rating
        | dict(
            fetch_id=page["fetch_id"],
            entry_position=position,
            cvss_version=rating["version"],
        )
        for page in brute_force.pages(snapshot, "detail")
        for position, rating in enumerate(brute_force.parse_page_ratings(page), 1)
    ]
    assert_same_rows(run(landing.page_cvss_entries), drop_columns(expected, "version"))


def test_page_affected_products(run, snapshot):
    expected = [
        product
        | dict(
            fetch_id=page["fetch_id"], entry_position=position, entry_id=product["id"]
        )
        for page in brute_force.pages(snapshot, "detail")
        for position, product in enumerate(brute_force.parse_page_products(page), 1)
    ]
    assert_same_rows(run(landing.page_affected_products), drop_columns(expected, "id"))


def test_page_masked_addresses(run, snapshot):
    fetch_ids = defaultdict(list)
    for page in brute_force.pages(snapshot, "detail"):
        for address in brute_force.decode_obfuscated_emails(page["tree"]):
            fetch_ids[address].append(page["fetch_id"])
    expected = [
        dict(address=email, occurrences=len(ids), page_count=len(set(ids)))
        for email, ids in fetch_ids.items()
    ]
    assert_same_rows(run(landing.page_masked_addresses), expected)


def test_load_records_to_bronze(run, snapshot):
    records = sorted(
        read_rows(snapshot, schemas.SCRAPED_RECORDS),
        key=lambda record: record["record_id"],
    )
    expected = brute_force.build_bronze_rows(snapshot, records)
    actual = collect_rows(run(bronze.load_records_to_bronze))
    for name in JSON_COLUMNS:
        actual = [
            row | {name: json.dumps(json.loads(row[name] or "null"), sort_keys=True)}
            for row in actual
        ]
        expected = [
            row | {name: json.dumps(row[name], sort_keys=True)} for row in expected
        ]
    assert_same_rows(actual, expected)


def test_restore_bronze_from_csv(run, snapshot):
    expected = brute_force.build_bronze_rows(
        snapshot, brute_force.read_backup_records(snapshot)
    )
    assert_same_rows(
        run(bronze.restore_bronze_from_csv), drop_columns(expected, *JSON_COLUMNS)
    )


def test_backfill_pages_to_bronze(run, snapshot):
    expected = build_backfill_rows(snapshot, schemas.BRONZE)
    assert expected
    assert_same_rows(
        run(bronze.backfill_pages_to_bronze), drop_columns(expected, *JSON_COLUMNS)
    )


def test_backfill_pages_to_silver(run, snapshot):
    silver_ids = brute_force.read_cve_ids(snapshot, schemas.SILVER)
    expected = [
        row
        | {
            name: brute_force.timestamp(row[name])
            for name in ("published_date", "last_modified")
        }
        | {"category": row["category"] or "undefined"}
        for row in build_backfill_rows(snapshot, schemas.BRONZE, schemas.SILVER)
        if brute_force.is_valid_for_silver(row) and row["cve_id"] not in silver_ids
    ]
    assert expected
    assert_same_rows(
        run(silver.backfill_pages_to_silver), drop_columns(expected, *JSON_COLUMNS)
    )


def test_live_poll_to_gold(run, snapshot):
    existing_ids = brute_force.read_cve_ids(snapshot, schemas.BRONZE)
    pages_by_url = brute_force.get_first_page_by_url(snapshot)
    urls = [
        result["url"]
        for result in brute_force.parse_search_results(snapshot)
        if result["cve_id"] not in existing_ids
    ]
    records = (
        brute_force.page_record(pages_by_url[url])
        for url in urls
        if url in pages_by_url
    )
    expected = []
    for row in brute_force.build_bronze_rows(snapshot, records):
        in_gold = brute_force.is_valid_for_silver(row)
        facts = [
            entry
            for entry in row["cvss_scores"]
            if entry["version"] in brute_force.CVSS_VERSIONS and entry["vector"]
        ]
        raw_pairs = {
            (entry["vendor"], entry["product"]) for entry in row["affected_products"]
        }
        normalized_pairs = {
            tuple(name.replace("\u00a0", " ").lower() for name in pair)
            for pair in raw_pairs
            if all(pair)
        }
        expected.append(
            dict(
                cve_id=row["cve_id"],
                title=row["title"],
                url=row["url"],
                in_gold=in_gold,
                published_date=brute_force.timestamp(row["published_date"]),
                fact_count=in_gold * len(facts),
                link_count=in_gold * len(normalized_pairs),
            )
        )
    assert {row["in_gold"] for row in expected} == {True, False}
    assert_same_rows(run(streams.live_poll_to_gold), expected)


def test_live_poll_run_log(run, snapshot):
    existing_ids = brute_force.read_cve_ids(snapshot, schemas.BRONZE)
    pages_by_url = brute_force.get_first_page_by_url(snapshot)
    counts, fetch_id_by_url = Counter(), {}
    for result in brute_force.parse_search_results(snapshot):
        fetch_id, url = result["fetch_id"], result["url"]
        conditions = dict(
            already_known=result["cve_id"] in existing_ids,
            failed=url not in pages_by_url,
        )
        status = next(
            (name for name, is_met in conditions.items() if is_met), "already_loaded"
        )
        if status == "already_loaded" and url not in fetch_id_by_url:
            status, fetch_id_by_url[url] = "scraped", fetch_id
        counts.update(
            {
                (fetch_id, "total_found"): 1,
                (fetch_id, status): 1,
                (fetch_id, "not_inserted"): int(status == "scraped"),
            }
        )
    records = (brute_force.page_record(pages_by_url[url]) for url in fetch_id_by_url)
    for row in brute_force.build_bronze_rows(snapshot, records):
        deltas = dict(
            bronze_inserted=1,
            not_inserted=-1,
            gold_inserted=int(brute_force.is_valid_for_silver(row)),
        )
        counts.update(
            {
                (fetch_id_by_url[row["url"]], name): delta
                for name, delta in deltas.items()
            }
        )
    expected = [
        dict(fetch_id=page["fetch_id"], fetched_at=page["fetched_at"])
        | {name: counts[page["fetch_id"], name] for name in schemas.POLL_COUNTERS}
        for page in read_rows(snapshot, schemas.SITE_PAGES)
        if page["page_kind"] == "search"
    ]
    assert_same_rows(run(streams.live_poll_run_log), expected)


def test_recovered_dates_match_silver_import(spark, medium_snapshot):
    dates = collect_rows(bronze.recover_imported_dates(spark, medium_snapshot))
    assert Counter(row["outcome"] for row in dates).most_common(1)[0][0] == "recovered"
    dates_by_key = {(row["record_id"], row["date_field"]): row for row in dates}
    for row in collect_rows(silver.import_records_to_silver(spark, medium_snapshot)):
        fields = {
            name: dates_by_key[row["record_id"], name]
            for name in ("published_date", "last_modified")
        }
        assert all(row[name] == field["parsed_at"] for name, field in fields.items())
        assert row["recovered_dates"] == sum(
            field["outcome"] == "recovered" for field in fields.values()
        )


def test_staged_gold_audit(spark, medium_snapshot):
    with open_snapshot(medium_snapshot) as connection:
        for spec in schemas.SNAPSHOT_TABLES[2:]:
            staged_sql = f"SELECT {', '.join(spec.required)} FROM staged_gold WHERE table_name = 'staged_{spec.name}'"
            connection.execute(f"CREATE OR REPLACE VIEW {spec.name} AS {staged_sql}")
        audit_queries = (
            f"({load_expected_sql(name)})"
            for name in ("gold_key_constraints", "gold_integrity_audit")
        )
        expected = (
            connection.sql(" UNION ALL BY NAME ".join(audit_queries))
            .to_arrow_table()
            .to_pylist()
        )
    assert sum(row["failing_rows"] > 0 for row in expected) > 15
    assert_same_rows(gold.staged_gold_audit(spark, medium_snapshot), expected)


def test_recover_fuzzy_dates_preserves_known_formats(run, snapshot):
    free_form_dates = {
        "7 May 2020": datetime(2020, 5, 7),
        "May 1, 2020, 13 p.m.": datetime(2020, 5, 1, 13),
    }
    tables = (schemas.SCRAPED_RECORDS, schemas.IMPORTED_RECORDS)
    records = {
        (spec.name, row["record_id"]): row
        for spec in tables
        for row in read_rows(snapshot, spec)
    }
    rows = collect_rows(run(bronze.recover_fuzzy_dates))
    assert len(rows) == 2 * len(records)
    for row in rows:
        text = records[row["table_name"], row["record_id"]][row["date_field"]]
        strict_timestamp = brute_force.timestamp(text)
        if row["table_name"] == "scraped_records":
            assert (row["outcome"] == "known_spelling") == (
                strict_timestamp is not None
            )
            assert row["parsed_at"] == free_form_dates.get(text, strict_timestamp)
        assert row["parsed_at"] == strict_timestamp or not strict_timestamp
        assert (row["parsed_at"] is None) == (
            row["outcome"] in ("missing", "unrecoverable")
        )


def test_description_full_text_index(run, snapshot):
    expected = [
        dict(
            term=term,
            cve_id=cve_id,
            occurrences=len(positions),
            first_position=positions[0],
            positions=positions,
        )
        for (term, cve_id), positions in get_term_positions(snapshot).items()
    ]
    assert_same_rows(run(bronze.description_full_text_index), expected)


def test_description_index_search(run, snapshot):
    terms_by_search = {
        "the overflowing heaps": {"heap", "overflow"},
        "Sessions": {"session"},
        "of the": set(),
    }
    postings = defaultdict(dict)
    for (term, cve_id), positions in get_term_positions(snapshot).items():
        postings[cve_id][term] = positions
    expected = [
        dict(
            search_text=search,
            cve_id=cve_id,
            hit_count=len(hits),
            first_position=min(hits),
        )
        for search, terms in terms_by_search.items()
        for cve_id, term_positions in postings.items()
        if terms <= term_positions.keys()
        and (hits := [position for term in terms for position in term_positions[term]])
    ]
    assert expected
    assert_same_rows(
        run(bronze.description_index_search, list(terms_by_search)), expected
    )


def test_prediction_quality_report(run, snapshot):
    (stats,) = run_sql(snapshot, load_expected_sql("prediction_stats")).to_pylist()
    rows = collect_rows(run(silver.prediction_quality_report))
    assert all(row["description"] for row in rows)
    assert {row["metric"]: row["metric_value"] for row in rows} == {
        "Total CVEs": stats["total_cves"],
        "CVEs with Predictions": stats["predicted_count"],
        "Prediction Rate (%)": stats["prediction_rate"],
        "Exact Matches": stats["matches"],
        "Model Accuracy (%)": stats["accuracy"],
    }


def test_cvss_vector_columns(run, snapshot):
    wide_df = run(gold.cvss_vector_columns)
    metric_columns = wide_df.columns[3:]
    long_df = wide_df.unpivot(
        ["cve_id", "entry_position"], metric_columns, "metric_name", "metric_value"
    ).dropna()
    expected = run_sql(snapshot, load_expected_sql("cvss_vector_metrics")).to_pylist()
    assert len(metric_columns) == 6 + 22 + 9
    assert_same_rows(
        long_df, [row for row in expected if row["metric_name"] in metric_columns]
    )


def test_extend_product_dimension(run, snapshot):
    rows = collect_rows(run(gold.extend_product_dimension))
    assert_same_rows(
        drop_columns(rows, "vendor_id", "product_id"),
        query_shared_relation(snapshot, "product_matches"),
    )
    dimensions = {
        "vendor_id": (schemas.DIM_VENDOR, ["vendor_key"]),
        "product_id": (schemas.DIM_PRODUCTS, ["vendor_key", "product_key"]),
    }
    for id_column, (spec, natural_key) in dimensions.items():
        assert all(row[f"stored_{id_column}"] in (None, row[id_column]) for row in rows)
        new_members = {
            (row[id_column], *(row[name] for name in natural_key))
            for row in rows
            if row[f"stored_{id_column}"] is None
        }
        assert (
            len(new_members)
            == len({member[0] for member in new_members})
            == len({member[1:] for member in new_members})
            > 0
        )
        assert min(new_members)[0] > max(
            row[id_column] for row in read_rows(snapshot, spec)
        )


def test_stream_vendor_dimension(run, snapshot):
    rows = collect_rows(run(streams.stream_vendor_dimension))
    rebuilt_rows = run_sql(snapshot, load_expected_sql("build_dim_vendor")).to_pylist()
    expected = [
        row | {"vendor_key": row["vendor_name"].lower()} for row in rebuilt_rows
    ]
    assert_same_rows(
        drop_columns(rows, "vendor_id"),
        drop_columns(expected, "vendor_id", "vendor_name"),
    )
    assert sorted(row["vendor_id"] for row in rows) == list(range(1, len(rows) + 1))


def test_publish_bi_views(run, snapshot):
    views = {name: run_sql(snapshot, load_expected_sql(name)) for name in GOLD_VIEWS}
    expected = [
        dict(view_name=name, row_count=view.num_rows, column_count=view.num_columns)
        for name, view in views.items()
    ]
    assert len(expected) == 16
    assert_same_rows(run(dashboards.publish_bi_views), expected)


def test_approx_monthly_coverage(run, snapshot):
    estimates = {
        row["period"]: row
        for row in collect_rows(run(dashboards.approx_monthly_coverage))
    }
    for row in query_shared_relation(snapshot, "exact_coverage"):
        estimate = estimates.pop(row["period"])
        assert estimate["link_count"] == row["link_count"]
        for name in ("cves", "vendors", "products"):
            assert abs(estimate[f"approx_{name}"] - row[name]) <= max(
                2, 0.05 * row[name]
            )
    assert not estimates


def test_vendor_shared_cve_groups(run, snapshot):
    vendors = read_rows(snapshot, schemas.DIM_VENDOR)
    links = query_shared_relation(snapshot, "links")
    components = {vendor["vendor_id"]: {vendor["vendor_id"]} for vendor in vendors}
    first_vendor_by_cve = {}
    for link in links:
        merged = (
            components[link["vendor_id"]]
            | components[
                first_vendor_by_cve.setdefault(link["cve_id"], link["vendor_id"])
            ]
        )
        components |= dict.fromkeys(merged, merged)
    expected = [
        dict(
            vendor_id=vendor["vendor_id"],
            vendor_name=vendor["vendor_name"],
            group_id=min(component),
            group_vendors=len(component),
            group_cves=len(
                {link["cve_id"] for link in links if link["vendor_id"] in component}
            ),
        )
        for vendor in vendors
        for component in [components[vendor["vendor_id"]]]
    ]
    assert_same_rows(run(dashboards.vendor_shared_cve_groups), expected)
