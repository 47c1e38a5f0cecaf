"""Tests for watermarked streams: exact outcomes, state eviction and recovery from interruptions."""

from collections import Counter
from datetime import date, datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from cvelake import schemas
from cvelake.queries import streams
from cvelake.sources.snapshot import Snapshot
from cvelake.streaming.repeats import suppress_repeats
from cvelake.streaming.replay import replay
from cvelake.streaming.weeks import close_weeks, compute_weekly_intake
from tests.compare import assert_same_rows, collect_sorted_values
from tests.tables import make_rating, read_rows, record, write_rows

MONDAY = datetime(2024, 3, 4)
MICROSECOND_IN_HOURS = 1 / 3_600_000_000


def compute_expected_outcomes(batches, lateness):
    """Yield each record's expected deduplication outcome, using a dict of ID expiry times as state."""
    state, max_event_time = {}, None
    for batch_number, rows in enumerate(batches, 1):
        watermark = (
            max_event_time.replace(
                microsecond=max_event_time.microsecond // 1000 * 1000
            )
            - lateness
            if max_event_time
            else datetime.min
        )
        state = {
            cve_id: expiry for cve_id, expiry in state.items() if expiry > watermark
        }
        for record_id, row in sorted({row["record_id"]: row for row in rows}.items()):
            cve_id, event_time = (row["cve_id"] or "").strip(), row["scraped_at"]
            if cve_id in ("", "nan", "None"):
                cve_id, outcome = None, "no_id"
            else:
                max_event_time = max(max_event_time or event_time, event_time)
                outcome = (
                    "late"
                    if event_time <= watermark
                    else "repeat" if cve_id in state else "passed"
                )
            if outcome == "passed":
                state[cve_id] = event_time + lateness
            yield dict(
                record_id=record_id,
                delivery=batch_number,
                cve_id=cve_id,
                scraped_at=event_time,
                outcome=outcome,
            )


def make_scraped_record(record_id, cve_id, offset_hours, **overrides):
    return record(
        cve_id,
        record_id=record_id,
        scraped_at=MONDAY + timedelta(hours=offset_hours),
        **overrides,
    )


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes any given rows to the landing directory and runs a job on all available input."""

    def run_job(job, rows=None):
        if rows is not None:
            write_rows(tmp_path / "landing", schemas.SCRAPED_RECORDS, rows)
        job(
            Snapshot(spark, str(tmp_path / "landing")).stream(
                schemas.SCRAPED_RECORDS, 1
            )
        ).awaitTermination()

    return run_job


def test_streaming_deduplication_matches_reference_implementation(run, snapshot):
    rows = read_rows(snapshot, schemas.SCRAPED_RECORDS)
    ranks = {
        record_id: rank
        for rank, record_id in enumerate(sorted({row["record_id"] for row in rows}))
    }
    batches = [
        [
            row
            for row in rows
            if 10 * ranks[row["record_id"]] // len(ranks) == batch_index
        ]
        for batch_index in range(10)
    ]
    expected = list(compute_expected_outcomes(batches, timedelta(hours=24)))
    assert {row["outcome"] for row in expected} == set(schemas.SIGHTING_OUTCOMES)
    assert_same_rows(run(streams.stream_bounded_dedupe), expected)


def test_state_expires_at_watermark_across_restarts_and_backlog(
    warehouse, tmp_path, deliver, stop_before
):
    filler_rows = [
        make_scraped_record(100 + index, f"CVE-{index}", 1) for index in range(50)
    ] + [make_scraped_record(5, "old", -1e6)]
    batches = [
        [
            *filler_rows,
            make_scraped_record(3, "a", 4),
            make_scraped_record(2, "a", 0),
            make_scraped_record(2, "a", 0),
            make_scraped_record(4, " ", 99),
        ],
        [
            make_scraped_record(6, "a", 2),
            make_scraped_record(7, "a", 2 + MICROSECOND_IN_HOURS),
            make_scraped_record(8, "CVE-1", 6 + 999 * MICROSECOND_IN_HOURS),
        ],
        [
            make_scraped_record(9, "a", 5),
            make_scraped_record(10, "CVE-1", 4 + MICROSECOND_IN_HOURS),
            make_scraped_record(11, "b", 30),
        ],
        [make_scraped_record(12, "a", 29), make_scraped_record(13, "b", 29)],
    ]
    job = partial(
        suppress_repeats,
        warehouse=warehouse,
        lateness=timedelta(hours=2),
        state_stores=2,
    )
    for failing_table in (
        schemas.PASSED_RECORDS,
        schemas.SIGHTINGS,
        schemas.SIGHTING_LOG,
    ):
        stop_before(failing_table)
        with pytest.raises(StreamingQueryException, match="stopped before"):
            deliver(
                job, batches[0] if failing_table is schemas.PASSED_RECORDS else None
            )
    for rows in batches[1:]:
        write_rows(tmp_path / "landing", schemas.SCRAPED_RECORDS, rows)
    deliver(job)

    expected = list(compute_expected_outcomes(batches, timedelta(hours=2)))
    log_df = warehouse.read(schemas.SIGHTING_LOG)
    assert_same_rows(warehouse.read(schemas.SIGHTINGS), expected)
    expected_passed = [
        (row["record_id"], f"Flaw {row['cve_id']}")
        for row in expected
        if row["outcome"] == "passed"
    ]
    assert collect_sorted_values(
        warehouse.read(schemas.PASSED_RECORDS), "record_id", "title"
    ) == sorted(expected_passed)
    assert collect_sorted_values(log_df, "delivery", "remembered_ids") == [
        (1, 50),
        (2, 1),
        (3, 1),
        (4, 2),
    ]
    counts = Counter((row["delivery"], row["outcome"]) for row in expected)
    for log_row in log_df.collect():
        assert all(
            log_row[outcome] == counts[log_row.delivery, outcome]
            for outcome in schemas.SIGHTING_OUTCOMES
        )


def test_weekly_window_is_published_exactly_once_after_it_closes(
    warehouse, deliver, stop_before
):
    job = partial(close_weeks, warehouse=warehouse, lateness=timedelta(hours=2))
    week_hours = 7 * 24
    critical_record = make_scraped_record(
        1, None, 0, ratings=[make_rating(), make_rating(severity="CRITICAL")]
    )
    deliver(
        job,
        [
            critical_record,
            critical_record,
            make_scraped_record(2, "a", week_hours + 2 - MICROSECOND_IN_HOURS),
        ],
    )
    assert warehouse.read(schemas.CLOSED_WEEKS).isEmpty()

    rows = [
        make_scraped_record(3, "a", week_hours - MICROSECOND_IN_HOURS),
        make_scraped_record(4, "a", 9),
        make_scraped_record(5, "a", -1),
        make_scraped_record(6, "a", week_hours + 2),
    ]
    for failing_table in (schemas.CLOSED_WEEKS, schemas.INTAKE_LOG):
        stop_before(failing_table)
        with pytest.raises(StreamingQueryException, match="stopped before"):
            deliver(job, rows if failing_table is schemas.CLOSED_WEEKS else None)
    deliver(
        job,
        [
            make_scraped_record(7, "a", week_hours - 1),
            make_scraped_record(8, "a", week_hours),
            make_scraped_record(9, "a", week_hours + 1, ratings=[]),
        ],
    )

    assert collect_sorted_values(warehouse.read(schemas.CLOSED_WEEKS)) == [
        (MONDAY.date(), 2, 1, 1)
    ]
    assert collect_sorted_values(compute_weekly_intake(warehouse)) == [
        (date(2024, 2, 26), True, 0, 0, 0, 1),
        (MONDAY.date(), True, 2, 1, 1, 2),
        (date(2024, 3, 11), False, 3, 0, 2, 1),
    ]
    batch_metrics = collect_sorted_values(
        warehouse.read(schemas.INTAKE_LOG),
        "delivery",
        "late",
        "closed_weeks",
        "open_weeks",
    )
    assert batch_metrics == [(1, 0, 0, 2), (2, 2, 1, 1), (3, 2, 0, 1)]


@pytest.mark.parametrize(
    "ids, expected", [([7, -2, 7, 30], [[-2], [7, 7], [], [30], []]), ([], [[]] * 5)]
)
def test_replay_resumes_without_splitting_duplicates_or_skipping_batches(
    spark, tmp_path, ids, expected
):
    batches, pending_errors = [], [InterruptedError()]

    def start_query(stream_df):
        if batches and pending_errors:
            raise pending_errors.pop()
        writer = stream_df.writeStream.foreachBatch(
            lambda batch_df, _: batches.append(collect_sorted_values(batch_df, "id"))
        )
        return writer.trigger(availableNow=True).start(
            checkpointLocation=str(tmp_path / "progress")
        )

    source_df = spark.createDataFrame([(row_id,) for row_id in ids], "id long")
    with pytest.raises(InterruptedError):
        replay(source_df, "id", 5, str(tmp_path / "deliveries"), start_query)
    replay(source_df, "id", 5, str(tmp_path / "deliveries"), start_query)
    assert batches == expected
