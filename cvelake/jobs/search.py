"""Build, incrementally refresh and query the persisted full-text index of CVE descriptions."""

from collections.abc import Collection, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from cvelake.jobs.derived import refresh_incrementally
from cvelake.jobs.runs import JobResult, report_result
from cvelake.operators.parallel import side_by_side
from cvelake.plans.search import (
    ENGLISH_STOP_WORDS,
    index_matches,
    inverted_index,
    phrase_matches,
)
from cvelake.schemas import BRONZE, DESCRIPTION_INDEX, INDEXED_TITLES, UNINDEXED_WORDS
from cvelake.sources.warehouse import Warehouse

# Stop words are serialized with every task, so an implausibly large list is rejected.
MAX_STOP_WORDS = 100_000


def collect_stop_words(words_df: DataFrame) -> frozenset[str]:
    """Collect the distinct non-null values of the `word` column."""
    rows = words_df.select("word").dropna().distinct().take(MAX_STOP_WORDS + 1)
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"a stop list has at most {MAX_STOP_WORDS} words")
    return frozenset(row.word for row in rows)


def build_index(
    warehouse: Warehouse,
    bronze: DataFrame,
    stop_words: Collection[str] = ENGLISH_STOP_WORDS,
) -> JobResult:
    """Overwrite the index and return its postings. Titles and stop words are stored too, for use at query time."""
    tables = {
        INDEXED_TITLES: bronze,
        UNINDEXED_WORDS: _create_words_df(warehouse, stop_words),
        DESCRIPTION_INDEX: inverted_index(bronze, stop_words),
    }
    write_tasks = (
        partial(warehouse[spec].write, df, "replace") for spec, df in tables.items()
    )
    titles, _, postings = [
        written.publish() for written in side_by_side(warehouse.spark, *write_tasks)
    ]
    return report_result(
        "build index", postings.rows, cves=titles.count, postings=postings.count
    )


def refresh_index(warehouse: Warehouse, rebuild: bool = False) -> JobResult:
    """Index the CVEs added to bronze since the last refresh, reading only those, and return all postings.

    Reuses the stored stop words, or stores the English list if there is none. All of bronze is indexed on the
    first run, after `build_index`, and with `rebuild`, which compacts the small files left by incremental refreshes.
    """
    warehouse.check(BRONZE)
    bronze_table = warehouse[BRONZE]
    stop_words_table = warehouse[UNINDEXED_WORDS]
    if not stop_words_table.folder.current():
        stop_words_table.replace(_create_words_df(warehouse, ENGLISH_STOP_WORDS))
    # Refresh titles first so that every match in a concurrent search has a title.
    cve_count = refresh_incrementally(
        warehouse[INDEXED_TITLES], bronze_table, INDEXED_TITLES.conform, rebuild
    )
    build_postings = partial(
        inverted_index, stop_words=collect_stop_words(stop_words_table.read())
    )
    posting_count = refresh_incrementally(
        warehouse[DESCRIPTION_INDEX], bronze_table, build_postings, rebuild
    )
    return report_result(
        "refresh index",
        warehouse.read(DESCRIPTION_INDEX),
        cves=cve_count,
        postings=posting_count,
    )


def search_words(warehouse: Warehouse, queries: Sequence[str]) -> DataFrame:
    """Run `index_matches` against the stored index."""
    index_df, stop_words = _read_index(warehouse)
    return index_matches(index_df, queries, stop_words)


def search_phrases(warehouse: Warehouse, phrases: Sequence[str]) -> DataFrame:
    """Run `phrase_matches` against the stored index and join each CVE's title, without reading descriptions."""
    index_df, stop_words = _read_index(warehouse)
    matches_df = phrase_matches(index_df, phrases, stop_words).join(
        warehouse.read(INDEXED_TITLES), "cve_id"
    )
    return matches_df.select(
        "search_text", "cve_id", "title", "match_count", "first_position"
    )


def _create_words_df(warehouse: Warehouse, words: Collection[str]) -> DataFrame:
    return warehouse.spark.createDataFrame(
        pa.table({"word": pa.array(sorted(words), pa.string())})
    ).coalesce(1)


def _read_index(warehouse: Warehouse) -> tuple[DataFrame, frozenset[str]]:
    warehouse.check(DESCRIPTION_INDEX, UNINDEXED_WORDS)
    return warehouse.read(DESCRIPTION_INDEX), collect_stop_words(
        warehouse.read(UNINDEXED_WORDS)
    )
