"""Tests for phrase search on the stored index, compared with a brute-force scan of the descriptions."""

import re

import pytest

from cvelake.errors import SchemaError
from cvelake.jobs.search import build_index, search_phrases, search_words
from cvelake.operators.stemming import stem
from cvelake.queries import bronze
from cvelake.schemas import BRONZE, DESCRIPTION_INDEX, STOP_WORDS
from tests.compare import assert_same_rows, collect_sorted_values
from tests.tables import create_df, read_rows


def brute_force_phrase_search(rows, phrases, stop_words):
    def get_stems_by_position(text):
        words = map(str.lower, re.findall(r"[^\W_]+", text or ""))
        return {
            pos: stem(word)
            for pos, word in enumerate(words, 1)
            if word not in stop_words
        }

    stems_by_phrase = {
        phrase: stems for phrase in phrases if (stems := get_stems_by_position(phrase))
    }
    for row in rows:
        doc_stems = get_stems_by_position(row["description"])
        for phrase, stems in stems_by_phrase.items():
            starts = [
                start
                for start in doc_stems
                if all(
                    doc_stems.get(start + pos - min(stems)) == stems[pos]
                    for pos in stems
                )
            ]
            if starts:
                cve_fields = dict(cve_id=row["cve_id"], title=row.get("title"))
                yield dict(
                    search_text=phrase,
                    **cve_fields,
                    match_count=len(starts),
                    first_position=starts[0],
                )


def test_phrase_search_matches_brute_force_scan(run, snapshot):
    phrases = [
        *bronze.SEARCH_PHRASES,
        "heaps",
        "SQL panel x",
        "İD",
        "kernel the memory",
        "it's",
        "4k 缓冲",
    ]
    stop_words = {row["word"] for row in read_rows(snapshot, STOP_WORDS)}
    expected = list(
        brute_force_phrase_search(read_rows(snapshot, BRONZE), phrases, stop_words)
    )
    assert len({row["search_text"] for row in expected}) > 3
    assert_same_rows(run(bronze.description_phrase_search, phrases), expected)


def test_searches_reuse_stored_index_and_its_stop_words(spark, warehouse):
    texts = [
        "Ha ha, HA ha!",
        "use-after-free; used, then frees. Use free",
        "the free use",
        "free after use",
        None,
        "",
    ]
    rows = [dict(cve_id=str(i), description=text) for i, text in enumerate(texts)]
    with pytest.raises(SchemaError, match="description_index is missing"):
        search_phrases(warehouse, ["free"])
    build_index(warehouse, create_df(spark, BRONZE, rows), stop_words=["after", "of"])

    def find_matches(*phrases):
        return collect_sorted_values(
            search_phrases(warehouse, phrases),
            "cve_id",
            "match_count",
            "first_position",
        )

    assert find_matches("ha ha", "ha ha") == [("0", 3, 1)]
    assert find_matches("of uses after freeing of") == [("1", 2, 1)]
    assert find_matches("the") == [("2", 1, 1)] and collect_sorted_values(
        search_words(warehouse, ["use the"]), "cve_id"
    ) == ["2"]
    assert find_matches("of after", "", "it's'") == find_matches() == []
    assert len(warehouse[DESCRIPTION_INDEX].folder.published()) == 1
    assert all(
        "/search/" in path for path in search_phrases(warehouse, ["free"]).inputFiles()
    )
