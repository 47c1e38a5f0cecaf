"""Description search: whole-word scans, and word and phrase lookups in an inverted index of stems.

For indexing and index searches, a word is a run of letters and decimal digits. Word positions
start at 1; a stop word occupies a position but produces no stem.
"""

import re
from collections.abc import Collection, Sequence
from itertools import groupby

from pyspark.sql import DataFrame

from cvelake.functions.sql import columns, let, literal, literals, alias_expressions
from cvelake.functions.text import words
from cvelake.operators.projection import evaluate_once
from cvelake.operators.sizing import repartition_if_needed
from cvelake.operators.stemming import stem, stem_words

# The Snowball English stop word list, including the fragments left by tokenizing contractions.
ENGLISH_STOP_WORDS = """
    i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she her
    hers herself it its itself they them their theirs themselves what which who whom this that these
    those am is are was were be been being have has had having do does did doing a an the and but if or
    because as until while of at by for with about against between into through during before after
    above below to from up down in out on off over under again further then once here there when where
    why how all any both each few more most other some such no nor not only own same so than too very
    s t can will just don should now
""".split()

_INDEX_WORD_PATTERN = literal(r"[\p{L}\p{Nd}]+")


def keyword_matches(bronze: DataFrame, searches: Sequence[str]) -> DataFrame:
    """Return, per search, the rows whose description contains all its words; `hit_count` counts their occurrences."""
    terms_by_search = {
        search: re.findall("[a-z0-9]+", search.lower()) for search in searches
    }
    matched_words_expr = f"filter({words('description')}, word -> {_term_filter_expr('word', terms_by_search)})"
    candidates_df = bronze.selectExpr(
        "cve_id", "title", f"{matched_words_expr} AS found"
    ).selectExpr("*", _stack_searches_expr(terms_by_search))
    return candidates_df.filter(
        "array_size(array_except(terms, found)) = 0"
    ).selectExpr(
        "search_text",
        "cve_id",
        "title",
        "size(filter(found, word -> array_contains(terms, word))) AS hit_count",
    )


def inverted_index(
    bronze: DataFrame, stop_words: Collection[str] = ENGLISH_STOP_WORDS
) -> DataFrame:
    """Build an inverted index with one row per stem and CVE, holding the occurrence count and word positions.

    Stems are counted within each description's row, and a single shuffle sorts by stem and CVE. Each file
    therefore covers a narrow range of stems, which enables file skipping, and a common stem spans several files.
    """
    tokenized_df = repartition_if_needed(bronze, "cve_id").selectExpr(
        "cve_id",
        f"regexp_extract_all(coalesce(description, ''), {_INDEX_WORD_PATTERN}, 0) AS words",
    )
    term_positions_expr = "filter(transform(terms, (term, index) -> struct(term, index + 1 AS place)), use -> use.term IS NOT NULL)"
    stemmed_df = tokenized_df.select(
        "cve_id", stem_words("words", stop_words).alias("terms")
    )
    occurrences_df = evaluate_once(
        stemmed_df, uses=f"sort_array({term_positions_expr})"
    )
    run_starts_expr = "array_compact(transform(uses, (use, index) -> if(use.term <=> get(uses, index - 1).term, NULL, index)))"
    run_end_expr = "nvl(get(firsts, index + 1), size(uses))"
    posting_fields = alias_expressions(
        term="uses[first].term",
        occurrences=f"{run_end_expr} - first",
        first_position="uses[first].place",
        positions=f"transform(sequence(first, {run_end_expr} - 1), use -> uses[use].place)",
    )
    postings_expr = let(
        "firsts",
        run_starts_expr,
        f"transform(firsts, (first, index) -> struct({', '.join(posting_fields)}))",
    )
    postings_df = occurrences_df.selectExpr("cve_id", f"inline({postings_expr})")
    return postings_df.select(
        "term", "cve_id", "occurrences", "first_position", "positions"
    ).orderBy("term", "cve_id")


def index_matches(
    index_df: DataFrame,
    searches: Sequence[str],
    stop_words: Collection[str] = ENGLISH_STOP_WORDS,
) -> DataFrame:
    """Return, per search, the CVEs that contain all its stems, reading only the postings of those stems."""
    terms_by_search = {
        search: list(_stems_by_position(search, stop_words).values())
        for search in searches
    }
    postings_df = index_df.filter(
        _term_filter_expr("term", terms_by_search)
    ).selectExpr("*", _stack_searches_expr(terms_by_search))
    matches_df = (
        postings_df.filter("array_contains(terms, term)")
        .groupBy("search_text", "cve_id")
        .agg(
            *columns(
                has_all="count(*) = max(size(terms))",
                hit_count="sum(occurrences)",
                first_position="min(first_position)",
            )
        )
    )
    return matches_df.filter("has_all").drop("has_all")


def phrase_matches(
    index_df: DataFrame,
    phrases: Sequence[str],
    stop_words: Collection[str] = ENGLISH_STOP_WORDS,
) -> DataFrame:
    """Return, per phrase, the CVEs that contain its stems in the same order and at the same relative offsets.

    A stop word inside a phrase acts as a single-word wildcard, leading and trailing stop words are ignored,
    and a phrase of only stop words matches nothing. `match_count` includes overlapping matches, and
    `first_position` is the position of the first stem in the earliest match.

    Only the postings of the phrase's stems are read. Subtracting each stem's offset in the phrase from its
    positions reduces matching to intersecting a CVE's position lists.
    """
    stems_by_phrase = {
        phrase: _stems_by_position(phrase, stop_words) for phrase in phrases
    }
    slots = [
        (phrase, term, position - min(terms), len(terms))
        for phrase, terms in stems_by_phrase.items()
        for position, term in terms.items()
    ]
    slots_expr = f"array({', '.join(f'struct({literals(slot)})' for slot in slots)})"
    typed_slots_expr = f"cast({slots_expr} AS array<struct<search_text string, wanted string, shift int, slots int>>)"
    postings_df = index_df.filter(
        _term_filter_expr(
            "term",
            {phrase: terms.values() for phrase, terms in stems_by_phrase.items()},
        )
    )
    matched_slots_df = postings_df.selectExpr(
        "cve_id",
        "positions",
        f"inline(filter({typed_slots_expr}, slot -> slot.wanted = term))",
    )
    position_lists_df = matched_slots_df.groupBy("search_text", "cve_id", "slots").agg(
        *columns(
            lists="collect_list(transform(positions, position -> position - shift))"
        )
    )
    intersection_expr = (
        "aggregate(lists, lists[0], (starts, list) -> array_intersect(starts, list))"
    )
    matches_df = evaluate_once(
        position_lists_df.filter("size(lists) = slots"), starts=intersection_expr
    ).filter("size(starts) > 0")
    match_stats_exprs = alias_expressions(
        match_count="size(starts)", first_position="array_min(starts)"
    )
    return matches_df.selectExpr("search_text", "cve_id", *match_stats_exprs)


def _stems_by_position(search: str, stop_words: Collection[str]) -> dict[int, str]:
    runs = groupby(
        search, lambda character: character.isalpha() or character.isdecimal()
    )
    tokens = ("".join(characters).lower() for is_word, characters in runs if is_word)
    return {
        position: stem(word)
        for position, word in enumerate(tokens)
        if word not in stop_words
    }


def _term_filter_expr(
    term_expr: str, terms_by_search: dict[str, Collection[str]]
) -> str:
    return f"{term_expr} IN ({literals(sorted(set().union(*terms_by_search.values())) or [None])})"


def _stack_searches_expr(terms_by_search: dict[str, list[str]]) -> str:
    row_exprs = (
        f"{literal(search)}, split('{' '.join(sorted(set(terms)))}', ' ')"
        for search, terms in terms_by_search.items()
    )
    return (
        f"stack({len(terms_by_search)}, {', '.join(row_exprs)}) AS (search_text, terms)"
    )
