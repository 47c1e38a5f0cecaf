"""Per-language mining of collocations, such as names and technical terms.

N-grams are counted with the stripes pattern: each prefix maps to the counts of its next words. A merged
stripe gives the frequency of every extension, the frequency of the prefix itself, and the most frequent
extension, which determines whether the prefix is only a fragment of a longer phrase.

The corpus is scanned once per prefix length. Each pass tells the next which prefixes are too rare to
start a candidate and can be pruned, and which are hot keys whose stripes must be split across tasks.
"""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cvelake.functions.sql import columns, alias_expressions
from cvelake.llm import stripes
from cvelake.llm.corpus import materialize, materialize_with_cleanup, sanitize_text
from cvelake.operators.sizing import shuffle_partitions

UNDETERMINED_LANGUAGE = "und"
SCORE_SCALE = 1_000_000

# Caps the Bloom filter of frequent phrases at 16 MB. Beyond that false positives increase, which only affects performance.
MOST_FILTER_CELLS = 1 << 21
_PHRASES_PER_CELL = 6
# Each stripe partition covers at most 1/N of a bucket's words, which also bounds the number of hot prefixes.
_PARTITIONS_PER_BUCKET = 4
# Number of partial top-k lists merged per step.
_FAN_IN = 16


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds for collocation mining.

    A *candidate* has two to `most_words` words and occurs at least `least_count` times. It is a *fragment*
    if a longer candidate containing it accounts for at least `fragment_percent` percent of its occurrences.
    """

    most_words: int = 3
    least_count: int = 10
    fragment_percent: int = 50

    def __post_init__(self) -> None:
        if self.most_words < 2 or min(self.least_count, self.fragment_percent) < 1:
            raise ValueError(
                "a phrase has at least two words, and the count and the percentage must be positive"
            )


def get_top_collocations(
    documents: DataFrame, per_language: int, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return the top `per_language` non-fragment rows of `score_phrases` for each language, with their `rank`.

    Rows are ranked by score descending, then frequency descending, then phrase in UTF-8 byte order.
    """
    rank = F.row_number().over(
        Window.partitionBy("lang", "salt").orderBy(
            F.desc("score"), F.desc("a"), "phrase"
        )
    )

    def build_top_k() -> DataFrame:
        top_k = score_phrases(documents, config).filter("NOT is_fragment")
        num_salts = _FAN_IN * shuffle_partitions(documents)
        while num_salts > 1:
            num_salts = -(-num_salts // _FAN_IN)
            ranked = top_k.withColumn(
                "salt", F.pmod(F.xxhash64("phrase"), F.lit(num_salts))
            ).withColumn("rank", rank)
            top_k = ranked.filter(F.col("rank") <= per_language)
        return top_k.selectExpr(
            "lang", "bigint(rank) AS rank", "phrase", "a", "l", "r", "n", "score"
        )

    return materialize_with_cleanup(documents.sparkSession, build_top_k)


def score_phrases(
    documents: DataFrame, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Score every candidate phrase, given the input columns `lang` and `text`.

    Returns `lang`, `phrase`, `a`, `l`, `r`, `n`, `score` and `is_fragment`.

    ASCII letters are lowercased, words are split on spaces and tabs, and no phrase spans a line break
    or any of `.,;:!?`. `a` is the phrase count, including overlaps, and `n` is the language's word count.
    For a split of the phrase into two parts with counts `l` and `r`, the score is the exact floor of
    `1_000_000 * a * a / (l * r)`. The lowest-scoring split is used, with ties going to the earliest.

    A null language becomes `und` and null text is treated as empty. Rows are not deduplicated, and other
    columns are ignored. Input without words yields no rows. Each text must fit in a task's memory.
    """
    stripes_df = _merged_stripes(documents, config)
    by_prefix = stripes_df.groupBy("lang", F.col("prefix").alias("phrase"))
    totals = materialize(
        by_prefix.agg(
            *columns(
                total="sum(total)", longer_right="max(array_max(map_values(next)))"
            )
        )
    )
    candidates = _get_phrase_extensions(stripes_df.filter("prefix != ''"))
    splits = candidates.selectExpr(
        "*", "explode(sequence(1, size(words) - 1)) AS cut"
    ).selectExpr(
        "lang",
        "phrase",
        "a",
        "cut",
        *alias_expressions(
            head="substring_index(phrase, ' ', cut)",
            tail="substring_index(phrase, ' ', cut - size(words))",
        ),
    )
    left_extensions = splits.groupBy("lang", F.col("tail").alias("phrase")).agg(
        *columns(longer_left="max(a)")
    )
    for join_key, count_col in (("head", "l"), ("tail", "r")):
        splits = materialize(
            splits.join(
                totals.selectExpr(
                    "lang", f"phrase AS {join_key}", f"total AS {count_col}"
                ),
                ["lang", join_key],
            )
        )
    phrase_count, left_count, right_count = (
        f"cast({name} AS decimal(19, 0))" for name in "alr"
    )
    score_expr = f"({SCORE_SCALE} * {phrase_count} * {phrase_count}) div ({left_count} * {right_count}) AS score"
    scored = splits.groupBy("lang", "phrase").agg(
        *columns(a="max(a)", weakest=f"min(struct({score_expr}, cut, l, r))")
    )
    joined = scored.join(totals, ["lang", "phrase"], "left").join(
        left_extensions, ["lang", "phrase"], "left"
    )
    is_fragment_expr = f"100 * greatest(longer_left, longer_right, 0) >= {config.fragment_percent} * a AS is_fragment"
    flagged = materialize(
        joined.selectExpr("lang", "phrase", "a", "weakest.*", is_fragment_expr)
    )
    word_totals = materialize(
        totals.filter("phrase = ''").selectExpr("lang", "total AS n")
    )
    return flagged.join(word_totals, "lang").select(
        "lang", "phrase", "a", "l", "r", "n", "score", "is_fragment"
    )


def _merged_stripes(documents: DataFrame, config: MiningConfig) -> DataFrame:
    """Return the stripe partitions of the empty prefix and all frequent prefixes, keeping only frequent next words."""
    texts = documents.select(
        F.nvl(F.make_valid_utf8("lang"), F.lit(UNDETERMINED_LANGUAGE)), sanitize_text()
    ).toDF("lang", "text")
    prefix_filter = stripes.PrefixFilter(shuffle_partitions(texts))
    levels = []
    for size in range(config.most_words):
        if levels:
            prefix_filter = _collect_prefix_stats(
                levels[-1], size, prefix_filter.buckets
            )
        broadcast_filter = texts.sparkSession.sparkContext.broadcast(prefix_filter)
        partial_stripes = texts.mapInArrow(
            partial(stripes.make_stripes, broadcast_filter), stripes.PACKED_SCHEMA
        )
        shuffled = partial_stripes.repartitionById(
            prefix_filter.buckets, "bucket"
        ).sortWithinPartitions("bucket")
        merged = shuffled.mapInArrow(
            partial(stripes.merge_stripes, config.least_count), stripes.MERGED_SCHEMA
        )
        lang_expr = "string(unhex(substring_index(prefix, ' ', 1)))"
        prefix_expr = "nvl(get(split(prefix, ' ', 2), 1), '')"
        levels.append(
            materialize(
                merged.selectExpr(
                    *alias_expressions(lang=lang_expr, prefix=prefix_expr),
                    "total",
                    "next",
                )
            )
        )
    return reduce(DataFrame.union, levels)


def _get_phrase_extensions(stripes_df: DataFrame) -> DataFrame:
    exploded = stripes_df.selectExpr("lang", "prefix", "explode(next) AS (word, a)")
    phrases = exploded.selectExpr(
        "lang", "concat_ws(' ', nullif(prefix, ''), word) AS phrase", "a"
    )
    return phrases.withColumn("words", F.split("phrase", " "))


def _collect_prefix_stats(
    stripes_df: DataFrame, size: int, buckets: int
) -> stripes.PrefixFilter:
    """Build the next pass's Bloom filter and hot-key list from the frequent extensions in `stripes_df`.

    Both tables collected to the driver are bounded in size.
    """
    frequent_phrases = _get_phrase_extensions(stripes_df).selectExpr(
        f"{stripes.PHRASE_HASH} AS hash", "a"
    )
    num_phrases, total_count = frequent_phrases.selectExpr(
        "count(*)", "nvl(sum(a), 0)"
    ).first()
    cells = np.zeros(
        min(1 << (num_phrases // _PHRASES_PER_CELL).bit_length(), MOST_FILTER_CELLS),
        np.int64,
    )
    by_cell = frequent_phrases.groupBy(*columns(cell=f"int(hash & {len(cells) - 1})"))
    cell_masks = by_cell.agg(
        *columns(bits=f"bit_or({stripes.BLOOM_FILTER_MASK})")
    ).toArrow()
    cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()

    max_per_partition = total_count // (_PARTITIONS_PER_BUCKET * buckets) + 1
    hot_keys = (
        frequent_phrases.filter(F.col("a") > max_per_partition)
        .selectExpr("hash", f"a div {max_per_partition} + 1 AS parts")
        .toArrow()
    )
    hashes, partition_counts = (
        column.to_numpy().view(np.uint64) for column in hot_keys.columns
    )
    return stripes.PrefixFilter(
        buckets, size, cells.view(np.uint64), hashes, partition_counts
    )
