"""Multinomial naive Bayes classifier that predicts weakness categories from titles.

Priors are unsmoothed, token counts use Laplace (add-one) smoothing, and out-of-vocabulary tokens still
lower a class's score. MLlib's model handles priors and out-of-vocabulary tokens differently, so this
one is implemented with plain aggregations and joins.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cvelake.functions.sql import columns, literals, alias_expressions
from cvelake.functions.text import NULL_PLACEHOLDERS, trim, words
from cvelake.operators.parallel import side_by_side
from cvelake.operators.projection import with_global_aggregate
from cvelake.operators.sizing import repartition_if_needed
from cvelake.operators.skew import salted_join
from cvelake.operators.staging import stage, stage_table

NO_PREDICTION = "Unknown"
CLASSES_PER_BLOCK = 16

# Words too common in vulnerability titles to distinguish between categories.
STOP_WORDS = """
    the a an and or of to in for on with by via from at as is are be was were this that these those
    vulnerability vulnerabilities issue bug attack remote local privilege escalation denial service dos
    code execution rce information disclosure leak overflow buffer command injection authentication
    bypass default config configuration file read write arbitrary server client kernel
""".split()


def with_tokens(titles_df: DataFrame) -> DataFrame:
    """Replace `title` with `tokens`: its unigrams and bigrams after stop word removal."""
    unigrams_expr = f"filter({words('title', shortest=2)}, word -> word NOT IN ({literals(STOP_WORDS)}))"
    bigrams_expr = "transform(slice(words, 2, size(words)), (word, index) -> words[index] || '_' || word)"
    words_df = titles_df.selectExpr(
        "* EXCEPT (title)", f"coalesce({unigrams_expr}, array()) AS words"
    )
    return words_df.selectExpr(
        "* EXCEPT (words)", f"concat(words, {bigrams_expr}) AS tokens"
    )


def token_counts(titles_df: DataFrame, key: str, count_column: str) -> DataFrame:
    """Count the occurrences of each title token, grouped by `key`."""
    tokens_df = with_tokens(titles_df.select(key, "title")).selectExpr(
        key, "explode_outer(tokens) AS token"
    )
    return (
        tokens_df.filter("token IS NOT NULL")
        .groupBy(key, "token")
        .agg(*columns(**{count_column: "count(*)"}))
    )


def filter_labelled(
    df: DataFrame,
    ignored: Sequence[str] = ("unknown",),
    placeholders: Sequence[str] = NULL_PLACEHOLDERS,
) -> DataFrame:
    """Return the labelled training rows with `category` trimmed. `ignored` labels match case-insensitively."""
    trimmed_df = df.selectExpr("* EXCEPT (category)", f"{trim('category')} AS category")
    return trimmed_df.filter(_is_valid_label("category", ignored, placeholders))


def train(examples: DataFrame, key: str) -> DataFrame:
    """Fit the model and return one row per category and token. A category with no tokens gets one null-token row.

    `class_rank` orders the categories by their minimum `key` and is used as the tie-breaker.
    """
    token_counts_df = stage(
        token_counts(repartition_if_needed(examples, key), "category", "token_count")
    )
    class_sizes_df = examples.groupBy("category").agg(
        *columns(class_rows="count(*)", first_example=f"min({key})")
    )
    token_totals_df = token_counts_df.groupBy("category").agg(
        *columns(class_tokens="sum(token_count)")
    )
    # These unpartitioned windows only process one row per class.
    window_exprs = alias_expressions(
        class_rank="row_number() OVER (ORDER BY first_example, category)",
        examples="sum(class_rows) OVER ()",
    )
    classes_df = stage_table(
        class_sizes_df.join(token_totals_df, "category", "left").selectExpr(
            "*", *window_exprs
        )
    )
    model = salted_join(token_counts_df, classes_df, "category", "token").unionByName(
        classes_df.filter("class_tokens IS NULL"), allowMissingColumns=True
    )
    model = with_global_aggregate(
        model,
        "vocabulary_size",
        "greatest(count(DISTINCT token), 1)",
        over=token_counts_df,
    )
    return model.selectExpr(
        "category",
        "token",
        "coalesce(token_count, 0) AS token_count",
        "class_rows",
        "coalesce(class_tokens, 0) AS class_tokens",
        "vocabulary_size",
        "ln(class_rows / examples) AS log_prior",
        "ln((token_count + 1) / (class_tokens + vocabulary_size)) AS log_likelihood",
        "class_rank",
    )


def predict(titles_df: DataFrame, model: DataFrame, key: str) -> DataFrame:
    """Replace `title` with `predicted_category` and `log_score`; `key` must be unique in `titled`.

    A class's score is a base, from its prior and the number of tokens, plus a gain for each token that it
    has seen. Classes are summed a block at a time, as columns, which keeps the join near one row per token.
    """
    passthrough_columns = [name for name in titles_df.columns if name != "title"]
    class_exprs = (
        "class_rank",
        "category",
        "log_prior",
        "-ln(class_tokens + vocabulary_size) AS unseen",
    )
    tokens_df, gains_df, classes_df = side_by_side(
        model.sparkSession,
        lambda: stage(with_tokens(repartition_if_needed(titles_df, key))),
        lambda: stage_table(_token_gains(model)),
        lambda: stage_table(model.selectExpr(*class_exprs).distinct()),
    )
    matched_gains_df = salted_join(
        tokens_df.selectExpr(*passthrough_columns, "explode(tokens) AS token"),
        gains_df,
        "token",
        key,
    ).drop("token")
    sum_exprs = ", ".join(f"sum(weight_{slot})" for slot in range(CLASSES_PER_BLOCK))
    score_terms_df = _base_scores(
        tokens_df, classes_df, passthrough_columns
    ).unionByName(matched_gains_df)
    block_scores_df = score_terms_df.groupBy(*passthrough_columns, "block").agg(
        *columns(scores=f"array({sum_exprs})")
    )
    class_names_df = classes_df.selectExpr(
        "class_rank", "category AS predicted_category"
    )
    predictions_df = salted_join(
        _select_best_class(block_scores_df, passthrough_columns),
        class_names_df,
        "class_rank",
        key,
        "left",
    )
    return predictions_df.select(
        *passthrough_columns, "predicted_category", "log_score"
    ).fillna(NO_PREDICTION, "predicted_category")


def compute_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute prediction accuracy against the untrimmed `label`, weighting each row by `copies`."""
    has_valid_label = _is_valid_label("label", ("unknown",), NULL_PLACEHOLDERS)
    counts_df = predictions.selectExpr(
        *alias_expressions(
            total_rows="coalesce(sum(copies), 0)",
            known_rows=f"coalesce(sum(copies) FILTER (WHERE {has_valid_label}), 0)",
            correct_rows=f"coalesce(sum(copies) FILTER (WHERE {has_valid_label} AND label = predicted_category), 0)",
        )
    )
    return counts_df.selectExpr("*", "try_divide(correct_rows, known_rows) AS accuracy")


def _token_gains(model: DataFrame) -> DataFrame:
    """Return each class's log-likelihood gain over an unseen token, with one row per token and block."""
    return _pivot_by_block(
        model.filter("token IS NOT NULL"), ["token"], weight="ln(token_count + 1)"
    )


def _base_scores(
    tokens_df: DataFrame, classes_df: DataFrame, passthrough_columns: list[str]
) -> DataFrame:
    """Return class scores per title and block, treating all tokens as unseen. Titles with no tokens score null."""
    blocks_df = _pivot_by_block(classes_df, [], prior="log_prior", unseen="unseen")
    with_blocks_df = with_global_aggregate(
        tokens_df, "blocks", "collect_list(struct(*))", over=blocks_df
    )
    exploded_df = with_blocks_df.selectExpr(
        *passthrough_columns,
        "size(tokens) AS length",
        "inline_outer(if(size(tokens) > 0, blocks, NULL))",
    )
    weight_exprs = (
        f"prior_{slot} + length * unseen_{slot} AS weight_{slot}"
        for slot in range(CLASSES_PER_BLOCK)
    )
    return exploded_df.selectExpr(*passthrough_columns, "block", *weight_exprs)


def _pivot_by_block(
    per_class_df: DataFrame, keys: list[str], **value_exprs: str
) -> DataFrame:
    """Pivot to one row per key and block of classes, with one column per value and class in the block."""
    pivot_exprs = {
        f"{name}_{slot}": f"max({expr}) FILTER (WHERE (class_rank - 1) % {CLASSES_PER_BLOCK} = {slot})"
        for name, expr in value_exprs.items()
        for slot in range(CLASSES_PER_BLOCK)
    }
    return per_class_df.groupBy(
        *keys, *columns(block=f"(class_rank - 1) div {CLASSES_PER_BLOCK}")
    ).agg(*columns(**pivot_exprs))


def _select_best_class(
    block_scores_df: DataFrame, passthrough_columns: list[str]
) -> DataFrame:
    """Return the top-scoring class and its score for each title, breaking ties by lowest `class_rank`.

    Scores are compared to nine decimal places so that floating-point summation order cannot break a tie.
    """
    rounded_df = block_scores_df.selectExpr(
        "*", "transform(scores, score -> rint(score * 1e9)) AS levels"
    )
    block_max_df = rounded_df.selectExpr(
        "*",
        *alias_expressions(
            level="array_max(levels)",
            slot="int(array_position(levels, array_max(levels)))",
        ),
    )
    ranking_expr = f"struct(level, -(block * {CLASSES_PER_BLOCK} + slot) AS seniority, element_at(scores, slot) AS score)"
    best_df = block_max_df.groupBy(*passthrough_columns).agg(
        *columns(best=f"max({ranking_expr})")
    )
    return best_df.selectExpr(
        *passthrough_columns, "-best.seniority AS class_rank", "best.score AS log_score"
    )


def _is_valid_label(
    column: str, ignored: Sequence[str], placeholders: Sequence[str]
) -> str:
    return f"{column} NOT IN ({literals(['', *placeholders])}) AND lower({column}) NOT IN ({literals(ignored)})"
