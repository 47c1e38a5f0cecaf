"""Queries that predict weakness categories from titles."""

from pyspark.sql import DataFrame, SparkSession

from cvelake.jobs.predictions import (
    PREDICTED,
    evaluate_title_model,
    fill_predictions,
    train_title_model,
)
from cvelake.plans import classifier
from cvelake.queries.inputs import read, working_copy
from cvelake.schemas import SCRAPED_RECORDS, SILVER


def title_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unigrams and bigrams that the classifier extracts from each record's title."""
    counts_df = classifier.token_counts(
        _read_titles(spark, data_dir), "record_id", "occurrences"
    )
    return counts_df.selectExpr("record_id", "token", "int(occurrences) AS occurrences")


def title_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the title model on the labelled records, store it and return the stored model."""
    return _train_model(spark, data_dir).drop("class_rank")


def title_category_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each record's category from its title."""
    return classifier.predict(
        _read_titles(spark, data_dir), _train_model(spark, data_dir), "record_id"
    )


def title_classifier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the model, predict every record and report how many predictions match their labels."""
    return evaluate_title_model(
        working_copy(spark, data_dir),
        read(spark, data_dir, SCRAPED_RECORDS),
        "record_id",
    )


def silver_fill_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in missing predictions in silver using a model trained on silver's labels."""
    filled_df = fill_predictions(working_copy(spark, data_dir, SILVER)).rows
    return filled_df.selectExpr(
        "cve_id",
        "category",
        "predicted_category",
        f"merge_action = '{PREDICTED}' AS was_filled",
    )


def _read_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read titles deduplicated by `record_id`; redelivered rows are exact duplicates."""
    return (
        read(spark, data_dir, SCRAPED_RECORDS)
        .select("record_id", "title")
        .dropDuplicates(["record_id"])
    )


def _train_model(spark: SparkSession, data_dir: str) -> DataFrame:
    training_df = classifier.filter_labelled(read(spark, data_dir, SCRAPED_RECORDS))
    return train_title_model(
        working_copy(spark, data_dir), training_df, "record_id"
    ).rows
