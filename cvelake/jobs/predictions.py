"""Train the title model and use it to predict categories."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from cvelake.defaults import utc_now
from cvelake.errors import NoDataError
from cvelake.functions.sql import columns, literal
from cvelake.jobs.runs import JobResult, report_result
from cvelake.operators.projection import with_columns
from cvelake.operators.staging import stage
from cvelake.plans import classifier
from cvelake.plans.silver import UNLABELLED_CATEGORY, union_unchanged_rows
from cvelake.reports.quality import prediction_stats
from cvelake.schemas import SILVER, TITLE_MODEL, require_columns
from cvelake.sources.warehouse import Warehouse

# Takes `cve_id`, `title` and `description`; returns `cve_id` and `predicted_category`, one row per CVE.
Predictor = Callable[[DataFrame], DataFrame]

PREDICTED = "predicted"


def train_title_model(
    warehouse: Warehouse, training_df: DataFrame, order_by: str
) -> JobResult:
    """Train on rows from `classifier.filter_labelled` and save the model. `order_by` is used to break ties."""
    written = warehouse[TITLE_MODEL].write(
        classifier.train(training_df, order_by), "replace"
    )
    if not written.count:
        raise NoDataError("no row has a label to train on")
    return report_result(
        "train title model", written.publish().rows, model_rows=written.count
    )


def evaluate_title_model(
    warehouse: Warehouse, df: DataFrame, order_by: str | None = None
) -> DataFrame:
    """Train on the labelled rows of `df`, predict on all of its rows and compute the accuracy.

    Ties go to the class that occurs first, by `order_by` if given and in read order otherwise.
    """
    require_columns(df, "the training data", "title", "category")
    indexed_df = df.selectExpr(
        "title", "category", f"{order_by or 'monotonically_increasing_id()'} AS place"
    )
    model = train_title_model(
        warehouse, classifier.filter_labelled(indexed_df), "place"
    ).rows
    grouped_df = df.groupBy("title", *columns(label="category")).agg(
        *columns(copies="count(*)")
    )
    eval_df = stage(
        grouped_df.selectExpr("*", "monotonically_increasing_id() AS case_id")
    )
    return classifier.compute_accuracy(classifier.predict(eval_df, model, "case_id"))


def build_title_predictor(warehouse: Warehouse) -> Predictor:
    """Build a predictor trained on silver's current labels, never on earlier predictions."""
    training_df = classifier.filter_labelled(
        warehouse.read(SILVER),
        ignored=("unknown", UNLABELLED_CATEGORY),
        placeholders=(),
    )
    model = train_title_model(warehouse, training_df, "cve_id").rows
    return lambda cves: classifier.predict(
        cves.select("cve_id", "title"), model, "cve_id"
    )


def fill_predictions(
    warehouse: Warehouse,
    predictor: Predictor | None = None,
    run_time: datetime | None = None,
) -> JobResult:
    """Fill in missing `predicted_category` values in silver and return all rows with their `merge_action`."""
    warehouse.check(SILVER)
    existing_df = warehouse.read(SILVER)
    pending_df = existing_df.filter("predicted_category IS NULL")
    predictions = (predictor or build_title_predictor(warehouse))(
        pending_df.select("cve_id", "title", "description")
    )
    updates_df = with_columns(
        pending_df.join(
            predictions.selectExpr("cve_id", "predicted_category AS guess"),
            "cve_id",
            "left",
        ),
        predicted_category=f"coalesce(guess, '{classifier.NO_PREDICTION}')",
        updated_at=literal(run_time or utc_now()),
        merge_action=literal(PREDICTED),
    )
    written = warehouse[SILVER].revise(updates_df).publish()
    silver = union_unchanged_rows(written.rows, existing_df)
    rate = prediction_stats(silver).first().prediction_rate
    return report_result(
        "fill predictions", silver, predicted=written.count, prediction_rate=rate
    )
