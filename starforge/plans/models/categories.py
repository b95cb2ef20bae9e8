"""Category prediction from product names, for products that are uncategorised in the catalogue."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.learning import classify_naive_bayes
from starforge.plans import extracts
from starforge.sources.scratch import materialize
from starforge.sources.shop import Source

_log = logging.getLogger(__name__)


def _build_examples(source: Source, snapshot: DataFrame) -> DataFrame:
    # Uppercasing before lowercasing also normalises variants such as the German sharp s and SS.
    tokens = F.array_remove(F.split(F.lower(F.upper("product_name")), " "), "")
    return extracts.with_categories(source, snapshot).select(
        "product_id", tokens.alias("words"), F.col("product_category").alias("label")
    )


def predict_categories(source: Source) -> DataFrame:
    """Train naive Bayes on the earliest snapshot's labelled products and classify all products in the latest one."""
    earliest_snapshot = source.snapshot(min(source.snapshot_dates, default=None))
    training_examples = _build_examples(source, earliest_snapshot).filter(
        F.isnotnull("label")
    )
    scoring_examples = _build_examples(source, source.latest_snapshot())
    return (
        classify_naive_bayes(
            training_examples, scoring_examples, "product_id", "predicted_category"
        )
        .join(
            training_examples.selectExpr("product_id", "true AS trained"),
            "product_id",
            "left",
        )
        .selectExpr(
            "product_id",
            "label AS known_category",
            "trained IS NULL AS held_out",
            "predicted_category",
        )
    )


def compute_holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the count and prediction accuracy of held-out products that have a known category."""
    holdout = predictions.filter(F.col("held_out") & F.isnotnull("known_category"))
    is_correct = F.col("predicted_category").eqNullSafe(F.col("known_category"))
    return holdout.agg(
        F.count("*").alias("product_count"),
        F.avg(is_correct.cast("double")).alias("accuracy"),
    )


def product_category_prediction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the known and predicted category of every current product, and log the holdout accuracy."""
    predictions = materialize(
        predict_categories(Source(spark, source_dir)), "predictions"
    )
    _log.info(
        "Accuracy on %d held-out products: %s",
        *compute_holdout_accuracy(predictions).collect()[0]
    )
    return predictions


def product_category_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the category prediction accuracy on held-out products."""
    return compute_holdout_accuracy(predict_categories(Source(spark, source_dir)))
