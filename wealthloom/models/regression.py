"""Impute missing values with linear regression and evaluate the fitted model."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    percentile_approx,
    when,
)

from wealthloom.sources.exports import CsvExport, ModelExport

MODEL_DIR = "model"
SCORES_DIR = "scores"

# A small ridge penalty keeps the fit solvable with collinear features or very few samples.
_RIDGE_PENALTY = 0.01


def assign_split(id_column: str) -> Column:
    """Assign each row to the ``unlabelled``, ``test`` or ``train`` split.

    Rows with a null ``label`` are unlabelled. Of the rest, IDs ending in a digit form the test set.
    Unlike a random split, this is deterministic across runs and partitionings.
    """
    return (
        when(col("label").isNull(), "unlabelled")
        .when(col(id_column).rlike(r"[0-9]\z"), "test")
        .otherwise("train")
    )


def fit_and_predict(
    examples: DataFrame,
    feature_columns: Sequence[str],
    bounds: tuple[float, float],
    artifact_dir: str,
) -> DataFrame:
    """Fit ``label`` on the training split and add ``prediction``, clipped to ``bounds``, to all rows.

    The model is saved along with its test mean absolute error and that of a baseline that always
    predicts the training median. With no training rows, nothing is saved and predictions are null.
    """
    train = examples.filter(col("split") == "train")
    median = train.agg(percentile_approx("label", 0.5)).first()[0]
    if median is None:
        return examples.withColumn("prediction", lit(None).cast("double"))

    assembler = VectorAssembler(inputCols=list(feature_columns), outputCol="features")
    regression = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY)
    model = Pipeline(stages=[assembler, regression]).fit(train)
    ModelExport(train.sparkSession, artifact_dir, MODEL_DIR).save(model)

    predictions = predict(model, examples, bounds)
    metrics = predictions.filter(col("split") == "test").agg(
        count("*").alias("test_rows"),
        avg(F.abs(col("label") - col("prediction"))).alias("model_error"),
        avg(F.abs(col("label") - median)).alias("baseline_error"),
    )
    CsvExport(examples.sparkSession, artifact_dir, SCORES_DIR).save(metrics)
    return predictions


def predict(
    model: PipelineModel, examples: DataFrame, bounds: tuple[float, float]
) -> DataFrame:
    """Add the ``prediction`` of a fitted or reloaded model, clipped to ``bounds``."""
    lower_bound, upper_bound = map(lit, bounds)
    clipped = least(greatest("prediction", lower_bound), upper_bound)
    return model.transform(examples).withColumn("prediction", clipped).drop("features")
