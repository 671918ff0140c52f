"""Predict trader retention and per-token swap counts for the day after a cutoff.

Both models train on every day before the cutoff, using only features from earlier days. The
day after the cutoff is held out and used only for evaluation.
"""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    expm1,
    expr,
    greatest,
    lit,
    log1p,
)

from dexloom.config import TRAINING_CUTOFF
from dexloom.models import base
from dexloom.models.base import LinearModel
from dexloom.operators import trades
from dexloom.sources import files, scratch
from dexloom.sources.tables import Tables

FEATURES = {
    "log_idle_hours": "log1p(idle_seconds / 3600)",
    "log_last_day": "log1p(last_day)",
    "log_last_3_days": "log1p(last_3_days)",
    "log_all_days": "log1p(all_days)",
    "log_daily_mean": "log1p(all_days / known_days)",
    "log_active_days": "log1p(active_days)",
}
# Fallback models, used when there is too little history to train on.
BASELINE_RETURN_MODEL = LinearModel(1.0, {"log_idle_hours": -0.5})
BASELINE_ACTIVITY_MODEL = LinearModel(0.0, {"log_last_day": 1.0})


def _build_features(
    daily_counts: DataFrame, key: str, days: Sequence[int]
) -> DataFrame:
    columns = {name: expr(formula) for name, formula in FEATURES.items()}
    return base.build_activity_features(daily_counts, key, days).withColumns(columns)


def _fit_linear_model(
    daily_counts: DataFrame,
    key: str,
    label: Column,
    estimator: LogisticRegression | LinearRegression,
) -> LinearModel | None:
    features = _build_features(daily_counts, key, base.get_training_days(daily_counts))
    examples, metrics = scratch.materialize_with_metrics(
        features.select(*FEATURES, label.cast("double").alias("label")),
        is_varied=F.min("label") < F.max("label"),
    )
    if not metrics["is_varied"]:
        return None
    model = estimator.fit(base.assemble_features(examples, FEATURES))
    weights = model.coefficients.toArray().tolist()
    return LinearModel(model.intercept, dict(zip(FEATURES, weights)))


def fit_return_model(daily_counts: DataFrame) -> LinearModel:
    """Fit the log-odds that a trader swaps on the next day, from `count_daily_events` by sender."""
    estimator = LogisticRegression(regParam=1e-3, tol=1e-4)
    return (
        _fit_linear_model(daily_counts, "sender", col("events") > 0, estimator)
        or BASELINE_RETURN_MODEL
    )


def predict_return_probability(
    model: LinearModel, daily_counts: DataFrame
) -> DataFrame:
    """Predict each known trader's `probability` of swapping on the day after the cutoff."""
    return _build_features(daily_counts, "sender", (0,)).select(
        col("sender").alias("trader"),
        col("all_days").alias("past_swaps"),
        "idle_seconds",
        (col("events") > 0).alias("came_back"),
        (1 / (1 + exp(-model.score()))).alias("probability"),
    )


def fit_activity_model(daily_counts: DataFrame) -> LinearModel:
    """Fit a regression for ln(1 + next-day swap count), from `count_daily_events` by token."""
    estimator = LinearRegression(regParam=1e-3, solver="normal")
    return (
        _fit_linear_model(daily_counts, "token", log1p("events"), estimator)
        or BASELINE_ACTIVITY_MODEL
    )


def predict_activity(model: LinearModel, daily_counts: DataFrame) -> DataFrame:
    """Predict each known token's swap count (`forecast`) for the day after the cutoff."""
    return _build_features(daily_counts, "token", (0,)).select(
        "token",
        col("last_day").alias("previous_swaps"),
        col("events").alias("actual_swaps"),
        expm1(greatest(model.score(), lit(0.0))).alias("forecast"),
    )


def trader_return_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: int = TRAINING_CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict which traders swap again the next day. Saves the model and its held-out metrics."""
    model_dir = model_dir or scratch.new_folder(spark)
    swaps = Tables(spark, data_dir).swaps
    daily_counts = scratch.materialize(base.count_daily_events(swaps, "sender", cutoff))
    model = fit_return_model(daily_counts)
    files.save_json(spark, asdict(model), f"{model_dir}/model")

    label = col("came_back").cast("double")
    predictions, metrics = scratch.materialize_with_metrics(
        predict_return_probability(model, daily_counts),
        traders=count("*"),
        came_back=count_if("came_back"),
        brier_score=avg(F.pow(col("probability") - label, 2)),
    )
    if 0 < metrics["came_back"] < metrics["traders"]:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
        metrics["area_under_roc"] = evaluator.evaluate(
            predictions.withColumn("label", label)
        )
    base.report_metrics(spark, metrics, model_dir)
    return predictions


def token_activity_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: int = TRAINING_CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Forecast each token's next-day swap count. Saves the model and its held-out metrics."""
    model_dir = model_dir or scratch.new_folder(spark)
    token_swaps = trades.token_sides(Tables(spark, data_dir).swaps)
    daily_counts = scratch.materialize(
        base.count_daily_events(token_swaps, "token", cutoff)
    )
    model = fit_activity_model(daily_counts)
    files.save_json(spark, asdict(model), f"{model_dir}/model")

    def compute_msle(prediction_col: str) -> Column:
        return avg(F.pow(log1p(prediction_col) - log1p("actual_swaps"), 2))

    forecasts, metrics = scratch.materialize_with_metrics(
        predict_activity(model, daily_counts),
        tokens=count("*"),
        mean_squared_log_error=compute_msle("forecast"),
        error_of_repeating_yesterday=compute_msle("previous_swaps"),
    )
    base.report_metrics(spark, metrics, model_dir)
    return forecasts
