"""Shared model utilities: daily activity features, linear scoring and metrics reporting."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    expr,
    floor,
    lag,
    lead,
    lit,
    struct,
)

from dexloom.config import DAY
from dexloom.sources import files

log = logging.getLogger("dexloom.models")


@dataclass(frozen=True)
class LinearModel:
    """A weighted sum of feature columns."""

    intercept: float
    weights: dict[str, float]

    def score(self) -> Column:
        """Return the intercept plus the weighted features as a column expression."""
        terms = (weight * col(name) for name, weight in self.weights.items())
        return sum(terms, lit(self.intercept))


def assemble_features(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Add the `features` vector that Spark's estimators train on."""
    return VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(df)


def report_metrics(spark: SparkSession, metrics: dict, model_dir: str) -> None:
    """Log a model's metrics for the held-out day and save them to `<model_dir>/quality`."""
    log.info("Held-out quality of %s: %s", model_dir, metrics)
    files.save_json(spark, metrics, f"{model_dir}/quality")


def count_daily_events(events: DataFrame, key: str, cutoff: int) -> DataFrame:
    """Count events per key and `day`. Day 0 starts at the cutoff, and later days are excluded."""
    return (
        events.filter(col(key).isNotNull() & (col("created_at") < cutoff + DAY))
        .groupBy(key, floor((col("created_at") - cutoff) / DAY).alias("day"))
        .agg(
            count("*").alias("events"), F.max(col("created_at") - cutoff).alias("last")
        )
    )


def get_training_days(daily_counts: DataFrame) -> list[int]:
    """Return the sorted days before the cutoff that have at least one event."""
    return sorted(daily_counts.filter("day < 0").agg(collect_set("day")).first()[0])


def build_activity_features(
    daily_counts: DataFrame, key: str, days: Sequence[int]
) -> DataFrame:
    """Build each key's features as of the start of each of `days`, along with that day's `events`.

    Keys with no prior events are excluded. Rows for negative days are complete before the cutoff,
    so they are safe to train on. Running totals are computed for each key's active days and
    forward-filled to the following days, up to and including the next active one.
    """
    window = Window.partitionBy(key).orderBy("day")
    day_entry = struct("day", "events")
    day_literals = ", ".join(f"{day}L" for day in days)
    running_totals = daily_counts.withColumns(
        {
            "all_days": F.sum("events").over(window),
            "active_days": count("*").over(window),
            "first_day": F.min("day").over(window),
            "recent": array(
                *(lag(day_entry, offset).over(window) for offset in range(3))
            ),
            "next": lead(day_entry).over(window),
            "days": expr(f"CAST(array({day_literals}) AS array<bigint>)"),
        }
    )
    fill_days_expr = (
        "filter(days, later -> later > day AND (next IS NULL OR later <= next.day))"
    )
    return running_totals.withColumn("today", explode(expr(fill_days_expr))).selectExpr(
        key,
        "today",
        "if(today = day + 1, events, 0) AS last_day",
        "if(today = next.day, next.events, 0) AS events",
        "aggregate(recent, 0L, (n, past) -> n + if(today - past.day <= 3, past.events, 0))"
        " AS last_3_days",
        "all_days",
        "active_days",
        "today - first_day AS known_days",
        f"today * {DAY} - last AS idle_seconds",
    )
