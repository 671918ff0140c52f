"""Anomaly scores for swaps that may be attempts to manipulate a published price.

A price is set by the last few trades before a build. Manipulating it takes a trade at an unusual
rate shortly before the build, either very large to move the pool or very small to minimize cost.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    hypot,
    lit,
    log,
    log1p,
    percentile_approx,
    pmod,
)

from dexloom.config import MARKET, Market
from dexloom.functions.amounts import as_double, zero_if_null
from dexloom.operators import pools, trades
from dexloom.operators.frames import join_skewed
from dexloom.sources.scratch import materialize
from dexloom.sources.tables import Tables

# Lower bounds on a group's spread, on a natural log scale: 2% for rates and a factor of e for
# sizes. They prevent small deviations from becoming outliers in groups of near-equal values.
MIN_RATE_SPREAD = 0.02
MIN_SIZE_SPREAD = 1.0
# The interquartile range of a normal distribution, in standard deviations.
IQR_PER_STDDEV = 1.349
ANOMALY_THRESHOLD = 6.0


def _with_robust_z_score(
    rows: DataFrame, group_col: str, value: Column, min_spread: float, name: str
) -> DataFrame:
    """Add the absolute robust z-score of `value`, based on its group's median and IQR."""
    approx_quartiles = percentile_approx(value, [0.25, 0.5, 0.75], 1_000)
    group_stats = rows.groupBy(group_col).agg(approx_quartiles.alias("_q"))
    quartiles = col("_q")
    spread = greatest((quartiles[2] - quartiles[0]) / IQR_PER_STDDEV, lit(min_spread))
    z_score = F.abs(value - quartiles[1]) / spread
    return (
        join_skewed(rows, group_stats, group_col, "left")
        .withColumn(name, z_score)
        .drop("_q")
    )


def swap_anomalies(
    spark: SparkSession, data_dir: str, market: Market = MARKET
) -> DataFrame:
    """Score every swap by how unusual its rate, size and timing are.

    `rate_score` compares fill ratios within a pool, and `size_score` compares amounts across sales
    of the same token. `timing_score` rises from 0 just after a build to 1 at the next, and at most
    doubles the `score`. Components that cannot be computed are null and count as zero.
    """
    tables = Tables(spark, data_dir)
    swaps = tables.swaps.select("id", "created_at", *trades.SIDE_COLUMNS)
    fills = pools.with_fill_metrics(swaps, tables.syncs, tables.messages, tables.pairs)
    fills = materialize(fills.select("id", "pool", "fill_ratio"))
    rate_scores = _with_robust_z_score(
        fills, "pool", log("fill_ratio"), MIN_RATE_SPREAD, "rate_score"
    )
    log_amount = log(as_double("src_amount"))
    size_scores = _with_robust_z_score(
        swaps, "src_token", log_amount, MIN_SIZE_SPREAD, "size_score"
    )

    seconds_until_build = pmod(-col("created_at"), market.build_seconds)
    timing_score = 1 - log1p(seconds_until_build) / log(lit(market.build_seconds))
    score = hypot(zero_if_null("rate_score"), zero_if_null("size_score")) * (
        1 + zero_if_null(timing_score)
    )
    return size_scores.join(rate_scores, "id", "left").select(
        "id",
        "pool",
        "fill_ratio",
        "rate_score",
        "size_score",
        timing_score.alias("timing_score"),
        score.alias("score"),
        (score > ANOMALY_THRESHOLD).alias("is_flagged"),
    )
