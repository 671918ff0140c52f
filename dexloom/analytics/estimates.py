"""Approximate metrics: active traders, trade size quantiles, heavy hitters and token similarity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, percentile_approx

from dexloom.config import MARKET, PERIOD_BUILDS, Market
from dexloom.functions.amounts import to_whole_tokens
from dexloom.functions.clock import utc_day
from dexloom.operators import rating_series, similarity, trades
from dexloom.operators.spans import totals_per_build, window_spans
from dexloom.sources.scratch import materialize
from dexloom.sources.tables import Tables

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# With this sketch size, each account's count is off by at most 0.1% of the total messages.
TRACKED_ACCOUNTS = 3_000


def approx_active_traders(
    spark: SparkSession,
    data_dir: str,
    builds: range = PERIOD_BUILDS,
    market: Market = MARKET,
) -> DataFrame:
    """Count distinct traders per token over each build's 24-hour window.

    The result happens to be exact: counting trader activity spans is cheaper than merging
    72 sketches for every token and build.
    """
    trader_spans = rating_series.compute_trader_spans(
        window_spans(Tables(spark, data_dir).swaps, builds, market)
    )
    return totals_per_build(trader_spans, ["token"], builds.step).selectExpr(
        "timestamp_seconds(build) AS build_time", "token", "spans AS active_traders"
    )


def approx_trade_size_quantiles(
    spark: SparkSession, data_dir: str, market: Market = MARKET
) -> DataFrame:
    """Estimate each token's p50, p90 and p99 trade size using mergeable sketches."""
    trade_size = to_whole_tokens("amount_native", market.native_decimals)
    quantiles = percentile_approx(trade_size, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        trades.native_trades(Tables(spark, data_dir).swaps, market)
        .groupBy("token")
        .agg(count("*").alias("trades"), quantiles.alias("sizes"))
        .selectExpr(
            "token",
            "trades",
            "sizes[0] AS size_p50",
            "sizes[1] AS size_p90",
            "sizes[2] AS size_p99",
        )
    )


def approx_heavy_accounts(
    spark: SparkSession, data_dir: str, percent: int = 1
) -> DataFrame:
    """Find accounts that send at least `percent` percent of a day's messages.

    A daily top-k sketch selects candidates, and a second scan computes exact counts for only
    those accounts. This avoids shuffling the long tail of accounts.
    """
    sent_messages = (
        Tables(spark, data_dir)
        .messages.filter("created_at IS NOT NULL AND src <> ''")
        .select(
            utc_day(col("created_at")).alias("event_day"), col("src").alias("account")
        )
    )
    # Sketch error is well below half the threshold, so every heavy hitter stays in the top k.
    top_k = 2 * 100 // percent
    top_accounts = expr(
        f"approx_top_k(account, {top_k}, {TRACKED_ACCOUNTS}).item AS accounts"
    )
    candidates = materialize(
        sent_messages.groupBy("event_day")
        .agg(count("*").alias("day_messages"), top_accounts)
        .select("event_day", explode("accounts").alias("account"), "day_messages")
    )
    return (
        sent_messages.join(candidates, ["event_day", "account"])
        .groupBy("event_day", "account")
        .agg(count("*").alias("messages"), F.max("day_messages").alias("day_messages"))
        .filter(col("messages") * 100 >= col("day_messages") * percent)
    )


def approx_audience_overlap(
    spark: SparkSession, data_dir: str, min_overlap: float = 0.3, min_audience: int = 10
) -> DataFrame:
    """Find pairs of tokens that are traded by largely the same wallets.

    A few pairs near `min_overlap` may be missed, but the overlap of each returned pair is exact.
    """
    swap_sides = trades.token_sides(
        Tables(spark, data_dir).swaps.filter("sender IS NOT NULL")
    )
    token_traders = swap_sides.selectExpr("token AS owner", "sender AS member")
    pairs = similarity.find_similar_sets(token_traders, min_overlap, min_audience)
    return pairs.toDF("token_a", "token_b", "overlap")
