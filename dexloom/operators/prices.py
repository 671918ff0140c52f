"""Compute token prices from recent trades and look up published prices."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, isnotnull, struct, when

from dexloom.config import Market
from dexloom.functions.amounts import safe_divide, round_to_whole_tokens, unit_price
from dexloom.operators import trades
from dexloom.operators.frames import join_skewed
from dexloom.operators.ordered import CUMULATIVE_FRAME

_PER_SECOND_KEYS = ["token", "direction", "created_at"]


def rank_seconds_by_recency(direct_legs: DataFrame) -> DataFrame:
    """Aggregate direct legs by token, direction and second, and add `recency_rank`.

    The rank is one plus the number of newer legs, so legs in the same second tie. Pre-aggregating
    limits even the hottest token to one row per direction and second of the time window.
    """
    recency_window = Window.partitionBy("token", "direction").orderBy(
        desc("created_at")
    )
    newer_leg_count = F.sum("legs").over(
        recency_window.rowsBetween(*CUMULATIVE_FRAME)
    ) - col("legs")
    return (
        direct_legs.groupBy(*_PER_SECOND_KEYS)
        .agg(
            count("*").alias("legs"),
            F.sum("amount_token").alias("amount_token"),
            F.sum("amount_native").alias("amount_native"),
        )
        .repartition("token")
        .withColumn("recency_rank", newer_leg_count + 1)
    )


def with_recency_rank(direct_legs: DataFrame, max_rank: int | None = None) -> DataFrame:
    """Add `recency_rank` to direct legs, optionally keeping only ranks up to `max_rank`.

    Legs with a null token are ranked as their own group.
    """
    join_key = struct(*_PER_SECOND_KEYS).alias("second")
    ranks = rank_seconds_by_recency(direct_legs).select(join_key, "recency_rank")
    if max_rank is not None:
        ranks = ranks.filter(col("recency_rank") <= max_rank)
    return direct_legs.select("*", join_key).join(ranks, "second").drop("second")


def compute_quotes(direct_legs: DataFrame, market: Market) -> DataFrame:
    """Compute one quote per token with a direct leg. See `with_quote` for the output columns."""
    is_recent = col("recency_rank") <= market.price_trades
    totals = (
        rank_seconds_by_recency(direct_legs)
        .groupBy("token")
        .agg(
            F.sum("amount_native").alias("amount_native"),
            F.sum(when(is_recent, col("amount_native"))).alias("recent_native"),
            F.sum(when(is_recent, col("amount_token"))).alias("recent_token"),
        )
    )
    return with_quote(totals, market)


def with_quote(totals: DataFrame, market: Market) -> DataFrame:
    """Derive `price_raw`, `direct_volume` and `is_significant` from per-token direct leg totals.

    The price is the volume-weighted average of the latest buys and sells, in smallest units. It is
    null if those trades have no token volume.
    """
    is_priced = expr("token IS NOT NULL AND recent_token > 0")
    volume = round_to_whole_tokens("amount_native", market.native_decimals)
    return totals.withColumns(
        {
            "is_priced": is_priced.eqNullSafe(True),
            "price_raw": when(is_priced, safe_divide("recent_native", "recent_token")),
            "direct_volume": volume,
            "is_significant": (
                is_priced & (volume > market.significant_volume)
            ).eqNullSafe(True),
        }
    ).drop("recent_native", "recent_token")


def with_unit_price(quotes: DataFrame, tokens: DataFrame, market: Market) -> DataFrame:
    """Add each `token`'s `price` in whole units, or null if the token has no metadata."""
    token_metadata = tokens.selectExpr("id AS token", "struct(decimals) AS known")
    price = unit_price("price_raw", "known.decimals", market.native_decimals)
    return quotes.join(token_metadata, "token", "left").select(
        *quotes.columns, when(isnotnull("known"), price).alias("price")
    )


def compute_leg_values(swaps: DataFrame, market: Market) -> DataFrame:
    """Return direct legs, plus the indirect legs that can be valued with quotes from the same swaps.

    `amount_native` is a double here, since an amount times a price may exceed 38 digits.
    """
    direct_legs = trades.get_direct_legs(swaps, market)
    significant_quotes = compute_quotes(direct_legs, market).filter("is_significant")
    return direct_legs.unionByName(
        trades.get_indirect_legs(swaps, significant_quotes, market, "double")
    )


def get_latest_published_prices(history: DataFrame) -> DataFrame:
    """Return the rows from each token's latest build, regardless of age and including ties."""
    latest_builds = history.groupBy("address").agg(
        F.max("build_time").alias("build_time")
    )
    return join_skewed(
        history, latest_builds, ["address", "build_time"], "left_semi"
    ).select(*history.columns)


def get_latest_price_range(
    history: DataFrame, keys: Sequence[str] = ("address",)
) -> DataFrame:
    """Return each token's latest `price_time`, with the `low_price` and `high_price` at that time."""
    prices = history.filter("address IS NOT NULL").withColumn(
        "price", expr("double(price)")
    )
    return prices.groupBy(*keys).agg(
        F.max("build_time").alias("price_time"),
        expr("max_by(price, struct(build_time, -price)) AS low_price"),
        expr("max_by(price, struct(build_time, price)) AS high_price"),
    )


def select_valid_prices(history: DataFrame) -> DataFrame:
    """Return positive published prices with a non-null token address, cast to double."""
    valid_prices = history.filter("address IS NOT NULL AND price > 0")
    return valid_prices.selectExpr("address", "build_time", "double(price)")
