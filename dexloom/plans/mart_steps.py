"""Individual steps of the two data marts, for tracing how a published metric was computed.

All steps use the default market configuration; the underlying operators accept a custom one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dexloom.config import BUILD_TIME, MARKET
from dexloom.functions.amounts import round_to_whole_tokens, to_whole_tokens
from dexloom.functions.clock import day_label, event_time
from dexloom.operators import prices, rating, trades, value_locked
from dexloom.plans.views import dex_reserves, dex_swaps
from dexloom.sources.tables import Tables

_LEG_COLUMNS = ("id", "direction", "token", "amount_token", "amount_native")
_SIDE_COLUMNS = ("id", "token", "tvl_native")


def _load_window_swaps(
    spark: SparkSession, data_dir: str, build_time: int
) -> DataFrame:
    return Tables(spark, data_dir).window(build_time, MARKET)


def _load_direct_legs(spark: SparkSession, data_dir: str, build_time: int) -> DataFrame:
    return trades.get_direct_legs(
        _load_window_swaps(spark, data_dir, build_time), MARKET
    )


def _compute_quotes(spark: SparkSession, data_dir: str, build_time: int) -> DataFrame:
    return prices.compute_quotes(_load_direct_legs(spark, data_dir, build_time), MARKET)


def _compute_token_metrics(
    spark: SparkSession, data_dir: str, build_time: int
) -> DataFrame:
    return rating.token_figures(
        _load_window_swaps(spark, data_dir, build_time), build_time, MARKET
    )


def _compute_side_tvl(spark: SparkSession, data_dir: str) -> DataFrame:
    latest_prices = prices.get_latest_price_range(Tables(spark, data_dir).prices)
    return value_locked.compute_side_tvl(
        dex_reserves(spark, data_dir), latest_prices, MARKET
    )


def epoch_to_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each swap's epoch time to a timestamp and an event-day partition value."""
    created_at = col("created_at")
    return Tables(spark, data_dir).swaps.select(
        "id",
        event_time(created_at).alias("swap_time"),
        day_label(created_at).alias("event_day"),
    )


def native_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which sides of each swap are the native token."""
    flagged = trades.with_native_flags(Tables(spark, data_dir).swaps, MARKET)
    return flagged.select("id", "src_is_native", "dst_is_native")


def scale_by_decimals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert both amounts from base units to whole tokens for swaps between known tokens."""
    return dex_swaps(spark, data_dir).select(
        "id",
        to_whole_tokens("src_amount", "src_decimals").alias("src_tokens"),
        to_whole_tokens("dst_amount", "dst_decimals").alias("dst_tokens"),
    )


def direct_trades(
    spark: SparkSession, data_dir: str, build_time: int = BUILD_TIME
) -> DataFrame:
    """Return the window's buys and sells against the native token."""
    return _load_direct_legs(spark, data_dir, build_time).select(*_LEG_COLUMNS)


def round_native_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each direct leg's value to whole native tokens, using the same rounding as volumes."""
    rounded_value = round_to_whole_tokens(
        "amount_native", MARKET.native_decimals
    ).alias("whole_native")
    direct_legs = trades.get_direct_legs(Tables(spark, data_dir).swaps, MARKET)
    return direct_legs.select("id", "direction", "amount_native", rounded_value)


def trade_recency_rank(
    spark: SparkSession, data_dir: str, build_time: int = BUILD_TIME
) -> DataFrame:
    """Rank direct legs within each token and direction, most recent first."""
    ranked = prices.with_recency_rank(_load_direct_legs(spark, data_dir, build_time))
    return ranked.select("id", "direction", "token", "recency_rank")


def direct_volume(
    spark: SparkSession, data_dir: str, build_time: int = BUILD_TIME
) -> DataFrame:
    """Compute each token's volume from direct legs only, in whole native tokens."""
    return _compute_quotes(spark, data_dir, build_time).select("token", "direct_volume")


def recent_price(
    spark: SparkSession, data_dir: str, build_time: int = BUILD_TIME
) -> DataFrame:
    """Compute each token's price in base units from its most recent direct legs."""
    return (
        _compute_quotes(spark, data_dir, build_time)
        .filter("is_priced")
        .select("token", "price_raw")
    )


def decimal_adjusted_price(
    spark: SparkSession, data_dir: str, build_time: int = BUILD_TIME
) -> DataFrame:
    """Convert each recent price to whole native tokens per whole token."""
    raw_prices = recent_price(spark, data_dir, build_time)
    return prices.with_unit_price(raw_prices, Tables(spark, data_dir).tokens, MARKET)


def significant_prices(
    spark: SparkSession, data_dir: str, build_time: int = BUILD_TIME
) -> DataFrame:
    """Return the prices that meet the direct volume threshold for valuing other tokens."""
    return (
        _compute_quotes(spark, data_dir, build_time)
        .filter("is_significant")
        .select("token", "price_raw")
    )


def indirect_trades(
    spark: SparkSession, data_dir: str, build_time: int = BUILD_TIME
) -> DataFrame:
    """Return the window's legs that are valued using the price of the swap's other token."""
    reference_prices = significant_prices(spark, data_dir, build_time)
    window_swaps = _load_window_swaps(spark, data_dir, build_time)
    return trades.get_indirect_legs(window_swaps, reference_prices, MARKET).select(
        *_LEG_COLUMNS
    )


def market_volume(
    spark: SparkSession, data_dir: str, build_time: int = BUILD_TIME
) -> DataFrame:
    """Compute each token's volume over direct and indirect legs, in whole native tokens."""
    return (
        _compute_token_metrics(spark, data_dir, build_time)
        .filter("has_legs")
        .select("token", "market_volume")
    )


def volume_rank(
    spark: SparkSession, data_dir: str, build_time: int = BUILD_TIME
) -> DataFrame:
    """Rank tokens by volume before the candidate and listing filters are applied."""
    ranked = rating.with_volume_rank(
        _compute_token_metrics(spark, data_dir, build_time)
    ).filter("has_legs")
    return ranked.select("token", "market_volume", "market_volume_rank")


def token_candidates(
    spark: SparkSession, data_dir: str, build_time: int = BUILD_TIME
) -> DataFrame:
    """Return the ranked tokens that have a price and metadata, before applying the listing rule."""
    ranked = rating.with_volume_rank(
        _compute_token_metrics(spark, data_dir, build_time)
    )
    candidates = rating.candidates(ranked, Tables(spark, data_dir).tokens, MARKET)
    return candidates.select(
        "token", "symbol", "price", "market_volume", "market_volume_rank"
    )


def listed_tokens(
    spark: SparkSession, data_dir: str, build_time: int = BUILD_TIME
) -> DataFrame:
    """Return the candidates that pass the listing rule."""
    return token_candidates(spark, data_dir, build_time).filter(
        rating.qualifies(MARKET)
    )


def target_tokens(
    spark: SparkSession, data_dir: str, build_time: int = BUILD_TIME
) -> DataFrame:
    """Return the addresses of the listed tokens."""
    return listed_tokens(spark, data_dir, build_time).select("token")


def token_participation(
    spark: SparkSession, data_dir: str, build_time: int = BUILD_TIME
) -> DataFrame:
    """Return each swap in the window with its sender, one row per listed token it involves."""
    swap_tokens = trades.token_sides(_load_window_swaps(spark, data_dir, build_time))
    listed_addresses = target_tokens(spark, data_dir, build_time)
    return swap_tokens.join(listed_addresses, "token", "left_semi").select(
        "token", "id", "sender"
    )


def active_traders(
    spark: SparkSession, data_dir: str, build_time: int = BUILD_TIME
) -> DataFrame:
    """Count distinct senders per token in the window, whether or not their swaps could be valued."""
    return trades.count_active_traders(_load_window_swaps(spark, data_dir, build_time))


def classify_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which slots of each pool hold the native token."""
    flagged = value_locked.with_native_slot_flags(dex_reserves(spark, data_dir), MARKET)
    return flagged.select("id", "native0", "native1")


def native_pool_tvl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TVL for both sides of each native-token pool from its native reserve."""
    return (
        _compute_side_tvl(spark, data_dir)
        .filter("in_native_pool")
        .select(*_SIDE_COLUMNS)
    )


def non_native_pool_tvl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TVL for both sides of each non-native pool from the latest published prices."""
    return (
        _compute_side_tvl(spark, data_dir)
        .filter("NOT in_native_pool")
        .select(*_SIDE_COLUMNS)
    )


def pool_token_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate TVL by pool and token, flagging whether it is based on a native reserve or a price."""
    return value_locked.aggregate_by_pool_token(
        _compute_side_tvl(spark, data_dir), kept=["in_native_pool"]
    )
