"""Split swaps into per-token trades.

A swap has two *legs*: it sells its source token and buys its destination token. A leg is *direct*
if the other side is the native token, in which case the native amount is the leg's value. The legs
of a swap with no native side are *indirect*, and each is valued as the other side's amount times
the other token's price.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_distinct, expr, when
from pyspark.sql.types import DataType

from dexloom.config import Market
from dexloom.functions.amounts import AMOUNT, as_double, round_to_amount, sum_or_zero
from dexloom.operators.frames import join_skewed

SIDE_COLUMNS = ("src_token", "src_amount", "dst_token", "dst_amount")


def filter_to_window(swaps: DataFrame, build_time: int, market: Market) -> DataFrame:
    """Filter swaps to a build's lookback window (start exclusive, end inclusive)."""
    created_at = col("created_at")
    start = build_time - market.window_seconds
    return swaps.filter((created_at > start) & (created_at <= build_time))


def with_native_flags(swaps: DataFrame, market: Market) -> DataFrame:
    """Add `src_is_native` and `dst_is_native`, which are false for a null token."""
    return swaps.withColumns(
        {
            f"{side}_is_native": col(f"{side}_token").eqNullSafe(market.native_token)
            for side in ("src", "dst")
        }
    )


def token_sides(swaps: DataFrame) -> DataFrame:
    """Explode each swap into one row per distinct non-null `token` on its two sides."""
    token = expr("explode(array(src_token, nullif(dst_token, src_token)))")
    return swaps.withColumn("token", token).filter("token IS NOT NULL")


def sum_side_amount(side: str, amount_col: str) -> Column:
    """Sum `amount_col` over the `token_sides` rows whose token is on `side` (`src` or `dst`)."""
    return sum_or_zero(when(col("token") == col(f"{side}_token"), col(amount_col)))


def explode_legs(swaps: DataFrame) -> DataFrame:
    """Explode each swap into a sell leg and a buy leg.

    Adds `direction`, `token`, `amount_token`, `other_token` and `other_amount`.
    """
    return swaps.selectExpr(
        "*", "explode(array('sell', 'buy')) AS direction"
    ).selectExpr(
        "*",
        "if(direction = 'sell', src_token, dst_token) AS token",
        "if(direction = 'sell', src_amount, dst_amount) AS amount_token",
        "if(direction = 'sell', dst_token, src_token) AS other_token",
        "if(direction = 'sell', dst_amount, src_amount) AS other_amount",
    )


def get_direct_legs(swaps: DataFrame, market: Market) -> DataFrame:
    """Return the direct legs, with their value in `amount_native`."""
    direct_legs = explode_legs(swaps).filter(col("other_token") == market.native_token)
    return direct_legs.withColumn("amount_native", col("other_amount"))


def get_cross_legs(swaps: DataFrame, market: Market) -> DataFrame:
    """Return the legs of swaps with no native side, before valuation."""
    cross_swaps = with_native_flags(swaps, market).filter(
        "NOT src_is_native AND NOT dst_is_native"
    )
    return explode_legs(cross_swaps.select(*swaps.columns))


def with_native_amount(
    priced_legs: DataFrame, data_type: DataType | str = AMOUNT
) -> DataFrame:
    """Add `amount_native` to legs that carry the other token's `price_raw`."""
    native_amount = round_to_amount(
        as_double("other_amount") * col("price_raw"), data_type
    )
    return priced_legs.withColumn("amount_native", native_amount).drop("price_raw")


def get_indirect_legs(
    swaps: DataFrame,
    prices: DataFrame,
    market: Market,
    data_type: DataType | str = AMOUNT,
) -> DataFrame:
    """Return the valued indirect legs whose other token is in `prices` (token, price_raw)."""
    other_prices = prices.selectExpr("token AS other_token", "price_raw")
    return with_native_amount(
        join_skewed(get_cross_legs(swaps, market), other_prices, "other_token"),
        data_type,
    )


def native_trades(swaps: DataFrame, market: Market) -> DataFrame:
    """Return direct legs valid for statistics: timestamped, positive amounts, non-native token."""
    valid_swaps = swaps.filter(
        "created_at IS NOT NULL AND src_amount > 0 AND dst_amount > 0"
    )
    return get_direct_legs(valid_swaps, market).filter(
        col("token") != market.native_token
    )


def count_active_traders(
    swaps: DataFrame, token_filter: DataFrame | None = None
) -> DataFrame:
    """Compute `traders` per `token`: the exact count of distinct senders of swaps involving it."""
    sides = token_sides(swaps)
    if token_filter is not None:
        sides = sides.join(token_filter, "token", "left_semi")
    return sides.groupBy("token").agg(count_distinct("sender").alias("traders"))
