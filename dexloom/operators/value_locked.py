"""Total value locked (TVL) per pool and token, denominated in whole native tokens."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, rint, when

from dexloom.config import Market
from dexloom.functions.amounts import as_double, round_to_amount, to_whole_tokens
from dexloom.functions.clock import (
    event_time,
    ceil_epoch_seconds,
    timestamp_literal,
    round_up,
)
from dexloom.operators import pools, prices, spans
from dexloom.operators.frames import last_per_key, join_skewed, union_all
from dexloom.sources.scratch import materialize


def with_token_details(balances: DataFrame, tokens: DataFrame) -> DataFrame:
    """Add both tokens' decimals and symbols. Pools with an unknown token are dropped."""
    for slot in ("token0", "token1"):
        details = tokens.selectExpr(
            f"id AS {slot}", f"decimals AS {slot}_decimals", f"symbol AS {slot}_symbol"
        )
        balances = balances.join(details, slot)
    return balances


def get_current_reserves(
    pairs: DataFrame, syncs: DataFrame, tokens: DataFrame
) -> DataFrame:
    """Return each pool's current reserves, update time, and both tokens' symbols and decimals."""
    return enrich_balances(pools.balances(pairs, syncs), tokens)


def enrich_balances(balances: DataFrame, tokens: DataFrame) -> DataFrame:
    """Add token details to `pools.balances` rows to produce the `get_current_reserves` schema."""
    return with_token_details(balances, tokens).select(
        "id",
        event_time(col("created_at")).alias("update_time"),
        "reserve0",
        "reserve1",
        "token0_decimals",
        "token1_decimals",
        "token0_symbol",
        "token1_symbol",
        "token0",
        "token1",
    )


def with_native_slot_flags(reserves: DataFrame, market: Market) -> DataFrame:
    """Add `native0` and `native1`: whether that slot of the pool holds the native token."""
    return reserves.withColumns(
        {f"native{slot}": col(f"token{slot}") == market.native_token for slot in (0, 1)}
    )


def _explode_sides(reserves: DataFrame, market: Market) -> DataFrame:
    """Explode each pool into two rows, each with a `slot` and that slot's `token`."""
    return with_native_slot_flags(reserves, market).selectExpr(
        "*",
        "native0 OR native1 AS in_native_pool",
        "posexplode(array(token0, token1)) AS (slot, token)",
    )


def _with_tvl(priced_sides: DataFrame) -> DataFrame:
    """Add each side's `tvl_native`, and `token_tvl`, the maximum over slots holding its token."""
    native_reserve = greatest(
        when(col("native0"), to_whole_tokens("reserve0", "token0_decimals")),
        when(col("native1"), to_whole_tokens("reserve1", "token1_decimals")),
    )

    def compute_slot_tvl(slot: int) -> Column:
        reserve = as_double(f"reserve{slot}")
        decimals = f"token{slot}_decimals"
        max_value = greatest(reserve * col("low_price"), reserve * col("high_price"))
        priced_tvl = rint(to_whole_tokens(max_value, decimals))
        return when(col("in_native_pool"), native_reserve).otherwise(priced_tvl)

    valued = priced_sides.withColumns(
        {"_value0": compute_slot_tvl(0), "_value1": compute_slot_tvl(1)}
    )
    return valued.selectExpr(
        *priced_sides.columns,
        "if(slot = 0, _value0, _value1) AS tvl_native",
        "if(token0 = token1, greatest(_value0, _value1), tvl_native) AS token_tvl",
    )


def compute_side_tvl(
    reserves: DataFrame, latest_prices: DataFrame, market: Market
) -> DataFrame:
    """Return one row per pool and slot, with its `token`, `tvl_native` and `in_native_pool`.

    Both sides of a pool have equal value, so in a pool with the native token each is valued at the
    native reserve. In other pools, a side's value is its reserve times its token's price, rounded
    half to even, or null if there is no price.

    Args:
        reserves: Pools with the schema of `get_current_reserves`.
        latest_prices: Prices with the schema of `prices.get_latest_price_range`.
    """
    token_prices = latest_prices.withColumnRenamed("address", "token")
    return _with_tvl(
        join_skewed(_explode_sides(reserves, market), token_prices, "token", "left")
    )


def aggregate_by_pool_token(sides: DataFrame, kept: Sequence[str] = ()) -> DataFrame:
    """Return one row per pool and token. A token in both slots takes the larger side's value."""
    deduplicated = sides.filter("slot = 0 OR token0 <> token1")
    return deduplicated.selectExpr(*kept, "id", "token", "token_tvl AS tvl_native")


def compute_current_tvl(
    reserves: DataFrame, history: DataFrame, market: Market
) -> DataFrame:
    """Compute TVL per pool (`id`) and `token` at each token's latest published price."""
    return aggregate_by_pool_token(
        compute_side_tvl(reserves, prices.get_latest_price_range(history), market)
    )


def to_snapshot(tvl: DataFrame) -> DataFrame:
    """Convert TVL rows to the history schema, with `pool` and `reserve` in whole native tokens."""
    rounded = tvl.withColumn("tvl_native", round_to_amount(col("tvl_native")))
    return rounded.withColumnsRenamed({"id": "pool", "tvl_native": "reserve"})


def build_snapshot_series(
    pairs: DataFrame,
    ordered_syncs: DataFrame,
    tokens: DataFrame,
    history: DataFrame,
    builds: range,
    market: Market,
) -> DataFrame:
    """Compute historical TVL snapshots from the reserves and prices as of each build.

    `ordered_syncs` comes from `pools.with_pool_order`. Syncs and prices are first reduced to the
    latest record as of each build, so even the most active pool has at most one row per build. TVL
    is computed once for each span of builds in which neither changes.
    """
    reserves = with_token_details(
        _compute_balance_spans(pairs, ordered_syncs, builds), tokens
    )
    sides = _explode_sides(materialize(reserves), market)
    cross_sides = sides.filter("NOT in_native_pool")
    price_spans = _compute_price_spans(history, builds)
    priced = spans.overlaps(cross_sides, price_spans, "token", builds.step, "left")
    valued = _with_tvl(union_all([sides.filter("in_native_pool"), priced]))
    tvl_spans = to_snapshot(aggregate_by_pool_token(valued, ["opens", "closes"]))
    snapshots = spans.in_each_build(tvl_spans, builds.step)
    return snapshots.selectExpr(
        "timestamp_seconds(build) AS build_time", "pool", "token", "reserve"
    )


def _get_first_build_time(epoch_seconds: Column, builds: range) -> Column:
    return round_up(greatest(epoch_seconds, lit(builds[0])), builds.step)


def _compute_balance_spans(
    pairs: DataFrame, ordered_syncs: DataFrame, builds: range
) -> DataFrame:
    syncs = ordered_syncs.filter(col("created_at") <= builds[-1]).select(
        "pool",
        _get_first_build_time(col("created_at"), builds).alias("opens"),
        *pools.EVENT_ORDER,
        "reserve0",
        "reserve1",
    )
    changes = last_per_key(syncs, ["pool", "opens"], pools.EVENT_ORDER)
    balance_spans = spans.until_replaced(
        changes.drop(*pools.EVENT_ORDER), ["pool"], builds
    )
    pool_tokens = pairs.select("id", "token0", "token1")
    return balance_spans.withColumnRenamed("pool", "id").join(pool_tokens, "id")


def _compute_price_spans(history: DataFrame, builds: range) -> DataFrame:
    """Return spans covering all builds per priced `token`, with nulls before its first price."""
    published = history.filter(
        col("build_time") <= timestamp_literal(builds[-1])
    ).withColumn(
        "opens", _get_first_build_time(ceil_epoch_seconds("build_time"), builds)
    )
    changes = materialize(
        prices.get_latest_price_range(published, ["address", "opens"]).drop(
            "price_time"
        )
    )
    unpriced = (
        changes.groupBy("address")
        .agg(lit(builds[0]).alias("opens"), F.min("opens").alias("closes"))
        .filter("opens < closes")
    )
    priced = spans.until_replaced(changes, ["address"], builds)
    return union_all([priced, unpriced]).withColumnRenamed("address", "token")
