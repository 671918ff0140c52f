"""Reports on pool rates, flows, fees and liquidity provider returns."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    struct,
)

from dexloom.config import BUILD_TIME, DAY, MARKET, PERIOD_START, Market
from dexloom.functions.amounts import (
    as_double,
    safe_divide,
    sum_or_zero,
    to_whole_tokens,
)
from dexloom.functions.clock import round_down, utc_day
from dexloom.operators import pools, trades
from dexloom.operators.ordered import with_adjacent_rows
from dexloom.sources.tables import Tables

YEAR = 365 * DAY


def swap_price_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each swap's execution rate with its pool's spot rate just before the swap."""
    tables = Tables(spark, data_dir)
    swaps = tables.swaps.select("id", "created_at", *trades.SIDE_COLUMNS)
    fill_metrics = pools.with_fill_metrics(
        swaps, tables.syncs, tables.messages, tables.pairs
    )
    return fill_metrics.select(
        "id", "pool", "sync_id", "spot_rate", "swap_rate", "fill_ratio"
    )


def pool_price_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate spread across pools for each token pair that trades in multiple pools."""
    tables = Tables(spark, data_dir)
    return (
        pools.get_tradable_directions(tables.pairs, tables.syncs)
        .filter("token < other")
        .selectExpr(
            "pool",
            "token AS token_a",
            "other AS token_b",
            "other_reserve / reserve AS rate",
        )
        .groupBy("token_a", "token_b")
        .agg(
            count("*").alias("pools"),
            expr("min_by(pool, struct(rate, pool)) AS low_pool"),
            expr("min_by(pool, struct(-rate, pool)) AS high_pool"),
            F.min("rate").alias("low_rate"),
            F.max("rate").alias("high_rate"),
            expr("max(rate) / min(rate) AS spread_ratio"),
        )
        .filter("pools > 1")
    )


def pool_daily_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate inflow, outflow and fees by pool, token and day."""
    tables = Tables(spark, data_dir)
    swaps = pools.with_pool(
        tables.swaps.filter("created_at IS NOT NULL"), tables.messages
    )
    return (
        trades.token_sides(swaps)
        .groupBy("pool", utc_day(col("created_at")).alias("event_day"), "token")
        .agg(
            count("*").alias("swaps"),
            count_distinct("sender").alias("traders"),
            trades.sum_side_amount("src", "src_amount").alias("amount_in"),
            trades.sum_side_amount("dst", "dst_amount").alias("amount_out"),
            trades.sum_side_amount("src", "pool_fee").alias("pool_fees"),
        )
    )


def pool_fee_yield(
    spark: SparkSession,
    data_dir: str,
    build_time: int = BUILD_TIME,
    market: Market = MARKET,
) -> DataFrame:
    """Compute each native-token pool's annualized yield from the last 24 hours of fees."""
    tables = Tables(spark, data_dir)
    native_pools = pools.get_tradable_directions(tables.pairs, tables.syncs).filter(
        col("token") == market.native_token
    )
    collected_fees = (
        pools.with_pool(tables.window(build_time, market), tables.messages)
        .groupBy("pool", "src_token")
        .agg(count("*").alias("swaps"), F.sum(as_double("pool_fee")).alias("fee"))
    )
    fee_native = expr(
        "CASE src_token WHEN token THEN fee WHEN other THEN fee * reserve / other_reserve END"
    )
    windows_per_year = YEAR / market.window_seconds
    return (
        native_pools.join(collected_fees, "pool", "left")
        .groupBy("pool")
        .agg(
            sum_or_zero("swaps").alias("swaps"),
            to_whole_tokens(sum_or_zero(fee_native), market.native_decimals).alias(
                "fees_native"
            ),
            to_whole_tokens(2 * F.max("reserve"), market.native_decimals).alias(
                "tvl_native"
            ),
        )
        .withColumn(
            "yearly_yield", windows_per_year * col("fees_native") / col("tvl_native")
        )
    )


def beneficiary_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum fees by beneficiary, token and day, with a running total."""
    cumulative_window = Window.partitionBy("beneficiary", "token").orderBy("event_day")
    return (
        Tables(spark, data_dir)
        .swaps.filter("beneficiary_fee > 0")
        .dropna(subset=["beneficiary", "src_token", "created_at"])
        .groupBy(
            "beneficiary",
            col("src_token").alias("token"),
            utc_day(col("created_at")).alias("event_day"),
        )
        .agg(count("*").alias("swaps"), F.sum("beneficiary_fee").alias("fees"))
        .withColumn("fees_to_date", F.sum("fees").over(cumulative_window))
    )


def pool_twap(
    spark: SparkSession, data_dir: str, start: int = PERIOD_START, end: int = BUILD_TIME
) -> DataFrame:
    """Compute each pool's daily time-weighted average price (TWAP), which dampens brief spikes.

    Each rate is forward-filled until the pool's next sync, so days without a sync also get a row.
    """
    tables = Tables(spark, data_dir)
    rates = (
        tables.syncs.filter("reserve0 > 0 AND reserve1 > 0")
        .filter(col("created_at") < end)
        .select("id", "created_at", safe_divide("reserve1", "reserve0").alias("rate"))
    )
    rate_intervals = (
        with_adjacent_rows(
            pools.with_pool_order(rates, tables.messages), ["pool"], pools.EVENT_ORDER
        )
        .withColumn("since", greatest("created_at", lit(start)))
        .withColumn("until", coalesce("next.created_at", lit(end)))
        .filter("since < until")
    )
    days = sequence(round_down(col("since"), DAY), col("until") - 1, lit(DAY))
    overlap_seconds = least("until", col("day") + DAY) - greatest("since", "day")
    return (
        rate_intervals.withColumn("day", explode(days))
        .groupBy("pool", utc_day(col("day")).alias("event_day"))
        .agg(
            F.sum(overlap_seconds).alias("covered_seconds"),
            (F.sum(overlap_seconds * col("rate")) / F.sum(overlap_seconds)).alias(
                "twap"
            ),
        )
    )


def liquidity_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer deposits and withdrawals from changes in each pool's LP token supply."""
    tables = Tables(spark, data_dir)
    syncs = tables.syncs.filter("lp_supply IS NOT NULL").drop("inserted_at")
    return (
        with_adjacent_rows(
            pools.with_pool_order(syncs, tables.messages), ["pool"], pools.EVENT_ORDER
        )
        .filter("lp_supply <> previous.lp_supply")
        .selectExpr(
            "id",
            "pool",
            "created_at",
            "if(lp_supply > previous.lp_supply, 'deposit', 'withdrawal') AS change_kind",
            "lp_supply - previous.lp_supply AS lp_change",
            "reserve0 - previous.reserve0 AS reserve0_change",
            "reserve1 - previous.reserve1 AS reserve1_change",
        )
    )


def liquidity_provider_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pool's LP return relative to holding its tokens, from first sync to last.

    The return is decomposed into impermanent (divergence) loss and per-share growth from fees.
    """
    tables = Tables(spark, data_dir)
    syncs = tables.syncs.filter(
        "reserve0 > 0 AND reserve1 > 0 AND lp_supply > 0"
    ).select(
        "id",
        "created_at",
        safe_divide("reserve1", "reserve0").alias("rate"),
        safe_divide(
            sqrt(as_double("reserve0") * as_double("reserve1")), "lp_supply"
        ).alias("backing"),
    )
    sync_struct = struct(*pools.EVENT_ORDER, "rate", "backing")

    def last_to_first_ratio(field: str) -> Column:
        return F.max(sync_struct)[field] / F.min(sync_struct)[field]

    divergence = expr("2 * sqrt(rate_ratio) / (1 + rate_ratio)")
    return (
        pools.with_pool_order(syncs, tables.messages)
        .groupBy("pool")
        .agg(
            count("*").alias("syncs"),
            last_to_first_ratio("rate").alias("rate_ratio"),
            last_to_first_ratio("backing").alias("fee_factor"),
        )
        .filter("syncs > 1")
        .select(
            "pool",
            "syncs",
            "rate_ratio",
            divergence.alias("divergence_factor"),
            "fee_factor",
            (divergence * col("fee_factor")).alias("return_vs_holding"),
        )
    )
