"""Exchange-wide summary metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    unix_seconds,
)

from dexloom.analytics.markets import swaps_valued_as_of
from dexloom.config import DAY, MARKET, Market
from dexloom.functions.amounts import zero_if_null, sum_or_zero
from dexloom.functions.clock import is_valid_epoch, round_down, utc_day
from dexloom.operators import pools, value_locked
from dexloom.sources.scratch import materialize_with_metrics
from dexloom.sources.tables import Tables


def exchange_daily_overview(
    spark: SparkSession, data_dir: str, market: Market = MARKET
) -> DataFrame:
    """Compute daily swap and trader counts, volume, and end-of-day total value locked (TVL)."""
    tables = Tables(spark, data_dir)
    created_at = col("created_at")
    swap_values = swaps_valued_as_of(spark, data_dir, market).select(
        "id", "value_native"
    )
    daily_trading, time_bounds = materialize_with_metrics(
        tables.swaps.filter(is_valid_epoch(created_at))
        .join(swap_values, "id")
        .groupBy((round_down(created_at, DAY) + DAY).alias("midnight"))
        .agg(
            count("*").alias("swaps"),
            count_distinct("sender").alias("traders"),
            sum_or_zero("value_native").alias("volume_native"),
            count_if(isnull("value_native")).alias("unvalued_swaps"),
        ),
        first=zero_if_null(F.min("midnight")),
        last=zero_if_null(F.max("midnight")),
    )
    snapshot_times = range(time_bounds["first"], time_bounds["last"] + 1, DAY)
    syncs = pools.with_pool_order(tables.syncs, tables.messages)
    daily_tvl = (
        value_locked.build_snapshot_series(
            tables.pairs, syncs, tables.tokens, tables.prices, snapshot_times, market
        )
        .groupBy(unix_seconds("build_time").alias("midnight"), "pool")
        .agg(
            F.sum("reserve").alias("reserve"),
            expr("any(reserve IS NULL) AS is_unvalued"),
        )
        .groupBy("midnight")
        .agg(
            count("*").alias("pools"),
            count_if("is_unvalued").alias("unvalued_pools"),
            F.sum("reserve").alias("tvl_native"),
        )
    )
    return daily_trading.join(daily_tvl, "midnight", "left").select(
        utc_day(col("midnight") - DAY).alias("event_day"),
        *daily_trading.columns[1:],
        *(zero_if_null(name).alias(name) for name in daily_tvl.columns[1:]),
    )
