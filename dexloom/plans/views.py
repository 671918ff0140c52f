"""The six DEX views, exposed as DataFrames and SQL temp views. All are lazily evaluated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_seconds

from dexloom.config import BUILD_TIME, MARKET, Market
from dexloom.functions.clock import event_time
from dexloom.operators import prices, trades, value_locked
from dexloom.sources.tables import Tables


def register_views(
    spark: SparkSession,
    data_dir: str,
    build_time: int = BUILD_TIME,
    market: Market = MARKET,
) -> None:
    """Register the temp views for `spark.sql`, replacing any with the same name."""
    views = {
        "token_info": Tables(spark, data_dir).tokens,
        "dex_swaps": dex_swaps(spark, data_dir),
        "dex_reserves": dex_reserves(spark, data_dir),
        "tvl_current": tvl_current(spark, data_dir, market),
        "trades_24h": trades_24h(spark, data_dir, build_time, market),
        "trades_24h_native": trades_24h_native(spark, data_dir, build_time, market),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def register_tables(spark: SparkSession, data_dir: str) -> None:
    """Register the tables as temp views, including the marts if `data_dir` is a warehouse."""
    tables = Tables(spark, data_dir)
    for name in tables.names():
        tables.read(name).createOrReplaceTempView(name)


def token_info_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register all views and query `token_info` through Spark SQL."""
    register_views(spark, data_dir)
    return spark.sql("SELECT * FROM token_info")


def dex_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all swaps between two known tokens, enriched with their symbols and decimals."""
    tables = Tables(spark, data_dir)
    swaps, tokens = tables.swaps, tables.tokens
    columns = ["id", event_time(col("created_at")).alias("swap_time"), "sender"]
    for side in ("src", "dst"):
        token_col = f"{side}_token"
        symbol_col = f"{side}_token_symbol"
        decimals_col = f"{side}_decimals"
        token_metadata = tokens.select("id", "symbol", "decimals").toDF(
            token_col, symbol_col, decimals_col
        )
        swaps = swaps.join(token_metadata, token_col)
        columns += [token_col, symbol_col, f"{side}_amount", decimals_col]
    return swaps.select(*columns)


def dex_reserves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pool's current reserves, their timestamp and both tokens' symbols and decimals."""
    tables = Tables(spark, data_dir)
    return value_locked.get_current_reserves(tables.pairs, tables.syncs, tables.tokens)


def tvl_current(
    spark: SparkSession, data_dir: str, market: Market = MARKET
) -> DataFrame:
    """Return the current TVL per pool and token, in whole native tokens."""
    price_history = Tables(spark, data_dir).prices
    return value_locked.compute_current_tvl(
        dex_reserves(spark, data_dir), price_history, market
    )


def trades_24h(
    spark: SparkSession,
    data_dir: str,
    build_time: int = BUILD_TIME,
    market: Market = MARKET,
) -> DataFrame:
    """Return swaps from the last 24 hours, with a native token flag for each side."""
    recent_swaps = Tables(spark, data_dir).window(build_time, market)
    return trades.with_native_flags(recent_swaps, market).select(
        "id",
        lit(market.platform).alias("platform"),
        timestamp_seconds("created_at").alias("swap_time"),
        col("sender").alias("swap_src_owner"),
        col("src_token").alias("swap_src_token"),
        col("src_amount").alias("swap_src_amount"),
        col("dst_token").alias("swap_dst_token"),
        "pool_fee",
        col("dst_amount").alias("swap_dst_amount"),
        "src_is_native",
        "dst_is_native",
    )


def trades_24h_native(
    spark: SparkSession,
    data_dir: str,
    build_time: int = BUILD_TIME,
    market: Market = MARKET,
) -> DataFrame:
    """Return swap legs from the last 24 hours, valued in base units of the native token."""
    recent_swaps = Tables(spark, data_dir).window(build_time, market)
    return prices.compute_leg_values(recent_swaps, market).select(
        "id",
        "direction",
        lit(market.platform).alias("platform"),
        timestamp_seconds("created_at").alias("swap_time"),
        col("sender").alias("swap_owner"),
        "token",
        "amount_token",
        col("amount_native").cast("double"),
    )
