"""Reports on traders: positions, rankings, realized gains, retention and linked wallets."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, desc, expr, row_number

from dexloom.config import MARKET, Market
from dexloom.functions.amounts import (
    as_double,
    zero_if_null,
    safe_divide,
    to_whole_tokens,
)
from dexloom.functions.clock import utc_day
from dexloom.operators import graphs, trades
from dexloom.operators.frames import join_skewed
from dexloom.operators.ordered import (
    PRECEDING_ROWS_FRAME,
    CUMULATIVE_FRAME,
    get_time_slice,
)
from dexloom.sources.scratch import materialize
from dexloom.sources.tables import Tables


def _swaps_by_trader(spark: SparkSession, data_dir: str) -> DataFrame:
    swaps = Tables(spark, data_dir).swaps
    return swaps.filter("sender IS NOT NULL").withColumnRenamed("sender", "trader")


def trader_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum amounts spent and received per trader and token, attributing both sides to the sender."""
    spent = trades.sum_side_amount("src", "src_amount")
    received = trades.sum_side_amount("dst", "dst_amount")
    return (
        trades.token_sides(_swaps_by_trader(spark, data_dir))
        .groupBy("trader", "token")
        .agg(
            count("*").alias("swaps"),
            spent.alias("spent"),
            received.alias("received"),
            (received - spent).alias("net_amount"),
            F.max("created_at").alias("last_swap_at"),
        )
    )


def top_traders_per_token(
    spark: SparkSession, data_dir: str, places: int = 10, market: Market = MARKET
) -> DataFrame:
    """Return each token's top traders by native volume, with their share of its total volume."""
    native_trades = trades.native_trades(_swaps_by_trader(spark, data_dir), market)
    rank_window = Window.partitionBy("token").orderBy(desc("volume"), "trader")
    # Spark also applies the row_number limit before the shuffle, so no task gets all of a token's rows.
    top_traders = (
        native_trades.groupBy("token", "trader")
        .agg(count("*").alias("trades"), F.sum("amount_native").alias("volume"))
        .withColumn("trader_rank", row_number().over(rank_window))
        .filter(col("trader_rank") <= places)
    )
    token_volumes = native_trades.groupBy("token").agg(
        F.sum("amount_native").alias("token_volume")
    )
    volume_share = safe_divide("volume", "token_volume").alias("volume_share")
    return top_traders.join(token_volumes, "token").select(
        "token", "trader", "trader_rank", "trades", "volume", volume_share
    )


def trader_realized_gains(
    spark: SparkSession, data_dir: str, market: Market = MARKET
) -> DataFrame:
    """Compute sale proceeds and FIFO cost basis per trader and token.

    No queue of lots is needed. Define the *deficit* as cumulative units sold minus units bought.
    The number of units sold without a matching lot is the running maximum of the deficit, and the
    matched units are the earliest ones bought. Both follow from running totals, which are computed
    within each time slice and then offset by the totals of the preceding slices.
    """
    position_keys = ["trader", "token"]
    native_trades = trades.native_trades(_swaps_by_trader(spark, data_dir), market)
    slice_window = Window.partitionBy(*position_keys, "slice").orderBy(
        "created_at", "id"
    )
    cumulative_window = slice_window.rowsBetween(*CUMULATIVE_FRAME)
    preceding_window = slice_window.rowsBetween(*PRECEDING_ROWS_FRAME)
    running_totals = (
        native_trades.select(
            *position_keys,
            "created_at",
            "id",
            get_time_slice(native_trades, "created_at").alias("slice"),
            safe_divide("amount_native", "amount_token").alias("rate"),
            expr("if(direction = 'buy', amount_token, 0) AS bought"),
            expr("if(direction = 'sell', amount_token, 0) AS sold"),
        )
        .withColumn(
            "deficit", F.sum(col("sold") - col("bought")).over(cumulative_window)
        )
        .withColumn(
            "bought_before", zero_if_null(F.sum("bought").over(preceding_window))
        )
        .withColumn("peak_before", F.max("deficit").over(preceding_window))
    )

    position_window = Window.partitionBy(*position_keys)
    preceding_slices = position_window.orderBy("slice").rowsBetween(
        *PRECEDING_ROWS_FRAME
    )
    slice_offsets = (
        running_totals.groupBy(*position_keys, "slice")
        .agg(
            F.sum("bought").alias("bought"),
            F.sum("sold").alias("sold"),
            F.max("deficit").alias("peak"),
        )
        .withColumn("bought_in", zero_if_null(F.sum("bought").over(preceding_slices)))
        .withColumn(
            "deficit_in",
            zero_if_null(F.sum("sold").over(preceding_slices)) - col("bought_in"),
        )
        .withColumn("unmatched", expr("greatest(deficit_in + peak, 0)"))
        .withColumn(
            "unmatched_in", zero_if_null(F.max("unmatched").over(preceding_slices))
        )
        .withColumn("all_sold", F.sum("sold").over(position_window))
        .withColumn(
            "matched", col("all_sold") - F.max("unmatched").over(position_window)
        )
        .filter("all_sold > 0")
        .select(
            *position_keys,
            "slice",
            "bought_in",
            "deficit_in",
            "unmatched_in",
            "matched",
        )
    )

    def sum_native_value(units: Column) -> Column:
        return to_whole_tokens(
            F.sum(as_double(units) * col("rate")), market.native_decimals
        )

    unmatched_before = "greatest(unmatched_in, deficit_in + peak_before)"
    matched_sell_units = expr(
        f"sold - greatest(deficit_in + deficit - {unmatched_before}, 0)"
    )
    matched_buy_units = expr(
        "greatest(least(bought, matched - bought_in - bought_before), 0)"
    )
    return (
        running_totals.join(slice_offsets, [*position_keys, "slice"])
        .groupBy(*position_keys)
        .agg(
            F.max("matched").alias("matched_amount"),
            expr("sum(sold) - max(matched) AS unmatched_amount"),
            expr("sum(bought) - max(matched) AS open_amount"),
            sum_native_value(matched_sell_units).alias("proceeds_native"),
            sum_native_value(matched_buy_units).alias("cost_native"),
        )
    )


def trader_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for cohorts of traders grouped by their first active day."""
    active_days = (
        _swaps_by_trader(spark, data_dir)
        .select("trader", utc_day(col("created_at")).alias("day"))
        .dropna()
        .distinct()
    )
    # Every trader in a cohort is active on its first day, so the maximum count is the cohort size.
    return (
        active_days.withColumn(
            "cohort_day", F.min("day").over(Window.partitionBy("trader"))
        )
        .groupBy("cohort_day", datediff("day", "cohort_day").alias("days_since"))
        .agg(count("*").alias("active_traders"))
        .withColumn(
            "cohort_size",
            F.max("active_traders").over(Window.partitionBy("cohort_day")),
        )
        .withColumn("retention", safe_divide("active_traders", "cohort_size"))
    )


def wallet_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster wallets that send swap proceeds to each other, which suggests a common owner."""
    payments = materialize(
        Tables(spark, data_dir).swaps.groupBy("sender", "recipient").count()
    )
    wallets = (
        payments.selectExpr("stack(2, sender, count, recipient, 0L) AS (wallet, swaps)")
        .dropna()
        .groupBy("wallet")
        .agg(F.sum("swaps").alias("swaps"))
    )
    components = graphs.connected_components(
        payments.selectExpr("sender AS a", "recipient AS b")
    )
    members = wallets.join(
        components.toDF("wallet", "component"), "wallet", "left"
    ).selectExpr("wallet", "coalesce(component, wallet) AS cluster_id", "swaps")
    clusters = members.groupBy("cluster_id").agg(
        count("*").alias("cluster_size"), F.sum("swaps").alias("cluster_swaps")
    )
    return join_skewed(members, clusters, "cluster_id").select(
        "wallet", "cluster_id", "cluster_size", "cluster_swaps"
    )
