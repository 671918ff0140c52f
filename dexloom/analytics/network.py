"""Reports on the chain's message traffic and native value transfers between accounts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, when

from dexloom.functions.amounts import AMOUNT, sum_or_zero
from dexloom.functions.clock import utc_day
from dexloom.operators import graphs
from dexloom.operators.frames import first_per_key, join_skewed, union_all
from dexloom.sources.scratch import materialize
from dexloom.sources.tables import Tables


def transfers(messages: DataFrame) -> DataFrame:
    """Filter messages to native value transfers between accounts, with an exact decimal `value`."""
    transfer_messages = messages.filter(
        """msg_type = 'Internal' AND msg_value > 0 AND bounced IS NOT TRUE
        AND src <> dst AND src <> '' AND dst <> ''"""
    )
    return transfer_messages.withColumn("value", col("msg_value").cast(AMOUNT))


def _decimal_sum(name: str) -> Column:
    return sum_or_zero(col(name).cast(AMOUNT))


def network_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate messages, senders, value and fees by day and type, with daily and grand totals."""
    fees = (
        _decimal_sum("fwd_fee") + _decimal_sum("ihr_fee") + _decimal_sum("import_fee")
    )
    sender_stats = (
        Tables(spark, data_dir)
        .messages.filter("created_at IS NOT NULL")
        .groupBy(
            utc_day(col("created_at")).alias("day"),
            expr("coalesce(msg_type, 'unknown') AS type"),
            expr("nullif(src, '') AS sender"),
        )
        .agg(
            count("*").alias("messages"),
            count_if("bounced").alias("bounced"),
            _decimal_sum("msg_value").alias("value"),
            fees.alias("fees"),
        )
    )
    grains = sender_stats.selectExpr(
        "*",
        """stack(3, 'day_type', string(day), type, 'day', string(day), 'all', 'total', 'all', 'all')
        AS (grain, event_day, msg_type)""",
    )
    # Unlike a rollup, this produces a grand total row even when there are no messages.
    grand_total = spark.sql(
        "SELECT 'total' AS grain, 'all' AS event_day, 'all' AS msg_type"
    )
    return (
        union_all([grains, grand_total])
        .groupBy(*grand_total.columns)
        .agg(
            sum_or_zero("messages").alias("messages"),
            sum_or_zero("bounced").alias("bounced_messages"),
            count_distinct("sender").alias("senders"),
            sum_or_zero("value").alias("total_value"),
            sum_or_zero("fees").alias("total_fees"),
        )
    )


def account_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the native value each account sent and received, and count its counterparties."""
    transfer_sides = transfers(Tables(spark, data_dir).messages).selectExpr(
        "value",
        "stack(2, src, dst, true, dst, src, false) AS (account, other, is_sent)",
    )
    sent = sum_or_zero(when(col("is_sent"), col("value")))
    received = sum_or_zero(when(~col("is_sent"), col("value")))
    return transfer_sides.groupBy("account").agg(
        count_if("is_sent").alias("transfers_out"),
        count_if(~col("is_sent")).alias("transfers_in"),
        sent.alias("value_out"),
        received.alias("value_in"),
        (received - sent).alias("net_value"),
        count_distinct("other").alias("counterparties"),
    )


def account_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each account's value-weighted PageRank in the transfer graph."""
    edges = transfers(Tables(spark, data_dir).messages).selectExpr(
        "src", "dst", "double(msg_value) AS weight"
    )
    return graphs.page_rank(edges, iterations, damping).toDF("account", "score")


def funding_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each account's first funding back to its origin to detect wallet farms.

    A funder's own first funding is followed only if it happened earlier, which prevents cycles.
    """
    incoming_transfers = transfers(Tables(spark, data_dir).messages).selectExpr(
        "dst AS node", "src AS funder", "created_at AS funded_at", "id"
    )
    first_fundings = materialize(
        first_per_key(incoming_transfers.dropna(), ["node"], ["funded_at", "id"])
    )
    funder_fundings = first_fundings.selectExpr(
        "node AS funder", "struct(funded_at, id) AS funder_funded"
    )
    forest = first_fundings.join(funder_fundings, "funder", "left").selectExpr(
        "node",
        "funder",
        "funded_at",
        "if(funder_funded < struct(funded_at, id), funder, NULL) AS parent",
    )
    origins = first_fundings.selectExpr("node AS root", "funder AS origin")
    traced_accounts = graphs.with_root_and_depth(forest).join(origins, "root")
    origin_counts = traced_accounts.groupBy("origin").agg(
        count("*").alias("origin_accounts")
    )
    return join_skewed(traced_accounts, origin_counts, "origin").selectExpr(
        "node AS account",
        "funder",
        "funded_at",
        "origin",
        "depth + 1 AS hops",
        "origin_accounts",
    )
