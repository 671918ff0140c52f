"""Detect multi-swap patterns: sandwich attacks, round trips and multi-hop routes."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    floor,
    log,
    sequence,
    sha2,
    struct,
    to_json,
    unhex,
)

from dexloom.config import HOUR
from dexloom.functions.amounts import as_double
from dexloom.functions.clock import round_down
from dexloom.operators import graphs, pools, trades
from dexloom.operators.frames import join_skewed, union_all
from dexloom.operators.ordered import (
    PRECEDING_ROWS_FRAME,
    join_as_of,
    with_adjacent_rows,
)
from dexloom.sources.scratch import materialize
from dexloom.sources.tables import Tables

MINUTE = 60


def sandwich_swaps(
    spark: SparkSession, data_dir: str, within_seconds: int = MINUTE
) -> DataFrame:
    """Find swaps that another trader front-ran in the same direction and back-ran in reverse."""
    tables = Tables(spark, data_dir)
    swaps = tables.swaps.select("id", "created_at", "sender", *trades.SIDE_COLUMNS)
    return (
        with_adjacent_rows(
            pools.with_pool_order(swaps, tables.messages), ["pool"], pools.EVENT_ORDER
        )
        .withColumnsRenamed({"previous": "front", "next": "back"})
        .filter(
            """front.sender = back.sender AND front.sender <> sender AND src_token <> dst_token
            AND front.src_token = src_token AND front.dst_token = dst_token
            AND back.src_token = dst_token AND back.dst_token = src_token"""
        )
        .filter(col("back.created_at") - col("front.created_at") <= within_seconds)
        .selectExpr(
            "id AS victim_id",
            "pool",
            "front.id AS front_id",
            "back.id AS back_id",
            "front.sender AS attacker",
            "sender AS victim",
            "src_token AS token",
            "back.dst_amount - front.src_amount AS profit",
        )
    )


def round_trip_swaps(
    spark: SparkSession, data_dir: str, within_seconds: int = HOUR
) -> DataFrame:
    """Find swaps that the same trader soon reversed to within 1%, which inflates a token's volume.

    A bot may trade one pair back and forth all day, so this avoids a pairwise self-join. Candidate
    return swaps are indexed by `lane` (trader and directed token pair) and `band` (an amount bucket
    narrower than the tolerance range). Within a band, a minute contains a match if and only if its
    minimum or maximum amount matches. Each swap therefore joins to one row of per-minute bounds for
    the lookahead period, then to the candidates in its own minute and the first later matching one.
    """
    swaps = Tables(spark, data_dir).swaps.filter(
        """sender IS NOT NULL AND created_at IS NOT NULL
        AND src_token <> dst_token AND src_amount > 0 AND dst_amount > 0"""
    )
    return_candidates = materialize(_filter_return_candidates(swaps))

    period_seconds = within_seconds + MINUTE
    period_start = round_down(col("minute"), period_seconds)
    minute_bounds = (
        return_candidates.groupBy("lane", "band", "minute")
        .agg(F.min("sold").alias("low"), F.max("sold").alias("high"))
        .withColumn(
            "period", explode(array(period_start, period_start - period_seconds))
        )
        .repartition("lane", "band", "period")
        .groupBy("lane", "band", "period")
        .agg(collect_list(struct("minute", "low", "high")).alias("minutes"))
    )

    bought_amount = as_double("bought")
    amount_buckets = sequence(
        _amount_bucket(bought_amount * 0.9899), _amount_bucket(bought_amount * 1.0101)
    )
    swap_minute = round_down(col("created_at"), MINUTE)
    next_matching_minute = expr(
        """array_min(filter(minutes, m -> m.minute > created_at
            AND bought - m.high <= tolerance AND m.low - bought <= tolerance)).minute"""
    )
    probes = (
        swaps.withColumn("lane", _trader_pair_key("dst_token", "src_token"))
        .selectExpr(
            "id",
            "created_at",
            "lane",
            "src_amount AS paid",
            "dst_amount AS bought",
            "floor(dst_amount * 0.01) AS tolerance",
        )
        .withColumn("band", explode(amount_buckets))
        .withColumn("period", round_down(swap_minute, period_seconds))
    )
    return (
        join_skewed(probes, minute_bounds, ["lane", "band", "period"])
        .withColumn("minute", explode(array(swap_minute, next_matching_minute)))
        .join(return_candidates, ["lane", "band", "minute"])
        .withColumn("held_seconds", col("returned_at") - col("created_at"))
        .filter(col("held_seconds").between(1, within_seconds))
        .filter("sold - bought <= tolerance AND bought - sold <= tolerance")
        .groupBy("id", "trader", "token")
        .agg(
            expr(
                "min(struct(held_seconds, return_id, got - paid AS net_amount)) AS back"
            )
        )
        .select(
            "id",
            "back.return_id",
            "trader",
            "token",
            "back.held_seconds",
            "back.net_amount",
        )
    )


def _trader_pair_key(token: str, other: str) -> Column:
    """Hash the trader and both token addresses into a join key a sixth of their shuffle size."""
    return unhex(sha2(to_json(array("sender", token, other)), 256))


def _amount_bucket(amount: Column) -> Column:
    return floor(log(amount) / math.log(1.02))


def _filter_return_candidates(swaps: DataFrame) -> DataFrame:
    """Keep swaps that could be the first matching return for their `lane`, `band` and second.

    A swap qualifies if it sells less than, or more than, every swap in its group with a smaller id.
    Ids are hashes, so only about 2 ln(n) of the n swaps in one second remain.
    """
    candidates = swaps.select(
        _trader_pair_key("src_token", "dst_token").alias("lane"),
        _amount_bucket(as_double("src_amount")).alias("band"),
        round_down(col("created_at"), MINUTE).alias("minute"),
        col("created_at").alias("returned_at"),
        col("id").alias("return_id"),
        col("sender").alias("trader"),
        col("src_token").alias("token"),
        col("src_amount").alias("sold"),
        col("dst_amount").alias("got"),
    )
    same_second_window = Window.partitionBy("lane", "band", "returned_at")
    preceding_window = same_second_window.orderBy("return_id").rowsBetween(
        *PRECEDING_ROWS_FRAME
    )
    is_redundant = col("sold").between(
        F.min("sold").over(preceding_window), F.max("sold").over(preceding_window)
    )
    return (
        candidates.withColumn("covered", is_redundant)
        .filter("covered IS NOT TRUE")
        .drop("covered")
    )


def swap_routes(
    spark: SparkSession, data_dir: str, within_seconds: int = 10
) -> DataFrame:
    """Assign each swap a route id and hop number, so that a multi-hop trade can be counted once.

    A swap's parent is the latest earlier swap, at most `within_seconds` before it, that paid its
    sender the exact token and amount it spends.
    """
    tables = Tables(spark, data_dir)
    swaps = materialize(
        tables.swaps.join(tables.messages.select("id", "created_lt"), "id")
        .dropna(subset=pools.EVENT_ORDER)
        .select(*pools.EVENT_ORDER, "sender", "recipient", *trades.SIDE_COLUMNS)
    )
    join_keys = ["account", "token", "amount"]
    columns = [*pools.EVENT_ORDER, *join_keys]
    swap_inputs = swaps.select(
        *pools.EVENT_ORDER, "sender", "src_token", "src_amount"
    ).toDF(*columns)
    swap_outputs = swaps.select(
        *pools.EVENT_ORDER, "recipient", "dst_token", "dst_amount"
    ).toDF(*columns)
    has_valid_keys = expr(
        "(account IS NOT NULL AND token IS NOT NULL AND amount > 0) IS TRUE"
    )
    joined_inputs = join_as_of(
        swap_inputs.filter(has_valid_keys),
        swap_outputs.filter(has_valid_keys),
        join_keys,
        pools.EVENT_ORDER,
        strict=True,
        within=within_seconds,
    )
    unjoinable_inputs = swap_inputs.filter(~has_valid_keys)
    forest = union_all([joined_inputs, unjoinable_inputs]).selectExpr(
        "id AS node", "mark.id AS parent"
    )
    return graphs.with_root_and_depth(forest).selectExpr(
        "node AS id", "parent AS parent_id", "root AS route_id", "depth + 1 AS hop"
    )
