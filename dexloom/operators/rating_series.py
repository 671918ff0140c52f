"""Compute token ratings for a range of builds in a single pass over the swaps.

The windows of consecutive builds overlap almost entirely, so each swap is mapped to a span of
builds instead of being read once per build. Token metrics are also stored as spans, and expand to
one row per build only when joined to their ranks. The result matches `rating.rating` at every
build.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    row_number,
    timestamp_seconds,
    when,
)

from dexloom.config import Market
from dexloom.operators import prices, rating, spans, trades
from dexloom.operators.frames import union_all
from dexloom.operators.ordered import PRECEDING_ROWS_FRAME, rank_from_value_counts
from dexloom.session import smaller_shuffle_partitions
from dexloom.sources.scratch import materialize

# A sum of nulls must stay null, so each native amount is paired with a count of non-null legs.
_SUM_COLUMNS = ("valued", "native", "recent_valued", "recent_native", "recent_token")
_MAX_TIME_SENTINEL = 2**62
# Aggregation expands each valued span into two endpoint rows, each 1.5x as wide with all the
# `_SUM_COLUMNS`.
_GROWTH_FACTOR = 3


def ratings(
    swaps: DataFrame,
    tokens: DataFrame,
    builds: range,
    market: Market,
    known_from: Column | None = None,
) -> DataFrame:
    """Compute the rating history rows. A swap is excluded from builds before its `known_from`."""
    step = builds.step
    swap_spans = spans.window_spans(swaps, builds, market, known_from)
    metrics = _compute_metric_spans(swap_spans, step, market)
    with smaller_shuffle_partitions(swaps.sparkSession, _GROWTH_FACTOR):
        metrics = materialize(metrics)
    volume_counts = spans.totals_per_build(metrics, ["market_volume"], step)
    ranks = rank_from_value_counts(
        volume_counts, ["build"], "market_volume", "spans"
    ).selectExpr(
        "market_volume",
        "rank AS market_volume_rank",
        "build AS opens",
        f"build + {step} AS closes",
    )
    candidates = rating.candidates(metrics, tokens, market)
    ranked = spans.overlaps(candidates, ranks, "market_volume", step)
    return rating.listed(
        ranked.withColumn("build_time", timestamp_seconds("opens")), market
    )


def compute_trader_spans(swap_spans: DataFrame) -> DataFrame:
    """Return the disjoint spans in which each `sender` is an active trader of a `token`."""
    activity = trades.token_sides(swap_spans.filter("sender IS NOT NULL"))
    return spans.without_overlap(activity, ["token", "sender"])


def _compute_metric_spans(
    swap_spans: DataFrame, step: int, market: Market
) -> DataFrame:
    """Compute each token's price, volume and trader count over the spans in which it has legs."""
    direct = materialize(_sum_direct_legs(swap_spans, market))
    significant = _compute_quotes(direct, market).filter("is_significant")
    other_prices = significant.selectExpr(
        "token AS other_token", "opens", "closes", "price_raw"
    )
    # Each leg is rounded individually at each price, so legs cannot be summed before valuation.
    priced = spans.overlaps(
        trades.get_cross_legs(swap_spans, market),
        spans.fused(other_prices, ["other_token"]),
        "other_token",
        step,
    )
    # `levels` aggregates the legs in the task that values them, where a leg's spans still share
    # their endpoints.
    indirect = trades.with_native_amount(priced).selectExpr(
        "token",
        "opens",
        "closes",
        "bigint(amount_native IS NOT NULL) AS valued",
        "amount_native AS native",
    )
    traders = compute_trader_spans(swap_spans).selectExpr(
        "token", "opens", "closes", "1 AS traders"
    )
    sums = spans.levels(
        union_all([direct, indirect, traders]), ["token"], [*_SUM_COLUMNS, "traders"]
    )
    metrics = _compute_quotes(sums.filter("spans > traders"), market).selectExpr(
        "token",
        "opens",
        "closes",
        "is_priced",
        "price_raw",
        "direct_volume AS market_volume",
        "traders AS active_traders_24",
    )
    return spans.fused(metrics, ["token"])


def _compute_quotes(sums: DataFrame, market: Market) -> DataFrame:
    amounts = {
        "amount_native": F.expr("if(valued > 0, native, NULL)"),
        "recent_native": F.expr("if(recent_valued > 0, recent_native, NULL)"),
    }
    return prices.with_quote(sums.withColumns(amounts), market)


def _sum_direct_legs(swap_spans: DataFrame, market: Market) -> DataFrame:
    """Aggregate each token's direct legs into the `_SUM_COLUMNS`, as disjoint spans.

    Each second's legs contribute to the volume for their whole span, and to the price until newer
    legs displace them.
    """
    per_second = _sum_legs_per_second(
        trades.get_direct_legs(swap_spans, market), market.price_trades
    )
    phases = (
        _with_displacement_build(per_second.repartition("token"), market.price_trades)
        .selectExpr("*", "explode(array(true, false)) AS is_recent")
        .selectExpr(
            "token",
            "if(is_recent, opens, displaced) AS opens",
            "if(is_recent, displaced, closes) AS closes",
            "valued",
            "native",
            "if(is_recent, valued, NULL) AS recent_valued",
            "if(is_recent, native, NULL) AS recent_native",
            "if(is_recent, amount_token, NULL) AS recent_token",
        )
        .filter("opens < closes")
    )
    return spans.levels(phases, ["token"], _SUM_COLUMNS)


def _sum_legs_per_second(direct_legs: DataFrame, price_trades: int) -> DataFrame:
    """Sum direct legs per second, collapsing those that can never set a price to one row per span.

    Among legs with the same span, only the latest seconds need separate rows, so even the most
    traded token has just a few rows per span.
    """
    span_keys = ["token", "direction", "opens", "closes"]
    newest_first = Window.partitionBy(*span_keys).orderBy(desc("created_at"))
    aggregates = {
        "legs": count("*"),
        "valued": count("amount_native"),
        "native": F.sum("amount_native"),
        "amount_token": F.sum("amount_token"),
    }
    return (
        direct_legs.groupBy(*span_keys, "created_at")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .withColumn(
            "place", least(row_number().over(newest_first), lit(price_trades + 1))
        )
        .groupBy(*span_keys, "place")
        .agg(
            F.max("created_at").alias("created_at"),
            *(F.sum(name).alias(name) for name in aggregates),
        )
    )


def _with_displacement_build(per_second: DataFrame, price_trades: int) -> DataFrame:
    """Add `displaced`, the first build within a span that includes `price_trades` newer legs.

    Newer legs never expire from the window before older ones, so displacement is permanent. Legs
    may arrive out of order, so `_sees_n`, the first build to include n of the legs preceding a
    row, is computed as a running n-th smallest `opens`. Each row's candidate is the first build
    that includes both its own legs and enough preceding legs to total n.
    """
    side_window = Window.partitionBy("token", "direction")
    preceding = side_window.orderBy("_age", "opens").rowsBetween(*PRECEDING_ROWS_FRAME)
    df = per_second.withColumn("_age", -col("created_at"))
    for n in range(1, price_trades + 1):
        candidate = col("opens")
        for leg_count in range(1, n):
            candidate = greatest(
                candidate, when(col("legs") == leg_count, col(f"_sees_{n - leg_count}"))
            )
        df = df.withColumn(
            f"_sees_{n}",
            coalesce(F.min(candidate).over(preceding), lit(_MAX_TIME_SENTINEL)),
        )
    # Legs in the same second do not displace each other, so they all use the first row's value.
    same_second = Window.partitionBy("token", "direction", "_age")
    displaced = F.max(f"_sees_{price_trades}").over(same_second)
    return df.withColumn("displaced", least(greatest(displaced, "opens"), "closes"))
