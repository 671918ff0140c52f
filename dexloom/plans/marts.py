"""Scheduled builds, backfills and end-to-end runs for the token rating and TVL marts.

Every job overwrites only its own builds, so all of them are safe to rerun.
"""

from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, raise_error, when

from dexloom.config import (
    BUILD_TIME,
    DAY,
    FEED_BUILD_TIME,
    LAST_DAY_BUILDS,
    MARKET,
    PERIOD_BUILDS,
    Market,
)
from dexloom.functions.clock import day_labels, timestamp_literal
from dexloom.operators import pools, prices, rating, rating_series, value_locked
from dexloom.operators.frames import join_skewed
from dexloom.plans.ingest import Target, ingest
from dexloom.session import run_concurrently
from dexloom.sources import scratch
from dexloom.sources.store import InsertOnlyTable, SnapshotHistory
from dexloom.sources.tables import Tables
from dexloom.sources.warehouse import Warehouse

# Longer backfills are split into chunks of this duration to bound the rows per token in each task.
BACKFILL_STRETCH = 7 * DAY
# A refresh fails rather than value pools at or above this price.
PRICE_LIMIT = 1e20


def _read_swaps_for_builds(
    swaps: InsertOnlyTable, first: int, last: int, market: Market
) -> DataFrame:
    return swaps.read(day_labels(first - market.window_seconds + 1, last))


def _chunk_builds(builds: range) -> list[range]:
    chunk_size = max(BACKFILL_STRETCH // builds.step, 1)
    return [
        builds[start : start + chunk_size]
        for start in range(0, len(builds), chunk_size)
    ]


def build_rating(
    warehouse: Warehouse,
    build_time: int,
    market: Market = MARKET,
    price_limit: float | None = None,
) -> None:
    """Publish the token rating for one build, failing if any price reaches `price_limit`."""
    with scratch.scope(warehouse.spark):
        swaps = _read_swaps_for_builds(warehouse.swaps, build_time, build_time, market)
        token_metrics = rating.token_figures(swaps, build_time, market)
        rating_df = rating.rating(token_metrics, warehouse.tokens.read(), market)
        if price_limit:
            price_error = raise_error(
                format_string("The price of %s is too high.", "address")
            )
            validated_price = when(
                F.abs("price") >= price_limit, price_error
            ).otherwise(col("price"))
            rating_df = rating_df.withColumn("price", validated_price)
        warehouse.closing_prices.discard_if_after(build_time)
        warehouse.ratings.replace(rating_df, build_time, build_time)
    _snapshot_closing_prices(warehouse, build_time - build_time % DAY, market)


def _snapshot_closing_prices(
    warehouse: Warehouse, midnight: int, market: Market
) -> None:
    """Snapshot each token's latest price before `midnight`, once per day."""
    closed_at, _ = warehouse.closing_prices.read()
    if closed_at is None:
        is_due = bool(warehouse.ratings.published(until=midnight - 1))
    else:
        is_due = closed_at < midnight
    if is_due:
        history = warehouse.current_prices(market).filter(
            col("build_time") < timestamp_literal(midnight)
        )
        warehouse.closing_prices.write(
            prices.get_latest_published_prices(history), midnight
        )


def _get_current_reserves(warehouse: Warehouse) -> DataFrame:
    """Upsert pool balances and return current reserves, looking up only new or changed sync IDs."""
    pairs = warehouse.pairs.read()
    changed_pairs = pairs.select("id", "sync_id").join(
        warehouse.balances.read(), ["id", "sync_id"], "anti"
    )
    syncs = warehouse.syncs.around(changed_pairs.selectExpr("sync_id AS id"))
    warehouse.balances.upsert(
        changed_pairs.join(syncs.withColumnRenamed("id", "sync_id"), "sync_id")
    )
    balances = pairs.join(warehouse.balances.read(), ["id", "sync_id"])
    return value_locked.enrich_balances(balances, warehouse.tokens.read())


def _publish_tvl(
    warehouse: Warehouse, reserves: DataFrame, build_time: int, market: Market
) -> None:
    tvl_df = value_locked.compute_current_tvl(
        reserves, warehouse.current_prices(market), market
    )
    snapshot = value_locked.to_snapshot(tvl_df).withColumn(
        "build_time", timestamp_literal(build_time)
    )
    warehouse.value_locked.replace(snapshot, build_time, build_time)


def build_value_locked(
    warehouse: Warehouse, build_time: int, market: Market = MARKET
) -> None:
    """Publish current pool TVL at the latest published prices, stamped with `build_time`."""
    _publish_tvl(warehouse, _get_current_reserves(warehouse), build_time, market)


def refresh(warehouse: Warehouse, build_time: int, market: Market = MARKET) -> None:
    """Run one scheduled refresh, building the rating first so that TVL uses its prices."""
    _, reserves = run_concurrently(
        warehouse.spark,
        lambda: build_rating(warehouse, build_time, market, PRICE_LIMIT),
        lambda: _get_current_reserves(warehouse),
    )
    _publish_tvl(warehouse, reserves, build_time, market)


def ingest_and_rate(
    warehouse: Warehouse,
    raw_records: DataFrame,
    build_time: int,
    market: Market = MARKET,
) -> None:
    """Ingest swaps and tokens from a landed feed, then publish the rating."""
    ingest(warehouse, raw_records, {Target.SWAPS, Target.TOKENS})
    build_rating(warehouse, build_time, market)


def ingest_and_refresh(
    warehouse: Warehouse,
    raw_records: DataFrame,
    build_time: int,
    market: Market = MARKET,
) -> None:
    """Ingest a landed feed into all tables, then refresh both marts."""
    ingest(warehouse, raw_records)
    refresh(warehouse, build_time, market)


def publish_rating_series(
    swaps: InsertOnlyTable,
    tokens: DataFrame,
    history: SnapshotHistory,
    builds: range,
    market: Market,
    available_at: Column | None = None,
) -> None:
    """Publish ratings for a range of builds, excluding each swap from builds before `available_at`."""
    for chunk in _chunk_builds(builds):
        with scratch.scope(history.spark):
            chunk_swaps = _read_swaps_for_builds(swaps, chunk[0], chunk[-1], market)
            rating_df = rating_series.ratings(
                chunk_swaps, tokens, chunk, market, available_at
            )
            history.replace(rating_df, chunk[0], chunk[-1])


def backfill_ratings(
    warehouse: Warehouse, builds: range, market: Market = MARKET
) -> None:
    """Backfill ratings for past builds from all currently stored swaps."""
    tokens = warehouse.tokens.read()
    warehouse.closing_prices.discard_if_after(builds.start)
    publish_rating_series(warehouse.swaps, tokens, warehouse.ratings, builds, market)


def backfill_value_locked(
    warehouse: Warehouse, builds: range, market: Market = MARKET
) -> None:
    """Backfill TVL for a range of builds, using the reserves and prices as of each build."""
    syncs = pools.with_pool_order(warehouse.syncs.read(), warehouse.messages.read())
    pairs = warehouse.pairs.read()
    tokens = warehouse.tokens.read()
    history = warehouse.prices(market)
    chunks = _chunk_builds(builds)
    with (
        scratch.materialize_temporarily(syncs)
        if len(chunks) > 1
        else nullcontext(syncs)
    ) as syncs:
        for chunk in chunks:
            with scratch.scope(warehouse.spark):
                tvl_df = value_locked.build_snapshot_series(
                    pairs, syncs, tokens, history, chunk, market
                )
                warehouse.value_locked.replace(tvl_df, chunk[0], chunk[-1])


def top_tokens_mart(
    spark: SparkSession,
    data_dir: str,
    build_time: int = BUILD_TIME,
    market: Market = MARKET,
) -> DataFrame:
    """Build the rating of listed tokens: price, 24-hour volume, volume rank and active traders."""
    warehouse = Warehouse.trial(spark, data_dir)
    build_rating(warehouse, build_time, market)
    return warehouse.ratings.read(build_time)


def tvl_mart(
    spark: SparkSession,
    data_dir: str,
    build_time: int = BUILD_TIME,
    market: Market = MARKET,
) -> DataFrame:
    """Build a TVL snapshot per pool and token, in whole native tokens."""
    warehouse = Warehouse.trial(spark, data_dir)
    build_value_locked(warehouse, build_time, market)
    return warehouse.value_locked.read(build_time)


def refresh_marts(
    spark: SparkSession,
    data_dir: str,
    build_time: int = BUILD_TIME,
    market: Market = MARKET,
) -> DataFrame:
    """Refresh both marts and return the TVL snapshot with each token's price timestamp."""
    warehouse = Warehouse.trial(spark, data_dir)
    refresh(warehouse, build_time, market)
    latest_prices = prices.get_latest_price_range(warehouse.current_prices(market))
    token_prices = latest_prices.withColumnRenamed("address", "token")
    snapshot = warehouse.value_locked.read(build_time)
    return join_skewed(snapshot, token_prices, "token", "left").select(
        *snapshot.columns, "price_time"
    )


def feed_to_top_tokens(
    spark: SparkSession,
    data_dir: str,
    build_time: int = FEED_BUILD_TIME,
    market: Market = MARKET,
) -> DataFrame:
    """Ingest the raw feed into the swap and token tables and return the resulting token rating."""
    warehouse = Warehouse.trial(spark, data_dir)
    ingest_and_rate(warehouse, Tables(spark, data_dir).feed, build_time, market)
    return warehouse.ratings.read(build_time)


def feed_to_tvl(
    spark: SparkSession,
    data_dir: str,
    build_time: int = FEED_BUILD_TIME,
    market: Market = MARKET,
) -> DataFrame:
    """Ingest the raw feed, refresh both marts and return the TVL snapshot."""
    warehouse = Warehouse.trial(spark, data_dir)
    ingest_and_refresh(warehouse, Tables(spark, data_dir).feed, build_time, market)
    return warehouse.value_locked.read(build_time)


def top_tokens_backfill(
    spark: SparkSession,
    data_dir: str,
    builds: range = PERIOD_BUILDS,
    market: Market = MARKET,
) -> DataFrame:
    """Backfill and return the token rating for every build in a period."""
    warehouse = Warehouse.trial(spark, data_dir)
    backfill_ratings(warehouse, builds, market)
    return warehouse.ratings.read()


def tvl_backfill(
    spark: SparkSession,
    data_dir: str,
    builds: range = LAST_DAY_BUILDS,
    market: Market = MARKET,
) -> DataFrame:
    """Backfill and return the TVL snapshot for every build in a period."""
    warehouse = Warehouse.trial(spark, data_dir)
    backfill_value_locked(warehouse, builds, market)
    return warehouse.value_locked.read()
