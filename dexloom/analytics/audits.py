"""Data quality audits that find missing, late, inconsistent or untyped data in stored tables."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    floor,
    lag,
    least,
    lit,
    map_entries,
    timestamp_seconds,
    transform_values,
    when,
)

from dexloom.config import MARKET, PERIOD_BUILDS, Market
from dexloom.functions import documents as doc
from dexloom.functions.amounts import zero_if_null
from dexloom.functions.clock import ceil_epoch_seconds, round_up
from dexloom.operators import feed, payloads, pools, tokens, trades
from dexloom.operators.frames import with_columns_evaluated_once, join_skewed, union_all
from dexloom.operators.ordered import (
    PRECEDING_ROWS_FRAME,
    join_as_of,
    with_adjacent_rows,
)
from dexloom.operators.spans import totals_per_build, window_spans, without_overlap
from dexloom.sources.scratch import materialize
from dexloom.sources.tables import Tables


def unknown_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find traded tokens that lack metadata and are therefore excluded from the views and marts."""
    tables = Tables(spark, data_dir)
    missing_tokens = materialize(
        tokens.select_missing_metadata(
            tokens.get_traded_tokens(tables.swaps), tables.tokens
        )
    )
    return (
        trades.token_sides(tables.swaps)
        .join(missing_tokens, "token", "left_semi")
        .groupBy("token")
        .agg(
            count("*").alias("swaps"),
            count_distinct("sender").alias("traders"),
            F.min("created_at").alias("first_seen"),
            F.max("created_at").alias("last_seen"),
        )
    )


def pool_sync_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sync events by pool and flag whether each of those pools is registered."""
    tables = Tables(spark, data_dir)
    sync_stats = (
        pools.with_pool(tables.syncs, tables.messages)
        .groupBy("pool")
        .agg(
            count("*").alias("syncs"),
            F.min("created_at").alias("first_sync_at"),
            F.max("created_at").alias("last_sync_at"),
        )
    )
    return pools.with_known_pool_flag(sync_stats, tables.pairs).select(
        "pool", "is_known", "syncs", "first_sync_at", "last_sync_at"
    )


def late_swap_revisions(
    spark: SparkSession,
    data_dir: str,
    builds: range = PERIOD_BUILDS,
    market: Market = MARKET,
) -> DataFrame:
    """Count the late-arriving swaps that fall in each build's window but were stored after it."""
    spans = window_spans(Tables(spark, data_dir).swaps, builds, market)
    first_visible_build = round_up(ceil_epoch_seconds("inserted_at"), builds.step)
    missed_spans = spans.filter(first_visible_build > col("opens")).withColumn(
        "closes", least("closes", first_visible_build)
    )
    spans_by_metric = {
        "window_swaps": spans,
        "missed_swaps": missed_spans,
        "affected_tokens": without_overlap(trades.token_sides(missed_spans), ["token"]),
    }
    indicators = [
        df.selectExpr("opens", "closes", f"1L AS {name}")
        for name, df in spans_by_metric.items()
    ]
    # Add a span covering the whole period so that builds with no swaps still get a row.
    period_start = builds[0]
    period_end = builds[-1] + builds.step
    period = spark.range(1).selectExpr(
        f"{period_start}L AS opens", f"{period_end}L AS closes"
    )
    totals = totals_per_build(
        union_all([period, *indicators]), [], builds.step, list(spans_by_metric)
    )
    return totals.select(
        timestamp_seconds("build").alias("build_time"), *spans_by_metric
    )


def indexing_gaps(
    spark: SparkSession, data_dir: str, longer_than: int = 600
) -> DataFrame:
    """Find intervals with no stored messages, e.g. after the feed restarts from the current time.

    A qualifying gap cannot fit inside a time bucket of `longer_than` seconds, so only the buckets
    are sorted: 144 per day by default, regardless of message volume.
    """
    time_buckets = (
        Tables(spark, data_dir)
        .messages.filter("created_at IS NOT NULL")
        .groupBy(floor(col("created_at") / longer_than).alias("slot"))
        .agg(
            F.min("created_at").alias("first"),
            F.max("created_at").alias("last"),
            count("*").alias("messages"),
        )
    )
    bucket_window = Window.orderBy("slot")
    return time_buckets.select(
        lag("last").over(bucket_window).alias("gap_start"),
        col("first").alias("gap_end"),
        (col("first") - lag("last").over(bucket_window)).alias("gap_seconds"),
        F.sum("messages")
        .over(bucket_window.rowsBetween(*PRECEDING_ROWS_FRAME))
        .alias("messages_before"),
    ).filter(col("gap_seconds") > longer_than)


def _find_violations(rows: DataFrame, **checks: Column) -> DataFrame:
    violations = array(
        *(when(is_violated, name) for name, is_violated in checks.items())
    )
    return rows.select(
        "table_name", "id", explode(violations).alias("problem")
    ).dropna()


def integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity across the stored tables and return one row per violation."""
    tables = Tables(spark, data_dir)
    swaps = tables.swaps.selectExpr(
        "'exchange_event' AS table_name", "id AS message_id", "*"
    )
    syncs = tables.syncs.selectExpr(
        "'sync_event' AS table_name", "id AS message_id", "*"
    )
    pairs = tables.pairs.selectExpr(
        "'dex_pair' AS table_name",
        "sync_id AS message_id",
        "id",
        "token0 AS src_token",
        "token1 AS dst_token",
    )

    messages = tables.messages.selectExpr(
        "id AS message_id", "struct(src, msg_type, created_at) AS message"
    )
    is_pair = col("table_name") == "dex_pair"
    message = col("message")
    is_matched_event = ~is_pair & message.isNotNull()
    message_violations = _find_violations(
        union_all([swaps, syncs, pairs.dropna(subset="message_id")]).join(
            messages, "message_id", "left"
        ),
        no_message=~is_pair & message.isNull(),
        not_ext_out=is_matched_event
        & ~message["msg_type"].eqNullSafe(feed.EMITTED_MESSAGE_TYPE),
        time_differs=is_matched_event
        & ~message["created_at"].eqNullSafe(col("created_at")),
        foreign_sync=is_pair & (message["src"] != col("id")),
    )

    token_refs = union_all([swaps, pairs])
    missing_tokens = materialize(
        tokens.select_missing_metadata(
            tokens.get_traded_tokens(token_refs), tables.tokens
        )
    )
    invalid_token_refs = union_all(
        [
            token_refs.filter("src_token IS NULL OR dst_token IS NULL"),
            trades.token_sides(token_refs).join(missing_tokens, "token", "left_semi"),
        ]
    )
    token_violations = _find_violations(
        invalid_token_refs, unknown_token=lit(True)
    ).distinct()
    sync_violations = _find_violations(
        pairs.join(syncs, "message_id", "left_anti"), no_sync=lit(True)
    )
    return union_all([message_violations, token_violations, sync_violations])


def reserve_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find syncs whose reserves do not reconcile with the swaps since the previous sync.

    A mismatch suggests missing events. Syncs that accompany a deposit or withdrawal are skipped.
    """
    tables = Tables(spark, data_dir)
    swaps, syncs = pools.materialize_pool_events(
        tables.swaps.drop(
            "sender", "recipient", "pool_fee", "beneficiary", "inserted_at"
        ),
        tables.syncs.drop("inserted_at").dropna(),
        tables.messages,
    )
    pool_tokens = tables.pairs.filter("token0 <> token1").selectExpr(
        "id AS pool", "token0", "token1"
    )

    def sum_net_inflow(token_col: str) -> Column:
        net_src_amount = zero_if_null("src_amount") - zero_if_null("beneficiary_fee")
        inflow = when(col("src_token") == col(token_col), net_src_amount)
        outflow = when(col("dst_token") == col(token_col), col("dst_amount"))
        return F.sum(zero_if_null(inflow) - zero_if_null(outflow))

    sync_keys = syncs.select("pool", *pools.EVENT_ORDER)
    flows = (
        join_as_of(swaps, sync_keys, ["pool"], pools.EVENT_ORDER, strict=True)
        .join(pool_tokens, "pool")
        .groupBy(col("mark.id").alias("previous_id"))
        .agg(
            count("*").alias("swaps"),
            *(sum_net_inflow(f"token{n}").alias(f"in{n}") for n in (0, 1)),
        )
    )
    return (
        with_adjacent_rows(syncs, ["pool"], pools.EVENT_ORDER)
        .filter("lp_supply = previous.lp_supply")
        .withColumn("previous_id", col("previous.id"))
        .join(flows, "previous_id", "left")
        .selectExpr(
            "id",
            "pool",
            "coalesce(swaps, 0) AS swaps",
            "reserve0 - previous.reserve0 - coalesce(in0, 0) AS drift0",
            "reserve1 - previous.reserve1 - coalesce(in1, 0) AS drift1",
        )
        .filter("drift0 <> 0 OR drift1 <> 0")
        .join(pool_tokens, "pool")
        .select("id", "pool", "swaps", "drift0", "drift1")
    )


def event_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and JSON types of each decoded event type, to help plan new typed tables."""
    events = payloads.classify(Tables(spark, data_dir).payloads).filter(
        "outcome = 'event'"
    )
    field_map = doc.cast_to_schema(
        "parsed", doc.object_schema(tokens="map<string, variant>")
    )["tokens"]
    events_with_schema = with_columns_evaluated_once(
        events,
        event_name=doc.string(col("payload.name")),
        fields=map_entries(
            transform_values(field_map, lambda _, value: doc.json_type(value))
        ),
    )
    distinct_events = (
        events_with_schema.select("id", "event_name", "fields").dropna().distinct()
    )
    schema_counts = materialize(distinct_events.groupBy("event_name", "fields").count())
    event_counts = schema_counts.groupBy("event_name").agg(
        F.sum("count").alias("event_payloads")
    )
    field_counts = (
        schema_counts.selectExpr(
            "event_name", "count", "inline(fields) AS (field_name, json_type)"
        )
        .groupBy("event_name", "field_name", "json_type")
        .agg(F.sum("count").alias("payloads"))
    )
    return join_skewed(field_counts, event_counts, "event_name")
