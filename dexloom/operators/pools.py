"""Resolve the tokens, events and reserves of liquidity pools."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, get, try_variant_get, when

from dexloom.functions import documents as doc
from dexloom.operators.frames import (
    with_columns_evaluated_once,
    first_per_key,
    last_per_key,
    union_all,
)
from dexloom.operators.ordered import join_as_of
from dexloom.sources.scratch import materialize

# Sort key for a pool's events: timestamp in seconds, then logical time within each second.
EVENT_ORDER = ("created_at", "created_lt", "id")


def _extract_address(value: Column) -> Column:
    return doc.string(try_variant_get(value, "$._address", "variant"))


def parse_pool_roots(responses: DataFrame) -> DataFrame:
    """Extract each pool's token pair and LP token from its first valid contract response.

    Responses use one of two schemas: `left` and `right` fields, which take precedence, or
    a list of `roots`.
    """
    schema = doc.object_schema(["left", "right", "lp"], roots="array<variant>")
    df = with_columns_evaluated_once(responses, parsed=doc.parse("body"))
    df = with_columns_evaluated_once(df, answer=doc.cast_to_schema("parsed", schema))
    is_left_right = expr("answer.left IS NOT NULL AND NOT is_variant_null(answer.left)")

    def extract_token(side: str, index: int) -> Column:
        root = get("answer.roots", index)
        root_address = coalesce(doc.string(root), _extract_address(root))
        return when(is_left_right, _extract_address(col("answer")[side])).otherwise(
            root_address
        )

    df = with_columns_evaluated_once(
        df,
        token0=extract_token("left", 0),
        token1=extract_token("right", 1),
        lp=_extract_address(col("answer.lp")),
        shape=when(is_left_right, "left_right").otherwise("roots"),
    )
    valid_responses = df.dropna(subset=["token0", "token1", "lp"]).selectExpr(
        "address AS id", "token0", "token1", "lp", "shape", "call_id"
    )
    return first_per_key(valid_responses, ["id"], ["call_id"])


def with_pool(events: DataFrame, messages: DataFrame) -> DataFrame:
    """Add each event's emitting `pool` and `created_lt`, dropping events without a pool."""
    emitters = messages.filter("src IS NOT NULL").selectExpr(
        "id", "src AS pool", "created_lt"
    )
    return events.join(emitters, "id")


def with_pool_order(events: DataFrame, messages: DataFrame) -> DataFrame:
    """Apply `with_pool` and drop events with a null in any `EVENT_ORDER` column."""
    return with_pool(events, messages).filter(
        "created_at IS NOT NULL AND created_lt IS NOT NULL"
    )


def materialize_pool_events(
    swaps: DataFrame, syncs: DataFrame, messages: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Apply `with_pool_order` to swaps and syncs and materialize them, joining messages only once."""
    events = union_all([swaps.selectExpr("*", "true AS is_swap"), syncs])
    pool_events = materialize(with_pool_order(events, messages))
    return (
        pool_events.filter("is_swap").select("pool", "created_lt", *swaps.columns),
        pool_events.filter("is_swap IS NULL").select(
            "pool", "created_lt", *syncs.columns
        ),
    )


def with_fill_metrics(
    swaps: DataFrame, syncs: DataFrame, messages: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Join each swap between its pool's two tokens to the pool's latest preceding valid sync.

    Adds that sync's `sync_id`, `src_reserve`, `dst_reserve` and `spot_rate`, the executed
    `swap_rate`, and `fill_ratio` (`swap_rate` / `spot_rate`).
    """
    swaps, syncs = materialize_pool_events(
        swaps.filter("src_amount > 0 AND dst_amount > 0 AND src_token <> dst_token"),
        syncs.filter("reserve0 > 0 AND reserve1 > 0").drop("lp_supply", "inserted_at"),
        messages,
    )
    return (
        join_as_of(swaps, syncs, ["pool"], EVENT_ORDER, strict=True)
        .filter("mark IS NOT NULL")
        .join(pairs.selectExpr("id AS pool", "token0", "token1"), "pool")
        .filter("src_token IN (token0, token1) AND dst_token IN (token0, token1)")
        .selectExpr(
            *swaps.columns,
            "mark.id AS sync_id",
            "double(if(src_token = token0, mark.reserve0, mark.reserve1)) AS src_reserve",
            "double(if(dst_token = token0, mark.reserve0, mark.reserve1)) AS dst_reserve",
            "dst_reserve / src_reserve AS spot_rate",
            "double(dst_amount) / double(src_amount) AS swap_rate",
            "swap_rate / spot_rate AS fill_ratio",
        )
    )


def with_known_pool_flag(df: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add `is_known`: whether the row's `pool` is in the pair table."""
    known_pools = pairs.selectExpr("id AS pool", "true AS is_known")
    return df.join(known_pools, "pool", "left").fillna(False, ["is_known"])


def build_pair_upserts(
    sync_requests: DataFrame,
    messages: DataFrame,
    pairs: DataFrame,
    responses: DataFrame,
) -> DataFrame:
    """Build the rows to upsert into the pair table from `sync_requests` (id, last_seq).

    Updates only change a pool's reference to its most recently delivered sync. A new pool is
    inserted only once its contract has returned a valid response.
    """
    deliveries = with_pool(sync_requests, messages).selectExpr(
        "pool AS id", "id AS new_sync_id", "last_seq"
    )
    existing_pairs = pairs.selectExpr("id", "struct(*) AS stored")
    changed_pools = materialize(
        last_per_key(deliveries, ["id"], ["last_seq"])
        .join(existing_pairs, "id", "left")
        .filter("stored.sync_seq IS NULL OR last_seq > stored.sync_seq")
    )
    new_pools = changed_pools.filter("stored IS NULL").selectExpr("id AS address")
    pool_roots = parse_pool_roots(responses.join(new_pools, "address", "left_semi"))
    return (
        changed_pools.join(
            pool_roots.selectExpr("id", "struct(*) AS answered"), "id", "left"
        )
        .filter("stored IS NOT NULL OR answered IS NOT NULL")
        .selectExpr(
            "id",
            "if(stored IS NULL, answered.token0, stored.token0) AS token0",
            "if(stored IS NULL, answered.token1, stored.token1) AS token1",
            "if(stored IS NULL, answered.lp, stored.lp) AS lp",
            "if(stored IS NULL, current_timestamp(), stored.inserted_at) AS inserted_at",
            "new_sync_id AS sync_id",
            "last_seq AS sync_seq",
        )
    )


def find_stale_pairs(
    pairs: DataFrame, syncs: DataFrame, messages: DataFrame
) -> DataFrame:
    """Return registered pools that do not reference their latest sync, with the lag in seconds."""
    sync_times = syncs.select("id", "created_at")
    latest_syncs = last_per_key(
        with_pool_order(sync_times, messages), ["pool"], EVENT_ORDER
    )
    return (
        pairs.selectExpr("id", "sync_id AS old_sync_id")
        .join(
            latest_syncs.selectExpr("pool AS id", "id AS new_sync_id", "created_at"),
            "id",
        )
        .filter("NOT old_sync_id <=> new_sync_id")
        .join(sync_times.toDF("old_sync_id", "old_created_at"), "old_sync_id", "left")
        .selectExpr(
            "id",
            "old_sync_id",
            "new_sync_id",
            "created_at - old_created_at AS seconds_behind",
        )
    )


def balances(pairs: DataFrame, syncs: DataFrame) -> DataFrame:
    """Return each pool's tokens, with the timestamp and reserves of the sync it references."""
    reserves = syncs.selectExpr("id AS sync_id", "created_at", "reserve0", "reserve1")
    pool_tokens = pairs.select("id", "token0", "token1", "sync_id")
    return pool_tokens.join(reserves, "sync_id").drop("sync_id")


def get_tradable_directions(pairs: DataFrame, syncs: DataFrame) -> DataFrame:
    """Return both swap directions per tradable pool: (pool, token, reserve, other, other_reserve).

    A tradable pool has two distinct tokens, both with positive reserves. Reserves are doubles.
    """
    tradable_pools = balances(pairs, syncs).filter(
        "token0 <> token1 AND reserve0 > 0 AND reserve1 > 0"
    )
    return tradable_pools.selectExpr(
        "id AS pool",
        """inline(array(
            struct(token0 AS token, double(reserve0) AS reserve,
                   token1 AS other, double(reserve1) AS other_reserve),
            struct(token1 AS token, double(reserve1) AS reserve,
                   token0 AS other, double(reserve0) AS other_reserve)))""",
    )
