"""Fetch the missing payloads, token metadata and pool tokens that ingestion needs.

Ingestion only joins stored responses. This is the only job that blocks on network calls, and it
requests each missing key once rather than once per event.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
)

from dexloom.operators import feed, payloads, pools, tokens
from dexloom.operators.frames import union_all
from dexloom.plans.ingest import DecodedBatch, Target, store_decoded
from dexloom.session import run_concurrently
from dexloom.sources import scratch
from dexloom.sources.services import (
    PAYLOAD,
    POOL,
    TOKEN,
    CallPolicy,
    Client,
    RecordedResponses,
    fetch,
)
from dexloom.sources.store import InsertOnlyTable
from dexloom.sources.tables import Tables
from dexloom.sources.warehouse import Warehouse

ServiceBackend = Client | RecordedResponses
# Replaying recorded responses needs no backoff between calls.
REPLAY_POLICY = CallPolicy(backoff_seconds=0.0)


def fetch_missing(
    warehouse: Warehouse,
    raw_records: DataFrame,
    client: ServiceBackend,
    policy: CallPolicy = CallPolicy(),
) -> DataFrame:
    """Fetch a feed's missing lookups, store the responses and return each lookup's result.

    If a key's calls fail or are rejected, nothing is stored and the next run retries it.
    """
    return _fetch_and_store_responses(
        warehouse, _get_emitted_messages(raw_records), client, policy
    )


def fetch_pending(
    warehouse: Warehouse, client: ServiceBackend, policy: CallPolicy = CallPolicy()
) -> DataFrame:
    """Fetch lookups like `fetch_missing`, but only for the streaming decoder's pending messages."""
    pending, size = scratch.materialize_with_count(
        warehouse.pending.read().select("id", "created_at")
    )
    messages = warehouse.messages.around(pending, size)
    emitted = scratch.materialize(
        pending.join(messages.select("id", "src"), "id", "left")
    )
    return _fetch_and_store_responses(warehouse, emitted, client, policy)


def recover_missed(
    warehouse: Warehouse, client: ServiceBackend, policy: CallPolicy = CallPolicy()
) -> DataFrame:
    """Backfill events for emitted messages that have no stored swap or sync.

    Returns each such message with its `outcome` and the values of any swap or sync it added.
    Pairs are not updated because the recovered syncs may be arbitrarily old.
    """
    emitted = warehouse.messages.read().filter(
        col("msg_type") == feed.EMITTED_MESSAGE_TYPE
    )
    stored_ids = union_all(
        table.read().select("id") for table in (warehouse.swaps, warehouse.syncs)
    )
    unmatched = emitted.select("id", "src", "created_at").join(
        stored_ids, "id", "left_anti"
    )
    unmatched, size = scratch.materialize_with_count(unmatched)
    requests = _find_missing_payloads(
        unmatched, warehouse.payloads.around(unmatched, size)
    )
    responses = _select_responses(scratch.materialize(fetch(requests, client, policy)))
    warehouse.payloads.insert_absent(responses, size)

    with_payloads = payloads.join_responses(
        unmatched, warehouse.payloads.around(unmatched, size)
    )
    decoded, counts = scratch.materialize_with_metrics(
        payloads.decode(with_payloads), size=count("*"), invalid=count("reason")
    )
    fact_targets = {Target.EVENTS, Target.SWAPS, Target.SYNCS}
    store_decoded(warehouse, DecodedBatch(decoded, **counts), fact_targets)
    outcome = (
        when(isnull("status"), "unanswered")
        .when(expr("outcome <> 'event' OR reason IS NOT NULL"), "not_event")
        .when(col("event_name") == payloads.SWAP, "swap")
        .when(col("event_name") == payloads.SYNC, "sync")
        .otherwise("other_event")
    )
    event_columns = {
        kind: when(outcome == kind, col(kind)) for kind in ("swap", "sync")
    }
    return decoded.withColumns({"outcome": outcome, **event_columns}).selectExpr(
        *unmatched.columns,
        "outcome",
        "swap.spentTokenRoot AS src_token",
        "swap.spentAmount AS src_amount",
        "swap.receiveTokenRoot AS dst_token",
        "swap.receiveAmount AS dst_amount",
        "sync.reserve0",
        "sync.reserve1",
    )


def recover_missed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill stored emitted messages that have no swap or sync, and return their outcomes."""
    recorded_responses = RecordedResponses(Tables(spark, data_dir).replies)
    return recover_missed(
        Warehouse.trial(spark, data_dir), recorded_responses, REPLAY_POLICY
    )


def fetch_missing_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feed's missing lookups against recorded responses and return each result."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse.trial(spark, data_dir)
    return fetch_missing(
        warehouse, tables.feed, RecordedResponses(tables.replies), REPLAY_POLICY
    )


def missing_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `service` and `key` of the feed's known missing lookups without fetching them."""
    warehouse = Warehouse.trial(spark, data_dir)
    emitted = _get_emitted_messages(Tables(spark, data_dir).feed)
    stored_payloads = warehouse.payloads.read()
    metadata_requests = _find_missing_metadata(warehouse, emitted, stored_payloads)
    return _find_missing_payloads(emitted, stored_payloads).unionByName(
        metadata_requests
    )


def _fetch_and_store_responses(
    warehouse: Warehouse, emitted: DataFrame, client: ServiceBackend, policy: CallPolicy
) -> DataFrame:
    """Fetch and store missing payloads and metadata, and return each lookup's result.

    Payloads are fetched first because they identify the tokens and pools. They are stored last so
    a running decoder never sees an event before its token and pool responses.
    """
    stored_payloads = warehouse.payloads.around(emitted)
    payload_results = scratch.materialize(
        fetch(_find_missing_payloads(emitted, stored_payloads), client, policy)
    )
    new_payloads = _select_responses(payload_results)

    metadata_requests = _find_missing_metadata(
        warehouse, emitted, stored_payloads.unionByName(new_payloads)
    )
    metadata_results = scratch.materialize(fetch(metadata_requests, client, policy))
    run_concurrently(
        warehouse.spark,
        lambda: _store_responses(warehouse.token_answers, metadata_results, TOKEN),
        lambda: _store_responses(warehouse.pool_answers, metadata_results, POOL),
    )
    warehouse.payloads.insert_absent(new_payloads)
    return payload_results.unionByName(metadata_results).selectExpr(
        "service", "key", "attempts", "status", "error", "status IS NOT NULL AS landed"
    )


def _select_responses(results: DataFrame) -> DataFrame:
    return results.filter("status IS NOT NULL").selectExpr(
        "key AS id", "status", "body"
    )


def _get_emitted_messages(raw_records: DataFrame) -> DataFrame:
    records = feed.select_valid_records(feed.parse_records(raw_records))
    emitted = records.filter(col("msg_type_name") == feed.EMITTED_MESSAGE_TYPE)
    return scratch.materialize(emitted.select("id", "src", "created_at").distinct())


def _build_lookup_requests(service: str, rows: DataFrame, key: str) -> DataFrame:
    return rows.select(lit(service).alias("service"), col(key).alias("key"))


def _find_missing_payloads(emitted: DataFrame, responses: DataFrame) -> DataFrame:
    missing_ids = emitted.select("id").distinct().join(responses, "id", "left_anti")
    return _build_lookup_requests(PAYLOAD, missing_ids, "id")


def _find_missing_metadata(
    warehouse: Warehouse, emitted: DataFrame, responses: DataFrame
) -> DataFrame:
    """Build requests for the feed's tokens and pools that have no stored row or valid response."""
    decoded = payloads.decode(payloads.join_responses(emitted, responses))
    decoded = scratch.materialize(
        payloads.select_valid_events(decoded).drop("event_data")
    )

    traded_tokens = tokens.get_traded_tokens(payloads.swaps(decoded))
    unknown_tokens = tokens.select_missing_metadata(
        traded_tokens, warehouse.tokens.read()
    )
    resolved_tokens = tokens.parse_valid_responses(
        warehouse.token_answers.read()
    ).selectExpr("address AS token")

    syncs = payloads.select_valid_events(decoded, payloads.SYNC)
    synced_pools = syncs.selectExpr("src AS id").dropna().distinct()
    resolved_pools = union_all(
        [warehouse.pairs.read(), pools.parse_pool_roots(warehouse.pool_answers.read())]
    )
    return _build_lookup_requests(
        TOKEN, unknown_tokens.join(resolved_tokens, "token", "left_anti"), "token"
    ).unionByName(
        _build_lookup_requests(
            POOL, synced_pools.join(resolved_pools, "id", "left_anti"), "id"
        )
    )


def _store_responses(table: InsertOnlyTable, results: DataFrame, service: str) -> None:
    max_call_id = table.read().agg(F.max("call_id")).first()[0] or 0
    responses = results.filter(
        (col("service") == service) & isnotnull("status")
    ).withColumns(
        {
            "address": col("key"),
            "call_id": monotonically_increasing_id() + max_call_id + 1,
        }
    )
    table.insert_absent(responses)
