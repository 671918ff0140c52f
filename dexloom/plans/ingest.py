"""Ingest raw queue records into the message, event, swap, sync, token and pair tables.

Writes are not transactional across tables. Instead, each table is derived from the full batch and
written idempotently, so rerunning a batch completes an interrupted run.
"""

from collections.abc import Collection
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, expr, lit

from dexloom.operators import feed, payloads, pools, tokens
from dexloom.operators.frames import repartition_small_input
from dexloom.session import run_concurrently
from dexloom.sources import scratch
from dexloom.sources.tables import Tables
from dexloom.sources.warehouse import Warehouse


class Target(StrEnum):
    """A target table for ingestion."""

    MESSAGES = "messages"
    EVENTS = "events"
    SWAPS = "swaps"
    SYNCS = "syncs"
    TOKENS = "tokens"
    PAIRS = "pairs"


ALL_TARGETS = frozenset(Target)


class DecodedBatch(NamedTuple):
    """A batch of requests and their payloads, with total, invalid, deferred and released counts."""

    rows: DataFrame
    size: int
    invalid: int
    deferred: int = 0
    released: int = 0


_IS_DEFERRED = "outcome = 'pending' AND is_delivered"
_IS_RELEASED = "outcome <> 'pending' AND was_waiting"


def ingest(
    warehouse: Warehouse,
    raw_records: DataFrame,
    targets: Collection[Target] = ALL_TARGETS,
) -> None:
    """Ingest raw feed records into the `targets` and quarantine invalid records."""
    with scratch.scope(warehouse.spark):
        records, size = scratch.materialize_with_count(
            feed.parse_records(repartition_small_input(raw_records, "seq"))
        )
        steps = [
            lambda: decode(
                warehouse,
                feed.route_emitted_messages(records),
                size,
                Target.EVENTS in targets,
            ),
            lambda: warehouse.feed_rejects.insert_absent(
                feed.select_rejected_records(records), size
            ),
        ]
        # A sync's pool is the sender of its stored message, so pairs also depend on messages.
        if Target.MESSAGES in targets or Target.PAIRS in targets:
            steps.append(
                lambda: warehouse.messages.insert_absent(feed.messages(records), size)
            )
        decoded, *_ = run_concurrently(warehouse.spark, *steps)
        store_decoded(warehouse, decoded, targets)


def decode(
    warehouse: Warehouse,
    deliveries: DataFrame,
    size: int,
    include_event_data: bool = True,
) -> DecodedBatch:
    """Look up and decode payloads for pending requests and `deliveries` (at most `size` rows)."""
    pending = warehouse.pending.read()
    ids = deliveries.select("id").union(pending.select("id"))
    stored_payloads = warehouse.payloads.around(ids, size + pending.count())
    decoded = payloads.decode(
        payloads.join_responses(
            feed.merge_pending_requests(deliveries, pending), stored_payloads
        )
    )
    decoded, counts = scratch.materialize_with_metrics(
        decoded if include_event_data else decoded.drop("event_data"),
        size=count("*"),
        deferred=count_if(expr(_IS_DEFERRED)),
        released=count_if(expr(_IS_RELEASED)),
        invalid=count("reason"),
    )
    return DecodedBatch(decoded, **counts)


def store_decoded(
    warehouse: Warehouse, batch: DecodedBatch, targets: Collection[Target] = ALL_TARGETS
) -> None:
    """Write decoded payloads to the `targets` and quarantine invalid events.

    A request without a payload is deferred to a later batch and stays pending until it has been
    processed for all five tables.
    """
    decoded, size = batch.rows, batch.size

    def insert_new_tokens() -> None:
        existing = warehouse.tokens.read()
        responses = warehouse.token_answers.read()
        warehouse.tokens.insert_absent(
            tokens.discovered(payloads.swaps(decoded), existing, responses)
        )

    def upsert_synced_pairs() -> None:
        syncs = payloads.select_valid_events(decoded, payloads.SYNC).select(
            "id", "created_at", "last_seq"
        )
        messages = warehouse.messages.around(syncs, size)
        existing = warehouse.pairs.read()
        responses = warehouse.pool_answers.read()
        warehouse.pairs.upsert(
            pools.build_pair_upserts(syncs, messages, existing, responses)
        )

    def defer_requests() -> None:
        if batch.deferred:
            warehouse.pending.upsert(decoded.filter(_IS_DEFERRED))

    def quarantine_events() -> None:
        if batch.invalid:
            warehouse.payload_rejects.insert_absent(
                payloads.select_invalid_events(decoded), batch.invalid
            )

    writers = {
        Target.EVENTS: lambda: warehouse.events.insert_absent(
            payloads.events(decoded), size
        ),
        Target.SWAPS: lambda: warehouse.swaps.insert_absent(
            payloads.swaps(decoded), size
        ),
        Target.SYNCS: lambda: warehouse.syncs.insert_absent(
            payloads.syncs(decoded), size
        ),
        Target.TOKENS: insert_new_tokens,
        Target.PAIRS: upsert_synced_pairs,
    }
    steps = [
        quarantine_events,
        defer_requests,
        *(writer for target, writer in writers.items() if target in targets),
    ]
    # As with the fact tables, indexing starts at the second batch because a single run gains nothing.
    if any(
        table.has_inserts()
        for table in (warehouse.events, warehouse.swaps, warehouse.syncs)
    ):
        steps.append(warehouse.payloads.index_new_files)
    run_concurrently(warehouse.spark, *steps)
    if batch.released and writers.keys() <= set(targets):
        warehouse.pending.upsert(decoded.filter(_IS_RELEASED), removed=lit(True))


def _ingest_into_warehouse(
    spark: SparkSession, data_dir: str, target: Target
) -> Warehouse:
    warehouse = Warehouse.trial(spark, data_dir)
    ingest(warehouse, Tables(spark, data_dir).feed, {target})
    return warehouse


def ingest_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed's deduplicated Exchange events and return the swap table."""
    return (
        _ingest_into_warehouse(spark, data_dir, Target.SWAPS)
        .swaps.read()
        .drop("inserted_at")
    )


def ingest_syncs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed's deduplicated Sync events and return the sync table."""
    return (
        _ingest_into_warehouse(spark, data_dir, Target.SYNCS)
        .syncs.read()
        .drop("inserted_at")
    )


def discover_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the tokens first traded in the feed and return the token table."""
    return (
        _ingest_into_warehouse(spark, data_dir, Target.TOKENS)
        .tokens.read()
        .drop("updated_at")
    )


def upsert_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each pool in the feed with its last delivered sync and return the pair table."""
    return (
        _ingest_into_warehouse(spark, data_dir, Target.PAIRS)
        .pairs.read()
        .drop("inserted_at", "sync_seq")
    )


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid queue records and return them with their rejection reason and raw text."""
    quarantine = Warehouse.trial(spark, data_dir).feed_rejects
    quarantine.insert_absent(
        feed.select_rejected_records(feed.parse_records(Tables(spark, data_dir).feed))
    )
    return quarantine.read()


def payload_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return all landed events that fail schema validation, requested or not."""
    warehouse = Warehouse.trial(spark, data_dir)
    invalid_events = payloads.select_invalid_events(
        payloads.decode(warehouse.payloads.read())
    )
    warehouse.payload_rejects.insert_absent(invalid_events.distinct())
    return warehouse.payload_rejects.read()


def payload_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each routed message's payload as an event, skipped or pending."""
    tables = Tables(spark, data_dir)
    delivery_counts = (
        feed.route_emitted_messages(feed.parse_records(tables.feed))
        .groupBy("id")
        .count()
    )
    responses = (
        payloads.classify(tables.payloads).select("id", "status", "outcome").distinct()
    )
    return delivery_counts.join(responses, "id", "left").selectExpr(
        "id", "count AS deliveries", "status", "coalesce(outcome, 'pending') AS outcome"
    )


def pool_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each pool's two tokens and LP token from any supported contract response format."""
    return pools.parse_pool_roots(Tables(spark, data_dir).pool_answers)
