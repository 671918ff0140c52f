"""Individual ingestion steps, for tracing how a record was processed and why."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, get, lit

from dexloom.config import BUILD_TIME, FEED_BUILD_TIME
from dexloom.functions import documents as doc
from dexloom.functions.amounts import parse_hex
from dexloom.functions.clock import lag_seconds, timestamp_literal
from dexloom.operators import feed, payloads, pools, tokens
from dexloom.operators.frames import union_all
from dexloom.sources import schemas, scratch
from dexloom.sources.queues import FolderQueue
from dexloom.sources.tables import Tables
from dexloom.sources.warehouse import Warehouse


def _load_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.parse_records(Tables(spark, data_dir).feed)


def _load_decoded_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.decode(attach_payloads(spark, data_dir))


def _load_landed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.classify(Tables(spark, data_dir).payloads).filter(
        "outcome = 'event'"
    )


def queue_json_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the twelve fields of each record with an envelope; type mismatches become null."""
    message = col("envelope.messages")
    envelopes = feed.parse_envelope(Tables(spark, data_dir).feed).filter(
        message.isNotNull()
    )
    parsed = envelopes.select(
        "seq", doc.read_fields(message, feed.MESSAGE_FIELDS).alias("fields")
    )
    return parsed.select("seq", "fields.*")


def message_feed_scan(
    spark: SparkSession, data_dir: str, start: int = BUILD_TIME
) -> DataFrame:
    """Return the twelve fields of each message created after the subscription's `start` time."""
    return queue_json_source(spark, data_dir).filter(col("created_at") > start)


def ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid record's lag from creation to arrival, in whole seconds."""
    lag = lag_seconds("received_at", col("created_at")).alias("lag_seconds")
    return feed.select_valid_records(_load_feed_records(spark, data_dir)).select(
        "seq", "id", lag
    )


def hex_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's five hex fields as integers; unparseable values become null."""
    parsed_columns = (parse_hex(col(name)).alias(name) for name in feed.HEX_FIELDS)
    return queue_json_source(spark, data_dir).select("seq", *parsed_columns)


def normalize_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's deduplicated messages, projected to the message table's columns."""
    columns = [name for name in schemas.MESSAGES.names if name != "inserted_at"]
    return feed.messages(_load_feed_records(spark, data_dir)).select(*columns)


def audit_stamp(
    spark: SparkSession, data_dir: str, clock: int = FEED_BUILD_TIME
) -> DataFrame:
    """Return the feed's message ids with the `inserted_at` audit timestamp set to `clock`."""
    return normalize_messages(spark, data_dir).select(
        "id", timestamp_literal(clock).alias("inserted_at")
    )


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the feed's new messages into the message table and return the inserted rows."""
    warehouse = Warehouse.trial(spark, data_dir)
    warehouse.messages.insert_absent(normalize_messages(spark, data_dir))
    return Warehouse(spark, warehouse.root).messages.read().drop("inserted_at")


def queue_json_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish routed messages to a decode queue and return the raw JSON a consumer would read."""
    queue = FolderQueue(spark, scratch.new_folder(spark), schemas.DECODE_QUEUE)
    queue.publish(
        feed.route_emitted_messages(_load_feed_records(spark, data_dir)), "all"
    )
    return spark.read.text(queue.path, recursiveFileLookup=True)


def attach_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each routed message to the decoding service's response, if available."""
    requests = feed.build_decode_requests(
        feed.route_emitted_messages(_load_feed_records(spark, data_dir))
    )
    return payloads.join_responses(requests, Tables(spark, data_dir).payloads)


def payload_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed event's fee and reserve counts, and its first two reserves as strings."""
    reserves = col("payload.tokens.reserves")
    elements = _load_landed_events(spark, data_dir).select(
        "id",
        array_size("payload.tokens.fees").alias("fees"),
        array_size(reserves).alias("reserves"),
        *(doc.string(get(reserves, slot)).alias(f"reserve{slot}") for slot in (0, 1)),
    )
    return elements.distinct()


def amount_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each landed event's amounts as exact integers; invalid amounts become null."""
    aliases = {
        "spentAmount": "src_amount",
        "receiveAmount": "dst_amount",
        "lp_supply": "lp_supply",
    }
    amounts = (
        doc.amount(col("payload.tokens")[key]).alias(name)
        for key, name in aliases.items()
    )
    return _load_landed_events(spark, data_dir).select("id", *amounts).distinct()


def strip_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid landed event as JSON, excluding the keys extracted into columns."""
    events = payloads.select_valid_events(
        payloads.decode(Tables(spark, data_dir).payloads)
    )
    return events.select("id", "event_data").distinct()


def chain_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's valid events, regardless of event name."""
    return payloads.events(_load_decoded_payloads(spark, data_dir))


def exchange_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's swap events."""
    return payloads.swaps(_load_decoded_payloads(spark, data_dir))


def sync_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's sync events."""
    return payloads.syncs(_load_decoded_payloads(spark, data_dir))


def swap_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source and destination tokens of the stored swaps."""
    return tokens.get_traded_tokens(Tables(spark, data_dir).swaps)


def enrich_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available metadata for new tokens in the feed's swaps."""
    tables = Tables(spark, data_dir)
    return tokens.discovered(
        exchange_events(spark, data_dir), tables.tokens, tables.token_answers
    )


def sync_with_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored sync with the pool that emitted it."""
    tables = Tables(spark, data_dir)
    return pools.with_pool(tables.syncs, tables.messages).select(
        "id", "pool", "created_at"
    )


def split_known_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each stored sync's pool exists in the pair table."""
    syncs = sync_with_pool(spark, data_dir)
    pairs = Tables(spark, data_dir).pairs
    return pools.with_known_pool_flag(syncs, pairs).select("id", "pool", "is_known")


def discover_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new pools that the feed's syncs would add to the pair table."""
    tables = Tables(spark, data_dir)
    new_messages = normalize_messages(spark, data_dir).join(
        tables.messages, "id", "left_anti"
    )
    syncs = payloads.select_valid_events(
        _load_decoded_payloads(spark, data_dir), payloads.SYNC
    ).select("id", "last_seq")
    pairs = tables.pairs.withColumn("sync_seq", lit(None).cast("bigint"))
    messages = union_all([tables.messages, new_messages])
    upserts = pools.build_pair_upserts(syncs, messages, pairs, tables.pool_answers)
    return upserts.join(pairs, "id", "left_anti").drop("inserted_at", "sync_seq")
