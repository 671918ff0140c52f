"""Parse raw queue records into typed messages, rejected records and decode requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, is_variant_null, isnull, lit, min_by, when

from dexloom.functions import documents as doc
from dexloom.functions.amounts import parse_hex
from dexloom.functions.clock import lag_seconds
from dexloom.operators.frames import (
    with_columns_evaluated_once,
    first_per_key,
    union_all,
)

# The twelve fields of the message wire format, mapped to their JSON types.
MESSAGE_FIELDS = {
    "created_at": doc.integer,
    "created_lt": doc.string,
    "id": doc.string,
    "src": doc.string,
    "dst": doc.string,
    "msg_type_name": doc.string,
    "value": doc.string,
    "fwd_fee": doc.string,
    "ihr_fee": doc.string,
    "import_fee": doc.string,
    "bounce": doc.boolean,
    "bounced": doc.boolean,
}
HEX_FIELDS = ("created_lt", "value", "fwd_fee", "ihr_fee", "import_fee")
# The message type that contracts use to emit events.
EMITTED_MESSAGE_TYPE = "ExtOut"

_ENVELOPE_SCHEMA = doc.object_schema(messages=doc.object_schema(MESSAGE_FIELDS))


def parse_envelope(feed: DataFrame) -> DataFrame:
    """Add `envelope` with the body's untyped `messages`, or null if the body is not a JSON object."""
    parsed = with_columns_evaluated_once(feed, _parsed=doc.parse("body"))
    return with_columns_evaluated_once(
        parsed, envelope=doc.cast_to_schema("_parsed", _ENVELOPE_SCHEMA)
    ).drop("_parsed")


def select_publishable_records(feed: DataFrame, start_time: int) -> DataFrame:
    """Return messages created after `start_time`, pruned to `MESSAGE_FIELDS`, with their lag.

    Values pass through unchanged, since the indexer is responsible for validation.
    """
    message = col("envelope.messages")
    timestamped = parse_envelope(feed).withColumn(
        "created_at", doc.integer(message["created_at"])
    )
    return timestamped.filter(col("created_at") > start_time).select(
        "seq",
        "received_at",
        doc.to_lossless_json(
            "body",
            "envelope",
            lambda parsed: doc.cast_to_schema(parsed, _ENVELOPE_SCHEMA),
        ).alias("body"),
        doc.string(message["id"]).alias("id"),
        "created_at",
        lag_seconds("received_at", col("created_at")).alias("lag_seconds"),
    )


def parse_records(feed: DataFrame) -> DataFrame:
    """Parse each record into `seq`, `received_at`, typed `MESSAGE_FIELDS`, `reason` and `body`.

    `reason` is the first validation failure, or null for a valid record. Only invalid records
    retain their `body`, and the typed fields are only reliable for valid records.
    """
    message = col("envelope.messages")
    typed = col("_typed")
    records = with_columns_evaluated_once(
        parse_envelope(feed), _typed=doc.read_fields(message, MESSAGE_FIELDS)
    )
    records = with_columns_evaluated_once(
        records, **{name: parse_hex(typed[name]) for name in HEX_FIELDS}
    )
    is_valid_hex = doc.all_of(
        expr(f"{n} IS NOT NULL OR _typed.{n} IS NULL") for n in HEX_FIELDS
    )
    reason = (
        when(isnull("envelope"), "bad_json")
        .when(message.isNull(), "no_envelope")
        .when(
            ~doc.all_of(message[name].isNotNull() for name in MESSAGE_FIELDS),
            "missing_key",
        )
        .when(is_variant_null(message["id"]), "null_id")
        .when(~doc.all_fields_valid(message, typed, MESSAGE_FIELDS), "bad_type")
        .when(~is_valid_hex, "bad_hex")
    )
    return with_columns_evaluated_once(records, reason=reason).selectExpr(
        "seq",
        "received_at",
        *(name if name in HEX_FIELDS else f"_typed.{name}" for name in MESSAGE_FIELDS),
        "reason",
        "if(reason IS NULL, NULL, body) AS body",
    )


def select_rejected_records(records: DataFrame) -> DataFrame:
    """Return the parsed records that failed validation, with their reason and raw body."""
    return records.filter("reason IS NOT NULL").select("seq", "reason", "body")


def select_valid_records(records: DataFrame) -> DataFrame:
    """Return the parsed records that passed validation, including duplicates."""
    return records.filter("reason IS NULL").drop("reason", "body")


def messages(records: DataFrame) -> DataFrame:
    """Return the first valid record for each id, in the message table's schema."""
    deduplicated = first_per_key(
        select_valid_records(records).drop("received_at"), ["id"], ["seq"]
    ).drop("seq")
    return deduplicated.withColumnsRenamed(
        {"value": "msg_value", "msg_type_name": "msg_type"}
    )


def route_emitted_messages(records: DataFrame) -> DataFrame:
    """Return a decode queue record for every valid delivery of an emitted message."""
    emitted = select_valid_records(records).filter(
        col("msg_type_name") == EMITTED_MESSAGE_TYPE
    )
    return emitted.select("seq", "id", "msg_type_name", "created_at")


def build_decode_requests(deliveries: DataFrame) -> DataFrame:
    """Build one decode request per routed message id.

    The first delivery sets the event time, and the last determines which sync a pool references.
    """
    return _aggregate_requests_by_id(_to_request_rows(deliveries))


def merge_pending_requests(deliveries: DataFrame, pending: DataFrame) -> DataFrame:
    """Merge new and `pending` decode requests, flagging each `is_delivered`, `was_waiting` or both."""
    requests = union_all(
        [_to_request_rows(deliveries).withColumn("is_new", lit(True)), pending]
    )
    flags = (
        "count(is_new) > 0 AS is_delivered",
        "count(is_new) < count(*) AS was_waiting",
    )
    return _aggregate_requests_by_id(requests, *map(expr, flags))


def _to_request_rows(deliveries: DataFrame) -> DataFrame:
    return deliveries.selectExpr(
        "id", "created_at", "seq AS first_seq", "seq AS last_seq"
    )


def _aggregate_requests_by_id(requests: DataFrame, *extra_aggs: Column) -> DataFrame:
    return requests.groupBy("id").agg(
        min_by("created_at", "first_seq").alias("created_at"),
        F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
        *extra_aggs,
    )
