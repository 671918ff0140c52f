"""Parse decoding service responses into events, swaps and syncs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get, isnull, map_filter, struct, when

from dexloom.functions import documents as doc
from dexloom.operators.frames import with_columns_evaluated_once

NO_CONTENT = 204
EVENT, SWAP, SYNC = "Event", "Exchange", "Sync"

# The fields of the payload wire format and their JSON types.
ENVELOPE_KEYS = ("function_id", "parsed_type", "name", "headers")
HEADER_FIELDS = {"name": doc.string, "function_id": doc.integer}
SWAP_FIELDS = {
    "sender": doc.string,
    "recipient": doc.string,
    "spentTokenRoot": doc.string,
    "spentAmount": doc.amount,
    "receiveTokenRoot": doc.string,
    "receiveAmount": doc.amount,
}
FEE_FIELDS = {
    "pool_fee": doc.amount,
    "beneficiary_fee": doc.amount,
    "beneficiary": doc.string,
}

_PAYLOAD_SCHEMA = doc.object_schema(
    ["parsed_type", *HEADER_FIELDS],
    headers="map<string, variant>",
    tokens=doc.object_schema(
        [*SWAP_FIELDS, "lp_supply"],
        fees=f"array<{doc.object_schema(FEE_FIELDS)}>",
        reserves="array<variant>",
    ),
)


def join_responses(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Add the response `status` and `body` to each request. The status is null while pending."""
    return requests.join(responses.dropDuplicates(["id"]), "id", "left")


def classify(responses: DataFrame) -> DataFrame:
    """Add `outcome`: either `event` or the first reason the response is not an event.

    The reasons are `pending`, `no_content`, `bad_json`, `missing_type` and `unsupported_type`.
    Also adds the body as `parsed` JSON and as an untyped `payload`.
    """
    df = with_columns_evaluated_once(responses, parsed=doc.parse("body"))
    df = with_columns_evaluated_once(
        df, payload=doc.cast_to_schema("parsed", _PAYLOAD_SCHEMA)
    )
    outcome = (
        when(isnull("status"), "pending")
        .when(col("status") == NO_CONTENT, "no_content")
        .when(isnull("payload"), "bad_json")
        .when(isnull("payload.parsed_type"), "missing_type")
        .when(doc.string(col("payload.parsed_type")) == EVENT, "event")
        .otherwise("unsupported_type")
    )
    return df.withColumn("outcome", outcome)


def decode(responses: DataFrame) -> DataFrame:
    """Classify the responses, then validate the events and extract their typed fields.

    An event that fails schema validation gets a `reason` and retains its `body`. For valid events,
    `function_id`, `event_name`, `event_data` and the `swap` and `sync` structs are reliable.
    """
    payload = col("payload")
    fields = col("payload.tokens")
    fee = get(fields["fees"], 0)
    is_swap = col("heading.name") == SWAP
    is_sync = col("heading.name") == SYNC
    sync_struct = struct(
        doc.amount(get(fields["reserves"], 0)).alias("reserve0"),
        doc.amount(get(fields["reserves"], 1)).alias("reserve1"),
        doc.amount(fields["lp_supply"]).alias("lp_supply"),
    )
    df = with_columns_evaluated_once(
        classify(responses), heading=doc.read_fields(payload, HEADER_FIELDS)
    )
    df = with_columns_evaluated_once(
        df,
        trade=when(is_swap, doc.read_fields(fields, SWAP_FIELDS)),
        fee=when(is_swap, doc.read_fields(fee, FEE_FIELDS)),
        sync=when(is_sync, sync_struct),
    )
    is_valid_swap = doc.all_fields_valid(
        fields, col("trade"), SWAP_FIELDS
    ) & doc.all_fields_valid(fee, col("fee"), FEE_FIELDS)
    sync_has_nulls = expr(
        "isnull(sync.reserve0) OR isnull(sync.reserve1) OR isnull(sync.lp_supply)"
    )
    failure_reason = (
        when(expr("(size(payload.headers) = 0) IS NOT TRUE"), "headers")
        .when(~doc.all_fields_valid(payload, col("heading"), HEADER_FIELDS), "envelope")
        .when(
            is_swap & expr("(size(payload.tokens.fees) = 1) IS NOT TRUE"), "fee_count"
        )
        .when(
            is_sync & expr("(size(payload.tokens.reserves) > 1) IS NOT TRUE"),
            "reserve_count",
        )
        .when((is_swap & ~is_valid_swap) | (is_sync & sync_has_nulls), "bad_field")
    )
    return with_columns_evaluated_once(
        df, reason=when(col("outcome") == "event", failure_reason)
    ).select(
        *(name for name in responses.columns if name != "body"),
        "outcome",
        "reason",
        expr("if(reason IS NULL, NULL, body) AS body"),
        "heading.function_id",
        col("heading.name").alias("event_name"),
        doc.to_lossless_json(
            "body", _drop_envelope_keys("parsed"), _drop_envelope_keys
        ).alias("event_data"),
        struct("trade.*", "fee.*").alias("swap"),
        "sync",
    )


def _drop_envelope_keys(parsed: Column | str) -> Column:
    fields = doc.cast_to_schema(parsed, "map<string, variant>")
    return map_filter(fields, lambda key, _: ~key.isin(*ENVELOPE_KEYS))


def select_invalid_events(decoded: DataFrame) -> DataFrame:
    """Return the events that failed schema validation, with their reason and raw body."""
    return decoded.filter("reason IS NOT NULL").select("id", "reason", "body")


def select_valid_events(decoded: DataFrame, event_name: str | None = None) -> DataFrame:
    """Return the valid events, optionally filtered by `event_name`."""
    valid_events = decoded.filter("outcome = 'event' AND reason IS NULL")
    return (
        valid_events
        if event_name is None
        else valid_events.filter(col("event_name") == event_name)
    )


def events(decoded: DataFrame) -> DataFrame:
    """Return rows for the event table. Each event uses its message's timestamp."""
    return select_valid_events(decoded).select(
        "id", "function_id", "created_at", "event_name", "event_data"
    )


def swaps(decoded: DataFrame) -> DataFrame:
    """Return rows for the swap table."""
    return select_valid_events(decoded, SWAP).selectExpr(
        "id",
        "created_at",
        "swap.sender",
        "swap.recipient",
        "swap.spentTokenRoot AS src_token",
        "swap.spentAmount AS src_amount",
        "swap.receiveTokenRoot AS dst_token",
        "swap.receiveAmount AS dst_amount",
        *(f"swap.{name}" for name in FEE_FIELDS),
    )


def syncs(decoded: DataFrame) -> DataFrame:
    """Return rows for the sync table. Reserves beyond the first two are ignored."""
    return select_valid_events(decoded, SYNC).select("id", "created_at", "sync.*")
