"""Explicit schemas for all tables and queues. Schemas are never inferred from data."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from dexloom.functions.amounts import AMOUNT

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()
PRICE = DecimalType(38, 20)


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# Raw input: queue records and remote service responses.

FEED = columns(seq=LONG, received_at=TIMESTAMP, body=STRING)
PUBLISHED_FEED = columns(
    seq=LONG,
    received_at=TIMESTAMP,
    body=STRING,
    id=STRING,
    created_at=LONG,
    lag_seconds=LONG,
)
ROUTED_MESSAGE = columns(id=STRING, msg_type_name=STRING, created_at=LONG)
DECODE_QUEUE = StructType([*columns(seq=LONG), *ROUTED_MESSAGE])
PAYLOADS = columns(id=STRING, status=INT, body=STRING)
LOOKUP_RESPONSES = columns(
    call_id=LONG, address=STRING, fetched_at=TIMESTAMP, body=STRING
)
RECORDED_RESPONSES = columns(
    reply_id=LONG, service=STRING, lookup_key=STRING, status=INT, body=STRING
)

# Indexed tables.

MESSAGES = columns(
    id=STRING,
    src=STRING,
    dst=STRING,
    created_at=LONG,
    created_lt=LONG,
    fwd_fee=LONG,
    ihr_fee=LONG,
    import_fee=LONG,
    bounce=BOOLEAN,
    bounced=BOOLEAN,
    msg_value=LONG,
    msg_type=STRING,
    inserted_at=TIMESTAMP,
)
EVENTS = columns(
    id=STRING,
    function_id=LONG,
    created_at=LONG,
    event_name=STRING,
    event_data=STRING,
    inserted_at=TIMESTAMP,
)
SWAPS = columns(
    id=STRING,
    created_at=LONG,
    sender=STRING,
    recipient=STRING,
    src_token=STRING,
    src_amount=AMOUNT,
    dst_token=STRING,
    dst_amount=AMOUNT,
    pool_fee=AMOUNT,
    beneficiary_fee=AMOUNT,
    beneficiary=STRING,
    inserted_at=TIMESTAMP,
)
SYNCS = columns(
    id=STRING,
    created_at=LONG,
    reserve0=AMOUNT,
    reserve1=AMOUNT,
    lp_supply=AMOUNT,
    inserted_at=TIMESTAMP,
)
TOKENS = columns(
    id=STRING,
    standard=STRING,
    symbol=STRING,
    token_name=STRING,
    decimals=LONG,
    created_at=LONG,
    root_owner=STRING,
    total_supply=AMOUNT,
    updated_at=TIMESTAMP,
)
PAIRS = columns(
    id=STRING,
    token0=STRING,
    token1=STRING,
    lp=STRING,
    inserted_at=TIMESTAMP,
    sync_id=STRING,
)
# `sync_seq` is the queue position of `sync_id`, so a redelivery cannot overwrite a newer update.
TRACKED_PAIRS = StructType([*PAIRS, *columns(sync_seq=LONG)])

# Quarantined records and pending requests.

FEED_REJECTS = columns(seq=LONG, reason=STRING, body=STRING)
PAYLOAD_REJECTS = columns(id=STRING, reason=STRING, body=STRING)
REQUESTS = columns(id=STRING, created_at=LONG, first_seq=LONG, last_seq=LONG)

# Marts and history tables.

PRICES = columns(id=LONG, build_time=TIMESTAMP, address=STRING, price=PRICE)
# Rating prices can overflow the `PRICE` decimal type.
WIDE_PRICES = columns(build_time=TIMESTAMP, address=STRING, price=DOUBLE)
POOL_BALANCES = columns(
    id=STRING, sync_id=STRING, created_at=LONG, reserve0=AMOUNT, reserve1=AMOUNT
)
RATINGS = columns(
    build_time=TIMESTAMP,
    address=STRING,
    symbol=STRING,
    price=DOUBLE,
    market_volume=AMOUNT,
    market_volume_rank=LONG,
    active_traders_24=LONG,
)
VALUE_LOCKED = columns(build_time=TIMESTAMP, pool=STRING, token=STRING, reserve=AMOUNT)
TOKEN_VERSIONS = columns(
    address=STRING,
    version_no=INT,
    symbol=STRING,
    token_name=STRING,
    decimals=LONG,
    root_owner=STRING,
    total_supply=AMOUNT,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
    call_id=LONG,
)

INPUT_TABLES = {
    "message_feed": FEED,
    "decoded_payloads": PAYLOADS,
    "token_lookup": LOOKUP_RESPONSES,
    "pool_lookup": LOOKUP_RESPONSES,
    "chain_messages": MESSAGES,
    "exchange_event": SWAPS,
    "sync_event": SYNCS,
    "tokens_info": TOKENS,
    "dex_pair": PAIRS,
    "price_history": PRICES,
    "service_replies": RECORDED_RESPONSES,
}
