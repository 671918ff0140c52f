"""Token metadata: parse service responses, discover new tokens and track version history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, floor, isnull, lit

from dexloom.functions import documents as doc
from dexloom.operators.frames import (
    with_columns_evaluated_once,
    first_per_key,
    join_skewed,
    union_all,
)
from dexloom.operators.ordered import with_adjacent_rows, with_running_sum
from dexloom.operators.trades import token_sides
from dexloom.sources.scratch import materialize

# The token fields in a metadata service response, with the JSON type of each.
TOKEN_FIELDS = {
    "address": doc.string,
    "standard": doc.string,
    "symbol": doc.string,
    "name": doc.string,
    "decimals": doc.integer,
    "createdAt": doc.integer,
    "rootOwner": doc.string,
    "totalSupply": doc.amount,
}
VERSIONED_COLUMNS = ("symbol", "token_name", "decimals", "root_owner", "total_supply")
CALLS_PER_SLICE = 100_000


def parse_valid_responses(responses: DataFrame) -> DataFrame:
    """Parse valid token responses. `address` is the requested address and `id` the returned one."""
    schema = doc.object_schema(
        ft=doc.object_schema(token=doc.object_schema(TOKEN_FIELDS))
    )
    raw, typed = col("raw"), col("typed")
    df = with_columns_evaluated_once(responses, parsed=doc.parse("body"))
    df = with_columns_evaluated_once(
        df, raw=doc.cast_to_schema("parsed", schema)["ft"]["token"]
    )
    df = with_columns_evaluated_once(df, typed=doc.read_fields(raw, TOKEN_FIELDS))
    is_valid = typed["address"].isNotNull() & doc.all_fields_valid(
        raw, typed, TOKEN_FIELDS
    )
    return df.filter(is_valid).selectExpr(
        "call_id",
        "address",
        "fetched_at",
        "typed.address AS id",
        "typed.standard",
        "typed.symbol",
        "typed.name AS token_name",
        "typed.decimals",
        "typed.createdAt AS created_at",
        "typed.rootOwner AS root_owner",
        "typed.totalSupply AS total_supply",
    )


def get_traded_tokens(swaps: DataFrame) -> DataFrame:
    """Return each distinct `token` that appears on either side of a swap."""
    return token_sides(swaps).select("token").distinct()


def select_missing_metadata(df: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return the rows whose `token` is not in the token table."""
    return df.join(tokens.selectExpr("id AS token"), "token", "left_anti")


def discovered(swaps: DataFrame, tokens: DataFrame, responses: DataFrame) -> DataFrame:
    """Build token table rows for the unknown tokens in `swaps` from their first valid responses.

    A row's `id` is the address returned by the service, which may already be stored. A token with
    no valid response produces no row and is retried on its next swap.
    """
    missing = select_missing_metadata(get_traded_tokens(swaps), tokens).selectExpr(
        "token AS address"
    )
    valid_responses = parse_valid_responses(
        join_skewed(responses, missing, "address", "left_semi")
    )
    first_responses = first_per_key(valid_responses, ["address"], ["call_id"]).drop(
        "address", "fetched_at"
    )
    return first_per_key(first_responses, ["id"], ["call_id"]).drop("call_id")


def build_version_upserts(history: DataFrame, responses: DataFrame) -> DataFrame:
    """Build the SCD Type 2 upserts: new versions and the stored versions they close.

    A response opens a new version if it differs from the previous valid response. Responses up to
    and including the one that opened an address's current version are skipped as already processed.
    """
    current = materialize(history.filter("valid_to IS NULL").drop("valid_to"))
    new_responses = (
        parse_valid_responses(responses)
        .join(current.selectExpr("address", "call_id AS opened_by"), "address", "left")
        .filter("opened_by IS NULL OR call_id > opened_by")
        .selectExpr(
            "address", "call_id", "fetched_at AS valid_from", *VERSIONED_COLUMNS
        )
    )
    call_slice = floor(col("call_id") / CALLS_PER_SLICE)
    timeline = union_all(
        [current.withColumnRenamed("version_no", "stored_no"), new_responses]
    )
    is_unchanged = doc.all_of(
        expr(f"{name} <=> previous.{name}") for name in VERSIONED_COLUMNS
    )
    versions = materialize(
        with_adjacent_rows(timeline, ["address"], ["call_id"], call_slice)
        .filter(isnull("previous") | ~is_unchanged)
        .drop("previous", "next")
    )
    increment = coalesce("stored_no", lit(1))
    numbered = with_running_sum(
        versions, ["address"], call_slice, ["call_id"], increment, "number"
    )
    return (
        with_adjacent_rows(numbered, ["address"], ["call_id"], call_slice)
        .filter("stored_no IS NULL OR next IS NOT NULL")
        .selectExpr(
            "address",
            "int(number) AS version_no",
            *VERSIONED_COLUMNS,
            "valid_from",
            "next.valid_from AS valid_to",
            "call_id",
        )
    )
