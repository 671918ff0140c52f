"""Strict JSON parsing.

`from_json` silently coerces numbers to strings and cannot distinguish missing keys from nulls.
Validation needs both distinctions, so documents are cast to schemas with variant leaf fields: a
missing key is SQL null, a JSON null is a variant null, and every other value keeps its JSON type.
"""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    is_variant_null,
    lit,
    lower,
    md5,
    regexp_replace,
    replace,
    schema_of_variant,
    struct,
    substring_index,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from dexloom.functions.amounts import parse_amount

FieldReader = Callable[[Column], Column]

# Matches numbers that a variant would round to a double: over 38 digits, or with an exponent.
_INEXACT_NUMBER_PATTERN = (
    r"[:,\[]\s*+-?(?:[0-9.]{39}|[0-9.]++[eE][-+]?[0-9]++\s*+[,}\]])"
)
# Captures all strings and punctuation before the next number, then the number itself.
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)([-0-9][-+.0-9eE]*+)'


def parse(text: Column | str) -> Column:
    """Parse JSON text for `cast_to_schema`.

    Spark stops reading after the first value and so accepts trailing garbage. To detect this, the
    text is wrapped in an array with a sentinel, which is the second element only if the text holds
    a single value. The sentinel is a hash of the text, so the input cannot spoof it.
    """
    sentinel = xxhash64(text)
    parsed_array = try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))
    return struct(parsed_array.alias("listed"), sentinel.alias("mark"))


def cast_to_schema(parsed: Column | str, schema: str) -> Column:
    """Cast a parsed document to `schema`, with null for any part that does not match."""
    parsed = col(parsed) if isinstance(parsed, str) else parsed
    is_fully_parsed = (
        try_variant_get(parsed["listed"], "$[1]", "bigint") == parsed["mark"]
    )
    return when(is_fully_parsed, try_variant_get(parsed["listed"], "$[0]", schema))


def to_lossless_json(
    json_col: str, fragment: Column | str, extract_fragment: Callable[[Column], Column]
) -> Column:
    """Serialize a `fragment` of the document in `json_col` to JSON without losing precision.

    In the rare case that a variant cannot represent a number exactly, the document is reparsed with
    its numbers wrapped in quotes and markers. `extract_fragment` selects the same fragment from
    the result, and the quotes and markers are stripped after serialization.
    """
    options, marker = {"ignoreNullFields": "false"}, concat(lit("#"), md5(json_col))
    prefix = concat(lit('"'), marker)
    suffix = concat(marker, lit('"'))
    replacement = concat(lit("$1"), prefix, lit("$2"), suffix)
    reparsed = parse(regexp_replace(json_col, lit(_NEXT_NUMBER_PATTERN), replacement))
    lossless_json = replace(
        replace(to_json(extract_fragment(reparsed), options), prefix), suffix
    )
    return when(col(json_col).rlike(_INEXACT_NUMBER_PATTERN), lossless_json).otherwise(
        to_json(fragment, options)
    )


def object_schema(variant_fields: Iterable[str] = (), **nested_schemas: str) -> str:
    """Build the DDL schema of a JSON object from variant field names and nested field schemas."""
    fields = {**dict.fromkeys(variant_fields, "variant"), **nested_schemas}
    return (
        "struct<"
        + ", ".join(f"`{key}`: {data_type}" for key, data_type in fields.items())
        + ">"
    )


def _typed_scalar(value: Column, data_type: str) -> Column:
    return when(
        schema_of_variant(value) == data_type, try_variant_get(value, "$", data_type)
    )


def string(value: Column) -> Column:
    """Return the value if it is a JSON string, else null."""
    return _typed_scalar(value, "STRING")


def integer(value: Column) -> Column:
    """Return the value if it is a JSON integer in the signed 64-bit range, else null."""
    return _typed_scalar(value, "BIGINT")


def boolean(value: Column) -> Column:
    """Return the value if it is a JSON boolean, else null."""
    return _typed_scalar(value, "BOOLEAN")


def amount(value: Column) -> Column:
    """Return the value as an amount if it is a JSON string of 1 to 38 digits, else null."""
    return parse_amount(string(value))


def json_type(value: Column) -> Column:
    """Return the JSON type: `string`, `number`, `boolean`, `null`, `array` or `object`."""
    variant_type = lower(substring_index(schema_of_variant(value), "<", 1))
    return (
        when(variant_type.isin("string", "boolean", "array", "object"), variant_type)
        .when(variant_type == "void", "null")
        .otherwise("number")
    )


def read_fields(source: Column, readers: Mapping[str, FieldReader]) -> Column:
    """Build a struct by applying each reader to the corresponding field of `source`."""
    return struct(*(reader(source[key]).alias(key) for key, reader in readers.items()))


def all_fields_valid(
    source: Column, typed_fields: Column, keys: Iterable[str]
) -> Column:
    """Check that each key is present in `source` and is JSON null or accepted by `read_fields`."""
    return all_of(
        typed_fields[key].isNotNull() | is_variant_null(source[key]) for key in keys
    )


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(and_, conditions)
