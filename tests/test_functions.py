"""Test column expressions on boundary values."""

from decimal import Decimal

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql.functions import col, lit

from dexloom.functions import amounts, clock
from dexloom.functions import documents as doc
from tests.samples import utc_timestamp, make_df


def evaluate(spark, expr_fn, data_type, inputs):
    df = make_df(spark, [(value,) for value in inputs], f"x {data_type}")
    return dict(zip(inputs, (row[0] for row in df.select(expr_fn(col("x"))).collect())))


def test_parse_hex(spark):
    expected = {
        "0x1f": 31,
        "1F": 31,
        "-0x1f": -31,
        "0": 0,
        "0X00000000000000000000ff": 255,
        "0x7fffffffffffffff": 2**63 - 1,
        "-0x8000000000000000": -(2**63),
    }
    invalid = [
        "0x8000000000000000",
        "0x1" + "0" * 16,
        "1g",
        "",
        "0x",
        "-",
        "+1",
        " 1",
        "1\n",
        None,
    ]
    expected |= dict.fromkeys(invalid)
    assert evaluate(spark, amounts.parse_hex, "string", expected) == expected


def test_parse_amount_returns_exact_value_or_null(spark):
    expected = {"9" * 38: 10**38 - 1, "007": 7}
    expected |= dict.fromkeys(
        ["1" + "0" * 38, "0" * 39, "1.5", "1e3", "-1", "", "1\n", "٣", None]
    )
    assert evaluate(spark, amounts.parse_amount, "string", expected) == expected


def test_round_to_whole_tokens_avoids_double_rounding(spark):
    expected = {
        10_499_999_999: 10,
        10_500_000_000: 11,
        -10_500_000_000: -11,
        10**37 + 500_000_000: 10**28 + 1,
        None: None,
    }
    rounded = evaluate(
        spark, lambda x: amounts.round_to_whole_tokens(x, 9), "decimal(38)", expected
    )
    assert rounded == expected


def test_doubles_round_half_away_from_zero(spark):
    expected = {
        2.5: 3,
        -2.5: -3,
        0.49999999999999994: 0,
        2.0**52 + 1: 2**52 + 1,
        1e30: 10**30,
    }
    assert evaluate(spark, amounts.round_to_amount, "double", expected) == expected


def test_safe_divide_preserves_precision_of_small_ratios(spark):
    ratios = evaluate(
        spark, lambda x: amounts.safe_divide(lit(1), x), "decimal(38)", [3 * 10**9, 0]
    )
    assert ratios == {3 * 10**9: 1 / 3e9, 0: None}


def test_unit_price_defaults_to_native_decimals(spark):
    expected = {6: 4.0, 9: 4_000.0, 12: 4e6, None: 4_000.0}
    prices = evaluate(
        spark, lambda x: amounts.unit_price(lit(4_000), x, 9), "bigint", expected
    )
    assert prices == expected


def test_sum_raises_on_decimal_overflow(spark):
    df = make_df(spark, [(Decimal(10**38 - 1),), (1,)], "x decimal(38)")
    with pytest.raises(ArithmeticException):
        df.agg(amounts.sum_or_zero("x")).collect()


def test_lag_is_truncated_toward_zero(spark):
    expected = {98: 2, 100: 0, 101: 0, 103: -2, -(2**63): None, None: None}
    received_at = lit(utc_timestamp(100, 500_000))
    assert (
        evaluate(spark, lambda x: clock.lag_seconds(received_at, x), "bigint", expected)
        == expected
    )


def test_day_labels(spark):
    expected = {
        -1: "1969-12-31",
        86_399: "1970-01-01",
        2**62: "unknown",
        None: "unknown",
    }
    assert evaluate(spark, clock.day_label, "bigint", expected) == expected
    assert clock.day_labels(86_399, 86_400) == ["1970-01-01", "1970-01-02"]


def test_json_parsing_is_strict(spark):
    expected = {
        '{"n": 1}': 1,
        ' {"N": 2, "n": 1} ': 1,
        '{"n": 9223372036854775807}': 2**63 - 1,
    }
    wrong_type = [
        '{"n": "1"}',
        '{"n": 1.0}',
        '{"n": true}',
        '{"n": 9223372036854775808}',
    ]
    invalid_objects = [
        '{"n": 1} x',
        '{"n": 1}]',
        '{"n": 1}, 2',
        "{'n': 1}",
        '[{"n": 1}]',
        '{"n": 1',
        "",
    ]
    expected |= dict.fromkeys([*wrong_type, *invalid_objects, '{"N": 1}'])

    def extract_integer(json_col):
        return doc.integer(
            doc.cast_to_schema(doc.parse(json_col), doc.object_schema(["n"]))["n"]
        )

    assert evaluate(spark, extract_integer, "string", expected) == expected
