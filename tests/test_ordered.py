"""Tests that sliced operators match plain window functions for any slice width."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_first, lag, lead, rank, struct

from dexloom.operators import ordered
from tests.compare import assert_same_rows
from tests.samples import make_df

SCHEMA = "key string, time bigint, n bigint"


def events(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    random_rows = (
        (rng.choice("aaab"), rng.randint(-30, 60), rng.randint(0, 2)) for _ in range(70)
    )
    return sorted({*random_rows, (f"alone{seed}", 0, 0)})


@pytest.fixture(params=[1, 7, 1_000])
def any_width(request, configure):
    configure({ordered.SLICE_SECONDS_CONF: request.param})


@pytest.mark.usefixtures("any_width")
def test_adjacent_rows_match_lag_and_lead(spark):
    df = make_df(spark, events(1), SCHEMA)
    window = Window.partitionBy("key").orderBy("time", "n")
    row_struct = struct("time", "n")
    expected_df = df.withColumns(
        {
            "previous": lag(row_struct).over(window),
            "next": lead(row_struct).over(window),
        }
    )
    assert_same_rows(
        ordered.with_adjacent_rows(df, ["key"], ["time", "n"]), expected_df
    )


@pytest.mark.usefixtures("any_width")
@pytest.mark.parametrize(("strict", "within"), [(True, None), (False, None), (True, 3)])
def test_as_of_join_selects_latest_match(spark, strict, within):
    left_rows, right_rows = events(2), events(3)
    expected = []
    for key, time, n in left_rows:
        matches = [
            {"time": t, "n": m}
            for k, t, m in right_rows
            if k == key
            and (t, m) < (time, n + (not strict))
            and time - t <= (within or 1_000)
        ]
        expected.append(
            {"key": key, "time": time, "n": n, "mark": matches[-1] if matches else None}
        )
    input_dfs = (make_df(spark, left_rows, SCHEMA), make_df(spark, right_rows, SCHEMA))
    assert_same_rows(
        ordered.join_as_of(*input_dfs, ["key"], ["time", "n"], strict, within), expected
    )


@pytest.mark.usefixtures("any_width")
def test_running_sum_matches_window_sum(spark):
    df = make_df(spark, events(4), SCHEMA)
    slice_col = ordered.get_time_slice(df, "time")
    result_df = ordered.with_running_sum(
        df, ["key"], slice_col, ["time", "n"], "n", "sum"
    )
    window = Window.partitionBy("key").orderBy("time", "n")
    assert_same_rows(result_df, df.withColumn("sum", F.sum("n").over(window)))


def test_rank_descending_matches_window_rank(spark):
    values = [
        None,
        None,
        10**30 + 1,
        10**30,
        10**30,
        1_001,
        1_000,
        1,
        0,
        0,
        -1,
        -1_000,
        -1_001,
    ]
    df = make_df(
        spark, [("a", v) for v in values] + [("b", 0)], "key string, value decimal(38)"
    )
    window = Window.partitionBy("key").orderBy(desc_nulls_first("value"))
    expected_df = df.withColumn("rank", rank().over(window)).distinct()
    assert_same_rows(ordered.rank_descending(df, ["key"], "value"), expected_df)
