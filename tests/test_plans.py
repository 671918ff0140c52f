"""Tests for physical plan properties that results on small datasets would not reveal."""

import re

import pytest
from pyspark.sql.functions import col

from dexloom import Tables, Warehouse, session
from dexloom.catalog import QUERIES
from dexloom.config import BUILD_TIME, DAY, MARKET
from dexloom.operators import frames, ordered
from dexloom.sources import schemas
from tests.compare import assert_matches_sql
from tests.samples import make_df

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})

    def explain(df) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


def test_scan_pushes_down_time_filter_and_prunes_columns(spark, odd_dir, plan_of):
    plan = plan_of(QUERIES["trades_24h_native"](spark, odd_dir))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert scans
    for scan in scans:
        assert f"GreaterThan(created_at,{BUILD_TIME - DAY})" in scan
        assert "beneficiary" not in scan


def test_warehouse_time_window_prunes_day_partitions(spark, tmp_path, plan_of):
    swaps_df = make_df(
        spark, [("new", BUILD_TIME), ("old", BUILD_TIME - 3 * DAY)], schemas.SWAPS
    )
    Warehouse.open(spark, str(tmp_path)).swaps.insert_absent(swaps_df)
    window_df = Tables(spark, str(tmp_path)).window(BUILD_TIME, MARKET)
    assert re.search(
        r"PartitionFilters: \[event_day\S* IN \(2024-03-07,2024-03-08\)",
        plan_of(window_df),
    )
    assert [row.id for row in window_df.collect()] == ["new"]


@pytest.mark.parametrize(
    "name",
    [
        "dex_swaps",
        "tvl_current",
        "trades_24h_native",
        "listed_tokens",
        "exchange_events",
    ],
)
def test_large_tables_use_equi_joins_without_python_udfs(
    spark, odd_dir, configure, plan_of, name
):
    configure(NO_BROADCASTS)
    plan = plan_of(QUERIES[name](spark, odd_dir))
    assert not re.search(
        "Broadcast|Cartesian|SinglePartition|EvalPython|InPandas", plan
    )


def test_each_json_document_is_parsed_once(spark, odd_dir, plan_of):
    assert (
        plan_of(QUERIES["normalize_messages"](spark, odd_dir)).count("parseJson") == 1
    )


def test_adjacent_rows_reuse_shuffle_exchange(spark, odd_dir, plan_of):
    sandwiches_df = QUERIES["sandwich_swaps"](spark, odd_dir)
    sandwiches_df.collect()
    assert re.search(
        r"ReusedExchange .*hashpartitioning\(pool#\d+, _slice", plan_of(sandwiches_df)
    )


def test_smaller_shuffle_partitions_applies_only_within_context(spark):
    original_size = spark.conf.get(session.ADVISORY_PARTITION_SIZE_CONF)
    with session.smaller_shuffle_partitions(spark, 4):
        assert spark.conf.get(session.ADVISORY_PARTITION_SIZE_CONF) == str(16 << 20)
    assert spark.conf.get(session.ADVISORY_PARTITION_SIZE_CONF) == original_size


def test_join_skewed_splits_hot_key_partition(spark, configure, plan_of):
    configure(NO_BROADCASTS)
    configure({"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k"})
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k"})
    configure({"spark.sql.shuffle.partitions": "32"})
    df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS note"
    )
    joined_df = frames.join_skewed(df, df.groupBy("key").count(), "key")
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize("size", [None, 10, frames.MAX_BROADCAST_ROWS + 1])
def test_keys_are_broadcast_only_when_known_size_is_within_limit(spark, plan_of, size):
    filtered_df = frames.prefilter_by_keys(spark.range(100), spark.range(10), size)
    assert ("Broadcast" in plan_of(filtered_df)) == (size == 10)
    assert filtered_df.where(col("id") < 10).count() == 10


def test_slice_width_decreases_with_more_shuffle_partitions(spark, configure):
    for num_partitions, expected_seconds in [(8, 10_800), (2_000, 43), (200_000, 1)]:
        configure({"spark.sql.shuffle.partitions": num_partitions})
        assert ordered.get_slice_seconds(spark.range(1)) == expected_seconds


@pytest.mark.parametrize(
    "name", ["refresh_marts", "top_tokens_backfill", "tvl_backfill"]
)
def test_marts_match_sql_with_auto_broadcast_disabled(spark, odd_dir, configure, name):
    configure(NO_BROADCASTS)
    assert_matches_sql(QUERIES[name](spark, odd_dir), odd_dir, name)
