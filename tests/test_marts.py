"""Tests for both marts: hand-computed expected values and the effect of reruns on history."""

from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from dexloom import Market, Tables, Warehouse
from dexloom.config import BUILD_TIME, DAY, MARKET
from dexloom.plans import marts, views
from dexloom.sources import files
from tests.compare import assert_matches_sql, assert_same_rows, to_records
from tests.samples import NATIVE as N
from tests.samples import (
    G,
    utc_timestamp,
    corrupt_files,
    append_table_file,
    make_pool_tables,
    make_swap,
    write_tables,
)

WINDOW_START = BUILD_TIME - DAY
DECIMALS = {N: 9, "A": 9, "B": 6, "C": None, "D": 12, "E": 9}
SWAPS = [
    make_swap("on the edge", WINDOW_START, "u9", N, 1000 * G, "A", G),
    make_swap("fifth newest buy", WINDOW_START + 10, "u1", N, 100 * G, "A", 100 * G),
    make_swap("tied third", WINDOW_START + 20, "u1", N, 20 * G, "A", 10 * G),
    make_swap("also third", WINDOW_START + 20, "u2", N, 30 * G, "A", 10 * G),
    make_swap("second", WINDOW_START + 30, "u2", N, 20 * G, "A", 10 * G),
    make_swap("at the build", BUILD_TIME, "u3", N, 20 * G, "A", 10 * G),
    make_swap("after the build", BUILD_TIME + 1, "u9", N, 1000 * G, "A", G),
    make_swap("only sell", WINDOW_START + 5, "u3", "A", 10 * G, N, 10 * G),
    make_swap(
        "just not significant", WINDOW_START + 50, "u4", N, 100 * G, "B", 25_000_000
    ),
    make_swap("B through A", WINDOW_START + 60, "u5", "A", 10 * G, "B", 5_000_000),
    make_swap(
        "rounds up to 11", WINDOW_START + 70, "u6", "C", 21 * G, N, 10_500_000_000
    ),
    make_swap(
        "rounds down to 10", WINDOW_START + 80, "u7", N, 10_499_999_999, "D", 1000 * G
    ),
    make_swap("no metadata", WINDOW_START + 90, "u8", N, 500 * G, "X", 500 * G),
    make_swap("E through A", WINDOW_START + 95, "u1", "E", 7 * G, "A", 30 * G),
]
POOLS = make_pool_tables(
    ("p1", N, 2_500_000_000, "A", G),
    ("p2", "B", 10_000_000, N, 40 * G),
    ("p3", "A", 1_250_000_000, "B", 3_000_000),
    ("p4", "C", 8 * G, "E", 9 * G),
    ("p5", N, 5 * G, "X", 5 * G),
    ("p6", N, 3 * G, N, 7 * G),
    ("p7", "D", 3_000 * G, "D", 2_000 * G),
)
EARLIER_PRICES = [
    {
        "id": 1,
        "build_time": utc_timestamp(BUILD_TIME),
        "address": "A",
        "price": Decimal(900),
    },
    {
        "id": 2,
        "build_time": utc_timestamp(BUILD_TIME),
        "address": "E",
        "price": Decimal(900),
    },
    {
        "id": 3,
        "build_time": utc_timestamp(WINDOW_START - DAY),
        "address": "D",
        "price": Decimal(5),
    },
]


def make_token_info_rows(decimals_by_token: dict) -> list[dict]:
    return [
        {"id": token, "decimals": decimals}
        for token, decimals in decimals_by_token.items()
    ]


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        exchange_event=SWAPS,
        tokens_info=make_token_info_rows(DECIMALS),
        price_history=EARLIER_PRICES,
        **POOLS,
    )


def test_top_tokens_mart_metrics(spark, worked_dir):
    rows = marts.top_tokens_mart(spark, worked_dir).collect()
    metrics = {row.address: tuple(row)[3:] for row in rows}
    assert metrics == {
        "A": (2.0, 200, 2, 4),
        "B": (4.0, 120, 3, 2),
        "C": (0.5, 11, 5, 1),
    }


def test_refresh_values_pools_at_latest_prices(spark, worked_dir):
    rows = marts.refresh_marts(spark, worked_dir).collect()
    assert {(row.pool, row.token): row.reserve for row in rows} == {
        ("p1", N): 3,
        ("p1", "A"): 3,
        ("p2", "B"): 40,
        ("p2", N): 40,
        ("p3", "A"): 2,
        ("p3", "B"): 12,
        ("p4", "C"): None,
        ("p4", "E"): None,
        ("p6", N): 7,
        ("p7", "D"): 15,
    }


def test_low_volume_tokens_are_listed_only_beyond_rank_100(spark, tmp_path):
    volumes = {f"t{n}": 11 + n for n in range(98)} | {"100th": 2, "101st": 1, "tied": 1}
    swaps = [
        make_swap(t, BUILD_TIME, "u", N, volume * G, t, G)
        for t, volume in volumes.items()
    ]
    swaps.append(
        make_swap("a null volume ranks first", BUILD_TIME, "u", N, None, None, G)
    )
    data_dir = write_tables(
        tmp_path,
        exchange_event=swaps,
        tokens_info=make_token_info_rows(dict.fromkeys(volumes)),
    )
    ranks = {
        r.address: r.market_volume_rank
        for r in marts.top_tokens_mart(spark, data_dir).collect()
    }
    assert (ranks["t97"], ranks["101st"], ranks["tied"]) == (2, 101, 101)
    assert "100th" not in ranks


def test_view_keeps_leg_with_value_over_38_digits(spark, tmp_path):
    swaps = [
        make_swap("sets the price", BUILD_TIME, "u", N, 1_000 * G, "A", 1),
        make_swap("huge", BUILD_TIME, "u", "A", 10**30, "B", 1),
    ]
    legs_df = views.trades_24h_native(
        spark, write_tables(tmp_path, exchange_event=swaps)
    )
    assert legs_df.filter("id = 'huge'").first().amount_native == pytest.approx(1e42)


def test_rerun_overwrites_only_its_own_build(spark, worked_dir, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), worked_dir)
    marts.refresh(warehouse, BUILD_TIME - 1_200)
    snapshots = [
        to_records(history.read())
        for history in (warehouse.ratings, warehouse.value_locked)
    ]
    marts.build_rating(warehouse, BUILD_TIME)
    marts.refresh(warehouse, BUILD_TIME)
    for history, snapshot in zip(
        (warehouse.ratings, warehouse.value_locked), snapshots
    ):
        assert_same_rows(history.read(BUILD_TIME - 1_200), snapshot)
        assert history.read().count() == 2 * len(snapshot)


def write_single_pool_tables(base_dir, price: int = 2, decimals: int = 9) -> str:
    return write_tables(
        base_dir / "seed",
        exchange_event=[
            make_swap("s", BUILD_TIME - 10, "u", N, price * 100 * G, "A", 100 * G)
        ],
        tokens_info=make_token_info_rows({N: 9, "A": decimals}),
        **make_pool_tables(("p", "A", 10**decimals, "A", 0)),
    )


def test_refresh_lists_one_day_and_skips_old_price_and_sync_files(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(
        spark, f"{tmp_path}/warehouse", write_single_pool_tables(tmp_path)
    )
    today = BUILD_TIME + 3 * DAY
    for build_time in (BUILD_TIME, today):
        marts.refresh(warehouse, build_time)
    corrupt_files(tmp_path, f"days/{BUILD_TIME // DAY}/*/*.parquet")
    listed_paths = set()
    finished_folders = files.finished_folders
    monkeypatch.setattr(
        files,
        "finished_folders",
        lambda _, path: listed_paths.add(path) or finished_folders(spark, path),
    )
    for _ in range(2):
        warehouse.syncs.insert_absent(warehouse.syncs.read().limit(0))
    corrupt_files(tmp_path, "sync_event.parquet/*.parquet")
    marts.refresh(warehouse, today + 1_200)
    assert [
        row.reserve for row in warehouse.value_locked.read(today + 1_200).collect()
    ] == [2]
    assert {path.rpartition("/")[2] for path in listed_paths if "/days/" in path} == {
        str(today // DAY)
    }


def test_backfill_corrects_closing_prices(spark, tmp_path):
    warehouse = Warehouse(
        spark, f"{tmp_path}/warehouse", write_single_pool_tables(tmp_path)
    )
    for day in (0, 3):
        marts.build_rating(warehouse, BUILD_TIME + day * DAY)
    append_table_file(
        warehouse.seed_dir,
        "exchange_event",
        [make_swap("late", BUILD_TIME, "u", N, 800 * G, "A", 100 * G)],
    )
    marts.backfill_ratings(warehouse, MARKET.builds(BUILD_TIME, BUILD_TIME))
    marts.build_value_locked(warehouse, BUILD_TIME + 3 * DAY)
    assert warehouse.value_locked.read().first().reserve == 5


def test_views_and_jobs_agree_on_very_large_price(spark, tmp_path):
    warehouse = Warehouse.open(
        spark, f"{tmp_path}/warehouse", write_single_pool_tables(tmp_path, 4, 28)
    )
    marts.refresh(warehouse, BUILD_TIME)
    assert warehouse.value_locked.read().first().reserve == pytest.approx(4 * 10**19)
    assert views.tvl_current(spark, warehouse.root).first().tvl_native == pytest.approx(
        4e19
    )
    with pytest.raises(PySparkException, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        Tables(spark, warehouse.root).read("price_history").collect()


def test_price_over_limit_fails_without_publishing_either_history(spark, tmp_path):
    warehouse = Warehouse.trial(spark, write_single_pool_tables(tmp_path, 10, 28))
    with pytest.raises((PySparkException, Py4JJavaError), match="too high"):
        marts.refresh(warehouse, BUILD_TIME)
    assert not warehouse.ratings.published() and not warehouse.value_locked.published()


def test_backfill_matches_individual_builds_with_custom_market(
    spark, odd_dir, monkeypatch
):
    market = Market(
        window_seconds=5_000, build_seconds=600, price_trades=4, significant_volume=300
    )
    builds = market.builds(BUILD_TIME - 1_200, BUILD_TIME + 600)
    monkeypatch.setattr(marts, "BACKFILL_STRETCH", 1_800)
    rating_dfs = [
        marts.top_tokens_mart(spark, odd_dir, build, market) for build in builds
    ]
    expected = [row for rating_df in rating_dfs for row in to_records(rating_df)]
    assert expected
    assert_same_rows(
        marts.top_tokens_backfill(spark, odd_dir, builds, market), expected
    )


def test_build_times_are_interval_multiples_within_range():
    assert list(MARKET.builds(1, 3_600)) == [1_200, 2_400, 3_600]
    assert list(MARKET.builds(1_200, 2_399)) == [1_200]


def test_register_views_replaces_existing_views(spark, worked_dir, odd_dir):
    views.register_views(spark, odd_dir)
    views.register_views(spark, worked_dir)
    assert spark.sql("SELECT * FROM token_info").count() == len(DECIMALS)
    for name in (
        "dex_swaps",
        "dex_reserves",
        "tvl_current",
        "trades_24h",
        "trades_24h_native",
    ):
        assert_matches_sql(spark.sql(f"SELECT * FROM {name}"), worked_dir, name)
