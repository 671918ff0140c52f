"""Test that the CLI invokes jobs with the correct arguments."""

import re
import time

import pytest

from dexloom import Market, Warehouse, cli
from dexloom.catalog import QUERIES
from dexloom.config import BUILD_TIME, DAY
from dexloom.plans import catalog_views, views
from dexloom.sources import scratch
from dexloom.sources.schemas import INPUT_TABLES
from tests import samples
from tests.compare import assert_matches_sql, assert_same_rows
from tests.samples import make_feed_rows, make_df, append_table_file, make_message


@pytest.mark.parametrize(
    "text", ["1709856000", "2024-03-08", "2024-03-08T01:00:00+01:00"]
)
def test_parses_epoch_and_iso_timestamps(text):
    assert cli.parse_epoch_seconds(text) == BUILD_TIME


def test_list_describes_every_query(capsys):
    cli.main(["list"])
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == sorted(QUERIES)


@pytest.fixture(scope="module")
def warehouse_dir(spark, odd_dir, tmp_path_factory) -> str:
    """Build a warehouse with the streaming jobs and a refresh. Only the first run passes --seed."""
    base_dir = tmp_path_factory.mktemp("deployment")
    warehouse_args = ["--warehouse", f"{base_dir}/tables"]
    source_args = ["--seed", odd_dir, "--lookups", odd_dir]
    queue_args = ["--queue", f"{base_dir}/queue"]
    feed_args = ["--feed", f"{odd_dir}/message_feed.parquet"]
    cli.main(
        [
            "index",
            *feed_args,
            *queue_args,
            *warehouse_args,
            *source_args,
            "--checkpoint",
            f"{base_dir}/indexer",
        ]
    )
    cli.main(
        ["decode", *queue_args, *warehouse_args, "--checkpoint", f"{base_dir}/decoder"]
    )
    cli.main(["refresh", *warehouse_args, "--build-time", "2024-03-08T18:00"])
    return f"{base_dir}/tables"


@pytest.mark.parametrize(
    ("statement", "name"),
    [
        ("SELECT * FROM tvl_history", "feed_to_tvl"),
        ("SELECT * FROM rating_history", "feed_to_top_tokens"),
        ("SELECT * EXCEPT (inserted_at) FROM dex_pair", "upsert_pairs"),
        ("SELECT * EXCEPT (updated_at) FROM token_info", "discover_tokens"),
    ],
)
def test_sql_command_reads_tables_written_by_jobs(
    spark, odd_dir, warehouse_dir, tmp_path, statement, name
):
    cli.main(
        ["sql", statement, "--data", warehouse_dir, "--output", f"{tmp_path}/result"]
    )
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/result"), odd_dir, name)


def test_permanent_views_match_temp_views(spark, warehouse_dir):
    for _ in range(2):
        cli.main(
            ["publish-views", "--warehouse", warehouse_dir, "--database", "exchange"]
        )
    reader_session = spark.newSession()
    views.register_views(spark, warehouse_dir)
    for name in catalog_views.VIEWS:
        assert (
            reader_session.table(f"exchange.{name}").dtypes == spark.table(name).dtypes
        )
        assert_same_rows(reader_session.table(f"exchange.{name}"), spark.table(name))


def test_permanent_views_reflect_new_batch(spark, tmp_path):
    data_dir = samples.write_tables(
        tmp_path,
        tokens_info=[{"id": samples.NATIVE, "decimals": 9}, {"id": "A"}],
        message_feed=make_feed_rows(make_message("swap"), make_message("sync")),
        decoded_payloads=samples.make_payload_rows(
            swap=samples.make_swap_event(), sync=samples.sync_event()
        ),
        **samples.make_pool_tables(("pool", samples.NATIVE, 1, "A", 1)),
    )
    assert sorted(catalog_views.lasting_views(spark, data_dir).collect()) == [
        ("dex_reserves", "pool", 1, 1, True),
        ("dex_swaps", "swap", 0, 1, True),
        ("token_info", samples.NATIVE, 1, 1, False),
        ("token_info", "A", 1, 1, False),
        ("tvl_current", "pool", 2, 2, True),
    ]


def test_view_snapshot_of_edge_cases_joins_reserves_once(
    spark, tmp_path, monkeypatch, capsys
):
    query_plans = []
    original_materialize = scratch.materialize

    def materialize_spy(df):
        if "view_name" in df.columns:
            df.explain()
            query_plans.append(capsys.readouterr().out)
        return original_materialize(df)

    monkeypatch.setattr(scratch, "materialize", materialize_spy)
    duplicate_swaps = [
        samples.make_swap("twice", None, None, "A", None, samples.NATIVE, 1)
    ] * 2
    data_dir = samples.write_tables(
        tmp_path,
        tokens_info=[
            {"id": samples.NATIVE, "decimals": 9},
            {"id": "A"},
            {"id": "A"},
            {"id": None},
        ],
        exchange_event=[*duplicate_swaps, {"id": "blank"}],
        message_feed=make_feed_rows(make_message("sync"), None),
        decoded_payloads=samples.make_payload_rows(sync=samples.sync_event()),
        **samples.make_pool_tables(
            ("pool", samples.NATIVE, 1, "A", 1), ("half", None, 1, "A", 1)
        ),
    )
    assert set(catalog_views.lasting_views(spark, data_dir).collect()) == {
        ("dex_reserves", "pool", 2, 2, True),
        ("dex_swaps", "twice", 4, 4, False),
        ("token_info", None, 1, 1, False),
        ("token_info", samples.NATIVE, 1, 1, False),
        ("token_info", "A", 2, 2, False),
        ("tvl_current", "pool", 2, 2, True),
    }
    assert [
        len(re.findall("InMemoryTableScan|Scan In-memory", plan))
        for plan in query_plans
    ] == [2, 2]


def test_warehouse_rejects_different_seed(spark, odd_dir, warehouse_dir, tmp_path):
    assert Warehouse.open(spark, warehouse_dir, f"{odd_dir}/").seed_dir.endswith(
        odd_dir
    )
    with pytest.raises(ValueError, match="seed_dir"):
        cli.main(["tvl", "--warehouse", warehouse_dir, "--seed", str(tmp_path)])


def test_sql_and_query_commands_write_results(spark, odd_dir, tmp_path):
    cli.main(
        [
            "sql",
            "SELECT * FROM tvl_current",
            "--data",
            odd_dir,
            "--output",
            f"{tmp_path}/a",
        ]
    )
    cli.main(["query", "tvl_current", "--data", odd_dir, "--output", f"{tmp_path}/b"])
    for subdir in "ab":
        assert_matches_sql(
            spark.read.parquet(f"{tmp_path}/{subdir}"), odd_dir, "tvl_current"
        )


def test_query_command_forwards_until_and_native_token(spark, odd_dir, tmp_path):
    query_args = ["--until", "2024-03-07", "--native-token", "A"]
    cli.main(
        [
            "query",
            "trades_24h",
            "--data",
            odd_dir,
            *query_args,
            "--output",
            f"{tmp_path}/rows",
        ]
    )
    expected_df = QUERIES["trades_24h"](
        spark, odd_dir, BUILD_TIME - DAY, Market(native_token="A")
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/rows"), expected_df)


def test_publish_rerun_keeps_original_start_time(spark, tmp_path, monkeypatch):
    paths = {
        "feed": "message_feed.parquet",
        "target": "queue",
        "checkpoint": "checkpoint",
    }
    command = [
        "publish",
        *(f"--{option}={tmp_path}/{name}" for option, name in paths.items()),
    ]
    now = int(time.time())
    append_table_file(
        tmp_path,
        "message_feed",
        make_feed_rows(make_message("before", created_at=now - 600)),
    )
    cli.main(command)
    append_table_file(
        tmp_path,
        "message_feed",
        make_feed_rows(make_message("between", created_at=now + 600), first_seq=2),
    )
    monkeypatch.setattr(time, "time", lambda: now + 1_200)
    cli.main(command)
    cli.main(command)
    assert [row.id for row in spark.read.json(f"{tmp_path}/queue").collect()] == [
        "between"
    ]
    with pytest.raises(ValueError, match="publishes from"):
        cli.main([*command, "--start", "5"])


@pytest.mark.parametrize(
    ("feed", "error"),
    [("{}/mistyped", FileNotFoundError), ("kafka://host/topic", ValueError)],
)
def test_unreadable_feed_fails_without_writing_output(spark, tmp_path, feed, error):
    with pytest.raises(error):
        cli.main(
            [
                "feed-to-tvl",
                "--feed",
                feed.format(tmp_path),
                "--warehouse",
                f"{tmp_path}/wh",
            ]
        )
    assert not list(tmp_path.iterdir())
