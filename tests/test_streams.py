"""Streaming results match the reference SQL regardless of batch boundaries or mid-run failures."""

import random
from collections.abc import Callable

import pytest
from pyspark.errors import StreamingQueryException

from dexloom import Tables, Warehouse
from dexloom.config import BUILD_TIME
from dexloom.plans.ingest import Target, ingest
from dexloom.sources import queues, schemas
from dexloom.sources.queues import FolderQueue
from dexloom.streaming import feed_health, indexing, reserves
from tests import samples
from tests.compare import assert_matches_sql, assert_same_rows, to_records
from tests.samples import utc_timestamp, make_df, append_table_file

TOPIC_RECORDS_SCHEMA = "partition int, offset bigint, timestamp timestamp, value binary"


def split_into_thirds(rows: list[dict]) -> list[list[dict]]:
    size = len(rows) // 3 + 1
    return [rows[:size], rows[size : 2 * size], rows[2 * size :]]


def shuffled(rows: list[dict]) -> list[dict]:
    return random.Random(0).sample(rows, len(rows))


@pytest.fixture
def inbox(spark, tmp_path) -> Tables:
    return Tables(spark, str(tmp_path / "inbox"))


@pytest.fixture
def replay(inbox, monkeypatch) -> Callable:
    """Append tables in three batches plus an empty one, restarting the stream after each.

    On the second batch, first inject a failure right after the write given by `crash_after`.
    """

    def run_with_failure(
        start_query: Callable, table: object, method_name: str
    ) -> None:
        original_write = getattr(type(table), method_name)

        def write_then_fail(target, *args, **kwargs):
            result = original_write(target, *args, **kwargs)
            if target is table:
                raise ConnectionError("lost the cluster")
            return result

        with monkeypatch.context() as patch:
            patch.setattr(type(table), method_name, write_then_fail)
            with pytest.raises(StreamingQueryException, match="lost the cluster"):
                start_query().awaitTermination()

    def run(
        start_query: Callable, crash_after: tuple | None = None, **tables: list[dict]
    ) -> None:
        for batch_index in range(4):
            for name, rows in tables.items():
                append_table_file(
                    inbox.data_dir, name, [*split_into_thirds(rows), []][batch_index]
                )
            if crash_after and batch_index == 1:
                run_with_failure(start_query, *crash_after)
            start_query().awaitTermination()

    return run


def test_publisher(spark, tmp_path, inbox, replay, odd_tables, odd_dir):
    queue = FolderQueue(spark, str(tmp_path / "queue"), schemas.PUBLISHED_FEED)
    queries = []

    def start_query():
        source = inbox.stream("message_feed")
        queries.append(
            indexing.start_publisher(
                source, queue.path, BUILD_TIME, str(tmp_path / "c")
            )
        )
        return queries[-1]

    replay(start_query, message_feed=odd_tables["message_feed"])
    published = queue.read().selectExpr(
        "seq", "id", "created_at", "lag_seconds", "body published"
    )
    assert_matches_sql(published, odd_dir, "publish_feed")
    observed_count = sum(
        query.lastProgress.observedMetrics["lag"]["records"] for query in queries
    )
    assert observed_count == published.count()
    forwarded = queues.read_feed(spark, queue.path).select("seq", "received_at")
    assert forwarded.exceptAll(inbox.feed.select("seq", "received_at")).isEmpty()


def test_router(spark, tmp_path, inbox, replay, odd_tables, odd_dir):
    queue = FolderQueue(spark, str(tmp_path / "queue"), schemas.DECODE_QUEUE)
    replay(
        lambda: indexing.start_router(
            inbox.stream("message_feed"), queue, str(tmp_path / "c")
        ),
        message_feed=odd_tables["message_feed"],
    )
    assert_matches_sql(queue.read(), odd_dir, "decode_queue")


def test_indexer(spark, tmp_path, inbox, replay, odd_tables, odd_dir):
    warehouse = Warehouse.trial(spark, odd_dir)
    queue = FolderQueue(spark, str(tmp_path / "queue"), schemas.DECODE_QUEUE)
    checkpoint = str(tmp_path / "checkpoint")
    replay(
        lambda: indexing.start_indexer(
            inbox.stream("message_feed"), warehouse, queue, checkpoint
        ),
        crash_after=(queue, "publish"),
        message_feed=odd_tables["message_feed"],
    )
    stored = warehouse.messages.read()
    inserted = stored.exceptAll(Tables(spark, odd_dir).messages).filter(
        "inserted_at IS NOT NULL"
    )
    assert_matches_sql(inserted.drop("inserted_at"), odd_dir, "insert_if_absent")
    assert_matches_sql(warehouse.feed_rejects.read(), odd_dir, "feed_rejects")
    assert_matches_sql(queue.read(), odd_dir, "decode_queue")
    batch_result = indexing.index_messages(spark, odd_dir)
    assert_same_rows(batch_result.drop("inserted_at"), stored.drop("inserted_at"))
    assert stored.count() == len(odd_tables["chain_messages"]) + inserted.count()


def test_decoder(spark, tmp_path, inbox, replay, odd_tables, odd_dir):
    warehouse = Warehouse.trial(spark, odd_dir)
    queue = FolderQueue(spark, str(tmp_path / "queue"), schemas.DECODE_QUEUE)

    def start_query():
        source = inbox.stream("message_feed")
        indexing.start_indexer(
            source, warehouse, queue, str(tmp_path / "a")
        ).awaitTermination()
        return indexing.start_decoder(queue.stream(), warehouse, str(tmp_path / "b"))

    replay(
        start_query,
        (warehouse.swaps, "insert_absent"),
        message_feed=odd_tables["message_feed"],
    )
    for table, sql_name in [
        (warehouse.events, "decode_events"),
        (warehouse.swaps, "ingest_swaps"),
        (warehouse.syncs, "ingest_syncs"),
        (warehouse.tokens, "discover_tokens"),
        (warehouse.pairs, "upsert_pairs"),
    ]:
        assert_matches_sql(
            table.read().drop("inserted_at", "updated_at", "sync_seq"),
            odd_dir,
            sql_name,
        )


def test_late_payload_is_stored_once_without_overwriting_newer_pool_state(
    spark, tmp_path
):
    data_dir = samples.write_tables(
        tmp_path,
        chain_messages=[{"id": "late", "src": "pool"}, {"id": "prompt", "src": "pool"}],
        dex_pair=[{"id": "pool", "inserted_at": utc_timestamp(5)}],
        decoded_payloads=samples.make_payload_rows(prompt=samples.sync_event()),
    )
    warehouse = Warehouse.trial(spark, data_dir)
    deliveries = make_df(spark, [(1, "late"), (2, "prompt")], schemas.DECODE_QUEUE)
    indexing.decode_deliveries(warehouse, deliveries)
    assert [row.id for row in warehouse.pending.read().collect()] == ["late"]

    append_table_file(
        data_dir,
        "decoded_payloads",
        samples.make_payload_rows(late=samples.sync_event()),
    )
    indexing.retry_pending(warehouse)
    assert warehouse.pending.read().isEmpty()
    assert sorted(row.id for row in warehouse.syncs.read().collect()) == [
        "late",
        "prompt",
    ]
    pair = warehouse.pairs.read().select("sync_id", "inserted_at")
    assert_same_rows(pair, [{"sync_id": "prompt", "inserted_at": utc_timestamp(5)}])


def test_pool_state_tracker(spark, tmp_path, inbox, replay, odd_tables, odd_dir):
    tracker = reserves.PoolStateTracker(Tables(spark, odd_dir), str(tmp_path / "state"))
    replay(
        lambda: tracker.start(inbox.stream("sync_event")),
        crash_after=(tracker.states, "upsert"),
        sync_event=shuffled(odd_tables["sync_event"]),
    )
    assert_matches_sql(tracker.read(), odd_dir, "stream_pair_state")


def test_running_tracker_picks_up_newly_ingested_syncs(spark, tmp_path):
    sync_events = {
        "first": samples.sync_event(),
        "second": samples.sync_event(reserves=["7", "8"]),
    }
    lookup_dir = samples.write_tables(
        tmp_path, decoded_payloads=samples.make_payload_rows(**sync_events)
    )
    warehouse = Warehouse.open(
        spark, str(tmp_path / "warehouse"), lookup_dir=lookup_dir
    )
    tables = Tables(spark, warehouse.root)
    tracker = reserves.PoolStateTracker(tables, str(tmp_path / "state"))
    query = tracker.start(tables.stream("sync_event"), interval="1 second")
    try:
        for seq, message_id in enumerate(sync_events):
            feed_rows = samples.make_feed_rows(
                samples.make_message(message_id), first_seq=seq
            )
            ingest(
                warehouse,
                make_df(spark, feed_rows, schemas.FEED),
                {Target.MESSAGES, Target.SYNCS},
            )
            query.processAllAvailable()
    finally:
        query.stop()
    state = tracker.read().select("pool", "sync_id", "reserve0", "syncs")
    assert to_records(state) == [
        {"pool": "pool", "sync_id": "second", "reserve0": 7, "syncs": 2}
    ]


def test_reserve_drop_monitor(spark, tmp_path, inbox, replay, odd_tables, odd_dir):
    monitor = reserves.ReserveDropMonitor(
        Tables(spark, odd_dir), str(tmp_path / "state")
    )
    replay(
        lambda: monitor.start(inbox.stream("sync_event")),
        crash_after=(monitor.balances, "insert_absent"),
        sync_event=shuffled(odd_tables["sync_event"]),
    )
    assert_matches_sql(monitor.alerts.read(), odd_dir, "stream_reserve_drops")


def test_lag_monitor(spark, tmp_path, inbox, replay, odd_tables, odd_dir):
    monitor = feed_health.LagMonitor(spark, str(tmp_path / "state"))
    replay(
        lambda: monitor.start(inbox.stream("message_feed")),
        crash_after=(monitor.figures, "upsert"),
        message_feed=odd_tables["message_feed"],
    )
    assert_matches_sql(monitor.figures.read(), odd_dir, "stream_ingest_lag")


def test_payload_matcher(spark, tmp_path, inbox, replay, odd_tables, odd_dir):
    matcher = feed_health.PayloadMatcher(spark, str(tmp_path / "state"))
    replay(
        lambda: matcher.start(
            inbox.stream("message_feed"), inbox.stream("decoded_payloads")
        ),
        crash_after=(matcher.matched, "insert_absent"),
        message_feed=shuffled(odd_tables["message_feed"]),
        decoded_payloads=shuffled(odd_tables["decoded_payloads"]),
    )
    assert_matches_sql(matcher.read(), odd_dir, "stream_late_payloads")
    matched = matcher.read().filter("match_state = 'matched'")
    expected = inbox.payloads.distinct().join(matched, "id", "left_semi")
    assert_same_rows(matcher.matched.read().select(*expected.columns), expected)


def test_kafka_records_round_trip(spark):
    kafka_df = make_df(
        spark,
        [(1, 0, utc_timestamp(1), '"雲"'.encode()), (0, 1, utc_timestamp(2), b"{}")],
        TOPIC_RECORDS_SCHEMA,
    )
    feed = queues.from_kafka(kafka_df)
    assert feed.dtypes == make_df(spark, [], schemas.FEED).dtypes
    assert [row["body"] for row in to_records(feed.orderBy("seq"))] == ['"雲"', "{}"]
    assert_same_rows(queues.to_kafka(feed), kafka_df.select("value"))


def test_later_sync_on_partition_with_lower_offsets_updates_pool(spark, tmp_path):
    payload_rows = samples.make_payload_rows(
        early=samples.sync_event(), later=samples.sync_event()
    )
    data_dir = samples.write_tables(
        tmp_path, decoded_payloads=payload_rows, dex_pair=[{"id": "pool"}]
    )
    warehouse = Warehouse.trial(spark, data_dir)
    for message_id, partition, offset, delay_seconds in [
        ("early", 1, 10**9, 0),
        ("later", 0, 3, 7_200),
    ]:
        value = samples.text(samples.make_message(message_id)).encode()
        kafka_df = make_df(
            spark,
            [(partition, offset, utc_timestamp(BUILD_TIME + delay_seconds), value)],
            TOPIC_RECORDS_SCHEMA,
        )
        ingest(warehouse, queues.from_kafka(kafka_df), {Target.PAIRS})
    assert warehouse.pairs.read().first().sync_id == "later"


def test_routed_messages_round_trip_through_a_topic(spark):
    rows = [(7, '雲"', "ExtOut", 2**63 - 1), (8, "undated", "ExtOut", None)]
    routed = make_df(spark, rows, schemas.DECODE_QUEUE)
    metadata_exprs = (
        "0 AS partition",
        "5L AS offset",
        "timestamp'2024-01-01 00:00:00Z' AS timestamp",
    )
    kafka_df = queues.routed_to_kafka(routed).selectExpr("*", *metadata_exprs)
    assert sorted(queues.routed_from_kafka(kafka_df).collect()) == rows
    headerless_df = kafka_df.selectExpr(
        "* EXCEPT (headers)", "if(false, headers, NULL) AS headers"
    )
    assert {row.seq for row in queues.routed_from_kafka(headerless_df).collect()} == {5}
    assert isinstance(
        queues.open_decode_queue(spark, "kafka://host/topic"), queues.TopicQueue
    )


def test_backlog_is_processed_in_bounded_batches(spark, tmp_path):
    for seq in range(3):
        append_table_file(
            tmp_path,
            "message_feed",
            samples.make_feed_rows(samples.make_message("m"), first_seq=seq),
        )
    source = queues.stream_feed(spark, f"{tmp_path}/message_feed.parquet", per_batch=1)
    queue = queues.open_decode_queue(spark, f"{tmp_path}/queue")
    query = indexing.start_router(source, queue, f"{tmp_path}/checkpoint")
    query.awaitTermination()
    assert [batch.numInputRows for batch in query.recentProgress] == [1, 1, 1]
