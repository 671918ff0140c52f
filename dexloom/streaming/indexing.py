"""The continuous indexing pipeline: feed -> message queue -> messages -> decode queue -> events.

Deliveries are ordered by `seq`, and a queue must deliver batches in that order.
"""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count
from pyspark.sql.streaming import StreamingQuery

from dexloom.config import BUILD_TIME
from dexloom.operators import feed
from dexloom.operators.frames import repartition_small_input
from dexloom.plans.ingest import decode, store_decoded
from dexloom.session import run_concurrently
from dexloom.sources import files, queues, schemas, scratch
from dexloom.sources.parquet import empty_table, write_with_success_marker
from dexloom.sources.queues import DecodeQueue, FolderQueue, create_feed_writer
from dexloom.sources.tables import Tables
from dexloom.sources.warehouse import Warehouse
from dexloom.streaming import runner


def start_publisher(
    source: DataFrame,
    target: str,
    start: int | None,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish the messages created after `start` to the queue at `target`.

    The first run's start time, which defaults to now, is saved in the checkpoint. Later runs reuse
    it, so they also publish messages created while the publisher was down.

    Each record in a queue folder includes its lag, and the query's progress reports the lag of
    each batch under the metric name `lag`.
    """
    start = _resolve_start_time(source.sparkSession, start, checkpoint)
    records = feed.select_publishable_records(source, start).observe(
        "lag",
        count("*").alias("records"),
        avg("lag_seconds").alias("mean_seconds"),
        F.max("lag_seconds").alias("max_seconds"),
    )
    return runner.start(create_feed_writer(records, target), checkpoint, interval)


def _resolve_start_time(spark: SparkSession, start: int | None, checkpoint: str) -> int:
    start_path = f"{checkpoint}/start"
    if not files.exists(spark, f"{start_path}/_SUCCESS"):
        initial_start = int(time.time()) if start is None else start
        write_with_success_marker(
            spark.range(initial_start, initial_start + 1, numPartitions=1), start_path
        )
    saved_start = spark.read.parquet(start_path).agg(F.min("id")).first()[0]
    if start not in (None, saved_start):
        raise ValueError(
            f"{checkpoint} publishes from {saved_start} on, not from {start}."
        )
    return saved_start


def start_router(
    source: DataFrame, queue: DecodeQueue, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Route emitted messages to a decode queue without storing them, e.g. for another team."""
    routed = feed.route_emitted_messages(feed.parse_records(source))
    return runner.start(queue.writer(routed), checkpoint, interval)


def start_indexer(
    source: DataFrame,
    warehouse: Warehouse,
    queue: DecodeQueue,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Store deduplicated messages, route emitted ones to `queue` and quarantine invalid records."""

    def index_batch(batch_df: DataFrame) -> None:
        records, metrics = scratch.materialize_with_metrics(
            feed.parse_records(repartition_small_input(batch_df, "seq")),
            size=count("*"),
            first=F.min("seq"),
            last=F.max("seq"),
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.feed_rejects.insert_absent(
                feed.select_rejected_records(records), metrics["size"]
            ),
            lambda: warehouse.messages.insert_absent(
                feed.messages(records), metrics["size"]
            ),
        )
        # Route last, so that an event's message is always stored before the decoder looks it up.
        queue.publish(
            feed.route_emitted_messages(records),
            "{first}-{last}-{size}".format(**metrics),
        )

    return runner.for_each_batch(source, index_batch, checkpoint, interval)


def start_decoder(
    deliveries: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Decode a stream of routed messages into the event, swap, sync, token and pair tables."""
    return runner.for_each_batch(
        deliveries,
        lambda batch_df: decode_deliveries(warehouse, batch_df),
        checkpoint,
        interval,
    )


def decode_deliveries(warehouse: Warehouse, deliveries: DataFrame) -> None:
    """Decode a batch of routed messages and retry those whose payloads were previously missing."""
    deliveries, row_count = scratch.materialize_with_count(deliveries)
    store_decoded(warehouse, decode(warehouse, deliveries, row_count))


def retry_pending(warehouse: Warehouse) -> None:
    """Retry pending decode requests now. A running decoder already does this on every batch."""
    with scratch.scope(warehouse.spark):
        decode_deliveries(warehouse, empty_table(warehouse.spark, schemas.DECODE_QUEUE))


def publish_feed(
    spark: SparkSession, data_dir: str, start: int = BUILD_TIME
) -> DataFrame:
    """Publish the feed from `start` onwards and return the queued records with their lag."""
    scratch_dir = scratch.new_folder(spark)
    queue = FolderQueue(spark, f"{scratch_dir}/queue", schemas.PUBLISHED_FEED)
    source = Tables(spark, data_dir).stream("message_feed")
    start_publisher(
        source, queue.path, start, f"{scratch_dir}/checkpoint"
    ).awaitTermination()
    return queue.read().selectExpr(
        "seq", "id", "created_at", "lag_seconds", "body AS published"
    )


def decode_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route every valid delivery of an emitted message and return the decode queue's contents."""
    scratch_dir = scratch.new_folder(spark)
    queue = FolderQueue(spark, f"{scratch_dir}/queue", schemas.DECODE_QUEUE)
    source = Tables(spark, data_dir).stream("message_feed")
    start_router(source, queue, f"{scratch_dir}/checkpoint").awaitTermination()
    return queue.read()


def decode_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decode queue as Kafka records, along with their deserialized message fields."""
    scratch_dir = scratch.new_folder(spark)
    routed = feed.route_emitted_messages(
        feed.parse_records(Tables(spark, data_dir).stream("message_feed"))
    )
    records = queues.routed_to_kafka(routed)
    sink = records.writeStream.format("parquet").option(
        "path", f"{scratch_dir}/records"
    )
    runner.start(sink, f"{scratch_dir}/checkpoint", None).awaitTermination()
    stored_records = spark.read.schema(records.schema).parquet(f"{scratch_dir}/records")
    return stored_records.withColumn(
        "message", queues.parse_routed_message(col("value"))
    ).selectExpr(
        "string(key) AS record_key", "string(value) AS record_value", "message.*"
    )


def _run_indexer(spark: SparkSession, data_dir: str) -> tuple[Warehouse, FolderQueue]:
    warehouse = Warehouse.trial(spark, data_dir)
    queue = FolderQueue(spark, f"{warehouse.root}/decode_queue", schemas.DECODE_QUEUE)
    source = Tables(spark, data_dir).stream("message_feed")
    start_indexer(
        source, warehouse, queue, f"{warehouse.root}/indexer"
    ).awaitTermination()
    return warehouse, queue


def index_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the feed and return the deduplicated message table."""
    warehouse, _ = _run_indexer(spark, data_dir)
    return warehouse.messages.read()


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index, route and decode the feed, then return the event table."""
    warehouse, queue = _run_indexer(spark, data_dir)
    start_decoder(
        queue.stream(), warehouse, f"{warehouse.root}/decoder"
    ).awaitTermination()
    return warehouse.events.read().drop("inserted_at")
