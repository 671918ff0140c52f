"""Queues of unkeyed UTF-8 JSON records, backed by JSON Lines directories or Kafka topics."""

from dataclasses import dataclass
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    encode,
    expr,
    from_json,
    lit,
    raise_error,
    struct,
    to_json,
    unix_millis,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from dexloom.sources import files, schemas
from dexloom.sources.parquet import stream_parquet, write_with_success_marker

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# A Kafka record's position packs its timestamp (ms), partition and offset, in order, into 64 bits.
TOPIC_EPOCH_MILLIS = (
    1_704_067_200_000  # 2024-01-01; positions cover 69 years before and after
)
MAX_TOPIC_PARTITIONS = 256
OFFSETS_PER_MILLISECOND = 16_384


@dataclass(frozen=True)
class FolderQueue:
    """A JSON Lines directory with a single producer, which uses either `writer` or `publish`.

    Streams read at most `per_batch` files per micro-batch.
    """

    spark: SparkSession
    path: str
    schema: StructType
    per_batch: int | None = None

    def read(self) -> DataFrame:
        """Read all records currently in the queue."""
        reader = self.spark.read.options(recursiveFileLookup="true", **JSON_OPTIONS)
        return reader.json(self.path, self.schema)

    def stream(self) -> DataFrame:
        """Read the queue as a stream. The consumer may start before the producer."""
        files.make_folder(self.spark, self.path)
        reader = self.spark.readStream.options(
            recursiveFileLookup="true", **JSON_OPTIONS
        )
        if self.per_batch:
            reader = reader.option("maxFilesPerTrigger", self.per_batch)
        return reader.json(self.path, self.schema)

    def writer(self, records: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends each record exactly once."""
        sink = records.select(*self.schema.names).writeStream.format("json")
        return sink.options(path=self.path, **JSON_OPTIONS)

    def publish(self, records: DataFrame, batch_name: str) -> None:
        """Append a batch idempotently: a retry with the same `batch_name` writes only missing records.

        Files become visible one at a time, so records with the same ID are partitioned together.
        """
        batch = FolderQueue(self.spark, f"{self.path}/{batch_name}", self.schema)
        if files.exists(self.spark, f"{batch.path}/_SUCCESS"):
            return
        if files.exists(self.spark, batch.path):
            records = records.join(batch.read(), "seq", "left_anti")
        rebalanced_df = records.select(*self.schema.names).hint("rebalance", "id")
        write_with_success_marker(rebalanced_df, batch.path, "json", **JSON_OPTIONS)


@dataclass(frozen=True)
class TopicQueue:
    """A decode queue at `kafka://servers/topic` that mirrors the `FolderQueue` interface.

    Retried batches are redelivered, which the decoder tolerates. Streams read at most `per_batch`
    records per micro-batch, and new streams start from the earliest offset.
    """

    spark: SparkSession
    location: str
    per_batch: int | None = None

    def stream(self) -> DataFrame:
        """Read routed messages as a stream."""
        options = {"includeHeaders": "true", "startingOffsets": "earliest"}
        return routed_from_kafka(
            _subscribe(self.spark, self.location, self.per_batch, **options)
        )

    def writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a Kafka stream writer for routed messages."""
        return (
            routed_to_kafka(df)
            .writeStream.format("kafka")
            .options(**_get_topic_options(self.location))
        )

    def publish(self, df: DataFrame, batch_name: str) -> None:
        """Publish a batch of routed messages."""
        routed_to_kafka(df).write.format("kafka").options(
            **_get_topic_options(self.location)
        ).save()


DecodeQueue = FolderQueue | TopicQueue


def open_decode_queue(
    spark: SparkSession, location: str, per_batch: int | None = None
) -> DecodeQueue:
    """Open the decode queue in a directory or at `kafka://servers/topic`."""
    if _is_topic(location):
        return TopicQueue(spark, location, per_batch)
    return FolderQueue(spark, location, schemas.DECODE_QUEUE, per_batch)


def _get_topic_position() -> Column:
    """Return a position that sorts by timestamp first, as offsets are unordered across partitions."""
    partition_error = raise_error(
        f"A topic may have at most {MAX_TOPIC_PARTITIONS} partitions."
    )
    partition = when(col("partition") < MAX_TOPIC_PARTITIONS, col("partition"))
    millis = unix_millis("timestamp") - TOPIC_EPOCH_MILLIS
    high_bits = millis * MAX_TOPIC_PARTITIONS + partition.otherwise(partition_error)
    return high_bits * OFFSETS_PER_MILLISECOND + col("offset") % OFFSETS_PER_MILLISECOND


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to feed records."""
    return records.select(
        _get_topic_position().alias("seq"),
        col("timestamp").alias("received_at"),
        col("value").cast("string").alias("body"),
    )


def to_kafka(records: DataFrame) -> DataFrame:
    """Convert feed records to unkeyed Kafka records."""
    return records.select(encode("body", "UTF-8").alias("value"))


def routed_to_kafka(df: DataFrame) -> DataFrame:
    """Serialize routed messages as unkeyed Kafka records.

    Tasks write a batch in parallel, so the original order is recorded in the `seq` header.
    """
    message = to_json(struct(*schemas.ROUTED_MESSAGE.names), JSON_OPTIONS)
    return df.select(
        lit(None).cast("binary").alias("key"),
        encode(message, "UTF-8").alias("value"),
        expr("array(struct('seq' AS key, binary(string(seq)) AS value)) AS headers"),
    )


def parse_routed_message(value: Column) -> Column:
    """Parse the value of a decode topic record into a routed message struct."""
    return from_json(value.cast("string"), schemas.ROUTED_MESSAGE)


def routed_from_kafka(records: DataFrame) -> DataFrame:
    """Parse Kafka records into routed messages, using the topic position if `seq` is missing."""
    header_seq = expr(
        "bigint(string(get(filter(headers, header -> header.key = 'seq'), 0).value))"
    )
    seq = coalesce(header_seq, _get_topic_position())
    message = parse_routed_message(col("value"))
    parsed_df = records.select(seq.alias("seq"), message.alias("message")).select(
        "seq", "message.*"
    )
    return parsed_df.filter("id IS NOT NULL")


def _is_table(location: str) -> bool:
    return location.rstrip("/").endswith(".parquet")


def _is_topic(location: str) -> bool:
    return urlsplit(location).scheme == "kafka"


def _get_topic_options(location: str, topic_option: str = "topic") -> dict[str, str]:
    url = urlsplit(location)
    return {"kafka.bootstrap.servers": url.netloc, topic_option: url.path.strip("/")}


def _subscribe(
    spark: SparkSession, location: str, per_batch: int | None, **options
) -> DataFrame:
    reader = spark.readStream.format("kafka").options(
        **_get_topic_options(location, "subscribe"), **options
    )
    return (
        reader.option("maxOffsetsPerTrigger", per_batch) if per_batch else reader
    ).load()


def _require_feed(spark: SparkSession, location: str) -> None:
    if not files.exists(spark, location):
        raise FileNotFoundError(f"There is no feed at {location}.")


def read_feed(spark: SparkSession, location: str) -> DataFrame:
    """Read feed records (seq, received_at, body) from a `<name>.parquet` table or queue directory."""
    if _is_topic(location):
        raise ValueError(
            f"{location} is a topic, which only the streaming jobs can follow."
        )
    _require_feed(spark, location)
    if _is_table(location):
        return spark.read.schema(schemas.FEED).parquet(location)
    return FolderQueue(spark, location, schemas.FEED).read()


def stream_feed(
    spark: SparkSession, location: str, per_batch: int | None = None
) -> DataFrame:
    """Stream feed records from any `read_feed` source or from `kafka://servers/topic`.

    Each micro-batch reads at most `per_batch` files or Kafka records.
    """
    if _is_topic(location):
        return from_kafka(_subscribe(spark, location, per_batch))
    _require_feed(spark, location)
    if _is_table(location):
        return stream_parquet(spark, location, schemas.FEED, per_batch)
    return FolderQueue(spark, location, schemas.FEED, per_batch).stream()


def create_feed_writer(records: DataFrame, location: str) -> DataStreamWriter:
    """Create a stream writer that publishes the feed to `kafka://servers/topic` or a queue directory."""
    if _is_topic(location):
        return (
            to_kafka(records)
            .writeStream.format("kafka")
            .options(**_get_topic_options(location))
        )
    return FolderQueue(records.sparkSession, location, schemas.PUBLISHED_FEED).writer(
        records
    )
