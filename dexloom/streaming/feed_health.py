"""Streaming monitors for the raw input: ingestion lag, duplicates and out-of-order payloads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_if,
    expr,
    isnull,
    min_by,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from dexloom.functions.clock import day_label, lag_seconds, round_down
from dexloom.operators import feed
from dexloom.operators.frames import prefilter_by_keys, union_all
from dexloom.sources import scratch
from dexloom.sources.schemas import (
    DOUBLE,
    BOOLEAN,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    columns,
)
from dexloom.sources.store import InsertOnlyTable, KeyedTable, create_event_log
from dexloom.sources.tables import Tables
from dexloom.streaming import runner

# In the next two schemas, `created_at` is the start of the record's arrival window.
ARRIVALS = columns(
    seq=LONG, created_at=LONG, is_valid=BOOLEAN, lag=LONG, is_repeat=BOOLEAN
)
FIRST_ARRIVALS = columns(id=STRING, created_at=LONG, first_seq=LONG)
LAG_METRICS = columns(
    window_start=TIMESTAMP,
    records=LONG,
    invalid_records=LONG,
    repeats=LONG,
    late_records=LONG,
    min_lag=LONG,
    max_lag=LONG,
    mean_lag=DOUBLE,
)
MATCHES = columns(id=STRING, first_seq=LONG, created_at=LONG, status=INT, body=STRING)


class LagMonitor:
    """Maintains lag, late-record and duplicate metrics per arrival window in `figures`.

    Each record adds one narrow row to the day-partitioned `arrivals` log. Metrics are recomputed
    from the affected partitions rather than incremented, so replaying a batch is idempotent. The
    indexed `firsts` table retains the first arrival of every id indefinitely.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window_seconds: int = 1_200,
        late_after: int = 1_200,
    ) -> None:
        self.folder = folder
        self.window_seconds = window_seconds
        self.late_after = late_after
        self.arrivals = create_event_log(
            spark, f"{folder}/arrivals", ARRIVALS, key="seq"
        )
        self.firsts = InsertOnlyTable(
            spark, f"{folder}/firsts", FIRST_ARRIVALS, by_day=True
        )
        self.figures = KeyedTable(
            spark, f"{folder}/figures", LAG_METRICS, ["window_start"]
        )

    def start(self, source: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start monitoring a stream of feed records, which must arrive in `seq` order."""
        records = feed.parse_records(source)
        is_valid = isnull("reason")
        arrivals = records.select(
            "seq",
            round_down(unix_seconds("received_at"), self.window_seconds).alias(
                "created_at"
            ),
            is_valid.alias("is_valid"),
            when(is_valid, col("id")).alias("id"),
            when(is_valid, lag_seconds("received_at", col("created_at"))).alias("lag"),
        )
        return runner.for_each_batch(
            arrivals, self._update, f"{self.folder}/checkpoint", interval
        )

    def _update(self, batch: DataFrame) -> None:
        window_start = col("created_at")
        batch, batch_metrics = scratch.materialize_with_metrics(
            batch,
            size=count("*"),
            first=F.min(window_start),
            last=F.max(window_start),
            days=collect_set(day_label(window_start)),
        )
        batch_size = batch_metrics["size"]
        valid_records = batch.filter("is_valid")
        first_arrival_aggs = F.min("seq").alias("first_seq"), F.min(window_start).alias(
            "created_at"
        )
        self.firsts.insert_absent(
            valid_records.groupBy("id").agg(*first_arrival_aggs), batch_size
        )
        first_arrivals = self.firsts.around(valid_records, batch_size).select(
            "id", "first_seq"
        )
        flagged_records = batch.join(first_arrivals, "id", "left").selectExpr(
            "*", "first_seq < seq AS is_repeat"
        )
        self.arrivals.insert_absent(flagged_records, batch_size)

        self.figures.upsert(
            self.arrivals.read(list(batch_metrics["days"]))
            .filter(window_start.between(batch_metrics["first"], batch_metrics["last"]))
            .groupBy(timestamp_seconds("created_at").alias("window_start"))
            .agg(
                count("*").alias("records"),
                count_if(~col("is_valid")).alias("invalid_records"),
                count_if("is_repeat").alias("repeats"),
                count_if(col("lag") > self.late_after).alias("late_records"),
                F.min("lag").alias("min_lag"),
                F.max("lag").alias("max_lag"),
                avg("lag").alias("mean_lag"),
            )
        )


class PayloadMatcher:
    """Joins routed messages to their payloads, regardless of arrival order or delay.

    A stream-stream outer join would require a watermark. Instead, unmatched rows are buffered in
    the `states` table, and each completed pair is appended to `matched` exactly once. A pair
    remains in `states` only if a delivery with a lower `seq` arrives after the pair was emitted.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.states = KeyedTable(spark, f"{folder}/states", MATCHES)
        self.matched = InsertOnlyTable(spark, f"{folder}/matched", MATCHES, by_day=True)

    def start(
        self, source: DataFrame, payloads: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start matching a stream of feed records with a stream of payloads."""
        routed_messages = feed.route_emitted_messages(feed.parse_records(source))
        combined_stream = union_all(
            [
                routed_messages.selectExpr("id", "seq AS first_seq", "created_at"),
                payloads,
            ]
        )
        return runner.for_each_batch(
            combined_stream, self._update, f"{self.folder}/checkpoint", interval
        )

    def read(self) -> DataFrame:
        """Return each id's state: `matched`, `pending` (no payload) or `unrequested` (no message)."""
        match_state = (
            when(isnull("status"), "pending")
            .when(isnull("first_seq"), "unrequested")
            .otherwise("matched")
        )
        return self._merged(self.states.read().unionByName(self.matched.read())).select(
            "id", match_state.alias("match_state"), "first_seq", "created_at", "status"
        )

    def _update(self, batch: DataFrame) -> None:
        incoming, batch_size = scratch.materialize_with_count(self._merged(batch))
        buffered = prefilter_by_keys(
            self.states.read(), incoming.select("id"), batch_size
        )
        emitted = self.matched.around(incoming, batch_size).withColumn(
            "handed_seq", col("first_seq")
        )
        previous_states = union_all([buffered, emitted.drop("body")]).join(
            incoming, "id", "left_semi"
        )
        merged = self._merged(
            union_all([incoming, previous_states]), expr("min(handed_seq) handed_seq")
        )
        states = scratch.materialize(merged)
        is_matched = expr("first_seq IS NOT NULL AND status IS NOT NULL")
        # A pair must be written to `matched` before it is deleted from the state table.
        self.matched.insert_absent(
            states.filter(is_matched & isnull("handed_seq")), batch_size
        )
        self.states.upsert(
            states, is_matched & expr("(first_seq < handed_seq) IS NOT TRUE")
        )

    @staticmethod
    def _merged(rows: DataFrame, *extra_aggs: Column) -> DataFrame:
        return rows.groupBy("id").agg(
            F.min("first_seq").alias("first_seq"),
            min_by("created_at", "first_seq").alias("created_at"),
            F.max("status").alias("status"),
            F.max("body").alias("body"),
            *extra_aggs,
        )


def stream_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feed's lag, late-record and duplicate metrics per 20-minute arrival window."""
    monitor = LagMonitor(spark, scratch.new_folder(spark))
    monitor.start(Tables(spark, data_dir).stream("message_feed")).awaitTermination()
    return monitor.figures.read()


def stream_late_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match routed messages with their payloads and return the match state of each id."""
    tables = Tables(spark, data_dir)
    matcher = PayloadMatcher(spark, scratch.new_folder(spark))
    source = tables.stream("message_feed")
    payloads = tables.stream("decoded_payloads")
    matcher.start(source, payloads).awaitTermination()
    return matcher.read()
