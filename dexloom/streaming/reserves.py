"""Streaming queries over sync events: latest reserves per pool, and reserve drop alerts.

The message table maps each sync to its pool. Each batch looks up its ids in that table's index
and reads only the parts that contain them. A stream-static join would scan the full table on
every batch, and drop the syncs of any message stored after the query started.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    lit,
    max_by,
    nullif,
    struct,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from dexloom.functions.amounts import AMOUNT, zero_if_null, safe_divide
from dexloom.functions.clock import UNKNOWN_DAY, day_label
from dexloom.operators.frames import last_per_key, union_all
from dexloom.operators.ordered import with_adjacent_rows
from dexloom.operators.pools import EVENT_ORDER, with_pool_order
from dexloom.sources import scratch
from dexloom.sources.schemas import DOUBLE, LONG, STRING, columns
from dexloom.sources.store import KeyedTable, create_event_log
from dexloom.sources.tables import Tables
from dexloom.streaming import runner

POOL_STATES = columns(
    pool=STRING,
    sync_id=STRING,
    created_at=LONG,
    reserve0=AMOUNT,
    reserve1=AMOUNT,
    lp_supply=AMOUNT,
    syncs=LONG,
    created_lt=LONG,
    batch_mark=STRING,
)
BALANCES = columns(
    id=STRING,
    pool=STRING,
    created_at=LONG,
    created_lt=LONG,
    reserve0=AMOUNT,
    reserve1=AMOUNT,
)
POOL_HEADS = columns(pool=STRING, newest=BALANCES, days=ArrayType(STRING))
ALERTS = columns(
    id=STRING,
    pool=STRING,
    previous_id=STRING,
    created_at=LONG,
    left0=DOUBLE,
    left1=DOUBLE,
)


def _order_syncs(
    syncs: DataFrame, tables: Tables, state_dir: str
) -> tuple[DataFrame, int]:
    """Apply `with_pool_order` to a batch of syncs and return it with a row count upper bound."""
    row_count = syncs.count()
    messages = tables.searchable("chain_messages", state_dir).around(
        syncs.select("id"), row_count
    )
    return with_pool_order(syncs, messages), row_count


class PoolStateTracker:
    """Maintains pool `states` in event order, so a late sync never overwrites newer reserves.

    Each state records the largest sync id of the last batch it counted, to detect a replayed batch.
    """

    def __init__(self, tables: Tables, state_dir: str) -> None:
        self.tables = tables
        self.folder = state_dir
        self.states = KeyedTable(
            tables.spark, f"{state_dir}/states", POOL_STATES, ["pool"]
        )

    def start(self, syncs: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start consuming a stream of syncs, which may arrive out of order."""
        return runner.for_each_batch(
            syncs, self._update, f"{self.folder}/checkpoint", interval
        )

    def read(self) -> DataFrame:
        """Return each pool's latest reserves and sync count."""
        return self.states.read().drop("created_lt", "batch_mark")

    def _update(self, batch_df: DataFrame) -> None:
        pool_syncs, _ = _order_syncs(batch_df, self.tables, self.folder)
        snapshot = struct(*EVENT_ORDER, "reserve0", "reserve1", "lp_supply")
        batch_summary = pool_syncs.groupBy("pool").agg(
            F.max(snapshot).alias("report"),
            count("*").alias("syncs"),
            F.max("id").alias("batch_mark"),
        )
        stored_states = self.states.read().withColumnRenamed("sync_id", "id")
        previous_state = struct(snapshot.alias("report"), "syncs", "batch_mark").alias(
            "before"
        )
        self.states.upsert(
            batch_summary.join(
                stored_states.select("pool", previous_state), "pool", "left"
            )
            .filter("NOT batch_mark <=> before.batch_mark")
            .withColumn("newest", greatest("report", "before.report"))
            .withColumn("syncs", col("syncs") + zero_if_null("before.syncs"))
            .selectExpr(
                "pool", "newest.id AS sync_id", "newest.*", "syncs", "batch_mark"
            )
        )


class ReserveDropMonitor:
    """Maintains `alerts` for syncs in which both of a pool's reserves dropped by more than half.

    A late sync is inserted in event order. It can raise its own alert, and update or retract the
    alert of the next sync; no other alert is affected.

    Each pool's *head* holds its latest balance and the days on which it has balances. In-order
    syncs need only the head; a late sync reads just the days from its predecessor's onwards.
    """

    def __init__(self, tables: Tables, state_dir: str) -> None:
        self.tables = tables
        self.folder = state_dir
        self.balances = create_event_log(
            tables.spark, f"{state_dir}/balances", BALANCES
        )
        self.heads = KeyedTable(
            tables.spark, f"{state_dir}/heads", POOL_HEADS, ["pool"]
        )
        self.alerts = KeyedTable(tables.spark, f"{state_dir}/alerts", ALERTS)

    def start(self, syncs: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start consuming a stream of syncs, which may arrive out of order."""
        valid_syncs = syncs.dropna(subset=["reserve0", "reserve1"])
        return runner.for_each_batch(
            valid_syncs, self._update, f"{self.folder}/checkpoint", interval
        )

    def _update(self, syncs: DataFrame) -> None:
        pool_syncs, row_count = _order_syncs(syncs, self.tables, self.folder)
        batch_df = scratch.materialize(pool_syncs.select(*BALANCES.names))
        pools = self._pools(batch_df)
        stored_balances = self._surroundings(batch_df, pools)
        timeline = union_all(
            [batch_df.selectExpr("*", "true AS is_new"), stored_balances]
        )
        is_reserve_drop = expr(
            """(previous.reserve0 > 0 AND reserve0 < previous.reserve0 - reserve0
            AND previous.reserve1 > 0 AND reserve1 < previous.reserve1 - reserve1) IS TRUE"""
        )
        alert_updates = (
            with_adjacent_rows(timeline, ["pool"], EVENT_ORDER)
            .withColumn("collapsed", is_reserve_drop)
            .filter("if(is_new, collapsed, previous.is_new)")
            .withColumns(
                {
                    "previous_id": col("previous.id"),
                    "left0": safe_divide("reserve0", "previous.reserve0"),
                    "left1": safe_divide("reserve1", "previous.reserve1"),
                }
            )
        )
        self.alerts.upsert(alert_updates, removed=~col("collapsed"))
        self.balances.insert_absent(batch_df, row_count)
        self.heads.upsert(
            pools.selectExpr(
                "pool",
                "if(head IS NULL OR last_place > head_place, newest, head.newest) AS newest",
                "if(head IS NULL, days, array_union(days, head.days)) AS days",
            )
        )

    def _pools(self, batch_df: DataFrame) -> DataFrame:
        """Aggregate the batch by pool and join each pool's stored `head`."""
        sort_key = struct(*EVENT_ORDER)
        head_sort_key = struct(*(f"newest.{name}" for name in EVENT_ORDER))
        batch_summary = batch_df.groupBy("pool").agg(
            F.min(sort_key).alias("first_place"),
            F.max(sort_key).alias("last_place"),
            max_by(struct(*BALANCES.names), sort_key).alias("newest"),
            collect_set(day_label(col("created_at"))).alias("days"),
        )
        heads = self.heads.read().select(
            "pool",
            struct("newest", "days").alias("head"),
            head_sort_key.alias("head_place"),
        )
        return scratch.materialize(batch_summary.join(heads, "pool", "left"))

    def _surroundings(self, batch_df: DataFrame, pools: DataFrame) -> DataFrame:
        """Return stored balances for the batch's pools, starting at the last one before it."""
        in_order_heads = pools.filter("head_place < first_place").select(
            "head.newest.*"
        )
        late_pools = pools.filter("head_place >= first_place").selectExpr(
            "pool", "first_place.created_at AS since", "head.days"
        )
        first_day = nullif(day_label(col("since")), lit(UNKNOWN_DAY))
        previous_active_day = array_max(F.filter("days", lambda day: day < first_day))
        candidate_days = late_pools.select(
            previous_active_day.alias("day_before"), explode("days").alias("day")
        )
        (days,) = (
            candidate_days.filter("day >= coalesce(day_before, '')")
            .agg(collect_set("day"))
            .first()
        )
        stored_balances = self.balances.read(days).join(late_pools.drop("days"), "pool")
        preceding_balances = last_per_key(
            stored_balances.filter("created_at < since"), ["pool"], EVENT_ORDER
        )
        following_balances = stored_balances.filter("created_at >= since").join(
            batch_df, "id", "left_anti"
        )
        return union_all([in_order_heads, preceding_balances, following_balances]).drop(
            "since"
        )


def stream_pair_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all syncs and return each pool's latest reserves and sync count."""
    tables = Tables(spark, data_dir)
    tracker = PoolStateTracker(tables, scratch.new_folder(spark))
    tracker.start(tables.stream("sync_event")).awaitTermination()
    return tracker.read()


def stream_reserve_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all syncs and return the alerts for sudden drops in both reserves."""
    tables = Tables(spark, data_dir)
    monitor = ReserveDropMonitor(tables, scratch.new_folder(spark))
    monitor.start(tables.stream("sync_event")).awaitTermination()
    return monitor.alerts.read()
