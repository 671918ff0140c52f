"""Table maintenance: archiving fact tables, repairing pairs and versioning token metadata."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from dexloom.functions.clock import day_label, within_days
from dexloom.operators import pools, tokens
from dexloom.operators.frames import union_all
from dexloom.session import run_concurrently
from dexloom.sources import schemas, scratch
from dexloom.sources.store import create_event_log
from dexloom.sources.tables import Tables
from dexloom.sources.warehouse import Warehouse

FACT_TABLES = ("chain_messages", "exchange_event", "sync_event")


class ArchiveMismatchError(RuntimeError):
    """Raised when the archive's row count for a day differs from the source's."""


def archive_facts(
    tables: Tables, archive_dir: str, day: str | None = None
) -> DataFrame:
    """Archive the fact tables partitioned by event day and return a summary of each partition.

    Facts are immutable, so rerunning a day only appends late-arriving rows. `day` limits the run
    to one `yyyy-MM-dd` partition, or to `unknown` for undated rows.
    """
    archive_tasks = [
        partial(_archive_table, tables, name, archive_dir, day) for name in FACT_TABLES
    ]
    summary, metrics = scratch.materialize_with_metrics(
        union_all(run_concurrently(tables.spark, *archive_tasks))
        .groupBy("table_name", day_label(col("created_at")).alias("event_day"))
        .agg(
            expr("count_if(NOT archived) AS source_count"),
            expr("count_if(archived) AS row_count"),
            expr("min(created_at) FILTER (WHERE archived) AS first_created_at"),
            expr("max(created_at) FILTER (WHERE archived) AS last_created_at"),
        ),
        differing=expr(
            "min(if(row_count = source_count, NULL, table_name || ' ' || event_day))"
        ),
    )
    if metrics["differing"]:
        raise ArchiveMismatchError(
            f"{archive_dir} differs from its source: {metrics['differing']}"
        )
    return summary.drop("source_count")


def _archive_table(
    tables: Tables, name: str, archive_dir: str, day: str | None
) -> DataFrame:
    """Archive one table and return the source and archived rows' event times for reconciliation."""
    source_df = tables.read(name)
    days = [day] if day else None
    if days:
        source_df = source_df.filter(within_days(col("created_at"), days))
    archive = create_event_log(
        tables.spark, f"{archive_dir}/{name}", schemas.INPUT_TABLES[name]
    )
    archive.insert_absent(source_df)
    source_times = source_df.selectExpr("created_at", "false AS archived")
    archived_times = archive.read(days).selectExpr("created_at", "true AS archived")
    return source_times.unionByName(archived_times).withColumn("table_name", lit(name))


def repair_pairs(warehouse: Warehouse) -> DataFrame:
    """Restore the latest sync for each pair left stale by a late or replayed sync.

    Returns the applied repairs.
    """
    pairs = warehouse.pairs.read()
    stale_pairs = pools.find_stale_pairs(
        pairs, warehouse.syncs.read(), warehouse.messages.read()
    )
    repairs = scratch.materialize(stale_pairs)
    warehouse.pairs.upsert(
        pairs.join(repairs, "id").withColumn("sync_id", col("new_sync_id"))
    )
    return repairs


def merge_token_versions(warehouse: Warehouse, responses: DataFrame) -> None:
    """Merge metadata responses into the token history, closing superseded versions (SCD Type 2)."""
    with scratch.scope(warehouse.spark):
        history = warehouse.token_versions
        history.upsert(tokens.build_version_upserts(history.read(), responses))


def archive_facts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new archive and return its row count and time range per table and day."""
    return archive_facts(Tables(spark, data_dir), scratch.new_folder(spark))


def repair_stale_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and return the pairs that did not reference their latest sync."""
    return repair_pairs(Warehouse.trial(spark, data_dir))


def token_metadata_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token's metadata history, which the insert-only token table does not retain."""
    warehouse = Warehouse.trial(spark, data_dir)
    merge_token_versions(warehouse, warehouse.token_answers.read())
    return warehouse.token_versions.read().drop("call_id")
