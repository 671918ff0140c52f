"""Test that maintenance jobs support reruns and partial runs without changing correct data."""

import pytest
from pyspark.sql.functions import col

from dexloom import Tables, Warehouse
from dexloom.config import DAY
from dexloom.plans import maintenance
from tests.compare import assert_matches_sql, assert_same_rows, to_records
from tests.samples import append_table_file, write_tables


def test_partition_overwrite_adds_late_rows_and_preserves_other_partitions(
    spark, tmp_path
):
    timestamps = {"a": 0, "b": DAY, "undated": None}
    syncs = [
        {"id": id, "created_at": ts, "reserve0": 10**37}
        for id, ts in timestamps.items()
    ]
    tables = Tables(spark, write_tables(tmp_path / "data", sync_event=syncs))
    archive_dir = tmp_path / "archive"
    maintenance.archive_facts(tables, str(archive_dir))
    files_before = set(archive_dir.glob("*/*/*.parquet"))

    append_table_file(
        tables.data_dir, "sync_event", [{"id": "late", "created_at": DAY - 1}]
    )
    summary_df = maintenance.archive_facts(tables, str(archive_dir), "1970-01-01")
    assert summary_df.collect() == [("sync_event", "1970-01-01", 2, 0, DAY - 1)]
    maintenance.archive_facts(tables, str(archive_dir), "unknown")
    maintenance.archive_facts(tables, str(archive_dir))

    changed_files = files_before ^ set(archive_dir.glob("*/*/*.parquet"))
    assert {path.parent.name for path in changed_files} == {"event_day=1970-01-01"}
    assert_same_rows(
        spark.read.parquet(str(archive_dir / "sync_event")).drop("event_day"),
        tables.syncs,
    )


def test_archive_with_rows_from_another_source_raises_mismatch_error(spark, tmp_path):
    first_source, second_source = (
        Tables(
            spark, write_tables(tmp_path / id, sync_event=[{"id": id, "created_at": 0}])
        )
        for id in "ab"
    )
    maintenance.archive_facts(first_source, str(tmp_path / "archive"))
    with pytest.raises(maintenance.ArchiveMismatchError, match="sync_event 1970-01-01"):
        maintenance.archive_facts(second_source, str(tmp_path / "archive"))


def test_repair_pairs_updates_only_sync_ids_and_is_idempotent(spark, odd_dir):
    warehouse = Warehouse.trial(spark, odd_dir)
    pairs_before = to_records(warehouse.pairs.read())
    new_sync_ids = {
        row.id: row.new_sync_id for row in maintenance.repair_pairs(warehouse).collect()
    }
    assert new_sync_ids
    expected = [
        pair | {"sync_id": new_sync_ids.get(pair["id"], pair["sync_id"])}
        for pair in pairs_before
    ]
    assert_same_rows(warehouse.pairs.read(), expected)
    assert maintenance.repair_pairs(warehouse).isEmpty()


def test_token_history_from_overlapping_batches_matches_full_load(spark, odd_dir):
    warehouse = Warehouse.trial(spark, odd_dir)
    responses_df = warehouse.token_answers.read()
    for first_id, last_id in [(1, 12), (13, 30), (20, 40), (1, 40)]:
        maintenance.merge_token_versions(
            warehouse, responses_df.filter(col("call_id").between(first_id, last_id))
        )
    history_df = warehouse.token_versions.read().drop("call_id")
    assert_matches_sql(history_df, odd_dir, "token_metadata_history")
