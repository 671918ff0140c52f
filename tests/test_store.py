"""Tests for insert-only, keyed and snapshot tables, including recovery from interrupted writes."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, isnull, unix_seconds

from dexloom.sources import scratch, store
from dexloom.sources.landed import LandedTable
from dexloom.sources.queues import FolderQueue
from dexloom.sources.schemas import DECODE_QUEUE, LONG, STRING, TIMESTAMP, columns
from dexloom.sources.store import InsertOnlyTable, KeyedTable, SnapshotHistory
from tests.samples import utc_timestamp, corrupt_files, make_df

FACTS_SCHEMA = columns(id=STRING, created_at=LONG)
SNAPSHOTS_SCHEMA = columns(build_time=TIMESTAMP, note=STRING)


def collect_sorted_rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def write_row(output_dir, **row) -> str:
    output_dir.mkdir(parents=True)
    pq.write_table(pa.Table.from_pylist([row]), output_dir / "part-0.parquet")
    return str(output_dir)


@pytest.mark.parametrize("size", [None, 3])
def test_insert_absent_keeps_first_row_per_key(spark, tmp_path, size):
    seed_dir = write_row(tmp_path / "seed", id="a", created_at=1)
    table = InsertOnlyTable(
        spark, str(tmp_path / "table"), FACTS_SCHEMA, seed=seed_dir, by_day=True
    )
    table.insert_absent(make_df(spark, [("a", 2), ("b", 2)], FACTS_SCHEMA), size)
    table.insert_absent(
        make_df(spark, [("b", 90_000), ("c", 90_000), ("d", None)], FACTS_SCHEMA), size
    )
    assert collect_sorted_rows(table.read()) == [
        ("a", 1),
        ("b", 2),
        ("c", 90_000),
        ("d", None),
    ]
    assert collect_sorted_rows(table.read(["1970-01-02"])) == [("a", 1), ("c", 90_000)]


def test_duplicates_with_stable_timestamps_are_looked_up_by_day_partition(
    spark, tmp_path
):
    seed_dir = write_row(tmp_path / "seed", id="a", created_at=1)
    table = InsertOnlyTable(
        spark,
        str(tmp_path / "table"),
        FACTS_SCHEMA,
        seed=seed_dir,
        by_day=True,
        repeats_keep_time=True,
    )
    rows = [("a", 1), ("b", 90_000), ("c", None), ("d", 2**62)]
    for batch in (rows, [], rows[1:2], rows[2:]):
        table.insert_absent(make_df(spark, batch, FACTS_SCHEMA))
        assert (
            collect_sorted_rows(table.around(make_df(spark, batch, FACTS_SCHEMA)))
            == batch
        )
    assert collect_sorted_rows(table.read()) == rows


def test_new_ids_read_no_data_files_and_duplicates_read_only_their_partition(
    spark, tmp_path
):
    seed_dir = write_row(tmp_path / "seed", id="seeded", created_at=1)
    table = InsertOnlyTable(
        spark, str(tmp_path / "table"), FACTS_SCHEMA, seed=seed_dir, by_day=True
    )
    table.insert_absent(make_df(spark, [("a", 1)], FACTS_SCHEMA), 1)
    table.insert_absent(
        make_df(spark, [("b", 90_000), ("seeded", 90_000)], FACTS_SCHEMA), 2
    )
    corrupt_files(tmp_path, "event_day=1970-01-01/*.parquet")
    assert not table.around(make_df(spark, [("new", 1)], FACTS_SCHEMA), 1).inputFiles()
    table.insert_absent(
        make_df(spark, [("b", 180_000), ("c", 180_000)], FACTS_SCHEMA), 2
    )
    assert collect_sorted_rows(table.since(86_400)) == [("b", 90_000), ("c", 180_000)]


def test_retry_completes_insert_interrupted_after_index_write(
    spark, tmp_path, monkeypatch
):
    table = InsertOnlyTable(spark, str(tmp_path / "table"), FACTS_SCHEMA, by_day=True)
    table.insert_absent(make_df(spark, [("a", 1)], FACTS_SCHEMA))
    with monkeypatch.context() as patch:
        patch.setattr(InsertOnlyTable, "_append", lambda *_: None)
        table.insert_absent(make_df(spark, [("b", None)], FACTS_SCHEMA))
    for _ in range(2):
        table.insert_absent(make_df(spark, [("b", None)], FACTS_SCHEMA))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", None)]


def test_landed_table_reads_only_matching_or_unindexed_files(spark, tmp_path):
    landing_dir = tmp_path / "landing 100%"
    table = LandedTable(
        spark, str(tmp_path / "own"), FACTS_SCHEMA, seed=str(landing_dir)
    )
    for name in "ab":
        write_row(landing_dir / name, id=name, created_at=1)
        table.index_new_files()
    write_row(landing_dir / "c", id="c", created_at=1)
    assert collect_sorted_rows(
        table.around(make_df(spark, [("b",)], FACTS_SCHEMA))
    ) == [("b", 1), ("c", 1)]

    table.index_new_files()
    pq.write_table(
        pa.table({"id": ["new"], "created_at": [2]}), landing_dir / "a/part-0.parquet"
    )
    assert collect_sorted_rows(
        table.around(make_df(spark, [("new",)], FACTS_SCHEMA))
    ) == [("new", 2)]


def test_insert_does_not_commit_task_output_from_killed_insert(spark, tmp_path):
    write_row(
        tmp_path / "_temporary/0/task_202401010000_0001_m_000000", id="a", created_at=1
    )
    table = InsertOnlyTable(spark, str(tmp_path), FACTS_SCHEMA)
    table.insert_absent(make_df(spark, [("a", 1)], FACTS_SCHEMA))
    assert collect_sorted_rows(table.read()) == [("a", 1)]


def test_retry_completes_partially_published_batch_without_duplicates(spark, tmp_path):
    (tmp_path / "batch").mkdir()
    (tmp_path / "batch/part-0.json").write_text('{"seq": 1, "id": "a"}\n')
    queue = FolderQueue(spark, str(tmp_path), DECODE_QUEUE)
    for _ in range(2):
        queue.publish(make_df(spark, [(1, "a"), (2, "a")], DECODE_QUEUE), "batch")
    assert collect_sorted_rows(queue.read().select("seq", "id")) == [(1, "a"), (2, "a")]


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "CHANGES_BEFORE_COMPACTION", 3)
    seed_dir = write_row(tmp_path / "seed", id="seeded", created_at=0)
    table = KeyedTable(spark, str(tmp_path / "table"), FACTS_SCHEMA, seed=seed_dir)
    expected = {"seeded": 0}
    for change in (
        {"a": 1, "b": 1},
        {"a": 2, "b": None},
        {"c": 3},
        {"b": 4, "seeded": None},
        {},
    ):
        table.upsert(
            make_df(spark, list(change.items()), FACTS_SCHEMA),
            removed=isnull("created_at"),
        )
        expected = {
            key: value
            for key, value in (expected | change).items()
            if value is not None
        }
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
    superseded_dirs = [seed_dir, *store.superseded(spark, table.path)]
    assert len(superseded_dirs) == 4
    assert not any(
        f"{folder}/" in path
        for folder in superseded_dirs
        for path in table.read().inputFiles()
    )


def test_uncommitted_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), FACTS_SCHEMA)
    table.upsert(make_df(spark, [("a", 1)], FACTS_SCHEMA))
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.upsert(
            spark.range(4).selectExpr("string(id)", "1 div (3 - id) AS created_at")
        )
    write_row(
        tmp_path / "0000000002.change.killed",
        id="a",
        created_at=9,
        _commit=2,
        _removed=False,
    )
    table.upsert(make_df(spark, [("b", 2)], FACTS_SCHEMA))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2)]


def test_replace_overwrites_build_range_even_with_no_rows(spark, tmp_path):
    history = SnapshotHistory(spark, str(tmp_path), SNAPSHOTS_SCHEMA)
    assert (history.last_build(), history.read().count()) == (None, 0)

    def publish(note, builds, first_build, last_build):
        history.replace(
            make_df(
                spark,
                [(utc_timestamp(build), note) for build in builds],
                SNAPSHOTS_SCHEMA,
            ),
            first_build,
            last_build,
        )

    publish("backfill", [1, 2, 3, 4], 1, 4)
    publish("draft", [2], 2, 2)
    publish("rerun", [2], 2, 3)
    publish("nothing", [], 5, 5)
    stored_df = history.read().select(unix_seconds("build_time"), "note")
    assert collect_sorted_rows(stored_df) == [
        (1, "backfill"),
        (2, "rerun"),
        (4, "backfill"),
    ]
    assert [history.read(build).count() for build in range(6)] == [0, 1, 1, 0, 1, 0]
    assert history.last_build() == 5


def test_single_day_and_multi_day_writes_overwrite_each_other(spark, tmp_path):
    history = SnapshotHistory(spark, str(tmp_path), SNAPSHOTS_SCHEMA)
    expected = {}
    for note, days in enumerate([[1], [1], [3], [0, 1, 2], [2], [2, 3], [0]]):
        builds = {day * 86_400: str(note) for day in days}
        df = make_df(
            spark,
            [(utc_timestamp(build), note) for build, note in builds.items()],
            SNAPSHOTS_SCHEMA,
        )
        history.replace(df, min(builds), max(builds))
        expected |= builds
        stored_df = history.read().select(unix_seconds("build_time"), "note")
        assert collect_sorted_rows(stored_df) == sorted(expected.items())
        assert history.last_build() == max(expected)


def test_has_build_matches_with_microsecond_precision(spark, tmp_path):
    history = SnapshotHistory(spark, str(tmp_path), SNAPSHOTS_SCHEMA)
    for first_build, last_build in [(30, 30), (10, 20), (25, 25), (50, 60)]:
        history.replace(make_df(spark, [], SNAPSHOTS_SCHEMA), first_build, last_build)
    times_df = make_df(
        spark,
        [(utc_timestamp(s, micros),) for s in range(80) for micros in (0, 1)],
        SNAPSHOTS_SCHEMA,
    )
    builds_df = times_df.filter(history.has_build(col("build_time"), step=10))
    assert collect_sorted_rows(builds_df.select(unix_seconds("build_time"))) == [
        (second,) for second in (10, 20, 25, 30, 50, 60)
    ]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(
    spark, configure, tmp_path
):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    configure({scratch.CHECKPOINT_DIR_CONF: str(tmp_path)})
    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.scope(spark):
        assert scratch.materialize_with_count(unscoped_df)[1] == 3
        assert len(list(tmp_path.iterdir())) == 2
    assert len(list(tmp_path.iterdir())) == 1
    assert unscoped_df.count() == 3
