"""Table abstractions over plain Parquet that let a job be rerun safely after failing at any point.

Writes never modify or delete existing files. A table may start from a *seed*: an external,
read-only table that is read in place rather than copied. Each table supports one writer at a time.
"""

import math
import secrets
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    current_timestamp,
    exists,
    lit,
    unix_micros,
)
from pyspark.sql.types import StructType

from dexloom.config import DAY
from dexloom.functions.clock import (
    MICROS_PER_SECOND,
    UNKNOWN_DAY,
    day_label,
    day_start,
    timestamp_literal,
    within_days,
)
from dexloom.operators.frames import last_per_key, prefilter_by_keys, union_all
from dexloom.sources import files, schemas, scratch
from dexloom.sources.key_index import KeyIndex
from dexloom.sources.parquet import (
    empty_table,
    stream_parquet,
    write_with_success_marker,
)

CHANGES_BEFORE_COMPACTION = 32


@dataclass(frozen=True)
class InsertOnlyTable:
    """An append-only table that keeps the first row written for each key.

    Attributes:
        stamp: Optional column to populate with the insertion timestamp.
        by_day: Whether the table is partitioned by `event_day`, the UTC day of `created_at`.
        repeats_keep_time: Whether duplicate keys are guaranteed to have the same `created_at`.
            If so, an insert scans only the partitions of the incoming rows. Otherwise, from its
            second insert on, a partitioned table maintains a (key hash, day) index for pruning.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: str = "id"
    seed: str | None = None
    stamp: str | None = None
    by_day: bool = False
    repeats_keep_time: bool = False

    @property
    def index(self) -> KeyIndex:
        """The table's key index, which may not exist."""
        return KeyIndex(self.spark, f"{self.path}.index")

    def has_inserts(self) -> bool:
        """Return whether anything has been written on top of the seed."""
        return files.exists(self.spark, self.path)

    def read(self, days: Sequence[str] | None = None) -> DataFrame:
        """Read the table. `days` selects the partitions to scan but does not filter the seed."""
        seed_dfs = (
            [self.spark.read.schema(self.schema).parquet(self.seed)]
            if self.seed
            else []
        )
        return union_all([*seed_dfs, self._inserted(days)])

    def since(self, time: int) -> DataFrame:
        """Read the rows created at or after `time`, pruning earlier partitions."""
        days = [
            day
            for day in self._days()
            if day == UNKNOWN_DAY or day_start(day) + DAY > time
        ]
        return self.read(days).filter(col("created_at") >= time)

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read existing rows and future inserts as a stream."""
        files.make_folder(self.spark, self.path)
        paths = filter(None, [self.seed, self.path])
        return union_all(
            stream_parquet(self.spark, p, self.schema, files_per_batch) for p in paths
        )

    def around(self, rows: DataFrame, size: int | None = None) -> DataFrame:
        """Return a superset of the stored rows whose keys appear in `rows`.

        `size` is an optional upper bound on the row count of `rows`. For a small batch, it avoids
        shuffling the stored keys.
        """
        keys = rows.select(self.key)
        if self.index.exists():
            days = self.index.places(keys, size)
        elif (
            self.repeats_keep_time and "created_at" in rows.columns and self._has_rows()
        ):
            days = rows.agg(collect_set(day_label(col("created_at")))).first()[0]
        else:
            return prefilter_by_keys(self.read(), keys, size)
        if not days:
            return empty_table(self.spark, self.schema)
        return prefilter_by_keys(
            self.read(days).filter(within_days(col("created_at"), days)), keys, size
        )

    def insert_absent(self, rows: DataFrame, size: int | None = None) -> None:
        """Insert the rows with new keys. `rows` must have unique keys and at most `size` rows."""
        day = day_label(col("created_at"))
        needs_index = self.by_day and not self.repeats_keep_time
        if needs_index and self.has_inserts() and not self.index.exists():
            self.index.add(self.read(), self.key, day)
        new_rows = rows.join(
            self.around(rows, size).select(self.key), self.key, "left_anti"
        )
        if self.stamp:
            new_rows = new_rows.withColumn(self.stamp, current_timestamp())
        new_rows = new_rows.select(*self.schema.names)
        if self.by_day and self.index.exists():
            with scratch.materialize_temporarily(new_rows) as new_rows:
                # Write the index first: an orphaned entry only costs an extra partition scan.
                self.index.add(new_rows, self.key, day)
                self._append(new_rows)
        else:
            self._append(new_rows)

    def _append(self, rows: DataFrame) -> None:
        if self.by_day:
            rows = rows.withColumn("event_day", day_label(col("created_at")))
            write_with_success_marker(
                rows.hint("rebalance", "event_day"), self.path, partitionBy="event_day"
            )
        else:
            write_with_success_marker(rows, self.path)

    def _days(self) -> list[str]:
        names = files.list_folder(self.spark, self.path)
        return [
            name.removeprefix("event_day=")
            for name in names
            if name.startswith("event_day=")
        ]

    def _inserted(self, days: Sequence[str] | None) -> DataFrame:
        candidate_paths = (
            [self.path]
            if days is None
            else [f"{self.path}/event_day={day}" for day in days]
        )
        paths = [path for path in candidate_paths if files.exists(self.spark, path)]
        if not paths:
            return empty_table(self.spark, self.schema)
        if not self.by_day:
            return self.spark.read.schema(self.schema).parquet(self.path)
        partitioned_schema = StructType(
            [*self.schema, *schemas.columns(event_day=schemas.STRING)]
        )
        rows = (
            self.spark.read.schema(partitioned_schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )
        if days is not None:
            rows = rows.filter(col("event_day").isin(list(days)))
        return rows.drop("event_day")

    def _has_rows(self) -> bool:
        return bool(self.seed) or self.has_inserts()


def create_event_log(
    spark: SparkSession, path: str, schema: StructType, key: str = "id"
) -> InsertOnlyTable:
    """Create a day-partitioned table for copies of stored events, duplicated only by job reruns."""
    return InsertOnlyTable(
        spark, path, schema, key, by_day=True, repeats_keep_time=True
    )


class _Commit(NamedTuple):
    """A numbered folder of rows, visible to readers once Spark marks its write as complete."""

    number: int
    label: str
    path: str


def _commits(spark: SparkSession, path: str) -> list[_Commit]:
    commits = []
    for name in files.finished_folders(spark, path):
        number, label, _ = name.split(".")
        commits.append(_Commit(int(number), label, f"{path}/{name}"))
    return commits


def _next_commit(path: str, previous_commits: Sequence[_Commit], label: str) -> _Commit:
    number = previous_commits[-1].number + 1 if previous_commits else 1
    return _Commit(
        number, label, f"{path}/{number:010d}.{label}.{secrets.token_hex(4)}"
    )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that supports upserts and deletes by key. Keys must not be null.

    An upsert writes only the changed rows, which readers merge with the latest full snapshot.
    Every `CHANGES_BEFORE_COMPACTION` upserts, compaction writes a new snapshot, leaving all earlier
    commits `superseded`. Snapshots are sorted by `sorted_by` for data skipping on that column.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str] = ("id",)
    seed: str | None = None
    sorted_by: str | None = None

    def read(self) -> DataFrame:
        """Read the current state of the table."""
        return self._rows(_commits(self.spark, self.path))

    def upsert(self, rows: DataFrame, removed: Column | None = None) -> DataFrame:
        """Atomically upsert `rows`, which must have unique keys.

        Rows for which `removed` is true are tombstones that delete their key. Returns the rows
        read back from storage, so that callers can reuse them without recomputation.
        """
        commits = _commits(self.spark, self.path)
        change_commit = _next_commit(self.path, commits, "change")
        is_removed = lit(False) if removed is None else removed
        metadata_columns = [
            lit(change_commit.number).cast("bigint").alias("_commit"),
            is_removed.alias("_removed"),
        ]
        write_with_success_marker(
            rows.select(*self.schema.names, *metadata_columns), change_commit.path
        )
        commits.append(change_commit)
        if len(self._layers(commits)[1]) >= CHANGES_BEFORE_COMPACTION:
            snapshot = self._rows(commits)
            snapshot = snapshot.orderBy(self.sorted_by) if self.sorted_by else snapshot
            write_with_success_marker(
                snapshot, _next_commit(self.path, commits, "full").path
            )
        return self.spark.read.schema(self.schema).parquet(change_commit.path)

    def _layers(self, commits: Sequence[_Commit]) -> tuple[str | None, list[str]]:
        snapshot_path, change_paths = self.seed, []
        for commit in commits:
            if commit.label == "full":
                snapshot_path, change_paths = commit.path, []
            else:
                change_paths.append(commit.path)
        return snapshot_path, change_paths

    def _rows(self, commits: Sequence[_Commit]) -> DataFrame:
        snapshot_path, change_paths = self._layers(commits)
        if snapshot_path:
            rows = self.spark.read.schema(self.schema).parquet(snapshot_path)
        else:
            rows = empty_table(self.spark, self.schema)
        if not change_paths:
            return rows
        metadata_fields = schemas.columns(
            _commit=schemas.LONG, _removed=schemas.BOOLEAN
        )
        changes = self.spark.read.schema(
            StructType([*self.schema, *metadata_fields])
        ).parquet(*change_paths)
        latest_changes = (
            last_per_key(changes, self.keys, ["_commit"])
            if len(change_paths) > 1
            else changes
        )
        unchanged_rows = rows.join(
            changes.select(*self.keys), list(self.keys), "left_anti"
        )
        return union_all(
            [unchanged_rows, latest_changes.filter("NOT _removed")]
        ).select(*self.schema.names)


def superseded(spark: SparkSession, path: str) -> list[str]:
    """List a keyed table's commit folders that new reads skip, for retention tooling to delete."""
    commits = _commits(spark, path.rstrip("/"))
    last_snapshot_number = max(
        (commit.number for commit in commits if commit.label == "full"), default=0
    )
    return [commit.path for commit in commits if commit.number < last_snapshot_number]


@dataclass(frozen=True)
class Summary:
    """A summary of all history before a cutoff time. Each write supersedes the previous one."""

    spark: SparkSession
    path: str
    schema: StructType

    def read(self) -> tuple[int | None, DataFrame]:
        """Return the cutoff time and rows, or None and an empty DataFrame if no summary exists."""
        commits = _commits(self.spark, self.path)
        if not commits or commits[-1].label == "none":
            return None, empty_table(self.spark, self.schema)
        return int(commits[-1].label), self.spark.read.schema(self.schema).parquet(
            commits[-1].path
        )

    def write(self, rows: DataFrame, cutoff: int | None) -> None:
        """Replace the summary."""
        label = "none" if cutoff is None else str(cutoff)
        commit = _next_commit(self.path, _commits(self.spark, self.path), label)
        write_with_success_marker(rows.select(*self.schema.names), commit.path)

    def discard_if_after(self, time: int) -> None:
        """Invalidate the summary if it covers `time`. Call before changing history from then on."""
        cutoff, rows = self.read()
        if cutoff is not None and time < cutoff:
            self.write(rows.limit(0), None)


def _merge_range(
    ranges: list[tuple[int, int]], first: int, last: int
) -> list[tuple[int, int]]:
    """Merge a range into the sorted, disjoint `ranges` in place and return those it overlapped."""
    start = bisect_left(ranges, first, key=lambda bounds: bounds[1])
    stop = bisect_right(ranges, last, key=lambda bounds: bounds[0])
    overlaps = ranges[start:stop]
    ranges[start:stop] = [
        (
            (min(first, overlaps[0][0]), max(last, overlaps[-1][1]))
            if overlaps
            else (first, last)
        )
    ]
    return overlaps


@dataclass(frozen=True)
class SnapshotHistory:
    """A mart's snapshots by `build_time`, where each write atomically replaces a range of builds.

    The range is encoded in the folder name, so an empty build still counts as published and still
    replaces an earlier result, and readers scan only the folders they need. Single-day commits are
    partitioned by day, so a scheduled build does not list the commits of other days.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def replace(self, rows: DataFrame, first: int, last: int) -> None:
        """Overwrite the builds from `first` to `last`, inclusive, with `rows`."""
        folder = (
            f"{self.path}/days/{first // DAY}"
            if first // DAY == last // DAY
            else self.path
        )
        commit = _next_commit(folder, self._commits(first, last), f"{first}_{last}")
        write_with_success_marker(rows.select(*self.schema.names), commit.path)

    def days(self) -> list[int]:
        """Return the start time of each day partition, in ascending order."""
        epoch_days = files.list_folder(self.spark, f"{self.path}/days")
        return sorted(int(epoch_day) * DAY for epoch_day in epoch_days)

    def _commits(self, since: float, until: float) -> list[_Commit]:
        days = (day // DAY for day in self.days() if since - DAY < day <= until)
        folders = [self.path, *(f"{self.path}/days/{day}" for day in days)]
        return sorted(
            commit for folder in folders for commit in _commits(self.spark, folder)
        )

    def published(
        self, since: float = -math.inf, until: float = math.inf
    ) -> dict[str, tuple[int, int]]:
        """Map the path of each commit that overlaps a period to its first and last build time.

        Commits that overlap each other are ordered oldest first.
        """
        ranges = {}
        for commit in self._commits(since, until):
            first, last = map(int, commit.label.split("_"))
            if first <= until and last >= since:
                ranges[commit.path] = (first, last)
        return ranges

    def last_build(self) -> int | None:
        """Return the latest published build time, if any."""
        for since in (*reversed(self.days()), -math.inf):
            if ranges := self.published(since):
                return max(last for _, last in ranges.values())
        return None

    def has_build(self, time: Column, step: int, since: float = -math.inf) -> Column:
        """Return a predicate that is true where `time` is a published build time.

        Builds are `step` seconds apart. The predicate is only valid for timestamps from `since` on.
        """
        merged_ranges: list[list[int]] = []
        for first, last in sorted(self.published(since).values()):
            if (
                merged_ranges
                and first <= merged_ranges[-1][1] + step
                and (first - merged_ranges[-1][0]) % step == 0
            ):
                merged_ranges[-1][1] = max(merged_ranges[-1][1], last)
            else:
                merged_ranges.append([first, last])

        def contains_build(bounds: Column) -> Column:
            offset = unix_micros(time) - bounds[0] * MICROS_PER_SECOND
            return offset.between(0, (bounds[1] - bounds[0]) * MICROS_PER_SECOND) & (
                offset % (step * MICROS_PER_SECOND) == 0
            )

        if not merged_ranges:
            return lit(False)
        return exists(lit(merged_ranges).cast("array<array<bigint>>"), contains_build)

    def read(self, build_time: int | None = None) -> DataFrame:
        """Read the current rows of one build, or of all builds if `build_time` is None."""
        return (
            self.between()
            if build_time is None
            else self.between(build_time, build_time)
        )

    def between(self, since: float = -math.inf, until: float = math.inf) -> DataFrame:
        """Read the current rows of the builds from `since` to `until`, inclusive."""
        intact_paths = []
        partial_dfs = []
        newer_ranges = []
        for path, (first, last) in reversed(self.published(since, until).items()):
            overwritten_ranges = _merge_range(newer_ranges, first, last)
            if not overwritten_ranges:
                intact_paths.append(path)
            elif not any(
                low <= first and last <= high for low, high in overwritten_ranges
            ):
                rows = self.spark.read.schema(self.schema).parquet(path)
                for low, high in overwritten_ranges:
                    rows = rows.filter(
                        ~col("build_time").between(
                            timestamp_literal(low), timestamp_literal(high)
                        )
                    )
                partial_dfs.append(rows)
        if not intact_paths:
            return empty_table(self.spark, self.schema)
        rows = union_all(
            [self.spark.read.schema(self.schema).parquet(*intact_paths), *partial_dfs]
        )
        if math.isfinite(since):
            rows = rows.filter(col("build_time") >= timestamp_literal(since))
        return (
            rows.filter(col("build_time") <= timestamp_literal(until))
            if math.isfinite(until)
            else rows
        )
