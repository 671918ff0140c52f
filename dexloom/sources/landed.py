"""Key lookups over files that external producers continuously land."""

from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, concat_ws, unix_millis

from dexloom.operators.frames import prefilter_by_keys
from dexloom.sources import files
from dexloom.sources.parquet import empty_table
from dexloom.sources.store import InsertOnlyTable


class LandedTable(InsertOnlyTable):
    """A table with growing seed data, indexed by file. Rewritten files are treated as new."""

    def around(self, df: DataFrame, max_keys: int | None = None) -> DataFrame:
        """Return candidate rows from files that may contain a key of `df` or are not yet indexed."""
        keys = df.select(self.key)
        if not self.index.exists():
            return prefilter_by_keys(self.read(), keys, max_keys)
        paths = self._paths([*self._new_places(), *self.index.places(keys, max_keys)])
        candidates = (
            self._files(paths) if paths else empty_table(self.spark, self.schema)
        )
        return prefilter_by_keys(candidates, keys, max_keys)

    def index_new_files(self) -> None:
        """Index the files that have landed since the last call. Only one job may write the index."""
        paths = (
            self._paths(self._new_places()) if self.index.exists() else self._folders()
        )
        if paths:
            self.index.add(
                self._files(paths), self.key, _get_file_version_id(), whole_places=True
            )

    def _folders(self) -> list[str]:
        table_dir = self.path if files.exists(self.spark, self.path) else None
        return [directory for directory in (self.seed, table_dir) if directory]

    def _files(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _new_places(self) -> list[str]:
        listing = self.spark.read.load(
            self._folders(), "binaryFile", recursiveFileLookup=True
        )
        indexed = self.index.read().select("place").distinct()
        unindexed = listing.select(_get_file_version_id().alias("place")).join(
            indexed, "place", "left_anti"
        )
        return unindexed.agg(collect_set("place")).first()[0]

    def _paths(self, version_ids: Iterable[str]) -> list[str]:
        paths = {unquote(version_id.partition(" ")[2]) for version_id in version_ids}
        return sorted(path for path in paths if files.exists(self.spark, path))


def _get_file_version_id() -> Column:
    modified_millis = unix_millis("_metadata.file_modification_time")
    return concat_ws(" ", modified_millis, "_metadata.file_path")
