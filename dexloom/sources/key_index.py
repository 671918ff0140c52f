"""A secondary index that maps keys to their locations in a large table."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, xxhash64

from dexloom.operators.frames import prefilter_by_keys
from dexloom.sources import files
from dexloom.sources.parquet import write_with_success_marker
from dexloom.sources.schemas import LONG, STRING, columns

INDEX_SCHEMA = columns(hash=LONG, place=STRING)


@dataclass(frozen=True)
class KeyIndex:
    """An index from key hash to location (the `place` column), such as a day partition or a file.

    False positives are allowed, but false negatives are not. Supports one writer at a time.
    """

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        """Return whether at least one write has completed."""
        return files.exists(self.spark, f"{self.path}/_SUCCESS")

    def add(
        self, df: DataFrame, key_col: str, location: Column, whole_places: bool = False
    ) -> None:
        """Index rows. With `whole_places`, an interrupted write leaves no location partially indexed."""
        entries = df.select(xxhash64(key_col), location).toDF(*INDEX_SCHEMA.names)
        repartitioned_df = (
            entries.repartition("place") if whole_places else entries.hint("rebalance")
        )
        write_with_success_marker(repartitioned_df, self.path)

    def read(self) -> DataFrame:
        """Read all index entries."""
        return self.spark.read.schema(INDEX_SCHEMA).parquet(self.path)

    def places(self, keys: DataFrame, max_keys: int | None) -> list[str]:
        """Return locations that may contain any of `keys`. `max_keys` is an upper bound on their count."""
        hashes = keys.select(xxhash64(*keys.columns).alias("hash"))
        entries = prefilter_by_keys(
            self.read(), hashes, keys.count() if max_keys is None else max_keys
        )
        return (
            entries.join(hashes, "hash", "left_semi")
            .agg(collect_set("place"))
            .first()[0]
        )
