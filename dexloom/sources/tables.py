"""Read access to the tables, for views, reports and monitors."""

from pyspark.sql import DataFrame, SparkSession

from dexloom.config import Market
from dexloom.functions.clock import day_labels
from dexloom.operators.trades import filter_to_window
from dexloom.session import apply_required_settings
from dexloom.sources import files
from dexloom.sources.landed import LandedTable
from dexloom.sources.parquet import stream_parquet, table_path
from dexloom.sources.schemas import INPUT_TABLES
from dexloom.sources.store import InsertOnlyTable
from dexloom.sources.warehouse import Warehouse


def _table_property(name: str) -> property:
    return property(lambda tables: tables.read(name), doc=f"The rows of `{name}`.")


class Tables:
    """Reads the tables at a location on demand, using their declared schemas.

    The location is either a *data folder*, with one `<table>.parquet` file or folder per table, or
    the root of a warehouse created by `Warehouse.open`.
    """

    feed = _table_property("message_feed")
    payloads = _table_property("decoded_payloads")
    token_answers = _table_property("token_lookup")
    pool_answers = _table_property("pool_lookup")
    replies = _table_property("service_replies")
    messages = _table_property("chain_messages")
    swaps = _table_property("exchange_event")
    syncs = _table_property("sync_event")
    tokens = _table_property("tokens_info")
    pairs = _table_property("dex_pair")

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        apply_required_settings(spark)
        self.spark = spark
        self.data_dir = data_dir
        self._warehouse = Warehouse.find(spark, data_dir)

    @property
    def prices(self) -> DataFrame:
        """The published prices. For a warehouse, these are the exact double values its jobs use."""
        return (
            self._warehouse.prices() if self._warehouse else self.read("price_history")
        )

    def names(self) -> list[str]:
        """List the names of the available tables."""
        if self._warehouse:
            return [*self._warehouse.tables, "price_history"]
        paths = {name: table_path(self.data_dir, name) for name in INPUT_TABLES}
        return [name for name, path in paths.items() if files.exists(self.spark, path)]

    def read(self, name: str) -> DataFrame:
        """Read the current state of a table."""
        if self._warehouse:
            return self._warehouse.read(name)
        return self.spark.read.schema(INPUT_TABLES[name]).parquet(
            table_path(self.data_dir, name)
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table's existing rows and future inserts as a stream."""
        if self._warehouse:
            return self._warehouse.table(name).stream(files_per_batch)
        path = table_path(self.data_dir, name)
        return stream_parquet(self.spark, path, INPUT_TABLES[name], files_per_batch)

    def searchable(self, name: str, index_dir: str) -> InsertOnlyTable:
        """Return a fact table for lookups by id. Data folder tables are indexed in `index_dir`."""
        if self._warehouse:
            return self._warehouse.table(name)
        path = table_path(self.data_dir, name)
        table = LandedTable(
            self.spark, f"{index_dir}/{name}", INPUT_TABLES[name], seed=path
        )
        table.index_new_files()
        return table

    def window(self, build_time: int, market: Market) -> DataFrame:
        """Read the swaps in a build's lookback window, with partition pruning in a warehouse."""
        days = day_labels(build_time - market.window_seconds + 1, build_time)
        swaps = self._warehouse.swaps.read(days) if self._warehouse else self.swaps
        return filter_to_window(swaps, build_time, market)
