"""All tables written by the indexing and mart jobs, under one root folder."""

import math
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, xxhash64

from dexloom.config import MARKET, Market
from dexloom.functions.clock import timestamp_literal
from dexloom.operators.frames import union_all
from dexloom.session import apply_required_settings
from dexloom.sources import files, schemas, scratch
from dexloom.sources.landed import LandedTable
from dexloom.sources.parquet import table_path
from dexloom.sources.store import InsertOnlyTable, KeyedTable, SnapshotHistory, Summary

ORIGINS = "origins"

StoredTable = InsertOnlyTable | KeyedTable | SnapshotHistory


class Warehouse:
    """The stored tables of one deployment.

    Args:
        root: The output folder.
        seed_dir: A data folder of previously indexed data that seeds the tables.
        lookup_dir: A data folder where external processes land remote service responses.
        repeats_keep_time: Whether duplicate messages are guaranteed to have the same `created_at`.
            If so, a batch is deduplicated against its own day partitions, with no global id index.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        seed_dir: str | None = None,
        lookup_dir: str | None = None,
        repeats_keep_time: bool = False,
    ) -> None:
        apply_required_settings(spark)
        self.spark = spark
        self.root = root
        self.seed_dir = seed_dir

        def make_seeded_table(
            name: str,
            data_dir: str | None,
            table_cls: type = InsertOnlyTable,
            **options,
        ):
            seed = data_dir and table_path(data_dir, name)
            return table_cls(
                spark,
                f"{root}/{name}",
                schemas.INPUT_TABLES[name],
                seed=seed,
                **options,
            )

        self.payloads = make_seeded_table("decoded_payloads", lookup_dir, LandedTable)
        self.token_answers = make_seeded_table(
            "token_lookup", lookup_dir, key="call_id"
        )
        self.pool_answers = make_seeded_table("pool_lookup", lookup_dir, key="call_id")

        fact_options = {
            "stamp": "inserted_at",
            "by_day": True,
            "repeats_keep_time": repeats_keep_time,
        }
        self.messages = make_seeded_table("chain_messages", seed_dir, **fact_options)
        self.events = InsertOnlyTable(
            spark, f"{root}/chain_events", schemas.EVENTS, **fact_options
        )
        self.swaps = make_seeded_table("exchange_event", seed_dir, **fact_options)
        self.syncs = make_seeded_table("sync_event", seed_dir, **fact_options)
        self.tokens = make_seeded_table("tokens_info", seed_dir, stamp="updated_at")
        pairs_seed = seed_dir and table_path(seed_dir, "dex_pair")
        self.pairs = KeyedTable(
            spark, f"{root}/dex_pair", schemas.TRACKED_PAIRS, seed=pairs_seed
        )

        self.pending = KeyedTable(spark, f"{root}/pending_requests", schemas.REQUESTS)
        self.feed_rejects = InsertOnlyTable(
            spark, f"{root}/feed_rejects", schemas.FEED_REJECTS, key="seq"
        )
        self.payload_rejects = InsertOnlyTable(
            spark, f"{root}/payload_rejects", schemas.PAYLOAD_REJECTS
        )

        self.ratings = SnapshotHistory(spark, f"{root}/rating_history", schemas.RATINGS)
        self.value_locked = SnapshotHistory(
            spark, f"{root}/tvl_history", schemas.VALUE_LOCKED
        )
        # Incremental state, so that the next refresh does not rescan all prices and syncs.
        self.closing_prices = Summary(
            spark, f"{root}/closing_prices", schemas.WIDE_PRICES
        )
        self.balances = KeyedTable(
            spark, f"{root}/pool_balances", schemas.POOL_BALANCES
        )
        self.token_versions = KeyedTable(
            spark,
            f"{root}/token_versions",
            schemas.TOKEN_VERSIONS,
            ("address", "version_no"),
        )

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        root: str,
        seed_dir: str | None = None,
        lookup_dir: str | None = None,
        repeats_keep_time: bool = False,
    ) -> Self:
        """Open or create the warehouse at `root`. Creation persists `seed_dir` and `lookup_dir`.

        Different folders are rejected on later runs, since another seed would cause duplicate rows.
        """
        source_dirs = {"seed_dir": seed_dir, "lookup_dir": lookup_dir}
        qualified_dirs = {
            name: files.qualify_path(spark, path)
            for name, path in source_dirs.items()
            if path
        }
        if not files.exists(spark, f"{root}/{ORIGINS}"):
            files.save_json(spark, qualified_dirs, f"{root}/{ORIGINS}")
        origins = files.load_json(spark, f"{root}/{ORIGINS}")
        for name, path in qualified_dirs.items():
            if path != origins.get(name):
                raise ValueError(
                    f"{root} has the {name} {origins.get(name)}, not {path}."
                )
        return cls(spark, root, **origins, repeats_keep_time=repeats_keep_time)

    @classmethod
    def find(cls, spark: SparkSession, root: str) -> Self | None:
        """Return the warehouse created by `open` at `root`, or None if it does not exist."""
        if not files.exists(spark, f"{root}/{ORIGINS}"):
            return None
        return cls(spark, root, **files.load_json(spark, f"{root}/{ORIGINS}"))

    @classmethod
    def trial(cls, spark: SparkSession, data_dir: str) -> Self:
        """Create a warehouse in scratch space, seeded from a data folder without modifying it."""
        if files.exists(spark, f"{data_dir}/{ORIGINS}"):
            raise ValueError(
                f"{data_dir} is a warehouse: run the job itself on it, not a trial."
            )
        return cls(
            spark, scratch.new_folder(spark), seed_dir=data_dir, lookup_dir=data_dir
        )

    @property
    def tables(self) -> dict[str, StoredTable]:
        """The stored tables, keyed by folder name."""
        stored_tables = (
            value for value in vars(self).values() if isinstance(value, StoredTable)
        )
        return {table.path.rpartition("/")[2]: table for table in stored_tables}

    def table(self, name: str) -> StoredTable:
        """Look up a stored table by name."""
        if name not in self.tables:
            raise ValueError(
                f"A warehouse keeps no table {name}; read it from a data folder."
            )
        return self.tables[name]

    def read(self, name: str) -> DataFrame:
        """Read a table's current rows, with the schema it would have in a data folder.

        The read fails if a price overflows the column's type; use `prices` to read all values.
        """
        if name == "price_history":
            return self._price_rows(col("price").cast(schemas.PRICE), MARKET, -math.inf)
        table = self.table(name)
        return table.read().select(*schemas.INPUT_TABLES.get(name, table.schema).names)

    def prices(self, market: Market = MARKET, since: float = -math.inf) -> DataFrame:
        """Return the published prices as (id, build_time, address, price).

        Prices are doubles rounded to 20 decimal places. A rating snapshot, even an empty one,
        overrides the seed prices with exactly the same build time.
        """
        rounded_price = col("price").try_cast(schemas.PRICE).cast("double")
        return self._price_rows(
            coalesce(rounded_price, col("price").cast("double")), market, since
        )

    def current_prices(self, market: Market = MARKET) -> DataFrame:
        """Return a subset of `prices`, without `id`, that includes each token's latest prices."""
        cutoff, closing_prices = self.closing_prices.read()
        since = -math.inf if cutoff is None else cutoff
        return self.prices(market, since).drop("id").unionByName(closing_prices)

    def _price_rows(self, price: Column, market: Market, since: float) -> DataFrame:
        rating_prices = self.ratings.between(since).withColumn(
            "id", xxhash64("build_time", "address")
        )
        price_dfs = [rating_prices]
        if self.seed_dir:
            path = table_path(self.seed_dir, "price_history")
            build_time = col("build_time")
            seed_prices = self.spark.read.schema(schemas.PRICES).parquet(path)
            if math.isfinite(since):
                seed_prices = seed_prices.filter(build_time >= timestamp_literal(since))
            is_replaced = self.ratings.has_build(
                build_time, market.build_seconds, since
            )
            price_dfs.append(seed_prices.filter(~is_replaced))
        columns = ("id", "build_time", "address", price.alias("price"))
        return union_all(df.select(*columns) for df in price_dfs)
