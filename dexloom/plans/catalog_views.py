"""Publish the four views over stored tables as permanent views shared across catalog sessions.

The views are defined in SQL because the catalog stores them as SQL text. Tables are referenced by
path globs that are expanded on every query, so readers see new batches without a refresh.
"""

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from dexloom.config import MARKET, Market
from dexloom.functions.clock import VALID_EPOCH_RANGE
from dexloom.operators.frames import union_all
from dexloom.plans.ingest import ingest
from dexloom.sources import files, schemas, scratch
from dexloom.sources.parquet import empty_table, table_path
from dexloom.sources.tables import Tables
from dexloom.sources.warehouse import Warehouse

# Keep each pair's row from the highest-numbered directory. The seed directory is unnumbered.
PAIRS = """
    SELECT id, pair.* FROM (
        SELECT id, max_by(struct(token0, token1, sync_id), number) AS pair FROM {rows} GROUP BY id)
"""
# For each build, use the highest-numbered write whose range covers it, even if that write is empty.
PRICES_SQL = """
    WITH builds AS (
        SELECT timestamp_seconds(build) AS build_time, max({number}) AS number
        FROM binaryFile.`{folders}`
        LATERAL VIEW explode(sequence({first}, {last}, {step})) AS build GROUP BY build)
    SELECT build_time, address, coalesce(double(try_cast(price AS decimal(38, 20))), price) AS price
    FROM {rows} AS published LEFT JOIN builds USING (build_time)
    WHERE published.number = coalesce(builds.number, 0)
"""
VIEWS = {
    "token_info": "SELECT * EXCEPT (number) FROM {tokens}",
    "dex_swaps": """
        SELECT swap.id, {event_time} AS swap_time, sender,
            src_token, src.symbol AS src_token_symbol, src_amount, src.decimals AS src_decimals,
            dst_token, dst.symbol AS dst_token_symbol, dst_amount, dst.decimals AS dst_decimals
        FROM (SELECT *, created_at AS seconds FROM {swaps}) AS swap
        JOIN {database}.token_info AS src ON src.id = src_token
        JOIN {database}.token_info AS dst ON dst.id = dst_token
    """,
    "dex_reserves": """
        SELECT pair.id, {event_time} AS update_time, reserve0, reserve1,
            known0.decimals AS token0_decimals, known1.decimals AS token1_decimals,
            known0.symbol AS token0_symbol, known1.symbol AS token1_symbol, token0, token1
        FROM ({pairs}) AS pair
        JOIN (SELECT *, created_at AS seconds FROM {syncs}) AS report ON report.id = sync_id
        JOIN {database}.token_info AS known0 ON known0.id = token0
        JOIN {database}.token_info AS known1 ON known1.id = token1
    """,
    "tvl_current": """
        WITH last_known AS (
            SELECT address AS token, max_by(price, struct(build_time, -price)) AS low,
                max_by(price, struct(build_time, price)) AS high
            FROM ({prices}) GROUP BY address
        ), sides AS (
            SELECT id, {native} IN (token0, token1) AS in_native_pool,
                greatest(
                    if(token0 = {native}, try_divide(reserve0, pow(10, token0_decimals)), NULL),
                    if(token1 = {native}, try_divide(reserve1, pow(10, token1_decimals)), NULL)
                ) AS native_reserve,
                stack(2, token0, reserve0, token0_decimals, token1, reserve1, token1_decimals)
                    AS (token, reserve, decimals)
            FROM {database}.dex_reserves
        )
        SELECT id, token, max(if(in_native_pool, native_reserve, rint(
            try_divide(greatest(reserve * low, reserve * high), pow(10, decimals))))) AS tvl_native
        FROM sides LEFT JOIN last_known USING (token) GROUP BY id, token
    """,
}


def publish_views(warehouse: Warehouse, database: str, market: Market = MARKET) -> None:
    """Create or replace the views in a database of the session's catalog."""
    spark = warehouse.spark
    ratings_glob = _folders(warehouse, "rating_history", "/*.*.*", "/days/*/*")
    price_columns = ["build_time", "address", "double(price) AS price"]
    sql_fragments = {
        "database": f"`{database}`",
        "native": "'{}'".format(market.native_token.replace("'", r"\'")),
        "event_time": "timestamp_seconds(if(seconds BETWEEN {} AND {}, seconds, NULL))".format(
            *VALID_EPOCH_RANGE
        ),
        "tokens": _build_table_sql(warehouse, "tokens_info", ""),
        "swaps": _build_table_sql(warehouse, "exchange_event", "/event_day=*"),
        "syncs": _build_table_sql(warehouse, "sync_event", "/event_day=*"),
        "pairs": PAIRS.format(rows=_build_table_sql(warehouse, "dex_pair", "/*.*.*")),
        "prices": PRICES_SQL.format(
            rows=_rows(warehouse, "price_history", ratings_glob, price_columns),
            folders=ratings_glob,
            number=_extract_partition_value_sql("([0-9]+)[.][^/]*"),
            first=_extract_partition_value_sql("[0-9]+[.](-?[0-9]+)_[^/]*"),
            last=_extract_partition_value_sql("[^/]*_(-?[0-9]+)[.][^/]*"),
            step=market.build_seconds,
        ),
    }
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{_get_root_uri(warehouse)}/views'"
    )
    for name, template in VIEWS.items():
        spark.sql(
            f"CREATE OR REPLACE VIEW `{database}`.{name} AS {template.format(**sql_fragments)}"
        )


def _get_root_uri(warehouse: Warehouse) -> str:
    return files.qualify_path(warehouse.spark, warehouse.root)


def _folders(warehouse: Warehouse, name: str, *patterns: str) -> str:
    """Return a glob for a table's directories, writing an empty placeholder so it always matches."""
    empty_df = empty_table(warehouse.spark, warehouse.table(name).schema)
    empty_df.write.parquet(f"{warehouse.root}/views/{name}", mode="ignore")
    return f"{_get_root_uri(warehouse)}/{{views/{name},{','.join(name + pattern for pattern in patterns)}}}"


def _extract_partition_value_sql(pattern: str) -> str:
    return (
        f"try_cast(regexp_extract(_metadata.file_path, '/{pattern}/[^/]*$') AS bigint)"
    )


def _build_table_sql(warehouse: Warehouse, name: str, pattern: str) -> str:
    columns = schemas.INPUT_TABLES[name].names
    return _rows(warehouse, name, _folders(warehouse, name, pattern), columns)


def _rows(warehouse: Warehouse, name: str, folders: str, columns: list[str]) -> str:
    """Build SQL that selects stored rows with their directory `number` and any seed rows with 0."""
    column_list = ", ".join(columns)
    number_sql = _extract_partition_value_sql("([0-9]+)[.][^/]*")
    stored_sql = (
        f"SELECT {column_list}, {number_sql} AS number FROM parquet.`{folders}`"
    )
    if not warehouse.seed_dir:
        return f"({stored_sql})"
    seed_path = files.qualify_path(
        warehouse.spark, table_path(warehouse.seed_dir, name)
    )
    return (
        f"({stored_sql} UNION ALL SELECT {column_list}, 0 FROM parquet.`{seed_path}`)"
    )


def lasting_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the permanent views by id before and after ingestion, reading from another session."""
    warehouse = Warehouse.trial(spark, data_dir)
    database = f"trial_{uuid.uuid4().hex}"
    publish_views(Warehouse(spark.newSession(), warehouse.root, data_dir), database)

    def snapshot_views(count_column: str) -> DataFrame:
        columns = ("id", "to_json(struct(*)) AS content", f"1L AS {count_column}")
        views = {name: spark.table(f"{database}.{name}") for name in VIEWS}
        view_dfs = [
            views[name].selectExpr(f"'{name}' AS view_name", *columns) for name in VIEWS
        ]
        # Persist the reserves (one row per pool) so `tvl_current` does not join all syncs again.
        reserves = views["dex_reserves"].persist(StorageLevel.DISK_ONLY)
        try:
            return scratch.materialize(union_all(view_dfs))
        finally:
            reserves.unpersist()

    before_df = snapshot_views("rows_before")
    ingest(warehouse, Tables(spark, data_dir).feed)
    counts = [F.sum(name).alias(name) for name in ("rows_before", "rows_after")]
    return (
        union_all([before_df, snapshot_views("rows_after")])
        .fillna(0)
        .groupBy("view_name", "id", "content")
        .agg(*counts)
        .groupBy("view_name", "id")
        .agg(*counts, expr("any(rows_before <> rows_after) AS changed"))
    )
