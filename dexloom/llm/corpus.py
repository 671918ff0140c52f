"""Helpers to read documents, build row keys, and pass a caller's columns through a query plan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lit,
    min_by,
    sequence,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)

from dexloom.sources.parquet import table_path
from dexloom.sources.scratch import materialize_with_metrics

ROW_KEY_TYPE = "struct<doc_id: bigint, version: bigint>"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table from `data_dir`."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `labels` table: 0/1 `quality` and `toxic` labels for a subset of `doc_id`s."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def row_key() -> Column:
    """Build an (id, text hash) key that identifies a document even if its id is null or duplicated.

    Keys sort by id and are null-safe in joins. Only duplicate rows share a key.
    """
    doc_id = col("doc_id").cast("bigint")
    return struct(doc_id.alias("doc_id"), xxhash64(text_or_empty()).alias("version"))


def wrap_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions, and add `columns`."""
    aliased = (column.alias(name) for name, column in columns.items())
    return df.select(struct("*").alias("row"), *aliased)


def unwrap_rows(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Undo `wrap_rows` and append `extra_cols`, which replace input columns of the same name."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(*(col("row")[name].alias(name) for name in names), *extra_cols)


def expand_decisions(decisions: DataFrame) -> DataFrame:
    """Explode each decision into `copies` rows, of which only the first can be `kept`."""
    exploded = decisions.withColumn("copy", explode(sequence(lit(1), "copies")))
    return exploded.withColumn("kept", expr("kept AND copy = 1")).drop("copy", "copies")


def filter_by_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter documents by their decisions (`key`, `copies`, `kept`) and deduplicate by row key."""
    affected, metrics = materialize_with_metrics(
        decisions.filter("NOT kept OR copies > 1").select("key", "kept"),
        repeats=count_if("kept"),
    )
    keyed_docs = wrap_rows(docs, key=row_key())
    retained_docs = keyed_docs.join(affected, "key", "left_anti")
    if metrics["repeats"]:
        duplicates = keyed_docs.join(affected.filter("kept"), "key", "left_semi")
        deduped = duplicates.groupBy("key").agg(
            min_by("row", to_json("row")).alias("row")
        )
        retained_docs = retained_docs.unionByName(deduped)
    return unwrap_rows(retained_docs)


def long_array(values: Sequence[int]) -> Column:
    """Build an `array<bigint>` literal with a single `F.expr` call, regardless of its length."""
    return expr(f"array({', '.join(f'{value}L' for value in values)})").cast(
        "array<bigint>"
    )


def range_index(key: Column, split_points: Sequence[int]) -> Column:
    """Count the ascending `split_points` that are <= `key` by binary search; 0 for a null key."""
    bounds = long_array(split_points)
    steps = long_array(
        [1 << power for power in reversed(range(len(split_points).bit_length()))]
    )

    def advance(state: Column, step: Column) -> Column:
        next_idx = (state["passed"] + step).cast("int")
        can_advance = try_element_at(bounds, next_idx) <= state["key"]
        return when(can_advance, state.withField("passed", next_idx)).otherwise(state)

    initial_state = struct(key.alias("key"), lit(0).alias("passed"))
    return aggregate(steps, initial_state, advance)["passed"]
