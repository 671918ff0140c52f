"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the data directory. Its result is
materialized as Parquet, so losing an executor requires recomputing at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from dexloom.llm import exact_dedup, mixing, near_dedup, packing, queries, toxicity
from dexloom.llm.corpus import read_documents
from dexloom.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain fitted on the labels in `sf_dir`.

    Null and empty texts are kept. If there are no toxic labels, all documents are kept.
    """
    return toxicity.drop_toxic(docs, queries.fit_toxicity_chain(spark, sf_dir))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the largest id. Null text is treated as the empty string."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of SimHash near-duplicates.

    All texts without words fall into a single cluster.
    """
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times, with source weights cycling through 5, 2 and 1.

    A null source is assigned its weight last. Copies of a document keep the original id.
    """
    return mixing.build_mixed_corpus(
        docs, mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHT_PATTERN)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's pieces of token `ids` with positions for `packing.assemble_sequences`.

    Each copy of a document gets its own positions. A null text yields only the end token.
    """
    return packing.pack(queries.build_training_pieces(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` in `sf_dir` and return the packed pieces."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
