"""Run each operator with default settings on the full `documents` table of a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, desc, lit, octet_length, sha2

from dexloom.llm import mixing, packing, quality, toxicity
from dexloom.llm.corpus import (
    expand_decisions,
    read_documents,
    read_labels,
    row_key,
    text_or_empty,
)
from dexloom.llm.exact_dedup import find_exact_duplicates
from dexloom.llm.near_dedup import find_near_duplicates
from dexloom.llm.passages import find_duplicate_passages
from dexloom.llm.sharding import with_shards
from dexloom.llm.token_counts import with_token_counts
from dexloom.llm.tokenizing import resolve_tokenizer_path
from dexloom.sources.scratch import materialize

SEQUENCE_TOKENS = 2048
PACKING_TOKENIZER, END_ID = "byte_bpe_50k.json", 0
COUNTING_TOKENIZER = "word_bpe_49k.json"
GOOD_QUALITY = 0.7
SOURCE_WEIGHT_PATTERN = (5, 2, 1)
NUM_SHARDS = 8
# Number of languages that get their own abuse category.
NUM_ABUSE_LANGUAGES = 6


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of 50 or more words that exactly or nearly duplicate an earlier document's."""
    return find_duplicate_passages(read_documents(spark, data_dir)).selectExpr(
        "key.doc_id",
        "source.doc_id AS source_doc_id",
        "start AS start_word",
        "end AS end_word",
        "source_start AS source_start_word",
        "source_end AS source_end_word",
        "edits",
        "identity",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum."""
    pieces = build_training_pieces(read_documents(spark, data_dir))
    return packing.pack(pieces.drop("ids"), SEQUENCE_TOKENS)


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces that fit a training sequence, and add `ids_crc32`."""
    pieces = packing.tokenize_into_pieces(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), SEQUENCE_TOKENS, END_ID
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out a quarter of the labels from training."""
    docs = read_documents(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    network = quality.fit_quality(docs, read_labels(spark, data_dir).filter(~held_out))
    predicted = (col("score") >= GOOD_QUALITY).cast("int")
    return quality.with_quality(docs, network).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component.

    Documents are connected when their fingerprints are within a Hamming distance of four.
    """
    return expand_decisions(
        find_near_duplicates(read_documents(spark, data_dir))
    ).selectExpr(
        "key.doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) fingerprint",
        "component_id",
        "kept",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overall and per-category toxicity probabilities and rejection flag."""
    chain = fit_toxicity_chain(spark, data_dir)
    scored = toxicity.with_toxicity(read_documents(spark, data_dir), chain)
    return scored.select("doc_id", "score", "rejected", "categories")


def fit_toxicity_chain(spark: SparkSession, data_dir: str) -> toxicity.ClassifierChain:
    """Fit a classifier chain with one abuse category per common language, followed by `toxic`.

    The labels only indicate whether a document is toxic. Abusive vocabulary is language-specific,
    so a toxic document's category is derived from its language. Scoring uses only the text.
    """
    docs = read_documents(spark, data_dir)
    toxic_flags = read_labels(spark, data_dir).selectExpr(
        "doc_id", "int(toxic) > 0 AS toxic"
    )
    toxic_flags = toxic_flags.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labels = materialize(toxic_flags.join(docs.select("doc_id", "lang"), "doc_id"))
    lang_counts = labels.filter("toxic AND lang IS NOT NULL").groupBy("lang").count()
    categories = {
        f"abuse_{lang}": col("toxic") & col("lang").eqNullSafe(lang)
        for lang, _ in lang_counts.sort(desc("count"), "lang").take(NUM_ABUSE_LANGUAGES)
    }
    return toxicity.fit_chain(docs, labels, categories | {"toxic": col("toxic")})


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the size and retained id of its exact-duplicate group."""
    docs = read_documents(spark, data_dir)
    digests = docs.select(
        row_key().alias("key"), sha2(text_or_empty(), 256).alias("text_sha256")
    )
    return expand_decisions(
        find_exact_duplicates(docs).join(digests.distinct(), "key")
    ).select("key.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document, with source weights cycling 5, 2, 1."""
    docs = mixing.with_sampling_features(read_documents(spark, data_dir))
    features = materialize(
        docs.select("doc_id", "source", "size", "quality", "identity")
    )
    return mixing.mix(
        features, mixing.assign_cyclic_weights(features, SOURCE_WEIGHT_PATTERN)
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the sequence length."""
    counted = with_token_counts(
        read_documents(spark, data_dir), resolve_tokenizer_path(COUNTING_TOKENIZER)
    )
    return counted.select(
        "doc_id",
        octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit"),
    )


def shard_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across eight shards of roughly equal byte size."""
    return with_shards(
        read_documents(spark, data_dir).select("doc_id", "text"), NUM_SHARDS
    ).select(
        "doc_id",
        "size",
        crc32(text_or_empty()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
