"""Exact text deduplication using composable polynomial fingerprints.

The fingerprint of the bytes b0, b1, ... is the sum of b_i * BASE^i modulo a prime (Karp and Rabin,
1987). A chunk at byte offset n therefore contributes its own fingerprint times BASE^n, so chunks of
a large document can be hashed in separate tasks and summed. Texts with the same length and
fingerprint are then compared chunk by chunk, so a hash collision never merges different texts.
"""

from functools import lru_cache, partial
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, explode, expr, pmod, when, xxhash64

from dexloom.llm.batches import flatten_bytes, map_batch_slices, ragged_index
from dexloom.llm.corpus import ROW_KEY_TYPE, filter_by_decisions, row_key, text_or_empty
from dexloom.operators.frames import join_skewed, prefilter_by_keys, union_all
from dexloom.sources.scratch import materialize, materialize_with_count

PRIME = (1 << 61) - 1
BASE = 1_181_783_497_276_652_981
CHUNK_BYTES = 1 << 16
# Approximate duplicates per salt when comparing chunks. Each salt gets the representative's chunk.
DUPLICATES_PER_SALT = 64

_CHUNK_SCHEMA = f"key {ROW_KEY_TYPE}, n_bytes bigint, start bigint, bytes binary"


def find_exact_duplicates(
    docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, prime: int = PRIME
) -> DataFrame:
    """Return a keep/drop decision per distinct row, keeping the largest id among identical texts.

    The columns are the row's `key` (see `corpus.row_key`), its number of `copies` in the input, its
    `fingerprint`, the `keep_id` and `group_size` of its group, and whether it is `kept`. Null and
    empty texts form one group. Every copy of a row counts towards `group_size`.
    """
    texts = docs.select(
        row_key().alias("key"), text_or_empty().cast("binary").alias("text")
    )
    unresolved = materialize(_compute_fingerprints(texts, chunk_bytes, prime))
    resolved = []
    while True:
        grouped = materialize(_with_representatives(unresolved))
        collisions, count = materialize_with_count(
            _find_hash_collisions(texts, grouped, chunk_bytes)
        )
        if not count:
            break
        resolved.append(grouped.join(collisions, "key", "left_anti"))
        unresolved = unresolved.join(collisions, "key", "left_semi")
    members = union_all([*resolved, grouped])
    group_sizes = members.groupBy("leader").agg(F.sum("copies").alias("group_size"))
    return join_skewed(members, group_sizes, "leader").selectExpr(
        "key",
        "copies",
        "fingerprint",
        "leader.doc_id keep_id",
        "group_size",
        "key = leader kept",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id and all of its columns."""
    return filter_by_decisions(docs, find_exact_duplicates(docs))


def _compute_fingerprints(texts: DataFrame, chunk_bytes: int, prime: int) -> DataFrame:
    """Fingerprint each text, hashing its first chunk map-side and repartitioning the rest."""
    hash_chunk = partial(_shifted_hash, chunk_bytes=chunk_bytes, prime=prime)

    def hash_first_chunks(batch: pa.RecordBatch) -> list:
        key, n_bytes, starts, chunks = _split_into_chunks(batch, chunk_bytes)
        terms = [
            None if start else hash_chunk(chunk, 0)
            for start, chunk in zip(starts, chunks)
        ]
        unhashed = [chunk if start else None for start, chunk in zip(starts, chunks)]
        return [key, n_bytes, starts, unhashed, terms]

    def hash_remaining_chunks(batch: pa.RecordBatch) -> list:
        terms = map(hash_chunk, batch["bytes"].to_pylist(), batch["start"].to_pylist())
        return [batch["key"], batch["n_bytes"], batch["start"], list(terms)]

    chunks = materialize(
        map_batch_slices(texts, hash_first_chunks, f"{_CHUNK_SCHEMA}, term bigint")
    )
    first = chunks.filter("start = 0").drop("bytes")
    remaining = chunks.filter("start > 0").repartition("key", "start")
    terms = first.unionByName(
        map_batch_slices(
            remaining, hash_remaining_chunks, first.schema.toDDL(), "bytes"
        )
    )
    total = F.sum(col("term").cast("decimal(38,0)"))
    return (
        terms.groupBy(*terms.columns)
        .count()
        .groupBy("key", "n_bytes")
        .agg(
            F.max("count").alias("copies"),
            (total % prime).cast("bigint").alias("fingerprint"),
        )
    )


def _with_representatives(df: DataFrame) -> DataFrame:
    group_keys = ["fingerprint", "n_bytes"]
    representatives = df.groupBy(*group_keys).agg(
        F.max("key").alias("leader"), F.count("*").alias("members")
    )
    return join_skewed(df, representatives, group_keys)


def _find_hash_collisions(
    texts: DataFrame, grouped: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Return the keys of rows that differ from their representative (`leader`) in any chunk."""
    n_salts = ceil(col("members") / DUPLICATES_PER_SALT).alias("lanes")
    candidate_keys, count = materialize_with_count(
        grouped.filter("members > 1").select("key", "leader", n_salts)
    )
    candidates = prefilter_by_keys(texts, candidate_keys.select("key"), count)
    chunks = map_batch_slices(
        candidates, partial(_split_into_chunks, chunk_bytes=chunk_bytes), _CHUNK_SCHEMA
    )
    is_representative = col("key") == col("leader")
    salts = when(is_representative, expr("sequence(0, lanes - 1)")).otherwise(
        array(pmod(xxhash64("key"), col("lanes")))
    )
    representative_chunk = (
        "first(bytes) OVER (PARTITION BY leader, start, lane ORDER BY key DESC)"
    )
    return (
        chunks.join(candidate_keys, "key")
        .withColumn("lane", explode(salts))
        .withColumn("differs", col("bytes") != expr(representative_chunk))
        .filter("differs")
        .select("key")
    )


def _split_into_chunks(batch: pa.RecordBatch, chunk_bytes: int) -> list:
    """Split a batch of texts into `_CHUNK_SCHEMA` columns. An empty text yields one empty chunk."""
    data, offsets = flatten_bytes(batch["text"])
    n_bytes = np.diff(offsets)
    text_idx, chunk_idx = ragged_index(np.maximum(-(-n_bytes // chunk_bytes), 1))
    starts = offsets[text_idx] + chunk_idx * chunk_bytes
    ends = np.minimum(starts + chunk_bytes, offsets[text_idx + 1])
    chunks = [data[start:end].tobytes() for start, end in zip(starts, ends)]
    return [
        batch["key"].take(text_idx),
        n_bytes[text_idx],
        chunk_idx * chunk_bytes,
        chunks,
    ]


def _shifted_hash(chunk: bytes, start: int, chunk_bytes: int, prime: int) -> int:
    """Return the contribution of the chunk at byte offset `start` to its document's fingerprint."""
    partial_sums = _base_powers(chunk_bytes, prime)[:, : len(chunk)] @ np.frombuffer(
        chunk, np.uint8
    )
    high, low = partial_sums.tolist()
    return ((high << 32) + low) * pow(BASE, start, prime) % prime


@lru_cache(maxsize=1)
def _base_powers(count: int, prime: int) -> np.ndarray:
    """Return powers of `BASE` modulo `prime` as 32-bit halves, so chunk sums cannot overflow."""
    powers = accumulate(
        repeat(BASE, count), lambda power, base: power * base % prime, initial=1
    )
    return np.array(np.divmod(np.fromiter(powers, np.int64), 1 << 32))
