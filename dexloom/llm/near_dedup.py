"""Near-duplicate detection with SimHash (Charikar, 2002) over word shingles."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr
from xxhash import xxh64_intdigest

from dexloom.llm.batches import make_text_udf, iter_word_batches
from dexloom.llm.corpus import filter_by_decisions, row_key, text_or_empty
from dexloom.llm.trie_join import BITS, MAX_CELL_ROWS, build_spanning_edges
from dexloom.operators.frames import join_skewed
from dexloom.operators.graphs import connected_components
from dexloom.sources.scratch import materialize, materialize_with_count

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_cell_rows: int = MAX_CELL_ROWS,
) -> DataFrame:
    """Cluster near-duplicates and mark the row with the smallest id in each cluster as kept.

    Documents are linked if their fingerprints are within Hamming distance `max_distance`. Clusters
    are the exact connected components of these links. For each distinct row, returns its `key` (see
    `corpus.row_key`), its number of `copies` in the input, its `fingerprint`, the smallest id in
    its cluster as `component_id`, and whether it is `kept`.

    Text that is null or has no words gets fingerprint 0 and is linked like any other. A row with a
    null id is kept only if no row in its cluster has an id.
    """
    simhash_udf = make_text_udf(
        docs.sparkSession, partial(_simhash_batch, width=shingle_words), "bigint"
    )
    rows = docs.select(
        row_key().alias("key"), simhash_udf(text_or_empty()).alias("fingerprint")
    )
    rows = materialize(
        rows.groupBy("key", "fingerprint").agg(F.count("*").alias("copies"))
    )
    min_key = expr("min(struct(isnull(key.doc_id) AS lacks_id, key)) AS first")
    fingerprints, count = materialize_with_count(
        rows.groupBy("fingerprint").agg(min_key)
    )

    edges = build_spanning_edges(
        fingerprints.select("fingerprint"), count, max_distance, max_cell_rows
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    labelled = fingerprints.join(components, "fingerprint", "left").withColumn(
        "component", coalesce("component", "fingerprint")
    )
    leaders = labelled.groupBy("component").agg(F.min("first")["key"].alias("leader"))
    leader_by_fingerprint = join_skewed(labelled, leaders, "component").select(
        "fingerprint", "leader"
    )
    return rows.join(leader_by_fingerprint, "fingerprint").selectExpr(
        "key",
        "copies",
        "fingerprint",
        "leader.doc_id AS component_id",
        "key = leader AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, preserving all columns."""
    return filter_by_decisions(
        docs, find_near_duplicates(docs, shingle_words, max_distance)
    )


def simhash(text: bytes, width: int) -> int:
    """Return the signed SimHash: the bits set in more than half of the shingles' XXH64 hashes.

    A text with fewer than `width` words is treated as a single shingle.
    """
    bit_counts, num_shingles, words = np.zeros(BITS, np.int64), 0, []
    for word_batch in iter_word_batches(text):
        words = words[max(len(words) - width + 1, 0) :] + word_batch
        shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        num_shingles += len(hashes)
    if words and not num_shingles:
        return simhash(b" ".join(words), len(words))
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])


def _simhash_batch(texts: pa.Array, width: int) -> pa.Array:
    encoded_texts = texts.cast(pa.large_binary()).to_pylist()
    return pa.array([simhash(text, width) for text in encoded_texts], pa.int64())
