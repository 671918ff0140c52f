"""Bin-pack tokenized documents into fixed-capacity sequences without unnecessary splits.

Packing is global across the corpus. Spark computes a histogram of piece lengths, a plan is built
from its at most `capacity` entries, and the n-th piece of each length is assigned to the plan's
n-th slot for that length.
"""

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from dexloom.llm.batches import map_batch_slices, ragged_index
from dexloom.llm.corpus import unwrap_rows, text_or_empty, wrap_rows
from dexloom.llm.linear_grouping import Run, plan_bins
from dexloom.llm.tokenizing import (
    TOKENIZER_SLICE_BYTES,
    WordCache,
    broadcast_definition,
    split_words,
)
from dexloom.operators.ordered import with_running_sum
from dexloom.sources.scratch import materialize

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "repeats",
    "first_sequence",
    "first_offset",
)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split into pieces of at most `capacity` tokens.

    Only documents over capacity are split, and only their first piece may be short. Each piece has
    its `doc_id`, its index `piece`, its `start` and `length` within the document, and its token
    `ids` as little-endian 32-bit integers. Null or empty text yields one piece containing only
    `end_id`. Duplicate rows yield duplicate pieces.
    """
    definition = broadcast_definition(docs.sparkSession, tokenizer_path)

    def tokenize_batch(batch: pa.RecordBatch) -> list:
        words, word_offsets = split_words(batch["text"])
        encoded = _get_encoder(definition.value)(words)
        doc_offsets = encoded.offsets.to_numpy()[word_offsets].astype(np.int64)
        ids = np.insert(encoded.values.to_numpy(), doc_offsets[1:], end_id).astype(
            "<u4", copy=False
        )
        doc_lengths = np.diff(doc_offsets) + 1
        doc_idx, piece_idx = ragged_index(-(-doc_lengths // capacity))
        end = (doc_lengths[doc_idx] - 1) % capacity + 1 + piece_idx * capacity
        length = np.minimum(end, capacity)
        byte_offsets = np.cumulative_sum(length, include_initial=True) * ids.itemsize
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
        packed_ids = pa.Array.from_buffers(pa.large_binary(), len(length), buffers)
        return [
            batch["doc_id"].take(doc_idx),
            piece_idx,
            end - length,
            length,
            packed_ids,
        ]

    texts = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text")
    )
    return map_batch_slices(
        texts, tokenize_batch, PIECE_SCHEMA, slab_bytes=TOKENIZER_SLICE_BYTES
    )


def pack(
    pieces: DataFrame,
    capacity: int,
    num_groups: int = 400,
    small_item_ratio: float = 1 / 3,
) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and an `offset` within it, leaving no gaps.

    Pieces need a `length` from 1 to `capacity`. `doc_id` and `piece` break ties, and duplicate rows
    get separate slots. See `linear_grouping.plan_bins` for `num_groups` and `small_item_ratio`.
    """
    spark = pieces.sparkSession
    tiebreaker = xxhash64("doc_id", "piece")
    rows = materialize(
        wrap_rows(pieces, length=col("length").cast("bigint"), tie=tiebreaker)
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(rows.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}."
        )
    plan = plan_bins(histogram, capacity, num_groups, small_item_ratio)
    placement_rows = np.array(list(_iter_placements(plan)), np.int64).reshape(
        -1, len(_PLACEMENT_COLUMNS)
    )
    placements = spark.createDataFrame(
        pa.table(list(placement_rows.T), names=_PLACEMENT_COLUMNS)
    )

    # Full pieces all have the same length, so salt the ranking to avoid skew.
    salt = pmod("tie", int(spark.conf.get("spark.sql.shuffle.partitions")) * 4)
    ranked = with_running_sum(rows, ["length"], salt, ["tie"], lit(1), "rank")
    assigned_pieces = (
        ranked.join(broadcast(placements), "length")
        .filter("rank > first_rank AND rank <= end_rank")
        .selectExpr(
            "row",
            "first_sequence + (rank - first_rank - 1) DIV repeats AS sequence_id",
            "first_offset + (rank - first_rank - 1) % repeats * length AS offset",
        )
    )
    return unwrap_rows(assigned_pieces, "sequence_id", "offset")


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Concatenate pieces into sequences: `sequence_id`, `length`, `ids`, `doc_ids`, `offsets`."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    grouped = assigned_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts
    )
    return grouped.select(
        "sequence_id",
        "length",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def _iter_placements(plan: list[Run]) -> Iterator[tuple[int, ...]]:
    """Yield one placement per piece length and rank range. The capacity bounds their number."""
    assigned_counts, sequence_id = Counter(), 0
    for run in plan:
        offset = 0
        for length, repeats in run.items:
            first_rank = assigned_counts[length]
            assigned_counts[length] += run.count * repeats
            yield length, first_rank, assigned_counts[
                length
            ], repeats, sequence_id, offset
            offset += length * repeats
        sequence_id += run.count


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> WordCache:
    """Return a cached encoder from words to token ids, shared by all tasks on a worker."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(words: list[str]) -> pa.Array:
        encoding = tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return pa.ListArray.from_arrays(offsets, pa.array(encoding.ids, pa.uint32()))

    return WordCache(encode, pa.list_(pa.uint32()))
