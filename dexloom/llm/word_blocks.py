"""Split documents into blocks of word hashes, so joins can fetch spans without the full text."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr

from dexloom.llm.batches import (
    flatten_bytes,
    map_batches,
    map_batch_slices,
    ragged_index,
)
from dexloom.llm.bundles import run_starts, stable_argsort, task_count
from dexloom.llm.corpus import ROW_KEY_TYPE
from dexloom.llm.pieces import NULL_ID, key_fields
from dexloom.llm.seeds import WORD_DTYPE, word_hashes

BLOCK_WORDS = 256
# A mark is a word hash truncated to one byte: different marks imply different words.
MARK_TYPE = np.dtype(np.uint8)
# A document's word range from `start` to `end`. `end` is exclusive and may exceed its length.
SPAN_SCHEMA = f"struct<key: {ROW_KEY_TYPE}, start: int, end: int>"
# Target total number of span words per task.
WORDS_PER_TASK = 1 << 23
# Requests starting in the same document window of this size go to one task and share fetched words.
NEARBY_WORDS = 4096

_SPAN_FIELDS = ("key.doc_id", "key.version", "start", "end")


class FetchedSpans(NamedTuple):
    """A flat array of fetched words, with the start and end offsets of each requested span."""

    words: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def build_word_blocks(texts: DataFrame) -> DataFrame:
    """Split `texts` (key, text) into one row per numbered `block`, with its `words` and `marks`."""
    return map_batch_slices(
        texts,
        _split_into_blocks,
        f"key {ROW_KEY_TYPE}, block bigint, words binary, marks binary",
    )


def count_span_words(sides: int = 2) -> Column:
    """Return an aggregate of the total words requested, given `sides` entries in each `spans`."""
    lengths_expr = " + ".join(
        f"(spans[{side}].end - spans[{side}].start)" for side in range(sides)
    )
    return expr(f"nvl(sum(0L + {lengths_expr}), 0)")


def map_spans(
    requests: DataFrame,
    total_words: int,
    blocks: DataFrame,
    func: Callable[[pa.RecordBatch, FetchedSpans], Iterable[list]],
    schema: str,
    sides: int = 2,
    task_words: int = WORDS_PER_TASK,
    as_marks: bool = False,
) -> DataFrame:
    """Like `map_batches`, but call `func` once per task with its requests and their span words.

    Each request has `sides` spans, and `total_words` is `count_span_words` over all requests. A
    block's words are fetched once per task, regardless of how many requests reference them.
    """
    num_tasks = task_count(requests.sparkSession, total_words, task_words)
    partition_hash = f"xxhash64(spans[0].key, spans[0].start DIV {NEARBY_WORDS})"
    requests = requests.selectExpr(
        "*", f"int(pmod({partition_hash}, {num_tasks})) AS task"
    )
    block_expr = f"explode(sequence(start DIV {BLOCK_WORDS}, (end - 1) DIV {BLOCK_WORDS})) AS block"
    key_exprs = f"nvl(key.doc_id, {NULL_ID}L) AS doc_id", "key.version"
    requested_blocks = (
        requests.selectExpr("task", "inline(spans)")
        .selectExpr("task", *key_exprs, "start", "end", block_expr)
        .groupBy("task", "doc_id", "version", "block")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .withColumn("start", expr(f"greatest(start, block * {BLOCK_WORDS})"))
    )
    column, word_type = ("marks", MARK_TYPE) if as_marks else ("words", WORD_DTYPE)
    blocks = blocks.selectExpr(*key_exprs, "block", f"{column} AS words")
    width = word_type.itemsize
    words_expr = f"substr(words, start % {BLOCK_WORDS} * {width} + 1, (end - start) * {width}) AS words"
    span_expr = "array(doc_id, version, start, end) AS spans"
    fetched = blocks.join(requested_blocks, ["doc_id", "version", "block"]).selectExpr(
        "task", span_expr, words_expr
    )

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterable[list]:
        if not (batches := list(batches)):
            return ()
        request_batch = pa.concat_batches(
            [batch.filter(batch["words"].is_null()) for batch in batches]
        )
        slices = pa.concat_batches(
            [batch.filter(batch["words"].is_valid()) for batch in batches]
        )
        spans = _to_span_structs(request_batch["spans"])
        span_lists = pa.ListArray.from_arrays(
            np.arange(0, len(spans) + 1, sides), spans
        )
        request_batch = request_batch.drop_columns(["spans", "words"]).append_column(
            "spans", span_lists
        )
        return func(
            request_batch,
            _assemble_spans(
                spans, _to_span_structs(slices["spans"]), slices["words"], word_type
            ),
        )

    # Flatten spans to numeric arrays to avoid Spark's per-row serialization cost for nested fields.
    span_fields = [
        f"spans[{side}].{name}" for side in range(sides) for name in _SPAN_FIELDS
    ]
    rows = requests.withColumn("spans", array(*map(expr, span_fields)))
    rows = rows.unionByName(fetched, allowMissingColumns=True)
    return map_batches(
        rows.repartitionById(num_tasks, "task").drop("task"), process_partition, schema
    )


def _to_span_structs(values: pa.ListArray) -> pa.StructArray:
    values, stride = values.flatten(), len(_SPAN_FIELDS)
    *key, start, end = (
        values.take(np.arange(i, len(values), stride)) for i in range(stride)
    )
    keys = pa.StructArray.from_arrays(key, ["doc_id", "version"])
    fields = keys, start.cast(pa.int32()), end.cast(pa.int32())
    return pa.StructArray.from_arrays(fields, ["key", "start", "end"])


def _assemble_spans(
    spans: pa.StructArray, slices: pa.StructArray, words: pa.Array, word_type: np.dtype
) -> FetchedSpans:
    """Concatenate block slices in document order, so that each span is contiguous."""
    keys = np.hstack([key_fields(rows.field("key")) for rows in (slices, spans)])
    key_order = stable_argsort(*keys)
    doc_prefixes = np.empty_like(key_order)
    doc_prefixes[key_order] = np.cumsum(run_starts(*keys.take(key_order, axis=1))) << 32
    slice_starts = doc_prefixes[: len(slices)] | slices.field("start").to_numpy()
    span_bounds = doc_prefixes[len(slices) :] | [
        spans.field(name).to_numpy() for name in ("start", "end")
    ]

    # Deduplicate slices, since duplicate input rows produce duplicate blocks.
    unique_starts, order = np.unique(slice_starts, return_index=True)
    buffer, offsets = flatten_bytes(words.take(order))
    offsets = offsets // word_type.itemsize
    slice_idx = np.searchsorted(unique_starts, span_bounds, "right") - 1
    span_offsets = np.minimum(
        offsets[slice_idx] + span_bounds - unique_starts[slice_idx],
        offsets[slice_idx + 1],
    )
    return FetchedSpans(buffer.view(word_type), *span_offsets)


def _split_into_blocks(batch: pa.RecordBatch) -> list:
    hashed_texts = word_hashes(batch["text"].to_pylist())
    text_idx, block_idx = ragged_index(
        np.array([-(-len(words) // BLOCK_WORDS) for words in hashed_texts])
    )
    starts = zip(text_idx, block_idx * BLOCK_WORDS)
    blocks = [
        hashed_texts[i][start : start + BLOCK_WORDS].tobytes() for i, start in starts
    ]
    marks = [words[:: WORD_DTYPE.itemsize] for words in blocks]
    return [batch["key"].take(text_idx), block_idx, blocks, marks]
