"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded chunks of text."""

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dexloom.sources.shipping import ship_package

BATCH_BYTES = 4 << 20
SLAB_BYTES = 2 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_WHITESPACE_PATTERN = re.compile(rb"\s")


def prepare_session(spark: SparkSession) -> None:
    """Ship the package to executors and limit the Arrow batch size unless already configured.

    Several copies of each batch are held off-heap, in both the JVM and the Python worker.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)
    ship_package(spark)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and their start offsets plus the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_by_bytes(texts: pa.Array, size: int = SLAB_BYTES) -> Iterator[slice]:
    """Return consecutive slices of about `size` bytes each, never splitting an individual text."""
    chunk_ids = flatten_bytes(texts)[1][:-1] // size
    boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(texts)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def iter_word_batches(text: bytes) -> Iterator[list[bytes]]:
    """Yield batches of words, splitting on ASCII whitespace and lowercasing ASCII letters."""
    start = 0
    while start < len(text):
        whitespace_match = _WHITESPACE_PATTERN.search(text, start + SLAB_BYTES)
        end = whitespace_match.end() if whitespace_match else len(text)
        yield text[start:end].lower().split()
        start = end


def _release_memory() -> None:
    """Release unused pool memory, since reused workers would otherwise retain their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def make_text_udf(
    spark: SparkSession,
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
    slab_bytes: int = SLAB_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `function` in chunks, producing one value per text."""
    prepare_session(spark)

    def process_batch(texts: pa.Array) -> pa.Array:
        results = [
            function(texts[row_slice])
            for row_slice in slice_by_bytes(texts, slab_bytes)
        ]
        _release_memory()
        return pa.concat_arrays(results)

    # Mark the UDF nondeterministic so the optimizer won't re-evaluate it for a filter on its result.
    return arrow_udf(process_batch, result_type).asNondeterministic()


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[list]],
    schema: str,
) -> DataFrame:
    """Map each partition's Arrow batches with `function`, which yields each output batch's columns."""
    prepare_session(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(columns, schema=arrow_schema)
            for columns in function(batches)
        )

    return rows.mapInArrow(process_partition, schema)


def map_batch_slices(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], list],
    schema: str,
    column: str = "text",
    slab_bytes: int = SLAB_BYTES,
) -> DataFrame:
    """Like `map_batches`, but call `function` per slice of about `slab_bytes` bytes of `column`."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            yield from (
                function(batch[row_slice])
                for row_slice in slice_by_bytes(batch[column], slab_bytes)
            )
            _release_memory()

    return map_batches(rows, process_partition, schema)


def ragged_index(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's parent list index and position, for flattened lists of these sizes."""
    parent_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - (np.cumsum(sizes) - sizes)[parent_indices],
    )
