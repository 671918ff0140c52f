"""Shuffle large numbers of small integer records by packing them into per-partition bundles.

Shuffling each record as its own row takes several times its size on disk and is much slower.
"""

import gc
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from dexloom.llm.batches import map_batches

# `size` records in frame-of-reference encoding: field i is an offset from `bases[i]`, stored in
# `widths[i]` bytes.
BUNDLE_SCHEMA = "task int, size int, widths binary, bases binary, records binary"


def task_count(spark: SparkSession, total_size: int, max_per_task: int) -> int:
    """Return a task count that respects `max_per_task`, raised if cores would be idle."""
    cores = spark.sparkContext.defaultParallelism
    return max(
        total_size // max_per_task + 1, min(cores, 16 * total_size // max_per_task)
    )


def encode_bundles(
    task_ids: np.ndarray, fields: Sequence[np.ndarray]
) -> Iterator[list]:
    """Encode records of 64-bit fields as `BUNDLE_SCHEMA` columns, with one bundle per task."""
    if not len(task_ids):
        return
    bases = np.array([field.min() for field in fields], np.int64)
    deltas = [(field - base).view(np.uint64) for field, base in zip(fields, bases)]
    widths = bytes((int(delta.max()).bit_length() + 7) // 8 for delta in deltas)
    record_width, start = sum(widths), 0
    # Each field is written as a full 8 bytes; the next field overwrites the unused ones.
    records = np.empty((len(task_ids), record_width + 8), np.uint8)
    for delta, width in zip(deltas, widths):
        if width:
            records[:, start : start + 8].view("<u8")[:, 0] = delta
        start += width
    order = np.argsort(
        task_ids.astype(np.min_scalar_type(task_ids.max())), kind="stable"
    )
    data = pa.py_buffer(records.take(order, axis=0)[:, :record_width].flatten())
    sizes = np.bincount(task_ids)
    tasks = np.flatnonzero(sizes)
    offsets = pa.py_buffer(np.append(0, np.cumsum(sizes[tasks])) * record_width)
    packed = pa.Array.from_buffers(pa.large_binary(), len(tasks), [None, offsets, data])
    yield [
        tasks,
        sizes[tasks],
        *(pa.repeat(x, len(tasks)) for x in (widths, bases.tobytes())),
        packed,
    ]


def map_bundles(
    bundles: DataFrame,
    tasks: int,
    func: Callable[[np.ndarray], Iterable[list]],
    schema: str,
) -> DataFrame:
    """Like `map_batches`, but call `func` once per partition on a (fields, records) array."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterable[list]:
        _freeze_gc()
        fields = _decode_bundles(batches)
        return func(fields) if fields.size else ()

    return map_batches(
        bundles.repartitionById(tasks, "task").drop("task"), process_partition, schema
    )


def run_starts(*fields: np.ndarray) -> np.ndarray:
    """Return a mask of the records that differ from the previous record in any field."""
    is_start = np.ones(len(fields[0]), bool)
    is_start[1:] = np.logical_or.reduce([field[1:] != field[:-1] for field in fields])
    return is_start


def stable_argsort(*fields: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort records by their 64-bit fields, most significant first.

    A plain sort is many times faster than an argsort, so the fields' significant bits are packed
    above the record index into as few sort keys as possible, which are then sorted in turn.
    """
    order = np.arange(len(fields[0]))
    if not len(order):
        return order
    indices = order.view(np.uint64)
    index_bits = len(order).bit_length()
    sort_keys, used_bits = [], 64
    for field in reversed(fields):
        delta = (field - field.min()).view(np.uint64)
        field_bits = int(delta.max()).bit_length()
        packed_bits = 0
        while packed_bits < field_bits:
            if used_bits == 64:
                sort_keys.append(np.zeros_like(indices))
                used_bits = index_bits
            sort_keys[-1] |= delta >> packed_bits << used_bits
            n_bits = min(field_bits - packed_bits, 64 - used_bits)
            packed_bits = packed_bits + n_bits
            used_bits = used_bits + n_bits
    for sort_key in sort_keys:
        order = order[
            np.sort(sort_key[order] | indices).view(np.int64) & (1 << index_bits) - 1
        ]
    return order


def distinct(records: np.ndarray) -> np.ndarray:
    """Deduplicate a (fields, records) array, returning the records in `stable_argsort` order."""
    records = records.take(stable_argsort(*records), axis=1)
    return records.compress(run_starts(*records), axis=1)


@cache
def _freeze_gc() -> None:
    """Exclude loaded objects from garbage collection, once per worker before it reads any rows.

    Spark runs a full collection after each task, which would rescan pandas, Arrow and PySpark.
    """
    gc.freeze()


def _decode_bundles(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    bundles_by_widths = defaultdict(list)
    widths = b""
    n_records = 0
    for batch in batches:
        columns = (
            column.to_numpy(zero_copy_only=False).tolist() for column in batch.columns
        )
        for size, widths, bases, records in zip(*columns):
            bundles_by_widths[widths].append((size, bases, records))
            n_records += size
    fields = np.empty((len(widths), n_records), np.int64)
    n_decoded = 0
    for widths, bundles in bundles_by_widths.items():
        sizes, bases, records = zip(*bundles)
        bases = np.frombuffer(b"".join(bases), np.int64).reshape(len(sizes), -1)
        data = b"".join([*records, bytes(8)])
        size = sum(sizes)
        start = 0
        for field, base, width in zip(
            fields[:, n_decoded : n_decoded + size], bases.T, widths
        ):
            field[:] = np.repeat(base, sizes)
            if width:
                padded = np.ndarray(size, "<u8", data, start, sum(widths))
                field += (padded & (1 << 8 * width) - 1).view(np.int64)
            start += width
        n_decoded += size
    return fields
