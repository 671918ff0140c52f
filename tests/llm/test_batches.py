"""Tests for limiting how much text a task holds in memory at a time."""

import pyarrow as pa

from dexloom.llm import batches


def test_map_batches_splits_large_partition_into_small_batches(spark):
    texts = (
        spark.newSession()
        .range(300, numPartitions=1)
        .selectExpr("repeat('x', 100000) AS text")
    )
    sizes = batches.map_batches(
        texts, lambda batch_iter: ([[b.nbytes]] for b in batch_iter), "size bigint"
    )
    assert max(row.size for row in sizes.collect()) < 1.1 * batches.BATCH_BYTES


def test_slice_by_bytes_covers_each_text_once_and_splits_after_long_text():
    texts = pa.array(["skipped", "", "abc", "x" * 24, "de", ""])[1:]
    actual = [
        texts[span].to_pylist() for span in batches.slice_by_bytes(texts, size=10)
    ]
    assert actual == [["", "abc", "x" * 24], ["de", ""]]
    assert not list(batches.slice_by_bytes(texts[:0]))
