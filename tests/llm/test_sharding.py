"""Tests for sharding: row preservation, contiguous slots, balanced sizes and hot key splitting."""

import zlib
from collections import Counter, defaultdict

from pyspark.sql.functions import desc

from dexloom.llm import queries, sharding
from tests.compare import assert_same_rows, to_records
from tests.llm import corpora


def shard_sizes(rows: list[dict]) -> list[int]:
    assert {row["shard"] for row in rows} <= set(range(8))
    shards = [
        [row for row in rows if row["shard"] == shard_id] for shard_id in range(8)
    ]
    assert all(
        sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards
    )
    return [sum(row["size"] for row in shard_rows) for shard_rows in shards]


def test_assigns_each_document_one_slot_in_balanced_shards(spark, corpus_dir):
    assignments_df = queries.shard_places(spark, corpus_dir)
    assert not corpora.uses_python_workers(assignments_df)
    rows = to_records(assignments_df)
    texts = [
        (row["doc_id"], (row["text"] or "").encode())
        for row in corpora.read_rows(corpus_dir)
    ]
    expected = Counter(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts
    )
    assert (
        Counter((row["doc_id"], row["size"], row["text_crc32"]) for row in rows)
        == expected
    )
    sizes = shard_sizes(rows)
    target_size = sum(sizes) / 8
    max_doc_size = max((row["size"] for row in rows), default=0)
    assert all(
        abs(size - target_size) <= 0.05 * target_size + max_doc_size for size in sizes
    )


def test_splits_hot_key_and_colocates_small_groups(spark):
    text_expr = "if(id % 3 = 0, repeat('hot ', 50), repeat(string(id DIV 9), int(id DIV 9 % 90)))"
    docs = spark.range(9000, numPartitions=3).selectExpr(
        "id AS doc_id", f"{text_expr} AS text"
    )
    sharded_df = sharding.with_shards(docs, 8)
    rows = to_records(sharded_df)
    shards_by_text = defaultdict(set)
    sizes = shard_sizes(rows)
    assert max(sizes) < 1.03 * min(sizes)
    for row in rows:
        shards_by_text[row["text"]].add(row["shard"])
    assert len(shards_by_text.pop("hot " * 50)) >= 3
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    assert_same_rows(sharding.with_shards(docs.orderBy(desc("doc_id")), 8), rows)


def test_write_shards_preserves_rows_and_columns(spark, tmp_path):
    docs = corpora.with_clashing_columns(
        corpora.make_documents_df(spark, corpora.make_edge_case_rows())
    )
    sharding.write_shards(sharding.with_shards(docs, 8), str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    shard_sizes(to_records(written_df))
    assert_same_rows(
        written_df.drop("size", "shard", "slot"), docs.drop("size", "shard")
    )
