"""Tests for exact deduplication: parity with the reference SQL, and fingerprint collisions."""

from dexloom.llm import exact_dedup, queries
from tests.compare import assert_matches_sql, to_records
from tests.llm import corpora


def test_duplicate_groups_match_reference_sql(spark, corpus_dir):
    assert_matches_sql(
        queries.exact_duplicates(spark, corpus_dir), corpus_dir, "exact_duplicates"
    )


def test_chunked_hash_matches_polynomial_hash_of_full_text(spark):
    texts = ["", "a", "1234567", "12345678", "é😀" * 9, corpora.random_text(1, 200)]
    docs = corpora.make_documents_df(spark, corpora.make_document_rows(texts))
    for row in to_records(
        exact_dedup.find_exact_duplicates(docs.union(docs), chunk_bytes=7)
    ):
        expected_hash = 0
        for byte in reversed(texts[row["key"]["doc_id"]].encode()):
            expected_hash = (
                expected_hash * exact_dedup.BASE + byte
            ) % exact_dedup.PRIME
        assert (row["fingerprint"], row["copies"], row["group_size"]) == (
            expected_hash,
            2,
            2,
        )


def test_fingerprint_collisions_do_not_merge_distinct_texts(spark):
    # Modulo 1 every fingerprint is 0, and these texts differ only in their last chunks.
    texts = ["the same start " + suffix for suffix in "abacba"]
    groups = exact_dedup.find_exact_duplicates(
        corpora.make_documents_df(spark, corpora.make_document_rows(texts)), 4, prime=1
    )
    actual = sorted(
        (row["key"]["doc_id"], row["keep_id"], row["group_size"])
        for row in to_records(groups)
    )
    assert actual == [(0, 5, 3), (1, 4, 2), (2, 5, 3), (3, 3, 1), (4, 4, 2), (5, 5, 3)]


def test_detects_collisions_anywhere_in_large_group(spark):
    texts = ["odd one" if i % 50 == 7 else "regular" for i in range(400)]
    groups = exact_dedup.find_exact_duplicates(
        corpora.make_documents_df(spark, corpora.make_document_rows(texts)), prime=1
    )
    assert set(groups.select("keep_id", "group_size").collect()) == {
        (357, 8),
        (399, 392),
    }


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    docs = corpora.with_clashing_columns(
        corpora.make_documents_df(spark, corpora.make_edge_case_rows())
    )
    deduped_df = exact_dedup.drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    ids = sorted((row["doc_id"] for row in to_records(deduped_df)), key=str)
    assert ids == [-(2**62), 1, 2, 3, 4, 6, 7, 8, 8, 2**63 - 1, None]
