"""Tests for the multiset hash: parity with the reference implementation, and additivity."""

import pytest
from pyspark.sql.functions import lit

from dexloom.llm import fingerprints as prints
from dexloom.llm.corpus import read_documents
from tests.compare import to_records
from tests.llm.brute_force import multiset_hash
from tests.llm.corpora import (
    make_documents_df,
    read_rows,
    make_document_rows,
    uses_python_workers,
    with_clashing_columns,
)


def fingerprint_literal(text: str | None):
    return prints.fingerprint(lit(text).cast("string"))


def values(spark, *columns) -> list:
    return list(spark.range(1).select(*columns).first())


def test_fingerprints_match_reference_implementation(spark, corpus_dir):
    fingerprinted_df = prints.with_fingerprints(
        with_clashing_columns(read_documents(spark, corpus_dir))
    )
    assert not uses_python_workers(fingerprinted_df)
    rows = to_records(fingerprinted_df)
    assert len(rows) == len(read_rows(corpus_dir))
    assert all(row["fingerprint"] == multiset_hash(row["text"]) for row in rows)


def test_fingerprint_ignores_order_and_blank_lines_but_not_duplicates(spark):
    original, reordered, repeated, concatenated = values(
        spark, *map(fingerprint_literal, ["a\nb", "b\n\na\n", "a\nb\na", "ab"])
    )
    assert original == reordered
    assert original != repeated and original != concatenated


def test_adds_and_removes_paragraphs_incrementally(spark):
    edited = prints.add_paragraphs(
        prints.remove_paragraphs(fingerprint_literal("a\nb\nc\nb"), lit("b\nc")),
        lit("d"),
    )
    emptied = prints.remove_paragraphs(fingerprint_literal("a\nb"), lit("b\na"))
    assert values(spark, edited, emptied) == [multiset_hash("a\nb\nd"), [0] * 64]


def test_group_fingerprint_matches_hash_of_combined_texts(spark):
    docs = prints.with_fingerprints(
        make_documents_df(spark, make_document_rows(["a\nb", None, "c", "a"]))
    )
    (group,) = to_records(prints.group_fingerprints(docs, "source"))
    assert group["fingerprint"] == multiset_hash("a\nb\nc\na")


def test_similarity_approximates_paragraph_overlap(spark):
    def fingerprint_range(start: int):
        return fingerprint_literal("\n".join(map(str, range(start, start + 100))))

    pairs = [
        (fingerprint_range(0), fingerprint_range(start)) for start in (0, 10, 50, 100)
    ]
    pairs += [
        (fingerprint_literal(None), fingerprint_literal("")),
        (fingerprint_literal(""), fingerprint_literal("a")),
    ]
    identical, high_overlap, half_overlap, disjoint, both_empty, one_empty = values(
        spark, *(prints.estimate_similarity(*pair) for pair in pairs)
    )
    assert (identical, both_empty, one_empty) == (1, 1, 0)
    assert [high_overlap, half_overlap, disjoint] == pytest.approx(
        [0.9, 0.5, 0], abs=0.25
    )
