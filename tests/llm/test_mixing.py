"""Tests for source mixing: targets against iterative redistribution, sampling against a sort."""

import math
import re
from collections import defaultdict
from itertools import cycle

import pytest
from pyspark.sql.functions import lit, xxhash64

from dexloom.llm import mixing, queries
from tests.compare import assert_same_rows, to_records
from tests.llm import corpora


def expected_mix_targets(sizes: dict, weights: dict) -> dict:
    targets, remaining, uncapped_sources = {}, sum(sizes.values()), set(sizes)
    while uncapped_sources:
        total_weight = sum(weights[source] for source in uncapped_sources)
        targets |= {
            source: remaining * weights[source] / total_weight
            for source in uncapped_sources
        }
        capped = {
            name: 3 * sizes[name]
            for name in uncapped_sources
            if targets[name] > 3 * sizes[name]
        }
        if not capped:
            break
        targets |= capped
        remaining, uncapped_sources = remaining - sum(
            capped.values()
        ), uncapped_sources - set(capped)
    return targets


def make_uniform_documents(
    spark, count: int, source: str = "'web'", quality: str = "1D"
):
    columns = [
        "id AS identity",
        "10L AS size",
        f"{source} AS source",
        f"{quality} AS quality",
    ]
    return spark.range(count, numPartitions=3).selectExpr(*columns)


def test_each_source_is_sampled_close_to_its_target(spark, corpus_dir):
    sizes = defaultdict(list)
    for row in corpora.read_rows(corpus_dir):
        sizes[row["source"]].append(
            len(re.findall(r"[^\x20\x09-\x0D]+", row["text"] or ""))
        )
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = expected_mix_targets(
        {s: sum(doc_sizes) for s, doc_sizes in sizes.items()},
        dict(zip(sorted_sources, cycle([5, 2, 1]))),
    )

    rows = to_records(queries.source_mix(spark, corpus_dir))
    assert len(rows) == sum(map(len, sizes.values()))
    for source, target in targets.items():
        source_rows = [row for row in rows if row["source"] == source]
        assert sorted(row["size"] for row in source_rows) == sorted(sizes[source])
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(sizes[source]) / 2
        )
        for row in source_rows:
            assert row["source_size"] == sum(sizes[source])
            assert row["target"] == pytest.approx(target)
            epochs = target / row["source_size"]
            assert math.floor(epochs) <= row["copies"] <= math.ceil(epochs) <= 3


def test_cyclic_weights_continue_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    names = [*(f"site{i}" for i in range(997)), "", "Z", "\uffff", "\U0001f600"]
    docs = corpora.make_documents_df(
        spark, [{"source": name} for name in [None, *names] * 2]
    )
    weights = mixing.assign_cyclic_weights(docs, (5, 2, 1)).collect()
    assert len(weights) == len(names) + 1
    assert dict(weights) == dict(zip([*sorted(names), None], cycle([5, 2, 1])))


def test_sampling_selects_smallest_keys_and_weights_by_quality(spark):
    docs = make_uniform_documents(spark, 4000, quality="if(id % 2 = 0, 4D, 1D)")
    mixed_df = mixing.mix(
        docs, mixing.assign_cyclic_weights(docs, (1,)), share=1.1, seed=3
    )
    rows = to_records(mixed_df.withColumn("hash", xxhash64("identity", lit(3))))
    rows.sort(key=lambda row: -math.log(row["hash"] % 2**64 / 2**64) / row["quality"])
    assert [row["copies"] for row in rows] == [2] * 400 + [1] * 3600
    assert sum(row["quality"] == 4 for row in rows[:400]) / 400 == pytest.approx(
        0.8, abs=0.06
    )


def test_unweighted_sources_get_zero_copies_and_epochs_are_capped(spark):
    docs = make_uniform_documents(
        spark, 30, source="elt(int(id % 3 + 1), 'a', 'b', NULL)", quality="double(NULL)"
    )
    weights = spark.sql(
        "SELECT * FROM VALUES ('a', 0), (NULL, 2), ('absent', 9) AS t(source, weight)"
    )
    mixed_df = mixing.mix(docs, weights, max_epochs=2)
    actual = {
        (row["source"], row["target"], row["copies"]) for row in to_records(mixed_df)
    }
    assert actual == {("a", 0, 0), ("b", 0, 0), (None, 200, 2)}


def test_mixed_corpus_preserves_columns_and_is_independent_of_partitioning(spark):
    docs = corpora.with_clashing_columns(
        corpora.make_documents_df(spark, corpora.make_edge_case_rows())
    )
    weights = mixing.assign_cyclic_weights(docs, (5, 2, 1))
    mixed_df = mixing.build_mixed_corpus(docs, weights)
    assert mixed_df.columns == docs.columns and not corpora.uses_python_workers(
        mixed_df
    )
    rows = to_records(mixed_df)
    assert {row["size"] for row in rows} == {"mine"}
    assert sum(row["doc_id"] == 5 for row in rows) == 6
    assert_same_rows(mixing.build_mixed_corpus(docs.repartition(5), weights), rows)
