"""Tests for duplicate passage detection, chaining and alignment against brute-force references."""

import gc
import random
from collections import defaultdict
from itertools import combinations, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh32_intdigest

from dexloom.llm import bundles, chaining, passages, pieces, queries, seed_pairs, seeds
from dexloom.llm.corpus import ROW_KEY_TYPE
from tests.compare import to_records
from tests.llm import corpora
from tests.llm.corpora import random_words


def edit_distance(a: list, b: list) -> int:
    row = positions = np.arange(len(b) + 1)
    b_hashes = np.array([hash(word) for word in b])
    for i, word in enumerate(a, 1):
        without_insertions = np.minimum(
            row[:-1] + (b_hashes != hash(word)), row[1:] + 1
        )
        row = (
            np.minimum.accumulate(np.append(i, without_insertions) - positions)
            + positions
        )
    return row[-1]


def words_in_exact_repeats(texts: dict[int, list]) -> dict[int, set[int]]:
    first_doc_by_hash, repeated = {}, defaultdict(set)
    for doc_id, words in sorted(texts.items()):
        for start in range(len(words) - 49):
            if (
                first_doc_by_hash.setdefault(
                    hash(tuple(words[start : start + 50])), doc_id
                )
                < doc_id
            ):
                repeated[doc_id].update(range(start, start + 50))
    return repeated


def collect_verified_passages(spark, corpus_dir: str) -> list[dict]:
    """Return the detected passages, asserting that they are valid and cover every exact repeat."""
    texts = {
        row["doc_id"]: row["text"].encode().lower().split()
        for row in corpora.read_rows(corpus_dir)
    }
    rows = to_records(queries.shared_passages(spark, corpus_dir))
    covered = defaultdict(set)
    for row in rows:
        passage = texts[row["doc_id"]][row["start_word"] : row["end_word"]]
        source = texts[row["source_doc_id"]][
            row["source_start_word"] : row["source_end_word"]
        ]
        assert (
            row["source_doc_id"] < row["doc_id"]
            and len(passage) >= 50
            and row["identity"] >= 0.8
        )
        assert passage == source or edit_distance(passage, source) <= row["edits"]
        covered[row["doc_id"]].update(range(row["start_word"], row["end_word"]))
    for doc_id, repeated in words_in_exact_repeats(texts).items():
        assert repeated <= covered[doc_id]
    return rows


def write_text_corpus(corpus_dir, texts: list[list[str]]) -> str:
    return corpora.write_corpus(
        corpus_dir, corpora.make_document_rows(map(" ".join, texts)), []
    )


def mutate_words(words: list[str], positions) -> list[str]:
    """Return the words with synthetic substitutions at the given positions."""
    return [
        f"{word}-changed" if i in positions else word for i, word in enumerate(words)
    ]


def test_covers_all_exact_repeats_in_sample_corpus(spark, sample_dir):
    assert collect_verified_passages(spark, sample_dir)


def test_detects_fuzzy_and_reordered_passages_and_ignores_short_ones(spark, tmp_path):
    a, b = random_words(1, 150), random_words(2, 50)
    fuzzy = [*a[:30], "changed", *a[31:70], *a[72:110], "two", "more", *a[110:]]
    texts = [
        a + random_words(3, 40) + b,
        random_words(4, 25) + fuzzy,
        b + random_words(5, 300) + a,
        a[:49] + random_words(6, 9),
    ]
    rows = collect_verified_passages(
        spark, write_text_corpus(tmp_path, [*texts, random_words(7, 60) * 3])
    )
    spans = sorted(
        (row["doc_id"], row["start_word"], row["end_word"], row["edits"])
        for row in rows
    )
    assert spans == [(1, 25, 175, 5), (2, 0, 50, 0), (2, 350, 500, 0)]


def test_detects_injected_passages_down_to_min_identity(spark, tmp_path):
    # The passages and their edits are synthetic.
    rng, pairs = random.Random(1), []
    for step in (5, 6, 8, 10):
        words = random_words(step, 61)
        pairs.append((words, mutate_words(words, range(step - 1, 60, step))))
    for length, percent, _ in product((50, 60, 75, 100), (5, 10, 15, 20), range(10)):
        words = random_words(100 + len(pairs), length)
        positions = rng.sample(range(1, length - 1), length * percent // 100)
        pairs.append((words, mutate_words(words, positions)))
        words = random_words(100 + len(pairs), length)
        with_insertions = [
            w
            for i, word in enumerate(words)
            for w in ["extra"] * (i in positions) + [word]
        ]
        pairs.append(rng.sample([words, with_insertions], 2))
    parts = [part for pair in pairs for part in pair]
    texts = [
        random_words(1000 + n, 20) + part + random_words(2000 + n, 20)
        for n, part in enumerate(parts)
    ]
    rows = collect_verified_passages(spark, write_text_corpus(tmp_path, texts))
    assert all(row["doc_id"] == row["source_doc_id"] + 1 for row in rows)
    assert len({row["doc_id"] for row in rows}) == len(pairs)


def test_earlier_partial_matches_do_not_mask_exact_repeat(spark, tmp_path):
    shared = random_words(1, 50)
    parts = [shared[:40], shared[10:], shared, shared[:45], shared[5:], shared]
    texts = [
        random_words(10 + n, 30) + part + random_words(20 + n, 30)
        for n, part in enumerate(parts)
    ]
    (passage,) = collect_verified_passages(spark, write_text_corpus(tmp_path, texts))
    assert (passage["doc_id"], passage["source_doc_id"]) == (5, 2)


def test_earlier_partial_matches_do_not_mask_edited_passage(spark, tmp_path):
    texts, expected = [], set()
    # Synthetic edits: word 30 is substituted, deleted or replaced with three words.
    for num_copies, edit in product(
        (1, 40), (["changed"], [], ["three", "new", "words"])
    ):
        shared = random_words(len(texts), 60)
        parts = [shared[:45], shared[15:]] * num_copies
        for part in parts + [mutate_words(shared, range(20, 40))] * (num_copies > 1):
            filler = [f"own-{len(texts)}-{i}" for i in range(60)]
            texts.append(filler[:30] + part + filler[30:])
        texts += [shared, shared[:30] + edit + shared[31:]]
        expected.add((len(texts) - 1, len(texts) - 2, 0, len(texts[-1])))
    rows = collect_verified_passages(spark, write_text_corpus(tmp_path, texts))
    columns = ("doc_id", "source_doc_id", "start_word", "end_word")
    assert {tuple(row[name] for name in columns) for row in rows} == expected


def test_covers_spliced_and_repetitive_texts_without_quadratic_output(spark, tmp_path):
    rng = random.Random(1)
    source = (
        random_words(1, 300) + ["la"] * 90 + ["tic", "tac"] * 45 + random_words(2, 60)
    )
    starts = [[rng.randrange(len(source)) for _ in range(3)] for _ in range(300)]
    texts = [
        [w for i in doc_starts for w in source[i : i + rng.randint(20, 90)]]
        for doc_starts in starts
    ]
    assert len(
        collect_verified_passages(spark, write_text_corpus(tmp_path, texts))
    ) < 15 * len(texts)


def test_removes_only_previously_seen_passages_from_edge_case_rows(spark):
    docs = corpora.with_clashing_columns(
        corpora.make_documents_df(spark, corpora.make_edge_case_rows())
    )
    passages_df = passages.find_duplicate_passages(docs)
    pairs = sorted(
        (row["key"]["doc_id"], row["source"]["doc_id"], row["end"])
        for row in to_records(passages_df)
    )
    assert pairs == [(5, None, 120), (6, None, 120), (7, None, 120)]
    actual = [
        (row["doc_id"], row["text"])
        for row in to_records(passages.remove_passages(docs, passages_df))
    ]
    original = [(row["doc_id"], row["text"]) for row in corpora.make_edge_case_rows()]
    expected = [
        (doc_id, "" if doc_id in (5, 6, 7) else text) for doc_id, text in original
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_covers_long_passage_in_duplicate_rows_across_sections(spark, monkeypatch):
    monkeypatch.setattr(passages, "SECTION_WORDS", 500)
    shared = corpora.random_text(1, 1800)
    docs = corpora.make_documents_df(
        spark, corpora.make_document_rows([shared, f"start {shared} end"]) * 3
    )
    passages_df = passages.find_duplicate_passages(docs)
    assert [row["edits"] for row in to_records(passages_df)] == [0] * 4
    actual = sorted(
        row["text"] for row in to_records(passages.remove_passages(docs, passages_df))
    )
    assert actual == sorted([shared, "start end"] * 3)


def test_extends_passage_far_beyond_its_seed_matches(spark, monkeypatch):
    original_chained = passages._chained

    def chain_two_regions(matches, margin):
        return original_chained(matches.filter("x DIV 20 IN (125, 150)"), margin)

    monkeypatch.setattr(passages, "_chained", chain_two_regions)
    shared = random_words(1, 6001)
    texts = [shared, ["start", *mutate_words(shared, range(7, 5995, 8)), "end"]]
    docs = corpora.make_documents_df(
        spark, corpora.make_document_rows(map(" ".join, texts))
    )
    deduped_df = passages.remove_passages(docs, passages.find_duplicate_passages(docs))
    assert {row["text"] for row in to_records(deduped_df)} == {
        " ".join(shared),
        "start end",
    }


def test_covers_long_unseeded_regions_around_and_between_seeds(spark):
    shared = random_words(1, 1500)
    positions = [i for i in range(7, 1490, 8) if i // 50 not in (8, 20)]
    texts = [shared, ["start", *mutate_words(shared, positions), "end"]]
    docs = corpora.make_documents_df(
        spark, corpora.make_document_rows(map(" ".join, texts))
    )
    deduped_df = passages.remove_passages(
        docs, passages.find_duplicate_passages(docs, seed_words=8)
    )
    assert {row["text"] for row in to_records(deduped_df)} == {
        " ".join(shared),
        "start end",
    }


def test_removing_passage_preserves_surrounding_text(spark):
    shared = corpora.random_text(1, 60)
    docs = corpora.make_documents_df(
        spark,
        corpora.make_document_rows([shared, f" Before\tit {shared}\n\nAfter  it "]),
    )
    deduped_df = passages.remove_passages(docs, passages.find_duplicate_passages(docs))
    assert {row["text"] for row in to_records(deduped_df)} == {
        shared,
        " Before\tit After  it ",
    }


def test_does_not_materialize_one_row_per_word(spark, monkeypatch, scratch_rows):
    monkeypatch.setattr(passages, "TASK_RECORDS", 4000)
    a, b, c = (" ".join(f"{prefix}{n}" for n in range(2000)) for prefix in "abc")
    rows = [
        (None, a),
        (-(1 << 62), b),
        (-(1 << 62), c),
        (7, f"{c} {b}"),
        (1 << 62, f"x {a}"),
    ]
    passages_df = passages.find_duplicate_passages(
        spark.createDataFrame(rows, "doc_id bigint, text string")
    )
    assert sorted(
        passages_df.select("key.doc_id", "start", "end", "source.doc_id").collect()
    ) == [
        (7, 0, 2000, -(1 << 62)),
        (7, 2000, 4000, -(1 << 62)),
        (1 << 62, 1, 2001, None),
    ]
    assert max(scratch_rows) < 500


def test_seed_pairs_yield_distinct_matches_without_being_materialized(
    spark, scratch_rows
):
    # Three documents share 40 seeds from 40 sources, positioned on both sides of a band boundary.
    starts = {100: 7270, 101: 0, 102: 7290}
    rows = [
        ((doc, 0), (n, 0), x + n, 3, 1) for doc, x in starts.items() for n in range(40)
    ]
    seeds_df = spark.createDataFrame(
        rows, f"key {ROW_KEY_TYPE}, source {ROW_KEY_TYPE}, x int, y int, size int"
    )
    matches = seed_pairs.find_seed_pair_matches(seeds_df, 4, 50, 13)
    assert sorted(
        matches.select("key.doc_id", "source.doc_id", "x", "y").collect()
    ) == [
        (doc, 100, starts[doc] + n, starts[100] + n)
        for doc in (101, 102)
        for n in range(40)
    ]
    assert max(scratch_rows) <= len(rows)


def test_long_seeds_from_alternating_sources_yield_two_matches_per_span(spark):
    keys = pa.array([{"doc_id": n, "version": 0} for n in range(3)])
    positions = np.arange(100)
    doc_indices = np.append(positions % 2, [2] * 200)
    x = np.tile(positions, 3)
    (columns,) = pieces.build_seed_bundles(keys, 3, doc_indices, x, x, *[0 * x] * 3)
    rows = zip(*(pa.array(column).to_pylist() for column in columns))
    matches = pieces.find_outermost_matches(
        spark.createDataFrame(rows, bundles.BUNDLE_SCHEMA), 3, 30, 50
    )
    actual = (
        matches.filter("key.doc_id = 2").select("x", "y", "source.doc_id").collect()
    )
    assert sorted(actual) == [(x, x, x % 2) for x in (0, 1, 48, 49, 50, 51, 98, 99)]


@pytest.fixture
def aligned_counts(monkeypatch) -> list[int]:
    """Record the number of chains whose words are fetched in each alignment pass."""
    counts = []
    original_alignments = passages._alignments

    def spy_alignments(chains_df, *args, **kwargs):
        counts.append(chains_df.count())
        return original_alignments(chains_df, *args, **kwargs)

    monkeypatch.setattr(passages, "_alignments", spy_alignments)
    return counts


def make_unique_words(prefix: str, count: int) -> list[str]:
    return [f"{prefix}-{i}" for i in range(count)]


def test_skips_word_fetch_for_documents_sharing_only_two_phrases(
    spark, tmp_path, aligned_counts
):
    texts = [[] for _ in range(7)]
    for pair in combinations(range(2, 7), 2):
        phrases = make_unique_words("phrase{}{}".format(*pair), 8)
        for source, phrase in enumerate((phrases[:4], phrases[4:])):
            texts[source] += (
                make_unique_words(f"own{source}-{len(texts[source])}", 70) + phrase
            )
        for doc in pair:
            filler = make_unique_words(f"own{doc}-{len(texts[doc])}", 150)
            texts[doc] += (
                filler[:70] + phrases[:4] + filler[70:80] + phrases[4:] + filler[80:]
            )
    shared = make_unique_words("shared", 61)
    texts += [shared, mutate_words(shared, range(4, 60, 5))]
    (passage,) = collect_verified_passages(spark, write_text_corpus(tmp_path, texts))
    assert (passage["doc_id"], passage["source_doc_id"], aligned_counts) == (8, 7, [1])


def test_aligns_passage_at_text_boundary_in_one_pass(spark, tmp_path, aligned_counts):
    shared = make_unique_words("shared", 60)
    texts = [
        make_unique_words("before", 300) + shared + make_unique_words("after", 300),
        shared,
    ]
    (passage,) = collect_verified_passages(spark, write_text_corpus(tmp_path, texts))
    assert (
        passage["source_start_word"],
        passage["source_end_word"],
        aligned_counts,
    ) == (300, 360, [1])


def make_edited_chains() -> chaining.Chains:
    """Build single-anchor chains over untruncated pairs of synthetic texts with random edits."""
    rng, words, rows = random.Random(1), [], []
    for _ in range(4000):
        vocab_size, edit_rate = rng.choice([4, 30, 9999]), rng.uniform(0.1, 1)
        weights = [3 - 3 * edit_rate, *[edit_rate] * 3]
        halves = [
            [rng.randrange(vocab_size) for _ in range(rng.randrange(70))]
            for _ in range(2)
        ]
        edited = [
            [
                w
                for word in half
                for w in rng.choices([[word], [], [-1], [word, -1]], weights)[0]
            ]
            for half in halves
        ]
        for before, after in rng.sample([halves, edited], 2):
            start = len(words)
            words += [*before, 0, *after]
            rows.append((start, start + len(before), len(words)))
    low, anchors, high = np.reshape(rows, (-1, 2, 3)).T
    sizes = np.ones(4000, int)
    truncation_flags = np.zeros((2, 2, 4000), bool)
    return chaining.Chains(
        np.array(words), anchors.T, sizes, low, high, *truncation_flags
    )


def test_min_words_prefilter_has_no_false_negatives():
    chains = make_edited_chains()
    low = chains.low
    anchors = chains.anchors.T
    high = chains.high
    sizes = chains.sizes
    chain_ids, start, end, *_ = chaining.align_chains(chains, 50)
    qualifying_ids = chain_ids[end - start >= 50]
    for margin in (10, 30, 200):
        first = np.maximum(low, anchors - margin)
        last = np.minimum(high, anchors + margin)
        fingerprints = chains.words.astype(np.uint8)
        windowed = chaining.Chains(
            fingerprints, anchors.T, sizes, first, last, first > low, last < high
        )
        is_candidate = chaining.can_reach_min_words(windowed, 50)
        assert is_candidate[qualifying_ids].all()
    assert len(qualifying_ids) > 200 and (~is_candidate).sum() > 200


def test_skips_edit_search_for_repeat_surrounded_by_unrelated_words(monkeypatch):
    monkeypatch.setattr(
        chaining, "_edited", lambda *_: pytest.fail("An edit was tried.")
    )
    a, b = ([*range(n, n + 40), *range(60), *range(n + 40, n + 80)] for n in (100, 200))
    alignments = chaining.align_chain(a, b, [(40, 40), (70, 70), (96, 96)], 50)
    assert list(alignments) == [(40, 100, 40, 100, 0, False, False, 40, 40)]


@pytest.mark.parametrize("margin, min_words", [(12, 0), (30, 10), (200, 10), (200, 50)])
def test_skipping_edit_search_does_not_change_alignments(
    monkeypatch, margin, min_words
):
    chains = make_edited_chains()
    original_outlook = chaining._outlook
    low = np.maximum(chains.low, chains.anchors.T - margin)
    high = np.minimum(chains.high, chains.anchors.T + margin)
    windowed = chains._replace(
        low=low, high=high, cut_low=low > chains.low, cut_high=high < chains.high
    )
    alignments = chaining.align_chains(windowed, min_words)

    def force_extension(*args):
        runs, common, should_extend = original_outlook(*args)
        return runs, common, np.ones_like(should_extend)

    monkeypatch.setattr(chaining, "_outlook", force_extension)
    assert np.array_equal(alignments, chaining.align_chains(windowed, min_words))


def test_seeds_differing_only_in_lowest_bit_do_not_match():
    seed = np.append(np.arange(1 << 17), 6)
    fields = np.array([seed, np.arange(len(seed)), *[0 * seed] * 5])
    assert [
        sizes.tolist() for _, sizes, *_ in pieces._with_first_occurrences(fields, 1, 50)
    ] == [[2]]


def test_workers_exclude_imported_objects_from_gc(spark):
    (columns,) = bundles.encode_bundles(np.arange(2), [np.arange(2)])
    rows = zip(*(pa.array(column).to_pylist() for column in columns))

    def count_gc_objects(_):
        yield [[gc.get_freeze_count()], [len(gc.get_objects())]]

    bundles_df = spark.createDataFrame(rows, bundles.BUNDLE_SCHEMA)
    gc_counts = bundles.map_bundles(
        bundles_df, 2, count_gc_objects, "frozen bigint, searched bigint"
    ).collect()
    assert [row.frozen > row.searched for row in gc_counts] == [True, True]


def test_realigns_edge_case_rows_without_recomputing_widened_chains(
    spark, monkeypatch, capsys
):
    original_alignments = passages._alignments
    passes = []

    def spy_alignments(chains_df, word_count, *args, **kwargs):
        chains_df.explain()
        assert "Exchange" not in capsys.readouterr().out
        assert chains_df.agg(passages.count_span_words()).first()[0] == word_count
        passes.append(word_count)
        return original_alignments(chains_df, word_count, *args, **kwargs)

    monkeypatch.setattr(passages, "_alignments", spy_alignments)
    shared = make_unique_words("shared", 600)
    edited = " ".join(mutate_words(shared, range(67, 590, 8)))
    rows = [(None, " ".join(shared)), (1, edited), (1, edited), (1, ""), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    passages_df = passages.find_duplicate_passages(docs, seed_words=8)
    assert passages_df.select("key.doc_id", "source.doc_id", "end").collect() == [
        (1, None, 600)
    ]
    assert len(passes) == 2


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(*[st.integers(-2, 2) | st.integers(-(1 << 63), (1 << 63) - 1)] * 3)
    )
)
def test_packed_records_sort_like_tuples(rows):
    order = bundles.stable_argsort(*np.array(rows, np.int64).reshape(-1, 3).T)
    assert order.tolist() == sorted(range(len(rows)), key=rows.__getitem__)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.binary(max_size=60) | st.text("aZé \t\x0b\x1c", max_size=60).map(str.encode)
    )
)
def test_vectorized_word_hashes_match_scalar_hashes(texts):
    texts = [*texts, b" ".join(b"Abcdefghijklmnopqrst"[:size] for size in range(20))]
    expected = [list(map(xxh32_intdigest, text.lower().split())) for text in texts]
    assert [hashes.tolist() for hashes in seeds.word_hashes(texts)] == expected


def test_empty_corpus_has_no_passages(spark, empty_corpus):
    assert not to_records(queries.shared_passages(spark, empty_corpus))


@settings(deadline=None, database=None)
@given(
    st.sets(
        st.tuples(st.integers(0, 150), st.integers(0, 150), st.sampled_from([8, 50])),
        min_size=1,
    )
)
def test_first_chain_has_optimal_score(anchor_set):
    def gap_penalty(a: tuple, b: tuple) -> float:
        return chaining.GAP_PENALTY * (b[0] - a[0] + b[1] - a[1])

    anchors, best = sorted(anchor_set), {}
    for b in anchors:
        best[b] = b[2] + max(
            [
                0,
                *(
                    best[a] - gap_penalty(a, b)
                    for a in best
                    if a[0] < b[0] and a[1] < b[1]
                ),
            ]
        )
    chains = [
        [anchors[index] for index in chain] for chain in chaining.chain_anchors(anchors)
    ]
    assert sorted(anchor for chain in chains for anchor in chain) == anchors
    assert all(
        a[0] < b[0] and a[1] < b[1] for chain in chains for a, b in pairwise(chain)
    )
    score = sum(anchor[2] for anchor in chains[0]) - sum(
        gap_penalty(a, b) for a, b in pairwise(chains[0])
    )
    assert score == pytest.approx(max(best.values()))


@settings(deadline=None, database=None)
@given(*[st.lists(st.integers(0, 1), max_size=25)] * 2)
def test_extension_edit_count_equals_edit_distance_of_span(a, b):
    (alignment,) = chaining.align_chain([9, *a], [9, *b], [(0, 0)])
    assert alignment.edits == edit_distance(
        a[: alignment.end - 1], b[: alignment.source_end - 1]
    )
