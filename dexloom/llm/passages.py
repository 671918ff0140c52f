"""Exact and near-duplicate passage detection across documents using seed-chain-align.

1. Documents are joined on their seeds (see `seeds`). Each document containing a seed is matched
   with the first one that contains it, so a passage in n documents yields n matches, not n^2.
2. That first document may share only a fragment with two others that share much more. So when a
   seed occurs more than twice and in different contexts, every passage-length window it represents
   becomes a long seed. This guarantees that no exact duplicate of that length is missed. For
   near-duplicates, documents are also matched on every pair of nearby seeds (see `seed_pairs`).
3. The matches of each document pair are chained, and each chain is aligned word by word (see
   `chaining`). An alignment that reaches the boundary of its fetched span is retried with a wider
   span. Most pairs have only a few chance matches and are pruned using one-byte word hashes.

Texts are never shuffled. Only the word hashes of documents with matches are shuffled, in blocks.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    desc,
    explode,
    expr,
    flatten,
    lit,
    row_number,
    sort_array,
    struct,
)

from dexloom.llm.batches import map_batches, ragged_index, slice_by_bytes
from dexloom.llm.bundles import (
    BUNDLE_SCHEMA,
    encode_bundles,
    map_bundles,
    run_starts,
    stable_argsort,
    task_count,
)
from dexloom.llm.chaining import Chains, align_chains, can_reach_min_words, chain_order
from dexloom.llm.corpus import row_key, unwrap_rows, text_or_empty, wrap_rows
from dexloom.llm.pieces import (
    PAIR_SCHEMA,
    PAIR_COLUMNS,
    find_direct_matches,
    find_outermost_matches,
    pair_fields,
    pair_keys,
    assign_section_tasks,
    build_seed_bundles,
    find_shared_pieces,
)
from dexloom.llm.seed_pairs import find_seed_pair_matches
from dexloom.llm.seeds import kmer_hashes, pick_seeds, word_hashes
from dexloom.llm.word_blocks import (
    SPAN_SCHEMA,
    FetchedSpans,
    map_spans,
    count_span_words,
    build_word_blocks,
)
from dexloom.operators.frames import prefilter_by_keys, union_all
from dexloom.operators.ordered import PRECEDING_ROWS_FRAME
from dexloom.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    low_disk_mode,
    materialize_temporarily,
)

# Target number of seeds or matches sorted per task, and estimated bytes of text per seed.
TASK_RECORDS = 1 << 20
WORD_BYTES = 5
# Very large documents are chained and aligned in sections of this many words, in separate tasks.
SECTION_WORDS = 1 << 15
# An alignment that reaches its span boundary is retried with a span this many times larger.
SPAN_GROWTH_FACTOR = 8

_PASSAGE_COLUMNS = (
    "key",
    "start",
    "end",
    "source",
    "source_start",
    "source_end",
    "edits",
    "identity",
)
_CHAIN_SCHEMA = f"spans array<{SPAN_SCHEMA}>, anchors array<int>"
_ALIGNMENT_SCHEMA = (
    f"spans array<{SPAN_SCHEMA}>, start int, end int, source_start int, source_end int, edits int,"
    " open_start boolean, open_end boolean, x int, y int"
)


def find_duplicate_passages(
    docs: DataFrame,
    min_words: int = 50,
    min_identity: float = 0.8,
    seed_words: int = 4,
) -> DataFrame:
    """Find passages of at least `min_words` words that also occur in a document with a smaller id.

    Words are split on ASCII whitespace and compared ignoring ASCII case. A passage covers words
    `start` to `end` of document `key` and `source_start` to `source_end` of the earlier `source`
    (both as in `corpus.row_key`). Its `identity` is 1 minus its word-level `edits` per word.
    Passages with different sources may overlap, as do the parts of one that spans several sections.

    Every word of an exact duplicate is covered by a passage. Every run of `seed_words` words is a
    seed, and a passage with 80% of its words unchanged always retains some four-word seeds. It can
    still be missed if even earlier documents contain those seeds together without the passage.
    Duplicates within one id are ignored, and rows with the same id and text count as one document.
    Null, empty and short texts have no passages.
    """
    texts = docs.select(
        row_key().alias("key"), text_or_empty().cast("binary").alias("text")
    )
    with low_disk_mode(docs.sparkSession):
        texts, key_mapping, total_bytes = _with_surrogate_keys(texts)
        passages = _find_passages(
            texts, total_bytes, min_words, min_identity, seed_words
        )
        for key_col in ("key", "source"):
            joined = passages.join(
                key_mapping.selectExpr(f"short AS {key_col}", "key AS whole"), key_col
            )
            passages = joined.withColumn(key_col, col("whole")).select(passages.columns)
        return materialize(passages)


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Return all rows with their `passages` removed from `text`. Source occurrences are kept."""
    removal_spans = passages.groupBy("key").agg(
        collect_set(struct("start", "end")).alias("cuts")
    )
    words_sql = r"regexp_extract_all(row.text, '\\s*\\S+\\s*', 0)"
    retained_sql = f"filter({words_sql}, (word, n) -> NOT exists(cuts, cut -> n >= cut.start AND n < cut.end))"
    text = expr(f"if(cuts IS NULL, row.text, array_join({retained_sql}, ''))")
    rows = wrap_rows(docs, key=row_key()).join(removal_spans, "key", "left")
    return unwrap_rows(rows.withColumn("text", text), "text")


def _with_surrogate_keys(texts: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Return the texts with surrogate (`short`) keys, the key mapping, and the total text bytes.

    Versions number each id's texts from 0, so they take no space in a seed when ids are unique.
    """
    version = row_number().over(Window.partitionBy("key.doc_id").orderBy("key")) - 1
    sizes = texts.groupBy("key").agg(F.sum(F.length("text")).alias("size"))
    key_mapping, metrics = materialize_with_metrics(
        sizes.withColumn(
            "short", struct("key.doc_id", version.cast("bigint").alias("version"))
        ),
        size=F.sum("size"),
        later=count_if(col("short.version") > 0),
    )
    surrogate_key = expr("struct(key.doc_id, 0L AS version)")
    if metrics["later"]:
        texts = texts.join(
            materialize(key_mapping.filter("short.version > 0")), "key", "left"
        )
        surrogate_key = coalesce("short", surrogate_key)
    return (
        texts.select(surrogate_key.alias("key"), "text"),
        key_mapping,
        metrics["size"] or 0,
    )


def _find_passages(
    texts: DataFrame, size: int, min_words: int, min_identity: float, seed_words: int
) -> DataFrame:
    tasks = task_count(texts.sparkSession, size // WORD_BYTES, TASK_RECORDS)
    bundle_seeds = partial(_bundle_seeds, tasks=tasks, k=seed_words, passage=min_words)
    shared_pieces, metrics = materialize_with_metrics(
        find_shared_pieces(
            map_batches(texts, bundle_seeds, BUNDLE_SCHEMA), tasks, SECTION_WORDS
        ),
        pieces=expr("count_if(NOT is_contested)"),
        contested_words=expr("nvl(sum(if(is_contested, size, 0)), 0)"),
    )
    pieces = shared_pieces.filter("NOT is_contested").drop("is_contested")
    max_edits = math.ceil(min_words * (1 - min_identity) / max(min_identity, 0.5))
    seed_pair_matches = find_seed_pair_matches(
        pieces, seed_words, min_words, max_edits, metrics["pieces"]
    )
    doc_keys, num_docs = materialize_with_count(pieces.select("key").distinct())

    with materialize_temporarily(
        build_word_blocks(prefilter_by_keys(texts, doc_keys, num_docs))
    ) as blocks:
        contested = shared_pieces.filter("is_contested")
        long_matches = _find_long_matches(
            contested, metrics["contested_words"], blocks, min_words
        )
        direct_matches = find_direct_matches(
            pieces, seed_words, min_words, min_identity
        )
        matches = materialize(direct_matches.unionByName(long_matches))
        chained = _chained(matches.unionByName(seed_pair_matches), margin=2 * min_words)
        chained, num_words = _prune_chains(chained, blocks, min_words)
        passages = _align_until_closed(
            chained, num_words, blocks, min_words, min_identity
        )
    return _drop_redundant_passages(passages, matches)


def _bundle_seeds(
    batches: Iterator[pa.RecordBatch], tasks: int, k: int, passage: int
) -> Iterator[list]:
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"])
    ):
        for seeds in pick_seeds(word_hashes(chunk["text"].to_pylist()), k, passage):
            yield from build_seed_bundles(chunk["key"], tasks, *seeds)


def _bundle_long_seeds(
    batch: pa.RecordBatch, spans: FetchedSpans, tasks: int, k: int
) -> Iterator[list]:
    keys, starts, _ = batch["spans"].flatten().flatten()
    span_idx, offset = ragged_index(spans.ends - spans.starts - k + 1)
    seeds = kmer_hashes(spans.words, k)[spans.starts[span_idx] + offset]
    positions = starts.to_numpy()[span_idx] + offset
    return build_seed_bundles(
        keys, tasks, span_idx, seeds, positions, *[np.zeros_like(seeds)] * 3
    )


def _find_long_matches(
    contested: DataFrame, words: int, blocks: DataFrame, length: int
) -> DataFrame:
    """Match each `length`-word window of the contested spans to the first document containing it.

    Of overlapping matches, only the outermost two are kept, since they cover all the others.
    """
    spans = contested.selectExpr(
        "array(struct(key, x AS start, x + size AS end)) AS spans"
    )
    tasks = task_count(spans.sparkSession, words // 2, TASK_RECORDS)
    bundle_seeds = partial(_bundle_long_seeds, tasks=tasks, k=length)
    seeds = map_spans(
        spans,
        words,
        blocks,
        bundle_seeds,
        BUNDLE_SCHEMA,
        sides=1,
        task_words=2 * TASK_RECORDS,
    )
    matches = find_outermost_matches(seeds, tasks, SECTION_WORDS, length)
    return matches.withColumn("weight", lit(length))


def _chained(matches: DataFrame, margin: int) -> DataFrame:
    """Return one row per chain of matches, with its `spans` in both documents padded by `margin`.

    `anchors` interleaves x and y. `weight` is the document pair's total match weight in the section.
    """
    tasks = task_count(matches.sparkSession, matches.count(), TASK_RECORDS // 2)
    # A word is in a bounded number of seeds and pairs, so section length bounds the match count.
    bundle_matches = partial(_bundle_matches, tasks=tasks, section_words=SECTION_WORDS)
    matches = matches.select(*pair_fields(), "x", "y", "weight").filter(
        "doc_id <> source_id"
    )
    build_chains = partial(_build_chain_rows, section_words=SECTION_WORDS)
    schema = f"{PAIR_SCHEMA}, x int, y int, last_x int, last_y int, anchors array<int>, weight bigint"
    chained = materialize(
        map_bundles(
            map_batches(matches, bundle_matches, BUNDLE_SCHEMA),
            tasks,
            build_chains,
            schema,
        )
    )
    span_exprs = (
        f"struct({key_col} AS key, greatest({position_col} - {margin}, 0) AS start,"
        f" last_{position_col} + {margin} AS end)"
        for key_col, position_col in (("key", "x"), ("source", "y"))
    )
    chained = chained.select("*", *pair_keys())
    return chained.selectExpr(
        f"array({', '.join(span_exprs)}) AS spans", "anchors", "weight"
    )


def _bundle_matches(
    batches: Iterator[pa.RecordBatch], tasks: int, section_words: int
) -> Iterator[list]:
    for batch in batches:
        fields = [column.to_numpy().astype(np.int64) for column in batch.columns]
        yield from encode_bundles(
            assign_section_tasks(*fields[:2], fields[4] // section_words, tasks), fields
        )


def _build_chain_rows(matches: np.ndarray, section_words: int) -> Iterator[list]:
    matches = matches.take(stable_argsort(*matches), axis=1)
    *pair, x, y, weight = matches.compress(
        np.roll(run_starts(*matches[:-1]), -1), axis=1
    )
    group_ids = np.cumsum(run_starts(*pair, x // section_words)) - 1
    order, starts = chain_order(group_ids, x, y, weight)
    offsets = np.append(starts, len(order))
    first = order[starts]
    last = order[offsets[1:] - 1]
    anchors = pa.ListArray.from_arrays(
        2 * offsets, np.column_stack([x, y])[order].ravel()
    )
    weights = np.bincount(group_ids, weight).astype(np.int64)[group_ids[first]]
    yield [
        *(field[first] for field in (*pair, x, y)),
        x[last],
        y[last],
        anchors,
        weights,
    ]


def _to_local_chains(batch: pa.RecordBatch, spans: FetchedSpans) -> Chains:
    """Return a task's chains with anchors converted to offsets into its fetched words."""
    requested_bounds = (
        field.to_numpy() for field in batch["spans"].flatten().flatten()[1:]
    )
    start, end, low, high = (
        bound.reshape(-1, 2).T
        for bound in (*requested_bounds, spans.starts, spans.ends)
    )
    anchor_counts = batch["anchors"].value_lengths().to_numpy() // 2
    anchors = batch["anchors"].flatten().to_numpy().reshape(-1, 2)
    anchors = anchors + np.repeat((low - start).T, anchor_counts, axis=0)
    return Chains(
        spans.words,
        anchors,
        anchor_counts,
        low,
        high,
        start > 0,
        high - low == end - start,
    )


def _prune_chains(
    chained: DataFrame, blocks: DataFrame, min_words: int
) -> tuple[DataFrame, int]:
    """Drop chains whose one-byte word hashes prove that they cannot align `min_words` words.

    Returns the remaining chains and their total span length (see `count_span_words`).
    """
    is_low_weight = col("weight") < min_words
    word_counts = dict(chained.groupBy(is_low_weight).agg(count_span_words()).collect())
    low_weight_words = word_counts.get(True, 0)
    high_weight_words = word_counts.get(False, 0)
    low_weight, high_weight = (
        chained.filter(cond).drop("weight") for cond in (is_low_weight, ~is_low_weight)
    )
    prune_batch = partial(_prune_chain_batch, min_words=min_words)
    candidates = map_spans(
        low_weight,
        low_weight_words,
        blocks,
        prune_batch,
        _CHAIN_SCHEMA,
        task_words=32 * TASK_RECORDS,
        as_marks=True,
    )
    candidates, metrics = materialize_with_metrics(candidates, words=count_span_words())
    return high_weight.unionByName(candidates), high_weight_words + metrics["words"]


def _prune_chain_batch(
    batch: pa.RecordBatch, spans: FetchedSpans, min_words: int
) -> Iterator[list]:
    candidates = batch.filter(
        can_reach_min_words(_to_local_chains(batch, spans), min_words)
    )
    yield [candidates["spans"], candidates["anchors"]]


def _align_batch(
    batch: pa.RecordBatch, spans: FetchedSpans, min_words: int
) -> Iterator[list]:
    chain_idx, *alignment_fields = align_chains(
        _to_local_chains(batch, spans), min_words
    )
    start, end, source_start, source_end, edits, open_start, open_end, x, y = (
        alignment_fields
    )
    offsets = spans.starts - batch["spans"].flatten().field("start").to_numpy()
    doc_offset, source_offset = offsets.reshape(-1, 2)[chain_idx].T
    bounds = (
        start - doc_offset,
        end - doc_offset,
        source_start - source_offset,
        source_end - source_offset,
    )
    open_flags = (open_start > 0, open_end > 0)
    anchor = (x - doc_offset, y - source_offset)
    yield [batch["spans"].take(chain_idx), *bounds, edits, *open_flags, *anchor]


def _alignments(
    chained: DataFrame,
    words: int,
    blocks: DataFrame,
    min_words: int,
    min_identity: float,
) -> DataFrame:
    """Align the chains and keep alignments that meet both thresholds (`is_good`) or are open.

    An alignment is open on a side where it may extend into words that were not fetched.
    """
    meets_thresholds = (col("end") - col("start") >= min_words) & (
        col("identity") >= min_identity
    )
    return (
        map_spans(
            chained,
            words,
            blocks,
            partial(_align_batch, min_words=min_words),
            _ALIGNMENT_SCHEMA,
        )
        .selectExpr("*", "spans[0].key AS key", "spans[1].key AS source")
        .select("*", *pair_fields())
        .selectExpr(
            *PAIR_COLUMNS,
            *("start", "end", "source_start", "source_end", "edits"),
            "1 - edits / greatest(end - start, source_end - source_start, 1) AS identity",
            *("open_start", "open_end"),
            "if(open_start OR open_end, spans, NULL) AS spans",
            "if(open_start OR open_end, array(x, y), NULL) AS anchor",
        )
        .withColumn("is_good", meets_thresholds)
        .filter("is_good OR open_start OR open_end")
    )


def _align_until_closed(
    chained: DataFrame,
    words: int,
    blocks: DataFrame,
    min_words: int,
    min_identity: float,
) -> DataFrame:
    """Align the chains, retrying with wider spans until no alignment is open.

    Only document pairs with an open alignment continue to the next iteration.
    """
    align = partial(_alignments, min_words=min_words, min_identity=min_identity)
    results = []
    is_open = col("open_start") | col("open_end")
    pair_is_open = F.max(is_open).over(Window.partitionBy(*PAIR_COLUMNS))
    alignments = align(chained, words, blocks)
    while True:
        alignments = _close_superseded_alignments(alignments).withColumn(
            "goes_on", pair_is_open
        )
        alignments = alignments.withColumn("is_passage", _is_maximal_passage()).filter(
            "goes_on OR is_passage"
        )
        alignments, metrics = materialize_with_metrics(
            alignments, open=count_if(is_open)
        )
        results.append(
            alignments.filter("NOT goes_on")
            .select("*", *pair_keys())
            .select(*_PASSAGE_COLUMNS)
        )
        if not metrics["open"]:
            return union_all(results)
        alignments = alignments.filter("goes_on").drop("goes_on", "is_passage")
        expanded, span_metrics = materialize_with_metrics(
            _expand_open_spans(alignments.filter(is_open)), words=count_span_words()
        )
        doc_keys = expanded.select(explode("spans.key").alias("key")).distinct()
        realigned = align(
            expanded,
            span_metrics["words"],
            prefilter_by_keys(blocks, doc_keys, 2 * metrics["open"]),
        )
        closed_flags = dict.fromkeys(("open_start", "open_end"), lit(False))
        alignments = (
            alignments.filter("is_good")
            .withColumns(closed_flags)
            .unionByName(realigned)
        )


def _close_superseded_alignments(found: DataFrame) -> DataFrame:
    """Close an alignment on a side where another overlaps it in both texts and extends further.

    Both alignments must meet the thresholds (`is_good`).
    """
    overlap_sql = "other.source_start < source_end AND other.source_end > source_start"
    for open_col, near_bound, far_bound in (
        ("open_start", "start", "end"),
        ("open_end", "-end", "-start"),
    ):
        window = Window.partitionBy(*PAIR_COLUMNS).orderBy(expr(near_bound))
        window = window.rangeBetween(Window.unboundedPreceding, -1)
        span = expr(
            f"if(is_good, struct({far_bound} AS far, source_start, source_end), NULL)"
        )
        is_superseded = expr(f"is_good AND other.far > {near_bound} AND {overlap_sql}")
        found = found.withColumn("other", F.max(span).over(window))
        found = found.withColumn(
            open_col, col(open_col) & ~is_superseded.eqNullSafe(True)
        ).drop("other")
    return found


def _expand_open_spans(found: DataFrame) -> DataFrame:
    """Convert alignments back to chains, expanding their spans on the open sides."""
    padding_sql = f"{SPAN_GROWTH_FACTOR - 1}L * array_max(transform(spans, span -> span.end - span.start))"
    start_sql = "int(greatest(span.start - if(open_start, more, 0), 0)) AS start"
    end_sql = "int(span.end + if(open_end, more, 0)) AS end"
    return (
        found.withColumn("more", expr(padding_sql))
        .groupBy(
            expr(
                f"transform(spans, span -> struct(span.key, {start_sql}, {end_sql})) AS spans"
            )
        )
        .agg(flatten(sort_array(collect_set("anchor"))).alias("anchors"))
    )


def _is_maximal_passage() -> Column:
    """Flag `is_good` alignments that no other `is_good` alignment of the same pair contains."""
    window = Window.partitionBy(*PAIR_COLUMNS).orderBy(
        "start", desc("end"), "edits", "source_start", "source_end"
    )
    max_preceding_end = F.max(expr("if(is_good, end, NULL)")).over(
        window.rowsBetween(*PRECEDING_ROWS_FRAME)
    )
    return col("is_good") & (coalesce(max_preceding_end, lit(-1)) < col("end"))


def _drop_redundant_passages(
    passages: DataFrame, primary_matches: DataFrame
) -> DataFrame:
    """Drop a passage if its source matched only via seed pairs and another passage contains it."""
    primary_pairs = primary_matches.select(
        "key", "source", lit(True).alias("is_first")
    ).distinct()
    window = Window.partitionBy("key").orderBy(
        "start", desc("end"), desc("is_first"), "edits", "source"
    )
    return (
        passages.join(primary_pairs, ["key", "source"], "left")
        .withColumn(
            "covered", F.max("end").over(window.rowsBetween(*PRECEDING_ROWS_FRAME))
        )
        .filter("is_first OR covered IS NULL OR covered < end")
        .select(*passages.columns)
    )
