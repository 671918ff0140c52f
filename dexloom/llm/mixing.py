"""Mix sources to target weights using built-in Spark functions.

Each source is first repeated for as many full epochs as fit its target size. The remainder is a
weighted sample without replacement (Efraimidis and Spirakis, 2006): each document gets an
exponential random key divided by its quality, and documents are selected in key order until the
target is reached.

Selection reduces to one cutoff key per source, so the documents themselves are never sorted.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    log2,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from dexloom.llm.corpus import unwrap_rows, text_or_empty, wrap_rows
from dexloom.operators.frames import with_columns_evaluated_once
from dexloom.operators.ordered import with_running_sum
from dexloom.sources.scratch import materialize, materialize_with_metrics

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MIN_QUALITY = 1e-6
# Prefix sums run across key bands, then within one band. A band holds at most 1/8000 of a source.
BUCKETS_PER_DOUBLING = 2048


def with_sampling_features(docs: DataFrame) -> DataFrame:
    """Add the columns `mix` needs: `size` in words, `quality`, and an `identity` hash for sampling.

    Quality is lexical diversity, log(1 + distinct words) / log(1 + words), which is near 1 for
    prose of any length and low for repetitive text.
    """
    rows = wrap_rows(
        docs, text=text_or_empty(), identity=xxhash64("doc_id", text_or_empty())
    )
    tokenized = with_columns_evaluated_once(
        rows, words=regexp_extract_all("text", lit(WORD_PATTERN), 0)
    )
    diversity = try_divide(log1p(size(array_distinct("words"))), log1p(size("words")))
    features = tokenized.withColumns(
        {"size": size("words").cast("bigint"), "quality": diversity}
    )
    return unwrap_rows(features, "size", "quality", "identity")


def assign_cyclic_weights(docs: DataFrame, pattern: tuple[float, ...]) -> DataFrame:
    """Assign each `source` a `weight` by cycling through `pattern` in code point order, nulls last.

    There may be as many sources as documents, so numbering is distributed over range partitions.
    """
    order = asc_nulls_last("source")
    partitioned = docs.select("source").distinct().repartitionByRange(order)
    sources = materialize(partitioned.withColumn("range", spark_partition_id()))
    numbered = with_running_sum(sources, [], col("range"), [order], lit(1), "number")
    weight = array(*map(lit, pattern))[(col("number") - 1) % len(pattern)]
    return numbered.select("source", weight.alias("weight"))


def mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each document's number of sampled `copies`, along with its `source_size` and `target`.

    A budget of `share` times the corpus size is split across sources by `weights` (source, weight).
    Each target is capped at `max_epochs` times the source size, and the excess is redistributed.
    Each source ends up within half a document of its target, and the result is deterministic.

    A null source is treated as a regular source. Sources without a positive weight get no copies.
    A null size counts as 0, and a null or non-positive quality as `MIN_QUALITY`. Rows with the same
    identity and quality, such as duplicates, are selected or skipped together as one document.

    Args:
        docs: Rows with a `source` and the columns added by `with_sampling_features`.
    """
    uniform = (shiftrightunsigned(xxhash64("identity", lit(seed)), 12) + 0.5) / 2.0**52
    rows = wrap_rows(
        docs,
        source=_source_join_key(),
        size=coalesce("size", lit(0)),
        key=-log(uniform) / greatest("quality", lit(MIN_QUALITY)),
    )
    band = floor(log2("key") * BUCKETS_PER_DOUBLING)
    sampling_keys = materialize(
        rows.select("source", "size", "key", band.alias("band"))
    )
    band_sizes = materialize(
        sampling_keys.groupBy("source", "band").agg(F.sum("size").alias("size"))
    )
    targets = _allocate_target_sizes(band_sizes, weights, share, max_epochs).selectExpr(
        "*",
        "coalesce(floor(try_divide(target, source_size)), 0) AS epochs",
        "target - epochs * source_size AS wanted",
    )
    plan = materialize(
        targets.join(
            _compute_sampling_cutoffs(sampling_keys, band_sizes, targets),
            "source",
            "left",
        )
    )
    copies = expr("int(epochs) + int(key <= cut_off IS TRUE)")
    mixed = rows.join(plan, "source").withColumn("copies", copies)
    return unwrap_rows(mixed, "source_size", "target", "copies")


def build_mixed_corpus(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return one row per document copy sampled by `mix`, with only the original columns."""
    rows = wrap_rows(docs, doc_id=col("doc_id"), text=col("text"), source=col("source"))
    mixed = mix(
        with_sampling_features(rows).drop("doc_id", "text"),
        weights,
        share,
        max_epochs,
        seed,
    )
    return unwrap_rows(mixed.select("row", explode(array_repeat(lit(0), "copies"))))


def _source_join_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return struct(col("source").alias("name"))


def _allocate_target_sizes(
    band_sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Allocate targets by raising the size per unit weight until uncapped sources fill the budget."""
    source_weights = weights.groupBy(_source_join_key().alias("source")).agg(
        F.sum(col("weight").cast("double")).alias("weight")
    )
    source_sizes = band_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources, metrics = materialize_with_metrics(
        source_sizes.join(source_weights.filter("weight > 0"), "source", "left").fillna(
            {"weight": 0.0}
        ),
        size=F.sum("source_size"),
    )
    budget = share * (metrics["size"] or 0)
    size_per_weight = 0.0
    weight = col("weight")
    max_size = col("source_size") * float(max_epochs)
    while True:
        is_capped = weight * size_per_weight >= max_size
        capped_size, uncapped_weight = sources.agg(
            F.sum(when(is_capped, max_size).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (budget - capped_size) / uncapped_weight <= size_per_weight
        ):
            target = least(max_size, weight * size_per_weight)
            return sources.select("source", "source_size", target.alias("target"))
        size_per_weight = (budget - capped_size) / uncapped_weight


def _compute_sampling_cutoffs(
    sampling_keys: DataFrame, band_sizes: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return the cutoff key per source that brings the sampled size closest to `wanted`."""

    def remaining_before_row(order_col: str) -> Column:
        running_total = F.sum("size").over(
            Window.partitionBy("source").orderBy(order_col)
        )
        return col("wanted") - (running_total - col("size"))

    cutoff_bands = materialize(
        band_sizes.join(targets.select("source", "wanted"), "source")
        .withColumn("wanted", remaining_before_row("band"))
        .filter("wanted > 0 AND wanted <= size")
        .drop("size")
    )
    grouped_keys = sampling_keys.join(cutoff_bands, ["source", "band"]).groupBy(
        "source", "band", "wanted", "key"
    )
    max_selected_key = F.max(when(col("wanted") * 2 >= col("size"), col("key")))
    band_start = F.pow(2.0, F.max("band") / BUCKETS_PER_DOUBLING)
    return (
        grouped_keys.agg(F.sum("size").alias("size"))
        .withColumn("wanted", remaining_before_row("key"))
        .groupBy("source")
        .agg(coalesce(max_selected_key, band_start).alias("cut_off"))
    )
