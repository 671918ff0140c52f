"""Set similarity join that finds all similar pairs without an all-pairs comparison.

Implements the exact Jaccard join of Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection" (2008). Members are sorted by ascending frequency. Two similar sets must share a member
in their prefixes, so only prefix members are used as join keys (prefix filtering). Very frequent
members, such as bots that appear in every set, fall outside the prefixes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from dexloom.operators.frames import join_skewed
from dexloom.operators.ordered import with_running_sum
from dexloom.sources.scratch import materialize, materialize_with_metrics

SETS_PER_TILE = 1_000
# Number of hash buckets used to order the equally frequent members of a large set.
TIE_BUCKETS = 64
# Bounds are relaxed by this much so that rounding error never drops a pair at the threshold.
ROUNDING_TOLERANCE = 1e-9


def find_similar_sets(members: DataFrame, threshold: float, min_size: int) -> DataFrame:
    """Return similar pairs (a, b, similarity), with a < b, of sets given as (owner, member) rows.

    Identical sets are deduplicated to one representative (`model`) before the search. Its pairs
    are then expanded to the duplicates, which therefore cost no more than the output rows they add.
    """
    members = materialize(members.distinct())
    grouped_sets, metrics = materialize_with_metrics(
        _group_identical_sets(members, min_size), most=F.max("count")
    )
    representatives = grouped_sets.filter("owner = model")
    pairs = _find_similar_pairs(
        members.join(representatives.select("owner", "size"), "owner"), threshold
    )
    if metrics["most"] == 1:
        return pairs

    self_pairs = representatives.filter("count > 1").selectExpr(
        "model AS a", "model AS b", "1D AS similarity"
    )
    left_expanded = (
        pairs.unionByName(self_pairs)
        .join(grouped_sets.selectExpr("model AS a", "owner"), "a")
        .withColumnRenamed("b", "model")
        .join(representatives.select("model", "count"), "model")
    )
    return (
        _meet(
            left_expanded,
            grouped_sets.select("model", "count", expr("owner AS other")),
            "model",
        )
        .filter("a <> model OR owner < other")
        .selectExpr(
            "least(owner, other) AS a", "greatest(owner, other) AS b", "similarity"
        )
    )


def _group_identical_sets(members: DataFrame, min_size: int) -> DataFrame:
    """Group identical sets that have at least `min_size` members.

    Return each set's `owner` and `size`, with its group's representative (`model`) and `count`.
    """
    digests = (bit_xor(xxhash64(lit(n), "member")).alias(f"digest{n}") for n in (0, 1))
    sets = members.groupBy("owner").agg(count("*").alias("size"), *digests)
    sets = sets.filter(col("size") >= min_size)
    dedup_keys = ["size", "digest0", "digest1"]
    groups = sets.groupBy(*dedup_keys).agg(
        F.min("owner").alias("model"), count("*").alias("count")
    )
    return join_skewed(sets, groups, dedup_keys).drop("digest0", "digest1")


def _find_similar_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """Verify candidate pairs by looking up each member of the smaller set in the larger set."""
    frequencies = members.groupBy("member").count()
    counted = materialize(
        join_skewed(members, frequencies.filter("count > 1"), "member")
    )
    frequency_desc = struct(-col("count"), pmod(F.hash("member"), TIE_BUCKETS))
    ordered = with_running_sum(
        counted, ["owner"], frequency_desc, ["member"], lit(1), "left"
    )
    shared_members = counted.select("owner", "member")
    return (
        materialize(_generate_candidate_pairs(materialize(ordered), threshold))
        .join(shared_members.toDF("other", "member"), "other")
        .join(shared_members, ["owner", "member"])
        .groupBy(
            least("owner", "other").alias("a"), greatest("owner", "other").alias("b")
        )
        .agg(expr("count(*) / (max(size + other_size) - count(*)) AS similarity"))
        .filter(col("similarity") >= threshold)
    )


def _generate_candidate_pairs(ordered: DataFrame, threshold: float) -> DataFrame:
    """Return the (`owner`, `other`) pairs that could reach the threshold, with `other` no larger.

    The overlap of two sets is bounded by the number of members remaining (`left`) in either set,
    starting at their rarest shared member. This bound must reach the minimum overlap for their
    sizes, which also filters out most members before the join.
    """
    bound = threshold - ROUNDING_TOLERANCE
    overlap_ratio = bound / (1 + bound)
    remaining = col("left")
    size = col("size")
    probe_prefixes = ordered.filter(remaining >= bound * size)
    index_prefixes = ordered.filter(remaining >= 2 * overlap_ratio * size).selectExpr(
        "member", "count", "owner AS other", "size AS other_size", "left AS other_left"
    )
    return (
        _meet(probe_prefixes, index_prefixes, "member")
        .filter("other_size < size OR other_size = size AND other < owner")
        .filter(
            least(remaining, "other_left") >= overlap_ratio * (size + col("other_size"))
        )
        .select("owner", "other", "size", "other_size")
        .distinct()
    )


def _meet(rows: DataFrame, crowd: DataFrame, key: str) -> DataFrame:
    """Join `rows` to `crowd` on `key`, salting high-`count` keys to spread them across tasks."""
    num_salts = ceil(col("count") / SETS_PER_TILE)
    salted = rows.withColumn("tile", pmod(xxhash64("owner"), num_salts))
    replicated = crowd.withColumn("tile", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated.drop("count"), [key, "tile"])
