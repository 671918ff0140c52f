"""Item-based token recommendations, learned from the order in which traders first trade tokens.

Two tokens are neighbours if a trader first traded one immediately before or after the other. This
needs two rows per trader and token, whereas counting all co-traded pairs would be quadratic for a
bot that trades everything. A token's score is its overall popularity plus its highest affinity as
a neighbour of any of the trader's tokens. Popularity dominates when data is sparse.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, struct, substring

from dexloom.config import DAY, TRAINING_CUTOFF
from dexloom.models import base
from dexloom.operators import trades
from dexloom.operators.frames import join_skewed, union_all
from dexloom.operators.ordered import get_time_slice, with_running_sum
from dexloom.session import run_concurrently
from dexloom.sources import scratch
from dexloom.sources.tables import Tables

# Weight of the popularity prior, as an equivalent number of observed neighbours.
PRIOR_STRENGTH = 50
# Tokens with tied scores are bucketed for ranking by a prefix of this length.
TIE_BUCKET_PREFIX_LENGTH = 4
# Each iteration multiplies the search depth in the remaining neighbour lists by this factor.
DEPTH_GROWTH_FACTOR = 8


def _with_score_rank(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rank each key's tokens from 1 by descending `score`, breaking ties by ascending token."""
    tie_bucket = substring("token", 1, TIE_BUCKET_PREFIX_LENGTH)
    score_bucket = struct((-col("score")).alias("order"), tie_bucket.alias("tie"))
    return with_running_sum(scored, keys, score_bucket, ["token"], lit(1), "place")


def _with_recency_rank(interactions: DataFrame) -> DataFrame:
    """Rank each trader's tokens from 1 by first trade time, most recent first."""
    time_slice_desc = -get_time_slice(interactions, "first_at")
    order = [desc("first_at"), "token"]
    return with_running_sum(
        interactions, ["trader"], time_slice_desc, order, lit(1), "recency"
    )


def _compute_popularity(interactions: DataFrame, num_interactions: int) -> DataFrame:
    """Compute each token's `traders` count, share of interactions (`score`) and rank (`place`)."""
    trader_counts = interactions.groupBy("token").agg(F.count("*").alias("traders"))
    return _with_score_rank(
        trader_counts.withColumn("score", col("traders") / num_interactions), []
    )


def _score_neighbours(interactions: DataFrame, popularity: DataFrame) -> DataFrame:
    """Compute the `score` and rank (`place`) of each neighbouring `token` per `anchor`."""
    previous = interactions.selectExpr(
        "trader", "recency - 1 AS recency", "token AS earlier"
    )
    pair_counts = (
        interactions.join(previous, ["trader", "recency"])
        .selectExpr("stack(2, token, earlier, earlier, token) AS (anchor, token)")
        .groupBy("anchor", "token")
        .count()
    )
    scored = (
        join_skewed(
            popularity.selectExpr("token AS anchor", "traders"), pair_counts, "anchor"
        )
        .join(popularity.select("token", "score"), "token")
        .selectExpr(
            "anchor",
            "token",
            f"score + count / (2 * traders + {PRIOR_STRENGTH}) AS score",
        )
    )
    return _with_score_rank(scratch.materialize(scored), ["anchor"])


def recommend_tokens(history: DataFrame, count: int = 5) -> DataFrame:
    """Return the top `count` tokens that each sender in `history` has not yet traded.

    The search is exact without scoring every trader-token pair. A trader with n tokens needs only
    the n + `count` most popular tokens. The neighbours of each traded token are scanned in rank
    order, stopping once they can no longer enter the trader's top `count`.
    """
    history = history.dropna(subset=["sender", "created_at"]).withColumnRenamed(
        "sender", "trader"
    )
    first_trades, num_interactions = scratch.materialize_with_count(
        trades.token_sides(history)
        .groupBy("trader", "token")
        .agg(F.min("created_at").alias("first_at"))
    )
    interactions, popularity = run_concurrently(
        history.sparkSession,
        lambda: scratch.materialize(_with_recency_rank(first_trades)),
        lambda: scratch.materialize(
            _compute_popularity(first_trades, num_interactions)
        ),
    )
    traders = history.select("trader").distinct()
    ranks = traders.selectExpr(
        "trader", f"explode(sequence(1, {count})) AS place"
    ).unionByName(interactions.selectExpr("trader", f"recency + {count} AS place"))
    neighbours = scratch.materialize(_score_neighbours(interactions, popularity))
    top_tokens = ranks.join(popularity, "place")
    anchors = interactions.selectExpr("trader", "token anchor")
    prev_depth = 0
    depth = count
    anchors_remaining = True
    while anchors_remaining:
        page = neighbours.filter(col("place").between(prev_depth + 1, depth))
        candidates = union_all([top_tokens, anchors.join(page, "anchor")])
        top_tokens = scratch.materialize(
            _select_top_unseen_tokens(candidates, interactions, count)
        )
        thresholds = top_tokens.groupBy("trader").agg(F.min("score").alias("bar"))
        next_candidates = anchors.join(
            neighbours.filter(col("place") == depth + 1), "anchor"
        )
        anchors, anchors_remaining = scratch.materialize_with_count(
            join_skewed(next_candidates, thresholds, "trader")
            .filter("score >= bar")
            .select("trader", "anchor")
        )
        prev_depth = depth
        depth = depth * DEPTH_GROWTH_FACTOR
    return top_tokens


def _select_top_unseen_tokens(
    offers: DataFrame, interactions: DataFrame, count: int
) -> DataFrame:
    rank_window = Window.partitionBy("trader").orderBy(desc("score"), "token")
    return (
        union_all(
            [offers, interactions.selectExpr("trader", "token", "true AS is_own")]
        )
        .groupBy("trader", "token")
        .agg(F.max("score").alias("score"), F.max("is_own").alias("is_own"))
        .filter("is_own IS NULL")
        .withColumn("suggestion_rank", row_number().over(rank_window))
        .filter(col("suggestion_rank") <= count)
        .select("trader", "suggestion_rank", "token", "score")
    )


def token_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: int = TRAINING_CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Recommend five new tokens per trader, and report how many were traded on the held-out day."""
    swaps = Tables(spark, data_dir).swaps
    created_at = col("created_at")
    holdout_swaps = trades.token_sides(
        swaps.filter((created_at >= cutoff) & (created_at < cutoff + DAY))
    )
    ground_truth = holdout_swaps.selectExpr(
        "sender AS trader", "token", "true AS is_hit"
    ).distinct()
    recommendations, metrics = scratch.materialize_with_metrics(
        recommend_tokens(swaps.filter(created_at < cutoff)).join(
            ground_truth, ["trader", "token"], "left"
        ),
        suggestions=F.count("*"),
        hits=F.count("is_hit"),
    )
    base.report_metrics(spark, metrics, model_dir or scratch.new_folder(spark))
    return recommendations.select("trader", "suggestion_rank", "token", "score")
