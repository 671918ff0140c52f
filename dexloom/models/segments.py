"""Trader segmentation with k-means on trade frequency, token diversity and volume."""

from dataclasses import asdict, dataclass

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count_distinct,
    expr,
    log1p,
    stddev_pop,
    when,
)

from dexloom.config import MARKET, Market
from dexloom.functions.amounts import sum_or_zero, to_whole_tokens
from dexloom.functions.clock import utc_day
from dexloom.models import base
from dexloom.operators import trades
from dexloom.sources import files, scratch
from dexloom.sources.tables import Tables

PROFILE_FEATURES = ("swaps", "tokens", "active_days", "volume_native")


@dataclass(frozen=True)
class SegmentModel:
    """Cluster centroids over the log-transformed, standardised `PROFILE_FEATURES`."""

    means: list[float]
    scales: list[float]
    centres: list[list[float]]

    def point(self) -> list[Column]:
        """Return the log-transformed, standardised feature columns of a trader profile."""
        return [
            (log1p(name) - mean) * scale
            for name, mean, scale in zip(PROFILE_FEATURES, self.means, self.scales)
        ]

    def assign(self, traders: DataFrame) -> DataFrame:
        """Add the nearest centroid's `segment` to each profile, even for traders unseen in training."""
        features = self.point()
        distances = array(
            *(
                sum((x - c) * (x - c) for x, c in zip(features, centroid))
                for centroid in self.centres
            )
        )
        nearest_index = array_position(distances, array_min(distances)) - 1
        return traders.withColumn("segment", nearest_index.cast("int"))


def build_trader_profiles(swaps: DataFrame, market: Market = MARKET) -> DataFrame:
    """Aggregate swaps into one row of `PROFILE_FEATURES` per `trader`."""
    is_native_amount = (col("token") == market.native_token) & (col("amount_token") > 0)
    volume = sum_or_zero(when(is_native_amount, col("amount_token")))
    return (
        trades.explode_legs(swaps.filter("sender IS NOT NULL"))
        .groupBy(col("sender").alias("trader"))
        .agg(
            expr("count_if(direction = 'sell') AS swaps"),
            count_distinct("token").alias("tokens"),
            count_distinct(utc_day(col("created_at"))).alias("active_days"),
            to_whole_tokens(volume, market.native_decimals).alias("volume_native"),
        )
    )


def fit_segment_model(traders: DataFrame, count: int = 4) -> SegmentModel:
    """Fit k-means to trader profiles. Segments are numbered from least to most active."""
    log_features = [log1p(name) for name in PROFILE_FEATURES]
    stats = traders.agg(
        array(*map(avg, log_features)), array(*map(stddev_pop, log_features))
    )
    means, stddevs = stats.first()
    scales = [1 / stddev if stddev and stddev > 1e-9 else 0.0 for stddev in stddevs]
    baseline = SegmentModel(
        [mean or 0.0 for mean in means], scales, [[0.0] * len(PROFILE_FEATURES)]
    )
    if not any(scales):
        return baseline
    features = base.assemble_features(
        traders.select(*baseline.point()).toDF(*PROFILE_FEATURES), PROFILE_FEATURES
    )
    model = KMeans(k=count, seed=1, maxIter=50, tol=0.01).fit(features)
    return SegmentModel(
        baseline.means, scales, sorted(c.tolist() for c in model.clusterCenters())
    )


def trader_segments(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    market: Market = MARKET,
) -> DataFrame:
    """Return each trader's profile and segment, saving the fitted model under `model_dir`."""
    traders = scratch.materialize(
        build_trader_profiles(Tables(spark, data_dir).swaps, market)
    )
    model = fit_segment_model(traders)
    files.save_json(
        spark, asdict(model), f"{model_dir or scratch.new_folder(spark)}/model"
    )
    return model.assign(traders)
