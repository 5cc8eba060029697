"""User segmentation based on app usage patterns."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.conventions import USER
from eventmart.sources.scratch import materialize, materialized

# Each feature is the fraction of a user's log rows with the given event name.
SHARE_FEATURES = {
    "play_share": "play_progress",
    "scroll_share": "shelf_scroll",
    "search_share": "search",
    "detail_share": "detail_view",
    "rate_share": "rate",
}

_MAX_FIT_ATTEMPTS = 5

logger = logging.getLogger(__name__)


def cluster_users(log: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each user's event shares and k-means cluster (``segment``). All users are weighted equally."""
    shares = (
        F.count_if(F.col("event_name") == name) / F.count("*")
        for name in SHARE_FEATURES.values()
    )
    user_shares = materialize(
        log.filter(F.col(USER).isNotNull())
        .groupBy(USER)
        .agg(*shares)
        .toDF(USER, *SHARE_FEATURES)
    )
    features = array_to_vector(F.array(*SHARE_FEATURES))

    # Low-activity users share a few feature vectors, so fit on distinct points weighted by user count.
    with materialized(user_shares.groupBy(*SHARE_FEATURES).count()) as points:
        num_clusters = points.limit(num_segments).count()
        if num_clusters < num_segments:
            logger.warning(
                "Users have only %d distinct mixes, too few for %d segments.",
                num_clusters,
                num_segments,
            )
        if num_clusters < 2:
            return user_shares.withColumn("segment", F.lit(0).cast("long"))
        model = _fit(points.withColumn("features", features), num_clusters)
    predictions = model.transform(user_shares.withColumn("features", features))
    return predictions.select(
        *user_shares.columns, F.col("prediction").cast("long").alias("segment")
    )


def _fit(points: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed and more initialization steps in the rare case of an empty cluster."""
    for attempt in range(_MAX_FIT_ATTEMPTS):
        k_means = KMeans(
            k=num_clusters,
            weightCol="count",
            maxIter=100,
            initSteps=2 + 2 * attempt,
            seed=attempt,
        )
        model = k_means.fit(points)
        if all(model.summary.clusterSizes):
            return model
    logger.warning("A segment stayed empty in all %d attempts.", _MAX_FIT_ATTEMPTS)
    return model
