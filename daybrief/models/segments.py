"""Behavioural user segmentation, used as a reporting dimension alongside OS and source."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_min, array_position, count, log1p

from daybrief.functions import measures as m
from daybrief.operators.activity import filter_identified_activity, user_totals
from daybrief.periods import Period
from daybrief.storage.scratch import durable

FEATURE_COLUMNS = ("active_days", "views", "likes", "messages")
POINTS_PER_TASK = 200_000
# Cluster centres are rounded because their last digits depend on task completion order.
CENTRE_DECIMALS = 6


def user_segments(
    activity: DataFrame, period: Period, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each user's activity counts and k-means ``segment``, numbered from least to most active.

    Counts are log1p-transformed so that a few high-volume outliers do not form their own cluster.
    """
    user_days = user_totals(filter_identified_activity(activity, period), "event_date")
    users = durable(
        user_days.groupBy("user_id").agg(
            count("*").alias("active_days"), *m.sum_columns(*FEATURE_COLUMNS[1:])
        )
    )
    features = [log1p(name) for name in FEATURE_COLUMNS]
    centres = _fit_centres(users, features, num_segments, seed)
    distances = array(
        *(
            sum((x - c) ** 2 for x, c in zip(features, centre, strict=True))
            for centre in centres
        )
    )
    return users.withColumn(
        "segment", (array_position(distances, array_min(distances)) - 1).cast("int")
    )


def _fit_centres(
    users: DataFrame, features: list[Column], num_segments: int, seed: int
) -> list[list[float]]:
    """Fit k-means on the distinct points, weighted by user count, since there are far fewer points than users."""
    points = durable(users.groupBy(*FEATURE_COLUMNS).count())
    point_count = points.count()
    if point_count <= num_segments:
        return sorted(
            (list(row) for row in points.select(*features).collect()), key=sum
        ) or [[0.0] * len(features)]
    # K-means initialization samples by row position, so partition and sort by value to keep it deterministic.
    sorted_points = points.repartition(
        math.ceil(point_count / POINTS_PER_TASK), *FEATURE_COLUMNS
    ).sortWithinPartitions(*FEATURE_COLUMNS)
    vectors = sorted_points.select(
        array_to_vector(array(*features)).alias("features"), "count"
    )
    model = KMeans(
        k=num_segments, seed=seed, weightCol="count", maxIter=100, tol=0.005
    ).fit(vectors)
    return sorted(
        (centre.round(CENTRE_DECIMALS).tolist() for centre in model.clusterCenters()),
        key=sum,
    )
