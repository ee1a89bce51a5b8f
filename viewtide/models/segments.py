"""Cluster videos by views, likes and comments using k-means."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtide.schemas import TOTAL_COLUMNS

_FEATURE_NAMES = ("views", "likes", "comments")

Centroid = Sequence[float]


def _nearest_centroid(centroids: Sequence[Centroid]) -> Column:
    """Return the nearest centroid as a struct of its squared ``distance``, ``segment`` and coordinates."""
    candidates = (
        F.struct(
            sum(
                (F.col(feature) - value) ** 2
                for feature, value in zip(_FEATURE_NAMES, centroid)
            ).alias("distance"),
            F.lit(segment).alias("segment"),
            *(
                F.lit(value).alias(f"centre_{feature}")
                for feature, value in zip(_FEATURE_NAMES, centroid)
            ),
        )
        for segment, centroid in enumerate(centroids)
    )
    return F.array_min(F.array(*candidates))


def _fit_centroids(points: DataFrame, k: int, seed: int) -> list[Centroid]:
    """Return the sorted centroids of ``k`` non-empty clusters; fewer only if there are fewer distinct points."""
    vectors = points.select(array_to_vector(F.array(*_FEATURE_NAMES)).alias("features"))
    # The block solver, which Spark may select automatically, fails if it finds fewer than k centroids.
    model = KMeans(k=k, seed=seed, tol=0.02, solver="row").fit(vectors)
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    if len(centroids) == k and all(model.summary.clusterSizes):
        return sorted(centroids)
    # K-means can produce empty clusters. Drop them and reseed from the point farthest from its centroid.
    while True:
        assignments = points.select(
            *_FEATURE_NAMES, _nearest_centroid(centroids).alias("nearest")
        )
        farthest_expr = F.max(F.struct("nearest.distance", *_FEATURE_NAMES))
        non_empty_segments, farthest_point = assignments.agg(
            F.collect_set("nearest.segment"), farthest_expr
        ).first()
        centroids = [centroids[segment] for segment in non_empty_segments]
        if len(centroids) == k or farthest_point["distance"] < 1e-24:
            return sorted(centroids)
        centroids.append([farthest_point[feature] for feature in _FEATURE_NAMES])


def segment_videos(gold: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Return each video's ``segment`` and its centroid. Segments are numbered in ascending order of views.

    Counters span many orders of magnitude, so distances are computed on a log scale.
    """
    log_features = (
        F.log1p(F.greatest(total, F.lit(0))).alias(feature)
        for feature, total in zip(_FEATURE_NAMES, TOTAL_COLUMNS)
    )
    points = gold.select("video_id", *log_features)
    centroids = (
        [[0.0] * len(_FEATURE_NAMES)]
        if points.isEmpty()
        else _fit_centroids(points, k, seed)
    )
    return points.select(
        "video_id", F.inline(F.array(_nearest_centroid(centroids)))
    ).drop("distance")
