"""Style similarity and clustering on log-scaled diamond weight, diamond count and gross weight."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from bezelbook.models.fitting import feature_vector, repartition_deterministically
from bezelbook.operators.neighbours import find_nearest_neighbours
from bezelbook.operators.ordering import get_first_rows
from bezelbook.staging import stage

MEASURES = ("diamond_wt", "diamond_pcs", "gross_wt")
FEATURE_COLUMNS = [f"log_{name}" for name in MEASURES]

_SEED = 7
_SCALE_DECIMALS = 10


def build_style_features(master: DataFrame) -> DataFrame:
    """Compute `FEATURE_COLUMNS` from each style's first master row, if all measures are positive."""
    log_features = [
        F.log(measure).alias(feature)
        for measure, feature in zip(MEASURES, FEATURE_COLUMNS)
    ]
    return (
        get_first_rows(master, ["style_code"], ["master_pos"])
        .select("style_code", "main_group", "gross_wt", *log_features)
        .dropna(subset=["style_code", *FEATURE_COLUMNS])
    )


def find_substitutes(master: DataFrame, k: int = 3) -> DataFrame:
    """Return each style's `k` nearest neighbours within its category, ranked by distance."""
    points = (
        build_style_features(master)
        .select(
            F.col("main_group").alias("group"),
            F.col("style_code").alias("id"),
            *FEATURE_COLUMNS,
        )
        .filter(F.col("group").isNotNull())
    )
    neighbours = find_nearest_neighbours(points, FEATURE_COLUMNS, k)
    return neighbours.toDF("style_code", "place", "substitute_code", "distance")


def workshop_classes(master: DataFrame, num_clusters: int = 8) -> DataFrame:
    """Return each style's k-means `cluster` and centroid `distance`, using standardised features.

    Clusters are numbered from 0 by ascending mean gross weight. No cluster is empty, provided
    there are at least `num_clusters` distinct points.
    """
    styles = _standardise(stage(build_style_features(master)))
    points = stage(styles.groupBy(*FEATURE_COLUMNS).agg(F.count("*").alias("styles")))
    num_points = points.count()
    if num_points == 0:
        return styles.select(
            "style_code", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance")
        )

    assigned = styles.withColumn(
        "centre", _nearest(_fit_centroids(points, num_points, num_clusters))
    )
    centroid = F.array(
        *[F.round(F.avg(feature), _SCALE_DECIMALS) for feature in FEATURE_COLUMNS]
    ).alias("point")
    cluster_means = assigned.groupBy("centre").agg(
        F.avg("gross_wt").alias("gross_wt"), centroid
    )
    sorted_means = sorted(
        cluster_means.collect(), key=lambda row: (row.gross_wt, row.centre)
    )
    cluster = (
        F.array_position(F.lit([row.centre for row in sorted_means]), F.col("centre"))
        - 1
    )
    assigned_centroid = F.lit([row.point for row in sorted_means])[F.col("cluster")]
    distance = F.sqrt(
        _squared_distance([assigned_centroid[i] for i in range(len(FEATURE_COLUMNS))])
    )
    return assigned.withColumn("cluster", cluster.cast("int")).select(
        "style_code", "cluster", distance.alias("distance")
    )


def _standardise(styles: DataFrame) -> DataFrame:
    moments = [
        F.array(F.avg(feature), F.stddev_pop(feature)) for feature in FEATURE_COLUMNS
    ]
    scaled = {}
    for feature, stats in zip(FEATURE_COLUMNS, styles.agg(*moments).first()):
        mean, stddev = (round(value or 0.0, _SCALE_DECIMALS) for value in stats)
        scaled[feature] = (F.col(feature) - mean) / stddev if stddev else F.lit(0.0)
    return styles.withColumns(scaled)


def _fit_centroids(
    points: DataFrame, num_points: int, num_clusters: int
) -> list[Sequence[float]]:
    """Fit up to `num_clusters` centroids, reseeding any whose cluster is empty."""
    if num_points <= num_clusters:
        return sorted(points.select(*FEATURE_COLUMNS).collect())
    train_df = repartition_deterministically(
        points, FEATURE_COLUMNS, num_points
    ).withColumn("features", feature_vector(FEATURE_COLUMNS))
    model = KMeans(
        k=num_clusters, weightCol="styles", seed=_SEED, maxIter=40, tol=0.005
    ).fit(train_df)
    centres = [centre.tolist() for centre in model.clusterCenters()]
    while True:
        non_empty_clusters = points.select(_nearest(centres)).distinct().collect()
        centres = [centres[index] for (index,) in sorted(non_empty_clusters)]
        if len(centres) == num_clusters:
            return centres
        centres.append(_find_farthest_point(points, centres))


def _find_farthest_point(points: DataFrame, centres: Sequence[Sequence[float]]) -> Row:
    min_distance = F.array_min(F.array(*map(_squared_distance, centres)))
    return (
        points.orderBy(min_distance.desc(), *FEATURE_COLUMNS)
        .select(*FEATURE_COLUMNS)
        .first()
    )


def _nearest(centres: Sequence[Sequence[float]]) -> Column:
    distances = F.array(*map(_squared_distance, centres))
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _squared_distance(centre: Sequence[float | Column]) -> Column:
    return sum(
        (F.col(feature) - value) ** 2 for feature, value in zip(FEATURE_COLUMNS, centre)
    )
