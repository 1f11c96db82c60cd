"""Cluster days into weather types with k-means, as an alternative to fixed temperature bands."""

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    least,
    lit,
    stddev_pop,
    struct,
    when,
    xxhash64,
)

from raincheck.errors import RaincheckError
from raincheck.functions.numbers import varies
from raincheck.operators.checkpoints import store_and_count, materialize, observing
from raincheck.operators.frames import create_local_dataframe
from raincheck.plans.weather import MEASURES

_NUM_RESTARTS = 20


class WeatherTypes(NamedTuple):
    """Station-days labelled with ``weather_type``, and each type's day count and means in metric units."""

    days: DataFrame
    means: DataFrame


def cluster_weather_types(
    station_weather: DataFrame,
    num_types: int = 5,
    seed: int = 0,
    num_partitions: int = 16,
) -> WeatherTypes:
    """Cluster the days that have both temperatures, on standardised measures. Type 1 is the coldest.

    Readings have a precision of 0.1, so there are far fewer distinct points than days. K-means runs on
    the distinct points, weighted by day count, and the days are labelled in a single final pass.
    The fit always uses ``num_partitions`` tasks. Like the seed, that value affects the initialisation.
    """
    days, metrics = observing(
        materialize,
        station_weather.dropna(subset=["min_temp_c", "max_temp_c"]),
        **{f"mean_{name}": avg(name) for name in MEASURES},
        **{f"spread_{name}": when(varies(name), stddev_pop(name)) for name in MEASURES},
    )
    scaled_features = [
        (
            (col(name) - metrics[f"mean_{name}"]) / metrics[f"spread_{name}"]
            if metrics[f"spread_{name}"]
            else lit(0.0)
        )
        for name in MEASURES
    ]
    # K-means samples per partition, so partitioning and row order must depend only on the data.
    points = days.groupBy(*MEASURES).agg(count("*").alias("days"))
    points = points.repartition(num_partitions, xxhash64(*MEASURES))
    points, num_points = store_and_count(
        materialize, points.sortWithinPartitions(*MEASURES)
    )

    cluster_id, means = _fit(points, scaled_features, min(num_types, num_points), seed)
    means.sort(key=lambda row: (row.max_temp_c, row.min_temp_c, row.precipitation_mm))
    cluster_order = lit([row.cluster for row in means]).cast("array<int>")
    schema = ", ".join(
        ["weather_type int", "days bigint", *(f"{name} double" for name in MEASURES)]
    )
    return WeatherTypes(
        days.withColumn(
            "weather_type", array_position(cluster_order, cluster_id).cast("int")
        ),
        create_local_dataframe(
            days.sparkSession,
            [(type_id, *row[1:]) for type_id, row in enumerate(means, 1)],
            schema,
        ),
    )


def _fit(
    points: DataFrame, scaled_features: list[Column], num_clusters: int, seed: int
) -> tuple[Column, list]:
    """Fit k-means and return the assignment expression and per-cluster means. Retry if any cluster is empty."""
    train_df = points.select(
        array_to_vector(array(*scaled_features)).alias("features"), "days"
    )
    weighted_means = [
        (F.sum(col(name) * col("days")) / F.sum("days")).alias(name)
        for name in MEASURES
    ]
    for attempt in range(_NUM_RESTARTS):
        cluster_id = lit(0)
        if num_clusters > 1:
            init_mode = "random" if attempt else "k-means||"
            kmeans = KMeans(
                k=num_clusters,
                initMode=init_mode,
                seed=seed + attempt,
                weightCol="days",
                maxIter=200,
                tol=0.005,
            )
            cluster_id = _nearest_centroid(
                scaled_features, kmeans.fit(train_df).clusterCenters()
            )
        means = (
            points.groupBy(cluster_id.alias("cluster"))
            .agg(F.sum("days"), *weighted_means)
            .collect()
        )
        if len(means) == num_clusters:
            return cluster_id, means
    raise RaincheckError(
        f"k-means left one of {num_clusters} clusters empty in each of {_NUM_RESTARTS} attempts"
    )


def _nearest_centroid(features: list[Column], centroids: list) -> Column:
    squared_distances = (
        sum((feature - float(coord)) ** 2 for feature, coord in zip(features, centroid))
        for centroid in centroids
    )
    candidates = (
        struct(distance.alias("distance"), lit(index).alias("index"))
        for index, distance in enumerate(squared_distances)
    )
    return least(*candidates)["index"]
