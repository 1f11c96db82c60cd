"""Enrich reviews from all cities with weather from each restaurant's nearest station.

The star schema joins a single weather series on date alone, which is valid for at most one city.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from raincheck.functions.weather import is_wet, temp_range
from raincheck.operators.joins import lookup_join, measure
from raincheck.operators.nearest import find_nearest_sites
from raincheck.plans.businesses import deduplicate_businesses, city_key_columns
from raincheck.plans.selection import DEFAULT_SELECTION, Selection
from raincheck.plans.weather import STATION_DAY_KEY
from raincheck.session import run_concurrently

MAX_STATION_KM = 50.0

_LOCATED_SAMPLE_FRACTION = 0.1


def with_nearest_station(
    listings: DataFrame, stations: DataFrame, radius_km: float = MAX_STATION_KM
) -> DataFrame:
    """Add ``station_id`` and ``distance_km`` to deduplicated businesses; null if no station is within the radius."""
    places = listings.select(col("business_id").alias("place"), "latitude", "longitude")
    sites = stations.select(col("station_id").alias("site"), "latitude", "longitude")
    nearest = find_nearest_sites(places, sites, radius_km).toDF(
        "business_id", "station_id", "distance_km"
    )
    return listings.join(nearest, "business_id", "left")


def match_restaurants_to_stations(
    businesses: DataFrame, stations: DataFrame, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return businesses in the selected category across all cities, with their city key and nearest station."""
    restaurants = deduplicate_businesses(businesses).filter(selection.in_category())
    return with_nearest_station(restaurants, stations).select(
        "business_id", *city_key_columns(), "station_id"
    )


def build_local_weather_facts(
    reviews: DataFrame,
    businesses: DataFrame,
    stations: DataFrame,
    station_weather: DataFrame,
    sample_from: DataFrame,
    selection: Selection = DEFAULT_SELECTION,
) -> DataFrame:
    """Join cleaned reviews to :func:`match_restaurants_to_stations` and to each station's cleaned weather.

    Weather columns are null if the restaurant has no station or the station has no row for that date;
    there is no fallback to another station. ``sample_from`` is a plain scan with roughly the same
    businesses and dates as the reviews, used to detect hot keys if the joins need salting.
    """
    restaurants, weather = run_concurrently(
        reviews.sparkSession,
        lambda: measure(match_restaurants_to_stations(businesses, stations, selection)),
        lambda: measure(
            station_weather.select(*STATION_DAY_KEY, "max_temp_c", "precipitation_mm")
        ),
    )
    reviews = reviews.select(
        "line_no", "review_id", "business_id", "user_id", "date", "rating"
    )
    key_sample = sample_from.select("line_no", "business_id", "date").sample(
        _LOCATED_SAMPLE_FRACTION, seed=0
    )
    reviews_with_station, key_sample = (
        lookup_join(df, restaurants, ["business_id"], sample_from=sample_from)
        for df in (reviews, key_sample)
    )
    return lookup_join(
        reviews_with_station, weather, STATION_DAY_KEY, "left", sample_from=key_sample
    ).select(
        "review_id",
        "business_id",
        "user_id",
        "date",
        "rating",
        "state",
        "city",
        "station_id",
        "max_temp_c",
        "precipitation_mm",
        is_wet().alias("had_precipitation"),
        temp_range(),
    )
