"""Reports across all cities, built from facts enriched with local station weather."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    desc,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    least,
    percentile_approx,
    rint,
    when,
    xxhash64,
)

from raincheck.functions.dates import is_weekend
from raincheck.functions.weather import is_wet, temp_range
from raincheck.operators.bootstrap import bootstrap_means
from raincheck.operators.checkpoints import materialize
from raincheck.operators.frames import explode_variants
from raincheck.operators.joins import lookup_join
from raincheck.operators.ordering import top_per_group
from raincheck.plans.weather import STATION_DAY_KEY, station_date_window
from raincheck.reports import (
    rating_summary_aggs,
    rating_total_aggs,
    rollup_summary_aggs,
)

_CITY_KEY = ["state", "city"]
# 2**14 HyperLogLog registers give a standard error of 0.8% using at most 16 KB per group.
_SKETCH_BITS = 14
# The relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000


def rating_by_local_weather(facts: DataFrame) -> DataFrame:
    """Aggregate ratings by city, band, rain and weekend, for reviews with a same-day station observation."""
    num_reviews, average_rating = rating_summary_aggs()
    return (
        facts.filter(col("had_precipitation").isNotNull())
        .groupBy(
            *_CITY_KEY,
            "temp_range",
            "had_precipitation",
            is_weekend("date").alias("is_weekend")
        )
        .agg(
            num_reviews,
            count_distinct("business_id").alias("restaurants"),
            average_rating,
        )
    )


def weather_source_impact(facts: DataFrame, weather: DataFrame) -> DataFrame:
    """Measure the per-city impact of using a single cleaned weather series instead of local station data.

    For reviews covered by both sources, count the rain flag and band mismatches, and compute the
    wet-minus-dry rating difference under each source.
    """

    def compute_rain_effect(wet: Column) -> Column:
        return avg(when(wet, col("rating"))) - avg(when(~wet, col("rating")))

    station_wet = col("had_precipitation")
    series_wet = col("series_wet")
    daily_weather = weather.select(
        "date", is_wet().alias("series_wet"), temp_range().alias("series_band")
    )
    return (
        facts.filter(station_wet.isNotNull())
        .join(daily_weather, "date")
        .groupBy(*_CITY_KEY)
        .agg(
            count("*").alias("num_reviews"),
            count_if(station_wet != series_wet).alias("other_rain"),
            count_if(col("temp_range") != col("series_band")).alias("other_band"),
            compute_rain_effect(station_wet).alias("station_rain_effect"),
            compute_rain_effect(series_wet).alias("series_rain_effect"),
        )
    )


def rating_by_temperature_anomaly(
    facts: DataFrame, station_weather: DataFrame, margin_c: float = 5
) -> DataFrame:
    """Aggregate ratings by month and anomaly. Days within ``margin_c`` of the station's monthly normal are usual."""
    # Use whole tenths of a degree and cross-multiply instead of dividing, so comparisons at the margin are exact.
    temp_tenths = rint(col("max_temp_c") * 10)
    month = F.month("date").alias("month")
    normals = station_weather.groupBy("station_id", month).agg(
        F.sum(temp_tenths).alias("total"), count(temp_tenths).alias("days")
    )
    deviation = temp_tenths * col("days") - col("total")
    threshold = round(margin_c * 10) * col("days")
    anomaly = (
        when(deviation < -threshold, "colder")
        .when(deviation > threshold, "warmer")
        .otherwise("usual")
    )
    return (
        facts.filter(col("max_temp_c").isNotNull())
        .groupBy("station_id", month, "max_temp_c")
        .agg(*rating_total_aggs())
        .join(normals, ["station_id", "month"])
        .groupBy("month", anomaly.alias("anomaly"))
        .agg(*rollup_summary_aggs())
    )


def rating_by_wet_spell(facts: DataFrame, station_weather: DataFrame) -> DataFrame:
    """Aggregate ratings by the number of consecutive wet days so far at the station; 0 means a dry day."""
    is_consecutive = (
        lag("date").over(station_date_window()).eqNullSafe(date_sub("date", 1))
    )
    spells = (
        station_weather.filter(is_wet())
        .withColumn("start", when(~is_consecutive, col("date")))
        .select(
            *STATION_DAY_KEY,
            (datediff("date", F.max("start").over(station_date_window())) + 1).alias(
                "spell_day"
            )
        )
    )
    num_reviews, average_rating = rollup_summary_aggs()
    return (
        facts.filter(col("had_precipitation").isNotNull())
        .groupBy(*STATION_DAY_KEY)
        .agg(*rating_total_aggs())
        .join(spells, list(STATION_DAY_KEY), "left")
        .fillna({"spell_day": 0})
        .groupBy("spell_day")
        .agg(num_reviews, count("*").alias("station_days"), average_rating)
    )


def top_restaurants_by_weather(
    facts: DataFrame, top_n: int = 10, min_reviews: int = 5
) -> DataFrame:
    """Return the top-rated restaurants per city and band, among those with at least ``min_reviews`` in the band."""
    group_cols = [*_CITY_KEY, "temp_range"]
    eligible = (
        facts.filter(col("max_temp_c").isNotNull())
        .groupBy(*group_cols, "business_id")
        .agg(*rating_summary_aggs())
        .filter(col("num_reviews") >= min_reviews)
    )
    ranked = top_per_group(
        eligible,
        group_cols,
        [desc("average_rating"), desc("num_reviews"), "business_id"],
        top_n,
    )
    return ranked.select(
        *group_cols, "position", "business_id", "num_reviews", "average_rating"
    )


def approx_reviewers(facts: DataFrame) -> DataFrame:
    """Estimate distinct reviewers per state and band, per band, and overall.

    HyperLogLog sketches are built once at the finest grain and merged for the higher levels.
    """
    # Hash the ids because the sketch ignores empty strings, which are valid ids.
    sketches = facts.groupBy("state", "temp_range").agg(
        count("*").alias("num_reviews"),
        hll_sketch_agg(xxhash64("user_id"), _SKETCH_BITS).alias("sketch"),
    )
    levels = explode_variants(
        [
            {
                "level": "state_band",
                "state": col("state"),
                "temp_range": col("temp_range"),
            },
            {"level": "band", "state": "all", "temp_range": col("temp_range")},
            {"level": "total", "state": "all", "temp_range": "all"},
        ]
    )
    reviewer_count = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        sketches.select(levels, "num_reviews", "sketch")
        .groupBy("level", "state", "temp_range")
        .agg(
            F.sum("num_reviews").alias("num_reviews"),
            reviewer_count.alias("approx_reviewers"),
        )
    )


def approx_weather_quantiles(
    station_weather: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate percentiles of daily maximum temperature and wet-day rainfall per calendar month."""
    measure_values = explode_variants(
        [
            {"measure": "max_temp_c", "value": col("max_temp_c")},
            {
                "measure": "precipitation_mm",
                "value": when(is_wet(), col("precipitation_mm")),
            },
        ]
    )
    estimates = percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    per_percentile = explode_variants(
        {
            "percentile": percentile,
            "readings": col("readings"),
            "estimate": get("estimates", index),
        }
        for index, percentile in enumerate(percentiles)
    )
    return (
        station_weather.select(F.month("date").alias("month"), measure_values)
        .filter(col("value").isNotNull())
        .groupBy("measure", "month")
        .agg(count("*").alias("readings"), estimates.alias("estimates"))
        .select("measure", "month", per_percentile)
    )


def bootstrap_rain_effect(
    facts: DataFrame, resamples: int = 2000, seed: int = 0, min_days: int = 30
) -> DataFrame:
    """Compute each city's wet-minus-dry rating difference with a 95% bootstrap confidence interval.

    Reviews from the same station and day share the same weather, so station-days are resampled as clusters.
    A city must have at least ``min_days`` wet and ``min_days`` dry station-days.
    """
    strata_cols = [*_CITY_KEY, "had_precipitation"]
    wet = col("had_precipitation")
    station_days = materialize(
        facts.filter(wet.isNotNull())
        .groupBy(*strata_cols, *STATION_DAY_KEY)
        .agg(F.sum("rating").alias("total"), count("*").alias("weight"))
    )
    wet_mean, dry_mean = (
        F.sum(when(mask, col("total"))) / F.sum(when(mask, col("weight")))
        for mask in (wet, ~wet)
    )
    cities = station_days.groupBy(*_CITY_KEY).agg(
        count_if(wet).alias("wet_days"),
        count_if(~wet).alias("dry_days"),
        (wet_mean - dry_mean).alias("difference"),
    )
    cities = cities.filter(least("wet_days", "dry_days") >= min_days)

    eligible = lookup_join(
        station_days,
        cities.select(*_CITY_KEY),
        _CITY_KEY,
        "left_semi",
        sample_from=station_days,
    )
    intervals = (
        bootstrap_means(eligible, strata_cols, STATION_DAY_KEY, resamples, seed)
        .groupBy(*_CITY_KEY, "resample")
        .agg(F.sum(when(wet, col("mean")).otherwise(-col("mean"))).alias("difference"))
        .groupBy(*_CITY_KEY)
        .agg(
            F.percentile("difference", 0.025).alias("ci_low"),
            F.percentile("difference", 0.975).alias("ci_high"),
        )
    )
    return cities.join(intervals, _CITY_KEY)
