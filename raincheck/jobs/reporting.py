"""Jobs that build rating reports directly from the inputs, without loading a warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from raincheck.functions.weather import TEMPERATURE_BANDS, Bands
from raincheck.jobs import common
from raincheck.operators.checkpoints import materialize
from raincheck.plans.schema import DIM_RESTAURANT, FACT_REVIEWS
from raincheck.plans.selection import DEFAULT_SELECTION, Selection
from raincheck.plans.star import build_ad_hoc_star
from raincheck.plans.weather import clean_weather
from raincheck.reports import breakdowns, comparisons, local, ratings
from raincheck.sources.stored import StoredTable


def rating_by_precipitation(
    spark: SparkSession, data: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Compare ratings given on wet days with those given on dry days."""
    return ratings.rating_by_precipitation(
        common.build_draft_star(spark, data, selection)
    )


def rating_by_temperature(
    spark: SparkSession,
    data: str,
    selection: Selection = DEFAULT_SELECTION,
    limits: Sequence[float] = (),
) -> DataFrame:
    """Compare ratings by daily high temperature, using five default bands or the boundaries in ``limits``."""
    bands = Bands.between(limits) if limits else TEMPERATURE_BANDS
    return ratings.rating_by_temperature(
        common.build_draft_star(spark, data, selection), bands
    )


def rating_by_weekend_precipitation(
    spark: SparkSession, data: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Compare wet-day and dry-day ratings on weekends versus weekdays."""
    return ratings.rating_by_weekend_precipitation(
        common.build_draft_star(spark, data, selection)
    )


def rating_cube(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    selection: Selection = DEFAULT_SELECTION,
) -> DataFrame:
    """Write a cube of rating aggregates by year, day type, rain and temperature band, with all subtotals."""
    cube = breakdowns.rating_cube(common.build_draft_star(spark, data, selection))
    return (
        StoredTable(spark, f"{common.resolve_output_folder(spark, output)}/rating_cube")
        .replace(cube)
        .read()
    )


def rating_by_precipitation_status(
    spark: SparkSession, data: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Split the dry days into measured dry, trace and unknown, and compare their ratings."""
    staged = common.staged(spark, data, selection)
    return breakdowns.rating_by_precipitation_status(
        build_ad_hoc_star(staged), staged.inputs.precipitation
    )


def review_volume_by_weather(
    spark: SparkSession, data: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Compare review volume by weather, normalised per day to account for how often each condition occurs."""
    return breakdowns.review_volume_by_weather(
        build_ad_hoc_star(common.staged(spark, data, selection))
    )


def category_weather_ratings(
    spark: SparkSession, data: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Compare ratings by rain and temperature band for each restaurant category."""
    return breakdowns.category_weather_ratings(
        common.build_draft_star(spark, data, selection)
    )


def monthly_rating_trend(
    spark: SparkSession, data: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Report monthly ratings and rain with a year-over-year comparison."""
    return breakdowns.monthly_rating_trend(
        build_ad_hoc_star(common.staged(spark, data, selection))
    )


def rating_confidence_by_band(
    spark: SparkSession, data: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Compute a confidence interval for the mean rating in each temperature band."""
    return comparisons.rating_confidence_by_band(
        common.build_draft_star(spark, data, selection)
    )


def restaurant_rain_effect(
    spark: SparkSession, data: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Compare wet-day and dry-day ratings for each restaurant."""
    return comparisons.restaurant_rain_effect(
        common.build_draft_star(spark, data, selection)
    )


def within_user_rain_effect(
    spark: SparkSession, data: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Estimate the within-user rain effect, to control for selection bias in who reviews on wet days."""
    return comparisons.within_user_rain_effect(
        common.build_draft_star(spark, data, selection)
    )


def matched_rain_effect(
    spark: SparkSession, data: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Estimate the rain effect matched on restaurant, month and day type, to control for seasonality."""
    return comparisons.matched_rain_effect(
        common.build_draft_star(spark, data, selection)
    )


def lagged_weather_correlation(
    spark: SparkSession,
    data: str,
    selection: Selection = DEFAULT_SELECTION,
    max_lag_days: int = 7,
) -> DataFrame:
    """Correlate ratings with lagged daily weather, since reviews are often written after the visit."""
    staged = common.staged(spark, data, selection)
    return comparisons.lagged_weather_correlation(
        build_ad_hoc_star(staged), staged.weather, max_lag_days
    )


def rating_against_recent_baseline(
    spark: SparkSession,
    data: str,
    selection: Selection = DEFAULT_SELECTION,
    days: int = 90,
) -> DataFrame:
    """Compare each review with its restaurant's rolling rating baseline, alongside that day's weather."""
    star = build_ad_hoc_star(
        common.staged(spark, data, selection), [DIM_RESTAURANT], calendar=False
    )
    return comparisons.rating_against_recent_baseline(star, days)


def sample_facts_by_band(
    spark: SparkSession,
    data: str,
    selection: Selection = DEFAULT_SELECTION,
    size: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Draw a stratified random sample of reviews, with the same sample size for each temperature band."""
    star = build_ad_hoc_star(
        common.staged(spark, data, selection), [FACT_REVIEWS], calendar=False
    )
    return comparisons.sample_by_band(star, size, seed)


def rating_by_local_weather(spark: SparkSession, data: str) -> DataFrame:
    """Report ratings by band, rain and weekend for every city, using each restaurant's local weather."""
    return local.rating_by_local_weather(common.build_local_facts(spark, data))


def weather_source_impact(spark: SparkSession, data: str) -> DataFrame:
    """Measure the bias in each city's reports from using the single weather series instead of local weather."""
    series = clean_weather(*common.read_daily_series(spark, data))
    return local.weather_source_impact(common.build_local_facts(spark, data), series)


def rating_by_temperature_anomaly(
    spark: SparkSession, data: str, margin_c: float = 5.0
) -> DataFrame:
    """Compare ratings on days that were unusually warm or cold for their location and season."""
    weather = materialize(common.station_weather(spark, data))
    return local.rating_by_temperature_anomaly(
        common.build_local_facts(spark, data, weather), weather, margin_c
    )


def rating_by_wet_spell(spark: SparkSession, data: str) -> DataFrame:
    """Compare ratings by the number of consecutive wet days."""
    weather = materialize(common.station_weather(spark, data))
    return local.rating_by_wet_spell(
        common.build_local_facts(spark, data, weather), weather
    )


def top_restaurants_by_weather(
    spark: SparkSession, data: str, places: int = 10, min_reviews: int = 5
) -> DataFrame:
    """Rank each city's best-rated restaurants in each temperature band."""
    return local.top_restaurants_by_weather(
        common.build_local_facts(spark, data), places, min_reviews
    )


def approx_reviewers_by_weather(spark: SparkSession, data: str) -> DataFrame:
    """Compute approximate distinct reviewer counts by state and temperature band, with totals."""
    return local.approx_reviewers(common.build_local_facts(spark, data))


def approx_weather_quantiles(spark: SparkSession, data: str) -> DataFrame:
    """Estimate monthly percentiles of temperature and rainfall over all stations, to choose band boundaries."""
    return local.approx_weather_quantiles(common.station_weather(spark, data))


def bootstrap_rain_effect(
    spark: SparkSession, data: str, resamples: int = 2000, seed: int = 0
) -> DataFrame:
    """Bootstrap a confidence interval for each city's wet-minus-dry difference, resampling whole station-days."""
    return local.bootstrap_rain_effect(
        common.build_local_facts(spark, data), resamples, seed
    )
