"""Build a star schema from one city's reviews and one weather series."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    explode,
    greatest,
    least,
    lit,
    unix_date,
    when,
)

from raincheck.functions.dates import (
    calendar_attributes,
    date_key,
    date_from_key,
    date_sequence,
)
from raincheck.functions.text import flatten_list
from raincheck.functions.weather import is_wet
from raincheck.operators.checkpoints import store_and_count, materialize
from raincheck.operators.dedupe import first_per_key
from raincheck.operators.frames import create_local_dataframe, union_all
from raincheck.operators.joins import (
    Measured,
    lookup_join,
    measure,
    estimate_total_bytes,
)
from raincheck.operators.ordering import (
    take_first_lines,
    repartition_by_line_range,
    compute_line_boundaries,
    number_range_partitions,
    number_rows,
)
from raincheck.plans.businesses import deduplicate_businesses
from raincheck.plans.reviews import (
    is_complete,
    select_reviews,
    snapshot_selected_reviews,
)
from raincheck.plans.schema import (
    DIM_DATE,
    DIM_RESTAURANT,
    DIM_USER,
    FACT_REVIEWS,
    TABLES,
    TableSpec,
)
from raincheck.plans.selection import DEFAULT_SELECTION, Selection
from raincheck.plans.weather import clean_weather, parse_series_dates
from raincheck.session import run_concurrently, map_concurrently
from raincheck.sources.inputs import Inputs

UNKNOWN_NAME = "N/A"


class Star(NamedTuple):
    """The four star schema tables, persisted or not. The input to every single-city report and model."""

    dim_date: DataFrame
    dim_restaurant: DataFrame
    dim_user: DataFrame
    fact_reviews: DataFrame

    @classmethod
    def empty(cls, spark: SparkSession) -> "Star":
        """Return a star schema with four empty tables."""
        return cls(*(create_local_dataframe(spark, [], spec.ddl) for spec in TABLES))

    def with_days(self, df: DataFrame) -> DataFrame:
        """Join the date dimension on ``date_key``. Spark broadcasts the dimension if it is small enough."""
        return df.join(self.dim_date, "date_key")

    def facts_with_days(self) -> DataFrame:
        """Join the fact table to the date dimension."""
        return self.with_days(self.fact_reviews)

    def sql(self, query: str) -> DataFrame:
        """Register each table as a temporary view of the same name and run a Spark SQL query."""
        for name, df in self._asdict().items():
            df.createOrReplaceTempView(name)
        return self.fact_reviews.sparkSession.sql(query)

    def joined(
        self, *, restaurant: Sequence[str] = (), user: Sequence[str] = ()
    ) -> DataFrame:
        """Join the fact table to the date dimension and the requested restaurant and user columns."""
        requested = (self.dim_user, "user_key", user), (
            self.dim_restaurant,
            "restaurant_key",
            restaurant,
        )
        dimensions = {
            key: dimension.select(key, *columns)
            for dimension, key, columns in requested
            if columns
        }
        df = self.fact_reviews
        for key, dimension in zip(
            dimensions, map_concurrently(df.sparkSession, dimensions.values(), measure)
        ):
            df = lookup_join(df, dimension, [key], sample_from=self.fact_reviews)
        return self.with_days(df)

    def summary(self) -> DataFrame:
        """Return each table's row count, distinct natural key count and primary key range."""
        return union_all(
            df.agg(
                lit(spec.name).alias("table_name"),
                count("*").alias("row_count"),
                count_distinct(spec.natural_key).alias("natural_keys"),
                F.min(spec.primary_key).cast("bigint").alias("min_key"),
                F.max(spec.primary_key).cast("bigint").alias("max_key"),
            )
            for spec, df in zip(TABLES, self)
        )


class _StarWithoutCalendar(Star):
    """A star schema whose ``dim_date`` holds only cleaned weather. Calendar attributes are derived from ``date_key``."""

    def with_days(self, df: DataFrame) -> DataFrame:
        dated_df = df.withColumn("full_date", date_from_key("date_key"))
        return join_daily_weather(
            dated_df.withColumns(calendar_attributes("full_date")), self.dim_date
        )


class StagingMetrics(NamedTuple):
    """Metrics collected while materializing staged data. ``review_span`` holds the min and max review ``date``."""

    weather_rows: int
    review_span: DataFrame
    reviews: int
    in_range: int


@dataclass(frozen=True)
class StagedInputs:
    """The raw inputs, with the cleaned weather and the selected businesses and reviews.

    ``weather_days`` is the weather date range in epoch days. ``restaurants`` is the restaurant dimension
    if the reviews already have its key. ``observed`` is None if the data is lazy rather than materialized.
    """

    inputs: Inputs
    selection: Selection
    weather: DataFrame
    businesses: DataFrame
    reviews: DataFrame
    weather_days: range
    restaurants: Measured | None = None
    observed: StagingMetrics | None = None

    @property
    def weather_start(self) -> Column:
        """The earliest weather date, or null if there is no weather data."""
        return date_from_unix_date(
            lit(self.weather_days[0] if self.weather_days else None)
        )

    @property
    def weather_end(self) -> Column:
        """The latest weather date, or null if there is no weather data."""
        return date_from_unix_date(
            lit(self.weather_days[-1] if self.weather_days else None)
        )

    def in_review_order(self, df: DataFrame) -> DataFrame:
        """Range-partition a DataFrame derived from the selected reviews by ``line_no``."""
        if self.observed is None:
            return df.repartitionByRange("line_no")
        return repartition_by_line_range(
            df, self.reviews, self.observed.reviews, self._line_limits
        )

    @cached_property
    def _line_limits(self) -> list[int]:
        return compute_line_boundaries(self.reviews, self.observed.reviews)

    def in_range(self, date_column: str = "date") -> Column:
        """Return whether a selected review falls in the overlap of the review and weather date ranges.

        A review is within the review date range by definition, so only the weather range is checked.
        This avoids a scan of the reviews.
        """
        return (
            col(date_column)
            .between(self.weather_start, self.weather_end)
            .eqNullSafe(True)
        )


def stage_inputs(
    inputs: Inputs,
    selection: Selection = DEFAULT_SELECTION,
    reuse: bool = False,
    number_restaurants: bool = False,
) -> StagedInputs:
    """Clean and filter the inputs. With ``reuse``, materialize the selected rows once for downstream use.

    With ``number_restaurants``, the join that filters the reviews also adds the restaurant surrogate key.
    """
    inputs = inputs._replace(
        businesses=take_first_lines(inputs.businesses, selection.line_limit),
        reviews=take_first_lines(inputs.reviews, selection.review_line_limit),
    )
    businesses = inputs.businesses.filter(selection.matches())
    weather_series = inputs.temperature, inputs.precipitation

    def stage_reviews() -> tuple[DataFrame, Measured | None]:
        if not number_restaurants:
            return select_reviews(inputs.reviews, businesses), None
        dimension = _build_restaurant_dimension(businesses)
        return (
            select_reviews(inputs.reviews, dimension.table, DIM_RESTAURANT.primary_key),
            dimension,
        )

    def compute_weather_range() -> range:
        dates = parse_series_dates(
            union_all(df.select("date") for df in weather_series)
        )
        first_day, last_day = dates.agg(
            unix_date(F.min("date")), unix_date(F.max("date"))
        ).first()
        return range(0) if first_day is None else range(first_day, last_day + 1)

    def stage_weather() -> tuple[DataFrame, int | None]:
        df = clean_weather(*weather_series)
        return store_and_count(materialize, df) if reuse else (df, None)

    (reviews, restaurants), weather_days, (weather, weather_row_count) = (
        run_concurrently(
            businesses.sparkSession, stage_reviews, compute_weather_range, stage_weather
        )
    )
    staged = StagedInputs(
        inputs, selection, weather, businesses, reviews, weather_days, restaurants
    )
    if not reuse:
        return staged
    reviews, review_span, metrics = snapshot_selected_reviews(
        reviews, count=count("*"), in_range=count_if(staged.in_range())
    )
    return replace(
        staged,
        reviews=reviews,
        observed=StagingMetrics(
            weather_row_count, review_span, metrics["count"], metrics["in_range"]
        ),
    )


def compute_date_overlap(staged: StagedInputs) -> DataFrame:
    """Return one row with the date ranges of the selected reviews and the weather, and their overlap."""
    review_dates = (
        staged.reviews if staged.observed is None else staged.observed.review_span
    )
    bounds = review_dates.agg(
        F.min("date").alias("review_start"),
        F.max("date").alias("review_end"),
        staged.weather_start.alias("weather_start"),
        staged.weather_end.alias("weather_end"),
    )
    has_overlap = (col("review_start") <= col("weather_end")) & (
        col("weather_start") <= col("review_end")
    )
    return bounds.withColumns(
        {
            "start_date": when(has_overlap, greatest("review_start", "weather_start")),
            "end_date": when(has_overlap, least("review_end", "weather_end")),
            "has_overlap": has_overlap.eqNullSafe(True),
        }
    )


def dim_date(date_range: DataFrame, weather: DataFrame) -> DataFrame:
    """Build the date dimension, with weather, from ``start_date`` to ``end_date`` of a single-row DataFrame."""
    dates = date_range.select(
        explode(date_sequence("start_date", "end_date")).alias("full_date")
    )
    return enrich_calendar(dates.withColumns(calendar_attributes("full_date")), weather)


def enrich_calendar(calendar: DataFrame, weather: DataFrame) -> DataFrame:
    """Add weather to calendar rows and conform them to the date dimension schema."""
    return DIM_DATE.shape(join_daily_weather(calendar, weather))


def join_daily_weather(df: DataFrame, weather: DataFrame) -> DataFrame:
    """Left-join cleaned weather on ``full_date``. Dates without a weather row are treated as dry."""
    joined = df.join(
        weather.withColumnRenamed("date", "full_date"), "full_date", "left"
    )
    precipitation = coalesce("precipitation_mm", lit(0.0))
    return joined.withColumns(
        {"precipitation_mm": precipitation, "had_precipitation": is_wet(precipitation)}
    )


def select_restaurant_attributes(businesses: DataFrame) -> DataFrame:
    """Select ``line_no`` and the restaurant dimension attributes from business records."""
    renamed = businesses.withColumnsRenamed(
        {"stars": "business_stars", "review_count": "business_review_count"}
    )
    return renamed.select(
        "line_no",
        *(name for name in DIM_RESTAURANT.columns if name != "restaurant_key")
    )


def build_restaurant_rows(businesses: DataFrame) -> DataFrame:
    """Return one row per selected business, without a surrogate key."""
    return select_restaurant_attributes(deduplicate_businesses(businesses)).withColumn(
        "categories", flatten_list("categories")
    )


def build_user_rows(reviews: DataFrame) -> DataFrame:
    """Return one row per reviewer with the ``line_no`` of their first review, without a surrogate key."""
    reviews_by_user = reviews.filter(col("user_id").isNotNull()).groupBy("user_id")
    return reviews_by_user.agg(
        F.min("line_no").alias("line_no"), lit(UNKNOWN_NAME).alias("name")
    )


def select_fact_candidates(staged: StagedInputs) -> DataFrame:
    """Return complete, in-range reviews with their natural keys. The first row per review later becomes the fact."""
    valid_reviews = staged.reviews.filter(
        staged.in_range() & is_complete()
    ).withColumnRenamed("stars", "rating")
    return valid_reviews.withColumn("date_key", date_key("date")).drop("date")


def assign_surrogate_keys(df: DataFrame, spec: TableSpec, offset: int = 0) -> DataFrame:
    """Assign consecutive surrogate keys in source order."""
    return number_rows(df, ["line_no"], spec.primary_key, offset)


def resolve_surrogate_keys(
    facts: DataFrame,
    dimensions: Mapping[TableSpec, DataFrame | Measured],
    sample_from: DataFrame,
) -> DataFrame:
    """Replace natural keys in the facts with the surrogate keys of the given dimensions."""

    def build_key_lookup(spec: TableSpec) -> Measured:
        dimension = dimensions[spec]
        key_columns = (spec.natural_key, spec.primary_key)
        if isinstance(dimension, Measured):
            return dimension._replace(table=dimension.table.select(*key_columns))
        return measure(dimension.select(*key_columns))

    for spec, key_lookup in zip(
        dimensions, map_concurrently(facts.sparkSession, dimensions, build_key_lookup)
    ):
        facts = lookup_join(
            facts, key_lookup, [spec.natural_key], sample_from=sample_from
        ).drop(spec.natural_key)
    return facts


def fact_reviews(
    staged: StagedInputs,
    dim_restaurant: DataFrame | Measured,
    dim_user: DataFrame | Measured,
) -> DataFrame:
    """Build the fact table with all its keys and each fact's source ``line_no``.

    Surrogate keys are resolved first so that deduplication shuffles only numeric values and needs no sort.
    """
    if staged.restaurants is None:
        candidates = resolve_surrogate_keys(
            select_fact_candidates(staged),
            {DIM_RESTAURANT: dim_restaurant, DIM_USER: dim_user},
            staged.reviews,
        )
    else:
        candidates = resolve_surrogate_keys(
            select_fact_candidates(staged).drop(DIM_RESTAURANT.natural_key),
            {DIM_USER: dim_user},
            staged.reviews,
        )
    partitioned_df = staged.in_review_order(first_per_key(candidates, ["review_id"]))
    return number_range_partitions(
        partitioned_df, ["line_no"], FACT_REVIEWS.primary_key
    )[0]


def build_dimension(staged: StagedInputs, spec: TableSpec) -> Measured:
    """Build a dimension and estimate the size of its keys in the same pass. Restaurants and users keep ``line_no``."""
    if spec is DIM_DATE:
        return measure(dim_date(compute_date_overlap(staged), staged.weather))
    if spec is DIM_RESTAURANT:
        return staged.restaurants or _build_restaurant_dimension(staged.businesses)
    return _assign_keys_and_measure(
        staged.in_review_order(build_user_rows(staged.reviews)), spec
    )


def _build_restaurant_dimension(businesses: DataFrame) -> Measured:
    return _assign_keys_and_measure(
        build_restaurant_rows(businesses).repartitionByRange("line_no"), DIM_RESTAURANT
    )


def _assign_keys_and_measure(partitioned_df: DataFrame, spec: TableSpec) -> Measured:
    size_bytes = estimate_total_bytes(
        partitioned_df.schema[name] for name in ("line_no", spec.natural_key)
    )
    dimension, metrics = number_range_partitions(
        partitioned_df, ["line_no"], spec.primary_key, size=size_bytes
    )
    return Measured.of(dimension, metrics["size"])


def build_ad_hoc_star(
    staged: StagedInputs, numbered: Collection[TableSpec] = (), calendar: bool = True
) -> Star:
    """Build a star schema for analysing raw inputs without loading them into the warehouse.

    Assigning surrogate keys dominates the cost of a load, and few analyses output them. Only the tables
    in ``numbered`` get surrogate keys; the others use their natural keys instead.

    Pass ``calendar=False`` if the analysis accesses dates only through the fact table. This saves a scan
    of the reviews and avoids generating a huge calendar when the weather has a mistyped year.
    """
    facts = first_per_key(select_fact_candidates(staged), ["review_id"])
    dimensions = []
    for spec, df in (
        (DIM_RESTAURANT, build_restaurant_rows(staged.businesses)),
        (DIM_USER, build_user_rows(staged.reviews)),
    ):
        if spec in numbered:
            dimension = build_dimension(staged, spec)
            df = dimension.table
            facts = resolve_surrogate_keys(
                facts, {spec: dimension}, staged.inputs.reviews
            )
        else:
            df = df.withColumn(spec.primary_key, col(spec.natural_key))
            facts = facts.withColumnRenamed(spec.natural_key, spec.primary_key)
        dimensions.append(spec.shape(df))
    if FACT_REVIEWS in numbered:
        facts = assign_surrogate_keys(facts, FACT_REVIEWS)
    else:
        facts = facts.withColumn(
            FACT_REVIEWS.primary_key, col(FACT_REVIEWS.natural_key)
        )
    if not calendar:
        return _StarWithoutCalendar(
            staged.weather, *dimensions, FACT_REVIEWS.shape(facts)
        )
    return Star(
        dim_date(compute_date_overlap(staged), staged.weather),
        *dimensions,
        FACT_REVIEWS.shape(facts)
    )


def build_weather_date_dimension(staged: StagedInputs) -> DataFrame:
    """Build the date dimension for the full weather date range."""
    epoch_days = staged.weather.sparkSession.range(
        staged.weather_days.start, staged.weather_days.stop
    )
    dates = epoch_days.select(
        date_from_unix_date(col("id").cast("int")).alias("full_date")
    )
    return enrich_calendar(
        dates.withColumns(calendar_attributes("full_date")), staged.weather
    )
