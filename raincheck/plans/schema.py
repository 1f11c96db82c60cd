"""The four tables of the star schema, with their types and constraints."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's ordered columns, primary and natural keys, and referenced dimensions."""

    name: str
    columns: Mapping[str, str]
    primary_key: str
    natural_key: str
    also_required: tuple[str, ...] = ()
    references: tuple["TableSpec", ...] = ()

    @property
    def ddl(self) -> str:
        """The schema as a Spark DDL string."""
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def required(self) -> list[str]:
        """The names of the non-nullable columns."""
        foreign_keys = (dimension.primary_key for dimension in self.references)
        return [self.primary_key, self.natural_key, *foreign_keys, *self.also_required]

    def shape(self, df: DataFrame) -> DataFrame:
        """Select this table's columns in schema order."""
        return df.select(*self.columns)


DIM_DATE = TableSpec(
    "dim_date",
    {
        "date_key": "int",
        "full_date": "date",
        "year": "int",
        "month": "int",
        "day": "int",
        "day_of_week": "int",
        "day_name": "string",
        "month_name": "string",
        "quarter": "int",
        "is_weekend": "boolean",
        "max_temp_c": "double",
        "min_temp_c": "double",
        "precipitation_mm": "double",
        "had_precipitation": "boolean",
    },
    primary_key="date_key",
    natural_key="full_date",
    also_required=("year", "month", "day", "day_of_week", "quarter", "is_weekend"),
)
DIM_RESTAURANT = TableSpec(
    "dim_restaurant",
    {
        "restaurant_key": "bigint",
        "business_id": "string",
        "name": "string",
        "categories": "string",
        "city": "string",
        "state": "string",
        "postal_code": "string",
        "latitude": "double",
        "longitude": "double",
        "business_stars": "double",
        "business_review_count": "bigint",
    },
    primary_key="restaurant_key",
    natural_key="business_id",
)
DIM_USER = TableSpec(
    "dim_user",
    {"user_key": "bigint", "user_id": "string", "name": "string"},
    primary_key="user_key",
    natural_key="user_id",
)
DIMENSIONS = (DIM_DATE, DIM_RESTAURANT, DIM_USER)
FACT_REVIEWS = TableSpec(
    "fact_reviews",
    {
        "review_fact_key": "bigint",
        "review_id": "string",
        "date_key": "int",
        "restaurant_key": "bigint",
        "user_key": "bigint",
        "rating": "double",
    },
    primary_key="review_fact_key",
    natural_key="review_id",
    also_required=("rating",),
    references=DIMENSIONS,
)
# Load order: each table comes after the tables it references.
TABLES = (*DIMENSIONS, FACT_REVIEWS)
