"""Raw input tables, stored as ``<name>.parquet`` in a single directory.

``line_no`` is a row's position in its source, and is unique and non-null. All other columns are
unconstrained, except that ``stations.station_id`` is also unique.
"""

from pyspark.sql import DataFrame, SparkSession

from raincheck.sources.filesystem import require_existing_path

INPUT_SCHEMAS = {
    "reviews": """line_no bigint, review_id string, user_id string, business_id string, stars double,
        date string, text string, received_at timestamp_ntz""",
    "businesses": """line_no bigint, business_id string, name string, address string, city string,
        state string, postal_code string, latitude double, longitude double, stars double,
        review_count bigint, categories string""",
    "reviewers": "user_id string, name string, member_since string, review_count bigint",
    "daily_temperature": "line_no bigint, date string, min string, max string",
    "daily_precipitation": "line_no bigint, date string, precipitation string",
    "stations": "station_id string, name string, latitude double, longitude double, elevation_m double",
    "station_temperature": "line_no bigint, station_id string, date string, min string, max string",
    "station_precipitation": "line_no bigint, station_id string, date string, precipitation string",
    "review_lines": "line_no bigint, file_name string, line string",
    "business_lines": "line_no bigint, file_name string, line string",
    "weather_lines": "line_no bigint, file_name string, station_id string, line string",
    "regular_reviews": """line_no bigint, review_id string, user_id string, business_id string, stars double,
        date string""",
    "later_temperature": "line_no bigint, date string, min string, max string",
    "later_precipitation": "line_no bigint, date string, precipitation string",
}


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(
        require_existing_path(spark, f"{input_dir}/{name}.parquet")
    )
