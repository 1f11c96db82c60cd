"""Warehouse storage, organized as a directory of tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from raincheck.operators.frames import (
    explode_variants,
    create_local_dataframe,
    union_all,
)
from raincheck.plans.schema import DIM_DATE, DIMENSIONS, TABLES, TableSpec
from raincheck.plans.star import Star
from raincheck.session import map_concurrently
from raincheck.sources.stored import StoredTable, quarantine_table

# Auxiliary tables that describe the star schema's rows and must be dropped along with them.
_SIDE_TABLES = (
    "stage_counts",
    "pending_facts",
    "refresh_log",
    "added_days",
    "recovered_facts",
    *(f"layouts/{dimension.primary_key}" for dimension in DIMENSIONS),
    *(
        f"quarantine/{source}"
        for source in (
            "weather",
            "businesses",
            "reviews",
            "business_lines",
            "review_lines",
        )
    ),
)


class Warehouse:
    """The four star schema tables and their side tables, stored under one location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._tables = {
            spec: StoredTable(
                spark,
                f"{self.location}/{spec.name}",
                key=[spec.primary_key],
                counter=None if spec is DIM_DATE else spec.primary_key,
            )
            for spec in TABLES
        }

    def __getitem__(self, spec: TableSpec) -> StoredTable:
        return self._tables[spec]

    def side_table(
        self, name: str, key: Sequence[str] = (), counter: str | None = None
    ) -> StoredTable:
        """Return an auxiliary table, such as a log or a summary."""
        return StoredTable(self.spark, f"{self.location}/{name}", key, counter)

    def quarantine(self, source: str) -> StoredTable:
        """Return the table of a source's rejected rows and their rejection reasons."""
        return quarantine_table(self.spark, self.location, source)

    def pending_facts(self) -> StoredTable:
        """Return the staging table for validated facts not yet written to the fact table."""
        return self.side_table("pending_facts")

    def star(self) -> Star:
        """Read all four tables, raising an error with the table name if one is missing.

        Writers commit dimensions before facts, so reading the fact table first avoids orphaned facts.
        """
        return Star(**{spec.name: self[spec].read() for spec in reversed(TABLES)})

    def create(self) -> None:
        """Create any missing tables with no rows."""
        missing = [spec for spec in TABLES if not self[spec].exists()]
        map_concurrently(
            self.spark,
            missing,
            lambda spec: self[spec].replace(
                create_local_dataframe(self.spark, [], spec.ddl)
            ),
        )

    def reset(self) -> None:
        """Drop the tables and recreate them empty. The fact table is dropped first to avoid orphaned facts."""
        for spec in reversed(TABLES):
            self[spec].drop()
        self.drop_side_tables()
        self.create()

    def drop_side_tables(self) -> None:
        """Drop the quarantine tables, logs and layouts, which also clears the tags of earlier deliveries."""
        for name in _SIDE_TABLES:
            self.side_table(name).drop()

    def describe(self) -> DataFrame:
        """Return one row per column with its position, data type, required flag and table row count."""

        def describe_table(spec: TableSpec) -> DataFrame:
            df = self[spec].read()
            column_metadata = explode_variants(
                {
                    "column_name": name,
                    "position": position,
                    "data_type": data_type,
                    "required": name in spec.required,
                }
                for position, (name, data_type) in enumerate(df.dtypes, 1)
            )
            table_stats = df.agg(count("*").alias("row_count"))
            return table_stats.select(
                lit(spec.name).alias("table_name"), column_metadata, "row_count"
            )

        return union_all(map(describe_table, TABLES))
