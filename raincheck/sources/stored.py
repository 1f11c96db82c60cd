"""Versioned Parquet tables with atomic, crash-safe writes.

``mode("overwrite")`` deletes the old rows before the new ones are durable, and ``mode("append")`` leaves
a partial batch visible after a crash. Instead, each write goes to its own directory and becomes visible
only when a numbered manifest that references it is committed::

    fact_reviews/version=00000001.replace-3f2a91c0/
    fact_reviews/version=00000002.append-77b0e41d/
    fact_reviews/_manifests/2

The latest manifest lists all live versions, and small versions are compacted as they accumulate, so the cost
of opening a table stays roughly constant. Written files are never modified or deleted. A write may carry a
*tag* as an idempotency key: a second write with the same tag is skipped, which makes retries safe. A table
supports a single writer at a time and any number of readers.
"""

import json
import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from raincheck.errors import MissingTable, RaincheckError
from raincheck.operators.checkpoints import observing
from raincheck.sources.filesystem import Location, escape_glob

_VERSIONS_PER_TIER = 8


class _Version(NamedTuple):
    """Metadata for one version directory. ``tier`` is its compaction level."""

    folder: str
    overrides: bool
    rows: int
    highest: int
    tier: int = 0


class _Manifest(NamedTuple):
    """Table state as of commit ``number``. ``generation`` and ``dropped`` are earlier commit numbers."""

    number: int = 0
    tag: str = ""
    schema: dict | None = None
    live: Sequence[_Version] = ()
    generation: int = 0
    dropped: int = 0
    highest_replaced: int = 0


class StoredTable:
    """A versioned Parquet table stored at ``path``.

    ``key`` lists the unique, non-null columns that :meth:`upsert` matches on. ``counter`` names a
    sequential column whose maximum is tracked in the manifest for :meth:`highest`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        counter: str | None = None,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.location = Location(spark, path)
        self.key = list(key)
        self.counter = counter
        self.partition_by = list(partition_by)
        self._known = _Manifest()

    def exists(self) -> bool:
        """Return whether the table has a committed write and has not been dropped since."""
        return bool(self._current().live)

    def holds(self, tag: str) -> bool:
        """Return whether a write with this tag has been committed since the table was last dropped."""
        manifest = self._current()
        attempts = map(
            int,
            filter(str.isdigit, (self.location / f"_tags/{validate_tag(tag)}").names()),
        )
        return any(
            manifest.dropped < number <= manifest.number
            and self._manifest(number).tag == tag
            for number in attempts
        )

    def generation(self) -> int:
        """Return the generation number, which stays the same as long as rows are only appended."""
        return self._current().generation

    def highest(self) -> int:
        """Return the maximum value of the counter column, or 0 if there is none."""
        return max((version.highest for version in self._current().live), default=0)

    def highest_replaced(self) -> int:
        """Return the value of :meth:`highest` as of the last :meth:`replace`."""
        return self._current().highest_replaced

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes do not affect the returned DataFrame."""
        return self._merged(self._existing().live)

    def read_after(self, high_water_mark: int) -> DataFrame:
        """Return rows whose counter exceeds ``high_water_mark``, skipping versions before the first such row."""
        live_versions = self._existing().live
        start_index = next(
            (
                i
                for i, version in enumerate(live_versions)
                if version.highest > high_water_mark
            ),
            None,
        )
        if start_index is None:
            return self.read().limit(0)
        return self._merged(live_versions[start_index:]).filter(
            col(self.counter) > high_water_mark
        )

    def replace(self, rows: DataFrame, tag: str = "") -> "StoredTable":
        """Overwrite the table with ``rows``."""
        return self._write(rows, "replace", tag)

    def append(self, rows: DataFrame, tag: str = "") -> "StoredTable":
        """Append rows by column name, creating the table if needed. Their keys must not already exist."""
        return self._write(rows, "append", tag)

    def upsert(self, rows: DataFrame, tag: str = "") -> "StoredTable":
        """Insert rows, replacing existing rows with the same key. Only the incoming rows are written."""
        if not self.key:
            raise ValueError(f"{self.location.path} has no key to match rows on")
        return self._write(rows, "upsert", tag)

    def compact(self) -> "StoredTable":
        """Compact all live versions into one."""
        if len(self._current().live) > 1:
            self._merge_from(0)
        return self

    def drop(self) -> None:
        """Mark the table as dropped and invalidate its tags. This is a no-op if the table does not exist."""
        if self.exists():
            commit_number = self._known.number + 1
            self._commit(
                _Manifest(
                    commit_number, generation=commit_number, dropped=commit_number
                )
            )

    def retired(self) -> list[str]:
        """Return the paths of obsolete version directories, which a retention job may delete."""
        manifest = self._current()
        live_folders = {version.folder for version in manifest.live}
        matches = filter(
            None,
            (
                re.fullmatch(r"version=(\d+)\..*", name)
                for name in self.location.names()
            ),
        )
        obsolete = (
            match[0]
            for match in matches
            if int(match[1]) <= manifest.number and match[0] not in live_folders
        )
        return [f"{self.location.path}/{folder}" for folder in obsolete]

    def _write(self, rows: DataFrame, operation: str, tag: str) -> "StoredTable":
        if tag and self.holds(tag):
            return self
        manifest = self._current()
        commit_number = manifest.number + 1
        retained = [] if operation == "replace" else manifest.live
        rows = self._conformed(rows) if retained else rows
        version = self._save(rows, operation, commit_number)
        updated = manifest._replace(
            number=commit_number, tag=tag, schema=rows.schema.jsonValue()
        )
        if version.rows or not retained:
            updated = updated._replace(
                live=[*retained, version],
                generation=(
                    manifest.generation if operation == "append" else commit_number
                ),
            )
        if operation == "replace":
            updated = updated._replace(highest_replaced=version.highest)
        self._commit(updated)
        while (start_index := find_compaction_start(self._known.live)) is not None:
            self._merge_from(start_index)
        return self

    def _merge_from(self, start_index: int) -> None:
        manifest = self._known
        df = self._merged(manifest.live[start_index:])
        if self.partition_by:
            df = df.hint("rebalance", *self.partition_by)
        has_upserts = any(version.overrides for version in manifest.live[start_index:])
        version = self._save(df, "merge", manifest.number + 1)._replace(
            overrides=has_upserts, tier=manifest.live[-1].tier + 1
        )
        self._commit(
            manifest._replace(
                number=manifest.number + 1,
                tag="",
                live=[*manifest.live[:start_index], version],
            )
        )

    def _save(self, rows: DataFrame, operation: str, commit_number: int) -> _Version:
        folder = f"version={commit_number:08d}.{operation}-{uuid.uuid4().hex[:8]}"
        path = f"{self.location.path}/{folder}"

        def write_and_read_back(df: DataFrame) -> DataFrame:
            df.write.partitionBy(*self.partition_by).parquet(path)
            return self.spark.read.schema(df.schema).parquet(escape_glob(path))

        _, metrics = observing(
            write_and_read_back,
            rows,
            count=count("*"),
            highest=F.max(self.counter or lit(0)),
        )
        return _Version(
            folder, operation == "upsert", metrics["count"], metrics["highest"] or 0
        )

    def _commit(self, manifest: _Manifest) -> None:
        if (
            manifest.tag
            and not (
                tag_marker := self.location / f"_tags/{manifest.tag}/{manifest.number}"
            ).exists()
        ):
            tag_marker.publish_text("")
        self._manifest_file(manifest.number).publish_text(
            json.dumps(manifest._asdict())
        )
        self._known = manifest

    def _conformed(self, rows: DataFrame) -> DataFrame:
        table_schema = StructType.fromJson(self._known.schema)
        if dict(rows.dtypes) != {
            field.name: field.dataType.simpleString() for field in table_schema
        }:
            raise ValueError(
                f"{self.location.path} holds {table_schema.simpleString()}, not {rows.schema.simpleString()}"
            )
        return rows.select(*table_schema.names)

    def _merged(self, versions: Sequence[_Version]) -> DataFrame:
        """Return rows not superseded by a later upsert. Unlike an aggregation, the anti join allows full predicate pushdown."""
        df = self._scan(versions)
        if upsert_versions := [
            version for version in versions[1:] if version.overrides
        ]:
            upserts_df = self._scan(upsert_versions)
            key_conditions = (df[name] == upserts_df[name] for name in self.key)
            df = df.join(
                upserts_df,
                [*key_conditions, df["version"] < upserts_df["version"]],
                "left_anti",
            )
        return df.drop("version")

    def _scan(self, versions: Sequence[_Version]) -> DataFrame:
        schema = StructType.fromJson(self._known.schema).add("version", "string")
        paths = [
            escape_glob(f"{self.location.path}/{version.folder}")
            for version in versions
        ]
        reader = self.spark.read.schema(schema).option("basePath", self.location.path)
        return reader.parquet(*paths).select(*schema.names)

    def _existing(self) -> _Manifest:
        if not self.exists():
            raise MissingTable(f"table not found: {self.location.path}")
        return self._known

    def _current(self) -> _Manifest:
        """Return the latest manifest. Commit numbers are contiguous, so a galloping search avoids a directory listing."""
        commit_number, step = self._known.number, 1
        while step:
            if self._manifest_file(commit_number + step).exists():
                commit_number = commit_number + step
                step = 2 * step
            else:
                step //= 2
        if commit_number > self._known.number:
            self._known = self._manifest(commit_number)
        return self._known

    def _manifest(self, commit_number: int) -> _Manifest:
        manifest = _Manifest(
            **json.loads(self._manifest_file(commit_number).read_text())
        )
        return manifest._replace(live=list(map(_Version._make, manifest.live)))

    def _manifest_file(self, commit_number: int) -> Location:
        return self.location / f"_manifests/{commit_number}"


def find_compaction_start(live_versions: Sequence[_Version]) -> int | None:
    """Return the index of the first version to compact, or ``None`` if too few of one tier have accumulated.

    Tiered compaction rewrites each row once per tier. The first version, usually a full load, is included
    only when the others together have at least half as many rows.
    """
    start_index = len(live_versions) - _VERSIONS_PER_TIER
    if start_index < 1 or live_versions[start_index].tier > live_versions[-1].tier:
        return None
    return (
        0
        if 2 * sum(version.rows for version in live_versions[1:])
        >= live_versions[0].rows
        else start_index
    )


def validate_tag(tag: str) -> str:
    """Validate that the tag is safe to use as a directory name, and return it."""
    if not re.fullmatch("[A-Za-z0-9_-]*", tag):
        raise RaincheckError(f"{tag!r} may hold only letters, digits, '_' and '-'")
    return tag


def quarantine_table(spark: SparkSession, root: str, name: str) -> StoredTable:
    """Return the named table of rejected rows under ``root``, partitioned by ``reason``."""
    return StoredTable(spark, f"{root}/quarantine/{name}", partition_by=["reason"])
