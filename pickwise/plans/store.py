"""Versioned tables in shared storage.

Each write goes to a new folder ``<root>/v=<n>``; only after the data is
completely written is a one-row manifest entry for ``n`` written. Readers see
the highest published version, so a failed or partial write never hides the
previous state, and the current version is never written over.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


# What reading a folder says that is absent, or holds no complete file yet.
_NOTHING_THERE = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


class VersionedTable:
    """A table whose every write creates and then publishes a new version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _manifest(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/_manifest")
        except AnalysisException as error:
            if error.getCondition() not in _NOTHING_THERE:
                raise
            return None

    def latest_version(self) -> int | None:
        manifest = self._manifest()
        if manifest is None:
            return None
        return manifest.agg(F.max("version")).first()[0]

    def path(self, version: int) -> str:
        return f"{self.root}/v={version:06d}"

    def write(self, df: DataFrame, note: str = "", version: int | None = None, parts: Sequence[str] = ()) -> int:
        """Write ``df``, in folders by ``parts``, as a new version and publish it; returns the version number."""
        current = self.latest_version()
        if version is None:
            version = 1 if current is None else current + 1
        if current is not None and version <= current:
            raise ValueError(f"version {version} of {self.root} is already published")
        # The target is above every published version, so replacing a leftover
        # of an interrupted write never touches readable data.
        df.write.mode("overwrite").partitionBy(*parts).parquet(self.path(version))
        entry = self.spark.range(1).select(F.lit(version).alias("version"), F.lit(note).alias("note"),
                                           F.current_timestamp().alias("published_at"))
        entry.write.mode("overwrite").parquet(f"{self.root}/_manifest/entry={version:06d}")
        return version

    def notes(self) -> DataFrame | None:
        return self._manifest()

    def read(self, version: int | None = None) -> DataFrame | None:
        """The given or the latest published version, or None when nothing is published."""
        version = self.latest_version() if version is None else version
        if version is None:
            return None
        return self.spark.read.parquet(self.path(version))

    def read_all(self, schema: T.StructType) -> DataFrame:
        """The rows of all published versions together, for tables whose versions are additions."""
        manifest = self._manifest()
        versions = [] if manifest is None else [row["version"] for row in manifest.select("version").collect()]
        if not versions:
            return self.spark.createDataFrame([], schema)
        found = self.spark.read.schema(schema).option("basePath", self.root).parquet(*map(self.path, sorted(versions)))
        return found.select(*schema.names)


class StreamTables:
    """Tables of one stream below ``root``, published together once per micro-batch.

    A batch first writes its part of every table and then one commit record. Readers see
    committed batches only, so a stop between any two writes leaves the last committed state,
    and the batch replayed after it replaces its own unpublished parts.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._commits = VersionedTable(spark, f"{self.root}/commits")

    def last_batch(self) -> int | None:
        """The id of the latest committed batch."""
        version = self._commits.latest_version()
        return None if version is None else version - 1

    def is_committed(self, batch_id: int) -> bool:
        last = self.last_batch()
        return last is not None and batch_id <= last

    def commit(self, batch_id: int, **tables: DataFrame) -> None:
        """Write this batch's part of each table and publish all of them at once."""
        for name, rows in tables.items():
            rows.write.mode("overwrite").parquet(f"{self.root}/{name}/batch={batch_id}")
        self._commits.write(self.spark.range(1), version=batch_id + 1)

    def latest(self, name: str) -> DataFrame | None:
        """A table that each batch writes anew: its state after the latest committed batch."""
        last = self.last_batch()
        return None if last is None else self.spark.read.parquet(f"{self.root}/{name}/batch={last}")

    def appended(self, name: str) -> DataFrame | None:
        """A table that each batch adds to: the rows of all committed batches."""
        last = self.last_batch()
        if last is None:
            return None
        return self.spark.read.parquet(f"{self.root}/{name}").filter(F.col("batch") <= last).drop("batch")
