"""A merge-on-read Parquet table that supports upserts without a full rewrite each time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from riskframe.operators.lookups import SparseLookup
from riskframe.storage import VersionedFolder, materialize

VERSION = "version"


class UpsertTable:
    """A keyed table in which an upsert replaces all existing rows for the incoming keys.

    Each upsert writes a delta as the next version of a `VersionedFolder`; readers merge the deltas
    with the latest snapshot. Every `full_copy_every`-th version is compacted into a full snapshot
    to keep reads fast. All writers and readers of a folder must use the same interval.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        full_copy_every: int = 24,
    ) -> None:
        self.spark = spark
        self.versions = VersionedFolder(spark, path)
        self.keys = list(keys)
        self.full_copy_every = full_copy_every

    def upsert(self, df: DataFrame, version: int | None = None) -> int:
        """Write `df` as the next version and return the version number.

        Streaming queries pass their batch ID as `version`, so already written batches are skipped.
        """
        next_version = self.versions.next_number()
        version = next_version if version is None else version
        if version > next_version:
            raise ValueError(
                f"{self.versions.root} expects version {next_version}, not {version}"
            )
        if version < next_version:
            # Force evaluation: a stateful stream commits its state only when the batch is computed.
            df.write.format("noop").mode("append").save()
            return version
        df = df.withColumn(VERSION, lit(version).cast("bigint"))
        if version > 0 and version % self.full_copy_every == 0:
            updates_df = materialize(df)
            df = self._unchanged(self.read(), updates_df).unionByName(updates_df)
        with self.versions.writing(version) as path:
            df.write.parquet(path, compression="zstd")
        return version

    def read(self) -> DataFrame:
        """Return the current rows, each with the `version` that last updated it."""
        version_paths = self.versions.complete()
        if not version_paths:
            raise FileNotFoundError(f"Nothing is stored in {self.versions.root}")
        latest_version = max(version_paths)
        snapshot_version = latest_version - latest_version % self.full_copy_every
        df = self.spark.read.parquet(version_paths[snapshot_version])
        delta_paths = [
            version_paths[version]
            for version in range(snapshot_version + 1, latest_version + 1)
        ]
        if not delta_paths:
            return df
        if delta_paths[:-1]:
            df = df.unionByName(self.spark.read.parquet(*delta_paths[:-1]))
        # Rows in the latest delta cannot have been superseded, so they bypass the join.
        unchanged_df = self._unchanged(df, self.spark.read.parquet(*delta_paths))
        return unchanged_df.unionByName(self.spark.read.parquet(delta_paths[-1]))

    def _unchanged(self, df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Return the rows whose keys have no later version in `updates_df`."""
        latest_versions_df = updates_df.groupBy(*self.keys).agg(
            F.max(VERSION).alias("_newest")
        )
        joined_df = SparseLookup.of(latest_versions_df, self.keys).left_join(df)
        return joined_df.filter(col(VERSION) == coalesce("_newest", VERSION)).drop(
            "_newest"
        )
