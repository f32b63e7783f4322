"""Incremental exact deduplication of a document folder, using stateful streaming and built-in functions.

Texts are duplicates if they are identical after removing ASCII whitespace. Streaming state is stored
in RocksDB and never expires. For each digest it holds the id of the first document seen and that
document's locator (file path and row index). Texts are never included in the state or its shuffle. A
later document with the same digest is a candidate duplicate (a hit), confirmed only after both texts
have been fetched by locator and compared byte for byte.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    current_timestamp,
    explode,
    length,
    lit,
    regexp_replace,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from riskframe.llm.columns import DOC_ID, TEXT, text_or_empty
from riskframe.operators.frames import create_small_df, union_all
from riskframe.operators.lookups import prepare_lookup_table
from riskframe.sources.tables import STREAM_BATCH_BYTES
from riskframe.storage import VersionedFolder, materialize, new_shared_path

# Unloading each state store on commit bounds executor memory by the number of concurrent tasks.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}

# Prune the scan by file path when candidates span at most this many files; otherwise scan the whole folder.
_MAX_NAMED_FILES = 10_000

_LOCATOR_SCHEMA = "struct<file string, row bigint>"
_DOCUMENT_SCHEMA = f"{DOC_ID} bigint, {TEXT} string"
_DIGEST_SCHEMA = f"{DOC_ID} bigint, n_chars int, digest binary, locator {_LOCATOR_SCHEMA}, seen_at timestamp"
_OCCURRENCE_SCHEMA = (
    f"{_DIGEST_SCHEMA}, first_id bigint, first_locator {_LOCATOR_SCHEMA}"
)
_VERIFIED_SCHEMA = f"{_OCCURRENCE_SCHEMA}, content string"


def normalized(text: Column | str = TEXT) -> Column:
    """Remove spaces, tabs, line breaks, vertical tabs and form feeds from the text."""
    return regexp_replace(text_or_empty(text), r"[\x20\x09-\x0D]+", "")


def sha256(content: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the UTF-8 encoded text."""
    return unhex(sha2(content, 256))


@dataclass(frozen=True)
class ExactDeduplicator:
    """Incrementally deduplicates `source`, a folder or glob pattern of immutable Parquet files.

    All state is persisted in `work_dir`, so later or restarted runs resume from there. Results are
    exact with any `digest`; a weak hash only produces more candidates to verify.
    """

    spark: SparkSession
    source: str
    work_dir: str
    digest: Callable[[Column], Column] = sha256

    def update(self) -> "ExactDeduplicator":
        """Ingest new files and verify their candidate duplicates."""
        self._record_arrivals()
        self._look_up_digests()
        self._check_hits()
        return self

    def decisions(self) -> DataFrame:
        """Return one row per ingested document with `doc_id`, `keep_id`, `group_size` and `kept`.

        These are followed by `digest`, `locator` and `first_id`; `first_id` is stable across runs.

        Each duplicate group keeps the text with the most code points, breaking ties by smallest id
        (nulls last). Among identical rows, exactly one is `kept`. Null, empty and blank texts are
        treated as equal. Other source columns are not read, and an empty source yields no rows.
        """
        verified = self._read(_VERIFIED_SCHEMA, self._checked.complete())
        verified = verified.withColumn("class", struct("digest", "content"))
        sort_key = struct(-col("n_chars"), col(DOC_ID).isNull(), DOC_ID, "locator")
        best = F.min(sort_key).alias("best")
        group_size = count("*").alias("size")
        groups = verified.groupBy("class").agg(best, group_size)
        is_unique = col("size").isNull()
        return verified.join(
            prepare_lookup_table(groups.filter("size > 1")), "class", "left"
        ).select(
            DOC_ID,
            when(is_unique, col(DOC_ID))
            .otherwise(col("best")[DOC_ID])
            .alias("keep_id"),
            coalesce("size", lit(1)).alias("group_size"),
            (is_unique | (col("best.locator") == col("locator"))).alias("kept"),
            "digest",
            "locator",
            "first_id",
        )

    @property
    def _sightings(self) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.work_dir}/sightings")

    @property
    def _checked(self) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.work_dir}/checked")

    def _record_arrivals(self) -> None:
        """Hash each new text once and append the digest to the log that feeds the stateful stream."""
        stream = self.spark.readStream.schema(_DOCUMENT_SCHEMA)
        stream = stream.option("maxBytesPerTrigger", STREAM_BATCH_BYTES)
        # Pick up new files regardless of their modification time.
        stream = stream.option("maxFileAge", "36500d").parquet(self.source)
        hashed = stream.select(
            DOC_ID,
            length(text_or_empty()).alias("n_chars"),
            self.digest(normalized()).alias("digest"),
            _locator_column(),
            current_timestamp().alias("seen_at"),
        )
        writer = hashed.writeStream.format("parquet").option(
            "path", f"{self.work_dir}/arrivals"
        )
        self._run(writer, "hashing")

    def _look_up_digests(self) -> None:
        """Write each micro-batch's new rows together with the first occurrence of their digests."""
        reader = self.spark.readStream.schema(_DIGEST_SCHEMA)
        reader = reader.option("maxBytesPerTrigger", STREAM_BATCH_BYTES)
        new_rows = reader.parquet(f"{self.work_dir}/arrivals")
        first_seen = F.min(struct("seen_at", "locator", DOC_ID))
        state = new_rows.groupBy("digest").agg(
            first_seen[DOC_ID].alias("first_id"),
            first_seen["locator"].alias("first_locator"),
        )

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            with self._sightings.writing(batch_id) as folder:
                batch.write.parquet(folder)

        writer = (
            union_all([new_rows, state])
            .writeStream.outputMode("update")
            .foreachBatch(write_batch)
        )
        self._run(writer, "state")

    def _check_hits(self) -> None:
        """Verify and persist new rows. Hash collisions retain their `content` so they group separately."""
        last_verified = max(self._checked.complete(), default=-1)
        pending = {
            n: folder
            for n, folder in self._sightings.complete().items()
            if n > last_verified
        }
        if not pending:
            return
        occurrences = self._read(_OCCURRENCE_SCHEMA, pending)
        first_seen = occurrences.filter("locator IS NULL").select(
            "digest", "first_id", "first_locator"
        )
        new_rows = occurrences.filter("locator IS NOT NULL").drop(
            "first_id", "first_locator"
        )
        matched = materialize(
            new_rows.join(prepare_lookup_table(first_seen.distinct()), "digest")
        )
        collisions = prepare_lookup_table(
            self._false_hits(matched.filter("locator != first_locator"))
        )
        with self._checked.writing(max(pending)) as folder:
            matched.join(collisions, "locator", "left").write.parquet(folder)

    def _false_hits(self, candidates: DataFrame) -> DataFrame:
        """Return `locator` and `content` for candidates that differ from their digest's first document."""
        locators = candidates.select(
            explode(array("locator", "first_locator")).alias("locator")
        )
        contents = materialize(self._fetch(prepare_lookup_table(locators.distinct())))
        first_contents = contents.toDF("first_locator", "first_content")
        return (
            contents.join(candidates.select("locator", "first_locator"), "locator")
            .join(first_contents.hint("merge"), "first_locator")
            .filter("content != first_content")
            .select("locator", "content")
        )

    def _fetch(self, locators: DataFrame) -> DataFrame:
        files = locators.select("locator.file").distinct().take(_MAX_NAMED_FILES + 1)
        documents = self.spark.read.schema(_DOCUMENT_SCHEMA).parquet(self.source)
        if len(files) <= _MAX_NAMED_FILES:
            documents = documents.filter(
                col("_metadata.file_path").isin([f for (f,) in files])
            )
        matched = documents.select(_locator_column(), TEXT).join(
            locators, "locator", "semi"
        )
        return matched.select("locator", normalized().alias("content"))

    def _read(self, schema: str, versions: dict[int, str]) -> DataFrame:
        if not versions:
            return create_small_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*versions.values())

    def _run(self, writer: DataStreamWriter, name: str) -> None:
        writer = writer.option("checkpointLocation", f"{self.work_dir}/progress/{name}")
        with _temporary_session_conf(self.spark, _STATE_STORE_CONF):
            query = writer.trigger(availableNow=True).start()
        query.awaitTermination()


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Deduplicate with `ExactDeduplicator` and return the retained rows unchanged.

    Streaming and locators both require files, so the input is first staged in the shared folder.
    """
    spark = documents.sparkSession
    work_dir = new_shared_path(spark, "exact-dedup")
    source = f"{work_dir}/documents"
    staged_cols = [
        f"column_{n}" if name != TEXT else TEXT
        for n, name in enumerate(documents.columns)
    ]
    staged = documents.select("*", col(DOC_ID).cast("bigint")).toDF(
        *staged_cols, DOC_ID
    )
    staged.write.parquet(source, compression="zstd")
    decisions = ExactDeduplicator(spark, source, work_dir).update().decisions()
    duplicates = prepare_lookup_table(decisions.filter("NOT kept").select("locator"))
    with_locators = (
        spark.read.schema(staged.schema)
        .parquet(source)
        .select(_locator_column(), *staged_cols)
    )
    return (
        with_locators.join(duplicates, "locator", "anti")
        .select(staged_cols)
        .toDF(*documents.columns)
    )


def _locator_column() -> Column:
    file_path = col("_metadata.file_path")
    row_index = col("_metadata.row_index")
    return struct(file_path.alias("file"), row_index.alias("row")).alias("locator")


@contextmanager
def _temporary_session_conf(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. Streams copy them at startup, so restoring them is safe."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
