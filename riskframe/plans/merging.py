"""Jobs that join the six sources by customer and incrementally update stored tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from riskframe.operators.cleaning import replace_nan_with_null, parse_numbers
from riskframe.operators.frames import union_all
from riskframe.operators.joins import join_latest, get_latest_per_key, outer_join
from riskframe.operators.lookups import SparseLookup
from riskframe.operators.upserts import VERSION, UpsertTable
from riskframe.plans.ingestion import scan_source
from riskframe.schema import BUNDLE, CREDIT_HISTORY, CUSTOMER_KEYS, EXTRACTED_AT, KEY
from riskframe.sources.tables import read_source, read_sources
from riskframe.storage import new_shared_path

# By default, the initial load of the wide table covers rows extracted before this timestamp.
INITIAL_LOAD_CUTOFF = "2024-12-01 00:00:00"


def merge_sources(
    spark: SparkSession, data_dir: str, match_null_keys: bool = False
) -> DataFrame:
    """Full outer join the six sources within each bundle into a wide table of unparsed values."""
    sources = [
        replace_nan_with_null(df.drop(EXTRACTED_AT))
        for df in read_sources(spark, data_dir)
    ]
    return outer_join(sources, KEY, [BUNDLE], match_null_keys)


def merge_latest_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each source's latest parsed record into exactly one row per bundle and customer."""
    sources = [
        parse_numbers(df.dropna(subset=KEY)) for df in read_sources(spark, data_dir)
    ]
    return join_latest(sources, CUSTOMER_KEYS, EXTRACTED_AT)


def refresh_wide_table(
    spark: SparkSession,
    data_dir: str,
    since: str = INITIAL_LOAD_CUTOFF,
    table_dir: str | None = None,
) -> DataFrame:
    """Upsert source rows extracted at or after `since` into the wide table in `table_dir`.

    Only affected customers are rejoined and rewritten; the `refreshed` column flags their rows. If
    the table does not exist yet, it is initialized from the earlier rows. The refresh is idempotent
    and safe to rerun after an interruption.
    """
    # Rows with a null customer key are upserted by extraction time, so reruns cannot duplicate them.
    table = UpsertTable(
        spark,
        table_dir or new_shared_path(spark, "wide"),
        [*CUSTOMER_KEYS, "keyless_at"],
    )
    sources = [replace_nan_with_null(df) for df in read_sources(spark, data_dir)]
    is_new = col(EXTRACTED_AT) >= lit(since).cast("timestamp_ntz")
    if not table.versions.complete():
        table.upsert(_join_for_storage([df.filter(~is_new) for df in sources]))
    version = table.upsert(
        _join_for_storage(_get_affected_customer_rows(sources, is_new))
    )
    refreshed_df = table.read().withColumn("refreshed", col(VERSION) == version)
    return refreshed_df.drop("keyless_at", VERSION)


def upsert_delivered_credit_history(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Upsert the delivered credit history files into the per-customer table in `table_dir`.

    If the table does not exist yet, it is initialized from the latest rows of `credit_history`. The
    most recent record is retained, and delivered records take precedence on timestamp ties. The
    `action` column shows whether this run inserted, updated or kept each row.
    """
    table = UpsertTable(
        spark, table_dir or new_shared_path(spark, "credit-history"), CUSTOMER_KEYS
    )
    if not table.versions.complete():
        extracts_df = replace_nan_with_null(
            read_source(spark, data_dir, CREDIT_HISTORY)
        )
        initial_df = _get_latest_credit_records(
            extracts_df, EXTRACTED_AT, is_delivered=False
        )
        table.upsert(initial_df.withColumn("action", lit("kept")))

    records_df = scan_source(
        spark, data_dir, CREDIT_HISTORY, origin=[BUNDLE, "landed_at"]
    )
    records_df = records_df.withColumnRenamed(CREDIT_HISTORY.key, KEY)
    delivered_df = _get_latest_credit_records(
        records_df, "landed_at", is_delivered=True
    )

    record = struct(*delivered_df.drop(*CUSTOMER_KEYS).columns)
    stored_record = col("stored")
    changes_df = (
        delivered_df.join(
            table.read().select(*CUSTOMER_KEYS, record.alias("stored")),
            CUSTOMER_KEYS,
            "left",
        )
        .filter(stored_record.isNull() | (record > stored_record))
        .withColumn(
            "action", when(stored_record.isNull(), "inserted").otherwise("updated")
        )
    )
    version = table.upsert(changes_df.drop("stored"))

    action = when(col(VERSION) == version, col("action")).otherwise("kept")
    return table.read().select(
        *CUSTOMER_KEYS, *CREDIT_HISTORY.columns, "as_of", action.alias("action")
    )


def _get_affected_customer_rows(
    sources: Sequence[DataFrame], is_new: Column
) -> list[DataFrame]:
    """Return each source's new rows, plus older rows for customers with new rows in any source."""
    affected_keys = union_all(
        df.filter(is_new).select(CUSTOMER_KEYS) for df in sources
    ).dropna()
    affected_keys = SparseLookup.of(
        affected_keys.distinct().withColumn("touched", lit(True)), CUSTOMER_KEYS
    )
    older_dfs = (
        affected_keys.left_join(df.filter(~is_new)).filter("touched") for df in sources
    )
    return [
        df.filter(is_new).unionByName(older_df.drop("touched"))
        for df, older_df in zip(sources, older_dfs)
    ]


def _join_for_storage(sources: Sequence[DataFrame]) -> DataFrame:
    """Outer join the sources, adding `keyless_at`, the extraction time of rows with a null key."""
    time_cols = [f"keyless_at{index}" for index in range(len(sources))]
    keyless_at = when(isnull(KEY), col(EXTRACTED_AT))
    timestamped_dfs = [
        df.withColumn(name, keyless_at).drop(EXTRACTED_AT)
        for df, name in zip(sources, time_cols)
    ]
    wide_df = outer_join(timestamped_dfs, KEY, [BUNDLE])
    return wide_df.withColumn("keyless_at", coalesce(*time_cols)).drop(*time_cols)


def _get_latest_credit_records(
    df: DataFrame, time_col: str, is_delivered: bool
) -> DataFrame:
    """Return each customer's latest credit record, with columns ordered for struct comparison."""
    records_df = df.dropna(subset=KEY).select(
        *CUSTOMER_KEYS,
        col(time_col).alias("as_of"),
        lit(is_delivered).alias("is_delivered"),
        *CREDIT_HISTORY.columns,
    )
    return get_latest_per_key(records_df, CUSTOMER_KEYS, "as_of")
