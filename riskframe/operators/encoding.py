"""Target-encode categories as smoothed default rates. Null is treated as its own category.

Free-text columns can have as many categories as rows, so encodings are kept in DataFrames.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
)

from riskframe.functions.numbers import binary_label_or_null
from riskframe.operators.lookups import (
    join_null_safe,
    with_join_hint,
    estimate_total_bytes,
)
from riskframe.operators.ranges import with_running_totals
from riskframe.storage import materialize, read_json, write_json

# Weight of the prior, in rows, when shrinking a category's rate towards the overall rate.
SMOOTHING_ROWS = 20

# Prior default rate for a category with no history.
DEFAULT_PRIOR = 0.05


def unpivot_categories(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot string columns into `feature` and `category` rows, retaining the `keep` columns."""
    structs = array(
        *[struct(lit(name), col(name).alias("category")) for name in columns]
    )
    return df.select(
        *keep, inline(structs.cast("array<struct<feature:string,category:string>>"))
    )


@dataclass(frozen=True)
class CategoryEncoder:
    """Target encoder storing `feature`, `category`, `n_rows`, `n_defaults` and `encoding`."""

    table: DataFrame
    prior: float | None
    smoothing: float
    table_bytes: dict[str, int]
    constant_columns: list[str]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        label: str,
        smoothing: float = SMOOTHING_ROWS,
    ) -> "CategoryEncoder":
        """Fit an encoding for every category in `df`, using the rows whose label is 0 or 1."""
        counts = materialize(_count_labels_by_category(df, columns, label))
        stats_df = counts.groupBy("feature").agg(
            estimate_total_bytes(counts).alias("bytes"),
            try_divide(F.sum("n_defaults"), F.sum("n_rows")).alias("prior"),
            count_if(col("n_rows") > 0).alias("n_categories"),
        )
        feature_stats = stats_df.collect()
        prior = feature_stats[0].prior if feature_stats else None
        table = counts.withColumn("encoding", _smoothed_rate(prior, smoothing))
        table_bytes = dict.fromkeys(columns, 0) | {
            row.feature: row.bytes for row in feature_stats
        }
        constant_columns = sorted(
            row.feature for row in feature_stats if row.n_categories == 1
        )
        return cls(table, prior, smoothing, table_bytes, constant_columns)

    @property
    def columns(self) -> list[str]:
        """The names of the encoded columns."""
        return list(self.table_bytes)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add `<column>_encoding` for each encoded column. Unseen categories get the prior."""
        return self._fill_prior(_join_encodings(df, self.table, self.table_bytes))

    def transform_out_of_part(
        self, train_df: DataFrame, label: str, fold: Column
    ) -> DataFrame:
        """Add out-of-fold encodings to the rows used in `fit`, encoding each fold from the others.

        Single-category columns keep a constant encoding, which would otherwise leak the fold.
        """
        df = train_df.withColumn("_part", fold)
        window = Window.partitionBy("feature", "category")
        out_of_fold_counts = {
            c: F.sum(c).over(window) - col(c) for c in ("n_rows", "n_defaults")
        }
        table = materialize(
            _count_labels_by_category(df, self.columns, label, ["_part"])
            .filter(~col("feature").isin(self.constant_columns))
            .withColumns(out_of_fold_counts)
            .withColumn("encoding", _smoothed_rate(self.prior, self.smoothing))
        )
        encoded = _join_encodings(
            df, table, _estimate_bytes_by_feature(table, self.columns), ["_part"]
        )
        return self._fill_prior(encoded.drop("_part"))

    def save(self, path: str) -> None:
        """Save the encoder to a new directory."""
        self.table.write.parquet(f"{path}/table")
        state = {name: value for name, value in vars(self).items() if name != "table"}
        write_json(self.table.sparkSession, f"{path}/encoder.json", state)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CategoryEncoder":
        """Load an encoder written by `save`."""
        state = read_json(spark, f"{path}/encoder.json")
        return cls(spark.read.parquet(f"{path}/table"), **state)

    def _fill_prior(self, df: DataFrame) -> DataFrame:
        encoding_cols = [f"{name}_encoding" for name in self.columns]
        return df.withColumns(
            {name: coalesce(name, lit(self.prior)) for name in encoding_cols}
        )


def target_encode_by_history(
    df: DataFrame,
    columns: Sequence[str],
    label: str,
    time_col: str,
    prior: float = DEFAULT_PRIOR,
) -> DataFrame:
    """Add `<column>_encoding`, computed from strictly earlier rows of the same category.

    This prevents target leakage. `time_col` must be a `timestamp_ntz`. The input is read twice.
    """
    since_epoch = col(time_col) - lit("1970-01-01").cast("timestamp_ntz")
    history = with_running_totals(
        _count_labels_by_category(df, columns, label, [time_col]),
        by=["feature", "category"],
        order=since_epoch.cast("decimal(18,6)"),
        counts=["n_rows", "n_defaults"],
    )
    encoding = (col("n_defaults_before") + prior) / (col("n_rows_before") + 1)
    table = materialize(
        history.select("feature", "category", time_col, encoding.alias("encoding"))
    )
    return _join_encodings(
        df, table, _estimate_bytes_by_feature(table, columns), [time_col]
    )


def _smoothed_rate(prior: float | None, smoothing: float) -> Column:
    smoothed_defaults = col("n_defaults") + smoothing * lit(prior).cast("double")
    return try_divide(smoothed_defaults, col("n_rows") + smoothing)


def _estimate_bytes_by_feature(
    table: DataFrame, columns: Sequence[str]
) -> dict[str, int]:
    sizes = table.groupBy("feature").agg(estimate_total_bytes(table)).collect()
    return dict.fromkeys(columns, 0) | dict(sizes)


def _count_labels_by_category(
    df: DataFrame, columns: Sequence[str], label: str, by: Sequence[str] = ()
) -> DataFrame:
    return (
        unpivot_categories(df, columns, [label, *by])
        .groupBy("feature", "category", *by)
        .agg(
            count(binary_label_or_null(col(label))).alias("n_rows"),
            count_if(col(label) == 1).alias("n_defaults"),
        )
    )


def _join_encodings(
    df: DataFrame,
    table: DataFrame,
    table_bytes: dict[str, int],
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    for name, size_bytes in table_bytes.items():
        encodings = table.filter(col("feature") == name).select(
            col("category").alias(name),
            *extra_keys,
            col("encoding").alias(f"{name}_encoding"),
        )
        df = join_null_safe(
            df, with_join_hint(encodings, size_bytes), [name, *extra_keys], "left"
        )
    return df
