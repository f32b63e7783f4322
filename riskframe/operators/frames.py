"""Small helpers for selecting columns and for building and reshaping DataFrames."""

from collections.abc import Iterable, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit
from pyspark.sql.types import DataType, LongType, StructType


def columns_of_type(df: DataFrame, data_type: type[DataType]) -> list[str]:
    """Return the names of columns of the given type, such as `NumericType` or `StringType`."""
    return [field.name for field in df.schema if isinstance(field.dataType, data_type)]


def existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Filter `names` to the columns present in `df`."""
    return [name for name in names if name in df.columns]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` to long format: the `keep` columns, `column_name` and a double `value`."""
    long_df = df.unpivot(list(keep), list(columns), "column_name", "value")
    return long_df.withColumn("value", col("value").cast("double"))


def to_numeric_array(columns: Sequence[str]) -> Column:
    """Pack `columns` into one array of doubles, which Spark transfers to Python much faster."""
    return array(*[col(name).cast("double") for name in columns]).cast("array<double>")


def to_numeric_matrix(arrays: pa.ListArray) -> np.ndarray:
    """Convert a `to_numeric_array` column to a 2D array within a task, with NaN for null."""
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), -1)


def align(df: DataFrame, schema: StructType, filler: int | None) -> DataFrame:
    """Select, cast and order columns to match `schema`, filling missing columns with `filler`."""
    column_exprs = {}
    for field in schema:
        if field.name not in df.columns:
            column_exprs[field.name] = lit(filler).cast(field.dataType)
        elif df.schema[field.name].dataType != field.dataType:
            column_exprs[field.name] = col(field.name).cast(field.dataType)
    return df.withColumns(column_exprs).select(schema.names)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a small local collection, such as one row per feature."""
    struct_type, rows = StructType.fromDDL(schema), list(rows)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def add_missing_report_rows(report_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a row of zero counts for each column missing from a report keyed by `column_name`."""
    names_df = create_small_df(
        report_df.sparkSession, zip(columns), "column_name string"
    )
    return names_df.join(report_df, "column_name", "left").fillna(
        0, columns_of_type(report_df, LongType)
    )
