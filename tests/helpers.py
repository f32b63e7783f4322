"""Assertions and brute-force reference implementations shared across test modules."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from riskframe.duckdb_sql import build_sql_statements
from riskframe.model.settings import BoostingSettings
from riskframe.sources.tables import TABLE_SCHEMAS

# For testing invariants that hold regardless of hyperparameters.
FAST_BOOSTING_SETTINGS = BoostingSettings(rounds=25, learning_rate=0.04, depth=4)


def collect_sorted_rows(
    table: DataFrame | pa.Table | Iterable[Sequence],
) -> list[tuple]:
    """Collect a table's rows as tuples, in a sort order that is insensitive to rounding error."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns))

    def sort_key(row: tuple) -> list[str]:
        return [
            f"{(v + 0.0) * math.pi:.6g}" if isinstance(v, float) else repr(v)
            for v in row
        ]

    return sorted(map(tuple, table), key=sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match, including duplicates, ignoring order and float rounding error."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(actual: DataFrame, job: str, data_dir: str) -> None:
    """Assert that `actual` has the same columns, types and rows as the job's DuckDB query."""
    result = actual.toArrow()
    expected = run_sql(job, data_dir)
    assert [(f.name, f.type) for f in result.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(result, expected)


def run_sql(job: str, data_dir: str) -> pa.Table:
    """Run a job's SQL statement in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(str(path)).to_view(name)
        return connection.sql(build_sql_statements()[job]).to_arrow_table()


def pairwise_auc(labels: Sequence[int], probs: Sequence[float]) -> float | None:
    """Compute the AUC by brute force, comparing every default with every non-default."""
    labels = np.asarray(labels)
    probs = np.asarray(probs)
    positives = probs[labels == 1, None]
    negatives = probs[None, labels == 0]
    if not positives.size or not negatives.size:
        return None
    return float((positives > negatives).mean() + (positives == negatives).mean() / 2)


def assert_stratified(df: pd.DataFrame) -> None:
    """Assert that each label is distributed as evenly as possible across folds 1 to 5."""
    counts = pd.crosstab(df.fold, df.label)
    assert counts.index.tolist() == [1, 2, 3, 4, 5]
    assert (counts.max() - counts.min() <= 1).all()


@contextmanager
def spark_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def physical_plan(df: DataFrame) -> str:
    """Return the current physical plan, which is the final adaptive plan after an action on `df`."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11)
            or math.isnan(a)
            and math.isnan(b)
        )
    return a == b
