import math

from riskframe.operators.frames import create_small_df
from riskframe.operators.profiling import profile_outliers
from tests.helpers import assert_same_rows, physical_plan


def test_outliers_are_counted_without_unpivoting(spark):
    values = [-math.inf, *map(float, range(1, 8)), 100.0, math.nan, None]
    df = create_small_df(
        spark, [(x, math.inf, None) for x in values], "x double, y double, z int"
    )
    actual = profile_outliers(df, df.columns)
    assert "Expand" not in physical_plan(actual)
    no_fence_stats = (None, None, None, None, 0, 0)
    expected = [
        ("x", 10, 2.0, 6.0, -10.0, 18.0, 1, 2),
        ("y", 11, *no_fence_stats),
        ("z", 0, *no_fence_stats),
    ]
    assert_same_rows(actual, expected)
    assert profile_outliers(df.limit(0), df.columns).isEmpty()
