import re

import pytest

from riskframe.operators.correlation import compute_correlations, compute_pairwise_sums
from tests.helpers import physical_plan


def test_correlations_with_nulls_use_single_array_and_match_pandas(spark):
    df = spark.range(500).selectExpr(
        "int(id % 7) a", "nullif(id % 21, 3) b", "sqrt(id) c"
    )
    sums_df = compute_pairwise_sums(df, df.columns, centres={})
    assert (
        re.search(r"MapInArrow .*?\((.*?)\)", physical_plan(sums_df))[1].count("#") == 2
    )
    expected = df.toPandas().corr().abs()
    actual = compute_correlations(sums_df).collect()
    assert len(actual) == 3
    for pair in actual:
        assert pair.abs_corr == pytest.approx(expected[pair.col_a][pair.col_b])
