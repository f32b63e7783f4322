from dataclasses import replace

import pytest
from riskframe.model.classifier import DefaultModel
from riskframe.model.settings import BoostingSettings

FAST_SETTINGS = BoostingSettings(rounds=3)


@pytest.fixture(scope="module")
def table(spark):
    label_expr = "int(id % 37 + pmod(hash(id), 30) + 5 * (id % 3) > 50) AS defaulted"
    df = spark.range(600, numPartitions=2)
    return df.selectExpr("id", "id % 37 x", "string(id % 3) y", label_expr)


@pytest.mark.parametrize("name", ["seed", "bins"])
def test_fit_each_rejects_mismatched_preprocessing_settings(table, name):
    with pytest.raises(ValueError, match=name):
        DefaultModel.fit_each(
            table, ["x"], [FAST_SETTINGS, replace(FAST_SETTINGS, **{name: 7})]
        )
