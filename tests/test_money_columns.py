import math

from riskframe.operators.cleaning import parse_numbers
from riskframe.operators.frames import create_small_df
from riskframe.storage import materialize
from tests.helpers import assert_same_rows, physical_plan


def test_all_money_columns_share_one_parser(spark):
    # All amounts, including the malformed ones, are synthetic test data.
    raw_rows = [
        ("$1,200.5", "7", "1.2.3", None),
        ("--5", "x", " -inf", "5\x00"),
        ("", None, "2e1", ".5"),
    ]
    df = materialize(
        create_small_df(spark, raw_rows, "a string, note string, b string, c string")
    )
    parsed = parse_numbers(df, ["a", "b", "c"])
    assert parsed.columns == df.columns
    expected = [
        (1200.5, "7", None, None),
        (None, "x", -math.inf, None),
        (None, None, 20.0, 0.5),
    ]
    assert_same_rows(parsed, expected)
    single_column_plan = physical_plan(parse_numbers(df, ["a"]))
    assert (
        physical_plan(parsed).count("try_cast")
        == single_column_plan.count("try_cast")
        > 0
    )
