import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from riskframe.functions import decisions, numbers, text
from riskframe.functions.features import build_derived_features
from riskframe.operators.frames import create_small_df

INF, NAN = math.inf, math.nan


def apply(spark, column_fn, values, dtype="string"):
    df = create_small_df(spark, [(value,) for value in values], f"value {dtype}")
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def assert_maps(spark, column_fn, cases, dtype="string"):
    assert dict(zip(cases, apply(spark, column_fn, cases, dtype))) == cases


def test_parse_money_parses_valid_amounts(spark):
    cases = {
        "$1,234.50": 1234.5,
        "-$5": -5.0,
        "$-5": -5.0,
        "+.5": 0.5,
        "12.": 12.0,
        "1e3": 1000.0,
        "1.234,56": 1.23456,
        " $ 7\t\n": 7.0,
        "INF": INF,
        "-Infinity": -INF,
    }
    assert_maps(spark, numbers.parse_money, cases)


def test_parse_money_returns_null_for_invalid_input(spark):
    invalid_values = [
        "(5)",
        "12d",
        "5f",
        "1_000",
        "0x1p3",
        "nan",
        "USD 5",
        "€5",
        "１２",
        "\xa05",
        "1 2",
        "1e",
    ]
    assert_maps(
        spark,
        numbers.parse_money,
        dict.fromkeys([*invalid_values, "$", ".", "-", "", None]),
    )


def test_parse_integer_accepts_only_integers_within_type_range(spark):
    cases = {"24": 24, "-1": -1, "24.0": 24, "2.4E1": 24}
    cases |= dict.fromkeys(["24.5", "3000000000", "1e99", "inf", "unknown", "", None])
    assert_maps(spark, lambda value: numbers.parse_integer(value, "int"), cases)
    assert_maps(
        spark,
        lambda value: numbers.parse_integer(value, "bigint"),
        {"4.15E9": 4150000000},
    )


def test_finite_and_nan_to_null(spark):
    values = [1.5, INF, -INF, NAN, None]
    assert apply(spark, numbers.finite, values, "double") == [
        1.5,
        None,
        None,
        None,
        None,
    ]
    assert apply(spark, numbers.nan_to_null, values, "double") == [
        1.5,
        INF,
        -INF,
        None,
        None,
    ]


def test_clip_preserves_nulls(spark):
    cases = {-INF: 0.0, 0.5: 0.5, 9.0: 1.0, None: None}
    assert_maps(spark, lambda value: numbers.clip(value, 0.0, 1.0), cases, "double")


def test_loan_type_normalization(spark):
    cases = {
        " Personal Loan ": "personal",
        "unsecured personal loan": "unsecured personal",
        "personal a\rb\nhome loan": "personal\nmortgage",
        "\tHome Loan\xa0": "mortgage",
        "CreditCard": "credit_card",
        "CC / credit card": "credit_card / credit_card",
        "credit-card": "credit-card",
        "account": "acredit_cardount",
        "CRÉDIT AUTO": "crédit auto",
        "": "",
        None: "nan",
    }
    assert_maps(spark, text.loan_type, cases)


def test_employment_type_maps_full_matches_without_trimming(spark):
    cases = {
        "ft": "FULLTIME",
        "Part_Time": "PARTTIME",
        "Self Emp": "SELFEMPLOYED",
        " ft": " FT",
    }
    assert_maps(
        spark, text.employment_type, cases | {"indépendant": "INDÉPENDANT", None: None}
    )


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(st.text("abAB éÉ2'-_.(\t\n\xa0", max_size=12), min_size=40, max_size=60)
)
def test_title_case_matches_python(spark, values):
    expected = [value.strip().title() for value in values]
    assert apply(spark, text.title_case, [*values, None]) == [*expected, None]


def test_title_case_uses_fast_path_for_simple_words(spark, monkeypatch):
    monkeypatch.setattr(text, "_capitalize", lambda _: lit("?"))
    simple_values = ["", "  ", "phD", " HIGH  school ", "a i"]
    assert_maps(
        spark,
        text.title_case,
        {v: v.strip().title() for v in simple_values} | {"a-b": "?-?"},
    )


def test_long_strings_are_processed_without_truncation(spark):
    long_text = "aB" + " " * 200_000 + "cD-" * 20_000
    assert apply(spark, text.title_case, [f" {long_text} "]) == [long_text.title()]
    assert apply(spark, numbers.parse_money, ["1" * 200_000 + "x"]) == [None]


def test_threshold_is_inclusive_for_default_flag_and_exclusive_for_likelier_class(
    spark,
):
    assert apply(spark, decisions.default_flag, [0.49, 0.5], "double") == [0, 1]
    assert apply(spark, decisions.likelier_class, [0.5, 0.51], "double") == [0, 1]


def test_derived_features(spark):
    inputs = {
        "existing_monthly_debt": (300.0, None),
        "monthly_payment": (200.0, 200.0),
        "annual_income": (11988.0, 11988.0),
        "monthly_free_cash_flow": (-101.0, -1.0),
        "credit_utilization": (0.49, -0.01),
        "debt_to_income_ratio": (2.0, 1.0),
        "credit_score": (700.0, 700.0),
        "num_delinquencies_2yrs": (3.0, None),
    }
    df = create_small_df(
        spark, zip(*inputs.values()), ", ".join(f"{name} double" for name in inputs)
    )
    typical_row, edge_case_row = df.select(
        *build_derived_features(inputs).values()
    ).collect()
    assert list(typical_row) == pytest.approx([0.5, 0.98, -2.0, 1400.0, 6.0])
    assert list(edge_case_row) == [None, -0.01, None, None, None]


def test_derived_features_with_missing_input_columns_are_skipped(spark):
    available_columns = [
        "existing_monthly_debt",
        "monthly_payment",
        "monthly_free_cash_flow",
    ]
    assert list(build_derived_features(available_columns)) == ["payment_stress"]
