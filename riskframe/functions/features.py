"""Definitions of the five derived credit features."""

from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, try_divide


class DerivedFeature(NamedTuple):
    """A feature's input columns and formula. Null inputs and division by zero yield null."""

    inputs: tuple[str, ...]
    formula: Callable[..., Column]


DERIVED_FEATURES = {
    "debt_burden": DerivedFeature(
        ("existing_monthly_debt", "monthly_payment", "annual_income"),
        lambda debt, payment, income: try_divide(debt + payment, income / 12 + 1),
    ),
    "credit_pressure": DerivedFeature(
        ("credit_utilization", "debt_to_income_ratio"),
        lambda utilization, debt_ratio: utilization * debt_ratio,
    ),
    "payment_stress": DerivedFeature(
        ("monthly_payment", "monthly_free_cash_flow"),
        lambda payment, cash_flow: try_divide(payment, cash_flow + 1),
    ),
    "credit_efficiency": DerivedFeature(
        ("credit_score", "credit_utilization"),
        lambda score, utilization: try_divide(score, utilization + 0.01),
    ),
    "delinquency_severity": DerivedFeature(
        ("num_delinquencies_2yrs", "debt_to_income_ratio"),
        lambda delinquencies, debt_ratio: delinquencies * debt_ratio,
    ),
}


def build_derived_features(available_columns: Collection[str]) -> dict[str, Column]:
    """Build an expression for each derived feature whose input columns are all available."""
    return {
        name: formula(*map(col, inputs))
        for name, (inputs, formula) in DERIVED_FEATURES.items()
        if all(column in available_columns for column in inputs)
    }
