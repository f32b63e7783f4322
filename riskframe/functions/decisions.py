"""Convert default probabilities to binary predictions."""

from pyspark.sql import Column

DEFAULT_THRESHOLD = 0.5


def is_probability(prob: Column) -> Column:
    """Check that `prob` is in [0, 1]. Failed calls produce null, NaN or sentinels such as -1."""
    return prob.between(0.0, 1.0)


def likelier_class(prob: Column) -> Column:
    """Return 1 if `prob` is strictly greater than 0.5, else 0. Used for evaluation."""
    return (prob > 0.5).cast("int")


def default_flag(prob: Column, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """Return 1 if `prob` is at least `threshold`, else 0. Used for exported predictions."""
    return (prob >= threshold).cast("int")
