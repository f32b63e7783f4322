"""Hyperparameters for the gradient-boosted trees."""

from collections.abc import Sequence
from dataclasses import dataclass, fields

_SETTING_UPPER_BOUNDS = {"depth": 12, "bins": 256}


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient boosting hyperparameters.

    Attributes:
        rounds: Maximum number of boosting rounds. Each round adds one tree.
        learning_rate: Shrinkage factor applied to each round's Newton step.
        depth: Maximum tree depth.
        l2: L2 regularization on leaf values, which shrinks low-weight leaves the most.
        patience: Number of rounds without validation AUC improvement before early stopping.
        seed: Random seed for fold assignment and the split noise that diversifies the trees.
        bins: Number of bins per feature; candidate splits lie at the bin edges.
        split_noise: Log-scale spread of the multiplicative noise on each split's gain.
        trees_per_batch: Number of trees that select their splits together, on the same residuals.
            Larger batches need fewer data passes. Leaf values are still fitted round by round.
    """

    rounds: int = 700
    learning_rate: float = 0.015
    depth: int = 8
    l2: float = 6.0
    patience: int = 50
    seed: int = 42
    bins: int = 32
    split_noise: float = 0.5
    trees_per_batch: int = 14

    def __post_init__(self) -> None:
        zero_allowed = ("l2", "seed", "split_noise")
        for field in fields(self):
            value = getattr(self, field.name)
            too_small = value < 0 or (value == 0 and field.name not in zero_allowed)
            if too_small or value > _SETTING_UPPER_BOUNDS.get(field.name, value):
                raise ValueError(f"{field.name} cannot be {value}")


DEFAULT_SETTINGS = BoostingSettings()


def get_common_setting(variants: Sequence[BoostingSettings], name: str) -> int:
    """Return the value of a setting, raising ValueError unless all `variants` agree on it."""
    values = {getattr(settings, name) for settings in variants}
    if len(values) != 1:
        raise ValueError(
            f"Models fitted together need one value of {name}, not {sorted(values)}"
        )
    return values.pop()
