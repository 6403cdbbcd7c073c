"""Model hyperparameters. The defaults are the production values."""

import math
from dataclasses import dataclass


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for level-wise boosted trees with squared loss on ln(1 + reading).

    The first tree fits the label directly. Later trees fit the residual, scaled by `learning_rate`.
    """

    rounds: int = 2000
    learning_rate: float = 0.2
    max_leaves: int = 40
    max_depth: int = 15
    min_leaf_rows: int = 300
    input_share: float = 0.8
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.rounds, self.max_leaves, self.min_leaf_rows, self.max_depth) < 1:
            raise ValueError(f"counts must be positive: {self}")
        if not (0 < self.learning_rate <= 1 and 0 < self.input_share <= 1):
            raise ValueError(
                f"learning_rate and input_share must lie in (0, 1]: {self}"
            )

    @property
    def depth(self) -> int:
        """The effective maximum depth. Trees grow level-wise, so `max_leaves` also limits it."""
        return min(self.max_depth, math.floor(math.log2(self.max_leaves)))


@dataclass(frozen=True)
class PoissonSettings:
    """Hyperparameters for the log-linear model with Poisson loss.

    `ridge` is the L2 penalty: a coefficient that covers this fraction of a meter's consumption is
    halved. It must be positive because a column's one-hot indicators sum to one. Fitting stops
    when no coefficient changes by more than `tolerance`, or after `max_steps`.
    """

    ridge: float = 1e-4
    tolerance: float = 1e-3
    max_steps: int = 50

    def __post_init__(self) -> None:
        if min(self.ridge, self.tolerance, self.max_steps) <= 0:
            raise ValueError(f"all settings must be positive: {self}")


ModelSettings = BoostingSettings | PoissonSettings

MODEL_KINDS = {"trees": BoostingSettings, "poisson": PoissonSettings}
