"""ALS hyperparameters.

The loss is the squared error over the ratings plus, for every user and product, ``reg_param`` times
its rating count times the squared norm of its factor vector.
"""

from dataclasses import dataclass

from shelfrank.model.factors import RANK
from shelfrank.operators.splits import SEED


@dataclass(frozen=True)
class AlsParams:
    """Parameters for fitting ``rank`` non-negative factors in ``max_iter`` iterations from a seeded initialisation.

    With ``implicit``, scores are ignored: each row is a positive with confidence ``1 + alpha``, and
    every unobserved pair is a negative with confidence 1. Implicit factors are not constrained to be
    non-negative, because the unobserved pairs would otherwise force entire dimensions to zero.
    """

    rank: int = RANK
    max_iter: int = 10
    reg_param: float = 0.1
    seed: int = SEED
    implicit: bool = False
    alpha: float = 1.0

    def __post_init__(self) -> None:
        if min(self.rank, self.max_iter, self.alpha) <= 0 or self.reg_param < 0:
            raise ValueError(
                "rank, max_iter and alpha must be positive, and reg_param not negative"
            )

    @property
    def solvable_reg_param(self) -> float:
        """``reg_param``, or a small epsilon if it is zero, so ids with fewer than ``rank`` ratings stay solvable."""
        return self.reg_param or 1e-6


IMPLICIT_PARAMS = AlsParams(implicit=True, alpha=10.0)
