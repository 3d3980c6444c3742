"""Tweedie loss with a log link, for skewed targets with many exact zeros."""

from dataclasses import dataclass

from salesfloor.functions.literals import double_literal

POWER = 1.5


@dataclass(frozen=True)
class Tweedie:
    """Builds SQL expressions for a target ``y`` and its fitted ``mean``, with variance function mean ** power."""

    power: float = POWER

    def __post_init__(self) -> None:
        if not 1 < self.power < 2:
            raise ValueError(
                f"The Tweedie power must lie between 1 and 2, not {self.power}"
            )

    def deviance(self, y: str, mean: str) -> str:
        """Return the per-row deviance."""
        one_minus_p = double_literal(1 - self.power)
        two_minus_p = double_literal(2 - self.power)
        y_terms = f"pow({y}, {two_minus_p}) / ({one_minus_p} * {two_minus_p}) - {y} * pow({mean}, {one_minus_p}) / {one_minus_p}"
        return (
            f"greatest(0, 2 * ({y_terms} + pow({mean}, {two_minus_p}) / {two_minus_p}))"
        )

    def pearson(self, y: str, mean: str) -> str:
        """Return the per-row squared Pearson residual."""
        return f"(pow({y} - {mean}, 2) / pow({mean}, {double_literal(self.power)}))"

    def newton_step(self, y: str, mean: str) -> str:
        """Return the per-row gradient divided by :meth:`newton_weight`, on the log scale."""
        return f"(2 * ({y} - {mean}) / ({y} + {mean}))"

    def newton_weight(self, y: str, mean: str) -> str:
        """Return the per-row Hessian, which is exact at power 1.5 and correct in expectation otherwise.

        A group whose optimal step is d takes the weighted step 2 tanh(d / 2), so it never overshoots.
        """
        return f"(({y} + {mean}) / 2 * pow({mean}, {double_literal(1 - self.power)}))"

    def expected_weight(self, mean: str) -> str:
        """Return the per-row expected (Fisher) information."""
        return f"pow({mean}, {double_literal(2 - self.power)})"
