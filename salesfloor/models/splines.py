"""Natural cubic splines with four evenly spaced knots (three degrees of freedom)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from salesfloor.functions.literals import double_literal

KNOTS = np.linspace(0.0, 1.0, 4)
BASIS_SIZE = len(KNOTS) - 1


@dataclass(frozen=True)
class Spline:
    """A spline in ``column`` that is cubic between ``low`` and ``low + span`` and linear outside.

    ``offsets`` are subtracted from the basis functions to centre the spline on the data. If
    ``bends`` is false, only the linear term is used.
    """

    column: str
    low: float
    span: float
    offsets: Sequence[float] = (0.0,) * BASIS_SIZE
    bends: bool = True

    @classmethod
    def over(cls, column: str, low: float, high: float) -> "Spline":
        """Create a spline over the data range, spanning at least one unit to avoid steep slopes."""
        return cls(column, low, max(high - low, 1.0))

    def basis(self) -> list[str]:
        """Return SQL expressions for the linear and cubic terms of the truncated power basis."""
        scaled_x = f"(({self.column} - {double_literal(self.low)}) / {double_literal(self.span)})"

        def cubic_term(knot: float) -> str:
            cubes = (
                f"pow(greatest({scaled_x} - {double_literal(k)}, 0), 3)"
                for k in (knot, 1.0)
            )
            return f"({' - '.join(cubes)}) / {double_literal(1 - knot)}"

        terms = [
            scaled_x,
            *(
                f"{cubic_term(knot)} - {cubic_term(KNOTS[-2])}"
                for knot in KNOTS[:-2]
                if self.bends
            ),
        ]
        return [
            f"({term} - {double_literal(self.offsets[i])})"
            for i, term in enumerate(terms)
        ]


def roughness_penalty_matrix() -> np.ndarray:
    """Return the matrix of the quadratic form for a spline's integrated squared second derivative."""
    grid = (np.arange(300) + 0.5) / 300
    second_derivs = [6 * np.maximum(grid - knot, 0) / (1 - knot) for knot in KNOTS[:-1]]
    curvature = np.stack(
        [
            np.zeros_like(grid),
            *(deriv - second_derivs[-1] for deriv in second_derivs[:-1]),
        ]
    )
    return curvature @ curvature.T / len(grid)
