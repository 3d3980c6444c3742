"""Models of associate sales per goal hour: boosted trees for prediction, additive models for interpretation."""


class NothingToLearn(ValueError):
    """Raised when the training data has too few rows or no usable target values."""


class ConvergenceError(ArithmeticError):
    """Raised when a fit does not converge within the iteration limit. A partially fitted model is never returned."""
