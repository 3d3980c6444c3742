"""Sales-goal analytics for retail chains, on Spark."""

__version__ = "0.1.0"
