"""Sales totals and first selling dates."""
