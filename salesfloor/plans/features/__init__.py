"""Associate-days and their features."""
