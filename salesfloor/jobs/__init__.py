"""Batch jobs that read sources and write tables, models and reports. All are safe to rerun."""
