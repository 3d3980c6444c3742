"""Duplicate checks, reconciliations and audits of the exports."""
