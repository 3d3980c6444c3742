"""Readers for the retail chain's exports and file feeds, and storage for results."""
