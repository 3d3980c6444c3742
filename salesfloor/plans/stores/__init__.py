"""Stores, shifts and hourly sales distributions."""
