"""Allocation of store goals to associates."""
