"""Reusable DataFrame operators: lookups, calendar, pivots, serving loads, windows, running sums."""
