"""Distributed operators: ordering, windows, splits, metrics, fitting, scoring."""
