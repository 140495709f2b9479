"""Readers and cleaners for the raw input tables."""
