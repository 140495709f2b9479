"""Structured Streaming jobs: upserting ingestion, running metrics, online fitting."""
