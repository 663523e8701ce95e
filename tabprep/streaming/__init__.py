"""Structured Streaming versions of the scoring, outcome and monitoring jobs."""
