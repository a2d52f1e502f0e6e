"""Structured Streaming versions of the receivables jobs."""
