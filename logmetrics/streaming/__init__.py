"""Structured Streaming jobs and the idempotent stores they write."""
