"""Structured Streaming sync jobs that commit each micro-batch exactly once."""
