"""Batch jobs: extract, apply, scheduled sync and identity table maintenance."""
