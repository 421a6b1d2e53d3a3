"""Idempotent batch jobs that take paths and write their results to storage."""
