"""Readers for raw input batches and storage for job outputs."""
