"""Structured Streaming entry points that incrementally update tables as files arrive."""
