"""Near-duplicate detection using min-max hashing."""
