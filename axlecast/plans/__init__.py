"""Fleet business logic as DataFrame transformations."""
