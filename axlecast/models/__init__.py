"""Train, tune, explain and persist the repair classifiers."""
