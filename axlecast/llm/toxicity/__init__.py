"""Text toxicity scoring with gradient-boosted trees."""
