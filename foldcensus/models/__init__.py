"""Small models that are fitted by distributed aggregation and stored as tables."""
