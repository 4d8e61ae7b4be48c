"""Models fitted with Spark aggregations and stored as human-readable tables."""
