"""Training-data preparation on Spark: deduplication, filtering, extraction, archives and tokens."""
