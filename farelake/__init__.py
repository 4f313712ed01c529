"""Ride-hailing trip analytics on Spark: ingest monthly files and maintain pre-aggregates for fast queries."""
