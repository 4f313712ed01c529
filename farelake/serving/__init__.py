"""Serving layer that answers user queries from materialized pre-aggregates."""
