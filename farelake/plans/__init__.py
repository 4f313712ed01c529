"""Materialized pre-aggregates, each defined by a table and the plan that computes it from trips."""
