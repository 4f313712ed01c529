"""Drill-down analyses that complement the five core queries."""
