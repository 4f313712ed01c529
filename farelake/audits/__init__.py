"""Audit reports on published files, data changes and records excluded from query results."""
