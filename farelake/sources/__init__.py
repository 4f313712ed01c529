"""Readers for incoming trip files, the zone lookup, bucket listings and the archived input tables."""
