"""Readers and writers for the raw inputs, the lookup caches and the enriched track files."""
