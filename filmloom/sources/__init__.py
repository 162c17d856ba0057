"""Readers and writers for dumps, Parquet layers, CSV results, lookup caches and scratch tables."""
