"""Structured Streaming jobs: publish page changes, match them to the catalogue and flag bursts."""
