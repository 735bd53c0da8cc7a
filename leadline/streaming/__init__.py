"""Structured Streaming jobs that keep tables current as listings and commits arrive."""
