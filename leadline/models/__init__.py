"""Spark ML models trained on warehouse data."""
