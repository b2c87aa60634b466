"""Detect missing data, changes and anomalies from stored profiles."""
