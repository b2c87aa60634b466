"""End-to-end jobs that validate their options, read a source and persist results to tables."""
