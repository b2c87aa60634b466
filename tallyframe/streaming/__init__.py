"""Streaming jobs that incrementally update profiles, alerts and discovered types."""
