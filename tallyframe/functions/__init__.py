"""Expressions for event times, period labels, pooled moments and sketches."""
