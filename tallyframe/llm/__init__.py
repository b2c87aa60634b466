"""Operators that prepare text corpora for language-model training.

Nothing else in tallyframe depends on this package. Operators that add columns overwrite existing
columns with the same name and preserve all others.
"""
