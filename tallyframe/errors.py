"""Job validation errors. All are raised before anything is written."""

from __future__ import annotations

from collections.abc import Mapping


class InvalidOption(ValueError):
    """An option is missing or malformed. ``reason`` is a stable code such as ``unknown_zone``."""

    def __init__(self, reason: str, message: str):
        super().__init__(message)
        self.reason = reason


class NullSegments(ValueError):
    """A composite segment key contains nulls. ``column`` is the first segment column with nulls."""

    def __init__(self, null_counts: Mapping[str, int]):
        self.null_counts = dict(null_counts)
        self.column = next(name for name, count in null_counts.items() if count)
        super().__init__(
            f"segment column {self.column!r} holds {null_counts[self.column]} null values; "
            "fill them in the source or keep null segments"
        )
