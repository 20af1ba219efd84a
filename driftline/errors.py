"""Exceptions that callers are expected to handle."""

from __future__ import annotations

from collections.abc import Iterable


class DriftlineError(Exception):
    """Base class for all errors raised by this library."""


class MissingColumnsError(DriftlineError):
    """The input is missing required columns."""

    def __init__(self, columns: Iterable[str]) -> None:
        self.columns = tuple(columns)
        super().__init__(f"missing required columns: {', '.join(self.columns)}")


class UnreadableBatchError(DriftlineError):
    """A batch's files are missing, cannot be opened or have inconsistent headers."""


class MetadataTooLargeError(DriftlineError):
    """Metadata that must fit in a single process, such as a column list, is too large."""


class TableError(DriftlineError):
    """A stored table is absent, was changed by another writer or failed a check."""
