"""Resolve column and field names that may vary in case or contain dots and spaces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_position, col, lower, transform


def column(name: str) -> Column:
    """Reference a top-level column by its exact name, treating dots as literal characters."""
    return col("`" + name.replace("`", "``") + "`")


def lowercase_names(names: Column) -> Column:
    """Lowercase an array of names for case-insensitive matching."""
    return transform(names, lambda name: lower(name))


def index_of(keys: Column, name: str) -> Column:
    """Return the zero-based index of `name` in the lowercased `keys`, or -1 if not found."""
    return (array_position(keys, name.lower()) - 1).cast("int")
