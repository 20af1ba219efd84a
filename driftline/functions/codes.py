"""Decode code columns using small, hard-coded lookup dictionaries."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import lit, map_from_arrays, try_element_at


def literal_map(mapping: Mapping[Any, Any]) -> Column:
    """Convert a non-empty Python dictionary to a literal map column."""
    return map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))


def is_known(code: Column, mapping: Mapping[Any, Any]) -> Column:
    """Return whether `code` is a key in `mapping`, or null if the code is null."""
    return code.isin(list(mapping))


def decode(code: Column, mapping: Mapping[Any, Any]) -> Column:
    """Look up the label for `code`, returning null for a null or unmapped code."""
    if not mapping:
        return lit(None).cast("string")
    return try_element_at(literal_map(mapping), code)
