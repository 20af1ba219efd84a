"""Parse raw CSV lines into cells.

`from_csv` requires a fixed schema and hides a line's cell count. Here, lines with different schemas share
one table and ragged rows must be detected, so each line is parsed into a variable-length array.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    length,
    lit,
    ltrim,
    nullif,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

_QUOTED_CELL_PATTERN = r'"(?:[^"]++|"")*+"'


def is_blank(line: Column) -> Column:
    """Return whether a line is empty or contains only spaces."""
    return ltrim(line) == ""


def split_cells(line: Column) -> Column:
    """Split a line into untrimmed cells, removing enclosing quotes and unescaping doubled quotes.

    Most lines contain no quotes and use a plain split. Cells with malformed quoting are left unchanged.
    """
    raw_cells = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_QUOTED_CELL_PATTERN}|[^,]*+),"), 1
    )
    return when(line.contains('"'), transform(raw_cells, _unquote)).otherwise(
        split(line, ",")
    )


def cell_at(cells: Column, index: Column) -> Column:
    """Return the cell at a zero-based index, or null if it is empty or the index is out of bounds."""
    return nullif(get(cells, index), lit(""))


def _unquote(cell: Column) -> Column:
    content = substr(cell, lit(2), length(cell) - 2)
    unquoted = replace(content, lit('""'), lit('"'))
    return when(cell.rlike(rf"^{_QUOTED_CELL_PATTERN}\z"), unquoted).otherwise(cell)
