"""Helpers for building MLlib feature vectors without nulls, NaNs or infinities."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    coalesce,
    concat,
    lit,
    when,
    zeroifnull,
)

from driftline.functions.values import finite_or_null


def numeric_features(values: Iterable[Column], missing: float = 0.0) -> Column:
    """Build an array of doubles, replacing null and non-finite values with `missing`."""
    return array(
        *(
            coalesce(finite_or_null(value.cast("double")), lit(missing))
            for value in values
        )
    )


def one_hot(value: Column, categories: Sequence[int]) -> Column:
    """One-hot encode `value` as an array over `categories`. Null and unknown values encode as all zeros."""
    n = len(categories)
    position = zeroifnull(array_position(lit(list(categories)), value)).cast("int")
    zeros = array_repeat(lit(0.0), n)
    return F.slice(
        concat(zeros, array(lit(1.0)), zeros),
        when(position > 0, n + 2 - position).otherwise(1),
        n,
    )


def assemble_vector(*arrays: Column) -> Column:
    """Concatenate arrays of doubles into a single MLlib vector."""
    return array_to_vector(concat(*arrays))
