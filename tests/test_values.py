import math
from datetime import datetime
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    TimestampNTZType,
)

from driftline.functions.text_types import narrowest_type_column, compatible_type_mask
from driftline.functions.values import (
    safe_cast,
    number,
    valid_time,
    whole_number,
    cast_text_columns,
)
from tests.support import evaluate, frame, collect_sorted_rows, setting

NUMERIC_STRINGS = st.from_regex(
    r" ?[+-]?([019]{1,21}\.?[05]{0,22}|\.[019]{1,22})([eE][+-]?[0-3]?[0-9])? ?",
    fullmatch=True,
)


def assert_cases(spark, function, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, function, list(cases), data_type))) == cases


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_integer_parsing_never_truncates(spark, ansi):
    valid = {
        "2": 2,
        "2.0": 2,
        " 2 ": 2,
        "02": 2,
        "+2.": 2,
        "20e-1": 2,
        ".0": 0,
        "0e99999": 0,
        "-2147483648": -(2**31),
    }
    invalid = [
        "2.7",
        "3000000000",
        "2.000000000000000000000001",
        "1e-999999999",
        "1e999999999",
        "NaN",
        "2\n",
        "",
        None,
    ]
    with setting(spark, "spark.sql.ansi.enabled", ansi):
        assert_cases(
            spark, lambda col: whole_number(col, "int"), valid | dict.fromkeys(invalid)
        )


@given(texts=st.lists(NUMERIC_STRINGS, min_size=50, max_size=50))
def test_numeric_parsing_matches_exact_arithmetic(spark, texts):
    exact_values = [Fraction(text.strip()) for text in texts]
    expected_integers = [
        int(value) if value.denominator == 1 and -(2**63) <= value < 2**63 else None
        for value in exact_values
    ]
    assert evaluate(spark, whole_number, texts) == expected_integers
    assert evaluate(spark, number, texts) == [float(text) for text in texts]


def test_numeric_parsing_is_stricter_than_spark_cast(spark):
    assert_cases(
        spark,
        number,
        dict.fromkeys(
            [
                "NaN",
                "Infinity",
                "inf",
                "1d",
                "1f",
                "0x1p3",
                "1e400",
                "\t1",
                "$9.5",
                "9,5",
            ]
        ),
    )


def test_timestamp_parsing_requires_exact_format(spark):
    valid = {
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "0001-01-01 00:00:00": datetime(1, 1, 1),
    }
    invalid = [
        "2024-02-30 01:02:03",
        "0000-01-01 00:00:00",
        "2024-01-01T00:00:00",
        "2024-01-01 00:00:00.0",
    ]
    invalid += ["2024-01-01", "2024-01-01 00:00:00\n", "2024-01-01 24:00:00"]
    assert_cases(spark, valid_time, valid | dict.fromkeys(invalid))


def test_safe_cast_converts_double_to_long_only_if_integral_and_in_range(spark):
    cases = {
        2.0: 2,
        -0.0: 0,
        -(2.0**63): -(2**63),
        2.7: None,
        2.0**63: None,
        math.nan: None,
        math.inf: None,
    }
    assert_cases(
        spark, lambda col: safe_cast(col, DoubleType(), LongType()), cases, "double"
    )


def test_safe_cast_returns_null_for_incompatible_types(spark):
    assert_cases(
        spark,
        lambda col: safe_cast(col, BooleanType(), IntegerType()),
        {True: None},
        "boolean",
    )
    assert_cases(
        spark,
        lambda col: safe_cast(col, LongType(), TimestampNTZType()),
        {1_700_000_000: None},
        "bigint",
    )


@pytest.mark.parametrize("n_pairs", [1, 30])
def test_casting_is_consistent_for_narrow_and_wide_dataframes(spark, n_pairs):
    target_types = {
        f"c.{i}": DoubleType() if i % 2 else IntegerType() for i in range(2 * n_pairs)
    }
    schema = ", ".join(f"`{name}` string" for name in target_types)
    df = frame(spark, schema, [("2.0", "x") * n_pairs, ("2.5", "2.5") * n_pairs])
    assert collect_sorted_rows(cast_text_columns(df, target_types)) == [
        (None, 2.5) * n_pairs,
        (2, None) * n_pairs,
    ]


def test_infers_narrowest_compatible_type_for_strings(spark):
    examples_by_type = {
        "int": ["007", "-2147483648", "+1", "0" * 45 + "1"],
        "bigint": ["2147483648", "-9223372036854775808"],
        "decimal": ["9223372036854775808", "9" * 38],
        "double": ["9" * 39, "1.0", " 1", "1e3", "NaN"],
        "date": ["2024-02-29"],
        "timestamp": ["2024-02-29 00:00:00", "2024-02-29T23:59:59.123456789"],
        "boolean": ["true", "FALSE"],
        "string": [
            "2023-02-29",
            "2023-02-29 00:00:00",
            "12:30:00",
            "Infinity",
            "yes",
            "+",
            "n/a",
        ],
        None: [None],
    }
    cases = {
        text: type_name
        for type_name, examples in examples_by_type.items()
        for text in examples
    }
    assert_cases(
        spark, lambda col: narrowest_type_column(compatible_type_mask(col)), cases
    )
