"""Parse and edit JSON documents stored as strings.

Values are read as VARIANT through Spark's JSON parser. Edits operate on the raw member text,
because re-serializing a parsed value would turn `1.0` into `1` in fields that must not change.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    coalesce,
    concat,
    concat_ws,
    expr,
    from_json,
    get,
    greatest,
    left,
    length,
    lit,
    lpad,
    map_contains_key,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    right,
    schema_of_variant,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
    translate,
    unhex,
    when,
    zip_with,
)

from driftline.functions.codes import decode
from driftline.functions.values import evaluate_once

_STRING_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NUMBER_PATTERN = r"^-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?\z"
_SENTINEL_FIELD = "~end of body~"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Maps each VARIANT type name prefix to the reported type.
_VARIANT_TYPES = {
    "STRI": "string",
    "BIGI": "integer",
    "DECI": "float",
    "DOUB": "float",
    "FLOA": "float",
    "VOID": "null",
    "BOOL": "boolean",
    "ARRA": "array",
    "OBJE": "object",
    "DATE": "date",
    "TIME": "timestamp",
    "BINA": "binary",
    "UUID": "uuid",
}


def parse_fields(body: Column) -> Column:
    """Parse the top-level fields of `body` into a `map<string,variant>`, preserving their order.

    Returns null unless `body` is exactly one JSON object. Spark's parser ignores anything after the first
    value, so the body is wrapped in an array where a sentinel must immediately follow it.
    """
    wrapped = concat(lit("["), body, lit(f',{{"{_SENTINEL_FIELD}":0}}]'))
    parsed = from_json(wrapped, "array<map<string,variant>>", _STRICT_JSON_OPTIONS)

    def extract_single_object(values: Column) -> Column:
        is_single_object = (size(values) == 2) & map_contains_key(
            get(values, 1), _SENTINEL_FIELD
        )
        return when(is_single_object, get(values, 0))

    return evaluate_once(parsed, extract_single_object)


def value_type(value: Column) -> Column:
    """Return the JSON type of a VARIANT: null, boolean, string, integer, float, array or object.

    A value from a typed column may also be a date, timestamp, binary or uuid. VARIANT stores integers
    wider than 64 bits as decimals, like `1.0`; see `shorten_long_numbers` and `stored_type`.
    """
    return decode(substring(schema_of_variant(value), 1, 4), _VARIANT_TYPES)


def stored_type(value: Column) -> Column:
    """Return the `value_type` of a VARIANT cast from a typed column, treating zero-scale decimals as integers."""
    return when(schema_of_variant(value).like("DECIMAL(%,0)"), "integer").otherwise(
        value_type(value)
    )


def shorten_long_numbers(body: Column) -> Column:
    """Truncate long digit sequences outside string literals in `body`, for jobs that only need types."""
    truncated = regexp_replace(body, rf"({_STRING_PATTERN})|(\d\d)\d{{17,}}+", "$1$2")
    return when(body.rlike(r":\s*+-?\d{19}"), truncated).otherwise(body)


def split_members(body: Column, n_fields: Column) -> Column:
    """Split a valid document with `n_fields` fields into verbatim `"name":value` strings."""
    content = regexp_extract(body, r'(?s)^\s*+\{(\s*+".*)\}', 1)
    fragments = regexp_extract_all(content, lit(f'(?:{_STRING_PATTERN}|[^",]++)++'), 0)
    return when(size(fragments) == n_fields, fragments).otherwise(
        _rejoin_nested(fragments)
    )


def join_members(members: Column) -> Column:
    """Build a JSON document from an array of `"name":value` strings."""
    return concat(lit("{"), array_join(members, ","), lit("}"))


def struct_to_members(struct_col: Column) -> Column:
    """Serialize a struct to comma-separated `"name":value` text, including null fields."""
    return regexp_extract(
        to_json(struct_col, {"ignoreNullFields": "false"}), r"(?s)^\{(.*)\}", 1
    )


def written_value(member: Column) -> Column:
    """Extract a member's value as minified JSON text, or null if the value is a string or null."""
    text = regexp_extract(member, rf'(?s)^\s*+{_STRING_PATTERN}\s*+:\s*+([^"n].*)', 1)
    return evaluate_once(
        text,
        lambda value: when(
            value != "", regexp_replace(value, rf"({_STRING_PATTERN})|\s++", "$1")
        ),
    )


def has_inexact_numbers(body: Column) -> Column:
    """Return whether `body` may contain a number that VARIANT rounds to a double (exponent or over 38 digits)."""
    return body.rlike(r"\d(?:[eE]|[\d.]{37})")


def rename_member(member: Column, new_name: Column) -> Column:
    """Rename a member, leaving its value unchanged."""
    return concat(
        to_json(new_name.cast("variant")),
        regexp_replace(member, rf"^\s*+{_STRING_PATTERN}", ""),
    )


def set_member_integer(member: Column, value: Column) -> Column:
    """Set a member's value to an integer or null, leaving its name unchanged."""
    name = regexp_extract(member, _STRING_PATTERN, 0)
    return concat(name, lit(":"), coalesce(value.cast("string"), lit("null")))


def normalize_numbers(body: Column) -> Column:
    """Rewrite `body` so that equal numbers parse to equal values, without affecting its JSON validity.

    VARIANT parses `1.0` exactly, but stores numbers with an exponent or over 38 digits as doubles. Only
    the few bodies containing such numbers are rewritten.
    """
    tokens = regexp_extract_all(
        body, lit(rf"(?s){_STRING_PATTERN}|[\d.+-][\d.eE+-]*+|."), 0
    )
    normalized = transform(
        tokens,
        lambda token: when(
            token.rlike(_NUMBER_PATTERN), _normalize_number(token)
        ).otherwise(token),
    )
    return when(has_inexact_numbers(body), array_join(normalized, "")).otherwise(body)


def content_digest(names: Column, values: Column) -> Column:
    """Compute a SHA-256 content hash that matches for equal documents parsed from `normalize_numbers` output.

    Casting a VARIANT to string sorts nested fields, strips whitespace, normalizes escapes and renders `1.0` as `1`.
    """

    def serialize_field(name: Column, value: Column) -> Column:
        type_tag = when(value_type(value) == "string", "s").otherwise("j")
        return concat(
            _add_length_prefix(name),
            type_tag,
            coalesce(value.cast("string"), lit("null")),
        )

    fields = transform(
        sort_array(zip_with(names, values, serialize_field)), _add_length_prefix
    )
    return unhex(sha2(array_join(fields, ""), 256))


def _add_length_prefix(text: Column) -> Column:
    return concat(octet_length(text).cast("string"), lit(":"), text)


def _normalize_number(token: Column) -> Column:
    """Format a JSON number in plain notation if it fits a decimal, otherwise as digits and exponent in an array.

    The array starts with a double, which no other normalized value contains, so it cannot collide with one.
    """
    mantissa = regexp_extract(token, r"^[^eE]+", 0)
    exponent = regexp_extract(concat(token, lit("e0")), r"[eE]([+-]?\d+)", 1)
    padded_digits = regexp_replace(translate(mantissa, "-.", ""), "^0+", "")
    digits = regexp_replace(padded_digits, r"0+\z", "")
    scale = length(regexp_extract(mantissa, r"\.(\d+)", 1))
    power = (
        exponent.try_cast("decimal(30,0)")
        + length(padded_digits)
        - length(digits)
        - scale
    )
    scientific = concat(
        regexp_extract(token, "^-?", 0), digits, lit("e"), power.cast("string")
    )
    fits_decimal = (power >= -38) & (length(digits) + greatest(power, lit(0)) <= 38)
    return (
        when(digits == "", "0")
        .when(power.isNull(), concat(lit('[1e0,"'), token, lit('"]')))
        .when(
            fits_decimal,
            concat(
                regexp_extract(token, "^-?", 0), _format_plain_decimal(digits, power)
            ),
        )
        .otherwise(concat(lit('[1e0,"'), scientific, lit('"]')))
    )


def _format_plain_decimal(digits: Column, power: Column) -> Column:
    """Format `digits * 10**power` without an exponent."""
    shift = power.cast("int")
    padded = lpad(digits, greatest(length(digits), 1 - shift), "0")
    decimal_text = concat(
        left(padded, length(padded) + shift), lit("."), right(padded, -shift)
    )
    return when(shift >= 0, concat(digits, repeat(lit("0"), shift))).otherwise(
        decimal_text
    )


def _rejoin_nested(fragments: Column) -> Column:
    """Rejoin fragments that were split on a comma inside a nested value."""

    def merge_fragment(acc: Column, fragment: Column) -> Column:
        without_strings = regexp_replace(fragment, _STRING_PATTERN, "")
        n_open_brackets = regexp_count(without_strings, lit(r"[\[{]"))
        depth = (
            acc["depth"]
            + n_open_brackets
            - regexp_count(without_strings, lit(r"[\]}]"))
        )
        text = concat_ws(",", acc["open"], fragment)
        members = when(depth == 0, array_append(acc["done"], text)).otherwise(
            acc["done"]
        )
        return struct(
            members.alias("done"),
            when(depth > 0, text).alias("open"),
            depth.alias("depth"),
        )

    initial_state = expr(
        "named_struct('done', CAST(array() AS array<string>), 'open', string(NULL), 'depth', 0)"
    )
    return aggregate(fragments, initial_state, merge_fragment)["done"]
