"""CSV parsing for schedule files: RFC 4180 quoting, without multiline fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    array_remove,
    concat,
    get,
    length,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    when,
)

from tracklight.functions.columns import as_column

# Column types from the narrowest to the widest.
CSV_TYPES = ("int", "bigint", "double", "string")

_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
_INTEGER = r"\A[+-]?\d+\z"
_DECIMAL = r"\A[+-]?\d+(\.\d+)?\z"


def split_lines(content: Column | str) -> Column:
    """Split file content into non-empty lines, stripping any leading byte-order mark."""
    return array_remove(split(regexp_replace(content, "\\A\ufeff", ""), r"\r?\n"), "")


def split_fields(line: Column | str) -> Column:
    """Split a line into fields and unquote them. Whitespace is preserved, and an empty field is ``''``."""
    line = as_column(line)

    def unquote(field: Column) -> Column:
        unquoted = replace(
            substr(field, lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.rlike(rf"\A{_QUOTED_FIELD}\z"), unquoted).otherwise(field)

    fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_QUOTED_FIELD}|[^,]*+),"), 1
    )
    return when(line.contains('"'), transform(fields, unquote)).otherwise(
        split(line, ",")
    )


def field_at(fields: Column | str, index: Column) -> Column:
    """Return the field at a zero-based index, or null if it is empty or the index is out of range."""
    return nullif(get(fields, index), lit(""))


def field_by_name(fields: Column | str, header: Column | str, name: str) -> Column:
    """Return the field for the first header entry matching ``name``, or null if there is none."""
    return field_at(fields, (array_position(header, name) - 1).cast("int"))


def parse_decimal(text: Column) -> Column:
    """Parse plain decimal notation as a double. Anything else, including exponents or whitespace, returns null."""
    return when(text.rlike(_DECIMAL), text).cast("double")


def narrowest_type(text: Column) -> Column:
    """Return the index in ``CSV_TYPES`` of the narrowest type that fits the value. Null input returns null."""
    is_integer = text.rlike(_INTEGER)
    return (
        when(is_integer & text.try_cast("int").isNotNull(), 0)
        .when(is_integer & text.try_cast("bigint").isNotNull(), 1)
        .when(text.rlike(_DECIMAL), 2)
        .when(text.isNotNull(), 3)
    )
