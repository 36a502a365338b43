"""Encoding and decoding of the flat JSON records used in the topic and the backlog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    crc32,
    from_json,
    get,
    lit,
    regexp_extract_all,
    size,
    struct,
    to_json,
    try_element_at,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from tracklight.functions.columns import evaluate_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "mistyped",
}

# The pattern a JSON literal must match to be valid for each numeric type.
_NUMBER_PATTERNS = {DoubleType(): r"\A-?\d", LongType(): r"\A-?\d+\z"}


def encode_record(*fields: Column | str) -> Column:
    """Encode the fields as one JSON object, including null fields."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"})


def decode_records(df: DataFrame, source_col: str, schema: StructType) -> DataFrame:
    """Add ``readable`` and the fields of ``schema``, parsed from the string or binary column ``source_col``.

    A value is readable if it is exactly one complete JSON object in UTF-8; otherwise all its fields are null.
    A type mismatch nulls only that field, unknown keys are ignored, and duplicate keys take the last value.
    """
    text = try_validate_utf8(col(source_col).cast("string"))
    # from_json stops at the end of the first object and ignores trailing content. To detect it, wrap the
    # text in an array where a checksum sentinel must be the second and final element.
    checksum = crc32(col(source_col).cast("binary"))
    wrapped_json = concat(
        lit('{"items":['),
        text,
        lit(',{"_checksum":'),
        checksum.cast("string"),
        lit("}]}"),
    )

    def parse_json(fields: list[StructField]) -> Column:
        item_schema = StructType([*fields, StructField("_checksum", LongType())])
        return from_json(
            wrapped_json,
            StructType()
            .add("items", ArrayType(item_schema))
            .add("mistyped", StringType()),
            _STRICT_JSON_OPTIONS,
        )

    items = col("_parsed.items")
    record = get(items, 0)
    is_readable = (
        (size(items) == 2)
        & record.isNotNull()
        & (get(items, 1)["_checksum"] == checksum)
    )

    # from_json skips a value of the wrong type and would keep an earlier value for the same key. Reparse
    # the few affected records as variants to get the last value.
    numeric_fields = [
        field for field in schema if isinstance(field.dataType, NumericType)
    ]
    untyped_record = get(
        parse_json(
            [StructField(field.name, VariantType()) for field in numeric_fields]
        )["items"],
        0,
    )

    def extract_field(field: StructField) -> Column:
        typed_value = when(col("readable"), record[field.name])
        if field not in numeric_fields:
            return _restore_number_literal(
                typed_value, field.name, col(source_col).cast("string")
            )
        last_value = to_json(col("_untyped")[field.name])
        matches_last = last_value.rlike(_NUMBER_PATTERNS[field.dataType]) & (
            last_value.try_cast(field.dataType) == typed_value
        )
        return when(col("_untyped").isNull() | matches_last, typed_value)

    return (
        df.withColumn("_parsed", evaluate_once(parse_json(schema.fields)))
        .withColumn("readable", coalesce(is_readable, lit(False)))
        .withColumn(
            "_untyped", when(col("_parsed.mistyped").isNotNull(), untyped_record)
        )
        .withColumns({field.name: extract_field(field) for field in schema})
        .drop("_parsed", "_untyped")
    )


def _restore_number_literal(value: Column, key: str, raw_json: Column) -> Column:
    """Restore the original numeric literal where from_json reformatted it in a string field, e.g. 1.50 as 1.5."""
    literal = try_element_at(
        regexp_extract_all(raw_json, lit(rf'"{key}"\s*:\s*([-+.\deE]*)'), 1), lit(-1)
    )
    is_reformatted = value.rlike(r"\A-?\d+\.\d+(E-?\d+)?\z") & (
        literal.try_cast("double") == value.try_cast("double")
    )
    return when(is_reformatted, literal).otherwise(value)
