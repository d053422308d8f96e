"""Strict JSON parsing: values of the wrong JSON type are treated as null.

``from_json`` coerces numbers to strings and ignores trailing content after the first value, so
bodies are parsed as VARIANT, which preserves each value's type.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    get,
    lit,
    replace,
    schema_of_variant,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)


def parse_object(text: Column | str) -> Column:
    """Parse a string containing exactly one JSON object into a VARIANT; otherwise return null.

    Objects with duplicate keys are invalid unless the session config allows them.
    """
    # The parser stops after the first value. To detect trailing content, wrap the text in an array
    # with its hash as a sentinel: trailing content either breaks parsing or displaces the sentinel.
    sentinel = xxhash64(text)
    wrapped = try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))

    def extract_object(items: Column) -> Column:
        sentinel_matches = try_variant_get(items, "$[1]", "bigint") == sentinel
        is_object = try_variant_get(items, "$[0]", "struct<>").isNotNull()
        return when(sentinel_matches & is_object, member(items, "$[0]"))

    # Bind the array to a lambda variable so it is parsed once, however often it is referenced.
    return get(transform(array(wrapped), extract_object), 0)


def with_parsed_document(responses_df: DataFrame) -> DataFrame:
    """Parse ``body`` into a ``document`` column, keeping the last value of any duplicate key.

    Spark exposes this behavior only as a session config, which is set here and not restored.
    """
    responses_df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return responses_df.withColumn("document", parse_object("body"))


def member(document: Column | str, path: str) -> Column:
    """Return the VARIANT at a JSON path; field names are case-sensitive."""
    return try_variant_get(document, path, "variant")


def json_integer(value: Column) -> Column:
    """Extract a JSON integer that fits in 64 bits."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def json_number(value: Column, kind: str = "decimal(38,20)") -> Column:
    """Extract a JSON number that fits the SQL type ``kind``. Decimals keep the source digits."""
    is_number = schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return when(is_number, value.try_cast(kind))


def json_text(value: Column) -> Column:
    """Extract a JSON string."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_boolean(value: Column) -> Column:
    """Extract a JSON boolean."""
    return when(schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def json_list_text(value: Column) -> Column:
    """Serialize a JSON array of numbers to a string, with one space after each comma."""
    is_array = value.try_cast("array<variant>").isNotNull()
    return when(is_array, replace(value.cast("string"), lit(","), lit(", ")))
