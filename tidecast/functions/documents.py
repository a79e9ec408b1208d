"""Strict parsing of JSON documents with an unknown schema, built on Spark's variant type.

Unlike ``from_json``, a variant distinguishes a missing key from a null value, and an array from a
string that looks like one. Validating closed request schemas depends on both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.functions.binding import let

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Keep the last value of duplicate JSON keys. Spark exposes this only as a session config."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json_body(df: DataFrame) -> Column:
    """Parse the ``body`` column as a variant, keeping the last value of duplicate keys."""
    allow_duplicate_json_keys(df.sparkSession)
    return parse_json_document(F.col("body"))


def with_body_fields(df: DataFrame) -> DataFrame:
    """Add a ``fields`` map parsed from ``body``, which is null unless ``body`` is a JSON object."""
    return df.withColumn("fields", object_fields(parse_json_body(df)))


def parse_body_records(df: DataFrame, key: str) -> Column:
    """Parse the JSON array at the top level of ``body`` or under ``key``; null if there is none.

    Each element is a separate variant, so the variant size limit doesn't apply to the whole array.
    """
    allow_duplicate_json_keys(df.sparkSession)
    body, sentinel = F.col("body"), F.xxhash64("body")

    def parse_with_sentinel(prefix: str, suffix: str, element_type: str) -> Column:
        text = F.concat(
            F.lit("["), body, F.lit(f",{prefix}["), sentinel, F.lit(f"]{suffix}]")
        )
        return F.from_json(text, f"array<{element_type}>", _STRICT_JSON_OPTIONS)

    def extract_if_valid(arrays: Column) -> Column:
        return F.when(
            cast_variant(F.get(F.get(arrays, 1), 0), "bigint") == sentinel,
            F.get(arrays, 0),
        )

    top_level_arrays = parse_with_sentinel("", "", "array<variant>")
    objects = parse_with_sentinel(f'{{"{key}":', "}", f"struct<{key}:array<variant>>")
    nested_arrays = F.transform(objects, lambda obj: obj[key])
    return let(
        F.when(body.rlike(r"\A\s*\["), top_level_arrays).otherwise(nested_arrays),
        extract_if_valid,
    )


def parse_json_document(text: Column) -> Column:
    """Parse ``text`` as a variant, returning null unless it is exactly one JSON value."""
    # Spark's parser stops after the first value and ignores the rest. To reject trailing content,
    # parse the text as the first element of an array and check that the sentinel comes next.
    sentinel = F.xxhash64(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    )
    return let(
        wrapped,
        lambda parsed: F.when(
            F.try_variant_get(parsed, "$[1]", "bigint") == sentinel,
            F.try_variant_get(parsed, "$[0]", "variant"),
        ),
    )


def cast_variant(value: Column, data_type: str) -> Column:
    """Cast a variant to ``data_type``. Values or array elements that fail to cast become null.

    When casting to string, a JSON string yields its content and any other value its JSON text.
    """
    return F.try_variant_get(value, "$", data_type)


def object_fields(value: Column) -> Column:
    """Return a JSON object as a map, or null for any other type."""
    return cast_variant(value, "map<string,variant>")


def json_number(value: Column) -> Column:
    """Return a JSON number as a double, or null for any other type, including quoted numbers."""
    is_number = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_number, cast_variant(value, "double"))


def is_truthy(value: Column) -> Column:
    """Return true unless the value is missing, null, false, 0 or an empty string, array or object."""
    is_empty = F.to_json(value).isin("null", "false", '""', "[]", "{}")
    return value.isNotNull() & ~is_empty & ~json_number(value).eqNullSafe(0.0)
