"""Parse strict JSON into Spark variants and extract values with or without type coercion."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions.display import format_shortest_double
from tradeflow.session import DUPLICATE_KEYS_SETTING

logger = logging.getLogger(__name__)

_NUMBER_PATTERN = (
    r"\A\s*([-+]?(\d++\.?\d*+|\.\d++)([eE][-+]?\d++)?|NaN|-?Infinity)\s*\z"
)
_INTEGER_PATTERN = r"\A\s*[-+]?\d++\s*\z"

# Maps variant type names to JSON types. All other variant types are numeric.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "OBJECT": "object",
    "ARRAY": "array",
}


def parse_json(spark: SparkSession, text: Column) -> Column:
    """Parse the leading JSON value in ``text``, returning null if there is none.

    Duplicate keys keep their last value. Spark only supports this through a session config, which
    must stay set until the query has run. If it is off, this enables it and logs a warning.
    """
    if spark.conf.get(DUPLICATE_KEYS_SETTING) != "true":
        logger.warning("turning on %s for this session", DUPLICATE_KEYS_SETTING)
        spark.conf.set(DUPLICATE_KEYS_SETTING, "true")
    return F.try_parse_json(text)


def parse_whole_json(spark: SparkSession, text: Column) -> Column:
    """Parse like `parse_json`, but return null if anything except whitespace follows the value."""
    # Use the hash as a sentinel: text won't contain its own hash, so it is the second array
    # element only if the text is a single JSON value.
    sentinel = F.xxhash64(text)
    parsed_array = parse_json(
        spark, F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    )

    def extract_single_value(items: Column) -> Column:
        has_sentinel = F.try_variant_get(items, "$[1]", "bigint") == sentinel
        return F.when(has_sentinel, F.try_variant_get(items, "$[0]", "variant"))

    return F.transform(F.array(parsed_array), extract_single_value)[0]


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column via a generator so the optimizer cannot inline it into filters."""
    return df.withColumn(name, F.explode(F.array(expr)))


def get_json_field(value: Column | str, key: str) -> Column:
    """Return an object's field, or SQL null (distinct from JSON null) if it is missing."""
    return F.try_variant_get(value, f"$.{key}", "variant")


def json_type(value: Column | str) -> Column:
    """Return the type (string, number, boolean, null, object or array), or SQL null if missing."""
    type_name = F.substring_index(F.schema_of_variant(value), "<", 1)
    type_map = F.create_map(
        *(F.lit(text) for pair in _JSON_TYPES.items() for text in pair)
    )
    return F.when(
        F.isnotnull(value),
        F.coalesce(F.try_element_at(type_map, type_name), F.lit("number")),
    )


def integer_or_null(value: Column, data_type: str = "bigint") -> Column:
    """Return the value if it is a JSON integer that fits ``data_type``, otherwise null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast(data_type))


def number_or_null(value: Column) -> Column:
    return F.when(json_type(value) == "number", value.try_cast("double"))


def string_or_null(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def coerce_double(value: Column) -> Column:
    """Coerce a number or numeric string, including NaN and infinity, to a double.

    True becomes 1 and any other value becomes 0.
    """
    text = string_or_null(value)
    is_castable = text.isNull() | text.rlike(_NUMBER_PATTERN)
    return F.coalesce(F.when(is_castable, value.try_cast("double")), F.lit(0.0))


def coerce_long(value: Column, raw_text: Column) -> Column:
    """Coerce to a long. Integers are exact; on overflow they wrap if unquoted and give 0 if quoted.

    Other values use `coerce_double`, truncated and clamped, with NaN as 0. Variants lose a number's
    original formatting (1.0 becomes 1), so ``raw_text`` must hold the value read as a string.
    """
    is_quoted = F.schema_of_variant(value) == "STRING"
    number = coerce_double(value)
    text = F.when(is_quoted, value.cast("string")).otherwise(raw_text)
    overflow_value = F.when(is_quoted, 0).otherwise(_wrap_to_int64(text))
    clamped = F.when(F.isnan(number), 0).when(number < 0, -(2**63)).otherwise(2**63 - 1)
    exact = F.when(
        text.rlike(_INTEGER_PATTERN),
        F.coalesce(text.try_cast("bigint"), overflow_value),
    )
    return F.coalesce(exact, number.try_cast("bigint"), clamped)


def coerce_text(value: Column, raw_text: Column) -> Column:
    """Coerce to a string. Strings are unchanged; objects and arrays become empty strings.

    Null, booleans and integers keep their JSON text; other numbers format as the nearest double.
    See `coerce_long` for ``raw_text``.
    """
    value_type = json_type(value)
    number = F.coalesce(raw_text.try_cast("double"), value.try_cast("double"))
    return (
        F.when(value_type.isin("string", "boolean"), value.cast("string"))
        .when((value_type == "number") & raw_text.rlike(_INTEGER_PATTERN), raw_text)
        .when(value_type == "number", format_shortest_double(number))
        .when(value_type == "null", "null")
        .otherwise("")
    )


def _wrap_to_int64(integer_text: Column) -> Column:
    """Return the low 64 bits of an arbitrary-length integer string as a signed long."""
    acc_type = "decimal(38, 0)"
    modulus = F.lit(str(2**64)).cast("decimal(20, 0)")
    sign = F.when(integer_text.startswith("-"), -1).otherwise(1)
    return F.aggregate(
        F.regexp_extract_all(integer_text, F.lit(r"\d"), 0),
        F.lit(0).cast(acc_type),
        lambda acc, digit: F.pmod(acc * 10 + sign * digit.cast("int"), modulus).cast(
            acc_type
        ),
        lambda acc: F.coalesce(
            acc.try_cast("bigint"), (acc - modulus).try_cast("bigint")
        ),
    )
