"""Format rankings as log lines, JSON messages and leaderboard cells."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ranking log formats. Downstream consumers parse these.
RANKING_LINE_TEMPLATE = "RankingResult{windowStart=%s, windowEnd=%s, entries=[%s]}"
ENTRY_TEMPLATE = "RankingEntry{rank=%s, code=%s, volume=%s, amount=%s, metric=%s, count=%s, windowEnd=%s}"

MEDALS = ("gold", "silver", "bronze")

_DIGITS_PER_GROUP = 15


def format_shortest_double(value: Column) -> Column:
    """Format a double as its shortest round-trip string, such as ``100.0`` or ``5.0E8``.

    Before Java 19 a cast prints extra digits (2e23 as 1.9999999999999998E23), so this calls the
    shortest-representation writer in Jackson, which ships with Spark.
    """
    writer_class = F.lit("com.fasterxml.jackson.core.io.NumberOutput")
    return F.java_method(writer_class, F.lit("toString"), value, F.lit(True))


def format_fixed_point(value: Column, decimals: int) -> Column:
    """Format a double's exact value, rounding half to even and keeping the sign: -0.4 gives ``-0``.

    Spark's formatting functions start from the shortest decimal representation, whose digits
    differ for large values such as 1e23, so this computes the digits with exact arithmetic.
    """
    scale, magnitude = 10**decimals, F.abs(value)
    int_part = magnitude.cast("bigint")
    fraction = magnitude - F.floor(magnitude)
    truncated = F.floor(fraction * scale)
    # Split the fraction into high and low bits so each half can be scaled without rounding.
    high_bits = F.rint(fraction * 2.0**26) / 2.0**26
    midpoint_diff = (high_bits * scale - (truncated + 0.5)) + (
        fraction - high_bits
    ) * scale
    is_odd = (truncated if decimals else int_part) % 2 == 1
    rounded = truncated + ((midpoint_diff > 0) | ((midpoint_diff == 0) & is_odd)).cast(
        "int"
    )

    def format_parts(integer: Column, decimal_digits: Column) -> Column:
        padded = F.lpad(decimal_digits.cast("string"), decimals, "0")
        return F.concat(integer.cast("string"), F.lit("." if decimals else ""), padded)

    digits = (
        F.when(
            magnitude < 2.0**63,
            format_parts(int_part + (rounded == scale).cast("int"), rounded % scale),
        )
        .when(
            magnitude < math.inf,
            format_parts(_format_large_integer(magnitude), F.lit(0)),
        )
        .otherwise(F.lower(F.substring(magnitude.cast("string"), 1, 3)))
    )
    # Negative zero compares equal to zero, so detect it by the sign of its reciprocal.
    return F.concat(
        F.when((value < 0) | (F.pow(value, -1) < 0), "-").otherwise(""), digits
    )


def escape_line_breaks(text: Column) -> Column:
    """Escape line breaks in ``text`` for newline-delimited files."""
    return F.replace(
        F.replace(text, F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r")
    )


def rank_to_medal(rank: Column) -> Column:
    """Return the medal for ranks 1 to 3, or null for any other rank."""
    return F.when(rank.between(1, len(MEDALS)), F.element_at(F.lit(list(MEDALS)), rank))


def format_ranking_line() -> Column:
    """Format window bounds and ``entries`` as a log line. Each entry needs a ``window_end``."""

    def format_entry(entry: Column) -> Column:
        doubles = (
            format_shortest_double(entry[name])
            for name in ("sum_volume", "sum_amount", "metric")
        )
        values = (entry.rank, entry.code, *doubles, entry.trade_count, entry.window_end)
        return _fill_template(ENTRY_TEMPLATE, *values)

    entries = F.array_join(F.transform("entries", format_entry), ", ")
    return _fill_template(
        RANKING_LINE_TEMPLATE, F.col("window_start"), F.col("window_end"), entries
    )


def format_ranking_json() -> Column:
    """Serialize a row's window bounds and ``entries`` as the leaderboard JSON payload."""

    def build_entry_struct(entry: Column) -> Column:
        return F.struct(
            entry.rank.alias("rank"),
            entry.code.alias("code"),
            entry.sum_volume.alias("volume"),
            entry.sum_amount.alias("amount"),
            entry.metric.alias("metric"),
        )

    return F.to_json(
        F.struct(
            F.col("window_start").alias("windowStart"),
            F.col("window_end").alias("windowEnd"),
            F.transform("entries", build_entry_struct).alias("entries"),
        )
    )


def _format_large_integer(magnitude: Column) -> Column:
    """Format a double >= 2^63 exactly, by repeated long multiplication of its top bits by 256."""
    base = 10**_DIGITS_PER_GROUP
    byte_shifts = F.ceil((F.log2(magnitude) - 62) / 8)

    def multiply_with_carry(acc: Column, digit_group: Column) -> Column:
        product = digit_group * 256 + F.element_at(acc, -1)
        carry = F.call_function("div", product, F.lit(base))
        return F.concat(
            F.slice(acc, 1, F.size(acc) - 1), F.array(product % base, carry)
        )

    leading_bits = (magnitude / F.pow(256.0, byte_shifts)).cast("bigint")
    little_endian_groups = F.aggregate(
        F.sequence(F.lit(1), byte_shifts),
        F.array(leading_bits % base, F.call_function("div", leading_bits, F.lit(base))),
        lambda groups, _: F.aggregate(
            groups, F.array(F.lit(0).cast("bigint")), multiply_with_carry
        ),
    )
    padded = F.transform(
        little_endian_groups, lambda x: F.lpad(x.cast("string"), _DIGITS_PER_GROUP, "0")
    )
    return F.ltrim(F.array_join(F.reverse(padded), ""), F.lit("0"))


def _fill_template(template: str, *values: Column) -> Column:
    """Fill placeholders like ``format_string``, without reparsing the template for every row."""
    prefix, *literals = map(F.lit, template.split("%s"))
    pairs = zip((value.cast("string") for value in values), literals, strict=True)
    return F.concat(prefix, *(part for pair in pairs for part in pair))
