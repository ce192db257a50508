"""Decode raw topic messages into typed trades, with a rejection reason for each invalid message."""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.json_values import (
    coerce_double,
    coerce_long,
    coerce_text,
    with_column_evaluated_once,
    json_type,
    get_json_field,
    parse_json,
)
from tradeflow.functions.trade import BROKER_CLOCK, DELIVERY_COLUMNS, TRADE_COLUMNS
from tradeflow.session import ensure_parallelism
from tradeflow.sources.tables import TRADE_FIELDS

QUARANTINE_SCHEMA = (
    "message_id bigint, topic_partition int, partition_offset bigint, received_ms bigint, "
    "reason string, missing_keys string, payload_bytes int, payload binary"
)

_TEXT_FIELDS = ("code", "ask_bid")
_INTEGER_FIELDS = ("trade_timestamp", "sequential_id")
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def parse_payloads(messages: DataFrame) -> DataFrame:
    """Add ``document``: the payload's leading JSON value, or null if strict parsing fails."""
    document = parse_json(messages.sparkSession, _payload_text())
    return with_column_evaluated_once(
        ensure_parallelism(messages), "document", document
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode each message into trade columns, or its payload and a rejection ``reason``.

    A message is a valid trade (null ``reason``) if it is a JSON object with all six trade keys.
    Values are coerced and never cause a rejection. Supports batch and streaming DataFrames.

    Nearly every message has six correctly typed values and needs only one typed parse. The rest
    fall back to variant parsing, which distinguishes a missing key from null and a quoted number
    from an unquoted one.
    """
    typed_fields = F.from_json(
        _payload_text(), f"{TRADE_FIELDS}, unreadable string", _STRICT_JSON_OPTIONS
    )
    parsed = with_column_evaluated_once(
        ensure_parallelism(messages), "typed", typed_fields
    )
    fast_path_result = F.struct(
        *(F.col(f"typed.{name}").alias(name) for name in TRADE_COLUMNS),
        *(
            F.lit(None).cast("string").alias(name)
            for name in ("reason", "missing_keys")
        ),
    )
    string_schema = ", ".join(
        f"{name} string" for name in (*_TEXT_FIELDS, *_INTEGER_FIELDS)
    )
    raw_fields = F.from_json(_payload_text(), string_schema, _STRICT_JSON_OPTIONS)
    document = parse_json(parsed.sparkSession, _payload_text())
    fallback_result = F.zip_with(
        F.array(document), F.array(raw_fields), _decode_fallback
    )[0]
    outcome = F.when(_is_typed_parse_exact(F.col("typed")), fast_path_result).otherwise(
        fallback_result
    )
    return with_column_evaluated_once(parsed, "outcome", outcome).select(
        "message_id",
        "topic_partition",
        "partition_offset",
        F.unix_millis("broker_time").alias("received_ms"),
        F.unix_micros("broker_time").alias(BROKER_CLOCK.column),
        "outcome.*",
        F.length("payload").alias("payload_bytes"),
        F.when(F.isnotnull("outcome.reason"), F.col("payload")).alias("payload"),
    )


def select_accepted(decoded: DataFrame) -> DataFrame:
    """Return the valid trades as deliveries, using the message id as ``arrival_id``."""
    trades = decoded.filter(F.isnull("reason")).withColumnRenamed(
        "message_id", "arrival_id"
    )
    return trades.select(
        *DELIVERY_COLUMNS, BROKER_CLOCK.column, "topic_partition", "payload_bytes"
    )


def select_rejected(decoded: DataFrame) -> DataFrame:
    """Return the rejected messages with the columns of `QUARANTINE_SCHEMA`."""
    return decoded.filter(F.isnotnull("reason")).drop(
        *TRADE_COLUMNS, BROKER_CLOCK.column
    )


def _payload_text() -> Column:
    return F.make_valid_utf8(F.col("payload").cast("string"))


def _is_typed_parse_exact(typed_fields: Column) -> Column:
    """Check whether the typed parse can be used without the fallback.

    ``from_json`` reads any JSON value into a string field, so text that looks like an object,
    array or number is ambiguous.
    """
    checks = [
        typed_fields.unreadable.isNull(),
        *(typed_fields[name].isNotNull() for name in TRADE_COLUMNS),
    ]
    checks += [
        ~F.substring(typed_fields[name], 1, 1).isin(*"{[-0123456789")
        for name in _TEXT_FIELDS
    ]
    return functools.reduce(operator.and_, checks)


def _decode_fallback(document: Column, spellings: Column) -> Column:
    """Decode a variant into coerced trade columns, ``reason`` and ``missing_keys``.

    ``spellings`` holds the message's text and integer fields parsed as strings.
    """
    fields = {name: get_json_field(document, name) for name in TRADE_COLUMNS}
    missing_keys = F.concat_ws(
        ",", *(F.when(field.isNull(), name) for name, field in fields.items())
    )
    reason = (
        F.when(missing_keys == "", None)
        .when(F.isnull("payload"), "null_payload")
        .when(document.isNull(), "not_json")
        .when(json_type(document) != "object", "not_object")
        .otherwise("missing_key")
    )
    return F.struct(
        *(
            _coerce_field(name, field, spellings[name]).alias(name)
            for name, field in fields.items()
        ),
        reason.alias("reason"),
        F.when(reason == "missing_key", missing_keys).alias("missing_keys"),
    )


def _coerce_field(name: str, field: Column, raw_text: Column) -> Column:
    if name in _TEXT_FIELDS:
        return coerce_text(field, raw_text)
    return (
        coerce_long(field, raw_text)
        if name in _INTEGER_FIELDS
        else coerce_double(field)
    )
