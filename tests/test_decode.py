"""The payloads here are made up for the tests, and many are broken on purpose."""

import json
from collections import defaultdict
from decimal import Decimal

from tests import brute_force
from tests.comparing import assert_same_rows
from tests.made_up import create_table_df, message
from tradeflow.analytics.feed import profile_fields
from tradeflow.functions.trade import TRADE_COLUMNS
from tradeflow.operators.decode import decode_messages
from tradeflow.plans import feed, ingest

VALID_PAYLOAD = {
    "code": "A",
    "trade_price": 100.0,
    "trade_volume": 1.5,
    "trade_timestamp": 610000,
    "ask_bid": "BID",
    "sequential_id": 17000000000000001,
}
VALID_PAYLOAD_JSON = json.dumps(VALID_PAYLOAD)

# (key, raw JSON value appended as a duplicate of that key, expected decoded value)
COERCION_CASES = [
    ("trade_price", '"100.5"', 100.5),
    ("trade_price", '" 1e-7 "', 1e-7),
    ("trade_price", "0.1234567890123456789", 0.1234567890123456789),
    ("trade_price", "-3", -3.0),
    ("trade_price", "true", 1.0),
    *(
        ("trade_price", text, 0.0)
        for text in ("false", "null", '"n/a"', '"true"', '"nan"', '"1d"')
    ),
    *(
        ("trade_price", f'"{text}"', float(text))
        for text in ("NaN", "Infinity", "-Infinity")
    ),
    *(("trade_volume", text, 0.0) for text in ('""', "[1.5]", '{"x":1,"x":2}')),
    ("sequential_id", "9223372036854775807", 2**63 - 1),
    ("sequential_id", '"17000000000000003"', 17000000000000003),
    *(
        ("sequential_id", f"{quote}{text}{quote}", 17000000000000004)
        for text in (
            "17000000000000003.0",
            "17000000000000003.9",
            "1.7000000000000003e16",
        )
        for quote in ("", '"')
    ),
    ("sequential_id", '"7.99999999999999999999999"', 8),
    ("sequential_id", "9223372036854775808", -(2**63)),
    ("sequential_id", "-9223372036854775809", 2**63 - 1),
    ("sequential_id", str(2**200 + 5), 5),
    *(("sequential_id", text, 0) for text in ('"9223372036854775808"', '"NaN"')),
    *(
        ("sequential_id", text, 2**63 - 1)
        for text in ("1e30", '"1e30"', "1e999", '"Infinity"')
    ),
    *(("sequential_id", text, -(2**63)) for text in ("-1e30", '"-Infinity"')),
    *(("trade_timestamp", text, -7) for text in ("-7.9", '"-7.9"')),
    *(("trade_timestamp", text, 1250) for text in ("1.2509e3", '"1.2509e3"')),
    ("trade_timestamp", "true", 1),
    *(("trade_timestamp", text, 0) for text in ("null", '"soon"', "[1]", '".5"')),
    ("code", r'" qé\"\\ "', ' qé"\\ '),
    ("code", '"[1]"', "[1]"),
    *(("code", text, text) for text in ("null", "true", "4071", "100.0", "-1.5")),
    *(
        ("code", *case)
        for case in [("1.50", "1.5"), ("1e2", "100.0"), ("2e23", "2.0E23")]
    ),
    *(
        ("code", *case)
        for case in [("-0.0", "-0.0"), ('"1.50"', "1.50"), ("9" * 50, "9" * 50)]
    ),
    *(("ask_bid", text, "") for text in ('["BID"]', "{}")),
]

# (payload, expected rejection reason, expected missing keys)
VALIDATION_CASES = [
    (VALID_PAYLOAD_JSON, None, None),
    (f" \n{VALID_PAYLOAD_JSON} and more {{", None, None),
    (json.dumps({**VALID_PAYLOAD, "stream_type": "SNAPSHOT"}), None, None),
    (json.dumps(dict.fromkeys(VALID_PAYLOAD)), None, None),
    (VALID_PAYLOAD_JSON.replace('"code"', r'"code"'), None, None),
    (None, "null_payload", None),
    *(
        (text, "not_json", None)
        for text in ("", " ", "ping", VALID_PAYLOAD_JSON[:-1], b"\xff\xfe")
    ),
    (VALID_PAYLOAD_JSON.replace('"', "'"), "not_json", None),
    (VALID_PAYLOAD_JSON.replace("100.0", "NaN"), "not_json", None),
    (VALID_PAYLOAD_JSON.replace("100.0", "0100"), "not_json", None),
    (VALID_PAYLOAD_JSON.replace("}", ",}"), "not_json", None),
    *((text, "not_object", None) for text in (f"[{VALID_PAYLOAD_JSON}]", "null", "7")),
    (json.dumps(VALID_PAYLOAD_JSON), "not_object", None),
    (json.dumps({"envelope": VALID_PAYLOAD}), "missing_key", ",".join(TRADE_COLUMNS)),
    *(
        (VALID_PAYLOAD_JSON.replace(key, key.upper()), "missing_key", key)
        for key in TRADE_COLUMNS
    ),
]


def decode_payloads(spark, payloads):
    rows = decode_messages(
        create_table_df(spark, "trade_messages", map(message, payloads))
    ).collect()
    return sorted(rows, key=lambda row: row.message_id)


def test_coerces_values_and_keeps_last_duplicate_key(spark):
    payloads = [
        f'{VALID_PAYLOAD_JSON[:-1]}, "{key}": {text}}}'
        for key, text, _ in COERCION_CASES
    ]
    for row, (key, text, expected) in zip(
        decode_payloads(spark, payloads), COERCION_CASES, strict=True
    ):
        assert repr({name: row[name] for name in VALID_PAYLOAD}) == repr(
            {**VALID_PAYLOAD, key: expected}
        ), text
        assert row.reason is None


def test_reports_first_applicable_rejection_reason(spark):
    rows = decode_payloads(spark, [payload for payload, _, _ in VALIDATION_CASES])
    for row, (payload, reason, missing_keys) in zip(
        rows, VALIDATION_CASES, strict=True
    ):
        assert (row.reason, row.missing_keys) == (reason, missing_keys), payload
        if reason:
            assert row.payload == message(payload)["payload"]


def test_invalid_utf8_decodes_to_replacement_characters(spark):
    invalid_sequences = [
        b"\xff",
        b"\xe2\x82",
        b"\xc0\xaf",
        b"\xed\xa0\x80",
        b"\xf0\x9f\x98",
    ]
    rows = decode_payloads(
        spark,
        [
            VALID_PAYLOAD_JSON.encode().replace(b'"A"', b'"A%bB"' % seq)
            for seq in invalid_sequences
        ],
    )
    assert [row.code for row in rows] == [
        f"A{seq.decode('utf-8', 'replace')}B" for seq in invalid_sequences
    ]


def test_captured_messages_are_either_decoded_or_quarantined(spark, tables):
    rows = list(
        map(brute_force.decode, brute_force.read_table_rows(tables, "trade_messages"))
    )
    assert_same_rows(
        ingest.decode_trades(spark, tables),
        [
            [row[name] for name in ("message_id", *TRADE_COLUMNS)]
            for row in rows
            if "code" in row
        ],
    )
    rejection_columns = (
        "message_id",
        "topic_partition",
        "partition_offset",
        "reason",
        "missing_keys",
    )
    assert_same_rows(
        ingest.rejected_messages(spark, tables),
        [
            (
                *map(row.get, rejection_columns),
                None if row["payload"] is None else len(row["payload"]),
            )
            for row in rows
            if "reason" in row
        ],
    )


def expected_profile(messages):
    json_types = {str: "string", int: "number", Decimal: "number", bool: "boolean"}
    json_types |= {type(None): "null", dict: "object", list: "array"}
    message_ids_by_group = defaultdict(list)
    for row in map(brute_force.decode, messages):
        for key, value in row.get("document", {}).items():
            message_ids_by_group[
                row["broker_time"].date(), key, json_types[type(value)]
            ].append(row["message_id"])
    return [
        (*key, len(ids), min(ids), key[1] in TRADE_COLUMNS)
        for key, ids in message_ids_by_group.items()
    ]


def test_field_profile_of_edge_case_messages(spark):
    payloads = [payload for payload, _, _ in VALIDATION_CASES] + [
        '{"a":1,"a":[],"":null,"A":{}}',
        "{}",
    ]
    messages = list(map(message, payloads))
    profile_df = profile_fields(create_table_df(spark, "trade_messages", messages))
    assert_same_rows(profile_df, expected_profile(messages))


def test_field_profile_of_captured_messages(spark, tables):
    messages = brute_force.read_table_rows(tables, "trade_messages")
    assert_same_rows(
        feed.message_field_profile(spark, tables), expected_profile(messages)
    )
