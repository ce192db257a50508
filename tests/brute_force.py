"""Pure-Python reference implementation of the live ranking, written for clarity over speed."""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from collections.abc import Iterable
from datetime import timedelta
from decimal import Decimal

import pyarrow.parquet as pq

from tests.made_up import ms_to_datetime
from tradeflow.functions.trade import TRADE_COLUMNS
from tradeflow.settings import DEFAULT_SETTINGS, Settings, Windows
from tradeflow.sources.tables import table_path


def read_table_rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(tables_dir, name)).to_pylist()


def _reject_constant(constant: str) -> None:
    raise ValueError(constant)


def parse_leading_json(payload: bytes) -> object:
    """Parse the strict JSON value at the start of a payload. Raise ValueError if there is none."""
    decoder = json.JSONDecoder(parse_float=Decimal, parse_constant=_reject_constant)
    return decoder.raw_decode(payload.decode("utf-8", "replace").lstrip(" \t\r\n"))[0]


def _as_double(value: object) -> float:
    number_pattern = r"\s*([-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?|NaN|-?Infinity)\s*"
    if isinstance(value, str):
        return float(value) if re.fullmatch(number_pattern, value) else 0.0
    return float(value) if isinstance(value, int | Decimal) else 0.0


def _as_long(value: object) -> int:
    if isinstance(value, int):
        return (value + 2**63) % 2**64 - 2**63
    if isinstance(value, str) and re.fullmatch(r"\s*[-+]?\d+\s*", value):
        return int(value) if -(2**63) <= int(value) < 2**63 else 0
    number = _as_double(value)
    return 0 if math.isnan(number) else int(max(min(number, 2**63 - 1), -(2**63)))


def _as_text(value: object) -> str:
    if isinstance(value, str | Decimal):
        return value if isinstance(value, str) else str(float(value))
    return "" if isinstance(value, list | dict) else json.dumps(value)


def decode(message: dict) -> dict:
    """Return the message with its parsed trade columns, or with a rejection ``reason``."""
    received_ms = (message["broker_time"] - ms_to_datetime(0)) // timedelta(
        milliseconds=1
    )
    row = {**message, "arrival_id": message["message_id"], "received_ms": received_ms}
    if message["payload"] is None:
        return {**row, "reason": "null_payload"}
    try:
        document = parse_leading_json(message["payload"])
    except ValueError:
        return {**row, "reason": "not_json"}
    if not isinstance(document, dict):
        return {**row, "reason": "not_object"}
    row["document"] = document
    if missing_keys := [name for name in TRADE_COLUMNS if name not in document]:
        return {**row, "reason": "missing_key", "missing_keys": ",".join(missing_keys)}
    row |= {name: _as_text(document[name]) for name in ("code", "ask_bid")}
    row |= {
        name: _as_double(document[name]) for name in ("trade_price", "trade_volume")
    }
    row |= {
        name: _as_long(document[name]) for name in ("trade_timestamp", "sequential_id")
    }
    return row


def decode_valid_trades(messages: Iterable[dict]) -> list[dict]:
    return [row for row in map(decode, messages) if "reason" not in row]


def admit(
    deliveries: Iterable[dict],
    settings: Settings = DEFAULT_SETTINGS,
    wait_for: Iterable[int] = (),
) -> list[dict]:
    """Sort deliveries by arrival and add ``is_repeat``, ``watermark_ms`` and ``reached_ms``."""
    dedup_expiry_ms, admitted = {}, []
    watermarks = dict.fromkeys(wait_for or [None], -math.inf)
    for row in sorted(
        deliveries, key=lambda row: (row["received_ms"], row["arrival_id"])
    ):
        dedup_key = row["code"], row["sequential_id"]
        is_duplicate = row["received_ms"] < dedup_expiry_ms.get(dedup_key, -math.inf)
        if not is_duplicate:
            dedup_expiry_ms[dedup_key] = row["received_ms"] + settings.repeat_memory_ms
        annotated = {
            **row,
            "is_repeat": is_duplicate,
            "watermark_ms": min(watermarks.values()),
        }
        partition = row["topic_partition"] if wait_for else None
        candidate_watermark = row["trade_timestamp"] - settings.watermark_delay_ms
        watermarks[partition] = max(watermarks[partition], candidate_watermark)
        admitted.append({**annotated, "reached_ms": min(watermarks.values())})
    return admitted


def get_window_ends(timestamp_ms: int, windows: Windows) -> list[int]:
    last_start = timestamp_ms // windows.slide_ms * windows.slide_ms
    starts = range(last_start, timestamp_ms - windows.size_ms, -windows.slide_ms)
    return sorted(start + windows.size_ms for start in starts)


def compute_ranks(metrics: Iterable[float], top_n: int) -> dict[float, int]:
    """Dense-rank metrics up to rank ``top_n``. Values within 1e-9 of a rank's maximum are tied."""
    remaining, ranks = set(metrics), {}
    for rank in range(1, top_n + 1):
        max_metric = max(remaining, default=0)
        ranks |= {metric: rank for metric in remaining if max_metric - metric <= 1e-9}
        remaining -= ranks.keys()
    return ranks


def compute_live_entries(
    deliveries: list[dict],
    settings: Settings = DEFAULT_SETTINGS,
    rewindow: bool = False,
    wait_for: Iterable[int] = (),
) -> list[tuple]:
    """Compute the ranking entries that the live job should publish for these deliveries."""
    windows = settings.windows
    grouped_trades = defaultdict(list)
    admitted = admit(deliveries, settings, wait_for)
    for row in admitted:
        for end in get_window_ends(row["trade_timestamp"], windows):
            if not row["is_repeat"] and end > row["watermark_ms"]:
                grouped_trades[end, row["code"]].append(row)

    aggs_by_window = defaultdict(list)
    for (source_end, code), rows in grouped_trades.items():
        volume = math.fsum(row["trade_volume"] for row in rows)
        net_amount = math.fsum(
            row["trade_price"]
            * row["trade_volume"]
            * (1 if row["ask_bid"] == "BID" else -1)
            for row in rows
        )
        agg = (code, volume, net_amount, volume * net_amount, len(rows))
        for end in (
            get_window_ends(source_end - 1, windows) if rewindow else [source_end]
        ):
            aggs_by_window[end].append((*agg, source_end) if rewindow else agg)

    entries = []
    for end, aggs in aggs_by_window.items():
        rank_by_metric = compute_ranks((agg[3] for agg in aggs), settings.top_n)
        sorted_aggs = sorted(aggs, key=lambda agg: (-agg[3], agg[0], agg[-1]))
        entries += [
            (end - windows.size_ms, end, position, rank_by_metric[agg[3]], *agg)
            for position, agg in enumerate(sorted_aggs, 1)
            if agg[3] in rank_by_metric and end <= admitted[-1]["reached_ms"]
        ]
    return entries
