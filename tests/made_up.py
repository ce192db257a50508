"""Synthetic test data builders. All markets, trades and messages are fictitious."""

from __future__ import annotations

import itertools
import json
import random
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tradeflow.functions.clock import epoch_ms
from tradeflow.functions.trade import TRADE_COLUMNS
from tradeflow.sources.tables import SCHEMAS, table_path

MIDNIGHT_MS = epoch_ms("2025-03-10")
EDGE_CASE_CODES = [
    "",
    "null",
    "qvn-aaa",
    "QVN-AAA ",
    "PLAIN",
    'QVN-"Q"',
    "QVN-été",
    "A-B-C",
    "-",
]
EDGE_CASE_CODES += ["Z" * 310]

_ids = itertools.count(1)


def ms_to_datetime(ms: int) -> datetime:
    return datetime.fromtimestamp(0, UTC) + timedelta(milliseconds=ms)


def trade(code="A", price=1.0, volume=1.0, side="BID", at=0, **columns) -> dict:
    """Build a delivery row for a new trade, received at event time unless overridden in ``columns``."""
    row_id = next(_ids)
    return {
        "arrival_id": row_id,
        "received_ms": at,
        "code": code,
        "trade_price": float(price),
        "trade_volume": float(volume),
        "trade_timestamp": at,
        "ask_bid": side,
        "sequential_id": row_id,
        **columns,
    }


def message(payload: bytes | str | None, at: int = 0, **columns) -> dict:
    message_id = next(_ids)
    return {
        "message_id": message_id,
        "topic_partition": message_id % 3,
        "partition_offset": message_id,
        "broker_time": ms_to_datetime(at),
        "payload": payload.encode() if isinstance(payload, str) else payload,
        **columns,
    }


def message_of(delivery: dict) -> dict:
    payload = json.dumps({name: delivery[name] for name in TRADE_COLUMNS})
    return message(payload, delivery["received_ms"], message_id=delivery["arrival_id"])


def make_ranking(
    board_id: int,
    end_minute: int,
    ranked_codes: Iterable[tuple] | None,
    emitted: int = 0,
) -> dict:
    """Build a ranking log row from ``(rank, code)`` pairs for the window ending at ``end_minute``."""
    window_end_ms = end_minute * 60_000
    totals = {"sum_volume": 1.0, "sum_amount": 2.0, "metric": 2.0, "trade_count": 1}
    entries = [
        {"rank": rank, "code": code, **totals, "window_end": window_end_ms}
        for rank, code in ranked_codes or []
    ]
    return {
        "ranking_id": next(_ids),
        "board_id": board_id,
        "emitted_at": ms_to_datetime(emitted or window_end_ms),
        "window_start": window_end_ms - 300_000,
        "window_end": window_end_ms,
        "entries": None if ranked_codes is None else entries,
    }


def make_post(board_id: int, body: str | None, at: int = 0) -> dict:
    return {
        "post_id": next(_ids),
        "board_id": board_id,
        "posted_at": ms_to_datetime(at),
        "body": body,
    }


def generate_edge_case_feed(count: int = 2_500, seed: int = 5) -> list[dict]:
    """Generate deliveries, in arrival order, that exercise the boundary conditions of every rule.

    Timestamps are whole seconds, so they tie and fall exactly on window ends, watermarks and expiries.
    Prices and volumes are small binary fractions, so sums are exact and metrics often tie.
    """
    rng = random.Random(seed)
    codes = ["QVN-ZQR"] * 20 + [
        "QVN-JXU",
        "ZQR-AAA",
        "JXU-AAA",
        "AAA-BBB",
        "BBB-QVN",
        "NONE-AAA",
    ]
    codes += EDGE_CASE_CODES + [f"QVN-M{i}" for i in range(25)]
    delays_seconds = [0] * 20 + [-90, -2, 1, 4, 5, 6, 60, 65, 125, 185, 305, 900]
    received_ms, rows = MIDNIGHT_MS - 1_800_000, []
    for i in range(count):
        received_ms += 1000 * rng.choices([0, 1, 2, 15, 420], [120, 120, 60, 4, 0.4])[0]
        row = trade(
            rng.choice(codes),
            price=rng.choice([0, 1, 2, 3, 5, 8.5]),
            volume=rng.choices([0, 0.25, 1, 2, 2**-16, 64], [1, 9, 9, 9, 4, 0.5])[0],
            side=rng.choice(["BID"] * 6 + ["ASK"] * 3 + ["bid", "BID ", "", None]),
            at=(
                0
                if rng.random() < 0.005
                else received_ms - 1000 * rng.choice(delays_seconds)
            ),
            received_ms=received_ms,
            sequential_id=0 if rng.random() < 0.03 else 2**60 + i // 2,
        )
        rows.append(row)
        while rng.random() < 0.1:
            redelivery_delay_ms = 1000 * rng.choice([0, 1, 599, 600, 601, 1200])
            modified_fields = {
                "trade_timestamp": received_ms + redelivery_delay_ms + 8_000,
                "ask_bid": "ASK",
            }
            overrides = rng.choice([{}, modified_fields])
            rows.append(
                {**row, "received_ms": received_ms + redelivery_delay_ms, **overrides}
            )
    for row, arrival_id in zip(
        rows, rng.sample(range(len(rows)), len(rows)), strict=True
    ):
        row["arrival_id"] = arrival_id
    return sorted(rows, key=lambda row: (row["received_ms"], row["arrival_id"]))


def create_table_df(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(SCHEMAS[table], rows), SCHEMAS[table])


def create_df_from_tuples(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    column_names = StructType.fromDDL(schema).names
    return spark.createDataFrame(
        _to_arrow_table(schema, (dict(zip(column_names, row)) for row in rows)), schema
    )


def append_table_file(tables_dir: Path, table: str, rows: Iterable[dict]) -> str:
    """Append ``rows`` in random order to an input table as a new Parquet file and return the table path."""
    table_dir = Path(table_path(str(tables_dir), table))
    table_dir.mkdir(parents=True, exist_ok=True)
    rows = list(rows)
    random.Random(0).shuffle(rows)
    temp_path = table_dir / "_draft"
    pq.write_table(_to_arrow_table(SCHEMAS[table], rows), temp_path)
    temp_path.rename(table_dir / f"part-{next(_ids)}.parquet")
    return str(table_dir)


def _to_arrow_table(schema: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))
