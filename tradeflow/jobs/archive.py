"""Deduplicated trade archive, loaded from the raw topic and used as the source for backfills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions.clock import utc_date
from tradeflow.functions.trade import ARCHIVE_CLOCK, BROKER_CLOCK, ArrivalClock
from tradeflow.operators.decode import (
    QUARANTINE_SCHEMA,
    select_accepted,
    decode_messages,
    select_rejected,
)
from tradeflow.operators.dedup import find_new_trades
from tradeflow.session import checkpointed
from tradeflow.sources.stores import AppendTable
from tradeflow.sources.tables import TRADE_FIELDS


class TradeArchive:
    """An append-only trade table partitioned by UTC trade date, with a quarantine table.

    Each load atomically inserts only new trades, so it can be rerun or interrupted at any point
    without creating duplicates. Trades with timestamps outside the supported date range are
    stored in the null date partition.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        schema = f"{TRADE_FIELDS}, received_ms bigint, origin string, trade_date date"
        self.trades = AppendTable(spark, f"{base_dir}/trades", schema, "trade_date")
        self.quarantine = AppendTable(
            spark, f"{base_dir}/quarantine", QUARANTINE_SCHEMA
        )

    def load_deliveries(self, deliveries_df: DataFrame) -> None:
        """Insert the earliest delivery of each trade not already in the archive."""
        self._insert(deliveries_df, ARCHIVE_CLOCK, origin="archive")

    def load_messages(self, messages_df: DataFrame) -> None:
        """Decode raw messages, quarantine invalid ones and insert new trades."""
        decoded_df = checkpointed(decode_messages(messages_df))
        new_rejects_df = select_rejected(decoded_df).join(
            self.quarantine.read(), "message_id", "left_anti"
        )
        self.quarantine.append(new_rejects_df, self.quarantine.next_batch_id())
        self._insert(select_accepted(decoded_df), BROKER_CLOCK, origin="topic")

    def _insert(
        self, deliveries_df: DataFrame, clock: ArrivalClock, origin: str
    ) -> None:
        new_trades_df = find_new_trades(
            deliveries_df, self.trades.read(), clock.order
        ).withColumns(
            {"origin": F.lit(origin), "trade_date": utc_date("trade_timestamp")}
        )
        self.trades.append(new_trades_df, self.trades.next_batch_id())
