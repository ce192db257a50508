"""Feed ingestion queries: landing, decoding, archiving and late-data corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions.trade import TRADE_COLUMNS
from tradeflow.jobs.archive import TradeArchive
from tradeflow.jobs.corrections import CorrectedTotals, CorrectionLedger
from tradeflow.operators.decode import (
    QUARANTINE_SCHEMA,
    select_accepted,
    decode_messages,
    select_rejected,
)
from tradeflow.plans import sql_parts as sql
from tradeflow.plans.runs import build_message_topic
from tradeflow.session import create_scratch_folder
from tradeflow.sources.stores import AppendTable
from tradeflow.sources.tables import read_table
from tradeflow.streaming.monitoring import LandingJob

_LATE = f"""
late AS (
    SELECT *, {sql.SIGNED_AMOUNT} AS amount, {sql.utc_date("trade_timestamp")} AS trade_date
    FROM late_topic
    QUALIFY row_number() OVER (PARTITION BY code, sequential_id ORDER BY late_id) = 1
)"""


def trade_source(spark: SparkSession, tables: str) -> DataFrame:
    """Land the topic from its earliest offset for later replays, and return the raw records."""
    folder = create_scratch_folder(spark, "landing")
    return (
        LandingJob(build_message_topic(tables).stream(spark, folder), folder)
        .catch_up()
        .read()
    )


TRADE_SOURCE_SQL = f"""
SELECT message_id, topic_partition, partition_offset, epoch_us(broker_time) // 1000 AS broker_ms,
    {sql.utc_date("broker_ms")} AS broker_date, payload
FROM trade_messages
"""


def decode_trades(spark: SparkSession, tables: str) -> DataFrame:
    """Decode every valid trade message into the six typed trade columns, keeping duplicates."""
    trades = select_accepted(
        decode_messages(read_table(spark, tables, "trade_messages"))
    )
    return trades.select(F.col("arrival_id").alias("message_id"), *TRADE_COLUMNS)


def rejected_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine the messages that fail to decode, and return them with their rejection reasons."""
    decoded = decode_messages(read_table(spark, tables, "trade_messages"))
    quarantine = AppendTable(
        spark, create_scratch_folder(spark, "quarantine"), QUARANTINE_SCHEMA
    )
    return quarantine.append(select_rejected(decoded), batch_id=0).drop(
        "received_ms", "payload"
    )


def archive_ingest_job(spark: SparkSession, tables: str) -> DataFrame:
    """Load the raw topic into the trade archive and return the archived trades."""
    archive = TradeArchive(spark, create_scratch_folder(spark, "archive"))
    archive.load_deliveries(read_table(spark, tables, "trades"))
    archive.load_messages(read_table(spark, tables, "trade_messages"))
    return archive.trades.read().drop("trade_date")


def daily_correction(spark: SparkSession, tables: str) -> DataFrame:
    """Return the daily totals corrected with the trades from the late topic."""
    totals = CorrectedTotals(spark, create_scratch_folder(spark, "totals"))
    totals.run(
        read_table(spark, tables, "daily_totals"),
        read_table(spark, tables, "late_topic"),
    )
    return totals.read()


DAILY_CORRECTION_SQL = f"""
WITH {_LATE},
parts AS (
    SELECT *, 0 AS late_count FROM daily_totals
    UNION ALL SELECT trade_date, code, trade_volume, amount, 1, 1 FROM late
)
SELECT trade_date, code, fsum(sum_volume) AS sum_volume, fsum(sum_amount) AS sum_amount,
    sum(trade_count)::BIGINT AS trade_count, sum(late_count)::BIGINT AS late_count
FROM parts GROUP BY ALL
"""


def correction_ledger(spark: SparkSession, tables: str) -> DataFrame:
    """Return the adjustment rows appended by the 04:00 runs, with the totals after each run."""
    ledger = CorrectionLedger(spark, create_scratch_folder(spark, "ledger"))
    ledger.run(
        read_table(spark, tables, "daily_totals"),
        read_table(spark, tables, "late_topic"),
    )
    return ledger.read()


CORRECTION_LEDGER_SQL = f"""
WITH {_LATE},
runs AS (
    SELECT {sql.utc_date("epoch_us(diverted_at) // 1000 + 20 * 3600000")} AS run_date,
        trade_date, code, {sql.SUMS}
    FROM late GROUP BY ALL
)
SELECT run_date, trade_date, code, r.sum_volume AS added_volume, r.sum_amount AS added_amount,
    r.trade_count AS added_count,
    coalesce(d.sum_volume, 0) + fsum(r.sum_volume) OVER so_far AS sum_volume,
    coalesce(d.sum_amount, 0) + fsum(r.sum_amount) OVER so_far AS sum_amount,
    (coalesce(d.trade_count, 0) + sum(r.trade_count) OVER so_far)::BIGINT AS trade_count
FROM runs r LEFT JOIN daily_totals d USING (trade_date, code)
WINDOW so_far AS (PARTITION BY trade_date, code ORDER BY run_date)
"""
