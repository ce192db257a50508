"""Shared inputs and job runners for the predefined queries."""

from __future__ import annotations

from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession

from tradeflow.operators.dedup import deduplicate_deliveries
from tradeflow.session import create_scratch_folder
from tradeflow.sources.tables import read_table, stream_table, table_path
from tradeflow.sources.topic import EARLIEST, FileTopic
from tradeflow.streaming.admission import MessageAdmission, TradeAdmission
from tradeflow.streaming.job import StreamJob

HOME_CURRENCY = "QVN"

Job = TypeVar("Job", bound=StreamJob)


def run_to_completion(job_type: type[Job], source: DataFrame, **options: Any) -> Job:
    """Run a streaming job in a new scratch folder until it has processed all of ``source``."""
    folder = create_scratch_folder(source.sparkSession, job_type.__name__)
    return job_type(source, folder, **options).catch_up()


def read_archived_trades(spark: SparkSession, tables: str) -> DataFrame:
    """Read and deduplicate the trade archive, keeping the first arrival of each trade."""
    return deduplicate_deliveries(read_table(spark, tables, "trades"))


def stream_admitted_trades(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the archive through `TradeAdmission` and return the stream that live jobs consume."""
    return run_to_completion(
        TradeAdmission, stream_table(spark, tables, "trades")
    ).admitted.stream()


def build_message_topic(
    tables: str, start_offset: str = EARLIEST, first_start_ms: int | None = None
) -> FileTopic:
    """Build a file-backed trade topic from the captured messages."""
    return FileTopic(table_path(tables, "trade_messages"), start_offset, first_start_ms)


def run_topic_admission(
    spark: SparkSession, topic: FileTopic, **options: Any
) -> MessageAdmission:
    """Run `MessageAdmission` over all available messages from ``topic`` and return the job."""
    folder = create_scratch_folder(spark, "MessageAdmission")
    return MessageAdmission(spark, topic, folder, **options).catch_up()
