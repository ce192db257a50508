"""Schemas and readers for the input tables, each stored as ``NAME.parquet`` in one directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeflow.sources.folder import Folder

TRADE_FIELDS = (
    "code string, trade_price double, trade_volume double, trade_timestamp bigint, "
    "ask_bid string, sequential_id bigint"
)
DELIVERY_FIELDS = f"arrival_id bigint, received_ms bigint, {TRADE_FIELDS}"
TOTAL_FIELDS = "sum_volume double, sum_amount double, trade_count bigint"
WINDOW_FIELDS = "window_start bigint, window_end bigint"
ENTRY_FIELDS = "rank int, code string, sum_volume double, sum_amount double, metric double, trade_count bigint"
LISTED_FIELDS = f"{WINDOW_FIELDS}, position int, {ENTRY_FIELDS}"
RANKING_FIELDS = f"{WINDOW_FIELDS}, entries array<struct<{ENTRY_FIELDS}>>"

SCHEMAS = {
    "trades": (
        f"{DELIVERY_FIELDS}, stream_type string, prev_closing_price double, "
        "best_ask_price double, best_ask_size double, best_bid_price double, best_bid_size double"
    ),
    "trade_messages": (
        "message_id bigint, topic_partition int, partition_offset bigint, "
        "broker_time timestamp, payload binary"
    ),
    "late_topic": f"late_id bigint, diverted_at timestamp, {TRADE_FIELDS}",
    "daily_totals": f"trade_date date, code string, {TOTAL_FIELDS}",
    "flow_partials": f"partial_id bigint, {WINDOW_FIELDS}, code string, {TOTAL_FIELDS}",
    "ranking_log": (
        f"ranking_id bigint, board_id bigint, emitted_at timestamp, {WINDOW_FIELDS}, "
        f"entries array<struct<{ENTRY_FIELDS}, window_end bigint>>"
    ),
    "ranking_posts": "post_id bigint, board_id bigint, posted_at timestamp, body string",
    "subscriptions": "ticket string, codes array<string>",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read an input table from ``tables_dir``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read an input table from ``tables_dir`` as a stream."""
    return stream_files(spark, table_path(tables_dir, name), SCHEMAS[name])


def stream_files(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet file, or a directory to which Parquet files are added.

    Rows may be unordered within a micro-batch, but micro-batches must follow arrival order.
    By default all available files form one micro-batch, which works for any archive layout. Set
    ``files_per_batch`` only if the files were written in the arrival order of their rows.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if Folder(spark, path).is_file():
        # The file source accepts only directories and globs, so turn the file name into a glob.
        parent, separator, filename = path.rpartition("/")
        path = f"{parent}{separator}{{{filename}}}"
    return reader.parquet(path)
