"""Queries that monitor and audit the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeflow.analytics import feed, sizing, sketches
from tradeflow.plans import sql_parts as sql
from tradeflow.plans.runs import (
    run_topic_admission,
    read_archived_trades,
    run_to_completion,
    build_message_topic,
)
from tradeflow.session import create_scratch_folder
from tradeflow.sources.tables import read_table, stream_table
from tradeflow.streaming.monitoring import FeedHealthJob, HeavyMarketsJob


def stream_feed_health(spark: SparkSession, tables: str) -> DataFrame:
    """Count the total, rejected, duplicate and late messages per minute of the live topic."""
    admission = run_topic_admission(spark, build_message_topic(tables))
    return (
        FeedHealthJob(admission, create_scratch_folder(spark, "health"))
        .catch_up()
        .minutes()
    )


def stream_heavy_markets(spark: SparkSession, tables: str) -> DataFrame:
    """Find the markets with at least 2% of each day's rows, using a fixed-size sketch."""
    return run_to_completion(
        HeavyMarketsJob, stream_table(spark, tables, "trades")
    ).heavy_markets()


def message_field_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile the keys and JSON types observed in the raw messages per day."""
    return feed.profile_fields(read_table(spark, tables, "trade_messages"))


def partition_watermark_lag(spark: SparkSession, tables: str) -> DataFrame:
    """Return the minimum and maximum partition watermarks per minute."""
    return feed.compute_partition_lag(read_table(spark, tables, "trade_messages"))


def partition_offset_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Find the ranges of missing offsets in each partition."""
    return feed.find_offset_gaps(read_table(spark, tables, "trade_messages"))


PARTITION_OFFSET_GAPS_SQL = """
WITH offsets AS (
    SELECT topic_partition, partition_offset, min(epoch_us(broker_time) // 1000) AS first_ms,
        max(epoch_us(broker_time) // 1000) AS last_ms
    FROM trade_messages GROUP BY ALL
)
SELECT topic_partition, lag(partition_offset) OVER in_order + 1 AS first_missing,
    partition_offset - 1 AS last_missing, partition_offset - first_missing AS missing_count,
    lag(last_ms) OVER in_order AS before_ms, first_ms AS after_ms
FROM offsets WINDOW in_order AS (PARTITION BY topic_partition ORDER BY partition_offset)
QUALIFY missing_count > 0
"""


def feed_silences(spark: SparkSession, tables: str) -> DataFrame:
    """Find feed outages, with the number of trades from each that were delivered later."""
    return feed.find_arrival_gaps(read_table(spark, tables, "trades"))


FEED_SILENCES_SQL = f"""
WITH {sql.FIRST_ARRIVALS_CTE},
gaps AS (
    SELECT lag(received_ms) OVER (ORDER BY received_ms) AS silence_start,
        received_ms AS silence_end, silence_end - silence_start AS duration_ms
    FROM trades QUALIFY duration_ms >= 15000
)
SELECT *, (
    SELECT count(*) FROM firsts
    WHERE silence_start < trade_timestamp AND trade_timestamp < silence_end
) AS recovered_trades
FROM gaps
"""


def repeat_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report duplicated trades, the time span of their copies, and whether the copies conflict."""
    return feed.repeat_report(read_table(spark, tables, "trades"))


REPEAT_REPORT_SQL = """
SELECT code, sequential_id, count(*) AS copy_count,
    arg_min(arrival_id, (received_ms, arrival_id)) AS first_arrival_id,
    max(received_ms) - min(received_ms) AS span_ms,
    count(DISTINCT (trade_price, trade_volume, trade_timestamp, ask_bid)) AS version_count,
    count(*) FILTER (stream_type = 'SNAPSHOT') AS snapshot_count,
    span_ms >= 600000 AS outlives_memory
FROM trades GROUP BY code, sequential_id HAVING count(*) > 1
"""


def watermark_delay_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """Count the late trades and missed windows for each candidate watermark delay."""
    return feed.watermark_delay_sweep(read_table(spark, tables, "trades"))


WATERMARK_DELAY_SWEEP_SQL = f"""
WITH {sql.FIRST_ARRIVALS_CTE}, {sql.WATERMARKED_CTE},
counted AS (SELECT * FROM stamped SEMI JOIN firsts USING (arrival_id)),
delays AS (SELECT unnest([0, 1, 2, 5, 10, 30, 60, 300]) AS delay_seconds),
misses AS (
    SELECT delay_seconds, arrival_id,
        count(*) FILTER (window_end <= watermark_ms + 5000 - delay_seconds * 1000) AS missed
    FROM {sql.sliding_windows_subquery("counted")}, delays GROUP BY ALL
)
SELECT delay_seconds, count(*) FILTER (missed = 0) AS on_time_count,
    count(*) FILTER (missed BETWEEN 1 AND 4) AS partly_late_count,
    count(*) FILTER (missed = 5) AS fully_late_count,
    coalesce(sum(missed), 0)::BIGINT AS missed_windows
FROM delays LEFT JOIN misses USING (delay_seconds) GROUP BY ALL
"""


def dedup_ttl_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """Compare missed duplicates with state size for each candidate deduplication TTL."""
    return feed.sweep_dedup_ttls(read_table(spark, tables, "trades"))


DEDUP_TTL_SWEEP_SQL = """
WITH RECURSIVE candidates AS (SELECT unnest([1, 5, 10, 30, 60]) AS ttl_minutes),
passes AS (
    SELECT ttl_minutes, code, sequential_id, min(received_ms) AS passed_ms
    FROM trades, candidates GROUP BY ALL
    UNION ALL
    SELECT ttl_minutes, code, sequential_id, min(received_ms)
    FROM passes JOIN trades USING (code, sequential_id)
    WHERE received_ms >= passed_ms + ttl_minutes * 60000 GROUP BY ALL
),
held AS (
    SELECT ttl_minutes, count(*) OVER (
        PARTITION BY ttl_minutes ORDER BY passed_ms RANGE ttl_minutes * 60000 - 1 PRECEDING
    ) AS key_count
    FROM passes
)
SELECT ttl_minutes, count(key_count) AS passed_count,
    (SELECT count(*) FROM trades) - count(key_count) AS dropped_count,
    count(key_count) - (SELECT count(DISTINCT (code, sequential_id)) FROM trades) AS leaked_count,
    coalesce(max(key_count), 0) AS peak_keys
FROM candidates LEFT JOIN held USING (ttl_minutes) GROUP BY ttl_minutes
"""


def window_state_sizing(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the streaming job's state size for tumbling, five-minute and one-hour windows."""
    return sizing.compute_window_state_sizes(read_table(spark, tables, "trades"))


def approx_window_distincts(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate distinct markets and trades per window from one stored sketch per minute."""
    deliveries = read_table(spark, tables, "trades")
    pane_sketches = sketches.store_pane_sketches(
        deliveries, create_scratch_folder(spark, "sketches")
    )
    return sketches.estimate_window_distinct_counts(pane_sketches)


def approx_delay_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate hourly feed latency percentiles, to check the watermark delay is still suitable."""
    return sketches.compute_delay_quantiles(read_archived_trades(spark, tables))
