"""Streaming trade queries, run over the captured topic or a replay of the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeflow.functions.clock import epoch_ms
from tradeflow.jobs.corrections import CorrectedTotals, aggregate_daily_flow
from tradeflow.operators.flow import to_totals
from tradeflow.plans import sql_parts as sql
from tradeflow.plans.runs import (
    run_topic_admission,
    stream_admitted_trades,
    run_to_completion,
    build_message_topic,
)
from tradeflow.session import create_scratch_folder
from tradeflow.settings import HOUR_MS, MINUTE_MS, Settings, Windows
from tradeflow.sources.tables import stream_table
from tradeflow.sources.topic import LATEST
from tradeflow.streaming.admission import DedupJob
from tradeflow.streaming.lateness import LateTradesJob, RevisionJob, WindowClosingJob
from tradeflow.streaming.punctual import LiveScoresJob, WallClockRankingJob
from tradeflow.streaming.ranking import LeaderboardJob, RankingJob
from tradeflow.streaming.signals import TradeBurstJob, VolumeSpikeJob
from tradeflow.streaming.windows import PaneRollupJob, WindowTotalsJob

_DELIVERY = """arrival_id, received_ms, code, trade_price, trade_volume, trade_timestamp, ask_bid,
    sequential_id"""


def stream_ranking_job(spark: SparkSession, tables: str) -> DataFrame:
    """Rank the top 20 by net buying from raw messages (five-minute window, one-minute slide)."""
    admitted = run_topic_admission(spark, build_message_topic(tables)).admitted.stream()
    return run_to_completion(RankingJob, admitted).entries()


def stream_partition_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Run the live ranking with the watermark held back by the slowest partition.

    ``closed_by`` identifies the message that closed each window.
    """
    topic = build_message_topic(tables)
    admitted = run_topic_admission(
        spark, topic, wait_for=topic.partitions(spark)
    ).admitted.stream()
    entries = run_to_completion(RankingJob, admitted).entries()
    window_closings = run_to_completion(WindowClosingJob, admitted).closings.read()
    joined = entries.join(
        window_closings.select("window_end", "closed_by"), "window_end"
    )
    return joined.select(*entries.columns, "closed_by")


def ranking_sink(spark: SparkSession, tables: str) -> DataFrame:
    """Return the text log written by the live ranking job, with one line per closed window."""
    admitted = run_topic_admission(spark, build_message_topic(tables)).admitted.stream()
    return run_to_completion(RankingJob, admitted).log.read()


def rewindowed_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Run the live ranking with a second sliding window, so a market can rank more than once."""
    admitted = run_topic_admission(spark, build_message_topic(tables)).admitted.stream()
    return run_to_completion(RankingJob, admitted, rewindow=True).entries()


def stream_ranking_from_latest(
    spark: SparkSession, tables: str, first_start: str = "2025-03-17"
) -> DataFrame:
    """Run the live ranking from the latest offsets as of ``first_start``, skipping the backlog."""
    topic = build_message_topic(tables, LATEST, epoch_ms(first_start))
    return run_to_completion(
        RankingJob, run_topic_admission(spark, topic).admitted.stream()
    ).entries()


def stream_leaderboard_job(spark: SparkSession, tables: str) -> DataFrame:
    """Return the leaderboard after all raw messages have been ranked, logged and published."""
    admitted = run_topic_admission(spark, build_message_topic(tables)).admitted.stream()
    return run_to_completion(LeaderboardJob, admitted).leaderboard()


def hour_window_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Run the live ranking with a one-hour window and a five-minute slide."""
    settings = Settings(Windows(HOUR_MS, 5 * MINUTE_MS))
    job = run_to_completion(
        RankingJob, stream_admitted_trades(spark, tables), settings=settings
    )
    return job.entries().drop("position")


HOUR_WINDOW_RANKING_SQL = f"""
WITH RECURSIVE {sql.live_totals_cte(3600000, 300000)}, {sql.ranking_cte("ranking", "live")}
SELECT window_start, window_end, {sql.ENTRY_SELECT_LIST} FROM ranking
"""


def dedup_trades(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate the trade stream with a ten-minute state TTL per trade."""
    return run_to_completion(
        DedupJob, stream_table(spark, tables, "trades")
    ).passed.read()


DEDUP_TRADES_SQL = (
    f"WITH RECURSIVE {sql.DEDUPLICATED_CTE} SELECT {_DELIVERY} FROM passed"
)


def stream_late_drop(spark: SparkSession, tables: str) -> DataFrame:
    """Compute live totals per window and market, counting late trades only in open windows."""
    return run_to_completion(
        WindowTotalsJob, stream_admitted_trades(spark, tables)
    ).read()


STREAM_LATE_DROP_SQL = (
    f"WITH RECURSIVE {sql.live_totals_cte()} SELECT {sql.TOTAL_SELECT_LIST} FROM live"
)


def pane_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Roll up one-minute panes into live totals per window and market."""
    return run_to_completion(
        PaneRollupJob, stream_admitted_trades(spark, tables)
    ).read()


PANE_ROLLUP_SQL = f"""
WITH RECURSIVE {sql.LIVE_PANES_CTE}
SELECT window_start, window_end, code, {sql.SUMS} FROM {sql.sliding_windows_subquery("in_pane")}
WHERE window_end <= {sql.FINAL_WATERMARK} GROUP BY ALL
"""


def stream_watermark(spark: SparkSession, tables: str) -> DataFrame:
    """Return the arrival that closed each window and the delay from window end to close."""
    return run_to_completion(
        WindowClosingJob, stream_table(spark, tables, "trades")
    ).closings.read()


STREAM_WATERMARK_SQL = f"""
WITH {sql.WATERMARKED_CTE},
counts AS (
    SELECT window_start, window_end, count(*) AS row_count FROM {sql.sliding_windows_subquery("stamped")}
    WHERE watermark_ms IS NULL OR window_end > watermark_ms GROUP BY ALL
)
SELECT counts.*, arrival_id AS closed_by, received_ms AS closed_ms,
    received_ms - window_end AS delay_ms
FROM counts JOIN stamped ON window_end > watermark_ms AND window_end <= trade_timestamp - 5000
"""


def late_trades(spark: SparkSession, tables: str) -> DataFrame:
    """Return the late-data side output: trades that missed some or all of their windows."""
    return run_to_completion(
        LateTradesJob, stream_admitted_trades(spark, tables)
    ).late.read()


LATE_TRADES_SQL = f"""
WITH RECURSIVE {sql.DEDUPLICATED_CTE}
SELECT {_DELIVERY}, watermark_ms, count(*)::INT AS missed_windows,
    CASE count(*) WHEN 5 THEN 'fully_late' ELSE 'partly_late' END AS lateness
FROM {sql.sliding_windows_subquery("passed")} WHERE window_end <= watermark_ms GROUP BY ALL
"""


def corrected_live_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Compute daily totals from on-time trades, then apply late trades as corrections."""
    on_time, late = run_to_completion(
        LateTradesJob, stream_admitted_trades(spark, tables)
    ).correction_inputs()
    totals = CorrectedTotals(spark, create_scratch_folder(spark, "totals"))
    totals.run(to_totals(aggregate_daily_flow(on_time)), late)
    return totals.read()


CORRECTED_LIVE_TOTALS_SQL = f"""
WITH {sql.WATERMARKED_CTE},
counted AS (
    SELECT *, watermark_ms >= {sql.floor_to("trade_timestamp", 60000)} + 60000 AS is_late
    FROM stamped
    QUALIFY row_number()
        OVER (PARTITION BY code, sequential_id ORDER BY received_ms, arrival_id) = 1
)
SELECT {sql.utc_date("trade_timestamp")} AS trade_date, code, {sql.SUMS},
    count(*) FILTER (is_late) AS late_count
FROM counted GROUP BY ALL
"""


def lateness_revisions(spark: SparkSession, tables: str) -> DataFrame:
    """Return closed-window totals, plus a revision per late trade in a two-minute grace period."""
    return run_to_completion(
        RevisionJob, stream_admitted_trades(spark, tables)
    ).revisions.read()


LATENESS_REVISIONS_SQL = f"""
WITH RECURSIVE {sql.DEDUPLICATED_CTE},
steps AS (
    SELECT window_start, window_end, code,
        CASE WHEN watermark_ms >= window_end THEN received_ms END AS late_ms,
        CASE WHEN watermark_ms >= window_end THEN arrival_id END AS late_arrival_id, {sql.SUMS}
    FROM {sql.sliding_windows_subquery("passed")}
    WHERE (watermark_ms IS NULL OR watermark_ms < window_end + 120000)
        AND window_end <= {sql.FINAL_WATERMARK}
    GROUP BY ALL
)
SELECT window_start, window_end, code, (row_number() OVER so_far)::INT AS revision, late_arrival_id,
    fsum(sum_volume) OVER so_far AS sum_volume, fsum(sum_amount) OVER so_far AS sum_amount,
    (sum(trade_count) OVER so_far)::BIGINT AS trade_count
FROM steps
WINDOW so_far AS (PARTITION BY window_end, code ORDER BY late_ms NULLS FIRST, late_arrival_id)
"""


def wall_clock_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Rank markets at each wall-clock minute boundary, using only trades received by then."""
    return run_to_completion(
        WallClockRankingJob, stream_admitted_trades(spark, tables)
    ).entries()


WALL_CLOCK_RANKING_SQL = f"""
WITH RECURSIVE {sql.DEDUPLICATED_CTE},
punctual AS (
    SELECT window_start, window_end, code, {sql.SUMS}, sum_volume * sum_amount AS metric
    FROM {sql.sliding_windows_subquery("passed")}
    WHERE received_ms < window_end AND window_end <= (SELECT max(received_ms) FROM trades)
    GROUP BY window_start, window_end, code
),
{sql.ranking_cte("ranking", "punctual")}
SELECT window_start, window_end, position, {sql.ENTRY_SELECT_LIST} FROM ranking
"""


def live_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return the score store, which holds each market's latest closed one-minute pane."""
    return run_to_completion(
        LiveScoresJob, stream_admitted_trades(spark, tables)
    ).scores.read()


LIVE_SCORES_SQL = f"""
WITH RECURSIVE {sql.LIVE_PANES_CTE}
SELECT * FROM panes QUALIFY pane_end = max(pane_end) OVER (PARTITION BY code)
"""


def stream_volume_spikes(spark: SparkSession, tables: str) -> DataFrame:
    """Detect minutes when a market's volume exceeds five times its trailing 30-minute average."""
    return run_to_completion(
        VolumeSpikeJob, stream_admitted_trades(spark, tables)
    ).read()


STREAM_VOLUME_SPIKES_SQL = f"""
WITH RECURSIVE {sql.LIVE_PANES_CTE}
SELECT p.code, p.pane_end, p.sum_volume, p.trade_count, fsum(b.sum_volume) / 30 AS baseline_volume
FROM panes p JOIN panes b ON b.code = p.code AND p.pane_end - b.pane_end BETWEEN 1 AND 1800000
GROUP BY ALL HAVING count(*) >= 10 AND p.sum_volume > 5 * baseline_volume
"""


def stream_trade_bursts(spark: SparkSession, tables: str) -> DataFrame:
    """Detect trade bursts per market and compute their net buying.

    A burst is a session of three or more trades with gaps of less than two seconds.
    """
    return run_to_completion(
        TradeBurstJob, stream_admitted_trades(spark, tables)
    ).read()


STREAM_TRADE_BURSTS_SQL = f"""
WITH RECURSIVE {sql.DEDUPLICATED_CTE},
gaps AS (
    SELECT *, trade_timestamp - lag(trade_timestamp)
        OVER (PARTITION BY code ORDER BY trade_timestamp) AS gap
    FROM passed WHERE watermark_ms IS NULL OR trade_timestamp >= watermark_ms
),
numbered AS (
    SELECT *, count(*) FILTER (gap >= 2000)
        OVER (PARTITION BY code ORDER BY trade_timestamp) AS burst
    FROM gaps
)
SELECT code, min(trade_timestamp) AS burst_start, max(trade_timestamp) AS burst_end, {sql.SUMS}
FROM numbered GROUP BY code, burst
HAVING trade_count >= 3 AND burst_end + 2000 <= {sql.FINAL_WATERMARK}
"""
