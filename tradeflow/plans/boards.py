"""Queries that publish rankings and report on published rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeflow.analytics import boards
from tradeflow.analytics.consensus import compute_consensus_strength
from tradeflow.functions.clock import epoch_ms
from tradeflow.jobs.rankings import write_ranking_lines
from tradeflow.operators.publish import build_display_rows
from tradeflow.plans import sql_parts as sql
from tradeflow.plans.runs import run_to_completion
from tradeflow.session import create_scratch_folder
from tradeflow.sources.sinks import FolderSink
from tradeflow.sources.tables import read_table, stream_table
from tradeflow.streaming.publishing import (
    BoardDocumentJob,
    HistoryJob,
    LatestRankingJob,
    MessageJob,
)
from tradeflow.streaming.versions import BoardVersionsJob

_ENTRY = ", ".join(f"entry.{field}" for field in sql.ENTRY_SELECT_LIST.split(", "))
_UNNESTED = (
    "*, generate_subscripts(entries, 1)::INT AS position, unnest(entries) AS entry"
)


def ranking_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Return each non-empty ranking as the line written by the text sink."""
    log = read_table(spark, tables, "ranking_log")
    lines = write_ranking_lines(log, create_scratch_folder(spark, "lines"))
    return lines.select("ranking_id", "board_id", "window_end", "line")


def ranking_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Publish every ranking to a folder sink as a keyed JSON message, and read them back."""
    topic = FolderSink(create_scratch_folder(spark, "topic"))
    run_to_completion(
        MessageJob, stream_table(spark, tables, "ranking_log"), sink=topic
    )
    return topic.read(spark, MessageJob.message_schema)


def leaderboard_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Return the display rows of every accepted post, flagging those currently shown."""
    return build_display_rows(read_table(spark, tables, "ranking_posts"))


def ranking_json(spark: SparkSession, tables: str) -> DataFrame:
    """Return the JSON document that each board serves after all its posts are processed."""
    return run_to_completion(
        BoardDocumentJob, stream_table(spark, tables, "ranking_posts")
    ).documents()


def board_versions(spark: SparkSession, tables: str) -> DataFrame:
    """Return every version of each board's document, with validity period and regression flag."""
    return run_to_completion(
        BoardVersionsJob, stream_table(spark, tables, "ranking_posts")
    ).versions()


def ranking_history(spark: SparkSession, tables: str) -> DataFrame:
    """Return the append-only history: every entry of the first ranking per board and window."""
    return run_to_completion(
        HistoryJob, stream_table(spark, tables, "ranking_log")
    ).history.read()


RANKING_HISTORY_SQL = f"""
WITH {sql.FIRST_RANKINGS_CTE}
SELECT board_id, {sql.utc_date("window_end")} AS window_date, window_start, window_end, ranking_id,
    position, {_ENTRY}
FROM (SELECT {_UNNESTED} FROM counted)
"""


def latest_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Return the entries of each board's latest ranking."""
    return run_to_completion(
        LatestRankingJob, stream_table(spark, tables, "ranking_log")
    ).entries()


LATEST_RANKING_SQL = f"""
WITH newest AS (
    SELECT * FROM ranking_log WHERE len(entries) > 0
    QUALIFY row_number() OVER (
        PARTITION BY board_id ORDER BY window_end DESC, emitted_at DESC, ranking_id DESC
    ) = 1
)
SELECT board_id, ranking_id, window_start, window_end, position, {_ENTRY}
FROM (SELECT {_UNNESTED} FROM newest)
"""


def history_lookup(
    spark: SparkSession,
    tables: str,
    code: str = "QVN-ZQR",
    start: str = "2025-02-16 23:00",
    end: str = "2025-02-17 05:00",
) -> DataFrame:
    """Return one market's rank in every ranking whose window ends in ``[start, end)``."""
    log = read_table(spark, tables, "ranking_log")
    return boards.get_market_history(log, code, epoch_ms(start), epoch_ms(end))


HISTORY_LOOKUP_SQL = f"""
WITH {sql.FIRST_RANKINGS_CTE},
best AS (
    SELECT board_id, window_end,
        arg_min(entry, (entry.rank, position)) FILTER (entry.code = 'QVN-ZQR') AS entry
    FROM (SELECT {_UNNESTED} FROM counted) GROUP BY ALL
)
SELECT board_id, window_end, entry.rank, entry.sum_volume, entry.sum_amount, entry.metric
FROM best
WHERE epoch_ms(window_end) >= '2025-02-16 23:00' AND epoch_ms(window_end) < '2025-02-17 05:00'
"""


def rank_moves(spark: SparkSession, tables: str) -> DataFrame:
    """Return the markets that entered, left, rose, fell or stayed between consecutive rankings."""
    return boards.compute_rank_changes(read_table(spark, tables, "ranking_log"))


RANK_MOVES_SQL = f"""
WITH {sql.LISTED_MARKETS_CTE},
steps AS (
    SELECT board_id, window_end,
        lag(window_end) OVER (PARTITION BY board_id ORDER BY window_end) AS previous_window_end
    FROM counted QUALIFY previous_window_end IS NOT NULL
),
later AS (SELECT * FROM steps JOIN listed USING (board_id, window_end)),
earlier AS (
    SELECT s.*, code, rank AS previous_rank
    FROM steps s JOIN listed l ON l.board_id = s.board_id AND l.window_end = s.previous_window_end
)
SELECT board_id, window_end, code, previous_window_end, previous_rank, rank,
    CASE WHEN previous_rank IS NULL THEN 'entered' WHEN rank IS NULL THEN 'left'
        WHEN rank < previous_rank THEN 'up' WHEN rank > previous_rank THEN 'down'
        ELSE 'same' END AS movement
FROM later FULL JOIN earlier USING (board_id, window_end, previous_window_end, code)
"""


def listing_streaks(spark: SparkSession, tables: str) -> DataFrame:
    """Return each market's runs of consecutive windows on a board, with length and best rank."""
    return boards.find_listing_streaks(read_table(spark, tables, "ranking_log"))


LISTING_STREAKS_SQL = f"""
WITH {sql.LISTED_MARKETS_CTE},
numbered AS (
    SELECT *, max(window_end) OVER (PARTITION BY board_id) AS board_end, window_end - 60000
        * row_number() OVER (PARTITION BY board_id, code ORDER BY window_end) AS streak
    FROM listed
)
SELECT board_id, code, min(window_end) AS first_window_end, max(window_end) AS last_window_end,
    count(*) AS window_count, min(rank) AS best_rank, count(*) FILTER (rank = 1) AS leader_count,
    bool_or(window_end = board_end) AS is_ongoing
FROM numbered GROUP BY board_id, code, streak
"""


def daily_standings(spark: SparkSession, tables: str) -> DataFrame:
    """Rank markets per board and day by their first-, second- and third-place counts."""
    return boards.compute_daily_standings(read_table(spark, tables, "ranking_log"))


DAILY_STANDINGS_SQL = f"""
WITH {sql.LISTED_MARKETS_CTE},
days AS (
    SELECT board_id, {sql.utc_date("window_end")} AS window_date, count(*) AS rankings
    FROM counted GROUP BY ALL
),
tallies AS (
    SELECT board_id, {sql.utc_date("window_end")} AS window_date, code,
        count(*) FILTER (rank = 1) AS gold_count, count(*) FILTER (rank = 2) AS silver_count,
        count(*) FILTER (rank = 3) AS bronze_count, count(*) AS listed_count, avg(rank) AS mean_rank
    FROM listed GROUP BY ALL
)
SELECT board_id, window_date, code, dense_rank() OVER (
        PARTITION BY board_id, window_date
        ORDER BY gold_count DESC, silver_count DESC, bronze_count DESC, listed_count DESC
    )::INT AS standing,
    gold_count, silver_count, bronze_count, listed_count, listed_count / rankings AS listed_share,
    mean_rank
FROM tallies JOIN days USING (board_id, window_date)
"""


def listed_together(spark: SparkSession, tables: str) -> DataFrame:
    """Return pairs of markets that co-occur on a board, with their lift."""
    return boards.find_co_listed_pairs(read_table(spark, tables, "ranking_log"))


LISTED_TOGETHER_SQL = f"""
WITH {sql.LISTED_MARKETS_CTE},
tallied AS (
    SELECT *, count(*) OVER (PARTITION BY board_id, code) AS listings,
        count(DISTINCT window_end) OVER (PARTITION BY board_id) AS rankings
    FROM listed
)
SELECT board_id, a.code AS code_a, b.code AS code_b, count(*) AS together_count,
    a.listings AS count_a, b.listings AS count_b,
    count(*) * a.rankings / (a.listings * b.listings) AS lift
FROM tallied a JOIN tallied b USING (board_id, window_end) WHERE a.code < b.code
GROUP BY board_id, a.code, b.code, a.listings, b.listings, a.rankings HAVING count(*) >= 5
"""


def ranking_log_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Audit each board's ranking log for gaps, empty rankings, re-emissions and conflicts."""
    return boards.audit_ranking_log(read_table(spark, tables, "ranking_log"))


RANKING_LOG_AUDIT_SQL = """
WITH marked AS (
    SELECT board_id, window_end, coalesce(entries, []) AS list, [e.code FOR e IN list] AS codes,
        count(*) OVER (PARTITION BY board_id, window_end) AS emissions,
        count(DISTINCT list) OVER (PARTITION BY board_id, window_end) AS versions,
        max(window_end) OVER (PARTITION BY board_id ORDER BY emitted_at, ranking_id) AS newest
    FROM ranking_log
)
SELECT board_id, count(*) AS ranking_count, count(DISTINCT window_end) AS window_count,
    (max(window_end) - min(window_end)) // 60000 + 1 - window_count AS missing_windows,
    count(*) FILTER (len(list) = 0) AS empty_rankings,
    count(DISTINCT window_end) FILTER (emissions > 1) AS repeated_windows,
    count(DISTINCT window_end) FILTER (versions > 1) AS conflicting_windows,
    count(*) FILTER (list_unique(codes) < len(codes)) AS repeated_code_rankings,
    count(*) FILTER (window_end < newest) AS out_of_order_rankings
FROM marked GROUP BY board_id
"""


def consensus_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Score each market across all rankings, giving more weight to outranking strong markets."""
    return compute_consensus_strength(read_table(spark, tables, "ranking_log"))
