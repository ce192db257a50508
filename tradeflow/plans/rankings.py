"""Totals and rankings computed from the trade archive or from workers' partial aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.analytics import backtest, currency, reconciliation, views
from tradeflow.jobs.rankings import RankingRefresh, backfill, rank_partials
from tradeflow.operators.flow import (
    aggregate_market_totals,
    merge_partials,
    aggregate_sliding_totals,
    with_metric,
)
from tradeflow.operators.ranking import (
    ENTRY_COLUMNS,
    explode_entries,
    rank_window_entries,
)
from tradeflow.plans import sql_parts as sql
from tradeflow.plans.runs import HOME_CURRENCY, read_archived_trades
from tradeflow.session import create_scratch_folder
from tradeflow.sources.tables import read_table

_PLACES = ("window_start", "window_end", "position", "rank", *ENTRY_COLUMNS)


def flow_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Compute volume, net amount, trade count and flow metric per market over the full archive."""
    return with_metric(aggregate_market_totals(read_archived_trades(spark, tables)))


FLOW_TOTALS_SQL = f"""
WITH {sql.FIRST_ARRIVALS_CTE}
SELECT code, {sql.SUMS}, sum_volume * sum_amount AS metric FROM firsts GROUP BY code
"""


def sliding_flow(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate archived trades per market and five-minute sliding window."""
    return aggregate_sliding_totals(read_archived_trades(spark, tables))


SLIDING_FLOW_SQL = (
    f"WITH {sql.SLIDING_TOTALS_CTE} SELECT {sql.TOTAL_SELECT_LIST} FROM sliding"
)


def window_top_n(spark: SparkSession, tables: str) -> DataFrame:
    """Backfill the history table from the archive and return the stored top 20 per window."""
    deliveries = read_table(spark, tables, "trades")
    return backfill(deliveries, create_scratch_folder(spark, "history")).entries()


WINDOW_TOP_N_SQL = f"""
WITH RECURSIVE {sql.SLIDING_TOTALS_CTE}, {sql.ranking_cte("ranking", "sliding")}
SELECT window_start, window_end, position, {sql.ENTRY_SELECT_LIST} FROM ranking
"""


def incremental_ranking_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Load the ranking table incrementally by arrival date, recomputing only affected windows."""
    refresh = RankingRefresh(spark, create_scratch_folder(spark, "refresh"))
    refresh.load_all(read_table(spark, tables, "trades"))
    return refresh.rankings.entries().select(*_PLACES, "refreshed_on")


INCREMENTAL_RANKING_REFRESH_SQL = f"""
WITH RECURSIVE {sql.SLIDING_TOTALS_CTE}, {sql.ranking_cte("ranking", "sliding")},
loads AS (
    SELECT window_end, {sql.utc_date("max(received_ms)")} AS refreshed_on
    FROM {sql.sliding_windows_subquery("firsts")} GROUP BY window_end
)
SELECT window_start, window_end, position, {sql.ENTRY_SELECT_LIST}, refreshed_on
FROM ranking JOIN loads USING (window_end)
"""


def merge_aggregates(spark: SparkSession, tables: str) -> DataFrame:
    """Merge workers' partial aggregates into one total per window and market."""
    return merge_partials(read_table(spark, tables, "flow_partials"))


MERGE_AGGREGATES_SQL = """
SELECT window_start, window_end, code, fsum(sum_volume ORDER BY sum_volume) AS sum_volume,
    fsum(sum_amount ORDER BY abs(sum_amount)) AS sum_amount,
    sum(trade_count)::BIGINT AS trade_count, count(*) AS partial_count
FROM (SELECT DISTINCT * FROM flow_partials WHERE code IS NOT NULL) GROUP BY ALL
"""


def rank_aggregates(spark: SparkSession, tables: str) -> DataFrame:
    """Compute an ordered, dense-ranked top 20 per window from workers' partial aggregates."""
    partials = read_table(spark, tables, "flow_partials")
    rankings = rank_partials(partials, create_scratch_folder(spark, "rankings")).read()
    entries = explode_entries(rankings.withColumn("entry_count", F.size("entries")))
    return entries.select(*_PLACES, "entry_count")


RANK_AGGREGATES_SQL = f"""
WITH RECURSIVE
merged AS (SELECT *, sum_volume * sum_amount AS metric FROM ({MERGE_AGGREGATES_SQL})),
{sql.ranking_cte("ranking", "merged", "window_start, window_end")}
SELECT window_start, window_end, position, {sql.ENTRY_SELECT_LIST},
    (count(*) OVER (PARTITION BY window_start, window_end))::INT AS entry_count
FROM ranking
"""


def quote_flow_leaders(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top five markets by net buying and by net selling per quote asset and window."""
    return views.find_quote_leaders(sliding_flow(spark, tables))


QUOTE_FLOW_LEADERS_SQL = f"""
WITH {sql.SLIDING_TOTALS_CTE}
SELECT window_end, split_part(code, '-', 1) AS quote_asset,
    CASE WHEN sum_amount > 0 THEN 'buy' ELSE 'sell' END AS side,
    row_number() OVER (
        PARTITION BY window_end, quote_asset, side ORDER BY abs(sum_amount) DESC, code
    )::INT AS position, code, sum_amount
FROM sliding WHERE contains(code, '-') AND sum_amount <> 0 QUALIFY position <= 5
"""


def home_currency_ranking(
    spark: SparkSession, tables: str, home: str = HOME_CURRENCY
) -> DataFrame:
    """Rank the top 20 per window, converting amounts to ``home`` at the rate as of each trade."""
    converted = currency.convert_to_home_currency(
        read_archived_trades(spark, tables), home
    )
    return rank_window_entries(aggregate_sliding_totals(converted)).drop("position")


HOME_CURRENCY_RANKING_SQL = f"""
WITH RECURSIVE {sql.FIRST_ARRIVALS_CTE},
rates AS (
    SELECT code AS market, trade_timestamp AS since, arg_max(trade_price, sequential_id) AS rate
    FROM firsts WHERE trade_price > 0 GROUP BY ALL
),
quoted AS (SELECT *, split_part(code, '-', 1) AS quote FROM firsts WHERE contains(code, '-')),
converted AS (
    SELECT code, trade_timestamp, trade_volume, amount FROM quoted WHERE quote = '{HOME_CURRENCY}'
    UNION ALL
    SELECT code, trade_timestamp, trade_volume, amount * rate
    FROM quoted ASOF JOIN rates ON market = '{HOME_CURRENCY}-' || quote AND trade_timestamp >= since
    WHERE quote <> '{HOME_CURRENCY}'
),
totals AS (
    SELECT window_start, window_end, code, {sql.SUMS}, sum_volume * sum_amount AS metric
    FROM {sql.sliding_windows_subquery("converted")} GROUP BY window_start, window_end, code
),
{sql.ranking_cte("ranking", "totals")}
SELECT window_start, window_end, {sql.ENTRY_SELECT_LIST} FROM ranking
"""


def subscription_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Rank a separate top 20 for each subscription, restricted to its subscribed markets."""
    subscriptions = read_table(spark, tables, "subscriptions")
    return views.rank_by_subscription(sliding_flow(spark, tables), subscriptions)


SUBSCRIPTION_RANKING_SQL = f"""
WITH RECURSIVE {sql.SLIDING_TOTALS_CTE},
selected AS (
    SELECT DISTINCT ticket, sliding.*
    FROM (SELECT ticket, unnest(codes) AS element FROM subscriptions) JOIN sliding
        ON CASE WHEN ends_with(element, '-*') THEN starts_with(code, element[:-2])
            ELSE code = element END
),
{sql.ranking_cte("ranking", "selected", "ticket, window_end")}
SELECT ticket, window_start, window_end, {sql.ENTRY_SELECT_LIST} FROM ranking
"""


def smoothed_flow_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Rank the top 20 per minute using exponential time decay with a five-minute half-life."""
    return views.rank_with_time_decay(read_archived_trades(spark, tables))


SMOOTHED_FLOW_RANKING_SQL = f"""
WITH RECURSIVE {sql.FIRST_ARRIVALS_CTE},
panes AS (
    SELECT code, {sql.floor_to("trade_timestamp", 60000)} + 60000 AS pane_end, {sql.SUMS}
    FROM firsts GROUP BY ALL
),
faded AS (
    SELECT pane_end + age * 60000 AS minute_end, code,
        fsum(sum_volume * pow(0.5, age / 5)) AS smooth_volume,
        fsum(sum_amount * pow(0.5, age / 5)) AS smooth_amount,
        smooth_volume * smooth_amount AS metric
    FROM panes, range(60) ages(age) WHERE pane_end + age * 60000 IN (SELECT pane_end FROM panes)
    GROUP BY minute_end, code
),
{sql.ranking_cte("ranking", "faded", "minute_end")}
SELECT minute_end, code, rank, smooth_volume, smooth_amount, metric FROM ranking
"""


def live_score_polls(spark: SparkSession, tables: str) -> DataFrame:
    """Simulate polling the score store for the top 20 at each minute boundary."""
    return views.simulate_score_polls(read_table(spark, tables, "trades"))


LIVE_SCORE_POLLS_SQL = f"""
WITH RECURSIVE {sql.LIVE_PANES_CTE},
minutes AS (
    SELECT {sql.floor_to("received_ms", 60000)} AS minute, max(trade_timestamp) AS newest
    FROM trades GROUP BY ALL
),
polls AS (
    SELECT poll_ms, (SELECT max(newest) - 5000 FROM minutes WHERE minute < poll_ms) AS watermark
    FROM (SELECT unnest(range(min(minute), max(minute), 60000)) + 60000 AS poll_ms FROM minutes)
),
stored AS (
    SELECT poll_ms, panes.*
    FROM (SELECT * FROM polls, (SELECT DISTINCT code FROM panes)) grid
    ASOF JOIN panes ON grid.code = panes.code AND watermark >= pane_end
),
{sql.ranking_cte("ranking", "stored", "poll_ms")}
SELECT poll_ms, code, rank, pane_end, metric FROM ranking
"""


def late_ranking_impact(spark: SparkSession, tables: str) -> DataFrame:
    """Return the entries whose rank differs between the live and backfilled rankings."""
    return reconciliation.compute_late_trade_impact(read_table(spark, tables, "trades"))


LATE_RANKING_IMPACT_SQL = f"""
WITH RECURSIVE {sql.live_totals_cte()}, {sql.SLIDING_TOTALS_CTE},
{sql.ranking_cte("shown", "live")}, {sql.ranking_cte("complete", "sliding")}
SELECT window_end, code, shown.rank AS live_rank, complete.rank AS complete_rank,
    CASE WHEN live_rank IS NULL THEN 'missed' WHEN complete_rank IS NULL THEN 'spurious'
        ELSE 'moved' END AS difference
FROM shown FULL JOIN complete USING (window_end, code)
WHERE live_rank IS DISTINCT FROM complete_rank AND window_end <= {sql.FINAL_WATERMARK}
"""


def rewindow_divergence(spark: SparkSession, tables: str) -> DataFrame:
    """Measure the per-window divergence between the rewindowed and single-window rankings."""
    return reconciliation.rewindow_divergence(sliding_flow(spark, tables))


REWINDOW_DIVERGENCE_SQL = f"""
WITH RECURSIVE {sql.SLIDING_TOTALS_CTE},
pooled AS (
    SELECT window_end + step * 60000 AS window_end, code, metric FROM sliding, range(5) steps(step)
),
{sql.ranking_cte("designed", "sliding")}, {sql.ranking_cte("coded", "pooled")},
designed_lists AS (
    SELECT window_end, count(*) AS codes, min(code) FILTER (rank = 1) AS designed_leader
    FROM designed GROUP BY ALL
)
SELECT window_end, coalesce(codes, 0)::INT AS designed_codes,
    count(DISTINCT coded.code)::INT AS coded_codes, count(*)::INT AS coded_entries,
    count(DISTINCT designed.code)::INT AS shared_codes, designed_leader,
    min(coded.code) FILTER (coded.rank = 1) AS coded_leader
FROM coded LEFT JOIN designed USING (window_end, code) LEFT JOIN designed_lists USING (window_end)
GROUP BY ALL
"""


def ranking_forward_returns(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize five-minute forward returns by rank."""
    return backtest.compute_forward_returns(read_archived_trades(spark, tables))


RANKING_FORWARD_RETURNS_SQL = f"""
WITH RECURSIVE {sql.SLIDING_TOTALS_CTE}, {sql.ranking_cte("ranking", "sliding")},
closes AS (
    SELECT window_end, code, arg_max(trade_price, {sql.TRADE_ORDER}) AS price
    FROM {sql.sliding_windows_subquery("firsts")} WHERE trade_price > 0 GROUP BY ALL
)
SELECT rank, count(*) AS entry_count, count(e.price / s.price) AS priced_count,
    count(*) FILTER (e.price > s.price) AS up_count,
    count(*) FILTER (e.price < s.price) AS down_count, avg(e.price / s.price - 1) AS mean_return
FROM ranking r
LEFT JOIN closes s ON s.code = r.code AND s.window_end = r.window_end
LEFT JOIN closes e ON e.code = r.code AND e.window_end = r.window_end + 300000
GROUP BY rank
"""
