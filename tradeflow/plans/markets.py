"""Market analytics computed from the trade archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeflow.analytics import comovement, currency, markets, sketches
from tradeflow.plans import sql_parts as sql
from tradeflow.plans.runs import HOME_CURRENCY, read_archived_trades


def signed_trades(spark: SparkSession, tables: str) -> DataFrame:
    """Return deduplicated trades with their event time and signed amount."""
    return markets.get_signed_trades(read_archived_trades(spark, tables))


SIGNED_TRADES_SQL = f"""
WITH {sql.FIRST_ARRIVALS_CTE}
SELECT arrival_id, received_ms, code, trade_price, trade_volume, trade_timestamp, ask_bid,
    sequential_id, epoch_ms(trade_timestamp) AT TIME ZONE 'UTC' AS event_time,
    {sql.utc_date("trade_timestamp")} AS trade_date, amount AS signed_amount
FROM firsts
"""


def buy_sell_split(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate buys and sells separately per market and sliding window."""
    return markets.aggregate_by_side(read_archived_trades(spark, tables))


BUY_SELL_SPLIT_SQL = f"""
WITH {sql.FIRST_ARRIVALS_CTE},
sided AS (SELECT *, (ask_bid IS NOT DISTINCT FROM 'BID')::INT AS buy, 1 - buy AS sell FROM firsts)
SELECT window_start, window_end, code,
    fsum(buy * trade_volume) AS buy_volume, fsum(sell * trade_volume) AS sell_volume,
    fsum(buy * amount) AS buy_amount, fsum(-sell * amount) AS sell_amount,
    sum(buy)::BIGINT AS buy_count, sum(sell)::BIGINT AS sell_count
FROM {sql.sliding_windows_subquery("sided")} GROUP BY ALL
"""


def minute_candles(spark: SparkSession, tables: str) -> DataFrame:
    """Build one-minute OHLCV candles with VWAP for each market."""
    return markets.minute_candles(read_archived_trades(spark, tables))


MINUTE_CANDLES_SQL = f"""
WITH {sql.FIRST_ARRIVALS_CTE}
SELECT code, {sql.floor_to("trade_timestamp", 60000)} AS minute_start,
    arg_min(trade_price, {sql.TRADE_ORDER}) AS open_price, max(trade_price) AS high_price,
    min(trade_price) AS low_price, arg_max(trade_price, {sql.TRADE_ORDER}) AS close_price,
    fsum(trade_price * trade_volume) / fsum(trade_volume) AS vwap,
    fsum(trade_volume) AS sum_volume, count(*) AS trade_count
FROM firsts WHERE trade_price > 0 AND trade_volume > 0 GROUP BY ALL
"""


def daily_market_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize turnover, net buying, closing price and price change per day and market."""
    return markets.build_daily_summary(read_archived_trades(spark, tables))


DAILY_MARKET_SUMMARY_SQL = f"""
WITH {sql.FIRST_ARRIVALS_CTE},
days AS (
    SELECT {sql.utc_date("trade_timestamp")} AS trade_date, code, {sql.SUMS},
        fsum(trade_price * trade_volume) AS turnover,
        arg_max(trade_price, {sql.TRADE_ORDER}) FILTER (trade_price > 0) AS close_price,
        arg_max(prev_closing_price, {sql.TRADE_ORDER}) FILTER (prev_closing_price > 0)
            AS previous_close
    FROM firsts GROUP BY ALL
)
SELECT *, close_price / previous_close AS price_ratio, CASE sign(close_price - previous_close)
    WHEN 1 THEN 'RISE' WHEN 0 THEN 'EVEN' WHEN -1 THEN 'FALL' END AS direction
FROM days
"""


def cumulative_flow(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each market's cumulative intraday net buying and its running peak at every trade."""
    return markets.cumulative_flow(read_archived_trades(spark, tables))


CUMULATIVE_FLOW_SQL = f"""
WITH {sql.FIRST_ARRIVALS_CTE},
sums AS (
    SELECT code, sequential_id, trade_timestamp, {sql.utc_date("trade_timestamp")} AS trade_date,
        row_number() OVER so_far AS trade_number, fsum(trade_volume) OVER so_far AS running_volume,
        fsum(amount) OVER so_far AS running_amount
    FROM firsts
    WINDOW so_far AS (PARTITION BY code, trade_date ORDER BY trade_timestamp, sequential_id)
)
SELECT *, max(running_amount) OVER (PARTITION BY code, trade_date ORDER BY trade_number)
    AS peak_amount
FROM sums
"""


def book_pressure(spark: SparkSession, tables: str) -> DataFrame:
    """Compute buy share, mean spread and mean bid depth per market and five-minute bucket."""
    return markets.compute_book_pressure(read_archived_trades(spark, tables))


BOOK_PRESSURE_SQL = f"""
WITH {sql.FIRST_ARRIVALS_CTE},
books AS (
    SELECT *, best_ask_price > 0 AND best_bid_price > 0 AND best_ask_size > 0 AND best_bid_size > 0
        AND best_ask_price >= best_bid_price AS is_quoted
    FROM firsts
)
SELECT code, {sql.floor_to("trade_timestamp", 300000)} AS bucket_start, count(*) AS trade_count,
    count(*) FILTER (ask_bid = 'BID') / count(*) AS buy_share,
    count(*) FILTER (is_quoted) AS quoted_count,
    avg(2 * (best_ask_price - best_bid_price) / (best_ask_price + best_bid_price))
        FILTER (is_quoted) AS mean_spread,
    avg(best_bid_size / (best_bid_size + best_ask_size)) FILTER (is_quoted) AS mean_bid_depth
FROM books GROUP BY ALL
"""


def large_trades(spark: SparkSession, tables: str) -> DataFrame:
    """Find trades whose turnover exceeds their market's 99th percentile."""
    return markets.large_trades(read_archived_trades(spark, tables))


LARGE_TRADES_SQL = f"""
WITH {sql.FIRST_ARRIVALS_CTE},
sized AS (SELECT *, trade_price * trade_volume AS turnover FROM firsts WHERE turnover > 0),
limits AS (
    SELECT code, list(turnover ORDER BY turnover)[(99 * count(*) + 99) // 100] AS threshold,
        fsum(turnover) AS market_turnover
    FROM sized GROUP BY code
)
SELECT code, sequential_id, trade_timestamp, ask_bid IS NOT DISTINCT FROM 'BID' AS is_buy, turnover,
    threshold, turnover / market_turnover AS turnover_share
FROM sized JOIN limits USING (code) WHERE turnover > threshold
"""


def approx_trade_size_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute approximate trade size quantiles for each market."""
    return sketches.estimate_trade_size_quantiles(read_archived_trades(spark, tables))


def return_correlations(spark: SparkSession, tables: str) -> DataFrame:
    """Find all pairs of actively traded markets with correlated five-minute returns."""
    return comovement.find_correlated_pairs(
        comovement.compute_bucket_returns(read_archived_trades(spark, tables))
    )


RETURN_CORRELATIONS_SQL = f"""
WITH {sql.FIRST_ARRIVALS_CTE},
closes AS (
    SELECT code, {sql.floor_to("trade_timestamp", 300000)} AS bucket,
        arg_max(trade_price, {sql.TRADE_ORDER}) AS price
    FROM firsts WHERE trade_price > 0 GROUP BY ALL
),
moves AS (
    SELECT c.code, c.bucket, ln(c.price / p.price) AS move
    FROM closes c JOIN closes p ON p.code = c.code AND p.bucket = c.bucket - 300000
)
SELECT a.code AS code_a, b.code AS code_b, count(*) AS bucket_count,
    corr(a.move, b.move) AS correlation
FROM moves a JOIN moves b USING (bucket) WHERE a.code < b.code GROUP BY ALL
HAVING bucket_count >= greatest(10, (SELECT count(DISTINCT bucket) / 2 FROM moves))
    AND min(a.move) < max(a.move) AND min(b.move) < max(b.move) AND correlation >= 0.6
"""


def comoving_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each market to its connected component in the return correlation graph."""
    return comovement.find_comoving_groups(
        comovement.compute_bucket_returns(read_archived_trades(spark, tables))
    )


COMOVING_GROUPS_SQL = f"""
WITH RECURSIVE pairs AS ({RETURN_CORRELATIONS_SQL}),
links AS (SELECT code_a AS code, code_b AS other FROM pairs UNION SELECT code_b, code_a FROM pairs),
reach AS (
    SELECT DISTINCT code, code AS origin FROM trades
    UNION SELECT other, origin FROM reach JOIN links USING (code)
)
SELECT code, min(origin) AS group_code, count(*) AS group_size,
    (SELECT count(*) FROM links WHERE links.code = reach.code) AS link_count
FROM reach GROUP BY code
"""


def asset_home_prices(
    spark: SparkSession, tables: str, home: str = HOME_CURRENCY
) -> DataFrame:
    """Price each asset in the home currency, using cross rates where needed."""
    return currency.compute_home_prices(read_archived_trades(spark, tables), home)


ASSET_HOME_PRICES_SQL = f"""
WITH RECURSIVE {sql.FIRST_ARRIVALS_CTE},
markets AS (
    SELECT code, split_part(code, '-', 1) AS quote, split_part(code, '-', 2) AS base,
        arg_max(trade_price, {sql.TRADE_ORDER}) AS price, count(*) AS trade_count
    FROM firsts WHERE trade_price > 0 AND regexp_full_match(code, '[^-]+-[^-]+') GROUP BY ALL
),
walks AS (
    SELECT '{HOME_CURRENCY}' AS asset, 0 AS hops
    UNION SELECT base, hops + 1 FROM walks JOIN markets ON quote = asset
    WHERE hops < (SELECT count(*) FROM markets)
),
nearest AS (SELECT asset, min(hops) AS hops FROM walks GROUP BY asset),
routes AS (
    SELECT markets.* FROM markets
    JOIN nearest q ON q.asset = quote JOIN nearest b ON b.asset = base AND b.hops = q.hops + 1
    QUALIFY row_number() OVER (PARTITION BY base ORDER BY trade_count DESC, code) = 1
),
valued AS (
    SELECT '{HOME_CURRENCY}' AS asset, 0 AS hops, NULL::VARCHAR AS via_code, 1::DOUBLE AS home_price
    UNION ALL
    SELECT base, hops + 1, code, price * home_price FROM valued JOIN routes ON quote = asset
)
SELECT * FROM valued
"""
