"""Common table expressions that the DuckDB statements beside the queries are made of."""

from __future__ import annotations

SIGNED_AMOUNT = (
    "CASE WHEN ask_bid = 'BID' THEN 1 ELSE -1 END * trade_price * trade_volume"
)
TRADE_ORDER = "(trade_timestamp, sequential_id)"
ENTRY_SELECT_LIST = "rank, code, sum_volume, sum_amount, metric, trade_count"
TOTAL_SELECT_LIST = (
    "window_start, window_end, code, sum_volume, sum_amount, trade_count"
)

# Compensated sums in a fixed order, so that the same trades always give the same totals.
SUMS = """fsum(trade_volume ORDER BY trade_volume) AS sum_volume,
    fsum(amount ORDER BY abs(amount), amount) AS sum_amount, count(*) AS trade_count"""

FINAL_WATERMARK = "(SELECT max(trade_timestamp) - 5000 FROM trades)"


def floor_to(column: str, step: int) -> str:
    return f"({column} - (({column}) % {step} + {step}) % {step})"


def utc_date(column: str) -> str:
    return f"epoch_ms({column})::DATE"


def sliding_windows_subquery(
    source: str, size: int = 300000, slide: int = 60000
) -> str:
    """A subquery with each row of ``source`` once for every window that holds it."""
    return f"""(SELECT {source}.*,
        {floor_to("trade_timestamp", slide)} + step * {slide} AS window_end,
        window_end - {size} AS window_start
    FROM {source}, range(1, {size // slide + 1}) steps(step))"""


def ranking_cte(
    name: str, source: str, groups: str = "window_end", ties: str = "code"
) -> str:
    """``name``: the top 20 of ``source``, found by stepping from each rank's first to the next."""
    keys = ", ".join(f"s.{group}" for group in groups.split(", "))
    return f"""
{name}_firsts AS (
    SELECT {groups}, 1 AS rank, max(metric) AS top FROM {source} GROUP BY {groups}
    UNION ALL
    SELECT {keys}, f.rank + 1, max(s.metric)
    FROM {name}_firsts f JOIN {source} s USING ({groups})
    WHERE f.top - s.metric > 1e-9 AND f.rank < 20 GROUP BY {keys}, f.rank
),
{name} AS (
    SELECT s.*, f.rank,
        row_number() OVER (PARTITION BY {keys} ORDER BY metric DESC, {ties})::INT AS position
    FROM {source} s JOIN {name}_firsts f USING ({groups})
    WHERE s.metric <= f.top AND f.top - s.metric <= 1e-9
)"""


FIRST_ARRIVALS_CTE = f"""
firsts AS (
    SELECT *, {SIGNED_AMOUNT} AS amount FROM trades
    QUALIFY row_number()
        OVER (PARTITION BY code, sequential_id ORDER BY received_ms, arrival_id) = 1
)"""

SLIDING_TOTALS_CTE = f"""{FIRST_ARRIVALS_CTE},
sliding AS (
    SELECT window_start, window_end, code, {SUMS}, sum_volume * sum_amount AS metric
    FROM {sliding_windows_subquery("firsts")} GROUP BY window_start, window_end, code
)"""

WATERMARKED_CTE = f"""
stamped AS (
    SELECT *, {SIGNED_AMOUNT} AS amount, max(trade_timestamp) OVER (
        ORDER BY received_ms, arrival_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - 5000 AS watermark_ms
    FROM trades
)"""

DEDUPLICATED_CTE = f"""{WATERMARKED_CTE},
passes AS (
    SELECT code, sequential_id, min(received_ms) AS received_ms FROM trades GROUP BY ALL
    UNION ALL
    SELECT code, sequential_id, min(t.received_ms)
    FROM passes p JOIN trades t USING (code, sequential_id)
    WHERE t.received_ms >= p.received_ms + 600000 GROUP BY ALL
),
passed AS (
    SELECT * FROM stamped JOIN passes USING (code, sequential_id, received_ms)
    QUALIFY row_number()
        OVER (PARTITION BY code, sequential_id, received_ms ORDER BY arrival_id) = 1
)"""

LIVE_PANES_CTE = f"""{DEDUPLICATED_CTE},
in_pane AS (
    SELECT *, {floor_to("trade_timestamp", 60000)} + 60000 AS pane_end FROM passed
    WHERE watermark_ms IS NULL OR pane_end > watermark_ms
),
panes AS (
    SELECT code, pane_end, {SUMS}, sum_volume * sum_amount AS metric
    FROM in_pane WHERE pane_end <= {FINAL_WATERMARK} GROUP BY code, pane_end
)"""


def live_totals_cte(size: int = 300000, slide: int = 60000) -> str:
    """``live``: the totals of the closed windows, without the trades that missed them."""
    return f"""{DEDUPLICATED_CTE},
live AS (
    SELECT window_start, window_end, code, {SUMS}, sum_volume * sum_amount AS metric
    FROM {sliding_windows_subquery("passed", size, slide)}
    WHERE (watermark_ms IS NULL OR window_end > watermark_ms) AND window_end <= {FINAL_WATERMARK}
    GROUP BY window_start, window_end, code
)"""


FIRST_RANKINGS_CTE = """
counted AS (
    SELECT * FROM ranking_log WHERE len(entries) > 0
    QUALIFY row_number()
        OVER (PARTITION BY board_id, window_end ORDER BY emitted_at, ranking_id) = 1
)"""

LISTED_MARKETS_CTE = f"""{FIRST_RANKINGS_CTE},
listed AS (
    SELECT board_id, window_end, entry.code AS code, min(entry.rank) AS rank
    FROM (SELECT board_id, window_end, unnest(entries) AS entry FROM counted) GROUP BY ALL
)"""
