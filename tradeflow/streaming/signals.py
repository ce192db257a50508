"""Per-market streaming signals that run alongside the ranking: volume spikes and trade bursts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.functions.clock import EARLIEST_MS, period_start, saturating_add_ms
from tradeflow.functions.sums import from_limbs, sum_limbs
from tradeflow.operators.flow import FLOW_FIELDS, flow_sums, to_totals, with_trade_flow
from tradeflow.session import checkpointed
from tradeflow.settings import (
    DAY_MS,
    DEFAULT_SETTINGS,
    HOUR_MS,
    SECOND_MS,
    Settings,
    Windows,
)
from tradeflow.sources.stores import AppendTable, StateTable
from tradeflow.sources.tables import TOTAL_FIELDS
from tradeflow.streaming.admission import get_running_max
from tradeflow.streaming.job import StreamJob
from tradeflow.streaming.windows import WindowClosedPredicate, WindowAggregationJob


class VolumeSpikeJob(WindowAggregationJob):
    """Appends an alert when a market's pane volume exceeds a multiple of its trailing average.

    Args:
        baseline_panes: Number of preceding panes to average, including those with no trades.
        min_active_panes: Minimum number of those panes with trades for the baseline to be valid.
        factor: Multiple of the baseline that the volume must exceed.
    """

    def __init__(
        self,
        source: DataFrame,
        folder: str,
        settings: Settings = DEFAULT_SETTINGS,
        baseline_panes: int = 30,
        min_active_panes: int = 10,
        factor: float = 5.0,
    ) -> None:
        super().__init__(source, folder, settings)
        self.baseline_panes = baseline_panes
        self.min_active_panes = min_active_panes
        self.factor = factor
        self.alerts = AppendTable(
            self.spark,
            self.path("alerts"),
            "code string, pane_end bigint, sum_volume double, trade_count bigint, "
            "baseline_volume double",
        )

    @property
    def periods(self) -> Windows:
        return self.settings.windows.tumbling

    @property
    def retention_ms(self) -> int:
        return self.baseline_panes * self.periods.size_ms

    def publish(
        self, flows: DataFrame, closed_in_batch: WindowClosedPredicate, batch_id: int
    ) -> None:
        # Partition by market and day. Copy end-of-day panes into the next day for its baseline.
        day, last_day = (
            F.call_function(
                "div", saturating_add_ms("window_end", offset_ms), F.lit(DAY_MS)
            )
            for offset_ms in (0, self.retention_ms)
        )
        baseline_window = (
            Window.partitionBy("code", "day")
            .orderBy(F.expr(f"window_end div {self.periods.size_ms}"))
            .rangeBetween(-self.baseline_panes, -1)
        )
        baseline = (
            from_limbs(sum_limbs(F.col("volume"), baseline_window))
            / self.baseline_panes
        )
        baseline_df = flows.withColumn(
            "day", F.explode(F.sequence(day, last_day))
        ).withColumns(
            {
                "baseline_volume": baseline,
                "active_panes": F.count("*").over(baseline_window),
            }
        )
        alerts = to_totals(
            baseline_df.filter(closed_in_batch("window_end") & (F.col("day") == day))
        ).filter(
            (F.col("active_panes") >= self.min_active_panes)
            & (F.col("sum_volume") > self.factor * F.col("baseline_volume"))
        )
        self.alerts.append(alerts.withColumnRenamed("window_end", "pane_end"), batch_id)

    def read(self) -> DataFrame:
        return self.alerts.read()


class TradeBurstJob(StreamJob):
    """Groups each market's trades into sessions and appends each closed session as a burst.

    Consecutive trades less than ``gap_ms`` apart share a session. Trades older than the watermark
    are dropped, as are sessions with fewer than ``min_trades`` trades.
    """

    def __init__(
        self,
        source: DataFrame,
        folder: str,
        settings: Settings = DEFAULT_SETTINGS,
        gap_ms: int = 2 * SECOND_MS,
        min_trades: int = 3,
    ) -> None:
        super().__init__(source, folder, settings)
        self.gap_ms = gap_ms
        self.min_trades = min_trades
        burst_fields = "code string, burst_start bigint, burst_end bigint"
        self.bursts = AppendTable(
            self.spark, self.path("bursts"), f"{burst_fields}, {TOTAL_FIELDS}"
        )
        self.unfinished = StateTable(
            self.spark, self.path("unfinished"), f"{burst_fields}, {FLOW_FIELDS}"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        state_df, metadata = self.unfinished.before(batch_id)
        watermark_ms = get_running_max(
            batch, F.col("reached_ms"), metadata.get("watermark_ms", EARLIEST_MS)
        )
        event_ms = F.col("trade_timestamp")
        is_late = (event_ms < F.col("watermark_ms")).eqNullSafe(True)
        # Pre-aggregate into gap-sized buckets: trades in the same bucket always share a session.
        sessions = (
            with_trade_flow(batch.filter(~F.col("is_repeat") & ~is_late))
            .withColumns({"burst_start": event_ms, "burst_end": event_ms})
            .groupBy("code", period_start(event_ms, self.gap_ms))
            .agg(*_burst_aggregates())
            .select(*state_df.columns)
        )
        # Merge within each hour first to limit skew from busy markets in the per-market merge.
        hourly_sessions = self._joined(
            sessions.withColumn("hour", period_start("burst_start", HOUR_MS)), "hour"
        )
        sessions = checkpointed(self._joined(hourly_sessions.unionByName(state_df)))

        is_closed = saturating_add_ms("burst_end", self.gap_ms - 1) < watermark_ms
        closed_bursts = sessions.filter(
            is_closed & (F.col("trade_count") >= self.min_trades)
        )
        self.bursts.append(to_totals(closed_bursts), batch_id)
        self.unfinished.save(
            sessions.filter(~is_closed), batch_id, watermark_ms=watermark_ms
        )

    def read(self) -> DataFrame:
        return self.bursts.read()

    def _joined(self, sessions: DataFrame, *partition_cols: str) -> DataFrame:
        """Merge each market's sessions that overlap or are less than ``gap_ms`` apart."""
        market_window = Window.partitionBy("code", *partition_cols).orderBy(
            "burst_start"
        )
        latest_end = F.max("burst_end").over(
            market_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            sessions.withColumn(
                "is_apart",
                F.col("burst_start") > saturating_add_ms(latest_end, self.gap_ms - 1),
            )
            .withColumn("run", F.count_if("is_apart").over(market_window))
            .groupBy("code", *partition_cols, "run")
            .agg(*_burst_aggregates())
            .drop(*partition_cols, "run")
        )


def _burst_aggregates() -> list[Column]:
    bounds = F.min("burst_start").alias("burst_start"), F.max("burst_end").alias(
        "burst_end"
    )
    return [*bounds, *flow_sums()]
