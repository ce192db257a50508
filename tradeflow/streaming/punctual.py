"""Jobs for publishing on the minute instead of waiting for the watermark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.operators.flow import to_totals, with_metric, with_window_start
from tradeflow.operators.ranking import rank_window_entries
from tradeflow.settings import DEFAULT_SETTINGS, Settings, Windows
from tradeflow.sources.stores import AppendTable, MergeTable
from tradeflow.sources.tables import LISTED_FIELDS, TOTAL_FIELDS
from tradeflow.streaming.publishing import upsert_latest
from tradeflow.streaming.windows import WindowClosedPredicate, WindowAggregationJob


class WallClockRankingJob(WindowAggregationJob):
    """Ranks each window once arrival time reaches its end, using the trades received so far."""

    def __init__(
        self, source: DataFrame, folder: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        super().__init__(source, folder, settings)
        self.listed = AppendTable(self.spark, self.path("entries"), LISTED_FIELDS)

    def clocks(self, previous_watermark_ms: int) -> tuple[Column, Column]:
        arrival_ms = F.greatest("received_ms", F.lit(previous_watermark_ms))
        return arrival_ms, arrival_ms

    def publish(
        self, flows: DataFrame, closed_in_batch: WindowClosedPredicate, batch_id: int
    ) -> None:
        closed_totals = with_window_start(
            to_totals(flows.filter(closed_in_batch("window_end"))), self.periods
        )
        self.listed.append(
            rank_window_entries(closed_totals, self.settings.top_n), batch_id
        )

    def entries(self) -> DataFrame:
        """Return all published ranking entries."""
        return self.listed.read()


class LiveScoresJob(WindowAggregationJob):
    """Upserts each market's latest closed pane into `scores` so readers can rank on demand."""

    def __init__(
        self, source: DataFrame, folder: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        super().__init__(source, folder, settings)
        schema = f"code string, pane_end bigint, {TOTAL_FIELDS}, metric double"
        self.scores = MergeTable(self.spark, self.path("scores"), schema)

    @property
    def periods(self) -> Windows:
        return self.settings.windows.tumbling

    def publish(
        self, flows: DataFrame, closed_in_batch: WindowClosedPredicate, batch_id: int
    ) -> None:
        panes = with_metric(to_totals(flows)).withColumnRenamed(
            "window_end", "pane_end"
        )
        closed_panes = panes.filter(closed_in_batch("pane_end"))
        upsert_latest(self.scores, closed_panes, "code", ["pane_end"], batch_id)
