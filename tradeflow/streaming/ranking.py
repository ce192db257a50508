"""Core ranking jobs: rank each window as it closes, then log, publish and display the result."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.display import rank_to_medal, escape_line_breaks
from tradeflow.operators.flow import to_totals, with_window_start
from tradeflow.operators.publish import (
    MESSAGE_FIELDS,
    format_log_lines,
    serialise_rankings,
)
from tradeflow.operators.ranking import rank_pools, rank_windows, explode_entries
from tradeflow.settings import DEFAULT_SETTINGS, Settings
from tradeflow.sources.sinks import FolderSink, MessageSink
from tradeflow.sources.stores import AppendTable, MergeTable
from tradeflow.sources.tables import ENTRY_FIELDS, WINDOW_FIELDS
from tradeflow.streaming.outbox import Outbox
from tradeflow.streaming.windows import WindowClosedPredicate, WindowAggregationJob


class RankingJob(WindowAggregationJob):
    """Consumes the admitted stream and appends each closed window's ranking to `rankings` and `log`.

    Args:
        rewindow: Pass the totals through a second sliding window before ranking them. See
            `tradeflow.operators.ranking.pool_windows`.
        echo: Also print each log line. Unlike the log, printed output may contain duplicates
            after a restart.
    """

    def __init__(
        self,
        source: DataFrame,
        folder: str,
        settings: Settings = DEFAULT_SETTINGS,
        rewindow: bool = False,
        echo: bool = False,
    ) -> None:
        super().__init__(source, folder, settings)
        self.rewindow = rewindow
        self.echo = echo
        entry_fields = (
            f"{ENTRY_FIELDS}, source_window_end bigint" if rewindow else ENTRY_FIELDS
        )
        schema = f"{WINDOW_FIELDS}, entries array<struct<{entry_fields}>>"
        self.rankings = AppendTable(self.spark, self.path("rankings"), schema)
        self.log = AppendTable(
            self.spark, self.path("log"), "line string", file_format="text"
        )

    @property
    def retention_ms(self) -> int:
        windows = self.settings.windows
        return windows.size_ms - windows.pane_ms if self.rewindow else 0

    def publish(
        self, flows: DataFrame, closed_in_batch: WindowClosedPredicate, batch_id: int
    ) -> None:
        totals = with_window_start(to_totals(flows), self.periods)
        top_n = self.settings.top_n
        if self.rewindow:
            new_rankings = rank_pools(
                totals, self.periods, top_n, closed_in_batch("window_end")
            )
        else:
            new_rankings = rank_windows(
                totals.filter(closed_in_batch("window_end")), top_n
            )
        rankings = self.rankings.append(new_rankings, batch_id)
        lines = format_log_lines(rankings).withColumn(
            "line", escape_line_breaks(F.col("line"))
        )
        self.log.append(lines, batch_id)
        if self.echo:
            for ranking in lines.orderBy("window_end").toLocalIterator():
                print(ranking.line, flush=True)

    def entries(self) -> DataFrame:
        """Return all published ranking entries."""
        return explode_entries(self.rankings.read())


class LeaderboardJob(RankingJob):
    """A `RankingJob` that also sends each ranking to a sink and stores the latest in `board`."""

    def __init__(
        self,
        source: DataFrame,
        folder: str,
        settings: Settings = DEFAULT_SETTINGS,
        rewindow: bool = False,
        echo: bool = False,
        sink: MessageSink | None = None,
    ) -> None:
        super().__init__(source, folder, settings, rewindow, echo)
        self.sink = sink or FolderSink(self.path("messages"))
        self.outbox = Outbox(self, self.sink, MESSAGE_FIELDS)
        self.board = MergeTable(self.spark, self.path("board"), self.rankings.schema)

    def on_start(self) -> None:
        self.outbox.retry()

    def publish(
        self, flows: DataFrame, closed_in_batch: WindowClosedPredicate, batch_id: int
    ) -> None:
        super().publish(flows, closed_in_batch, batch_id)
        rankings = self.rankings.read_batch(batch_id)
        self.outbox.send(serialise_rankings(rankings), batch_id)
        self.board.merge(rankings, _get_latest_ranking, batch_id)

    def leaderboard(self) -> DataFrame:
        """Return the current leaderboard entries with their medals."""
        entries = explode_entries(
            self.board.read().withColumn("entry_count", F.size("entries"))
        )
        columns = [name for name in entries.columns if name != "entry_count"]
        return entries.select(
            *columns, rank_to_medal(F.col("rank")).alias("medal"), "entry_count"
        )


def _get_latest_ranking(stored: DataFrame, closed: DataFrame) -> DataFrame:
    return stored.unionByName(closed).orderBy(F.desc("window_end")).limit(1)
