"""Per-market windowed aggregations over the admitted stream.

Each admitted row records the watermark at its arrival, so a micro-batch can be aggregated like a
static table regardless of backlog size: per pane first, spilling to disk if needed. Only windows
that are still open or within retention are kept as state for the next batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.clock import EARLIEST_MS, saturating_add_ms
from tradeflow.operators.flow import (
    FLOW_FIELDS,
    aggregate_open_window_flow,
    to_totals,
    aggregate_window_totals,
    with_window_start,
)
from tradeflow.session import checkpointed
from tradeflow.settings import DEFAULT_SETTINGS, Settings, Windows
from tradeflow.sources.stores import AppendTable, StateTable
from tradeflow.sources.tables import TOTAL_FIELDS, WINDOW_FIELDS
from tradeflow.streaming.admission import get_running_max, observe_max
from tradeflow.streaming.job import StreamJob

# Takes a window end column name and tests whether the current micro-batch closed that window.
WindowClosedPredicate = Callable[[str], Column]


class WindowAggregationJob(StreamJob):
    """Aggregates flow per market and window in `open_windows`, calling `publish` as windows close.

    A late trade is excluded from closed windows but still counts towards open ones.
    """

    def __init__(
        self, source: DataFrame, folder: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        super().__init__(source, folder, settings)
        self.open_windows = StateTable(
            self.spark,
            self.path("open_windows"),
            f"window_end bigint, code string, {FLOW_FIELDS}",
        )

    @property
    def periods(self) -> Windows:
        """The windows to aggregate over."""
        return self.settings.windows

    @property
    def retention_ms(self) -> int:
        """How long after a window's end its state is retained for `publish`."""
        return 0

    def clocks(self, previous_watermark_ms: int) -> tuple[Column, Column]:
        """Return the watermarks used to close windows, before and after each row's arrival."""
        return F.col("watermark_ms"), F.col("reached_ms")

    def publish(
        self, flows: DataFrame, closed_in_batch: WindowClosedPredicate, batch_id: int
    ) -> None:
        """Write the windows closed by this batch, given the flow per ``window_end`` and market."""
        raise NotImplementedError

    def process(self, batch: DataFrame, batch_id: int) -> None:
        state_df, metadata = self.open_windows.before(batch_id)
        previous_watermark_ms = metadata.get("closed_through", EARLIEST_MS)
        watermark_before_row, watermark_after_row = self.clocks(previous_watermark_ms)
        observed_df, observation = observe_max(batch, watermark_after_row)
        trades = observed_df.filter(~F.col("is_repeat"))
        flows = checkpointed(
            aggregate_open_window_flow(
                trades, self.periods, watermark_before_row, state_df
            )
        )
        watermark_ms = get_running_max(
            batch, watermark_after_row, previous_watermark_ms, observation
        )
        if (
            watermark_ms // self.periods.pane_ms
            > previous_watermark_ms // self.periods.pane_ms
        ):
            self.publish(
                flows,
                lambda end_col: F.col(end_col).between(
                    previous_watermark_ms + 1, watermark_ms
                ),
                batch_id,
            )
        retained_flows = flows.filter(
            saturating_add_ms("window_end", self.retention_ms) > watermark_ms
        )
        self.open_windows.save(retained_flows, batch_id, closed_through=watermark_ms)


class WindowTotalsJob(WindowAggregationJob):
    """Appends per-market totals to `totals` as each sliding window closes."""

    def __init__(
        self, source: DataFrame, folder: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        super().__init__(source, folder, settings)
        schema = f"{WINDOW_FIELDS}, code string, {TOTAL_FIELDS}"
        self.totals = AppendTable(self.spark, self.path("totals"), schema)

    def publish(
        self, flows: DataFrame, closed_in_batch: WindowClosedPredicate, batch_id: int
    ) -> None:
        totals = with_window_start(to_totals(flows), self.periods)
        self.totals.append(totals.filter(closed_in_batch("window_end")), batch_id)

    def read(self) -> DataFrame:
        return self.totals.read()


class PaneRollupJob(WindowTotalsJob):
    """A `WindowTotalsJob` that stores each pane once and rolls closed panes up into windows.

    The trade-off is stricter late data handling: a trade whose pane has closed is dropped from all
    of its windows, including those that are still open.
    """

    def __init__(
        self, source: DataFrame, folder: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        if settings.windows.size_ms % settings.windows.slide_ms:
            raise ValueError("panes need a window size that is a multiple of the slide")
        super().__init__(source, folder, settings)

    @property
    def periods(self) -> Windows:
        return self.settings.windows.tumbling

    @property
    def retention_ms(self) -> int:
        return self.settings.windows.size_ms - self.settings.windows.slide_ms

    def publish(
        self, flows: DataFrame, closed_in_batch: WindowClosedPredicate, batch_id: int
    ) -> None:
        panes = flows.withColumnRenamed("window_end", "pane_end")
        totals = aggregate_window_totals(panes, self.settings.windows)
        self.totals.append(totals.filter(closed_in_batch("window_end")), batch_id)
