"""Late-data jobs: route late trades to a side output, revise totals, and track window closings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.clock import EARLIEST_MS, missed_windows, saturating_add_ms
from tradeflow.functions.sums import sum_limbs
from tradeflow.functions.trade import (
    ARCHIVE_CLOCK,
    ARRIVAL_ORDER,
    BROKER_CLOCK,
    TRADE_COLUMNS,
)
from tradeflow.operators.dedup import deduplicate_deliveries
from tradeflow.operators.flow import (
    FLOW_COLUMNS,
    FLOW_FIELDS,
    flow_sums,
    aggregate_open_window_flow,
    sum_open_windows,
    to_totals,
    with_window_start,
)
from tradeflow.operators.running import (
    make_balanced_slicer,
    with_running_aggregates,
    total,
)
from tradeflow.operators.watermark import (
    ON_TIME,
    assign_watermarks,
    with_closing_arrival,
    with_lateness,
)
from tradeflow.session import checkpointed
from tradeflow.settings import DEFAULT_SETTINGS, Settings
from tradeflow.sources.stores import AppendTable, StateTable
from tradeflow.sources.tables import DELIVERY_FIELDS, TOTAL_FIELDS, WINDOW_FIELDS
from tradeflow.streaming.admission import get_running_max, observe_max
from tradeflow.streaming.job import StreamJob

_WINDOW_MARKET_KEY = ("window_end", "code")


class LateTradesJob(StreamJob):
    """Splits admitted trades into `on_time` and `late`. A trade is late if it missed a window."""

    def __init__(
        self, source: DataFrame, folder: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        super().__init__(source, folder, settings)
        late_schema = f"{DELIVERY_FIELDS}, watermark_ms bigint, missed_windows int, lateness string"
        self.on_time = AppendTable(self.spark, self.path("on_time"), DELIVERY_FIELDS)
        self.late = AppendTable(self.spark, self.path("late"), late_schema, "lateness")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return with_lateness(
            stream_df.filter(~F.col("is_repeat")), self.settings.windows
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.on_time.append(batch_df.filter(F.col("lateness") == ON_TIME), batch_id)
        self.late.append(batch_df.filter(F.col("lateness") != ON_TIME), batch_id)

    def correction_inputs(self) -> tuple[DataFrame, DataFrame]:
        """Return the on-time trades, and the late trades in the daily correction's input schema.

        A duplicate that arrives after the deduplication TTL is accepted again, possibly into the
        other table. Trades are therefore deduplicated across both, keeping the first arrival.
        """
        combined_df = self.on_time.read().unionByName(
            self.late.read(), allowMissingColumns=True
        )
        trades = checkpointed(deduplicate_deliveries(combined_df))
        return trades.filter(F.isnull("lateness")), trades.filter(
            F.isnotnull("lateness")
        ).select(
            F.col("arrival_id").alias("late_id"),
            F.timestamp_millis("received_ms").alias("diverted_at"),
            *TRADE_COLUMNS,
        )


class RevisionJob(StreamJob):
    """Appends a market's total to `revisions` when its window closes, and again per late trade.

    Late trades are accepted until the watermark reaches the window end plus the grace period.
    Spark's update mode emits once per micro-batch; one revision per trade requires custom state.
    """

    def __init__(
        self, source: DataFrame, folder: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        super().__init__(source, folder, settings)
        self.revisions = AppendTable(
            self.spark,
            self.path("revisions"),
            f"{WINDOW_FIELDS}, code string, revision int, late_arrival_id bigint, {TOTAL_FIELDS}",
        )
        self.open_windows = StateTable(
            self.spark,
            self.path("open_windows"),
            f"window_end bigint, code string, {FLOW_FIELDS}, emitted bigint",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        state_df, metadata = self.open_windows.before(batch_id)
        next_watermark = F.col("reached_ms")
        observed_df, observation = observe_max(batch_df, next_watermark)
        increments = checkpointed(
            self._steps(state_df, observed_df.filter(~F.col("is_repeat")))
        )
        watermark_ms = get_running_max(
            batch_df,
            next_watermark,
            metadata.get("watermark_ms", EARLIEST_MS),
            observation,
        )
        watermark = F.lit(watermark_ms)

        emitted = F.col("emitted")
        is_due = (emitted == 0) & (F.col("window_end") <= watermark)
        increments = increments.withColumns(
            {"is_due": is_due, "emitted": emitted + is_due.cast("int")}
        )
        self.revisions.append(self._revisions(increments), batch_id)

        unexpired_df = increments.filter(
            saturating_add_ms("window_end", self.settings.grace_ms) > watermark
        )
        self.open_windows.save(
            _aggregate_increments(unexpired_df), batch_id, watermark_ms=watermark_ms
        )

    def _steps(self, state_df: DataFrame, trades: DataFrame) -> DataFrame:
        """Return the increments to each window and market's total.

        Saved state and on-time trades share one row; each late trade gets its own. A trade with a
        closed window still in its grace period is exploded into two rows. The second is grouped
        separately by its arrival, stored in ``late``, and counts only towards such windows.
        """
        windows = self.settings.windows
        watermark = F.col("watermark_ms")
        expiry_cutoff = saturating_add_ms(watermark, -self.settings.grace_ms)
        num_closed, num_expired = (
            missed_windows(F.col("trade_timestamp"), cutoff, windows)
            for cutoff in (watermark, expiry_cutoff)
        )
        late_flags = F.when(num_closed > num_expired, F.lit([False, True])).otherwise(
            F.lit([False])
        )
        # A unique row ID prevents identical deliveries from being grouped together.
        arrival_key = F.struct(
            *ARRIVAL_ORDER, watermark, F.monotonically_increasing_id()
        )
        exploded_df = trades.withColumn("is_late", F.explode(late_flags)).withColumns(
            {"late": F.when(F.col("is_late"), arrival_key), "emitted": F.lit(0)}
        )
        flows = aggregate_open_window_flow(
            exploded_df,
            windows,
            F.when(F.col("is_late"), expiry_cutoff).otherwise(watermark),
            state_df.withColumn("late", F.lit(None)),
            by_span=True,
            more_keys=["late"],
            more_sums=[F.sum("emitted").alias("emitted")],
        )
        increments = flows.filter(
            F.isnull("late") | (F.col("window_end") <= F.col("late.watermark_ms"))
        )
        return increments.select(
            *_WINDOW_MARKET_KEY,
            *FLOW_COLUMNS,
            "emitted",
            *(f"late.{name}" for name in ARRIVAL_ORDER),
        )

    def _revisions(self, increments: DataFrame) -> DataFrame:
        cumulative_df = with_running_aggregates(
            increments,
            {
                "volume": (sum_limbs, F.col("volume")),
                "amount": (sum_limbs, F.col("amount")),
                "trade_count": (total, F.col("trade_count")),
                "revision": (total, F.col("emitted")),
            },
            keys=_WINDOW_MARKET_KEY,
            # The on-time row has null arrival columns, so it sorts first.
            order=ARRIVAL_ORDER,
            slices=make_balanced_slicer(
                increments, [*_WINDOW_MARKET_KEY, *ARRIVAL_ORDER], _WINDOW_MARKET_KEY
            ),
        )
        revisions = to_totals(cumulative_df.filter("is_due")).withColumns(
            {
                "revision": F.col("revision").cast("int"),
                "late_arrival_id": F.col("arrival_id"),
            }
        )
        return with_window_start(revisions, self.settings.windows)


def _aggregate_increments(increments: DataFrame) -> DataFrame:
    return increments.groupBy(*_WINDOW_MARKET_KEY).agg(
        *flow_sums(), F.sum("emitted").alias("emitted")
    )


class WindowClosingJob(StreamJob):
    """Records in `closings` the arrival that closed each window and its delay past the window end.

    Duplicates are counted like any other row, so the source does not need to go through admission.
    """

    def __init__(
        self, source: DataFrame, folder: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        super().__init__(source, folder, settings)
        closing_fields = (
            "row_count bigint, closed_by bigint, closed_ms bigint, delay_ms bigint"
        )
        self.closings = AppendTable(
            self.spark, self.path("closings"), f"{WINDOW_FIELDS}, {closing_fields}"
        )
        self.open_windows = StateTable(
            self.spark, self.path("open_windows"), "window_end bigint, row_count bigint"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        state_df, metadata = self.open_windows.before(batch_id)
        windows = self.settings.windows
        initial_watermark_ms = metadata.get("watermark_ms", EARLIEST_MS)
        clock = (
            BROKER_CLOCK if BROKER_CLOCK.column in batch_df.columns else ARCHIVE_CLOCK
        )
        df = batch_df.withColumn("row_count", F.lit(1))
        next_watermark = F.col("reached_ms")
        if "reached_ms" not in batch_df.columns:
            delay_ms = self.settings.watermark_delay_ms
            df = assign_watermarks(df, delay_ms, initial_watermark_ms, clock)
            next_watermark = saturating_add_ms("trade_timestamp", -delay_ms)

        agg_exprs = [F.sum("row_count").alias("row_count")]
        counts = sum_open_windows(
            df, windows, F.col("watermark_ms"), [], agg_exprs, state_df
        )
        counts = with_closing_arrival(
            counts, "window_end", batch_df, next_watermark, windows.pane_ms, clock
        )
        closed_df = with_window_start(counts.filter(F.isnotnull("closed_by")), windows)
        closing_delay = F.try_subtract("closed_ms", "window_end")
        self.closings.append(closed_df.withColumn("delay_ms", closing_delay), batch_id)
        watermark_ms = get_running_max(batch_df, next_watermark, initial_watermark_ms)
        self.open_windows.save(
            counts.filter(F.isnull("closed_by")), batch_id, watermark_ms=watermark_ms
        )
