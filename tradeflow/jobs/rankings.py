"""Batch ranking jobs: full backfill, incremental daily refresh and ranking of partial totals."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions.clock import saturating_add_ms, utc_date
from tradeflow.functions.display import escape_line_breaks
from tradeflow.functions.trade import ARRIVAL_ORDER
from tradeflow.operators.dedup import (
    ID_SERIES_KEYS,
    deduplicate_deliveries,
    id_ranges,
    find_new_trades,
)
from tradeflow.operators.flow import (
    FLOW_FIELDS,
    WINDOW_BOUNDS,
    explode_into_windows,
    merge_partials,
    aggregate_pane_flow,
    aggregate_sliding_totals,
    aggregate_window_totals,
)
from tradeflow.operators.publish import format_log_lines
from tradeflow.operators.ranking import (
    rank_windows,
    explode_entries,
    rank_window_entries,
)
from tradeflow.session import checkpointed, ensure_parallelism, stage_as_parquet
from tradeflow.settings import DAY_MS, DEFAULT_SETTINGS, Settings
from tradeflow.sources.stores import AppendTable, MergeTable, get_partition_values
from tradeflow.sources.tables import DELIVERY_FIELDS, LISTED_FIELDS, RANKING_FIELDS

_EPOCH = date(1970, 1, 1)


class RankingTable(MergeTable):
    """Window rankings with one row per entry or per window, partitioned by window end date."""

    def __init__(
        self, spark: SparkSession, path: str, fields: str = LISTED_FIELDS
    ) -> None:
        super().__init__(spark, path, f"{fields}, window_date date", "window_date")

    def store(self, rankings_df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert rankings by window, leaving other windows unchanged."""
        dated_df = rankings_df.withColumn("window_date", utc_date("window_end"))
        batch_id = self.next_batch_id() if batch_id is None else batch_id
        self.upsert(dated_df, list(WINDOW_BOUNDS), batch_id)

    def entries(self) -> DataFrame:
        """Return one row per stored ranking entry."""
        stored_df = self.read().drop("window_date")
        return explode_entries(stored_df) if "entries" in self.columns else stored_df


def backfill(
    deliveries_df: DataFrame, path: str, settings: Settings = DEFAULT_SETTINGS
) -> RankingTable:
    """Rank all windows, including late trades, and upsert into the history table at ``path``."""
    totals_df = aggregate_sliding_totals(
        deduplicate_deliveries(deliveries_df), settings.windows
    )
    history_table = RankingTable(deliveries_df.sparkSession, path)
    history_table.store(rank_window_entries(totals_df, settings.top_n))
    return history_table


def rank_partials(
    partials_df: DataFrame, path: str, top_n: int = DEFAULT_SETTINGS.top_n
) -> RankingTable:
    """Merge workers' partial totals, and store one ranking per window in the table at ``path``."""
    ranking_table = RankingTable(partials_df.sparkSession, path, RANKING_FIELDS)
    ranking_table.store(rank_windows(merge_partials(partials_df), top_n))
    return ranking_table


def write_ranking_lines(rankings_df: DataFrame, path: str) -> DataFrame:
    """Append one text line per non-empty ranking to ``path`` and return the lines."""
    lines_df = checkpointed(format_log_lines(ensure_parallelism(rankings_df)))
    lines_df.select(escape_line_breaks(F.col("line"))).write.mode("append").text(path)
    return lines_df


class RankingRefresh:
    """Incrementally refresh a complete ranking table with one load per UTC arrival date.

    Each load reranks only the windows affected by new trades, using stored pane totals to avoid
    reaggregating old trades. Every table applies each day exactly once, so a load can safely be
    rerun or interrupted. Load complete days, oldest first.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        self.settings = settings
        self.trades = AppendTable(spark, f"{base_dir}/trades", DELIVERY_FIELDS)
        range_schema = "load_id bigint, code string, is_unnumbered boolean, low bigint, high bigint"
        self.id_ranges = AppendTable(spark, f"{base_dir}/id_ranges", range_schema)
        pane_schema = f"pane_date date, pane_end bigint, code string, {FLOW_FIELDS}"
        self.panes = AppendTable(spark, f"{base_dir}/panes", pane_schema, "pane_date")
        self.rankings = RankingTable(
            spark, f"{base_dir}/rankings", f"{LISTED_FIELDS}, refreshed_on date"
        )

    def load_all(self, deliveries_df: DataFrame, through: date = date.max) -> None:
        """Load each arrival date in ``deliveries_df``, up to and including ``through``."""
        arrival_dates = get_partition_values(deliveries_df, utc_date("received_ms"))
        for arrival_date in sorted(map(date.fromisoformat, arrival_dates)):
            if arrival_date <= through:
                self.load(deliveries_df, arrival_date)

    def load(self, deliveries_df: DataFrame, arrival_date: date) -> None:
        """Load the deliveries received on ``arrival_date`` and rerank the affected windows."""
        load_id = (arrival_date - _EPOCH) // timedelta(days=1)
        if self.rankings.has_applied(load_id):
            return
        day_start = load_id * DAY_MS
        incoming_df = deliveries_df.filter(
            F.col("received_ms").between(day_start, day_start + DAY_MS - 1)
        )
        new_trades_df = find_new_trades(
            incoming_df, self.keys_near(incoming_df), ARRIVAL_ORDER
        )
        trades_df = self.trades.append(new_trades_df, load_id)
        self.id_ranges.append(
            id_ranges(trades_df).withColumn("load_id", F.lit(load_id)), load_id
        )

        panes_df = aggregate_pane_flow(trades_df, self.settings.windows.pane_ms)
        panes_df = self.panes.append(
            panes_df.withColumn("pane_date", utc_date("pane_end")), load_id
        )

        rankings_df = rank_window_entries(
            self._totals_of_windows_holding(panes_df), self.settings.top_n
        )
        self.rankings.store(
            rankings_df.withColumn("refreshed_on", F.lit(arrival_date)), load_id
        )

    def keys_near(self, incoming_df: DataFrame) -> DataFrame:
        """Return stored keys to deduplicate against, skipping loads with no ID range overlap."""
        if not self.id_ranges.batch_ids():
            return self.trades.read_batch()
        low, high = F.col("low"), F.col("high")
        incoming_ranges_df = id_ranges(incoming_df).withColumnsRenamed(
            {"low": "first", "high": "last"}
        )
        ranges_df = self.id_ranges.read().join(incoming_ranges_df, list(ID_SERIES_KEYS))
        overlapping_df = checkpointed(
            ranges_df.filter((low <= F.col("last")) & (high >= F.col("first")))
        )
        load_rows = (
            overlapping_df.filter(low < high).select("load_id").distinct().collect()
        )
        stored_df = self.trades.read_batch(*(row.load_id for row in load_rows))
        # A single-ID range, such as a market's unnumbered trades, gives the key without a scan.
        single_id_keys_df = overlapping_df.filter(low == high).select("code", low)
        return stored_df.select("code", "sequential_id").union(single_id_keys_df)

    def _totals_of_windows_holding(self, new_panes_df: DataFrame) -> DataFrame:
        windows = self.settings.windows
        affected_df = stage_as_parquet(
            explode_into_windows(new_panes_df, windows).select("window_end").distinct()
        )
        lookbacks_ms = {*range(0, windows.size_ms, DAY_MS), windows.size_ms}
        pane_dates = F.explode(
            F.array(
                *(utc_date(saturating_add_ms("window_end", -ms)) for ms in lookbacks_ms)
            )
        )
        panes_df = self.panes.read(
            get_partition_values(
                affected_df.select(pane_dates.alias("day")), F.col("day")
            )
        )
        return aggregate_window_totals(panes_df, windows).join(
            affected_df, "window_end", "left_semi"
        )
