"""Nightly correction jobs that add late-arriving trades to the daily totals.

Published rankings are not modified. `CorrectedTotals` updates a table in place, and
`CorrectionLedger` writes adjustments to an append-only store.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.functions.clock import utc_date
from tradeflow.functions.sums import from_limbs, sum_limbs
from tradeflow.operators.dedup import find_new_trades
from tradeflow.operators.flow import (
    flow_sums,
    merge_flow,
    to_flow,
    to_totals,
    with_trade_flow,
)
from tradeflow.session import checkpointed
from tradeflow.settings import DAY_MS, HOUR_MS
from tradeflow.sources.stores import AppendTable, MergeTable
from tradeflow.sources.tables import SCHEMAS, TOTAL_FIELDS

# Deduplication keeps the first record of each trade in this order.
_RECORD_ORDER = ["late_id"]
_DAY_KEY = ["trade_date", "code"]
_DELTA_TO_TOTAL_COLUMNS = {
    "added_volume": "sum_volume",
    "added_amount": "sum_amount",
    "added_count": "trade_count",
}


def aggregate_daily_flow(trades_df: DataFrame, *keys: str) -> DataFrame:
    """Aggregate trade flow by ``keys``, UTC ``trade_date`` and market."""
    trade_date = utc_date("trade_timestamp").alias("trade_date")
    return merge_flow(with_trade_flow(trades_df), *keys, trade_date, "code")


class CorrectedTotals:
    """A stored copy of the daily totals, partitioned by month and updated with late trades.

    Each run journals the unprocessed trades, then merges all unapplied journal batches into the
    totals. Rerunning, or failing between the two steps, never double-counts a trade.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        schema = f"{SCHEMAS['daily_totals']}, late_count bigint, trade_month date"
        self.totals = MergeTable(spark, f"{base_dir}/totals", schema, "trade_month")
        self.journal = AppendTable(spark, f"{base_dir}/journal", SCHEMAS["late_topic"])

    def run(self, daily_totals_df: DataFrame, late_trades_df: DataFrame) -> None:
        """Merge new late trades. The first run seeds the table from ``daily_totals_df``."""
        seed_df = _with_month(
            daily_totals_df.withColumn("late_count", F.lit(0).cast("bigint"))
        )
        self.totals.upsert(seed_df, _DAY_KEY, batch_id=0)

        new_trades_df = find_new_trades(
            late_trades_df, self.journal.read(), _RECORD_ORDER
        )
        self.journal.append(new_trades_df, max(self.journal.next_batch_id(), 1))
        for batch_id in range(
            self.totals.next_batch_id(), self.journal.next_batch_id()
        ):
            delta_df = aggregate_daily_flow(self.journal.read_batch(batch_id))
            delta_df = _with_month(
                delta_df.withColumn("late_count", F.col("trade_count"))
            )
            self.totals.merge(delta_df, _merge_late_flow, batch_id)

    def read(self) -> DataFrame:
        return self.totals.read().drop("trade_month")


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("trade_month", F.trunc("trade_date", "month"))


def _merge_late_flow(stored: DataFrame, added: DataFrame) -> DataFrame:
    merged_df = (
        to_flow(stored)
        .unionByName(added)
        .groupBy("trade_month", *_DAY_KEY)
        .agg(*flow_sums(), F.sum("late_count").alias("late_count"))
    )
    return to_totals(merged_df)


class CorrectionLedger:
    """A ledger of adjustments and the resulting running totals, partitioned by run date.

    A trade is assigned to the first daily run (``run_hour`` UTC) strictly after ``diverted_at``.
    If its record arrives after that run was written, it goes into the next run. As in
    `CorrectedTotals`, a journal of processed trades ensures each is applied exactly once.
    """

    def __init__(self, spark: SparkSession, path: str, run_hour: int = 4) -> None:
        self.run_hour = run_hour
        schema = (
            "run_date date, trade_date date, code string, "
            f"added_volume double, added_amount double, added_count bigint, {TOTAL_FIELDS}"
        )
        self.ledger = AppendTable(spark, path, schema, "run_date")
        journal_schema = f"{SCHEMAS['late_topic']}, run_date date"
        self.journal = AppendTable(spark, f"{path}/_journal/trades", journal_schema)

    def run(
        self,
        daily_totals_df: DataFrame,
        late_trades_df: DataFrame,
        through: date | None = None,
    ) -> None:
        """Append the runs up to and including ``through``, defaulting to all runs that are due."""
        through = through or (datetime.now(UTC) - timedelta(hours=self.run_hour)).date()
        self._book_journal(daily_totals_df)
        scheduled_date = utc_date(
            F.unix_millis("diverted_at") - self.run_hour * HOUR_MS + DAY_MS
        )
        next_run_date = self.read().agg(F.date_add(F.max("run_date"), 1)).first()[0]
        new_trades_df = find_new_trades(
            late_trades_df, self.journal.read(), _RECORD_ORDER
        )
        dated_df = new_trades_df.withColumn(
            "run_date", F.greatest(scheduled_date, F.lit(next_run_date))
        )
        due_df = checkpointed(dated_df.filter(F.col("run_date") <= through))
        if not due_df.isEmpty():
            self.journal.append(due_df, self.journal.next_batch_id())
            self._book_journal(daily_totals_df)

    def read(self) -> DataFrame:
        return self.ledger.read()

    def _book_journal(self, daily_totals_df: DataFrame) -> None:
        for batch_id in range(
            self.ledger.next_batch_id(), self.journal.next_batch_id()
        ):
            delta_df = checkpointed(
                aggregate_daily_flow(self.journal.read_batch(batch_id), "run_date")
            )
            self.ledger.append(self._adjustments(daily_totals_df, delta_df), batch_id)

    def _adjustments(self, daily_totals_df: DataFrame, added: DataFrame) -> DataFrame:
        ledger_df = self.read().select(*_DAY_KEY, *_DELTA_TO_TOTAL_COLUMNS)
        baseline_df = daily_totals_df.unionByName(
            ledger_df.withColumnsRenamed(_DELTA_TO_TOTAL_COLUMNS)
        )
        # A struct join key is null-safe, so out-of-range trades with a null date still match.
        join_key = F.struct(*_DAY_KEY).alias("day")
        baseline_df = to_flow(
            baseline_df.select("*", join_key).join(
                added.select(join_key), "day", "left_semi"
            )
        )
        # Baseline rows have a null run date and sort first. Each run has one row per day and market.
        running_window = Window.partitionBy(*_DAY_KEY).orderBy("run_date")
        volume, amount = F.col("volume"), F.col("amount")
        return (
            added.unionByName(baseline_df, allowMissingColumns=True)
            .select(
                "run_date",
                *_DAY_KEY,
                from_limbs(volume).alias("added_volume"),
                from_limbs(amount).alias("added_amount"),
                F.col("trade_count").alias("added_count"),
                from_limbs(sum_limbs(volume, running_window)).alias("sum_volume"),
                from_limbs(sum_limbs(amount, running_window)).alias("sum_amount"),
                F.sum("trade_count").over(running_window).alias("trade_count"),
            )
            .filter(F.isnotnull("run_date"))
        )
