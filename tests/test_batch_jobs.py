"""Batch jobs are idempotent, can run incrementally, and recover from failures."""

from datetime import UTC, date, datetime, timedelta
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.made_up import (
    MIDNIGHT_MS,
    create_table_df,
    message,
    message_of,
    ms_to_datetime,
    trade,
)
from tradeflow.functions.trade import TRADE_COLUMNS
from tradeflow.jobs.archive import TradeArchive
from tradeflow.jobs.corrections import CorrectedTotals, CorrectionLedger
from tradeflow.jobs.rankings import RankingRefresh, backfill
from tradeflow.plans import ingest
from tradeflow.settings import DAY_MS, HOUR_MS, MINUTE_MS, Settings, Windows
from tradeflow.sources.stores import MergeTable
from tradeflow.sources.tables import read_table

TOP_1_PER_MINUTE = Settings(Windows(MINUTE_MS, MINUTE_MS), top_n=1)


def crash_on_merge(after_batch=-1):
    """Simulate a mid-job crash by failing MergeTable commits for batches after ``after_batch``."""
    original_commit = MergeTable._commit

    def failing_commit(table, df, batch_id):
        if batch_id > after_batch:
            raise InterruptedError
        original_commit(table, df, batch_id)

    return mock.patch.object(MergeTable, "_commit", failing_commit)


def test_backfill_is_idempotent(spark, small_tables, tmp_path):
    def backfill_and_list_files():
        backfill(read_table(spark, small_tables, "trades"), tmp_path)
        entry_keys = (
            spark.read.parquet(str(tmp_path)).select("window_end", "position").collect()
        )
        assert len(entry_keys) == len(set(entry_keys)) > 0
        return set(tmp_path.rglob("*.parquet"))

    assert backfill_and_list_files() == backfill_and_list_files()


def test_backfill_overwrites_only_recomputed_windows(spark, tmp_path):
    def run_backfill(*trades):
        history = backfill(
            create_table_df(spark, "trades", trades), tmp_path, TOP_1_PER_MINUTE
        )
        return history.entries().select("window_end", "code")

    run_backfill(trade("A", at=0), trade("B", at=MINUTE_MS), trade("C", at=DAY_MS - 1))
    entries_df = run_backfill(trade("D", at=MINUTE_MS))
    assert_same_rows(
        entries_df, [(MINUTE_MS, "A"), (2 * MINUTE_MS, "D"), (DAY_MS, "C")]
    )
    partitions = {path.name for path in tmp_path.glob("window_date=*")}
    assert partitions == {"window_date=1970-01-01", "window_date=1970-01-02"}


def test_daily_load_recomputes_only_affected_windows_after_crash(spark, tmp_path):
    earlier_ms = MIDNIGHT_MS - HOUR_MS
    later_ms = MIDNIGHT_MS - MINUTE_MS
    unaffected_trade = trade("A", at=earlier_ms)
    trades = [
        unaffected_trade,
        {
            **unaffected_trade,
            "arrival_id": 0,
            "trade_price": 99.0,
            "received_ms": MIDNIGHT_MS,
        },
        trade("B", price=3, at=later_ms),
        trade("C", at=later_ms),
        trade("C", at=later_ms, received_ms=MIDNIGHT_MS),
    ]
    deliveries_df = create_table_df(spark, "trades", trades)
    first_day = date(2025, 3, 9)
    second_day = date(2025, 3, 10)
    RankingRefresh(spark, tmp_path, TOP_1_PER_MINUTE).load_all(
        deliveries_df, through=first_day
    )
    with crash_on_merge(), pytest.raises(InterruptedError):
        RankingRefresh(spark, tmp_path, TOP_1_PER_MINUTE).load(
            deliveries_df, second_day
        )
    for _ in range(2):
        refresh = RankingRefresh(spark, tmp_path, TOP_1_PER_MINUTE)
        refresh.load_all(deliveries_df)
        assert_same_rows(
            refresh.rankings.entries().select("code", "metric", "refreshed_on"),
            [("A", 1.0, first_day), ("C", 4.0, second_day)],
        )


def test_daily_load_reads_only_batches_with_overlapping_id_ranges(spark, tmp_path):
    def make_daily_trades(day_index, trade_ids):
        return [
            trade("A", at=day_index * DAY_MS, sequential_id=trade_id)
            for trade_id in trade_ids
        ]

    refresh = RankingRefresh(spark, tmp_path, TOP_1_PER_MINUTE)
    refresh.load_all(
        create_table_df(
            spark,
            "trades",
            make_daily_trades(0, [0, 1, 2]) + make_daily_trades(1, [3, 4]),
        )
    )
    keys_df = refresh.keys_near(
        create_table_df(spark, "trades", make_daily_trades(2, [0, 4, 5]))
    )
    assert_same_rows(keys_df, [("A", 0), ("A", 3), ("A", 4)])
    assert all("/batch=1/" in file for file in keys_df.inputFiles())


def test_archive_preserves_existing_trades_and_skips_duplicates(spark, tmp_path):
    existing_trade = trade("A", price=1, side=None, at=50)
    new_trade = trade("B", price=2, at=DAY_MS)
    messages = [
        message_of({**existing_trade, "trade_price": 9.0, "received_ms": 10}),
        message_of(new_trade),
        message_of(
            {
                **new_trade,
                "arrival_id": 0,
                "trade_price": 9.0,
                "received_ms": 2 * DAY_MS,
            }
        ),
        message("not a trade"),
    ]
    for _ in range(2):
        archive = TradeArchive(spark, tmp_path)
        archive.load_deliveries(create_table_df(spark, "trades", [existing_trade]))
        archive.load_messages(create_table_df(spark, "trade_messages", messages))
    assert_same_rows(
        archive.trades.read().select("code", "trade_price", "ask_bid", "origin"),
        [("A", 1.0, None, "archive"), ("B", 2.0, "BID", "topic")],
    )
    quarantined_df = archive.quarantine.read().select("payload", "reason")
    assert_same_rows(quarantined_df, [(b"not a trade", "not_json")])


def test_captured_topic_is_merged_into_archive(spark, tables):
    sources = {
        "archive": brute_force.read_table_rows(tables, "trades"),
        "topic": brute_force.decode_valid_trades(
            brute_force.read_table_rows(tables, "trade_messages")
        ),
    }
    expected = {}
    for origin, rows in sources.items():
        for row in sorted(
            rows, key=lambda row: (row["received_ms"], row["arrival_id"])
        ):
            values = (
                *(row[name] for name in TRADE_COLUMNS),
                row["received_ms"],
                origin,
            )
            expected.setdefault((row["code"], row["sequential_id"]), values)
    assert_same_rows(ingest.archive_ingest_job(spark, tables), expected.values())


def test_incremental_corrections_match_single_run_after_crash(
    spark, small_tables, tmp_path
):
    totals_df = read_table(spark, small_tables, "daily_totals")
    late_df = read_table(spark, small_tables, "late_topic")
    median_late_id = late_df.agg(F.percentile_approx("late_id", 0.5)).first()[0]
    with crash_on_merge(after_batch=0), pytest.raises(InterruptedError):
        CorrectedTotals(spark, tmp_path).run(
            totals_df, late_df.filter(F.col("late_id") < median_late_id)
        )
    for _ in range(2):
        corrected_totals = CorrectedTotals(spark, tmp_path)
        corrected_totals.run(totals_df, late_df)
    assert_matches_sql(
        corrected_totals.read(), ingest.DAILY_CORRECTION_SQL, small_tables
    )


def test_ledger_appends_without_rewriting_files(spark, tables, tmp_path):
    totals_df, late_df = (
        read_table(spark, tables, name) for name in ("daily_totals", "late_topic")
    )

    def run_and_list_files(end_date):
        CorrectionLedger(spark, tmp_path).run(totals_df, late_df, end_date)
        return set(tmp_path.rglob("*.parquet"))

    initial_files = run_and_list_files(date(2025, 2, 28))
    all_files = run_and_list_files(date.max)
    assert set() < initial_files < all_files == run_and_list_files(date.max)
    ledger_df = CorrectionLedger(spark, tmp_path).read()
    assert_matches_sql(ledger_df, ingest.CORRECTION_LEDGER_SQL, tables)


def test_record_arriving_after_its_run_is_applied_in_next_run(spark, tmp_path):
    late_trades = [
        trade(late_id=late_id, diverted_at=ms_to_datetime(MIDNIGHT_MS))
        for late_id in range(2)
    ]
    ledger = CorrectionLedger(spark, tmp_path / "ledger")
    totals_df = create_table_df(spark, "daily_totals", [])
    for arrived_trades in (late_trades[:1], late_trades, late_trades):
        ledger.run(totals_df, create_table_df(spark, "late_topic", arrived_trades))
    ledger_df = spark.read.parquet(str(tmp_path / "ledger")).select(
        "run_date", "trade_count"
    )
    assert_same_rows(ledger_df, [(date(2025, 3, 10), 1), (date(2025, 3, 11), 2)])
    corrected_totals = CorrectedTotals(spark, tmp_path / "totals")
    corrected_totals.run(totals_df, create_table_df(spark, "late_topic", late_trades))
    latest_run_df = (
        ledger.read().filter("run_date = '2025-03-11'").select(*totals_df.columns)
    )
    assert_same_rows(
        latest_run_df, corrected_totals.read().select(*totals_df.columns).collect()
    )


def test_ledger_does_not_write_future_runs(spark, tmp_path):
    late_trades = [trade(late_id=1, diverted_at=datetime.now(UTC) + timedelta(hours=1))]
    ledger = CorrectionLedger(spark, tmp_path)
    ledger.run(
        create_table_df(spark, "daily_totals", []),
        create_table_df(spark, "late_topic", late_trades),
    )
    assert ledger.read().isEmpty()


def test_trade_diverted_exactly_at_run_cutoff_is_deferred_to_next_day(spark, tmp_path):
    late_trades = [
        trade(
            late_id=late_id,
            diverted_at=ms_to_datetime(MIDNIGHT_MS + 4 * HOUR_MS + offset_ms),
        )
        for late_id, offset_ms in enumerate((-1, 0))
    ]
    ledger = CorrectionLedger(spark, tmp_path)
    ledger.run(
        create_table_df(spark, "daily_totals", []),
        create_table_df(spark, "late_topic", late_trades),
    )
    assert_same_rows(
        ledger.read().select("run_date", "trade_date", "added_count", "trade_count"),
        [
            (date(2025, 3, 10), date(1970, 1, 1), 1, 1),
            (date(2025, 3, 11), date(1970, 1, 1), 1, 2),
        ],
    )
