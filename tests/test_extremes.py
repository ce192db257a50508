"""Whatever decoding accepts gets through every job. The wild values are made up for the tests."""

import math
from datetime import date

import pytest

from tests import brute_force
from tests.comparing import assert_same_rows
from tests.made_up import append_table_file, create_table_df, message_of, trade
from tradeflow.functions.clock import EARLIEST_MS, LATEST_MS
from tradeflow.jobs.archive import TradeArchive
from tradeflow.jobs.rankings import RankingRefresh, backfill
from tradeflow.settings import Settings, Windows
from tradeflow.sources.topic import FileTopic
from tradeflow.streaming.admission import MessageAdmission
from tradeflow.streaming.lateness import LateTradesJob, RevisionJob, WindowClosingJob
from tradeflow.streaming.punctual import LiveScoresJob, WallClockRankingJob
from tradeflow.streaming.ranking import LeaderboardJob, RankingJob
from tradeflow.streaming.signals import TradeBurstJob, VolumeSpikeJob
from tradeflow.streaming.windows import PaneRollupJob, WindowTotalsJob

TIMESTAMP_NS = 1_742_169_600_000_000_000
EXTREME_TIMESTAMPS = [
    ("EARLIEST", EARLIEST_MS),
    *[("BEFORE 1970", -200_000)] * 3,
    ("LINE\nBREAK", 610_000),
    *[("NANO", TIMESTAMP_NS)] * 3,
    ("NEARLY LAST", LATEST_MS - 130_000),
    ("LAST", LATEST_MS),
    ("LATE", EARLIEST_MS),
    ("LATE", 620_000),
]
TRADES = [
    trade(code, at=ms, received_ms=index)
    for index, (code, ms) in enumerate(EXTREME_TIMESTAMPS)
]
DOWNSTREAM_JOBS = (
    *(LeaderboardJob, WindowTotalsJob, PaneRollupJob, LateTradesJob, RevisionJob),
    *(
        WindowClosingJob,
        WallClockRankingJob,
        LiveScoresJob,
        VolumeSpikeJob,
        TradeBurstJob,
    ),
)


def expected_entries(settings=Settings(), rewindow=False):
    """Return the expected ranking entries, with window starts clamped to ``EARLIEST_MS``."""
    entries = brute_force.compute_live_entries(TRADES, settings, rewindow)
    return [(max(window_start, EARLIEST_MS), *rest) for window_start, *rest in entries]


@pytest.fixture(scope="module")
def jobs(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("extremes")
    topic = FileTopic(
        append_table_file(base_dir, "trade_messages", map(message_of, TRADES)),
        "earliest",
    )
    admitted_stream = (
        MessageAdmission(spark, topic, base_dir / "admission")
        .catch_up()
        .admitted.stream()
    )
    jobs = {
        job_type: job_type(admitted_stream, base_dir / job_type.__name__)
        for job_type in DOWNSTREAM_JOBS
    }
    jobs[RankingJob] = RankingJob(admitted_stream, base_dir / "pooled", rewindow=True)
    for query in [job.start() for job in jobs.values()]:
        query.awaitTermination()
    return jobs


def test_rankings_match_reference_and_log_one_line_each(jobs):
    assert_same_rows(jobs[LeaderboardJob].entries(), expected_entries())
    assert_same_rows(jobs[RankingJob].entries(), expected_entries(rewindow=True))
    assert jobs[LeaderboardJob].log.read().count() == len(
        {row[1] for row in expected_entries()}
    )


def test_emits_totals_for_every_closed_window(jobs):
    expected_totals = [(*row[:2], *row[4:7], row[8]) for row in expected_entries()]
    assert sum(row[2] == "BEFORE 1970" for row in expected_totals) == 5
    assert_same_rows(jobs[WindowTotalsJob].read(), expected_totals)
    assert_same_rows(jobs[PaneRollupJob].read(), expected_totals)
    assert_same_rows(
        jobs[RevisionJob].revisions.read().drop("revision", "late_arrival_id"),
        expected_totals,
    )
    closings_df = (
        jobs[WindowClosingJob].closings.read().select("window_end", "row_count")
    )
    assert_same_rows(closings_df, [(row[1], row[-1]) for row in expected_totals])


def test_emits_scores_and_bursts_for_extreme_timestamps(jobs):
    expected_panes = expected_entries(Settings(Windows().tumbling))
    scores_df = jobs[LiveScoresJob].scores.read().select("code", "pane_end")
    assert_same_rows(scores_df, [(row[4], row[1]) for row in expected_panes])
    bursts_df = jobs[TradeBurstJob].read().select("burst_start", "trade_count")
    assert_same_rows(bursts_df, [(-200_000, 3), (TIMESTAMP_NS, 3)])


def test_each_trade_is_on_time_or_late(jobs):
    late_trades_job = jobs[LateTradesJob]
    assert_same_rows(
        late_trades_job.late.read().select("code", "missed_windows"), [("LATE", 5)] * 2
    )
    assert late_trades_job.on_time.read().count() == len(TRADES) - 2


def test_archive_stores_out_of_range_timestamps_with_null_date(spark, tmp_path):
    archive = TradeArchive(spark, tmp_path)
    for _ in range(2):
        archive.load_messages(
            create_table_df(spark, "trade_messages", map(message_of, TRADES))
        )
    expected_dates = {
        -200_000: date(1969, 12, 31),
        610_000: date(1970, 1, 1),
        620_000: date(1970, 1, 1),
    }
    archived_df = archive.trades.read().select("trade_timestamp", "trade_date")
    assert_same_rows(
        archived_df, [(ms, expected_dates.get(ms)) for _, ms in EXTREME_TIMESTAMPS]
    )


def test_batch_rankings_include_every_window_ending_in_range(spark, tmp_path):
    deliveries_df = create_table_df(spark, "trades", TRADES)
    refresh = RankingRefresh(spark, tmp_path / "refresh")
    refresh.load_all(deliveries_df)
    ends_by_trade = {
        (code, ms): brute_force.get_window_ends(ms, Windows())
        for code, ms in EXTREME_TIMESTAMPS
    }
    expected = [
        (end, code)
        for (code, _), ends in ends_by_trade.items()
        for end in ends
        if end <= LATEST_MS
    ]
    for table in (backfill(deliveries_df, tmp_path / "history"), refresh.rankings):
        assert_same_rows(table.entries().select("window_end", "code"), expected)


def test_nan_price_ties_all_entries_in_rewindowed_ranking(spark, tmp_path):
    trades = [
        trade("A", 1, at=0),
        trade("B", 2, at=0),
        trade("N", at=60_000),
        trade(at=10**6),
    ]
    trades[2]["trade_price"] = "NaN"
    topic = FileTopic(
        append_table_file(tmp_path, "trade_messages", map(message_of, trades)),
        "earliest",
    )
    admitted_stream = (
        MessageAdmission(spark, topic, tmp_path / "admission")
        .catch_up()
        .admitted.stream()
    )
    job = RankingJob(
        admitted_stream, tmp_path / "pooled", Settings(top_n=1), rewindow=True
    ).catch_up()
    entries = sorted(job.entries().filter("window_end = 120000").collect())
    assert [(row.rank, row.code) for row in entries] == [(1, code) for code in "NBBAA"]
    assert math.isnan(entries[0].metric)
