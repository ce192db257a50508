"""Jobs on the admitted stream give the same results regardless of micro-batching and restarts."""

import math
from collections import defaultdict

import pytest

from tests import brute_force
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.made_up import (
    append_table_file,
    generate_edge_case_feed,
    create_table_df,
    ms_to_datetime,
    trade,
)
from tests.restarts import delete_last_commit, split_into_thirds
from tradeflow.analytics.sizing import compute_window_state_sizes
from tradeflow.plans import live
from tradeflow.plans.feed import window_state_sizing
from tradeflow.settings import HOUR_MS, MINUTE_MS, Settings, Windows
from tradeflow.sources.tables import stream_table
from tradeflow.streaming.admission import DedupJob, TradeAdmission
from tradeflow.streaming.lateness import LateTradesJob, RevisionJob, WindowClosingJob
from tradeflow.streaming.punctual import LiveScoresJob, WallClockRankingJob
from tradeflow.streaming.ranking import RankingJob
from tradeflow.streaming.signals import TradeBurstJob, VolumeSpikeJob
from tradeflow.streaming.windows import PaneRollupJob, WindowTotalsJob

HOURLY_SETTINGS = Settings(Windows(HOUR_MS, 5 * MINUTE_MS))

# Job class -> (function that reads its output, reference SQL for the expected result)
JOB_RESULT_CHECKS = {
    DedupJob: (lambda job: job.passed.read(), live.DEDUP_TRADES_SQL),
    WindowTotalsJob: (WindowTotalsJob.read, live.STREAM_LATE_DROP_SQL),
    PaneRollupJob: (PaneRollupJob.read, live.PANE_ROLLUP_SQL),
    RankingJob: (
        lambda job: job.entries().drop("position"),
        live.HOUR_WINDOW_RANKING_SQL,
    ),
    LateTradesJob: (lambda job: job.late.read(), live.LATE_TRADES_SQL),
    RevisionJob: (lambda job: job.revisions.read(), live.LATENESS_REVISIONS_SQL),
    WindowClosingJob: (lambda job: job.closings.read(), live.STREAM_WATERMARK_SQL),
    WallClockRankingJob: (WallClockRankingJob.entries, live.WALL_CLOCK_RANKING_SQL),
    LiveScoresJob: (lambda job: job.scores.read(), live.LIVE_SCORES_SQL),
    VolumeSpikeJob: (VolumeSpikeJob.read, live.STREAM_VOLUME_SPIKES_SQL),
    TradeBurstJob: (TradeBurstJob.read, live.STREAM_TRADE_BURSTS_SQL),
}


def run_all_jobs(spark, base_dir):
    """Recreate each job on its directory to simulate a restart, then process all available input."""
    deliveries_stream = stream_table(spark, str(base_dir), "trades")
    admission = TradeAdmission(deliveries_stream, base_dir / "admission").catch_up()
    jobs = {
        job_type: job_type(
            deliveries_stream if job_type is DedupJob else admission.admitted.stream(),
            base_dir / job_type.__name__,
            HOURLY_SETTINGS if job_type is RankingJob else Settings(),
        )
        for job_type in JOB_RESULT_CHECKS
    }
    for query in [job.start() for job in jobs.values()]:
        query.awaitTermination()
    return {**jobs, TradeAdmission: admission}


@pytest.fixture(scope="module")
def restarted(spark, tmp_path_factory):
    """Return the jobs after processing three feed chunks, separated by a clean stop and a crash."""
    base_dir = tmp_path_factory.mktemp("live")
    for index, chunk in enumerate(split_into_thirds(generate_edge_case_feed())):
        append_table_file(base_dir, "trades", chunk)
        jobs = run_all_jobs(spark, base_dir)
        if index == 1:
            for job in jobs.values():
                delete_last_commit(job)
    return jobs


@pytest.mark.parametrize("job_type", JOB_RESULT_CHECKS)
def test_results_are_independent_of_batching_and_restarts(
    restarted, awkward_tables, job_type
):
    read_output, expected_sql = JOB_RESULT_CHECKS[job_type]
    assert_matches_sql(read_output(restarted[job_type]), expected_sql, awkward_tables)


def test_each_deduplicated_trade_is_either_on_time_or_late(restarted):
    late_trades_job = restarted[LateTradesJob]
    routed_df = (
        late_trades_job.on_time.read()
        .select("arrival_id")
        .union(late_trades_job.late.read().select("arrival_id"))
    )
    assert_same_rows(
        routed_df, collect_rows(restarted[DedupJob].passed.read().select("arrival_id"))
    )


def test_expired_keys_and_closed_windows_are_evicted_from_state(restarted):
    feed = brute_force.admit(generate_edge_case_feed())
    deduplicated_rows = [row for row in feed if not row["is_repeat"]]
    last_received_ms = feed[-1]["received_ms"]
    watermark = max(row["trade_timestamp"] for row in feed) - 5_000

    unexpired_keys = [
        (row["code"], row["sequential_id"], row["received_ms"])
        for row in deduplicated_rows
        if row["received_ms"] > last_received_ms - 10 * MINUTE_MS
    ]
    for job_type in (DedupJob, TradeAdmission):
        assert_same_rows(restarted[job_type].live_keys.read(), unexpired_keys)

    for job_type, rows, eviction_cutoff in [
        (WindowTotalsJob, deduplicated_rows, watermark),
        (WallClockRankingJob, deduplicated_rows, last_received_ms),
        (WindowClosingJob, feed, watermark),
        (RevisionJob, deduplicated_rows, watermark - 2 * MINUTE_MS),
    ]:
        event_times = (row["trade_timestamp"] for row in rows)
        window_ends = {
            end
            for ms in event_times
            for end in brute_force.get_window_ends(ms, Windows())
        }
        state_rows = restarted[job_type].open_windows.read().collect()
        assert {row.window_end for row in state_rows} == {
            end for end in window_ends if end > eviction_cutoff
        }


def test_only_open_window_state_is_retained_after_large_backlog(
    spark, awkward_tables, tmp_path
):
    deliveries_stream = stream_table(spark, awkward_tables, "trades")
    admitted_stream = (
        TradeAdmission(deliveries_stream, tmp_path / "admission")
        .catch_up()
        .admitted.stream()
    )
    watermark = max(row["trade_timestamp"] for row in generate_edge_case_feed()) - 5_000
    for job_type, lookback_minutes in [(RankingJob, 0), (PaneRollupJob, 4)]:
        job = job_type(admitted_stream, tmp_path / job_type.__name__).catch_up()
        min_window_end = min(
            row.window_end for row in job.open_windows.read().collect()
        )
        assert min_window_end > watermark - lookback_minutes * MINUTE_MS
        assert not any(progress.stateOperators for progress in job.query.recentProgress)


def test_corrected_live_totals_count_every_trade_once(spark, tables):
    first_arrivals = {}
    daily_volumes = defaultdict(list)
    for row in brute_force.admit(brute_force.read_table_rows(tables, "trades")):
        first_arrivals.setdefault((row["code"], row["sequential_id"]), row)
    for row in first_arrivals.values():
        daily_volumes[
            ms_to_datetime(row["trade_timestamp"]).date(), row["code"]
        ].append(row["trade_volume"])
    totals_df = live.corrected_live_totals(spark, tables)
    assert_same_rows(
        totals_df.select("trade_date", "code", "sum_volume", "trade_count"),
        [
            (*key, math.fsum(volumes), len(volumes))
            for key, volumes in daily_volumes.items()
        ],
    )


def test_state_sizes_match_row_by_row_simulation(spark, awkward_tables):
    expected = []
    for size, slide in [(1, 1), (5, 1), (60, 5)]:
        windows = Windows(size * MINUTE_MS, slide * MINUTE_MS)
        updates = []
        state_keys, peak = set(), (0, None)
        for row in brute_force.admit(
            brute_force.read_table_rows(awkward_tables, "trades")
        ):
            window_ends = brute_force.get_window_ends(row["trade_timestamp"], windows)
            updated_keys = [
                (end, row["code"]) for end in window_ends if end > row["watermark_ms"]
            ]
            updated_keys = [] if row["is_repeat"] else updated_keys
            updates += updated_keys
            state_keys = {
                key
                for key in state_keys.union(updated_keys)
                if key[0] > row["reached_ms"]
            }
            peak = (
                (len(state_keys), row["arrival_id"])
                if len(state_keys) > peak[0]
                else peak
            )
        expected.append(
            (size, slide, len(updates), len(set(updates)), *peak, len(state_keys))
        )
    assert_same_rows(window_state_sizing(spark, awkward_tables), expected)


def test_empty_feed_requires_no_state(spark):
    sizes_df = compute_window_state_sizes(
        create_table_df(spark, "trades", []), [(5, 1)]
    )
    assert_same_rows(sizes_df, [(5, 1, 0, 0, 0, None, 0)])


def test_duplicate_is_excluded_from_totals_but_advances_watermark(spark, tmp_path):
    original = trade(at=610_000, sequential_id=1)
    duplicate = trade(at=665_000, sequential_id=1)
    append_table_file(tmp_path, "trades", [original, duplicate])
    admission = TradeAdmission(
        stream_table(spark, str(tmp_path), "trades"), tmp_path / "admission"
    )
    admitted_table = admission.catch_up().admitted
    totals_df = (
        WindowTotalsJob(admitted_table.stream(), tmp_path / "totals").catch_up().read()
    )
    assert_same_rows(totals_df, [(360_000, 660_000, "A", 1.0, 1.0, 1)])


def test_pane_rollup_requires_window_size_to_be_multiple_of_slide(
    spark, small_tables, tmp_path
):
    settings = Settings(Windows(5 * MINUTE_MS, 2 * MINUTE_MS))
    with pytest.raises(ValueError, match="multiple of the slide"):
        PaneRollupJob(stream_table(spark, small_tables, "trades"), tmp_path, settings)


def test_restart_rejects_changed_window_settings(restarted):
    job = restarted[WindowTotalsJob]
    with pytest.raises(ValueError, match="use a new folder"):
        WindowTotalsJob(job.source, job.folder, HOURLY_SETTINGS).start()
