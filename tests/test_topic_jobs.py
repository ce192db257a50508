"""Test the jobs that consume raw messages against the brute-force reference implementation."""

import json
import re
import time
from bisect import bisect_left
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest

from tests import brute_force
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.made_up import (
    append_table_file,
    generate_edge_case_feed,
    message,
    message_of,
    ms_to_datetime,
    trade,
    create_df_from_tuples,
)
from tests.restarts import delete_last_commit, split_into_thirds
from tradeflow.functions.clock import epoch_ms
from tradeflow.plans import feed, ingest, live
from tradeflow.settings import MINUTE_MS, Settings, Windows
from tradeflow.sources.topic import FileTopic, KafkaTopic, LandedTopic, kafka_messages
from tradeflow.streaming.admission import MessageAdmission
from tradeflow.streaming.job import run_jobs
from tradeflow.streaming.monitoring import FeedHealthJob, LandingJob
from tradeflow.streaming.ranking import LeaderboardJob, RankingJob

NON_DEFAULT_SETTINGS = Settings(
    Windows(5 * MINUTE_MS, 2 * MINUTE_MS),
    top_n=3,
    watermark_delay_ms=0,
    repeat_memory_ms=MINUTE_MS,
)


class FailingSink:
    def send(self, messages, batch_id):
        raise ConnectionError("the sink is down")


def expected_board(entries):
    latest_window_end = max(entry[1] for entry in entries)
    latest_entries = [entry for entry in entries if entry[1] == latest_window_end]
    medals = {1: "gold", 2: "silver", 3: "bronze"}
    return [
        (*entry, medals.get(entry[3]), len(latest_entries)) for entry in latest_entries
    ]


def expected_health(messages, settings):
    decoded = list(map(brute_force.decode, messages))
    trades = brute_force.admit([row for row in decoded if "code" in row], settings)
    by_minute = defaultdict(Counter)
    for row in trades + [row for row in decoded if "reason" in row]:
        if "reason" in row:
            status = "rejected"
        elif row["is_repeat"]:
            status = "repeat"
        else:
            pane_end = (row["trade_timestamp"] // MINUTE_MS + 1) * MINUTE_MS
            status = "late" if pane_end <= row["watermark_ms"] else "on_time"
        counts = {"all": 1, "bytes": len(row["payload"] or b""), status: 1}
        by_minute[row["received_ms"] // MINUTE_MS * MINUTE_MS].update(counts)
    metrics = ("all", "bytes", "rejected", "repeat", "late", "on_time")
    return [
        (minute, *(counts[name] for name in metrics))
        for minute, counts in by_minute.items()
    ]


@pytest.fixture(scope="module")
def captured(tables):
    return brute_force.read_table_rows(tables, "trade_messages")


def test_live_ranking_matches_reference(spark, tables, captured):
    expected = brute_force.compute_live_entries(
        brute_force.decode_valid_trades(captured)
    )
    assert_same_rows(live.stream_ranking_job(spark, tables), expected)
    assert_same_rows(
        live.stream_leaderboard_job(spark, tables), expected_board(expected)
    )


def test_text_log_contains_every_published_entry(spark, small_tables):
    trades = brute_force.decode_valid_trades(
        brute_force.read_table_rows(small_tables, "trade_messages")
    )
    entry_pattern = re.compile(
        r"rank=(\d+), code=(.*?), volume=.*?, count=(\d+), windowEnd=(\d+)"
    )
    lines = live.ranking_sink(spark, small_tables).collect()
    assert_same_rows(
        [match for row in lines for match in entry_pattern.findall(row.line)],
        [
            [str(row[index]) for index in (3, 4, 8, 1)]
            for row in brute_force.compute_live_entries(trades)
        ],
    )


def test_rewindowed_ranking_matches_reference(spark, tables, captured):
    expected = brute_force.compute_live_entries(
        brute_force.decode_valid_trades(captured), rewindow=True
    )
    assert_same_rows(live.rewindowed_ranking(spark, tables), expected)


def test_ranking_with_per_partition_watermarks_matches_reference(
    spark, tables, captured
):
    trades = brute_force.decode_valid_trades(captured)
    partitions = {row["topic_partition"] for row in captured}
    admitted = brute_force.admit(trades, wait_for=partitions)
    watermarks = [row["reached_ms"] for row in admitted]
    expected = [
        (*entry, admitted[bisect_left(watermarks, entry[1])]["message_id"])
        for entry in brute_force.compute_live_entries(trades, wait_for=partitions)
    ]
    assert expected
    assert_same_rows(live.stream_partition_ranking(spark, tables), expected)


def test_lagging_partition_delays_rankings_without_data_loss_across_restarts(
    spark, tmp_path
):
    batches = [
        [(0, "FAST", 10_000), (0, "FAST", 900_000)],
        [(1, "SLOW", 20_000), (1, "SLOW", 64_999)],
        [(1, "SLOW", 65_000), (0, "LATE", 30_000)],
    ]
    for arrival_ms, batch in enumerate(batches):
        messages = [
            {
                **message_of(trade(code, at=ts, received_ms=arrival_ms)),
                "topic_partition": partition,
            }
            for partition, code, ts in batch
        ]
        topic = FileTopic(
            append_table_file(tmp_path, "trade_messages", messages), "earliest"
        )
        admission = MessageAdmission(
            spark, topic, tmp_path / "admission", wait_for=[0, 1]
        )
        delete_last_commit(admission.catch_up())
    ranking = RankingJob(admission.admitted.stream(), tmp_path / "ranking").catch_up()
    entries = ranking.entries().select("window_end", "code")
    assert_same_rows(entries, [(60_000, "FAST"), (60_000, "SLOW")])


def test_starting_from_latest_offset_skips_backlog(spark, tables, captured):
    start = ms_to_datetime(epoch_ms("2025-03-17"))
    trades = brute_force.decode_valid_trades(
        row for row in captured if row["broker_time"] >= start
    )
    entries = live.stream_ranking_from_latest(spark, tables)
    assert_same_rows(entries, brute_force.compute_live_entries(trades))


def test_feed_health_matches_reference(spark, tables, captured):
    assert_same_rows(
        feed.stream_feed_health(spark, tables), expected_health(captured, Settings())
    )


@pytest.fixture(scope="module")
def messages():
    rows = [message_of(record) for record in generate_edge_case_feed(900)]
    # Truncate some payloads to simulate malformed messages.
    for row in rows:
        if row["message_id"] % 40 == 0:
            row["payload"] = row["payload"][:20]
    return rows


@pytest.fixture(scope="module")
def restarted(spark, tmp_path_factory, messages):
    """Run the jobs over three batches, with a simulated crash and a clean stop in between."""
    base_dir = tmp_path_factory.mktemp("topic")
    for batch_index, batch in enumerate(split_into_thirds(messages)):
        topic = FileTopic(
            append_table_file(base_dir, "trade_messages", batch), "earliest"
        )
        admission = MessageAdmission(
            spark, topic, base_dir / "admission", NON_DEFAULT_SETTINGS
        ).catch_up()
        admitted = admission.admitted.stream()
        jobs = {
            "board": LeaderboardJob(admitted, base_dir / "board", NON_DEFAULT_SETTINGS),
            "cut_off": LeaderboardJob(
                admitted, base_dir / "cut_off", NON_DEFAULT_SETTINGS, sink=FailingSink()
            ),
            "pooled": RankingJob(
                admitted, base_dir / "pooled", NON_DEFAULT_SETTINGS, rewindow=True
            ),
            "health": FeedHealthJob(admission, base_dir / "health"),
            "landing": LandingJob(
                topic.stream(spark, base_dir / "landing"), base_dir / "landing"
            ),
        }
        for query in [job.start() for job in jobs.values()]:
            query.awaitTermination()
        if batch_index == 0:
            for job in (admission, *jobs.values()):
                delete_last_commit(job)
    return {**jobs, "admission": admission, "tables": str(base_dir)}


@pytest.mark.parametrize(("name", "rewindow"), [("board", False), ("pooled", True)])
def test_batching_and_restarts_do_not_change_ranking(
    restarted, messages, name, rewindow
):
    expected = brute_force.compute_live_entries(
        brute_force.decode_valid_trades(messages), NON_DEFAULT_SETTINGS, rewindow
    )
    assert_same_rows(restarted[name].entries(), expected)


def test_each_ranking_is_logged_and_published_once(spark, restarted):
    job = restarted["board"]
    sizes = Counter(row.window_end for row in job.entries().collect()).items()
    lines = [row.value for row in spark.read.text(job.path("log")).collect()]
    logged = [
        (int(re.search(r"windowEnd=(\d+)", line)[1]), line.count("{rank="))
        for line in lines
    ]
    assert_same_rows(logged, sizes)
    sent = [
        json.loads(row.message_value)
        for row in spark.read.parquet(job.sink.path).collect()
    ]
    assert_same_rows(
        [(value["windowEnd"], len(value["entries"])) for value in sent], sizes
    )


@pytest.mark.parametrize("name", ["board", "cut_off"])
def test_leaderboard_has_latest_ranking_even_if_publishing_fails(
    restarted, messages, name
):
    entries = brute_force.compute_live_entries(
        brute_force.decode_valid_trades(messages), NON_DEFAULT_SETTINGS
    )
    assert_same_rows(restarted[name].leaderboard(), expected_board(entries))


def test_every_message_is_counted_landed_or_quarantined_once(restarted, messages):
    assert_same_rows(
        restarted["health"].minutes(), expected_health(messages, NON_DEFAULT_SETTINGS)
    )
    assert_matches_sql(
        restarted["landing"].read(), ingest.TRADE_SOURCE_SQL, restarted["tables"]
    )
    assert_same_rows(
        restarted["admission"].quarantine.read().select("message_id", "reason"),
        [
            (row["message_id"], "not_json")
            for row in messages
            if row["message_id"] % 40 == 0
        ],
    )


def test_replaying_landed_topic_reproduces_admitted_records(spark, restarted, tmp_path):
    topic = LandedTopic(restarted["landing"].path("output"))
    replayed = (
        MessageAdmission(spark, topic, tmp_path, NON_DEFAULT_SETTINGS)
        .catch_up()
        .admitted.read()
    )
    assert_same_rows(replayed, collect_rows(restarted["admission"].admitted.read()))


def test_restart_resumes_from_saved_offset_instead_of_latest(spark, tmp_path):
    def run_landing_job():
        stream = FileTopic(path, "timestamp").stream(spark, tmp_path / "job")
        job = LandingJob(stream, tmp_path / "job").catch_up()
        return sorted(row.broker_ms for row in job.read().collect())

    path = append_table_file(tmp_path, "trade_messages", [message("backlog", at=1_000)])
    assert run_landing_job() == []
    append_table_file(tmp_path, "trade_messages", [message("while stopped", at=2_000)])
    assert run_landing_job() == [2_000]


def test_concurrent_jobs_publish_as_messages_arrive(spark, tmp_path):
    path = append_table_file(
        tmp_path, "trade_messages", [message_of(trade("A", at=610_000))]
    )
    admission = MessageAdmission(
        spark, FileTopic(path, "earliest"), tmp_path / "admission"
    )
    ranking = RankingJob(admission.admitted.stream(), tmp_path / "ranking")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(run_jobs, [admission, ranking], "200 milliseconds")
        append_table_file(
            tmp_path, "trade_messages", [message_of(trade("B", at=665_000))]
        )
        deadline = time.monotonic() + 180
        while not (
            ranking.log.batch_ids() or future.done() or time.monotonic() > deadline
        ):
            time.sleep(0.2)
        admission.query.processAllAvailable()
        admission.query.stop()
        future.result()
    assert not spark.streams.active
    assert_same_rows(ranking.entries().select("window_end", "code"), [(660_000, "A")])


@pytest.mark.parametrize(
    ("setting", "offsets"),
    [("earliest", "earliest"), ("latest", "latest"), ("other", "latest")],
)
def test_kafka_settings_map_to_reader_options(setting, offsets):
    assert KafkaTopic("broker.invalid:9092", "trades", "ranker", setting).options() == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "trades",
        "groupIdPrefix": "ranker",
        "startingOffsets": offsets,
    }


def test_kafka_records_get_distinct_message_ids(spark):
    schema = "partition int, offset bigint, timestamp timestamp, value binary"
    records = [
        (partition, offset, ms_to_datetime(5), b"x")
        for partition in (0, 1)
        for offset in (0, 1)
    ]
    rows = kafka_messages(create_df_from_tuples(spark, schema, records)).collect()
    assert len({row.message_id for row in rows}) == 4
    assert list(rows[0].asDict()) == list(message(None))


def test_deduplication_uses_broker_order_within_one_millisecond(spark, tmp_path):
    def make_duplicate(micros):
        row = message_of(trade(sequential_id=1))
        return {
            **row,
            "broker_time": ms_to_datetime(0) + timedelta(microseconds=micros),
        }

    dedup_ttl_micros = 10 * MINUTE_MS * 1000
    for batch in ([700, 500], [dedup_ttl_micros + 499], [dedup_ttl_micros + 500]):
        topic = FileTopic(
            append_table_file(tmp_path, "trade_messages", map(make_duplicate, batch)),
            "earliest",
        )
        admitted = (
            MessageAdmission(spark, topic, tmp_path / "job").catch_up().admitted.read()
        )
    deduplicated = admitted.filter("NOT is_repeat").select("received_micros")
    assert_same_rows(deduplicated, [(500,), (dedup_ttl_micros + 500,)])


def test_ranking_and_health_jobs_handle_extreme_event_times(spark, tmp_path):
    event_times = [0, 610_000, -(2**63), 2**63 - 1, 620_000]
    trades = [
        trade(at=ts, received_ms=arrival_ms)
        for arrival_ms, ts in enumerate(event_times)
    ]
    messages = list(map(message_of, trades))
    topic = FileTopic(
        append_table_file(tmp_path, "trade_messages", messages), "earliest"
    )
    admission = MessageAdmission(spark, topic, tmp_path / "admission").catch_up()
    ranking = RankingJob(admission.admitted.stream(), tmp_path / "ranking").catch_up()
    assert_same_rows(ranking.entries(), brute_force.compute_live_entries(trades))
    health = FeedHealthJob(admission, tmp_path / "health").catch_up()
    assert_same_rows(health.minutes(), expected_health(messages, Settings()))
