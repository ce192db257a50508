"""Tests for log lines, messages and display rows. Synthetic post bodies include malformed ones."""

import json
import random
import struct
import threading
import time
from datetime import timedelta
from decimal import Decimal
from unittest import mock

from tests import brute_force
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.made_up import (
    append_table_file,
    create_table_df,
    ms_to_datetime,
    make_post,
    make_ranking,
    create_df_from_tuples,
)
from tests.restarts import delete_last_commit, split_into_thirds
from tradeflow.cli import main
from tradeflow.functions.display import format_fixed_point, format_shortest_double
from tradeflow.operators.publish import (
    BLANK_DOCUMENT,
    format_log_lines,
    serialise_rankings,
    build_display_rows,
)
from tradeflow.operators.ranking import rank_windows
from tradeflow.plans import boards
from tradeflow.sources.sinks import EndpointSink, FolderSink, make_http_sender
from tradeflow.sources.tables import TOTAL_FIELDS, WINDOW_FIELDS, stream_table
from tradeflow.streaming.publishing import (
    BoardDocumentJob,
    HistoryJob,
    LatestRankingJob,
    MessageJob,
)
from tradeflow.streaming.versions import BoardVersionsJob

AMOUNTS = "2.5 3.5 0.125 2.675 0.005 -0.4 -0.0 -0 7 1e23 1234567890123456.8 12345678901234567890123"
EDGE_CASE_BODIES = [
    '{"windowStart":1,"windowEnd":2,"entries":[%s]}'
    % ",".join(
        f'{{"rank":3,"volume":{x},"amount":{x},"metric":{x}}}' for x in AMOUNTS.split()
    ),
    '{"windowStart":"1","windowEnd":2.0,"entries":[null,7,[],{"rank":1.0,"code":5,"volume":"1"}]}',
    '{"entries":[{"rank":true,"code":"\\"amount\\":-0.0","metric":false},{"rank":0},{"rank":-1}]}',
    '{"entries":[{"rank":9}],"entries":[{"rank":1,"rank":2,"code":""}]}',
    '\n {"entries":{"rank":1},"notice":"kept"} ',
    *('{"entries":"[1]"}', "[]", "null", '"{}"', "{}"),
    *(
        None,
        "",
        '{"entries":[{"rank":1}]',
        '{"entries":[{"rank":1}]} x',
        "1] x",
        "1,2",
        "{'a':1}",
    ),
]


def spelled(value):
    """Format a double in the log's notation, using Python's shortest round-trip digits."""
    if value == 0 or 1e-3 <= abs(value) < 1e7:
        return repr(value)
    mantissa, exponent = f"{Decimal(repr(value)).normalize():E}".split("E")
    return f"{mantissa if '.' in mantissa else mantissa + '.0'}E{int(exponent)}"


def get_typed_field(obj, key, *types):
    value = obj.get(key) if isinstance(obj, dict) else None
    return value if type(value) in types else None


def parse_valid_posts(posts):
    """Yield ``(post, document)`` for each post with a valid JSON body, in arrival order."""
    for row in sorted(posts, key=lambda row: (row["posted_at"], row["post_id"])):
        try:
            document = json.loads(row["body"] or "")
        except ValueError:
            continue
        yield row, document if isinstance(document, dict) else {}


def get_document_summary(document):
    bounds = (
        get_typed_field(document, key, int) or 0 for key in ("windowStart", "windowEnd")
    )
    return *bounds, len(get_typed_field(document, "entries", list) or [])


def expected_display_rows(posts):
    latest_posts = {row["board_id"]: row for row, _ in parse_valid_posts(posts)}
    for row, document in parse_valid_posts(posts):
        for position, entry in enumerate(
            get_typed_field(document, "entries", list) or [], 1
        ):
            rank = get_typed_field(entry, "rank", int)
            formatted_values = [
                (
                    None
                    if get_typed_field(entry, key, int, float) is None
                    else format(entry[key], format_spec)
                )
                for key, format_spec in (
                    ("volume", ".2f"),
                    ("amount", ".0f"),
                    ("metric", ".2f"),
                )
            ]
            base_fields = (
                row["post_id"],
                position,
                row["board_id"],
                *get_document_summary(document),
            )
            medal = {1: "gold", 2: "silver", 3: "bronze"}.get(rank)
            is_current = latest_posts[row["board_id"]] is row
            yield *base_fields, rank, get_typed_field(
                entry, "code", str
            ), *formatted_values, medal, is_current


def assert_serves_latest_posts(documents_df, posts):
    expected = {
        row["board_id"]: (None, 0, 0, 0, json.loads(BLANK_DOCUMENT)) for row in posts
    }
    for row, document in parse_valid_posts(posts):
        expected[row["board_id"]] = (
            row["post_id"],
            *get_document_summary(document),
            document,
        )
    rows = documents_df.collect()
    assert len(rows) == len(expected)
    assert {
        row.board_id: (*row[1:-1], json.loads(row.document)) for row in rows
    } == expected


def test_log_line_format(spark):
    schema = f"{WINDOW_FIELDS}, code string, {TOTAL_FIELDS}"
    totals = [(1000, 2000, "A-B", 100.0, 5e6, 10), (1000, 2000, "%s", 0.001, -0.16, 1)]
    assert format_log_lines(
        rank_windows(create_df_from_tuples(spark, schema, totals))
    ).first().line == (
        "RankingResult{windowStart=1000, windowEnd=2000, entries=["
        "RankingEntry{rank=1, code=A-B, volume=100.0, amount=5000000.0, metric=5.0E8, "
        "count=10, windowEnd=2000}, "
        "RankingEntry{rank=2, code=%s, volume=0.001, amount=-0.16, metric=-1.6E-4, "
        "count=1, windowEnd=2000}]}"
    )


def test_formats_doubles_with_shortest_representation(spark):
    rng = random.Random(6)
    values = [
        0.0,
        -0.0,
        1e7,
        9999999.0,
        1e-3,
        9.99e-4,
        2e23,
        2.0**-44,
        2.82879384806159e17,
    ]
    values += [
        struct.unpack("d", struct.pack("Q", rng.getrandbits(62)))[0] for _ in range(500)
    ]
    values_df = create_df_from_tuples(
        spark, "value double", [(value,) for value in values]
    )
    for value, text in values_df.select(
        "value", format_shortest_double(values_df.value)
    ).collect():
        assert text == spelled(value)


def test_log_lines_and_messages_match_ranking_log(spark, tables):
    rankings_by_id = {
        row["ranking_id"]: row
        for row in brute_force.read_table_rows(tables, "ranking_log")
    }
    published_ids = sorted(key for key, row in rankings_by_id.items() if row["entries"])
    lines = boards.ranking_lines(spark, tables).collect()
    assert sorted(row.ranking_id for row in lines) == published_ids
    for row in lines:
        for entry in rankings_by_id[row.ranking_id]["entries"]:
            formatted_values = map(
                spelled, (entry["sum_volume"], entry["sum_amount"], entry["metric"])
            )
            expected_text = "={}, volume={}, amount={}, metric={},".format(
                entry["code"], *formatted_values
            )
            assert expected_text in row.line

    field_map = {
        "rank": "rank",
        "code": "code",
        "volume": "sum_volume",
        "amount": "sum_amount",
    }
    field_map["metric"] = "metric"
    messages = boards.ranking_messages(spark, tables).collect()
    assert sorted(row.ranking_id for row in messages) == published_ids
    for row in messages:
        source = rankings_by_id[row.ranking_id]
        assert row.message_key == str(source["window_end"])
        assert row.entry_count == len(source["entries"])
        assert json.loads(row.message_value) == {
            "windowStart": source["window_start"],
            "windowEnd": source["window_end"],
            "entries": [
                {key: entry[field_map[key]] for key in field_map}
                for entry in source["entries"]
            ],
        }


def test_display_rows_handle_edge_case_posts(spark):
    posts = [
        make_post(index % 4, body, at=index // 8)
        for index, body in enumerate(EDGE_CASE_BODIES)
    ]
    posts += [make_post(9, EDGE_CASE_BODIES[0]), make_post(9, "refused", at=1)]
    display_df = build_display_rows(create_table_df(spark, "ranking_posts", posts))
    assert_same_rows(display_df, expected_display_rows(posts))


def test_fixed_point_format_is_exact_without_python_udfs(spark, capsys):
    rng = random.Random(8)
    values = [number / 8 for number in range(-40, 40)] + [
        number / 1000 for number in range(3000)
    ]
    values += [
        rng.uniform(-1, 1) * 10.0**power for power in range(-5, 25) for _ in range(50)
    ]
    values += [
        -0.0,
        0.995,
        1e23,
        2.0**63,
        -1e100,
        5e-324,
        1.7976931348623157e308,
        -float("inf"),
    ]
    values_df = create_df_from_tuples(
        spark, "value double", [(value,) for value in values]
    )
    formatted_df = values_df.select(
        *(format_fixed_point(values_df.value, decimals) for decimals in (0, 2))
    )
    formatted_df.explain()
    assert "Python" not in capsys.readouterr().out
    assert_same_rows(
        formatted_df.toDF("whole", "cents"), [(f"{x:.0f}", f"{x:.2f}") for x in values]
    )


def expected_versions(posts):
    versions = []
    for row, document in parse_valid_posts(posts):
        prior_versions = [
            version for version in versions if version[0] == row["board_id"]
        ]
        valid_from_ms = (row["posted_at"] - ms_to_datetime(0)) // timedelta(
            milliseconds=1
        )
        for version in prior_versions[-1:]:
            version[3] = valid_from_ms
        start, end, count = get_document_summary(document)
        is_stale = any(version[5] > end for version in prior_versions)
        key = [row["board_id"], row["post_id"]]
        versions.append(
            [
                *key,
                valid_from_ms,
                None,
                start,
                end,
                count,
                is_stale,
                json.dumps(document),
            ]
        )
    return versions


def assert_versions_match(versions_df, posts):
    actual = [
        (*row[:-1], json.dumps(json.loads(row.document)))
        for row in versions_df.collect()
    ]
    assert_same_rows(actual, expected_versions(posts))


def test_board_versions_match_received_posts(spark, tables):
    posts = brute_force.read_table_rows(tables, "ranking_posts")
    assert_versions_match(boards.board_versions(spark, tables), posts)


def test_versions_survive_restarts_and_support_point_in_time_lookup(
    spark, tmp_path, capsys
):
    post_times_and_window_ends = [(10, 5), (20, 9), (20, 3), (30, 4), (40, 9)]
    posts = [
        make_post(7, json.dumps({"windowEnd": end}), posted_ms)
        for posted_ms, end in post_times_and_window_ends
    ]
    posts += [
        make_post(index % 2, body, at=2 * index)
        for index, body in enumerate(EDGE_CASE_BODIES)
    ]
    for batch in split_into_thirds(
        sorted(posts, key=lambda row: (row["posted_at"], row["post_id"]))
    ):
        append_table_file(tmp_path, "ranking_posts", batch)
        posts_stream = stream_table(spark, str(tmp_path), "ranking_posts")
        job = BoardVersionsJob(posts_stream, tmp_path / "job").catch_up()
        delete_last_commit(job)
    assert_versions_match(job.versions(), posts)
    assert spark.read.parquet(job.table.folder.path).count() == len(
        expected_versions(posts)
    )

    def run_board_cli(*options):
        main(["board", "7", "--versions", job.folder, *options], spark)
        return json.loads(capsys.readouterr().out)

    assert run_board_cli("--at", "9") == json.loads(BLANK_DOCUMENT)
    assert [
        run_board_cli("--at", as_of)["windowEnd"] for as_of in ("10", "19", "20", "39")
    ] == [5, 5, 3, 4]
    assert run_board_cli() == run_board_cli("--at", "2025-01-01") == {"windowEnd": 9}


def test_display_rows_and_documents_match_received_posts(spark, tables):
    posts = brute_force.read_table_rows(tables, "ranking_posts")
    assert_same_rows(
        boards.leaderboard_rows(spark, tables), expected_display_rows(posts)
    )
    assert_serves_latest_posts(boards.ranking_json(spark, tables), posts)


def test_board_documents_survive_batching_and_restarts(spark, tmp_path):
    posts = [
        make_post(board_id, EDGE_CASE_BODIES[0])
        for board_id in range(len(EDGE_CASE_BODIES))
    ]
    for first_board_id, posted_ms in ((0, 1), (100, 2)):
        posts += [
            make_post(board_id, body, posted_ms)
            for board_id, body in enumerate(EDGE_CASE_BODIES, first_board_id)
        ]
    for batch in split_into_thirds(posts):
        append_table_file(tmp_path, "ranking_posts", batch)
        posts_stream = stream_table(spark, str(tmp_path), "ranking_posts")
        job = BoardDocumentJob(posts_stream, tmp_path / "job")
        delete_last_commit(job.catch_up())
    assert_serves_latest_posts(job.documents(), posts)


def test_ranking_log_jobs_survive_batching_and_restarts(spark, tmp_path):
    batches = [
        [
            make_ranking(1, 1439, [(1, "A")]),
            make_ranking(1, 1440, []),
            make_ranking(2, 5, None),
        ],
        [
            make_ranking(1, 1440, [(1, "B"), (1, "B")], emitted=10**9),
            make_ranking(1, 1439, [(1, "C"), (2, "D")], emitted=10**9),
        ],
        [
            make_ranking(1, 1440, [(1, "E")], emitted=10**10),
            make_ranking(1, 7, [(1, "F")], emitted=10**10),
            make_ranking(1, 1441, [], emitted=10**10),
        ],
    ]
    sink = FolderSink(str(tmp_path / "topic"))
    for batch in batches:
        append_table_file(tmp_path, "ranking_log", batch)
        log_stream = stream_table(spark, str(tmp_path), "ranking_log")
        history_job = HistoryJob(log_stream, tmp_path / "history")
        latest_job = LatestRankingJob(log_stream, tmp_path / "latest")
        for job in (
            history_job,
            latest_job,
            MessageJob(log_stream, tmp_path / "messages", sink),
        ):
            delete_last_commit(job.catch_up())
    assert_matches_sql(
        history_job.history.read(), boards.RANKING_HISTORY_SQL, str(tmp_path)
    )
    assert_matches_sql(latest_job.entries(), boards.LATEST_RANKING_SQL, str(tmp_path))
    assert_same_rows(
        spark.read.parquet(sink.path).select("ranking_id"),
        [(row["ranking_id"],) for batch in batches for row in batch if row["entries"]],
    )


def test_send_interrupted_by_stop_is_retried_on_restart(spark, tmp_path):
    send_started = threading.Event()

    class HangingSink:
        def send(self, messages, batch_id):
            send_started.set()
            while not job.is_stopping:
                time.sleep(0.05)
            raise InterruptedError

    append_table_file(tmp_path, "ranking_log", [make_ranking(1, 5, [(1, "A")])])
    log_stream = stream_table(spark, str(tmp_path), "ranking_log")
    job = MessageJob(log_stream, tmp_path / "job", HangingSink())
    query = job.start()
    assert send_started.wait(120)
    query.stop()

    sink = FolderSink(str(tmp_path / "topic"))
    MessageJob(log_stream, tmp_path / "job", sink).catch_up()
    assert spark.read.parquet(sink.path).count() == 1


def test_endpoint_sink_sends_in_window_order_and_skips_failed_sends(spark, tmp_path):
    output_path = tmp_path / "inbox"

    def sender(key, value):
        if key == "120000":
            raise ConnectionError("refused")
        with output_path.open("a") as file:
            print(json.loads(value)["windowEnd"], file=file)

    log_df = create_table_df(
        spark,
        "ranking_log",
        [make_ranking(1, minute, [(1, "A")]) for minute in (3, 2, 1)],
    )
    EndpointSink(sender).send(serialise_rankings(log_df).coalesce(1), 0)
    assert output_path.read_text().split() == ["60000", "180000"]


def test_http_sender_posts_message_as_json():
    with mock.patch("urllib.request.urlopen") as urlopen:
        make_http_sender("http://board.invalid/api/ranking")("60000", '{"code":"é"}')
    request = urlopen.call_args.args[0]
    assert (request.method, request.full_url) == (
        "POST",
        "http://board.invalid/api/ranking",
    )
    assert request.get_header("Content-type") == "application/json"
    assert json.loads(request.data) == {"code": "é"}
