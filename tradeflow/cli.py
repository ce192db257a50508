"""Command-line interface. Run with ``python -m tradeflow COMMAND`` or ``spark-submit``."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import SparkSession

from tradeflow.functions.clock import epoch_ms
from tradeflow.jobs.archive import TradeArchive
from tradeflow.jobs.corrections import CorrectedTotals, CorrectionLedger
from tradeflow.jobs.rankings import RankingRefresh, backfill, rank_partials
from tradeflow.plans.catalog import discover_queries
from tradeflow.session import build_session
from tradeflow.settings import DEFAULT_SETTINGS, MINUTE_MS, SECOND_MS, Settings, Windows
from tradeflow.sources.sinks import (
    EndpointSink,
    FolderSink,
    KafkaSink,
    MessageSink,
    make_http_sender,
)
from tradeflow.sources.tables import read_table, stream_table
from tradeflow.sources.topic import (
    EARLIEST,
    LATEST,
    FileTopic,
    KafkaTopic,
    LandedTopic,
    Topic,
)
from tradeflow.streaming.admission import DedupJob, MessageAdmission
from tradeflow.streaming.job import StreamJob, run_jobs
from tradeflow.streaming.lateness import LateTradesJob, RevisionJob, WindowClosingJob
from tradeflow.streaming.monitoring import FeedHealthJob, HeavyMarketsJob, LandingJob
from tradeflow.streaming.publishing import (
    BoardDocumentJob,
    HistoryJob,
    LatestRankingJob,
    MessageJob,
)
from tradeflow.streaming.punctual import LiveScoresJob, WallClockRankingJob
from tradeflow.streaming.ranking import LeaderboardJob, RankingJob
from tradeflow.streaming.signals import TradeBurstJob, VolumeSpikeJob
from tradeflow.streaming.versions import BoardVersionsJob, get_board_document
from tradeflow.streaming.windows import PaneRollupJob, WindowTotalsJob

# Jobs that consume the admitted stream and take no options beyond the settings.
_LIVE_JOBS = {
    "totals": WindowTotalsJob,
    "pane-totals": PaneRollupJob,
    "late-trades": LateTradesJob,
    "revisions": RevisionJob,
    "closings": WindowClosingJob,
    "wall-clock": WallClockRankingJob,
    "scores": LiveScoresJob,
    "spikes": VolumeSpikeJob,
    "bursts": TradeBurstJob,
}
# Jobs that stream from an input table, as (job class, table name).
_TABLE_JOBS = {
    "dedup": (DedupJob, "trades"),
    "heavy-markets": (HeavyMarketsJob, "trades"),
    "messages": (MessageJob, "ranking_log"),
    "history": (HistoryJob, "ranking_log"),
    "latest": (LatestRankingJob, "ranking_log"),
    "documents": (BoardDocumentJob, "ranking_posts"),
    "versions": (BoardVersionsJob, "ranking_posts"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if (
        any(getattr(args, name, None) for name in ("topic", "publish_topic"))
        and not args.brokers
    ):
        parser.error("a Kafka topic needs --brokers")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    args.run(spark or build_session(), args)


def _run_live(spark: SparkSession, args: Namespace) -> None:
    """Ingest the trade topic and run live jobs on the admitted stream."""
    settings = _build_live_settings(args)
    topic = _build_topic(args)
    wait_for = args.wait_for_partitions
    partitions = () if wait_for is None else wait_for or topic.partitions(spark)
    admission = MessageAdmission(
        spark, topic, f"{args.output}/admission", settings, partitions
    )

    def build_job(name: str) -> StreamJob:
        admitted_df = admission.admitted.stream()
        job_dir = f"{args.output}/{name}"
        if name == "ranking":
            return RankingJob(admitted_df, job_dir, settings, args.rewindow, args.echo)
        if name == "leaderboard":
            sink = _sink(args, job_dir)
            return LeaderboardJob(
                admitted_df, job_dir, settings, args.rewindow, args.echo, sink
            )
        if name == "health":
            return FeedHealthJob(admission, job_dir)
        return _LIVE_JOBS[name](admitted_df, job_dir, settings)

    run_jobs([admission, *map(build_job, args.jobs)], args.interval)


def _run_land(spark: SparkSession, args: Namespace) -> None:
    """Copy the raw trade topic into a table partitioned by date."""
    run_jobs(
        [LandingJob(_build_topic(args).stream(spark, args.output), args.output)],
        args.interval,
    )


def _run_follow(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on one of the input tables."""
    job_class, table_name = _TABLE_JOBS[args.job]
    options = {
        DedupJob: {"settings": _build_live_settings(args)},
        MessageJob: {"sink": _sink(args, args.output)},
    }
    source_df = stream_table(spark, args.tables, table_name)
    run_jobs(
        [job_class(source_df, args.output, **options.get(job_class, {}))], args.interval
    )


def _run_board(spark: SparkSession, args: Namespace) -> None:
    """Print a leaderboard's current document, or its version as of a given time."""
    print(get_board_document(spark, args.versions, args.board_id, args.at))


def _run_backfill(spark: SparkSession, args: Namespace) -> None:
    """Rank every window of the trade archive and write the results to a history table."""
    backfill(
        read_table(spark, args.tables, "trades"),
        args.output,
        _build_ranking_settings(args),
    )


def _run_refresh(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load the completed days missing from a ranking table."""
    through = args.through or datetime.now(UTC).date() - timedelta(days=1)
    refresh = RankingRefresh(spark, args.output, _build_ranking_settings(args))
    refresh.load_all(read_table(spark, args.tables, "trades"), through)


def _run_rank_partials(spark: SparkSession, args: Namespace) -> None:
    """Merge and rank workers' partial totals."""
    rank_partials(
        read_table(spark, args.tables, "flow_partials"), args.output, args.top_n
    )


def _run_ingest(spark: SparkSession, args: Namespace) -> None:
    """Load captured messages into the trade archive."""
    archive = TradeArchive(spark, args.output)
    if not archive.trades.batch_ids():
        archive.load_deliveries(read_table(spark, args.tables, "trades"))
    archive.load_messages(read_table(spark, args.tables, "trade_messages"))


def _run_correct(spark: SparkSession, args: Namespace) -> None:
    """Merge late trades into a stored copy of the daily totals."""
    inputs = (
        read_table(spark, args.tables, name) for name in ("daily_totals", "late_topic")
    )
    CorrectedTotals(spark, args.output).run(*inputs)


def _run_ledger(spark: SparkSession, args: Namespace) -> None:
    """Append all due correction runs to a ledger."""
    inputs = (
        read_table(spark, args.tables, name) for name in ("daily_totals", "late_topic")
    )
    ledger = CorrectionLedger(spark, args.output)
    last_due_date = (datetime.now(UTC) - timedelta(hours=ledger.run_hour)).date()
    ledger.run(*inputs, through=args.through or last_due_date)


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query, and show its result or write it as Parquet."""
    result_df = discover_queries()[args.name](spark, args.tables, **dict(args.set))
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


def _build_ranking_settings(args: Namespace) -> Settings:
    windows = Windows(args.window_minutes * MINUTE_MS, args.slide_minutes * MINUTE_MS)
    return Settings(windows, args.top_n)


def _build_live_settings(args: Namespace) -> Settings:
    return replace(
        _build_ranking_settings(args),
        watermark_delay_ms=args.watermark_seconds * SECOND_MS,
        repeat_memory_ms=args.memory_minutes * MINUTE_MS,
        grace_ms=args.grace_seconds * SECOND_MS,
    )


def _parse_timestamp_ms(text: str) -> int:
    return int(text) if text.removeprefix("-").isdigit() else epoch_ms(text)


def _build_topic(args: Namespace) -> Topic:
    if args.topic_files:
        return FileTopic(
            args.topic_files, args.start_offset, files_per_batch=args.files_per_batch
        )
    if args.replay:
        return LandedTopic(args.replay)
    return KafkaTopic(
        args.brokers, args.topic, args.group, args.start_offset, dict(args.kafka)
    )


def _sink(args: Namespace, job_dir: str) -> MessageSink:
    if args.publish_url:
        return EndpointSink(make_http_sender(args.publish_url))
    if args.publish_topic:
        return KafkaSink(args.brokers, args.publish_topic, dict(args.kafka))
    return FolderSink(f"{job_dir}/messages")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tradeflow", description="Rank markets by trade flow.")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *option_groups: Callable
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    streaming = (_add_output_option, _add_stream_options)
    batch = (_add_tables_option, _add_output_option)
    live = add_command(
        "live",
        _run_live,
        *streaming,
        _add_topic_options,
        _add_sink_options,
        _add_live_options,
    )
    job_names = ["ranking", "leaderboard", "health", *_LIVE_JOBS]
    live.add_argument("--jobs", nargs="+", choices=job_names, default=["ranking"])
    live.add_argument(
        "--rewindow", action="store_true", help="rank through a second window"
    )
    live.add_argument(
        "--wait-for-partitions",
        nargs="*",
        type=int,
        metavar="N",
        help="close windows by the slowest of these, or of all that the files hold",
    )
    live.add_argument(
        "--echo", action="store_true", help="also print each ranking's log line"
    )
    add_command("land", _run_land, *streaming, _add_topic_options).set_defaults(
        start_offset=EARLIEST
    )
    follow = add_command(
        "follow",
        _run_follow,
        *batch,
        _add_stream_options,
        _add_sink_options,
        _add_live_options,
    )
    follow.add_argument("job", choices=_TABLE_JOBS)
    board = add_command("board", _run_board)
    board.add_argument("board_id", type=int)
    board.add_argument(
        "--versions", required=True, help='the folder of a "follow versions" job'
    )
    board.add_argument(
        "--at",
        type=_parse_timestamp_ms,
        help="an ISO time, by default UTC, or epoch ms",
    )

    add_command("backfill", _run_backfill, *batch, _add_ranking_options)
    add_command(
        "refresh", _run_refresh, *batch, _add_ranking_options, _add_through_option
    )
    add_command("rank-partials", _run_rank_partials, *batch, _add_top_n_option)
    add_command("ingest", _run_ingest, *batch)
    add_command("correct", _run_correct, *batch)
    add_command("ledger", _run_ledger, *batch, _add_through_option)

    query = add_command("query", _run_query, _add_tables_option)
    query.formatter_class = RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}\n    {func.__doc__}" for name, func in discover_queries().items()
    )
    query.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="one of those below"
    )
    _add_key_value_option(query, "--set", "a parameter of the query")
    query.add_argument("--output", help="a new folder for the result")
    return parser


def _add_tables_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--tables", required=True, help="the folder with the input tables"
    )


def _add_output_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", required=True, help="the job's folder; reuse it to resume"
    )


def _add_through_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--through", type=date.fromisoformat, help="the last date to process"
    )


def _add_stream_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--interval", help='such as "10 seconds"; without it, catch up and stop'
    )
    parser.add_argument("--brokers", help="Kafka bootstrap servers")
    _add_key_value_option(parser, "--kafka", "a further option of the Kafka connector")


def _add_topic_options(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--topic", help="the Kafka topic of trade messages")
    source_group.add_argument(
        "--topic-files", help="Parquet files that stand in for the topic"
    )
    source_group.add_argument("--replay", help="a table written by the land command")
    parser.add_argument(
        "--files-per-batch", type=int, help="for topic files in arrival order"
    )
    parser.add_argument(
        "--group", default="tradeflow", help="the Kafka consumer group prefix"
    )
    parser.add_argument(
        "--start-offset", default=LATEST, help="only earliest reads the backlog"
    )


def _add_sink_options(parser: ArgumentParser) -> None:
    sink_group = parser.add_mutually_exclusive_group()
    sink_group.add_argument(
        "--publish-url", help="post ranking messages here instead of to a folder"
    )
    sink_group.add_argument(
        "--publish-topic", help="send ranking messages to this Kafka topic instead"
    )


def _add_top_n_option(parser: ArgumentParser) -> None:
    _add_int_option(parser, "--top-n", DEFAULT_SETTINGS.top_n)


def _add_ranking_options(parser: ArgumentParser) -> None:
    _add_top_n_option(parser)
    _add_int_option(
        parser, "--window-minutes", DEFAULT_SETTINGS.windows.size_ms // MINUTE_MS
    )
    _add_int_option(
        parser, "--slide-minutes", DEFAULT_SETTINGS.windows.slide_ms // MINUTE_MS
    )


def _add_live_options(parser: ArgumentParser) -> None:
    _add_ranking_options(parser)
    _add_int_option(
        parser, "--watermark-seconds", DEFAULT_SETTINGS.watermark_delay_ms // SECOND_MS
    )
    _add_int_option(
        parser, "--memory-minutes", DEFAULT_SETTINGS.repeat_memory_ms // MINUTE_MS
    )
    _add_int_option(parser, "--grace-seconds", DEFAULT_SETTINGS.grace_ms // SECOND_MS)


def _add_int_option(parser: ArgumentParser, flag: str, default: int) -> None:
    parser.add_argument(
        flag, type=int, default=default, metavar="N", help="default: %(default)s"
    )


def _add_key_value_option(parser: ArgumentParser, flag: str, help_text: str) -> None:
    def parse_key_value(text: str) -> tuple[str, str]:
        key, value = text.split("=", 1)
        return key, value

    parser.add_argument(
        flag,
        type=parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help=help_text,
    )
