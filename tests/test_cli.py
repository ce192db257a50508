import pytest

from tests import brute_force
from tests.comparing import assert_same_rows
from tradeflow.cli import main
from tradeflow.jobs.rankings import RankingTable
from tradeflow.operators.ranking import explode_entries
from tradeflow.settings import MINUTE_MS, Settings, Windows
from tradeflow.sources.tables import table_path


def test_live_command_applies_all_settings(spark, small_tables, tmp_path, capsys):
    topic_args = [
        "--topic-files",
        table_path(small_tables, "trade_messages"),
        "--start-offset=earliest",
    ]
    options = (
        "--window-minutes=4 --slide-minutes=2 --top-n=2 --watermark-seconds=30 --echo"
    )
    main(
        [
            "live",
            *topic_args,
            f"--output={tmp_path}",
            "--memory-minutes=1",
            *options.split(),
        ],
        spark,
    )

    settings = Settings(Windows(4 * MINUTE_MS, 2 * MINUTE_MS), 2, 30_000, MINUTE_MS)
    trades = brute_force.decode_valid_trades(
        brute_force.read_table_rows(small_tables, "trade_messages")
    )
    rankings_df = spark.read.parquet(str(tmp_path / "ranking" / "rankings")).drop(
        "batch"
    )
    assert_same_rows(
        explode_entries(rankings_df), brute_force.compute_live_entries(trades, settings)
    )
    log_rows = spark.read.text(str(tmp_path / "ranking" / "log")).collect()
    assert capsys.readouterr().out.splitlines() == sorted(row.value for row in log_rows)


def test_backfill_command_applies_settings(spark, small_tables, tmp_path):
    path_args = [f"--tables={small_tables}", f"--output={tmp_path}"]
    main(
        [
            "backfill",
            *path_args,
            "--window-minutes=30",
            "--slide-minutes=10",
            "--top-n=3",
        ],
        spark,
    )
    rows = RankingTable(spark, tmp_path).entries().collect()
    assert {row.window_end - row.window_start for row in rows} == {30 * MINUTE_MS}
    assert {row.rank for row in rows} == {1, 2, 3}


@pytest.mark.parametrize(
    "command",
    [
        "refresh --through=2025-03-09",
        "rank-partials --top-n=3",
        "ingest",
        "correct",
        "ledger",
        "follow messages",
        "follow latest",
        "query history_lookup --set=code=QVN-JXU --set=start=2025-01-01",
    ],
)
def test_commands_write_to_output_directory(spark, small_tables, tmp_path, command):
    main(
        [*command.split(), f"--tables={small_tables}", f"--output={tmp_path / 'out'}"],
        spark,
    )
    assert list(tmp_path.rglob("*.parquet"))


def test_kafka_topic_requires_brokers(capsys):
    with pytest.raises(SystemExit):
        main(["land", "--topic=trades", "--output=unused"])
    assert "--brokers" in capsys.readouterr().err
