"""Sink failures lose at most the messages that the sink rejects."""

from dataclasses import dataclass, field

from tests.made_up import append_table_file, make_ranking
from tests.restarts import delete_last_commit
from tradeflow.sources.sinks import FolderSink
from tradeflow.sources.tables import stream_table
from tradeflow.streaming.publishing import MessageJob


@dataclass(frozen=True)
class SelectiveFailureSink(FolderSink):
    """Sink that fails any send containing a message for one of the ``refused`` minutes."""

    refused: set[int] = field(default_factory=set)

    def send(self, messages_df, batch_id):
        if self.refused & set(collect_message_minutes(messages_df)):
            raise ConnectionError("refused")
        super().send(messages_df, batch_id)


def collect_message_minutes(messages_df) -> list[int]:
    return sorted(
        int(key) // 60_000 for (key,) in messages_df.select("message_key").collect()
    )


def publish(spark, base_dir, minutes, refused=()) -> tuple[MessageJob, list[int]]:
    """Log rankings for ``minutes``, restart the job, and return it with all minutes sent so far."""
    if minutes:
        append_table_file(
            base_dir,
            "ranking_log",
            [make_ranking(1, minute, [(1, "A")]) for minute in minutes],
        )
    sink = SelectiveFailureSink(str(base_dir / "topic"), set(refused))
    job = MessageJob(
        stream_table(spark, str(base_dir), "ranking_log"), base_dir / "job", sink
    )
    return job.catch_up(), collect_message_minutes(sink.read(spark, job.message_schema))


def test_skips_rejected_message_and_delivers_the_rest(spark, tmp_path, caplog):
    expected_minutes = [minute for minute in range(38) if minute != 7]
    assert publish(spark, tmp_path, range(38), refused=[7])[1] == expected_minutes
    assert publish(spark, tmp_path, [38], refused=[7])[1] == [*expected_minutes, 38]
    assert f"skipped message {7 * 60_000}" in caplog.text


def test_outage_backlog_is_delivered_exactly_once_on_restart(spark, tmp_path):
    assert publish(spark, tmp_path, range(6), refused=range(9))[1] == []
    job, sent_minutes = publish(spark, tmp_path, [6, 7], refused=range(9))
    assert sent_minutes == []
    delete_last_commit(job)
    assert publish(spark, tmp_path, [])[1] == list(range(8))
