"""Downstream ranking jobs: message delivery, history, and the latest ranking or post per board."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.analytics.boards import (
    EMISSION_ORDER,
    RANKING_KEY,
    get_first_published_rankings,
)
from tradeflow.functions.clock import utc_date
from tradeflow.operators.dedup import first_per_key
from tradeflow.operators.publish import (
    MESSAGE_FIELDS,
    POST_ORDER,
    serialise_rankings,
    build_served_documents,
)
from tradeflow.operators.ranking import explode_entries, drop_empty_rankings
from tradeflow.session import checkpointed
from tradeflow.sources.sinks import MessageSink
from tradeflow.sources.stores import AppendTable, MergeTable, get_partition_values
from tradeflow.sources.tables import ENTRY_FIELDS, SCHEMAS, WINDOW_FIELDS
from tradeflow.streaming.job import StreamJob
from tradeflow.streaming.outbox import Outbox


def upsert_latest(
    table: MergeTable, df: DataFrame, key: str, order_by: list[str], batch_id: int
) -> None:
    """Upsert ``df`` into ``table``, keeping the latest row per ``key`` according to ``order_by``."""

    def merge_latest(stored: DataFrame, updates: DataFrame) -> DataFrame:
        return first_per_key(
            stored.unionByName(updates), [key], [F.desc(name) for name in order_by]
        )

    table.merge(df.select(*table.columns), merge_latest, batch_id)


class MessageJob(StreamJob):
    """Publishes each ranking in a ``ranking_log`` stream to a sink as a keyed JSON message."""

    message_schema = f"ranking_id bigint, board_id bigint, {MESSAGE_FIELDS}"

    def __init__(self, source: DataFrame, folder: str, sink: MessageSink) -> None:
        super().__init__(source, folder)
        self.sink = sink
        self.outbox = Outbox(self, sink, self.message_schema)

    def on_start(self) -> None:
        self.outbox.retry()

    def transform(self, stream: DataFrame) -> DataFrame:
        return serialise_rankings(stream.drop("emitted_at"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Materialise the batch first so that source read errors are not skipped as sink failures.
        self.outbox.send(checkpointed(batch), batch_id)


class HistoryJob(StreamJob):
    """Stores the first published ranking per board and window in the append-only `history` table."""

    def __init__(self, source: DataFrame, folder: str) -> None:
        super().__init__(source, folder)
        schema = (
            f"board_id bigint, window_date date, {WINDOW_FIELDS}, ranking_id bigint, "
            f"position int, {ENTRY_FIELDS}"
        )
        self.history = AppendTable(
            self.spark, self.path("history"), schema, "window_date"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        window_date = utc_date("window_end")
        stored = self.history.read(get_partition_values(batch, window_date)).filter(
            F.col("position") == 1
        )
        new_rankings = get_first_published_rankings(batch).join(
            stored, list(RANKING_KEY), "left_anti"
        )
        entries = explode_entries(new_rankings.withColumn("window_date", window_date))
        self.history.append(entries, batch_id)


class LatestRankingJob(StreamJob):
    """Upserts each board's latest non-empty ranking into `latest`, by window then emission order."""

    def __init__(self, source: DataFrame, folder: str) -> None:
        super().__init__(source, folder)
        self.latest = MergeTable(
            self.spark, self.path("latest"), SCHEMAS["ranking_log"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return drop_empty_rankings(stream)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        upsert_latest(
            self.latest, batch, "board_id", ["window_end", *EMISSION_ORDER], batch_id
        )

    def entries(self) -> DataFrame:
        columns = ("board_id", "ranking_id", "window_start", "window_end", "entries")
        return explode_entries(self.latest.read().select(*columns))


class BoardDocumentJob(StreamJob):
    """Maintains the JSON document each board serves: its latest valid post, regardless of window."""

    def __init__(self, source: DataFrame, folder: str) -> None:
        super().__init__(source, folder)
        schema = (
            f"board_id bigint, post_id bigint, posted_at timestamp, {WINDOW_FIELDS}, "
            "entry_count int, document string"
        )
        self.boards = MergeTable(self.spark, self.path("boards"), schema)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Null sort keys let a rejected post register its board without replacing an accepted post.
        sort_keys = {
            name: F.when(F.col("is_accepted"), F.col(name)) for name in POST_ORDER
        }
        documents = build_served_documents(batch).withColumns(sort_keys)
        upsert_latest(self.boards, documents, "board_id", list(POST_ORDER), batch_id)

    def documents(self) -> DataFrame:
        return self.boards.read().drop("posted_at")
