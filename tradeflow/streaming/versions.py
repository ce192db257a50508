"""Leaderboard version history (SCD Type 2) for point-in-time lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.operators.publish import (
    BLANK_DOCUMENT,
    POST_ORDER,
    build_served_documents,
)
from tradeflow.operators.running import (
    make_balanced_slicer,
    merge_max,
    with_running_aggregates,
)
from tradeflow.session import checkpointed, stage_as_parquet
from tradeflow.sources.stores import MergeTable
from tradeflow.sources.tables import WINDOW_FIELDS
from tradeflow.streaming.job import StreamJob

_TABLE = "versions"
_FIELDS = (
    f"board_id bigint, post_id bigint, valid_from bigint, valid_to bigint, {WINDOW_FIELDS}, "
    "entry_count int, is_stale boolean, document string, "
    "posted_at timestamp, highest_end bigint, ended_in bigint"
)
# Sentinel ``ended_in`` value for current versions. Expired versions store a batch ID instead.
_CURRENT_PARTITION = -1


class BoardVersionsJob(StreamJob):
    """Stores one row per post that replaced a board's document, with its validity interval.

    The table is partitioned by the batch that expired each version, so a batch rewrites only the
    current versions (one per board) and expired versions are written once.
    """

    def __init__(self, source: DataFrame, folder: str) -> None:
        super().__init__(source, folder)
        self.table = MergeTable(self.spark, self.path(_TABLE), _FIELDS, "ended_in")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        def merge_versions(current: DataFrame, posts: DataFrame) -> DataFrame:
            ended_in = F.when(F.isnull("valid_to"), _CURRENT_PARTITION).otherwise(
                batch_id
            )
            return _build_versions(current, posts).withColumn("ended_in", ended_in)

        self.table.merge(
            batch, merge_versions, batch_id, touched=[str(_CURRENT_PARTITION)]
        )

    def versions(self) -> DataFrame:
        """Return all versions, with ``is_stale`` set if the board had already served a later window."""
        return self.table.read().drop("posted_at", "highest_end", "ended_in")


def get_board_document(
    spark: SparkSession, folder: str, board_id: int, as_of_ms: int | None = None
) -> str:
    """Read a board's current document, or its document at ``as_of_ms``, from the job's ``folder``."""
    if as_of_ms is None:
        is_effective = F.col("ended_in") == _CURRENT_PARTITION
    else:
        is_effective = (F.col("valid_from") <= as_of_ms) & ~(
            F.col("valid_to") <= as_of_ms
        ).eqNullSafe(True)
    versions = spark.read.schema(_FIELDS).parquet(f"{folder}/{_TABLE}")
    row = (
        versions.filter((F.col("board_id") == board_id) & is_effective)
        .select("document")
        .first()
    )
    return BLANK_DOCUMENT if row is None else row.document


def _build_versions(current: DataFrame, posts: DataFrame) -> DataFrame:
    """Combine ``current`` versions with new ones from ``posts``, expiring each as the next starts."""
    new_versions = build_served_documents(posts).filter("is_accepted")
    new_versions = new_versions.withColumns(
        {"valid_from": F.unix_millis("posted_at"), "highest_end": F.col("window_end")}
    )
    versions = stage_as_parquet(
        current.drop("valid_to").unionByName(new_versions, allowMissingColumns=True)
    )

    order_by = ["posted_micros", "post_id"]
    version_keys = versions.select(
        "board_id",
        F.unix_micros("posted_at").alias("posted_micros"),
        *POST_ORDER,
        "highest_end",
    )
    predecessors = checkpointed(
        with_running_aggregates(
            version_keys,
            {
                "previous": (merge_max, F.struct(*order_by)),
                "earlier_end": (merge_max, version_keys.highest_end),
            },
            keys=["board_id"],
            order=order_by,
            slices=make_balanced_slicer(version_keys, ["board_id", *order_by]),
            inclusive=False,
        )
    )
    expirations = predecessors.select(
        "previous.post_id", F.unix_millis("posted_at").alias("valid_to")
    )
    is_stale = (F.col("earlier_end") > F.col("window_end")).eqNullSafe(True)
    return (
        versions.join(predecessors.select("post_id", "earlier_end"), "post_id")
        .join(expirations, "post_id", "left")
        .withColumn("is_stale", F.coalesce("is_stale", is_stale))
        .withColumn("highest_end", F.greatest("highest_end", "earlier_end"))
    )
