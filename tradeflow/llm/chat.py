"""Build training transcripts from the event logs of a chat service.

The log records changes to each message rather than its final text. It is partitioned by
conversation, each message's events are sorted by sequence number and reduced to its final state,
and the messages are rendered with a template. Long conversations are split into parts with a fixed
number of turns, so a conversation does not have to fit in one task. Formatting needs no Python
UDFs, and text is shuffled only once unless many messages share a turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tradeflow.llm.batches import rebatch_by_text_size
from tradeflow.llm.texts import sanitise_text
from tradeflow.operators.running import SLICE, with_running_aggregates, total
from tradeflow.session import get_shuffle_partitions, stage_as_parquet

# Event kinds and their effect on a message.
MESSAGE = "message"  # Creates the message with the event's text.
DELTA = "delta"  # Appends the event's text.
EDIT = "edit"  # Replaces the entire message text.
REGENERATE = (
    "regenerate"  # Discards the current response and restarts with the event's text.
)
DELETE = "delete"  # Deletes the message until a later non-delta event restores it.

_DIGEST_FIELDS = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_DIGESTS_PER_BATCH = 4096


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``opening``, role, ``separator``, text, ``closing`` and a newline.

    Roles and text are escaped by doubling backslashes and inserting a backslash after the ``<`` of
    any embedded marker. This prevents text from injecting a turn, and `unescape` reverses it exactly.
    """

    opening: str = "<turn>"
    separator: str = "<text>"
    closing: str = "</turn>"

    def __post_init__(self) -> None:
        if not all(re.fullmatch(r"<[^<>\\]+>", marker) for marker in astuple(self)):
            raise ValueError(
                "a marker is <...> with no other angle bracket and no backslash"
            )

    def escape(self, text: Column) -> Column:
        text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
        for marker in dict.fromkeys(astuple(self)):
            text = F.replace(text, F.lit(marker), F.lit(f"<\\{marker[1:]}"))
        return text

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def parse(self, transcript: str) -> Iterator[tuple[str, str]]:
        """Yield the unescaped role and text of each rendered turn."""
        for turn in transcript.split(f"{self.closing}\n")[:-1]:
            role, _, text = turn.removeprefix(self.opening).partition(self.separator)
            yield self.unescape(role), self.unescape(text)


def format_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 256,
) -> DataFrame:
    """Reduce an event log to its final messages and render them as transcripts.

    Args:
        events: The event log. ``conv_id``, ``turn`` and ``message_id`` form the message key, and
            the last two order messages within a conversation, nulls last. ``seq`` orders a
            message's events, each of which has a ``kind`` and an optional ``role`` and ``text``.
            Other columns are ignored.
        loss_roles: The roles whose text is included in the loss mask.

    Returns ``conv_id``, ``part``, ``n_turns``, ``text`` and ``loss_spans``, the half-open code
    point ranges of ``text`` in the loss mask. Concatenating a conversation's parts in ascending
    order gives its transcript. Each part has at most ``turns_per_part`` messages. Parts are split
    by turn number, or by message count if tied or null turns would exceed that limit.

    Duplicate events are dropped. Ties in ``seq`` are broken by event content, and a null ``seq``
    sorts first. Events with a null or unknown kind are skipped. Null text is treated as empty. A
    message takes the last non-null role of its events, defaulting to an empty string. Null ids are
    treated as regular key values. A conversation with no remaining messages produces no rows.
    """
    part = F.coalesce(F.floor(F.col("turn") / turns_per_part), F.lit(2**63 - 1))
    role = F.col("role").cast("string").alias("role")
    event = F.struct("seq", "kind", role, sanitise_text("text").alias("text"))
    valid_events = events.where(
        F.col("kind").isin(MESSAGE, DELTA, EDIT, REGENERATE, DELETE)
    ).select("conv_id", part.alias("part"), "turn", "message_id", event.alias("event"))
    oversized_ids = stage_as_parquet(
        valid_events.groupBy("conv_id", "part")
        .agg(F.count_distinct(F.struct("turn", "message_id")).alias("messages"))
        .where(F.col("messages") > turns_per_part)
        .select(F.col("conv_id").alias("crowded_id"))
        .distinct()
    )
    is_oversized = F.col("conv_id").eqNullSafe(F.col("crowded_id"))
    regular_events = valid_events.join(
        oversized_ids, is_oversized, "left_anti"
    ).repartition("conv_id", "part")
    parts = _render_messages(
        _resolve_final_messages(regular_events), template, loss_roles
    )
    if oversized_ids.isEmpty():
        return parts
    messages = _resolve_final_messages(
        valid_events.join(oversized_ids, is_oversized, "left_semi")
    )
    return parts.union(
        _render_messages(
            _assign_parts_by_count(messages, turns_per_part), template, loss_roles
        )
    )


def compute_transcript_digests(
    parts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and checksums of `format_chats` output to audit it against the log's source.

    Returns per ``conv_id``: ``n_turns``, ``turns_sha256`` (over each turn's role and text, both
    newline-terminated), ``loss_chars`` and ``loss_sha256`` (over the unescaped text in the loss
    mask) and ``formatted_chars``. A conversation with only part 0 is not repartitioned. Partial
    SHA-256 hashes cannot be merged, so the parts of any other conversation are shuffled to a single
    task, which streams them and holds only a few in memory at a time.
    """

    def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row for chunk in rebatch_by_text_size(batches) for row in chunk.to_pylist()
        )
        conversations = groupby(rows, lambda row: row["conv_id"])
        digests = (
            {"conv_id": key, **_compute_digest(group, template)}
            for key, group in conversations
        )
        while batch_rows := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, _DIGEST_FIELDS)

    df = parts.select(F.col("conv_id").cast("long"), "part", "text", "loss_spans")
    split_ids = stage_as_parquet(
        df.where("part != 0").select(F.col("conv_id").alias("split_id")).distinct()
    )
    is_split = F.col("conv_id").eqNullSafe(F.col("split_id"))
    shuffled_parts = (
        df.join(split_ids, is_split, "left_semi")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    ordered_parts = df.join(split_ids, is_split, "left_anti").union(shuffled_parts)
    return ordered_parts.mapInArrow(digest_batches, from_arrow_schema(_DIGEST_FIELDS))


def _resolve_final_messages(event_log: DataFrame) -> DataFrame:
    """Rebuild each message from its last non-delta event and the deltas that follow it."""
    events = F.col("events")
    reset_indices = F.transform(
        events, lambda event, index: F.when(event["kind"] != DELTA, index)
    )
    current_events = F.slice(
        events, F.zeroifnull(F.array_max(reset_indices)) + 1, F.size(events)
    )
    return (
        event_log.groupBy("conv_id", "part", "turn", "message_id")
        .agg(F.sort_array(F.collect_set("event")).alias("events"))
        .withColumn("current", current_events)
        .withColumn("role", F.try_element_at(F.array_compact("events.role"), F.lit(-1)))
        .where(F.col("current")[0]["kind"] != DELETE)
        .withColumns(
            {"role": sanitise_text("role"), "text": F.array_join("current.text", "")}
        )
        .drop("events", "current")
    )


def _assign_parts_by_count(messages: DataFrame, part_size: int) -> DataFrame:
    """Assign ``part_size`` messages per ``part`` without moving a whole conversation to one task."""
    null_flags = {"no_turn": F.isnull("turn"), "no_id": F.isnull("message_id")}
    order_cols = ["no_turn", "turn", "no_id", "message_id"]
    # Range boundaries are resampled on every evaluation, so materialise the partitions.
    partitioned = stage_as_parquet(
        messages.withColumns(null_flags)
        .repartitionByRange(
            get_shuffle_partitions(messages.sparkSession), "conv_id", *order_cols
        )
        .withColumn(SLICE, F.spark_partition_id())
    )
    running_count = {"place": (total, F.lit(1))}
    numbered = with_running_aggregates(
        partitioned,
        running_count,
        keys=["conv_id"],
        order=order_cols,
        slices=lambda df: df,
    )
    return numbered.withColumn("part", F.floor((F.col("place") - 1) / part_size))


def _render_messages(
    messages: DataFrame, template: ChatTemplate, loss_roles: Sequence[str]
) -> DataFrame:
    role = template.escape(F.col("role"))
    suffix = f"{template.closing}\n"
    running_window = (
        Window.partitionBy("conv_id", "part")
        .orderBy(F.asc_nulls_last("turn"), F.asc_nulls_last("message_id"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    end_offset = F.sum(F.length("head") + F.length("body") + len(suffix)).over(
        running_window
    ) - len(suffix)
    turn = F.struct("end", F.concat("head", "body", F.lit(suffix)).alias("text"))
    span = F.struct((F.col("end") - F.length("body")).alias("start"), "end")
    return (
        messages.withColumns(
            {
                "head": F.concat(
                    F.lit(template.opening), role, F.lit(template.separator)
                ),
                "body": template.escape(F.col("text")),
            }
        )
        .withColumn("end", end_offset)
        .withColumn("span", F.when(F.col("role").isin(*loss_roles), span))
        .groupBy("conv_id", "part")
        .agg(
            F.count("*").alias("n_turns"),
            F.array_join(F.sort_array(F.collect_list(turn))["text"], "").alias("text"),
            F.sort_array(F.collect_list("span")).alias("loss_spans"),
        )
    )


def _compute_digest(parts: Iterable[dict], template: ChatTemplate) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        counts["formatted_chars"] += len(part["text"])
        for role, text in template.parse(part["text"]):
            counts["n_turns"] += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            text = template.unescape(part["text"][span["start"] : span["end"]])
            counts["loss_chars"] += len(text)
            loss_hash.update(text.encode())
    return {
        **counts,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
