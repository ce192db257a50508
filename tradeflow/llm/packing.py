"""Pack tokenised documents into fixed-capacity training sequences.

Only documents longer than a sequence are split. The `patterns` module builds the packing plan from
the histogram of piece lengths alone. Each piece is then numbered among pieces of the same length,
and that number determines its slot in the plan, so each task only processes its own partition.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.llm.batches import concat_ranges, rebatch_by_text_size
from tradeflow.llm.patterns import Pattern, plan_sequences
from tradeflow.llm.texts import select_id_and_text
from tradeflow.llm.tokens import Encoder
from tradeflow.session import get_shuffle_partitions, stage_as_parquet

_PIECE_FIELDS = "doc_id long, piece int, start long, length long, ids_crc32 long"
_SLOT_COLUMNS = (
    "length",
    "first_number",
    "end_number",
    "each",
    "first_sequence",
    "first_offset",
)
_TEXT_BYTES_PER_CHUNK = 1 << 21


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    capacity: int,
    end_id: int,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenise each full text, append ``end_id`` and split every ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document),
    ``length``, ``ids_crc32`` (checksum of the ids as little-endian 32-bit integers) and, if
    ``with_ids`` is set, ``ids``. A null or empty text yields one piece containing only ``end_id``.
    Rows with null or duplicate ids are also processed. Other columns are ignored.
    ``tokenizer_path`` only needs to exist on the driver.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for chunk in rebatch_by_text_size(batches, _TEXT_BYTES_PER_CHUNK):
            encoder = encoder or Encoder(tokenizer_json)
            token_ids, token_counts = encoder.encode(chunk["text"])
            token_ids = np.insert(token_ids, np.cumsum(token_counts), end_id).astype(
                "<u4"
            )
            pieces = _build_piece_batch(
                chunk["doc_id"], token_ids, token_counts + 1, capacity
            )
            yield pieces if with_ids else pieces.drop_columns("ids")

    return select_id_and_text(docs).mapInArrow(
        split_batches, _PIECE_FIELDS + ", ids array<int>" * with_ids
    )


def pack_pieces(pieces: DataFrame, *, capacity: int, depth: int = 3) -> DataFrame:
    """Assign a ``sequence_id`` and an ``offset`` to each row from `split_into_pieces`.

    Sequence ids start at 0, and pieces are laid out contiguously from offset 0. Duplicate pieces
    each get their own slot, and empty input returns no rows. ``depth`` is the maximum number of
    pieces in a fitted pattern and must be at least 2.
    """
    pieces = stage_as_parquet(pieces.drop("sequence_id", "offset"))
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        if not 0 < (length or 0) <= capacity:
            raise ValueError(
                f"a piece of length {length} does not fit a sequence of {capacity}"
            )
        histogram[length] = count
    slots = pieces.sparkSession.createDataFrame(
        _slots(plan_sequences(histogram, depth))
    )

    piece_number = F.col("number")
    index_in_range = piece_number - F.col("first_number")
    return (
        _number_pieces_by_length(pieces)
        .join(F.broadcast(slots), "length")
        .filter(
            (piece_number >= F.col("first_number"))
            & (piece_number < F.col("end_number"))
        )
        .select(
            "row.*",
            F.expr("first_sequence + (number - first_number) div each").alias(
                "sequence_id"
            ),
            (
                F.col("first_offset") + index_in_range % F.col("each") * F.col("length")
            ).alias("offset"),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.flatten("pieces.ids").alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    piece_lengths = np.minimum(
        doc_lengths[doc_indices] - piece_indices * capacity, capacity
    )
    offsets = np.append(0, np.cumsum(piece_lengths))
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": piece_lengths,
            "ids_crc32": [
                zlib.crc32(piece) for piece in np.split(token_ids, offsets[1:-1])
            ],
            "ids": pa.ListArray.from_arrays(offsets, token_ids.astype(np.int32)),
        }
    )


def _number_pieces_by_length(pieces: DataFrame) -> DataFrame:
    """Return each piece as a ``row`` struct with a zero-based ``number`` within its ``length``.

    Pieces are numbered within salted groups, offset by the total count of the preceding groups.
    """
    salt = F.pmod(
        F.xxhash64("doc_id", "piece"),
        F.lit(get_shuffle_partitions(pieces.sparkSession)),
    )
    salted = pieces.select(F.struct("*").alias("row"), "length", salt.alias("salt"))
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    group_offsets = (
        salted.groupBy("length", "salt")
        .count()
        .withColumn("before", running_count - F.col("count"))
    )
    window = Window.partitionBy("length", "salt").orderBy(
        "row.doc_id", "row.piece", "row.ids_crc32"
    )
    return salted.join(group_offsets, ["length", "salt"]).select(
        "row",
        "length",
        (F.col("before") + F.row_number().over(window) - 1).alias("number"),
    )


def _slots(plan: list[tuple[Pattern, int]]) -> pa.Table:
    """Map ranges of piece numbers to sequence positions, with one row per pattern and length."""
    assigned: Counter[int] = Counter()
    slots, first_sequence = [], 0
    for pattern, repeats in plan:
        offset = 0
        for length, per_sequence in Counter(pattern).items():
            first_number, assigned[length] = (
                assigned[length],
                assigned[length] + per_sequence * repeats,
            )
            slots.append(
                (
                    length,
                    first_number,
                    assigned[length],
                    per_sequence,
                    first_sequence,
                    offset,
                )
            )
            offset += length * per_sequence
        first_sequence += repeats
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(dict(zip(_SLOT_COLUMNS, columns)))
