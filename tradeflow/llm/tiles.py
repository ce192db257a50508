"""Partition the pairwise comparisons within a cell into tiles of bounded size.

A cell is a group of rows assigned to the same index bucket. It contains *build* rows (residents)
and *probe* rows (``is_guest``), and each probe row is compared with every build row. An oversized
cell is split into blocks, and each pair of blocks to compare becomes one tile. Every comparison
falls into exactly one tile, so no task holds more than two blocks of a cell and no pair is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.batches import is_group_start
from tradeflow.llm.joins import broadcast_or_salted_join


class Tiles(NamedTuple):
    """A batch of complete tiles.

    The build rows of tile ``i`` start at ``starts[i]``, followed by its probe rows at ``guests[i]``.
    """

    rows: pa.RecordBatch
    starts: np.ndarray
    guests: np.ndarray
    ends: np.ndarray
    # True for the one tile per build block in which its rows are also compared with each other.
    is_mutual: np.ndarray


def map_tiles(
    rows: DataFrame,
    compare: Callable[[Tiles], pa.RecordBatch],
    schema: str,
    *,
    block_rows: int,
    residents_meet: bool,
) -> DataFrame:
    """Apply ``compare`` to all tiles of ``rows``, in batches of complete tiles.

    Args:
        rows: ``cell`` and ``id`` (both bigint), ``is_guest`` and payload columns. Scanned twice.
        block_rows: The target number of rows per block. Does not affect which pairs are compared.
        residents_meet: Whether to also compare the build rows of a cell with each other.
    """
    is_probe = F.col("is_guest")

    def count_blocks(condition: Column) -> Column:
        return F.ceil(F.count_if(condition) / block_rows)

    oversized_cells = (
        rows.groupBy("cell")
        .agg(
            count_blocks(~is_probe).alias("own_blocks"),
            count_blocks(is_probe).alias("guest_blocks"),
        )
        .filter(F.greatest("own_blocks", "guest_blocks") > 1)
    )
    build_blocks, probe_blocks = (
        F.greatest(name, F.lit(1)) for name in ("own_blocks", "guest_blocks")
    )
    block = F.pmod(
        F.xxhash64("id", "cell"), F.when(is_probe, probe_blocks).otherwise(build_blocks)
    )
    num_replicas = F.when(is_probe, build_blocks).otherwise(
        probe_blocks + (build_blocks - 1 if residents_meet else 0)
    )

    # Replicate each block once per tile. A build block is the build side for every probe block and
    # every lower-numbered build block, then the probe side for every higher-numbered build block.
    replica = F.col("trip")
    is_build_side = ~is_probe & (replica < probe_blocks + block)
    build_index = (
        F.when(is_probe, replica)
        .when(is_build_side, block)
        .otherwise(replica - probe_blocks + 1)
    )
    probe_index = (
        F.when(is_probe, block)
        .when(is_build_side, replica)
        .otherwise(probe_blocks + block)
    )
    return (
        broadcast_or_salted_join(
            rows, oversized_cells, "cell", "id", row_bytes=F.lit(64)
        )
        .withColumn("trip", F.explode(F.sequence(F.lit(0), num_replicas - 1)))
        .withColumns(
            {"host": build_index, "visit": probe_index, "is_guest": ~is_build_side}
        )
        .select(*rows.columns, "host", "visit")
        .repartition("cell", "host", "visit")
        .sortWithinPartitions("cell", "host", "visit", "is_guest")
        .mapInArrow(lambda batches: map(compare, _iter_complete_tiles(batches)), schema)
    )


def _iter_complete_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[Tiles]:
    """Rebatch sorted rows so that no tile spans a batch boundary."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        if last_start := int(_build_tiles(rows).starts[-1]):
            yield _build_tiles(rows[:last_start])
        pending = [rows[last_start:]]
    yield from map(_build_tiles, pending)


def _build_tiles(rows: pa.RecordBatch) -> Tiles:
    cell, build_index, probe_index = (
        rows[name].to_numpy() for name in ("cell", "host", "visit")
    )
    starts = np.flatnonzero(is_group_start(cell, build_index, probe_index))
    ends = np.append(starts[1:], len(rows))
    probe_counts = np.add.reduceat(
        rows["is_guest"].to_numpy(zero_copy_only=False), starts, dtype=int
    )
    return Tiles(rows, starts, ends - probe_counts, ends, probe_index[starts] == 0)
