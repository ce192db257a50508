"""Pairwise market statistics computed by block matrix multiplication.

A self-join would emit a row for every pair of markets at every timestamp. Instead, markets are
hashed into fixed-size tiles, and each task multiplies two tiles with NumPy, one time span at a
time. It accumulates the products and emits only the pairs that the kernel selects, so memory use
does not grow with the length of the history. No pair is skipped or approximated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.clock import period_start
from tradeflow.session import checkpointed
from tradeflow.settings import DAY_MS


class Kernel(NamedTuple):
    """Functions that compute pair statistics. Both must be closures that depend only on NumPy."""

    # Maps two market-by-time matrices, with NaN for missing values, to a stack of sums over time,
    # each of shape (left markets, right markets).
    sums: Callable[[np.ndarray, np.ndarray], np.ndarray]
    # Maps the accumulated sums to a mask of the pairs to emit, and their statistics by name.
    finish: Callable[..., tuple[np.ndarray, dict[str, np.ndarray]]]


def compute_pair_statistics(
    observations: DataFrame,
    kernel: Kernel,
    statistics_schema: str,
    groups: Sequence[str] = (),
    min_tiles: int = 1,
    tile_markets: int = 512,
    span_ms: int = 7 * DAY_MS,
) -> DataFrame:
    """Return one row per group and pair selected by ``kernel``, with ``code_a`` < ``code_b``.

    Args:
        observations: The group columns, ``code``, ``time`` and ``value``, with one row per group,
            code and time.
        statistics_schema: The DDL schema of the kernel's statistics. Each must be symmetric.
        min_tiles: Increase for more parallelism when there are few groups and few markets.
        span_ms: The length of the time span covered by each multiplication.
    """
    observations = checkpointed(
        observations.select(
            F.struct(F.lit(0), *groups).alias("group"), "code", "time", "value"
        )
    )
    tile_count = F.greatest(
        F.ceil(F.count_distinct("code") / tile_markets), F.lit(min_tiles)
    )
    vectors = (
        observations.groupBy(
            "group", "code", period_start("time", span_ms).alias("span")
        )
        .agg(F.collect_list(F.struct("time", "value")).alias("cells"))
        .join(observations.groupBy("group").agg(tile_count.alias("tiles")), "group")
        .select(
            *(f"group.{name}" for name in groups),
            "code",
            F.col("span").cast("string"),
            "cells.time",
            "cells.value",
            F.pmod(F.xxhash64("code"), "tiles").alias("tile"),
            F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("partner"),
        )
        .withColumns(
            {"low": F.least("tile", "partner"), "high": F.greatest("tile", "partner")}
        )
    )
    keys, (compute_sums, finalize) = [*groups, "low", "high"], kernel

    def multiply_tiles(
        low: int, high: int, rows: Iterable[tuple]
    ) -> dict[str, np.ndarray]:
        code_index = {low: {}, high: {}}
        sums = np.zeros((1, 0, 0))
        for span_rows in (
            list(group_rows) for _, group_rows in groupby(rows, attrgetter("span"))
        ):
            times = np.unique(np.concatenate([row.time for row in span_rows]))
            row_indices = [
                code_index[row.tile].setdefault(row.code, len(code_index[row.tile]))
                for row in span_rows
            ]
            matrices = {
                tile: np.full((len(code_index[tile]), len(times)), np.nan)
                for tile in code_index
            }
            for row, row_index in zip(span_rows, row_indices):
                matrices[row.tile][
                    row_index, np.searchsorted(times, row.time)
                ] = row.value
            previous_sums = sums
            sums = compute_sums(matrices[low], matrices[high])
            sums[:, : previous_sums.shape[1], : previous_sums.shape[2]] += previous_sums
        keep_mask, results = finalize(*sums)
        pairs = np.nonzero(np.triu(keep_mask, 1) if low == high else keep_mask)
        codes = [
            np.array([*code_index[tile]], object)[indices]
            for tile, indices in zip((low, high), pairs)
        ]
        pair_statistics = {name: values[pairs] for name, values in results.items()}
        return {
            "code_a": np.minimum(*codes),
            "code_b": np.maximum(*codes),
            **pair_statistics,
        }

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples())
        for (*group, low, high), tile_rows in groupby(rows, attrgetter(*keys)):
            yield pd.DataFrame(
                {**dict(zip(groups, group)), **multiply_tiles(low, high, tile_rows)}
            )

    group_fields = [f"{name} {dtype}" for name, dtype in vectors.select(*groups).dtypes]
    schema = ", ".join(
        [*group_fields, "code_a string, code_b string", statistics_schema]
    )
    sorted_vectors = vectors.repartition(*keys).sortWithinPartitions(*keys, "span")
    return sorted_vectors.mapInPandas(process_partition, schema)
