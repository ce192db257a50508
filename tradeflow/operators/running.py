"""Running aggregates over sequences that are too long for one task.

A window function sorts each of its partitions in a single task, which does not scale to the whole
feed or to a skewed market with a third of all trades. `with_running_aggregates` splits the sequence
into slices, seeds each with one row that aggregates all preceding slices, and runs the window
function within each slice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tradeflow.functions.clock import period_start
from tradeflow.session import get_shuffle_partitions

# An aggregate that can merge its own partial results. Given a window spec, it is a window function.
MergeFunction = Callable[[Column, WindowSpec | None], Column]
# Adds `SLICE`, which must be non-decreasing in each key's sort order and have few rows per value.
Slicer = Callable[[DataFrame], DataFrame]

SLICE = "_slice"
_IS_ROW = "_is_row"
# Optional slicer output. It is false only for a key whose rows all fall in one slice.
_MAY_BE_SPLIT = "_may_be_cut"
_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 16


def _make_merge_function(aggregate: Callable[[Column], Column]) -> MergeFunction:
    return lambda value, window: (
        aggregate(value) if window is None else aggregate(value).over(window)
    )


merge_max = _make_merge_function(F.max)
lowest = _make_merge_function(F.min)
total = _make_merge_function(F.sum)
# Order-dependent, so it is only valid for values supplied through `local_rows`.
latest = _make_merge_function(lambda value: F.last(value, ignorenulls=True))


def with_running_aggregates(
    df: DataFrame,
    measures: Mapping[str, tuple[MergeFunction, Column]],
    *,
    order: Sequence[str],
    slices: Slicer,
    keys: Sequence[str] = (),
    inclusive: bool = True,
    local_rows: DataFrame | None = None,
) -> DataFrame:
    """Add running aggregates per ``keys``, in ascending ``order``.

    Args:
        df: The input. It is read twice, so checkpoint it if it is expensive to compute.
        measures: Maps each new column name to its merge function and input expression.
        slices: A slicer from `make_period_slicer` or `make_balanced_slicer`.
        inclusive: Whether to include the current row's value. If not, the first row gets null.
        local_rows: Extra rows with values in columns named after the measures. They contribute
            only within their own slice, are read once, and are not returned.
    """

    def build_aggregates(window: WindowSpec | None) -> dict[str, Column]:
        return {
            name: merge(F.col(name), window) for name, (merge, _) in measures.items()
        }

    values = {name: value for name, (_, value) in measures.items()}
    sliced = slices(df).withColumns({**values, _IS_ROW: F.lit(True)})

    # Without keys Spark warns about an unpartitioned window, but it has only one row per slice.
    preceding_slices_window = (
        Window.partitionBy(*keys)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    split_key_rows = (
        sliced.filter(_MAY_BE_SPLIT) if _MAY_BE_SPLIT in sliced.columns else sliced
    )
    seed_rows = (
        split_key_rows.groupBy(*keys, SLICE)
        .agg(*(value.alias(name) for name, value in build_aggregates(None).items()))
        .withColumns(
            {**build_aggregates(preceding_slices_window), _IS_ROW: F.lit(False)}
        )
    )
    if local_rows is not None:
        sliced_local_rows = slices(local_rows).withColumn(_IS_ROW, F.lit(False))
        sliced = sliced.unionByName(sliced_local_rows, allowMissingColumns=True)
    # Seed rows have nulls in the order columns, so they sort first.
    running_window = (
        Window.partitionBy(SLICE, *keys)
        .orderBy(*order, _IS_ROW)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    )
    return (
        sliced.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(build_aggregates(running_window))
        .filter(_IS_ROW)
        .drop(SLICE, _IS_ROW, _MAY_BE_SPLIT)
    )


def make_period_slicer(column: str, length_ms: int) -> Slicer:
    """Return a fixed-interval slicer, for a time series with few rows per key and timestamp."""
    return lambda df: df.withColumn(SLICE, period_start(column, length_ms))


def make_balanced_slicer(
    reference_df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> Slicer:
    """Return a slicer that splits rows into ranges of roughly equal size, even under skew.

    ``columns`` are the keys followed by the order columns. Range boundaries come from a sample of
    ``reference_df`` whose size depends only on the number of shuffle partitions. They affect the
    balance but never the result, so any cheaper table with a similar distribution can be sampled.

    Pass ``keys`` when their cardinality is high. Only a key that contains a boundary can span
    several slices, so `with_running_aggregates` then computes seed rows for those few keys only.
    """
    slice_count = _SLICES_PER_TASK * get_shuffle_partitions(reference_df.sparkSession)
    sort_keys = reference_df.select(*columns)
    sample = sort_keys.orderBy(F.xxhash64(*columns)).limit(
        slice_count * _SAMPLES_PER_SLICE
    )
    sorted_sample = F.sort_array(F.collect_list(F.struct(*columns)))
    sampled_boundaries = F.filter(
        sorted_sample, lambda _, index: index % _SAMPLES_PER_SLICE == 1
    )
    as_json = F.to_json(sampled_boundaries)
    boundaries_type = ArrayType(sort_keys.schema)
    hashes = F.transform(
        F.from_json(as_json, boundaries_type),
        lambda boundary: F.xxhash64(*(boundary[name] for name in keys or columns)),
    )
    boundaries_json, boundary_hashes = sample.agg(as_json, hashes).first()
    boundaries = F.from_json(F.lit(boundaries_json), boundaries_type)

    def add_slice(df: DataFrame) -> DataFrame:
        # Count boundaries at or before the row by binary search, one compiled projection per step.
        sort_key = F.col("_place")
        slice_index = F.col(SLICE)
        df = df.withColumns({"_place": F.struct(*columns), SLICE: F.lit(0)})
        for power in reversed(range(len(boundary_hashes).bit_length())):
            candidate_index = slice_index + 2**power
            is_reached = F.try_element_at(boundaries, candidate_index) <= sort_key
            df = df.withColumn(
                SLICE, F.when(is_reached, candidate_index).otherwise(slice_index)
            )
        if keys:
            df = df.withColumn(_MAY_BE_SPLIT, F.xxhash64(*keys).isin(boundary_hashes))
        return df.drop("_place")

    return add_slice
