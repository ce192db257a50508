"""Trade deduplication for jobs that retain every key. Live jobs use `repeats` instead."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.functions.trade import ARRIVAL_ORDER, TRADE_KEY
from tradeflow.session import stage_as_parquet

ID_SERIES_KEYS = ("code", "is_unnumbered")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``.

    Spark applies the limit both before and after the shuffle, so even a skewed key shuffles only
    one row per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_number", row_number)
        .filter(F.col("_number") == 1)
        .drop("_number")
    )


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Keep the first delivery for each code and sequential id, regardless of its other values."""
    return first_per_key(deliveries, TRADE_KEY, ARRIVAL_ORDER)


def find_new_trades(
    records: DataFrame, existing_trades: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Return the first record, by ``order_by``, of each trade not in ``existing_trades``.

    A market's ids increase over time, so a load covers only a small part of the historical range.
    Only existing keys within the load's id range for their market are shuffled.
    """
    trades = first_per_key(records, TRADE_KEY, order_by)
    if existing_trades.isEmpty():
        return trades
    trade_id = F.col("sequential_id")
    existing_keys_in_range = (
        existing_trades.select("code", _is_unnumbered(), trade_id)
        .join(stage_as_parquet(id_ranges(records)), list(ID_SERIES_KEYS))
        .filter(trade_id.between(F.col("low"), F.col("high")))
    )
    return trades.join(existing_keys_in_range, list(TRADE_KEY), "left_anti").select(
        *records.columns
    )


def id_ranges(trades: DataFrame) -> DataFrame:
    """Return the ``low`` and ``high`` sequential id bounds, grouped by `ID_SERIES_KEYS`."""
    bounds = F.min("sequential_id").alias("low"), F.max("sequential_id").alias("high")
    return trades.groupBy("code", _is_unnumbered()).agg(*bounds)


def _is_unnumbered() -> Column:
    # Invalid ids are decoded as 0. Group them separately so they do not extend each range to 0.
    return (F.col("sequential_id") == 0).alias("is_unnumbered")
