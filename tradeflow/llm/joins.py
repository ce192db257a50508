"""Skew-resistant many-to-one joins that stay balanced even if one key has a third of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.session import get_shuffle_partitions, stage_as_parquet

MAX_BROADCAST_BYTES = 16 << 20

_SALT_COLUMN = "_join_salt"


def salted_join(
    df: DataFrame, lookup: DataFrame, join_key: str, salt_by: str
) -> DataFrame:
    """Left-join ``lookup``, salting on ``salt_by`` to spread each key's rows across partitions.

    A lookup row is replicated only for the salts that occur with its key, so rare keys add no
    overhead. ``df`` is scanned twice, the first time for only ``join_key`` and ``salt_by``.
    """
    salt = F.pmod(F.xxhash64(salt_by), F.lit(get_shuffle_partitions(df.sparkSession)))
    salted = df.withColumn(_SALT_COLUMN, salt)
    salted_lookup = (
        salted.select(join_key, _SALT_COLUMN).distinct().join(lookup, join_key)
    )
    return salted.join(salted_lookup, [join_key, _SALT_COLUMN], "left").drop(
        _SALT_COLUMN
    )


def broadcast_or_salted_join(
    df: DataFrame, lookup: DataFrame, join_key: str, salt_by: str, row_bytes: Column
) -> DataFrame:
    """Left-join ``lookup`` by broadcast if total ``row_bytes`` is small, else by `salted_join`."""
    lookup = stage_as_parquet(lookup)
    if (lookup.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES:
        return df.join(F.broadcast(lookup), join_key, "left")
    return salted_join(df, lookup, join_key, salt_by)
