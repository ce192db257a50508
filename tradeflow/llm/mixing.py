"""Mix sources to target weights using Poisson resampling.

A source's sampling rate is its target size divided by its actual size. Each document's copy count
is drawn from a Poisson distribution with that mean, which handles both downsampling and upsampling.
The count is derived from a hash of the document id, so it needs no coordination and is
deterministic across runs and retries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.joins import broadcast_or_salted_join
from tradeflow.session import stage_as_parquet

# The tail probability beyond this many standard deviations is below a 53-bit draw's resolution.
_NUM_STD_DEVS = 9
_DRAW_BITS = 53


def compute_sampling_rates(
    docs: DataFrame,
    *,
    weights: Mapping[str | None, float] | None = None,
    smoothing: float = 0.5,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Compute ``size``, ``target_share`` and ``rate`` per ``source``, treating null as a source.

    Args:
        weights: Relative share of the mix for each source. Unlisted sources get zero, and the share
            of a listed source that is missing or empty is redistributed to the others.
        smoothing: Exponent applied to source sizes to derive shares when ``weights`` is not given:
            1 keeps the original proportions and 0 makes them uniform.
        epochs: Ratio of the size of the mix to the size of ``docs``.
        size: Document size expression, by default the character count. Null counts as 0.
    """
    if epochs < 0 or any(
        not 0 <= weight < math.inf for weight in (weights or {}).values()
    ):
        raise ValueError("weights and epochs must be finite and not negative")
    size = F.length("text") if size is None else size
    source = F.col("source")
    source_size = F.col("size")
    if weights is None:
        weight = source_size**smoothing
    else:
        weight_cases = (
            F.when(source.eqNullSafe(name), value) for name, value in weights.items()
        )
        weight = F.coalesce(*weight_cases, F.lit(0.0))
    sources = stage_as_parquet(
        docs.groupBy(source.cast("string").alias("source"))
        .agg(F.zeroifnull(F.sum(size)).alias("size"))
        .withColumn("weight", F.when(source_size > 0, weight).otherwise(0.0))
    )
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    share = F.col("weight") / (total_weight or 1.0)
    rate = F.zeroifnull(F.try_divide(share * epochs * (total_size or 0), source_size))
    return sources.select(
        "source", "size", share.alias("target_share"), rate.alias("rate")
    )


def mix_sources(
    docs: DataFrame, rates: DataFrame, *, seed: int = 0, with_places: bool = True
) -> DataFrame:
    """Resample each document at its source's ``rate`` and globally shuffle the result.

    Returns all columns of ``docs``. If ``with_places`` is set, also returns the 0-based ``copy``
    index and the sort key ``shuffle_key``, replacing input columns of the same names. Sources
    without a rate are dropped. Null and empty texts are resampled like any other. Duplicate rows
    get the same copy count, and rows with a null id are hashed on their text instead.
    """
    join_key = F.concat_ws(
        ":", F.isnull("source").cast("string"), F.col("source").cast("string")
    )
    text_if_null_id = F.when(F.col("doc_id").isNull(), F.col("text"))
    keyed_docs = docs.select(
        F.struct("*").alias("doc"),
        join_key.alias("key"),
        F.xxhash64(F.lit(seed), "doc_id", text_if_null_id).alias("draw"),
    )
    cdf_tables = (
        rates.filter(F.col("rate") > 0)
        .select(join_key.alias("key"), F.col("rate").cast("double"))
        .mapInArrow(
            _build_poisson_tables, "key string, fewest long, cumulative array<double>"
        )
    )
    table_bytes = 64 + F.octet_length("key") + 8 * F.size("cumulative")
    uniform = F.shiftrightunsigned("draw", 64 - _DRAW_BITS) / 2.0**_DRAW_BITS
    num_copies = F.col("fewest") + F.size(
        F.filter("cumulative", lambda prob: prob <= uniform)
    )
    added_cols = ("copy", "shuffle_key") if with_places else ()
    doc_cols = [
        F.col("doc")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added_cols
    ]
    return (
        broadcast_or_salted_join(keyed_docs, cdf_tables, "key", "draw", table_bytes)
        .withColumn(
            "copy",
            F.explode(F.when(num_copies > 0, F.sequence(F.lit(0), num_copies - 1))),
        )
        .withColumn("shuffle_key", F.xxhash64("draw", "copy"))
        .orderBy("shuffle_key")
        .select(*doc_cols, *added_cols)
    )


def poisson_table(rate: float) -> tuple[int, np.ndarray]:
    """Return the minimum count of a truncated Poisson distribution and its CDF from that count."""
    half_width = _NUM_STD_DEVS * (math.sqrt(rate) + 2)
    counts = np.arange(
        max(math.floor(rate - half_width), 0), math.ceil(rate + half_width)
    )
    log_weights = np.append(0, np.cumsum(np.log(rate / counts[1:])))
    cumulative = np.cumsum(np.exp(log_weights - log_weights.max()))
    return int(counts[0]), cumulative[cumulative < cumulative[-1]] / cumulative[-1]


def _build_poisson_tables(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        min_counts, cdfs = zip(*map(poisson_table, batch["rate"].to_pylist()))
        columns = {
            "fewest": min_counts,
            "cumulative": pa.array(cdfs, pa.list_(pa.float64())),
        }
        yield pa.record_batch({"key": batch["key"], **columns})
