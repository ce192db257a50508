"""Tests for the skew-handling helpers that spread hot keys across tasks."""

from itertools import combinations, product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import table
from tradeflow.llm import joins
from tradeflow.llm.tiles import map_tiles


@pytest.mark.parametrize("residents_meet", [False, True])
def test_each_pair_appears_in_exactly_one_bounded_tile(spark, residents_meet):
    def list_pairs(tiles):
        ids, rows = tiles.rows["id"].to_pylist(), []
        for start, guest_start, end, is_self_join in zip(*tiles[1:]):
            pairs = [*product(ids[start:guest_start], ids[guest_start:end])]
            pairs += (
                combinations(ids[start:guest_start], 2)
                if is_self_join and residents_meet
                else []
            )
            rows += [[*sorted(pair), int(end - start)] for pair in pairs]
        return pa.record_batch({"pair": pa.array(rows, pa.list_(pa.int64()))})

    rows = [(7 if n < 150 else n % 3, n, n % 5 < 2) for n in range(170)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 13)
    try:
        pair_rows = map_tiles(
            table(spark, "cell long, id long, is_guest boolean", rows),
            list_pairs,
            "pair array<long>",
            block_rows=10,
            residents_meet=residents_meet,
        ).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    expected = [
        [a, b]
        for (a_cell, a, a_is_guest), (b_cell, b, b_is_guest) in combinations(rows, 2)
        if a_cell == b_cell
        and (a_is_guest != b_is_guest or (residents_meet and not a_is_guest))
    ]
    assert sorted(row.pair[:2] for row in pair_rows) == expected
    assert max(row.pair[2] for row in pair_rows) <= 40


def test_join_salts_hot_key_when_lookup_is_too_large_to_broadcast(spark):
    skewed_df = spark.range(4000).withColumn(
        "key", F.when(F.col("id") < 20, F.col("id")).otherwise(0)
    )
    lookup_df = spark.range(10).select(
        F.col("id").alias("key"), (F.col("id") + 1).alias("value")
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for setting in settings.items():
        spark.conf.set(*setting)
    try:
        joined_df = joins.broadcast_or_salted_join(
            skewed_df, lookup_df, "key", "id", F.lit(joins.MAX_BROADCAST_BYTES)
        )
        result_pdf = joined_df.select(
            "id", "value", F.spark_partition_id().alias("task")
        ).toPandas()
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert len(result_pdf) == 4000 and result_pdf["value"].sum() == 55 + 3980
    assert result_pdf["task"].value_counts().max() < 2000
