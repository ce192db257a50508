import math
import random

from tests import brute_force
from tests.comparing import assert_same_rows
from tests.made_up import (
    generate_edge_case_feed,
    create_table_df,
    trade,
    create_df_from_tuples,
)
from tradeflow.operators.dedup import deduplicate_deliveries
from tradeflow.operators.repeats import drop_duplicate_deliveries
from tradeflow.operators.watermark import admit_deliveries
from tradeflow.session import stage_as_parquet
from tradeflow.settings import MINUTE_MS, Settings

DEDUP_TTL_MS = 10 * MINUTE_MS


def make_duplicate_trades(code, minutes):
    return [
        trade(code, sequential_id=0, received_ms=minute * MINUTE_MS)
        for minute in minutes
    ]


def repeats(spark, rows, remembered=None):
    deliveries = stage_as_parquet(create_table_df(spark, "trades", rows))
    flagged_rows = sorted(admit_deliveries(deliveries, remembered=remembered).collect())
    deduplicated_df = drop_duplicate_deliveries(
        deliveries, DEDUP_TTL_MS, remembered
    ).select("arrival_id")
    assert_same_rows(
        deduplicated_df,
        [(row.arrival_id,) for row in flagged_rows if not row.is_repeat],
    )
    return [row.is_repeat for row in flagged_rows]


def test_deduplication_keeps_first_arrival_regardless_of_values(spark):
    rows = [
        trade("A", price=1, sequential_id=7, received_ms=20, arrival_id=1),
        trade("A", price=0, sequential_id=7, received_ms=10, arrival_id=2),
        trade("A", price=3, sequential_id=7, received_ms=10, arrival_id=3),
        trade("a", price=4, sequential_id=7, received_ms=30, arrival_id=4),
    ]
    deduplicated_df = deduplicate_deliveries(create_table_df(spark, "trades", rows))
    assert_same_rows(deduplicated_df.select("arrival_id"), [(2,), (4,)])


def test_duplicates_do_not_extend_ttl(spark):
    rows = (
        make_duplicate_trades("A", [0, 9, 11, 19])
        + make_duplicate_trades("B", [0, 0, 10, 10])
        + make_duplicate_trades("C", [5])
    )
    expected = [False, True, False, True, False, True, False, True, False]
    assert repeats(spark, rows) == expected


def test_key_in_state_also_drops_duplicates_with_earlier_arrival_time(spark):
    schema = "code string, sequential_id bigint, received_ms bigint"
    state_df = create_df_from_tuples(
        spark, schema, [("A", 0, 5 * MINUTE_MS), ("GONE", 0, 0)]
    )
    rows = make_duplicate_trades("A", [4, 5, 14, 15, 16])
    flags = repeats(spark, rows, remembered=state_df)
    assert flags == [True, True, True, False, True]


def test_duplicate_flags_match_brute_force_with_skewed_key(spark):
    rng = random.Random(3)
    rows = [trade("COLD", received_ms=rng.randrange(10**7)) for _ in range(30_000)]
    rows += [
        trade("X", sequential_id=0, received_ms=rng.randrange(10**7))
        for _ in range(15_000)
    ]
    expected = sorted(brute_force.admit(rows), key=lambda row: row["arrival_id"])
    assert repeats(spark, rows) == [row["is_repeat"] for row in expected]


def test_admission_matches_row_by_row_reference(spark):
    rows = generate_edge_case_feed()
    settings = Settings(watermark_delay_ms=2_000, repeat_memory_ms=MINUTE_MS)
    admitted_df = admit_deliveries(create_table_df(spark, "trades", rows), settings)
    assert_same_rows(
        admitted_df.select("arrival_id", "is_repeat", "watermark_ms"),
        [
            (
                row["arrival_id"],
                row["is_repeat"],
                None if watermark == -math.inf else watermark,
            )
            for row in brute_force.admit(rows, settings)
            for watermark in [row["watermark_ms"]]
        ],
    )
