"""Tests that streaming jobs scan each micro-batch only once, using synthetic edge cases."""

import pytest

from tests.comparing import assert_same_rows
from tests.made_up import create_table_df, trade, create_df_from_tuples
from tradeflow.functions.clock import EARLIEST_MS
from tradeflow.operators.flow import aggregate_open_window_flow
from tradeflow.settings import MINUTE_MS, Settings, Windows
from tradeflow.streaming.admission import ADMITTED_SCHEMA, TradeAdmission
from tradeflow.streaming.lateness import RevisionJob
from tradeflow.streaming.windows import PaneRollupJob

TWO_MINUTE_WINDOWS = Windows(2 * MINUTE_MS, MINUTE_MS)


def admitted(
    arrival_id,
    event_time_ms,
    watermark_before,
    watermark_after,
    code="A",
    is_repeat=False,
):
    """Build an ``ADMITTED_SCHEMA`` row for a buy trade with price 1 and volume 1."""
    trade_fields = (
        arrival_id,
        arrival_id,
        code,
        1.0,
        1.0,
        event_time_ms,
        "BID",
        arrival_id,
    )
    return *trade_fields, is_repeat, watermark_before, watermark_after


def make_counted_batch(spark, rows):
    """Return a DataFrame of admitted ``rows`` and an accumulator counting the rows read from it."""
    rows_read = spark.sparkContext.accumulator(0)
    return (
        with_read_counter(
            create_df_from_tuples(spark, ADMITTED_SCHEMA, rows), rows_read
        ),
        rows_read,
    )


def with_read_counter(df, rows_read):
    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema)


@pytest.mark.parametrize("grace_ms", [0, MINUTE_MS])
def test_revision_job_scans_batch_once_with_null_codes_and_duplicates(
    spark, tmp_path, grace_ms
):
    rows = [
        admitted(1, 10_000, None, 70_000, code=None),
        *[admitted(2, 20_000, 70_000, 70_000, code=None)] * 2,
        admitted(3, 125_000, 70_000, 120_000, is_repeat=True),
        admitted(4, 30_000, 120_000, 120_000),
        admitted(5, None, 120_000, 120_000),
    ]
    batch_df, rows_read = make_counted_batch(spark, rows)
    job = RevisionJob(
        batch_df, tmp_path, Settings(TWO_MINUTE_WINDOWS, grace_ms=grace_ms)
    )
    job.process(batch_df, 0)

    on_time = [(60_000, None, 1, None, 1), (120_000, None, 1, None, 3)]
    late = [(60_000, None, 2, 2, 2), (60_000, None, 3, 2, 3), (120_000, "A", 1, 4, 1)]
    revisions_df = job.revisions.read().drop("window_start", "sum_volume", "sum_amount")
    assert_same_rows(revisions_df, on_time + late if grace_ms else on_time)
    assert rows_read.value == len(rows)


def test_pane_rollup_scans_batch_once_with_null_codes_and_duplicates(spark, tmp_path):
    rows = [
        *[admitted(1, 10_000, None, 70_000, code=None)] * 2,
        admitted(2, 20_000, 70_000, 70_000),
        admitted(3, 65_000, 70_000, 70_000),
        admitted(4, None, 70_000, 70_000),
        admitted(5, 125_000, 70_000, 120_000, is_repeat=True),
    ]
    batch_df, rows_read = make_counted_batch(spark, rows)
    job = PaneRollupJob(batch_df, tmp_path, Settings(TWO_MINUTE_WINDOWS))
    job.process(batch_df, 0)
    totals_df = job.read().select("window_end", "code", "trade_count")
    assert_same_rows(
        totals_df, [(60_000, None, 2), (120_000, None, 2), (120_000, "A", 1)]
    )
    assert rows_read.value == len(rows)


def test_tumbling_window_aggregation_uses_single_shuffle(spark, capsys):
    trades_df = create_table_df(spark, "trades", [trade()])
    aggregate_open_window_flow(
        trades_df, TWO_MINUTE_WINDOWS.tumbling, trades_df.received_ms
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


@pytest.mark.parametrize("job_type", [RevisionJob, PaneRollupJob])
@pytest.mark.parametrize("windows", [TWO_MINUTE_WINDOWS, TWO_MINUTE_WINDOWS.tumbling])
def test_duplicate_only_batch_advances_watermark_and_empty_batch_preserves_it(
    spark, tmp_path, job_type, windows
):
    batches = [
        [admitted(1, 10_000, None, 5_000)],
        [admitted(2, 65_000, 5_000, 60_000, is_repeat=True)],
        [],
    ]
    for batch_id, rows in enumerate(batches):
        batch_df, _ = make_counted_batch(spark, rows)
        job = job_type(batch_df, tmp_path, Settings(windows))
        job.process(batch_df, batch_id)
    output_table = job.revisions if job_type is RevisionJob else job.totals
    assert_same_rows(
        output_table.read().select("window_end", "trade_count"), [(60_000, 1)]
    )
    assert [*job.open_windows.before(len(batches))[1].values()] == [60_000]


@pytest.mark.parametrize("start_ms", [0, EARLIEST_MS])
def test_admission_rereads_output_only_to_compute_live_keys(
    spark, tmp_path, monkeypatch, start_ms
):
    rows = [
        trade(None, at=9_000, received_ms=start_ms),
        trade(at=None, received_ms=start_ms + 1),
    ]
    batch_df = create_table_df(spark, "trades", rows)
    rows_read = spark.sparkContext.accumulator(0)
    job = TradeAdmission(batch_df, tmp_path)
    original_append = job.admitted.append
    monkeypatch.setattr(
        job.admitted,
        "append",
        lambda *args: with_read_counter(original_append(*args), rows_read),
    )
    job.process(batch_df, 0)
    job.process(create_table_df(spark, "trades", []), 1)

    keys_df, metadata = job.live_keys.before(2)
    assert_same_rows(keys_df.select("code"), [(None,), ("A",)])
    assert metadata == {"clock": start_ms + 1, "watermark_ms": 4_000}
    assert rows_read.value == len(rows)


def test_admission_recovers_state_after_crash_before_save(
    spark, tmp_path, monkeypatch, capsys
):
    rows = [trade("GONE", at=0), trade("KEPT", at=1), trade("LAST", at=10 * MINUTE_MS)]
    batch_df = create_table_df(spark, "trades", rows)

    def fail_on_save(keys_df, batch_id, **metadata):
        keys_df.explain("formatted")
        raise OSError("made up for the test")

    failing_job = TradeAdmission(batch_df, tmp_path)
    monkeypatch.setattr(failing_job.live_keys, "save", fail_on_save)
    with pytest.raises(OSError, match="made up"):
        failing_job.process(batch_df, 0)
    job = TradeAdmission(batch_df, tmp_path)
    job.process(batch_df, 0)

    keys_df, metadata = job.live_keys.before(1)
    assert_same_rows(keys_df.select("code"), [("KEPT",), ("LAST",)])
    assert metadata == {"clock": 10 * MINUTE_MS, "watermark_ms": 10 * MINUTE_MS - 5_000}
    assert "GreaterThanOrEqual(received_ms,1)" in capsys.readouterr().out
