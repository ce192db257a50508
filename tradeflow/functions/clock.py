"""Arithmetic on epoch milliseconds, independent of the session time zone.

Messages may contain any 64-bit timestamp, so these expressions are overflow-safe.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradeflow.settings import DAY_MS, Windows

EARLIEST_MS, LATEST_MS = -(2**63), 2**63 - 1


def epoch_ms(iso_timestamp: str) -> int:
    """Convert an ISO date or timestamp to epoch milliseconds, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(iso_timestamp)
    return round(parsed.replace(tzinfo=parsed.tzinfo or UTC).timestamp() * 1000)


def saturating_add_ms(ms: Column | str, delta_ms: int) -> Column:
    """Add ``delta_ms`` to ``ms``, clamping the result to the int64 range."""
    timestamp = _to_column(ms)
    if delta_ms < 0:
        return F.when(timestamp < EARLIEST_MS - delta_ms, EARLIEST_MS).otherwise(
            timestamp + delta_ms
        )
    return F.when(timestamp > LATEST_MS - delta_ms, LATEST_MS).otherwise(
        timestamp + delta_ms
    )


def period_start(ms: Column | str, period_ms: int) -> Column:
    """Return the start of the epoch-aligned period containing ``ms``, or null on overflow."""
    return F.try_subtract(ms, F.pmod(ms, F.lit(period_ms)))


def period_end(ms: Column | str, period_ms: int) -> Column:
    """Return the period's exclusive end, or null on overflow (the period never ends)."""
    return F.try_add(ms, period_ms - F.pmod(ms, F.lit(period_ms)))


def utc_date(ms: Column | str) -> Column:
    """Return the UTC date of ``ms``, or null outside the years 1 to 9999."""
    in_range = _to_column(ms).between(
        epoch_ms("0001-01-01"), epoch_ms("9999-12-31") + DAY_MS - 1
    )
    return F.when(
        in_range, F.date_from_unix_date(F.floor(_to_column(ms) / DAY_MS).cast("int"))
    )


def window_ends(ms: Column, windows: Windows) -> Column:
    """Return the ascending end times of all windows containing ``ms``, omitting overflows."""
    first_end, last_end = (
        F.try_add(ms, offset) for offset in _window_end_offsets(ms, windows)
    )
    return F.sequence(
        first_end, F.coalesce(last_end, F.lit(LATEST_MS)), F.lit(windows.slide_ms)
    )


def window_count(ms: Column, windows: Windows) -> Column:
    """Count the windows containing ``ms``."""
    first_offset, last_offset = _window_end_offsets(ms, windows)
    return ((last_offset - first_offset) / windows.slide_ms + 1).cast("int")


def missed_windows(ms: Column, watermark: Column, windows: Windows) -> Column:
    """Count the windows containing ``ms`` that end at or before ``watermark`` (0 if it is null)."""
    first_offset, last_offset = _window_end_offsets(ms, windows)
    lateness_ms = F.least(F.try_subtract(watermark, ms), last_offset)
    closed_count = F.floor((lateness_ms - first_offset) / windows.slide_ms) + 1
    return F.when(watermark > ms, closed_count).otherwise(0).cast("int")


def _window_end_offsets(ms: Column, windows: Windows) -> tuple[Column, Column]:
    """Return the offsets from ``ms`` to the ends of the first and last windows containing it."""
    slide = F.lit(windows.slide_ms)
    last_offset = windows.size_ms - F.pmod(ms, slide)
    return F.pmod(last_offset - 1, slide) + 1, last_offset


def _to_column(ms: Column | str) -> Column:
    return F.col(ms) if isinstance(ms, str) else ms
