"""Trade column names, keys and derived column expressions."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

TRADE_COLUMNS = (
    "code",
    "trade_price",
    "trade_volume",
    "trade_timestamp",
    "ask_bid",
    "sequential_id",
)
DELIVERY_COLUMNS = ("arrival_id", "received_ms", *TRADE_COLUMNS)

# The ID comes first to speed up sorts: it is cheaper to compare than the code and rarely ties.
TRADE_KEY = ("sequential_id", "code")
TRADE_ORDER = ("trade_timestamp", "sequential_id")


class ArrivalClock(NamedTuple):
    """The arrival timestamp column of a delivery and its resolution."""

    column: str
    ticks_per_ms: int

    @property
    def order(self) -> tuple[str, str]:
        return self.column, "arrival_id"


ARCHIVE_CLOCK = ArrivalClock("received_ms", 1)
BROKER_CLOCK = ArrivalClock("received_micros", 1000)
ARRIVAL_ORDER = ARCHIVE_CLOCK.order


def is_buy() -> Column:
    """Return true if the side is exactly ``BID``. Any other value, including null, is a sell."""
    return F.col("ask_bid").eqNullSafe("BID")


def is_priced() -> Column:
    """Return true if price and volume are both positive. Invalid values are decoded as zero."""
    return (F.col("trade_price") > 0) & (F.col("trade_volume") > 0)


def turnover() -> Column:
    """Return the trade's value in its quote asset."""
    return F.col("trade_price") * F.col("trade_volume")


def signed_amount() -> Column:
    """Return the turnover, positive for a buy and negative for a sell."""
    return F.when(is_buy(), 1.0).otherwise(-1.0) * turnover()


def quote_asset() -> Column:
    """Return the market code's prefix before the first hyphen, or null if it has no hyphen."""
    return F.when(F.col("code").contains("-"), F.substring_index("code", "-", 1))


def first_positive(column: str) -> Column:
    """Aggregate to the first positive value in trade order, or null if there is none."""
    return F.min_by(column, F.when(F.col(column) > 0, F.struct(*TRADE_ORDER)))


def last_positive(column: str) -> Column:
    """Aggregate to the last positive value in trade order, or null if there is none."""
    return F.max_by(column, F.when(F.col(column) > 0, F.struct(*TRADE_ORDER)))
