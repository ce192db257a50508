"""Convert trade and asset prices to a home currency. Market codes have the form ``QUOTE-BASE``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.functions.trade import TRADE_COLUMNS, last_positive, quote_asset
from tradeflow.operators.running import (
    make_balanced_slicer,
    merge_max,
    with_running_aggregates,
)
from tradeflow.session import checkpointed, stage_as_parquet


def convert_to_home_currency(trades: DataFrame, home_currency: str) -> DataFrame:
    """Convert trade prices to ``home_currency`` using an as-of join with exchange rates.

    The rate for quote asset Q is the last positive price of market ``<home_currency>-Q`` at or
    before the trade, with no staleness limit. Trades without a quote asset or a rate are dropped.
    """
    trades_with_quote = checkpointed(
        trades.select(*TRADE_COLUMNS, quote_asset().alias("quote"))
    )
    home_trades = trades_with_quote.filter(F.col("quote") == home_currency)
    rates = home_trades.filter(F.col("trade_price") > 0).select(
        F.substr("code", F.lit(len(home_currency) + 2)).alias("quote"),
        "trade_timestamp",
        "sequential_id",
        F.struct("trade_timestamp", "sequential_id", "trade_price").alias("rate"),
    )
    foreign_trades = trades_with_quote.filter(F.col("quote") != home_currency)
    foreign_quotes = stage_as_parquet(foreign_trades.select("quote").distinct())
    trades_and_rates = foreign_trades.unionByName(
        rates.join(foreign_quotes, "quote", "left_semi"), allowMissingColumns=True
    )
    # Rate rows have a null code, so they sort before trades with the same timestamp.
    order_cols = ["trade_timestamp", "code", "sequential_id"]
    converted = (
        with_running_aggregates(
            trades_and_rates,
            {"rate": (merge_max, F.col("rate"))},
            keys=["quote"],
            order=order_cols,
            slices=make_balanced_slicer(trades_and_rates, ["quote", *order_cols]),
        )
        .dropna(subset=["code", "rate"])
        .withColumn("trade_price", F.col("trade_price") * F.col("rate.trade_price"))
    )
    return home_trades.select(*TRADE_COLUMNS).unionByName(
        converted.select(*TRADE_COLUMNS)
    )


def compute_home_prices(trades: DataFrame, home_currency: str) -> DataFrame:
    """Price every asset reachable from ``home_currency`` using the latest market prices.

    Breadth-first search prices each asset through the fewest markets. Ties are broken by the final
    market's trade count (highest first), then its code (lowest first). Each hop reads only the
    previous hop's output: the newly priced assets and the markets of assets not yet priced.
    """
    markets = (
        trades.filter(
            (F.col("trade_price") > 0) & F.col("code").rlike(r"\A[^-]+-[^-]+\z")
        )
        .groupBy("code")
        .agg(
            last_positive("trade_price").alias("price"),
            F.count("*").alias("trade_count"),
        )
        .withColumns(
            {"quote": quote_asset(), "asset": F.substring_index("code", "-", -1)}
        )
        .filter(F.col("asset") != home_currency)
    )
    root = trades.sparkSession.range(1, numPartitions=1).select(
        F.lit(home_currency).alias("asset"),
        F.lit(0).alias("hops"),
        F.lit(None).cast("string").alias("via_code"),
        F.lit(1.0).alias("home_price"),
    )
    levels = [root]
    routes = markets.withColumn(
        "quote_price", F.when(F.col("quote") == home_currency, 1.0)
    )
    while True:
        selected_routes = stage_as_parquet(_select_best_routes(routes))
        frontier = selected_routes.filter(F.isnotnull("home_price"))
        if frontier.isEmpty():
            return reduce(DataFrame.union, levels)
        levels.append(
            frontier.select("asset", F.lit(len(levels)), "code", "home_price")
        )
        quote_prices = frontier.select("asset", "home_price").toDF(
            "quote", "quote_price"
        )
        routes = selected_routes.filter(F.isnull("home_price")).join(
            quote_prices, "quote", "left"
        )


def _select_best_routes(routes: DataFrame) -> DataFrame:
    """Select each asset's best market with a ``quote_price``, or all its markets if none has one."""
    priority_window = Window.partitionBy("asset").orderBy(
        F.isnull("quote_price"), F.desc("trade_count"), "code"
    )
    is_unpriced = F.first("quote_price").over(priority_window).isNull()
    keep_row = (F.row_number().over(priority_window) == 1) | is_unpriced
    return (
        routes.withColumns(
            {"stays": keep_row, "home_price": F.col("price") * F.col("quote_price")}
        )
        .filter("stays")
        .drop("stays", "quote_price")
    )
