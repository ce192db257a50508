"""Classify trades as buys or sells by comparing the price with the best bid and ask.

Buys execute at the ask and sells at the bid (the quote rule of Lee and Ready, 1991). A logistic
regression learns how predictive each price position is, even when one side of the book is missing.
"""

from __future__ import annotations

from pyspark.ml import Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.models.training import (
    feature_vector,
    fit_logistic,
    predicted_probability,
)


def known_side() -> Column:
    """Return the side if it is exactly ``BID`` or ``ASK``, otherwise null."""
    return F.when(F.col("ask_bid").isin("BID", "ASK"), F.col("ask_bid"))


def train_side_model(trades: DataFrame) -> Model:
    """Fit the classifier on trades with a known side."""
    labelled = trades.filter(known_side().isNotNull())
    return fit_logistic(labelled, _book_features(), known_side() == "BID")


def with_inferred_side(trades: DataFrame, model: Model) -> DataFrame:
    """Add ``buy_probability`` and ``predicted_side``, ignoring the reported side."""
    scored = model.transform(trades.select("*", feature_vector(_book_features())))
    scored = scored.select(
        *trades.columns, predicted_probability().alias("buy_probability")
    )
    is_buy = F.col("buy_probability") >= 0.5
    return scored.withColumn("predicted_side", F.when(is_buy, "BID").otherwise("ASK"))


def infer_sides(trades: DataFrame, cutoff_ms: int) -> DataFrame:
    """Train on the known sides before the cutoff, and infer the side of every other trade."""
    is_training = known_side().isNotNull() & (F.col("trade_timestamp") < cutoff_ms)
    model = train_side_model(trades.filter(is_training))
    return (
        with_inferred_side(trades.filter(~is_training), model)
        .withColumn("known_side", known_side())
        .select(
            "code", "sequential_id", "known_side", "buy_probability", "predicted_side"
        )
    )


def impute_sides(trades: DataFrame) -> DataFrame:
    """Impute missing or invalid sides using a model trained on the known sides."""
    inferred = with_inferred_side(trades, train_side_model(trades))
    imputed = inferred.withColumn("ask_bid", F.coalesce(known_side(), "predicted_side"))
    return imputed.select(*trades.columns)


def _book_features() -> list[Column]:
    """Build features that describe the trade price relative to the best bid and ask.

    There are only a few dozen distinct combinations, so any number of trades reduces to a few
    dozen weighted training rows.
    """
    price, ask, bid = (
        F.when(F.col(name) > 0, F.col(name))
        for name in ("trade_price", "best_ask_price", "best_bid_price")
    )
    is_inside_spread = (bid < price) & (price < ask)
    is_crossed = bid > ask
    return [
        price == ask,
        price > ask,
        price == bid,
        price < bid,
        F.when(is_inside_spread, F.round((2 * price - ask - bid) / (ask - bid), 1)),
        is_crossed & (price == ask),
        is_crossed & (price == bid),
    ]
