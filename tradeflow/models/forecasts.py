"""Forecast each market's trade count and top-N membership for the next five minutes.

Each example is a (market, bucket) pair with at least one trade, provided the feed has data in the
next bucket. Features use only the current and earlier buckets. Models are trained on buckets that
end before a cutoff and score the remaining buckets.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.functions.clock import period_end
from tradeflow.functions.sums import stable_sum
from tradeflow.functions.trade import turnover
from tradeflow.models.training import (
    SCORE_DECIMALS,
    feature_vector,
    fit_linear,
    fit_logistic,
    predicted_probability,
)
from tradeflow.operators.flow import flow_sums, to_totals, with_trade_flow, with_metric
from tradeflow.operators.ranking import select_top_entries
from tradeflow.operators.running import (
    make_period_slicer,
    with_running_aggregates,
    total,
)
from tradeflow.session import checkpointed
from tradeflow.settings import DAY_MS, DEFAULT_SETTINGS, MINUTE_MS

BUCKET_MS = 5 * MINUTE_MS
# Rolling average lengths, in buckets: 15 minutes, 1 hour and 6 hours.
_LOOKBACKS = (3, 12, 72)
_EXAMPLE_KEY = ["code", "bucket_end"]


def forecast_activity(trades: DataFrame, cutoff_ms: int) -> DataFrame:
    """Forecast ``next_count`` from the cutoff onward, using ridge regression on log counts."""
    signals = {"activity": F.log1p("trade_count"), "presence": F.lit(1)}
    examples, rolling_features = _build_examples(
        _aggregate_market_buckets(trades), signals, "trade_count", "next_count"
    )
    features = [signals["activity"], F.log1p("closing_count"), *rolling_features]
    is_training = F.col("bucket_end") < cutoff_ms
    model = fit_linear(examples.filter(is_training), features, F.log1p("next_count"))

    scored = model.transform(
        examples.filter(~is_training).select("*", feature_vector(features))
    )
    forecast = F.round(F.greatest(F.expm1("prediction"), F.lit(0.0)), SCORE_DECIMALS)
    return scored.select(
        *_EXAMPLE_KEY, "trade_count", "next_count", forecast.alias("forecast")
    )


class ListingForecast:
    """Logistic regression for top-N membership in the next bucket, saved at ``model_path``."""

    def __init__(
        self, trades: DataFrame, model_path: str, top_n: int = DEFAULT_SETTINGS.top_n
    ) -> None:
        self.model_path = model_path
        buckets = _aggregate_market_buckets(trades)
        scored = with_metric(buckets).select(*_EXAMPLE_KEY, "metric")
        ranks = select_top_entries(scored, ["bucket_end"], top_n)
        buckets = buckets.join(
            ranks.select(*_EXAMPLE_KEY, "rank"), _EXAMPLE_KEY, "left"
        )
        buckets = buckets.withColumn("listed", F.isnotnull("rank").cast("int"))

        signals = {
            "listing": F.col("listed"),
            "activity": F.log1p("trade_count"),
            "buying": F.try_divide("sum_amount", "turnover"),
            "presence": F.lit(1),
        }
        self.examples, rolling_features = _build_examples(
            buckets, signals, "listed", "listed_next"
        )
        self.features = [
            signals["listing"],
            signals["activity"],
            signals["buying"],
            1 / F.col("rank"),
            F.log1p(F.abs("sum_volume")),
            F.log1p("turnover"),
            F.log1p("closing_count"),
            F.log("markets"),
            *rolling_features,
        ]

    def train(self, cutoff_ms: int) -> None:
        """Fit on the examples before the cutoff and save the model."""
        training_examples = self.examples.filter(F.col("bucket_end") < cutoff_ms)
        model = fit_logistic(training_examples, self.features, F.col("listed_next"))
        model.save(self.model_path)

    def score(self, cutoff_ms: int) -> DataFrame:
        """Return the saved model's ``probability`` of ``listed_next`` from the cutoff onward."""
        scoring_examples = self.examples.filter(F.col("bucket_end") >= cutoff_ms)
        model = LogisticRegressionModel.load(self.model_path)
        return model.transform(
            scoring_examples.select("*", feature_vector(self.features))
        ).select(
            F.col("bucket_end").alias("window_end"),
            "code",
            (F.col("listed_next") == 1).alias("listed_next"),
            predicted_probability().alias("probability"),
        )


def _aggregate_market_buckets(trades: DataFrame) -> DataFrame:
    """Aggregate totals, turnover and the final minute's trade count per market and bucket."""
    bucket_end = period_end("trade_timestamp", BUCKET_MS)
    buckets = (
        with_trade_flow(trades)
        .groupBy("code", bucket_end.alias("bucket_end"))
        .agg(
            *flow_sums(),
            stable_sum(F.abs(turnover())).alias("turnover"),
            F.count_if(F.col("trade_timestamp") >= bucket_end - MINUTE_MS).alias(
                "closing_count"
            ),
        )
    )
    return checkpointed(to_totals(buckets))


def _build_examples(
    buckets: DataFrame, signals: Mapping[str, Column], target_col: str, label_col: str
) -> tuple[DataFrame, list[Column]]:
    """Return examples labelled with the next bucket's ``target_col``, and their rolling features.

    Each rolling feature is a signal's mean over the preceding buckets in which the feed had data,
    using 0 where the market had no trades. Feed outages are skipped so that they are not mistaken
    for low market activity.
    """
    bucket_end = F.col("bucket_end")
    active_buckets = buckets.groupBy(bucket_end).agg(F.count("*").alias("markets"))
    numbered_buckets = with_running_aggregates(
        active_buckets,
        {"number": (total, F.lit(1))},
        order=["bucket_end"],
        slices=make_period_slicer("bucket_end", DAY_MS),
    )
    market_window = Window.partitionBy("code")
    rolling_features = {
        f"{name}_{lookback}": F.try_divide(
            F.sum(signal).over(
                market_window.orderBy("number").rangeBetween(-lookback, -1)
            ),
            F.least(F.col("number") - 1, F.lit(lookback)),
        )
        for name, signal in signals.items()
        for lookback in _LOOKBACKS
    }
    next_target = F.max(target_col).over(
        market_window.orderBy("number").rangeBetween(1, 1)
    )
    examples = (
        buckets.join(numbered_buckets, "bucket_end")
        .withColumns({**rolling_features, label_col: F.coalesce(next_target, F.lit(0))})
        .join(
            active_buckets.select((bucket_end - BUCKET_MS).alias("bucket_end")),
            "bucket_end",
            "left_semi",
        )
    )
    return checkpointed(examples), [F.col(name) for name in rolling_features]
