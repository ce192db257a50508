"""Feed monitoring jobs: raw landing, health metrics and heavy hitter detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.functions.clock import period_start, utc_date
from tradeflow.session import checkpointed
from tradeflow.settings import MINUTE_MS
from tradeflow.sources.stores import MergeTable
from tradeflow.streaming.admission import MessageAdmission
from tradeflow.streaming.job import FileSinkJob, StreamJob

_MESSAGE_STATUSES = ("rejected", "repeat", "late", "on_time")
_HEALTH_COUNTS = (
    "message_count",
    "payload_bytes",
    *(f"{status}_count" for status in _MESSAGE_STATUSES),
)


class LandingJob(FileSinkJob):
    """Writes every raw topic record to storage for replay, partitioned by broker date."""

    partition_by = ("broker_date",)

    def transform(self, stream: DataFrame) -> DataFrame:
        broker_ms = F.unix_millis("broker_time")
        return stream.select(
            "message_id",
            "topic_partition",
            "partition_offset",
            broker_ms.alias("broker_ms"),
            utc_date(broker_ms).alias("broker_date"),
            "payload",
        )


class FeedHealthJob(StreamJob):
    """Counts rejected, duplicate, late and on-time messages per minute of arrival.

    A message is late if the watermark had already passed its trade's minute when it arrived.
    """

    def __init__(self, admission: MessageAdmission, folder: str) -> None:
        messages = admission.admitted.stream().unionByName(
            admission.quarantine.stream(), allowMissingColumns=True
        )
        super().__init__(messages, folder)
        count_fields = ", ".join(f"{name} bigint" for name in _HEALTH_COUNTS)
        schema = f"broker_date date, minute_start bigint, {count_fields}"
        self.counts = MergeTable(self.spark, self.path("counts"), schema, "broker_date")

    def transform(self, stream: DataFrame) -> DataFrame:
        status = (
            F.when(F.isnotnull("reason"), "rejected")
            .when(F.col("is_repeat"), "repeat")
            .when(
                F.col("trade_timestamp") < period_start("watermark_ms", MINUTE_MS),
                "late",
            )
            .otherwise("on_time")
        )
        return stream.select(
            period_start("received_ms", MINUTE_MS).alias("minute_start"),
            F.coalesce("payload_bytes", F.lit(0)).alias("payload_bytes"),
            status.alias("verdict"),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("minute_start").agg(
            F.count("*").alias("message_count"),
            F.sum("payload_bytes").alias("payload_bytes"),
            *(
                F.count_if(F.col("verdict") == status).alias(f"{status}_count")
                for status in _MESSAGE_STATUSES
            ),
        )
        counts_with_date = counts.withColumn("broker_date", utc_date("minute_start"))
        self.counts.merge(
            checkpointed(counts_with_date), _merge_health_counts, batch_id
        )

    def minutes(self) -> DataFrame:
        return self.counts.read().drop("broker_date")


def _merge_health_counts(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in _HEALTH_COUNTS)
    return stored.unionByName(arrived).groupBy("broker_date", "minute_start").agg(*sums)


class HeavyMarketsJob(StreamJob):
    """Tracks the most frequent markets in the feed, storing at most ``counters`` rows per day.

    The rows are a Misra-Gries summary, merged as in Agarwal et al., "Mergeable Summaries" (2012):
    sum the counts, keep the top ``counters`` and subtract the largest evicted count. Estimates
    never overcount, and undercount by at most ``day_rows / (counters + 1)``.
    """

    def __init__(self, source: DataFrame, folder: str, counters: int = 400) -> None:
        super().__init__(source, folder)
        self.counters = counters
        schema = "arrival_date date, code string, row_estimate bigint, day_rows bigint"
        self.summary = MergeTable(
            self.spark, self.path("summary"), schema, "arrival_date"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select(utc_date("received_ms").alias("arrival_date"), "code")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("arrival_date", "code").agg(
            F.count("*").alias("row_estimate")
        )
        self.summary.merge(checkpointed(counts), self._merge_summaries, batch_id)

    def heavy_markets(self, share: float = 0.02) -> DataFrame:
        """Return all markets with at least ``share`` of a day's rows.

        The result may include false positives within the summary's error bound.
        """
        min_share = share - 1 / (self.counters + 1)
        return self.summary.read().filter(
            F.col("row_estimate") >= min_share * F.col("day_rows")
        )

    def _merge_summaries(self, stored: DataFrame, batch_counts: DataFrame) -> DataFrame:
        daily_totals = (
            stored.select("arrival_date", "day_rows")
            .distinct()
            .union(batch_counts.select("arrival_date", "row_estimate"))
            .groupBy("arrival_date")
            .agg(F.sum("day_rows").alias("day_rows"))
        )
        estimate = F.col("row_estimate")
        rank = F.col("place")
        day_window = Window.partitionBy("arrival_date")
        max_evicted_count = F.max(
            F.when(rank > self.counters, estimate).otherwise(0)
        ).over(day_window)
        return (
            stored.drop("day_rows")
            .unionByName(batch_counts)
            .groupBy("arrival_date", "code")
            .agg(F.sum(estimate).alias("row_estimate"))
            .withColumn(
                "place",
                F.row_number().over(day_window.orderBy(estimate.desc(), "code")),
            )
            .filter(rank <= self.counters + 1)
            .withColumn("row_estimate", estimate - max_evicted_count)
            .filter(rank <= self.counters)
            .join(daily_totals, "arrival_date")
        )
