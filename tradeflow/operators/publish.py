"""Format rankings for publishing, and parse the posts sent to leaderboard pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.display import (
    format_fixed_point,
    rank_to_medal,
    format_ranking_json,
    format_ranking_line,
)
from tradeflow.functions.json_values import (
    with_column_evaluated_once,
    integer_or_null,
    get_json_field,
    number_or_null,
    parse_whole_json,
    string_or_null,
)
from tradeflow.operators.ranking import drop_empty_rankings
from tradeflow.session import checkpointed, ensure_parallelism

POST_ORDER = ("posted_at", "post_id")
MESSAGE_FIELDS = "message_key string, message_value string, entry_count int"
# Default document that a board serves until it receives its first post.
BLANK_DOCUMENT = '{"windowStart":0,"windowEnd":0,"entries":[]}'

_DISPLAYED_DECIMALS = {"volume": 2, "amount": 0, "metric": 2}

# Variant parsing reads -0.0 as a decimal, which has no negative zero, but -0.0e0 as a double.
_NEGATIVE_ZERO = r'("(?:volume|amount|metric)"\s*:\s*-0\.0+)(?![0-9eE])'


def format_log_lines(rankings: DataFrame) -> DataFrame:
    """Drop empty rankings and replace ``entries`` with a formatted log ``line``."""
    if "window_end" not in rankings.schema["entries"].dataType.elementType.names:
        window_end = F.col("window_end")
        entries_with_window_end = F.transform(
            "entries", lambda entry: entry.withField("window_end", window_end)
        )
        rankings = rankings.withColumn("entries", entries_with_window_end)
    return (
        drop_empty_rankings(rankings)
        .withColumn("line", format_ranking_line())
        .drop("entries")
    )


def serialise_rankings(rankings: DataFrame) -> DataFrame:
    """Drop empty rankings and replace the window bounds and entries with a keyed JSON message."""
    message_columns = {
        "message_key": F.col("window_end").cast("string"),
        "message_value": format_ranking_json(),
        "entry_count": F.size("entries"),
    }
    return (
        drop_empty_rankings(rankings)
        .withColumns(message_columns)
        .drop("window_start", "window_end", "entries")
    )


def parse_posts(posts: DataFrame) -> DataFrame:
    """Parse each post body, adding ``is_accepted``, window bounds, ``entries`` and ``entry_count``.

    Any valid JSON is accepted without schema validation. Non-integer bounds default to 0, and
    ``entries`` is null unless the body contains an ``entries`` array.
    """
    body = F.regexp_replace("body", _NEGATIVE_ZERO, "$1e0")
    parsed = with_column_evaluated_once(
        ensure_parallelism(posts), "json", parse_whole_json(posts.sparkSession, body)
    )
    bounds = {
        name: F.coalesce(integer_or_null(get_json_field("json", key)), F.lit(0))
        for name, key in (("window_start", "windowStart"), ("window_end", "windowEnd"))
    }
    entries = F.try_variant_get("json", "$.entries", "array<variant>")
    return (
        parsed.withColumns(
            {"is_accepted": F.isnotnull("json"), **bounds, "entries": entries}
        )
        .withColumn("entry_count", F.coalesce(F.array_size("entries"), F.lit(0)))
        .drop("json")
    )


def build_served_documents(posts: DataFrame) -> DataFrame:
    """Apply `parse_posts` and add the ``document`` that a board serves after an accepted post."""
    document = (
        F.when(~F.col("is_accepted"), BLANK_DOCUMENT)
        .when(F.col("body").rlike(r"\A\s*\{"), F.col("body"))
        .otherwise("{}")
    )
    return parse_posts(posts).withColumn("document", document).drop("body", "entries")


def build_display_rows(posts: DataFrame) -> DataFrame:
    """Build display rows for accepted posts; ``is_current`` marks each board's latest post."""

    def parse_entry(entry: Column) -> Column:
        return F.struct(
            integer_or_null(get_json_field(entry, "rank"), "int").alias("rank"),
            string_or_null(get_json_field(entry, "code")).alias("code"),
            *(
                number_or_null(get_json_field(entry, key)).alias(key)
                for key in _DISPLAYED_DECIMALS
            ),
        )

    # Checkpoint the typed entries because finding the latest posts reads these rows again.
    parsed = parse_posts(posts).filter("is_accepted").drop("body")
    accepted = checkpointed(
        parsed.withColumn("entries", F.transform("entries", parse_entry))
    )
    latest_posts = accepted.groupBy("board_id").agg(
        F.max(F.struct(*POST_ORDER)).post_id.alias("post_id"),
        F.lit(True).alias("is_current"),
    )
    entries = accepted.join(latest_posts, ["board_id", "post_id"], "left").select(
        "*", F.posexplode("entries").alias("index", "cells")
    )
    return entries.select(
        "post_id",
        (F.col("index") + 1).alias("position"),
        "board_id",
        "window_start",
        "window_end",
        "entry_count",
        "cells.rank",
        "cells.code",
        *(
            format_fixed_point(F.col("cells")[key], decimals).alias(f"{key}_text")
            for key, decimals in _DISPLAYED_DECIMALS.items()
        ),
        rank_to_medal(F.col("cells.rank")).alias("medal"),
        F.isnotnull("is_current").alias("is_current"),
    )
