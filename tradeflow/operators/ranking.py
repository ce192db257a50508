"""Dense top-N rankings with a tolerance for ties.

In descending metric order, a new rank starts when a metric is more than `TIE_TOLERANCE` below the
*first* metric of the current rank. Ties are not transitive: 1.2e-9, 0.6e-9 and 0 rank 1, 1 and 2.

An *entries* table has one row per entry, so it supports any number of ties. A *rankings* table has
one row per ranked group, with an ``entries`` array in display order for log lines and messages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.operators.flow import (
    WINDOW_BOUNDS,
    explode_into_windows,
    with_metric,
    with_window_start,
)
from tradeflow.session import checkpointed
from tradeflow.settings import DEFAULT_SETTINGS, Windows

TIE_TOLERANCE = 1e-9
ENTRY_COLUMNS = ("code", "sum_volume", "sum_amount", "metric", "trade_count")

# Grid cells are slightly wider than the tolerance, so one rank covers at most two cells.
_GRID_CELLS_PER_UNIT = 2.0**29


def rank_window_entries(
    totals: DataFrame,
    top_n: int = DEFAULT_SETTINGS.top_n,
    columns: Sequence[str] = ENTRY_COLUMNS,
) -> DataFrame:
    """Apply `select_top_entries` to each window of `tradeflow.operators.flow` totals.

    The candidates are checkpointed, so Spark cannot prune columns for a later ``select``. Pass only
    the required ``columns``, which must include ``code`` and ``metric``.
    """
    return select_top_entries(
        _score_totals(totals).select(*WINDOW_BOUNDS, *columns), WINDOW_BOUNDS, top_n
    )


def rank_windows(totals: DataFrame, top_n: int = DEFAULT_SETTINGS.top_n) -> DataFrame:
    """Return one top-N ranking per window, omitting windows without entries."""
    return _build_rankings(
        _shortlist(_score_totals(totals), WINDOW_BOUNDS, top_n), top_n, ["code"]
    )


def rank_pools(
    totals: DataFrame, windows: Windows, top_n: int, pool_filter: Column | None = None
) -> DataFrame:
    """Return one ranking per pool from `pool_windows`, optionally filtered by ``pool_filter``.

    A total outside the top N of its own window is outside the top N of every pool, so it is pruned
    before pooling.
    """

    def build_pools(df: DataFrame) -> DataFrame:
        pools = pool_windows(df, windows).filter(
            F.lit(True) if pool_filter is None else pool_filter
        )
        return pools.select(*WINDOW_BOUNDS, *ENTRY_COLUMNS, "source_window_end")

    scored = _score_totals(totals)
    prefiltered = build_pools(select_top_candidates(scored, WINDOW_BOUNDS, top_n))
    candidates = _shortlist(build_pools(scored), WINDOW_BOUNDS, top_n, prefiltered)
    return _build_rankings(candidates, top_n, ["code", "source_window_end"])


def pool_windows(totals: DataFrame, windows: Windows) -> DataFrame:
    """Explode window totals into a second sliding window, without aggregating them.

    Each total is assigned to the pools of its own window and of later overlapping windows, so a
    market can appear several times in one ranking. ``source_window_end`` distinguishes these rows.
    """
    source_totals = totals.drop("window_start").withColumnRenamed(
        "window_end", "source_window_end"
    )
    return with_window_start(
        explode_into_windows(source_totals, windows, "source_window_end"), windows
    )


def select_top_entries(
    scored: DataFrame, groups: Sequence[str], top_n: int
) -> DataFrame:
    """Return each group's rows ranked within ``top_n`` by ``metric``, with their rank and position.

    ``position`` is 1-based, ordered by descending metric and then by ``code``, which never affects
    ``rank``. Each group's rank boundaries are computed first and then joined back to its rows, so
    a group's rows are never collected into a single value.
    """
    metric = F.col("metric")
    position_window = Window.partitionBy(*groups).orderBy(metric.desc(), "code")
    previous_metric = F.lag(metric).over(position_window)
    lowest_beyond_tolerance = F.expr(
        f"min(metric) OVER (PARTITION BY {', '.join(groups)} ORDER BY metric DESC "
        f"RANGE BETWEEN UNBOUNDED PRECEDING AND {TIE_TOLERANCE} PRECEDING)"
    )
    # A new rank can start only at the first row that is more than the tolerance below another row.
    is_boundary_candidate = previous_metric.isNull() | (
        (previous_metric != metric)
        & lowest_beyond_tolerance.isNotNull()
        & ~_is_below_with_tolerance(previous_metric, lowest_beyond_tolerance)
    )
    candidates = _shortlist(scored, groups, top_n)
    boundaries = (
        candidates.select(*groups, metric, is_boundary_candidate.alias("may_begin"))
        .filter("may_begin")
        .groupBy(*groups)
        .agg(F.sort_array(F.collect_list(metric), asc=False).alias("metrics"))
        .select(*groups, _rank_boundaries(F.col("metrics"), top_n).alias("_firsts"))
    )
    fields = [name for name in scored.columns if name not in groups]
    return (
        candidates.join(boundaries, list(groups))
        .withColumn("rank", _rank_of(metric, F.col("_firsts")))
        .filter(F.col("rank") <= top_n)
        .select(
            *groups,
            F.row_number().over(position_window).alias("position"),
            "rank",
            *fields,
        )
    )


def select_top_candidates(
    scored: DataFrame, groups: Sequence[str], top_n: int
) -> DataFrame:
    """Return the rows that could rank within ``top_n`` in their group or any superset of it.

    The top N ranks fall within the top 2N grid cells. Spark also applies that limit before the
    shuffle, so a group's low-ranked rows are not all sent to one task. Counting the gaps that are
    guaranteed to start a new rank then prunes large sets of ties just below the cutoff.
    """
    metric = F.col("metric")
    group_window = Window.partitionBy(*groups)
    cell_window = group_window.orderBy(F.rint(metric * _GRID_CELLS_PER_UNIT).desc())
    metric_window = group_window.orderBy(metric.desc())
    return (
        scored.withColumn("_cell", F.dense_rank().over(cell_window))
        .filter(F.col("_cell") <= 2 * top_n)
        .withColumn(
            "_is_gap",
            _is_below_with_tolerance(metric, F.lag(metric).over(metric_window)),
        )
        .withColumn("_gaps", F.count_if("_is_gap").over(metric_window))
        .filter(F.col("_gaps") < top_n)
        .select(*scored.columns)
    )


def explode_entries(rankings: DataFrame) -> DataFrame:
    """Explode rankings into one row per entry, with a 1-based ``position`` and the other columns."""
    ranking_columns = [name for name in rankings.columns if name != "entries"]
    fields = rankings.schema["entries"].dataType.elementType.names
    return rankings.select(
        *ranking_columns, F.posexplode("entries").alias("index", "entry")
    ).select(
        *ranking_columns,
        (F.col("index") + 1).alias("position"),
        *(f"entry.{name}" for name in fields if name not in ranking_columns),
    )


def drop_empty_rankings(rankings: DataFrame) -> DataFrame:
    """Drop rankings with null or empty entries, which are never published."""
    return rankings.filter(F.size("entries") > 0)


def _score_totals(totals: DataFrame) -> DataFrame:
    return with_metric(totals).select(*WINDOW_BOUNDS, *ENTRY_COLUMNS)


def _shortlist(
    scored: DataFrame,
    groups: Sequence[str],
    top_n: int,
    prefiltered: DataFrame | None = None,
) -> DataFrame:
    """Checkpoint the result of `select_top_candidates`, using ``prefiltered`` as input if given."""
    candidates = checkpointed(
        select_top_candidates(
            scored if prefiltered is None else prefiltered, groups, top_n
        )
    )
    # NaN sorts first and ties with every value, so all rows in a group containing NaN get rank 1.
    nan_groups = candidates.filter(F.isnan("metric")).select(*groups)
    if nan_groups.isEmpty():
        return candidates
    nan_group_rows = scored.join(nan_groups, list(groups), "left_semi")
    return checkpointed(
        candidates.join(nan_groups, list(groups), "left_anti").unionByName(
            nan_group_rows
        )
    )


def _build_rankings(
    candidates: DataFrame, top_n: int, tiebreakers: Sequence[str]
) -> DataFrame:
    fields = [name for name in candidates.columns if name not in WINDOW_BOUNDS]
    metric = F.col("metric")
    sort_struct = F.struct(
        ~F.isnan(metric), -metric, *tiebreakers, F.struct(*fields).alias("row")
    )

    def build_entries(boundaries: Column) -> Column:
        def build_entry(row: Column) -> Column:
            rank = _rank_of(row.metric, boundaries).alias("rank")
            return F.struct(rank, *(row[name].alias(name) for name in fields))

        return F.filter(
            F.transform("rows", build_entry), lambda entry: entry.rank <= top_n
        )

    # Pass the rank boundaries as a function argument so they are computed once, not per entry.
    entries = F.transform(
        F.array(_rank_boundaries(F.col("rows.metric"), top_n)), build_entries
    )[0]
    return (
        candidates.groupBy(*WINDOW_BOUNDS)
        .agg(F.sort_array(F.collect_list(sort_struct)).row.alias("rows"))
        .select(*WINDOW_BOUNDS, entries.alias("entries"))
    )


def _rank_boundaries(metrics_desc: Column, top_n: int) -> Column:
    """Return the metric at which each rank starts, up to and including rank ``top_n + 1``."""

    def append_boundary(acc: Column, metric: Column) -> Column:
        is_new_rank = (F.size(acc) <= top_n) & _is_below_with_tolerance(
            metric, F.element_at(acc, -1)
        )
        return F.when(is_new_rank, F.array_append(acc, metric)).otherwise(acc)

    return F.aggregate(metrics_desc, F.array(F.get(metrics_desc, 0)), append_boundary)


def _rank_of(metric: Column, boundaries: Column) -> Column:
    return F.size(F.filter(boundaries, lambda boundary: boundary >= metric))


def _is_below_with_tolerance(metric: Column, other: Column) -> Column:
    # Spark orders NaN above every number; a NaN difference must count as a tie instead.
    return F.nanvl(other - metric, F.lit(0.0)) > TIE_TOLERANCE
