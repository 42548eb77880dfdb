"""Maintain the ``runs`` table, which tracks finished daily runs and their row counts."""

from collections.abc import Collection
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.dates import is_in_dates, is_weekend
from quotemill.operators.history import cumulative_window
from quotemill.plans.star import build_date_dim
from quotemill.sources.board import crawl_date, filter_fetched_on
from quotemill.sources.scratch import materialize
from quotemill.sources.warehouse import Warehouse

WEEKDAY, WEEKEND = "weekday", "weekend"


def get_finished_runs(warehouse: Warehouse) -> dict[date, int]:
    """Map each finished run's date to the cumulative history row count as of that run."""
    if not warehouse.runs.partitions():
        return {}
    return dict(warehouse.runs.read().select("run_date", "history_rows").collect())


def record_runs(
    warehouse: Warehouse, responses: DataFrame, days: Collection[date]
) -> None:
    """Record the runs for ``days`` as finished, with counts of the rows actually written."""
    response_counts = filter_fetched_on(responses, days).select(crawl_date(), F.lit(1))
    _update_run_counts(warehouse, min(days), days, response_counts)


def recount_runs(warehouse: Warehouse, since: date) -> None:
    """Recompute counts for finished runs on or after ``since`` to reflect late-arriving data."""
    if warehouse.runs.partitions():
        _update_run_counts(
            warehouse,
            since,
            [],
            warehouse.runs.read([]).select("run_date", "responses"),
        )


def _update_run_counts(
    warehouse: Warehouse,
    since: date,
    new_days: Collection[date],
    response_counts: DataFrame,
) -> None:
    """Update run counts, starting from the last total before ``since`` to avoid recounting older rows."""
    finished_runs = get_finished_runs(warehouse)
    days = {*new_days, *(day for day in finished_runs if day >= since)}
    if not days:
        return
    base_date = max((day for day in finished_runs if day < since), default=None)
    quotes = warehouse.history.read_runs(
        base_date + timedelta(days=1) if base_date else date.min, max(days)
    )
    existing_runs = warehouse.runs.read_days(days).filter(
        ~is_in_dates("run_date", new_days)
    )
    metrics = {
        "runs": build_date_dim(warehouse.spark, days).select("date", F.lit(1)),
        "responses": existing_runs.select("run_date", "responses").union(
            response_counts
        ),
        "quotes": quotes.select("run_date", F.lit(1)),
        "fact_rows": warehouse.data_fact.read_days(days).select("date", F.lit(1)),
    }
    tagged = (rows.select("*", F.lit(kind)) for kind, rows in metrics.items())
    counts = (
        F.sum(F.expr(f"if(kind = '{kind}', count, 0)")).alias(kind) for kind in metrics
    )
    per_day = (
        reduce(DataFrame.union, tagged)
        .toDF("run_date", "count", "kind")
        .groupBy("run_date")
    )
    # Aggregation leaves one row per run date, so this unpartitioned window fits in a single task.
    total = F.sum("quotes").over(
        cumulative_window(Window.orderBy("run_date"))
    ) + finished_runs.get(base_date, 0)
    branch = F.when(is_weekend("run_date"), WEEKEND).otherwise(WEEKDAY)
    run_stats = per_day.agg(*counts).withColumns(
        {"history_rows": total, "branch": branch}
    )
    warehouse.runs.replace_days(days, materialize(run_stats.filter(F.col("runs") > 0)))
