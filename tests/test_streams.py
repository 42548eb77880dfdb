"""Tests that streaming output is independent of arrival order, batching and restarts."""

import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quotemill import schemas
from quotemill.catalog import load_sql
from quotemill.plans.compaction import store_compacted
from quotemill.sources.inputs import HISTORY
from quotemill.sources.warehouse import Warehouse
from quotemill.streaming.board import FeedActivity, LatestQuotes, TickBars
from quotemill.streaming.health import FeedHealth
from quotemill.streaming.job import StreamJob
from quotemill.streaming.quotes import BoardIngest, DailyFacts, LateQuoteMerge
from quotemill.streaming.signals import LiveBreadth, PriceAlerts
from tests.builders import make_dataframe, make_timestamp
from tests.compare import (
    as_tuples,
    assert_same_rows,
    count_rows_by_file,
    run_sql,
    get_selected_cases,
)

QUERY_NAME_BY_JOB = {
    BoardIngest: "stream_board_ingest",
    DailyFacts: "stream_daily_facts",
    LateQuoteMerge: "stream_late_quote_merge",
    LatestQuotes: "stream_latest_quotes",
    TickBars: "stream_tick_bars",
    FeedActivity: "stream_feed_activity",
    LiveBreadth: "stream_live_breadth",
    PriceAlerts: "stream_price_alerts",
}

INVALID_TICKS_SQL = """
    SELECT * FROM board_ticks
    WHERE (sym IS NOT NULL AND quoted_at IS NOT NULL AND last_price > 0 AND last_price < 1e9)
        IS NOT TRUE
"""
INVALID_LATE_QUOTES_SQL = """
    SELECT DISTINCT * FROM late_quotes
    WHERE symbol IS NULL OR quote_date IS NULL OR close_price IS NULL OR close_price <= 0
"""


def run_roughly(
    spark, job_type: type[StreamJob], data_dir: str, folder: Path
) -> StreamJob:
    """Run the job on three files of randomly ordered rows, failing once before a batch commits."""
    warehouse = Warehouse(spark, str(folder / "warehouse"), "month")
    if job_type is LateQuoteMerge:
        store_compacted(warehouse, HISTORY.read(spark, data_dir))
    else:
        warehouse.open_history(HISTORY.read(spark, data_dir))

    class FailingJob(job_type):
        def absorb(self, batch_df, batch_id):
            super().absorb(batch_df, batch_id)
            raise RuntimeError("stopped before the commit")

    feed_table = pq.read_table(f"{data_dir}/{job_type.feed.name}.parquet")
    shuffled_indices = random.Random(3).sample(
        range(feed_table.num_rows), feed_table.num_rows
    )
    input_dir = folder / "inbox"
    input_dir.mkdir()
    for part in range(3):
        pq.write_table(
            feed_table.take(shuffled_indices[part::3]), input_dir / f"{part}.parquet"
        )
        if part == 1:
            with pytest.raises(
                StreamingQueryException, match="stopped before the commit"
            ):
                FailingJob(warehouse).start(str(input_dir)).awaitTermination()
        else:
            job_type(warehouse).start(str(input_dir)).awaitTermination()
    return job_type(warehouse)


@pytest.fixture(scope="module")
def finished(request, spark, datasets, tmp_path_factory):
    cases = (case for case in get_selected_cases(request) if "job_type" in case)
    job_types = dict.fromkeys(case["job_type"] for case in cases)
    with ThreadPoolExecutor(len(job_types)) as pool:
        yield {
            job_type: pool.submit(
                run_roughly,
                spark,
                job_type,
                datasets["odd"],
                tmp_path_factory.mktemp(job_type.name),
            )
            for job_type in job_types
        }


@pytest.mark.parametrize("job_type", QUERY_NAME_BY_JOB)
def test_streaming_output_matches_batch_sql(finished, datasets, job_type):
    expected = run_sql(load_sql(QUERY_NAME_BY_JOB[job_type]), datasets["odd"])
    assert_same_rows(finished[job_type].result().result(), expected)


@pytest.mark.parametrize(
    ("job_type", "kind", "rejects"),
    [
        (LatestQuotes, "ticks", INVALID_TICKS_SQL),
        (
            DailyFacts,
            "drops",
            f"FROM ({load_sql('read_daily_files')}) WHERE status <> 'ok'",
        ),
        (LateQuoteMerge, "late_quotes", INVALID_LATE_QUOTES_SQL),
    ],
    ids=["ticks", "drops", "late_quotes"],
)
def test_each_invalid_row_is_quarantined_once(
    finished, datasets, job_type, kind, rejects
):
    quarantined_df = finished[job_type].result().warehouse.quarantine(kind).read()
    assert quarantined_df.count() == run_sql(rejects, datasets["odd"]).num_rows > 0


@pytest.mark.parametrize("tick_job", [TickBars, FeedActivity, LatestQuotes])
def test_one_late_tick_writes_one_row(spark, warehouse, tick_job):
    def make_ticks(*timestamps):
        rows = [
            (hash(quoted_at), "A", 1.0, 1, quoted_at, make_timestamp(9))
            for quoted_at in timestamps
        ]
        return make_dataframe(spark, schemas.BOARD_TICKS, rows).withColumnRenamed(
            "sym", "symbol"
        )

    job = tick_job(warehouse)
    job.absorb(
        make_ticks(
            *(make_timestamp(n, f"{hour}:00") for n in range(3) for hour in (10, 14))
        ),
        "first",
    )
    counts_before = count_rows_by_file(job.table.path)
    job.absorb(make_ticks(make_timestamp(0, "10:01")), "late")
    counts_after = count_rows_by_file(job.table.path)
    assert counts_before.items() <= counts_after.items()
    assert sum(counts_after.values()) == sum(counts_before.values()) + 1


@pytest.mark.parametrize("job_type", [FeedHealth])
def test_feed_health_approximates_exact_counts(finished, datasets, job_type):
    exact_counts_sql = f"""
        SELECT time_bucket(INTERVAL 15 MINUTE, received_at), count(DISTINCT tick_id),
               count(DISTINCT tick_id) FILTER (tick_id IN (SELECT tick_id FROM ({INVALID_TICKS_SQL}))),
               count(DISTINCT sym), max(epoch(received_at - quoted_at))
        FROM board_ticks GROUP BY 1 ORDER BY 1
    """
    expected = [
        tuple(row.values())
        for row in run_sql(exact_counts_sql, datasets["odd"]).to_pylist()
    ]
    actual = as_tuples(finished[job_type].result().result())
    assert [(row[0], row[-1]) for row in actual] == [
        (row[0], row[-1]) for row in expected
    ]
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row[1:-1] == pytest.approx(expected_row[1:-1], rel=0.05)
