"""Tests that the tick log deduplicates ticks and reads each batch only once.

All ticks in these tests are synthetic.
"""

from quotemill import schemas
from quotemill.streaming.board import TickBars
from quotemill.streaming.state import TickLog
from tests.builders import day, make_dataframe, make_timestamp
from tests.compare import as_tuples


def tick(tick_id, price, symbol="A"):
    return (
        tick_id,
        symbol,
        price,
        1,
        make_timestamp(0, "10:01"),
        make_timestamp(0, "10:01"),
    )


def test_bars_read_each_batch_once_despite_duplicate_and_invalid_ticks(
    spark, warehouse
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(record_batches):
        for batch in record_batches:
            rows_read.add(batch.num_rows)
            yield batch

    invalid_ticks = [
        tick(7, None),
        tick(8, 1.0, None),
        (9, "A", 1.0, 1, None, make_timestamp(0)),
    ]
    batches = [
        invalid_ticks,
        [tick(1, 5.0), tick(1, 5.0)],
        [],
        [tick(1, 5.0), tick(2, 6.0)],
    ]
    job = TickBars(warehouse)
    for batch_index, rows in enumerate(batches):
        ticks_df = make_dataframe(spark, schemas.BOARD_TICKS, rows).mapInArrow(
            count_rows, schemas.BOARD_TICKS
        )
        job.absorb(ticks_df.withColumnRenamed("sym", "symbol"), f"batch-{batch_index}")
    assert as_tuples(job.result()) == [
        ("A", make_timestamp(0, "10:00"), 5.0, 6.0, 5.0, 6.0, 2, 0)
    ]
    assert rows_read.value == sum(map(len, batches))


def test_replayed_batch_returns_same_deduplicated_ticks(spark, warehouse):
    tick_log = TickLog(warehouse, "ticks")

    def deduplicate_batch(batch_id, *tick_ids):
        rows = [(tick_id, day(0), 100) for tick_id in tick_ids]
        ticks_df = make_dataframe(
            spark, "tick_id bigint, date date, arrival_second bigint", rows
        )
        return as_tuples(
            tick_log.first_deliveries(ticks_df, batch_id).select("tick_id")
        )

    assert deduplicate_batch("first", 1, 1) == [(1,)]
    assert deduplicate_batch("second", 1, None) == [(None,)]
    assert (
        deduplicate_batch("third", 1, 2) == deduplicate_batch("third", 1, 2) == [(2,)]
    )
