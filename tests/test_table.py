"""Tests for in-place updates to partitioned tables."""

from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from quotemill.sources import layers
from quotemill.sources.files import FileSystem
from quotemill.sources.table import TOMBSTONE_COLUMN, DatePartitionedTable
from tests.builders import day, make_dataframe
from tests.compare import as_tuples, count_rows_by_file

SCHEMA = "date date, value bigint"
INITIAL_ROWS = [(day(0), 1), (day(1), 2), (day(40), 3)]


@pytest.fixture(params=["day", "month"])
def table(request, spark, tmp_path):
    table = layers.KeyedTable(
        spark, f"{tmp_path}/t", SCHEMA, "date", request.param, key=["date"]
    )
    table.rebuild(make_dataframe(spark, SCHEMA, INITIAL_ROWS))
    return table


def read_as_plain_parquet(table) -> list[tuple]:
    return as_tuples(table.spark.read.parquet(table.path).select("date", "value"))


def test_replace_days_preserves_other_days(spark, table):
    updates_df = make_dataframe(spark, SCHEMA, [(day(1), 9), (day(80), 8)])
    table.replace_days([day(1), day(40), day(80)], updates_df)
    assert as_tuples(table.read()) == [(day(0), 1), (day(1), 9), (day(80), 8)]


def test_date_range_read_prunes_partitions(table):
    df = table.read_between(day(35), day(45))
    assert as_tuples(df) == [(day(40), 3)]
    assert len({Path(file).parent for file in df.inputFiles()}) == 1


def test_existing_table_keeps_partition_granularity(spark, table):
    for period in ("day", "month"):
        assert (
            DatePartitionedTable(spark, table.path, SCHEMA, period=period).period
            == table.period
        )


def test_layers_are_append_only_and_compaction_preserves_rows(spark, table):
    counts_before = count_rows_by_file(table.path)
    table.add(make_dataframe(spark, SCHEMA, [(day(0), 7), (day(80), 8)]))
    table.add(make_dataframe(spark, SCHEMA, [(day(0), 9)]))
    table.add(
        make_dataframe(spark, SCHEMA, [(day(40), None)]).withColumn(
            TOMBSTONE_COLUMN, F.lit(True)
        )
    )
    assert counts_before.items() <= count_rows_by_file(table.path).items()

    expected = [(day(0), 9), (day(1), 2), (day(80), 8)]
    assert as_tuples(table.read()) == expected
    table.compact()
    assert as_tuples(table.read()) == read_as_plain_parquet(table) == expected


def test_layer_limit_triggers_compaction(spark, table, monkeypatch):
    monkeypatch.setattr(layers, "MAX_LAYERS", 2)
    for value in range(5):
        table.add(make_dataframe(spark, SCHEMA, [(day(0), value)]))
    assert as_tuples(table.read()) == [(day(0), 4), *INITIAL_ROWS[1:]]
    assert sum(count_rows_by_file(table.path).values()) == len(INITIAL_ROWS) + 1


def test_replacing_a_day_drops_its_layers(spark, table):
    table.add(make_dataframe(spark, SCHEMA, [(day(0), 7), (day(1), 8)]))
    table.replace_days([day(0)], make_dataframe(spark, SCHEMA, [(day(0), 9)]))
    assert as_tuples(table.read()) == [(day(0), 9), (day(1), 8), (day(40), 3)]


def test_upsert_with_same_change_id_is_applied_once(spark, table):
    for value in (7, 8):
        table.add(make_dataframe(spark, SCHEMA, [(day(0), value)]), "same change")
    assert as_tuples(table.read()) == [(day(0), 7), *INITIAL_ROWS[1:]]


def test_evaluation_failure_during_write_leaves_table_unchanged(table):
    failing_expr = F.when(F.col("value") == 3, F.raise_error("lost")).otherwise(0)
    failing_df = table.read().withColumn("value", failing_expr)
    for write in (
        table.rebuild,
        table.add,
        lambda df: table.replace(table.partitions(), df),
    ):
        with pytest.raises(SparkRuntimeException):
            write(failing_df)
        assert as_tuples(table.read()) == INITIAL_ROWS


@pytest.mark.parametrize("as_layer", [False, True])
def test_write_interrupted_during_publish_is_visible_and_recovered(
    spark, table, monkeypatch, as_layer
):
    original_move = FileSystem.move

    def move_with_interrupt(fs, source, target):
        if target.startswith(f"{table.path}/{table.period}={day(80):%Y-%m}"):
            raise KeyboardInterrupt
        original_move(fs, source, target)

    table.add(make_dataframe(spark, SCHEMA, [(day(0), 5)]))
    updates_df = make_dataframe(spark, SCHEMA, [(day(0), 7), (day(80), 8)])
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(FileSystem, "move", move_with_interrupt)
        (
            table.add(updates_df)
            if as_layer
            else table.replace_days([day(0), day(80)], updates_df)
        )

    expected = [(day(0), 7), *INITIAL_ROWS[1:], (day(80), 8)]
    assert as_tuples(table.read()) == expected
    table.add(make_dataframe(spark, SCHEMA, [(day(99), 9)]))
    table.compact()
    assert read_as_plain_parquet(table) == [*expected, (day(99), 9)]
