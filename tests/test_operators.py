"""Test the distributed operators against single-node reference results."""

import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quotemill import schemas
from quotemill.functions.dates import weekdays_between
from quotemill.market.comovement import correlate_members, watchlist_correlations
from quotemill.operators import components, repeats, skew
from quotemill.operators.components import connected_components
from quotemill.operators.history import load_sessions
from quotemill.operators.membership import get_current_members
from quotemill.operators.ranking import exact_median, with_position
from quotemill.quality.fact_checks import audit_unsettled_facts
from quotemill.sources.inputs import WATCHLISTS
from quotemill.sources.scratch import materialize, new_scratch_path
from tests.builders import make_daily_rows, day, make_dataframe, write_inputs
from tests.compare import as_tuples, assert_same_rows


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which a third of the rows are duplicates with key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session.range(90_000, numPartitions=16).select(key.alias("key"))


def test_only_hot_key_is_detected_as_skewed(lopsided):
    non_skewed_df, skewed_df = skew.split_skewed_keys(lopsided, ["key"])
    assert as_tuples(skewed_df.groupBy("key").count()) == [(0, 30_000)]
    assert skew.split_skewed_keys(non_skewed_df, ["key"])[1] is None


def test_dominant_key_does_not_mask_smaller_skewed_key(spark, monkeypatch):
    monkeypatch.setattr(skew, "MIN_CROWD", 1)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2_000)
    df = session.range(800_000).selectExpr(
        "if(id < 400000, 0, greatest(id, 400400)) AS key"
    )
    _, skewed_df = skew.split_skewed_keys(df, ["key"])
    assert set(skewed_df.toArrow()["key"].to_pylist()) == {0, 400_400}


def test_salted_join_spreads_duplicate_rows_across_partitions(spark, lopsided):
    lookup_df = spark.range(90_000).select(F.col("id").alias("key")).hint("merge")
    joined_df = skew.salted_join(lopsided, lookup_df, ["key"])
    assert as_tuples(joined_df) == as_tuples(lopsided)
    partition_ids_df = (
        joined_df.withColumn("task", F.spark_partition_id())
        .filter("key = 0")
        .select("task")
    )
    assert len(set(as_tuples(partition_ids_df))) > 1


def test_pairs_of_heavily_duplicated_day_are_spread_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(repeats, "TILE_ROWS", 50)
    history_df = make_dataframe(
        spark,
        schemas.QUOTE,
        [*make_daily_rows("A", [7]) * 400, *make_daily_rows("B", [8, 9])],
    )
    pairs_df = repeats.enrich_with_duplicates(history_df).select(F.spark_partition_id())
    rows_per_partition = Counter(as_tuples(pairs_df))
    assert rows_per_partition.total() == 400**2 + 2
    assert max(rows_per_partition.values()) < 400**2 / 3


def test_audit_counts_duplicate_pairs_without_materializing_them(spark, tmp_path):
    tables = {"quote_history": make_daily_rows("A", [7]) * 200_000}
    audit_df = audit_unsettled_facts(spark, write_inputs(tmp_path, tables))
    assert as_tuples(audit_df) == [(day(0), 1, 0, 200_000**2 - 1, 0, 0, 0)]


def test_positions_and_medians_are_correct_across_partitions(spark):
    rng = random.Random(0)
    sizes = enumerate([1, 2, 901])
    rows = [
        (group, rng.randrange(50), tie) for group, size in sizes for tie in range(size)
    ]
    df = make_dataframe(spark, "grp int, value int, tie int", rows)
    group_counts, expected = Counter(), []
    for row in sorted(rows):
        expected.append((*row, group_counts[row[0]]))
        group_counts[row[0]] += 1
    ranked_df = with_position(df, ["grp"], ["value", "tie"])
    assert as_tuples(ranked_df.select(*df.columns, "position")) == expected
    medians = [
        (group, statistics.median(v for g, v, _ in rows if g == group))
        for group in group_counts
    ]
    assert as_tuples(exact_median(df, ["grp"], "value", "tie")) == medians


@pytest.mark.parametrize("edges_per_task", [0, 40, 1_000])
def test_connected_components_of_chain_and_star_graphs(
    spark, monkeypatch, edges_per_task
):
    monkeypatch.setattr(components, "EDGES_PER_TASK", edges_per_task)
    chain = [(f"chain{n}", f"chain{n + 1}") for n in range(150)]
    star = [("star", f"star{n}") for n in range(150)]
    components_df = connected_components(
        make_dataframe(spark, "a string, b string", [*chain, *star, ("x", "y")])
    )
    sizes_df = (
        components_df.groupBy("component")
        .agg(F.min("node"), F.count("*"))
        .drop("component")
    )
    assert as_tuples(sizes_df) == [("chain0", 151), ("star", 151), ("x", 2)]


def test_correlations_are_independent_of_block_size(spark, datasets):
    data_dir = datasets["odd"]
    members_df = get_current_members(WATCHLISTS.read(spark, data_dir))
    blockwise_df = correlate_members(
        load_sessions(spark, data_dir), members_df, block_symbols=3
    )
    assert_same_rows(blockwise_df, watchlist_correlations(spark, data_dir))


def test_weekdays_between_matches_brute_force_count(spark):
    date_ranges = [
        (day(first), day(first + length)) for first in range(7) for length in range(16)
    ]
    counts_df = make_dataframe(spark, "first date, last date", date_ranges).select(
        "*", weekdays_between(F.col("first"), F.col("last"))
    )
    for first, last, count in as_tuples(counts_df):
        offsets = range((last - first).days + 1)
        assert count == sum((first.weekday() + offset) % 7 < 5 for offset in offsets)


def test_scratch_files_use_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert materialize(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    assert new_scratch_path(spark, "trial").startswith(checkpoint_dir)
