"""Test jump consistent hashing, slot assignment and shard file output."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from quotemill.llm import sharding
from tests.compare import as_tuples
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    make_edge_case_rows,
    load_sample_texts,
)


def compute_reference_shard(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        key = (key * 2862933555777941757 + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(assignments):
    slots_by_shard = defaultdict(list)
    for shard, slot in sorted(assignments):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


@pytest.mark.parametrize("shards", [1, 2, 40, 100_000])
def test_vectorized_jump_hash_matches_scalar_reference(shards):
    keys = np.random.default_rng(0).integers(2**64, size=2_000, dtype="u8")
    expected = [compute_reference_shard(key, shards) for key in keys.tolist()]
    assert sharding.jump_hash(keys, shards).tolist() == expected


def test_assigns_shards_to_sample_corpus(spark, datasets):
    actual = collect_by_doc_id(sharding.document_shards(spark, datasets["sample"]))
    for doc_id, text in load_sample_texts(datasets).items():
        row, text_bytes = actual[doc_id], text.encode()
        assert (row["size"], row["text_crc32"]) == (
            len(text_bytes) + 16,
            zlib.crc32(text_bytes),
        )
        assert row["grown_shard"] in (row["shard"], 40)
    assert {row["shard"] for row in actual.values()} == set(range(40))
    assert_contiguous_slots((row["shard"], row["slot"]) for row in actual.values())


def test_resharding_moves_rows_evenly_and_only_to_new_shards(spark):
    moves = as_tuples(
        sharding.find_moved_rows(spark.range(100_000), 8, 10, "id").drop("row")
    )
    assert {new_shard for _, new_shard in moves} == {8, 9}
    assert list(Counter(moves).values()) == pytest.approx([1_250] * 16, rel=0.12)


def test_assignments_are_independent_of_shuffle_partition_count(spark):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", 61)
    input_dfs = (
        session.range(500).toDF("doc_id") for session in (spark, other_session)
    )
    default_df, other_df = (sharding.assign_shards(df, 3) for df in input_dfs)
    assert sorted(default_df.collect()) == sorted(other_df.collect())


def test_skewed_key_is_assigned_slots_across_multiple_partitions(spark):
    no_coalesce_session = spark.newSession()
    no_coalesce_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    docs_df = no_coalesce_session.range(2_000).selectExpr(
        "id AS doc_id", "'one' AS source"
    )
    sharded_df = sharding.assign_shards(docs_df, 40, "source")
    rows = as_tuples(sharded_df.selectExpr("shard", "slot", "spark_partition_id()"))
    assert [slot for _, slot, _ in rows] == list(range(2_000))
    assert len({partition_id for *_, partition_id in rows}) > 1


def test_edge_case_rows_round_trip_through_shard_files(spark, tmp_path):
    docs_df = documents(spark, make_edge_case_rows())
    sharding.write_shards(docs_df, str(tmp_path / "shards"), 3)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert as_tuples(written_df.select("row.*")) == as_tuples(docs_df)
    assert_contiguous_slots(as_tuples(written_df.select("shard", "slot")))


def test_handles_empty_input(spark):
    assert sharding.assign_shards(documents(spark, {}), 40).isEmpty()
