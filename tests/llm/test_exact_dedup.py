"""Test exact deduplication for both heavy-hitter and low-frequency keys."""

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from quotemill.catalog import load_sql
from quotemill.llm import exact_dedup
from tests.compare import as_tuples, assert_same_rows, run_sql
from tests.llm.corpus import documents, make_edge_case_rows


def test_sample_corpus_matches_reference_sql(spark, datasets):
    sample_dir = datasets["sample"]
    expected = run_sql(load_sql("exact_copies"), sample_dir)
    assert_same_rows(exact_dedup.exact_copies(spark, sample_dir), expected)


def test_misra_gries_summary_respects_size_and_error_bounds():
    digests = [
        str(int(random.Random(n).paretovariate(0.5))).encode() for n in range(5_000)
    ]
    batches = pa.table({"digest": digests}).to_batches(300)
    [summary] = exact_dedup.misra_gries(batches, counters=9)
    estimated_counts = Counter(
        dict(zip(summary["digest"].to_pylist(), summary["rows"], strict=True))
    )
    assert len(estimated_counts) <= 9
    for digest, true_count in Counter(digests).items():
        assert true_count - len(digests) / 10 <= estimated_counts[digest] <= true_count


def test_skewed_key_is_deduplicated_across_multiple_partitions(spark):
    docs_df = spark.range(3_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 1, 'hot  text', string(id div 3)) AS text"
    )
    labelled_df = exact_dedup.label_exact_duplicates(docs_df).withColumn(
        "task", F.spark_partition_id()
    )
    rows = as_tuples(labelled_df.select("doc_id", "keep_id", "group_size", "task"))
    assert [row[:3] for row in rows] == [
        (n, 1, 1_000) if n % 3 == 1 else (n, n - n % 3, 2) for n in range(3_000)
    ]
    assert (
        len({partition_id for _, keep_id, _, partition_id in rows if keep_id == 1}) > 1
    )
    assert exact_dedup.drop_exact_duplicates(docs_df).count() == 1_001


def test_normalizes_only_ascii_whitespace(spark):
    texts = ["a b", "a\tb", "a \r\n b", " a b", "a b", "A b", "\x0ba b"]
    labelled_df = exact_dedup.label_exact_duplicates(
        documents(spark, dict(enumerate(texts)))
    )
    assert [keep_id for _, keep_id in as_tuples(labelled_df["doc_id", "keep_id"])] == [
        0,
        0,
        0,
        3,
        4,
        5,
        3,
    ]


def test_handles_edge_case_rows(spark):
    docs_df = documents(spark, make_edge_case_rows())
    assert as_tuples(
        exact_dedup.label_exact_duplicates(docs_df).drop("text_sha256")
    ) == [
        (None, None, 1, True),
        (None, 1, 3, False),
        (1, 1, 3, True),
        (2, 1, 3, False),
        *((doc_id, doc_id, 1, True) for doc_id in (3, 4, 5)),
        *[(6, 6, 2, True)] * 2,
    ]
    deduplicated_df = exact_dedup.drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert as_tuples(deduplicated_df.select("doc_id")) == [
        (None,),
        (1,),
        (3,),
        (4,),
        (5,),
        (6,),
    ]


def test_handles_empty_input(spark):
    assert exact_dedup.label_exact_duplicates(documents(spark, {})).isEmpty()
