"""Test winnowing-based decontamination against brute-force word n-gram matching."""

import random
import re

import pytest

from quotemill.catalog import load_sql
from quotemill.llm import decontamination
from quotemill.llm.decontamination import (
    benchmark_overlap,
    drop_contaminated,
    find_contamination,
    apply_bloom_filter,
)
from tests.builders import make_dataframe
from tests.compare import as_tuples, assert_same_rows, run_sql
from tests.llm.brute_force import leaks
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    make_edge_case_rows,
    generate_text,
)


def benchmark(spark, items):
    return make_dataframe(spark, "item_id bigint, text string", items)


def assert_matches_brute_force(spark, texts, items):
    actual = collect_by_doc_id(
        find_contamination(documents(spark, texts), benchmark(spark, items))
    )
    assert actual.keys() == texts.keys()
    for doc_id, (num_words, hit_positions, item_ids) in leaks(texts, items).items():
        row = actual[doc_id]
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            num_words,
            len(hit_positions),
            item_ids,
        )
        assert [
            pos for span in row["spans"] for pos in range(span["start"], span["end"])
        ] == hit_positions


def test_sample_corpus_matches_reference_sql_without_python_udfs(
    spark, datasets, capsys
):
    result_df = benchmark_overlap(spark, datasets["sample"])
    assert_same_rows(
        result_df, run_sql(load_sql("benchmark_overlap"), datasets["sample"])
    )
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


@pytest.mark.usefixtures("any_plans")
@pytest.mark.parametrize("item_lengths", [[10, 11, 25], [1, 3, 4, 5, 7, 9, 14]])
def test_handles_hash_ties_from_small_vocabulary(spark, item_lengths):
    rng = random.Random(2)

    def generate_repetitive_text(num_words):
        return " ".join(rng.choices(["a", "B", "é"], [6, 3, 1], k=num_words))

    texts = {
        doc_id: generate_repetitive_text(rng.randrange(80)) for doc_id in range(300)
    }
    items = [
        (item_id, generate_repetitive_text(length))
        for item_id, length in enumerate(item_lengths * 4)
    ]
    assert_matches_brute_force(spark, texts, [*items, (99, "a " * 12)])


def test_detects_min_length_overlap_at_any_offset_and_ignores_shorter(spark):
    item_words = generate_text("item", 30).split()
    texts = {
        100 * length
        + start: f"{generate_text(start, start)} {'-'.join(item_words[start:][:length]).upper()}"
        for start in range(20)
        for length in (9, 10)
    }
    assert_matches_brute_force(spark, texts, [(1, " ".join(item_words))])
    clean_df = drop_contaminated(
        documents(spark, texts), benchmark(spark, [(1, " ".join(item_words))])
    )
    assert sorted(collect_by_doc_id(clean_df)) == list(range(900, 920))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "SIEVE_SLOTS", 256)
    fingerprints_df = spark.range(50_000).selectExpr(
        "xxhash64(id) AS fingerprint", "id AS window"
    )
    known_df = fingerprints_df.where("window BETWEEN 1 AND 999").select("fingerprint")
    candidates = set(
        apply_bloom_filter(fingerprints_df, known_df).toArrow()["window"].to_pylist()
    )
    assert candidates >= set(range(1_000))
    assert len(candidates) < 1_700


def test_handles_edge_case_rows(spark):
    tail = " ".join(generate_text("long", 120_000).split()[-10:])
    items = [
        (10, tail),
        (9, tail),
        (9, tail),
        (None, generate_text("twice", 12)),
        (1, None),
        (2, "émile"),
    ]
    result_df = find_contamination(
        documents(spark, make_edge_case_rows()), benchmark(spark, items)
    ).drop("spans")
    assert as_tuples(result_df) == [
        (None, 60, 0, []),
        *((doc_id, 0, 0, []) for doc_id in (1, 2, 3)),
        (4, 4, 0, []),
        (5, 120_000, 10, ["10", "9"]),
        (6, 60, 12, []),
    ]


def test_handles_empty_inputs(spark):
    assert_matches_brute_force(spark, {1: generate_text(1, 20)}, [])
    assert_matches_brute_force(spark, {}, [(1, generate_text(1, 20))])
