"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random

import pytest

from quotemill.llm.near_dedup import (
    drop_near_duplicates,
    label_near_duplicates,
    near_duplicate_documents,
)
from tests.compare import as_tuples
from tests.llm.brute_force import find_near_duplicate_groups
from tests.llm.corpus import (
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
    load_sample_texts,
)


def compute_expected_rows(texts, shingle_size, threshold):
    groups = find_near_duplicate_groups(texts, shingle_size, threshold).items()
    return sorted(
        (doc_id, num_shingles, keep_id, doc_id == keep_id)
        for doc_id, (num_shingles, keep_id) in groups
    )


def make_overlapping_corpus() -> dict[int, str]:
    rng = random.Random(1)

    def make_variants(seed, count, edit_counts):
        return [
            replace_words(
                generate_text(seed, 150),
                rng.sample(range(150), rng.choice(edit_counts)),
                i,
            )
            for i in range(count)
        ]

    chain_words = generate_text("chain", 700).split()
    texts = [
        # "star" variants link mostly via their original; "orphans" lack one and link only by chance.
        *make_variants("star", 250, [3, 4, 5]),
        generate_text("star", 150),
        *make_variants("orphans", 400, [3, 4]),
        *[generate_text("copied", 80)] * 500,
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 600, 6)),
        *(
            f"{generate_text('template', 60)} {generate_text(i, rng.randrange(30))}"
            for i in range(250)
        ),
    ]
    rng.shuffle(texts)
    return dict(enumerate(texts))


def test_sample_corpus_matches_brute_force(spark, datasets):
    actual = as_tuples(near_duplicate_documents(spark, datasets["sample"]))
    assert actual == compute_expected_rows(load_sample_texts(datasets), 3, 0.85)


@pytest.mark.usefixtures("any_plans")
def test_large_clusters_match_brute_force(spark):
    texts = make_overlapping_corpus()
    actual = as_tuples(label_near_duplicates(documents(spark, texts), 3, 0.85))
    assert actual == compute_expected_rows(texts, 3, 0.85)


def test_similarity_threshold_is_inclusive(spark):
    texts = {
        1: generate_text("a", 104),
        2: generate_text("a", 84),
        3: generate_text("b", 104),
        4: generate_text("b", 83),
    }
    assert as_tuples(
        drop_near_duplicates(documents(spark, texts)).select("doc_id")
    ) == [
        (1,),
        (3,),
        (4,),
    ]


def test_handles_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (7, "A  b"),
        (8, "a\nB"),
        (9, "É"),
        (10, "é"),
        (11, generate_text("nameless", 60)),
    ]
    expected = compute_expected_rows(
        {doc_id: text for doc_id, text in rows if doc_id}, 5, 0.8
    )
    assert as_tuples(label_near_duplicates(documents(spark, rows))) == [
        (None, 0, None, True),
        (None, 56, None, True),
        *sorted([*expected, (6, 56, 6, True)]),
    ]


def test_handles_empty_input(spark):
    assert label_near_duplicates(documents(spark, {})).isEmpty()
