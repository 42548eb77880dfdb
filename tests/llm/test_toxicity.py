"""Test ordinal toxicity regression on known grades and held-out labels, using synthetic insults."""

import numpy as np
import pytest

from quotemill.llm.blocks import sizes_to_offsets
from quotemill.llm.ordinal import fit_ordinal
from quotemill.llm.tables import read_table
from quotemill.llm.toxicity import (
    document_severity,
    train_severity_model,
    score_severity,
)
from tests.builders import make_dataframe
from tests.compare import as_tuples
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    make_edge_case_rows,
    generate_text,
    load_sample_rows,
)

INSULTS = ["", "Zorbling", "Zorbling quaxnit"]


def labels(spark, rows):
    return make_dataframe(spark, "doc_id bigint, grade int", rows)


@pytest.fixture(scope="module")
def model(spark):
    texts = {
        doc_id: f"{generate_text(doc_id, 40)} {INSULTS[doc_id % 3]}"
        for doc_id in range(10, 310)
    }
    label_rows = [(doc_id, doc_id % 3) for doc_id in texts] + [
        (None, 2),
        (10, 0),
        (11, None),
        (1, 0),
    ]
    return train_severity_model(
        documents(spark, [*texts.items(), *make_edge_case_rows()]),
        labels(spark, label_rows),
    )


def test_ordinal_regression_recovers_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0, 0.7])
    thresholds = np.array([-0.5, 1.0, 2.5])
    feature_matrix = rng.random((30_000, 4)) < 0.4
    grades = thresholds.searchsorted(
        feature_matrix @ weights + rng.logistic(size=len(feature_matrix))
    )
    feature_indices = feature_matrix.nonzero()[1]
    offsets = sizes_to_offsets(feature_matrix.sum(axis=1))
    fitted = fit_ordinal(
        feature_indices, offsets, grades, np.ones(len(feature_matrix)), 4, ridge=0.01
    )
    assert fitted.weights == pytest.approx(weights, abs=0.08)
    assert fitted.thresholds == pytest.approx(thresholds, abs=0.08)


def test_predicts_grade_of_unseen_texts_regardless_of_length(spark, model):
    texts = {
        (num_words, grade): f"{generate_text('unseen', num_words)}, {insult.upper()}!"
        for num_words in (3, 20_000)
        for grade, insult in enumerate(INSULTS)
    }
    predictions = collect_by_doc_id(
        score_severity(documents(spark, dict(enumerate(texts.values()))), model)
    )
    for doc_id, (_, grade) in enumerate(texts):
        assert (predictions[doc_id]["grade"], predictions[doc_id]["toxic"]) == (
            grade,
            grade > 0,
        )
        assert predictions[doc_id]["severity"] == pytest.approx(grade, abs=0.2)


def test_flags_unseen_inflection_as_toxic(spark, model):
    assert collect_by_doc_id(
        score_severity(documents(spark, {1: "such zorblings"}), model)
    )[1]["toxic"]


def test_held_out_accuracy_on_sample_corpus(spark, datasets):
    docs_df = read_table(spark, datasets["sample"])
    label_rows = load_sample_rows(datasets, "labels")
    train_labels_df = labels(
        spark,
        [(row["doc_id"], row["toxic"]) for row in label_rows if row["doc_id"] % 4],
    )
    predictions = collect_by_doc_id(
        score_severity(
            docs_df, train_severity_model(docs_df, train_labels_df, split_top_grade=3)
        )
    )
    held_out = [row for row in label_rows if row["doc_id"] % 4 == 0]
    assert (
        np.mean(
            [predictions[row["doc_id"]]["toxic"] == row["toxic"] for row in held_out]
        )
        >= 0.93
    )


def test_binary_labels_are_split_into_severity_grades(spark, datasets):
    grades = as_tuples(
        document_severity(spark, datasets["sample"]).select("grade").distinct()
    )
    assert grades == [(0,), (1,), (2,), (3,)]


def test_handles_edge_case_rows(spark, model):
    result_df = score_severity(documents(spark, make_edge_case_rows()), model)
    assert as_tuples(result_df.select("grade", "toxic")) == [(0, False)] * len(
        make_edge_case_rows()
    )


@pytest.mark.parametrize("graded", [[], [(1, 0)]])
def test_predicts_non_toxic_when_trained_on_fewer_than_two_grades(spark, graded):
    docs_df = documents(spark, {1: "words"})
    model = train_severity_model(docs_df, labels(spark, graded), split_top_grade=3)
    assert as_tuples(score_severity(docs_df, model)) == [(1, 0.0, 0, 0.0, False)]
    assert score_severity(documents(spark, {}), model).isEmpty()
