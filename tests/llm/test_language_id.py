"""Test language identification on held-out and mixed-language texts, using synthetic languages."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from quotemill.llm.blocks import sizes_to_offsets
from quotemill.llm.language_id import (
    document_languages,
    filter_by_language_score,
    detect_language,
    train_language_model,
)
from quotemill.llm.viterbi import viterbi_decode
from tests.compare import as_tuples
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    make_edge_case_rows,
    load_sample_rows,
)

SYLLABLES = {"aa": "ka lo mi na tu", "bb": "sch ber ung ei ö", "cc": "да не ко ли ст"}


def generate_language_text(language: str, num_words: int, seed: object = 0) -> str:
    rng = random.Random(str(seed))
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    languages = ["aa"] * 30 + ["bb"] * 20 + ["cc"] * 10
    rows = [
        (doc_id, generate_language_text(lang, 50, doc_id), lang)
        for doc_id, lang in enumerate(languages)
    ]
    return train_language_model(
        documents(spark, [*rows, (98, "unlabelled", None), (99, None, "aa")])
    )


def predict_languages(spark, model, texts):
    prediction_col = detect_language(spark, model).alias("found")
    return collect_by_doc_id(
        documents(spark, texts)
        .select("doc_id", prediction_col)
        .select("doc_id", "found.*")
    )


def test_viterbi_finds_optimal_label_sequence():
    offsets = sizes_to_offsets([3, 0, 7, 1, 6, 0])
    penalty = 1.5
    scores = np.random.default_rng(0).normal(scale=2, size=(3, offsets[-1]))

    def score_path(labels, start):
        switches = sum(a != b for a, b in pairwise(labels))
        return (
            sum(scores[label, pos] for pos, label in enumerate(labels, start))
            - penalty * switches
        )

    labels = viterbi_decode(scores, offsets, penalty)
    for start, end in pairwise(offsets):
        best_score = max(
            score_path(path, start) for path in product(range(3), repeat=end - start)
        )
        assert score_path(labels[start:end], start) == pytest.approx(best_score)


def test_held_out_accuracy_on_sample_corpus(spark, datasets):
    predictions = collect_by_doc_id(document_languages(spark, datasets["sample"]))
    held_out = [
        row
        for row in load_sample_rows(datasets)
        if predictions[row["doc_id"]]["held_out"]
    ]
    assert len(held_out) > len(predictions) / 5
    assert (
        np.mean(
            [predictions[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out]
        )
        >= 0.98
    )
    assert all(0 <= row["score"] <= 1 for row in predictions.values())


def test_detects_spans_in_mixed_language_text(spark, model):
    parts = [
        ("bb", generate_language_text("bb", 10)),
        ("cc", generate_language_text("cc", 10)),
        ("aa", generate_language_text("aa", 30).upper()),
    ]
    text = "🙂 " + " — ".join(part for _, part in parts)
    row = predict_languages(spark, model, {1: text})[1]
    assert [
        (span["lang"], text[span["start"] : span["end"]]) for span in row["spans"]
    ] == parts
    assert (row["lang_pred"], row["score"]) == ("aa", pytest.approx(0.6))


def test_single_word_switches_language_only_for_another_known_script(spark, model):
    texts = {
        doc_id: f"{generate_language_text('aa', 10)} {word} {generate_language_text('aa', 10, 1)}"
        for doc_id, word in enumerate(
            [generate_language_text("bb", 1), generate_language_text("cc", 1), "東京"]
        )
    }
    predictions = predict_languages(spark, model, texts)
    span_languages = [
        [span["lang"] for span in predictions[doc_id]["spans"]] for doc_id in texts
    ]
    assert span_languages == [["aa"], ["aa", "cc", "aa"], ["aa"]]


def test_handles_edge_case_rows(spark, model):
    rows = [*make_edge_case_rows(), (7, "12 + 3 ́"), (8, "東京")]
    predictions = predict_languages(spark, model, rows)
    for doc_id in (1, 2, 3, 7):
        assert predictions[doc_id] == {
            "doc_id": doc_id,
            "lang_pred": "und",
            "score": 0,
            "spans": [],
        }
    assert (predictions[8]["lang_pred"], predictions[8]["score"]) == ("aa", 0)

    valid_rows = [
        (None, generate_language_text("aa", 5)),
        (9, generate_language_text("bb", 5)),
        (9, generate_language_text("bb", 5)),
    ]
    filtered_df = filter_by_language_score(
        documents(spark, [*rows[:3], *rows[-2:], *valid_rows]), model
    )
    assert as_tuples(filtered_df) == as_tuples(documents(spark, valid_rows))


def test_texts_without_letters_are_undetermined(spark, model):
    non_alphabetic_texts = {1: None, 2: "", 3: "42"}
    for language_model in (
        model,
        train_language_model(documents(spark, non_alphabetic_texts)),
    ):
        assert {
            row["lang_pred"]
            for row in predict_languages(
                spark, language_model, non_alphabetic_texts
            ).values()
        } == {"und"}


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert filter_by_language_score(documents(spark, {}), model).isEmpty()
    empty_model = train_language_model(documents(spark, {}))
    assert predict_languages(spark, empty_model, {1: "word"})[1]["lang_pred"] == "und"
