"""Test the corpus pipeline per stage and end to end, using injected documents."""

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import corpus_pipeline
from tests.builders import make_dataframe
from tests.compare import as_tuples
from tests.llm.corpus import (
    documents,
    replace_words,
    encode_with_reference_tokenizer,
    make_edge_case_rows,
    generate_text,
    get_tokenizer_path,
)

INJECTED_DOCUMENTS = [
    (10, generate_text("original", 200)),
    (11, generate_text("original", 200).replace(" ", "\n ")),
    (12, replace_words(generate_text("original", 200), [50, 150], 0)),
    (13, f"{generate_text('leak', 100)} {generate_text('item', 10)}"),
    (14, "404 - 500 ..."),
]
DROPPED_IDS_BY_STAGE = {
    "language_id": [1, 2, 3, 14],
    "exact_dedup": [2, 11],
    "near_dedup": [11, 12],
    "decontamination": [13],
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs_df = documents(spark, [*make_edge_case_rows(), *INJECTED_DOCUMENTS])
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    benchmark_df = make_dataframe(
        spark, "item_id bigint, text string", [(1, generate_text("item", 30))]
    )
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return docs_df, str(corpus_dir)


@pytest.mark.parametrize("name", DROPPED_IDS_BY_STAGE)
def test_filter_stage_drops_expected_rows_and_preserves_schema(spark, corpus, name):
    docs_df, corpus_dir = corpus
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, corpus_dir)
    assert filtered_df.dtypes == docs_df.dtypes
    before = set(as_tuples(docs_df))
    after = set(as_tuples(filtered_df))
    assert after <= before
    assert (
        sorted(row[0] for row in before - after if row[0]) == DROPPED_IDS_BY_STAGE[name]
    )


def test_pipeline_packs_documents_that_pass_all_filters(spark, corpus):
    texts = {
        doc_id: text
        for doc_id, text in [*make_edge_case_rows(), *INJECTED_DOCUMENTS]
        if text
    }
    expected_doc_ids = [None, 4, 5, 6, 10]
    expected_tokens = [
        [*ids, 1]
        for ids in encode_with_reference_tokenizer(
            texts[doc_id] for doc_id in expected_doc_ids
        )
    ]
    segments_df = corpus_pipeline.run(spark, corpus[1])
    token_counts_df = segments_df.groupBy("doc_id").sum("length")
    assert as_tuples(token_counts_df) == list(
        zip(expected_doc_ids, map(len, expected_tokens), strict=True)
    )
    stream = b"".join(
        row[-1] for row in as_tuples(segments_df.select("sequence_id", "offset", "ids"))
    )
    assert np.array_equal(np.frombuffer(stream, "<u4"), np.concatenate(expected_tokens))


def test_pipeline_resumes_from_failed_stage(spark, corpus, tmp_path, monkeypatch):
    started_stages = []

    def make_stage(name, condition):
        def apply(spark, docs_df, sf_dir):
            started_stages.append(name)
            return docs_df.filter(condition)

        return name, apply

    stages = [
        make_stage("first", "doc_id > 10"),
        make_stage("second", F.isnull(F.raise_error("stopped"))),
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(PySparkException, match="stopped"):
        corpus_pipeline.run(spark, corpus[1], str(tmp_path))
    stages[1] = make_stage("second", "doc_id < 13")
    resumed_df = corpus_pipeline.run(spark, corpus[1], str(tmp_path))
    assert as_tuples(resumed_df.select("doc_id")) == [(11,), (12,)]
    assert started_stages == ["first", "second", "second"]


def test_handles_empty_corpus(spark, tmp_path):
    assert get_tokenizer_path()
    documents(spark, {}).write.parquet(f"{tmp_path}/documents.parquet")
    make_dataframe(spark, "item_id bigint, text string", []).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
