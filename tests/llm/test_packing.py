"""Test that sequence packing round-trips token IDs losslessly."""

import zlib
from collections import defaultdict

import numpy as np
import pytest

from quotemill.llm.packing import pack_documents, packed_documents, assemble_sequences
from tests.compare import as_tuples
from tests.llm.corpus import (
    documents,
    encode_with_reference_tokenizer,
    make_edge_case_rows,
    generate_text,
    load_sample_texts,
    get_tokenizer_path,
)


def reconstruct_stream(segments_df, sequence_length):
    """Return the segments in token stream order, asserting there are no gaps or overlaps."""
    segments = sorted(
        segments_df.toArrow().to_pylist(),
        key=lambda row: (row["sequence_id"], row["offset"]),
    )
    position = 0
    for segment in segments:
        assert (segment["sequence_id"], segment["offset"]) == divmod(
            position, sequence_length
        )
        assert 0 < segment["length"] <= sequence_length - segment["offset"]
        position += segment["length"]
    return segments


def test_sample_corpus_matches_reference_tokenizer(spark, datasets):
    texts = load_sample_texts(datasets)
    tokens_by_doc_id = dict(
        zip(texts, encode_with_reference_tokenizer(texts.values()), strict=True)
    )
    packed_counts = defaultdict(int)
    for segment in reconstruct_stream(
        packed_documents(spark, datasets["sample"]), 2_048
    ):
        expected_tokens = np.array([*tokens_by_doc_id[segment["doc_id"]], 1], "<u4")
        assert (segment["start"], segment["doc_tokens"]) == (
            packed_counts[segment["doc_id"]],
            len(expected_tokens),
        )
        assert segment["ids_crc32"] == zlib.crc32(
            expected_tokens[segment["start"] :][: segment["length"]]
        )
        packed_counts[segment["doc_id"]] += segment["length"]
    assert list(packed_counts.items()) == sorted(
        (doc_id, len(ids) + 1) for doc_id, ids in tokens_by_doc_id.items()
    )


@pytest.mark.parametrize("order", [["doc_id"], []])
def test_edge_case_rows_round_trip(spark, order):
    expected = encode_with_reference_tokenizer(
        text for _, text in make_edge_case_rows()
    )
    unpacked = []
    for segment in reconstruct_stream(
        pack_documents(documents(spark, make_edge_case_rows()), 100, order=order), 100
    ):
        if segment["start"] == 0:
            unpacked.append([])
        unpacked[-1] += np.frombuffer(segment["ids"], "<u4").tolist()
    assert sorted(unpacked) == sorted([*ids, 1] for ids in expected)


def test_result_is_independent_of_partitioning(spark):
    docs_df = documents(spark, [(i // 2, generate_text(i, i)) for i in range(60)])
    packed_dfs = (
        pack_documents(docs_df.repartition(num_partitions), 64, 1, get_tokenizer_path())
        for num_partitions in (1, 7)
    )
    assert as_tuples(next(packed_dfs)) == as_tuples(next(packed_dfs))


@pytest.mark.parametrize(("documents_count", "last_length"), [(11, 8), (12, 4)])
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, documents_count, last_length
):
    docs_df = documents(spark, dict.fromkeys(range(documents_count)))
    full_sequence, last_sequence = as_tuples(
        assemble_sequences(pack_documents(docs_df, 8, 1, get_tokenizer_path()), 8)
    )
    remainder = documents_count - 8
    assert np.frombuffer(full_sequence[2], "<u4").tolist() == [1] * 8
    assert np.frombuffer(last_sequence[2], "<u4").tolist() == [1] * remainder + [0] * (
        last_length - remainder
    )
    assert last_sequence[3] == [
        {"offset": n, "length": 1, "doc_id": 8 + n, "start": 0}
        for n in range(remainder)
    ]


def test_handles_empty_input(spark):
    assert pack_documents(
        documents(spark, {}), tokenizer_path=get_tokenizer_path()
    ).isEmpty()
