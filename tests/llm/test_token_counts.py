"""Test the compiled tokenizer transducers against the ``tokenizers`` library."""

import random

import numpy as np
import pyarrow as pa
import pytest

from quotemill.llm import merge_transducer
from quotemill.llm.token_counts import count_tokens, document_token_counts
from quotemill.llm.tokenizer import Tokenizer, compile_tokenizer
from quotemill.llm.word_splitter import Kind, find_word_starts
from tests.compare import as_tuples
from tests.llm.corpus import (
    documents,
    encode_with_reference_tokenizer,
    make_edge_case_rows,
    load_sample_texts,
    get_tokenizer_path,
)

# Fragments that exercise word splitting, case folding, Unicode composition and special tokens.
FUZZ_FRAGMENTS = [
    *"''' stmdrvle STRE 019½.!-\t\n\x1c\x85\xa0 　​\0İΣςßǅ́̇Å東🙂각",
    *(
        "'re",
        "'ll",
        "the",
        "ing",
        "</w>",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ),
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer(**compile_tokenizer(get_tokenizer_path()))


def assert_matches_reference_tokenizer(tokenizer, texts):
    expected = encode_with_reference_tokenizer(texts)
    ids, offsets = tokenizer.encode(pa.array(texts), end_id=1)
    for text, actual_ids, expected_ids in zip(
        texts, np.split(ids, offsets[1:-1]), expected, strict=True
    ):
        assert actual_ids.tolist() == [*expected_ids, 1], ascii(text)
    assert tokenizer.count(pa.array(texts)).tolist() == list(map(len, expected))


def test_fuzzed_texts_match_reference_tokenizer(tokenizer):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(FUZZ_FRAGMENTS, k=rng.randrange(40))) for _ in range(10_000)
    ]
    assert_matches_reference_tokenizer(tokenizer, texts)


def test_first_two_unicode_planes_match_reference_tokenizer(tokenizer):
    characters = [
        chr(code_point)
        for code_point in range(0x20000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        " a".join(characters[start : start + 64])
        for start in range(0, len(characters), 64)
    ]
    assert_matches_reference_tokenizer(tokenizer, texts)


def test_handles_words_longer_than_chunk_size(tokenizer):
    long_word = "".join(random.Random(0).choices("etaoinshr", k=20_000))
    assert_matches_reference_tokenizer(
        tokenizer, [long_word, "a" * 10_001, "!" * 5_000 + "'s", "ha" * 3_000]
    )


def test_resetting_full_transition_table_preserves_results(tokenizer, monkeypatch):
    monkeypatch.setattr(merge_transducer, "MAX_TRANSITIONS", 5)
    assert_matches_reference_tokenizer(
        tokenizer, ["internationalisation notwithstanding"]
    )


def test_word_starts_are_independent_of_chunk_size():
    kinds = np.append(
        np.random.default_rng(0).integers(len(Kind), size=2_000), Kind.SPACE
    )
    expected = find_word_starts(kinds.astype(np.uint8), chunk_bytes=len(kinds))
    for chunk_bytes in (1, 2, 7, 64):
        assert (find_word_starts(kinds.astype(np.uint8), chunk_bytes) == expected).all()


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        compile_tokenizer(get_tokenizer_path("byte_bpe_50k.json"))


def test_sample_corpus_matches_reference_tokenizer(spark, datasets):
    texts = load_sample_texts(datasets)
    counts = map(len, encode_with_reference_tokenizer(texts.values()))
    assert as_tuples(document_token_counts(spark, datasets["sample"])) == sorted(
        (doc_id, len(text.encode()), count, count > 2_048)
        for (doc_id, text), count in zip(texts.items(), counts, strict=True)
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    doc_ids, texts = zip(*make_edge_case_rows(), strict=True)
    byte_counts = [len((text or "").encode()) for text in texts]
    expected = list(
        zip(
            doc_ids,
            byte_counts,
            map(len, encode_with_reference_tokenizer(texts)),
            strict=True,
        )
    )
    actual = as_tuples(count_tokens(documents(spark, make_edge_case_rows())))
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert as_tuples(count_tokens(documents(spark, {1: None}))) == [(1, 0, 0)]
    assert count_tokens(documents(spark, {})).isEmpty()
