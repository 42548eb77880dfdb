"""Compile a ``tokenizers`` file into two transducers: a word splitter and a word encoder.

Token ids match those of the ``tokenizers`` library when it adds no special tokens. Only lowercasing
BPE with an end-of-word suffix is supported; ``compile_tokenizer`` rejects other files.
"""

import json
import os
import re
import unicodedata
from collections.abc import Callable
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Regex, normalizers

from quotemill.llm.blocks import (
    to_binary_array,
    sizes_to_offsets,
    from_binaries,
    sum_segments,
    concat_ranges,
)
from quotemill.llm.merge_transducer import WORD_END, MergeTransducer
from quotemill.llm.word_splitter import (
    NAMED_KINDS,
    WORD_PATTERN,
    Kind,
    find_word_starts,
)
from quotemill.llm.words import (
    NUM_CODE_POINTS,
    to_code_points,
    is_continuation_byte,
    classify_bytes,
)

DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"

# Normalisation and pre-tokenization steps that a supported tokenizer file must declare.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Byte-level vocabularies map these bytes to themselves, and all others to U+0100 and above.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_SPACE = int(Kind.SPACE)
_CONTINUATION = int(Kind.CONTINUATION)


class Tokenizer:
    """Counts or encodes the tokens in a block of texts. Texts must not be null."""

    def __init__(
        self, ids: dict, ranks: dict, specials: dict, kinds: np.ndarray, lower: dict
    ):
        self.id_type = (
            "<u2" if max([*ids.values(), *specials.values()]) < 1 << 16 else "<u4"
        )
        self._merges = MergeTransducer(ids, ranks)
        self._specials = specials
        special_patterns = map(re.escape, sorted(specials, key=len, reverse=True))
        self._special = re.compile(f"({'|'.join(special_patterns) or '(?!)'})")
        self._kinds = kinds
        self._lower = lower
        # Use one range for all non-BMP characters, because ``re`` would test them one by one.
        bmp_chars = "".join(char for char in lower if char < "\U00010000")
        self._unusual = re.compile(f"[{bmp_chars}\U00010000-\U0010ffff]")

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        segments, _, text_offsets = self._segments(texts)
        vocabulary, word_indices, segment_offsets = self._words(segments)
        token_counts = sum_segments(
            self._merges.count(*vocabulary)[word_indices], segment_offsets[text_offsets]
        )
        return token_counts + np.diff(text_offsets) - 1

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with ``end_id`` after each text, and per-text offsets."""
        segments, terminator_ids, text_offsets = self._segments(texts, end_id)
        vocabulary, word_indices, segment_offsets = self._words(segments)
        vocab_token_ids, vocab_offsets = self._merges.encode(*vocabulary)
        token_counts = np.diff(vocab_offsets)[word_indices]
        token_ids = vocab_token_ids.astype(self.id_type)[
            concat_ranges(vocab_offsets[word_indices], token_counts)
        ]
        token_offsets = sizes_to_offsets(token_counts)[segment_offsets]
        output_ids = np.insert(
            token_ids, token_offsets[1:], np.array(terminator_ids, self.id_type)
        )
        return output_ids, token_offsets[text_offsets] + text_offsets

    def _segments(
        self, texts: pa.Array, end_id: int = 0
    ) -> tuple[list, list, np.ndarray]:
        """Split on special tokens; return normalised segments, terminator ids and text offsets."""
        segments, terminator_ids, offsets = [], [], [0]
        for text in texts.to_pylist():
            parts = self._special.split(text)
            segments += [f"{self._normalised(part)} ".encode() for part in parts[::2]]
            terminator_ids += [
                *(self._specials[token] for token in parts[1::2]),
                end_id,
            ]
            offsets.append(len(segments))
        return segments, terminator_ids, np.array(offsets)

    def _normalised(self, text: str) -> str:
        if not text.isascii():
            if not unicodedata.is_normalized("NFC", text):
                text = normalizers.NFC().normalize_str(text)
            text = self._unusual.sub(
                lambda match: self._lower.get(match[0], match[0]), text
            )
        return text.lower()

    def _words(self, segments: list[bytes]) -> tuple[tuple, np.ndarray, np.ndarray]:
        """Return the vocabulary as (bytes, offsets), each word's index in it, and segment offsets.

        Trailing whitespace is stripped only after deduplication, to avoid copying the text.
        """
        data, offsets = from_binaries(pa.array(segments, pa.large_binary()))
        kinds = classify_bytes(data, self._kinds)
        kinds[is_continuation_byte(data)] = _CONTINUATION
        starts = np.flatnonzero(find_word_starts(kinds))
        encoded_words = to_binary_array(
            data, np.append(starts, len(data))
        ).dictionary_encode()
        vocab_bytes, vocab_offsets = from_binaries(encoded_words.dictionary)
        is_non_space = classify_bytes(vocab_bytes, self._kinds) != _SPACE
        vocabulary = (
            vocab_bytes[is_non_space],
            sizes_to_offsets(is_non_space)[vocab_offsets],
        )
        return (
            vocabulary,
            encoded_words.indices.to_numpy(),
            starts.searchsorted(offsets),
        )


def broadcast_tokenizer(
    spark: SparkSession, path: str | None = None
) -> Callable[[], Tokenizer]:
    """Broadcast a tokenizer to the executors and return a getter for use in tasks.

    ``path`` is local to the submitting process and defaults to ``word_bpe_49k.json`` in
    ``TOKENIZER_DIR``. Each worker caches its compiled transitions across tasks.
    """
    tokenizer_kwargs = compile_tokenizer(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    broadcast_var = spark.sparkContext.broadcast({"parts": tokenizer_kwargs})

    def get_tokenizer() -> Tokenizer:
        worker_cache = broadcast_var.value
        if "tokenizer" not in worker_cache:
            worker_cache["tokenizer"] = Tokenizer(**worker_cache["parts"])
        return worker_cache["tokenizer"]

    return get_tokenizer


@cache
def compile_tokenizer(path: str) -> dict:
    """Build the ``Tokenizer`` constructor arguments from a ``tokenizers`` JSON file."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    if not _is_supported(spec):
        raise ValueError(f"{path} is not a lower-casing BPE tokenizer with word ends")
    model = spec["model"]
    suffix = model["end_of_word_suffix"]
    unprintable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    byte_decoder = dict(enumerate(unprintable_bytes, start=0x100))

    def decode_symbols(token: str) -> str:
        decoded = token.removesuffix(suffix).translate(byte_decoder)
        return (
            decoded[:-1] + chr(ord(decoded[-1]) + WORD_END)
            if token.endswith(suffix)
            else decoded
        )

    token_symbols = {token: decode_symbols(token) for token in model["vocab"]}
    merge_pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return {
        "ids": {
            token_symbols[token]: token_id for token, token_id in model["vocab"].items()
        },
        "ranks": {
            (token_symbols[a], token_symbols[b]): rank
            for rank, (a, b) in enumerate(merge_pairs)
        },
        "specials": {token["content"]: token["id"] for token in spec["added_tokens"]},
        **_build_unicode_tables(),
    }


def _is_supported(spec: dict) -> bool:
    model = spec["model"]
    model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    return (
        (spec["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and (spec["pre_tokenizer"] or {}).get("pretokenizers") == _PRE_TOKENIZERS
        and bool(model.get("end_of_word_suffix"))
        and not any(map(model.get, model_options))
        and not any(
            token[option] for token in spec["added_tokens"] for option in token_options
        )
    )


def _build_unicode_tables() -> dict:
    """Build character tables using ``tokenizers``, whose Unicode version may differ from Python's.

    ``lower`` holds overrides for characters where ``str.lower`` disagrees, such as a final sigma.
    """
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, NUM_CODE_POINTS)]))
    kinds = np.full(NUM_CODE_POINTS, Kind.OTHER, np.uint8)
    for char_class, kind in (
        (r"\s", Kind.SPACE),
        (r"\p{N}", Kind.NUMBER),
        (r"\p{L}", Kind.LETTER),
    ):
        class_filter = normalizers.Replace(Regex(f"[^{char_class}]+"), "")
        kinds[to_code_points(class_filter.normalize_str(all_chars))] = kind
    for char_class, kind in NAMED_KINDS.items():
        kinds[to_code_points(char_class)] = kind

    non_ascii_chars = all_chars[0x80:]
    lowercase_chars = (
        normalizers.Lowercase().normalize_str(" ".join(non_ascii_chars)).split(" ")
    )
    case_pairs = zip(non_ascii_chars, lowercase_chars, strict=True)
    overrides = {
        char: lowercase
        for char, lowercase in case_pairs
        if f"a{char}".lower() != f"a{lowercase}"
    }
    return {"kinds": kinds, "lower": overrides}
