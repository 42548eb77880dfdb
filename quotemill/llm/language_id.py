"""Language identification with span-level labels for mixed-language text.

A word is a run of letters in a single script, and its candidate languages are those that use that
script. Candidates are scored on the word's character n-grams. Viterbi decoding then finds the best
label sequence for each text, applying a penalty for every language switch.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm.blocks import (
    BLOCK_BYTES,
    Batches,
    Columns,
    make_arrow_udf,
    to_list_array,
    split_batches,
    map_partitions,
    find_run_starts,
)
from quotemill.llm.scripts import SCRIPTS, script_table
from quotemill.llm.tables import read_table, sanitise_text
from quotemill.llm.viterbi import viterbi_decode
from quotemill.llm.words import (
    GOLDEN_RATIO_64,
    Words,
    to_code_points,
    is_continuation_byte,
)
from quotemill.operators.execution import prevent_inlining

UNDETERMINED = "und"

# In nats. A word's penalty against any candidate language is capped at ``_WORD_EVIDENCE``, so it
# takes about four consecutive foreign words to open and close a span.
LANGUAGE_SWITCH_PENALTY = 14.0
_WORD_EVIDENCE = 8.0
_WRONG_SCRIPT_SCORE = -1000.0

# ``filter_by_language_score`` keeps a text if one language covers at least this fraction of it.
MIN_SCORE = 0.25

# These two limit the model size: it stores ``_NUM_HASH_BUCKETS`` values per language.
MAX_LANGUAGES = 256
_HASH_BITS = 17

_NUM_HASH_BUCKETS = 1 << _HASH_BITS
_MAX_NGRAM_LENGTH = 4
_MIN_SCRIPT_SHARE = 0.02
_SMOOTHING = 0.05

_PREDICTION_SCHEMA = (
    "struct<lang_pred: string, score: double, "
    "spans: array<struct<start: long, end: long, lang: string>>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Hashed n-gram log probabilities and scripts per language, most frequent language first."""

    languages: list[str]
    log_shares: np.ndarray
    uses_script: np.ndarray


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of them from training."""
    docs = read_table(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = train_language_model(docs.filter(~held_out))
    prediction = detect_language(spark, model)
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    ).select("doc_id", "held_out", "found.*")


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a model on the n-gram and script counts of every ``text`` with a non-null ``lang``."""
    labelled_df = docs.filter(F.col("lang").isNotNull()).select("lang", sanitise_text())
    lang_counts_df = (
        labelled_df.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    )
    languages = [row.lang for row in lang_counts_df.take(MAX_LANGUAGES + 1)]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has over {MAX_LANGUAGES} values")
    scripts = script_table()
    shape = len(languages), _NUM_HASH_BUCKETS + len(SCRIPTS)

    def count_features(batches: Batches) -> Iterator[Columns]:
        counts = np.zeros(shape)
        for block in split_batches(batches):
            words = Words.of_kinds(block["text"], scripts)
            vocabulary, vocab_ids = words.vocabulary()
            features = _VocabularyFeatures(vocabulary, scripts)
            text_labels = pc.index_in(block["lang"], pa.array(languages)).to_numpy()
            word_labels = np.repeat(text_labels, np.diff(words.bounds))
            for label in np.unique(text_labels):
                word_freqs = np.bincount(
                    vocab_ids[word_labels == label], minlength=len(vocabulary)
                )
                counts[label] += features.counts(word_freqs)
        flat_indices = np.flatnonzero(counts)
        yield {"cell": flat_indices, "uses": counts.ravel()[flat_indices]}

    totals_df = (
        map_partitions(labelled_df, count_features, "cell int, uses double")
        .groupBy("cell")
        .sum("uses")
    )
    flat_indices, totals = (column.to_numpy() for column in totals_df.toArrow().columns)
    counts = np.zeros(shape)
    counts.ravel()[flat_indices] = totals
    ngram_probs, script_probs = (
        _normalise_rows(part) for part in np.split(counts, [_NUM_HASH_BUCKETS], axis=1)
    )
    log_probs = np.log(
        (1 - _SMOOTHING) * ngram_probs + _SMOOTHING / _NUM_HASH_BUCKETS
    ).astype(np.float32)
    return LanguageModel(languages, log_probs, script_probs >= _MIN_SCRIPT_SHARE)


def detect_language(
    spark: SparkSession,
    model: LanguageModel,
    column: str = "text",
    penalty: float = LANGUAGE_SWITCH_PENALTY,
) -> Column:
    """Return a struct of ``lang_pred``, ``score`` and ``spans`` for the full text in ``column``.

    Each span has a ``lang`` and covers the code points in ``[start, end)``. ``lang_pred`` is the
    language whose spans contain the most words, with ties going to the more frequent language.
    ``score`` is the fraction of words assigned to it, times the probability that they belong to it.
    Words in a script that no language uses join an adjacent span but add nothing to the score.

    Null texts and texts without letters return ``und`` with score 0, as do all texts if the model
    has no languages.
    """
    broadcast_model = spark.sparkContext.broadcast((vars(model), script_table()))
    # Scale down the block size, as a block's score matrix grows with the number of languages.
    block_bytes = 8 * BLOCK_BYTES // max(8, len(model.languages))

    def predict_batch(texts: pa.Array) -> pa.Array:
        model_fields, scripts = broadcast_model.value
        local_model = LanguageModel(**model_fields)
        length_order = pc.sort_indices(pc.binary_length(texts))
        blocks = split_batches(
            [pa.record_batch({"text": texts.take(length_order)})], block_bytes
        )
        predictions = [
            _predict_languages(block["text"], local_model, scripts, penalty)
            for block in blocks
        ]
        return pa.concat_arrays(predictions).take(pc.sort_indices(length_order))

    if not model.languages:
        return F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.array()).cast(
            _PREDICTION_SCHEMA
        )
    return make_arrow_udf(predict_batch, _PREDICTION_SCHEMA)(sanitise_text(column))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose language score is at least ``min_score``.

    Each row is scored independently on its text, so ids may be null or duplicated.
    """
    score = prevent_inlining(detect_language(docs.sparkSession, model)["score"])
    scored_df = docs.select(F.struct("*").alias("row"), score.alias("score"))
    return scored_df.filter(F.col("score") >= min_score).select("row.*")


class _VocabularyFeatures:
    """Hashed n-gram and script features for each word in a vocabulary."""

    def __init__(self, vocabulary: pa.Array, scripts: np.ndarray):
        code_points = to_code_points(" ".join([*vocabulary.to_pylist(), ""]))
        self.sizes = pc.utf8_length(vocabulary).to_numpy() + 1
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.scripts = scripts[code_points[self.starts]]
        # For each length, hash the n-grams ending at each letter and at the word's trailing space.
        self.slots = []
        prefix_hashes = np.zeros(len(code_points), np.uint64)
        for length in range(1, _MAX_NGRAM_LENGTH + 1):
            ngram_hashes = (prefix_hashes + code_points) * GOLDEN_RATIO_64
            self.slots.append((ngram_hashes >> (64 - _HASH_BITS)).view(np.int64))
            prefix_hashes = np.roll(ngram_hashes ^ ngram_hashes >> 32, 1)
            prefix_hashes[self.starts] = length << 32

    def counts(self, word_freqs: np.ndarray) -> np.ndarray:
        """Return hash bucket counts followed by script counts, weighted by word frequency."""
        weights = np.repeat(word_freqs.astype(float), self.sizes)
        ngram_counts = sum(
            np.bincount(buckets, weights, _NUM_HASH_BUCKETS) for buckets in self.slots
        )
        return np.concatenate(
            [ngram_counts, np.bincount(self.scripts, word_freqs, len(SCRIPTS))]
        )

    def scores(self, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
        """Return language-by-word scores (0 is best) and a mask of words that have a candidate."""
        char_scores = (
            sum(log_probs.take(buckets) for buckets in self.slots)
            for log_probs in model.log_shares
        )
        scores = (
            np.array([np.add.reduceat(row, self.starts) for row in char_scores])
            / _MAX_NGRAM_LENGTH
        )
        is_candidate = model.uses_script[:, self.scripts]
        has_candidate = is_candidate.any(axis=0)
        max_scores = scores.max(
            axis=0, where=is_candidate | ~has_candidate, initial=-np.inf
        )
        scores = np.where(
            is_candidate,
            np.maximum(scores - max_scores, -_WORD_EVIDENCE),
            _WRONG_SCRIPT_SCORE,
        )
        return scores * has_candidate, has_candidate


def _predict_languages(
    texts: pa.Array, model: LanguageModel, scripts: np.ndarray, penalty: float
) -> pa.Array:
    words = Words.of_kinds(
        pc.if_else(pc.match_substring_regex(texts, r"\pL"), texts, ""), scripts
    )
    vocabulary, vocab_ids = words.vocabulary()
    vocab_scores, has_candidate = _VocabularyFeatures(vocabulary, scripts).scores(model)
    word_scores = vocab_scores.take(vocab_ids, axis=1)
    labels = viterbi_decode(word_scores, words.bounds, penalty)

    span_offsets = np.union1d(find_run_starts(labels), words.bounds)
    span_starts = span_offsets[:-1]
    span_text_ids = words.bounds.searchsorted(span_starts, side="right") - 1
    words_per_lang = np.zeros((len(texts), len(model.languages)))
    np.add.at(
        words_per_lang,
        (span_text_ids, labels[span_starts]),
        np.add.reduceat(has_candidate[vocab_ids], span_starts),
    )
    top_lang = words_per_lang.argmax(axis=1)

    is_top_lang = labels[span_starts] == top_lang[span_text_ids]
    logits = np.zeros_like(words_per_lang)
    np.add.at(
        logits,
        span_text_ids[is_top_lang],
        np.add.reduceat(word_scores, span_starts, axis=1).T[is_top_lang],
    )
    probs = _normalise_rows(np.exp(logits - logits.max(axis=1, keepdims=True)))
    word_counts = np.diff(words.bounds)
    score = (words_per_lang * probs)[np.arange(len(texts)), top_lang] / np.maximum(
        word_counts, 1
    )

    continuation_offsets = np.flatnonzero(is_continuation_byte(words.data))
    text_start, start, end = (
        byte_offsets - continuation_offsets.searchsorted(byte_offsets)
        for byte_offsets in (
            words.text_starts[span_text_ids],
            words.starts[span_starts],
            words.ends[span_offsets[1:] - 1],
        )
    )
    lang_names = pa.array([*model.languages, UNDETERMINED])
    spans = pa.StructArray.from_arrays(
        [start - text_start, end - text_start, lang_names.take(labels[span_starts])],
        ["start", "end", "lang"],
    )
    return pa.StructArray.from_arrays(
        [
            lang_names.take(np.where(word_counts > 0, top_lang, len(model.languages))),
            score,
            to_list_array(spans, span_starts.searchsorted(words.bounds)),
        ],
        ["lang_pred", "score", "spans"],
    )


def _normalise_rows(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
