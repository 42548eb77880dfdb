"""Score toxicity as an expected severity grade, using ordinal regression on sparse text features.

Each binary feature indicates that a text contains a word, or at least one, two or three words with
the same prefix. A single insult therefore counts in a text of any length, even in an inflection not
seen in training. Spark tests every feature in the training set for association with toxicity. The
regression is fitted on the selected features and on vocabulary size, since long texts are more
likely to contain any given word by chance.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm.blocks import (
    Batches,
    Columns,
    to_list_array,
    split_batches,
    from_binaries,
    from_list_array,
    map_blocks,
    map_partitions,
    offsets_to_segment_ids,
    sum_segments,
    find_run_starts,
    sorted_distinct,
)
from quotemill.llm.ordinal import OrdinalModel, fit_ordinal
from quotemill.llm.scripts import script_table
from quotemill.llm.tables import read_table, select_texts
from quotemill.llm.words import Words, hash_slices
from quotemill.operators.lookup import Lookup
from quotemill.sources.scratch import materialize_to_storage

# Limits on the number of labelled ids (sampled by hash) and selected features used for training.
MAX_EXAMPLES = 50_000
MAX_FEATURES = 20_000

_STEM_LENGTHS = (4, 5, 7)
_MAX_FORMS = 3
# For each n in this range, feature n indicates that a text has at least 2**n distinct words.
_SIZE_FEATURES = np.arange(5, 14)
# Low bits of a packed (feature hash, text) pair, reserved for the text's index within its block.
_TEXT_INDEX_BITS = 20
# Minimum G-test statistic for a feature; one in 200,000 unrelated features reaches it by chance.
_MIN_EVIDENCE = 19.5
# A feature must also be this many times as frequent in toxic texts, to keep training rows sparse.
_MIN_LIFT = 3
_RIDGE_PENALTY = 0.05
_SCORE_SCHEMA = (
    "doc_id long, severity double, grade int, toxic_probability double, toxic boolean"
)


@dataclass(frozen=True)
class SeverityModel:
    """Sorted feature hashes and the ordinal regression fitted on those features."""

    features: np.ndarray
    regression: OrdinalModel


def document_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on labelled documents, then grade all documents from 0 (clean) to 3 (severely toxic)."""
    docs_df = read_table(spark, data_dir)
    labels_df = read_table(spark, data_dir, "labels").select(
        "doc_id", F.col("toxic").alias("grade")
    )
    return score_severity(
        docs_df, train_severity_model(docs_df, labels_df, split_top_grade=3)
    )


def train_severity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    split_top_grade: int = 1,
    max_examples: int = MAX_EXAMPLES,
) -> SeverityModel:
    """Fit a model to the ``grade`` of each ``doc_id`` in ``labels_df``: 0 is clean, higher is worse.

    Binary labels carry no severity information. For these, ``split_top_grade`` splits the highest
    grade into that many quantile bins, based on each example's score from an initial fit.

    Labels with a null id or grade are ignored, and the highest grade per id is used. With fewer
    than two distinct grades, the model always predicts the only grade, or 0 if there is none.
    """
    doc_grades = labels_df.select("doc_id", "grade").dropna().groupBy("doc_id")
    doc_grades = doc_grades.agg(F.max("grade").cast("int").alias("grade"))
    sample_df = doc_grades.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    # Materialise the training set so that the three passes over it need only one corpus scan.
    train_df = materialize_to_storage(
        Lookup.of(sample_df, ["doc_id"]).attach_to(select_texts(docs_df), "inner")
    )
    features = np.union1d(_SIZE_FEATURES, _select_features(train_df))
    script_lookup = script_table()

    def featurise_block(block: pa.RecordBatch) -> Columns:
        sparse_features = _find_feature_indices(block["text"], features, script_lookup)
        return {"grade": block["grade"], "present": to_list_array(*sparse_features)}

    features_df = map_blocks(train_df, featurise_block, "grade int, present array<int>")
    table = features_df.groupBy("grade", "present").count().toArrow()
    sparse_features = from_list_array(table["present"])
    grades = table["grade"]
    weights = table["count"]
    grades = grades.to_numpy()
    weights = weights.to_numpy()
    regression = fit_ordinal(
        *sparse_features, grades, weights, len(features), _RIDGE_PENALTY
    )
    if split_top_grade > 1 and len(regression.grades) > 1:
        scores = regression.scores(*sparse_features).round(3)
        is_top = grades == grades.max()
        quantiles = np.arange(1, split_top_grade) / split_top_grade
        bin_edges = np.quantile(
            scores[is_top], quantiles, weights=weights[is_top], method="inverted_cdf"
        )
        grades = grades + is_top * np.unique(bin_edges).searchsorted(scores)
        regression = fit_ordinal(
            *sparse_features, grades, weights, len(features), _RIDGE_PENALTY
        )
    return SeverityModel(features, regression)


def score_severity(docs_df: DataFrame, model: SeverityModel) -> DataFrame:
    """Return ``doc_id``, ``severity``, ``grade``, ``toxic_probability`` and ``toxic`` for each row.

    ``severity`` is the expected grade and ``grade`` is the median. A text is ``toxic`` if the
    probability of a grade above 0 exceeds 0.5. Null text is scored like any text with no matching
    features. Null and duplicate ids are passed through, and empty input returns no rows.
    """
    regression = model.regression
    script_lookup = script_table()

    def score_block(block: pa.RecordBatch) -> Columns:
        sparse_features = _find_feature_indices(
            block["text"], model.features, script_lookup
        )
        probabilities = regression.probabilities(regression.scores(*sparse_features))
        toxic_probability = probabilities @ (regression.grades > 0)
        return {
            "doc_id": block["doc_id"],
            "severity": probabilities @ regression.grades,
            "grade": regression.grades[
                (probabilities.cumsum(axis=1) < 0.5).sum(axis=1)
            ],
            "toxic_probability": toxic_probability.clip(0, 1),
            "toxic": toxic_probability > 0.5,
        }

    return map_blocks(select_texts(docs_df), score_block, _SCORE_SCHEMA)


def _select_features(train_df: DataFrame) -> np.ndarray:
    """Select features that are significantly more frequent in toxic texts, by G-test and lift."""
    script_lookup = script_table()

    def count_features(batches: Batches) -> Iterator[Columns]:
        for block in split_batches(batches):
            features, text_indices = _extract_word_features(
                block["text"], script_lookup
            )[:2]
            offsets = np.append(find_run_starts(features), len(features))
            yield {
                "feature": features[offsets[:-1]],
                "texts": np.diff(offsets),
                "toxic": sum_segments(
                    (block["grade"].to_numpy() > 0)[text_indices], offsets
                ),
            }

    total, total_toxic = train_df.agg(
        F.count("*"), F.count_if(F.col("grade") > 0)
    ).first()
    text_count = F.col("texts")
    toxic_count = F.col("toxic")
    g_statistic = 2 * (
        _log_likelihood(toxic_count, text_count)
        + _log_likelihood(total_toxic - toxic_count, total - text_count)
        - _log_likelihood(F.lit(total_toxic), F.lit(total))
    )
    exceeds_min_lift = (
        toxic_count * (total - total_toxic)
        > _MIN_LIFT * (text_count - toxic_count) * total_toxic
    )
    selected_df = (
        map_partitions(train_df, count_features, "feature long, texts int, toxic int")
        .groupBy("feature")
        .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
        .filter(exceeds_min_lift & (g_statistic >= _MIN_EVIDENCE))
        .orderBy(g_statistic.desc(), "feature")
    )
    return np.array([row.feature for row in selected_df.take(MAX_FEATURES)], np.int64)


def _log_likelihood(successes: Column, trials: Column) -> Column:
    """Return the Bernoulli log-likelihood of the trials at their observed success rate."""
    success_term, failure_term = (
        F.when(n > 0, n * F.log(n / trials)).otherwise(0.0)
        for n in (successes, trials - successes)
    )
    return success_term + failure_term


def _extract_word_features(
    texts: pa.Array, script_lookup: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return parallel feature and text index arrays, grouped by feature, and vocabulary sizes."""
    words = Words.of_kinds(texts, script_lookup)
    vocabulary, vocab_indices = words.vocabulary()
    word_text_pairs = sorted_distinct(
        _pack_pairs(
            vocab_indices.astype(np.int64), offsets_to_segment_ids(words.bounds)
        )
    )
    word_indices, text_indices = _unpack_pairs(word_text_pairs)
    word_forms = [
        vocabulary,
        *(pc.utf8_slice_codeunits(vocabulary, 0, length) for length in _STEM_LENGTHS),
    ]
    feature_chunks = []
    for data, offsets in map(from_binaries, word_forms):
        hashes = hash_slices(data, offsets[:-1], offsets[1:]).view(np.int64)
        pairs = np.sort(_pack_pairs(hashes[word_indices], text_indices))
        for _ in range(_MAX_FORMS):
            run_starts = find_run_starts(pairs)
            feature_chunks.append(
                pairs[run_starts] + (len(feature_chunks) << _TEXT_INDEX_BITS)
            )
            pairs = np.delete(pairs, run_starts)
    return *_unpack_pairs(np.concatenate(feature_chunks)), np.bincount(
        text_indices, minlength=len(texts)
    )


def _find_feature_indices(
    texts: pa.Array, model_features: np.ndarray, script_lookup: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each text's features as indices into ``model_features``, with per-text offsets."""
    features, text_indices, vocab_sizes = _extract_word_features(texts, script_lookup)
    large_text_indices, size_indices = np.nonzero(
        vocab_sizes[:, None] >= 1 << _SIZE_FEATURES
    )
    features = np.concatenate([features, _SIZE_FEATURES[size_indices]])
    feature_indices = (
        pc.index_in(features, pa.array(model_features)).fill_null(-1).to_numpy()
    )
    text_indices = np.concatenate([text_indices, large_text_indices])[
        feature_indices >= 0
    ]
    feature_indices = feature_indices[feature_indices >= 0]
    order = np.lexsort([feature_indices, text_indices])
    return feature_indices[order], text_indices[order].searchsorted(
        np.arange(len(texts) + 1)
    )


def _pack_pairs(values: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    return values << _TEXT_INDEX_BITS | text_indices


def _unpack_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return pairs >> _TEXT_INDEX_BITS, pairs & (1 << _TEXT_INDEX_BITS) - 1
