"""Near-duplicate removal with MinHash and an LSH forest.

Documents with identical shingle sets are deduplicated first. The forest then generates candidate
pairs, which are verified against their full shingle sets. If a region is too dense to enumerate all
its pairs and still spans multiple connected components, ``crowds`` finds the missing edges exactly.
Dense regions therefore never reduce recall: a pair is missed only if its documents share no region.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm import crowds
from quotemill.llm.blocks import (
    Columns,
    to_binary_array,
    to_list_array,
    map_blocks,
    sum_segments,
)
from quotemill.llm.lsh_forest import LSHForest
from quotemill.llm.similarity import JaccardThreshold, confirmed
from quotemill.llm.tables import read_table, select_texts, exclude_docs
from quotemill.llm.words import Words, mix64
from quotemill.operators.components import connected_components
from quotemill.operators.lookup import Lookup
from quotemill.operators.skew import top_n_per_key
from quotemill.sources.scratch import materialize

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8

# In dense regions, the first pass checks this many trees per document, longest common prefix first.
_INITIAL_ATTEMPTS = 3


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 85% Jaccard similarity of three-word shingles; keep one per cluster."""
    return label_near_duplicates(
        read_table(spark, data_dir), shingle_words=3, similarity=0.85
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Return the rows of ``docs`` that ``label_near_duplicates`` keeps, with all their columns."""
    return exclude_docs(
        docs, label_near_duplicates(docs, shingle_words, similarity).filter("NOT kept")
    )


def label_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
    forest: LSHForest | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Text is split on ASCII whitespace, with A to Z lowercased. Two documents share an edge if the
    Jaccard similarity of their shingle sets is at least ``similarity``. ``component_id`` is the
    smallest id in the connected component, and that document is kept. The default forest has a
    false negative rate of 1e-7 at the threshold, and a much lower one for more similar pairs.

    A text with fewer than ``shingle_words`` words forms a single shingle. Rows with no words or a
    null id have no edges and are kept. Rows with the same id count as one document with the union
    of their edges. Empty input returns no rows.
    """
    threshold = JaccardThreshold.at_least(similarity)
    texts_df = select_texts(docs)
    forest = forest or LSHForest.for_similarity(similarity)
    signatures_df = materialize(_compute_signatures(texts_df, shingle_words, forest))
    eligible_df = signatures_df.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    canonical_df = materialize(
        eligible_df.groupBy("digest", "n_shingles", "signature").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
        )
    )
    placements_df = materialize(forest.place(canonical_df, threshold))
    candidate_ids = placements_df.select(
        F.explode(F.array_append("neighbours", F.col("doc_id")))
    )
    candidate_ids = Lookup.of(candidate_ids.toDF("doc_id").distinct(), ["doc_id"])
    shingles_df = materialize(
        _build_shingle_sets(candidate_ids.attach_to(texts_df, "inner"), shingle_words)
    )

    edges_df = _build_duplicate_edges(eligible_df, canonical_df).union(
        confirmed(_build_candidate_pairs(placements_df), shingles_df, threshold)
    )
    components = Lookup.of(
        connected_components(edges_df).toDF("doc_id", "component"), ["doc_id"]
    )
    components = _resolve_dense_regions(
        placements_df, shingles_df, threshold, components
    )

    min_ids_df = components.rows.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    labelled_df = components.attach_to(signatures_df.select("doc_id", "n_shingles"))
    labelled_df = Lookup.of(min_ids_df, ["component"]).attach_to(labelled_df)
    component_id = F.coalesce("component_id", "doc_id")
    return labelled_df.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def _compute_signatures(
    texts_df: DataFrame, shingle_words: int, forest: LSHForest
) -> DataFrame:
    def hash_block(block: pa.RecordBatch) -> Columns:
        shingles, offsets = Words.between_spaces(block["text"]).shingle_sets(
            shingle_words
        )
        sums = [
            sum_segments(hashes.view(np.int64), offsets)
            for hashes in (shingles, mix64(shingles))
        ]
        return {
            "doc_id": block["doc_id"],
            "n_shingles": np.diff(offsets),
            "digest": to_binary_array(
                np.column_stack(sums).ravel(), 2 * np.arange(len(offsets))
            ),
            "signature": forest.signatures(shingles, offsets),
        }

    return map_blocks(
        texts_df,
        hash_block,
        "doc_id long, n_shingles long, digest binary, signature binary",
    )


def _build_shingle_sets(texts_df: DataFrame, shingle_words: int) -> DataFrame:
    def extract_shingles(block: pa.RecordBatch) -> Columns:
        shingles, offsets = Words.between_spaces(block["text"]).shingle_sets(
            shingle_words
        )
        return {
            "doc_id": block["doc_id"],
            "shingles": to_list_array(shingles.view(np.int64), offsets),
        }

    shingles_df = map_blocks(
        texts_df, extract_shingles, "doc_id long, shingles array<long>"
    )
    return shingles_df.filter(F.size("shingles") > 0).distinct()


def _build_duplicate_edges(
    eligible_df: DataFrame, canonical_df: DataFrame
) -> DataFrame:
    duplicate_digests_df = canonical_df.filter("copies > 1").select(
        "digest", F.col("doc_id").alias("b")
    )
    duplicates_df = Lookup.of(duplicate_digests_df, ["digest"]).attach_to(
        eligible_df.select("digest", "doc_id"), "inner"
    )
    return duplicates_df.select(F.col("doc_id").alias("a"), "b").filter("a != b")


def _build_candidate_pairs(placements_df: DataFrame) -> DataFrame:
    dense_df = placements_df.filter(F.col("crowded") & (F.size("neighbours") > 0))
    deepest_first = [F.desc("depth"), F.xxhash64("doc_id", "region")]
    top_dense_df = top_n_per_key(
        dense_df, ["doc_id"], deepest_first, _INITIAL_ATTEMPTS
    ).drop("place")
    pairs_df = top_dense_df.union(placements_df.filter("NOT crowded")).select(
        "doc_id", F.explode("neighbours")
    )
    id_cols = pairs_df.columns
    return materialize(
        pairs_df.select(F.least(*id_cols), F.greatest(*id_cols))
        .toDF("a", "b")
        .distinct()
    )


def _resolve_dense_regions(
    placements_df: DataFrame,
    shingles_df: DataFrame,
    threshold: JaccardThreshold,
    components: Lookup,
) -> Lookup:
    """Merge the ``components`` that are connected by edges within dense regions."""
    members_df = _with_component(
        placements_df.filter("crowded").select("region", "doc_id"), components
    )
    unresolved_regions = (
        members_df.groupBy("region")
        .agg(crowds.has_multiple_components().alias("mixed"))
        .filter("mixed")
    )
    unresolved_regions = Lookup.of(unresolved_regions, ["region"])
    if not unresolved_regions.count:
        return components
    unresolved_df = (
        unresolved_regions.attach_to(members_df, "inner")
        .select("doc_id", "component")
        .distinct()
    )
    shingles_df = materialize(
        Lookup.of(unresolved_df, ["doc_id"]).attach_to(shingles_df, "inner")
    )
    groups_df = crowds.build_candidate_groups(shingles_df, threshold)
    components = _merged(
        components,
        confirmed(crowds.build_pivot_pairs(groups_df), shingles_df, threshold),
    )
    remaining_edges_df = crowds.find_remaining_edges(
        _with_component(groups_df.drop("component"), components), shingles_df, threshold
    )
    return (
        components
        if remaining_edges_df is None
        else _merged(components, remaining_edges_df)
    )


def _with_component(df: DataFrame, components: Lookup) -> DataFrame:
    return components.attach_to(df).withColumn(
        "component", F.coalesce("component", "doc_id")
    )


def _merged(components: Lookup, edges_df: DataFrame) -> Lookup:
    merged_df = connected_components(edges_df.union(components.rows))
    return Lookup.of(merged_df.toDF("doc_id", "component"), ["doc_id"])
