"""Sequence packing: concatenate all documents' tokens and split them into fixed-length sequences.

The first pass tokenises the text and counts the tokens per partition. Prefix sums of those counts
give each partition's offset in the token stream, so the second pass can split partitions
independently. Only the final sequence can be partially filled.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm.blocks import (
    Batches,
    Columns,
    to_binary_array,
    split_batches,
    sizes_to_offsets,
    from_binaries,
    map_partitions,
    sorted_distinct,
)
from quotemill.llm.tables import read_table, select_texts
from quotemill.llm.tokenizer import broadcast_tokenizer
from quotemill.sources.scratch import materialize

SEQUENCE_TOKENS = 2048
EOS_TOKEN_ID = 1

_TOKENIZED_SCHEMA = "doc_id long, doc_tokens long, position long, ids binary"
_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and return piece metadata with checksums."""
    return with_checksums(pack_documents(read_table(spark, data_dir))).drop("ids")


def pack_documents(
    docs: DataFrame,
    sequence_tokens: int = SEQUENCE_TOKENS,
    eos_token_id: int = EOS_TOKEN_ID,
    tokenizer_path: str | None = None,
    order: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Tokenise each document, append ``eos_token_id``, and split at sequence boundaries.

    Each output row is a piece holding ``length`` of a document's ``doc_tokens`` tokens, beginning
    at ``start``. They are stored in ``ids`` as little-endian unsigned 32-bit integers. The piece is
    located at ``offset`` in sequence ``sequence_id``.

    Documents are sorted by ``order``, an expression of ``doc_id``, so the result is independent of
    the storage layout. An empty ``order`` keeps the input order and avoids the only shuffle.

    A null or empty text yields only ``eos_token_id``. Null ids sort first, a hash of the text
    breaks ties, and duplicate rows are packed once per occurrence. Empty input returns no pieces.
    """
    texts_df = select_texts(docs)
    if order:
        sort_keys = [*order, F.xxhash64("text")]
        texts_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
    get_tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_partition(batches: Batches) -> Iterator[Columns]:
        position = 0
        for block in split_batches(batches):
            token_ids, offsets = get_tokenizer().encode(block["text"], eos_token_id)
            yield {
                "doc_id": block["doc_id"],
                "doc_tokens": np.diff(offsets),
                "position": position + offsets[:-1],
                "ids": to_binary_array(token_ids, offsets),
            }
            position += offsets[-1]

    # Materialize so that both passes see the same partitions even if tasks are retried.
    tokenized_df = materialize(
        map_partitions(texts_df, tokenize_partition, _TOKENIZED_SCHEMA).withColumn(
            "part", F.spark_partition_id()
        )
    )
    token_counts = dict(
        sorted(tokenized_df.groupBy("part").sum("doc_tokens").collect())
    )
    partition_offsets = dict(
        zip(token_counts, accumulate(token_counts.values(), initial=0), strict=False)
    )

    def split_partition(batches: Batches) -> Iterator[Columns]:
        for block in split_batches(batches, column="ids"):
            global_offset = (
                partition_offsets[block["part"][0].as_py()]
                + block["position"][0].as_py()
            )
            yield _pieces(block, global_offset, sequence_tokens)

    return map_partitions(tokenized_df, split_partition, _PIECE_SCHEMA)


def with_checksums(pieces_df: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum column so that readers can verify each piece's ``ids``."""
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def assemble_sequences(
    pieces_df: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return ``n_tokens``, ``ids`` and attention mask ``boundaries`` for each ``sequence_id``.

    A short sequence is padded with zeros, unless its length is a power of two.
    """
    piece = F.struct("offset", "length", "doc_id", "start", "ids")
    grouped_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(piece)).alias("pieces"),
    )
    token_ids = F.reduce("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        sequence_tokens
    )
    return grouped_df.select(
        "sequence_id",
        "n_tokens",
        F.rpad(token_ids, (4 * padded_length).cast("int"), F.lit(b"\0")).alias("ids"),
        F.transform("pieces", lambda x: x.dropFields("ids")).alias("boundaries"),
    )


def _pieces(block: pa.RecordBatch, global_offset: int, sequence_tokens: int) -> Columns:
    """Split consecutive documents, starting at token ``global_offset``, at sequence boundaries."""
    doc_offsets = sizes_to_offsets(block["doc_tokens"].to_numpy())
    raw_bytes, _ = from_binaries(block["ids"])
    token_ids = raw_bytes.view(f"<u{len(raw_bytes) // doc_offsets[-1]}").astype("<u4")
    sequence_starts = np.arange(
        -global_offset % sequence_tokens, len(token_ids), sequence_tokens
    )
    piece_offsets = sorted_distinct(np.concatenate([doc_offsets, sequence_starts]))
    doc_indices = doc_offsets.searchsorted(piece_offsets[:-1], side="right") - 1
    sequence_ids, offsets = np.divmod(
        global_offset + piece_offsets[:-1], sequence_tokens
    )
    return {
        "doc_id": block["doc_id"].take(doc_indices),
        "start": piece_offsets[:-1] - doc_offsets[doc_indices],
        "length": np.diff(piece_offsets),
        "doc_tokens": block["doc_tokens"].take(doc_indices),
        "sequence_id": sequence_ids,
        "offset": offsets,
        "ids": to_binary_array(token_ids, piece_offsets),
    }
