"""Token counting with a tokenizer compiled into finite-state transducers.

``word_splitter`` splits texts of any length into words, chunk by chunk, using a prefix scan over
state maps. ``merge_transducer`` sums the token counts on its transitions. Token lists are never
materialised, and no shuffle is needed.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm.blocks import Columns, map_blocks
from quotemill.llm.tables import read_table, select_texts
from quotemill.llm.tokenizer import broadcast_tokenizer

CONTEXT_TOKENS = 2048


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context window."""
    counts_df = count_tokens(read_table(spark, data_dir))
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def count_tokens(docs_df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8 length) and ``n_tokens`` for each row.

    No BOS or EOS token is added; a special token that appears literally in a text counts as one
    token. Null text has zero bytes and zero tokens. Null and duplicate ids are passed through, and
    empty input returns no rows.
    """
    get_tokenizer = broadcast_tokenizer(docs_df.sparkSession, tokenizer_path)

    def count_block_tokens(block: pa.RecordBatch) -> Columns:
        return {
            "doc_id": block["doc_id"],
            "n_bytes": pc.binary_length(block["text"]),
            "n_tokens": get_tokenizer().count(block["text"]),
        }

    return map_blocks(
        select_texts(docs_df),
        count_block_tokens,
        "doc_id long, n_bytes long, n_tokens long",
    )
