"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random
from collections.abc import Iterable, Mapping
from pathlib import Path
from string import ascii_lowercase

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quotemill.llm.tokenizer import DEFAULT_TOKENIZER_FILE
from tests.builders import make_dataframe

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string"

# Column names the operators use internally, added to inputs to catch name collisions.
CONFLICTING_COLUMN_NAMES = (
    "component count digest grade keep_id kept key lot n_words part row score shard slot start "
    "stripe words"
).split()

_RNG = random.Random(0)
_WORDS = [
    "".join(_RNG.choices(ascii_lowercase, k=_RNG.randint(2, 11))) for _ in range(5_000)
]


def generate_text(seed: object, num_words: int) -> str:
    """Generate a text of random words, deterministic for a given seed."""
    return " ".join(random.Random(str(seed)).choices(_WORDS, k=num_words))


def replace_words(text: str, positions: Iterable[int], tag: object) -> str:
    """Replace the words at the given positions with placeholders containing ``tag``."""
    words = text.split()
    for position in positions:
        words[position] = f"new{tag}x{position}"
    return " ".join(words)


def documents(
    spark: SparkSession, texts: Mapping[int, str | None] | Iterable[tuple]
) -> DataFrame:
    """Build a multi-partition documents DataFrame with extra columns to catch name collisions."""
    rows = texts.items() if isinstance(texts, Mapping) else texts
    df = make_dataframe(
        spark, DOCUMENTS_SCHEMA, ((*row, "xx")[:3] for row in rows)
    ).repartition(3)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering null, blank, non-ASCII and very long texts, null IDs and duplicates."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "Émile ÉMILE 東京 🙂"),
        (5, generate_text("long", 120_000)),
        (6, generate_text("twice", 60)),
        (6, generate_text("twice", 60)),
        (None, generate_text("nameless", 60)),
        (None, None),
    ]


def load_sample_rows(
    datasets: Mapping[str, str], table: str = "documents"
) -> list[dict]:
    return pq.read_table(f"{datasets['sample']}/{table}.parquet").to_pylist()


def load_sample_texts(datasets: Mapping[str, str]) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in load_sample_rows(datasets)}


def collect_by_doc_id(df: DataFrame) -> dict[int, dict]:
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}


def get_tokenizer_path(filename: str = DEFAULT_TOKENIZER_FILE) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder of the tokenizer files")
    return str(Path(os.environ["TOKENIZER_DIR"]) / filename)


def encode_with_reference_tokenizer(texts: Iterable[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]
