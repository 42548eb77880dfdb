"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables.
All stages but the last filter rows and preserve the input schema. See the operators' docstrings for
how nulls, ties and duplicate rows are handled. Empty input produces empty output.

To run it as a job: ``spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from quotemill.llm.decontamination import drop_contaminated
from quotemill.llm.exact_dedup import drop_exact_duplicates
from quotemill.llm.language_id import filter_by_language_score, train_language_model
from quotemill.llm.near_dedup import drop_near_duplicates
from quotemill.llm.packing import pack_documents, with_checksums
from quotemill.llm.tables import read_table
from quotemill.session import build_session
from quotemill.sources.files import FileSystem
from quotemill.sources.scratch import new_scratch_path


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters or score below 25% for every labelled language."""
    return filter_by_language_score(docs, train_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that differ only in whitespace, keeping the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% similarity on 5-word shingles)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the segments with their token ids."""
    return with_checksums(pack_documents(docs))


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Clean, deduplicate, decontaminate and pack the ``documents`` table.

    Each stage is checkpointed to ``<folder>/<stage>`` and read back by the next, so losing an
    executor recomputes at most one stage. ``folder`` defaults to a new shared scratch directory.
    A stage's output is committed only when complete and is never recomputed: reuse the folder to
    resume an interrupted run, and use a new one for different input.
    """
    folder = folder or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir)
    fs = FileSystem(spark, folder)
    for name, stage in STAGES:
        if not fs.exists(f"{folder}/{name}"):
            with fs.staging(folder) as staging_dir:
                stage(spark, docs, sf_dir).write.parquet(f"{staging_dir}/{name}")
                fs.move(f"{staging_dir}/{name}", f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs


def main(arguments: list[str] | None = None) -> None:
    """Run or resume the pipeline and print each stage's output row count."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="folder for the stages' results, shared by all executors"
    )
    args = parser.parse_args(arguments)
    spark = build_session("corpus pipeline")
    run(spark, args.corpus, args.output)
    for name, _ in STAGES:
        print(name, spark.read.parquet(f"{args.output}/{name}").count())


if __name__ == "__main__":
    main()
