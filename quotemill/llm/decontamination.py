"""Benchmark decontamination by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

Documents and benchmark items are fingerprinted by the minimum k-gram hash of each sliding window.
Identical spans that cover a full window share a fingerprint, so the fingerprint join has no false
negatives. Each hit is then expanded to its surrounding spans, which are verified word for word.

Uses only built-in Spark expressions.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm.tables import read_table, exclude_docs
from quotemill.operators.execution import prevent_inlining
from quotemill.operators.skew import salted_join
from quotemill.sources.scratch import materialize

SPAN_WORDS = 10
GRAM_WORDS = 5

# Above this total size, benchmark spans use a shuffle join instead of a broadcast join.
BROADCAST_BYTES = 64 << 20
# Maximum number of 64-bit words in the Bloom filter that prunes fingerprints before that shuffle.
# The false positive rate is about 1% for a benchmark of 30 million words.
SIEVE_SLOTS = 1 << 21

# Digits, lower-case ASCII letters and all non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ROW_OVERHEAD_BYTES = 64


@dataclass(frozen=True)
class WinnowingScheme:
    """Winnowing parameters that detect every shared span whose length is in ``lengths``."""

    gram: int
    lengths: tuple[int, ...]

    @property
    def window(self) -> int:
        """The number of k-grams in each sliding window."""
        return min(self.lengths) - self.gram + 1


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that fall in a ten-word span shared with the benchmark."""
    contamination = find_contamination(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, span_words: int = SPAN_WORDS
) -> DataFrame:
    """Drop rows whose id is flagged by ``find_contamination``. Rows with a null id are kept."""
    return exclude_docs(
        docs, find_contamination(docs, benchmark, span_words).filter(F.col("n_hit") > 0)
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    span_words: int = SPAN_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Find all ``benchmark`` spans of ``span_words`` words, and whole shorter items, in ``docs``.

    Returns per ``doc_id``: ``n_words``; ``n_hit``, the number of matched words; ``spans``, their
    word positions as ``[start, end)`` ranges; and the distinct ``item_ids``, sorted as strings.
    Matching ignores ASCII case, punctuation and whitespace.

    Null text is treated as empty, and items with no words never match. Items with a null id count
    towards hits but are omitted from ``item_ids``. Rows with the same ``doc_id``, including null,
    are merged into one row with the maximum ``n_words`` and the union of their hits. An empty
    benchmark flags no documents.
    """
    spans = materialize(_extract_benchmark_spans(benchmark, span_words))
    schemes, size_bytes = _plan_winnowing_schemes(spans, gram_words)
    tokenized = docs.select("doc_id", prevent_inlining(_words()).alias("words"))
    matches = (
        _find_span_matches(tokenized, spans, scheme, size_bytes <= BROADCAST_BYTES)
        for scheme in schemes or [WinnowingScheme(span_words, (span_words,))]
    )
    span_positions = F.sequence("start", F.col("start") + F.col("length") - 1)
    per_doc = (
        reduce(DataFrame.unionByName, matches)
        .groupBy("doc_id")
        .agg(
            F.max("n_words").cast("long").alias("n_words"),
            _collect_array_union(
                F.when(F.col("item_ids").isNotNull(), span_positions)
            ).alias("hit"),
            _collect_array_union(F.col("item_ids")).alias("item_ids"),
        )
    )
    return per_doc.select(
        "doc_id",
        "n_words",
        F.size("hit").cast("long").alias("n_hit"),
        _positions_to_spans(F.col("hit")).alias("spans"),
        "item_ids",
    )


def winnow(tokenized: DataFrame, scheme: WinnowingScheme) -> DataFrame:
    """Emit one row per ``fingerprint`` of ``words``, with the first ``window`` that selects it.

    A text shorter than one window produces a single row with a null window.
    """

    def hash_gram(_: Column, pos: Column) -> Column:
        return F.xxhash64(
            *(F.get("hashes", pos + offset) for offset in range(scheme.gram))
        )

    hashed = tokenized.withColumn(
        "hashes", F.transform("words", lambda word: F.xxhash64(word))
    )
    with_grams = hashed.withColumn("grams", F.transform("hashes", hash_gram))
    last_window = F.size("words") - min(scheme.lengths)
    windows = F.when(last_window >= 0, F.sequence(F.lit(0), last_window))
    start = F.col("window")
    evicted, *in_window = (
        F.get("grams", start + offset) for offset in range(-1, scheme.window)
    )
    min_hash = F.least(*in_window) if len(in_window) > 1 else in_window[0]
    # The rightmost minimum is new if it just entered the window or a smaller hash was evicted.
    is_new = (
        start.isNull()
        | (start == 0)
        | (in_window[-1] == min_hash)
        | (evicted < min_hash)
    )
    return (
        with_grams.withColumn("window", F.explode_outer(windows))
        .filter(is_new)
        .select(*tokenized.columns, "window", min_hash.alias("fingerprint"))
    )


def apply_bloom_filter(fingerprints: DataFrame, reference: DataFrame) -> DataFrame:
    """Keep rows whose ``fingerprint`` may be in ``reference``, plus each text's first ``window``.

    A fingerprint's low 18 bits select three bits of a 64-bit word; the next bits select the slot.
    """
    slot = F.pmod(F.shiftright("fingerprint", 18), F.lit(SIEVE_SLOTS))
    mask = F.expr(
        " | ".join(f"shiftleft(1L, int((fingerprint >> {n}) & 63))" for n in (0, 6, 12))
    )
    bloom_filter = reference.groupBy(slot.alias("slot")).agg(
        F.bit_or(mask).alias("known_bits")
    )
    return (
        fingerprints.join(F.broadcast(bloom_filter), slot == F.col("slot"), "left")
        .filter((F.col("known_bits").bitwiseAND(mask) == mask) | (F.col("window") == 0))
        .select(fingerprints.columns)
    )


def _find_span_matches(
    tokenized: DataFrame, spans: DataFrame, scheme: WinnowingScheme, use_broadcast: bool
) -> DataFrame:
    """Return each document's matching spans. Rows with null ``item_ids`` retain unmatched docs."""

    def left_join(df: DataFrame, lookup: DataFrame, join_key: list[str]) -> DataFrame:
        if use_broadcast:
            return df.join(F.broadcast(lookup), join_key, "left")
        return salted_join(df, lookup, join_key, how="left")

    spans = spans.filter(F.col("length").isin(*scheme.lengths))
    reference = winnow(spans.select(F.split("span", " ").alias("words")), scheme)
    # Hits are extended to the right, so a span needs only the fingerprint of its first window.
    reference = (
        reference.filter("window = 0")
        .select("fingerprint", F.lit(True).alias("is_hit"))
        .distinct()
    )

    # A fingerprint is selected by at most ``scheme.window`` consecutive windows.
    context_length = scheme.window - 1 + max(scheme.lengths)
    fingerprints = winnow(tokenized, scheme).select(
        "doc_id",
        "fingerprint",
        F.size("words").alias("n_words"),
        F.coalesce("window", F.lit(0)).alias("window"),
        F.slice("words", F.col("window") + 1, context_length).alias("context"),
    )
    if not use_broadcast:
        reference = materialize(reference)
        fingerprints = materialize(apply_bloom_filter(fingerprints, reference))
    hits = left_join(fingerprints, reference, ["fingerprint"]).filter(
        "is_hit OR window = 0"
    )
    shifts = F.when(F.col("is_hit"), F.sequence(F.lit(0), F.lit(scheme.window - 1)))
    candidate_spans = (
        hits.withColumn("shift", F.explode(F.coalesce(shifts, F.array(F.lit(0)))))
        .withColumn("length", F.explode(F.lit(list(scheme.lengths))))
        .select(
            "doc_id",
            "n_words",
            "length",
            (F.col("window") + F.col("shift")).alias("start"),
            F.array_join(F.slice("context", F.col("shift") + 1, "length"), " ").alias(
                "span"
            ),
        )
    )
    joined = left_join(candidate_spans, spans, ["span", "length"])
    return joined.filter("item_ids IS NOT NULL OR start = 0").drop("span")


def _extract_benchmark_spans(benchmark: DataFrame, span_words: int) -> DataFrame:
    """Return each distinct benchmark ``span`` with its ``length`` and the items containing it."""
    items = benchmark.select("item_id", prevent_inlining(_words()).alias("words"))
    items = items.withColumn("length", F.least(F.size("words"), F.lit(span_words)))
    starts = F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)
    return (
        items.filter(F.col("length") > 0)
        .withColumn("start", F.explode(starts))
        .groupBy(
            F.array_join(F.slice("words", "start", "length"), " ").alias("span"),
            "length",
        )
        .agg(F.collect_set(F.col("item_id").cast("string")).alias("item_ids"))
    )


def _plan_winnowing_schemes(
    spans: DataFrame, gram_words: int
) -> tuple[list[WinnowingScheme], int]:
    """Return the schemes and total span bytes. Each length below a k-gram needs its own scheme."""
    row_bytes = (
        F.octet_length(F.concat_ws(",", "span", "item_ids")) + _ROW_OVERHEAD_BYTES
    )
    sizes = dict(spans.groupBy("length").agg(F.sum(row_bytes)).collect())
    schemes = [
        WinnowingScheme(length, (length,))
        for length in sorted(sizes)
        if length < gram_words
    ]
    if remaining_lengths := tuple(
        length for length in sorted(sizes) if length >= gram_words
    ):
        schemes.append(WinnowingScheme(gram_words, remaining_lengths))
    return schemes, sum(sizes.values())


def _words() -> Column:
    lowered = F.translate(
        F.coalesce("text", F.lit("")), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()
    )
    return F.regexp_extract_all(lowered, F.lit(_WORD_PATTERN), 0)


def _collect_array_union(arrays: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))


def _positions_to_spans(positions: Column) -> Column:
    starts = F.filter(
        positions, lambda pos, i: ~F.get(positions, i - 1).eqNullSafe(pos - 1)
    )
    ends = F.filter(
        positions, lambda pos, i: ~F.get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), (end + 1).alias("end")),
    )
