"""Reconcile a fact table against the expected facts derived from the history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.hashing import fingerprint, has_multiple_values
from quotemill.operators.enrich import enrich
from quotemill.operators.history import deduplicate_quotes
from quotemill.operators.repeats import combine_join_sides
from quotemill.schemas import CHANGE_HORIZONS, MA_LENGTHS, QUOTE_KEY
from quotemill.sources.inputs import HISTORY

_COMPARED_COLUMNS = {
    "wrong_quotes": ["close", "volume"],
    "wrong_averages": [f"ma{length}" for length in MA_LENGTHS],
    "wrong_changes": [f"price_change_in_{horizon}" for horizon in CHANGE_HORIZONS],
}


def audit_facts(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Return discrepancy counts for each date where ``stored`` and ``expected`` facts differ.

    ``missing`` counts expected rows that are not stored, and ``surplus`` counts duplicate or
    unexpected stored rows. The ``wrong_*`` columns count expected rows with at least one mismatched
    stored copy. Duplicates are aggregated before the shuffle, so this scales to any number of them.
    """
    return _compare_summaries(_summarise(stored, *_COMPARED_COLUMNS), expected)


def _summarise(facts: DataFrame, *check_names: str) -> DataFrame:
    """Return the row count and fingerprints per symbol and date, with null for conflicting fingerprints."""
    fingerprints = {name: fingerprint(*_COMPARED_COLUMNS[name]) for name in check_names}
    agg_exprs = (
        F.when(~has_multiple_values(name), F.min(name)).alias(name)
        for name in check_names
    )
    return (
        facts.withColumns(fingerprints)
        .groupBy(QUOTE_KEY)
        .agg(F.count("*").alias("copies"), *agg_exprs)
    )


def _summarise_pairs(averages: DataFrame, changes: DataFrame) -> DataFrame:
    """Summarise the per-key Cartesian product of averages and changes without materializing it."""
    left = _summarise(averages, "wrong_quotes", "wrong_averages")
    right = _summarise(changes, "wrong_changes").withColumnRenamed("copies", "partners")
    return left.join(right, QUOTE_KEY).withColumn(
        "copies", F.col("copies") * F.col("partners")
    )


def _compare_summaries(stored: DataFrame, expected: DataFrame) -> DataFrame:
    fingerprints = F.struct(
        *(
            fingerprint(*columns).alias(name)
            for name, columns in _COMPARED_COLUMNS.items()
        )
    )
    joined = stored.join(
        expected.select(*QUOTE_KEY, fingerprints.alias("due")), QUOTE_KEY, "full"
    )
    per_quote = joined.select(
        "date",
        F.zeroifnull("copies").alias("copies"),
        F.isnotnull("due").alias("is_expected"),
        *(
            (~F.col(name).eqNullSafe(F.col(f"due.{name}"))).alias(name)
            for name in _COMPARED_COLUMNS
        ),
    )
    is_matched = F.col("is_expected") & (F.col("copies") > 0)
    per_date = per_quote.groupBy("date").agg(
        F.count_if("is_expected").alias("expected"),
        (F.count_if("is_expected") - F.count_if(is_matched)).alias("missing"),
        (F.sum("copies") - F.count_if(is_matched)).alias("surplus"),
        *(
            F.count_if(is_matched & F.col(name)).alias(name)
            for name in _COMPARED_COLUMNS
        ),
    )
    return per_date.filter(F.greatest("missing", "surplus", *_COMPARED_COLUMNS) > 0)


def audit_unsettled_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report discrepancies by date for a fact table loaded without deduplication."""
    history = HISTORY.read(spark, data_dir)
    return _compare_summaries(
        combine_join_sides(history, _summarise_pairs),
        enrich(deduplicate_quotes(history)),
    )
