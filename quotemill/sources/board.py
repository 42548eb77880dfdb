"""Price-board responses: JSON arrays of entries with ``sym``, ``lastPrice`` and ``lot``."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.dates import is_in_dates, is_between
from quotemill.functions.prices import scale_price
from quotemill.functions.times import start_of_day
from quotemill.operators.execution import prevent_inlining, ensure_parallelism
from quotemill.sources.day_folders import folder_date, relative_day_path

HTTP_OK = 200

# ``sym`` is a variant so that JSON strings can be distinguished from numbers and objects.
ENTRY_SCHEMA = "struct<sym: variant, lastPrice: string, lot: string>"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}
_BARE_NUMBER_PATTERN = r'("l(?:astPrice|ot)"\s*:\s*)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?)(?=\s*[,}])'
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_PRICE_PATTERN = r"\A[0-9]+(\.[0-9]+)?\z"
_LOT_PATTERN = r"\A[0-9]+\z"


def read_saved_responses(spark: SparkSession, root: str) -> DataFrame:
    """Read one response body per file, taking its date from the ``year/month/day`` folder."""
    path = relative_day_path("path")
    return spark.read.load(f"{root}/[0-9]*/[0-9]*/[0-9]*", "binaryFile").select(
        F.xxhash64(path, "length", "modificationTime").alias("payload_id"),
        start_of_day(folder_date(path)).alias("fetched_at"),
        F.lit(HTTP_OK).alias("http_status"),
        F.col("content").cast("string").alias("body"),
    )


def crawl_date() -> Column:
    """Return the fetch date, which is used as the date of a response and its quotes."""
    return F.col("fetched_at").cast("date")


def filter_fetched_between(
    responses: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Filter responses to crawl dates from ``start_date`` to ``end_date``, inclusive."""
    return responses.filter(is_between(crawl_date(), start_date, end_date))


def filter_fetched_on(responses: DataFrame, dates: Collection[date]) -> DataFrame:
    """Filter responses to one or more crawl dates. Only the range predicate can be pushed down."""
    in_range = filter_fetched_between(responses, min(dates), max(dates))
    return in_range.filter(is_in_dates("date(fetched_at)", dates))


def with_entries(responses: DataFrame) -> DataFrame:
    """Parse ``body`` into ``entries``, and add ``date`` and ``problem``.

    ``problem`` is ``failed`` if the status is not 200, ``unreadable`` if the body is not exactly
    one well-formed JSON array, and null otherwise. Only responses without a problem have entries.
    """
    succeeded = F.col("http_status").eqNullSafe(HTTP_OK)
    # Quote numbers to preserve their text; Spark would otherwise round-trip them through a double.
    text = F.regexp_replace(
        F.when(succeeded, F.col("body")), _BARE_NUMBER_PATTERN, '$1"$2"'
    )
    # Spark stops parsing after the first JSON value, so wrap the body in hash-based sentinels that
    # it cannot forge. The body is a single value if it is the only element between them.
    sentinel = F.concat(F.lit('[{"lot":"'), "seal", F.lit('"}]'))
    wrapped = F.concat(sentinel, F.lit(","), text, F.lit(","), sentinel)
    parts = F.when(F.isnull("declared.unparsed"), F.col("declared.parts")).otherwise(
        _parse_parts_individually(F.col("wrapped"))
    )
    has_prefix, has_suffix = (
        F.get(F.get("parts", i), 0)["lot"] == F.col("seal") for i in (0, 2)
    )
    problem = F.when(~succeeded, "failed").when(F.isnull("entries"), "unreadable")
    return (
        ensure_parallelism(responses)
        .withColumn("seal", F.xxhash64("body").cast("string"))
        .withColumn("wrapped", wrapped)
        .withColumn("declared", _parse_json(F.col("wrapped"), ENTRY_SCHEMA))
        .withColumn("parts", parts)
        .withColumn(
            "entries",
            F.when((F.size("parts") == 3) & has_prefix & has_suffix, F.get("parts", 1)),
        )
        .withColumns({"date": crawl_date(), "problem": problem})
        .drop("seal", "wrapped", "declared", "parts")
    )


def _parse_json(wrapped: Column, element_type: str) -> Column:
    record = F.concat(F.lit('{"parts":['), wrapped, F.lit("]}"))
    return F.from_json(
        record,
        f"parts array<array<{element_type}>>, unparsed string",
        _STRICT_JSON_OPTIONS,
    )


def _parse_parts_individually(wrapped: Column) -> Column:
    """Parse each element separately, a slower fallback that isolates schema mismatches.

    An object and a string containing that object's JSON look identical when read as text. A copy
    of the body with all strings emptied is used to distinguish them.
    """

    def parse_entry(text: Column, masked: Column) -> Column:
        return F.when(
            masked.startswith("{"),
            F.from_json(text, ENTRY_SCHEMA, _STRICT_JSON_OPTIONS),
        )

    json_texts = wrapped, F.regexp_replace(wrapped, _STRING_PATTERN, '""')
    return F.zip_with(
        *(_parse_json(json_text, "string")["parts"] for json_text in json_texts),
        lambda texts, masked_texts: F.zip_with(texts, masked_texts, parse_entry),
    )


def entry_symbol(entry: Column) -> Column:
    """Return an entry's ``sym`` unchanged if it is a non-empty JSON string, otherwise null."""
    text = entry.sym.cast("string")
    return F.when((F.schema_of_variant(entry.sym) == "STRING") & (text != ""), text)


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse responses into one row per entry, plus one per failed or unreadable response.

    ``reason`` is null for valid quotes. Otherwise it explains why ``record`` was rejected.
    """
    price = F.col("entry.lastPrice")
    lot = F.col("entry.lot")
    entries = with_entries(responses).select(
        "payload_id",
        "fetched_at",
        "date",
        "problem",
        "body",
        F.posexplode_outer("entries").alias("place", "entry"),
    )
    typed = entries.filter("problem IS NOT NULL OR place IS NOT NULL").withColumns(
        {
            "symbol": entry_symbol(F.col("entry")),
            "close": F.when(
                price.rlike(_PRICE_PATTERN), scale_price(price.try_cast("double"))
            ),
            "volume": F.when(lot.rlike(_LOT_PATTERN), lot.try_cast("bigint")),
        }
    )
    reason = F.coalesce(
        "problem",
        F.when(F.isnull("symbol"), "invalid_symbol")
        .when(F.isnull("close"), "invalid_price")
        .when(F.isnull("volume"), "invalid_lot"),
    )
    raw_entry = F.expr("get_json_object(body, concat('$[', place, ']'))")
    record = F.when(F.isnotnull("problem"), F.col("body")).when(
        F.isnotnull("reason"), raw_entry
    )
    return typed.withColumn("reason", prevent_inlining(reason)).select(
        "payload_id",
        (F.col("place") + 1).alias("entry_no"),
        "symbol",
        "close",
        "volume",
        "date",
        price.alias("price_text"),
        "reason",
        record.alias("record"),
        F.when(F.isnotnull("reason"), F.col("fetched_at")).alias("delivered_at"),
    )


def filter_valid_quotes(parsed: DataFrame) -> DataFrame:
    """Return the valid quotes from the output of ``parse_responses``."""
    return parsed.filter(F.isnull("reason")).drop("reason", "record", "delivered_at")


def get_rejected_entries(parsed: DataFrame) -> DataFrame:
    """Return the failed responses and invalid entries from the output of ``parse_responses``."""
    origin = F.concat_ws("/", F.lit("response"), "payload_id", "entry_no")
    return parsed.filter(F.isnotnull("reason")).select(
        "date", origin.alias("origin"), "delivered_at", "reason", "record"
    )
