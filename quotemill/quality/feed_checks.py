"""Data quality checks for the two daily feeds: delivered CSV files and price-board responses."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.functions.prices import scale_price_exactly
from quotemill.operators.history import cumulative_window
from quotemill.operators.membership import (
    MEMBER_KEY,
    in_membership_interval,
    merge_membership_intervals,
)
from quotemill.operators.reshape import explode_variants
from quotemill.operators.skew import salted_join
from quotemill.schemas import QUOTE_KEY
from quotemill.sources import board, drops
from quotemill.sources.csv_formats import DROP_HEADER
from quotemill.sources.inputs import DELIVERIES, RESPONSES, WATCHLISTS
from quotemill.sources.scratch import materialize


def audit_files(deliveries: DataFrame) -> DataFrame:
    """Check each delivered file for schema drift and duplicated extracts, without a shuffle."""
    header = F.col("header")
    field_names = F.col("names")
    data_lines = F.col("data")

    def get_field_values(name: str) -> Column:
        return F.transform(
            "records", lambda fields: drops.get_field_by_name(field_names, fields, name)
        )

    def all_closes_match(pattern: str) -> Column:
        return F.forall("closes", lambda close: close.rlike(rf"\A{pattern}\z"))

    split_lines = F.transform(data_lines, lambda line: F.split(line, ","))
    records = F.filter(
        split_lines, lambda fields: F.size(fields) == F.size(field_names)
    )
    mismatched_dates = F.filter(
        get_field_values("Date"), lambda day: day != F.col("folder_text")
    )
    counts = {
        "repeated_headers": F.size("later") - F.size(data_lines),
        "data_lines": F.size(data_lines),
        "repeated_lines": F.size(data_lines) - F.size(F.array_distinct(data_lines)),
        "off_date_lines": F.size(mismatched_dates),
    }
    close_type = (
        F.when(F.size("closes") == 0, None)
        .when(all_closes_match("-?[0-9]+"), "integer")
        .when(all_closes_match(r"-?[0-9]+(\.[0-9]+)?"), "double")
        .otherwise("string")
    )
    return (
        deliveries.withColumn("lines", drops.split_text_lines("csv_text"))
        .withColumns(
            {
                "header": F.get("lines", 0),
                "later": F.filter(
                    "lines", lambda line, index: (index > 0) & (line != "")
                ),
                "folder_text": F.col("folder_date").cast("string"),
            }
        )
        .withColumns(
            {"names": F.split(header, ","), "data": F.array_remove("later", header)}
        )
        .withColumn("records", records)
        .withColumn(
            "closes", F.filter(get_field_values("Close"), lambda close: close != "")
        )
        .select(
            "file_id",
            header,
            (header == DROP_HEADER).alias("usual_header"),
            *(count.cast("bigint").alias(name) for name, count in counts.items()),
            close_type.alias("close_type"),
        )
    )


def check_responses(responses: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Compare each response's symbols with the members of its watchlist on that date."""
    intervals = materialize(merge_membership_intervals(watchlists))
    symbols = F.array_distinct(
        F.array_compact(F.transform("entries", board.entry_symbol))
    )
    parsed = materialize(
        board.with_entries(responses).select(
            "payload_id", "list_id", "date", "problem", symbols.alias("symbols")
        )
    )
    exploded = parsed.select(
        "payload_id", "list_id", "date", F.explode("symbols").alias("symbol")
    )
    match_counts = (
        salted_join(exploded, intervals, MEMBER_KEY)
        .filter(in_membership_interval())
        .groupBy("payload_id")
        .agg(F.count("*").alias("matched"))
    )
    missing = F.col("requested") - F.zeroifnull("matched")
    returned = F.zeroifnull(F.array_size("symbols")).cast("bigint")
    outcome = F.coalesce(
        "problem", F.when(missing > 0, "incomplete").otherwise("complete")
    )
    return (
        salted_join(parsed, _compute_list_sizes(intervals, parsed), ["list_id", "date"])
        .join(match_counts, "payload_id", "left")
        .select(
            "payload_id",
            outcome.alias("outcome"),
            "requested",
            returned.alias("returned"),
            missing.alias("missing"),
            (returned - F.zeroifnull("matched")).alias("unexpected"),
        )
    )


def _compute_list_sizes(intervals: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute list sizes on the dates in ``requests`` as a running sum of membership changes."""
    deltas = explode_variants(
        [
            {"date": F.col("added_on"), "change": 1},
            {"date": F.col("removed_on"), "change": -1},
        ]
    )
    size = F.sum("change").over(
        cumulative_window(Window.partitionBy("list_id").orderBy("date"))
    )
    return (
        intervals.select("list_id", deltas)
        .union(requests.select("list_id", "date", F.lit(0)))
        .groupBy("list_id", "date")
        .agg(F.sum("change").alias("change"))
        .select("list_id", "date", size.alias("requested"))
    )


def find_truncated_prices(responses: DataFrame) -> DataFrame:
    """Find stored board closes that differ from exact decimal scaling and summarise the impact."""
    return (
        board.filter_valid_quotes(board.parse_responses(responses))
        .withColumn("exact_close", scale_price_exactly(F.col("price_text")))
        .filter(F.col("exact_close") != F.col("close"))
        .groupBy("exact_close", F.col("close").alias("stored_close"))
        .agg(
            F.count("*").alias("quotes"),
            F.count_distinct("symbol").alias("symbols"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def reconcile_feeds(deliveries: DataFrame, responses: DataFrame) -> DataFrame:
    """Compare the two feeds' latest quotes per symbol and date in a single aggregation."""
    quote = F.struct("volume", "close")
    file_quotes = drops.filter_valid_lines(drops.parse_deliveries(deliveries))
    board_quotes = board.filter_valid_quotes(board.parse_responses(responses))
    match_status = (
        F.when(F.isnull("board"), "file_only")
        .when(F.isnull("file"), "board_only")
        .when(F.col("file") == F.col("board"), "match")
        .otherwise("differs")
    )
    value_cols = (
        F.col(f"{feed}.{field}").alias(f"{feed}_{field}")
        for feed in ("file", "board")
        for field in ("close", "volume")
    )
    return (
        file_quotes.select(*QUOTE_KEY, quote.alias("file"))
        .unionByName(
            board_quotes.select(*QUOTE_KEY, quote.alias("board")),
            allowMissingColumns=True,
        )
        .groupBy(QUOTE_KEY)
        .agg(F.max("file").alias("file"), F.max("board").alias("board"))
        .select(*QUOTE_KEY, *value_cols, match_status.alias("verdict"))
    )


def audit_daily_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit CSV drops for column order or type changes, duplicated extracts and misdated rows."""
    return audit_files(DELIVERIES.read(spark, data_dir))


def check_board_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each price-board response against the symbols requested for its watchlist."""
    return check_responses(
        RESPONSES.read(spark, data_dir), WATCHLISTS.read(spark, data_dir)
    )


def price_truncation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report board prices that scaling truncates by one unit, and the number of affected quotes."""
    return find_truncated_prices(RESPONSES.read(spark, data_dir))


def reconcile_files_with_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the quotes in the CSV drops with those in the raw board responses."""
    return reconcile_feeds(
        DELIVERIES.read(spark, data_dir), RESPONSES.read(spark, data_dir)
    )
