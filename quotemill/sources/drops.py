"""Parse delivered CSV drops: unquoted files whose column order is defined by their header.

Spark applies an explicit schema by position, but column order varies between files. Fields are
therefore read as strings, mapped to columns using their file's header, then validated and cast.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.operators.execution import prevent_inlining, ensure_parallelism
from quotemill.operators.lookup import broadcast_if_small
from quotemill.sources.csv_formats import (
    DROP_HEADER,
    UNQUOTED_OPTIONS,
    parse_bigint,
    restore_line_breaks,
)
from quotemill.sources.day_folders import folder_date, relative_day_path
from quotemill.sources.scratch import materialize

DROP_COLUMNS = DROP_HEADER.split(",")

OK = "ok"
HEADER = "header"
MALFORMED = "malformed"
INVALID = "invalid"

# ``misfit`` is the corrupt record column: it holds any line without exactly four fields.
LINE_SCHEMA = "first string, second string, third string, fourth string, misfit string"

_NUMBER_PATTERN = r"\A-?[0-9]+(\.0)?\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def split_text_lines(text: Column | str) -> Column:
    """Split text into lines on LF or CRLF."""
    return F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")


def get_field_by_name(header_names: Column, fields: Column, name: str) -> Column:
    """Return the field for the first column called ``name``, or null if there is none."""
    return F.get(fields, (F.array_position(header_names, name) - 1).cast("int"))


def explode_delivery_lines(deliveries_df: DataFrame) -> DataFrame:
    """Explode ``csv_text`` into one row per non-empty line after the header, with named fields."""
    lines_df = (
        ensure_parallelism(deliveries_df)
        .withColumn("lines", split_text_lines("csv_text"))
        .withColumns(_header_columns(F.get("lines", 0)))
        .select("*", F.posexplode_outer("lines").alias("place", "line"))
        .withColumn("line_no", F.col("place") + 1)
    )
    return _split_fields(lines_df.drop("csv_text", "lines", "place"))


def read_lines(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Read the non-empty lines after each CSV header in the given day folders, with named fields.

    Files are read in splits and joined to their headers, so large files are spread across tasks.
    """
    csv_options = {
        **UNQUOTED_OPTIONS,
        "lineSep": "\n",
        "columnNameOfCorruptRecord": "misfit",
    }
    raw_df = spark.read.schema(LINE_SCHEMA).options(**csv_options).csv(folders)
    columns = (
        restore_line_breaks(F.col("first")),
        "second",
        "third",
        _strip_trailing_cr(F.col("fourth")),
    )
    fields = F.coalesce(
        F.split(_strip_trailing_cr(F.col("misfit")), ","),
        F.array(*(F.coalesce(column, F.lit("")) for column in columns)),
    )
    lines_df = raw_df.select(F.col("_metadata.file_path"), fields.alias("fields"))
    headers_df = broadcast_if_small(
        _read_headers(spark, folders), len(raw_df.inputFiles())
    )
    return _name_fields(lines_df.join(headers_df, "file_path").drop("file_path"))


def read_numbered_lines(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Read lines like ``read_lines``, adding ``line_no`` and the relative path as ``file_id``.

    Numbering lines across splits requires a checkpoint, so use this for folders with bad records.
    """
    raw_df = spark.read.text(folders, lineSep="\n")
    lines_df = materialize(
        raw_df.select(
            relative_day_path("_metadata.file_path").alias("file_id"),
            F.col("_metadata.file_block_start").alias("split"),
            F.col("_metadata.file_modification_time")
            .cast("timestamp_ntz")
            .alias("landed_at"),
            F.monotonically_increasing_id().alias("serial"),
            _strip_trailing_cr(F.col("value")).alias("line"),
        )
    )
    splits_df = lines_df.groupBy("file_id", "split").agg(
        F.count("*").alias("lines"),
        F.max("serial").alias("last_serial"),
        F.min_by("line", "serial").alias("first_line"),
    )
    file_window = Window.partitionBy("file_id").orderBy("split")
    offsets_df = splits_df.select(
        "file_id",
        "split",
        (F.sum("lines").over(file_window) - F.col("last_serial")).alias("offset"),
        F.first("first_line").over(file_window).alias("header"),
    )
    numbered_df = lines_df.join(offsets_df, ["file_id", "split"]).withColumns(
        {
            "line_no": F.col("serial") + F.col("offset"),
            **_header_columns(F.col("header")),
        }
    )
    return _split_fields(numbered_df.withColumn("folder_date", folder_date("file_id")))


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Set each line's validation ``status`` and populate typed quote columns for valid lines."""
    symbol, close, volume, quote_date = (F.col(f"text.{name}") for name in DROP_COLUMNS)
    typed_columns = {
        "symbol": F.when(symbol != "", symbol),
        "date": F.when(quote_date.rlike(_DATE_PATTERN), quote_date.try_cast("date")),
        "close": F.when(close.rlike(_NUMBER_PATTERN), parse_bigint(close)),
        "volume": F.when(volume.rlike(_NUMBER_PATTERN), parse_bigint(volume)),
    }
    parse_status = F.when(F.greatest(*map(F.isnull, typed_columns)), INVALID).otherwise(
        OK
    )
    is_valid = F.col("status") == OK
    return (
        lines_df.withColumns(typed_columns)
        .withColumn("status", prevent_inlining(F.coalesce("status", parse_status)))
        .withColumns({name: F.when(is_valid, F.col(name)) for name in typed_columns})
        .withColumn("fields", F.when(~is_valid, F.col("fields")))
        .drop("text")
    )


def parse_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Parse and validate the lines of each file in ``csv_text``."""
    return validate_lines(explode_delivery_lines(deliveries_df))


def filter_valid_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines that contain a valid quote."""
    return validated_df.filter(F.col("status") == OK)


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return rejected lines with their raw text for quarantine. Requires numbered lines."""
    return validated_df.filter(F.col("status") != OK).select(
        "folder_date",
        F.concat_ws("/", F.lit("file"), "file_id", "line_no").alias("origin"),
        F.col("landed_at").alias("delivered_at"),
        F.col("status").alias("reason"),
        F.array_join("fields", ",").alias("record"),
    )


def _read_headers(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Return one header row per file, read from the first line of its first split."""
    first_line = F.min_by("value", "read_order")
    return (
        spark.read.text(folders, lineSep="\n")
        .filter(F.col("_metadata.file_block_start") == 0)
        .select(
            "_metadata.file_path",
            "value",
            F.monotonically_increasing_id().alias("read_order"),
        )
        .groupBy("file_path")
        .agg(_strip_trailing_cr(first_line).alias("header"))
        .withColumns(_header_columns(F.col("header")))
        .withColumn("folder_date", folder_date(relative_day_path("file_path")))
        .drop("header")
    )


def _header_columns(header: Column) -> dict[str, Column]:
    names = F.split(header, ",")
    return {
        "names": names,
        "header_known": F.sort_array(names) == F.lit(sorted(DROP_COLUMNS)),
    }


def _split_fields(numbered_df: DataFrame) -> DataFrame:
    data_lines_df = numbered_df.filter((F.col("line_no") > 1) & (F.col("line") != ""))
    return _name_fields(
        data_lines_df.withColumn("fields", F.split("line", ",")).drop("line")
    )


def _name_fields(lines_df: DataFrame) -> DataFrame:
    """Add a ``text`` struct of named fields and set ``status`` for header and malformed lines."""
    names, fields = F.col("names"), F.col("fields")
    is_malformed = ~F.col("header_known") | (F.size(fields) != len(DROP_COLUMNS))
    status = F.when(fields == names, HEADER).when(is_malformed, MALFORMED)
    text = F.struct(
        *(get_field_by_name(names, fields, name).alias(name) for name in DROP_COLUMNS)
    )
    return (
        lines_df.withColumn("status", prevent_inlining(status))
        .withColumn("text", text)
        .drop("names", "header_known")
    )


def _strip_trailing_cr(text: Column) -> Column:
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)
