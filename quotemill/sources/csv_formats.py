"""CSV formats that the warehouse exchanges with external systems."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from quotemill import schemas
from quotemill.sources.table import empty_dataframe

# Headers exactly as producers and consumers expect them, including the "6mongth" typo.
DROP_HEADER = "Symbol,Close,Volume,Date"
SNAPSHOT_HEADER = "Symbol,Date,Close,Volume,Dayoff"
PROCESSED_HEADER = (
    "Symbol,Date,Close,Volume,MA10,MA20,MA50,Price_change_in_day,Price_change_in_week,"
    "Price_change_in_month,Price_change_in_6mongth,Price_change_in_year"
)

# Unicode noncharacters, which are reserved for internal use. The first is a sentinel for options
# that cannot be disabled. The others replace line breaks in symbols: a file with one row per line
# is splittable, whereas one with quoted line breaks must be read by a single task.
_NONCHARACTER = "\ufdd0"
_LINE_BREAKS, _STAND_INS = "\n\r", "\ufdd1\ufdd2"

_UNTRIMMED_OPTIONS = {
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# This dialect preserves commas and quotation marks, and distinguishes empty strings from nulls.
QUOTED_OPTIONS = {**_UNTRIMMED_OPTIONS, "escape": '"'}

# Crawler dialect: fields are split on commas and quotation marks are literal characters.
UNQUOTED_OPTIONS = {
    **_UNTRIMMED_OPTIONS,
    "quote": _NONCHARACTER,
    "emptyValue": "",
    "lineSep": "\r\n",
}


@dataclass(frozen=True)
class CsvFormat:
    """A CSV header with its schema and dialect options. Columns are matched by position."""

    header: str
    schema: str
    options: Mapping[str, str | bool]

    def read(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        """Read files or folders with the declared schema, ignoring their header names."""
        if not paths:
            return empty_dataframe(spark, self.schema)
        fields = schemas.parse_column_types(self.schema).items()
        casts = {
            name: parse_bigint(F.col(name))
            for name, dtype in fields
            if dtype == "bigint"
        }
        reader = spark.read.schema(self.schema.replace("bigint", "string"))
        # Empty fields are null anyway; the default nullValue would also null quoted empty strings.
        df = reader.options(**self.options, nullValue=_NONCHARACTER).csv(paths)
        return df.withColumns({**casts, "symbol": restore_line_breaks(F.col("symbol"))})

    def writer(
        self, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrameWriter:
        """Return a CSV writer for the schema's columns, renamed to match the header."""
        escaped = df.withColumn(
            "symbol", _replace_chars(F.col("symbol"), _LINE_BREAKS, _STAND_INS)
        )
        selected = escaped.select(*schemas.column_names(self.schema), *partition_by)
        renamed = selected.toDF(*self.header.split(","), *partition_by)
        return (
            renamed.write.format("csv")
            .options(**self.options)
            .partitionBy(*partition_by)
        )


def parse_bigint(text: Column) -> Column:
    """Parse text as a bigint, accepting the ``.0`` suffix that tools add to columns with nulls."""
    digits = F.when(text.endswith(".0"), F.left(text, F.length(text) - 2)).otherwise(
        text
    )
    return digits.try_cast("bigint")


def restore_line_breaks(symbol: Column) -> Column:
    """Restore the line breaks that were escaped when the symbol was written to CSV."""
    return _replace_chars(symbol, _STAND_INS, _LINE_BREAKS)


def _replace_chars(text: Column, old_chars: str, new_chars: str) -> Column:
    for old, new in zip(old_chars, new_chars, strict=True):
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


EXTRACTED_DROP = CsvFormat(
    DROP_HEADER, "symbol string, close bigint, volume bigint, date date", QUOTED_OPTIONS
)
DELIVERED_DROP = CsvFormat(
    DROP_HEADER,
    "symbol string, close string, volume string, date string",
    UNQUOTED_OPTIONS,
)
SNAPSHOT = CsvFormat(SNAPSHOT_HEADER, schemas.QUOTE, QUOTED_OPTIONS)
PROCESSED = CsvFormat(
    PROCESSED_HEADER, schemas.FACT, {**QUOTED_OPTIONS, "mode": "FAILFAST"}
)
