"""The raw input tables, each stored as ``<data_dir>/<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quotemill import schemas

_STANDARD_NAMES = {"sym": "symbol", "quote_date": "date", "close_price": "close"}


@dataclass(frozen=True)
class Input:
    """A raw input table with its schema and, for feeds, its arrival timestamp column."""

    name: str
    schema: str
    arrival: str | None = None

    def read_raw(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with its original column names."""
        return spark.read.schema(self.schema).parquet(f"{data_dir}/{self.name}.parquet")

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with the standard column names ``symbol``, ``date`` and ``close``."""
        return self.read_raw(spark, data_dir).withColumnsRenamed(_STANDARD_NAMES)

    def read_stream(
        self, spark: SparkSession, inbox: str, batch_bytes: int
    ) -> DataFrame:
        """Stream Parquet files from ``inbox`` recursively, with the standard column names."""
        reader = spark.readStream.schema(self.schema).options(
            recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes
        )
        return reader.parquet(inbox).withColumnsRenamed(_STANDARD_NAMES)


HISTORY = Input("quote_history", schemas.QUOTE_HISTORY)
WATCHLISTS = Input("watchlists", schemas.WATCHLISTS)
ACTIONS = Input("corporate_actions", schemas.CORPORATE_ACTIONS)
HOLIDAYS = Input("exchange_holidays", schemas.EXCHANGE_HOLIDAYS)
DELIVERIES = Input("daily_files", schemas.DAILY_FILES, arrival="landed_at")
RESPONSES = Input("board_payloads", schemas.BOARD_PAYLOADS, arrival="fetched_at")
TICKS = Input("board_ticks", schemas.BOARD_TICKS, arrival="received_at")
LATE_QUOTES = Input("late_quotes", schemas.LATE_QUOTES, arrival="arrived_at")
