"""Helpers for building small test tables from Python rows."""

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from quotemill import schemas
from quotemill.sources import inputs

INPUTS = [value for value in vars(inputs).values() if isinstance(value, inputs.Input)]

MONDAY = date(2024, 1, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(number: int) -> date:
    """Return the date ``number`` days after ``MONDAY``."""
    return MONDAY + timedelta(days=number)


def make_timestamp(number: int, time_of_day: str = "15:30") -> datetime:
    """Return the timestamp for ``time_of_day`` on ``day(number)``."""
    return datetime.fromisoformat(f"{day(number)} {time_of_day}")


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    fields = {
        name: _ARROW_TYPES[dtype]
        for name, dtype in schemas.parse_column_types(schema).items()
    }
    records = [dict(zip(fields, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(fields))


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_daily_rows(
    symbol: str, closes: Iterable[int | None], start: int = 0
) -> list[tuple]:
    """Build history rows for consecutive days from ``day(start)``, all tagged as trading days."""
    return [
        (symbol, day(start + n), close, 100, "No") for n, close in enumerate(closes)
    ]


def make_board_payload(*entries: tuple) -> str:
    """Build a price board JSON response from ``(symbol, price, lot)`` tuples."""
    return json.dumps(
        [dict(zip(("sym", "lastPrice", "lot"), e, strict=True)) for e in entries]
    )


def write_inputs(folder: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write all raw input tables to ``folder``. Tables not in ``tables`` are written empty."""
    for table in INPUTS:
        arrow_table = make_arrow_table(table.schema, tables.get(table.name, []))
        pq.write_table(arrow_table, folder / f"{table.name}.parquet")
    return str(folder)
