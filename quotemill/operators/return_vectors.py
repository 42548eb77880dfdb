"""Daily returns packed into one row of arrays per symbol, for batch processing with NumPy."""

from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators.history import distinct_dates, compute_daily_returns
from quotemill.operators.kernels import as_vectors
from quotemill.sources.scratch import materialize


def pack_returns(sessions: DataFrame, last: int | None = None) -> DataFrame:
    """Collect parallel ``dates`` and ``returns`` arrays per symbol; keep the latest ``last`` if set."""
    arrays = F.collect_list("date").alias("dates"), F.collect_list(
        "daily_return"
    ).alias("returns")
    packed = compute_daily_returns(sessions).groupBy("symbol").agg(*arrays)
    if last is None:
        return packed
    latest = F.slice(F.sort_array(F.arrays_zip("dates", "returns"), asc=False), 1, last)
    return packed.withColumn("latest", latest).select(
        "symbol", "latest.dates", "latest.returns"
    )


def unpack_returns(
    packed: pa.Table | pa.RecordBatch, calendar: np.ndarray | None = None
) -> np.ndarray:
    """Convert packed rows to a matrix with a column per ``calendar`` date; missing returns are NaN.

    The calendar must be sorted and defaults to all dates in the input.
    """
    dates, returns = (
        pc.list_flatten(packed[name]).to_numpy(zero_copy_only=False)
        for name in ("dates", "returns")
    )
    row_indices = np.repeat(
        np.arange(packed.num_rows), pc.list_value_length(packed["dates"])
    )
    if calendar is None:
        calendar = np.unique(dates)
    in_calendar = np.isin(dates.view(np.int64), calendar.view(np.int64))
    matrix = np.full((packed.num_rows, len(calendar)), np.nan)
    matrix[row_indices[in_calendar], np.searchsorted(calendar, dates[in_calendar])] = (
        returns[in_calendar]
    )
    return matrix


def build_recent_return_vectors(
    sessions: DataFrame, num_dates: int
) -> tuple[list[date], DataFrame]:
    """Return the market's latest ``num_dates`` return dates and each symbol's ``vector`` over them.

    Missing returns are filled with 0. Each of those dates is among some symbol's own latest
    ``num_dates``, so one pass over the history yields both results.
    """
    packed = materialize(pack_returns(sessions, last=num_dates))
    dates = distinct_dates(packed, F.explode("dates"))[-num_dates:]
    calendar = np.array(dates, dtype="datetime64[D]")

    def densify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = as_vectors(np.nan_to_num(unpack_returns(batch, calendar)))
            yield pa.record_batch({"symbol": batch["symbol"], "vector": vectors})

    return dates, packed.mapInArrow(densify, "symbol string, vector array<double>")
