"""Running NumPy code on texts inside tasks, one block of bounded size at a time.

Ragged data is kept flat, with ``bounds``: part ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import quotemill

# Task functions travel with the job, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(quotemill)

# A block holds this much text, plus at most one more document.
BLOCK_BYTES = 2 << 20
# What a row counts for besides its text, which bounds the rows of a block too.
_ROW_OVERHEAD_BYTES = 64

Columns = Mapping[str, np.ndarray | pa.Array | list]
Batches = Iterable[pa.RecordBatch]


def map_partitions(
    rows: DataFrame, task: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Run ``task`` on each partition's batches; it yields the columns of ``schema`` by name."""
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in task(batch for batch in batches if len(batch)):
            yield pa.record_batch(
                [columns[name] for name in fields.names], schema=fields
            )

    return rows.mapInArrow(run, schema)


def map_blocks(
    rows: DataFrame, compute: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Run ``compute`` on blocks of ``rows``, which have a ``text`` that is never null."""
    return map_partitions(
        rows, lambda batches: map(compute, split_batches(batches)), schema
    )


def make_arrow_udf(
    compute: Callable[..., pa.Array], kind: str
) -> Callable[..., Column]:
    """``compute`` as a function of columns that returns values of the SQL type ``kind``."""
    return F.arrow_udf(compute, kind)


def split_batches(
    batches: Batches, block_bytes: int = BLOCK_BYTES, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows by the size of one column."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch[column]).to_numpy().astype(np.int64)
            + _ROW_OVERHEAD_BYTES
        )
        block_numbers = np.cumsum(sizes) // block_bytes
        for start, end in pairwise([*find_run_starts(block_numbers), len(batch)]):
            yield batch.slice(start, end - start)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """The bounds of consecutive parts of these sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """For each value, the number of its part."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The ranges of these starts and sizes, one after the other."""
    bounds = sizes_to_offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def sum_segments(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each part's whole numbers; 0 for an empty part."""
    return np.diff(sizes_to_offsets(values)[bounds])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The first position, and those at which any column differs from the position before."""
    changes = np.ones(len(columns[0]), bool)
    changes[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changes)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Like ``np.unique``, which hashes and is several times slower on random numbers."""
    ordered = np.sort(values)
    return ordered[find_run_starts(ordered)]


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Ragged data as a column of arrays."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def from_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The values and bounds of a column of arrays without nulls."""
    return pc.list_flatten(column).to_numpy(), sizes_to_offsets(
        pc.list_value_length(column).to_numpy()
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Ragged data as a column that holds the bytes of each part."""
    offsets = bounds.astype(np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def from_binaries(column: pa.Array, dtype: str = "u1") -> tuple[np.ndarray, np.ndarray]:
    """The values and bounds of a column of strings or binaries without nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize
