"""Running NumPy code inside tasks, for the few steps that SQL expressions cannot state."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import quotemill
from quotemill.operators.history import symbol_window
from quotemill.schemas import QUOTE_KEY, column_names

# Task functions travel with the job, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(quotemill)

Columns = Mapping[str, np.ndarray]


def apply_per_symbol(
    rows: DataFrame, walk: Callable[..., Columns], schema: str
) -> DataFrame:
    """Apply a step-by-step rule to each symbol's settled rows, which the calendar bounds.

    ``walk`` gets the columns other than ``symbol`` as NumPy arrays in date order, and returns the
    columns of ``schema``. The symbol is put in front of them. Many symbols share an Arrow batch,
    because a grouped map would cost more per symbol than most rules do.
    """
    names = column_names(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in rebatch_by_group(batches, "symbol"):
            symbols = table["symbol"].take(bounds[:-1]).combine_chunks()
            columns = [
                each.to_numpy()
                for each in table.drop_columns(["symbol", "step"]).columns
            ]
            found = [
                walk(*(column[start:end] for column in columns))
                for start, end in pairwise(bounds)
            ]
            owners = np.repeat(
                np.arange(len(found)), [len(each[names[0]]) for each in found]
            )
            joined = {
                name: np.concatenate([each[name] for each in found]) for name in names
            }
            yield pa.record_batch({"symbol": symbols.take(owners), **joined})

    # Unlike a repartition, a window leaves settled rows where they lie, over however many tasks.
    gathered = rows.withColumn("step", F.row_number().over(symbol_window()))
    return gathered.sortWithinPartitions(QUOTE_KEY).mapInArrow(
        apply, f"symbol string, {schema}"
    )


def with_batch_column(
    rows: DataFrame, compute: Callable[[pa.RecordBatch], pa.Array], column: str
) -> DataFrame:
    """Add a ``column``, given as name and type, that ``compute`` derives from batches of rows."""
    [name] = column_names(column)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (batch.append_column(name, compute(batch)) for batch in batches)

    return rows.mapInArrow(apply, f"{rows.schema.toDDL()}, {column}")


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.Table, list[int]]]:
    """Cut batches that are sorted by ``key`` anew between groups, and give the groups' bounds."""

    def bounded(table: pa.Table) -> tuple[pa.Table, list[int]]:
        return table, [
            0,
            *pc.run_end_encode(table[key].combine_chunks()).run_ends.to_pylist(),
        ]

    unfinished = []
    for batch in batches:
        table = pa.Table.from_batches([*unfinished, batch])
        last_start = pc.index(table[key], table[key][-1]).as_py()
        unfinished = table.slice(last_start).to_batches()
        if last_start:
            yield bounded(table.slice(0, last_start))
    if unfinished:
        yield bounded(pa.Table.from_batches(unfinished))


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty column of equally long arrays as a matrix with one row each."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def as_vectors(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as a column of arrays."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def find_component_roots(node_count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each numbered node, the lowest one that the edges from ``a`` to ``b`` connect it with."""
    leaders = np.arange(node_count)
    while (leaders[a] != leaders[b]).any():
        ends = leaders[a], leaders[b]
        np.minimum.at(leaders, np.maximum(*ends), np.minimum(*ends))
        while (leaders[leaders] != leaders).any():
            leaders = leaders[leaders]
    return leaders
