"""Partitioned Parquet tables with crash-safe, in-place partition overwrites.

Spark's dynamic partition overwrite deletes the old partition before moving the new one in, so a
crash between those steps would lose data. Each change is therefore fully staged first and recorded
in the ``_pending.json`` manifest. At that point it is committed: ``read`` sees it, and the next
writer finishes publishing it if this one fails. Concurrent writers are not supported.

For sparse row-level changes, use ``layers`` to avoid rewriting whole partitions.
"""

import json
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.dates import is_in_dates, is_between
from quotemill.operators import skew
from quotemill.operators.execution import run_concurrently
from quotemill.schemas import column_names, parse_column_types
from quotemill.sources.files import FileSystem

Change = Callable[[DataFrame], DataFrame]

# Skip the shuffle when rewriting at most this many partitions; each task writes to all of them.
_FILES_PER_TASK = 8
# A bulk load task holds enough rows to fill this many files.
_FILES_PER_FULL_TASK = 64

# Marks a row in a delta layer as a delete of its key.
TOMBSTONE_COLUMN = "is_removed"


class Table:
    """A Parquet table partitioned by the SQL expression ``partition_by``.

    Files are stored in ``<path>/<partition_column>=<partition>``. With ``sort_by``, each file
    consists of sorted runs, so filters on those columns can skip most of its data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_column: str,
        partition_by: str,
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = column_names(schema)
        self._folder_key = partition_column
        self._partition_by = partition_by
        self._sort_by = sort_by
        self._files = FileSystem(spark, path)
        self._pending_note = f"{path}/_pending.json"

    def partitions(self) -> list[str]:
        """Return the table's partition values in sorted order."""
        return sorted(self._current_folders())

    def partitions_of(self, rows: DataFrame) -> dict[str, int]:
        """Count ``rows`` by target partition."""
        counts_df = rows.groupBy(F.expr(self._partition_by).alias("value")).count()
        return dict(counts_df.selectExpr("string(value)", "count").collect())

    def needs_regrouping(self, rows: DataFrame, drawn_from: int = 0) -> bool:
        """Return whether writing ``rows`` without a rebalance would produce small files.

        ``drawn_from`` is the input row count before filtering.
        """
        row_counts = self.partitions_of(rows)
        is_bulk = sum(row_counts.values()) >= max(skew.ROWS_PER_TASK, drawn_from / 4)
        return not is_bulk or len(row_counts) > _FILES_PER_FULL_TASK

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the given partitions, or all by default. A table never written reads as empty."""
        folders = self._current_folders()
        selected = (
            folders.keys() if partitions is None else folders.keys() & set(partitions)
        )
        return self._scan([folders[partition] for partition in sorted(selected)])

    def insert_missing(
        self,
        rows: DataFrame,
        key_columns: list[str],
        partitions: Collection[str] | None = None,
    ) -> None:
        """Append the rows whose key is not already in the table. Safe to retry after a failure.

        Pass the target ``partitions`` to avoid evaluating ``rows`` twice.
        """
        if partitions is None:
            partitions = self.partitions_of(rows) if self.partitions() else []
        missing_df = rows.join(self.read(partitions), key_columns, "anti")
        self._writer(self._regrouped(missing_df)).mode("append").parquet(self.path)

    def rebuild(self, rows: DataFrame, regroup: bool = True) -> None:
        """Overwrite the whole table. The old rows stay readable until all new ones are written."""
        self._commit(self._regrouped(rows) if regroup else rows, self.partitions())

    def replace(
        self, partitions: Collection[str], rows: DataFrame, regroup: bool = True
    ) -> None:
        """Overwrite the given partitions with ``rows``."""
        self.rewrite(partitions, lambda _: rows, regroup=regroup)

    def rewrite(
        self,
        partitions: Collection[str],
        transform: Change,
        regroup: bool = True,
        keeps_order: bool = False,
    ) -> None:
        """Apply ``transform`` to the given partitions and atomically overwrite them.

        Output rows must belong to those partitions or to new ones. Disable ``regroup`` if the
        output is already clustered by partition. Set ``keeps_order`` if the transform preserves
        partitioning and row order, so rows can be written without buffering and sorting.
        """
        self._publish_pending()
        if partitions and keeps_order:
            with self._staging(partitions, keeps_order=True) as data_path:
                self._stream(
                    {name: transform(self.read([name])) for name in partitions},
                    data_path,
                )
        elif partitions:
            rows = transform(self.read(partitions))
            should_rebalance = regroup and len(partitions) > _FILES_PER_TASK
            self._commit(
                self._regrouped(rows) if should_rebalance else rows, partitions
            )

    def _commit(
        self, rows: DataFrame, replaced: Collection[str], **metadata: str
    ) -> None:
        """Stage ``rows``, write a pending manifest that includes ``metadata``, and publish."""
        with self._staging(replaced, **metadata) as data_path:
            self._writer(rows).parquet(data_path)

    @contextmanager
    def _staging(
        self, replaced: Collection[str], **metadata: str | bool
    ) -> Iterator[str]:
        """Yield a staging path to write partitions to, and commit them if the block succeeds."""
        self._publish_pending()
        with self._files.staging(self.path) as folder:
            data_path = f"{folder}/rows"
            yield data_path
            existing = self._folders_in(self.path).keys() & set(replaced)
            emptied = (
                sorted(existing - self._folders_in(data_path).keys())
                if existing
                else []
            )
            manifest = {
                "staged": data_path,
                "emptied": emptied,
                "receipt": f"{folder}/done",
                **metadata,
            }
            self._files.write_text(f"{folder}/note.json", json.dumps(manifest))
            self._files.move(f"{folder}/note.json", self._pending_note)
            self._publish_pending()

    def _publish_pending(self) -> None:
        if manifest := self._pending():
            self._publish(manifest)
            self._files.move(self._pending_note, manifest["receipt"])

    def _publish(self, manifest: dict) -> None:
        """Publish the staged partitions to the table. Every step is idempotent."""
        existing = self._folders_in(self.path)
        replacements = {}
        for partition, folder in self._folders_in(manifest["staged"]).items():
            if partition in existing:
                replacements[partition] = folder
            else:
                self._files.move(folder, self._folder_of(partition))
        if manifest.get("keeps_order"):
            staged_dfs = {
                name: self._scan([folder]) for name, folder in replacements.items()
            }
            self._stream(staged_dfs, self.path)
        elif replacements:
            writer = self._writer(self._scan(list(replacements.values()))).mode(
                "overwrite"
            )
            writer.option("partitionOverwriteMode", "dynamic").parquet(self.path)
        for partition in existing.keys() & set(manifest["emptied"]):
            self._scan([]).write.mode("overwrite").parquet(existing[partition])

    def _pending(self) -> dict | None:
        if not self._files.exists(self._pending_note):
            return None
        return json.loads(self._files.read_text(self._pending_note))

    def _folder_of(self, partition: str) -> str:
        return f"{self.path}/{self._folder_key}={partition}"

    def _current_folders(self) -> dict[str, str]:
        folders = self._folders_in(self.path)
        manifest = self._pending()
        if manifest is None:
            return folders
        folders |= self._folders_in(manifest["staged"])
        return {
            name: folder
            for name, folder in folders.items()
            if name not in manifest["emptied"]
        }

    def _folders_in(self, root: str) -> dict[str, str]:
        prefix = f"{self._folder_key}="
        names = (name for name in self._files.children(root) if name.startswith(prefix))
        return {name.removeprefix(prefix): f"{root}/{name}" for name in names}

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _regrouped(self, rows: DataFrame) -> DataFrame:
        """Rebalance by partition value to avoid writing one file per task in every partition.

        Unlike ``repartition``, a rebalance still splits a large partition across multiple tasks.
        """
        return (
            self._placed(rows)
            .hint("rebalance", self._folder_key)
            .drop(self._folder_key)
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        sorted_df = self._placed(rows).sortWithinPartitions(
            self._folder_key, *self._sort_by
        )
        return sorted_df.write.partitionBy(self._folder_key)

    def _stream(self, partitions: Mapping[str, DataFrame], root: str) -> None:
        """Write each partition in a separate job.

        Spark skips the sort before a partitioned write only if the partition value is a constant.
        """

        def write_partition(name: str) -> None:
            rows = self._placed(partitions[name]).withColumn(
                self._folder_key, F.lit(name)
            )
            writer = rows.write.partitionBy(self._folder_key).mode("overwrite")
            writer.option("partitionOverwriteMode", "dynamic").parquet(root)

        run_concurrently(
            self.spark, *(partial(write_partition, name) for name in partitions)
        )

    def _placed(self, rows: DataFrame) -> DataFrame:
        casts = (
            f"CAST({name} AS {dtype})"
            for name, dtype in parse_column_types(self.schema).items()
        )
        tombstone_cols = [TOMBSTONE_COLUMN] if TOMBSTONE_COLUMN in rows.columns else []
        return rows.selectExpr(
            *casts, *tombstone_cols, f"{self._partition_by} AS {self._folder_key}"
        )


class DatePartitionedTable(Table):
    """A table partitioned by the ``"day"`` or ``"month"`` of ``date_column``.

    ``period`` applies only to new tables; an existing table keeps its partition layout.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        date_column: str = "date",
        period: str = "day",
        sort_by: Sequence[str] = (),
    ):
        self._day = f"date({date_column})"
        layouts = {"day": self._day, "month": f"trunc({self._day}, 'month')"}
        existing_periods = layouts.keys() & {
            name.split("=")[0] for name in FileSystem(spark, path).children(path)
        }
        self.period = min(existing_periods, default=period)
        super().__init__(
            spark, path, schema, self.period, layouts[self.period], sort_by
        )

    def partitions_for(self, days: Iterable[date]) -> list[str]:
        """Return the sorted, distinct partition values for ``days``."""
        return sorted(
            {str(day.replace(day=1) if self.period == "month" else day) for day in days}
        )

    def partitions_between(
        self, first: date = date.min, last: date = date.max
    ) -> list[str]:
        """Return the existing partitions that overlap the range ``first`` through ``last``."""
        [start] = self.partitions_for([first])
        return [
            partition
            for partition in self.partitions()
            if start <= partition <= str(last)
        ]

    def read_between(self, first: date = date.min, last: date = date.max) -> DataFrame:
        """Read an inclusive date range, without listing files in other partitions."""
        return self.read(self.partitions_between(first, last)).filter(
            is_between(self._day, first, last)
        )

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read the rows for ``days``."""
        return self.read(self.partitions_for(days)).filter(is_in_dates(self._day, days))

    def replace_days(
        self, days: Collection[date], rows: DataFrame, regroup: bool = True
    ) -> None:
        """Overwrite the data for ``days`` with ``rows``, leaving other dates unchanged."""
        partitions, rows = self.partitions_for(days), rows.select(self.columns)
        if self.period == "day":
            self.replace(partitions, rows, regroup)
        else:
            is_retained = ~is_in_dates(self._day, days)
            self.rewrite(
                partitions,
                lambda df: df.filter(is_retained).union(rows),
                regroup=regroup,
            )


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimizer recognizes as an empty relation."""
    nulls = (
        f"CAST(NULL AS {dtype}) AS {name}"
        for name, dtype in parse_column_types(schema).items()
    )
    return spark.sql(f"SELECT {', '.join(nulls)} LIMIT 0")
