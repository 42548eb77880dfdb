"""CSV files in unpadded ``year/month/day`` folders, such as ``2024/1/5``."""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.hashing import order_independent_hash
from quotemill.operators.execution import run_concurrently
from quotemill.sources.csv_formats import CsvFormat
from quotemill.sources.files import FileSystem


class DayFolders:
    """A CSV dataset partitioned into one folder per day under ``root``."""

    def __init__(self, spark: SparkSession, root: str, csv_format: CsvFormat):
        self.spark = spark
        self.root = root
        self._format = csv_format
        self._files = FileSystem(spark, root)

    def folder(self, day: date) -> str:
        """Return the folder path for ``day``."""
        return f"{self.root}/{day.year}/{day.month}/{day.day}"

    def days(self) -> list[date]:
        """Return the dates that have a folder, in ascending order."""
        return sorted(
            date(year, month, day)
            for year in self._numbers_in(self.root)
            for month in self._numbers_in(f"{self.root}/{year}")
            for day in self._numbers_in(f"{self.root}/{year}/{month}")
        )

    def existing(self, days: Collection[date]) -> list[str]:
        """Return the folder paths for ``days``, skipping any that do not exist."""
        return [
            folder for folder in map(self.folder, days) if self._files.exists(folder)
        ]

    def fingerprints(self, end_date: date = date.max) -> dict[date, int]:
        """Hash each day's file names, sizes and modification times, through ``end_date``."""
        days = {
            f"{day.year}/{day.month}/{day.day}": day
            for day in self.days()
            if day <= end_date
        }
        month_paths = sorted(
            {self.folder(day).rpartition("/")[0] for day in days.values()}
        )
        if not month_paths:
            return {}
        files_df = self.spark.read.format("binaryFile").load(
            month_paths, recursiveFileLookup=True
        )
        path = relative_day_path("path")
        hashes_df = files_df.groupBy(F.substring_index(path, "/", 3)).agg(
            order_independent_hash(path, "length", "modificationTime")
        )
        hash_by_folder = dict(hashes_df.collect())
        return {day: hash_by_folder.get(folder, 0) for folder, day in days.items()}

    def read(self, days: Collection[date]) -> DataFrame:
        """Read the CSV files for ``days``."""
        return self._format.read(self.spark, self.existing(days))

    def replace(
        self, days: Collection[date], df: DataFrame, date_column: str = "date"
    ) -> None:
        """Overwrite the folders for ``days`` with ``df``, leaving other folders unchanged.

        All days are staged in one distributed write. New folders are then moved into place; only
        overwriting an existing day requires a separate Spark job.
        """
        if not days:
            return
        df = df.withColumn("folder", F.col(date_column)).hint("rebalance", "folder")
        with self._files.staging(self.root) as staging:
            self._format.writer(df, partition_by=["folder"]).save(f"{staging}/rows")
            run_concurrently(
                self.spark, *(partial(self._publish, staging, day) for day in days)
            )

    def _publish(self, staging: str, day: date) -> None:
        staged_path = f"{staging}/rows/folder={day}"
        target_path = self.folder(day)
        has_rows = self._files.exists(staged_path)
        if self._files.exists(target_path):
            df = self._format.read(self.spark, [staged_path] if has_rows else [])
            self._format.writer(df).mode("overwrite").save(target_path)
        elif has_rows:
            self._files.move(staged_path, target_path)

    def _numbers_in(self, folder: str) -> list[int]:
        return [int(name) for name in self._files.children(folder) if name.isdecimal()]


def relative_day_path(file_path: Column | str) -> Column:
    """Extract the ``year/month/day/name`` suffix of a file path."""
    return F.substring_index(file_path, "/", -4)


def folder_date(path: Column | str) -> Column:
    """Parse the date from a ``year/month/day/name`` path."""
    parts = (
        F.split_part(path, F.lit("/"), F.lit(index)).cast("int") for index in (1, 2, 3)
    )
    return F.make_date(*parts)
