"""Merge-on-read tables that store small changes as delta layers without rewriting base files.

Layers are immutable and contain only changed rows, so write cost scales with the size of a change.
``read`` merges the layers, and ``compact`` rewrites them into the base files. Layers are stored in
a ``_layers`` folder inside each partition: overwriting a partition also drops its layers, and a
plain Parquet reader sees the table as of its last compaction.
"""

from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.operators.history import distinct_dates, cumulative_window
from quotemill.operators.lookup import broadcast_if_small
from quotemill.operators.skew import first_per_key
from quotemill.sources.table import (
    TOMBSTONE_COLUMN,
    Change,
    DatePartitionedTable,
    Table,
)

# Compact a partition once it has this many layers, to limit read amplification.
MAX_LAYERS = 32


class LayeredTable(Table):
    """A table whose delta layers append rows to the base data."""

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        requested = set(self.partitions() if partitions is None else partitions)
        layers = {
            name: folders
            for name, folders in self._layers().items()
            if name in requested
        }
        compacted_df = super().read(requested - layers.keys())
        if not layers:
            return compacted_df
        delta_df = self._scan_layers(layers)
        return compacted_df.union(
            self._resolve(super().read(layers), delta_df).select(self.columns)
        )

    def add(
        self, rows: DataFrame, change_id: str | None = None, regroup: bool = True
    ) -> None:
        """Atomically commit ``rows`` as a new layer. A ``change_id`` makes the write idempotent."""
        self._publish_pending()
        metadata = (
            {"receipt": f"{self.path}/_applied/{change_id}.json"} if change_id else {}
        )
        if change_id and self._files.exists(metadata["receipt"]):
            return
        self.compact(MAX_LAYERS)
        layer_numbers = (
            int(folders[-1].rpartition("/")[2]) for folders in self._layers().values()
        )
        layer = f"{max(layer_numbers, default=0) + 1:012}"
        self._commit(
            self._regrouped(rows) if regroup else rows, [], layer=layer, **metadata
        )

    def compact(self, min_layers: int = 1) -> None:
        """Compact partitions with at least ``min_layers`` layers. Table contents are unchanged."""
        eligible = [
            name
            for name, folders in self._layers().items()
            if len(folders) >= min_layers
        ]
        self.rewrite(eligible, lambda rows: rows)

    def _resolve(self, base_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        return base_df.union(delta_df.drop(TOMBSTONE_COLUMN))

    def _scan_layers(self, layers: dict[str, list[str]]) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, {TOMBSTONE_COLUMN} boolean")
        return reader.parquet(
            *(folder for folders in layers.values() for folder in folders)
        )

    def _layers(self) -> dict[str, list[str]]:
        """Return each partition's layer folders, oldest first, reflecting any pending commit."""
        layers = defaultdict(list)
        for folder in sorted(
            self._files.matching(self.path, f"{self._folder_key}=*/_layers/*")
        ):
            layers[folder.split("/")[0].partition("=")[2]].append(
                f"{self.path}/{folder}"
            )
        if manifest := self._pending():
            staged_folders = self._folders_in(manifest["staged"])
            if "layer" not in manifest:
                replaced = {*staged_folders, *manifest["emptied"]}
                return {
                    name: folders
                    for name, folders in layers.items()
                    if name not in replaced
                }
            for partition, folder in staged_folders.items():
                layers[partition].append(folder)
        return layers

    def _current_folders(self) -> dict[str, str | None]:
        manifest = self._pending()
        if manifest and "layer" in manifest:
            return dict.fromkeys(
                self._folders_in(manifest["staged"])
            ) | self._folders_in(self.path)
        return super()._current_folders()

    def _scan(self, folders: list[str | None]) -> DataFrame:
        return super()._scan([folder for folder in folders if folder])

    def _publish(self, manifest: dict) -> None:
        if "layer" not in manifest:
            super()._publish(manifest)
            return
        for partition, folder in self._folders_in(manifest["staged"]).items():
            self._files.move(
                folder, f"{self._folder_of(partition)}/_layers/{manifest['layer']}"
            )


class AggregateTable(LayeredTable, DatePartitionedTable):
    """A table whose layers hold partial aggregates, which ``fold`` merges with the base data."""

    def __init__(self, *table, fold: Change):
        super().__init__(*table)
        self._fold = fold

    def _resolve(self, base_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        return self._fold(super()._resolve(base_df, delta_df))


class KeyedTable(LayeredTable, DatePartitionedTable):
    """A table whose layers upsert rows by ``key``, or delete them when ``is_removed`` is true."""

    def __init__(self, *table, key: Sequence[str]):
        super().__init__(*table)
        self._key = list(key)

    def read_chosen(
        self, partitions: Collection[str], key_filter: Change, just_added: bool = False
    ) -> DataFrame:
        """Read the rows in ``partitions`` that pass ``key_filter``.

        The filter must depend only on key columns. It is applied before the layers are merged, so
        only matching rows are shuffled. Set ``just_added`` if all selected keys were just written:
        partitions with layers then read only the latest one, skipping older layers and base files.
        """
        layers = {
            name: folders
            for name, folders in self._layers().items()
            if name in partitions
        }
        if just_added:
            layers = {name: folders[-1:] for name, folders in layers.items()}
            partitions = set(partitions) - layers.keys()
        base_df = Table.read(self, partitions)
        if not layers:
            return key_filter(base_df).select(self.columns)
        delta_df = self._scan_layers(layers).withColumn("layer", _layer_number())
        versions_df = base_df.withColumn("layer", F.lit("")).unionByName(
            delta_df, allowMissingColumns=True
        )
        version_window = Window.partitionBy(*self._key).orderBy(
            F.desc_nulls_first("layer")
        )
        is_latest = F.row_number().over(version_window) == 1
        is_unchanged = F.first("layer").over(cumulative_window(version_window)) == ""
        flagged_df = key_filter(versions_df).withColumn(
            "stands", is_latest | is_unchanged
        )
        return flagged_df.filter(f"stands AND {TOMBSTONE_COLUMN} IS NOT TRUE").select(
            self.columns
        )

    def days(self) -> list[date]:
        """Return the sorted dates that have rows. The date must be part of the key.

        Only deletes can leave a date empty, so layers are merged only for dates with tombstones.
        """
        date_col = F.expr(self._day)
        dates = set(distinct_dates(Table.read(self), date_col))
        if layers := self._layers():
            any_deleted = F.bool_or(F.col(TOMBSTONE_COLUMN))
            delete_flags = dict(
                self._scan_layers(layers).groupBy(date_col).agg(any_deleted).collect()
            )
            dates_with_deletes = {
                day for day, has_deletes in delete_flags.items() if has_deletes
            }
            dates = (dates | delete_flags.keys()) - dates_with_deletes
            dates.update(distinct_dates(self.read_days(dates_with_deletes), date_col))
        return sorted(dates)

    def _resolve(self, base_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        latest_df = first_per_key(
            delta_df, self._key, [_layer_number().desc_nulls_first()]
        )
        changed_keys_df = broadcast_if_small(
            delta_df.select(self._key), delta_df.count()
        )
        upserts_df = latest_df.filter(f"{TOMBSTONE_COLUMN} IS NOT TRUE").select(
            self.columns
        )
        return base_df.join(changed_keys_df, self._key, "anti").unionByName(upserts_df)


def _layer_number() -> Column:
    """Extract a layer sort key from the file path. It is null for a staged (latest) layer."""
    return F.regexp_substr("_metadata.file_path", F.lit("/_layers/[0-9]+/[^/]+$"))
