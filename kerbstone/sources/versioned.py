"""Versioned Parquet tables that support incremental updates and stay readable during writes.

New rows are always written to a new directory and are committed once a journal entry lists it. An interrupted
run therefore leaves the previous version intact. Superseded directories are kept until ``expire`` is called.
"""

import uuid
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbstone.functions.sql import identifiers, literal, quoted
from kerbstone.operators.dedupe import first_per_key
from kerbstone.operators.joins import (
    MAX_BROADCAST_ROWS,
    null_safe_join,
    lookup_with_known_count,
)
from kerbstone.operators.reshape import aggregate, derive_columns, union_all
from kerbstone.operators.screens import KeyBitmap
from kerbstone.sources.files import Folder, escape_glob
from kerbstone.sources.journal import Journal
from kerbstone.sources.workspace import create_small_df

_BUCKET = "key_bucket"
_VERSION = "version"


class _VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._journal = Journal(self._folder)
        self._written: list[str] = []

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._journal.latest() is not None

    def live_folders(self) -> list[str]:
        """Return the current version's directories. A retention policy may delete all others except the journal."""
        return [self._folder / name for name in self._current()["folders"]]

    def expire(self) -> None:
        """Delete unreferenced directories written by this instance. This invalidates reads of earlier snapshots."""
        live_dirs = self._current()["folders"]
        for name in set(self._written).difference(live_dirs):
            self._folder.remove(name)
            self._written.remove(name)

    def _current(self) -> dict:
        entry = self._journal.latest()
        if entry is None:
            raise FileNotFoundError(f"No table has been written to {self._folder.path}")
        return entry

    def _scan(self, schema: dict, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_small_df(self.spark, [], StructType.fromJson(schema))
        paths = [escape_glob(self._folder / name) for name in folders]
        return self.spark.read.schema(StructType.fromJson(schema)).parquet(
            *paths, recursiveFileLookup=True
        )


class KeyedTable(_VersionedTable):
    """A merge-on-read table with one row per key, stored as a base plus change sets of upserted rows.

    Regardless of table size, an upsert writes only its own rows and ``matching`` scans only the buckets of the
    requested keys. Rows that fail the SQL predicate ``live`` are tombstones that delete their key.
    """

    MAX_CHANGE_SETS = 8
    MAX_CHANGED_SHARE = 0.2
    BUCKET_ROWS = 500_000
    SMALL_CHANGE_BYTES = 16 << 20

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], live: str = "true"
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self._live = live

    def declare(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._journal.append(
                {"schema": schema.jsonValue(), "folders": [], "batch_id": None}
            )

    def replace(self, rows: DataFrame, about: int | None = None) -> None:
        """Overwrite the table with ``rows``. Pass an approximate row count as ``about`` to avoid counting them."""
        name = self._write(rows, rows.count() if about is None else about)
        self._journal.append(
            {"schema": rows.schema.jsonValue(), "folders": [name], "batch_id": None}
        )

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes.

        When the change sets are large, only rows with potentially duplicate keys are shuffled.
        """
        entry = self._current()
        layer_dfs = self._sets(entry, lambda name: [name])
        if sum(map(self._folder.size, entry["folders"][1:])) <= self.SMALL_CHANGE_BYTES:
            return self._merged(layer_dfs)
        duplicate_bitmap = KeyBitmap.of_repeats(union_all(layer_dfs), self.keys)
        merged_df = self._merged([duplicate_bitmap.candidates(df) for df in layer_dfs])
        return union_all(
            [
                merged_df,
                duplicate_bitmap.others(union_all(layer_dfs)).filter(self._live),
            ]
        )

    def matching(self, lookup_df: DataFrame, *, for_join: bool = False) -> DataFrame:
        """Return the rows whose keys appear in ``lookup_df``, which should already be materialised.

        Set ``for_join`` if the result will be joined to ``lookup_df``. When there are too many keys to broadcast,
        exact matching is left to that join, which avoids a second shuffle but may return rows with other keys.
        """
        entry = self._current()
        keys_df = lookup_df.selectExpr(*map(quoted, self.keys)).to(
            self._scan(entry["schema"], []).select(*self.keys).schema
        )

        def prune_buckets(name: str) -> list[str]:
            if _parse_bucket_count(name) == 1:
                return [name]
            buckets = aggregate(
                self._bucketed(keys_df, _parse_bucket_count(name)),
                [_BUCKET],
                keys="count(*)",
            ).collect()
            bucket_dirs = {f"{_BUCKET}={row[_BUCKET]}" for row in buckets}.intersection(
                self._folder.names(name)
            )
            return [f"{name}/{bucket}" for bucket in sorted(bucket_dirs)]

        layer_dfs = self._sets(entry, prune_buckets)
        key_count = keys_df.count()
        if key_count > MAX_BROADCAST_ROWS:
            layer_dfs = list(
                map(KeyBitmap.of(keys_df, self.keys).candidates, layer_dfs)
            )
            if for_join:
                return self._merged(layer_dfs)
        return lookup_with_known_count(
            self._merged(layer_dfs), keys_df, key_count, self.keys, "left_semi", hot={}
        )

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Upsert ``rows``, which must be unique by key, and return a DataFrame that reads them back.

        An empty upsert commits no new version unless ``batch_id`` is given.
        """
        entry = self._current()
        name = self._write(rows.to(StructType.fromJson(entry["schema"]).toNullable()))
        written_df = self._scan(entry["schema"], [name])
        if batch_id is not None or not written_df.isEmpty():
            self._journal.append(
                {**entry, "folders": [*entry["folders"], name], "batch_id": batch_id}
            )
            if len(entry["folders"]) >= self.MAX_CHANGE_SETS:
                self.compact()
        return written_df

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the latest upsert came from this micro-batch, meaning the batch is being replayed."""
        return self._current()["batch_id"] == batch_id

    def compact(self) -> None:
        """Merge the change sets into one, or into the base once they exceed ``MAX_CHANGED_SHARE`` of its size."""
        entry = self._current()
        if len(entry["folders"]) < 2:
            return
        base_dir, *change_dirs = entry["folders"]
        if sum(
            map(self._folder.size, change_dirs)
        ) > self.MAX_CHANGED_SHARE * self._folder.size(base_dir):
            folders = [
                self._write(
                    self.read(), self._scan(entry["schema"], entry["folders"]).count()
                )
            ]
        else:
            latest_df = self._latest(
                [self._scan(entry["schema"], [name]) for name in change_dirs]
            )
            folders = [
                base_dir,
                self._write(
                    latest_df, self._scan(entry["schema"], change_dirs).count()
                ),
            ]
        self._journal.append({**entry, "folders": folders})

    def _sets(
        self, entry: dict, select_dirs: Callable[[str], list[str]]
    ) -> list[DataFrame]:
        dirs_per_layer = [select_dirs(name) for name in entry["folders"]] or [[]]
        return [self._scan(entry["schema"], folders) for folders in dirs_per_layer]

    def _merged(self, layer_dfs: Sequence[DataFrame]) -> DataFrame:
        df, *change_dfs = layer_dfs
        if change_dfs:
            df = union_all(
                [
                    null_safe_join(df, union_all(change_dfs), self.keys, "left_anti"),
                    self._latest(change_dfs),
                ]
            )
        return df.filter(self._live)

    def _latest(self, change_dfs: Sequence[DataFrame]) -> DataFrame:
        if len(change_dfs) == 1:
            return change_dfs[0]
        sequenced_df = union_all(
            df.selectExpr("*", f"{index} AS _change")
            for index, df in enumerate(change_dfs)
        )
        return first_per_key(sequenced_df, self.keys, "_change DESC").drop("_change")

    def _bucketed(self, rows: DataFrame, buckets: int) -> DataFrame:
        return derive_columns(
            rows, **{_BUCKET: f"pmod(xxhash64({identifiers(self.keys)}), {buckets})"}
        )

    def _write(self, rows: DataFrame, count: int = 0) -> str:
        """Write a new data directory, partitioned by key bucket if ``count`` rows require multiple buckets."""
        buckets = count // self.BUCKET_ROWS + 1
        name = f"data-{uuid.uuid4().hex}" + (f"-in-{buckets}" if buckets > 1 else "")
        self._written.append(name)
        if buckets > 1:
            self._bucketed(rows, buckets).repartition(_BUCKET).write.parquet(
                self._folder / name, partitionBy=_BUCKET
            )
        else:
            rows.write.parquet(self._folder / name)
        return name


def _parse_bucket_count(dir_name: str) -> int:
    return int(dir_name.partition("-in-")[2] or 1)


class PartitionedTable(_VersionedTable):
    """A table partitioned by an integer column. Overwriting some partitions leaves the others untouched.

    Each write adds a version directory inside the partitions it changes. Once superseded versions have expired,
    any Parquet reader can read the table.
    """

    def __init__(self, spark: SparkSession, path: str, column: str):
        super().__init__(spark, path)
        self.column = column
        self._opened: set[str] = set()

    def values(self) -> list[int]:
        """Return the sorted values of the non-empty partitions."""
        return sorted(self._partitions(self._current()["folders"]))

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Filters on the partition column prune whole directories."""
        entry = self._current()
        partition_dfs = [
            self._scan(entry["schema"], [name])
            .drop(self.column)
            .selectExpr("*", f"{value}L AS {self.column}")
            for value, name in self._partitions(entry["folders"]).items()
        ]
        return union_all([self._scan(entry["schema"], []), *partition_dfs])

    def replace_partitions(
        self, rows: DataFrame, partition_values: Collection[int]
    ) -> None:
        """Atomically overwrite the listed partitions with their matching rows."""
        if not partition_values:
            return
        version = f"v{uuid.uuid4().hex}"
        existing_dirs = self._folder.names()
        versioned_df = derive_columns(
            rows.filter(rows[self.column].isin(*partition_values)),
            **{_VERSION: literal(version)},
        )
        versioned_df.write.parquet(
            self._folder.path, mode="append", partitionBy=[self.column, _VERSION]
        )
        written_dirs = list(
            filter(
                self._folder.exists,
                (
                    f"{self.column}={value}/{_VERSION}={version}"
                    for value in partition_values
                ),
            )
        )
        self._written += written_dirs
        self._opened |= {name.partition("/")[0] for name in written_dirs}.difference(
            existing_dirs
        )

        previous_partitions = (
            self._partitions(self._current()["folders"]) if self.exists() else {}
        )
        unchanged_dirs = [
            folder
            for value, folder in previous_partitions.items()
            if value not in partition_values
        ]
        self._journal.append(
            {
                "schema": rows.schema.jsonValue(),
                "folders": [*unchanged_dirs, *written_dirs],
            }
        )

    def expire(self) -> None:
        """Delete superseded versions written by this instance, and any partitions it created that are now empty."""
        super().expire()
        for name in self._opened:
            if not self._folder.names(name):
                self._folder.remove(name, with_contents=False)

    def _partitions(self, folders: Sequence[str]) -> dict[int, str]:
        return {
            int(name.partition(f"{self.column}=")[2].partition("/")[0]): name
            for name in folders
        }
