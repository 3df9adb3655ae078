"""Versioned Parquet tables with atomic commits.

Overwriting a folder in place deletes the old table before the new one exists. Instead, every write goes to a new
folder and is then committed by a small manifest that lists the folders in the new version:

    <root>/<table>/data/<write id>/*.parquet
    <root>/<table>/receipts/0000000007.json

A failed write leaves no manifest, so readers still see the previous version, and a job may read the table it replaces.
Nothing is ever deleted; `superseded` lists the folders that a retention job can expire. Each table supports a single
writer.
"""

import json
from bisect import bisect_left
from collections.abc import Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, field
from itertools import count
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from forecourt.functions.temporal import month_start
from forecourt.parallel import run_in_parallel
from forecourt.sources.files import Folder

_UNPARTITIONED = "all"

# Every table version is retained, so use a high compression ratio unless the session sets a codec.
_CODEC = "zstd"


def month_partition(time_col: str) -> Column:
    """Return a row's monthly partition value, such as '2024-03-01', or 'undated' if `time_col` is null."""
    return coalesce(month_start(time_col).cast("string"), lit("undated"))


def _manifest_path(table: str, version: int) -> str:
    return f"{table}/receipts/{version:010d}.json"


@dataclass(frozen=True)
class Manifest:
    """Metadata for one table version. Version 0 means the table has never been written.

    `parts` maps partition names to folders, oldest first. `label` is a writer-supplied tag for the version's inputs.
    """

    version: int = 0
    schema: dict | None = None
    parts: dict[str, str] = field(default_factory=dict)
    label: str | None = None

    def folders(self, partitions: Iterable[str] | None = None) -> list[str]:
        """Return the folders containing exactly these partitions (default: all). Missing partitions are ignored."""
        selected = (
            self.parts.keys() if partitions is None else self.parts.keys() & partitions
        )
        folders = {self.parts[partition] for partition in selected}
        if any(self.parts[other] in folders for other in self.parts.keys() - selected):
            raise ValueError("compacted parts can only be read together")
        return sorted(folders)


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._folder = Folder(spark, root)
        self.root = self._folder.path

    def receipt(self, table: str) -> Manifest:
        return self._read_receipt(table, self._latest_version(table))

    def tables(self) -> list[str]:
        return list(filter(self.exists, self._folder.names("*")))

    def exists(self, table: str) -> bool:
        return self._folder.exists(_manifest_path(table, 1))

    def read(self, table: str, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current snapshot of a table or of the given partitions. Later writes do not affect the result."""
        return self._scan(table, self._current(table), partitions)

    def replace(self, table: str, df: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the table with `df` and return the committed snapshot."""
        previous = self.receipt(table)
        return self._scan(
            table,
            self._commit(
                table, previous, df, {_UNPARTITIONED: self._write(table, df)}, label
            ),
        )

    def replace_all(self, dfs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several tables, committing only after all data writes have succeeded."""
        folders = run_in_parallel(
            self.spark, lambda table: self._write(table, dfs[table]), dfs
        )
        return {
            table: self._scan(
                table,
                self._commit(
                    table,
                    self.receipt(table),
                    df,
                    {_UNPARTITIONED: folders[table]},
                    None,
                ),
            )
            for table, df in dfs.items()
        }

    def append(self, table: str, df: DataFrame, partition: str) -> DataFrame:
        """Append `df` as a named partition and read it back. Idempotent: an existing partition is left unchanged."""
        manifest = self.receipt(table)
        if _UNPARTITIONED in manifest.parts:
            raise ValueError(
                f"{table} in {self.root} was built whole; appending to it would double its rows"
            )
        if partition not in manifest.parts:
            manifest = self._commit(
                table,
                manifest,
                df,
                {**manifest.parts, partition: self._write(table, df)},
                partition,
            )
        return self._scan(table, manifest, [partition])

    def replace_months(
        self,
        table: str,
        df: DataFrame,
        time_col: str,
        months: Collection[str],
        label: str | None = None,
    ) -> None:
        """Overwrite `months` with `df`, partitioned by month of `time_col`. Other partitions keep their files."""
        self.replace_parts(table, df, month_partition(time_col), months, label)

    def replace_parts(
        self,
        table: str,
        df: DataFrame,
        partition_expr: Column,
        to_replace: Collection[str],
        label: str | None = None,
    ) -> None:
        """Overwrite the partitions in `to_replace` with `df`, partitioned by `partition_expr`."""
        previous = self.receipt(table)
        if _UNPARTITIONED in previous.parts:
            raise ValueError(
                f"{table} in {self.root} was built whole, so it has no parts to replace"
            )
        partitions = {
            partition: folder
            for partition, folder in previous.parts.items()
            if partition not in to_replace
        }
        # Rebalance so that a small partition gets one file and a large one is split across tasks.
        folder = self._write(
            table,
            df.withColumn("part", partition_expr).hint("rebalance", "part"),
            partition_by="part",
        )
        for name in self._folder.names(f"{table}/{folder}/part=*"):
            partitions[name.removeprefix("part=")] = f"{folder}/{name}"
        self._commit(table, previous, df, partitions, label)

    def compact(self, table: str) -> None:
        """Compact all appended partitions but the latest into one folder. Run only after the writer stops cleanly.

        The partitions keep their names, so appends stay idempotent, but afterwards they can only be read together.
        """
        previous = self._current(table)
        *older, latest = previous.parts or [_UNPARTITIONED]
        if previous.label != latest:
            raise ValueError(
                f"{table} in {self.root} is not a table that is appended to"
            )
        if len(older) > 1:
            df = self._scan(table, previous, older)
            self._commit(
                table,
                previous,
                df,
                previous.parts | dict.fromkeys(older, self._write(table, df)),
                latest,
            )

    def locations(self, table: str) -> list[str]:
        """Return the Parquet folders of the current version, for external readers."""
        return [
            f"{self.root}/{table}/{folder}" for folder in self._current(table).folders()
        ]

    def superseded(self, table: str) -> list[str]:
        """List the folders left by replaced versions and failed writes. Call only while no job is writing the table."""
        active_ids = {folder.split("/")[1] for folder in self.receipt(table).folders()}
        write_ids = self._folder.names(f"{table}/data/*")
        return [
            f"{self.root}/{table}/data/{write_id}"
            for write_id in write_ids
            if write_id not in active_ids
        ]

    def replaced(self, table: str) -> list[str]:
        """List the `superseded` folders that were previously committed. Safe to call while a job is writing."""
        manifests = [
            self._read_receipt(table, version)
            for version in range(self._latest_version(table) + 1)
        ]
        *past_ids, active_ids = [
            {folder.split("/")[1] for folder in manifest.folders()}
            for manifest in manifests
        ]
        replaced_ids = set().union(*past_ids) - active_ids
        return [
            f"{self.root}/{table}/data/{n}"
            for n in self._folder.names(f"{table}/data/*")
            if n in replaced_ids
        ]

    def _latest_version(self, table: str) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so this takes O(log n) lookups."""

        def is_missing(version: int) -> bool:
            return not self._folder.exists(_manifest_path(table, version))

        upper_bound = next(filter(is_missing, (2**power for power in count())))
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _read_receipt(self, table: str, version: int) -> Manifest:
        return (
            Manifest(
                **json.loads(self._folder.read_text(_manifest_path(table, version)))
            )
            if version
            else Manifest()
        )

    def _current(self, table: str) -> Manifest:
        manifest = self.receipt(table)
        if not manifest.version:
            raise FileNotFoundError(f"no complete version of {table} in {self.root}")
        return manifest

    def _write(self, table: str, df: DataFrame, partition_by: str | None = None) -> str:
        folder = f"data/{uuid4().hex}"
        codec = (
            self.spark.conf.get("spark.sql.parquet.compression.codec", None) or _CODEC
        )
        df.write.parquet(
            f"{self.root}/{table}/{folder}", partitionBy=partition_by, compression=codec
        )
        return folder

    def _commit(
        self,
        table: str,
        previous: Manifest,
        df: DataFrame,
        partitions: dict[str, str],
        label: str | None,
    ) -> Manifest:
        manifest = Manifest(
            previous.version + 1, df.schema.jsonValue(), partitions, label
        )
        self._folder.create_text(
            _manifest_path(table, manifest.version), json.dumps(asdict(manifest))
        )
        return manifest

    def _scan(
        self, table: str, manifest: Manifest, partitions: Iterable[str] | None = None
    ) -> DataFrame:
        paths = [
            f"{self.root}/{table}/{folder}" for folder in manifest.folders(partitions)
        ]
        return self.spark.read.schema(StructType.fromJson(manifest.schema)).parquet(
            *paths
        )
