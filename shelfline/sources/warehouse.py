"""A directory of Parquet tables with atomic multi-table commits.

Jobs only write to new subfolders. A change becomes visible when a small manifest listing every
table's subfolders is published, so a failed job leaves the previous version intact, and an append
or upsert writes only the changed rows instead of rewriting the table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfline.operators.joins import join_null_safe, filter_by_batch_keys, union_all
from shelfline.scratch import new_scratch_path
from shelfline.session import map_concurrently
from shelfline.sources.files import Folder

MANIFESTS_DIR = "_manifests"
MAX_PATCHES = 16
MAX_FOLDERS = 32
GENERATION = "generation"


@dataclass(frozen=True)
class Replace:
    """Overwrite the table with `rows`. See `Append` for `distinct` and `order`."""

    rows: DataFrame
    distinct: bool = False
    order: Sequence[str] = ()


@dataclass(frozen=True)
class Append:
    """Append `rows`. Set `distinct` only if they are unique and not already in the table.

    Files are sorted by the `order` columns to enable data skipping for lookups on those columns.
    """

    rows: DataFrame
    distinct: bool = False
    order: Sequence[str] = ()


@dataclass(frozen=True)
class Upsert:
    """Insert `rows`, replacing all existing rows with the same key. Key matching is null-safe."""

    rows: DataFrame
    key: Sequence[str]


Changes = dict[str, Replace | Append | Upsert]


def merge_changes(*change_sets: Changes) -> Changes:
    """Merge sets of appends and upserts. Changes to the same table must have disjoint keys."""
    merged: Changes = {}
    for change_set in change_sets:
        for name, change in change_set.items():
            if existing := merged.get(name):
                base_change = change if isinstance(change, Upsert) else existing
                change = replace(
                    base_change, rows=existing.rows.unionByName(change.rows)
                )
            merged[name] = change
    return merged


class ConcurrentWriteError(RuntimeError):
    """Raised when another job has published a version since this job read the warehouse."""


@dataclass(frozen=True)
class TableFiles:
    """A table's file layout: base folders plus upsert patches that are merged on read, in order."""

    schema: dict
    folders: Sequence[str] = ()
    patches: Sequence[str] = ()
    key: Sequence[str] = ()
    distinct: bool = False

    @classmethod
    def of(cls, schema: StructType, folders: Sequence[str] = ()) -> TableFiles:
        return cls(schema.toNullable().jsonValue(), folders)

    def read(
        self,
        spark: SparkSession,
        narrow: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Read the current rows. `narrow` filters by key before the patches are merged."""
        schema = StructType.fromJson(self.schema)
        if not self.folders:
            return spark.createDataFrame([], schema).limit(0)
        reader = spark.read.schema(schema)
        base_df = narrow(reader.parquet(*self.folders))
        if not self.patches:
            return base_df
        patches_df = narrow(
            union_all(
                reader.parquet(folder).withColumn("_patch", F.lit(patch_index))
                for patch_index, folder in enumerate(self.patches)
            )
        )
        unchanged_df = join_null_safe(
            base_df, patches_df.select(*self.key), self.key, "left_anti"
        )
        if len(self.patches) > 1:
            recency_rank = F.rank().over(
                Window.partitionBy(*self.key).orderBy(F.desc("_patch"))
            )
            patches_df = patches_df.withColumn("_age", recency_rank).filter(
                F.col("_age") == 1
            )
        return unchanged_df.unionByName(patches_df.select(schema.names))


class Warehouse:
    """The latest version of the warehouse at `path`, which defaults to a new scratch directory.

    `notes` holds metadata committed with the tables, such as the last completed batch or stage.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, path or new_scratch_path(spark, "warehouse"))
        self._manifests = Folder(spark, self.folder / MANIFESTS_DIR)
        self.version = 0
        self.tables: dict[str, TableFiles] = {}
        self.notes: dict[str, Any] = {}
        if latest_manifest := self._manifests.last_match("*.json"):
            manifest = json.loads(self._manifests.read_text(latest_manifest))
            self.version = manifest["version"]
            self.notes = manifest["notes"]
            self.tables = {
                name: TableFiles(**files) for name, files in manifest["tables"].items()
            }

    def read(self, name: str) -> DataFrame:
        return self._files(name).read(self.spark)

    def read_touched(
        self,
        name: str,
        batch_df: DataFrame,
        keys: Sequence[str],
        bounds: Sequence[Row] = (),
    ) -> DataFrame:
        """Read the rows whose keys appear in the batch. A small batch shuffles only those rows.

        The batch's key range is pushed down to the scan to skip files and pages outside it.
        Computing the range scans the batch, unless `bounds` provides each key's `key_bounds`.
        """
        range_filter = _key_range_filter(batch_df, keys, bounds)
        return self._files(name).read(
            self.spark,
            lambda rows: filter_by_batch_keys(
                batch_df, rows.filter(range_filter), keys
            ),
        )

    def start_over(self) -> None:
        """Drop all tables and notes from the next version. Streams restart with new checkpoints."""
        self.tables, self.notes = {}, {GENERATION: self.version + 1}

    def declare(self, name: str, schema: StructType | str) -> None:
        """Register a schema so that a table reads as empty until it is first written."""
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        self.tables.setdefault(name, TableFiles.of(schema))

    def new_subfolder(self, name: str) -> str:
        return self.folder / f"{name}/v{self.version + 1}-{uuid.uuid4().hex}"

    def commit(self, changes: Changes, notes: Mapping[str, Any] | None = None) -> None:
        """Write all table changes, then publish them atomically along with `notes`."""
        staged = map_concurrently(
            self.spark, lambda name: self.write(name, changes[name]), changes
        )
        self.publish(staged, notes)

    def write(self, name: str, change: Replace | Append | Upsert) -> TableFiles:
        """Stage a change without publishing it and return the table's resulting file layout."""
        existing = self.tables.get(name)
        folder = self.new_subfolder(name)
        is_distinct = not isinstance(change, Upsert) and change.distinct
        sort_columns = change.key if isinstance(change, Upsert) else change.order
        df = (
            change.rows.sortWithinPartitions(*sort_columns)
            if sort_columns
            else change.rows
        )
        if existing is None or isinstance(change, Replace):
            df.write.parquet(folder)
            return replace(
                TableFiles.of(change.rows.schema, [folder]), distinct=is_distinct
            )
        df.to(StructType.fromJson(existing.schema)).write.parquet(folder)
        existing = replace(existing, distinct=existing.distinct and is_distinct)
        if isinstance(change, Upsert) and existing.folders:
            if len(existing.patches) >= MAX_PATCHES or list(existing.key) != list(
                change.key
            ):
                existing = self._compacted(name, existing)
            return replace(
                existing, patches=[*existing.patches, folder], key=change.key
            )
        if len(existing.folders) >= MAX_FOLDERS:
            existing = self._with_small_folders_merged(name, existing, sort_columns)
        return replace(existing, folders=[*existing.folders, folder])

    def write_split(
        self, name: str, rows: DataFrame, condition: Column
    ) -> tuple[TableFiles, TableFiles]:
        """Write the rows matching `condition` and the remaining rows as two tables in one pass."""
        folder = Folder(self.spark, self.new_subfolder(name))
        partition_value = F.when(condition, "kept").otherwise("rest")
        rows.withColumn("side", partition_value).write.partitionBy("side").parquet(
            folder.uri
        )
        matched, unmatched = (
            TableFiles.of(
                rows.schema, [folder / partition] if folder.has(partition) else []
            )
            for partition in ("side=kept", "side=rest")
        )
        return matched, unmatched

    def publish(
        self, tables: Mapping[str, TableFiles], notes: Mapping[str, Any] | None = None
    ) -> None:
        """Make staged tables and notes visible to readers as the next version."""
        version = self.version + 1
        tables, notes = {**self.tables, **tables}, {**self.notes, **(notes or {})}
        manifest = {
            "version": version,
            "tables": {name: asdict(files) for name, files in tables.items()},
            "notes": notes,
        }
        try:
            self._manifests.create_text(f"{version:012d}.json", json.dumps(manifest))
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.folder.uri} changed during this job"
            ) from error
        self.version, self.tables, self.notes = version, tables, notes

    def _files(self, name: str) -> TableFiles:
        if name not in self.tables:
            raise FileNotFoundError(f"table {name} is missing from {self.folder.uri}")
        return self.tables[name]

    def _compacted(self, name: str, files: TableFiles) -> TableFiles:
        return self._rewritten(name, files, files.key) if files.patches else files

    def _with_small_folders_merged(
        self, name: str, files: TableFiles, order: Sequence[str]
    ) -> TableFiles:
        """Compact the smaller half of the folders, so large historical data is rarely rewritten."""
        by_size = sorted(
            files.folders, key=lambda folder: Folder(self.spark, folder).size()
        )
        small_folders = by_size[: MAX_FOLDERS // 2]
        large_folders = by_size[MAX_FOLDERS // 2 :]
        compacted = self._rewritten(
            name, TableFiles(files.schema, small_folders), order
        )
        return replace(files, folders=[*large_folders, *compacted.folders])

    def _rewritten(
        self, name: str, files: TableFiles, order: Sequence[str]
    ) -> TableFiles:
        df = files.read(self.spark)
        df = df.repartitionByRange(*order) if order else df
        return self.write(name, Replace(df, order=order))


def key_bounds(key: str, among: Column | None = None) -> Column:
    """Build a (min, max, has-null) aggregate of a key, optionally over rows matching `among`."""
    among = F.lit(True) if among is None else among
    value = F.when(among, F.col(key))
    return F.struct(F.min(value), F.max(value), F.count_if(among & F.isnull(key)) > 0)


def _key_range_filter(
    batch_df: DataFrame, keys: Sequence[str], bounds: Sequence[Row]
) -> Column:
    """Build a range predicate that covers every key in the batch."""
    bounds = bounds or batch_df.agg(*map(key_bounds, keys)).first()
    predicate = F.lit(True)
    for key, (min_value, max_value, has_null) in zip(keys, bounds):
        predicate &= F.col(key).between(min_value, max_value) | (
            F.col(key).isNull() & has_null
        )
    return predicate
