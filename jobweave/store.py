"""A versioned store of Parquet tables with atomic multi-table commits.

Spark writes every result to a new folder. A small manifest, published last, maps each table to
its folders. Readers therefore never see a partially written table, a job can read the table it
is replacing, and a job that fails midway leaves the store unchanged. Files are never overwritten
or deleted. A store supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, rank
from pyspark.sql.types import StructType

from jobweave.folders import Folder
from jobweave.operators.frames import empty_frame, union_all
from jobweave.operators.joins import lookup_sparse, null_safe_anti_join
from jobweave.schemas import DELETED_COLUMN, STORED_TABLES, TABLE_SCHEMAS
from jobweave.scratch import create_scratch_folder, scratch_scope

# Tables are compressed with Zstandard unless the session configures another codec.
CODEC_SETTING = "spark.sql.parquet.compression.codec"

_MAX_FOLDERS = 64
_MAX_PATCHES = 8
_MAX_PATCH_RATIO = 0.25


@dataclass
class _Table:
    """Table metadata: base data in `folders`, plus `patches` that are merged in order on `key`.

    `n_rows` is set only if the rows were counted on write and the table has not changed since.
    """

    schema: dict
    folders: list[str]
    key: list[str] = field(default_factory=list)
    patches: list[str] = field(default_factory=list)
    n_rows: int | None = None

    def row_type(self) -> StructType:
        return StructType.fromJson(self.schema).toNullable()

    def patch_type(self) -> StructType:
        return self.row_type().add(DELETED_COLUMN, "boolean")


class Store:
    """A versioned collection of tables under `root`.

    A new store is initialized from `seed`, which is either another store or a plain data folder
    with the integrated tables and the change log. Seed tables are read in place and are never
    copied or modified. Without a seed, the store is initialized from the plain tables in `root`.
    """

    def __init__(self, spark: SparkSession, root: str, seed: str | None = None):
        self.spark = spark
        self.root = Folder(spark, root)
        self.seed = self.root if seed is None else Folder(spark, seed)

    @classmethod
    def temporary(
        cls, spark: SparkSession, seed: str | None = None, *table_names: str
    ) -> "Store":
        """Create a scratch store to preview a job's result, limited to `table_names` if given."""
        store = cls(spark, create_scratch_folder(spark), seed)
        if table_names:
            with store.update() as update:
                update.forget(*set(update.names()).difference(table_names))
        return store

    def has_commits(self) -> bool:
        return self.root.exists("manifests")

    def snapshot(self) -> "Snapshot":
        """Return a snapshot of all tables as of the latest commit."""
        return Snapshot(self)

    def read(self, name: str) -> DataFrame:
        """Read a table as of the latest commit. Use a snapshot for consistent multi-table reads."""
        return self.snapshot().read(name)

    @contextmanager
    def update(self) -> Iterator["Update"]:
        """Open a transaction that commits atomically if the block exits without an exception."""
        update = Update(self)
        yield update
        update.commit()


class Snapshot:
    """A single version of a store. `marks` tracks the progress of streams and jobs."""

    def __init__(self, store: Store):
        self.spark = store.spark
        self._root = store.root
        manifest = _read_latest_manifest(store.root) or _build_initial_manifest(
            store.seed
        )
        self.version: int = manifest["version"]
        self.marks: dict[str, Any] = manifest["marks"]
        self._tables = {
            name: _Table(**table) for name, table in manifest["tables"].items()
        }

    def names(self) -> list[str]:
        return sorted(self._tables)

    def has(self, name: str) -> bool:
        return name in self._tables

    def read(self, name: str) -> DataFrame:
        table = self._table(name)
        df = self._scan(table, table.folders)
        return (
            _apply_patch(df, self._net_patch(table), table.key) if table.patches else df
        )

    def known_counts(self) -> dict[str, int]:
        """Return the row count of each table whose count is available without a scan."""
        counts = {name: table.n_rows for name, table in self._tables.items()}
        return {name: count for name, count in counts.items() if count is not None}

    def patch_share(self, name: str) -> float:
        """Return the size of a table's merge-on-read patches relative to its base data."""
        table = self._table(name)
        if not table.patches:
            return 0.0
        return self._size(*table.patches) / max(self._size(*table.folders), 1)

    def unused_folders(self) -> list[str]:
        """List unreferenced folders from older versions or aborted jobs, for a retention policy."""
        referenced_paths = {
            path
            for table in self._tables.values()
            for path in table.folders + table.patches
        }
        existing_paths = (
            self._root.path(f"data/{name}") for name in self._root.names("data/*")
        )
        return [path for path in existing_paths if path not in referenced_paths]

    def _table(self, name: str) -> _Table:
        if not self.has(name):
            raise LookupError(f"the store {self._root.location} has no table {name!r}")
        return self._tables[name]

    def _scan(self, table: _Table, folders: list[str]) -> DataFrame:
        if not folders:
            return empty_frame(self.spark, table.row_type())
        return self.spark.read.schema(table.row_type()).parquet(*folders)

    def _net_patch(self, table: _Table) -> DataFrame:
        reader = self.spark.read.schema(table.patch_type())
        patches = [reader.parquet(path) for path in table.patches]
        if len(patches) == 1:
            return patches[0]
        all_patches = union_all(
            df.withColumn("_layer", lit(n)) for n, df in enumerate(patches)
        )
        recency_rank = rank().over(
            Window.partitionBy(*table.key).orderBy(desc("_layer"))
        )
        return (
            all_patches.withColumn("_layer", recency_rank)
            .filter("_layer = 1")
            .drop("_layer")
        )


class Update(Snapshot):
    """A transaction that builds the next version of a store, with read-your-writes semantics.

    Different tables may be written from different threads.
    """

    def __init__(self, store: Store):
        super().__init__(store)
        self._unchanged = self._manifest()

    def declare(self, name: str, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        self._tables.setdefault(name, _Table(schema.jsonValue(), []))

    def replace(self, name: str, df: DataFrame, *, counted: bool = False) -> None:
        """Replace the table with `df`. If `counted`, record its row count for `known_counts`."""
        observation = Observation()
        output_df = (
            df.observe(observation, F.count("*").alias("n_rows")) if counted else df
        )
        folder = self._write(name, output_df)
        n_rows = observation.get["n_rows"] if counted else None
        self._tables[name] = _Table(df.schema.jsonValue(), [folder], n_rows=n_rows)

    def append(self, name: str, df: DataFrame) -> None:
        """Append `df`, compacting the smallest folders once their count exceeds `_MAX_FOLDERS`."""
        if not self.has(name):
            return self.replace(name, df)
        if self._tables[name].patches:
            self.compact(name)
        table = self._tables[name]
        table.folders.append(self._write(name, df.to(table.row_type())))
        table.n_rows = None
        if len(table.folders) > _MAX_FOLDERS:
            by_size = sorted(table.folders, key=self._size)
            small = by_size[: _MAX_FOLDERS // 2]
            large = by_size[_MAX_FOLDERS // 2 :]
            table.folders = [*large, self._write(name, self._scan(table, small))]

    def merge(
        self, name: str, df: DataFrame, key: Sequence[str], *, rewrite: bool = False
    ) -> None:
        """Upsert `df`, replacing all rows with a matching `key`. `DELETED_COLUMN` marks deletes.

        Only the given rows are written, as a merge-on-read patch, until the patches grow large
        enough relative to the table to trigger compaction. With `rewrite`, the merged table is
        written immediately (copy-on-write), which is cheaper if it will be read several times.
        """
        if DELETED_COLUMN not in df.columns:
            df = df.withColumn(DELETED_COLUMN, lit(False))
        if not self.has(name) or not self._tables[name].folders:
            return self.replace(
                name, df.filter(~col(DELETED_COLUMN)).drop(DELETED_COLUMN)
            )
        table = self._tables[name]
        df = df.to(table.patch_type())
        if rewrite:
            return self._rewrite(name, self.read(name), df, key)
        if table.patches and table.key != list(key):
            raise ValueError(f"{name!r} is merged by {table.key}, not by {list(key)}")
        table.key = list(key)
        table.patches.append(self._write(name, df))
        table.n_rows = None
        if len(table.patches) > _MAX_PATCHES:
            table.patches = [self._write(name, self._net_patch(table))]
            if self._size(*table.patches) > _MAX_PATCH_RATIO * self._size(
                *table.folders
            ):
                self.compact(name)

    def compact(self, name: str) -> None:
        """Compact a table fragmented by appends or merges into a single folder."""
        table = self._table(name)
        df = self._scan(table, table.folders)
        if table.patches:
            return self._rewrite(name, df, self._net_patch(table), table.key)
        self.replace(name, df)

    def copy(self, name: str, new_name: str) -> None:
        """Create a shallow clone of a table under `new_name`. No data is written."""
        self._tables[new_name] = deepcopy(self._table(name))

    def forget(self, *names: str) -> None:
        """Drop tables from the next version without deleting their files."""
        for name in names:
            self._tables.pop(name, None)

    def commit(self) -> None:
        """Publish the changes, if any. Raises FileExistsError if another job committed first."""
        manifest = self._manifest()
        if manifest != self._unchanged:
            staging_path = f"manifests/{uuid.uuid4().hex}.draft"
            self._root.publish_text(
                f"manifests/{self.version + 1:012d}.json", manifest, staging_path
            )

    def _manifest(self) -> str:
        tables = {name: asdict(table) for name, table in self._tables.items()}
        content = {"version": self.version + 1, "marks": self.marks, "tables": tables}
        return json.dumps(content, sort_keys=True)

    def _rewrite(
        self, name: str, df: DataFrame, patch: DataFrame, key: Sequence[str]
    ) -> None:
        with scratch_scope():
            self.replace(
                name,
                null_safe_anti_join(df, patch, key).unionByName(
                    _get_upserted_rows(patch)
                ),
            )

    def _write(self, name: str, df: DataFrame) -> str:
        path = self._root.path(f"data/{name}-{uuid.uuid4().hex}")
        df.write.parquet(path, compression=self.spark.conf.get(CODEC_SETTING, "zstd"))
        return path

    def _size(self, *paths: str) -> int:
        return sum(Folder(self.spark, path).size() for path in paths)


def _read_latest_manifest(root: Folder) -> dict | None:
    latest = root.last_name("manifests/*.json")
    return json.loads(root.read_text(f"manifests/{latest}")) if latest else None


def _build_initial_manifest(seed: Folder) -> dict:
    if seed_manifest := _read_latest_manifest(seed):
        tables = seed_manifest["tables"]
    else:
        tables = {
            name: asdict(
                _Table(TABLE_SCHEMAS[name].jsonValue(), [seed.path(f"{name}.parquet")])
            )
            for name in STORED_TABLES
            if seed.exists(f"{name}.parquet")
        }
    return {"version": 0, "marks": {}, "tables": tables}


def _apply_patch(df: DataFrame, patch: DataFrame, key: Sequence[str]) -> DataFrame:
    unchanged_df = lookup_sparse(df, patch.select(*key), key, "anti", nulls_match=True)
    return unchanged_df.unionByName(_get_upserted_rows(patch))


def _get_upserted_rows(patch: DataFrame) -> DataFrame:
    return patch.filter(~col(DELETED_COLUMN)).drop(DELETED_COLUMN)
