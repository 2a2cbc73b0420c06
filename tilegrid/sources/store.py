"""A versioned output folder with atomic multi-table commits.

Every write goes to a new subfolder. A commit is one small file that lists the subfolders of each
table, and readers use the latest one. An interrupted run therefore leaves the previous output
readable, a rerun never mixes its files with older ones, and nothing is overwritten::

    <root>/_commits/00000002.json
    <root>/manifest/00000002-5f1c09ab/part-....parquet

Concurrent writers to the same folder are not supported.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from concurrent.futures import Future
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.types import StructType

from tilegrid.operators.joins import salted_lookup
from tilegrid.session import run_in_background
from tilegrid.sources.files import Folder
from tilegrid.sources.scratch import create_scratch_folder

MAX_UNMERGED_WRITES = 16

# Keyed tables are sorted by hash bucket and written in small Parquet pages to allow page skipping.
N_BUCKETS = 4096
ROWS_PER_PAGE = 512
_BUCKET = "_bucket"

log = logging.getLogger(__name__)


class Store:
    """A snapshot of an output folder's tables at its latest commit, plus this instance's writes.

    If ``root`` is omitted, the store uses scratch space and lasts until the application ends. If
    ``version`` is given, the store is a read-only snapshot as of that commit.

    Attributes:
        version: The latest commit number, or 0 if there are no commits.
        notes: Small metadata values committed with the tables.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, version: int | None = None
    ) -> None:
        self.spark = spark
        self.root = Folder(spark, root).uri if root else create_scratch_folder(spark)
        self._commits = Folder(spark, f"{self.root}/_commits")
        self.version = self._latest_version() if version is None else version
        self._tables: dict[str, dict] = {}
        self.notes: dict = {}
        self._running: list[Future] = []
        if self.version:
            commit = json.loads(self._commits.read_text(_commit_name(self.version)))
            self._tables = commit["tables"]
            self.notes = commit["notes"]

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def folders(self, name: str) -> list[str]:
        """Return a table's subfolders, relative to the root."""
        return list(self._tables[name]["folders"]) if name in self else []

    def read(self, name: str, where: str = "true") -> DataFrame:
        if name not in self:
            raise KeyError(f"{self.root} has no table {name!r}")
        return self._scan(name, self.folders(name), where)

    def replace(self, name: str, frame: DataFrame) -> DataFrame:
        """Overwrite the table with ``frame`` as of the next commit, and return the written rows."""
        return self._write(name, frame, n_kept=0)

    def append(self, name: str, frame: DataFrame) -> DataFrame:
        """Append ``frame`` to the table as of the next commit, and return the written rows."""
        return self._write(name, frame, n_kept=len(self.folders(name)))

    def compact(self, name: str, merge: Callable[[DataFrame], DataFrame]) -> None:
        """Compact a table's latest subfolders into one when too many share a generation.

        This keeps write amplification logarithmic and the number of subfolders small.
        """
        n_to_merge = MAX_UNMERGED_WRITES + 1
        while (generations := self._generations(name)).count(
            generations[-1]
        ) >= n_to_merge:
            merged = merge(self._scan(name, self.folders(name)[-n_to_merge:]))
            self._write(
                name,
                merged,
                len(generations) - n_to_merge,
                generation=generations[-1] + 1,
            )

    def meanwhile(self, write: Callable[..., object], *args: object) -> None:
        """Start a background write. Its output must not be read before the next commit."""
        self._running.append(run_in_background(self.spark, write, *args))

    def wait(self) -> None:
        """Wait for the background writes started by :meth:`meanwhile`. Raises if any failed."""
        for future in self._running:
            future.result()
        self._running.clear()

    def new_folder(self, name: str) -> str:
        """Return a unique subfolder path, relative to the root, for the next commit's files."""
        return f"{name}/{self.version + 1:08d}-{uuid4().hex[:8]}"

    def unlisted_folders(self) -> list[str]:
        """Return subfolders that no table references and that are too old for a future commit."""
        referenced = {folder for name in self._tables for folder in self.folders(name)}
        all_folders = Folder(self.spark, self.root).glob(f"*/{'[0-9]' * 8}-*")
        candidates = [
            path for path in all_folders if int(path.split("/")[1][:8]) <= self.version
        ]
        return [path for path in candidates if path not in referenced]

    def commit(self) -> None:
        """Atomically commit the pending writes and ``notes``. Raises if any write failed."""
        self.wait()
        commit = json.dumps({"tables": self._tables, "notes": self.notes})
        self._commits.create_text(_commit_name(self.version + 1), commit)
        self.version += 1
        log.info(
            "committed version %d of %s: %s",
            self.version,
            self.root,
            sorted(self._tables),
        )

    def _generations(self, name: str) -> list[int]:
        """Return how many times the rows in each of a table's subfolders have been compacted."""
        return self._tables.get(name, {}).get(
            "generations", [0] * len(self.folders(name))
        )

    def _write(
        self, name: str, frame: DataFrame, n_kept: int, generation: int = 0
    ) -> DataFrame:
        folder = self.new_folder(name)
        options = (
            {"parquet.page.row.count.limit": ROWS_PER_PAGE}
            if _BUCKET in frame.columns
            else {}
        )
        frame.write.options(**options).parquet(f"{self.root}/{folder}")
        self._tables[name] = {
            "schema": frame.schema.jsonValue(),
            "folders": [*self.folders(name)[:n_kept], folder],
            "generations": [*self._generations(name)[:n_kept], generation],
        }
        return self._scan(name, [folder])

    def _scan(self, name: str, folders: list[str], where: str = "true") -> DataFrame:
        schema = StructType.fromJson(self._tables[name]["schema"])
        paths = [f"{self.root}/{folder}" for folder in folders]
        return (
            self.spark.read.schema(schema).parquet(*paths).filter(where).drop(_BUCKET)
        )

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Relies on consecutive commit numbers."""
        latest, step = 0, 1
        while step:
            if self._commits.exists(_commit_name(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table that stores updates as small appends.

    Write cost scales with the size of the update rather than the table. Accumulated appends are
    periodically compacted.

    Attributes:
        name: The table's name in a store.
        merge: Merges stored rows into the table's current state. It must preserve the columns and
            give the same result on partially merged input. By default, all rows are retained.
        key: Lookup columns that :meth:`rows_for` uses to avoid a full table scan.
    """

    name: str
    merge: Callable[[DataFrame], DataFrame] = lambda rows: rows
    key: tuple[str, ...] = ()

    def read(self, store: Store) -> DataFrame:
        return self.merge(store.read(self.name))

    def rows_for(self, store: Store, keys: DataFrame) -> DataFrame:
        """Return the stored, unmerged rows whose key appears in ``keys``."""
        keys = keys.select(*self.key).distinct()
        buckets = [
            str(bucket)
            for (bucket,) in keys.select(self._bucket()).distinct().collect()
        ]
        candidates = store.read(
            self.name, where=f"{_BUCKET} IN ({', '.join(['-1', *buckets])})"
        )
        return salted_lookup(candidates, keys, self.key, "semi")

    def update(self, store: Store, rows: DataFrame) -> DataFrame:
        """Merge ``rows`` into the table as of the next commit, and return the written rows."""
        written = store.append(self.name, self._laid_out(rows) if self.key else rows)
        store.compact(self.name, lambda unmerged: self._laid_out(self.merge(unmerged)))
        return written

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        if not self.key:
            return rows.hint("rebalance")
        bucketed = rows.withColumn(_BUCKET, self._bucket())
        return bucketed.hint("rebalance", _BUCKET).sortWithinPartitions(_BUCKET)

    def _bucket(self) -> Column:
        return pmod(xxhash64(*self.key), N_BUCKETS).cast("int")


def _commit_name(version: int) -> str:
    return f"{version:08d}.json"
