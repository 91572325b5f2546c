"""Atomic, idempotent result tables on plain Parquet, safe against job failures and retries.

A table is a directory with one subdirectory per *load*. A load is committed once Spark has written its
``_SUCCESS`` marker, so partial writes are never read, and a load whose name already exists is
skipped. Nothing is overwritten, renamed or deleted, which also suits object stores. Each table
expects a single writing application at a time; writes from its threads are serialized by a lock.

Compaction writes a table's current rows as an additional snapshot load. Reads start from the latest snapshot.
"""

from __future__ import annotations

import hashlib
import logging
import threading
import uuid
from collections.abc import Sequence
from typing import NamedTuple
from weakref import WeakValueDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from foldbook.operators.relational import join_null_safe, latest_per_key, prefilter
from foldbook.sources.files import completed_folders, escape_glob, qualified_path
from foldbook.sources.tables import create_local_df, parse_schema

_log = logging.getLogger(__name__)

_LOAD_NUMBER = "load_number"
_PART, _WHOLE = "part", "whole"

_write_locks: WeakValueDictionary[str, threading.RLock] = WeakValueDictionary()
_write_locks_guard = threading.Lock()


class _LoadFolder(NamedTuple):
    number: str
    extent: str
    load_digest: str
    attempt: str


def _hash_load_name(load: str) -> str:
    return hashlib.sha256(load.encode()).hexdigest()[:24]


def _next_load_number(folders: Sequence[_LoadFolder]) -> int:
    return int(folders[-1].number) + 1 if folders else 0


def _last_snapshot_index(folders: Sequence[_LoadFolder]) -> int:
    """Return the index of the latest snapshot, where reads start, or 0 if there is none."""
    return max(
        (index for index, folder in enumerate(folders) if folder.extent == _WHOLE),
        default=0,
    )


class StoredTable:
    """Base class for fixed-schema tables written as atomic, named loads."""

    def __init__(self, spark: SparkSession, path: str, schema: str | StructType):
        self.spark = spark
        self.path = path
        self.schema = parse_schema(schema)
        # Share one lock per path: a load in flight during compaction would sort before the snapshot but not be in it.
        with _write_locks_guard:
            self._writing = _write_locks.setdefault(
                qualified_path(spark, path), threading.RLock()
            )

    def has(self, load: str) -> bool:
        """Return whether a load with this name has been committed."""
        return any(
            folder.load_digest == _hash_load_name(load) for folder in self._folders()
        )

    def load_count(self) -> int:
        """Return the number of loads written to the table."""
        return _next_load_number(self._folders())

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        raise NotImplementedError

    def read_load(self, load: str) -> DataFrame:
        """Return the rows written by the given load."""
        folders = [
            folder
            for folder in self._folders()
            if folder.load_digest == _hash_load_name(load)
        ]
        if not folders:
            raise KeyError(f"{self.path} holds no load {load!r}")
        return self._scan(folders).drop(_LOAD_NUMBER)

    def compact(self) -> None:
        """Rewrite the table as a single snapshot, so readers have fewer files to list and merge."""
        with self._writing:
            if len(self._live_folders()) > 1:
                self._write(self._compacted(), None, _WHOLE)

    def expired_paths(self) -> list[str]:
        """Return the directories a retention job may delete: those older than the second-to-last snapshot.

        Deleting them also removes the record of their load names, so those loads must not be replayed.
        """
        folders = self._folders()
        return [
            self._path(folder)
            for folder in folders[
                : _last_snapshot_index(folders[: _last_snapshot_index(folders)])
            ]
        ]

    def _compacted(self) -> DataFrame:
        return self.read()

    def _path(self, folder: _LoadFolder) -> str:
        return f"{self.path}/{'-'.join(folder)}"

    def _folders(self) -> list[_LoadFolder]:
        """List committed load directories, oldest first, keeping only the first successful attempt of each load."""
        folders_by_digest: dict[str, _LoadFolder] = {}
        for name in completed_folders(self.spark, self.path):
            folder = _LoadFolder(*name.split("-"))
            folders_by_digest.setdefault(folder.load_digest, folder)
        return list(folders_by_digest.values())

    def _live_folders(self) -> list[_LoadFolder]:
        folders = self._folders()
        return folders[_last_snapshot_index(folders) :]

    def _scan(self, folders: Sequence[_LoadFolder]) -> DataFrame:
        schema = StructType([*self.schema, StructField(_LOAD_NUMBER, IntegerType())])
        if not folders:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *[escape_glob(self._path(folder)) for folder in folders]
        )

    def _conformed(self, df: DataFrame) -> list[str]:
        """Build SQL expressions that cast ``df`` to the table schema, filling missing columns with null."""
        source_types, select_exprs = dict(df.dtypes), []
        for field in self.schema:
            name = f"`{field.name}`"
            dtype = field.dataType.simpleString()
            value = name if field.name in source_types else "NULL"
            select_exprs.append(
                name
                if source_types.get(field.name) == dtype
                else f"CAST({value} AS {dtype}) AS {name}"
            )
        return select_exprs

    def _write(self, df: DataFrame, load: str | None, load_type: str = _PART) -> bool:
        folders = self._folders()
        digest = _hash_load_name(load or uuid.uuid4().hex)
        if any(folder.load_digest == digest for folder in folders):
            _log.info("%s holds the load %r already", self.path, load)
            return False
        load_number = _next_load_number(folders)
        folder = _LoadFolder(
            f"{load_number:09d}", load_type, digest, uuid.uuid4().hex[:12]
        )
        writer = df.selectExpr(
            *self._conformed(df), f"{load_number} AS {_LOAD_NUMBER}"
        ).write
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(self._path(folder))
        return True


class LogTable(StoredTable):
    """An append-only table."""

    @classmethod
    def existing(cls, spark: SparkSession, path: str) -> LogTable:
        """Open the table at ``path``, inferring the schema from its first load."""
        folders = completed_folders(spark, path)
        if not folders:
            raise KeyError(f"no table is stored at {path}")
        first_load_df = spark.read.parquet(escape_glob(f"{path}/{folders[0]}"))
        return cls(spark, path, first_load_df.drop(_LOAD_NUMBER).schema)

    def read(self) -> DataFrame:
        """Return all stored rows."""
        return self._scan(self._live_folders()).drop(_LOAD_NUMBER)

    def append(
        self, df: DataFrame, load: str | None = None, *, new_by: Sequence[str] = ()
    ) -> bool:
        """Append rows, filling missing columns with null. Return False if ``load`` is already committed.

        With ``new_by``, rows are deduplicated against the stored rows on those columns, so
        loads may overlap.
        """
        with self._writing:
            if new_by and self.load_count():
                df = join_null_safe(
                    df, self.read().select(*new_by), new_by, "left_anti"
                )
            return self._write(df, load)


class _MergedTable(StoredTable):
    """A merge-on-read table with one row per key, where write cost is proportional to the rows changed.

    Once there are more than ``max_parts`` active loads, the table is compacted and sorted by key,
    so selective key lookups can skip unrelated Parquet pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        max_parts: int = 16,
    ):
        super().__init__(spark, path, schema)
        self.keys, self.max_parts = list(keys), max_parts

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined to ``matching``, a DataFrame of some or all key columns."""
        folders = self._live_folders()
        df = self._scan(folders)
        if matching is not None:
            df = prefilter(df, matching.select(matching.columns[0]))
            df = join_null_safe(df, matching, matching.columns, "left_semi")
        return (self._merge(df) if len(folders) > 1 else df).select(*self.schema.names)

    def read_unmerged(self) -> DataFrame:
        """Return the unmerged rows, avoiding the shuffle in ``read``. A key may appear once per load."""
        return self._scan(self._live_folders()).drop(_LOAD_NUMBER)

    def _merge(self, df: DataFrame) -> DataFrame:
        raise NotImplementedError

    def _compacted(self) -> DataFrame:
        return self.read().sort(*self.keys)

    def _apply(self, df: DataFrame, load: str | None) -> bool:
        with self._writing:
            applied = self._write(df, load)
            if applied and len(self._live_folders()) > self.max_parts:
                self.compact()
            return applied


class KeyedTable(_MergedTable):
    """An upsert table that keeps the row with the highest ``version`` per key, breaking ties by latest load."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        version: str | Sequence[str] = (),
        max_parts: int = 16,
    ):
        super().__init__(spark, path, schema, keys, max_parts)
        self._order = [
            *([version] if isinstance(version, str) else version),
            _LOAD_NUMBER,
        ]

    def upsert(self, df: DataFrame, load: str | None = None) -> bool:
        """Upsert ``df``, which must have unique keys. Return False if ``load`` is already committed."""
        return self._apply(df, load)

    def _merge(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.keys, self._order)


class TotalsTable(_MergedTable):
    """A table that sums every non-key column per key across all loads."""

    def add(self, df: DataFrame, load: str) -> bool:
        """Add ``df``, which must have unique keys, to the totals. Return False if ``load`` is already committed."""
        return self._apply(df, load)

    def _merge(self, df: DataFrame) -> DataFrame:
        measure_cols = [name for name in self.schema.names if name not in self.keys]
        return df.groupBy(*self.keys).agg(
            *[F.sum(name).alias(name) for name in measure_cols]
        )
