"""Parquet tables with atomic commits.

Spark's built-in overwrite deletes the old files first, and its append can fail partway. Here, each change
is written to a new folder under ``data/``, and a small commit file under ``commits/`` then records the
table's folders together with the writer's progress. A job that fails before creating that file leaves
the table unchanged, so data and progress are always consistent. Data files are never modified or
deleted. A table supports only one writer at a time.
"""

import json
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any, TypeVar
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from payloom.errors import StorageError, VerificationError
from payloom.operators.frames import create_small_df
from payloom.session import run_concurrently
from payloom.settings import writing_unsorted
from payloom.storage import files
from payloom.storage.merging import Merging, MergeRule
from payloom.storage.scratch import create_scratch_folder

Progress = Mapping[str, Any]
# Progress metadata, or a function that derives it from the newly written rows.
WriteProgress = Progress | Callable[[DataFrame], Progress] | None
Transform = Callable[[DataFrame], DataFrame]
Verdict = TypeVar("Verdict")

# When a table has more writes than this, the smaller ones are compacted into one.
MOST_WRITES = 32


@dataclass(frozen=True)
class _Commit:
    """A table snapshot. ``parts`` maps each folder under ``data/`` (a write or a partition of one) to its byte size."""

    version: int = 0
    schema: dict | None = None
    partition_by: str | None = None
    merging: Merging = Merging()
    parts: Mapping[str, int] = field(default_factory=dict)
    progress: Progress = field(default_factory=dict)

    def writes(self) -> Counter:
        bytes_by_write = Counter()
        for part, size in self.parts.items():
            bytes_by_write[_get_write_id(part)] += size
        return bytes_by_write


class Table:
    """A versioned Parquet table on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._data = f"{self.path}/data"
        self._seen = _Commit()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Table":
        """Return a new table in scratch storage, for a one-off job run."""
        return cls(spark, create_scratch_folder(spark))

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.version() > 0

    def version(self) -> int:
        """Return the current version, which equals the number of commits."""
        return self._last_commit().version

    def progress(self) -> Progress:
        """Return the progress metadata of the latest commit, or an empty mapping if there is none."""
        return self._last_commit().progress

    def merging(self) -> Merging:
        """Return the table's merge configuration."""
        return self._existing_commit().merging

    def read(self, *, with_hidden: bool = False) -> DataFrame:
        """Read the current snapshot. Later commits don't affect the returned DataFrame."""
        commit = self._existing_commit()
        df = self._rows(commit, commit.parts)
        if len(commit.writes()) > 1:
            df = commit.merging.reduce(df)
        return df if with_hidden else commit.merging.show(df)

    def read_few(self, condition: str) -> DataFrame:
        """Compute ``read(with_hidden=True).where(condition)``, optimized for highly selective conditions."""
        commit = self._existing_commit()
        return commit.merging.survivors(self._rows(commit, commit.parts), condition)

    def written_since(self, version: int) -> DataFrame:
        """Read the folders added after ``version`` without merging. Includes rows rewritten by compaction."""
        commit = self._existing_commit()
        base_commit = self._read_commit(version)
        return self._rows(
            commit, [part for part in commit.parts if part not in base_commit.parts]
        )

    def replace(
        self,
        rows: DataFrame,
        *,
        partition_by: str | None = None,
        merging: Merging = Merging(),
        progress: WriteProgress = None,
        verify: Callable[[DataFrame], Verdict] | None = None,
    ) -> Verdict | None:
        """Create or overwrite the table. ``rows`` must already be reduced according to ``merging``.

        ``verify`` runs on the written rows before the commit and may raise to leave the table unchanged.
        Its result is returned to the caller.
        """
        commit = _Commit(self.version(), rows.schema.jsonValue(), partition_by, merging)
        new_parts = self._write(commit, rows)
        verify_result = verify(self._rows(commit, new_parts)) if verify else None
        self._commit(commit, new_parts, progress)
        return verify_result

    def append(self, rows: DataFrame, *, progress: WriteProgress = None) -> None:
        """Append rows, creating the table if needed. If it has merge rules, ``rows`` must already be reduced."""
        commit = self._last_commit()
        if commit.version:
            self._commit(commit, self._write(commit, rows), progress)
            self._compact_small_writes()
        else:
            self.replace(rows, progress=progress)

    def merge(
        self,
        changes_df: DataFrame,
        merging: Merging,
        *,
        progress: Progress | None = None,
    ) -> None:
        """Reduce and append ``changes_df``. Merging with existing rows is deferred to reads and compaction."""
        if self.exists():
            self.append(merging.reduce(changes_df), progress=progress)
        else:
            self.replace(merging.reduce(changes_df), merging=merging, progress=progress)

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], *, progress: Progress | None = None
    ) -> None:
        """Insert or replace rows by key. Requires one row per key and a table that is written only by upserts."""
        versioned_df = rows.withColumn("_version", F.lit(self.version()))
        self.merge(
            versioned_df,
            Merging([MergeRule(keys, ["_version"])], hidden=["_version"]),
            progress=progress,
        )

    def rewrite(
        self,
        filter_affected: Transform,
        transform: Transform,
        new_df: DataFrame | None = None,
        *,
        progress: Progress | None = None,
    ) -> None:
        """Apply ``transform`` to each folder with rows matching ``filter_affected``, and append ``new_df`` atomically.

        Both functions must process each row independently. Their input includes hidden columns and superseded rows.
        """
        commit, stale_parts = self._existing_commit(), []
        if commit.parts:
            part_col = F.regexp_extract("_metadata.file_path", r".*/(write_id=.*)/", 1)
            tagged_df = self._rows(commit, commit.parts).withColumn("_part", part_col)
            stale_parts = [
                unquote(part)
                for (part,) in filter_affected(tagged_df)
                .select("_part")
                .distinct()
                .collect()
            ]
        if not stale_parts and new_df is None:
            self._commit(commit, {}, progress)
            return
        df = transform(self._rows(commit, stale_parts))
        self._swap(
            commit,
            stale_parts,
            df if new_df is None else df.unionByName(new_df),
            progress,
        )

    def note_progress(self, progress: Progress) -> None:
        """Commit progress metadata without changing any data."""
        self._commit(self._existing_commit(), {}, progress)

    def compact(self) -> None:
        """Compact the whole table into a single write without superseded rows, so reads need no merge."""
        commit = self._existing_commit()
        self._swap(commit, commit.parts, self._rows(commit, commit.parts))

    def unused_folders(self) -> list[str]:
        """List data folders not referenced by the latest commit: old versions and failed or in-progress writes."""
        active = self._existing_commit().writes()
        return [
            f"{self._data}/{name}"
            for name in sorted(files.list_folder(self.spark, self._data))
            if name not in active
        ]

    def _compact_small_writes(self) -> None:
        """Compact only writes that are at most half the combined size, so each row is rewritten O(log n) times."""
        commit = self._existing_commit()
        bytes_by_write = commit.writes()
        if len(bytes_by_write) <= MOST_WRITES:
            return
        for write_id, size in bytes_by_write.most_common():
            if 2 * size <= bytes_by_write.total():
                small_parts = [
                    part
                    for part in commit.parts
                    if _get_write_id(part) in bytes_by_write
                ]
                self._swap(commit, small_parts, self._rows(commit, small_parts))
                return
            del bytes_by_write[write_id]

    def _swap(
        self,
        commit: _Commit,
        stale_parts: Collection[str],
        rows: DataFrame,
        progress: Progress | None = None,
    ) -> None:
        retained_parts = {
            part: size for part, size in commit.parts.items() if part not in stale_parts
        }
        self._commit(
            replace(commit, parts=retained_parts),
            self._write(commit, commit.merging.reduce(rows)),
            progress,
        )

    def _rows(self, commit: _Commit, parts: Collection[str]) -> DataFrame:
        schema = StructType.fromJson(commit.schema)
        if not parts:
            return create_small_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self._data)
        df = reader.parquet(*(f"{self._data}/{part}" for part in parts))
        return df.selectExpr(*(f"`{name}`" for name in schema.names))

    def _write(self, commit: _Commit, rows: DataFrame) -> dict[str, int]:
        expected_dtypes = {
            column.name: column.dataType.simpleString()
            for column in StructType.fromJson(commit.schema)
        }
        if dict(rows.dtypes) != expected_dtypes:
            raise StorageError(
                f"{self.path} has the columns {expected_dtypes}, not {dict(rows.dtypes)}"
            )
        folder = f"write_id=w{uuid4().hex}"
        with writing_unsorted(rows.sparkSession):
            rows.write.parquet(
                f"{self._data}/{folder}",
                partitionBy=commit.partition_by,
                compression="zstd",
            )
        parts = [folder]
        if commit.partition_by:
            parts = [
                f"{folder}/{name}"
                for name in files.list_folder(self.spark, f"{self._data}/{folder}")
                if "=" in name
            ]
        return {
            part: files.get_folder_bytes(self.spark, f"{self._data}/{part}")
            for part in parts
        }

    def _last_commit(self) -> _Commit:
        """Find the latest commit by exponential search. Versions are contiguous, so no directory listing is needed."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._commit_path(version))

        known_version, step = self._seen.version, 1
        while not is_missing(known_version + step):
            step *= 2
        if step > 1:
            latest = (
                bisect_left(
                    range(known_version + step),
                    True,
                    known_version + step // 2 + 1,
                    key=is_missing,
                )
                - 1
            )
            self._seen = self._read_commit(latest)
        return self._seen

    def _read_commit(self, version: int) -> _Commit:
        data = json.loads(files.read_text(self.spark, self._commit_path(version)))
        return _Commit(**data | {"merging": Merging.from_dict(data["merging"])})

    def _existing_commit(self) -> _Commit:
        commit = self._last_commit()
        if not commit.version:
            raise StorageError(f"there is no table at {self.path}")
        return commit

    def _commit(
        self,
        base_commit: _Commit,
        new_parts: Mapping[str, int],
        progress: WriteProgress,
    ) -> None:
        new_progress = (
            progress(self._rows(base_commit, new_parts))
            if callable(progress)
            else progress or {}
        )
        parts = {**base_commit.parts, **new_parts}
        new_progress = {**base_commit.progress, **new_progress}
        commit = replace(
            base_commit,
            version=base_commit.version + 1,
            parts=parts,
            progress=new_progress,
        )
        files.create_text(
            self.spark, self._commit_path(commit.version), json.dumps(asdict(commit))
        )

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/commits/{version:010d}.json"


def _get_write_id(part: str) -> str:
    return part.partition("/")[0]


def publish_scratch_table(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a new scratch table and read it back."""
    table = Table.scratch(rows.sparkSession)
    table.replace(rows)
    return table.read()


def make_row_count_verifier(source: DataFrame) -> Callable[[DataFrame], None]:
    """Return a ``verify`` callback for ``Table.replace`` that checks the written row count matches ``source``."""

    def verify(written_df: DataFrame) -> None:
        actual_count, expected_count = run_concurrently(
            source.sparkSession, written_df.count, source.count
        )
        if actual_count != expected_count:
            raise VerificationError(
                f"{actual_count} rows were written, but their source has {expected_count}"
            )

    return verify


@dataclass(frozen=True)
class Warehouse:
    """A root folder for jobs that write multiple tables."""

    spark: SparkSession
    path: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in scratch storage, for a one-off job run."""
        return cls(spark, create_scratch_folder(spark))

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return Table(self.spark, f"{self.path.rstrip('/')}/{name}")
