"""Output tables for jobs.

Plain Parquet has no transactions: a failed append leaves partial output, and an overwrite
deletes the table before it writes. Each write here therefore goes to its own folder and becomes
visible only once a commit references it. Files are never deleted.
"""

from __future__ import annotations

import contextlib
import json
import re
import uuid
from collections.abc import Collection, Sequence
from functools import reduce
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, lit, rank, struct
from pyspark.sql.types import StructType

from cepmill.scratch import materialize
from cepmill.skew.joins import LookupTable
from cepmill.skew.ranking import first_per_key
from cepmill.sources.filesystem import HadoopFolder

_COMMITS_DIR = "_commits"
_STATE_FILE = "state.json"
_MANAGED_DIR_PATTERN = re.compile(r"(\d{8})-(?:staged|(?:append|replace)-[0-9a-f]{12})")
# Number of appended parts in a tier that triggers compaction into one part of the next tier.
_COMPACTION_THRESHOLD = 10


class Table(Protocol):
    """The interface that a refresh requires of its target tables."""

    def exists(self) -> bool:
        """Return whether the table has been created."""

    def version(self) -> int | None:
        """Return a version that changes on every write, or None if the table is unversioned."""

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table does not exist."""

    def append(self, rows: DataFrame, read_version: int | None = None) -> int:
        """Append rows, creating the table if needed, and return the number written."""


class ConcurrentWriteError(RuntimeError):
    """Another job has changed the table since this one read it, so nothing was committed."""


class _Part(NamedTuple):
    name: str
    kind: str
    tier: int


class _TableState(NamedTuple):
    version: int
    parts: list[_Part]
    batch_id: int


class ParquetTable:
    """A folder of Parquet parts with atomic writes and optimistic concurrency control.

    Commits are numbered, and each lists all active parts, so only the latest is read. Only one
    writer can commit a given version. A write whose rows depend on the table should call
    `version()` before reading and pass it as `read_version`. Tiered compaction of appends keeps
    the number of active parts logarithmic in the number of writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
    ):
        self._spark = spark
        self._folder = HadoopFolder(spark, path)
        self._schema = StructType.fromDDL(schema)
        self._partition_by = partition_by
        self._seen_version = 0

    @classmethod
    def clone(
        cls, spark: SparkSession, source: str, path: str, schema: str
    ) -> ParquetTable:
        """Create a writable shallow clone at `path` of the Parquet table at `source`.

        The clone references the source's files until it is first rewritten and never modifies them.
        """
        table = cls(spark, path, schema)
        if (state := table._state()).version:
            raise FileExistsError(f"there is a table at {path} already")
        table._commit(state, [_Part(source, "clone", 0)])
        return table

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version() > 0

    def version(self) -> int:
        """Return the latest commit number, probing from the last one seen instead of listing."""
        latest, step = self._seen_version, 1
        while step:
            if self._folder.exists(_commit_path(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        if not latest:
            self._refuse_foreign_files()
        self._seen_version = latest
        return latest

    def read(self, partitions: Collection[object] | None = None) -> DataFrame:
        """Return a snapshot of the table, scanning only the folders of `partitions` if given.

        Later writes don't change the returned DataFrame.
        """
        return self._read(self._state().parts, partitions)

    def read_appended(self) -> DataFrame:
        """Return the rows appended since the table was created, cloned or last rewritten."""
        return self._read(
            [part for part in self._state().parts if part.kind == "append"]
        )

    def append(
        self,
        rows: DataFrame,
        read_version: int | None = None,
        batch_id: int | None = None,
    ) -> int:
        """Append rows and return the count. A stream's `batch_id` is written at most once."""
        state = self._state(read_version)
        if batch_id is not None:
            if batch_id <= state.batch_id:
                return 0
            state = state._replace(batch_id=batch_id)
        part, count = self._write(rows, state, "append")
        state = self._commit(state, [*state.parts, part])
        # The rows are already committed. If compaction hits a conflict, the next append retries it.
        with contextlib.suppress(ConcurrentWriteError):
            self._merge_appends(state)
        return count

    def replace(self, rows: DataFrame, read_version: int | None = None) -> int:
        """Overwrite the table with `rows`, which may be derived from the table itself."""
        state = self._state(read_version)
        part, count = self._write(rows, state, "replace")
        self._commit(state, [part])
        return count

    def staging(self, read_version: int) -> HadoopFolder:
        """Return the staging folder for the next commit. It is obsolete after that commit."""
        return HadoopFolder(
            self._spark, self._folder / f"{read_version + 1:08d}-staged"
        )

    def locations(self) -> list[str]:
        """Return the Parquet folders of the current snapshot, for external readers."""
        return [self._location(part) for part in self._state().parts]

    def unused_folders(self) -> list[str]:
        """List folders of replaced parts and failed writes, which a retention job may delete."""
        state = self._state()
        unreferenced = sorted(
            set(self._folder.names()) - {part.name for part in state.parts}
        )
        matches = filter(None, map(_MANAGED_DIR_PATTERN.fullmatch, unreferenced))
        return [
            self._folder / match[0]
            for match in matches
            if int(match[1]) <= state.version
        ]

    def _merge_appends(self, state: _TableState, tier: int = 0) -> None:
        tier_parts = [
            part for part in state.parts if (part.kind, part.tier) == ("append", tier)
        ]
        if len(tier_parts) >= _COMPACTION_THRESHOLD:
            df = self._read(tier_parts).hint(
                "rebalance", *filter(None, [self._partition_by])
            )
            compacted_part, _ = self._write(df, state, "append", tier + 1)
            other_parts = [part for part in state.parts if part not in tier_parts]
            self._merge_appends(
                self._commit(state, [*other_parts, compacted_part]), tier + 1
            )

    def _write(
        self, rows: DataFrame, state: _TableState, kind: str, tier: int = 0
    ) -> tuple[_Part, int]:
        name = f"{state.version + 1:08d}-{kind}-{uuid.uuid4().hex[:12]}"
        observed_df, observation = _counted(rows, self._schema)
        observed_df.write.parquet(self._folder / name, partitionBy=self._partition_by)
        return _Part(name, kind, tier), observation.get["rows"]

    def _commit(self, base_state: _TableState, parts: list[_Part]) -> _TableState:
        state = _TableState(base_state.version + 1, parts, base_state.batch_id)
        state_json = json.dumps(state._asdict())
        if not self._folder.claim(_commit_path(state.version), _STATE_FILE, state_json):
            raise ConcurrentWriteError(self._folder.path)
        return state

    def _state(self, expected_version: int | None = None) -> _TableState:
        version = self.version()
        if expected_version not in (None, version):
            raise ConcurrentWriteError(self._folder.path)
        if not version:
            return _TableState(0, [], -1)
        commit = json.loads(self._folder.read(f"{_commit_path(version)}/{_STATE_FILE}"))
        return _TableState(
            version, [_Part(*part) for part in commit["parts"]], commit["batch_id"]
        )

    def _read(
        self, parts: list[_Part], partitions: Collection[object] | None = None
    ) -> DataFrame:
        def scan(paths: list[str], **options: str) -> list[DataFrame]:
            reader = self._spark.read.schema(self._schema).options(**options)
            return [reader.parquet(*paths)] if paths else []

        def prune_partitions(root: str) -> list[str]:
            if partitions is None:
                return [root]
            folder = HadoopFolder(self._spark, root)
            names = (f"{self._partition_by}={value}" for value in partitions)
            return [folder / name for name in names if folder.exists(name)]

        roots = [self._location(part) for part in parts]
        if self._partition_by:
            scans = [
                df
                for root in roots
                for df in scan(prune_partitions(root), basePath=root)
            ]
        else:
            scans = scan(roots)
        return (
            reduce(DataFrame.unionByName, scans)
            if scans
            else _empty_df(self._spark, self._schema)
        )

    def _location(self, part: _Part) -> str:
        return part.name if part.kind == "clone" else self._folder / part.name

    def _refuse_foreign_files(self) -> None:
        names = [name for name in self._folder.names() if not name.startswith("_")]
        commits = self._folder.names(_COMMITS_DIR)
        if not all(map(_MANAGED_DIR_PATTERN.fullmatch, names)) or not all(
            map(str.isdigit, commits)
        ):
            raise ValueError(
                f"{self._folder.path} holds other files; clone them into a table"
            )


class CatalogTable:
    """A table in one of the session's catalogs. Append atomicity depends on the table format."""

    def __init__(self, spark: SparkSession, name: str, schema: str):
        self._spark = spark
        self._name = name
        self._schema = StructType.fromDDL(schema)

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self._spark.catalog.tableExists(self._name)

    def version(self) -> None:
        """Return None, since concurrency control is left to the table format."""

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table does not exist."""
        if not self.exists():
            return _empty_df(self._spark, self._schema)
        self._spark.catalog.refreshTable(self._name)
        return self._spark.table(self._name).select(*self._schema.names)

    def append(self, rows: DataFrame, read_version: int | None = None) -> int:
        """Append rows, creating the table if needed, and return the number written."""
        if not self.exists():
            self._spark.catalog.createTable(self._name, schema=self._schema)
        observed_df, observation = _counted(rows, self._spark.table(self._name).schema)
        observed_df.write.insertInto(self._name)
        return observation.get["rows"]


class UpsertTable:
    """A streaming output table in which each batch's rows replace older rows with the same keys.

    A batch writes only the keys that it changed. The table is compacted to remove superseded rows
    every `compact_every` batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_every: int = 50,
    ):
        self.keys = list(keys)
        self._changes = ParquetTable(spark, path, f"{schema}, batch_id bigint")
        self._compact_every = compact_every

    def read(self) -> DataFrame:
        """Return the latest rows for each key."""
        return self._current(self._changes.read()).drop("batch_id")

    def with_stored(self, rows: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Union `rows` with the current rows that match on `join_keys`, for the caller to merge."""
        rows = materialize(rows)
        changes = self._changes.read()
        key = struct(*join_keys).alias("_key")
        affected_keys = LookupTable(rows.select(key).distinct(), "_key")
        matched_df = affected_keys.attach_to(changes.select("*", key), "left_semi")
        current_df = self._current(matched_df).drop("batch_id", "_key")
        return rows.unionByName(current_df, allowMissingColumns=True)

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert a batch's rows. Replaying a batch after a failure is idempotent."""
        self._changes.append(
            rows.withColumn("batch_id", lit(batch_id)), batch_id=batch_id
        )
        if (batch_id + 1) % self._compact_every == 0:
            version = self._changes.version()
            self._changes.replace(self._current(self._changes.read()), version)

    def _current(self, changes: DataFrame) -> DataFrame:
        batch_rank = rank().over(
            Window.partitionBy(*self.keys).orderBy(desc("batch_id"))
        )
        return (
            changes.withColumn("_age", batch_rank).filter(col("_age") == 1).drop("_age")
        )


def insert_if_absent(
    table: Table, rows: DataFrame, keys_are_unique: bool = False
) -> int:
    """Insert the rows whose `zipcode` is not yet in the table, and return the number inserted.

    Existing rows are never updated and null keys are dropped. Input is deduplicated by keeping the
    smallest row per key; set `keys_are_unique` to skip that shuffle.
    """
    version = table.version()
    existing_df = table.read()
    valid_df = rows.select(*existing_df.columns).filter(isnotnull("zipcode"))
    if not keys_are_unique:
        valid_df = first_per_key(valid_df, ["zipcode"], existing_df.columns)
    new_df = valid_df.join(
        existing_df.select("zipcode").distinct(), "zipcode", "left_anti"
    )
    return table.append(new_df, version)


def _commit_path(version: int) -> str:
    return f"{_COMMITS_DIR}/{version:08d}"


def _counted(rows: DataFrame, schema: StructType) -> tuple[DataFrame, Observation]:
    observation = Observation()
    conformed_df = rows.select(*schema.names).to(schema)
    return conformed_df.observe(observation, F.count("*").alias("rows")), observation


def _empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).limit(0).select(*null_cols)
