"""Parquet tables with atomic commits.

Plain Parquet has no transactions, and overwriting a folder that is being read loses data if the job
fails midway. Each change therefore writes a new folder under `data/` and then publishes a small manifest under
`commits/` that lists the table's current partition folders. Readers use the latest manifest.
"""

from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from itertools import accumulate
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StringType, StructType

from scoreloom.errors import ConcurrentChangeError, SchemaError
from scoreloom.operators.frames import local_frame
from scoreloom.schemas import enforce_schema
from scoreloom.sources.files import StorageFolder

# A tuple of partition column values, or a scalar if there is only one partition column.
Partition = tuple | date | str

# The folder name that Spark uses for a partition whose value is the empty string.
_EMPTY_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
# Cap rows per file: Spark splits scans by byte size, and repeated rows compress to almost nothing.
_MAX_ROWS_PER_FILE = 5_000_000


class ChangeId(NamedTuple):
    """Idempotency key for a table change. Sequence numbers must increase monotonically per writer."""

    writer: str
    sequence: int = 0


@dataclass(frozen=True)
class _Commit:
    number: int = 0
    live: list[str] = field(default_factory=list)
    retired: list[str] = field(default_factory=list)
    applied: dict[str, int] = field(default_factory=dict)

    def has(self, change: ChangeId) -> bool:
        return self.applied.get(change.writer, -1) >= change.sequence


class AtomicTable:
    """A partitioned table with a declared schema. Partition columns must not contain nulls.

    The optional `before_commit` hook receives a change's rows after they are written but before they are visible.
    Raising an exception from the hook aborts the commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.schema = schema
        self.partition_by = tuple(partition_by)
        self.before_commit: Callable[[DataFrame], None] | None = None
        self._data = StorageFolder(spark, f"{path}/data")
        self._commits = StorageFolder(spark, f"{path}/commits")

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read a snapshot of the table or of the given partitions. Later commits do not affect the result."""
        commit = self._latest()
        return self._scan(commit, self._select(commit, partitions))

    def partitions(self) -> list[tuple[str, ...]]:
        """Return the values of every non-empty partition as strings."""
        return sorted(
            {_parse_partition_values(folder) for folder in self._latest().live}
        )

    def folders(self) -> dict[str, tuple[str, ...]]:
        """Map each live data folder to its partition values. Folder contents are immutable."""
        return {
            folder: _parse_partition_values(folder) for folder in self._latest().live
        }

    def has(self, change: ChangeId) -> bool:
        return self._latest().has(change)

    def append(self, rows: DataFrame, change: ChangeId) -> None:
        commit = self._latest()
        if not commit.has(change):
            self._publish(self._write(rows), change, commit, replaced=[])

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        change: ChangeId,
        partitions: Collection[Partition] | None = None,
    ) -> None:
        """Rewrite the given partitions, or the whole table, by applying `transform`. Other files are untouched."""
        commit = self._latest()
        if not commit.has(change) and (partitions is None or partitions):
            transformed_df = transform(
                self._scan(commit, self._select(commit, partitions))
            )
            self._publish(
                self._write(transformed_df, partitions),
                change,
                commit,
                replaced=partitions,
            )

    def replace(
        self, rows: DataFrame, change: ChangeId, partitions: Collection[Partition]
    ) -> None:
        """Overwrite the given partitions with `rows`. Any of them that receives no rows becomes empty."""
        self.rewrite(lambda _: rows, change, partitions)

    def unused_folders(self) -> list[str]:
        """List unreferenced data folders, which a retention job can delete while no other job is running."""
        commit = self._latest()
        live_ids = {_parse_write_id(folder) for folder in commit.live}
        unused = [
            write_id
            for write_id in self._data.glob("write=*")
            if write_id not in live_ids
        ] + commit.retired
        return sorted(self._data.child(folder) for folder in unused)

    def _write(
        self, rows: DataFrame, allowed_partitions: Collection[Partition] | None = None
    ) -> list[str]:
        target = self._data.new_subfolder("write=")
        try:
            # Rebalance so that a small partition is written as one file and a large one is split across tasks.
            balanced_df = enforce_schema(rows, self.schema, "the new data").hint(
                "rebalance", *self.partition_by
            )
            writer = balanced_df.write.partitionBy(*self.partition_by).option(
                "maxRecordsPerFile", _MAX_ROWS_PER_FILE
            )
            writer.parquet(target.path)
            pattern = "/".join(
                [target.name, *(f"{name}=*" for name in self.partition_by)]
            )
            staged_commit = _Commit(live=self._data.glob(pattern))
            if self._select(staged_commit, allowed_partitions) != staged_commit.live:
                raise SchemaError(
                    "the new data has rows outside the partitions that it replaces"
                )
            if self.before_commit:
                self.before_commit(self._scan(staged_commit, staged_commit.live))
        except Exception:
            target.remove()
            raise
        return staged_commit.live

    def _publish(
        self,
        new_folders: list[str],
        change: ChangeId,
        base_commit: _Commit,
        replaced: Collection[Partition] | None,
    ) -> None:
        latest = self._latest()
        if latest.has(change):
            return
        replaced_folders = self._select(latest, replaced)
        if replaced_folders != self._select(base_commit, replaced):
            raise ConcurrentChangeError(
                f"{change.writer} rewrote rows that were changed in the meantime"
            )
        live = sorted(set(latest.live).difference(replaced_folders).union(new_folders))
        live_ids = {_parse_write_id(folder) for folder in live}
        retired = [
            folder
            for folder in latest.retired + replaced_folders
            if _parse_write_id(folder) in live_ids
        ]
        commit = _Commit(
            latest.number + 1,
            live,
            retired,
            latest.applied | {change.writer: change.sequence},
        )
        try:
            self._commits.create_json(_commit_file(commit.number), asdict(commit))
        except FileExistsError as error:
            raise ConcurrentChangeError(
                f"another writer committed just before {change.writer}"
            ) from error

    def _latest(self) -> _Commit:
        latest_file = self._commits.last("*.json")
        return (
            _Commit(**self._commits.read_json(latest_file))
            if latest_file
            else _Commit()
        )

    @staticmethod
    def _select(commit: _Commit, partitions: Iterable[Partition] | None) -> list[str]:
        if partitions is None:
            return commit.live
        requested = {
            tuple(map(str, values)) if isinstance(values, tuple) else (str(values),)
            for values in partitions
        }
        return [
            folder
            for folder in commit.live
            if _parse_partition_values(folder) in requested
        ]

    def _scan(self, commit: _Commit, folders: list[str]) -> DataFrame:
        if not folders:
            return local_frame(self.spark, [], self.schema)
        schema = StructType.fromDDL(self.schema)
        roots = _common_roots(
            folders, set(commit.live + commit.retired).difference(folders)
        )
        reader = self.spark.read.schema(f"{self.schema}, write string").option(
            "basePath", self._data.path
        )
        df = reader.parquet(*map(self._data.child, roots)).select(*schema.names)
        string_columns = [
            name
            for name in self.partition_by
            if isinstance(schema[name].dataType, StringType)
        ]
        return df.withColumns(
            {name: coalesce(name, lit("")) for name in string_columns}
        )


def _commit_file(number: int) -> str:
    return f"{number:012d}.json"


def _parse_write_id(folder: str) -> str:
    return folder.split("/")[0]


def _parse_partition_values(folder: str) -> tuple[str, ...]:
    values = (segment.split("=", 1)[1] for segment in folder.split("/")[1:])
    return tuple(
        "" if value == _EMPTY_PARTITION_VALUE else unquote(value) for value in values
    )


def _common_roots(included: Iterable[str], excluded: Iterable[str]) -> list[str]:
    """Return the fewest roots covering all included folders and no excluded ones, to speed up Spark's file listing."""

    def get_prefixes(folder: str) -> Iterable[str]:
        return accumulate(folder.split("/"), "{}/{}".format)

    excluded_roots = {prefix for folder in excluded for prefix in get_prefixes(folder)}
    return sorted(
        {
            next(root for root in get_prefixes(folder) if root not in excluded_roots)
            for folder in included
        }
    )
