"""Per-run storage for outputs, step checkpoints and the run report."""

import logging
import re
import tempfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any, Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from scoreloom.errors import ConfigError
from scoreloom.sources.files import StorageFolder
from scoreloom.sources.tables import ChangeId

logger = logging.getLogger(__name__)

_RUN_ID_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")
_RUN_MARKER_FILE = "_run.json"
_REPORT_FILE = "report.json"


@dataclass(frozen=True)
class JobResult:
    """The output of a job. Each error identifies a skipped model; the other models were processed."""

    rows: DataFrame
    counts: Mapping[str, Any] = field(default_factory=dict)
    errors: Sequence[str] = ()
    warnings: Sequence[str] = ()


class Run:
    """One execution of a job. Reopening the same run id resumes the run and skips completed steps.

    A run writes only under a folder that it created, and rejects an existing folder with unrelated content.
    """

    def __init__(self, spark: SparkSession, runs_folder: str, run_id: str):
        if not _RUN_ID_PATTERN.fullmatch(run_id):
            raise ConfigError(
                f"invalid run id {run_id!r}; use letters, digits, '_', '.' and '-'"
            )
        self.spark = spark
        self.id = run_id
        self.folder = StorageFolder(spark, f"{runs_folder}/{run_id}")
        if not self.folder.exists(_RUN_MARKER_FILE):
            if self.folder.count("*") > self.folder.count(f"{_RUN_MARKER_FILE}*"):
                raise ConfigError(
                    f"{self.folder.path} exists and is not the folder of a run"
                )
            self.folder.create_json(
                _RUN_MARKER_FILE, {"writer": f"{run_id}@{uuid4().hex[:12]}"}
            )
        # Tables identify a run by this writer id, so a run id already used elsewhere is not mistaken for a restart.
        self._writer = self.folder.read_json(_RUN_MARKER_FILE)["writer"]

    @classmethod
    def scratch(cls, spark: SparkSession, name: str) -> Self:
        """Create a temporary run in the shared checkpoint folder, removed when the Spark application ends."""
        parent = StorageFolder(spark, shared_scratch_folder(spark))
        folder = parent.new_subfolder(f"{name}_")
        folder.remove_when_session_ends()
        return cls(spark, parent.path, folder.name)

    def child(self, name: str) -> Self:
        """Return a nested run for a sub-job."""
        return type(self)(self.spark, self.folder.path, f"{self.id}.{name}")

    def path(self, name: str) -> str:
        """Return the path of the named output in the run folder."""
        if not _RUN_ID_PATTERN.fullmatch(name):
            raise ConfigError(
                f"invalid output name {name!r}; use letters, digits, '_', '.' and '-'"
            )
        return self.folder.child(name)

    def change(self, step: str, sequence: int = 0) -> ChangeId:
        """Return the idempotency key for a step's table write. The key is stable across restarts."""
        return ChangeId(f"{self._writer}/{step}", sequence)

    def once(self, step: str, action: Callable[[], Any]) -> Any:
        """Run a step unless it has already completed, and return its result, which must be JSON-serializable."""
        step_file = _step_file(step)
        if not self.folder.exists(step_file):
            self.folder.create_json(step_file, action())
        return self.folder.read_json(step_file)

    def table(
        self,
        name: str,
        build: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Materialize a step's DataFrame as Parquet once and read it back.

        This also truncates its lineage, so later steps neither recompute it nor depend on an executor.
        """

        def write() -> dict:
            df = build()
            df.write.mode("overwrite").partitionBy(*partition_by).parquet(
                self.path(name)
            )
            return df.schema.jsonValue()

        self.once(name, write)
        return self.stored_table(name)

    def stored_table(self, name: str) -> DataFrame:
        """Read the output of a completed `table` step."""
        schema = StructType.fromJson(self.folder.read_json(_step_file(name)))
        return self.spark.read.schema(schema).parquet(self.path(name))

    def counted_table(
        self, name: str, build: Callable[[], DataFrame], **counts: Column
    ) -> tuple[DataFrame, dict]:
        """Like `table`, but also return the sums of the given expressions, observed during the write."""

        def write() -> dict:
            df, observation = build(), Observation()
            sums = (
                coalesce(F.sum(expr), lit(0)).alias(metric_name)
                for metric_name, expr in counts.items()
            )
            df.observe(observation, *sums).write.mode("overwrite").parquet(
                self.path(name)
            )
            return {"schema": df.schema.jsonValue(), "counts": observation.get}

        result = self.once(name, write)
        return (
            self.spark.read.schema(StructType.fromJson(result["schema"])).parquet(
                self.path(name)
            ),
            result["counts"],
        )

    def files(self, name: str, write: Callable[[str], None]) -> str:
        """Call `write` on a new output folder unless the step has already completed, and return the folder's path."""

        def write_files() -> str:
            folder = self.folder.new_subfolder(f"{name}_")
            write(folder.path)
            return folder.name

        return self.folder.child(self.once(name, write_files))

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Yield the path of a new staging folder and remove it on exit, even if the block raises."""
        folder = self.folder.new_subfolder("staging_")
        try:
            yield folder.path
        finally:
            folder.remove()

    def finish(self, result: JobResult) -> JobResult:
        """Log the job's counts, errors and warnings and save them to the run's report.json."""
        logger.info("run %s: %s", self.id, result.counts)
        for warning in result.warnings:
            logger.warning("run %s: %s", self.id, warning)
        for error in result.errors:
            logger.error("run %s: %s", self.id, error)
        if not self.folder.exists(_REPORT_FILE):
            report = {
                "counts": result.counts,
                "errors": result.errors,
                "warnings": result.warnings,
            }
            self.folder.create_json(_REPORT_FILE, report)
        return result


def _step_file(step: str) -> str:
    return f"_steps/{step}.json"


def shared_scratch_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder (`spark.checkpoint.dir`). Only local sessions fall back to a temporary folder."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ConfigError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_folder = StorageFolder(spark, f"file://{tempfile.gettempdir()}").new_subfolder(
        "scoreloom-"
    )
    temp_folder.remove_when_session_ends()
    sc.setCheckpointDir(temp_folder.path)
    return sc.getCheckpointDir()
