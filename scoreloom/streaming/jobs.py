"""Base classes and shared helpers for streaming jobs.

Records may be duplicated or arrive days late and must still be counted exactly once, which rules out
watermarks. Without one, executor state would grow unbounded, so these jobs store state in date-partitioned
tables instead. A micro-batch reads and rewrites only the affected partitions, and state survives executor loss.
"""

from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scoreloom.operators.frames import cached, distinct_values
from scoreloom.sources.files import StorageFolder
from scoreloom.sources.runs import Run
from scoreloom.sources.tables import AtomicTable, ChangeId

DAY_COLUMN = "window_date"
# Approximate input size per micro-batch when processing a backlog.
MAX_BYTES_PER_BATCH = 256 * 2**30

Days = Collection[date]


def read_stream(
    spark: SparkSession, path: str, schema: str, max_bytes: int = MAX_BYTES_PER_BATCH
) -> DataFrame:
    """Read a directory of incoming Parquet files, or a single complete file, as a stream."""
    parent, _, name = path.rstrip("/").rpartition("/")
    if StorageFolder(spark, parent or ".").is_file(name):
        # The file source only accepts directories and glob patterns.
        path = f"{parent or '.'}/{{{name}}}"
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_bytes)
        .parquet(path)
    )


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in the run directory. Reopening the run resumes it."""

    def __init__(self, run: Run):
        self.run = run

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Filter and project the stream. These steps are pushed down to the scan, unlike those on a micro-batch."""

    @abstractmethod
    def process(self, batch: DataFrame, change_id: ChangeId) -> None:
        """Process one micro-batch. After a failure, Spark replays it with the same `change_id`."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every` (e.g. '1 hour'). If unset, process available input and stop."""
        writer = self.prepare(stream).writeStream.option(
            "checkpointLocation", self.run.path("progress")
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.foreachBatch(
            lambda batch, batch_id: self.process(
                batch, self.run.change("batch", batch_id)
            )
        ).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all input that has arrived since the last checkpoint, blocking until done."""
        query = self.start(stream)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def daily_table(self, name: str, schema: str) -> AtomicTable:
        """Return a table for this job with the given schema plus a window_date partition column."""
        return AtomicTable(
            self.run.spark,
            self.run.path(name),
            f"{schema}, {DAY_COLUMN} date",
            [DAY_COLUMN],
        )


class RequestJob(StreamJob):
    """A streaming job that processes each request exactly once. `prepare` must add window_date."""

    def __init__(self, run: Run):
        super().__init__(run)
        self.seen = self.daily_table("seen_requests", "request_id bigint")

    @abstractmethod
    def absorb(self, requests: DataFrame, days: Days, change_id: ChangeId) -> None:
        """Process requests not seen in any earlier batch. All of them fall within `days`."""

    def process(self, batch: DataFrame, change_id: ChangeId) -> None:
        if self.seen.has(change_id):
            return
        # Cache the micro-batch, since every action would otherwise rescan it in full.
        with cached(batch.dropDuplicates(["request_id"])) as requests:
            days = collect_distinct_days(requests)
            new_requests = requests.join(
                self.seen.read(days), "request_id", "left_anti"
            )
            if {(str(day),) for day in days}.intersection(self.seen.partitions()):
                # Skip days for which the batch contains only previously seen requests.
                days = collect_distinct_days(new_requests)
            if days:
                self.absorb(new_requests, days, change_id)
                # Commit this last so that a replay after a partial failure treats the same requests as new.
                self.seen.append(requests, change_id)


def deduplicate_requests(batch: DataFrame, seen_requests: DataFrame) -> DataFrame:
    """Drop duplicate and already seen requests. Duplicates share a day, so `seen_requests` need only cover the batch's days."""
    return batch.dropDuplicates(["request_id"]).join(
        seen_requests, "request_id", "left_anti"
    )


def upsert_counts(
    table: AtomicTable,
    counts: DataFrame,
    sum_columns: Collection[str],
    days: Days,
    change_id: ChangeId,
) -> None:
    """Upsert `counts`, adding `sum_columns` to the stored values and using all other columns as the key."""
    group_keys = [name for name in counts.columns if name not in sum_columns]
    agg_exprs = [F.sum(name).alias(name) for name in sum_columns]
    table.rewrite(
        lambda existing_df: existing_df.unionByName(counts)
        .groupBy(*group_keys)
        .agg(*agg_exprs),
        change_id,
        days,
    )


def collect_distinct_days(df: DataFrame) -> list[date]:
    """Collect the distinct window_date values in `df`."""
    return [day for (day,) in distinct_values(df, DAY_COLUMN)]


def shift_days(days: Days, offsets: Iterable[int]) -> list[date]:
    """Shift each date by each offset (in days) and return the distinct results, sorted."""
    return sorted({day + timedelta(days=offset) for offset in offsets for day in days})
