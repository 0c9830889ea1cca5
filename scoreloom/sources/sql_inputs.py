"""Read a run's input from user-supplied SQL."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, lit, when

from scoreloom.errors import ConfigError
from scoreloom.features import Features
from scoreloom.operators.frames import union_all
from scoreloom.schemas import TIME_TYPES, require_columns, require_features
from scoreloom.sources.runs import Run
from scoreloom.windows import ISO_DATE, DateWindow

_WINDOW_NUMBER = "input_window_no"


@dataclass(frozen=True)
class WindowedRows:
    """The input of several windows in one DataFrame. The `markers` columns determine each row's window membership."""

    rows: DataFrame
    falls_in: Mapping[DateWindow, Column]
    markers: tuple[str, ...] = ()

    def of(self, window: DateWindow) -> DataFrame:
        """Return the query result for a single window."""
        return self.rows.filter(self.falls_in[window]).drop(_WINDOW_NUMBER)

    def labels(self, labelled_windows: Iterable[tuple[Column, DateWindow]]) -> Column:
        """Return an array column with the labels of the windows that contain each row."""
        return array_compact(
            array(
                *(
                    when(self.falls_in[window], label)
                    for label, window in labelled_windows
                )
            )
        )


@dataclass(frozen=True)
class WindowedQuery:
    """A SQL template with `{min_date}` and `{max_date}` placeholders, and the roles of its output columns.

    The query runs once per distinct window, with the bounds formatted using `date_format`, and its result is used
    unmodified. `order_column` determines each entity's first row and is either an integer that increases in arrival
    order, or a date or timestamp. On timestamp ties, or without an order column, the highest score or label is used.

    `shared_scan` declares that the template uses the bounds only to filter `date_column` to the window's date
    range. The query then runs only once, over a range covering all windows.
    """

    sql: str
    entity_column: str
    order_column: str | None = None
    date_column: str | None = None
    date_format: str = ISO_DATE
    shared_scan: bool = False

    def __post_init__(self) -> None:
        if self.shared_scan and not self.date_column:
            raise ConfigError("a shared scan needs a date_column")

    def text(self, window: DateWindow) -> str:
        min_date, max_date = window.bounds(self.date_format)
        try:
            return self.sql.format(min_date=min_date, max_date=max_date)
        except (KeyError, IndexError, ValueError) as error:
            raise ConfigError(
                f"the SQL template may use only {{min_date}} and {{max_date}}; double any other brace ({error})"
            ) from error

    def result(
        self, spark: SparkSession, window: DateWindow, features: Features | None = None
    ) -> DataFrame:
        """Run the query for one window, failing fast if a required column or feature is missing."""
        df = spark.sql(self.text(window))
        required_columns = filter(
            None,
            [
                self.entity_column,
                self.order_column,
                self.shared_scan and self.date_column,
            ],
        )
        require_columns(
            df,
            dict.fromkeys([*required_columns, *(features or [])]),
            "the result of the input SQL",
        )
        if features:
            require_features(df, features, "the result of the input SQL")
        return df

    def select(
        self,
        spark: SparkSession,
        windows: Iterable[DateWindow],
        features: Features | None = None,
    ) -> WindowedRows:
        """Return the combined query results for the given windows."""
        windows = sorted(set(windows))
        if len(windows) > 1 and not self.shared_scan:
            window_ids = {window: lit(index) for index, window in enumerate(windows)}
            window_dfs = (
                self.result(spark, w, features).withColumn(
                    _WINDOW_NUMBER, window_ids[w]
                )
                for w in windows
            )
            predicates = {
                window: col(_WINDOW_NUMBER) == window_id
                for window, window_id in window_ids.items()
            }
            return WindowedRows(union_all(window_dfs), predicates, (_WINDOW_NUMBER,))
        df = self.result(
            spark,
            DateWindow.covering(windows or [DateWindow.ending(None, 0)]),
            features,
        )
        if len(windows) > 1:
            return WindowedRows(
                df,
                {window: self._on_days(df, window) for window in windows},
                (self.date_column,),
            )
        return WindowedRows(
            df.filter(lit(bool(windows))), dict.fromkeys(windows, lit(True))
        )

    def snapshot(
        self, run: Run, windows: Iterable[DateWindow], features: Features | None = None
    ) -> WindowedRows:
        """Materialize the result of `select` in the run folder so that all steps and restarts see the same input."""
        windowed_rows = self.select(run.spark, windows, features)
        bounds = [list(window.bounds()) for window in windowed_rows.falls_in]
        if run.once("input_windows", lambda: bounds) != bounds:
            raise ConfigError(
                f"run {run.id} was started with other windows; choose another run id"
            )
        return replace(
            windowed_rows, rows=run.table("input_snapshot", lambda: windowed_rows.rows)
        )

    def _on_days(self, df: DataFrame, window: DateWindow) -> Column:
        date_col = col(self.date_column)
        dtype = df.schema[self.date_column].dataType
        if isinstance(dtype, TIME_TYPES):
            start, end = (
                lit(bound).cast(dtype)
                for bound in (window.min_date, window.max_date + timedelta(days=1))
            )
            return (date_col >= start) & (date_col < end)
        return date_col.between(
            *(lit(bound).cast(dtype) for bound in window.bounds(self.date_format))
        )
