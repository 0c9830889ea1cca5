"""Tables, feature definitions and reference dates for the shop dataset."""

import zlib
from collections import defaultdict
from collections.abc import Iterable
from datetime import date, datetime
from functools import cached_property, partial
from urllib.parse import quote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from scoreloom import schemas
from scoreloom.features import Features
from scoreloom.models import Deployment, LinearModel, ModelVersion
from scoreloom.models.versions import default_deployments
from scoreloom.operators.frames import collect_bounded
from scoreloom.operators.json_lines import (
    count_identical_lines,
    parse_examples,
    is_test_file,
)
from scoreloom.operators.matching import ground_truth, match_truth, filter_by_window
from scoreloom.plans.parallel import run_in_parallel
from scoreloom.settings import ModelSettings
from scoreloom.sources.files import StorageFolder
from scoreloom.sources.registry import MAX_VERSIONS, read_settings
from scoreloom.sources.runs import Run
from scoreloom.sources.sql_inputs import WindowedQuery
from scoreloom.sources.stores import Stores
from scoreloom.sources.text_files import write_lines
from scoreloom.streaming.jobs import read_stream
from scoreloom.windows import DateWindow

ENTITY = "member_id"
TARGET = "y"
FEATURES = Features(
    {"os": "string", "is_mobile": "boolean", "country": "string", "pageviews": "bigint"}
)
MONITORED = Features(
    {**FEATURES.types, "session_sec": "double", "landing_path": "string"}
)

MAIN_MODEL = "buyer_core"
SCORING_DATE = date(2016, 8, 9)
EVALUATION_DATE = date(2016, 8, 10)
LAST_WEEK = DateWindow.ending(EVALUATION_DATE, 7)

_VISIT_FEATURES_DDL = ", ".join(
    f"{name} {data_type}" for name, data_type in MONITORED.types.items()
)
SCHEMAS = {
    "visits": f"visit_id bigint, member_id string, visit_date string, visit_time timestamp_ntz, {_VISIT_FEATURES_DDL}",
    "training_rows": f"example_id bigint, member_id string, {_VISIT_FEATURES_DDL}, y double",
    "test_lines": "file_name string, line_no bigint, line string",
    "outcomes": """
        outcome_id bigint, member_id string, outcome_date date, outcome_time timestamp_ntz,
        received_at timestamp_ntz, y_actual double
    """,
    "endpoint_requests": schemas.request_log_schema(ENTITY, FEATURES),
    "explanations": "member_id string, model_name string, run_date date, explanation string",
    "anomaly_files": "file_path string, model_name string, run_date date, file_text string",
    "model_versions": """
        resource_name string, model_id string, model_version_id string, model_name string,
        created_at timestamp_ntz, intercept double,
        os_weights array<struct<category: string, weight: double>>,
        country_weights array<struct<category: string, weight: double>>,
        mobile_weight double, pageviews_weight double
    """,
    "model_files": "model_name string, file_name string, file_text string",
    "model_configs": schemas.MODEL_CONFIGS,
    "prediction_log": schemas.PREDICTION_LOG,
    "train_metrics": schemas.TRAIN_METRICS,
    "oos_metric_history": schemas.OOS_METRICS,
}


class Shop:
    """The shop dataset in `folder`, where each table is a Parquet file or directory named `<table>.parquet`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, str(folder)

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str) -> DataFrame:
        return read_stream(self.spark, self.path(name), SCHEMAS[name])

    def view(self, table: str) -> str:
        """Register the table as a temp view and return the view name, which is specific to the dataset directory."""
        view_name = f"shop_{table}_{zlib.crc32(self.folder.encode()):08x}"
        self.table(table).createOrReplaceTempView(view_name)
        return view_name

    @cached_property
    def models(self) -> list[ModelSettings]:
        return read_settings(self.table("model_configs"))

    @cached_property
    def versions(self) -> list[ModelVersion]:
        rows = collect_bounded(
            self.table("model_versions"), "model versions", MAX_VERSIONS
        )
        return [ModelVersion.from_row(row, _model_from_row) for row in rows]

    @cached_property
    def deployments(self) -> list[Deployment]:
        return default_deployments(self.models, self.versions)

    @property
    def default_versions(self) -> list[ModelVersion]:
        return [deployment.version for deployment in self.deployments]

    @property
    def main_deployments(self) -> list[Deployment]:
        """A list containing the main model's deployment, or an empty list if it has no default version."""
        return [
            deployment
            for deployment in self.deployments
            if deployment.name == MAIN_MODEL
        ]

    def for_main_model(self, df: DataFrame) -> tuple[Deployment, DataFrame]:
        """Return the main deployment and `df`, or a placeholder and an empty DataFrame if no default version exists."""
        if self.main_deployments:
            return self.main_deployments[0], df
        placeholder = ModelVersion(
            MAIN_MODEL,
            "",
            "",
            "",
            datetime.min,
            partial(LinearModel.constant, 0.0, FEATURES),
        )
        return Deployment(ModelSettings(MAIN_MODEL), placeholder), df.filter(lit(False))

    def scoring_query(self, all_columns: bool = False) -> WindowedQuery:
        """Build the windowed visits query, selecting only the scoring columns unless `all_columns` is set."""
        columns = (
            "*"
            if all_columns
            else ", ".join(["visit_id", ENTITY, "visit_date", *FEATURES])
        )
        sql = f"SELECT {columns} FROM {self.view('visits')} WHERE visit_date BETWEEN '{{min_date}}' AND '{{max_date}}'"
        return WindowedQuery(
            sql, ENTITY, "visit_id", "visit_date", "%Y%m%d", shared_scan=True
        )

    def truth_query(self) -> WindowedQuery:
        sql = f"SELECT * FROM {self.view('outcomes')} WHERE outcome_date BETWEEN '{{min_date}}' AND '{{max_date}}'"
        return WindowedQuery(
            sql, ENTITY, "outcome_id", "outcome_date", shared_scan=True
        )

    def training_sql(self) -> str:
        return f"SELECT * FROM {self.view('training_rows')}"

    def truth(self, window: DateWindow | None = None) -> DataFrame:
        """Return outcomes in the ground truth schema, optionally filtered to `window` by outcome date."""
        outcomes = (
            self.truth_query().result(self.spark, window)
            if window
            else self.table("outcomes")
        )
        return to_ground_truth(outcomes)

    def last_weeks_pairs(self) -> DataFrame:
        """Return all models' predictions that were made and expired within the last week, joined to ground truth."""
        return match_truth(
            filter_by_window(self.table("prediction_log"), LAST_WEEK),
            self.truth(LAST_WEEK),
        )

    def test_lines(self) -> DataFrame:
        """Return the lines of the test files used for evaluation."""
        return self.table("test_lines").filter(is_test_file())

    def held_out(self) -> DataFrame:
        """Return test examples deduplicated across all test files, with each line's occurrence count in `n`."""
        return parse_examples(count_identical_lines(self.test_lines()), FEATURES)

    def write_test_files(self, run: Run) -> str:
        """Write the `test_lines` table back to text files and return the output directory."""
        return run.files("test_files", partial(write_lines, self.table("test_lines")))

    def write_model_files(self, run: Run) -> dict[str, str]:
        """Write out the user-supplied model files and return each configured model's directory, keyed by name."""

        def write_files(folder: str) -> None:
            storage = StorageFolder(self.spark, folder)
            for row in collect_bounded(
                self.table("model_files"), "model files", MAX_VERSIONS
            ):
                if row.file_name:
                    storage.create(
                        f"of_{_escape_path_segment(row.model_name)}/{_escape_path_segment(row.file_name)}",
                        row.file_text.encode(),
                    )

        root = run.files("model_files", write_files)
        return {
            model.model_name: f"{root}/of_{_escape_path_segment(model.model_name)}"
            for model in self.models
        }

    def stores(self, run: Run, *tables: str) -> Stores:
        """Create stores in the run directory, seeded with copies of `tables`. All other tables start empty."""
        stores = Stores(self.spark, run.path("stores"))
        change = run.change("copy")
        targets = {
            "prediction_log": stores.predictions,
            "model_configs": stores.registry.config_table,
            "train_metrics": stores.train_metrics,
            "oos_metric_history": stores.oos_metrics,
        }

        def copy_table(name: str) -> None:
            if name == "model_versions":
                stores.registry.add(self.versions, change)
            else:
                targets[name].append(self.table(name), change)

        run_in_parallel(self.spark, *(partial(copy_table, name) for name in tables))
        return stores


def date_window_predicate(time_column: str) -> str:
    """Build a SQL template predicate restricting `time_column` to the date window, in a form that allows pushdown."""
    end = "TIMESTAMP_NTZ '{max_date}' + INTERVAL 1 DAY"
    return f"{time_column} >= TIMESTAMP_NTZ '{{min_date}}' AND {time_column} < {end}"


def to_ground_truth(outcomes: DataFrame) -> DataFrame:
    """Convert a batch or streaming DataFrame of shop outcomes to the ground truth schema."""
    return ground_truth(
        outcomes, ENTITY, "outcome_id", "outcome_date", "outcome_time", "received_at"
    )


def select_log_columns(df: DataFrame) -> DataFrame:
    """Select the prediction log columns, dropping those added by the store."""
    return df.select(*schemas.column_names(schemas.PREDICTION_LOG))


def _escape_path_segment(name: str) -> str:
    """Percent-encode `name` so it is safe to use as a single path segment."""
    return quote(name, safe=" ").replace(".", "%2E", name.startswith("."))


def _model_from_row(row: Row) -> LinearModel:
    weights = {
        "os": _sum_weights_by_category(row.os_weights),
        "is_mobile": row.mobile_weight,
        "country": _sum_weights_by_category(row.country_weights),
        "pageviews": row.pageviews_weight,
    }
    return LinearModel(row.intercept, weights)


def _sum_weights_by_category(entries: Iterable[Row | None]) -> dict[str, float]:
    """Sum weights by category, skipping null entries and entries with a null category or weight."""
    weights = defaultdict(float)
    for entry in entries:
        if (
            entry is not None
            and entry.category is not None
            and entry.weight is not None
        ):
            weights[entry.category] += entry.weight
    return dict(weights)
