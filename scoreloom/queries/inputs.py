"""Ingestion queries: readiness checks, snapshots, test files, the request log and monitoring reports."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, replace, sha2

from scoreloom.config import parse_config
from scoreloom.functions.labels import is_binary
from scoreloom.functions.text import last_anomaly
from scoreloom.operators.dedup import summarize_duplicates
from scoreloom.operators.deliveries import parse_anomaly_reports
from scoreloom.operators.frames import local_frame, union_with_label
from scoreloom.operators.json_lines import (
    TEST_FILE_PREFIX,
    serialize_example,
    file_report,
)
from scoreloom.operators.requests import explode_instances, traffic_by_endpoint
from scoreloom.plans.gating import load_test_files
from scoreloom.plans.preflight import (
    READINESS_SCHEMA,
    check_batch_prediction,
    check_evaluation,
    check_training,
)
from scoreloom.queries.shop import (
    ENTITY,
    EVALUATION_DATE,
    FEATURES,
    SCORING_DATE,
    TARGET,
    Shop,
)
from scoreloom.sources.runs import Run
from scoreloom.sources.text_files import read_whole_files, write_lines
from scoreloom.windows import DateWindow


def task_entry_point(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the CLI's preflight checks and return the date window and readiness status per model and task."""
    shop = Shop(spark, sf_dir)
    run = Run.scratch(spark, "preflight")
    run.folder.create_json(
        "config.json",
        {
            "store_folder": run.path("stores"),
            "runs_folder": run.path("runs"),
            "features": FEATURES.types,
            "training": {
                "sql": shop.training_sql(),
                "table": run.id,
                "target_column": TARGET,
            },
            "scoring_input": asdict(shop.scoring_query()),
            "ground_truth": asdict(shop.truth_query()),
            "models": [asdict(model) for model in shop.models],
        },
    )
    raw_config = run.folder.read_bytes("config.json")
    task_types = ("training", "batch_prediction", "oos_evaluation")
    training_config, scoring_config, eval_config = (
        parse_config(raw_config, task_type) for task_type in task_types
    )
    deployed_names = [deployment.name for deployment in shop.deployments]
    checks = [
        *check_training(
            training_config.models, spark.sql(training_config.training.sql)
        ),
        *check_batch_prediction(
            spark,
            scoring_config.models,
            deployed_names,
            scoring_config.scoring_input,
            SCORING_DATE,
        ),
        *check_evaluation(
            eval_config.models, shop.table("prediction_log"), EVALUATION_DATE
        ),
    ]
    return local_frame(spark, checks, READINESS_SCHEMA)


def windowed_input_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Snapshot the visits from the scoring date and the previous seven days as the input for one run."""
    window = DateWindow.ending(SCORING_DATE, 7)
    query = Shop(spark, sf_dir).scoring_query(all_columns=True)
    return query.snapshot(Run.scratch(spark, "snapshot"), [window]).of(window)


def testset_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the well-formed lines of the test files into named, typed columns."""
    run = Run.scratch(spark, "testset")
    examples, _ = load_test_files(
        run, Shop(spark, sf_dir).write_test_files(run), FEATURES
    )
    return examples


def testset_file_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each file in the test folder is selected for loading and how many of its lines are valid."""
    return file_report(Shop(spark, sf_dir).table("test_lines"), FEATURES)


def testset_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export labelled training rows to a JSON Lines test file and reload them; the round trip must be lossless."""
    run = Run.scratch(spark, "testset")
    labelled_df = (
        Shop(spark, sf_dir).table("training_rows").filter(is_binary(col(TARGET)))
    )
    file_name = lit(f"{TEST_FILE_PREFIX}all.jsonl")
    line = serialize_example(FEATURES, TARGET)
    write_lines(
        labelled_df.select(file_name.alias("file_name"), line.alias("line")),
        run.path("files"),
    )
    examples, _ = load_test_files(run, run.path("files"), FEATURES)
    return examples.drop("file_name")


def duplicate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the visits and outcomes dropped per day when deduplicating by member."""
    shop = Shop(spark, sf_dir)
    days = {
        "visits": col("visit_date"),
        "outcomes": replace(col("outcome_date").cast("string"), lit("-")),
    }
    sources = {
        name: shop.table(name).select(day.alias("date_text"), ENTITY)
        for name, day in days.items()
    }
    return summarize_duplicates(
        union_with_label(sources, "source"), ENTITY, ["source", "date_text"]
    )


def request_log_flatten(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten the endpoint request log to one row per instance, with its served score."""
    requests = Shop(spark, sf_dir).table("endpoint_requests")
    deduplicated_df = requests.select(
        "request_id", "logging_time", "model_name", "instances", "predictions"
    ).distinct()
    return explode_instances(deduplicated_df).select(
        "request_id",
        "instance_no",
        "logging_time",
        "model_name",
        ENTITY,
        *FEATURES,
        "served_score",
        "y_pred",
    )


def endpoint_traffic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate logged traffic by endpoint and model version."""
    return traffic_by_endpoint(Shop(spark, sf_dir).table("endpoint_requests"))


def anomaly_text_slice(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read each monitoring report as a whole text file and extract its last anomaly."""
    folder = Run.scratch(spark, "reports").path("reports")
    # Name files by hash so that paths in the input data cannot control the output location.
    reports = (
        Shop(spark, sf_dir)
        .table("anomaly_files")
        .withColumn("file_name", sha2("file_path", 256))
    )
    write_lines(reports.withColumnRenamed("file_text", "line"), folder)
    anomalies = read_whole_files(spark, folder).select(
        regexp_extract("file_path", "file_name=([0-9a-f]+)/", 1).alias("file_name"),
        last_anomaly(col("file_text")).alias("anomaly_text"),
    )
    return reports.join(anomalies, "file_name", "left").select(
        "file_path", "model_name", "run_date", "anomaly_text"
    )


def anomaly_report_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the monitoring reports into one row per anomaly."""
    anomalies = parse_anomaly_reports(Shop(spark, sf_dir).table("anomaly_files"))
    return anomalies.select(
        "file_path",
        "block_no",
        "model_name",
        "run_date",
        "feature",
        "distance",
        "threshold",
    )
