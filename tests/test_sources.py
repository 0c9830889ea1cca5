import math
import pickle
import random
from datetime import date

import pytest
from pyspark.sql.functions import raise_error

from scoreloom.errors import ConfigError, ModelError, SchemaError, TooLargeError
from scoreloom.features import Features
from scoreloom.models import LinearModel
from scoreloom.operators.frames import local_frame
from scoreloom.plans.gating import load_test_files
from scoreloom.settings import ModelSettings
from scoreloom.sources.exports import FORMAT_OPTIONS, export_table
from scoreloom.sources.model_files import load_model, save_model
from scoreloom.sources.registry import ModelRegistry
from scoreloom.sources.sql_inputs import WindowedQuery
from scoreloom.sources.tables import ChangeId
from scoreloom.sources.text_files import read_whole_files
from scoreloom.windows import DateWindow
from tests.helpers import assert_same_rows, collect_sorted_rows

WEEK = DateWindow.ending("2020-03-02", 7)


@pytest.mark.parametrize("file_format", FORMAT_OPTIONS)
def test_export_overwrites_previous_export_and_round_trips_values(
    spark, run, file_format
):
    rng = random.Random(1)
    schema = "first string, x double, flag boolean, last string"
    tokens = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        "\t",
        " ",
        "#",
        "a",
        "é",
        "é",
        "😀",
        "\\N",
        "\0",
        "\ufeff",
    ]
    strings = [
        None,
        "",
        *tokens,
        *("".join(rng.choices(tokens, k=rng.randint(2, 5))) for _ in range(400)),
    ]
    numbers = [None, math.nan, math.inf, -math.inf, 0.1 + 0.2, 1e-300]
    rows = [
        (
            text,
            rng.choice(numbers),
            rng.choice([None, True, False]),
            rng.choice(strings),
        )
        for text in strings
    ]
    rows += [(None, None, None, None), ("", None, None, "")]
    export_table(run, "exported", local_frame(spark, [(1,)], "stale int"), file_format)
    export_table(run, "exported", local_frame(spark, rows, schema), file_format)
    assert_same_rows(collect_sorted_rows(spark.table("exported")), rows)


def test_failed_export_does_not_register_table(spark, run):
    with pytest.raises(Exception, match="broken"):
        export_table(
            run,
            "never",
            spark.range(1).select(raise_error("broken").cast("int").alias("n")),
            "parquet",
        )
    assert not spark.catalog.tableExists("never")


def test_export_does_not_drop_managed_table(spark, run):
    spark.range(5).write.saveAsTable("managed")
    with pytest.raises(ConfigError, match="not an external table"):
        export_table(run, "managed", spark.range(1), "parquet")
    assert spark.table("managed").count() == 5


def test_template_bounds_use_date_format():
    sql = "d BETWEEN '{min_date}' AND '{max_date}' AND s = '{{}}'"
    assert (
        WindowedQuery(sql, "e", "o").text(WEEK)
        == "d BETWEEN '2020-02-24' AND '2020-03-02' AND s = '{}'"
    )
    assert "'20200224' AND '20200302'" in WindowedQuery(
        sql, "e", "o", date_format="%Y%m%d"
    ).text(WEEK)


def test_invalid_templates_and_dates_are_rejected(spark):
    with pytest.raises(ConfigError, match="start"):
        WindowedQuery("SELECT '{start}'", "e", "o").text(WEEK)
    with pytest.raises(ConfigError, match="invalid date"):
        DateWindow.ending("2020-02-30", 1)
    with pytest.raises(ConfigError, match="date_column"):
        WindowedQuery("SELECT 1 AS e, 1 AS o", "e", "o", shared_scan=True)
    with pytest.raises(SchemaError, match=r"\['e', 'x'\]"):
        WindowedQuery("SELECT 1 AS o", "e", "o").select(
            spark, [WEEK], Features({"x": "string"})
        )
    with pytest.raises(SchemaError, match="x is int, not string"):
        WindowedQuery("SELECT 1 AS e, 1 AS o, 1 AS x", "e", "o").select(
            spark, [WEEK], Features({"x": "string"})
        )


def test_previous_window_is_adjacent_and_same_length():
    assert WEEK.previous() == DateWindow(date(2020, 2, 16), date(2020, 2, 23))


def test_load_test_files_filters_by_prefix_and_quarantines_malformed_lines(
    run, tmp_path
):
    folder = tmp_path / "held out"
    folder.mkdir()
    # The second line is a synthetic, deliberately truncated record.
    (folder / "test_a b+%41.jsonl").write_text(
        '{"X": ["x", 1.5], "y": 1}\n{"X": [\n{"X": [null, 2], "y": 0.9}'
    )
    (folder / "validation.jsonl").write_text('{"X": ["x", 1], "y": 1}\n')
    valid_df, malformed_df = load_test_files(
        run, str(folder), Features({"colour": "string", "size": "double"})
    )
    assert_same_rows(
        collect_sorted_rows(valid_df, "colour", "size", "y"),
        [("x", 1.5, 1), (None, 2.0, 0)],
    )
    assert collect_sorted_rows(malformed_df) == [("test_a b+%41.jsonl", '{"X": [')]


def test_read_whole_files_returns_relative_path_and_content(spark, tmp_path):
    folder = tmp_path / "my reports" / "job 1"
    folder.mkdir(parents=True)
    (folder / "a+b.txt").write_bytes("one\r\ntwö\n".encode())
    assert collect_sorted_rows(read_whole_files(spark, str(folder.parent))) == [
        ("job 1/a+b.txt", "one\r\ntwö\n")
    ]


def test_pickled_model_scores_on_executors(spark, tmp_path):
    save_model(spark, lambda pdf: pdf["id"] / 10, str(tmp_path))
    score = load_model(spark, str(tmp_path), ["id"]).score()
    assert_same_rows(
        collect_sorted_rows(spark.range(3).select(score)), [(0.0,), (0.1,), (0.2,)]
    )
    with pytest.raises(TooLargeError):
        load_model(spark, str(tmp_path), ["id"], max_bytes=10)


def test_model_folder_must_contain_exactly_one_valid_model(spark, tmp_path):
    with pytest.raises(ModelError, match="predict"):
        save_model(spark, "not a model", str(tmp_path))
    with pytest.raises(ModelError, match=r"found \[\]"):
        load_model(spark, str(tmp_path), [])
    for name in ("a.pkl", "b.joblib"):
        (tmp_path / name).write_bytes(pickle.dumps(len))
    with pytest.raises(ModelError, match="a.pkl"):
        load_model(spark, str(tmp_path), [])


def test_registry_increments_versions_and_preserves_defaults(spark, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    folder = str(tmp_path / "model")
    model = LinearModel(1.0, {"x": 2.0})
    save_model(spark, model, folder)
    changes = [("a", "first"), ("a", "first"), ("a", "second"), ("b", "third")]
    versions = [
        registry.register(name, folder, ["x"], ChangeId(change))
        for name, change in changes
    ]
    assert [version.resource_name for version in versions] == [
        "models/1@1",
        "models/1@1",
        "models/1@2",
        "models/2@1",
    ]
    assert [version.model for version in registry.versions()] == [model] * 3

    registry.configure([ModelSettings("a"), ModelSettings("b")], ChangeId("configure"))
    registry.set_defaults({"a": "2"}, ChangeId("deploy"))
    registry.configure(
        [ModelSettings("a", drift_thresholds={"x": 0.5})], ChangeId("configure again")
    )
    assert registry.settings() == [
        ModelSettings("a", "2", drift_thresholds={"x": 0.5}),
        ModelSettings("b"),
    ]
