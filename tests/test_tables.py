from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from scoreloom.errors import ConcurrentChangeError, ConfigError, DrillError, SchemaError
from scoreloom.operators.frames import local_frame
from scoreloom.plans.drills import simulate_crash_before_commit
from scoreloom.sources.runs import Run, shared_scratch_folder
from scoreloom.sources.tables import AtomicTable, ChangeId
from tests.helpers import collect_sorted_rows

SCHEMA = "n int NOT NULL, day date, name string"
MONDAY = date(2020, 1, 6)
TUESDAY = date(2020, 1, 7)
ROWS = [(1, MONDAY, "a"), (2, MONDAY, "b"), (3, TUESDAY, "a")]


@pytest.fixture
def table(spark, tmp_path):
    table = AtomicTable(spark, str(tmp_path / "table"), SCHEMA, ["day", "name"])
    table.append(local_frame(spark, ROWS, SCHEMA), ChangeId("first"))
    return table


def times_ten(rows):
    return rows.withColumn("n", col("n") * 10)


def test_changes_are_idempotent(spark, table):
    table.append(local_frame(spark, ROWS, SCHEMA), ChangeId("first"))
    for sequence in (4, 4, 3):
        table.rewrite(times_ten, ChangeId("stream", sequence))
    assert collect_sorted_rows(table.read(), "n") == [(10,), (20,), (30,)]


def test_rewrite_preserves_other_partitions_and_existing_snapshots(table):
    snapshot_df = table.read()
    unchanged_files = set(table.read([(MONDAY, "b"), (TUESDAY, "a")]).inputFiles())
    table.rewrite(times_ten, ChangeId("second"), [(MONDAY, "a")])
    assert collect_sorted_rows(table.read(), "n") == [(10,), (2,), (3,)]
    assert unchanged_files < set(table.read().inputFiles())
    assert collect_sorted_rows(snapshot_df) == ROWS
    (unused_folder,) = table.unused_folders()
    assert unused_folder.endswith("day=2020-01-06/name=a")


def test_replace_with_empty_dataframe_clears_partition(spark, table):
    table.replace(local_frame(spark, [], SCHEMA), ChangeId("second"), [(TUESDAY, "a")])
    assert collect_sorted_rows(table.read()) == ROWS[:2]


def test_replace_rejects_rows_outside_target_partitions(spark, table):
    with pytest.raises(SchemaError, match="outside"):
        table.replace(
            local_frame(spark, ROWS, SCHEMA), ChangeId("second"), [(TUESDAY, "a")]
        )
    assert collect_sorted_rows(table.read()) == ROWS


def test_schema_violation_aborts_append_and_leaves_no_files(spark, table):
    with pytest.raises(PySparkException, match="null in n"):
        table.append(
            local_frame(spark, [(4, MONDAY, "a"), (None, TUESDAY, "c")], SCHEMA),
            ChangeId("second"),
        )
    with pytest.raises(SchemaError, match="n is string"):
        table.append(table.read().withColumn("n", lit("4")), ChangeId("second"))
    assert collect_sorted_rows(table.read()) == ROWS
    assert table.unused_folders() == []


def test_uncommitted_files_from_killed_writer_are_not_read(spark, table):
    def interrupt_writer(_):
        raise KeyboardInterrupt

    table.before_commit = interrupt_writer
    with pytest.raises(KeyboardInterrupt):
        table.append(local_frame(spark, ROWS, SCHEMA), ChangeId("second"))
    assert len(table.unused_folders()) == 1
    assert collect_sorted_rows(table.read()) == ROWS


def test_change_can_be_retried_after_crash_before_commit(table):
    with simulate_crash_before_commit(table):
        table.rewrite(times_ten, ChangeId("second"))
    assert (
        collect_sorted_rows(table.read()) == ROWS and len(table.unused_folders()) == 1
    )
    table.rewrite(times_ten, ChangeId("second"))
    assert collect_sorted_rows(table.read(), "n") == [(10,), (20,), (30,)]
    with pytest.raises(DrillError), simulate_crash_before_commit(table):
        table.rewrite(times_ten, ChangeId("second"))


def test_old_commit_files_can_be_pruned(table, tmp_path):
    table.rewrite(times_ten, ChangeId("second"))
    min((tmp_path / "table" / "commits").glob("*.json")).unlink()
    table.rewrite(times_ten, ChangeId("third"))
    assert collect_sorted_rows(table.read(), "n") == [(100,), (200,), (300,)]


@pytest.mark.parametrize(("rival_name", "collides"), [("a", True), ("b", False)])
def test_concurrent_changes_conflict_only_on_overlapping_partitions(
    spark, table, tmp_path, rival_name, collides
):
    other_writer = AtomicTable(spark, str(tmp_path / "table"), SCHEMA, ["day", "name"])
    table.before_commit = lambda _: other_writer.append(
        local_frame(spark, [(4, MONDAY, rival_name)], SCHEMA), ChangeId("rival")
    )
    if collides:
        with pytest.raises(ConcurrentChangeError):
            table.rewrite(times_ten, ChangeId("second"), [(MONDAY, "a")])
    else:
        table.rewrite(times_ten, ChangeId("second"), [(MONDAY, "a")])
    assert collect_sorted_rows(table.read(), "n") == [
        (1 if collides else 10,),
        (2,),
        (3,),
        (4,),
    ]


def test_partition_values_support_arbitrary_strings(spark, table):
    names = [
        "",
        " ",
        "007",
        "A b",
        "a/b",
        "%2F",
        "x=y",
        "{é}*",
        "..",
        "a+b",
        "line\nbreak",
    ]
    table.append(
        local_frame(spark, [(9, TUESDAY, name) for name in names], SCHEMA),
        ChangeId("second"),
    )
    for name in names:
        assert collect_sorted_rows(table.read([(TUESDAY, name)])) == [
            (9, TUESDAY, name)
        ]


def test_resumed_run_skips_completed_steps(spark, run, tmp_path):
    run.table("numbers", lambda: spark.range(3))
    assert run.once("answer", lambda: {"n": 1}) == {"n": 1}
    resumed_run = Run(spark, str(tmp_path / "runs"), run.id)
    assert resumed_run.table("numbers", pytest.fail).count() == 3
    assert resumed_run.once("answer", pytest.fail) == {"n": 1}


def test_run_rejects_unrelated_folders_and_path_traversal(spark, run, tmp_path):
    (tmp_path / "precious").mkdir()
    (tmp_path / "precious" / "notes.txt").write_text("keep")
    with pytest.raises(ConfigError, match="not the folder of a run"):
        Run(spark, str(tmp_path), "precious")
    with pytest.raises(ConfigError, match="invalid run id"):
        Run(spark, str(tmp_path), "..")
    with pytest.raises(ConfigError, match="invalid output name"):
        run.table("../../precious", lambda: spark.range(1))


def test_staging_folder_is_removed_after_failure(spark, run):
    with pytest.raises(RuntimeError), run.staging() as folder:
        spark.range(1).write.parquet(folder)
        raise RuntimeError
    assert run.folder.glob("staging*") == []


def test_scratch_runs_are_created_in_shared_folder(spark):
    shared_folder = Path(shared_scratch_folder(spark).removeprefix("file:"))
    first_run = Run.scratch(spark, "job")
    second_run = Run.scratch(spark, "job")
    assert first_run.id != second_run.id
    assert (shared_folder / first_run.id).is_dir()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ConfigError, match="spark.checkpoint.dir"):
        shared_scratch_folder(SimpleNamespace(conf={}, sparkContext=context))
