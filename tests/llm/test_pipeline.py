import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from scoreloom.operators.frames import local_frame
from tests.helpers import sort_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, generate_text

QUESTION = generate_text(50, 20, 20)
FOOTER = generate_text(51, 55, 55)


def write_corpus(spark, output_dir, docs):
    docs_df = documents(spark, docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    docs_df.write.parquet(f"{output_dir}/documents.parquet")
    local_frame(spark, [(1, QUESTION)], "item_id bigint, text string").write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return docs_df


def test_each_stage_processes_previous_stage_output(spark, run, tmp_path):
    injected_docs = [
        (20, f"{generate_text(20, 60)}\n{FOOTER}"),
        (21, f"{FOOTER}\n{generate_text(21, 60)}"),
        (22, generate_text(22, 900)),
        (23, generate_text(22, 900).replace("\n", " ") + " End."),
        (24, f"{generate_text(24, 60)} {QUESTION.lower()}"),
    ]
    input_df = write_corpus(spark, tmp_path, EDGE_CASE_DOCUMENTS + injected_docs)
    pieces_df = corpus_pipeline.run(spark, str(tmp_path), run)
    filtered_df, line_dedup_df, near_dedup_df, clean_df = (
        spark.read.parquet(run.path(name)) for name, _ in corpus_pipeline.STAGES[:-1]
    )

    assert all(
        stage_df.dtypes == input_df.dtypes
        for stage_df in (filtered_df, line_dedup_df, near_dedup_df, clean_df)
    )
    retained_ids = [1, 6, 9, 9, None, 2**62, 20, 21, 22]
    assert (
        collect_sorted_rows(filtered_df, "doc_id")
        == collect_sorted_rows(line_dedup_df, "doc_id")
        == sort_rows(zip([*retained_ids, 1, 23, 24]))
    )
    assert collect_sorted_rows(
        line_dedup_df.filter("doc_id = 21"), "text", "n_chars"
    ) == [(generate_text(21, 60), len(generate_text(21, 60)))]
    assert collect_sorted_rows(near_dedup_df, "doc_id") == sort_rows(
        zip([*retained_ids, 24])
    )
    assert (
        collect_sorted_rows(clean_df, "doc_id")
        == collect_sorted_rows(pieces_df.filter("start = 0"), "doc_id")
        == sort_rows(zip(retained_ids))
    )


def test_restart_skips_completed_stages_and_handles_empty_input(
    spark, run, tmp_path, monkeypatch
):
    def failing_stage(*_):
        raise RuntimeError("stopped")

    write_corpus(spark, tmp_path, [])
    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [stages[0], ("line_dedup", failing_stage)]
    )
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, str(tmp_path), run)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("quality_rules", failing_stage), *stages[1:]]
    )
    assert corpus_pipeline.run(spark, str(tmp_path), run).collect() == []
