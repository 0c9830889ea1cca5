"""Five-stage pipeline that turns raw documents into packed training sequences using `scoreloom.llm`.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the corpus table directory, and processes the full output
of the previous stage. All stages but the last preserve their input columns, regardless of name. See the operator
docstrings for how nulls, empty texts and duplicate rows are handled. Empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, crc32, length

from scoreloom.llm.decontamination import drop_contaminated
from scoreloom.llm.line_dedup import drop_duplicate_lines
from scoreloom.llm.packing import pack_documents
from scoreloom.llm.quality_rules import filter_by_policy
from scoreloom.llm.queries import TOKENIZER_FILE, read_table
from scoreloom.llm.simhash import drop_near_duplicates
from scoreloom.llm.tokenization import read_tokenizer
from scoreloom.sources.runs import Run


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including those with null or empty text."""
    return filter_by_policy(docs)


def deduplicate_lines_stage(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each line only in the first document containing it and update `n_chars`. No rows are dropped."""
    deduped_df = drop_duplicate_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    text_length = length("text").cast(docs.schema["n_chars"].dataType)
    return deduped_df.withColumn("n_chars", coalesce(text_length, "n_chars"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (SimHash over 3-word shingles, Hamming distance <= 3)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with the benchmark or contain a shorter benchmark item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, their checksum and its position in a sequence."""
    chunks_df = pack_documents(docs, read_tokenizer(spark, TOKENIZER_FILE))
    return chunks_df.withColumn("ids_crc32", crc32("token_ids"))


STAGES = [
    ("quality_rules", filter_by_rules),
    ("line_dedup", deduplicate_lines_stage),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, outputs: Run | None = None) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing each stage's output to Parquet.

    By default, outputs go to a new session-scoped directory under `spark.checkpoint.dir`. Pass your own `Run` to
    keep them. After a failure, reusing the same run resumes after the last completed stage.
    """
    outputs = outputs or Run.scratch(spark, "corpus")
    df = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        df = outputs.table(name, partial(stage, spark, df, sf_dir))
    return df
