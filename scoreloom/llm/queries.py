"""Queries that run each operator with default settings on a directory of corpus tables.

The tables are `documents` (doc_id, text, lang), `labels` (doc_id, quality, toxic) and `benchmark` (item_id,
text). Texts and token ids are reported as digests so that runs can be compared cheaply. Each classifier is trained
on a subset of the labels and flags the remaining documents as `held_out` for evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from scoreloom.llm.decontamination import find_contamination
from scoreloom.llm.language_id import fit_languages
from scoreloom.llm.line_dedup import dedup_lines
from scoreloom.llm.masked_lm import pseudo_likelihoods
from scoreloom.llm.packing import pack_documents
from scoreloom.llm.quality_crf import fit_quality
from scoreloom.llm.quality_rules import BASE_POLICY, apply_policy, build_rule_ledger
from scoreloom.llm.simhash import near_duplicate_groups
from scoreloom.llm.tokenization import read_tokenizer
from scoreloom.llm.toxicity import fit_toxicity
from scoreloom.sources.runs import Run

TOKENIZER_FILE = "byte_bpe_50k.json"
SCORE_CUTOFF = 0.3


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words in each document overlap the benchmark, and which items they match."""
    contamination_df = find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's main measurements and its base and current policy outcomes from the persisted ledger."""
    ledger = Run.scratch(spark, "rules").table(
        "ledger", lambda: build_rule_ledger(read_table(spark, sf_dir, "documents"))
    )
    return apply_policy(ledger).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~BASE_POLICY.keeps()).alias("base_failed"),
        "kept",
        "failure_bits",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the probability that each document is toxic. A quarter of the documents are held out."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(2, n_folds=4)
    labels = _training_labels(read_table(spark, sf_dir, "labels"), "toxic", held_out)
    return _with_prediction(fit_toxicity(docs, labels).score(docs), held_out)


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's pseudo-log-likelihood and perplexity under a masked language model of the full corpus."""
    return pseudo_likelihoods(read_table(spark, sf_dir, "documents"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the expected fraction of good text in each document. A fifth of the documents are held out."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(0, n_folds=5)
    labels = _training_labels(read_table(spark, sf_dir, "labels"), "quality", held_out)
    return _with_prediction(fit_quality(docs, labels).score(docs), held_out)


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language and flag ambiguous results. A quarter of the documents are held out."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(2, n_folds=4)
    predictions_df = fit_languages(
        docs, _training_labels(docs, "lang", held_out)
    ).predict(docs)
    return predictions_df.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "runner_up",
        "ambiguous",
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's count of lines seen in an earlier document and a digest of its deduplicated text."""
    text_digest = sha2(coalesce("text", lit("")), 256).alias("kept_sha256")
    return dedup_lines(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", text_digest
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum doc_id in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and token id checksum."""
    pieces_df = pack_documents(
        read_table(spark, sf_dir, "documents"), read_tokenizer(spark, TOKENIZER_FILE)
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def _training_labels(df: DataFrame, label_column: str, held_out: Column) -> DataFrame:
    return df.filter(~held_out).select("doc_id", col(label_column).alias("label"))


def _with_prediction(scores_df: DataFrame, held_out: Column) -> DataFrame:
    predicted = (col("score") >= SCORE_CUTOFF).cast("int")
    return scores_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
