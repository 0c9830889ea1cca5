"""Bounded sampling of labelled documents for classifier training."""

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length, xxhash64

from scoreloom.llm.documents import select_id_and_text
from scoreloom.operators.joins import broadcast_if_small
from scoreloom.schemas import require_columns
from scoreloom.sources.runs import Run

_SAMPLE_MARGIN = 100


@dataclass(frozen=True)
class SampleLimit:
    """Document and byte limits for a sample. Texts are never truncated, so the last may overshoot `text_bytes`."""

    documents: int = 20_000
    text_bytes: int = 128 * 2**20


def sample_examples(
    docs: DataFrame, labels: DataFrame, limit: SampleLimit, balanced: bool = False
) -> DataFrame:
    """Sample distinct texts of the documents in `labels` (doc_id, label) as `example` (text hash), `text` and `label`.

    Sampling uses a hash of doc_id, so it is independent of partitioning. With `balanced`, each label gets an equal
    share of the sample, provided it has enough documents. Rows with a null ID or label are ignored, null texts are
    treated as empty, and conflicting labels resolve to the maximum.
    """
    require_columns(labels, ["doc_id", "label"], "the table of labels")
    docs, run = select_id_and_text(docs), Run.scratch(docs.sparkSession, "examples")
    deduplicated_df = (
        labels.groupBy("doc_id").agg(F.max("label").alias("label")).dropna()
    )
    matched_df = run.table(
        "labels", lambda: deduplicated_df.join(docs, "doc_id", "semi")
    )
    if balanced:
        with_counts_df = matched_df.join(
            broadcast_if_small(matched_df.groupBy("label").count()), "label"
        )
    else:
        with_counts_df = matched_df.withColumn("count", lit(matched_df.count()))
    # Estimate each document's rank within its stratum, so rows far beyond the limit can be dropped before sorting.
    approx_rank = (xxhash64(col("doc_id").cast("bigint")) / 2.0**64 + 0.5) * col(
        "count"
    )
    candidates_df = with_counts_df.filter(
        approx_rank <= 2 * limit.documents + _SAMPLE_MARGIN
    )
    sampled_df = (
        candidates_df.orderBy(approx_rank, "doc_id")
        .limit(limit.documents)
        .select("doc_id", "label")
    )
    grouped_by_text = docs.join(broadcast(sampled_df), "doc_id").groupBy(
        coalesce("text", lit("")).alias("text")
    )
    examples = run.table(
        "examples", lambda: grouped_by_text.agg(F.max("label").alias("label"))
    )
    examples = examples.withColumn("example", xxhash64("text"))
    sizes = sorted(examples.select("example", octet_length("text")).collect())
    byte_offsets = accumulate((size for _, size in sizes), initial=0)
    over_limit = [
        example
        for (example, _), offset in zip(sizes, byte_offsets)
        if offset >= limit.text_bytes
    ]
    return examples.filter(col("example") < over_limit[0]) if over_limit else examples
