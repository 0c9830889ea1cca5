"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and Gray-order indexes.

Only distinct fingerprints are searched, so exact duplicates add no search cost. Two fingerprints within Hamming
distance d match on at least one of any d + 1 disjoint bit sets, so they share a bucket. Oversized buckets are split
recursively in the same way on the bits that vary within them. Each task builds a `GrayIndex` over its buckets and
returns a spanning forest instead of every edge it finds. The search is exact at any scale.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_count,
    bit_or,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)
from xxhash import xxh64_digest

from scoreloom.errors import ConfigError
from scoreloom.llm.components import connected_components, local_roots
from scoreloom.llm.documents import (
    document_key,
    select_id_and_text,
    unwrap_rows,
    wrap_rows,
)
from scoreloom.llm.gray_index import GrayIndex
from scoreloom.llm.texts import Columns, per_text
from scoreloom.operators.frames import union_all
from scoreloom.operators.joins import salted_lookup_join
from scoreloom.sources.runs import Run

_BITS = 64
_BUCKET_COLUMNS = ["mask", "masked_bits"]
_SHINGLES_PER_BATCH = 2**15
_MIN_INDEXES = 512
_FINGERPRINTS_PER_INDEX = 100_000


@dataclass(frozen=True)
class SimHashSettings:
    """SimHash options. `max_bucket` limits the work per bucket and does not affect the result."""

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    max_bucket: int = 4_096

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.max_bucket < 1
            or not 0 <= self.max_distance < _BITS
        ):
            raise ConfigError(
                "shingle_words and max_bucket must be positive, and max_distance from 0 to 63"
            )


def near_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return doc_id, `fingerprint` (64 bits as a bigint) and `component_id` for each row of `docs`.

    Text is split on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is set in the XXH64 hash
    of more than half of the text's shingles, so ties give 0. Text shorter than a shingle is treated as one shingle.
    Texts with no words, including nulls, have fingerprint 0 and are duplicates of each other.

    Documents within Hamming distance `max_distance` are connected, and `component_id` is the minimum doc_id in the
    connected component. Returns one row per input row, including duplicates. Rows with a null doc_id are matched
    normally, but `component_id` is null only if the component has no other id. Empty input returns no rows.
    """
    return _assign_groups(docs, settings).select(
        "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one row with the minimum doc_id from each near-duplicate group, preserving all columns."""
    representatives_df = (
        _assign_groups(docs, settings)
        .filter(col("document") == col("leader"))
        .select("document")
    )
    row_number = F.row_number().over(
        Window.partitionBy("document").orderBy(xxhash64(col("row").cast("string")))
    )
    deduplicated_df = (
        wrap_rows(docs)
        .select("row", document_key())
        .withColumn("copy", row_number)
        .filter(col("copy") == 1)
    )
    return unwrap_rows(deduplicated_df.join(representatives_df, "document", "semi"))


def fingerprint_roots(
    fingerprints_df: DataFrame, settings: SimHashSettings, run: Run
) -> DataFrame:
    """Map each distinct `fingerprint` to `root`, the minimum in its connected component, omitting the roots."""
    members_df = union_all(
        _candidate_buckets(fingerprints_df.select("fingerprint"), settings, run)
    )
    n_indexes = max(
        _MIN_INDEXES, math.ceil(members_df.count() / _FINGERPRINTS_PER_INDEX)
    )
    # Hash collisions are safe: colliding buckets are searched together, which can only find more true matches.
    members_df = members_df.select(
        "fingerprint", xxhash64(*_BUCKET_COLUMNS).alias("bucket")
    )

    def build_spanning_forest(group: pa.Table) -> pa.Table:
        fingerprints = group["fingerprint"].to_numpy()
        nodes, node_indices = np.unique(fingerprints, return_inverse=True)
        pairs = GrayIndex(
            fingerprints.view(np.uint64), group["bucket"].to_numpy()
        ).near_pairs(settings.max_distance)
        roots = nodes[
            local_roots(
                len(nodes),
                ((node_indices[left], node_indices[right]) for left, right in pairs),
            )
        ]
        return pa.table({"high": nodes[roots < nodes], "low": roots[roots < nodes]})

    index_groups = members_df.withColumn(
        "index", pmod("bucket", lit(n_indexes))
    ).groupBy("index")
    edges_df = index_groups.applyInArrow(
        build_spanning_forest, "high bigint, low bigint"
    )
    return connected_components(edges_df.distinct(), run).withColumnRenamed(
        "node", "fingerprint"
    )


def _assign_groups(docs: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return each row's doc_id, fingerprint, `document` key and group representative's key (`leader`)."""
    run = Run.scratch(docs.sparkSession, "simhash")
    fingerprint = per_text(partial(_fingerprints, settings), "fingerprint bigint")[
        "fingerprint"
    ].alias("fingerprint")
    fingerprinted_df = run.table(
        "documents",
        lambda: select_id_and_text(docs).select("doc_id", document_key(), fingerprint),
    )
    first_document = F.min(
        struct(col("doc_id").isNull().alias("lacks_id"), "document")
    ).alias("first")
    distinct_df = run.table(
        "fingerprints",
        lambda: fingerprinted_df.groupBy("fingerprint").agg(first_document),
    )
    joined_df = distinct_df.join(
        fingerprint_roots(distinct_df, settings, run), "fingerprint", "left"
    )
    components_df = run.table(
        "rooted", lambda: joined_df.withColumn("root", coalesce("root", "fingerprint"))
    )
    representatives_df = components_df.groupBy("root").agg(
        F.min("first")["document"].alias("leader")
    )
    return salted_lookup_join(
        fingerprinted_df,
        salted_lookup_join(components_df, representatives_df, ["root"]).select(
            "fingerprint", "leader"
        ),
        ["fingerprint"],
    )


def _fingerprints(settings: SimHashSettings, texts: pa.Array) -> Columns:
    bit_votes = np.zeros((len(texts), _BITS), np.int64)
    for text_votes, text in zip(bit_votes, texts.cast(pa.large_binary()).to_pylist()):
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(
                *(
                    words[offset:]
                    for offset in range(min(settings.shingle_words, len(words)))
                )
            ),
        )
        digests = map(xxh64_digest, shingles, repeat(settings.seed))
        while hashes := b"".join(islice(digests, _SHINGLES_PER_BATCH)):
            bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, _BITS)
            text_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(
                bits
            )
    return {"fingerprint": np.packbits(bit_votes > 0).view(">i8").astype(np.int64)}


def _candidate_buckets(
    fingerprints_df: DataFrame, settings: SimHashSettings, run: Run
) -> Iterator[DataFrame]:
    """Yield bucket assignments such that any two fingerprints within `max_distance` share a small bucket."""
    n_parts = settings.max_distance + 1
    initial_masks = [
        sum(1 << bit for bit in range(part, _BITS, n_parts)) for part in range(n_parts)
    ]
    members_df = _assign_buckets(
        fingerprints_df, lit(np.array(initial_masks, np.uint64).view(np.int64))
    )
    varying_bits = (
        bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying")
    )
    for depth in count():
        bucket_stats_df = members_df.groupBy(*_BUCKET_COLUMNS).agg(
            F.count("*").alias("size"), varying_bits
        )
        oversized_df = bucket_stats_df.filter(
            (col("size") > settings.max_bucket) & (bit_count("varying") >= n_parts)
        )
        splits_df = run.table(
            f"splits_{depth}",
            partial(
                oversized_df.select,
                *_BUCKET_COLUMNS,
                _refine_masks(n_parts).alias("finer"),
            ),
        )
        if splits_df.isEmpty():
            yield members_df
            return
        joined_df = run.table(
            f"buckets_{depth}",
            partial(salted_lookup_join, members_df, splits_df, _BUCKET_COLUMNS),
        )
        yield joined_df.filter(col("finer").isNull()).drop("finer")
        members_df = _assign_buckets(joined_df, col("finer")).distinct()


def _assign_buckets(df: DataFrame, masks: Column) -> DataFrame:
    exploded_df = df.select("fingerprint", explode(masks).alias("mask"))
    return exploded_df.withColumn(
        "masked_bits", col("fingerprint").bitwiseAND(col("mask"))
    )


def _refine_masks(n_parts: int) -> Column:
    """Build `n_parts` masks that each include all constant bits, distributing the `varying` bits round-robin."""
    return expr(f"""
        transform(sequence(0, {n_parts - 1}), part -> aggregate(
            filter(filter(sequence(0, {_BITS - 1}), bit -> getbit(varying, bit) = 1), (bit, n) -> n % {n_parts} = part),
            ~varying,
            (mask, bit) -> mask | shiftleft(1L, bit)))
    """)
