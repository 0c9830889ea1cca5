"""Score documents by masked pseudo-likelihood (Salazar et al., 2020) under a model trained on a corpus.

Each token is predicted from its left and right neighbours using a class-based factorisation (Brown et al., 1992):

    P(token | neighbours) = P(class | neighbours) * count(token) / count(class)

Classes are equal-mass bands of the frequency ranking, so the most frequent tokens each get their own. The first
factor is a `WindowNetwork` trained on every token in the corpus: shards train in parallel and their weights are
averaged several times during a single epoch. The second factor is exact for every token. Counts for frequent
tokens are shipped in the task closure, and the rest are joined from the counts table.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exp,
    explode,
    floor,
    lit,
    log,
    log2,
    monotonically_increasing_id,
    pmod,
    try_divide,
    xxhash64,
)

from scoreloom.errors import ConfigError
from scoreloom.llm.arrays import counts_to_offsets, segment_sum
from scoreloom.llm.documents import select_id_and_text
from scoreloom.llm.texts import (
    Columns,
    Tokens,
    byte_table,
    chunk_slices,
    from_byte_buffer,
    map_chunks,
    per_text,
    to_byte_buffer,
)
from scoreloom.llm.window_network import ID_BITS, WindowNetwork
from scoreloom.sources.runs import Run

# Words are runs of letters and digits; any other visible ASCII character is a token by itself.
_TOKEN_BYTES = byte_table(rb"[0-9a-z\x80-\xff]", rb"[\x21-\x7e]")
_ID_TYPE = np.dtype("<u4")
_WEIGHTS_PER_BLOCK = 4_096


@dataclass(frozen=True)
class MaskedLanguageModel:
    """Hyperparameters of the masked language model.

    The `n_embedded` most frequent tokens have dedicated embeddings. All others use a hashed embedding: the sum of
    the embeddings of the token's class and of its hash bucket, one of `n_buckets`. At most `n_ranked` tokens are
    ranked into classes and shipped to the tasks. The rest, including all singletons, share one extra class. With
    `n_averagings=0`, training is skipped and a token's probability is its relative frequency in the corpus.
    """

    radius: int = 2
    embedding_size: int = 16
    hidden_size: int = 32
    n_classes: int = 64
    n_embedded: int = 4_096
    n_ranked: int = 500_000
    tokens_per_shard: int = 2_000_000
    n_averagings: int = 3
    learning_rate: float = 0.01
    n_buckets: int = 65_535

    def __post_init__(self) -> None:
        if (
            self.radius < 1
            or self.n_classes < 2
            or self.n_embedded + self.n_classes >= 2**ID_BITS
        ):
            raise ConfigError(
                "radius must be positive, n_classes at least 2, and n_embedded + n_classes below 65536"
            )
        if not 0 < self.n_buckets <= np.iinfo(_ID_TYPE).max >> ID_BITS:
            raise ConfigError("n_buckets must be from 1 to 65535")


def pseudo_likelihoods(
    docs: DataFrame,
    model: MaskedLanguageModel = MaskedLanguageModel(),
    learn_from: DataFrame | None = None,
) -> DataFrame:
    """Return doc_id, n_tokens, `log_likelihood` and `perplexity` for each row of `docs`.

    `log_likelihood` is the sum of the tokens' natural log probabilities, with A-Z lowercased. `perplexity` is
    exp(-log_likelihood / n_tokens): high for unusual text and low for repetitive text. A null or empty text has no
    tokens, a log-likelihood of 0 and a null perplexity. Every input row is used for training and produces one output
    row, including duplicates and rows with a null doc_id. Empty input produces empty output. Scores are independent
    of input partitioning, up to rounding.

    If `learn_from` is given, the model is trained on those documents instead, e.g. a trusted source or a training
    split. Out-of-vocabulary tokens are scored as if seen once; if it has no tokens, all tokens are equally likely.
    """
    run = Run.scratch(docs.sparkSession, "masked_lm")
    corpus = select_id_and_text(docs if learn_from is None else learn_from)
    chunk_counts = map_chunks(
        corpus.select("text"), _count_tokens, "token bigint, n bigint"
    )
    counts = run.table(
        "counts", lambda: chunk_counts.groupBy("token").agg(F.sum("n").alias("n"))
    )
    vocabulary = _Vocabulary(counts, model)
    encoded = run.table(
        "encoded", lambda: _encode_documents(select_id_and_text(docs), vocabulary)
    )
    examples = (
        encoded
        if learn_from is None
        else run.table("examples", lambda: _encode_documents(corpus, vocabulary))
    )
    sizes = (
        model.n_classes,
        model.radius,
        model.embedding_size,
        model.hidden_size,
        1 + model.n_buckets,
    )
    network = WindowNetwork(vocabulary.class_of_id, *sizes)
    weights = _train(network, examples, vocabulary.class_counts, model)

    @arrow_udf("double")
    def sum_class_log_probs(ids: pa.Array) -> pa.Array:
        sums = [np.zeros(0)]
        for chunk in chunk_slices(ids):
            values, offsets = _unpack_ids(ids[chunk])
            sums.append(
                segment_sum(
                    network.log_probabilities(weights, network.stream(values, offsets)),
                    offsets,
                )
            )
        return pa.array(np.concatenate(sums))

    # Hot keys only occur for tokens that are rare in a separate training corpus, and AQE handles that skew.
    unranked = encoded.select("row", explode("unranked").alias("token")).join(
        counts, "token"
    )
    log_counts = unranked.groupBy("row").agg(F.sum(log("n")).alias("log_counts"))
    scored = encoded.select(
        "row",
        "doc_id",
        "n_tokens",
        (sum_class_log_probs("ids") + col("within_classes")).alias("known"),
    )
    log_likelihood = col("known") + coalesce("log_counts", lit(0.0))
    perplexity = exp(try_divide(-log_likelihood, col("n_tokens")))
    joined = scored.join(log_counts, "row", "left")
    return joined.select(
        "doc_id",
        "n_tokens",
        log_likelihood.alias("log_likelihood"),
        perplexity.alias("perplexity"),
    )


def _encode_documents(docs: DataFrame, vocabulary: "_Vocabulary") -> DataFrame:
    encoding = per_text(
        vocabulary.encode,
        "n_tokens bigint, ids binary, within_classes double, unranked array<bigint>",
    )
    with_row_id = docs.select("doc_id", encoding.alias("encoded")).withColumn(
        "row", monotonically_increasing_id()
    )
    return with_row_id.select("row", "doc_id", "encoded.*")


def _count_tokens(chunk: pa.RecordBatch) -> Columns:
    tokens, counts = np.unique(
        Tokens(chunk["text"], _TOKEN_BYTES).hashes().view(np.int64), return_counts=True
    )
    return {"token": tokens, "n": counts}


class _Vocabulary:
    """Hashes, classes and input ids of ranked tokens. Lookup arrays end with an entry shared by all unranked tokens."""

    def __init__(self, counts: DataFrame, model: MaskedLanguageModel):
        ranked, n_unranked = _most_frequent_tokens(counts, model.n_ranked)
        frequencies = ranked["n"].to_numpy()
        classes = np.append(
            _equal_mass_bands(frequencies, model.n_classes - 1), model.n_classes - 1
        )
        n_embedded = min(model.n_embedded, len(frequencies))
        self.class_counts = np.bincount(classes, np.append(frequencies, n_unranked))
        # Input id layout: padding, then one id per class, then one per embedded token.
        self.class_of_id = np.concatenate(
            [[0], np.arange(model.n_classes), classes[:n_embedded]]
        )
        self._ids = (
            1 + np.append(model.n_classes + np.arange(n_embedded), classes[n_embedded:])
        ).astype(_ID_TYPE)
        self._log_shares = np.log(
            np.append(frequencies, 1) / np.maximum(self.class_counts[classes], 1)
        )
        self._hashes = pd.Index(ranked["token"].to_numpy())
        self._n_embedded = n_embedded
        self._n_buckets = model.n_buckets

    def encode(self, texts: pa.Array) -> Columns:
        """Encode texts as packed input ids.

        `within_classes` is the sum of log(count(token) / count(class)), using a count of 1 for unranked tokens.
        """
        tokens = Tokens(texts, _TOKEN_BYTES)
        hashes = tokens.hashes().view(np.int64)
        ranks = self._hashes.get_indexer(hashes)
        unranked = np.flatnonzero(ranks < 0)
        # Bucket 0 is reserved for tokens with a dedicated embedding.
        buckets = np.where(
            (ranks < 0) | (ranks >= self._n_embedded), 1 + hashes % self._n_buckets, 0
        ).astype(_ID_TYPE)
        return {
            "n_tokens": tokens.counts,
            "ids": from_byte_buffer(
                buckets << ID_BITS | self._ids[ranks], tokens.bounds * _ID_TYPE.itemsize
            ),
            "within_classes": segment_sum(self._log_shares[ranks], tokens.bounds),
            "unranked": pa.LargeListArray.from_arrays(
                np.searchsorted(unranked, tokens.bounds), hashes[unranked]
            ),
        }


def _most_frequent_tokens(counts: DataFrame, max_tokens: int) -> tuple[pa.Table, int]:
    """Return the top tokens by descending frequency and the total count of the rest. A histogram sets the cutoff."""
    histogram = counts.groupBy(floor(16 * log2("n"))).agg(
        F.min("n").alias("least"), count("*"), F.sum("n")
    )
    min_count, n_tokens, n_unranked = math.inf, 0, 0
    for _, bin_min, bin_size, occurrences in sorted(histogram.collect(), reverse=True):
        n_tokens += bin_size
        if n_tokens <= max_tokens and bin_min > 1:
            min_count = bin_min
        else:
            n_unranked += occurrences
    ranked = counts.where(col("n") >= min_count).toArrow()
    return ranked.sort_by([("n", "descending"), ("token", "ascending")]), n_unranked


def _equal_mass_bands(frequencies: np.ndarray, n_bands: int) -> np.ndarray:
    """Assign each token to a band, giving each band an equal share of the remaining frequency mass."""
    cumulative_mass = counts_to_offsets(frequencies)
    bands = np.zeros(len(frequencies), np.int64)
    start = 0
    for band in range(n_bands):
        target_mass = (cumulative_mass[-1] - cumulative_mass[start]) / (n_bands - band)
        stop = np.searchsorted(cumulative_mass, cumulative_mass[start] + target_mass)
        bands[start:stop], start = band, stop
    return bands


def _unpack_ids(ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_byte_buffer(ids)
    return data.view(_ID_TYPE), offsets // _ID_TYPE.itemsize


def _train(
    network: WindowNetwork,
    encoded: DataFrame,
    class_counts: np.ndarray,
    model: MaskedLanguageModel,
) -> np.ndarray:
    """Train for one epoch. Documents are sharded and ordered by hash so that retries are deterministic."""
    n_shards = 1 + int(class_counts.sum()) // max(
        1, model.n_averagings * model.tokens_per_shard
    )
    hashed = encoded.where(col("n_tokens") > 0).select(
        "ids", xxhash64("doc_id", "ids").alias("draw")
    )
    shard = pmod(xxhash64("draw"), lit(n_shards)).cast("int")
    weights = network.initial_weights(class_counts)
    for round_idx in range(model.n_averagings):
        shards = hashed.where(
            pmod("draw", lit(model.n_averagings)) == round_idx
        ).repartitionById(n_shards, shard)
        weights = _train_and_average(
            network,
            weights,
            shards.sortWithinPartitions("draw"),
            model.learning_rate / (1 + round_idx),
        )
    return weights


def _train_and_average(
    network: WindowNetwork,
    initial_weights: np.ndarray,
    shards: DataFrame,
    learning_rate: float,
) -> np.ndarray:
    """Train a model replica on each partition and average the replicas, weighted by token count."""

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, n_tokens = initial_weights, 0
        for batch in batches:
            ids, offsets = _unpack_ids(batch["ids"])
            weights = network.trained(
                weights, network.stream(ids, offsets), learning_rate
            )
            n_tokens += len(ids)
        if n_tokens:
            block_offsets = np.append(
                np.arange(0, len(weights), _WEIGHTS_PER_BLOCK), len(weights)
            ).astype(np.int32)
            blocks = pa.ListArray.from_arrays(block_offsets, weights)
            block_ids = np.arange(len(block_offsets) - 1)
            yield pa.record_batch(
                {
                    "block": block_ids,
                    "weights": blocks,
                    "n": np.full_like(block_ids, n_tokens),
                }
            )

    def average_block(replicas: pa.Table) -> pa.Table:
        values = (
            replicas["weights"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(replicas), -1)
        )
        mean = np.average(values, axis=0, weights=replicas["n"].to_numpy()).astype(
            np.float32
        )
        return pa.table({"block": replicas["block"][:1], "weights": [mean]})

    blocks = shards.mapInArrow(
        train_shard, "block bigint, weights array<float>, n bigint"
    ).groupBy("block")
    means = blocks.applyInArrow(
        average_block, "block bigint, weights array<float>"
    ).toArrow()
    return (
        means.sort_by("block")["weights"].combine_chunks().flatten().to_numpy()
        if len(means)
        else initial_weights
    )
