import numpy as np
import pytest
from xxhash import xxh64_intdigest

from scoreloom.llm import queries
from scoreloom.llm.components import connected_components
from scoreloom.llm.gray_index import GrayIndex, gray_rank
from scoreloom.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    fingerprint_roots,
    near_duplicate_groups,
)
from scoreloom.operators.frames import local_frame
from tests.helpers import sort_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, generate_text


def compute_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def near_duplicate_matrix(fingerprints, max_distance=3):
    return np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance


def label_connected_components(fingerprints, labels):
    adjacency = near_duplicate_matrix(fingerprints)
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, labels.max()).min(axis=1), labels
    ):
        labels = min_labels
    return labels


def generate_clustered_fingerprints(seed, n, n_clusters, max_flips):
    rng = np.random.default_rng(seed)
    fingerprints = rng.choice(rng.integers(0, 2**64, n_clusters, np.uint64), n)
    for _ in range(max_flips):
        fingerprints ^= rng.integers(0, 2, n, np.uint64) << rng.integers(
            0, 64, n, np.uint64
        )
    return np.unique(fingerprints)


def test_gray_rank_inverts_gray_code():
    ranks = np.array([0, 1, 2, 77, 2**63 + 5, 2**64 - 1], np.uint64)
    assert np.array_equal(gray_rank(ranks ^ ranks >> 1), ranks)


@pytest.mark.parametrize(
    ("n", "max_distance"), [(1, 3), (4, 3), (17, 0), (900, 3), (900, 7)]
)
def test_index_near_pairs_match_brute_force_per_bucket(n, max_distance):
    fingerprints = generate_clustered_fingerprints(n, n, 5, 8)
    buckets = np.arange(len(fingerprints)) % 3
    batches = GrayIndex(fingerprints, buckets).near_pairs(max_distance)
    expected = np.argwhere(
        np.triu(
            near_duplicate_matrix(fingerprints, max_distance)
            & (buckets[:, None] == buckets),
            1,
        )
    )
    assert (
        sorted(sorted(pair) for batch in batches for pair in zip(*batch))
        == expected.tolist()
    )


def test_splitting_oversized_buckets_preserves_components(spark, run):
    fingerprints = generate_clustered_fingerprints(1, 1_500, 2, 9)
    signed = fingerprints.view(np.int64)
    fingerprints_df = local_frame(spark, zip(signed.tolist()), "fingerprint bigint")
    roots = label_connected_components(fingerprints, signed).tolist()
    expected = [
        (node, root) for node, root in zip(signed.tolist(), roots) if root < node
    ]
    assert collect_sorted_rows(
        fingerprint_roots(fingerprints_df, SimHashSettings(max_bucket=60), run)
    ) == sort_rows(expected)
    assert run.folder.exists("buckets_1")


def test_connected_components_of_randomly_ordered_chain(spark, run):
    chain = np.random.default_rng(0).permutation(40).tolist()
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [(101, 100)]
    components_df = connected_components(
        local_frame(spark, edges, "high bigint, low bigint"), run
    )
    assert collect_sorted_rows(components_df) == sort_rows(
        [(101, 100), *((node, 0) for node in range(1, 40))]
    )


def test_groups_and_deduplicates_edge_case_documents(spark):
    docs = [
        *EDGE_CASE_DOCUMENTS,
        (30, generate_text(6, 60_000) + " and a footer"),
        (31, "ONE"),
    ]
    docs_df = documents(spark, docs)
    canonical_ids = {4: 3, 5: 3, 2**62: 9, 30: 6, 31: 12}
    expected = [
        (
            doc_id,
            compute_simhash(text),
            canonical_ids.get(doc_id, doc_id) if text else 3,
        )
        for doc_id, text in docs
    ]
    groups = collect_sorted_rows(near_duplicate_groups(docs_df))
    assert sort_rows(
        (doc_id, fingerprint % 2**64, component)
        for doc_id, fingerprint, component in groups
    ) == sort_rows(expected)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == sort_rows(
        zip([1, 2, 3, 6, 7, 8, 9, 9, -11, 12, 13, None])
    )


def test_near_duplicates_are_grouped_transitively(spark):
    words = generate_text(5, 1_600).split()
    texts = [" ".join(words[2 * step : 2 * step + 1_500]) for step in range(50)] + [
        generate_text(7, 1_500)
    ]
    fingerprints = np.array(list(map(compute_simhash, texts)), np.uint64)
    expected = label_connected_components(fingerprints, np.arange(len(texts))).tolist()
    assert expected[49:] == [0, 50] and not near_duplicate_matrix(fingerprints)[0, 49]
    groups_df = near_duplicate_groups(documents(spark, enumerate(texts)))
    assert collect_sorted_rows(groups_df, "doc_id", "component_id") == sort_rows(
        enumerate(expected)
    )


def test_empty_table(no_docs):
    assert drop_near_duplicates(no_docs).collect() == []


def test_query_matches_all_pairs_comparison(spark, corpus_dir, corpus_db):
    ids, texts = zip(*corpus_db.sql("SELECT doc_id, text FROM documents").fetchall())
    fingerprints = list(map(compute_simhash, texts))
    components = label_connected_components(
        np.array(fingerprints, np.uint64), np.array(ids)
    ).tolist()
    assert len(set(components)) < len(ids)
    expected = zip(ids, map("{:016x}".format, fingerprints), components)
    assert collect_sorted_rows(queries.near_duplicates(spark, corpus_dir)) == sort_rows(
        expected
    )
