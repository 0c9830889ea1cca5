import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from scoreloom.llm.arrays import batch_slices
from scoreloom.llm.examples import SampleLimit, sample_examples
from scoreloom.llm.lbfgs import minimise
from scoreloom.llm.texts import Tokens, byte_table, per_text
from scoreloom.operators.frames import local_frame
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import documents


@given(st.lists(st.text("aAb é\x00.\n", max_size=40), max_size=6))
@settings(deadline=None, database=None)
def test_tokens_match_regex_and_hash_by_content(texts):
    tokens = Tokens(
        pa.array(["skipped", *texts])[1:], byte_table(rb"[a-z\x00\x80-\xff]", rb"\.")
    )
    expected = [
        re.findall(rb"[a-z\x00\x80-\xff]+|\.", text.encode().lower()) for text in texts
    ]
    values = tokens.values().to_pylist()
    assert values == sum(expected, []) and tokens.counts.tolist() == list(
        map(len, expected)
    )
    assert (
        len(set(zip(values, tokens.hashes())))
        == len(set(values))
        == len(set(tokens.hashes()))
    )


def test_udf_receives_nulls_and_invalid_utf8_as_valid_strings(spark):
    # The invalid UTF-8 byte is synthetic test data.
    df = spark.sql("SELECT explode(array(CAST(X'61FF' AS STRING), NULL)) AS text")
    lowercased = per_text(lambda texts: {"lower": pc.utf8_lower(texts)}, "lower string")
    assert collect_sorted_rows(df.select(lowercased["lower"])) == [("",), ("a\ufffd",)]


def test_batch_slices_cover_input_and_isolate_oversized_elements():
    assert list(batch_slices(np.array([2, 3, 9, 0, 1, 5]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


def test_minimise_solves_ill_conditioned_quadratic():
    curvatures = np.array([1.0, 30.0, 1000.0])
    solution = minimise(
        lambda x: (1 + curvatures @ (x - 2) ** 2, 2 * curvatures * (x - 2)),
        3,
        tolerance=1e-12,
    )
    assert np.allclose(solution, 2, atol=1e-4)


def test_samples_are_bounded_balanced_and_independent_of_partitioning(spark):
    docs_df = documents(spark, [(doc_id, f"text {doc_id:05}") for doc_id in range(400)])
    rows = [(doc_id, "rare" if doc_id < 12 else "common") for doc_id in range(500)] + [
        (None, "rare"),
        (20, None),
    ]
    labels_df = local_frame(spark, rows, "doc_id bigint, label string")
    sample = collect_sorted_rows(
        sample_examples(docs_df, labels_df, SampleLimit(40), balanced=True),
        "text",
        "label",
    )
    assert len(sample) == 40 and sum(label == "rare" for _, label in sample) == 12
    byte_limited_df = sample_examples(
        docs_df.repartition(3),
        labels_df.repartition(5),
        SampleLimit(40, 95),
        balanced=True,
    )
    assert len(
        subsample := collect_sorted_rows(byte_limited_df, "text", "label")
    ) == 10 and set(subsample) < set(sample)
