"""Synthetic documents, including edge cases, and helpers for checking results."""

import random
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from scoreloom.operators.frames import local_frame

# Names that the operators use for their output and intermediate columns.
CLASHING_COLUMNS = (
    "row document words lines n_words kept failure_bits found spans dropped shard key_low fingerprint root copy "
    "leader group repeat start length label example score votes token ids a.b"
).split()


def generate_text(seed: int, n_words: int, words_per_line: int = 12) -> str:
    """Generate text from random synthetic words, with one sentence per line."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ren",
        "tu",
        "sa",
        "vel",
        "on",
        "dé",
        "bri",
        "ush",
        "pa",
    ]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    lines = (
        words[start : start + words_per_line]
        for start in range(0, n_words, words_per_line)
    )
    return "\n".join(" ".join(line).capitalize() + "." for line in lines)


EDGE_CASE_DOCUMENTS = [
    (1, generate_text(1, 80)),
    (1, generate_text(1, 80)),
    (2, generate_text(1, 80).upper()),
    (3, None),
    (4, ""),
    (5, " \t\r\n\x0b\x0c\n"),
    (6, generate_text(6, 60_000)),
    (7, "x" * 700_000),
    (8, "again and " * 3_000),
    (9, generate_text(9, 70)),
    (9, generate_text(10, 70)),
    (
        -11,
        "Ünï\x00cödé 😀 İ ẞ #*$ <b>\r\n\r\nsame line here\nsame line here\n SAME LINE HERE\t",
    ),
    (12, "one"),
    (13, "12 34 !"),
    (None, generate_text(14, 70)),
    (None, None),
    (2**62, generate_text(9, 70)),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, with extra columns to test for name collisions."""
    extra_columns = (lit("extra").alias(name) for name in CLASHING_COLUMNS)
    return local_frame(spark, rows, "doc_id bigint, text string").select(
        "*", *extra_columns
    )


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def held_out_rows(result_df: DataFrame, corpus_dir: str, table: str) -> pd.DataFrame:
    return (
        result_df.where("held_out")
        .toArrow()
        .to_pandas()
        .merge(pd.read_parquet(f"{corpus_dir}/{table}.parquet"))
    )
