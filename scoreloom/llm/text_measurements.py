"""Exact word, character, line and repetition counts, using only native Spark expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    xxhash64,
)

_WINDOW_WORDS = 3
_POSITION_BITS = 32


def with_measurements(df: DataFrame) -> DataFrame:
    """Add the following counts for the `text` column, splitting words on ASCII whitespace:

    - `n_words`, and `word_chars`, the number of code points in words;
    - `n_symbols` (any of `#*$%&|<>`), `n_letters` and `n_capitals`;
    - `n_repeat_words`, the number of words covered by three-word windows that occur more than once;
    - for non-blank lines: `n_lines`, `line_chars`, `n_finished_lines` (lines with terminal punctuation), and
      `n_dup_lines` and `dup_line_chars` (duplicates of an earlier line and their total length).
    """
    text = coalesce("text", lit(""))
    words = col("words")
    lines = col("lines")
    split_df = df.withColumns(
        {
            "words": array_remove(split(text, r"\s+"), ""),
            "lines": F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")),
        }
    )
    prepared_df = _with_repeated_windows(split_df).withColumns(
        {
            "distinct_lines": array_distinct(lines),
            "word_chars": _count_chars(words),
            "line_chars": _count_chars(lines),
        }
    )
    counts = {
        "n_words": size(words),
        "word_chars": col("word_chars"),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size("distinct_lines"),
        "n_repeat_words": _count_covered_words(col("repeated_windows")),
        "n_letters": col("word_chars") - regexp_count(text, lit(r"[^\p{L}\s\p{M}]")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_lines": size(lines),
        "n_finished_lines": size(
            F.filter(
                lines, lambda line: substring(line, -4, 4).rlike(r"[.!?…。！？]\W*$")
            )
        ),
        "line_chars": col("line_chars"),
        "dup_line_chars": col("line_chars") - _count_chars(col("distinct_lines")),
    }
    return prepared_df.select(
        *df.columns,
        *(count.cast("bigint").alias(name) for name, count in counts.items())
    )


def _count_chars(strings: Column) -> Column:
    return length(concat_ws("", strings))


def _with_repeated_windows(df: DataFrame) -> DataFrame:
    """Add `repeated_windows`, the sorted start positions of the windows of `words` that occur more than once.

    Each window is packed into an integer with its hash in the high bits and its position in the low bits. Sorting
    these finds the few duplicate candidates, and only those are compared as strings. Each sorted array gets its own
    column because an expression inside a lambda is re-evaluated for every element.
    """
    words = col("words")
    position_mask = 2**_POSITION_BITS - 1

    def pack_hash_and_position(first_word: Column, position: Column) -> Column:
        window_hash = xxhash64(
            first_word,
            *(words[position + offset] for offset in range(1, _WINDOW_WORDS))
        )
        return window_hash.bitwiseAND(~position_mask).bitwiseOR(position)

    def decode_window(candidate: Column) -> Column:
        position = candidate.bitwiseAND(position_mask).cast("int")
        window = concat_ws(
            " ", *(words[position + offset] for offset in range(_WINDOW_WORDS))
        )
        return struct(window.alias("window"), position.alias("position"))

    first_words = F.slice(words, 1, greatest(size(words) - _WINDOW_WORDS + 1, lit(0)))
    candidates = _adjacent_duplicates(
        col("hashed"), lambda entry: shiftright(entry, _POSITION_BITS)
    )
    duplicates = _adjacent_duplicates(col("suspects"), lambda entry: entry["window"])
    return (
        df.withColumn("hashed", transform(first_words, pack_hash_and_position))
        .withColumn("hashed", sort_array("hashed"))
        .withColumn("suspects", sort_array(transform(candidates, decode_window)))
        .withColumn("repeated_windows", sort_array(duplicates["position"]))
    )


def _adjacent_duplicates(entries: Column, key: Callable[[Column], Column]) -> Column:
    def has_adjacent_duplicate(entry: Column, index: Column) -> Column:
        return (key(entry) == key(get(entries, index - 1))) | (
            key(entry) == key(get(entries, index + 1))
        )

    return F.filter(entries, has_adjacent_duplicate)


def _count_covered_words(positions: Column) -> Column:
    def count_non_overlapping_words(position: Column, index: Column) -> Column:
        return least(get(positions, index + 1) - position, lit(_WINDOW_WORDS))

    return aggregate(
        transform(positions, count_non_overlapping_words),
        lit(0),
        lambda total, count: total + count,
    )
