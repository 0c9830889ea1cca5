"""Rule-based quality filtering with a ledger of failure bitmasks, using only native Spark expressions.

The text is scanned once: `build_rule_ledger` computes all measurements and sets one bit per rule that a document
fails. The ledger takes a few dozen bytes per document and is meant to be persisted. A policy is a versioned bitmask
of enforced rules, so policies can be applied, compared and ablated with bitwise operations, without the text.
"""

import operator
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_or,
    bitwise_not,
    col,
    concat_ws,
    count,
    expr,
    getbit,
    inline,
    lit,
    shiftleft,
    struct,
    when,
)

from scoreloom.errors import ConfigError
from scoreloom.llm.documents import select_id_and_text, unwrap_rows, wrap_rows
from scoreloom.llm.text_measurements import with_measurements
from scoreloom.operators.frames import with_column_no_pushdown


@dataclass(frozen=True)
class Rule:
    """A quality rule, where `fails_if` is a SQL predicate over the measurements.

    Persisted ledgers depend on `bit`, so assign a new bit when changing a rule.
    """

    bit: int
    name: str
    fails_if: str


# Most thresholds follow the MassiveText filters (Rae et al., 2021, appendix A).
RULES = (
    Rule(0, "too_few_words", "n_words < 50"),
    Rule(1, "repeated_words", "100 * n_repeat_words > 50 * n_words"),
    Rule(2, "too_many_words", "n_words > 100000"),
    Rule(3, "odd_word_length", "word_chars < 3 * n_words OR word_chars > 10 * n_words"),
    Rule(4, "many_symbols", "100 * n_symbols > 10 * n_words"),
    Rule(5, "repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    Rule(6, "mostly_repeated_lines", "100 * dup_line_chars > 50 * line_chars"),
    Rule(7, "mostly_capitals", "100 * n_capitals > 50 * n_letters"),
    Rule(8, "few_letters", "100 * n_letters < 50 * word_chars"),
    Rule(9, "unfinished_lines", "100 * n_finished_lines < 12 * n_lines"),
)


def rule_mask(rule_names: Iterable[str]) -> int:
    bit_by_name = {rule.name: rule.bit for rule in RULES}
    names = set(rule_names)
    if unknown := sorted(names - bit_by_name.keys()):
        raise ConfigError(
            f"unknown quality rules {unknown}; there are {list(bit_by_name)}"
        )
    return sum(1 << bit_by_name[name] for name in names)


@dataclass(frozen=True)
class Policy:
    version: str
    mask: int

    def keeps(self) -> Column:
        return col("failure_bits").bitwiseAND(self.mask) == 0


BASE_POLICY = Policy("v1", rule_mask(["too_few_words", "repeated_words"]))
STRICT_POLICY = Policy("v2", rule_mask(rule.name for rule in RULES))
# Disables rules that cause false positives on books, short pages with a repeated footer, lists and verse.
CURRENT_POLICY = Policy(
    "v3",
    STRICT_POLICY.mask
    & ~rule_mask(["too_many_words", "repeated_lines", "unfinished_lines"]),
)


def build_rule_ledger(docs: DataFrame) -> DataFrame:
    """Return doc_id, the full-text measurements and `failure_bits` for each row of `docs`.

    See `with_measurements` for the measurements. Null or empty text has all-zero measurements and fails only
    `too_few_words`. A value exactly at a threshold passes. Returns one row per input row, including duplicates
    and rows with a null doc_id. Does not shuffle.
    """
    return _with_failure_bits(select_id_and_text(docs)).drop("text")


def apply_policy(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add `kept`, the policy version and the names of the enforced rules that each ledger row fails."""
    failed_rules = [
        when(getbit("failure_bits", lit(rule.bit)) == 1, rule.name)
        for rule in _enforced_rules(policy)
    ]
    return ledger.withColumns(
        {
            "kept": policy.keeps(),
            "policy_version": lit(policy.version),
            "failed_rules": concat_ws(",", *failed_rules),
        }
    )


def filter_by_policy(docs: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Return the rows of `docs` that pass the policy, preserving all columns."""
    return unwrap_rows(_with_failure_bits(wrap_rows(docs)).filter(policy.keeps()))


def ablations(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Report the effect of disabling each enforced rule or enabling each unenforced rule.

    `n_failed` counts the documents that fail the rule. `n_decided` counts those whose outcome depends on that rule
    alone, and `words_decided` is their total word count. `always_with` and `ever_with` are bitmasks of the other
    rules failed by all and by any of the failing documents, respectively; both are null if no document fails.
    An empty ledger returns no rows.
    """
    rules = array(
        *(
            struct(lit(rule.name).alias("rule"), lit(1 << rule.bit).alias("own"))
            for rule in RULES
        )
    )
    fails_rule = col("failure_bits").bitwiseAND(col("own")) != 0
    other_failures = col("failure_bits").bitwiseAND(bitwise_not("own"))
    is_deciding_rule = fails_rule & (other_failures.bitwiseAND(policy.mask) == 0)
    return (
        _aggregate_by_failure_bits(ledger)
        .select("*", inline(rules))
        .groupBy("rule", (col("own").bitwiseAND(policy.mask) != 0).alias("enforced"))
        .agg(
            F.sum(when(fails_rule, col("n_documents")).otherwise(0)).alias("n_failed"),
            F.sum(when(is_deciding_rule, col("n_documents")).otherwise(0)).alias(
                "n_decided"
            ),
            F.sum(when(is_deciding_rule, col("n_words")).otherwise(0)).alias(
                "words_decided"
            ),
            bit_and(when(fails_rule, other_failures)).alias("always_with"),
            bit_or(when(fails_rule, other_failures)).alias("ever_with"),
        )
    )


def compare_policies(
    ledger: DataFrame, old_policy: Policy, new_policy: Policy
) -> DataFrame:
    """Count documents and words, grouped by their outcome under the old and new policies."""
    by_outcome = _aggregate_by_failure_bits(ledger).groupBy(
        old_policy.keeps().alias("kept_before"), new_policy.keeps().alias("kept_after")
    )
    return by_outcome.agg(
        F.sum("n_documents").alias("n_documents"), F.sum("n_words").alias("n_words")
    )


def _with_failure_bits(df: DataFrame) -> DataFrame:
    bits = (shiftleft(expr(rule.fails_if).cast("bigint"), rule.bit) for rule in RULES)
    return with_column_no_pushdown(
        with_measurements(df), "failure_bits", reduce(operator.add, bits)
    )


def _enforced_rules(policy: Policy) -> list[Rule]:
    return [rule for rule in RULES if policy.mask >> rule.bit & 1]


def _aggregate_by_failure_bits(ledger: DataFrame) -> DataFrame:
    """Aggregate to at most one row per combination of failed rules, regardless of ledger size."""
    return ledger.groupBy("failure_bits").agg(
        count("*").alias("n_documents"), F.sum("n_words").alias("n_words")
    )
