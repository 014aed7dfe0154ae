"""Document quality rules: compute metrics once, store a failure bitmask, and apply policies later.

Only ``evaluate_rules`` reads text. Once its output is persisted, any policy or ablation is a cheap
query on one integer column. A rule's bit position is its index in ``QUALITY_RULES``. To keep stored
bitmasks and past decisions valid, append new rules at the end and add a new policy version instead
of modifying an existing one.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnrisk.llm.frames import make_text_udf, text_or_empty, with_struct_fields
from returnrisk.llm.words import RollingHashes, TokenizedTexts, coverage_mask

PHRASE_WORDS = 3

# Metrics computed by counting UTF-8 bytes. Each code point has exactly one byte outside 0x80-0xBF.
BYTE_COUNT_PATTERNS = {
    "word_chars": r"[^\x20\x09-\x0D\x80-\xBF]",
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"[A-Z]",
    "n_digits": r"[0-9]",
    "n_exclamations": r"[!]",
    "n_controls": r"[\x00-\x08\x0E-\x1F\x7F]",
}
METRIC_COLUMNS = (
    "n_words",
    *BYTE_COUNT_PATTERNS,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

# Maps each rule name to its SQL failure condition. Entry order determines the bit position.
QUALITY_RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "shouting": "100 * n_capitals > 40 * word_chars",
    "exclamations": "100 * n_exclamations > 25 * n_words",
    "mostly_digits": "100 * n_digits > 50 * word_chars",
    "control_characters": "100 * n_controls > word_chars",
    "odd_word_length": "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines AND n_dup_lines >= 3",
    "fragments": "n_words < 3 * n_lines",
    "too_long": "n_words > 100000",
}


def get_rule_mask(rule_names: Iterable[str]) -> int:
    """Return the bitmask for the given rules."""
    return sum(1 << list(QUALITY_RULES).index(rule) for rule in set(rule_names))


@dataclass(frozen=True)
class Policy:
    """Rejects documents that fail any ``fatal`` rule or more than ``tolerated`` minor rules."""

    version: str
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerated: int = 1

    def __post_init__(self):
        if unknown := {*self.fatal, *self.minor} - set(QUALITY_RULES):
            raise ValueError(
                f"Policy {self.version} names unknown rules: {sorted(unknown)}"
            )

    def keeps(self, failure_mask: Column) -> Column:
        fatal_bits, minor_bits = (
            failure_mask.bitwiseAND(get_rule_mask(rules))
            for rules in (self.fatal, self.minor)
        )
        return (fatal_bits == 0) & (F.bit_count(minor_bits) <= self.tolerated)


MINIMAL_POLICY = Policy("minimal-1", fatal=("too_short", "repeated_phrases"))
STANDARD_POLICY = Policy(
    "standard-1",
    fatal=(
        *MINIMAL_POLICY.fatal,
        "many_symbols",
        "shouting",
        "exclamations",
        "control_characters",
    ),
    minor=(
        "mostly_digits",
        "odd_word_length",
        "repeated_lines",
        "fragments",
        "too_long",
    ),
)
STRICT_POLICY = Policy("strict-1", fatal=STANDARD_POLICY.fatal + STANDARD_POLICY.minor)


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    """Count the words in each text covered by an n-gram that repeats within that text."""
    starts = words.window_starts(PHRASE_WORDS)
    ngram_hashes = RollingHashes(words.hashes()).of(starts, PHRASE_WORDS)
    ngram_hashes += words.owners()[starts].astype(np.uint64)
    order = np.argsort(ngram_hashes)
    duplicate_idx = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    repeat_starts = starts[order[np.concatenate([duplicate_idx, duplicate_idx + 1])]]
    return words.count_marked(
        coverage_mask(len(words), repeat_starts, repeat_starts + PHRASE_WORDS)
    )


def _compute_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = TokenizedTexts(texts)
    lines_per_text = [
        list(filter(bytes.strip, words.data[start:end].split(b"\n")))
        for start, end in zip(words.bounds, words.bounds[1:])
    ]
    return {
        "n_words": words.counts,
        **{
            name: words.count_bytes(pattern)
            for name, pattern in BYTE_COUNT_PATTERNS.items()
        },
        "n_lines": np.array([len(lines) for lines in lines_per_text]),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in lines_per_text]
        ),
        "n_repeat_words": _count_repeated_words(words),
    }


def evaluate_rules(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the ``METRIC_COLUMNS`` and a ``failures`` bitmask of failed rules, without a shuffle.

    Words are split on ASCII whitespace and blank lines are ignored. Null or empty text gets 0 for
    every metric and fails only ``too_short``. A ratio exactly at its threshold passes.
    Rows are evaluated independently, so duplicate rows get identical results.
    """
    metrics_udf = make_text_udf(
        _compute_metrics, ", ".join(f"{name} bigint" for name in METRIC_COLUMNS)
    )
    bit_exprs = (
        f"if({condition}, {1 << bit}L, 0L)"
        for bit, condition in enumerate(QUALITY_RULES.values())
    )
    metrics_df = with_struct_fields(docs, metrics_udf(text_or_empty(text_column)))
    return metrics_df.withColumn("failures", F.expr(" | ".join(bit_exprs)))


def apply_policy(
    evaluated_df: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Add the ``kept`` flag, the ``policy`` version and the ``failed_rules`` names."""
    failed_rules = (
        F.when(F.expr(f"getbit(failures, {bit}) = 1"), rule)
        for bit, rule in enumerate(QUALITY_RULES)
    )
    return evaluated_df.withColumns(
        {
            "kept": policy.keeps(F.col("failures")),
            "policy": F.lit(policy.version),
            "failed_rules": F.array_compact(F.array(*failed_rules)),
        }
    )


def compute_rule_ablations(
    evaluated_df: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Count failures per rule, and the documents and words recovered by disabling that rule.

    ``always_with`` is the bitmask of other rules that all the failing documents also fail, which
    identifies redundant rules. The input is pre-aggregated by failure bitmask. Empty input returns
    no rows.
    """
    mask_counts_df = evaluated_df.groupBy("failures").agg(
        F.count("*").alias("n"), F.sum("n_words").alias("words")
    )
    exploded_df = mask_counts_df.select(
        "*", F.posexplode(F.lit(list(QUALITY_RULES))).alias("bit", "rule")
    )
    fails_rule = F.expr("getbit(failures, bit) = 1")
    other_failures = F.expr("failures & ~shiftleft(1L, bit)")
    is_recovered = policy.keeps(other_failures) & ~policy.keeps(F.col("failures"))
    return exploded_df.groupBy(
        F.lit(policy.version).alias("policy"), "bit", "rule"
    ).agg(
        F.sum(fails_rule.cast("int") * F.col("n")).alias("n_failed"),
        F.sum(is_recovered.cast("int") * F.col("n")).alias("n_regained"),
        F.sum(is_recovered.cast("int") * F.col("words")).alias("words_regained"),
        F.coalesce(F.bit_and(F.when(fails_rule, other_failures)), F.lit(0)).alias(
            "always_with"
        ),
    )
