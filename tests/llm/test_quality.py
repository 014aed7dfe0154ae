"""Tests for quality rule evaluation, filtering policies and rule ablations."""

import re

import pytest

from returnrisk.llm import quality, queries
from returnrisk.llm.quality import (
    Policy,
    compute_rule_ablations,
    apply_policy,
    get_rule_mask,
    evaluate_rules,
)
from tests.helpers import assert_rows_equal, get_data_dir
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    generate_text,
    read_column,
)


def measured(text) -> tuple:
    words = brute_force.split_on_whitespace(text)
    lines = [
        line
        for line in (text or "").split("\n")
        if brute_force.split_on_whitespace(line)
    ]
    symbols = re.findall("[#*$%&|<>]", text or "")
    n_repeat_words = len(words) - len(brute_force.remove_repeated_windows([text], 3)[0])
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        len(lines) - len(set(lines)),
        n_repeat_words,
    )


def test_metrics_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\na\r\n \n \na",
        "a b c",
        "a b c",
        generate_text(1, 60, 4),
        *read_column("documents"),
    ]
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert collect_by_doc_id(
        evaluate_rules(documents(spark, texts)), *metric_columns
    ) == list(map(measured, texts))


def test_rules_at_threshold_boundaries(spark):
    words = [f"{first}{second}ee" for first in "abcdefghij" for second in "klmnopqrst"]
    cases = {
        None: ["too_short"],
        " ".join(words[:49]): ["too_short"],
        " ".join(words[:50]): [],
        " ".join(words[:75] + words[:25]): [],
        " ".join(words[:74] + words[:26]): ["repeated_phrases"],
        " ".join(words) + "#" * 10: [],
        " ".join(words) + "#" * 11: ["many_symbols"],
        "!! ".join(words).upper(): ["shouting", "exclamations"],
    }
    actual = collect_by_doc_id(
        apply_policy(evaluate_rules(documents(spark, cases))), "failed_rules", "kept"
    )
    assert actual == [(rules, not rules) for rules in cases.values()]


def test_policies_and_ablations_require_only_rule_results(spark):
    failed_rules = [
        [],
        ["too_short"],
        ["too_short", "shouting"],
        ["fragments"],
        ["fragments", "too_long"],
    ]
    rows = [
        (doc_id, get_rule_mask(rules), 10**doc_id)
        for doc_id, rules in enumerate(failed_rules)
    ]
    rule_results_df = spark.createDataFrame(
        rows, "doc_id int, failures bigint, n_words bigint"
    )
    policies = (quality.MINIMAL_POLICY, quality.STANDARD_POLICY, quality.STRICT_POLICY)
    kept_flags = [
        collect_by_doc_id(apply_policy(rule_results_df, policy), "kept")
        for policy in policies
    ]
    assert kept_flags == [[1, 0, 0, 1, 1], [1, 0, 0, 1, 0], [1, 0, 0, 0, 0]]
    assert_rows_equal(
        compute_rule_ablations(rule_results_df)
        .where("n_failed > 0")
        .drop("policy", "bit"),
        [
            ("too_short", 2, 1, 10, 0),
            ("shouting", 1, 0, 0, get_rule_mask(["too_short"])),
            ("fragments", 2, 1, 10_000, 0),
            ("too_long", 1, 1, 10_000, get_rule_mask(["fragments"])),
        ],
    )
    assert compute_rule_ablations(rule_results_df.limit(0)).isEmpty()
    with pytest.raises(ValueError, match="no_such_rule"):
        Policy("draft", fatal=("no_such_rule",))


def test_report_agrees_with_quality_labels(spark):
    data_dir = get_data_dir("sf0.1")
    report = (
        queries.quality_rules(spark, data_dir)
        .join(queries.read_table(spark, data_dir, "labels"), "doc_id")
        .toPandas()
    )
    assert report.base_failed.equals(
        (report.n_words < 50) | (2 * report.n_repeat_words > report.n_words)
    )
    assert not report.kept[report.base_failed].any()
    retention_rate = report[~report.base_failed].groupby("quality").kept.mean()
    assert retention_rate[0] < 0.05 and retention_rate[1] > 0.99
