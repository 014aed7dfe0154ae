"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import random

from pyspark.sql import functions as F

from returnrisk.llm import queries
from returnrisk.llm.pii import PII_RULES, BootstrapSettings, find_personal_data, redact
from tests.helpers import get_data_dir
from tests.llm import brute_force
from tests.llm.corpus import documents, collect_by_doc_id, read_column


def find_pii_matches(spark, texts, **options) -> list[list[tuple[str, str]]]:
    spans_per_doc = collect_by_doc_id(
        find_personal_data(documents(spark, texts), **options), "spans"
    )
    return [
        [(s.kind, text[s.start : s.end]) for s in spans]
        for text, spans in zip(texts, spans_per_doc)
    ]


def test_rules_match_reference_regexes_on_fuzzed_text(spark):
    fragments = [*"@._- +(1x😞\n", "25", "256", "007"]
    fragments += ["a@b.c", "1.2.3.4", "4111 1111 1111 1111", "+1 555 0100"]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=rng.choice([3, 30, 900]))) for _ in range(300)
    ]
    spans_per_doc = collect_by_doc_id(
        find_personal_data(documents(spark, texts)), "spans"
    )
    rule_spans = [
        [span[:3] for span in spans if span.origin == "rule"] for spans in spans_per_doc
    ]
    assert rule_spans == [brute_force.personal_spans(text) for text in texts]


def test_handles_long_character_runs_and_many_matches(spark):
    long_runs = [
        "7" * 200_000,
        "7 " * 100_000,
        "a" * 200_000 + "@",
        "a@b" + ".c" * 100_000,
    ]
    matches = find_pii_matches(spark, [*long_runs, "é a@b.c " * 5_000, None, ""])
    assert [len(spans) for spans in matches] == [0, 0, 0, 1, 5_000, 0, 0]


def test_bootstrapping_learns_new_patterns_from_discovered_values(spark):
    texts = [f"please ring +1 202 555 {n:04} soon" for n in range(200)]
    texts += [
        f"please ring 555-{n:04} soon. Our hotline 555-{n:04} is open"
        for n in range(60)
    ]
    texts += [
        "Our hotline 555-9999 is open",
        "555-0001 alone",
        "invoice 555-7777",
        "ring 2024-01-31 soon",
    ]
    matches = find_pii_matches(spark, texts)
    assert matches[-4:] == [[("phone", "555-9999")], [("phone", "555-0001")], [], []]
    assert (
        find_pii_matches(spark, texts, settings=BootstrapSettings(iterations=1))[-4]
        == []
    )


def test_bootstrapping_follows_long_pattern_chain(spark):
    texts = []
    for step, word in enumerate(["ring", "call", "dial", "fax", "hotline"]):
        # Each context word is accepted only after the previous word's numbers have been discovered.
        prefixes = [
            "+1 202 555 ",
            *(f"55{digit}-" for digit in range(max(step - 1, 0), step + 1)),
        ]
        texts += [f"{word} {prefix}{n:04}" for prefix in prefixes for n in range(400)]
    matches = find_pii_matches(spark, [*texts, "554-0001 alone", "invoice 555-7777"])
    assert matches[-2:] == [[("phone", "554-0001")], []]


def test_learns_no_patterns_from_ambiguous_contexts_or_duplicates(spark):
    texts = [f"see +1 202 555 {n:04} or see 10.0.0.{n}" for n in range(50)]
    texts += ["fax +1 202 555 0100"] * 50
    assert find_pii_matches(spark, [*texts, "see 555-1234", "fax 555-4321"])[-2:] == [
        [],
        [],
    ]


def test_detects_pii_from_keyword_cues_and_custom_seeds(spark):
    seeds = spark.createDataFrame(
        [(f"EMP{n:04}", "staff") for n in range(30)], "value string, kind string"
    )
    texts = [f"badge EMP{n:04}" for n in range(31)] + ['api_key = "abc123def" a@b.c']
    assert find_pii_matches(spark, texts, seeds=seeds)[-2:] == [
        [("staff", "EMP0030")],
        [("email", "a@b.c"), ("secret", "abc123def")],
    ]


def test_redaction_merges_overlapping_spans(spark):
    pii_df = find_personal_data(
        documents(spark, ["😞 a@1.2.3.4, 9.9.9.9!", "clean", "", None])
    )
    redacted_df = pii_df.withColumn("text", redact(F.col("text"), F.col("spans")))
    assert collect_by_doc_id(redacted_df, "text") == [
        "😞 [email], [ip]!",
        "clean",
        "",
        None,
    ]


def test_report_matches_brute_force(spark):
    report = queries.personal_data(spark, get_data_dir("sf0.01"))
    expected = [
        (
            *(sum(span[0] == kind for span in spans) for kind in PII_RULES),
            brute_force.sha256(",".join(":".join(map(str, span)) for span in spans)),
        )
        for spans in map(
            brute_force.personal_spans, read_column("documents", scale="sf0.01")
        )
    ]
    assert (
        collect_by_doc_id(report, *(f"n_{kind}" for kind in PII_RULES), "base_sha256")
        == expected
    )
