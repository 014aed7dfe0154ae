"""Contract tests: every operator returns each input row exactly once, even for edge-case input."""

import pytest
from pyspark.sql import functions as F

from returnrisk.llm import bpe
from returnrisk.llm.decontamination import decontaminate
from returnrisk.llm.extraction import LabellerSettings, extract_main_text, fit_labeller
from returnrisk.llm.licenses import scan_licenses
from returnrisk.llm.lines import remove_boilerplate
from returnrisk.llm.minhash import near_duplicate_classes
from returnrisk.llm.pii import find_personal_data
from returnrisk.llm.quality import apply_policy, evaluate_rules
from returnrisk.llm.substrings import remove_repeated_spans
from returnrisk.llm.toxicity import fit_toxicity, score_toxicity
from tests.helpers import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

FAST_LABELLER_SETTINGS = LabellerSettings(composed_pages=20, steps=5)
OPERATORS = {
    "personal_data": find_personal_data,
    "licenses": scan_licenses,
    "substrings": remove_repeated_spans,
    "lines": lambda docs: remove_boilerplate(docs, min_sites=2),
    "decontamination": lambda docs: decontaminate(
        docs, docs.selectExpr("doc_id AS item_id", "text")
    ),
    "near_duplicates": near_duplicate_classes,
    "quality": lambda docs: apply_policy(evaluate_rules(docs)),
    "bpe": lambda docs: bpe.encode(docs, bpe.Vocabulary.load(docs.sparkSession)),
    "html": lambda docs: extract_main_text(
        docs, fit_labeller(docs, FAST_LABELLER_SETTINGS, "text"), "text"
    ),
    "toxicity": lambda docs: score_toxicity(
        docs, fit_toxicity(docs, docs.withColumn("toxic", docs.doc_id % 2))
    ),
}
# The operators' output and intermediate column names, plus some that need escaping.
CONFLICTING_COLUMN_NAMES = """key note record findings found id label spans clean_text N_WORDS failures kept value
    token_ids toxicity line owner number word words count group node start x a.b `c
    _key_hash""".split()


@pytest.fixture(scope="module")
def odd(spark):
    """Return documents with null and duplicate IDs, duplicate rows, and invalid UTF-8 text."""
    texts = [
        *EDGE_CASE_TEXTS,
        *[f"<p>{generate_text(1, 60)}\nmail a@b.c, all rights reserved"] * 4,
    ]
    ids = [*range(len(EDGE_CASE_TEXTS)), 1, 1, None, None]
    docs = documents(spark, texts, ids, [None] * len(EDGE_CASE_TEXTS) + list("aabb"))
    invalid_utf8_df = spark.sql(
        "SELECT 99L, cast(X'61FF20C33140' AS string), 'en', 'a', 6L"
    )
    return docs.union(invalid_utf8_df)


def test_extra_columns_pass_through_without_affecting_results(odd, for_each):
    def check_operator(name: str) -> None:
        baseline_df = OPERATORS[name](odd)
        extended_df = OPERATORS[name](
            odd.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))
        )
        assert_rows_equal(baseline_df.select("doc_id"), odd.select("doc_id"))
        assert_rows_equal(extended_df.select(*baseline_df.columns), baseline_df)
        if name != "near_duplicates":
            passthrough_columns = [
                column
                for column in CONFLICTING_COLUMN_NAMES
                if column.lower() not in baseline_df.columns
            ]
            passthrough_df = extended_df.drop(*baseline_df.columns).distinct()
            assert [row.asDict() for row in passthrough_df.collect()] == [
                dict.fromkeys(passthrough_columns, "extra")
            ]

    for_each(OPERATORS, check_operator)


@pytest.mark.parametrize("texts", [[], [None, ""]], ids=["no_rows", "no_words"])
def test_preserves_row_count_for_empty_input(spark, for_each, texts):
    def check_operator(name: str) -> None:
        assert len(OPERATORS[name](documents(spark, texts)).collect()) == len(texts)

    for_each(OPERATORS, check_operator)
