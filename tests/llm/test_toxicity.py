"""Tests for the toxicity classifier. All toxic examples are synthetic."""

import numpy as np
import pytest

from returnrisk.llm import queries
from returnrisk.llm.toxicity import TrainingSettings, fit_toxicity, score_toxicity
from tests.helpers import get_data_dir
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    generate_text,
)


def make_toxic_text(seed: int) -> str:
    return f"{generate_text(seed, 20)} snollygoster {generate_text(seed + 10_000, 20)}"


def labels(spark, *rows):
    return spark.createDataFrame(list(rows), "doc_id bigint, toxic int")


def scores(spark, model, texts) -> list[float]:
    return collect_by_doc_id(score_toxicity(documents(spark, texts), model), "toxicity")


@pytest.fixture(scope="module")
def training(spark):
    """Return training documents and labels. Half of the toxic rows are near-duplicates of one text."""
    texts = [generate_text(seed, 40) for seed in range(100)] + [
        make_toxic_text(seed) for seed in range(100, 140)
    ]
    texts += [f"{generate_text(999, 300)} snollygoster {seed}" for seed in range(40)]
    label_rows = [(doc_id, int(doc_id >= 100)) for doc_id in range(len(texts))]
    return documents(spark, texts), labels(
        spark, *label_rows, (100, 0), (5, None), (None, 1), (777, 1)
    )


def test_scores_use_full_text_and_are_independent_of_other_rows(spark, training):
    model = fit_toxicity(*training)
    toxic_suffix = generate_text(500, 3_000) + " SNOLLYGOSTERS" * 90
    *edge_cases, clean, template, toxic, toxic_suffix, duplicate = scores(
        spark,
        model,
        [
            *EDGE_CASE_TEXTS,
            generate_text(501, 40),
            generate_text(999, 300),
            make_toxic_text(502),
            toxic_suffix,
            make_toxic_text(502),
        ],
    )
    assert max(*edge_cases, clean, template) < 0.5 < min(toxic, toxic_suffix)
    assert (
        edge_cases[0] == edge_cases[1]
        and toxic == duplicate == scores(spark, model, [make_toxic_text(502)])[0]
    )


def test_capped_training_sample_is_independent_of_partitioning(training):
    docs_df, labels_df = training
    first_model, second_model = (
        fit_toxicity(
            docs_df.repartition(n),
            labels_df.repartition(n),
            TrainingSettings(max_examples=60),
        )
        for n in (1, 5)
    )
    assert np.array_equal(first_model.buckets, second_model.buckets) and np.allclose(
        first_model.weights, second_model.weights
    )


def test_score_is_constant_with_fewer_than_two_classes(spark):
    docs_df = documents(spark, ["a", None])
    for label_rows, expected_toxic in (
        ([], False),
        ([(0, 0)], False),
        ([(0, 1), (1, 1)], True),
    ):
        [score] = set(
            scores(
                spark,
                fit_toxicity(docs_df, labels(spark, *label_rows)),
                EDGE_CASE_TEXTS,
            )
        )
        assert (score >= 0.5) == expected_toxic


def test_fit_handles_null_and_empty_texts(spark):
    model = fit_toxicity(
        documents(spark, [None, "", ""]), labels(spark, (0, 1), (1, 0), (2, 0))
    )
    assert 0 < scores(spark, model, ["anything"])[0] < 0.5


def test_precision_and_recall_on_holdout_set(spark):
    data_dir = get_data_dir("sf0.1")
    labels_df = queries.read_table(spark, data_dir, "labels")
    holdout_pdf = (
        queries.toxicity(spark, data_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    true_positives = (holdout_pdf.predicted & holdout_pdf.toxic).sum()
    assert (
        true_positives / holdout_pdf.predicted.sum() > 0.93
        and true_positives / holdout_pdf.toxic.sum() > 0.9
    )


def test_holdout_labels_do_not_leak_into_training(spark, training, tmp_path):
    docs_df, labels_df = training
    flipped_df = labels_df.selectExpr(
        "doc_id", f"if({queries.HOLDOUT_CONDITION}, 1 - toxic, toxic) AS toxic"
    )
    results = []
    for variant, variant_df in (("plain", labels_df), ("flipped", flipped_df)):
        docs_df.write.parquet(f"{tmp_path}/{variant}/documents.parquet")
        variant_df.write.parquet(f"{tmp_path}/{variant}/labels.parquet")
        results.append(
            collect_by_doc_id(queries.toxicity(spark, f"{tmp_path}/{variant}"), "score")
        )
    assert results[0] == pytest.approx(results[1])
