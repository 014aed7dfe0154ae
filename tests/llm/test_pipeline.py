"""End-to-end tests for the corpus pipeline, using synthetic documents that exercise every stage."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from returnrisk.llm import bpe
from tests.helpers import assert_rows_equal
from tests.llm.corpus import documents, generate_text

QUESTION = generate_text(9_000, 15)
BANNER = "Subscribe to our letter"


def write_tables(data_dir, docs, toxic_ids=range(100, 140)) -> str:
    spark = docs.sparkSession
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labels_df = docs.select(
        "doc_id", F.col("doc_id").isin(*toxic_ids).cast("int").alias("toxic")
    )
    labels_df.filter("doc_id < 140").write.parquet(f"{data_dir}/labels.parquet")
    benchmark_df = spark.createDataFrame(
        [(1, QUESTION), (2, None)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    clean_rows = [(doc_id, generate_text(doc_id, 60)) for doc_id in range(100)]
    rows = [(doc_id, f"{text}\n{BANNER}") for doc_id, text in clean_rows]
    rows += [
        (n, f"{generate_text(n, 20)} snollygoster {generate_text(n + 500, 20)}")
        for n in range(100, 145)
    ]
    rows += [
        (200, f"{generate_text(0, 60)} and more"),
        (201, f"{generate_text(201, 30)}\n{QUESTION}"),
        (202, QUESTION),
        (206, f"{BANNER}\n"),
    ]
    edge_case_rows = [
        (203, None),
        (204, ""),
        (None, "nameless"),
        (205, generate_text(205, 30_000)),
    ]
    ids, texts = zip(*rows, *edge_case_rows, rows[1])
    docs = documents(spark, texts, ids, [f"site{i % 12}" for i in range(len(ids))])
    data_dir = write_tables(
        tmp_path, docs.withColumns(dict.fromkeys(["toxicity", "clean_text"], F.lit(1)))
    )

    tokens_df = corpus_pipeline.run(spark, data_dir)
    decoded_df = bpe.decode(tokens_df, bpe.Vocabulary.load(spark)).select(
        "doc_id", "decoded_text"
    )
    expected = [
        *clean_rows,
        (201, f"{generate_text(201, 30)}\n"),
        *((doc_id, text or "") for doc_id, text in edge_case_rows),
    ]
    assert_rows_equal(decoded_df, expected)
    assert tokens_df.filter("NOT round_trips OR n_tokens != size(token_ids)").isEmpty()


def test_keeps_one_intact_copy_of_text_duplicated_across_sources(spark, tmp_path):
    paragraphs = [generate_text(300 + n, 40) for n in range(4)]
    article = "\n".join(paragraphs)
    clean_rows = [(doc_id, generate_text(doc_id, 60)) for doc_id in range(100)]
    rows = [(doc_id, f"{text}\n{BANNER}") for doc_id, text in clean_rows]
    rows += [
        (n, f"{generate_text(n, 20)} snollygoster {generate_text(n + 500, 20)}")
        for n in range(100, 140)
    ]
    rows += [(300 + n, article) for n in range(12)]
    for n in range(24):
        near_duplicate = article.replace(
            paragraphs[n % 4], f"{paragraphs[n % 4]} {generate_text(400 + n, 1)}"
        )
        rows.append((400 + n, f"{near_duplicate}\n{BANNER}"))
    ids, texts = zip(*rows)
    docs = documents(spark, texts, ids, [f"site{i % 12}" for i in range(len(ids))])

    tokens_df = corpus_pipeline.run(spark, write_tables(tmp_path, docs))
    decoded_df = bpe.decode(tokens_df, bpe.Vocabulary.load(spark)).select(
        "doc_id", "decoded_text"
    )
    assert_rows_equal(decoded_df, [*clean_rows, (300, article)])


@pytest.mark.parametrize(
    "texts", [[], [None, f"keep this {QUESTION}"]], ids=["empty", "nulls"]
)
def test_stages_return_documents_schema(spark, tmp_path, for_each, texts):
    docs = documents(spark, texts)
    data_dir = write_tables(tmp_path, docs)
    stages = dict(corpus_pipeline.STAGES)

    def check_stage(name: str) -> None:
        result_df = stages[name](spark, docs.withColumn("spans", F.lit(1)), data_dir)
        assert len(result_df.collect()) == len(texts)
        if name != "bpe":
            assert result_df.dtypes == docs.dtypes
            assert result_df.filter("NOT n_chars <=> length(text)").isEmpty()

    for_each(stages, check_stage)
