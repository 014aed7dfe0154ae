"""Data skew tests on synthetic tables where one (doc_id, text) key makes up a third of the rows."""

import pytest
from pyspark.sql import functions as F

from returnrisk.llm.frames import join_annotations, document_key
from returnrisk.llm.substrings import SubstringSettings, remove_repeated_spans
from tests.llm.corpus import documents, collect_by_doc_id, generate_text


@pytest.mark.usefixtures("spread_out")
def test_annotation_join_splits_skewed_key_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    docs = spark.range(0, 9_000, 1, 6).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id",
        "'same' AS text",
        "sha2(string(id), 512) AS payload",
    )
    join_key = document_key("doc_id", "text")
    annotated_df, count_col = join_annotations(
        docs, join_key, docs.groupBy(join_key).count()
    )
    result_pdf = annotated_df.withColumn("task", F.spark_partition_id()).toPandas()
    skewed_pdf = result_pdf[result_pdf.doc_id == 0]
    assert len(result_pdf) == 9_000 and set(skewed_pdf[count_col]) == {3_000}
    assert skewed_pdf.task.value_counts().max() <= 1_000


def test_substring_dedup_removes_skewed_text_and_keeps_unique_text(spark):
    repeated_text = generate_text(0, 80)
    shared_passage = generate_text(1, 40)
    texts = [*[repeated_text] * 20, *(generate_text(n, 50) for n in range(2, 40))]
    texts += [f"{generate_text(n, 10)} {shared_passage}" for n in (40, 41)]
    docs = documents(spark, texts, [*[0] * 20, *range(1, 41)])
    result_df = remove_repeated_spans(docs, SubstringSettings(broadcast_shards=0))
    assert collect_by_doc_id(result_df, "n_removed") == [80] * 20 + [0] * 38 + [40] * 2
