"""Convert raw documents to training tokens: ``spark-submit corpus_pipeline.py INPUT OUTPUT``.

The input directory contains the Parquet tables ``documents``, ``labels`` and ``benchmark``. Each
stage consumes the full output of the previous one. Its result is checkpointed to shared storage
and read back, so losing an executor requires recomputing at most one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnrisk.llm import bpe
from returnrisk.llm.decontamination import decontaminate
from returnrisk.llm.lines import remove_boilerplate
from returnrisk.llm.minhash import drop_near_duplicates
from returnrisk.llm.queries import TOXICITY_THRESHOLD, read_table, train_toxicity_model
from returnrisk.llm.toxicity import score_toxicity
from returnrisk.session import build_session, stage_as_parquet

# Input columns of every stage, and output columns of all but the last. Other columns are ignored.
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _apply_clean_text(docs: DataFrame) -> DataFrame:
    n_chars = F.expr("if(clean_text <=> text, n_chars, bigint(length(clean_text)))")
    return docs.withColumns({"n_chars": n_chars, "text": F.col("clean_text")}).select(
        *COLUMNS
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or higher. Null text is scored as empty."""
    scored = score_toxicity(docs.select(*COLUMNS), train_toxicity_model(spark, sf_dir))
    return scored.filter(F.col("toxicity") < TOXICITY_THRESHOLD).select(*COLUMNS)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and drop boilerplate-only documents.

    Documents that were already blank are kept. Duplicates retain their body text regardless of how
    many sources contain them, so that the deduplication stage can keep one copy.
    """
    cleaned = remove_boilerplate(docs.select(*COLUMNS))
    is_unchanged = F.size("removed_lines") == 0
    has_words = F.col("clean_text").rlike(r"\S")
    return _apply_clean_text(cleaned.filter(is_unchanged | has_words))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest ID. Texts without words never match."""
    return drop_near_duplicates(docs.select(*COLUMNS))


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that overlap the benchmark and drop fully contaminated documents.

    Documents that had no words to begin with are kept.
    """
    annotated = decontaminate(
        docs.select(*COLUMNS), read_table(spark, sf_dir, "benchmark")
    )
    return _apply_clean_text(annotated.filter("n_hit = 0 OR n_hit < n_words"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and check that decoding restores it. Null text yields no tokens."""
    return bpe.round_trip(docs.select(*COLUMNS), bpe.Vocabulary.load(spark)).selectExpr(
        *("doc_id", "lang", "source", "token_ids"),
        "bigint(size(token_ids)) AS n_tokens",
        "decoded_text = coalesce(text, '') AS round_trips",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", strip_boilerplate),
    ("minhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", cut_benchmark_passages),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the documents in ``sf_dir``. Empty input yields an empty result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage_as_parquet(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "input", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the tokens")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.input).write.parquet(
        arguments.output
    )
