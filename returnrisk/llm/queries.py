"""Report queries for each operator, called as ``query(spark, folder)``, with one row per document.

``folder`` contains the Parquet tables ``documents``, ``pages``, ``benchmark`` and ``labels``. Large
values are reported as SHA-256 digests so that runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from returnrisk.llm import bpe, pii, quality
from returnrisk.llm.decontamination import decontaminate
from returnrisk.llm.extraction import extract_main_text
from returnrisk.llm.licenses import scan_licenses
from returnrisk.llm.lines import remove_boilerplate
from returnrisk.llm.minhash import near_duplicate_classes
from returnrisk.llm.substrings import remove_repeated_spans
from returnrisk.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

# Selects the 20% of documents held out for evaluating the classifier.
HOLDOUT_CONDITION = "crc32(cast(doc_id AS string)) % 5 = 0"
TOXICITY_THRESHOLD = 0.5


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def _format_distinct_values(values: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(values)), ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report counts and a digest of rule-based PII spans, plus all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    def count_rule_spans(kind: str) -> Column:
        return F.size(F.filter(rule_spans, lambda span: span.kind == kind)).cast(
            "bigint"
        )

    rule_spans = F.filter("spans", lambda span: span.origin == "rule")
    return pii.find_personal_data(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(count_rule_spans(kind).alias(f"n_{kind}") for kind in pii.PII_RULES),
        F.sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(rule_spans)).cast("bigint").alias("n_contextual"),
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Report marker phrase positions, detected licenses and the best template match score."""
    docs = read_table(spark, folder, "documents")
    return scan_licenses(docs.select("doc_id", "text"), keep_text=False).select(
        "doc_id",
        "n_words",
        F.size("markers").cast("bigint").alias("n_base"),
        F.array_min("markers.start").cast("bigint").alias("first_word"),
        F.array_max("markers.start").cast("bigint").alias("last_word"),
        _format_distinct_values(F.col("markers.label")).alias("base_labels"),
        _format_distinct_values(F.concat("markers.label", "licenses.label")).alias(
            "labels"
        ),
        F.coalesce(F.array_max("licenses.score"), F.lit(0.0)).alias("score"),
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's duplicate spans of 35+ words and a digest of the remaining text."""
    deduped_df = remove_repeated_spans(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    normalized_text = F.regexp_replace(
        F.coalesce("clean_text", F.lit("")), r"\s{2,}|[\t-\r]", " "
    )
    digest = F.sha2(F.trim(normalized_text), 256).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_words", "n_removed", digest, "spans")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove boilerplate lines shared by at least 10 sources and 10 near-duplicate clusters."""
    return remove_boilerplate(read_table(spark, folder, "documents")).selectExpr(
        "doc_id", "bigint(size(removed_lines)) AS n_removed", "clean_text AS text"
    )


TEXT_WITHOUT_BOILERPLATE_SQL = r"""
WITH RECURSIVE texts AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY text) AS id, text, list(DISTINCT source) AS sources
  FROM documents WHERE text IS NOT NULL GROUP BY text),
folded AS (
  SELECT id, regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^ \t-\r]+') AS own
  FROM texts),
words AS (
  SELECT id, len(own) AS n_words, unnest(own) AS word, generate_subscripts(own, 1) AS place
  FROM folded),
shingles AS (
  SELECT DISTINCT id, concat_ws(' ', word, lead(word, 1) OVER onward, lead(word, 2) OVER onward,
                                lead(word, 3) OVER onward, lead(word, 4) OVER onward) AS shingle
  FROM words WINDOW onward AS (PARTITION BY id ORDER BY place)
  QUALIFY place <= greatest(n_words - 4, 1)),
sized AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY id) AS size FROM shingles),
links AS MATERIALIZED (
  SELECT a.id, b.id AS other FROM sized a JOIN sized b USING (shingle)
  GROUP BY a.id, b.id, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
reached AS (
  SELECT id, other FROM links
  UNION SELECT reached.id, links.other FROM reached JOIN links ON reached.other = links.id),
classes AS (SELECT id, min(other) AS component FROM reached GROUP BY id),
lines AS (
  SELECT id, unnest(string_split(text, chr(10))) AS line,
         generate_subscripts(string_split(text, chr(10)), 1) AS number
  FROM texts),
keyed AS (
  SELECT *, regexp_replace(line, '^[ \t\v\f\r]+|[ \t\v\f\r]+$', '', 'g') AS key,
         len(regexp_extract_all(line, '[^ \t-\r]+')) AS n_words
  FROM lines),
sited AS (SELECT id, unnest(sources) AS source FROM texts),
common AS (
  SELECT key FROM keyed JOIN classes USING (id) JOIN sited USING (id) WHERE key <> ''
  GROUP BY key HAVING count(DISTINCT source) >= 10 AND count(DISTINCT component) >= 10),
marked AS (
  SELECT keyed.*, common.key IS NOT NULL AS shared FROM keyed LEFT JOIN common USING (key)),
judged AS (
  SELECT *, shared AND (n_words <= 25 OR sum(if(shared AND n_words > 25, n_words, 0)) OVER whole
                                         <= sum(if(shared, 0, n_words)) OVER whole) AS goes
  FROM marked WINDOW whole AS (PARTITION BY id)),
cleaned AS (
  SELECT id, count(*) FILTER (goes) AS n_removed,
         coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT goes), '') AS clean_text
  FROM judged GROUP BY id)
SELECT doc_id, coalesce(n_removed, 0) AS n_removed, clean_text AS text
FROM documents LEFT JOIN texts USING (text) LEFT JOIN cleaned USING (id)
"""


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report the words in each document covered by benchmark 10-grams, and the matched items."""
    docs, benchmark_df = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontaminate(docs, benchmark_df).selectExpr(
        *("doc_id", "n_words", "n_hit"),
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "spans",
    )


def minhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's near-duplicate cluster and whether it is the copy to keep."""
    return near_duplicate_classes(read_table(spark, folder, "documents"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's quality metrics, failure bitmask and standard policy decision."""
    quality_df = quality.apply_policy(
        quality.evaluate_rules(read_table(spark, folder, "documents"))
    )
    return quality_df.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~quality.MINIMAL_POLICY.keeps(F.col("failures"))).alias("base_failed"),
        *("kept", "failures", "policy"),
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's token count and digests of its token IDs and decoded text."""
    docs = read_table(spark, folder, "documents")
    vocabulary = bpe.Vocabulary.load(spark)
    return bpe.round_trip(docs, vocabulary, packed=True).selectExpr(
        "doc_id",
        "length(token_ids) DIV 4 AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded_text, 256) AS decoded_sha256",
    )


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    return extract_main_text(read_table(spark, folder, "pages")).selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def train_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train the toxicity classifier on the labeled documents, excluding the holdout set."""
    train_labels_df = read_table(spark, folder, "labels").filter(
        f"NOT ({HOLDOUT_CONDITION})"
    )
    return fit_toxicity(read_table(spark, folder, "documents"), train_labels_df)


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's toxicity score, predicted label and holdout flag."""
    scored_df = score_toxicity(
        read_table(spark, folder, "documents"), train_toxicity_model(spark, folder)
    )
    return scored_df.selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "toxicity AS score",
        f"int(toxicity >= {TOXICITY_THRESHOLD}) AS predicted",
    )


REPORTS = (
    personal_data,
    license_scan,
    substring_dedup,
    line_dedup,
    benchmark_decontamination,
    minhash_near_dedup,
    quality_rules,
    bpe_round_trip,
    html_extraction,
    toxicity,
)
