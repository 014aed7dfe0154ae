"""Remove boilerplate: lines that appear on many distinct sites.

Raw line frequency is a poor signal, since one site may repeat an article many times, so lines are
scored by distinct site count instead. The count is estimated with a HyperLogLog sketch per line,
which has a fixed size however common the line is and merges before and after the shuffle. Only
lines whose estimate is too close to the threshold to be reliable are counted exactly.

A mirrored article can appear on as many sites as a navigation menu, so a line must also appear in
the same minimum number of unrelated texts. Exact and near duplicates of a text count as one.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnrisk.llm.frames import (
    join_annotations,
    broadcast_if_small,
    column,
    document_key,
    let,
    text_or_empty,
    with_struct_fields,
)
from returnrisk.llm.minhash import near_duplicate_classes
from returnrisk.operators.joins import lookup_join
from returnrisk.session import stage_as_parquet

# Estimates within this many standard errors of the threshold fall back to an exact count.
ERROR_MARGIN_SIGMAS = 6
# A line with more words than this is a paragraph, and may be part of a document's body.
MIN_PARAGRAPH_WORDS = 25
_TRIM_CHARS = " \t\x0b\x0c\r"


def _explode_line_hashes(
    docs: DataFrame, text_column: str, owner_key: Column
) -> DataFrame:
    """Return (owner, number, line_hash) for every non-blank line."""
    trimmed_line = F.btrim("line", F.lit(_TRIM_CHARS))
    return (
        docs.select(owner_key.alias("owner"), text_or_empty(text_column).alias("text"))
        .select("owner", F.posexplode(F.split("text", "\n")).alias("number", "line"))
        .filter(trimmed_line != "")
        .select("owner", "number", F.xxhash64(trimmed_line).alias("line_hash"))
    )


def _find_line_occurrences(
    docs: DataFrame, text_column: str, owner_key: Column, lines: DataFrame
) -> DataFrame:
    """Return (owner, number, line_hash) for every occurrence of the given ``lines``."""
    line_hashes = broadcast_if_small(lines.select("line_hash"), lines.count())
    return _explode_line_hashes(docs, text_column, owner_key).join(
        line_hashes, "line_hash", "semi"
    )


def boilerplate_lines(
    docs: DataFrame,
    min_sites: int = 10,
    site_column: str = "source",
    text_column: str = "text",
    precision: int = 10,
) -> DataFrame:
    """Return (line_hash, n_sites, exact) for lines that appear on at least ``min_sites`` sites.

    Lines are trimmed and compared by a 64-bit hash. Null sites are not counted. Each sketch has
    2 ** ``precision`` registers; a lower precision only sends more lines to the exact count.
    ``exact`` indicates whether ``n_sites`` was counted or estimated. The result includes lines from
    mirrored articles; use ``exclude_mirrored_lines`` to filter them out.
    """
    if min_sites < 1:
        raise ValueError("min_sites must be at least 1")
    margin = 1 + min_sites * ERROR_MARGIN_SIGMAS * 1.04 / math.sqrt(2**precision)
    docs_with_site = docs.filter(column(site_column).isNotNull())
    occurrences = _explode_line_hashes(
        docs_with_site, text_column, F.xxhash64(column(site_column))
    )
    approx_site_count = F.hll_sketch_estimate(
        F.hll_sketch_agg("owner", precision)
    ).alias("n_sites")
    site_counts = occurrences.groupBy("line_hash").agg(approx_site_count)
    site_counts = stage_as_parquet(
        site_counts.filter(F.col("n_sites") >= min_sites - margin), "line-spread"
    )

    is_above_margin = F.col("n_sites") > min_sites + margin
    borderline_lines = site_counts.filter(~is_above_margin).select("line_hash")
    exact_counts = (
        occurrences.select("line_hash", "owner")
        .distinct()
        .join(
            broadcast_if_small(borderline_lines, borderline_lines.count()),
            "line_hash",
            "semi",
        )
        .groupBy("line_hash")
        .agg(F.count("*").alias("n_sites"), F.lit(True).alias("exact"))
        .filter(F.col("n_sites") >= min_sites)
    )
    approx_counts = site_counts.filter(is_above_margin).withColumn(
        "exact", F.lit(False)
    )
    return stage_as_parquet(approx_counts.unionByName(exact_counts), "boilerplate")


def exclude_mirrored_lines(
    lines: DataFrame, docs: DataFrame, min_texts: int = 10, text_column: str = "text"
) -> DataFrame:
    """Keep the ``lines`` found in at least ``min_texts`` near-duplicate clusters of ``docs``."""
    if lines.isEmpty():
        return lines
    text = text_or_empty(text_column)
    text_hash = F.xxhash64(text)
    texts = docs.select(text_hash.alias("owner"), text.alias("text"))
    clusters = near_duplicate_classes(texts, id_column="owner").select(
        "owner", "component_id"
    )
    occurrences = (
        _find_line_occurrences(docs, text_column, text_hash, lines)
        .select("line_hash", "owner")
        .distinct()
    )
    common_lines = (
        lookup_join(occurrences, clusters.distinct(), "owner")
        .groupBy("line_hash")
        .agg(F.count_distinct("component_id").alias("n_texts"))
        .filter(F.col("n_texts") >= min_texts)
    )
    return stage_as_parquet(
        lines.join(common_lines, "line_hash", "semi"), "unmirrored-lines"
    )


def remove_lines(
    docs: DataFrame,
    lines_to_remove: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``clean_text`` without ``lines_to_remove``, and their line numbers as ``removed_lines``.

    ``lines_to_remove`` comes from ``boilerplate_lines`` and ``exclude_mirrored_lines``, run on this
    corpus or another. If the matched paragraphs together contain more words than would remain,
    they are treated as the document body and kept.
    """
    doc_key = document_key(id_column, text_column)
    matches = stage_as_parquet(
        _find_line_occurrences(docs, text_column, doc_key, lines_to_remove).drop(
            "line_hash"
        ),
        "boilerplate-hits",
    )
    line_numbers = matches.groupBy("owner").agg(F.sort_array(F.collect_set("number")))
    docs, annotation_column = join_annotations(
        docs, doc_key, broadcast_if_small(line_numbers, matches.count())
    )

    text = column(text_column)
    removed_lines = F.col(annotation_column)
    docs = docs.withColumn(
        annotation_column,
        F.when(
            removed_lines.isNotNull(), _exclude_body_paragraphs(text, removed_lines)
        ),
    )
    result = F.struct(
        F.coalesce(removed_lines, F.array().cast("array<int>")).alias("removed_lines"),
        F.when(removed_lines.isNull(), text)
        .otherwise(_drop_line_numbers(text, removed_lines))
        .alias("clean_text"),
    )
    return with_struct_fields(docs, result).drop(annotation_column)


def _exclude_body_paragraphs(text: Column, line_numbers: Column) -> Column:
    """Drop paragraphs from ``line_numbers`` if they total more words than the unlisted lines."""

    def count_words(segment: Column) -> Column:
        return F.regexp_count(segment, F.lit(r"\S+"))

    def sum_counts(counts: Column) -> Column:
        return F.aggregate(counts, F.lit(0), lambda acc, count: acc + count)

    def select_removable(counts: Column) -> Column:
        paragraph_words = sum_counts(
            F.filter(counts, lambda count: count > MIN_PARAGRAPH_WORDS)
        )
        short_lines = F.filter(
            line_numbers, lambda _, i: counts[i] <= MIN_PARAGRAPH_WORDS
        )
        return F.when(
            (paragraph_words > 0)
            & (paragraph_words > count_words(text) - sum_counts(counts)),
            short_lines,
        ).otherwise(line_numbers)

    def count_words_per_line(lines: Column) -> Column:
        return F.transform(
            line_numbers, lambda line_number: count_words(lines[line_number])
        )

    return let(let(F.split(text, "\n"), count_words_per_line), select_removable)


def _drop_line_numbers(text: Column, line_numbers: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_numbers, lambda line_number: lines[line_number]), "\n"
        )

    return let(F.split(text, "\n"), join_remaining)


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 10,
    site_column: str = "source",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``clean_text`` without lines found on ``min_sites`` or more sites, and ``removed_lines``.

    A line must also appear in ``min_sites`` unrelated texts, so duplicates keep their content. It
    is then removed wherever it is not part of the body (see ``remove_lines``); all other lines,
    including blank ones, are unchanged. Line numbers start at 0. Null text stays null, and text
    made up only of short boilerplate lines becomes empty. Documents without a site are cleaned but
    do not add to site counts. Duplicate rows do not affect counts, and ids may be null or repeated.
    """
    candidate_lines = boilerplate_lines(docs, min_sites, site_column, text_column)
    lines_to_remove = exclude_mirrored_lines(
        candidate_lines, docs, min_sites, text_column
    )
    return remove_lines(docs, lines_to_remove, id_column, text_column)
