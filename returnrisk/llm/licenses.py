"""Detect licences with a positional inverted index of their rare words, using only Spark SQL.

One pass over the corpus computes the IDF of each licence word. The index stores the positions of
each template's rarest words. A document's words are looked up in the index, and each hit gives a
candidate start position for a template. Candidates are scored by comparing the template's words
with the document's at the same relative positions, and must also contain the template's key
phrases. The index size depends only on the templates, and matching requires no shuffle.
"""

import json
import math
import operator
import re
import string
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnrisk.llm.frames import column, let, text_or_empty, with_struct_fields
from returnrisk.llm.license_templates import Template, standard_templates
from returnrisk.llm.words import ALPHANUMERIC
from returnrisk.session import stage_as_parquet

# Phrases that are reported at every occurrence, mapped to their labels.
MARKERS = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

_WORD = ALPHANUMERIC + "+"
# Listed individually: Java regex uses a lookup table for single characters but tests ranges in turn.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not re.match(_WORD, chr(code))
)
_ASCII_CASE_FOLD = string.ascii_uppercase, string.ascii_lowercase
_TEMPLATES_SCHEMA = (
    "array<struct<label: string, words: array<string>, weights: array<double>,"
    " phrases: array<array<string>>>>"
)
_POSTINGS_SCHEMA = "map<string, array<struct<template: int, position: int>>>"


@dataclass(frozen=True)
class LicenseIndex:
    """Templates with normalised per-word IDF weights, and posting lists for their rare words."""

    templates: list[dict]
    postings: dict[str, list[dict]]
    min_coverage: float


def _tokenize(text: str) -> list[str]:
    return re.findall(_WORD, text.translate(str.maketrans(*_ASCII_CASE_FOLD)))


def _words(text_column: str) -> Column:
    lowercased = F.translate(text_or_empty(text_column), *_ASCII_CASE_FOLD)
    return F.array_remove(F.split(lowercased, f"[{_SEPARATORS}]+"), "")


def _json_literal(value, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), schema)


def _compute_idf(
    docs: DataFrame, vocabulary: list[str], text_column: str
) -> dict[str, float]:
    """Compute each word's smoothed IDF, using an empty-string sentinel to count the documents."""
    vocab_words = F.array_intersect(
        _words(text_column), _json_literal(vocabulary, "array<string>")
    )
    words_df = docs.select(F.explode(F.array_append(vocab_words, "")).alias("word"))
    doc_freq = defaultdict(int, words_df.groupBy("word").count().collect())
    return {
        word: 1 + math.log((1 + doc_freq[""]) / (1 + doc_freq[word]))
        for word in vocabulary
    }


def build_index(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    min_coverage: float = 0.7,
    text_column: str = "text",
) -> LicenseIndex:
    """Index each of ``templates`` by the words that are rarest in ``docs``.

    A match must cover ``min_coverage`` of a template's total IDF weight. Words are indexed rarest
    first until the remaining weight falls below that, so every match contains an indexed word.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("min_coverage must be above 0 and at most 1")
    templates = standard_templates() if templates is None else templates
    template_words = [_tokenize(template.text) for template in templates]
    idf = _compute_idf(docs, sorted(set().union(*template_words)), text_column)
    entries, postings = [], defaultdict(list)
    for template_id, (template, words) in enumerate(zip(templates, template_words)):
        total_idf = sum(idf[word] for word in words)
        weights, unindexed_weight = [idf[word] / total_idf for word in words], 1.0
        for position in sorted(range(len(words)), key=lambda i: -weights[i]):
            if unindexed_weight >= min_coverage - 1e-6:
                postings[words[position]].append(
                    {"template": template_id, "position": position}
                )
                unindexed_weight -= weights[position]
        phrases = [
            [f" {' '.join(_tokenize(variant))} " for variant in phrase.split("|")]
            for phrase in template.key_phrases
        ]
        entries.append(
            {
                "label": template.label,
                "words": words,
                "weights": weights,
                "phrases": phrases,
            }
        )
    return LicenseIndex(entries, dict(postings), min_coverage)


def _find_markers(words: Column, hits: Column) -> Column:
    """Return (start, label) for every occurrence of a marker phrase."""

    def marker_at(start: Column) -> Column:
        def matches_phrase(phrase: str) -> Column:
            conditions = (
                F.get(words, start + i) == word for i, word in enumerate(phrase.split())
            )
            return reduce(operator.and_, conditions)

        label = F.coalesce(
            *(
                F.when(matches_phrase(phrase), label)
                for phrase, label in MARKERS.items()
            )
        )
        return F.struct(start.alias("start"), label.alias("label"))

    return F.filter(
        F.transform(hits, marker_at), lambda marker: marker["label"].isNotNull()
    )


def _match_licenses(
    words: Column, hits: Column, index: LicenseIndex, slack: int
) -> Column:
    """Return (label, score, start) for the best verified match of each licence."""
    templates = _json_literal(index.templates, _TEMPLATES_SCHEMA)
    postings = _json_literal(index.postings, _POSTINGS_SCHEMA)

    def get_candidates(hit: Column) -> Column:
        return F.transform(
            F.try_element_at(postings, words[hit]),
            lambda posting: F.struct(
                posting["template"].alias("template"),
                (hit - posting["position"]).alias("start"),
            ),
        )

    def verify(candidate: Column) -> Column:
        template = templates[candidate["template"]]
        start = candidate["start"]

        def slice_with_slack(offset: Column, size: Column | int) -> Column:
            begin = F.greatest(offset - slack, F.lit(0))
            return F.slice(
                words, begin + 1, F.greatest(offset + size + slack - begin, F.lit(0))
            )

        def score_word(word: Column, position: Column) -> Column:
            is_aligned = F.array_contains(slice_with_slack(start + position, 1), word)
            return F.when(is_aligned, template["weights"][position]).otherwise(0.0)

        def has_key_phrases(passage: Column) -> Column:
            return F.forall(
                template["phrases"],
                lambda variants: F.exists(
                    variants, lambda variant: F.contains(passage, variant)
                ),
            )

        def match_or_null(score: Column) -> Column:
            passage = F.concat_ws(
                " ",
                F.lit(""),
                slice_with_slack(start, F.size(template["words"])),
                F.lit(""),
            )
            match = F.struct(
                template["label"].alias("label"),
                score.alias("score"),
                F.greatest(start, F.lit(0)).alias("start"),
            )
            return F.when(
                (score >= index.min_coverage) & let(passage, has_key_phrases), match
            )

        coverage = F.aggregate(
            F.transform(template["words"], score_word),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )
        return let(F.round(coverage, 6), match_or_null)

    def keep_best_per_label(matches: Column) -> Column:
        return F.filter(
            matches,
            lambda match, i: ~match["label"].eqNullSafe(F.get(matches, i + 1)["label"]),
        )

    candidates = F.flatten(F.array_compact(F.transform(hits, get_candidates)))
    return let(
        F.sort_array(F.array_compact(F.transform(candidates, verify))),
        keep_best_per_label,
    )


def _whole(words: Column) -> Column:
    return F.struct(F.size(words).alias("n_words"), words.alias("words"))


def _compact_words(words: Column) -> Column:
    """Reduce a text to the (n_words, words, present) needed for markers and standard templates.

    ``present`` lists the text's licence words, for computing IDF. ``words`` keeps them at their
    original positions and masks all other words with a dash. Every match contains a marker or its
    template's first key phrase, so ``words`` is empty unless the text has all the words of one.
    """
    templates = standard_templates()
    texts = [*MARKERS, *(text for t in templates for text in (t.text, *t.key_phrases))]
    vocabulary = sorted({word for text in texts for word in _tokenize(text)})
    phrases = {
        *MARKERS,
        *(variant for t in templates for variant in t.key_phrases[0].split("|")),
    }
    prefilter_phrases = _json_literal(
        sorted(map(_tokenize, phrases)), "array<array<string>>"
    )
    masked_words = F.transform(
        words, lambda word: F.when(word.isin(vocabulary), word).otherwise("-")
    )

    def build_struct(vocab_words: Column) -> Column:
        may_match = F.exists(
            prefilter_phrases,
            lambda phrase: F.forall(
                phrase, lambda word: F.array_contains(vocab_words, word)
            ),
        )
        return F.struct(
            F.size(words).alias("n_words"),
            F.when(may_match, masked_words).otherwise(F.array()).alias("words"),
            F.array_join(vocab_words, " ").alias("present"),
        )

    return let(
        F.array_intersect(words, _json_literal(vocabulary, "array<string>")),
        build_struct,
    )


def scan_licenses(
    docs: DataFrame,
    index: LicenseIndex | None = None,
    slack: int = 3,
    text_column: str = "text",
    keep_text: bool = True,
) -> DataFrame:
    """Add ``n_words``, ``markers`` (start, label) and ``licenses`` (label, score, start) columns.

    Positions are zero-based word offsets; ASCII case and punctuation are ignored. The score is the
    fraction of a template's IDF weight found within ``slack`` words of its expected position. Only
    the best match per licence is reported, with ties going to the last occurrence. If ``index`` is
    omitted, one is built from ``docs``. Null and empty texts have no words or matches, and
    duplicate rows get identical results.

    If ``keep_text`` is false, the text column is dropped and is tokenized only once: when an index
    has to be built, indexing and scanning both read the text's licence words, which are staged as
    Parquet in shared storage along with the other columns of ``docs``.
    """
    if index or keep_text:
        tokenized = let(_words(text_column), _whole)
        index = index or build_index(docs, text_column=text_column)
    else:
        compact_df = docs.withColumn(
            text_column, let(_words(text_column), _compact_words)
        )
        docs = stage_as_parquet(compact_df, "license-words")
        tokenized = column(text_column)
        index = build_index(docs.select(tokenized["present"].alias("text")))
    lookup_words = sorted({*index.postings, *(phrase.split()[0] for phrase in MARKERS)})

    def scan(text: Column) -> Column:
        words = text["words"]
        hits = F.array_compact(
            F.transform(words, lambda word, i: F.when(word.isin(lookup_words), i))
        )
        return let(
            hits,
            lambda hits: F.struct(
                text["n_words"].cast("bigint").alias("n_words"),
                _find_markers(words, hits).alias("markers"),
                _match_licenses(words, hits, index, slack).alias("licenses"),
            ),
        )

    scanned_df = with_struct_fields(docs, let(tokenized, scan))
    return scanned_df if keep_text else scanned_df.drop(text_column)
