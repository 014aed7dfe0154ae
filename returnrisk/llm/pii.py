"""Detect PII with rules and context-based bootstrapping, using only Spark SQL.

Regex rules with validators find email addresses, IP addresses, card numbers and phone numbers.
The seeds are these matches, values that follow a keyword such as ``password:``, and any values the
caller supplies. The words around an identifier form its context patterns. On the bipartite graph of
patterns and values, each pattern is scored by the known values it covers. High-confidence patterns
then label new values, which are used to rescore the patterns (after Agichtein and Gravano, 2000).
Finally, every occurrence of a known value is annotated.
"""

import itertools
import operator
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnrisk.functions.columns import named_columns
from returnrisk.llm.frames import join_annotations, document_key, let, text_or_empty
from returnrisk.operators.joins import lookup_join
from returnrisk.session import materialize, stage_as_parquet


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        def add_digit(acc: Column, position: Column) -> Column:
            digit = F.ascii(F.substr(digits, -position, F.lit(1))) - ord("0")
            doubled = 2 * digit - F.when(digit > 4, 9).otherwise(0)
            return acc + F.when(position % 2 == 0, doubled).otherwise(digit)

        checksum = F.aggregate(
            F.sequence(F.lit(1), F.length(digits)), F.lit(0), add_digit
        )
        return F.when(F.length(digits).between(16, 19), checksum % 10 == 0).otherwise(
            False
        )

    return let(_extract_digits(value), passes_luhn)


class PiiRule(NamedTuple):
    """The regex for one kind of PII, and the validator that its matches must pass."""

    pattern: str
    check: Callable[[Column], Column]


# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on long runs.
PII_RULES = {
    "email": PiiRule(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    "ip": PiiRule(
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda value: F.forall(
            F.split(value, r"\."), lambda octet: octet.cast("double") <= 255
        ),
    ),
    "card": PiiRule(r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    "phone": PiiRule(
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(8, 15),
    ),
}
# An identifier after one of these keywords and a colon or equals sign is a seed of that kind.
CONTEXT_KEYWORDS = {
    "secret": "password|passwd|secret|token|api[ _-]?key|access[ _-]?key",
    "account": "iban|account (?:number|no)",
    "id": "ssn|social security number|passport(?: number| no)?|tax id",
}
# Candidate identifiers: groups of digits, or six or more characters including a digit or an @.
IDENTIFIER_PATTERN = (
    r"(?<![\p{L}\p{N}_@.+/%-])(?:\+?\(?[0-9][0-9 ().-]{4,30}[0-9](?![\p{L}\p{N}@])"
    r"|(?=[A-Za-z_.+/%-]*+[0-9@])[A-Za-z0-9][A-Za-z0-9_@.+/%-]{4,}[A-Za-z0-9])"
)
# Negative examples: dates, and numbers that look like cards or IP addresses but fail validation.
NON_PII_PATTERN = (
    r"^(?:\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4}|\d{16,19}|\d+\.\d+\.\d+\.\d+)$"
)

_CONTEXT_CHARACTERS = 48
_SCAN_BLOCK_SIZE = 64
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, origin: string, confidence: double>>"


@dataclass(frozen=True)
class BootstrapSettings:
    """Settings for bootstrapping PII values from context patterns.

    A pattern is trusted if the lower bound on its precision is at least ``min_confidence``. Values
    of another kind count as full negatives, and unknown values are weighted by ``unknown_weight``.
    Bootstrapping runs until no new values are found, unless capped by ``iterations``. A learned
    value's support for a pattern is weighted by its own confidence, which limits semantic drift.
    """

    iterations: int | None = None
    min_confidence: float = 0.7
    unknown_weight: float = 0.25


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of integers, in blocks to avoid an array copy per element."""

    def fold(chunk: Column, initial: Column) -> Column:
        return F.aggregate(chunk, initial, lambda acc, value: combine(acc, value))

    def scan(values: Column) -> Column:
        def append_block_prefix(prefixes: Column, block: Column) -> Column:
            return F.array_append(
                prefixes,
                fold(
                    F.slice(values, block * _SCAN_BLOCK_SIZE + 1, _SCAN_BLOCK_SIZE),
                    prefixes[block],
                ),
            )

        def compute_prefix(prefixes: Column, i: Column) -> Column:
            chunk = F.slice(
                values, i - i % _SCAN_BLOCK_SIZE + 1, i % _SCAN_BLOCK_SIZE + 1
            )
            return fold(chunk, prefixes[(i / _SCAN_BLOCK_SIZE).cast("int")])

        blocks = F.sequence(F.lit(0), (F.size(values) / _SCAN_BLOCK_SIZE).cast("int"))
        prefixes = F.aggregate(blocks, F.array(F.lit(0)), append_block_prefix)
        return let(
            prefixes,
            lambda prefixes: F.transform(
                values, lambda _, i: compute_prefix(prefixes, i)
            ),
        )

    return let(values, scan)


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost, non-overlapping matches as (value, start, end, before, after)."""

    def locate_matches(segments: Column) -> Column:
        values = segments["values"]
        gaps = segments["gaps"]
        offset_deltas = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )

        def build_match_structs(end_offsets: Column) -> Column:
            return F.transform(
                values,
                lambda value, i: F.struct(
                    value.alias("value"),
                    (end_offsets[i] - F.length(value)).alias("start"),
                    end_offsets[i].alias("end"),
                    F.right(gaps[i], F.lit(_CONTEXT_CHARACTERS)).alias("before"),
                    F.left(gaps[i + 1], F.lit(_CONTEXT_CHARACTERS)).alias("after"),
                ),
            )

        return let(_prefix_scan(offset_deltas, operator.add), build_match_structs)

    def split_and_locate(values: Column) -> Column:
        gaps = F.when(F.size(values) > 0, F.split(text, pattern))
        return let(F.struct(values.alias("values"), gaps.alias("gaps")), locate_matches)

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), split_and_locate)


def _find_rule_spans(text: Column, kind: str) -> Column:
    rule = PII_RULES[kind]
    return F.transform(
        F.filter(
            _find_matches(text, rule.pattern), lambda match: rule.check(match["value"])
        ),
        lambda match: F.struct(
            F.lit(kind), match["start"], match["end"], F.lit("rule"), F.lit(1.0)
        ),
    ).cast(_SPANS_SCHEMA)


def _extract_mentions(scanned: DataFrame) -> DataFrame:
    """Return one row per candidate identifier, with its patterns and any rule or keyword label."""
    value = F.col("value")
    left_context = F.lower("before")
    rule_kinds = (
        F.when(value.rlike(rf"^(?:{rule.pattern})\z"), F.when(rule.check(value), kind))
        for kind, rule in PII_RULES.items()
    )
    keyword_kinds = (
        F.when(
            left_context.rlike(rf"""(?<![a-z])(?:{keywords})["'.]? ?[:=] ?["']?\z"""),
            kind,
        )
        for kind, keywords in CONTEXT_KEYWORDS.items()
    )
    token_regex = F.lit(r"\p{L}+|[:=#]")
    left_tokens, right_tokens = (
        F.regexp_extract_all(F.lower(side), token_regex, 0)
        for side in ("before", "after")
    )
    second_prev_token, prev_token = (
        F.try_element_at(left_tokens, F.lit(position)) for position in (-2, -1)
    )
    placeholder = F.when(value.contains("@"), " <address> ").when(
        value.rlike("[A-Za-z]"), " <code> "
    )
    base_pattern = F.concat(prev_token, placeholder.otherwise(" <number> "))
    patterns = (
        base_pattern,
        F.concat(second_prev_token, F.lit(" "), base_pattern),
        F.concat(base_pattern, F.get(right_tokens, 0)),
    )
    return scanned.select("key", F.inline("mentions")).select(
        *("key", "value", "start", "end"),
        F.coalesce(*rule_kinds).alias("rule_kind"),
        F.coalesce(*keyword_kinds).alias("cue_kind"),
        F.array_compact(F.array(*map(F.rtrim, patterns))).alias("patterns"),
    )


def _build_seeds(mentions: DataFrame, user_seeds: DataFrame | None) -> DataFrame:
    """Return seeds as (value, kind, origin, confidence). Negative examples have a null kind."""
    labels = mentions.filter(
        F.coalesce("rule_kind", "cue_kind").isNotNull()
        | F.col("value").rlike(NON_PII_PATTERN)
    )
    labels = labels.selectExpr(
        "value",
        "coalesce(rule_kind, cue_kind) AS kind",
        "nvl2(rule_kind, 1, nvl2(cue_kind, 2, 3)) AS rank",
    )
    if user_seeds is not None:
        labels = labels.union(
            user_seeds.selectExpr("value", "kind", "0").filter("value IS NOT NULL")
        )
    top_labels = labels.groupBy("value").agg(
        *named_columns(kind="min(struct(rank, kind)).kind")
    )
    return top_labels.selectExpr("*", "'seed' AS origin", "1D AS confidence")


def _select_trusted_patterns(
    edges: DataFrame, known_values: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Return (pattern, kind, confidence) for patterns that meet the confidence threshold.

    Confidence is the Wilson score lower bound (z = 2) for the pattern's best-supported kind.
    """
    pattern_stats = (
        edges.join(known_values, "value", "left")
        .groupBy("pattern", "kind")
        .agg(
            *named_columns(
                support="sum(if(kind IS NULL, 0, cast(confidence AS decimal(7, 6))))",
                known="count(origin)",
                unknown="count_if(origin IS NULL)",
            )
        )
        .groupBy("pattern")
        .agg(
            *named_columns(
                best="max(struct(support, kind))",
                known="sum(known)",
                unknown="sum(unknown)",
            )
        )
    )
    successes = F.col("best.support").cast("double")
    trials = F.col("known") + settings.unknown_weight * F.col("unknown")
    variance = F.try_divide(successes * (trials - successes), trials)
    lower_bound = (successes + 2 - 2 * F.sqrt(variance + 1)) / (trials + 4)
    scored = pattern_stats.select(
        "pattern", "best.kind", F.round(lower_bound, 6).alias("confidence")
    )
    return scored.filter(
        F.col("kind").isNotNull() & (F.col("confidence") >= settings.min_confidence)
    )


def _bootstrap(
    mentions: DataFrame, seeds: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Return the positive seeds plus the values discovered by trusted patterns."""
    edges = materialize(
        mentions.select(F.explode("patterns").alias("pattern"), "value").distinct()
    )
    known_values = materialize(seeds)
    for _ in itertools.islice(itertools.count(), settings.iterations):
        trusted_patterns = _select_trusted_patterns(edges, known_values, settings)
        new_values = materialize(
            lookup_join(
                edges.join(known_values, "value", "anti"),
                trusted_patterns,
                "pattern",
                how="inner",
            )
            .groupBy("value")
            .agg(*named_columns(best="max(struct(confidence, kind, pattern))"))
            .selectExpr(
                "value", "best.kind", "best.pattern AS origin", "best.confidence"
            )
        )
        if new_values.isEmpty():
            break
        known_values = known_values.unionByName(new_values)
    return known_values.filter("kind IS NOT NULL")


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``spans`` of (kind, start, end, origin, confidence), in code points, end exclusive.

    ``origin`` is ``rule``, ``seed`` or the pattern that discovered the value. Spans are sorted by
    kind, with the ``PII_RULES`` kinds first, and then by start; spans of different kinds may
    overlap. ``seeds`` can supply extra (value, kind) pairs, with a null kind for non-PII values.
    Confidence ties between kinds go to the one that sorts last alphabetically.

    Null and empty texts have no spans. Each value counts once per pattern, so duplicates add no
    evidence. Duplicate rows get identical spans, and ids may be null or repeated.
    """
    doc_key = document_key(id_column, text_column)
    text = F.col("text")
    texts = docs.select(doc_key.alias("key"), text_or_empty(text_column).alias("text"))
    scanned = texts.filter(text.rlike("[0-9@]")).select(
        "key",
        F.concat(*(_find_rule_spans(text, kind) for kind in PII_RULES)).alias("spans"),
        _find_matches(text, IDENTIFIER_PATTERN).alias("mentions"),
    )
    scanned = stage_as_parquet(scanned, "identifiers")
    mentions = stage_as_parquet(_extract_mentions(scanned), "mentions")
    known_values = _bootstrap(mentions, _build_seeds(mentions, seeds), settings)

    rule_spans = scanned.select("key", F.inline("spans"))
    learned_spans = (
        mentions.filter("rule_kind IS NULL")
        .join(known_values, "value")
        .select(*rule_spans.columns)
    )
    rule_position = F.array_position(F.lit(list(PII_RULES)), F.col("kind"))
    sortable_span = F.struct(
        rule_position == 0,
        rule_position,
        F.struct(*rule_spans.columns[1:]).alias("span"),
    )
    spans = (
        rule_spans.union(learned_spans)
        .groupBy("key")
        .agg(F.sort_array(F.collect_set(sortable_span))["span"])
    )
    docs, annotation_column = join_annotations(docs, doc_key, spans)
    return docs.withColumn(
        "spans", F.coalesce(annotation_column, F.array().cast(_SPANS_SCHEMA))
    ).drop(annotation_column)


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with ``[kind]``. Overlapping spans are merged."""

    def replace_spans(spans: Column) -> Column:
        def join_segments(max_ends: Column) -> Column:
            def build_segment(span: Column, i: Column) -> Column:
                gap_length = span["start"] - max_ends[i]
                gap_text = F.substr(text, max_ends[i] + 1, gap_length)
                return F.when(
                    gap_length >= 0,
                    F.concat(gap_text, F.lit("["), span["kind"], F.lit("]")),
                )

            suffix = F.substr(text, F.element_at(max_ends, -1) + 1)
            return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

        return let(
            F.array_prepend(_prefix_scan(spans["end"], F.greatest), 0), join_segments
        )

    fields = ("start", "end", "kind")
    sortable_spans = F.transform(
        spans, lambda span: F.struct(*(span[name].alias(name) for name in fields))
    )
    return let(F.sort_array(sortable_spans), replace_spans)
