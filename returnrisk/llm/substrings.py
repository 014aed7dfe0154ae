"""Exact substring deduplication using matching statistics over suffix automata.

Matching every document against an automaton for every part of the corpus would take quadratic time,
so the reference set is sharded by content. Each window of words has an *anchor* (a minimizer): its
n-gram with the lowest hash, which identical windows share. Consecutive windows with the same anchor
form a *segment*. The reference set contains the distinct segments whose anchor occurs more than
once. Each anchor maps to one shard, so a segment only needs to be matched against one automaton.

Shards with the most frequent passages are broadcast, subject to limits on their number and size,
and documents are matched against them map-side. The remaining shards stay in the task that builds
them and their segments are shuffled to that task, so broadcast size does not grow with the corpus.
Both paths produce the same result. Words and segments are identified by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnrisk.functions.columns import named_columns
from returnrisk.llm.frames import (
    join_annotations,
    broadcast_if_small,
    column,
    document_key,
    slice_by_bytes,
    unique_column_name,
    make_text_udf,
    text_or_empty,
    rebatch_by_key,
    with_struct_fields,
)
from returnrisk.llm.suffix_automaton import SuffixAutomaton
from returnrisk.llm.words import (
    RollingHashes,
    TokenizedTexts,
    coverage_mask,
    lengths_to_offsets,
    concat_ranges,
)
from returnrisk.session import materialize, stage_as_parquet

BatchIterator = Iterator[pa.RecordBatch]

_SEGMENT_KEYS = ["anchor", "content"]
_OCCURRENCES_SCHEMA = "anchor bigint, content bigint, key binary, start int, size int"
_EXCERPTS_SCHEMA = "anchor bigint, content bigint, copies bigint, skipped int, route bigint, text string"
_AUTOMATA_SCHEMA = (
    "anchors array<bigint>, alphabet array<bigint>, edges array<bigint>, targets array<int>,"
    " links array<int>, lengths array<int>, repeated array<boolean>"
)
_RESULT_SCHEMA = (
    "n_words bigint, n_removed bigint, spans array<struct<start: bigint, end: bigint>>,"
    " clean_text string"
)
# A segment's windows are encoded as a bitmask that must fit in a non-negative int64.
_MAX_WINDOWS_PER_SEGMENT = 63
# Bytes of text per vectorized batch when matching against the broadcast automata.
_STREAMED_BYTES = 4 << 20


@dataclass(frozen=True)
class SubstringSettings:
    """Settings for substring deduplication. Repeats of at least ``window`` words are removed.

    The other settings only affect performance. Each automaton indexes about ``shard_words`` words
    at roughly 50 bytes per word, and at most ``broadcast_shards`` automata are broadcast.
    """

    window: int = 35
    shard_words: int = 100_000
    broadcast_shards: int = 8

    def __post_init__(self):
        if not 0 < self.window <= self.shard_words or self.broadcast_shards < 0:
            raise ValueError(
                "window must be from 1 to shard_words, and broadcast_shards 0 or more"
            )

    @property
    def anchor_words(self) -> int:
        return max(1, self.window // 3, self.window - _MAX_WINDOWS_PER_SEGMENT + 1)

    @property
    def crowd_words(self) -> int:
        """Skew threshold: the maximum words one anchor's distinct segments may add to a shard."""
        return self.shard_words // 4


class _Segments:
    """The segments in a batch of texts. Every window belongs to exactly one segment."""

    def __init__(self, words: TokenizedTexts, settings: SubstringSettings):
        word_hashes = words.hashes()
        ngram_size = settings.anchor_words
        rolling_hashes = RollingHashes(word_hashes)
        window_starts = words.window_starts(settings.window)
        positions = np.arange(max(len(words) - ngram_size + 1, 0))
        ngram_hashes = rolling_hashes.of(positions, ngram_size)
        minimizers = ngram_hashes >> 32 << 32 | positions.astype(np.uint64)
        covered = 1
        while step := min(covered, settings.window - ngram_size + 1 - covered):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered = covered + step
        anchor_positions = (minimizers[window_starts] & 0xFFFFFFFF).view(np.int64)
        boundaries = np.flatnonzero(np.diff(anchor_positions, prepend=-1))

        self.symbols = word_hashes.view(np.int64)
        self.starts = window_starts[boundaries]
        self.sizes = (
            np.diff(boundaries, append=len(window_starts)) + settings.window - 1
        )
        self.anchors = ngram_hashes[anchor_positions[boundaries]].view(np.int64)
        self.contents = rolling_hashes.of(self.starts, self.sizes).view(np.int64)


def _find_repeated_windows(
    automaton: SuffixAutomaton, symbols: np.ndarray, sizes: np.ndarray, window: int
) -> np.ndarray:
    """Return one bitmask per segment, with bit i set if the automaton finds window i repeated."""
    match_ends = np.flatnonzero(automaton.matching_statistics(symbols, sizes) >= window)
    offsets = lengths_to_offsets(sizes)
    masks = np.zeros(len(sizes), np.int64)
    segment_idx = np.searchsorted(offsets, match_ends, side="right") - 1
    np.add.at(masks, segment_idx, 1 << (match_ends - offsets[segment_idx] - window + 1))
    return masks


def _list_occurrences(
    settings: SubstringSettings, batches: BatchIterator
) -> BatchIterator:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            words = TokenizedTexts(batch["text"][row_slice])
            segments = _Segments(words, settings)
            doc_idx = words.owner_of(segments.starts)
            yield pa.record_batch(
                {
                    "anchor": segments.anchors,
                    "content": segments.contents,
                    "key": batch["key"][row_slice].take(doc_idx),
                    "start": (segments.starts - words.first[doc_idx]).astype(np.int32),
                    "size": segments.sizes.astype(np.int32),
                }
            )


def _deduplicate_requests(requests: pa.RecordBatch) -> pa.RecordBatch:
    """Deduplicate rows by first segment, since each segment is requested from only one document."""
    first_hashes = pc.list_element(requests["wanted"], 0).field("content").to_numpy()
    _, unique_idx = np.unique(first_hashes, return_index=True)
    return requests if len(unique_idx) == len(requests) else requests.take(unique_idx)


def _extract_excerpts(window: int | None, batches: BatchIterator) -> BatchIterator:
    """Yield segment texts keyed by anchor or, if ``window`` is set, window texts keyed by hash."""
    for batch in map(_deduplicate_requests, batches):
        for row_slice in slice_by_bytes(batch["text"]):
            words, request_lists = (
                TokenizedTexts(batch["text"][row_slice]),
                batch["wanted"][row_slice],
            )
            requests = pa.RecordBatch.from_struct_array(request_lists.flatten())
            starts = (
                np.repeat(words.first[:-1], request_lists.value_lengths())
                + requests["start"].to_numpy()
            )
            sizes = requests["size"].to_numpy()
            partition_keys = requests["anchor"]
            offsets = np.zeros(len(requests), np.int32)
            if window:
                counts, sizes = sizes - window + 1, window
                requests = requests.take(np.repeat(np.arange(len(requests)), counts))
                starts = concat_ranges(starts, counts)
                offsets = concat_ranges(offsets, counts).astype(np.int32)
                partition_keys = (
                    RollingHashes(words.hashes()).of(starts, window).view(np.int64)
                )
            byte_slices = map(
                slice,
                words.starts[starts].tolist(),
                words.ends[starts + sizes - 1].tolist(),
            )
            texts = pa.array(
                [words.data[byte_slice] for byte_slice in byte_slices], pa.binary()
            ).view(pa.string())
            passthrough = {name: requests[name] for name in (*_SEGMENT_KEYS, "copies")}
            yield pa.record_batch(
                passthrough
                | {"skipped": offsets, "route": partition_keys, "text": texts}
            )


def _build_automaton(
    excerpts: pa.RecordBatch,
) -> tuple[SuffixAutomaton, np.ndarray, np.ndarray]:
    words = TokenizedTexts(excerpts["text"])
    symbols = words.hashes().view(np.int64)
    automaton = SuffixAutomaton.build(
        symbols, words.counts, excerpts["copies"].to_numpy()
    )
    return automaton, symbols, words.counts


def _build_shard(excerpts: pa.Table) -> pa.Table:
    automaton, _, _ = _build_automaton(pa.concat_batches(excerpts.to_batches()))
    arrays = {
        "anchors": np.unique(excerpts["anchor"].to_numpy()),
        **automaton._asdict(),
    }
    return pa.table({name: [values] for name, values in arrays.items()})


def _match_within_partition(
    settings: SubstringSettings, batches: BatchIterator
) -> BatchIterator:
    """Match excerpts in small shards, since an automaton that fits in CPU cache builds faster."""
    rows_per_shard = max(1, settings.shard_words // (10 * settings.window))
    for shard in rebatch_by_key(batches, "route", rows_per_shard):
        masks = _find_repeated_windows(*_build_automaton(shard), settings.window)
        yield shard.select(["route", "content"]).append_column(
            "windows", pa.array(masks)
        )


def _remove_repeated_spans(
    settings: SubstringSettings, shards: Broadcast, texts: pa.Array, found: pa.Array
) -> dict:
    """Remove spans matched by the broadcast automata or already ``found`` by the other shards."""
    words = TokenizedTexts(texts)
    segments = _Segments(words, settings)
    masks = np.zeros(len(segments.starts), np.int64)
    for anchors, *automaton_arrays in shards.value:
        segment_idx = np.flatnonzero(np.isin(segments.anchors, anchors))
        _, unique_idx, inverse_idx = np.unique(
            segments.contents[segment_idx], return_index=True, return_inverse=True
        )
        sizes = segments.sizes[segment_idx[unique_idx]]
        symbols = segments.symbols[
            concat_ranges(segments.starts[segment_idx[unique_idx]], sizes)
        ]
        masks[segment_idx] = _find_repeated_windows(
            SuffixAutomaton(*automaton_arrays), symbols, sizes, settings.window
        )[inverse_idx]
    found_starts, found_masks = (
        field.to_numpy() for field in found.flatten().flatten()
    )
    found_starts = found_starts + np.repeat(
        words.first[:-1], found.value_lengths().fill_null(0)
    )
    masks[np.searchsorted(segments.starts, found_starts)] = found_masks

    matched_idx = np.flatnonzero(masks)
    set_bits = np.flatnonzero(
        np.unpackbits(
            masks[matched_idx].astype("<i8").view(np.uint8), bitorder="little"
        )
    )
    repeat_starts = segments.starts[matched_idx[set_bits // 64]] + set_bits % 64
    removal_mask = coverage_mask(
        len(words), repeat_starts, repeat_starts + settings.window
    )
    spans, clean_texts = words.remove(removal_mask)
    return {
        "n_words": words.counts,
        "n_removed": words.count_marked(removal_mask),
        "spans": spans,
        "clean_text": clean_texts,
    }


def _group_excerpt_requests(segments_df: DataFrame) -> DataFrame:
    request = F.struct(*_SEGMENT_KEYS, "copies", "start", "size")
    return segments_df.groupBy("key").agg(F.collect_list(request))


class _RepeatFinder:
    """Runs the Spark jobs that build the reference set and find matches in its shards."""

    def __init__(
        self,
        docs: DataFrame,
        settings: SubstringSettings,
        id_column: str,
        text_column: str,
    ):
        self.docs, self.settings = docs, settings
        self.key = document_key(id_column, text_column)
        self.columns = column(id_column).alias("id"), text_or_empty(text_column).alias(
            "text"
        )

        texts_df = docs.select(self.key.alias("key"), self.columns[1])
        occurrences_df = texts_df.mapInArrow(
            partial(_list_occurrences, settings), _OCCURRENCES_SCHEMA
        )
        repeated_anchors_df = materialize(
            occurrences_df.groupBy("anchor").count().filter("count > 1").drop("count")
        )
        self.places = stage_as_parquet(
            occurrences_df.join(repeated_anchors_df, "anchor", "semi"), "stretch-places"
        )
        self.reference = stage_as_parquet(
            self.places.groupBy(*_SEGMENT_KEYS)
            .agg(
                *named_columns(
                    copies="count(*)",
                    size="max(size)",
                    example="min(struct(key, start))",
                )
            )
            .select(*_SEGMENT_KEYS, "copies", "size", "example.*"),
            "distinct-stretches",
        )
        self.anchors = self.reference.groupBy("anchor").agg(
            *named_columns(words="sum(size)", places="sum(copies)")
        )

    def _excerpts(self, requests_df: DataFrame, window: int | None = None) -> DataFrame:
        """Fetch the segments from ``_group_excerpt_requests``, deduplicating rows per batch."""
        docs, requests_column = join_annotations(self.docs, self.key, requests_df)
        requested_docs = docs.select(
            *self.columns, F.col(requests_column).alias("wanted")
        ).dropna(subset="wanted")
        return requested_docs.mapInArrow(
            partial(_extract_excerpts, window), _EXCERPTS_SCHEMA
        )

    def popular_anchors(self) -> DataFrame:
        """Return (anchor, shard) for the most frequent anchors that fit in the broadcast shards."""
        settings = self.settings
        capacity = settings.broadcast_shards * settings.shard_words
        eligible_df = self.anchors.filter(F.col("words") <= settings.crowd_words)
        top_anchors = (
            eligible_df.orderBy(F.desc("places"), "anchor")
            .limit(capacity // settings.window)
            .toArrow()
        )
        cumulative_words = top_anchors["words"].to_numpy().cumsum()
        assignments = pa.table(
            {
                "anchor": top_anchors["anchor"],
                "shard": (cumulative_words - 1) // settings.shard_words,
            }
        )
        return F.broadcast(
            self.docs.sparkSession.createDataFrame(
                assignments.filter(cumulative_words <= capacity)
            )
        )

    def broadcast_automata(self, top_anchors_df: DataFrame) -> Broadcast:
        segments_df = self.reference.join(top_anchors_df, "anchor", "semi")
        requests_df = broadcast_if_small(
            _group_excerpt_requests(segments_df), segments_df.count()
        )
        excerpts = self._excerpts(requests_df).dropDuplicates(_SEGMENT_KEYS)
        by_shard = excerpts.join(top_anchors_df, "anchor").groupBy("shard")
        automata = by_shard.applyInArrow(_build_shard, _AUTOMATA_SCHEMA).toArrow()
        arrays = [
            [np.asarray(cell.values) for cell in row] for row in zip(*automata.columns)
        ]
        return self.docs.sparkSession.sparkContext.broadcast(arrays)

    def other_matches(self, top_anchors_df: DataFrame) -> DataFrame | None:
        """Return (key, list of (start, windows)) from non-broadcast shards, or None if none exist."""
        remaining_df = self.reference.join(top_anchors_df, "anchor", "anti")
        if remaining_df.isEmpty():
            return None
        skewed_df = self.anchors.filter(F.col("words") > self.settings.crowd_words)
        skewed_df = materialize(skewed_df.select("anchor"))
        skewed_df = broadcast_if_small(skewed_df, n_skewed := skewed_df.count())
        matches_df = self._match(
            self._excerpts(
                _group_excerpt_requests(remaining_df.join(skewed_df, "anchor", "anti"))
            )
        )
        matches_df = matches_df.withColumnRenamed("route", "anchor")
        if n_skewed:
            matches_df = matches_df.union(
                self._match_windows(remaining_df.join(skewed_df, "anchor", "semi"))
            )
        match_set = F.collect_set(F.struct("start", "windows"))
        return self.places.join(matches_df, _SEGMENT_KEYS).groupBy("key").agg(match_set)

    def _match(self, excerpts: DataFrame) -> DataFrame:
        """Return (route, content, windows) for excerpts that contain a repeated window."""
        match_partition = partial(_match_within_partition, self.settings)
        return (
            excerpts.select("route", "content", "copies", "text")
            .repartition("route")
            .dropDuplicates(["route", "content"])
            .sortWithinPartitions("route")
            .mapInArrow(match_partition, "route bigint, content bigint, windows bigint")
            .filter("windows != 0")
        )

    def _match_windows(self, segments_df: DataFrame) -> DataFrame:
        """Match skewed anchors by window hash, since their many segments would overload a shard."""
        windows_df = self._excerpts(
            _group_excerpt_requests(segments_df), self.settings.window
        )
        distinct_windows_df = (
            windows_df.dropDuplicates([*_SEGMENT_KEYS, "skipped"])
            .groupBy("route")
            .agg(*named_columns(content="0L", copies="sum(copies)", text="first(text)"))
        )
        return (
            windows_df.join(self._match(distinct_windows_df), "route", "semi")
            .groupBy(*_SEGMENT_KEYS)
            .agg(*named_columns(windows="bit_or(shiftleft(1L, skipped))"))
        )


def remove_repeated_spans(
    docs: DataFrame,
    settings: SubstringSettings = SubstringSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every word covered by a window that occurs more than once anywhere in the corpus.

    All occurrences are removed, including the first, and windows are matched on the original input.
    Words are split on ASCII whitespace and compared without normalization. Adds ``n_words``,
    ``n_removed``, the maximal removed ``spans`` as (start, end) word offsets with exclusive end,
    and ``clean_text`` with those spans removed.

    Null text has no words and stays null. Text shorter than one window is left unchanged. Duplicate
    rows count as repeats of each other, and IDs may be null or non-unique.
    """
    finder = _RepeatFinder(docs, settings, id_column, text_column)
    top_anchors_df = finder.popular_anchors()
    automata = finder.broadcast_automata(top_anchors_df)
    dedup_udf = make_text_udf(
        partial(_remove_repeated_spans, settings, automata),
        _RESULT_SCHEMA,
        _STREAMED_BYTES,
    )
    if (matches_df := finder.other_matches(top_anchors_df)) is None:
        temp_column = unique_column_name(docs, "found")
        docs = docs.withColumn(
            temp_column, F.lit(None).cast("array<struct<start: int, windows: bigint>>")
        )
    else:
        docs, temp_column = join_annotations(docs, finder.key, matches_df)
    docs = docs.withColumn(
        temp_column, dedup_udf(text_or_empty(text_column), temp_column)
    )
    result = F.col(temp_column)
    clean_text = F.coalesce(result["clean_text"], column(text_column))
    return with_struct_fields(docs, result.withField("clean_text", clean_text)).drop(
        temp_column
    )
