"""Detect and remove benchmark contamination from training text, using one FM-index per shard.

Each task splits its documents into shards of bounded size, indexes each shard and searches it for
all benchmark n-grams. The corpus is never shuffled, and words are matched exactly, not by hash.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnrisk.llm.fm_index import FMIndex
from returnrisk.llm.frames import (
    column,
    unique_column_name,
    make_text_udf,
    text_or_empty,
    with_struct_fields,
)
from returnrisk.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    coverage_mask,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from returnrisk.session import stage_as_parquet

_CONTAMINATION_SCHEMA = (
    "n_words bigint, n_hit bigint, item_ids array<string>,"
    " spans array<struct<start: bigint, end: bigint>>, clean_text string"
)
# FM-index symbols: the document separator, and the lowest symbol assigned to a word.
_SEPARATOR, _FIRST_WORD = 1, 2


def _benchmark_ngrams(items: pa.Table, window: int) -> dict:
    """Extract the distinct n-grams of ``items``, with an inverted index from n-gram to items."""
    words = TokenizedTexts(items["text"].combine_chunks(), ALPHANUMERIC, fold=True)
    encoded = words.strings().dictionary_encode()
    codes = encoded.indices.to_numpy()
    ngram_counts = np.where(
        words.counts > window, words.counts - window + 1, words.counts > 0
    )
    starts = concat_ranges(words.first[:-1], ngram_counts)
    item_indices = np.repeat(np.arange(len(items)), ngram_counts)
    lengths = np.minimum(words.counts, window)[item_indices]

    ngram_ids = np.zeros(len(starts), np.int64)
    for offset in range(window):
        code = np.where(
            offset < lengths, codes.take(starts + offset, mode="clip") + 1, 0
        )
        ngram_ids = np.unique(ngram_ids << 32 | code, return_inverse=True)[1]
    order = np.argsort(ngram_ids)
    posting_offsets = lengths_to_offsets(np.bincount(ngram_ids))
    representatives = order[posting_offsets[:-1]]
    return {
        "vocabulary": encoded.dictionary,
        "codes": codes,
        "starts": starts[representatives],
        "lengths": lengths[representatives],
        "holder_bounds": posting_offsets,
        "holders": item_indices[order],
        "item_ids": items["item_id"].combine_chunks(),
    }


def _iter_ngram_blocks(
    items: DataFrame, window: int, block_bytes: int
) -> Iterator[dict]:
    """Yield the benchmark n-grams in blocks, each built from about ``block_bytes`` of items."""
    total_bytes = items.selectExpr(
        "sum(octet_length(concat_ws(' ', item_id, text)))"
    ).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)
    for block in range(num_blocks):
        block_items = items.filter(
            f"pmod(xxhash64(item_id, text), {num_blocks}) = {block}"
        )
        yield _benchmark_ngrams(block_items.distinct().toArrow(), window)


def _find_occurrences(
    words: TokenizedTexts, ngrams: dict
) -> tuple[np.ndarray, np.ndarray]:
    """Index a shard and return the n-gram id and starting word position of every match."""
    encoded = words.strings().dictionary_encode()
    index = FMIndex(
        np.insert(encoded.indices.to_numpy() + _FIRST_WORD, words.first[1:], _SEPARATOR)
    )
    shard_codes = pc.index_in(ngrams["vocabulary"], encoded.dictionary)
    symbols = pc.add(shard_codes, _FIRST_WORD).fill_null(0).to_numpy()[ngrams["codes"]]
    lo, hi = index.search(symbols, ngrams["starts"], ngrams["lengths"])
    positions = index.locate(concat_ranges(lo, hi - lo))
    separators = words.first[1:] + np.arange(len(words.counts))
    return np.repeat(np.arange(len(lo)), hi - lo), positions - np.searchsorted(
        separators, positions
    )


def _items_by_text(
    texts: np.ndarray, ngram_ids: np.ndarray, ngrams: dict, num_texts: int
) -> pa.Array:
    """Return, for each text, the ids of the benchmark items that contain a matched n-gram."""
    texts, ngram_ids = np.divmod(np.unique(texts << 32 | ngram_ids), 1 << 32)
    posting_starts = ngrams["holder_bounds"][ngram_ids]
    item_counts = ngrams["holder_bounds"][ngram_ids + 1] - posting_starts
    pairs = (
        np.repeat(texts, item_counts) << 32
        | ngrams["holders"][concat_ranges(posting_starts, item_counts)]
    )
    texts, item_indices = np.divmod(np.unique(pairs), 1 << 32)
    return to_list_array(texts, num_texts, ngrams["item_ids"].take(item_indices))


def _search_shard(
    block: Broadcast, texts: pa.Array, earlier_spans: pa.Array | None = None
) -> dict:
    words = TokenizedTexts(texts, ALPHANUMERIC, fold=True)
    ngrams = block.value
    ngram_ids, starts = _find_occurrences(words, ngrams)
    hit_mask = coverage_mask(len(words), starts, starts + ngrams["lengths"][ngram_ids])
    if earlier_spans is not None:
        text_offsets = np.repeat(words.first[:-1], earlier_spans.value_lengths())
        starts_and_ends = (
            text_offsets + bounds.to_numpy()
            for bounds in earlier_spans.flatten().flatten()
        )
        hit_mask |= coverage_mask(len(words), *starts_and_ends)
    spans, clean_texts = words.remove(hit_mask)
    return {
        "n_words": words.counts,
        "n_hit": words.count_marked(hit_mask),
        "item_ids": _items_by_text(
            words.owner_of(starts), ngram_ids, ngrams, len(texts)
        ),
        "spans": spans,
        "clean_text": clean_texts,
    }


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text_column: str = "text",
    shard_bytes: int = 2 << 20,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Flag and remove every n-gram of ``window`` words that also occurs in a ``benchmark`` item.

    ``benchmark`` has columns (item_id, text); an item shorter than ``window`` is a single n-gram.
    Matching ignores ASCII case and punctuation. Adds ``n_words``, ``n_hit``, the sorted
    ``item_ids`` as strings, the merged ``spans`` as (start, end) word offsets with end exclusive,
    and ``clean_text`` with those spans removed.

    A null or empty text or item has no words, and a null text stays null. Duplicate items count
    once. Matches of an item with a null id are removed but not listed in ``item_ids``. Duplicate
    documents get identical results. A document larger than ``shard_bytes`` is indexed without
    splitting. Items are broadcast in blocks of about ``block_bytes``; a larger benchmark takes one
    pass over the corpus per block.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    items = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty("text").alias("text")
    )
    matches_column = unique_column_name(docs, "findings")
    matches = F.col(matches_column)
    text = text_or_empty(text_column)
    block = None
    for ngrams in _iter_ngram_blocks(items, window, block_bytes):
        if block is not None:
            docs = stage_as_parquet(docs, "decontaminated")
            block.destroy()
        block = docs.sparkSession.sparkContext.broadcast(ngrams)
        search_udf = make_text_udf(
            partial(_search_shard, block), _CONTAMINATION_SCHEMA, shard_bytes
        )
        if matches_column in docs.columns:
            temp_column = unique_column_name(docs, "more")
            all_item_ids = F.array_union(
                matches["item_ids"], F.col(temp_column)["item_ids"]
            )
            docs = docs.withColumn(temp_column, search_udf(text, matches["spans"]))
            docs = docs.withColumn(
                matches_column, F.col(temp_column).withField("item_ids", all_item_ids)
            ).drop(temp_column)
        else:
            docs = docs.withColumn(matches_column, search_udf(text))

    result = matches.withField(
        "item_ids", F.sort_array(F.array_compact(matches["item_ids"]))
    )
    result = result.withField(
        "clean_text", F.coalesce(matches["clean_text"], column(text_column))
    )
    return with_struct_fields(docs, result).drop(matches_column)
