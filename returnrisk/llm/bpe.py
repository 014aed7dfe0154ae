"""Single-pass byte-level BPE encoding and decoding with a pretrained vocabulary."""

import json
import os
import re
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from heapq import heapify, heappop, heappush
from typing import Self

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from returnrisk.llm.frames import (
    column,
    make_text_udf,
    text_or_empty,
    with_struct_fields,
)
from returnrisk.llm.words import to_binary_array, lengths_to_offsets

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
# Letters and numbers added after Unicode 16, which byte-level tokenizers still treat as symbols.
RECENT_UNICODE_RANGES = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
    18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-10FFFF
"""
_RECENT_CHAR_CLASS = regex.sub(
    r"(\w+)\s*", lambda match: chr(int(match[1], 16)), RECENT_UNICODE_RANGES.strip()
)
_LETTER = rf"[\p{{L}}--[{_RECENT_CHAR_CLASS}]]"
_NUMBER = rf"[\p{{N}}--[{_RECENT_CHAR_CLASS}]]"
# Byte-level pre-tokenization regex. Merges never cross pre-token boundaries.
PRETOKENIZE_PATTERN = (
    rf"(?V1)'s|'t|'re|'ve|'m|'ll|'d| ?{_LETTER}+| ?{_NUMBER}+| ?[^\s{_LETTER}{_NUMBER}]+"
    r"|\s+(?!\S)|\s+"
)
# Token cache limits per Python worker: maximum number of entries and maximum key length in bytes.
CACHED_STRINGS, CACHED_LENGTH = 650_000, 48

_TOKENS = "token_ids array<int>"
_SLICE_BYTES = 2 << 20
_TOMBSTONE = -1


def merge(
    symbols: list[int], ranks: list[dict[int, int]], merged_ids: list[int]
) -> list[int]:
    """Apply BPE merges to one pre-token in O(n log n), lowest rank first and leftmost on ties.

    ``ranks[left][right]`` is a pair's rank, and ``ranks`` ends with an empty sentinel entry.
    ``merged_ids`` maps each rank to the merged token id. Symbols form a doubly linked list. The
    heap uses lazy deletion: entries remain when a neighbour changes, and are skipped if the pair
    at their position no longer has their rank.
    """
    size = len(symbols)
    heap = [
        rank * size + pos
        for pos in range(size - 1)
        if (rank := ranks[symbols[pos]].get(symbols[pos + 1])) is not None
    ]
    heapify(heap)
    symbols = [
        *symbols,
        _TOMBSTONE,
    ]  # Sentinel for both ends of the list (also read at index -1).
    prev_pos = [*range(-1, size)]
    next_pos = [*range(1, size + 2)]
    while heap:
        rank, pos = divmod(heappop(heap), size)
        right = next_pos[pos]
        if ranks[symbols[pos]].get(symbols[right]) != rank:
            continue
        symbols[pos] = token = merged_ids[rank]
        symbols[right] = _TOMBSTONE
        left, right = prev_pos[pos], next_pos[right]
        next_pos[pos], prev_pos[right] = right, pos
        if (rank := ranks[symbols[left]].get(token)) is not None:
            heappush(heap, rank * size + left)
        if (rank := ranks[token].get(symbols[right])) is not None:
            heappush(heap, rank * size + pos)
    return [symbol for symbol in symbols if symbol != _TOMBSTONE]


def _bytes_to_unicode() -> list[str]:
    """Return the vocabulary character for each byte value. Printable bytes map to themselves."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    substitutes = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(substitutes)) for byte in range(256)
    ]


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    added_tokens = spec.get("added_tokens", ())
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(token.get(flag) for token in added_tokens for flag in unsupported_flags)
        or not all(
            re.fullmatch(r"[<\[]\S*[A-Za-z]\S*", token["content"])
            for token in added_tokens
        )
    ):
        raise ValueError(
            "Only plain byte-level BPE with bracketed special tokens is supported"
        )


def _encoding_tables(spec: dict) -> dict:
    vocab = spec["model"]["vocab"]
    pairs = [
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in spec["model"]["merges"]
    ]
    ranks = [{} for _ in range(max(vocab.values()) + 2)]
    for rank, (left, right) in enumerate(pairs):
        ranks[vocab[left]][vocab[right]] = rank
    return {
        "bytes": [vocab[char] for char in _bytes_to_unicode()],
        "ranks": ranks,
        "results": [vocab[left + right] for left, right in pairs],
        "special": {
            t["content"].encode(): t["id"] for t in spec.get("added_tokens", ())
        },
        # Workers reuse their copy of a broadcast across tasks, so this token cache persists too.
        "known": {},
    }


def _token_strings(spec: dict) -> pa.Array:
    """Return the bytes of every token, indexed by token id."""
    char_to_byte = {char: byte for byte, char in enumerate(_bytes_to_unicode())}
    token_bytes = {
        token["id"]: token["content"].encode() for token in spec.get("added_tokens", ())
    }
    for token, token_id in spec["model"]["vocab"].items():
        if token_id not in token_bytes:
            token_bytes[token_id] = bytes(map(char_to_byte.__getitem__, token))
    return pa.array(
        [token_bytes.get(i, b"") for i in range(max(token_bytes) + 1)],
        pa.large_binary(),
    )


@dataclass(frozen=True)
class Vocabulary:
    """Broadcast merge tables and token strings. Their size depends only on the tokenizer file."""

    merges: Broadcast
    strings: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> Self:
        """Load a ``tokenizer.json`` file on the driver, by default from ``$TOKENIZER_DIR``."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        _check_supported(spec)
        broadcast = spark.sparkContext.broadcast
        return cls(broadcast(_encoding_tables(spec)), broadcast(_token_strings(spec)))


class _Encoder:
    """Encodes UTF-8 strings as packed 32-bit token ids."""

    def __init__(self, tables: dict):
        self._symbol = tables["bytes"].__getitem__
        self._known = tables["known"]
        self._ranks = tables["ranks"]
        self._results = tables["results"]
        self._special = tables["special"]
        special_pattern = b"|".join(
            map(re.escape, sorted(self._special, key=len, reverse=True))
        )
        self._around_special = re.compile(b"(%b)" % (special_pattern or b"(?!)")).split
        self._pieces = regex.compile(PRETOKENIZE_PATTERN).findall

    def _piece(self, pretoken: bytes) -> bytes:
        if (packed := self._known.get(pretoken)) is None:
            tokens = merge([*map(self._symbol, pretoken)], self._ranks, self._results)
            packed = array("i", tokens).tobytes()
            if len(pretoken) <= CACHED_LENGTH and len(self._known) < CACHED_STRINGS:
                self._known[pretoken] = packed
        return packed

    def _chunk(self, chunk: bytes) -> bytes:
        if chunk.removeprefix(b" ").isalpha():
            return self._piece(chunk)
        packed = []
        for part in self._around_special(chunk):
            if part in self._special:
                packed.append(array("i", [self._special[part]]).tobytes())
            else:
                packed += [
                    self._piece(pretoken.encode())
                    for pretoken in self._pieces(part.decode())
                ]
        return b"".join(packed)

    def encode(self, chunks: list[bytes]) -> list[bytes]:
        get_cached = self._known.get
        return [get_cached(chunk) or self._chunk(chunk) for chunk in chunks]


def _chunk_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets no pre-token spans: between texts, and before spaces next to visible ASCII."""
    is_visible = (data > 0x20) & (data < 0x7F)
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[1:-2] = (data[1:-1] == 0x20) & (is_visible[:-2] | is_visible[2:])
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _encode_texts(merges: Broadcast, texts: pa.Array) -> dict:
    """Split the texts into roughly word-sized chunks and encode each distinct chunk once."""
    text_bytes = texts.cast(pa.large_binary()).to_pylist()
    data = b"".join(text_bytes)
    text_offsets = lengths_to_offsets([len(text) for text in text_bytes])
    chunk_offsets = _chunk_bounds(np.frombuffer(data, np.uint8), text_offsets)
    chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
    packed = _Encoder(merges.value).encode(chunks.dictionary.to_pylist())
    _, offsets_buffer, ids_buffer = (
        pa.array(packed, pa.binary()).take(chunks.indices).buffers()
    )
    list_offsets = (
        np.frombuffer(offsets_buffer, np.int32)[
            np.searchsorted(chunk_offsets, text_offsets)
        ]
        // 4
    )
    return {
        "token_ids": pa.ListArray.from_arrays(
            list_offsets, np.frombuffer(ids_buffer, np.int32, list_offsets[-1])
        )
    }


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Tokenize each text into ``token_ids``, without adding special tokens, padding or truncating.

    Special token strings in the text are encoded as those tokens. Null and empty texts produce no
    tokens, and identical texts produce identical tokens. Invalid UTF-8 is replaced with U+FFFD.
    """
    tokenize_udf = make_text_udf(
        partial(_encode_texts, vocabulary.merges), _TOKENS, _SLICE_BYTES
    )
    return with_struct_fields(
        docs, tokenize_udf(F.make_valid_utf8(text_or_empty(text_column)))
    )


def _decode_token_lists(token_strings: pa.Array, token_lists: pa.Array) -> pa.Array:
    ids = token_lists.flatten().fill_null(-1).to_numpy()
    tokens = token_strings.take(
        pa.array(ids, mask=(ids < 0) | (ids >= len(token_strings)))
    )
    _, offsets_buffer, data = tokens.buffers()
    text_offsets = np.frombuffer(offsets_buffer, np.int64)[
        lengths_to_offsets(token_lists.value_lengths().fill_null(0))
    ]
    texts = to_binary_array(data, text_offsets).to_pylist()
    return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def _make_decoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    token_strings = vocabulary.strings
    batch_size = 256

    def detokenize(token_lists: pa.Array) -> pa.Array:
        starts = range(0, len(token_lists), batch_size)
        batches = (token_lists.slice(start, batch_size) for start in starts)
        return pa.concat_arrays(
            [_decode_token_lists(token_strings.value, batch) for batch in batches]
        )

    return detokenize


def decode_tokens(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids by concatenating the token strings, including special tokens.

    A null or empty array decodes to an empty string. Null and unknown ids are skipped, and invalid
    UTF-8 sequences are replaced with U+FFFD.
    """
    return F.arrow_udf(_make_decoder(vocabulary), "string")(token_ids)


def decode(
    docs: DataFrame, vocabulary: Vocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded_text`` column; see ``decode_tokens``."""
    return docs.withColumn(
        "decoded_text", decode_tokens(column(ids_column), vocabulary)
    )


def round_trip(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    packed: bool = False,
) -> DataFrame:
    """Run ``encode`` and ``decode`` in a single UDF, so each task needs only one Python worker.

    With ``packed``, ``token_ids`` is binary as in training files: little-endian 32-bit integers.
    """
    detokenize = _make_decoder(vocabulary)

    def encode_and_decode(texts: pa.Array) -> dict:
        token_lists = _encode_texts(vocabulary.merges, texts)["token_ids"]
        packed_ids = (
            ids.values.to_numpy().astype("<u4").tobytes() for ids in token_lists
        )
        token_ids = pa.array(packed_ids, pa.binary()) if packed else token_lists
        return {"token_ids": token_ids, "decoded_text": detokenize(token_lists)}

    schema = f"{'token_ids binary' if packed else _TOKENS}, decoded_text string"
    round_trip_udf = make_text_udf(encode_and_decode, schema, _SLICE_BYTES)
    return with_struct_fields(
        docs, round_trip_udf(F.make_valid_utf8(text_or_empty(text_column)))
    )
