"""Vectorized tokenization, hashing and span removal that avoid a Python object per word."""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def make_byte_class_table(pattern: str) -> bytes:
    """Build a translation table that maps bytes in a character class to 1 and all others to 0."""
    return bytes(re.match(pattern, chr(value)) is not None for value in range(256))


# Word character classes: anything but whitespace; or digits, a-z and all non-ASCII characters.
NON_SPACE = r"[^\x20\x09-\x0D]"
ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LONG_WORD_BYTES = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any half-open range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return deltas[:size].cumsum() > 0


def to_list_array(parent_indices: np.ndarray, num_lists: int, values) -> pa.ListArray:
    """Group ``values`` into ``num_lists`` lists by ``parent_indices``, which must be ascending."""
    offsets = np.searchsorted(parent_indices, np.arange(num_lists + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def to_binary_array(data, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of the buffer's slices between consecutive ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class TokenizedTexts:
    """A batch of texts split into words, which are indexed consecutively across the batch.

    ``starts`` and ``ends`` are byte offsets into ``data``. ``first`` holds the index of each
    text's first word, followed by the total, and ``counts`` holds each text's word count. A null
    text has no words. With ``fold``, ASCII letters are lowercased.
    """

    def __init__(
        self, texts: pa.Array, char_class: str = NON_SPACE, fold: bool = False
    ):
        encoded = texts.cast(pa.large_binary()).fill_null(b"")
        self.original = b"\n".join([*encoded.to_pylist(), b""])
        self.data = self.original.lower() if fold else self.original
        self.bounds = lengths_to_offsets(pc.binary_length(encoded).to_numpy() + 1)
        self._edges = np.flatnonzero(np.diff(self._marks(char_class), prepend=False))
        self.starts, self.ends = self._edges[0::2], self._edges[1::2]
        self.first = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts)

    def _marks(self, char_class: str) -> np.ndarray:
        return np.frombuffer(
            self.data.translate(make_byte_class_table(char_class)), dtype=bool
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def owner_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, word_indices, side="right") - 1

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words within a single text."""
        return concat_ranges(self.first[:-1], np.maximum(self.counts - width + 1, 0))

    def count_bytes(self, char_class: str) -> np.ndarray:
        """Count each text's bytes in ``char_class``, which must not match the newline separator."""
        return np.add.reduceat(
            self._marks(char_class), self.bounds[:-1], dtype=np.int64
        )

    def count_marked(self, word_mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``word_mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(word_mask), self.first))

    def strings(self) -> pa.Array:
        """Return the words as a binary array."""
        gaps_and_words = to_binary_array(self.data, np.concatenate([[0], self._edges]))
        return gaps_and_words.take(np.arange(1, len(self._edges), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, deterministic across processes."""
        uint64_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )
        lengths = self.ends - self.starts

        def read_uint64(word_indices, offset: int) -> np.ndarray:
            byte_masks = _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - offset, 8)]
            return uint64_view[self.starts[word_indices] + offset] & byte_masks

        hashes = mix64(
            read_uint64(slice(None), 0)
            + lengths.astype(np.uint64) * np.uint64(_HASH_MULTIPLIER)
        )
        remaining = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            hashes[remaining] = mix64(
                hashes[remaining] ^ read_uint64(remaining, offset)
            )
            remaining = remaining[lengths[remaining] > offset + 8]
        for word_idx in remaining:
            digest = hashlib.blake2b(
                self.data[self.starts[word_idx] : self.ends[word_idx]], digest_size=8
            )
            hashes[word_idx] = int.from_bytes(digest.digest())
        return hashes

    def remove(self, word_mask: np.ndarray) -> tuple[pa.Array, pa.Array]:
        """Return each text's maximal spans of selected words, and the text with them removed.

        A span is a half-open (start, end) range of word indices within its text. Removal runs from
        the first character of its first word to the last character of its last word. The cleaned
        text is null if there are no spans.
        """
        is_text_start = np.zeros(len(self) + 1, dtype=bool)
        is_text_start[self.first] = True
        prev_selected = np.append(False, word_mask)
        is_selected = np.append(word_mask, False)
        starts = np.flatnonzero(is_selected & (is_text_start | ~prev_selected))
        ends = np.flatnonzero(prev_selected & (is_text_start | ~is_selected))
        text_indices = self.owner_of(starts)
        spans = pa.record_batch(
            {
                "start": starts - self.first[text_indices],
                "end": ends - self.first[text_indices],
            }
        )

        byte_starts = self.starts[starts]
        byte_ends = self.ends[ends - 1]
        retained_ranges = zip(
            [0, *byte_ends.tolist()], [*byte_starts.tolist(), len(self.original)]
        )
        retained_bytes = b"".join(
            [self.original[start:end] for start, end in retained_ranges]
        )
        offsets = (
            self.bounds
            - lengths_to_offsets(byte_ends - byte_starts)[
                np.searchsorted(starts, self.first)
            ]
        )
        texts = [None] * len(self.counts)
        for text_idx in np.unique(text_indices):
            texts[text_idx] = retained_bytes[
                offsets[text_idx] : offsets[text_idx + 1] - 1
            ]
        cleaned = pa.array(texts, pa.binary()).view(pa.string())
        return to_list_array(text_indices, len(texts), spans.to_struct_array()), cleaned


class RollingHashes:
    """Position-independent polynomial hashes of any span of words, in constant time per span."""

    def __init__(self, word_hashes: np.ndarray):
        size = len(word_hashes)
        powers = np.full(size, _HASH_MULTIPLIER, dtype=np.uint64).cumprod()
        self._inverses = np.full(
            size, pow(_HASH_MULTIPLIER, -1, 1 << 64), dtype=np.uint64
        ).cumprod()
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), (word_hashes * powers).cumsum()]
        )

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return mix64(
            (self._sums[starts + lengths] - self._sums[starts]) * self._inverses[starts]
        )
