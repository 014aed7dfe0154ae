"""Brute-force reference implementations of the corpus operators."""

import hashlib
import itertools
import re
from collections import Counter


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def windows(words: list[str], window_size: int) -> list[tuple]:
    return [
        tuple(words[start : start + window_size])
        for start in range(len(words) - window_size + 1)
    ]


def remove_repeated_windows(texts: list, window_size: int) -> list[list[str]]:
    """Return each text's words after removing every window that occurs more than once in the corpus."""
    tokenized = [split_on_whitespace(text) for text in texts]
    counts = Counter(
        window for words in tokenized for window in windows(words, window_size)
    )
    results = []
    for words in tokenized:
        starts = [
            start
            for start, window in enumerate(windows(words, window_size))
            if counts[window] > 1
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window_size)
        }
        results.append(
            [word for pos, word in enumerate(words) if pos not in removed_positions]
        )
    return results


def find_contamination(
    texts: list, items: list[tuple], window_size: int
) -> list[tuple[list[str], list[str]]]:
    """Return each text's uncontaminated words and the IDs of the benchmark items it matches."""
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = plain_words(text)
        for ngram in windows(words, min(window_size, len(words))) if words else ():
            item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    results = []
    for words in map(plain_words, texts):
        matched_positions, matched_ids = set(), set()
        for length in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(windows(words, length)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        clean_words = [
            word for pos, word in enumerate(words) if pos not in matched_positions
        ]
        results.append((clean_words, sorted(map(str, matched_ids - {None}))))
    return results


def similarity_classes(texts: list, threshold_pct: int = 75) -> list[tuple[int, int]]:
    """Return each text's shingle count and the lowest index in its connected component.

    Two texts are connected if their Jaccard similarity is at least ``threshold_pct`` percent.
    """
    tokenized = (split_on_whitespace(ascii_lower(text)) for text in texts)
    shingles = [
        set(windows(words, min(5, len(words)))) if words else set()
        for words in tokenized
    ]
    component_ids = list(range(len(texts)))
    for left, right in itertools.combinations(range(len(shingles)), 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            low, high = sorted((component_ids[left], component_ids[right]))
            component_ids = (
                component_ids
                if low == high
                else [low if cid == high else cid for cid in component_ids]
            )
    return list(zip(map(len, shingles), component_ids))


def _passes_luhn(digits: str) -> bool:
    weighted = (
        int(digit) * (1 + pos % 2) for pos, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


def personal_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> str:
        return re.sub("[^0-9]", "", value)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(float, v.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda v: 16 <= len(extract_digits(v)) <= 19
            and _passes_luhn(extract_digits(v)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda v: 8 <= len(extract_digits(v)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
