"""Tests for BPE round trips and parity with the tokenizers library."""

import hashlib
import os
import random
import struct

import pytest
from tokenizers import Tokenizer

from returnrisk.llm import bpe, queries
from tests.helpers import get_data_dir
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_by_doc_id, read_column


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_VOCABULARY)
    )


@pytest.fixture(scope="module")
def vocabulary(spark) -> bpe.Vocabulary:
    return bpe.Vocabulary.load(spark)


def test_merge_prefers_lowest_rank_then_leftmost_pair():
    ranks = [{0: 1, 1: 0}, {}, {}, {}, {}]
    merged_ids = [2, 3]
    assert bpe.merge([0, 0, 0], ranks, merged_ids) == [3, 0]
    assert bpe.merge([0, 0, 1], ranks, merged_ids) == [0, 2]
    assert bpe.merge([1], ranks, merged_ids) == [1]


def test_encode_matches_tokenizers_library_and_round_trips(spark, library, vocabulary):
    fragments = [
        *" \n\t\r\x1c\x85\xa0 'sé1!😞",
        "  ",
        "the",
        "'ll",
        "<|endoftext|>",
        "<|endof",
    ]
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=n % 40)) for n in range(1_000)),
    ]
    characters = [chr(code) for code in range(0x40000) if not 0xD800 <= code < 0xE000]
    texts += ["'s".join(characters[start::64]) for start in range(64)]
    decoded_df = bpe.decode(bpe.encode(documents(spark, texts), vocabulary), vocabulary)
    texts = [text or "" for text in texts]
    expected = (
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    )
    assert collect_by_doc_id(decoded_df, "token_ids", "decoded_text") == list(
        zip(expected, texts)
    )


def test_decode_matches_tokenizers_library(spark, library, vocabulary):
    rng = random.Random(0)
    sequences = [
        rng.choices([*range(300), 50_256, 60_000], k=n % 9) for n in range(500)
    ]
    tokens_df = spark.createDataFrame(
        enumerate([*sequences, None, [None, -1, 64]]),
        "doc_id int, token_ids array<int>",
    )
    expected = [*library.decode_batch(sequences, skip_special_tokens=False), "", "a"]
    assert (
        collect_by_doc_id(bpe.decode(tokens_df, vocabulary), "decoded_text") == expected
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.load(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_report_matches_tokenizers_library(spark, library):
    expected = []
    for text in read_column("documents"):
        ids = library.encode(text, add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        expected.append(
            (len(ids), hashlib.sha256(packed).hexdigest(), brute_force.sha256(text))
        )
    report = queries.bpe_round_trip(spark, get_data_dir("sf0.001"))
    assert (
        collect_by_doc_id(report, "n_tokens", "ids_sha256", "decoded_sha256")
        == expected
    )
