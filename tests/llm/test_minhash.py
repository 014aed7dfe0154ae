"""Tests for MinHash near-duplicate detection, checked against an all-pairs comparison."""

import random

import numpy as np
import pytest

from returnrisk.llm import frames, minhash, queries
from returnrisk.llm.minhash import (
    MinHashSettings,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests.helpers import assert_rows_equal, get_data_dir
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    generate_text,
    read_column,
)


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    words = text.split()
    for pos in random.Random(seed).sample(range(len(words)), n_edits):
        words[pos] = f"edit{seed}"
    return " ".join(words)


@pytest.mark.parametrize("bits", [1, 2, 8])
@pytest.mark.parametrize("shared", [0, 40, 75])
def test_estimates_are_unbiased_with_expected_standard_error(bits, shared):
    settings = MinHashSettings(bits=bits)
    unions = np.random.default_rng(0).integers(
        1 << 63, size=(400, 100), dtype=np.uint64
    )
    left, right = (
        minhash.pack_signatures(
            minhash.compute_minhashes(list(shingle_sets), settings.permutations), bits
        )
        for shingle_sets in (unions[:, : shared + 10], unions[:, 10:])
    )
    estimates = minhash.estimate(left, right, settings)
    match_prob = settings.chance + (1 - settings.chance) * shared / 100
    std_error = (match_prob * (1 - match_prob) / settings.permutations) ** 0.5 / (
        1 - settings.chance
    )
    assert estimates.mean() == pytest.approx(shared / 100, abs=0.01)
    assert estimates.std() == pytest.approx(std_error, rel=0.15)


@pytest.mark.parametrize(
    "chosen",
    [MinHashSettings(), MinHashSettings(probe_weight=8, tile_weight=16)],
    ids=["usual", "tiled"],
)
def test_components_match_all_pairs_comparison(spark, spread_out, monkeypatch, chosen):
    monkeypatch.setattr(frames, "BROADCAST_ENTRIES", 0)
    chain_words = generate_text(1, 400).split()
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d e f g",
        "A b c d e f g\nh",
        "p q r s t u",
        "p q r s t u v",
    ]
    texts += [
        apply_random_edits(generate_text(2, 100), seed, 1 + seed % 4)
        for seed in range(300)
    ]
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 300, 6)]
    texts += [generate_text(3, 30)] * 200 + [
        generate_text(4, 9_000),
        apply_random_edits(generate_text(4, 9_000), 0, 200),
    ]
    components_df = near_duplicate_classes(documents(spark, texts), chosen)
    expected = brute_force.similarity_classes(texts)
    assert collect_by_doc_id(components_df, "n_shingles", "component_id") == expected
    at_threshold, below_threshold = (
        expected[len(EDGE_CASE_TEXTS) + offset][1] for offset in (1, 3)
    )
    assert (at_threshold, below_threshold) == (
        len(EDGE_CASE_TEXTS),
        len(EDGE_CASE_TEXTS) + 3,
    )


def test_keeps_exactly_one_row_per_component(spark):
    base_text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    rows = [
        (None, base_text),
        (5, base_text),
        (5, base_text),
        (7, f"{base_text} more"),
        (5, other_text),
        (None, "lone"),
    ]
    rows += [(8, None), (9, None), (10, "")]
    ids, texts = zip(*rows)
    deduplicated_df = drop_near_duplicates(documents(spark, texts, ids)).select(
        "doc_id", "text"
    )
    assert_rows_equal(deduplicated_df, [(5, base_text), *rows[4:]])


def test_rejects_too_few_permutations():
    with pytest.raises(ValueError, match="covers all bands"):
        MinHashSettings(permutations=64)


def test_report_matches_brute_force(spark):
    components = brute_force.similarity_classes(read_column("documents"))
    report = queries.minhash_near_dedup(spark, get_data_dir("sf0.001"))
    expected = [
        (n_shingles, component_id, component_id == doc_id)
        for doc_id, (n_shingles, component_id) in enumerate(components)
    ]
    assert collect_by_doc_id(report, "n_shingles", "component_id", "kept") == expected
