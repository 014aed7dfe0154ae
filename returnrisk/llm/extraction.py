"""Extract the main text of web pages with a recurrent block labeller.

A page is a sequence of leaf blocks, each represented by its tag path and hashed bag of words. A
bidirectional LSTM classifies every block as article content or boilerplate (following Leonhardt,
Anand and Khosla, 2020). The model has a fixed size and is trained on a bounded sample; extraction
is a single pass with no shuffle.
"""

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnrisk.llm import lstm
from returnrisk.llm.frames import make_text_udf, text_or_empty, with_struct_fields
from returnrisk.llm.html_blocks import (
    ANCESTOR_BITS,
    INNERMOST_BITS,
    PATH_BITS,
    REGIONS,
    Block,
    leaf_blocks,
)
from returnrisk.llm.html_layouts import generate_synthetic_page
from returnrisk.llm.words import TokenizedTexts

WORD_BUCKETS = 32

_BOILERPLATE_REGIONS = [name for name in REGIONS if name not in ("article", "main")]
_BOILERPLATE_MASK = sum(ANCESTOR_BITS[name] for name in _BOILERPLATE_REGIONS)
_DEFINITE_BOILERPLATE_MASK = sum(
    INNERMOST_BITS[name] for name in ("advert", "notice", "menu", "footer", "comments")
)
_TEXT_TYPE_MASK = sum(
    INNERMOST_BITS[name] for name in ("paragraph", "title", "heading", "quote")
)


@dataclass(frozen=True)
class LabellerSettings:
    """Training settings for the block labeller.

    Training samples up to ``sample_pages`` pages of at most ``sample_page_bytes`` each, adds
    ``composed_pages`` synthetic pages generated from their words, and runs ``steps`` steps with a
    batch size of ``batch_pages``. ``width`` is the hidden state size in each direction.
    """

    sample_pages: int = 300
    sample_page_bytes: int = 200_000
    composed_pages: int = 1500
    steps: int = 300
    batch_pages: int = 32
    width: int = 24
    seed: int = 0


def block_features(pages: list[list[Block]]) -> np.ndarray:
    """Return one feature row per block: tag path, hashed words, and text and DOM statistics."""
    texts, *numeric_fields = zip(*(block for blocks in pages for block in blocks))
    paths, link_chars, depth, levels_up, parent_ids = np.array(numeric_fields)
    page_ids = np.repeat(np.arange(len(pages)), [len(blocks) for blocks in pages])
    words = TokenizedTexts(pa.array(texts, pa.large_string()), fold=True)
    bucket_ids = words.owners() * WORD_BUCKETS + (words.hashes() % WORD_BUCKETS).astype(
        np.int64
    )
    bags = np.bincount(bucket_ids, minlength=len(texts) * WORD_BUCKETS).reshape(
        -1, WORD_BUCKETS
    )

    lengths = np.array([len(text) for text in texts])
    non_link_chars = np.maximum(lengths - link_chars, 0)
    sibling_group = np.unique(page_ids << 32 | parent_ids, return_inverse=True)[1]
    stats = [
        np.ones(len(texts)),
        np.log(words.counts.clip(1, 150)) / 2.5 - 1,
        1 - non_link_chars / lengths,
        [text[-1] in ".!?" for text in texts],
        np.bincount(sibling_group, non_link_chars)[sibling_group]
        / (np.bincount(page_ids, non_link_chars)[page_ids] + 1),
        np.minimum(depth, 12) / 6 - 1,
        *(levels_up > threshold for threshold in range(3)),
    ]
    encodings = paths[:, None] >> np.arange(PATH_BITS) & 1, bags / (
        words.counts[:, None] + 10
    )
    return np.concatenate([*encodings, np.transpose(stats)], axis=1, dtype=np.float32)


def _label_by_markup(block: Block) -> float:
    """Return 1 for article content, 0 for boilerplate, or NaN if the markup is ambiguous."""
    if block.path & _DEFINITE_BOILERPLATE_MASK:
        return 0.0
    in_article = (
        block.path & ANCESTOR_BITS["article"] and not block.path & _BOILERPLATE_MASK
    )
    return 1.0 if in_article and block.path & _TEXT_TYPE_MASK else np.nan


def train_labeller(
    html_pages: list[str], settings: LabellerSettings = LabellerSettings()
) -> lstm.Weights:
    """Train on pages weakly labelled by their markup, plus synthetic pages built from their words."""
    rng = random.Random(settings.seed)
    np_rng = np.random.default_rng(settings.seed)
    parsed_pages = [blocks for blocks in map(leaf_blocks, html_pages) if blocks]
    texts = [block.text for blocks in parsed_pages for block in blocks]
    words = re.findall(r"\w+", " ".join(rng.sample(texts, min(len(texts), 2000))))
    words += [f"word{i}" for i in range(1000 - len(words))]
    examples = [
        (blocks, list(map(_label_by_markup, blocks))) for blocks in parsed_pages
    ]
    examples += [
        generate_synthetic_page(words, rng) for _ in range(settings.composed_pages)
    ]
    # A batch takes as many time steps as its longest page, so group pages of similar length.
    examples.sort(key=lambda example: len(example[0]) * rng.uniform(0.4, 1))
    features = [block_features([blocks]) for blocks, _ in examples]

    def generate_batches() -> Iterator[tuple]:
        while True:
            positions = np_rng.normal(
                np_rng.uniform(0, len(examples)),
                len(examples) / 8,
                settings.batch_pages,
            )
            indices = (
                len(examples) - 1 - abs(len(examples) - 1 - abs(positions))
            ).astype(int)
            labels = [np.float32(examples[i][1]) for i in indices]
            inputs = np.concatenate([features[i] for i in indices])
            yield inputs, np.array([len(seq) for seq in labels]), np.concatenate(labels)

    weights = lstm.initial_weights(features[0].shape[1], settings.width, np_rng)
    return lstm.train(
        weights, generate_batches(), np.linspace(0.02, 0.001, settings.steps).tolist()
    )


def fit_labeller(
    pages_df: DataFrame,
    settings: LabellerSettings = LabellerSettings(),
    html_column: str = "html",
) -> lstm.Weights:
    """Run ``train_labeller`` on a deduplicated, hash-based sample of pages, which may be empty."""
    html_df = pages_df.select(
        F.make_valid_utf8(text_or_empty(html_column)).alias("html")
    )
    sample_modulus = max(1, html_df.count() // max(1, 2 * settings.sample_pages))
    sample_df = (
        html_df.filter(F.pmod(F.xxhash64("html"), F.lit(sample_modulus)) == 0)
        .filter(F.octet_length("html") <= settings.sample_page_bytes)
        .distinct()
        .orderBy(F.xxhash64("html"))
        .limit(settings.sample_pages)
    )
    return train_labeller([row.html for row in sample_df.collect()], settings)


def _extract_batch(weights: lstm.Weights, markup: pa.Array) -> dict:
    pages = [
        leaf_blocks(page.decode(errors="replace"))
        for page in markup.cast(pa.large_binary()).to_pylist()
    ]
    block_counts = np.array([len(blocks) for blocks in pages])
    predictions = iter(
        lstm.predict(weights, block_features(pages), block_counts) >= 0.5
        if block_counts.any()
        else ()
    )
    article_texts = [
        [block.text for block in blocks if next(predictions)] for blocks in pages
    ]
    return {
        "text": pa.array(["\n".join(texts) for texts in article_texts], pa.string()),
        "n_blocks": block_counts,
        "n_kept_blocks": np.array([len(texts) for texts in article_texts]),
    }


def extract_main_text(
    pages_df: DataFrame, labeller: lstm.Weights | None = None, html_column: str = "html"
) -> DataFrame:
    """Add ``text`` (the article's blocks in page order, one per line) and block count columns.

    A ``<br>`` tag ends a block, and blocks with a predicted probability of at least 0.5 are kept.
    Null or empty pages, and pages without an article, produce empty text. Long or malformed pages
    are parsed in full, and identical pages produce identical text. If ``labeller`` is omitted, one
    is fitted on ``pages_df``.
    """
    labeller = labeller or fit_labeller(pages_df, html_column=html_column)
    schema = "text string, n_blocks bigint, n_kept_blocks bigint"
    return with_struct_fields(
        pages_df,
        make_text_udf(partial(_extract_batch, labeller), schema)(
            text_or_empty(html_column)
        ),
    )
