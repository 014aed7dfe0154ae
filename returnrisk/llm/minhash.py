"""Near-duplicate detection with b-bit MinHash (Li and König, 2010).

1. For each text, compute its word shingles, 256 MinHash values, their LSH band keys, and a 64-byte
   signature from the lowest two bits of each value. Identical shingle sets collapse into one node.
2. Nodes that share a band are candidates. Their similarity is estimated from signatures alone,
   with a popcount, and likely matches are grouped into candidate components.
3. Only those texts are shuffled, by component, and matches are verified on the full shingle sets.

There are no false positives. At the default settings the false negative rate is about three in a
million for a pair exactly at the threshold, and about five in a billion at a similarity of 0.8.
"""

import hashlib
import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnrisk.functions.columns import named_columns
from returnrisk.llm.frames import (
    join_annotations,
    broadcast_if_small,
    column,
    document_key,
    slice_by_bytes,
    make_text_udf,
    text_or_empty,
)
from returnrisk.llm.linking import spanning_edges
from returnrisk.llm.words import (
    RollingHashes,
    TokenizedTexts,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from returnrisk.operators.graph import connected_components
from returnrisk.operators.joins import lookup_join
from returnrisk.session import materialize, stage_as_parquet

_SKETCH_SCHEMA = (
    "n_shingles bigint, digest binary, signature binary, bands array<bigint>"
)
# A text's weight is its shingle count divided by this value, rounded up.
_SHINGLES_PER_WEIGHT = 2000


@dataclass(frozen=True)
class MinHashSettings:
    """Settings for matching texts whose shingle Jaccard similarity is at least ``percent``.

    Candidates agree on all ``band_rows`` MinHash values in one of ``bands`` bands; a lower
    ``percent`` needs fewer rows. A candidate is pruned if its estimate is more than ``doubt``
    standard errors below the threshold. ``probe_weight`` and ``tile_weight`` limit the texts per
    task and do not affect recall.
    """

    shingle_words: int = 5
    percent: int = 75
    permutations: int = 256
    bits: int = 2
    bands: int = 48
    band_rows: int = 5
    doubt: float = 5.0
    probe_weight: int = 128
    tile_weight: int = 512

    def __post_init__(self):
        if (
            self.permutations % 64
            or not 0 < self.bands * self.band_rows <= self.permutations
        ):
            raise ValueError(
                "permutations must be a multiple of 64 that covers all bands"
            )
        if not (
            0 < self.percent <= 100 and 0 < self.bits <= 32 and self.shingle_words > 0
        ):
            raise ValueError("percent, bits or shingle_words is out of range")

    @property
    def chance(self) -> float:
        """Probability that the retained bits of two different MinHash values collide."""
        return 0.5**self.bits

    @property
    def least_estimate(self) -> float:
        match_probability = self.chance + (1 - self.chance) * self.percent / 100
        std_error = math.sqrt(
            match_probability * (1 - match_probability) / self.permutations
        ) / (1 - self.chance)
        return self.percent / 100 - self.doubt * std_error


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles."""
    words = TokenizedTexts(texts, fold=True)
    shingle_counts = np.where(
        words.counts > shingle_size, words.counts - shingle_size + 1, words.counts > 0
    )
    lengths = np.repeat(np.minimum(words.counts, shingle_size), shingle_counts)
    hashes = RollingHashes(words.hashes()).of(
        concat_ranges(words.first[:-1], shingle_counts), lengths
    )
    sorted_hashes = map(
        np.sort, np.split(hashes, lengths_to_offsets(shingle_counts)[1:-1])
    )
    return [
        np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        for shingles in sorted_hashes
    ]


def compute_minhashes(sets: list[np.ndarray], permutations: int) -> np.ndarray:
    """Return each set's minimum under each hash function, mixed so its low bits are uniform."""
    padded_sets = [
        shingles if len(shingles) else np.zeros(1, np.uint64) for shingles in sets
    ]
    starts = lengths_to_offsets([len(shingles) for shingles in padded_sets])[:-1]
    values = np.concatenate(padded_sets).astype(np.uint32) | 1
    multipliers = (
        mix64(np.arange(1, permutations + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    permuted = np.empty_like(values)
    minima = [
        np.minimum.reduceat(np.multiply(values, multiplier, out=permuted), starts)
        for multiplier in multipliers
    ]
    return mix64(
        np.stack(minima, axis=1) + (np.arange(permutations, dtype=np.uint64) << 32)
    )


def compute_band_keys(minhashes: np.ndarray, bands: int, rows: int) -> pa.Array:
    """Return one LSH key per band for each set, computed from the full-width MinHash values."""
    keys = minhashes[:, : bands * rows].reshape(-1, rows).sum(axis=1).view(np.int64)
    return pa.ListArray.from_arrays(
        np.arange(len(minhashes) + 1, dtype=np.int32) * bands, keys
    )


def pack_signatures(minhashes: np.ndarray, bits: int) -> np.ndarray:
    """Pack signatures into shape (set, bit, word); each word holds bit i of 64 MinHash values."""
    bit_planes = [
        np.packbits((minhashes >> bit & 1).astype(bool), axis=1) for bit in range(bits)
    ]
    return np.stack(bit_planes, axis=1).view(np.uint64)


def estimate(
    left: np.ndarray, right: np.ndarray, settings: MinHashSettings
) -> np.ndarray:
    """Estimate Jaccard similarity from packed signatures, correcting for random collisions."""
    mismatches = np.bitwise_count(np.bitwise_or.reduce(left ^ right, axis=1)).sum(
        axis=1
    )
    return (1 - mismatches / settings.permutations - settings.chance) / (
        1 - settings.chance
    )


def _compute_sketches(settings: MinHashSettings, texts: pa.Array) -> dict:
    sets = shingle_sets(texts, settings.shingle_words)
    minhashes = compute_minhashes(sets, settings.permutations)
    return {
        "n_shingles": np.array([len(shingles) for shingles in sets]),
        "digest": [
            hashlib.blake2b(shingles, digest_size=16).digest() for shingles in sets
        ],
        "signature": [
            signature.tobytes()
            for signature in pack_signatures(minhashes, settings.bits)
        ],
        "bands": compute_band_keys(minhashes, settings.bands, settings.band_rows),
    }


def _make_signature_filter(settings: MinHashSettings, rows: pa.RecordBatch) -> Callable:
    signatures = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint64)
    signatures, min_estimate = (
        signatures.reshape(len(rows), settings.bits, -1),
        settings.least_estimate,
    )
    return (
        lambda left, right: estimate(signatures[left], signatures[right], settings)
        >= min_estimate
    )


def _make_jaccard_verifier(settings: MinHashSettings, rows: pa.RecordBatch) -> Callable:
    signature_filter = _make_signature_filter(settings, rows)
    texts = rows["text"]
    sets = [
        shingles
        for chunk in slice_by_bytes(texts)
        for shingles in shingle_sets(texts[chunk], settings.shingle_words)
    ]

    def meets_threshold(left: int, right: int) -> bool:
        merged = np.sort(np.concatenate([sets[left], sets[right]]))
        intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
        return 100 * intersection_size >= settings.percent * (
            len(merged) - intersection_size
        )

    def verify_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_match = signature_filter(left, right)
        is_match[is_match] = list(map(meets_threshold, left[is_match], right[is_match]))
        return is_match

    return verify_pairs


def _cluster_matches(
    members: DataFrame, predicate_factory: Callable, settings: MinHashSettings
) -> DataFrame:
    weight_limits = settings.probe_weight, settings.tile_weight
    return connected_components(
        spanning_edges(members, partial(predicate_factory, settings), *weight_limits)
    )


def _find_candidate_components(
    nodes: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return (node, component), connecting nodes that share a band and have similar signatures."""
    node_buckets = nodes.select("node", F.explode("bands").alias("group"))
    shared_buckets = materialize(
        node_buckets.groupBy("group")
        .agg(*named_columns(load="count(*)"))
        .filter("load > 1")
    )
    members = node_buckets.join(shared_buckets, "group").join(
        nodes.select("node", "signature"), "node"
    )
    return _cluster_matches(
        members.withColumn("weight", F.lit(1)), _make_signature_filter, settings
    )


def _find_verified_components(
    nodes: DataFrame, texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return (node, component) for nodes with at least one verified match."""
    weight_expr = f"ceil(n_shingles / {_SHINGLES_PER_WEIGHT}) AS weight"
    members = materialize(
        _find_candidate_components(nodes, settings)
        .join(nodes, "node")
        .selectExpr("component AS group", "node", weight_expr, "signature", "first.key")
    )
    candidate_keys = broadcast_if_small(members.select("key"), members.count())
    candidate_texts = texts.join(candidate_keys, "key", "semi").dropDuplicates(["key"])
    group_weights = members.groupBy("group").agg(*named_columns(load="sum(weight)"))
    members = (
        lookup_join(members, group_weights, "group")
        .join(candidate_texts, "key")
        .drop("key")
    )
    return _cluster_matches(members, _make_jaccard_verifier, settings)


def _assign_representatives(
    docs: DataFrame, settings: MinHashSettings, id_column: str, text_column: str
) -> DataFrame:
    """Return (own, n_shingles, leader) per row: its (id, key) and the smallest in its cluster."""
    texts = docs.select(
        column(id_column).alias("id"),
        document_key(id_column, text_column).alias("key"),
        text_or_empty(text_column).alias("text"),
    )
    sketch = make_text_udf(partial(_compute_sketches, settings), _SKETCH_SCHEMA)(
        "text"
    ).alias("sketch")
    sort_key = F.expr("struct(id IS NULL AS nameless, id, key) AS own")
    sketches = stage_as_parquet(
        texts.select(sort_key, sketch).select("own", "sketch.*"), "sketches"
    )
    sketch_aggs = [
        F.first(name).alias(name) for name in ("n_shingles", "signature", "bands")
    ]
    nodes = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(*named_columns(first="min(own)"), *sketch_aggs)
    )
    nodes = stage_as_parquet(
        nodes.withColumn("node", F.monotonically_increasing_id()), "shingle-sets"
    )

    matched_nodes = _find_verified_components(nodes, texts.drop("id"), settings).join(
        nodes, "node"
    )
    matched_nodes = materialize(matched_nodes.select("digest", "component", "first"))
    representatives = matched_nodes.groupBy("component").agg(
        *named_columns(leader="min(first)")
    )
    clusters = lookup_join(matched_nodes, representatives, "component")
    digest_lookup = nodes.select("digest", "first").join(
        clusters["digest", "leader"], "digest", "left"
    )
    return lookup_join(sketches, digest_lookup, "digest").selectExpr(
        "own", "n_shingles", "coalesce(leader, first, own) AS leader"
    )


def near_duplicate_classes(
    docs: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return (id, n_shingles, component_id, kept) per row, omitting the text to avoid shuffling it.

    ``component_id`` is the smallest id in the row's cluster, and ``kept`` is true if that is the
    row's own id. Words are split on ASCII whitespace, and only A-Z are lowercased. A text shorter
    than a shingle forms a single shingle; null or empty text has no shingles and never matches.
    The similarity threshold is inclusive. Duplicate rows get identical results. Null ids sort last.
    """
    return _assign_representatives(docs, settings, id_column, text_column).select(
        F.col("own.id").alias(id_column),
        "n_shingles",
        F.col("leader.id").alias("component_id"),
        F.expr("own.id <=> leader.id AS kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, with the smallest id, per cluster of ``near_duplicate_classes``."""
    doc_key = document_key(id_column, text_column)
    duplicate_keys = materialize(
        _assign_representatives(docs, settings, id_column, text_column)
        .groupBy("own.key")
        .agg(*named_columns(leads="any(own.key = leader.key)", rows="count(*)"))
        .filter("NOT leads OR rows > 1")
        .drop("rows")
    )
    num_keys, has_repeated_representatives = duplicate_keys.selectExpr(
        "count(*)", "any(leads)"
    ).first()
    annotated, flag_column = join_annotations(
        docs, doc_key, broadcast_if_small(duplicate_keys, num_keys)
    )
    unique_docs = annotated.filter(F.col(flag_column).isNull()).drop(flag_column)
    if not has_repeated_representatives:
        return unique_docs
    repeated_representatives = annotated.filter(flag_column).withColumn(
        flag_column, doc_key
    )
    return unique_docs.union(
        repeated_representatives.dropDuplicates([flag_column]).drop(flag_column)
    )
