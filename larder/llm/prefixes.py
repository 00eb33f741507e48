"""Extended prefix filtering: any two sets that meet the similarity threshold share at least one signature.

Based on Wang et al., "Local Similarity Search for Unstructured Text" (2016). Tokens are partitioned into classes.
Each rare token is its own signature. Frequent tokens would generate too many candidate pairs that way, so they
are indexed only as combinations of k tokens from one class. If two sets share no combination, each class in a
prefix overlaps the other set by at most k - 1 tokens. The prefix is therefore extended until, excluding those,
it still has more tokens than a matching set is allowed to miss.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from larder.llm.arrays import offsets, split_by_size, run_offsets
from larder.llm.shingles import min_token_for_frequency

_TOKENS_PER_CLASS = 8
_TOKENS_PER_BATCH = 1 << 17
_HASH_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)


@dataclass(frozen=True)
class PrefixScheme:
    """Prefix filter settings. ``percent`` is the Jaccard threshold; the other two affect only performance.

    Tokens with a document frequency of about ``frequent_from`` or more are indexed in combinations of
    ``combination`` tokens.
    """

    percent: int = 75
    frequent_from: int = 32
    combination: int = 2

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent <= 100
            or self.frequent_from < 1
            or self.combination < 1
        ):
            raise ValueError(
                "percent must lie between 1 and 100, and the other settings must be positive"
            )


def prefix_signatures(token_sets_df: DataFrame, scheme: PrefixScheme) -> DataFrame:
    """Generate ``signature``, ``doc_id``, ``size`` and ``reach`` rows from the output of ``find_shared_shingles``.

    ``reach`` is the maximum size of a matching set, assuming this is the first signature the two sets share.
    """

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in split_by_size(
                batch["size"].to_numpy(), _TOKENS_PER_BATCH
            ):
                chunk = batch.slice(start, stop - start)
                # A pair's tokens are partitioned by the smaller set's size band, so cover every band it could be in.
                sizes = chunk["size"].to_numpy()
                max_band = _size_band(sizes)
                min_band = _size_band(_min_overlap(sizes, scheme))
                for band in range(min_band.min(), max_band.max() + 1):
                    yield from _generate_signatures(
                        chunk.filter((min_band <= band) & (band <= max_band)),
                        band,
                        scheme,
                    )

    return token_sets_df.mapInArrow(
        compute_signatures, "signature long, doc_id long, size long, reach long"
    )


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.log2(sizes).astype(np.int64)


def _min_overlap(sizes: np.ndarray | int, scheme: PrefixScheme) -> np.ndarray:
    return -(-sizes * scheme.percent // 100)


def _generate_signatures(
    batch: pa.RecordBatch, band: int, scheme: PrefixScheme
) -> Iterator[pa.RecordBatch]:
    doc_ids = batch["doc_id"].to_numpy()
    sizes = batch["size"].to_numpy()
    tokens = batch["tokens"].flatten().to_numpy()
    counts = batch["tokens"].value_lengths().to_numpy()
    rows = np.repeat(np.arange(len(batch)), counts)

    # Scale the class count with set size to limit the number of combinations, but cap it so that a prefix
    # can always be extended far enough. Very small sets have no classes and use single-token signatures.
    max_classes = (_min_overlap(1 << band, scheme) - 1) // max(
        scheme.combination - 1, 1
    )
    n_classes = min((1 << band) // _TOKENS_PER_CLASS, max_classes)
    is_frequent = (tokens >= min_token_for_frequency(scheme.frequent_from)) & (
        n_classes > 0
    )
    classes = np.where(is_frequent, 1 + tokens % max(n_classes, 1), 0)
    order = np.argsort(rows * (n_classes + 1) + classes, kind="stable")
    class_offsets = run_offsets(rows[order], classes[order])
    class_start = np.empty_like(order)
    ranks = np.empty_like(order)
    class_start[order] = np.repeat(class_offsets[:-1], np.diff(class_offsets))
    ranks[order] = np.arange(len(tokens)) - class_start[order]

    # If no signature before a token is shared, the other set is missing every earlier token that completed
    # a signature, plus all tokens unique to this set.
    completes_signature = ~is_frequent | (ranks >= scheme.combination - 1)
    n_completed = offsets(completes_signature)
    n_missing = (
        n_completed[:-1] - n_completed[offsets(counts)[rows]] + (sizes - counts)[rows]
    )
    in_prefix = completes_signature & (
        n_missing <= (sizes - _min_overlap(sizes, scheme))[rows]
    )
    max_match_size = (sizes[rows] - n_missing) * (
        100 + scheme.percent
    ) // scheme.percent - sizes[rows]

    def build_batch(last_idx: np.ndarray, signatures: np.ndarray) -> pa.RecordBatch:
        columns = {
            "doc_id": doc_ids[rows[last_idx]],
            "size": sizes[rows[last_idx]],
            "reach": max_match_size[last_idx],
        }
        return pa.record_batch(
            {"signature": signatures * _HASH_MULTIPLIER + band, **columns}
        )

    single_idx = np.flatnonzero(in_prefix & ~is_frequent)
    yield build_batch(single_idx, tokens[single_idx])
    frequent_idx = np.flatnonzero(in_prefix & is_frequent)
    for rank in np.unique(ranks[frequent_idx]):
        last_idx = frequent_idx[ranks[frequent_idx] == rank]
        rank_combinations = np.array(
            list(combinations(range(rank), scheme.combination - 1)), np.int64
        )
        signatures = np.repeat(tokens[last_idx], len(rank_combinations))
        for positions in rank_combinations.T:
            signatures = (
                signatures * _HASH_MULTIPLIER
                + tokens[order[class_start[last_idx, None] + positions]].ravel()
            )
        yield build_batch(np.repeat(last_idx, len(rank_combinations)), signatures)
