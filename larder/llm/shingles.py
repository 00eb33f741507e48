"""Compute each document's word shingles, ordered by document frequency.

A shingle that occurs in only one document cannot be in any intersection, so it counts toward the set size and is
then dropped. Every other shingle is encoded as an integer *token*: log2 of its document frequency in the high
bits and a 58-bit identifier in the low bits. Sorting tokens therefore gives a global order with rare shingles first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from larder.llm.arrays import (
    RabinKarp,
    to_list_array,
    offsets,
    concat_ranges,
    run_offsets,
    slice_text_batches,
    word_hashes,
)
from larder.llm.hot_keys import find_key_indices, find_hot_keys

_IDENTITY_BITS = 58
_MAX_LEVEL = 31
_TEXT_BYTES_PER_BUCKET = 8 << 20
_HASH_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)
_BLOCK_SCHEMA = "bucket int, counted boolean, owners array<long>, tokens array<long>"


def min_token_for_frequency(frequency: np.ndarray | int) -> np.ndarray:
    """Return the smallest token in the log2 level of the given document frequency."""
    return np.minimum(np.log2(frequency).astype(np.int64), _MAX_LEVEL) << _IDENTITY_BITS


def find_shared_shingles(
    texts: DataFrame, shingle_size: int, text_bytes: int, corpus: DataFrame
) -> DataFrame:
    """Return each ``doc_id`` with its distinct shingle count (``size``) and the sorted ``tokens`` of its shared shingles.

    Shingles are bucketed by hash for counting, then by document for grouping. The bucket count scales with
    ``text_bytes`` to keep buckets small. To avoid skew, the hot shingles of ``corpus`` (the source of ``texts``)
    are detected up front and bypass the count. Rows with the same id must have the same text.
    """
    spark = texts.sparkSession
    hot_keys_broadcast = spark.sparkContext.broadcast(
        find_hot_keys(corpus, lambda batch: _hash_shingles(batch, shingle_size)[0])
    )
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = num_partitions * (
        text_bytes // (num_partitions * _TEXT_BYTES_PER_BUCKET) + 1
    )

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            yield from _partition_shingles(
                batch, shingle_size, num_buckets, *hot_keys_broadcast.value
            )

    def apply_per_bucket(
        blocks: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        return (
            blocks.repartitionById(num_partitions, "bucket")
            .groupBy("bucket")
            .applyInArrow(func, schema)
        )

    def count_shingles(blocks: pa.Table) -> pa.Table:
        return _count(blocks, num_buckets)

    shingle_blocks = texts.select("doc_id", "text").mapInArrow(
        partition_batches, _BLOCK_SCHEMA
    )
    return apply_per_bucket(
        apply_per_bucket(shingle_blocks, count_shingles, _BLOCK_SCHEMA),
        _group_by_document,
        "doc_id long, size long, tokens array<long>",
    )


def _hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's distinct shingles and the row index of each hash."""
    hashes, word_counts = word_hashes(pc.ascii_lower(texts))
    lengths = np.minimum(word_counts, shingle_size)
    shingle_counts = np.where(word_counts > 0, word_counts - lengths + 1, 0)
    row_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    shingles = RabinKarp(hashes).hashes(
        concat_ranges(offsets(word_counts)[:-1], shingle_counts), lengths[row_indices]
    )
    shingles &= (1 << _IDENTITY_BITS) - 1
    for doc_shingles in np.split(shingles, offsets(shingle_counts)[1:-1]):
        doc_shingles.sort()
    distinct_indices = run_offsets(row_indices, shingles)[:-1]
    return shingles[distinct_indices], row_indices[distinct_indices]


def _partition_shingles(
    batch: pa.RecordBatch,
    shingle_size: int,
    num_buckets: int,
    hot_shingles: np.ndarray,
    hot_counts: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of shingles to count, then pre-counted blocks of hot tokens and set sizes (as negative tokens)."""
    doc_ids = batch["doc_id"].to_numpy()
    shingles, row_indices = _hash_shingles(batch["text"], shingle_size)
    hot_indices = find_key_indices(hot_shingles, shingles)
    is_hot = hot_indices >= 0
    yield _pack_blocks(
        shingles[~is_hot] % num_buckets,
        doc_ids[row_indices[~is_hot]],
        shingles[~is_hot],
        counted=False,
    )

    sizes = np.bincount(row_indices, minlength=len(batch))
    counted_doc_ids = np.concatenate((doc_ids, doc_ids[row_indices[is_hot]]))
    counted_tokens = np.concatenate(
        (
            ~sizes,
            min_token_for_frequency(hot_counts[hot_indices[is_hot]])
            | hot_indices[is_hot],
        )
    )
    yield _pack_blocks(
        _bucket_of(counted_doc_ids, num_buckets),
        counted_doc_ids,
        counted_tokens,
        counted=True,
    )


def _count(blocks: pa.Table, num_buckets: int) -> pa.Table:
    """Encode shingles that occur in multiple documents as tokens and rebucket them by document."""
    doc_ids, shingles = _unpack_blocks(blocks.filter(pc.invert(blocks["counted"])))
    order = np.argsort(shingles)
    counts = np.diff(run_offsets(shingles[order]))
    frequency = np.empty(len(shingles), np.int32)
    frequency[order] = np.repeat(counts, counts)
    shared_indices = np.flatnonzero(frequency > 1)
    tokens = (
        min_token_for_frequency(frequency[shared_indices]) | shingles[shared_indices]
    )
    counted_blocks = _pack_blocks(
        _bucket_of(doc_ids[shared_indices], num_buckets),
        doc_ids[shared_indices],
        tokens,
        counted=True,
    )
    return pa.concat_tables(
        [pa.table(counted_blocks), blocks.filter(blocks["counted"])],
        promote_options="permissive",
    )


def _group_by_document(blocks: pa.Table) -> pa.Table:
    """Return one row per document in a bucket. The size is encoded as a negative value, so it sorts before the tokens."""
    doc_ids, tokens = _unpack_blocks(blocks)
    order = np.lexsort((tokens, doc_ids))
    order = order[run_offsets(doc_ids[order], tokens[order])[:-1]]
    doc_ids, tokens = doc_ids[order], tokens[order]
    bounds = run_offsets(doc_ids)
    token_sets = to_list_array(bounds - np.arange(len(bounds)), tokens[tokens >= 0])
    return pa.table(
        {
            "doc_id": doc_ids[bounds[:-1]],
            "size": ~tokens[bounds[:-1]],
            "tokens": token_sets,
        }
    )


def _bucket_of(doc_ids: np.ndarray, num_buckets: int) -> np.ndarray:
    return (doc_ids * _HASH_MULTIPLIER >> 32) % num_buckets


def _pack_blocks(
    bucket_ids: np.ndarray, doc_ids: np.ndarray, tokens: np.ndarray, counted: bool
) -> pa.RecordBatch:
    """Pack tokens into one row per bucket. Arrays take about half the shuffle bytes of one row per token."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    bounds = run_offsets(bucket_ids[order])
    return pa.record_batch(
        {
            "bucket": bucket_ids[order[bounds[:-1]]].astype(np.int32),
            "counted": np.full(len(bounds) - 1, counted),
            "owners": to_list_array(bounds, doc_ids[order]),
            "tokens": to_list_array(bounds, tokens[order]),
        }
    )


def _unpack_blocks(blocks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return (
        pc.list_flatten(blocks["owners"]).to_numpy(),
        pc.list_flatten(blocks["tokens"]).to_numpy(),
    )
