"""Remove passages that already appear in an earlier document.

Each fixed-size sliding window of words gets a Rabin-Karp hash, and Spark finds the first document containing it.
Instead of being shuffled individually, windows are partitioned by their minimizer, the smallest hash of their
short word n-grams. Identical windows have the same minimizer and land in the same partition, while adjacent
windows usually share one and are shuffled as a single row. Two windows are treated as equal if both 64-bit
values (hash and minimizer) match.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    zip_with,
)

from larder.llm.arrays import (
    RabinKarp,
    to_list_array,
    offsets,
    concat_ranges,
    run_offsets,
    slice_text_batches,
    word_hashes,
)
from larder.llm.expressions import let, split_on_whitespace, text_hash, sanitised_text
from larder.llm.hot_keys import find_key_indices, find_hot_keys
from larder.llm.tables import broadcast_if_small

_MINIMIZER_WORDS = 5
_RUN_SCHEMA = "route long, doc_id long, text_key int, start long, repeated boolean, hashes array<long>"


def remove_repeated_passages(documents: DataFrame, window_size: int = 50) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed``, ``removed`` and ``kept_text`` for each input row.

    A word is removed if it is among ``window_size`` consecutive words that also appear in a document with a
    smaller id; repeats within a document are kept. ``removed`` lists the maximal intervals of removed words,
    zero-based and end-exclusive. ``kept_text`` holds the remaining words, joined by single spaces.

    A null text has no words. Rows with the same id are not deduplicated against each other, and rows with a
    null id are excluded from matching. Other columns are ignored.
    """
    texts = documents.select(col("doc_id").cast("long"), text_hash(), sanitised_text())
    repeated_windows = _find_repeated_windows(
        texts.filter(col("doc_id").isNotNull()), window_size
    )
    starts = repeated_windows.groupBy("doc_id", "text_key").agg(
        sort_array(collect_list("start")).alias("starts")
    )
    intervals = starts.select(
        "doc_id",
        "text_key",
        let(col("starts"), lambda s: _merge_intervals(s, window_size)).alias("removed"),
    )

    removed = coalesce("removed", array())
    n_removed = aggregate(
        removed, lit(0), lambda total, interval: total + interval.end - interval.start
    )
    return (
        texts.join(broadcast_if_small(intervals), ["doc_id", "text_key"], "left")
        .withColumn("words", split_on_whitespace(col("text")))
        .select(
            "doc_id",
            size("words").cast("long").alias("n_words"),
            n_removed.cast("long").alias("n_removed"),
            removed.alias("removed"),
            let(col("words"), lambda words: _remaining_text(words, removed)).alias(
                "kept_text"
            ),
        )
    )


def _find_repeated_windows(texts: DataFrame, window_size: int) -> DataFrame:
    """Return ``doc_id``, ``text_key`` and ``start`` for each window that also appears in a document with a smaller id."""

    def get_run_minimizers(batch: pa.Array) -> np.ndarray:
        windows = _hash_windows(batch, window_size)
        return windows.minimizer[run_offsets(windows.row, windows.minimizer)[:-1]]

    hot_keys_broadcast = texts.sparkSession.sparkContext.broadcast(
        find_hot_keys(texts, get_run_minimizers)[0]
    )
    runs = texts.mapInArrow(
        lambda batches: _generate_window_runs(
            batches, window_size, hot_keys_broadcast.value
        ),
        _RUN_SCHEMA,
    )

    by_route = Window.partitionBy("route")
    by_hash_and_route = Window.partitionBy("hash", "route")
    return (
        runs.withColumn(
            "shared_route",
            F.min("doc_id").over(by_route) < F.max("doc_id").over(by_route),
        )
        .filter(col("repeated") | col("shared_route"))
        .select(
            "route",
            "doc_id",
            "text_key",
            "start",
            "repeated",
            posexplode("hashes").alias("step", "hash"),
        )
        .withColumn("first_doc_id", F.min("doc_id").over(by_hash_and_route))
        .filter(col("repeated") | (col("doc_id") > col("first_doc_id")))
        .select(
            "doc_id",
            "text_key",
            (col("start") + col("step")).cast("int").alias("start"),
        )
    )


def _merge_intervals(starts: Column, window_size: int) -> Column:
    """Merge overlapping or adjacent windows into maximal intervals. ``starts`` must be in ascending order."""

    def has_gap(earlier: Column, later: Column) -> Column:
        return coalesce(later - earlier > window_size, lit(True))

    first_starts = F.filter(
        starts, lambda start, index: has_gap(get(starts, index - 1), start)
    )
    last_starts = F.filter(
        starts, lambda start, index: has_gap(start, get(starts, index + 1))
    )
    return zip_with(
        first_starts,
        last_starts,
        lambda first, last: struct(
            first.alias("start"), (last + window_size).alias("end")
        ),
    )


def _remaining_text(words: Column, removed: Column) -> Column:
    starts = array_prepend(removed["end"], 0)
    ends = array_append(removed["start"], size(words))
    retained_spans = zip_with(
        starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
    )
    return array_join(flatten(retained_spans), " ")


class _Windows(NamedTuple):
    row: np.ndarray
    start: np.ndarray
    hash: np.ndarray
    minimizer: np.ndarray


def _hash_windows(texts: pa.Array, window_size: int) -> _Windows:
    hashes, word_counts = word_hashes(texts)
    window_counts = np.maximum(word_counts - window_size + 1, 0)
    window_starts = concat_ranges(offsets(word_counts)[:-1], window_counts)
    hasher = RabinKarp(hashes)
    covered_words = min(_MINIMIZER_WORDS, window_size)
    min_hashes = hasher.hashes(
        np.arange(len(hashes) - covered_words + 1), covered_words
    )
    width = 1
    while step := min(width, window_size - covered_words):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
        covered_words = covered_words + step
    row_indices = np.repeat(np.arange(len(texts)), window_counts)
    return _Windows(
        row_indices,
        concat_ranges(0, window_counts),
        hasher.hashes(window_starts, window_size),
        min_hashes[window_starts],
    )


def _generate_window_runs(
    batches: Iterator[pa.RecordBatch], window_size: int, hot_minimizers: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield runs of consecutive windows that share a partition key (``route``).

    Two rules prevent skew. A window that the task recently saw in an earlier document is flagged as ``repeated``
    and keyed by its own ``doc_id``, so duplicates do not accumulate under one key. Windows with a hot minimizer
    differ from each other, so they are keyed by their own hashes.
    """
    seen_hashes = seen_ids = np.empty(0, np.int64)
    for batch in slice_text_batches(batches):
        windows = _hash_windows(batch["text"], window_size)
        doc_ids = batch["doc_id"].to_numpy()[windows.row]

        encoded = pa.array(
            np.concatenate((windows.hash, seen_hashes))
        ).dictionary_encode()
        codes = encoded.indices.to_numpy()
        min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, codes, np.concatenate((doc_ids, seen_ids)))
        is_repeated = doc_ids > min_doc_ids[codes[: len(doc_ids)]]
        is_duplicate_hash = np.bincount(codes, minlength=len(min_doc_ids)) > 1
        seen_hashes = encoded.dictionary.to_numpy()[is_duplicate_hash]
        seen_ids = min_doc_ids[is_duplicate_hash]

        partition_keys = np.where(
            find_key_indices(hot_minimizers, windows.minimizer) < 0,
            windows.minimizer,
            windows.hash,
        )
        partition_keys[is_repeated] = doc_ids[is_repeated]
        bounds = run_offsets(windows.row, partition_keys, is_repeated)
        run_starts = bounds[:-1]
        yield pa.record_batch(
            {
                "route": partition_keys[run_starts],
                "doc_id": doc_ids[run_starts],
                "text_key": batch["text_key"].take(windows.row[run_starts]),
                "start": windows.start[run_starts],
                "repeated": is_repeated[run_starts],
                "hashes": to_list_array(bounds, np.where(is_repeated, 0, windows.hash)),
            }
        )
