"""Detect hash keys that are frequent enough to cause data skew in a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from larder.llm.arrays import slice_text_batches

MAX_HOT_KEYS = 1 << 20
_MIN_COUNT = 256
_MIN_COUNT_IN_SLICE = 3


def find_hot_keys(
    texts: DataFrame, extract_keys: Callable[[pa.Array], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most frequent keys produced by ``extract_keys``, sorted by key, and their approximate counts.

    A key with a significant share of the corpus repeats within a batch slice, so only such keys are aggregated.
    Returns at most ``MAX_HOT_KEYS`` entries of 16 bytes each. Callers use them only to mitigate skew, never to
    determine results.
    """

    def count_repeated_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            keys, counts = np.unique(extract_keys(batch["text"]), return_counts=True)
            is_frequent = counts >= _MIN_COUNT_IN_SLICE
            yield pa.record_batch(
                {"key": keys[is_frequent], "count": counts[is_frequent]}
            )

    hot_keys = (
        texts.select("text")
        .mapInArrow(count_repeated_keys, "key long, count long")
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
        .filter(col("count") >= _MIN_COUNT)
        .orderBy(desc("count"), "key")
        .limit(MAX_HOT_KEYS)
        .toArrow()
        .sort_by("key")
    )
    return hot_keys["key"].to_numpy(), hot_keys["count"].to_numpy()


def find_key_indices(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in ``sorted_keys``, or -1 if it is not found."""
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    indices = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == keys, indices, -1)
