"""Language identification with one Bloom filter of character n-grams per language.

The filters are bit-sliced: a slot holds one bit per language, so ANDing the slots of an n-gram yields
a bitmask of all languages that contain it. Each text is assigned the language with the highest n-gram
hit rate, after correcting for each filter's false positive rate.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    shiftright,
)

from larder.llm.arrays import offsets, slice_text_batches
from larder.llm.expressions import sanitised_text
from larder.sources.workspace import materialize_as_table

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_NGRAM_ORDERS = (2, 4)
_SLOT_BITS = 20
# Odd multipliers: one for the rolling n-gram hash, and one for each of the two Bloom filter probes.
_ROLLING_HASH_BASE = np.uint32(0x9E3779B1)
_PROBE_MULTIPLIERS = (0x2C1B3C6D, 0x297A2D39)
_SPACE = ord(" ")
_SLICE_BYTES = 1 << 18
_MAX_PENDING_NGRAMS = 1 << 23


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters. Language ``i`` uses bit ``i % 8`` of each slot in ``planes[i // 8]`` (1 MiB each)."""

    languages: tuple[str, ...]
    planes: np.ndarray


def fit_filters(
    labelled_df: DataFrame, min_share: float = 5e-6, min_ratio: float = 0.1
) -> LanguageFilters:
    """Fit one Bloom filter per language from ``text`` and ``lang``, ignoring rows where either is null.

    An n-gram is added to a language's filter if its relative frequency is at least ``min_share``, which bounds
    the fill ratio, and at least ``min_ratio`` times that in any other language, which excludes foreign quotations.
    Rows are not deduplicated. Languages are ordered by descending n-gram count, then by name. Raises
    ``ValueError`` if there are more than ``MAX_LANGUAGES``.
    """
    counts_df = materialize_as_table(
        labelled_df.filter(col("lang").isNotNull())
        .select("lang", sanitised_text())
        .mapInArrow(_count_ngrams, "lang string, ngram long, count long")
        .groupBy("lang", "ngram")
        .agg(F.sum("count").alias("count"))
    )
    totals = (
        counts_df.groupBy("lang")
        .agg(F.sum("count").alias("total"))
        .orderBy(desc("total"), "lang")
    )
    totals = totals.limit(MAX_LANGUAGES + 1).toArrow()
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(
            f"The lang column has more than {MAX_LANGUAGES} different values"
        )
    languages_df = labelled_df.sparkSession.createDataFrame(
        totals.append_column("number", [np.arange(len(totals))])
    )

    share = col("count") / col("total")
    slots = [
        shiftright(col("ngram") * probe % (1 << 32), 32 - _SLOT_BITS)
        for probe in _PROBE_MULTIPLIERS
    ]
    masks = (
        counts_df.join(broadcast(languages_df), "lang")
        .filter(share >= min_share)
        .withColumn("top_share", F.max(share).over(Window.partitionBy("ngram")))
        .filter(share >= min_ratio * col("top_share"))
        .select(
            col("number").cast("int"),
            explode(array(*slots).cast("array<int>")).alias("slot"),
        )
        .groupBy(shiftright("number", 3).cast("byte").alias("plane"), "slot")
        .agg(bit_or(expr("shiftleft(1, number % 8)")).cast("short").alias("mask"))
        .toArrow()
    )
    planes = np.zeros((-(-len(totals) // 8), 1 << _SLOT_BITS), np.uint8)
    planes[masks["plane"].to_numpy(), masks["slot"].to_numpy()] = masks[
        "mask"
    ].to_numpy()
    return LanguageFilters(tuple(totals["lang"].to_pylist()), planes)


def identify_languages(documents_df: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Predict each row's language from ``text`` without a shuffle. Return ``doc_id``, ``lang_pred`` and ``score``.

    The score is the predicted language's corrected n-gram hit rate, from 0 to 1. Ties go to the language listed
    first. Null texts and texts without letters get ``und`` with score 0, as do all texts if ``filters`` has no
    languages. Duplicate rows and null ids are preserved; other columns are ignored.
    """
    if not filters.languages:
        return documents_df.select(
            "doc_id", lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score")
        )
    languages = np.array(filters.languages, object)
    fill_ratios = [
        np.mean(filters.planes[index // 8] >> index % 8 & 1)
        for index in range(len(languages))
    ]
    false_positive_rates = np.array(fill_ratios) ** len(_PROBE_MULTIPLIERS)
    broadcast_planes = documents_df.sparkSession.sparkContext.broadcast(filters.planes)

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            hit_rates = _compute_hit_rates(batch["text"], broadcast_planes.value)[
                :, : len(languages)
            ]
            scores = np.clip(
                (hit_rates - false_positive_rates) / (1 - false_positive_rates), 0, 1
            )
            has_letter = pc.match_substring_regex(batch["text"], r"\pL").to_numpy(
                zero_copy_only=False
            )
            predictions = np.where(
                has_letter, languages[scores.argmax(axis=1)], UNDETERMINED
            )
            best_scores = np.where(has_letter, scores.max(axis=1), 0.0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": predictions,
                    "score": best_scores,
                }
            )

    texts_df = documents_df.select(col("doc_id").cast("long"), sanitised_text())
    return texts_df.mapInArrow(
        predict_batches, "doc_id long, lang_pred string, score double"
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts per language and n-gram, pre-aggregated in Python over a few megabytes of text."""
    pending, n_pending = defaultdict(list), 0

    def flush_counts() -> Iterator[pa.RecordBatch]:
        while pending:
            language, hash_chunks = pending.popitem()
            ngrams, counts = np.unique(np.concatenate(hash_chunks), return_counts=True)
            languages = pa.repeat(language, len(ngrams))
            yield pa.record_batch(
                {"lang": languages, "ngram": ngrams.astype(np.int64), "count": counts}
            )

    for batch in slice_text_batches(batches, _SLICE_BYTES):
        for language in batch["lang"].unique().to_pylist():
            for hashes, _ in _ngram_hashes(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                pending[language].append(hashes)
                n_pending += len(hashes)
        if n_pending >= _MAX_PENDING_NGRAMS:
            n_pending = 0
            yield from flush_counts()
    yield from flush_counts()


def _compute_hit_rates(texts: pa.Array, planes: np.ndarray) -> np.ndarray:
    """Return the fraction of each text's n-grams found in each language's filter."""
    mask_bits = (np.arange(256)[:, None] >> np.arange(8)) & 1
    hits = np.zeros((len(texts), len(planes), 8))
    ngram_totals = np.zeros(len(texts))
    for hashes, counts in _ngram_hashes(texts):
        slots = [
            (hashes * np.uint32(probe)) >> (32 - _SLOT_BITS)
            for probe in _PROBE_MULTIPLIERS
        ]
        histogram_offsets = np.repeat(np.arange(len(texts)) * 256, counts)
        for plane_index, plane in enumerate(planes):
            masks = np.bitwise_and.reduce([plane.take(slot) for slot in slots])
            histogram = np.bincount(
                histogram_offsets + masks, minlength=256 * len(texts)
            )
            hits[:, plane_index] += histogram.reshape(-1, 256) @ mask_bits
        ngram_totals += counts
    return hits.reshape(len(texts), -1) / np.maximum(ngram_totals, 1)[:, None]


def _ngram_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the 32-bit n-gram hashes and the n-gram count per text, for each n-gram order."""
    code_points, lengths = _normalise_code_points(texts)
    ends = np.cumsum(lengths)
    hashes = np.zeros(len(code_points), np.uint32)
    within_text = np.ones(len(code_points), bool)
    for order in range(1, max(_NGRAM_ORDERS) + 1):
        hashes = (hashes ^ np.roll(code_points, 1 - order)) * _ROLLING_HASH_BASE
        hashes ^= hashes >> 15
        if order in _NGRAM_ORDERS:
            yield hashes[within_text], np.maximum(lengths - order + 1, 0)
        within_text[ends - np.minimum(order, lengths)] = False


def _normalise_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lower-case code points with one space around each run of letters, and each text's resulting length."""
    padded = [f" {text} " for text in texts.to_pylist()]
    starts = offsets(np.array([len(text) for text in padded]))[:-1]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    charset = np.flatnonzero(np.bincount(code_points))
    lookup = np.zeros(charset[-1] + 1, np.uint32)
    lookup[charset] = [
        ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else _SPACE
        for c in map(chr, charset)
    ]
    normalised = lookup.take(code_points)
    is_letter = normalised != _SPACE
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[starts] = True
    return normalised[keep_mask], np.add.reduceat(keep_mask, starts, dtype=np.int64)
