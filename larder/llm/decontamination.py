"""Detect benchmark contamination in training documents using winnowing.

Each sliding window of words is fingerprinted by its k-gram with the minimum hash (Schleimer, Wilkerson and
Aiken, "Winnowing", 2003). Identical windows select the same k-gram, so joining on fingerprints has no false
negatives. Each candidate is then extended to the full window and compared word for word, so hash collisions
cause no false positives. The implementation uses only built-in expressions and joins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    bit_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    flatten,
    getbit,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from larder.llm.expressions import (
    WORD_CHARACTER,
    elements_at_offsets,
    ascii_lower,
    constant_array,
    let,
    mark_hash,
    mark_position,
    positional_hashes,
    find_all_matches,
    index_range,
    sliding_reduce,
    text_hash,
    sanitised_text,
    window_hashes,
)
from larder.llm.tables import broadcast_if_small, materialize_with_metrics

_WORD_PATTERN = f"{WORD_CHARACTER}+"
_MAX_BITMAP_WORDS = 1 << 16


def compute_benchmark_overlap(
    documents: DataFrame, benchmark: DataFrame, window_size: int = 10, gram: int = 5
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit`` and the sorted matching ``item_ids`` for each input row.

    A window is ``window_size`` consecutive words of a benchmark item, or the entire item if it is shorter.
    Matching ignores ASCII case and punctuation. ``n_hit`` counts the document words covered by any matching
    window. ``gram`` is the number of words per fingerprint; it affects performance but not the result.

    Null text in either input is treated as empty. Items with a null id count towards ``n_hit`` but are not
    listed, and duplicate items are listed once. Rows with a null or duplicate ``doc_id`` are each evaluated on
    their own text. Other columns are ignored.
    """
    spans = collect_set(struct("start", "length"))
    matched_positions = flatten(
        transform(
            spans, lambda span: sequence(span.start, span.start + span.length - 1)
        )
    )
    overlap = broadcast_if_small(
        _find_window_matches(documents, benchmark, window_size, gram)
        .groupBy("document")
        .agg(
            size(array_distinct(matched_positions)).alias("n_hit"),
            collect_set("item_id").alias("item_ids"),
        )
    )
    n_words = (
        regexp_count(sanitised_text(), lit(_WORD_PATTERN)).cast("long").alias("n_words")
    )
    return (
        documents.select("doc_id", _document_join_key(), n_words)
        .join(overlap, "document", "left")
        .select(
            "doc_id",
            "n_words",
            coalesce("n_hit", lit(0)).cast("long").alias("n_hit"),
            sort_array(coalesce("item_ids", array())).alias("item_ids"),
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_size: int = 10, gram: int = 5
) -> DataFrame:
    """Drop the rows for which ``compute_benchmark_overlap`` finds a match, preserving all columns."""
    contaminated = broadcast_if_small(
        _find_window_matches(documents, benchmark, window_size, gram)
        .select("document")
        .distinct()
    )
    return documents.join(
        contaminated, _document_join_key() == contaminated["document"], "anti"
    )


def _document_join_key() -> Column:
    """Build a join key from ``doc_id`` and the text hash. Using a struct makes the comparison null-safe."""
    return struct("doc_id", text_hash()).alias("document")


def _find_window_matches(
    documents: DataFrame, benchmark: DataFrame, window_size: int, gram: int
) -> DataFrame:
    """Return ``document``, ``item_id``, ``start`` and ``length`` (in words) for each benchmark window match."""
    if not 1 <= gram <= window_size:
        raise ValueError("gram must lie between 1 and window")
    windows, metrics = materialize_with_metrics(
        _build_benchmark_windows(benchmark, window_size),
        lengths=collect_set("length"),
        count=count("*"),
    )
    # Map each k-gram size to the shortest window that uses it. Items under ``gram`` words form a single k-gram.
    min_span_by_size = {
        min(length, gram): length
        for length in sorted(metrics["lengths"] or [window_size], reverse=True)
    }
    max_offset = window_size - gram

    def select_first_mark(gram_size: int, span: int) -> Column:
        return when(
            least("length", lit(gram)) == gram_size,
            _winnow(col("words"), gram_size, span)[0],
        )

    # Join item ids only after extending each candidate, so phrases shared by many items cause no join fan-out.
    fingerprinted = windows.withColumn(
        "mark",
        coalesce(
            *(
                select_first_mark(gram_size, span)
                for gram_size, span in min_span_by_size.items()
            )
        ),
    )
    fingerprints = fingerprinted.select(
        mark_hash(col("mark")), mark_position(col("mark")), "length"
    )
    fingerprints = broadcast_if_small(
        fingerprints.toDF("fingerprint", "offset", "length").distinct()
    )
    passages = broadcast_if_small(
        windows.select(
            "item_id", "length", array_join("words", " ").alias("passage")
        ).distinct()
    )
    prefilter = _build_bitmap_filter(fingerprints, metrics["count"])

    def extract_fingerprints(words: Column) -> Column:
        def with_context(mark: Column) -> Column:
            context = let(
                mark_position(mark),
                lambda position: array(
                    *elements_at_offsets(
                        words, position, range(-max_offset, window_size)
                    )
                ),
            )
            return struct(mark_hash(mark), mark_position(mark), context)

        candidates = concat(
            *(
                _winnow(words, gram_size, span)
                for gram_size, span in min_span_by_size.items()
            )
        )
        return transform(prefilter(candidates), with_context)

    return (
        documents.select(_document_join_key(), _normalised_words().alias("words"))
        .select(
            "document",
            inline(let(col("words"), extract_fingerprints)).alias(
                "fingerprint", "position", "context"
            ),
        )
        .join(fingerprints, "fingerprint")
        .withColumn(
            "passage",
            array_join(
                F.slice("context", max_offset + 1 - col("offset"), col("length")), " "
            ),
        )
        .join(passages, ["passage", "length"])
        .select(
            "document",
            "item_id",
            (col("position") - col("offset")).alias("start"),
            "length",
        )
    )


def _build_bitmap_filter(
    fingerprints: DataFrame, n_windows: int
) -> Callable[[Column], Column]:
    """Build a bounded-size bitmap filter that drops definite non-matches before their context is extracted."""
    n_bitmap_words = min(n_windows + 1, _MAX_BITMAP_WORDS)

    def get_word_index(fingerprint: Column) -> Column:
        return pmod(shiftright(fingerprint, 6), lit(n_bitmap_words))

    bit_mask = expr("shiftleft(1L, int(fingerprint & 63))")
    bitmap_words = dict(
        fingerprints.groupBy(get_word_index(col("fingerprint")))
        .agg(bit_or(bit_mask))
        .collect()
    )
    bitmap = constant_array(
        bitmap_words.get(index, 0) for index in range(n_bitmap_words)
    )

    def may_match(bits: Column, mark: Column) -> Column:
        return (
            getbit(
                bits[get_word_index(mark_hash(mark))],
                mark_hash(mark).bitwiseAND(63).cast("int"),
            )
            == 1
        )

    return lambda candidates: let(
        bitmap, lambda bits: F.filter(candidates, lambda mark: may_match(bits, mark))
    )


def _normalised_words() -> Column:
    return find_all_matches(ascii_lower(sanitised_text()), _WORD_PATTERN)


def _build_benchmark_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    def build_windows(words: Column) -> Column:
        starts = index_range(greatest(size(words) - window_size + 1, lit(1)))
        return transform(
            starts,
            lambda start: array_compact(
                array(*elements_at_offsets(words, start, range(window_size)))
            ),
        )

    exploded = benchmark.select(
        "item_id", explode(let(_normalised_words(), build_windows)).alias("words")
    )
    return exploded.withColumn("length", size("words")).filter(col("length") > 0)


def _winnow(words: Column, gram_size: int, span: int) -> Column:
    """Select the minimum k-gram mark (packed hash and position) in each window of ``span`` words and deduplicate."""
    return array_distinct(
        sliding_reduce(
            positional_hashes(window_hashes(words, gram_size)),
            span - gram_size + 1,
            least,
        )
    )
