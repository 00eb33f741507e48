"""Quality filtering by how much likelier a text is under trusted texts than under the raw corpus.

Both are multinomials over hashed unigrams and bigrams, after Xie et al., "Data Selection for Language Models
via Importance Resampling" (2023). Nothing is resampled: every text is held against one threshold. All of it
is built-in expressions, and judging needs no shuffle.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    concat_ws,
    explode,
    flatten,
    greatest,
    inline,
    length,
    lit,
    log,
    regexp_count,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from larder.llm.expressions import (
    NON_SPACE,
    PUNCTUATION,
    WORD_CHARACTER,
    elements_at_offsets,
    constant_array,
    let,
    mark_hash,
    mark_position,
    positional_hashes,
    find_all_matches,
    split_on_whitespace,
    sanitised_text,
    window_hashes,
)

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MIN_LOG_RATIO = -0.25

_REPEAT_WINDOW = 5
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_TOKEN_PATTERN = f"{WORD_CHARACTER}+|{PUNCTUATION}+"
_SMOOTHING = 8
# Weights are whole millionths of a nat, so a text's sum is exact.
_WEIGHT_SCALE = 1_000_000


@dataclass(frozen=True)
class RatioModel:
    """For each hash bucket, the log of its trusted probability over its raw one, in millionths."""

    weights: tuple[int, ...]


def select_trusted_documents(
    documents: DataFrame, labels: DataFrame, max_documents: int = 20_000
) -> DataFrame:
    """The documents whose ``quality`` label is 1: all, or the ``max_documents`` whose ids hash lowest.

    The bound makes the ids safe to broadcast, so no text is shuffled. Null labels and ids are not trusted.
    """
    ids = (
        labels.filter((col("quality") == 1) & col("doc_id").isNotNull())
        .select("doc_id")
        .distinct()
    )
    chosen = ids.orderBy(xxhash64("doc_id"), "doc_id").limit(max_documents)
    return documents.join(broadcast(chosen), "doc_id", "semi")


def fit_ratio_model(
    corpus: DataFrame, trusted: DataFrame, buckets: int = 1 << 14
) -> RatioModel:
    """Count the n-grams of every ``text`` of both tables. Only ``buckets`` weights reach the caller.

    The raw counts are scaled to the trusted total and both are smoothed alike, so a bucket with little evidence
    weighs little. Without trusted text all weights are 0, and only the base rules reject anything. Repeated rows
    count each time.
    """
    if buckets.bit_count() != 1:
        raise ValueError(f"buckets must be a power of two, got {buckets}")

    def counted(texts: DataFrame, name: str) -> DataFrame:
        pairs = inline(arrays_zip("tokens", _next_tokens(col("tokens")))).alias(
            "token", "successor"
        )
        successor = when(col("successor").isNotNull(), F.hash("successor"))
        bucket = explode(
            array(*_ngram_buckets(F.hash("token"), successor, buckets))
        ).alias("bucket")
        tokens = texts.select(
            find_all_matches(sanitised_text(), _TOKEN_PATTERN).alias("tokens")
        )
        return (
            tokens.select(pairs)
            .select(bucket)
            .dropna()
            .groupBy("bucket")
            .agg(F.count("*").alias(name))
        )

    counts = (
        counted(corpus, "raw")
        .join(counted(trusted, "trusted"), "bucket", "full")
        .fillna(0)
    )
    all_buckets = Window.partitionBy()
    raw = (
        col("raw")
        * F.sum("trusted").over(all_buckets).cast("double")
        / F.sum("raw").over(all_buckets)
    )
    log_ratio = log(
        (col("trusted") + _SMOOTHING)
        / (when(col("raw") > 0, raw).otherwise(0) + _SMOOTHING)
    )
    weights = dict(
        counts.select(
            "bucket", F.round(log_ratio * _WEIGHT_SCALE).cast("long")
        ).collect()
    )
    return RatioModel(tuple(weights.get(bucket, 0) for bucket in range(buckets)))


def assess_quality(
    documents: DataFrame, model: RatioModel, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """One row per input row: ``doc_id``, the base counts, ``base_failed``, ``kept`` and ``log_ratio``.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an
    earlier line) and ``n_repeat_words`` (words in five-word windows that occur twice in the text). A text
    fails the base rules with under 10 words or over 20% repeated ones. It is kept if it passes them and its
    mean log ratio per n-gram is ``min_log_ratio`` or more. A null text is empty: all is 0 and it fails.
    Repeated rows and null ids pass through; other columns are ignored.
    """
    text = col("text")
    texts = documents.select("doc_id", sanitised_text())
    measures = texts.select(
        "doc_id",
        _base_counts(text).alias("base"),
        _log_ratio(text, model).alias("log_ratio"),
    )
    failed = _fails_base_rules(col("base.n_words"), col("base.n_repeat_words"))
    kept = ~failed & (col("log_ratio") >= min_log_ratio)
    return measures.select(
        "doc_id", "base.*", failed.alias("base_failed"), kept.alias("kept"), "log_ratio"
    )


def drop_low_quality(
    documents: DataFrame, model: RatioModel, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """The rows that ``assess_quality`` keeps, with all their columns."""
    failed = let(
        split_on_whitespace(sanitised_text()),
        lambda words: _fails_base_rules(size(words), _count_repeated_words(words)),
    )
    return documents.filter(
        (_log_ratio(sanitised_text(), model) >= min_log_ratio) & ~failed
    )


def _token_hashes(text: Column) -> Column:
    return transform(
        find_all_matches(text, _TOKEN_PATTERN), lambda token: F.hash(token)
    )


def _next_tokens(tokens: Column) -> Column:
    return F.slice(tokens, 2, size(tokens))


def _ngram_buckets(token: Column, successor: Column, buckets: int) -> list[Column]:
    """The buckets of a unigram and of its bigram, from the hashes of two tokens. A last token has no bigram."""
    return [
        ngram.bitwiseAND(buckets - 1)
        for ngram in (token, shiftright(token, 11).bitwiseXOR(successor))
    ]


def _log_ratio(text: Column, model: RatioModel) -> Column:
    def mean_weight(weights: Column, hashes: Column) -> Column:
        def weight(token: Column, successor: Column) -> Column:
            unigram, bigram = _ngram_buckets(token, successor, len(model.weights))
            return weights[unigram] + coalesce(weights[bigram], lit(0))

        total = aggregate(
            zip_with(hashes, _next_tokens(hashes), weight),
            lit(0).cast("long"),
            operator.add,
        )
        return total / greatest(2 * size(hashes) - 1, lit(1)) / _WEIGHT_SCALE

    table = constant_array(model.weights)
    return let(
        table,
        lambda weights: let(
            _token_hashes(text), lambda hashes: mean_weight(weights, hashes)
        ),
    )


def _fails_base_rules(n_words: Column, n_repeat_words: Column) -> Column:
    return (n_words < MIN_WORDS) | (
        100 * n_repeat_words.cast("long") > MAX_REPEAT_PERCENT * n_words.cast("long")
    )


def _base_counts(text: Column) -> Column:
    def counts(words: Column) -> Column:
        worded_lines = F.filter(split(text, "\n"), lambda line: line.rlike(NON_SPACE))
        named = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": let(
                worded_lines, lambda lines: size(lines) - size(array_distinct(lines))
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in named.items())
        )

    return let(split_on_whitespace(text), counts)


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window that occurs twice. Only windows with equal hashes are compared as text."""

    def spelled_out(start: Column) -> Column:
        text = concat_ws(" ", *elements_at_offsets(words, start, range(_REPEAT_WINDOW)))
        return struct(text.alias("text"), start.alias("start"))

    def count(hashes: Column) -> Column:
        suspects = transform(
            _filter_to_duplicate_keys(positional_hashes(hashes), mark_hash),
            mark_position,
        )
        starts = _filter_to_duplicate_keys(
            transform(suspects, spelled_out), lambda entry: entry["text"]
        )["start"]
        covered = flatten(
            transform(starts, lambda start: sequence(start, start + _REPEAT_WINDOW - 1))
        )
        all_differ = size(array_distinct(hashes)) == size(hashes)
        return when(all_differ, 0).otherwise(size(array_distinct(covered)))

    return let(window_hashes(words, _REPEAT_WINDOW), count)


def _filter_to_duplicate_keys(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """The entries whose ``key``, by which they must sort first, is also that of another."""

    def among(ordered: Column) -> Column:
        def has_twin(entry: Column, index: Column) -> Column:
            return key(entry).isin(
                *map(key, elements_at_offsets(ordered, index, range(-1, 2, 2)))
            )

        return F.filter(ordered, has_twin)

    return let(sort_array(entries), among)
