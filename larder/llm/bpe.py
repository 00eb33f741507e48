"""BPE encoding and decoding, with cached encodings for passages that repeat across documents.

Texts are split by content-defined chunking with a rolling hash. A boundary depends only on the preceding bytes,
so a repeated passage yields the same chunks at any position. Chunks that repeat in the corpus are encoded once,
and a document's initial encoding is the concatenation of its chunks' token ids. A boundary may split a word, so
a window around each one is re-encoded, widened until its ids match the initial encoding at both ends, and applied
as a patch. Patches start and end on word boundaries, so the result is identical to the tokenizer's output.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, desc
from tokenizers import Tokenizer

from larder.llm.arrays import to_list_array, offsets, concat_ranges, slice_text_batches
from larder.llm.encoder import WordEncoder, segments, utf8_buffer
from larder.llm.expressions import sanitised_text
from larder.llm.hot_keys import find_key_indices

_ROLLING_WINDOW_BYTES = 16
_ROLLING_HASH_BASE = np.uint32(0x9E3779B1)
# Chunks longer than this multiple of the average size are never cached, which bounds the cache size.
_SHARED_CHUNK_FACTOR = 4
# Encoding and decoding a slice of text uses dozens of times its size in memory.
_SLICE_BYTES = 1 << 18


def encode_documents(
    documents: DataFrame,
    tokenizer_path: str,
    with_decoded: bool = False,
    chunk_bytes: int = 256,
    max_shared_chunks: int = 1 << 14,
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``token_ids`` and optionally the ``decoded`` text.

    The ids match the tokenizer's output for the full text, without added special tokens, truncation or padding.
    Chunks average ``chunk_bytes`` bytes. The ``max_shared_chunks`` repeated chunks that save the most work, each
    at most four times that size, are cached and broadcast; all others are encoded on demand. Neither setting
    affects the result, and documents are never shuffled.

    Null text is treated as empty and yields no ids. Duplicate rows and null ``doc_id`` values are preserved;
    other columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select(col("doc_id").cast("long"), sanitised_text())
    encoder = WordEncoder(spark, tokenizer_path)
    chunk_cache = spark.sparkContext.broadcast(
        build_chunk_cache(texts, encoder, chunk_bytes, max_shared_chunks)
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = _build_decoder(encoder.tokenizer) if with_decoded else None
        # A reused worker's memory pools still hold buffers freed by earlier tasks.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            token_ids = _encode_texts(
                batch["text"], encoder, chunk_cache.value, chunk_bytes
            )
            decoded = {"decoded": decode(token_ids)} if decode else {}
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "token_ids": token_ids, **decoded}
            )

    return texts.mapInArrow(
        encode_batches,
        "doc_id long, token_ids array<int>"
        + (", decoded string" if with_decoded else ""),
    )


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's ``token_ids``, including special tokens, and return ``doc_id`` and ``decoded``.

    A null array is treated as empty. Null and out-of-vocabulary token ids are skipped.
    """
    encoder = WordEncoder(encoded.sparkSession, tokenizer_path)
    valid_ids = F.filter(
        coalesce("token_ids", array()),
        lambda token_id: token_id.between(0, encoder.id_limit - 1),
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = _build_decoder(encoder.tokenizer)
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "decoded": decode(batch["token_ids"])}
            )

    cleaned = encoded.select(
        col("doc_id").cast("long"), valid_ids.cast("array<int>").alias("token_ids")
    )
    return cleaned.mapInArrow(decode_batches, "doc_id long, decoded string")


def build_chunk_cache(
    texts: DataFrame, encoder: WordEncoder, chunk_bytes: int, max_chunks: int
) -> dict[bytes, bytes]:
    """Map the top ``max_chunks`` chunks of ``text``, ranked by duplicated bytes, to their packed token ids."""

    def extract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            data, bounds = utf8_buffer(batch["text"])
            chunk_bounds = _find_chunk_boundaries(data, bounds, chunk_bytes)
            chunks = segments(data, chunk_bounds).cast(pa.binary())
            sizes = np.diff(chunk_bounds)
            keys = np.fromiter(
                map(xxhash.xxh3_64_intdigest, chunks.to_numpy(zero_copy_only=False)),
                np.uint64,
            )
            chunk_batch = pa.record_batch(
                {"key": keys.view(np.int64), "size": sizes, "chunk": chunks}
            )
            yield chunk_batch.filter(sizes <= _SHARED_CHUNK_FACTOR * chunk_bytes)

    def extract_chunk_sizes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (batch.select(["key", "size"]) for batch in extract_chunks(batches))

    savings = (
        texts.select("text")
        .mapInArrow(extract_chunk_sizes, "key long, size long")
        .groupBy("key")
    )
    savings = savings.agg((F.sum("size") - F.max("size")).alias("saved")).filter(
        col("saved") > 0
    )
    top_keys = np.sort(
        savings.orderBy(desc("saved"), "key")
        .limit(max_chunks)
        .toArrow()["key"]
        .to_numpy()
    )

    def extract_top_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            batch.select(["chunk"]).filter(
                find_key_indices(top_keys, batch["key"].to_numpy()) >= 0
            )
            for batch in extract_chunks(batches)
        )

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, bounds = encoder.encode(*utf8_buffer(batch["chunk"]))
            yield batch.append_column(
                "ids", segments(ids.view(np.uint8), 4 * bounds).cast(pa.binary())
            )

    distinct_chunks = (
        texts.select("text").mapInArrow(extract_top_chunks, "chunk binary").distinct()
    )
    table = distinct_chunks.mapInArrow(
        encode_chunks, "chunk binary, ids binary"
    ).toArrow()
    return dict(zip(table["chunk"].to_pylist(), table["ids"].to_pylist()))


def _find_chunk_boundaries(
    data: np.ndarray, bounds: np.ndarray, chunk_bytes: int
) -> np.ndarray:
    """Return ``bounds`` plus each character boundary where the preceding 16 bytes hash to at most a threshold."""
    hashes = (data + np.uint32(1)) * _ROLLING_HASH_BASE
    width = 1
    while width < _ROLLING_WINDOW_BYTES:
        hashes = (
            hashes[:-width] * np.uint32(pow(int(_ROLLING_HASH_BASE), width, 1 << 32))
            + hashes[width:]
        )
        width *= 2
    candidates = (
        np.flatnonzero(hashes[:-1] <= 0xFFFFFFFF // chunk_bytes) + _ROLLING_WINDOW_BYTES
    )
    within_one_text = (
        candidates - bounds[np.searchsorted(bounds, candidates, "right") - 1]
        >= _ROLLING_WINDOW_BYTES
    )
    return np.union1d(
        candidates[within_one_text & (data[candidates] & 0xC0 != 0x80)], bounds
    )


def _encode_texts(
    texts: pa.Array, encoder: WordEncoder, shared: dict[bytes, bytes], chunk_bytes: int
) -> pa.ListArray:
    data, bounds = utf8_buffer(texts)
    chunks = _EncodedChunks(
        data, _find_chunk_boundaries(data, bounds, chunk_bytes), encoder, shared
    )
    word_bounds = encoder.word_bounds(data, bounds)
    inner_bounds = np.setdiff1d(chunks.cuts, bounds)
    text_end_indices = np.searchsorted(bounds, inner_bounds)
    # Patches are word ranges. Each starts as the words adjacent to a chunk boundary and may grow to the full text.
    first = np.searchsorted(word_bounds, inner_bounds) - 1
    last = np.searchsorted(word_bounds, inner_bounds, "right")
    min_first = np.searchsorted(word_bounds, bounds[text_end_indices - 1])
    max_last = np.searchsorted(word_bounds, bounds[text_end_indices])
    while True:
        is_group_start = np.ones(len(first), bool)
        is_group_start[1:] = first[1:] >= np.maximum.accumulate(last)[:-1]
        group_starts = np.flatnonzero(is_group_start)
        first = first[group_starts]
        last = np.maximum.reduceat(last, group_starts)
        min_first = min_first[group_starts]
        max_last = max_last[group_starts]
        patch_ids, patch_bounds = _encode_ranges(
            data, word_bounds[first], word_bounds[last], encoder
        )
        starts = chunks.index_at(word_bounds[first])
        stops = chunks.index_at(word_bounds[last])
        new_ids = np.append(patch_ids, -1)
        old_ids = np.append(chunks.ids, -1)
        grow_left = (first > min_first) & (
            new_ids[patch_bounds[:-1]] != old_ids[starts]
        )
        grow_right = (last < max_last) & (
            new_ids[patch_bounds[1:] - 1] != old_ids[stops - 1]
        )
        if not (grow_left | grow_right).any():
            break
        first, last = first - grow_left, last + grow_right

    # Interleave unchanged ranges of the initial encoding with the patches.
    source_starts, lengths = np.empty((2, 2 * len(starts) + 1), np.int64)
    source_starts[0::2], source_starts[1::2] = (
        np.append(0, stops),
        len(chunks.ids) + patch_bounds[:-1],
    )
    lengths[0::2], lengths[1::2] = np.append(starts, len(chunks.ids)) - source_starts[
        0::2
    ], np.diff(patch_bounds)
    offset_shifts = offsets(np.diff(patch_bounds) - (stops - starts))
    text_bounds = (
        chunks.index_at(bounds)
        + offset_shifts[np.searchsorted(word_bounds[first], bounds)]
    )
    return to_list_array(
        text_bounds,
        np.concatenate((chunks.ids, patch_ids))[concat_ranges(source_starts, lengths)],
    )


class _EncodedChunks:
    """Concatenated token ids of independently encoded chunks."""

    def __init__(
        self,
        data: np.ndarray,
        chunk_bounds: np.ndarray,
        encoder: WordEncoder,
        shared: dict[bytes, bytes],
    ):
        self._data = data
        self._encoder = encoder
        self.cuts = chunk_bounds
        packed_ids = list(
            map(shared.get, segments(data, chunk_bounds).to_numpy(zero_copy_only=False))
        )
        cache_misses = np.flatnonzero([ids is None for ids in packed_ids])
        ids, bounds = _encode_ranges(
            data, chunk_bounds[cache_misses], chunk_bounds[cache_misses + 1], encoder
        )
        for index, chunk_token_ids in zip(
            cache_misses,
            segments(ids.view(np.uint8), 4 * bounds).to_numpy(zero_copy_only=False),
        ):
            packed_ids[index] = chunk_token_ids
        self.ids = np.frombuffer(b"".join(packed_ids), np.int32)
        self._chunk_starts = offsets(
            np.array([len(ids) // 4 for ids in packed_ids], np.int64)
        )

    def index_at(self, word_bounds: np.ndarray) -> np.ndarray:
        """Map the byte offsets of word boundaries to indices in ``ids``, counting from the nearest chunk boundary."""
        after = np.searchsorted(self.cuts, word_bounds)
        before = np.maximum(after - 1, 0)
        nearest = np.where(
            word_bounds - self.cuts[before] < self.cuts[after] - word_bounds,
            before,
            after,
        )
        nearest_bounds = self.cuts[nearest]
        _, gap_offsets = _encode_ranges(
            self._data, *np.sort([word_bounds, nearest_bounds], axis=0), self._encoder
        )
        return self._chunk_starts[nearest] + np.sign(
            word_bounds - nearest_bounds
        ) * np.diff(gap_offsets)


def _encode_ranges(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray, encoder: WordEncoder
) -> tuple[np.ndarray, np.ndarray]:
    view = memoryview(data)
    concatenated = b"".join(
        [view[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())]
    )
    return encoder.encode(
        np.frombuffer(concatenated, np.uint8), offsets(stops - starts)
    )


def _build_decoder(tokenizer: Tokenizer) -> Callable[[pa.ListArray], pa.Array]:
    """Build a batch decoder. Tokenizers without a decoder join tokens with spaces, which Arrow can vectorize."""
    vocabulary = pa.array(
        map(tokenizer.id_to_token, range(tokenizer.get_vocab_size())), pa.string()
    )
    if tokenizer.decoder is not None or vocabulary.null_count:
        return lambda ids: pa.array(
            (tokenizer.decode(row.as_py(), False) for row in ids), pa.string()
        )
    return lambda ids: pc.binary_join(
        to_list_array(offsets(ids.value_lengths()), vocabulary.take(ids.flatten())), " "
    )
