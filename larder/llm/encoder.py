"""Encode texts with the ``tokenizers`` library, using a per-worker cache to avoid re-encoding words."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from larder.llm.arrays import RabinKarp, offsets, split_by_size, run_offsets

_MAX_REMEMBERED_WORDS = 690_000
_MAX_CACHED_WORD_BYTES = 48
# Size of each cache buffer: one for words and one for their token ids.
_STORE_BYTES = 16 << 20
_SLOT_BITS = 21
_SLOT_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_TOKENIZER_CALL_BYTES = 1 << 13
# Covers input a tokenizer might merge across words: punctuation, digits, a contraction, accents and mixed whitespace.
_PROBE_TEXT = "One of the words.\n\nIt's  12 345,\r\n\t(café) ́x   end \n"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array, which must not contain nulls."""
    _, bounds, data = pa.concat_arrays([texts.cast(pa.large_binary())]).buffers()
    bounds = np.frombuffer(bounds, np.int64, len(texts) + 1)
    return np.frombuffer(data or b"", np.uint8, bounds[-1]), bounds


def segments(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Split ``data`` at ``bounds`` into a zero-copy Arrow binary array."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(bounds), pa.py_buffer(data)],
    )


class WordEncoder:
    """A tokenizer wrapper for Spark tasks. It is loaded once and broadcast, so executors do not need the file.

    Most BPE tokenizers never merge a word with trailing whitespace, so texts can be split there and token ids
    cached per word. If splitting changes how a probe text is pre-tokenized, texts are encoded whole instead.
    """

    def __init__(self, spark: SparkSession, path: str):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.id_limit = max(tokenizer.get_vocab().values()) + 1
        config = json.loads(tokenizer.to_str())
        self._cuts_at_words = _respects_word_boundaries(
            tokenizer, config["added_tokens"]
        )
        token_lengths = _token_byte_lengths(config) if self._cuts_at_words else None
        # Workers retain broadcast values between tasks, so the word cache stored here is reused too.
        self._shared = spark.sparkContext.broadcast((tokenizer, {}, token_lengths))

    @property
    def tokenizer(self) -> Tokenizer:
        """The underlying tokenizer, with truncation and padding disabled."""
        return self._shared.value[0]

    def word_bounds(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return ``bounds`` plus the offsets at which a text can be split without changing its token ids."""
        return (
            _find_word_boundaries(data, bounds)
            if self._cuts_at_words
            else np.unique(bounds)
        )

    def encode(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the texts delimited by ``bounds`` into token ids and per-text offsets, adding no special tokens."""
        word_bounds = self.word_bounds(data, bounds)
        ids, word_offsets = self.encode_words(segments(data, word_bounds))
        return ids, word_offsets[np.searchsorted(word_bounds, bounds)]

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each word independently and return the token ids and per-word offsets."""
        worker_state = self._shared.value[1]
        if not worker_state:
            worker_state["words"] = _WordCache()
        dict_encoded = words.dictionary_encode()
        packed_ids = worker_state["words"].look_up(
            dict_encoded.dictionary.cast(pa.large_binary()), self._ask_library
        )
        data, bounds = utf8_buffer(packed_ids.take(dict_encoded.indices))
        return data.view(np.int32), bounds // 4

    def _ask_library(self, words: pa.Array) -> pa.Array:
        """Call the underlying tokenizer and return the packed token ids of each word."""
        token_lengths = self._shared.value[2]
        if token_lengths is None:
            ids, bounds = _encode_separately(self.tokenizer, words)
        else:
            ids, bounds = _encode_concatenated(self.tokenizer, words, token_lengths)
        return segments(ids.view(np.uint8), 4 * bounds)


class _WordCache:
    """A hash table of words to packed token ids in fixed-size arrays, using a third of the memory of Python objects.

    Collisions are resolved by linear probing. Entry 0 is the empty word and marks a free slot.
    """

    def __init__(self):
        self._slots = np.zeros(1 << _SLOT_BITS, np.int32)
        self._data = np.zeros((2, _STORE_BYTES), np.uint8)
        self._bounds = np.zeros((2, _MAX_REMEMBERED_WORDS + 1), np.int64)
        self._count = 1

    def look_up(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the packed token ids of distinct ``words``, calling ``encode`` for cache misses."""
        cached_words, cached_ids = map(
            segments, self._data, self._bounds[:, : self._count + 1]
        )
        data, bounds = utf8_buffer(words)
        hashes = (
            RabinKarp(np.append(data, np.uint8(0)))
            .hashes(bounds[:-1], np.diff(bounds))
            .view(np.uint64)
        )
        slots = (hashes * _SLOT_HASH_MULTIPLIER >> np.uint64(64 - _SLOT_BITS)).astype(
            np.int64
        )
        pending = np.arange(len(words))
        while len(pending):
            entries = self._slots[slots[pending]]
            is_mismatch = pc.not_equal(
                cached_words.take(entries), words.take(pending)
            ).to_numpy(zero_copy_only=False)
            pending = pending[is_mismatch & (entries > 0)]
            slots[pending] = (slots[pending] + 1) % len(self._slots)
        entries = self._slots[slots]
        misses = np.flatnonzero(entries == 0)
        packed_ids = cached_ids.take(entries)
        if not len(misses):
            return packed_ids
        new_ids = encode(words.take(misses))
        cacheable = np.flatnonzero(np.diff(bounds)[misses] <= _MAX_CACHED_WORD_BYTES)
        # If several words collide on a free slot, insert the first. The rest are cached on a later lookup.
        to_insert = np.sort(
            cacheable[np.unique(slots[misses[cacheable]], return_index=True)[1]]
        )
        self._add(
            slots[misses[to_insert]],
            words.take(misses[to_insert]),
            new_ids.take(to_insert),
        )
        source_indices = np.arange(len(words))
        source_indices[misses] = len(words) + np.arange(len(misses))
        return pa.concat_arrays([packed_ids, new_ids]).take(source_indices)

    def _add(self, slots: np.ndarray, words: pa.Array, ids: pa.Array) -> None:
        start = self._count
        stop = self._count + len(slots)
        columns = [utf8_buffer(words), utf8_buffer(ids)]
        used_bytes = self._bounds[:, start].copy()
        if (
            stop > _MAX_REMEMBERED_WORDS
            or (used_bytes + [len(data) for data, _ in columns]).max() > _STORE_BYTES
        ):
            # Frequent words tend to be cached first, so evict the newer half.
            self._count = max(start // 2, 1)
            self._slots[self._slots >= self._count] = 0
            return
        for column, (data, bounds) in enumerate(columns):
            self._data[column, used_bytes[column] : used_bytes[column] + len(data)] = (
                data
            )
            self._bounds[column, start : stop + 1] = used_bytes[column] + bounds
        self._slots[slots], self._count = np.arange(start, stop), stop


def _encode_separately(
    tokenizer: Tokenizer, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    ids, word_indices = [], []
    for start, stop in split_by_size(
        np.diff(utf8_buffer(words)[1]), _TOKENIZER_CALL_BYTES
    ):
        batch = (
            words[start:stop]
            .cast(pa.large_string())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids += encoding.ids
        word_indices.append(start + np.array(encoding.word_ids, np.int64))
    return np.array(ids, np.int32), np.searchsorted(
        np.concatenate([[], *word_indices]), np.arange(len(words) + 1)
    )


def _encode_concatenated(
    tokenizer: Tokenizer, words: pa.Array, token_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode words twice as fast by concatenating them where safe and recovering offsets from token byte lengths."""
    # Spark already uses every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    data, bounds = utf8_buffer(words)
    required_splits = np.setdiff1d(bounds, _find_word_boundaries(data, []))
    text_bounds = np.union1d(
        required_splits, bounds[run_offsets(bounds // _TOKENIZER_CALL_BYTES)[:-1]]
    )
    texts = segments(data, text_bounds).cast(pa.large_string()).to_pylist()
    encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ids = np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encodings), np.int32
    )
    return ids, np.searchsorted(offsets(token_lengths[ids]), bounds)


def _token_byte_lengths(config: dict) -> np.ndarray | None:
    """Return the byte length of each token, or None if tokens do not map exactly onto the input bytes."""
    pre_tokenizer = config["pre_tokenizer"]
    model = config["model"]
    added_tokens = config["added_tokens"]
    special_markers = [
        model.get(name)
        for name in ("continuing_subword_prefix", "end_of_word_suffix", "unk_token")
    ]
    text_transforms = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *special_markers,
        *(t["lstrip"] for t in added_tokens),
    ]
    if (
        pre_tokenizer["type"] != "ByteLevel"
        or any(text_transforms)
        or set(ByteLevel.alphabet()) - set(model["vocab"])
    ):
        return None
    lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    lengths |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.array([lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)])


def _find_word_boundaries(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return ``bounds`` plus the offset of each space or newline that follows a known non-whitespace character."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        data[:-1] > ord(" ")
    )
    # All non-ASCII whitespace has a UTF-8 lead byte of C2 or E1 to E3.
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    is_boundary[bounds] = True
    return np.flatnonzero(is_boundary)


def _respects_word_boundaries(tokenizer: Tokenizer, added_tokens: list[dict]) -> bool:
    if tokenizer.pre_tokenizer is None or any(
        t["rstrip"] or t["content"].split() != [t["content"]] for t in added_tokens
    ):
        return False
    data, bounds = utf8_buffer(pa.array([_PROBE_TEXT]))
    words = [
        word.decode()
        for word in segments(data, _find_word_boundaries(data, bounds)).to_pylist()
    ]

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            token for token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    return pre_tokenize(_PROBE_TEXT) == [
        token for word in words for token in pre_tokenize(word)
    ]
