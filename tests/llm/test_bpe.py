import random
import sys

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from larder.llm import encoder as encoder_module
from larder.llm.arrays import to_list_array
from larder.llm.bpe import decode_documents, encode_documents, build_chunk_cache
from larder.llm.encoder import WordEncoder, resolve_tokenizer_path, utf8_buffer
from larder.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    collect_sorted_rows,
    table,
    text,
)

# Fragments whose token ids depend on the surrounding text.
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　'.7aZßİΣé́가漢😀",
    "  ",
    "'ll",
    "'s",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER, WORD_TOKENIZER])
def path(request):
    return resolve_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def encoder(spark, path):
    return WordEncoder(spark, path)


def make_edge_case_rows():
    rng, passage = random.Random(3), text(1, 300)
    texts = [
        *EDGE_CASE_TEXTS,
        " " * 3000,
        text(0, 30_000),
        *("".join(rng.choices(EDGE_CASE_FRAGMENTS, k=200)) for _ in range(60)),
    ]
    texts += [f"{text(seed, seed)} {passage} {texts[-seed]}" for seed in range(1, 20)]
    return [*enumerate(texts), (None, passage), (12, texts[12])]


def compute_expected_rows(rows, path):
    tokenizer = Tokenizer.from_file(path)
    encoded = [
        (doc_id, tokenizer.encode(content or "", add_special_tokens=False).ids)
        for doc_id, content in rows
    ]
    return sort_rows(
        (doc_id, ids, tokenizer.decode(ids, skip_special_tokens=False))
        for doc_id, ids in encoded
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2), max_size=12
        ).map("".join),
        max_size=4,
    )
)
def test_word_encoder_matches_reference_tokenizer(encoder, texts):
    ids, offsets = encoder.encode(*utf8_buffer(pa.array(texts, pa.string())))
    assert to_list_array(offsets, ids).to_pylist() == [
        encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts
    ]


def test_cached_words_are_not_stored_as_python_objects(encoder):
    words = pa.array([f" word{i}" for i in range(20_000)], pa.large_binary())
    encoder.encode_words(words[:100])
    blocks_before = sys.getallocatedblocks()
    encoder.encode_words(words)
    assert sys.getallocatedblocks() - blocks_before < len(words) / 10


@pytest.mark.parametrize("store_bytes", [300, 10_000])
def test_cache_collisions_and_evictions_preserve_token_ids(
    spark, path, monkeypatch, store_bytes
):
    for name, value in {
        "_SLOT_BITS": 6,
        "_MAX_REMEMBERED_WORDS": 50,
        "_STORE_BYTES": store_bytes,
    }.items():
        monkeypatch.setattr(encoder_module, name, value)
    small_cache_encoder = WordEncoder(spark, path)
    rng = random.Random(4)
    for _ in range(200):
        content = " ".join(f"w{rng.randrange(150)}" for _ in range(rng.randrange(40)))
        ids, _ = small_cache_encoder.encode(*utf8_buffer(pa.array([content])))
        assert (
            ids.tolist()
            == small_cache_encoder.tokenizer.encode(
                content, add_special_tokens=False
            ).ids
        )


@pytest.mark.parametrize(("chunk_bytes", "max_shared_chunks"), [(3, 50), (256, 1000)])
def test_chunked_encoding_matches_reference_tokenizer(
    spark, path, chunk_bytes, max_shared_chunks
):
    rows = make_edge_case_rows()
    encoded_df = encode_documents(
        make_documents_df(spark, rows), path, True, chunk_bytes, max_shared_chunks
    )
    assert collect_sorted_rows(encoded_df) == compute_expected_rows(rows, path)


def test_encodes_whole_texts_when_tokenizer_merges_across_words(spark, tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    path = str(tmp_path / "joining.json")
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(use_regex=False)
    tokenizer.save(path)
    rows = [(1, text(1, 200)), (2, text(1, 150)), (3, None)]
    assert collect_sorted_rows(
        encode_documents(make_documents_df(spark, rows), path, True, chunk_bytes=32)
    ) == compute_expected_rows(rows, path)


def test_caches_repeated_passage_regardless_of_offset(spark, encoder):
    passage = text(1, 1000)
    corpus_df = make_documents_df(
        spark, [(1, f"{text(2, 333)} {passage}"), (2, f"{passage} {text(3, 500)}")]
    )
    chunk_cache = build_chunk_cache(corpus_df, encoder, 64, 10_000)
    assert sum(
        len(chunk) for chunk in chunk_cache if chunk.decode() in passage
    ) > 0.7 * len(passage)


def test_decoding_skips_invalid_token_ids(spark, path):
    tokenizer = Tokenizer.from_file(path)
    ids = tokenizer.encode("Héllo <|endoftext|> 😀", add_special_tokens=False).ids
    rows = [(1, ids), (2, None), (None, [None, -1, *ids, 10**6])]
    decoded_df = decode_documents(
        table(spark, rows, doc_id=pa.int64(), token_ids=pa.list_(pa.int64())), path
    )
    assert collect_sorted_rows(decoded_df) == [
        (1, tokenizer.decode(ids, False)),
        (2, ""),
        (None, tokenizer.decode(ids, False)),
    ]


def test_handles_empty_input_and_null_text(spark):
    path = resolve_tokenizer_path(WORD_TOKENIZER)
    assert encode_documents(make_documents_df(spark, []), path).count() == 0
    assert collect_sorted_rows(
        encode_documents(make_documents_df(spark, [(1, None), (2, "a")]), path)
    ) == [(1, []), (2, [320])]
