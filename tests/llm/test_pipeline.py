import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from larder.llm.encoder import resolve_tokenizer_path
from larder.llm.queries import WORD_TOKENIZER
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_rows,
    generate_words,
    collect_sorted_rows,
    table,
    text,
)

BENCHMARK_QUESTION = text(900, 25)
CLEAN_DOCS = [
    *((doc_id, text(doc_id, 400)) for doc_id in range(100)),
    (100, text(100, 20_000)),
]
# Dummy password, used only for testing.
TEXT_WITH_SECRET = f"{text(200, 300)} password=abcdef12 end"
DIRTY_DOCS = [
    (201, " | ".join(generate_words(201, 300))),
    (202, CLEAN_DOCS[0][1]),
    (203, f"{CLEAN_DOCS[1][1]} and more"),
    (204, f"{text(204, 300)} {BENCHMARK_QUESTION}"),
    (205, TEXT_WITH_SECRET),
]


def corpus(spark, rows):
    rows = [(doc_id, content, None, len(content or "")) for doc_id, content in rows]
    return table(
        spark,
        rows,
        doc_id=pa.int64(),
        text=pa.string(),
        lang=pa.string(),
        n_chars=pa.int64(),
    )


@pytest.fixture(scope="module")
def corpus_folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    labels = [(doc_id, 1) for doc_id, _ in CLEAN_DOCS[30:]]
    corpus(
        spark,
        [*CLEAN_DOCS, CLEAN_DOCS[5], *DIRTY_DOCS, *enumerate(EDGE_CASE_TEXTS, 300)],
    ).write.parquet(f"{folder}/documents.parquet")
    table(spark, labels, doc_id=pa.int64(), quality=pa.int32()).write.parquet(
        f"{folder}/labels.parquet"
    )
    table(
        spark, [(1, BENCHMARK_QUESTION)], item_id=pa.int64(), text=pa.string()
    ).write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_pipeline_drops_dirty_documents_and_encodes_clean_ones(spark, corpus_folder):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    expected_docs = [
        *CLEAN_DOCS,
        (205, TEXT_WITH_SECRET.replace("password=abcdef12", "[SECRET]")),
    ]
    expected = sort_rows(
        (doc_id, tokenizer.encode(content, add_special_tokens=False).ids)
        for doc_id, content in expected_docs
    )
    encoded_df = corpus_pipeline.run(spark, corpus_folder).filter("doc_id != 305")
    assert collect_sorted_rows(encoded_df, "doc_id", "token_ids") == expected


@pytest.mark.parametrize(
    ("name", "rows_out"),
    [
        ("quality_rules", 3),
        ("jaccard_join", 6),
        ("decontamination", 7),
        ("secret_scans", 7),
        ("bpe_encoding", 7),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, corpus_folder, name, rows_out
):
    run_stage = dict(corpus_pipeline.STAGES)[name]
    corpus_df = corpus(
        spark,
        [
            CLEAN_DOCS[40],
            CLEAN_DOCS[40],
            (None, CLEAN_DOCS[41][1]),
            (None, None),
            (1, None),
            (2, ""),
            (3, " "),
        ],
    )
    result_df = run_stage(spark, corpus_df, corpus_folder)
    assert len(result_df.collect()) == rows_out
    assert result_df.dtypes == corpus_df.dtypes or name == "bpe_encoding"
    assert run_stage(spark, corpus(spark, []), corpus_folder).collect() == []


def test_redaction_updates_n_chars(spark, corpus_folder):
    redacted_df = corpus_pipeline.redact(
        spark, corpus(spark, [(1, "é password=abcdef12")]), corpus_folder
    )
    assert collect_sorted_rows(redacted_df, "text", "n_chars") == [("é [SECRET]", 10)]
