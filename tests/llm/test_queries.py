"""Validate the built-in reports on the smallest dataset against SQL, brute force, reference tokenizers and labels."""

import hashlib
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from larder.llm import queries, statements
from larder.llm.encoder import resolve_tokenizer_path
from tests.expected import assert_matches_sql
from tests.llm import brute_force
from tests.llm.corpus import sort_rows, collect_sorted_rows


def read_parquet_rows(folder, table_name, *columns):
    return list(
        zip(
            *pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def rows(small_data):
    return sorted(read_parquet_rows(small_data, "documents", "doc_id", "text"))


def test_language_accuracy_on_held_out_documents(spark, small_data):
    labels = dict(read_parquet_rows(small_data, "documents", "doc_id", "lang"))
    held_out = [
        row
        for row in queries.document_languages(spark, small_data).collect()
        if row.held_out
    ]
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in labels if zlib.crc32(b"%d" % doc_id) % 5 == 0
    }
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) >= 0.95


def test_quality_counts_and_labels(spark, small_data, rows):
    assessed = sorted(queries.document_quality(spark, small_data).collect())
    assert [row[1:7] for row in assessed] == [
        brute_force.compute_base_counts(text) for _, text in rows
    ]
    predictions = {row.doc_id: row.kept for row in assessed}
    labels = read_parquet_rows(small_data, "labels", "doc_id", "quality")
    assert (
        np.mean([predictions[doc_id] == quality for doc_id, quality in labels]) >= 0.95
    )
    model_rejected_texts = [
        text
        for row, (_, text) in zip(assessed, rows)
        if not row.kept and not row.base_failed
    ]
    assert model_rejected_texts and all(
        re.search("[#*$%&|]|!!", text) for text in model_rejected_texts
    )


@pytest.mark.parametrize(
    ("report", "statement"),
    [
        (queries.benchmark_contamination, statements.BENCHMARK_CONTAMINATION),
        (queries.repeated_passages, statements.REPEATED_PASSAGES),
        (queries.near_duplicate_classes, statements.NEAR_DUPLICATE_CLASSES),
    ],
    ids=["contamination", "passages", "classes"],
)
def test_report_matches_reference_sql(spark, small_data, report, statement):
    assert_matches_sql(report(spark, small_data).toArrow(), statement, small_data)


def test_benchmark_contamination(spark, small_data, rows):
    items = read_parquet_rows(small_data, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_matched,
            len(ids),
            sha256(",".join(sorted(map(str, ids)))),
            n_matched > 0,
        )
        for (doc_id, _), (n_words, n_matched, ids) in zip(
            rows, brute_force.benchmark_overlap(dict(rows).values(), items)
        )
    ]
    assert collect_sorted_rows(
        queries.benchmark_contamination(spark, small_data)
    ) == sort_rows(expected)


def test_token_file_index(spark, small_data, rows):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.BYTE_TOKENIZER))
    expected = []
    offset = 0
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert collect_sorted_rows(
        queries.token_file_index(spark, small_data)
    ) == sort_rows(expected)


def test_repeated_passages(spark, small_data, rows):
    expected = [
        (*counts, sha256(deduped_text))
        for *counts, deduped_text in brute_force.remove_repeated_spans(rows)
    ]
    assert collect_sorted_rows(
        queries.repeated_passages(spark, small_data)
    ) == sort_rows(expected)


def test_document_secrets(spark, small_data, rows):
    rules = {
        "assign": (
            r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            6,
        ),
        "access": (r"(AKIA[A-Z0-9]+)", 20),
        "hex": (r"([0-9a-f]+)", 24),
    }
    expected = []
    for doc_id, text in rows:
        matches = {
            kind: [
                m for m in re.finditer(pattern, text or "") if len(m[1]) >= min_length
            ]
            for kind, (pattern, min_length) in rules.items()
        }
        spans = sorted(
            ((kind, *match.span()) for kind in rules for match in matches[kind]),
            key=lambda span: span[1],
        )
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (
                doc_id,
                *map(len, matches.values()),
                sha256(serialized_spans),
                serialized_spans,
            )
        )
    assert collect_sorted_rows(
        queries.document_secrets(spark, small_data)
    ) == sort_rows(expected)


def test_near_duplicate_classes(spark, small_data, rows):
    assert collect_sorted_rows(
        queries.near_duplicate_classes(spark, small_data)
    ) == sort_rows(brute_force.find_similarity_clusters(rows))


def test_detects_all_license_notices(spark, small_data, rows):
    expected = [
        (doc_id,)
        for doc_id, text in rows
        if re.search("[Ll]icense|rights reserved", text or "")
    ]
    assert collect_sorted_rows(
        queries.document_licenses(spark, small_data).filter("n_licenses > 0"), "doc_id"
    ) == sort_rows(expected)


def test_bpe_round_trip(spark, small_data, rows):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_TOKENIZER))
    expected = []
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(" ".join(map(str, ids))),
                sha256(tokenizer.decode(ids, False)),
            )
        )
    assert collect_sorted_rows(queries.bpe_round_trip(spark, small_data)) == sort_rows(
        expected
    )
