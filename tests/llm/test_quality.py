import math
import re

import pyarrow as pa
import pytest

from larder.llm.quality import (
    assess_quality,
    drop_low_quality,
    fit_ratio_model,
    select_trusted_documents,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    plan,
    generate_words,
    collect_sorted_rows,
    table,
    text,
)

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
CLEAN_DOCS = [(i, text(i, 400)) for i in range(150)]
# Synthetic low-quality documents: navigation menus and all-caps text.
LOW_QUALITY_DOCS = [(1000 + i, " | ".join(generate_words(i, 200))) for i in range(10)]
LOW_QUALITY_DOCS += [
    (2000 + i, "!! ".join(generate_words(i, 200)).upper()) for i in range(10)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_ratio_model(
        make_documents_df(spark, CLEAN_DOCS + LOW_QUALITY_DOCS),
        make_documents_df(spark, CLEAN_DOCS[:100]),
    )


def test_base_counts_match_brute_force(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "a <b> #c\n \na <b> #c\n \na <b> #c\r\n|\n|",
        "same " * 30,
        f"a b c d e {text(1, 40)} a b c d e",
        f"a b c d e {text(1, 39)} a b c d e",
        f"{text(2, 60_000)} {text(2, 700)}",
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, texts[3])]
    expected = [
        (doc_id, *brute_force.compute_base_counts(content)) for doc_id, content in rows
    ]
    assert collect_sorted_rows(
        assess_quality(make_documents_df(spark, rows), model),
        "doc_id",
        *BASE_METRIC_COLUMNS,
    ) == sort_rows(expected)
    assert [row[-2:] for row in expected[10:12]] == [(10, False), (10, True)]


def test_drops_low_quality_and_keeps_clean_documents_outside_trusted_set(spark, model):
    corpus_df = make_documents_df(
        spark,
        [
            *CLEAN_DOCS,
            *LOW_QUALITY_DOCS,
            (3000, "too short"),
            (3001, None),
            (None, text(500, 400)),
        ],
    )
    expected = sort_rows([(None,), *((doc_id,) for doc_id, _ in CLEAN_DOCS)])
    filtered_df = drop_low_quality(corpus_df, model)
    assert (
        collect_sorted_rows(assess_quality(corpus_df, model).filter("kept"), "doc_id")
        == collect_sorted_rows(filtered_df, "doc_id")
        == expected
    )
    assert filtered_df.columns == corpus_df.columns


def test_log_ratio_matches_manual_calculation(spark):
    corpus_df = make_documents_df(spark, [(1, "a"), (2, "b")])
    fitted_model = fit_ratio_model(corpus_df, make_documents_df(spark, [(1, "a")] * 24))
    scores = collect_sorted_rows(
        assess_quality(
            corpus_df.union(make_documents_df(spark, [(3, "a b")])), fitted_model
        ),
        "doc_id",
        "log_ratio",
    )
    score_a = math.log((24 + 8) / (12 + 8))
    score_b = math.log(8 / (12 + 8))
    assert [score for _, score in scores] == pytest.approx(
        [score_a, score_b, (score_a + score_b) / 3], abs=1e-6
    )


def test_trusted_selection_filters_by_label_and_respects_max_documents(spark):
    rows = [(0, 1), (0, 1), (1, 1), (2, 1), (3, 0), (4, None), (None, 1)]
    labels_df = table(spark, rows, doc_id=pa.int64(), quality=pa.int32())
    assert collect_sorted_rows(
        select_trusted_documents(make_documents_df(spark, CLEAN_DOCS), labels_df),
        "doc_id",
    ) == [(0,), (1,), (2,)]
    assert (
        select_trusted_documents(
            make_documents_df(spark, CLEAN_DOCS), labels_df, max_documents=2
        ).count()
        == 2
    )


def test_handles_empty_input(spark):
    empty_df = make_documents_df(spark, [])
    low_quality_df = make_documents_df(spark, LOW_QUALITY_DOCS[10:])
    assert assess_quality(empty_df, fit_ratio_model(empty_df, empty_df)).count() == 0
    assert set(
        collect_sorted_rows(
            assess_quality(low_quality_df, fit_ratio_model(low_quality_df, empty_df)),
            "kept",
            "log_ratio",
        )
    ) == {(True, 0)}


def test_scoring_plan_has_no_python_udf_or_shuffle(spark, model, small_data):
    assessed_df = assess_quality(
        spark.read.parquet(f"{small_data}/documents.parquet"), model
    )
    assert not re.search("Python|Arrow|Exchange", plan(assessed_df))
