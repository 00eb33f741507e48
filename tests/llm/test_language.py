import numpy as np
import pyarrow as pa
import pytest

from larder.llm.language import (
    MAX_LANGUAGES,
    LanguageFilters,
    fit_filters,
    identify_languages,
)
from tests.llm.corpus import (
    SYLLABLES,
    make_documents_df,
    plan,
    collect_sorted_rows,
    table,
    text,
)


def make_labelled_df(spark, rows):
    return table(spark, rows, lang=pa.string(), text=pa.string())


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        (language, text(seed, 200, language))
        for language in SYLLABLES
        for seed in range(10)
    ]
    return fit_filters(
        make_labelled_df(
            spark, [*rows, rows[0], (None, "no label"), ("aa", None), ("bb", "")]
        )
    )


def test_predicts_language_of_unseen_texts(spark, filters):
    cases = [
        (language, n_words) for language in SYLLABLES for n_words in (3, 40, 30_000)
    ]
    rows = [
        (doc_id, text(100 + doc_id, n_words, language).upper())
        for doc_id, (language, n_words) in enumerate(cases)
    ]
    predictions = sorted(
        identify_languages(make_documents_df(spark, rows), filters).collect()
    )
    assert [row.lang_pred for row in predictions] == [language for language, _ in cases]
    assert all(0.7 < row.score <= 1 for row in predictions)


def test_prediction_uses_full_text(spark, filters):
    mixed_text = f"{text(1, 2000, 'aa')} {text(2, 5000, 'bb')}"
    assert collect_sorted_rows(
        identify_languages(make_documents_df(spark, [(1, mixed_text)]), filters),
        "lang_pred",
    ) == [("bb",)]


def test_handles_edge_case_rows(spark, filters):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 !! 😀"),
        (None, text(1, 9, "cc")),
        (5, "漢字"),
        (5, "漢字"),
    ]
    assert collect_sorted_rows(
        identify_languages(make_documents_df(spark, rows), filters).filter("score = 0")
    ) == [
        (1, "und", 0),
        (2, "und", 0),
        (3, "und", 0),
        (5, filters.languages[0], 0),
        (5, filters.languages[0], 0),
    ]


def test_score_is_independent_of_other_rows_in_batch(spark, filters):
    rows = [(doc_id, text(doc_id, 2, "bb")) for doc_id in range(30)]
    batched_df = identify_languages(make_documents_df(spark, rows), filters).filter(
        "doc_id = 7"
    )
    assert collect_sorted_rows(batched_df) == collect_sorted_rows(
        identify_languages(make_documents_df(spark, rows[7:8]), filters)
    )


def test_saturated_filter_false_positives_do_not_change_prediction(spark, filters):
    noise = (np.random.default_rng(0).random(filters.planes.shape) < 0.95).astype(
        np.uint8
    ) << 3
    saturated_filters = LanguageFilters(
        (*filters.languages, "noise"), filters.planes | noise
    )
    mixed_text = f"{text(1, 700, 'aa')} {text(2, 300, 'bb')}"
    assert collect_sorted_rows(
        identify_languages(
            make_documents_df(spark, [(1, mixed_text)]), saturated_filters
        ),
        "lang_pred",
    ) == [("aa",)]


def test_supports_languages_across_multiple_bit_planes(spark):
    alphabets = {
        f"l{index:02}": "".join(chr(0x4E00 + 3 * index + i) for i in range(3))
        for index in range(20)
    }
    fitted_filters = fit_filters(
        make_labelled_df(
            spark, [(name, letters * 5) for name, letters in alphabets.items()]
        )
    )
    predictions_df = identify_languages(
        make_documents_df(spark, enumerate(alphabets.values())), fitted_filters
    )
    assert [row.lang_pred for row in sorted(predictions_df.collect())] == list(
        alphabets
    )


def test_raises_on_too_many_languages(spark):
    with pytest.raises(ValueError, match="different values"):
        fit_filters(
            make_labelled_df(
                spark, [(str(i), "word") for i in range(MAX_LANGUAGES + 1)]
            )
        )


def test_handles_empty_input(spark, filters):
    assert identify_languages(make_documents_df(spark, []), filters).count() == 0
    empty_filters = fit_filters(make_labelled_df(spark, []))
    assert collect_sorted_rows(
        identify_languages(make_documents_df(spark, [(1, "word")]), empty_filters)
    ) == [(1, "und", 0)]


def test_prediction_plan_has_no_shuffle(spark, filters, small_data):
    assert "Exchange" not in plan(
        identify_languages(
            spark.read.parquet(f"{small_data}/documents.parquet"), filters
        )
    )
