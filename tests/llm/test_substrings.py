import random

from larder.llm.substrings import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    generate_words,
    collect_sorted_rows,
    text,
    without_broadcasts,
)

OUTPUT_COLUMNS = ("doc_id", "n_words", "n_removed", "kept_text")


def assert_matches_brute_force(spark, rows, window=50):
    result_df = remove_repeated_passages(make_documents_df(spark, rows), window)
    assert collect_sorted_rows(result_df, *OUTPUT_COLUMNS) == sort_rows(
        brute_force.remove_repeated_spans(rows, window)
    )


def test_windows_merge_into_maximal_intervals(spark):
    rows = [
        (1, "a b c d e f g h"),
        (2, "a b c d X b c d f g h Y c d Z e f g"),
        (3, "q r s q r s"),
    ]
    results_by_id = {
        row.doc_id: row
        for row in remove_repeated_passages(make_documents_df(spark, rows), 3).collect()
    }
    assert list(map(tuple, results_by_id[2].removed)) == [(0, 4), (5, 11), (15, 18)]
    assert results_by_id[2].kept_text == "X Y c d Z"
    assert results_by_id[1].removed == results_by_id[3].removed == []


def test_edge_cases_match_brute_force(spark):
    passage = generate_words(1, 80)
    rows = [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (-5, " ".join(passage)),
        (-5, " ".join(passage)),
        (1, "\t\n".join(passage[:50])),
        (1, text(7, 60)),
        (2, " ".join(passage[:49])),
        (3, " ".join(passage).upper()),
        (4, f"{text(2, 200_000)} {' '.join(passage[10:])}"),
        (None, " ".join(passage)),
        (None, text(3, 60)),
        (5, text(3, 60)),
    ]
    assert_matches_brute_force(spark, rows)


def test_skewed_data_matches_brute_force_without_broadcast_joins(spark):
    rng = random.Random(4)
    line = text(1, 45)
    passage = text(2, 70)
    parts = [[line], [passage], [line, passage]]
    texts = [
        f"{text(seed, 20)} {' '.join(rng.choice(parts))} {text(seed % 400, 15)}"
        for seed in range(10, 1200)
    ]
    texts += [text(3, 90)] * 600
    with without_broadcasts(spark):
        assert_matches_brute_force(
            spark, list(zip(rng.sample(range(5000), len(texts)), texts))
        )


def test_small_vocabulary_matches_brute_force(spark):
    rng = random.Random(5)
    assert_matches_brute_force(
        spark, [(doc_id, " ".join(rng.choices("ab", k=80))) for doc_id in range(80)], 12
    )


def test_handles_empty_input_and_documents_shorter_than_window(spark):
    assert_matches_brute_force(spark, [])
    assert_matches_brute_force(spark, [(1, "a b"), (2, "a b"), (3, None)])
