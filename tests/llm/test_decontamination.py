import random
import re

import pyarrow as pa
import pytest

from larder.llm.decontamination import compute_benchmark_overlap, drop_contaminated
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
    without_broadcasts,
)

BENCHMARK_ITEMS = [
    (length, " ".join(f"w{length}n{i}" for i in range(length)))
    for length in (1, 2, 4, 5, 7, 9, 10, 11, 30)
]
BENCHMARK_ITEMS += [
    BENCHMARK_ITEMS[-1],
    (31, BENCHMARK_ITEMS[-1][1]),
    (40, None),
    (41, "?!"),
    (None, "item without an id"),
    (42, "Éclair, two"),
]
BENCHMARK_ITEMS += [(43, "la " * 12)]


def make_benchmark_df(spark, items):
    return table(spark, items, item_id=pa.int64(), text=pa.string())


def make_contaminated_rows():
    rng = random.Random(1)
    tokenized_items = [content.split() for _, content in BENCHMARK_ITEMS if content]
    texts = [
        *EDGE_CASE_TEXTS,
        "ÉCLAIR two",
        "éclair two",
        "la " * 9,
        "la " * 50,
        f"{text(0, 60_000)} {BENCHMARK_ITEMS[6][1]}",
    ]
    for seed in range(150):
        words = generate_words(seed, rng.choice([0, 1, 20]))
        for item_words in rng.sample(tokenized_items, 2):
            start = rng.choice([0, 0, 1, 7])
            stop = rng.choice([None, None, -1, 17])
            words += item_words[start:stop] + generate_words(
                seed + 500, rng.choice([0, 0, 3])
            )
        texts.append(
            rng.choice([str, str.upper])(rng.choice([" ", ", ", "\n-_"]).join(words))
        )
    return [
        *enumerate(texts),
        (None, BENCHMARK_ITEMS[6][1]),
        (None, "clean"),
        (20, texts[20]),
        (3, BENCHMARK_ITEMS[7][1]),
    ]


def compute_expected_rows(rows, items):
    results = brute_force.benchmark_overlap([content for _, content in rows], items)
    return sort_rows((doc_id, *result) for (doc_id, _), result in zip(rows, results))


@pytest.mark.parametrize("gram", [2, 5])
def test_overlap_matches_brute_force(spark, gram):
    rows = make_contaminated_rows()
    overlap_df = compute_benchmark_overlap(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, BENCHMARK_ITEMS),
        gram=gram,
    )
    assert collect_sorted_rows(overlap_df) == compute_expected_rows(
        rows, BENCHMARK_ITEMS
    )
    assert not re.search("Python|Arrow", plan(overlap_df))


def test_finds_all_matches_with_hash_ties_and_broadcast_disabled(spark):
    rng = random.Random(2)
    rows = [(doc_id, " ".join(rng.choices("ab", k=60))) for doc_id in range(60)]
    items = [(item_id, " ".join(rng.choices("ab", k=14))) for item_id in range(8)]
    with without_broadcasts(spark):
        assert collect_sorted_rows(
            compute_benchmark_overlap(
                make_documents_df(spark, rows), make_benchmark_df(spark, items)
            )
        ) == compute_expected_rows(rows, items)


def test_only_contaminated_rows_are_dropped(spark):
    leaked_text = BENCHMARK_ITEMS[6][1]
    corpus_df = make_documents_df(
        spark,
        [
            (1, "clean"),
            (1, "clean"),
            (1, leaked_text),
            (None, leaked_text),
            (None, "clean"),
            (2, None),
        ],
    )
    clean_df = drop_contaminated(corpus_df, make_benchmark_df(spark, BENCHMARK_ITEMS))
    assert clean_df.columns == corpus_df.columns
    assert collect_sorted_rows(clean_df, "doc_id", "text") == [
        (1, "clean"),
        (1, "clean"),
        (2, None),
        (None, "clean"),
    ]


def test_handles_empty_input(spark):
    assert (
        compute_benchmark_overlap(
            make_documents_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).count()
        == 0
    )
    assert collect_sorted_rows(
        compute_benchmark_overlap(
            make_documents_df(spark, [(1, "a b")]), make_benchmark_df(spark, [])
        )
    ) == [(1, 2, 0, [])]
