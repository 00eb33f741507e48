import random
from collections import defaultdict
from itertools import combinations

import pyarrow as pa
import pytest

from larder.llm import similarity
from larder.llm.components import connected_components
from larder.llm.prefixes import PrefixScheme, prefix_signatures
from larder.llm.shingles import min_token_for_frequency
from larder.llm.similarity import (
    drop_near_duplicates,
    count_links,
    find_similar_pairs,
    cluster_near_duplicates,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    generate_words,
    collect_sorted_rows,
    table,
    text,
    without_broadcasts,
)


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def test_clusters_match_brute_force(spark):
    rng = random.Random(6)
    chain_words = generate_words(1, 400)
    short_doc_words = generate_words(2, 12)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a\tB",
        "a b c",
        "É",
        "é",
        text(3, 40_000),
        text(3, 31_000),
    ]
    texts += [
        " ".join(short_doc_words),
        " ".join(short_doc_words[:10]),
        " ".join(short_doc_words[3:]),
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)]
    texts += [
        apply_random_edits(rng, generate_words(seed, seed), rng.randrange(5))
        for seed in range(20, 140, 7)
        for _ in range(6)
    ]
    rows = list(zip(rng.sample(range(-50, 1000), len(texts)), texts))
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, [*rows, rows[30], (None, texts[40])])
    )
    assert collect_sorted_rows(
        clusters_df, "doc_id", "n_shingles", "component_id"
    ) == sort_rows(brute_force.find_similarity_clusters(rows))


def test_clusters_frequent_token_sets_with_broadcast_disabled(spark):
    rng = random.Random(7)
    rows = [
        (doc_id, " ".join(map(str, rng.sample(range(22), rng.randint(4, 18)))))
        for doc_id in range(400)
    ]
    expected = brute_force.find_similarity_clusters(rows, length=1, percent=70)
    with without_broadcasts(spark):
        clusters_df = cluster_near_duplicates(
            make_documents_df(spark, rows), 1, PrefixScheme(percent=70)
        )
        assert collect_sorted_rows(
            clusters_df, "doc_id", "n_shingles", "component_id"
        ) == sort_rows(expected)
    assert 100 < len({component for _, _, component in expected}) < 390


def test_large_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(8)
    base_words = generate_words(1, 150)
    candidate_counts = []
    original_verify = similarity._verified
    monkeypatch.setattr(
        similarity,
        "_verified",
        lambda *args: candidate_counts.append(args[0].count())
        or original_verify(*args),
    )
    rows = [
        (doc_id, apply_random_edits(rng, base_words, rng.randint(0, 3)))
        for doc_id in range(1500)
    ]
    assert collect_sorted_rows(
        cluster_near_duplicates(make_documents_df(spark, rows))
        .groupBy("component_id")
        .count()
    ) == [(0, 1500)]
    assert sum(candidate_counts) < 10 * len(rows)


@pytest.mark.parametrize(
    "scheme", [PrefixScheme(75, 4, 2), PrefixScheme(50, 2, 3), PrefixScheme(90, 4, 1)]
)
def test_similar_sets_share_signature_within_size_bounds(spark, scheme):
    rng = random.Random(9)
    vocabulary = [
        int(min_token_for_frequency(rng.choice([2, 4, 64]))) | rng.getrandbits(58)
        for _ in range(120)
    ]
    token_sets = []
    for doc_id in range(400):
        tokens = (
            sorted(
                token
                for token in vocabulary[: rng.randint(1, 120)]
                if rng.random() < 0.92
            )
            or vocabulary[:1]
        )
        token_sets.append(
            (doc_id, len(tokens) + rng.randint(0, len(tokens) // 10), tokens)
        )
    df = table(
        spark, token_sets, doc_id=pa.int64(), n=pa.int64(), shared=pa.list_(pa.int64())
    )
    size_bounds = defaultdict(dict)
    for row in prefix_signatures(
        df.selectExpr("doc_id", "n AS size", "shared AS tokens"), scheme
    ).collect():
        size_bounds[row.doc_id][row.signature] = row.reach
    for (a, size_a, tokens_a), (b, size_b, tokens_b) in combinations(token_sets, 2):
        overlap = len(set(tokens_a) & set(tokens_b))
        if 100 * overlap >= scheme.percent * (size_a + size_b - overlap):
            assert any(
                max_size >= size_b and size_bounds[b].get(signature, 0) >= size_a
                for signature, max_size in size_bounds[a].items()
            )


def test_similar_pairs_of_distinct_texts_are_returned_once(spark):
    words = generate_words(1, 12)
    rows = enumerate(" ".join(words[:length]) for length in (12, 11, 10, 9, 12))
    members_df, links_df = find_similar_pairs(make_documents_df(spark, rows))
    assert collect_sorted_rows(members_df) == [(0, 0), (1, 1), (2, 2), (3, 3), (4, 0)]
    assert collect_sorted_rows(links_df) == [
        (0, 1, 7 / 8),
        (0, 2, 6 / 8),
        (1, 2, 6 / 7),
        (2, 3, 5 / 6),
    ]


def test_link_counts_include_exact_duplicates(spark):
    words = generate_words(1, 12)
    texts = [" ".join(words[:length]) for length in (12, 11, 10, 9, 12, 12)]
    rows = [
        *enumerate([*texts, None, "", "", "A b", "a\tB"]),
        (0, texts[0]),
        (None, texts[0]),
    ]
    cluster_rows = [(0, 0, 4), (1, 0, 4), (2, 0, 5), (3, 0, 1), (4, 0, 4), (5, 0, 4)]
    expected = sort_rows(
        [*cluster_rows, (6, 6, 0), (7, 7, 0), (8, 8, 0), (9, 9, 1), (10, 9, 1)]
    )
    pairs = find_similar_pairs(make_documents_df(spark, rows))
    assert collect_sorted_rows(count_links(pairs)) == expected
    assert (
        count_links(similarity.SimilarPairs(*(df.limit(0) for df in pairs))).count()
        == 0
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    text_a, text_b = text(1, 100), text(2, 100)
    rows = [
        (4, text_a),
        (2, f"{text_a} more"),
        (7, text_b),
        (7, text_b),
        (9, text_b),
        (5, None),
        (6, None),
    ]
    corpus_df = make_documents_df(
        spark, [*rows, (None, text_a), (8, "one text"), (8, "another")]
    )
    deduped_df = drop_near_duplicates(corpus_df)
    assert deduped_df.columns == corpus_df.columns
    assert collect_sorted_rows(deduped_df, "doc_id") == [
        (2,),
        (5,),
        (6,),
        (7,),
        (8,),
        (None,),
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_connected_components_on_path_star_and_degenerate_edges(spark):
    path = random.Random(10).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 300)),
        (100, 500),
        (900, 900),
    ]
    expected = brute_force.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        spark.createDataFrame([*edges, (901, None)], "a long, b long")
    )
    assert collect_sorted_rows(components_df) == sort_rows(
        (node, root) for node, root in expected.items() if node != root
    )
