"""Brute-force reference implementations of the operators, written for clarity rather than performance."""

import re
from collections import Counter
from itertools import combinations


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def get_ngrams(words, length):
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def compute_base_counts(text):
    """Return the word, word character, symbol, duplicate line and repeated word counts, and whether base rules fail."""
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    counts = Counter(get_ngrams(words, 5))
    repeated = {
        start + i
        for start, ngram in enumerate(get_ngrams(words, 5))
        if counts[ngram] > 1
        for i in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def benchmark_overlap(texts, items):
    """Yield the word count, contaminated word count and matching benchmark item ids for each text."""

    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    ngram_index = {}
    for item_id, text in items:
        if words := tokenize(text):
            for ngram in get_ngrams(words, min(len(words), 10)):
                ngram_index.setdefault(ngram, set()).add(item_id)
    lengths = set(map(len, ngram_index))
    for words in map(tokenize, texts):
        matches = [
            (pos, ngram)
            for n in lengths
            for pos, ngram in enumerate(get_ngrams(words, n))
            if ngram in ngram_index
        ]
        covered = {pos + i for pos, ngram in matches for i in range(len(ngram))}
        yield len(words), len(covered), sorted(
            {item_id for _, ngram in matches for item_id in ngram_index[ngram]} - {None}
        )


def remove_repeated_spans(rows, length=50):
    """Yield the document id, word count, removed word count and remaining text for each row."""
    min_ids = {}
    for doc_id, text in rows:
        for ngram in (
            get_ngrams(split_on_whitespace(text), length) if doc_id is not None else ()
        ):
            min_ids[ngram] = min(min_ids.get(ngram, doc_id), doc_id)
    for doc_id, text in rows:
        words = split_on_whitespace(text)
        starts = [
            pos
            for pos, ngram in enumerate(get_ngrams(words, length))
            if doc_id is not None and min_ids[ngram] < doc_id
        ]
        removed = {start + i for start in starts for i in range(length)}
        yield doc_id, len(words), len(removed), " ".join(
            word for i, word in enumerate(words) if i not in removed
        )


def find_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def find_similarity_clusters(rows, length=5, percent=75):
    """Return each document's id, its distinct shingle count and the minimum id in its connected component."""
    shingle_sets = {}
    for doc_id, text in rows:
        words = split_on_whitespace(ascii_lower(text))
        shingle_sets[doc_id] = (
            set(get_ngrams(words, min(len(words), length))) if words else set()
        )

    def is_similar(a, b):
        overlap = len(a & b)
        return overlap and 100 * overlap >= percent * (len(a) + len(b) - overlap)

    component_ids = find_connected_components(
        shingle_sets,
        [
            (a, b)
            for a, b in combinations(shingle_sets, 2)
            if is_similar(shingle_sets[a], shingle_sets[b])
        ],
    )
    return [
        (doc_id, len(shingles), component_ids[doc_id])
        for doc_id, shingles in shingle_sets.items()
    ]
