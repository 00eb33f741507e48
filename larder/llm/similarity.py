"""Cluster near-duplicate documents with an exact Jaccard similarity join on word shingles.

Documents that share a prefix signature form candidate pairs, which are verified on their full shingle sets.
Clusters are the connected components of all links, but pairs already in the same component are skipped: one
pivot per signature connects large groups in linear time, and the remaining candidates are compared exhaustively.
"""

from __future__ import annotations

import math
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    greatest,
    least,
    lit,
    md5,
    min_by,
    octet_length,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from larder.llm.components import connected_components
from larder.llm.expressions import NON_SPACE, sanitised_text
from larder.llm.prefixes import PrefixScheme, prefix_signatures
from larder.llm.shingles import find_shared_shingles
from larder.llm.tables import broadcast_if_small, materialize_with_metrics
from larder.sources.workspace import materialize_as_table

# Up to this many comparisons per signature entry, comparing exhaustively is cheaper than another pivot pass.
_COMPARISON_BUDGET = 8
_ENTRY_COLUMNS = ("doc_id", "size", "reach", "component_id")


def cluster_near_duplicates(
    documents: DataFrame, shingle_size: int = 5, scheme: PrefixScheme = PrefixScheme()
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles``, ``component_id`` and ``n_rows`` (its input row count).

    Each document is represented by its distinct shingles of ``shingle_size`` words, with ASCII letters
    lower-cased; a shorter text is a single shingle. Two documents are linked if their Jaccard similarity is at
    least ``scheme.percent``, and ``component_id`` is the smallest id in the connected component. Shingles are
    compared by 58-bit hashes.

    A text that is null or has no words is never linked. For a duplicate id, one text is chosen
    deterministically. Rows with a null id are dropped. Other columns are ignored.
    """
    members, shingle_sets = _build_distinct_shingle_sets(
        documents, shingle_size, scheme
    )
    components = _find_components(shingle_sets.dropna(subset="tokens"), scheme)
    clusters = _with_components(
        shingle_sets.select("doc_id", col("size").alias("n_shingles")), components
    )
    clusters = materialize_as_table(clusters.withColumnRenamed("doc_id", "original"))
    return members.join(clusters, "original").select(
        "doc_id", "n_shingles", "component_id", "n_rows"
    )


class SimilarPairs(NamedTuple):
    """``members`` maps each ``doc_id`` to its text's canonical id (``original``); ``links`` pairs similar originals."""

    members: DataFrame
    links: DataFrame


def find_similar_pairs(
    documents: DataFrame, shingle_size: int = 5, scheme: PrefixScheme = PrefixScheme()
) -> SimilarPairs:
    """Find all similar pairs of distinct texts, as ``left``, ``right`` and ``jaccard``.

    Similarity is defined as in ``cluster_near_duplicates``. Exact duplicates are not expanded into pairs. The
    cost grows with the number of pairs, so use ``cluster_near_duplicates`` if only the clusters are needed.
    """
    members, shingle_sets = _build_distinct_shingle_sets(
        documents, shingle_size, scheme
    )
    shingle_sets = shingle_sets.dropna(subset="tokens")
    entries = materialize_as_table(_entries(shingle_sets, scheme))
    return SimilarPairs(
        members.drop("n_rows"),
        _verified(_generate_candidate_pairs(entries, entries), shingle_sets, scheme),
    )


def count_links(pairs: SimilarPairs) -> DataFrame:
    """Return ``doc_id``, ``component_id`` and ``n_links`` for each member of a ``find_similar_pairs`` result.

    ``n_links`` is the number of directly linked documents: the member's exact duplicates plus every copy of a
    similar text. Duplicates are counted without generating pairs. A text without words has no links, and empty
    input gives an empty result.
    """
    members = materialize_as_table(pairs.members)
    links = materialize_as_table(pairs.links.select("left", "right"))
    copy_counts = materialize_as_table(
        members.groupBy("original").agg(F.count("*").alias("n_copies"))
    )
    symmetric_links = links.union(links.select("right", "left")).toDF(
        "doc_id", "original"
    )
    neighbour_counts = symmetric_links.join(copy_counts, "original").select(
        "doc_id", "n_copies"
    )
    link_counts = (
        neighbour_counts.union(copy_counts)
        .groupBy("doc_id")
        .agg((F.sum("n_copies") - 1).alias("n_links"))
    )
    clusters = materialize_as_table(
        _with_components(link_counts, connected_components(links)).withColumnRenamed(
            "doc_id", "original"
        )
    )
    return members.join(clusters, "original").select(
        "doc_id", "component_id", "n_links"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_size: int = 5, scheme: PrefixScheme = PrefixScheme()
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster, plus all null-id rows. All columns are preserved."""
    clusters = materialize_as_table(
        cluster_near_duplicates(documents, shingle_size, scheme)
    )
    is_representative = col("doc_id") == col("component_id")
    has_duplicate_id = col("n_rows") > 1
    unique_id_rows = documents.join(
        broadcast_if_small(
            clusters.filter(~is_representative | has_duplicate_id).select("doc_id")
        ),
        "doc_id",
        "anti",
    )
    duplicate_id_rows = documents.join(
        broadcast_if_small(
            clusters.filter(is_representative & has_duplicate_id).select("doc_id")
        ),
        "doc_id",
        "semi",
    )
    deduplicated = duplicate_id_rows.groupBy("doc_id").agg(
        min_by(struct("*"), md5(sanitised_text())).alias("row")
    )
    return (
        deduplicated.select("row.*")
        .unionByName(unique_id_rows)
        .select(*(f"`{name}`" for name in documents.columns))
    )


def _build_distinct_shingle_sets(
    documents: DataFrame, shingle_size: int, scheme: PrefixScheme
) -> tuple[DataFrame, DataFrame]:
    """Return each id with its canonical id (``original``) and ``n_rows``, and the shared shingles of the originals."""
    texts = documents.select(col("doc_id").cast("long"), sanitised_text()).filter(
        col("doc_id").isNotNull()
    )
    texts = texts.withColumn("digest", unhex(md5("text")))
    versions, corpus_metrics = materialize_with_metrics(
        _deduplicate_text_versions(texts), bytes=F.sum("bytes")
    )

    # Map exact duplicates directly to their original and exclude them from the similarity search.
    by_digest = versions.filter(col("stands") & col("has_words")).groupBy("digest")
    originals = by_digest.agg(
        F.min("doc_id").alias("original"), F.count("*").alias("n_copies")
    )
    originals = broadcast_if_small(
        originals.filter(col("n_copies") > 1).drop("n_copies")
    )
    versions = versions.join(originals, "digest", "left").withColumn(
        "original", coalesce("original", "doc_id")
    )
    excluded_versions = versions.filter(
        ~col("stands") | (col("doc_id") != col("original"))
    ).select("doc_id", "digest")
    canonical_texts = texts.join(
        broadcast_if_small(excluded_versions), ["doc_id", "digest"], "anti"
    )

    # A set whose prefix contains only unshared shingles has no signature, so its tokens can be dropped.
    can_match = (col("size") > 0) & (
        100 * size("tokens").cast("long") >= scheme.percent * col("size")
    )
    shingle_sets = find_shared_shingles(
        canonical_texts, shingle_size, corpus_metrics["bytes"] or 0, texts
    )
    shingle_sets = materialize_as_table(
        shingle_sets.withColumn("tokens", when(can_match, col("tokens")))
    )
    return (
        versions.filter("stands").select("doc_id", "original", "n_rows"),
        shingle_sets,
    )


def _deduplicate_text_versions(texts: DataFrame) -> DataFrame:
    """Return one row per id and text. ``stands`` flags each id's representative text, the one with the smallest digest."""
    doc_window = Window.partitionBy("doc_id")
    text_stats = [
        octet_length("text").alias("bytes"),
        col("text").rlike(NON_SPACE).alias("has_words"),
    ]
    return (
        texts.groupBy("doc_id", "digest", *text_stats)
        .count()
        .withColumn("stands", col("digest") == F.min("digest").over(doc_window))
        .withColumn("n_rows", F.sum("count").over(doc_window))
        .drop("count")
    )


def _find_components(shingle_sets: DataFrame, scheme: PrefixScheme) -> DataFrame:
    """Merge components via pivots while each pass halves the remaining comparisons, then compare the rest exhaustively."""
    entries, index_metrics = materialize_with_metrics(
        _entries(shingle_sets, scheme), entries=F.count("*")
    )
    components = shingle_sets.select(
        "doc_id", col("doc_id").alias("component_id")
    ).limit(0)
    # Pivot first on the sets with the fewest unshared shingles, as they match the most others; later pivots are arbitrary.
    pivot_order = col("size") / col("reach")
    previous_comparisons = math.inf
    for iteration in count():
        links = _verified(
            _generate_candidate_pairs(_select_pivots(entries, pivot_order), entries),
            shingle_sets,
            scheme,
        )
        components = connected_components(components.union(links.drop("jaccard")))
        entries = _filter_unresolved_entries(
            _with_components(
                entries.select("signature", "doc_id", "size", "reach"), components
            )
        )
        entries, remaining = materialize_with_metrics(
            entries, comparisons=F.sum(when(col("outsider"), col("n_entries")))
        )
        if not remaining["comparisons"]:
            return components
        if (
            remaining["comparisons"] <= _COMPARISON_BUDGET * index_metrics["entries"]
            or remaining["comparisons"] > previous_comparisons / 2
        ):
            break
        pivot_order = xxhash64("doc_id", lit(iteration))
        previous_comparisons = remaining["comparisons"]
    links = _verified(
        _generate_candidate_pairs(entries.filter("outsider"), entries),
        shingle_sets,
        scheme,
    )
    return connected_components(components.union(links.drop("jaccard")))


def _entries(shingle_sets: DataFrame, scheme: PrefixScheme) -> DataFrame:
    """Return the prefix signature entries, with each set initialised as its own component."""
    return prefix_signatures(shingle_sets, scheme).withColumns(
        {"component_id": col("doc_id"), "outsider": lit(True)}
    )


def _with_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(broadcast_if_small(components), "doc_id", "left")
    return joined.withColumn("component_id", coalesce("component_id", "doc_id"))


def _select_pivots(entries: DataFrame, pivot_order: Column) -> DataFrame:
    """Select the first ``outsider`` entry by ``pivot_order`` for each signature with multiple entries."""
    pivot = F.min(
        when(col("outsider"), struct(pivot_order.alias("preference"), *_ENTRY_COLUMNS))
    )
    pivots = entries.groupBy("signature").agg(
        pivot.alias("pivot"), F.count("*").alias("n_entries")
    )
    return pivots.filter(col("n_entries") > 1).select("signature", "pivot.*")


def _filter_unresolved_entries(entries: DataFrame) -> DataFrame:
    """Keep entries that could still merge components. ``outsider`` flags those outside their signature's largest component."""
    bound_aggs = [F.min("size").alias("size"), F.max("reach").alias("reach")]
    largest_component = F.max(struct("n_entries", "component_id")).alias("top")
    signature_stats = (
        entries.groupBy("signature", "component_id")
        .agg(F.count("*").alias("n_entries"), *bound_aggs)
        .groupBy("signature")
        .agg(F.sum("n_entries").alias("n_entries"), largest_component, *bound_aggs)
        .filter(col("n_entries") > col("top.n_entries"))
        .withColumnsRenamed({"size": "least_size", "reach": "greatest_reach"})
    )
    is_outside_largest = col("component_id") != col("top.component_id")
    return (
        entries.join(broadcast_if_small(signature_stats), "signature")
        .filter(
            (col("reach") >= col("least_size")) & (col("size") <= col("greatest_reach"))
        )
        .select(
            "signature",
            *_ENTRY_COLUMNS,
            is_outside_largest.alias("outsider"),
            "n_entries",
        )
    )


def _generate_candidate_pairs(probes: DataFrame, entries: DataFrame) -> DataFrame:
    """Join probes to entries on signature, keeping cross-component pairs whose sizes are within each other's ``reach``."""
    probes = broadcast_if_small(
        probes.select("signature", struct(*_ENTRY_COLUMNS).alias("probe"))
    )
    id_columns = ("doc_id", "probe.doc_id")
    return (
        entries.join(probes, "signature")
        .filter(col("component_id") != col("probe.component_id"))
        .filter(
            (col("size") <= col("probe.reach")) & (col("probe.size") <= col("reach"))
        )
        .select(least(*id_columns).alias("left"), greatest(*id_columns).alias("right"))
        .distinct()
    )


def _verified(
    candidates: DataFrame, shingle_sets: DataFrame, scheme: PrefixScheme
) -> DataFrame:
    def alias_sets(side: str) -> DataFrame:
        return shingle_sets.select("doc_id", "size", "tokens").toDF(
            side, f"{side}_size", f"{side}_tokens"
        )

    overlap = size(array_intersect("left_tokens", "right_tokens")).cast("long")
    union_size = col("left_size") + col("right_size") - overlap
    is_similar = (100 + scheme.percent) * overlap >= scheme.percent * (
        col("left_size") + col("right_size")
    )
    pairs = (
        alias_sets("left")
        .join(broadcast_if_small(candidates), "left")
        .join(alias_sets("right"), "right")
    )
    return pairs.filter(is_similar).select(
        "left", "right", (overlap / union_size).alias("jaccard")
    )
