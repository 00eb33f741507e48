"""Classify pages using host and path rules and a URL blocklist of any size.

The blocklist is encoded as a blocked Bloom filter (Putze, Sanders and Singler, 2007), in which all bits for a
URL fall in one 512-bit block. The filter has a fixed maximum size and is broadcast. Only pages that match the
filter are shuffled, for an exact hash join with the blocklist that removes false positives.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    bit_or,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    greatest,
    lit,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
)

from larder.llm.expressions import ascii_lower, let
from larder.llm.tables import materialize_with_metrics

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters used only to track traffic sources.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_\w*|gclid|fbclid|msclkid|mc_eid|ref)(=|$)"
_PERCENT_ESCAPE_PATTERN = r"%\p{XDigit}{2}"
# Percent-encoded unreserved characters (letters, digits and ``-._~``), equivalent to their decoded form (RFC 3986).
_UNRESERVED_ESCAPE_PATTERN = r"(?i)^%(2[de]|3\d|[46][1-9a-f]|[57][\da]|5f|7e)"
_LANES = 8
_URLS_PER_BLOCK = 32


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    The scheme, user info, default port, ``www.``, fragment, tracking parameters, and duplicate or trailing slashes
    are dropped. The host is lower-cased, ``..`` is resolved and the remaining parameters are sorted. Percent-encoded
    letters, digits and ``-._~`` are decoded; all other escapes are upper-cased.
    """
    return let(_normalise_percent_encoding(url), _canonicalise)


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_blocks: int = 1 << 19,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``canonical_url`` and ``listed`` for each page.

    The longest matching rule applies, and ``block`` takes precedence in a tie. A page with no matching rule is
    blocked if its canonical URL matches that of a ``url`` in ``blocklist``. The Bloom filter uses at most
    ``max_blocks`` 64-byte blocks; a larger blocklist only sends more pages to the exact join.

    A URL that is null or has no ``://`` gets an empty host and path and is allowed; in the blocklist it is ignored.
    Duplicate pages and null ids are preserved, blocklist entries are deduplicated, and other columns are ignored.
    """
    blocked_urls = (
        blocklist.select(canonical_url(col("url")).alias("canonical_url"))
        .dropna()
        .distinct()
    )
    blocked_urls, metrics = materialize_with_metrics(blocked_urls, urls=count("*"))
    num_blocks = min(metrics["urls"] // _URLS_PER_BLOCK + 1, max_blocks)

    block_id = pmod(F.hash("canonical_url"), lit(num_blocks)).alias("block")
    lane_masks = {
        f"lane_{lane}": expr(f"shiftleft(1L, int(shiftright(probe, {6 * lane}) & 63))")
        for lane in range(_LANES)
    }
    url_hash = xxhash64("canonical_url").alias("probe")
    bloom_filter = (
        blocked_urls.select(block_id, url_hash)
        .groupBy("block")
        .agg(*(bit_or(mask).alias(lane) for lane, mask in lane_masks.items()))
    )
    all_bits_set = reduce(
        operator.and_,
        (col(lane).bitwiseAND(mask) != 0 for lane, mask in lane_masks.items()),
    )
    maybe_listed = col("canonical_url").isNotNull() & all_bits_set.eqNullSafe(True)

    url = col("url")
    path = coalesce(regexp_extract(url, _URL_PARTS_PATTERN, 2), lit("")).alias("path")
    parsed = pages.select(
        "page_id",
        _extract_host(url).alias("host"),
        path,
        canonical_url(url).alias("canonical_url"),
    )
    probed = parsed.select("*", block_id, url_hash).join(
        broadcast(bloom_filter), "block", "left"
    )
    bloom_misses = probed.filter(~maybe_listed).select(
        *parsed.columns, lit(False).alias("listed")
    )
    bloom_hits = (
        probed.filter(maybe_listed)
        .select(*parsed.columns)
        .join(
            blocked_urls.withColumn("listed", lit(True)).hint("shuffle_hash"),
            "canonical_url",
            "left",
        )
        .fillna({"listed": False})
    )
    pages_with_rules = bloom_misses.unionByName(bloom_hits).withColumn(
        "fit", _match_longest_rule(rules)
    )
    verdict = coalesce(
        "fit.verdict", when(col("listed"), BLOCK).otherwise(ALLOW)
    ).alias("verdict")
    return pages_with_rules.select(
        "page_id", "host", "path", "fit.rule", verdict, "canonical_url", "listed"
    )


def _canonicalise(url: Column) -> Column:
    host = regexp_replace(_extract_host(url), r"^(.*@)?(www\.)?|\.?(:(80|443)?)?\z", "")
    path = let(
        regexp_replace(regexp_extract(url, _URL_PARTS_PATTERN, 2), r"/\.?(?=/|\z)", ""),
        _resolve_parent_segments,
    )
    parameters = F.filter(
        split(regexp_extract(url, _URL_PARTS_PATTERN, 3), "&"),
        lambda p: (p != "") & ~p.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return when(host != "", concat_ws("?", concat(host, path), query))


def _normalise_percent_encoding(url: Column) -> Column:
    def normalise_escape(part: Column) -> Column:
        escape = substring(part, 1, 3)
        suffix = substr(part, lit(4))
        decoded = unhex(substring(part, 2, 2)).cast("string")
        normalised = when(escape.rlike(_UNRESERVED_ESCAPE_PATTERN), decoded).otherwise(
            upper(escape)
        )
        return when(
            escape.rlike(_PERCENT_ESCAPE_PATTERN), concat(normalised, suffix)
        ).otherwise(part)

    parts = transform(split(url, f"(?={_PERCENT_ESCAPE_PATTERN})"), normalise_escape)
    return when(url.contains("%"), array_join(parts, "")).otherwise(url)


def _resolve_parent_segments(path: Column) -> Column:
    """Resolve ``..`` segments from right to left, ignoring any that would go above the root."""

    def merge_segment(acc: Column, segment: Column) -> Column:
        pending_skips = acc["pending"] + when(segment == "..", 1).otherwise(-1)
        resolved_path = when(
            pending_skips < 0, concat(lit("/"), segment, acc["kept"])
        ).otherwise(acc["kept"])
        return struct(
            greatest(pending_skips, lit(0)).alias("pending"),
            resolved_path.alias("kept"),
        )

    segments = reverse(array_remove(split(path, "/"), ""))
    initial_state = struct(lit(0).alias("pending"), lit("").alias("kept"))
    return when(
        path.contains("/.."), aggregate(segments, initial_state, merge_segment)["kept"]
    ).otherwise(path)


def _extract_host(url: Column) -> Column:
    return ascii_lower(coalesce(regexp_extract(url, _URL_PARTS_PATTERN, 1), lit("")))


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A rule's verdict is {ALLOW} or {BLOCK}, not {rule.verdict!r}"
            )
        host, path = col("host"), col("path")
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        return when(
            is_match,
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )

    sorted_rules = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    )
    return coalesce(
        *map(match_rule, sorted_rules),
        lit(None).cast("struct<rule string, verdict string>"),
    )
