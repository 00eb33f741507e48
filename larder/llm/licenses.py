"""Recognise licences by their sentences.

After German, Manabe and Inoue, "A Sentence-Matching Method for Automatic License Identification of Source Code
Files" (2010). A text is split into sentences, the legal ones are normalised and mapped to identifiers, and
ordered rules turn sequences of identifiers into licences. All of it is built-in expressions, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_overlap,
    coalesce,
    concat,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    transform,
    trim,
    when,
)

from larder.llm.expressions import let, sanitised_text
from larder.llm.license_rules import (
    LEGAL_KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
    SPELLING_REPLACEMENTS,
    LICENSE_CATEGORIES,
    LicenseRule,
)

UNKNOWN = "unknown"
NO_TERMS = "none"

# A sentence ends at its closing mark, at a line without words, or around an SPDX line. Single line breaks are wrapping.
_SENTENCE_END_PATTERN = r"(?<!\b[vV])[.!?][\"')]*\s|\n[^\p{L}\p{N}\n]*\n"
_SPDX_LINE_PATTERN = r"(?i)SPDX-Licen[sc]e-Identifier:.*"


def scan_licenses(
    documents: DataFrame,
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
) -> DataFrame:
    """One row per input row: ``doc_id``, ``licenses``, ``terms`` and ``sentence_ids``.

    ``sentence_ids`` names the legal sentences in their order, ``unknown`` where none of ``sentences`` fits.
    Rules are tried in order, and each uses up the consecutive sentences that it matches. ``licenses`` holds what
    they found, sorted and once each. ``terms`` is the strictest kind among them, or ``none``.

    A null or empty text has no sentences. Repeated rows and null ids pass through; other columns are ignored.
    """
    identified = documents.select(
        "doc_id", _sentence_ids(sanitised_text(), sentences).alias("sentence_ids")
    )
    sequence = array_join(
        transform("sentence_ids", lambda name: concat(lit("<"), name, lit(">"))), ""
    )
    for rule in rules:
        sequence = regexp_replace(
            sequence, _sequence_pattern(rule), f"[{rule.license}]"
        )
    licenses = sort_array(
        array_distinct(regexp_extract_all(sequence, lit(r"\[(.*?)\]")))
    )

    def if_found(terms: str) -> Column:
        names = lit(
            sorted({rule.license for rule in rules if rule.terms == terms})
        ).cast("array<string>")
        return when(arrays_overlap("licenses", names), terms)

    strictest = coalesce(
        *map(if_found, reversed(LICENSE_CATEGORIES)), lit(NO_TERMS)
    ).alias("terms")
    return identified.withColumn("licenses", licenses).select(
        "doc_id", "licenses", strictest, "sentence_ids"
    )


def _sentence_ids(text: Column, sentences: Mapping[str, str]) -> Column:
    def is_legal(passage: Column) -> Column:
        return lower(passage).rlike("|".join(LEGAL_KEYWORDS))

    def identifiers(sentence: Column) -> Column:
        fitting = array(
            *(
                when(sentence.rlike(pattern), name)
                for name, pattern in sentences.items()
            )
        )
        return let(
            array_compact(fitting),
            lambda ids: when(size(ids) > 0, ids).otherwise(lit([UNKNOWN])),
        )

    legal = F.filter(
        split(
            regexp_replace(text, _SPDX_LINE_PATTERN, "\n\n$0\n\n"),
            _SENTENCE_END_PATTERN,
        ),
        is_legal,
    )
    found = flatten(
        transform(
            legal, lambda sentence: let(_normalise_sentence(sentence), identifiers)
        )
    )
    return when(is_legal(text), found).otherwise(array().cast("array<string>"))


def _normalise_sentence(sentence: Column) -> Column:
    """Lower-case words and version numbers with single spaces, so comment marks and wrapping do not matter."""
    sentence = regexp_replace(lower(sentence), r"(?<!\d)\.|\.(?!\d)", " ")
    sentence = trim(regexp_replace(sentence, r"[^\p{L}\p{N}.]+", " "))
    for variant, standard in SPELLING_REPLACEMENTS.items():
        sentence = regexp_replace(sentence, variant, standard)
    return sentence


def _sequence_pattern(rule: LicenseRule) -> str:
    return "".join(
        f"(<{name[:-1]}>)?" if name.endswith("?") else f"<{name}>"
        for name in rule.sentences.split()
    )
