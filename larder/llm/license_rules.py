"""Sentence patterns for well-known licences and notices, and the sequence rules that identify each licence."""

from __future__ import annotations

from typing import NamedTuple

# Licence categories, from least to most restrictive.
LICENSE_CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "restricted",
    "proprietary",
)
_PUBLIC, _PERMISSIVE, _COPYLEFT, _RESTRICTED, _PROPRIETARY = LICENSE_CATEGORIES


class LicenseRule(NamedTuple):
    """A licence id, its category, and the consecutive sentence ids to match. A ``?`` suffix marks an optional id."""

    license: str
    terms: str
    sentences: str


# A sentence must contain one of these word stems to be treated as legal text.
LEGAL_KEYWORDS = (
    "licen",
    "copyright",
    "rights",
    "permission",
    "redistribut",
    "warrant",
    "liab",
    "advertising",
    "domain",
)

# Maps spelling variants in normalised sentences to their canonical form.
SPELLING_REPLACEMENTS = {
    r"licenc": "licens",
    r"\b(version |v ?)(?=\d)": "",
    r"gplv(?=\d)": "gpl ",
    r"(?<=\d)\.0\b": "",
    r"\b(gnu )?affero general public license( agpl)?": "agpl",
    r"\b(gnu )?(lesser|library) general public license( lgpl)?": "lgpl",
    r"\b(gnu )?general public license( gpl)?": "gpl",
    r"\bmozilla public license": "mpl",
    r"\bcreative commons attribution": "cc by",
    r"\bnon ?commercial\b": "nc",
    r"\bshare ?alike\b": "sa",
    r"\bno ?deriv(ative)?s\b": "nd",
}

# Matches a licence declaration such as "licensed under", up to the licence name.
_LICENSED_UNDER_PATTERN = (
    r"(spdx license identifier|subject to the terms of|(?<!not |not be |never |no longer )"
    r"\b(licensed|released|distributed|published|available|provided|modify it) under)\b.{0,80}?\b"
)
_GNU_VERSIONS = (
    ("gpl", "2"),
    ("gpl", "3"),
    ("lgpl", "2"),
    ("lgpl", "2.1"),
    ("lgpl", "3"),
    ("agpl", "3"),
)
_CREATIVE_COMMONS_CATEGORIES = {
    "by": _PERMISSIVE,
    "by sa": _COPYLEFT,
    "by nd": _RESTRICTED,
    "by nc": _RESTRICTED,
    "by nc sa": _RESTRICTED,
    "by nc nd": _RESTRICTED,
}
# Licences identifiable by name in a single sentence: (SPDX id, category, pattern for the normalised name).
_NAMED_LICENSES = (
    ("MIT", _PERMISSIVE, r"mit"),
    ("ISC", _PERMISSIVE, r"isc"),
    ("Apache-2.0", _PERMISSIVE, r"apache (software )?(license )?2"),
    ("BSD-2-Clause", _PERMISSIVE, r"(bsd 2 clause|2 clause bsd|simplified bsd)"),
    ("BSD-3-Clause", _PERMISSIVE, r"(bsd 3 clause|3 clause bsd|new bsd)"),
    ("MPL-2.0", _COPYLEFT, r"mpl 2"),
    ("CC0-1.0", _PUBLIC, r"(cc0|creative commons zero)"),
    ("Unlicense", _PUBLIC, r"unlicense"),
    *(
        (
            f"{name.upper()}-{float(version)}",
            _COPYLEFT,
            rf"({name}\b\D{{0,70}} {version}|{version} of the {name})",
        )
        for name, version in _GNU_VERSIONS
    ),
    *(
        (
            f"CC-{variant.upper().replace(' ', '-')}-{version}.0",
            category,
            rf"cc {variant} (license )?{version}",
        )
        for variant, category in _CREATIVE_COMMONS_CATEGORIES.items()
        for version in (3, 4)
    ),
)

# Maps each known sentence id to the pattern to search for in a normalised sentence.
SENTENCE_PATTERNS = {
    **{
        f"under:{license_id}": rf"{_LICENSED_UNDER_PATTERN}{name}(?![\w.])"
        for license_id, _, name in _NAMED_LICENSES
    },
    "mit_grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": r"copyright notice and this permission notice .{0,40}shall be included in all copies",
    "isc_grant": r"permission to use copy modify and (or )?distribute this software for any purpose with or without",
    "bsd_grant": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": r"redistributions of source code must retain the .{0,20}copyright notice",
    "bsd_binary": r"redistributions in binary form must reproduce the .{0,20}copyright notice",
    "bsd_advertising": r"all advertising materials mentioning features or use of this software must display",
    "bsd_endorsement": r"used to endorse or promote products derived from this software without",
    "unlicense_grant": r"free and unencumbered software released into the public domain",
    "dedication": r"(?<!not )\b(is|are|placed|dedicated) (in|into|to) the public domain",
    "as_is": r"(provided|distributed) .{0,60}\bas is\b",
    "no_liability": r"in no event shall .{0,120}be liable",
    "reserved": r"\ball rights reserved\b",
}

# Longer sequences must precede their subsequences. "All rights reserved" directly before a licence is part of
# its copyright line; anywhere else it is reported as a standalone proprietary notice.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        _PERMISSIVE,
        "reserved? bsd_grant bsd_source bsd_binary bsd_advertising",
    ),
    LicenseRule(
        "BSD-3-Clause",
        _PERMISSIVE,
        "reserved? bsd_grant bsd_source bsd_binary bsd_endorsement",
    ),
    LicenseRule(
        "BSD-2-Clause", _PERMISSIVE, "reserved? bsd_grant bsd_source bsd_binary as_is"
    ),
    LicenseRule("MIT", _PERMISSIVE, "reserved? mit_grant mit_notice"),
    LicenseRule("MIT-0", _PERMISSIVE, "reserved? mit_grant as_is"),
    LicenseRule("ISC", _PERMISSIVE, "reserved? isc_grant as_is"),
    LicenseRule("Unlicense", _PUBLIC, "unlicense_grant"),
    *(
        LicenseRule(license_id, category, f"reserved? under:{license_id}")
        for license_id, category, _ in _NAMED_LICENSES
    ),
    LicenseRule("LicenseRef-Public-Domain", _PUBLIC, "dedication"),
    LicenseRule("LicenseRef-All-Rights-Reserved", _PROPRIETARY, "reserved"),
)
