import textwrap

import pytest

from larder.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    collect_sorted_rows,
    text,
)

BSD_PARAGRAPHS = [
    "Copyright (c) 2020 Example. All rights reserved.",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met:",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must reproduce the above copyright notice.",
    "3. Neither the name of the holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission.",
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY WARRANTIES ARE DISCLAIMED.',
]
MIT = [
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software, to deal in it:",
    "The above copyright notice and this permission notice shall be included in all copies of the Software.",
]
ALL_RIGHTS_RESERVED_ID = "LicenseRef-All-Rights-Reserved"


def make_license_header(paragraphs, prefix):
    """Format the paragraphs as a line-wrapped comment block."""
    return textwrap.indent(
        "\n\n".join(textwrap.fill(paragraph, 50) for paragraph in paragraphs),
        prefix,
        lambda _: True,
    )


LICENSE_CASES = [
    (make_license_header(BSD_PARAGRAPHS, " * "), ["BSD-3-Clause"], "permissive"),
    (
        make_license_header(BSD_PARAGRAPHS[:4] + BSD_PARAGRAPHS[5:], "# "),
        ["BSD-2-Clause"],
        "permissive",
    ),
    (
        make_license_header(
            [
                BSD_PARAGRAPHS[1],
                BSD_PARAGRAPHS[3],
                BSD_PARAGRAPHS[2],
                BSD_PARAGRAPHS[4],
            ],
            "",
        ),
        [],
        "none",
    ),
    (make_license_header(MIT, "// "), ["MIT"], "permissive"),
    (
        make_license_header(
            [MIT[0], "No rights are given to competitors.", MIT[1]], ""
        ),
        [],
        "none",
    ),
    (f"{text(1, 50_000)}\nReleased under the MIT Licence.", ["MIT"], "permissive"),
    ("Licensed under the Apache License, Version 2.0.", ["Apache-2.0"], "permissive"),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0"],
        "copyleft",
    ),
    (
        "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
        "published by the Free Software Foundation; either version 2.1 of the License.",
        ["LGPL-2.1"],
        "copyleft",
    ),
    (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    (
        "// SPDX-License-Identifier: MIT OR GPL-2.0-only\nint isc;",
        ["GPL-2.0", "MIT"],
        "copyleft",
    ),
    (
        "Licensed under CC BY-NC 4.0.\nLicensed under CC BY-NC 4.0.",
        ["CC-BY-NC-4.0"],
        "restricted",
    ),
    (
        "Licensed under a Creative Commons Attribution-ShareAlike 3.0 licence.",
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    (
        "Released under the MIT License. All rights reserved.",
        [ALL_RIGHTS_RESERVED_ID, "MIT"],
        "proprietary",
    ),
    (
        "It is not licensed under the MIT License. She has a driving licence and went to MIT.",
        [],
        "none",
    ),
    *((content, [], "none") for content in EDGE_CASE_TEXTS),
]


@pytest.fixture(scope="module")
def scanned(spark):
    return sorted(
        scan_licenses(
            make_documents_df(spark, enumerate(case[0] for case in LICENSE_CASES))
        ).collect()
    )


@pytest.mark.parametrize("number", range(len(LICENSE_CASES)))
def test_detects_license_notices(scanned, number):
    assert (scanned[number].licenses, scanned[number].terms) == LICENSE_CASES[number][
        1:
    ]


def test_unmatched_legal_sentence_is_marked_unknown(scanned):
    assert scanned[4].sentence_ids == ["mit_grant", "unknown", "mit_notice"]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = [
        (1, "All rights reserved."),
        (1, "All rights reserved."),
        (None, "ALL RIGHTS\nRESERVED"),
    ]
    expected = sort_rows((doc_id, [ALL_RIGHTS_RESERVED_ID]) for doc_id, _ in rows)
    assert (
        collect_sorted_rows(
            scan_licenses(make_documents_df(spark, rows)), "doc_id", "licenses"
        )
        == expected
    )
    assert scan_licenses(make_documents_df(spark, [])).count() == 0
