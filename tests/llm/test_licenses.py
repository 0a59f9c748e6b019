from collections import Counter

import pytest

from tests.llm.support import to_multiset, create_documents_df, generate_text
from tests.support.compare import get_physical_plan
from wickwork.llm import queries
from wickwork.llm.license_rules import CATEGORIES, RULES, SENTENCE_PATTERNS, LicenseRule
from wickwork.llm.licenses import scan_licenses
from wickwork.llm.tables import read_corpus_table

# The notices in this file are synthetic test data based on the wording of well-known licenses.
BSD = """/* Copyright (c) 2020 A. Nobody, Example Inc. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
ENDORSEMENT = (
    " * 3. The name of the author may not be used to endorse or promote\n * products."
)
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of it. "
MIT_NOTICE = (
    "The above copyright notice and this permission notice shall be included in it. "
)
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND. '
GNU = """# You can redistribute it and/or modify it under the terms of the GNU {}General Public
# License as published by the Free Software Foundation; either version {} of the License, or
# (at your option) any later version."""

CASES = [
    ("Released under the MIT License.", ["MIT"], "permissive"),
    (
        "no stop\nLicensed under the Apache Licence, Version 2.0.",
        ["Apache-2.0"],
        "permissive",
    ),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "non_commercial"),
    (
        "Available under Creative Commons Attribution-ShareAlike 3.0",
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    ("Licensed under CC BY-ND.", ["CC-BY-ND"], "no_derivatives"),
    (
        "Licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
        "copyleft",
    ),
    ("Released under GPLv2.", ["GPL-2.0-only"], "copyleft"),
    ("Distributed under the GPL.", ["GPL"], "copyleft"),
    (
        "// SPDX-License-Identifier: AGPL-3.0-or-later",
        ["AGPL-3.0-or-later"],
        "copyleft",
    ),
    (GNU.format("", 2), ["GPL-2.0-or-later"], "copyleft"),
    (GNU.format("Lesser ", 2.1), ["LGPL-2.1-or-later"], "weak_copyleft"),
    (
        "It is subject to the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    ("Licensed under MIT or GPL-3.0.", ["GPL-3.0-only", "MIT"], "copyleft"),
    (BSD, ["All-Rights-Reserved", "BSD-2-Clause"], "permissive"),
    (BSD + ENDORSEMENT, ["All-Rights-Reserved", "BSD-3-Clause"], "permissive"),
    (MIT_GRANT + MIT_NOTICE + WARRANTY_DISCLAIMER, ["MIT"], "permissive"),
    (MIT_GRANT + WARRANTY_DISCLAIMER, ["MIT-0"], "permissive"),
    (MIT_GRANT + "Filler here. " * 3 + MIT_NOTICE, ["MIT"], "permissive"),
    (MIT_GRANT + "Filler here. " * 4 + MIT_NOTICE, [], "unknown"),
    (MIT_NOTICE + MIT_GRANT, [], "unknown"),
    ("ALL RIGHTS\r\nRESERVED", ["All-Rights-Reserved"], "reserved"),
    ("This poem is in the public domain.", ["Public-Domain"], "public_domain"),
    ("This isn't licensed under the MIT License.", [], "unknown"),
    ("Licensed under the Example Corporation License.", [], "unknown"),
    ("Der Preis ist mit Rabatt available under ten euros mit Karte.", [], "none"),
    (
        f"{generate_text(0, 300_000)}\nReleased under the MIT License.",
        ["MIT"],
        "permissive",
    ),
]


@pytest.fixture(scope="module")
def scanned(spark):
    return sorted(
        scan_licenses(
            create_documents_df(spark, enumerate(c[0] for c in CASES))
        ).collect()
    )


@pytest.mark.parametrize("number", range(len(CASES)))
def test_detects_license_notices(scanned, number):
    assert (scanned[number].licenses, scanned[number].category) == CASES[number][1:]


def test_findings_include_sentence_ranges_and_ids(spark):
    text = f"One. Two!\n\n{MIT_GRANT}{MIT_NOTICE}Five? All rights reserved."
    (row,) = scan_licenses(create_documents_df(spark, [(0, text)])).collect()
    assert row.findings == [(2, 3, "MIT"), (5, 5, "All-Rights-Reserved")]
    assert row.sentence_ids == ["mit-grant", "mit-notice", "reserved"]


def test_supports_custom_rules(spark):
    sentence_patterns = {"keep": "keep this notice", "tea": "buy me a tea"}
    rules = [LicenseRule("Teaware", "permissive", ("keep", "tea"))]
    docs_df = create_documents_df(
        spark, [(0, "Keep this notice. Buy me a tea."), (1, "Buy me a tea.")]
    )
    result_df = scan_licenses(docs_df, sentence_patterns, rules, ["notice", "tea"])
    assert [row.licenses for row in sorted(result_df.collect())] == [["Teaware"], []]


def test_rules_reference_known_patterns_and_categories():
    for rule in RULES:
        assert (
            set(rule.sentences) <= set(SENTENCE_PATTERNS)
            and rule.category in CATEGORIES
        )


def test_query_detects_expected_licenses_in_sample_data(spark, sample_dir):
    license_by_notice = {
        "All rights reserved.": "All-Rights-Reserved",
        "Apache License, Version 2.0.": "Apache-2.0",
        "CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "General Public License, version 3.": "GPL-3.0-only",
        "MIT License.": "MIT",
    }
    expected = {
        row.doc_id: [
            license_id
            for notice, license_id in license_by_notice.items()
            if notice in row.text
        ]
        for row in read_corpus_table(spark, sample_dir, "documents").collect()
    }
    result_df = queries.license_scan(spark, sample_dir)
    assert {row.doc_id: row.licenses for row in result_df.collect()} == expected
    assert any(expected.values())
    assert "Exchange" not in get_physical_plan(result_df)


def test_handles_edge_cases_and_empty_input(odd_documents, odd_rows, no_documents):
    actual = to_multiset(scan_licenses(odd_documents), "doc_id", "category")
    assert actual == Counter((doc_id, "none") for doc_id, _ in odd_rows)
    assert scan_licenses(no_documents).isEmpty()
