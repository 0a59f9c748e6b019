"""Sentence patterns and matching rules for license detection.

Patterns are Java regular expressions applied to normalised sentences. Normalisation lowercases the
text, collapses punctuation to single spaces (except dots inside numbers), replaces "licence" with
"license", and strips "v" or "version" before a number.
"""

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "reserved",
)

# Every known sentence contains one of these keywords (case-insensitive) before normalisation.
KEYWORDS = (
    "licen",
    "copyright",
    "rights",
    "permi",
    "warrant",
    "distribut",
    "domain",
    "under",
    "endorse",
    "advertising",
    "misrepresented",
)


class LicenseRule(NamedTuple):
    """A rule that identifies a license by an ordered sequence of sentence IDs."""

    license: str
    category: str
    sentences: tuple[str, ...]


_GRANT_VERBS = "(?:licensed|released|distributed|published|provided|offered|available|covered|governed)"
_GRANT_PATTERN = (
    rf"(?:{_GRANT_VERBS} (?:under|by)|under the terms of|subject to|spdx license identifier|^license)"
    r"(?: [^ ]+){0,8}? "
)
_OR_LATER_PATTERN = (
    "(?: of the license)? or(?: at your option)?(?: any)? (?:later|newer)"
)
_PUBLISHER_PATTERN = "(?: as published by the free software foundation)?(?: either)?"

# Licenses that a single sentence can grant by name: (identifier, category, name pattern).
_NAMED_LICENSES = [
    ("MIT", "permissive", "(?:mit license|(?<=identifier |under |^license )mit)"),
    ("ISC", "permissive", "isc"),
    ("Zlib", "permissive", "zlib"),
    ("Apache-2.0", "permissive", r"apache(?: software)?(?: license)? 2(?:\.0)?"),
    ("BSD-2-Clause", "permissive", "(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    (
        "BSD-3-Clause",
        "permissive",
        "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)",
    ),
    ("BSL-1.0", "permissive", r"(?:boost software license|bsl 1\.0)"),
    ("MPL-2.0", "weak_copyleft", r"(?:mozilla public license|mpl) 2(?:\.0)?"),
    ("EPL-1.0", "weak_copyleft", r"(?:eclipse public license|epl) 1(?:\.0)?"),
    ("EPL-2.0", "weak_copyleft", r"(?:eclipse public license|epl) 2(?:\.0)?"),
    ("GFDL", "copyleft", "(?:gnu free documentation license|gfdl)"),
    ("CC0-1.0", "public_domain", "(?:cc0|creative commons zero)"),
    ("Unlicense", "public_domain", "unlicense"),
]

# GNU license families: (identifier, category, full name pattern, versions).
_GNU_LICENSES = [
    (
        "GPL",
        "copyleft",
        "(?<!lesser |library |affero )general public license",
        ("2.0", "3.0"),
    ),
    (
        "LGPL",
        "weak_copyleft",
        "(?:lesser|library) general public license",
        ("2.0", "2.1", "3.0"),
    ),
    ("AGPL", "copyleft", "affero general public license", ("3.0",)),
]

# Creative Commons condition patterns, categories for each combination, and versions.
_CC_CONDITION_PATTERNS = {
    "BY": "(?:by|attribution)",
    "NC": "(?:nc|non ?commercial)",
    "SA": "(?:sa|share ?alike)",
    "ND": "(?:nd|no ?deriv(?:s|atives|ative works))",
}
_CC_CATEGORIES = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "no_derivatives",
    "BY-NC": "non_commercial",
    "BY-NC-SA": "non_commercial",
    "BY-NC-ND": "non_commercial",
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

# Distinctive phrases that identify sentences in full license texts and standard notices.
_CLAUSE_PATTERNS = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": "copyright notice and this permission notice shall be included",
    "isc-grant": "permission to use copy modify and(?: or)? distribute this software for any "
    "purpose with or without fee is hereby granted",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification "
    "are permitted",
    "bsd-source": "redistributions of source code must retain",
    "bsd-binary": "redistributions in binary form must reproduce",
    "bsd-advertising": "all advertising materials mentioning features or use",
    "bsd-endorsement": "be used to endorse or promote products",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose",
    "zlib-origin": "the origin of this software must not be misrepresented",
    "unlicense-grant": "free and unencumbered software released into the public domain",
    "unlicense-freedom": "anyone is free to copy modify publish use compile sell or distribute",
    "as-is": "(?:provided|distributed)(?: [^ ]+){0,12}? as is(?: [^ ]+){0,12}? warrant(?:y|ies)",
    "public-domain": "(?:is|are|placed|released|dedicated) (?:in|into|to) the public domain",
    "reserved": "all rights reserved",
}

# Matches a negated grant, which suppresses all other matches in the same sentence.
NEGATION_PATTERN = (
    rf"(?:not|never|no longer|[a-z]+n t)(?: be| been| yet)? {_GRANT_VERBS} (?:under|by)"
)


def _build_version_pattern(number: str) -> str:
    major, _, minor = number.partition(".")
    return rf"{major}(?:\.0)?" if minor == "0" else rf"{major}\.{minor}"


def _build_gnu_patterns() -> list[tuple[str, str, str]]:
    patterns = []
    for family, category, full_name, versions in _GNU_LICENSES:
        short_name = family.lower()
        name = f"(?:{full_name}(?: {short_name})?+|{short_name})"
        for version in versions:
            versioned_name = (
                f"{name}{_PUBLISHER_PATTERN} {_build_version_pattern(version)}"
            )
            patterns.append(
                (
                    f"{family}-{version}-or-later",
                    category,
                    versioned_name + _OR_LATER_PATTERN,
                )
            )
            patterns.append(
                (
                    f"{family}-{version}-only",
                    category,
                    f"{versioned_name}(?!{_OR_LATER_PATTERN})",
                )
            )
        known_versions = "|".join(map(_build_version_pattern, versions))
        patterns.append(
            (
                family,
                category,
                f"{name}(?!{_PUBLISHER_PATTERN} (?:{known_versions})(?![^ ]))",
            )
        )
    return patterns


def _build_cc_patterns() -> list[tuple[str, str, str]]:
    patterns = []
    suffixes = "|".join(
        [*_CC_CONDITION_PATTERNS.values(), *map(_build_version_pattern, _CC_VERSIONS)]
    )
    for code, category in _CC_CATEGORIES.items():
        name = " ".join(
            [
                "(?:cc|creative commons)",
                *map(_CC_CONDITION_PATTERNS.get, code.split("-")),
            ]
        )
        for version in _CC_VERSIONS:
            patterns.append(
                (
                    f"CC-{code}-{version}",
                    category,
                    f"{name} {_build_version_pattern(version)}",
                )
            )
        patterns.append((f"CC-{code}", category, f"{name}(?! (?:{suffixes})(?![^ ]))"))
    return patterns


_LICENSE_NAME_PATTERNS = [
    *_NAMED_LICENSES,
    *_build_gnu_patterns(),
    *_build_cc_patterns(),
]

SENTENCE_PATTERNS = _CLAUSE_PATTERNS | {
    f"under-{name}": _GRANT_PATTERN + pattern
    for name, _, pattern in _LICENSE_NAME_PATTERNS
}

_BSD_CLAUSES = ("bsd-grant", "bsd-source", "bsd-binary")

# Earlier rules take precedence and consume their sentences, so BSD-3-Clause text is not also
# reported as BSD-2-Clause.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        (*_BSD_CLAUSES, "bsd-advertising", "bsd-endorsement"),
    ),
    LicenseRule("BSD-3-Clause", "permissive", (*_BSD_CLAUSES, "bsd-endorsement")),
    LicenseRule("BSD-2-Clause", "permissive", _BSD_CLAUSES),
    LicenseRule("MIT", "permissive", ("mit-grant", "mit-notice")),
    LicenseRule("MIT-0", "permissive", ("mit-grant", "as-is")),
    LicenseRule("ISC", "permissive", ("isc-grant", "as-is")),
    LicenseRule("Zlib", "permissive", ("zlib-grant", "zlib-origin")),
    LicenseRule(
        "Unlicense",
        "public_domain",
        ("unlicense-grant", "public-domain", "unlicense-freedom"),
    ),
    *(
        LicenseRule(name, category, (f"under-{name}",))
        for name, category, _ in _LICENSE_NAME_PATTERNS
    ),
    LicenseRule("Public-Domain", "public_domain", ("public-domain",)),
    LicenseRule("All-Rights-Reserved", "reserved", ("reserved",)),
)
