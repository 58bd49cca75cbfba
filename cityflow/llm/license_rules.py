"""Licence sentence patterns, and the ordered rules that map sentence sequences to licences.

Patterns match normalized text: lowercased, with punctuation, articles and the word "version"
removed, and "2.0" shortened to "2". Licences use SPDX identifiers.
"""

from __future__ import annotations

from dataclasses import dataclass

# Ordered from least to most restrictive.
LICENSE_KINDS = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "restricted",
    "proprietary",
)

# Prefilter: every known sentence contains one of these, so text without any can be skipped.
LICENSE_KEYWORDS = (
    "licen",
    "under",
    "terms",
    "reserved",
    "redistribut",
    "permission",
    "domain",
    "warrant",
    "advertising",
    "endorse",
    "misrepresented",
)

# The phrase that precedes the licence name in a grant. The last alternative continues the
# previous match, as in "under MIT or Apache 2".
GRANT_PATTERN = (
    r"(?:(?:licensed|released|distributed|available|published|provided|modify it)(?: to you)? under"
    r"(?: terms(?: and conditions)? of)?|subject to terms of|license(?: identifier)?"
    r"|\G (?:or|and)) "
)

# Patterns for sentences in licence texts and notices, keyed by sentence id.
SENTENCE_PATTERNS = {
    "denial": rf"(?:not|never|no longer) {GRANT_PATTERN}\S+",
    "or_later": r"or (?:at your option )?(?:any )?later",
    "rights_reserved": "all rights reserved",
    "no_warranty": "software is provided (?:by [^ ]+(?: [^ ]+){0,8}? )?as is|without any warranty",
    "apache_compliance": "you may not use this file except in compliance with license",
    "mit_permission": "permission is hereby granted free of charge to any person obtaining copy",
    "mit_notice": "above copyright notice and this permission notice shall be included",
    "isc_permission": "permission to use copy modify and (?:or )?distribute this software for any "
    "purpose with or without fee is hereby granted",
    "isc_notice": "provided that above copyright notice and this permission notice appear",
    "bsd_permission": "redistribution and use in source and binary forms",
    "bsd_source": "redistributions of source code must retain",
    "bsd_binary": "redistributions in binary form must reproduce",
    "bsd_advertising": "all advertising materials mentioning features or use of this software",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "zlib_permission": "permission is granted to anyone to use this software for any purpose",
    "zlib_origin": "origin of this software must not be misrepresented",
    "unlicense": "this is free and unencumbered software released into public domain",
    "public_domain": "(?:released|dedicated|placed) (?:in|into|to) public domain",
}


@dataclass(frozen=True)
class LicenseRule:
    """A licence and the ordered sequence of sentence ids that identifies it."""

    license: str
    kind: str
    sentences: tuple[str, ...]


def _version_pattern(version: str) -> str:
    return version.removesuffix(".0").replace(".", r"\.") + r"(?!\.\d)"


def _gnu_licenses() -> list[tuple[str, str, str]]:
    families = (
        ("AGPL", "copyleft", "affero ", ["3.0"]),
        ("LGPL", "weak_copyleft", "(?:lesser|library) ", ["2.0", "2.1", "3.0"]),
        ("GPL", "copyleft", "", ["1.0", "2.0", "3.0"]),
    )
    licenses = []
    for family, kind, qualifier, versions in families:
        name = f"(?:gnu )?(?:{qualifier}general public license|{family.lower()})"
        publisher = "(?: as published by free software foundation)?(?: either)?"
        licenses += [
            (f"{family}-{v}", kind, f"{name}{publisher} {_version_pattern(v)}")
            for v in versions
        ]
        licenses.append((family, kind, name))
    return licenses


def _creative_commons_licenses() -> list[tuple[str, str, str]]:
    terms = {
        "BY": "(?:by|attribution)",
        "NC": "(?:nc|non ?commercial)",
        "ND": "(?:nd|no ?deriv(?:ative)?s)",
        "SA": "(?:sa|share ?alike)",
    }
    variants = dict.fromkeys(["BY-NC-ND", "BY-NC-SA", "BY-NC", "BY-ND"], "restricted")
    variants |= {"BY-SA": "copyleft", "BY": "permissive"}
    licenses = []
    for variant, kind in variants.items():
        name = " ".join(
            ["(?:cc|creative commons)", *map(terms.get, variant.split("-"))]
        )
        versions = ("2.0", "2.5", "3.0", "4.0")
        licenses += [
            (f"CC-{variant}-{v}", kind, f"{name} {_version_pattern(v)}")
            for v in versions
        ]
        licenses.append((f"CC-{variant}", kind, name))
    return licenses


# Licences that a single sentence can grant by name, as (id, kind, name pattern). If one name is a
# prefix of another, the longer one comes first.
NAMED_LICENSES = (
    ("MIT", "permissive", "(?:mit|expat)"),
    ("ISC", "permissive", "isc"),
    ("Zlib", "permissive", "zlib"),
    ("Apache-2.0", "permissive", "apache(?: software)?(?: license)? 2"),
    ("BSD-3-Clause", "permissive", "(?:bsd 3 clause|(?:3 clause|new|modified) bsd)"),
    ("BSD-2-Clause", "permissive", "(?:bsd 2 clause|(?:2 clause|simplified) bsd)"),
    ("BSL-1.0", "permissive", "(?:boost software license|bsl) 1"),
    ("MPL-2.0", "weak_copyleft", "(?:mozilla public license|mpl) 2"),
    ("EPL-1.0", "weak_copyleft", "(?:eclipse public license|epl) 1"),
    ("EPL-2.0", "weak_copyleft", "(?:eclipse public license|epl) 2"),
    ("Unlicense", "public_domain", "unlicense"),
    ("CC0-1.0", "public_domain", "(?:cc0|creative commons (?:cc0|zero))"),
    *_gnu_licenses(),
    *_creative_commons_licenses(),
)


def _build_named_license_rules() -> list[LicenseRule]:
    rules = []
    for name, kind, _ in NAMED_LICENSES:
        if "GPL-" in name:
            rules.append(LicenseRule(f"{name}-or-later", kind, (name, "or_later")))
            rules.append(LicenseRule(f"{name}-only", kind, (name,)))
        else:
            rules.append(LicenseRule(name, kind, (name,)))
    return rules


_BSD_CLAUSES = ("bsd_permission", "bsd_source", "bsd_binary")

# If several rules match starting at the same sentence, the first one takes precedence.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        (*_BSD_CLAUSES, "bsd_advertising", "bsd_endorsement"),
    ),
    LicenseRule("BSD-3-Clause", "permissive", (*_BSD_CLAUSES, "bsd_endorsement")),
    LicenseRule("BSD-2-Clause", "permissive", _BSD_CLAUSES),
    LicenseRule("MIT", "permissive", ("mit_permission", "mit_notice")),
    LicenseRule("MIT-0", "permissive", ("mit_permission", "no_warranty")),
    LicenseRule("ISC", "permissive", ("isc_permission", "isc_notice")),
    LicenseRule("0BSD", "permissive", ("isc_permission", "no_warranty")),
    LicenseRule("Zlib", "permissive", ("zlib_permission", "zlib_origin")),
    LicenseRule("Unlicense", "public_domain", ("unlicense",)),
    *_build_named_license_rules(),
    LicenseRule("LicenseRef-PublicDomain", "public_domain", ("public_domain",)),
    LicenseRule("LicenseRef-AllRightsReserved", "proprietary", ("rights_reserved",)),
)
