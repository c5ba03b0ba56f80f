"""Sentence patterns for common licences and the matching rules used by the licence scanner."""

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "unknown",
    "restricted",
    "proprietary",
)

# Patterns are written for normalised sentences: lower case, no punctuation, "version 2" for "v2.0".
_GRANT_PATTERN = (
    r"(?:(?:licensed|released|distributed|published|available|provided) under"
    r"|modify (?:it|this document) under|subject to|governed by|license identifier|^license)"
    r"(?: the terms(?: and conditions)? of)?(?: both| either(?: of)?)?(?: the| an?)?"
)
_VERSION_PATTERN = r"(?: license)?(?: version)?(?: (?P<version>\d(?:\.\d)?))?"
_GNU_VERSION_PATTERN = (
    r"(?: as published by the free software foundation)?(?: either)?"
    + _VERSION_PATTERN
    + r"(?: of the license)?(?P<later> or(?: at your option)?(?: any)? later)?"
)
_CC_PATTERN = "(?:cc by|creative commons (?:attribution|by))"
_NC = "(?:nc|non ?commercial)"
_SA = "(?:sa|share ?alike)"
_ND = r"(?:nd|no ?deriv\w+)"

# Maps each grant identifier to a pattern matching the licence's name and aliases.
LICENSE_NAME_PATTERNS = {
    "agpl_grant": rf"(?:gnu )?(?:affero general public license|agpl){_GNU_VERSION_PATTERN}",
    "lgpl_grant": rf"(?:gnu )?(?:(?:lesser|library) general public license|lgpl){_GNU_VERSION_PATTERN}",
    "gpl_grant": rf"(?:gnu )?(?:general public license|gpl){_GNU_VERSION_PATTERN}",
    "gfdl_grant": rf"(?:gnu )?(?:free documentation license|g?fdl){_GNU_VERSION_PATTERN}",
    "apache_grant": rf"apache(?: software)?{_VERSION_PATTERN}",
    "mpl_grant": rf"(?:mozilla public license|mpl){_VERSION_PATTERN}",
    "epl_grant": rf"(?:eclipse public license|epl){_VERSION_PATTERN}",
    "eupl_grant": rf"(?:european union public license|eupl){_VERSION_PATTERN}",
    "cddl_grant": rf"(?:common development and distribution license|cddl){_VERSION_PATTERN}",
    "odbl_grant": rf"(?:open database license|odbl){_VERSION_PATTERN}",
    "sspl_grant": rf"(?:server side public license|sspl){_VERSION_PATTERN}",
    "busl_grant": rf"(?:business source license|busl){_VERSION_PATTERN}",
    "boost_grant": r"boost software license(?: version 1)?|bsl 1(?!\.)",
    "zlib_grant": "zlib",
    "mit0_grant": "mit (?:0|no attribution)",
    "mit_grant": "mit",
    "isc_grant": "isc",
    "bsd3_grant": "bsd 3 clause|(?:3 clause|new|modified) bsd",
    "bsd2_grant": "bsd 2 clause|(?:2 clause|simplified) bsd",
    "bsd_grant": "bsd",
    "cc_by_nc_sa_grant": rf"{_CC_PATTERN} {_NC} {_SA}{_VERSION_PATTERN}",
    "cc_by_nc_nd_grant": rf"{_CC_PATTERN} {_NC} {_ND}{_VERSION_PATTERN}",
    "cc_by_nc_grant": rf"{_CC_PATTERN} {_NC}{_VERSION_PATTERN}",
    "cc_by_nd_grant": rf"{_CC_PATTERN} {_ND}{_VERSION_PATTERN}",
    "cc_by_sa_grant": rf"{_CC_PATTERN} {_SA}{_VERSION_PATTERN}",
    "cc_by_grant": rf"{_CC_PATTERN}{_VERSION_PATTERN}",
    "cc0_grant": "(?:cc 0|creative commons (?:zero|cc 0))(?: 1)?",
    "unlicense_grant": "unlicense",
}

# Matches the text between licence names when a grant lists several.
CONJUNCTION_PATTERN = (
    r"(?: licenses?)?(?: only)?(?: with(?: \w+){1,3} (?:exception|note)(?: [\d.]+)?)?"
    r"(?P<joined> and or| and| or)?(?: at your option)?(?: under)?(?: the terms of)?(?: the| an?)?"
)

# Maps sentence identifiers to patterns. If two match at the same position, the earlier entry wins.
SENTENCE_PATTERNS = {
    "denial": rf"(?:not|never|no longer)(?: be| been)? {_GRANT_PATTERN}",
    **{
        identifier: rf"{_GRANT_PATTERN} (?:{pattern})"
        for identifier, pattern in LICENSE_NAME_PATTERNS.items()
    },
    "gnu_no_warranty": "distributed in the hope that it will be useful but without any warranty",
    "apache_copy": "you may obtain a copy of the license at",
    "mit_permission": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "copyright notice and this permission notice shall be included in all copies",
    "isc_permission": "permission to use copy modify and (?:or )?distribute this software for any",
    "bsd_permission": "redistribution and use in source and binary forms with or without",
    "bsd_source": "redistributions of source code must retain the",
    "bsd_binary": "redistributions in binary form must reproduce the",
    "bsd_advertising": "all advertising materials mentioning features or use of this software",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "zlib_permission": "permission is granted to anyone to use this software for any purpose",
    "zlib_origin": "origin of this software must not be misrepresented",
    "as_is": r"software is provided(?: \w+){0,12} as is",
    "unlicense_release": "free and unencumbered software released into",
    "dedication": "(?:released|dedicated|placed|work is) (?:in|into|to) the public domain",
    "other_grant": "licensed under|license identifier",
    "rights_reserved": "all rights reserved",
}

# Prefilter: every sentence above contains a keyword, so texts or sentences with none are skipped.
KEYWORD_PATTERN = (
    r"licen[sc]e|rights|permission|distribut|domain|software|warranty"
    r"|(?:released|published|available|provided|it|document)\W+under|subject\W+to|governed"
)


class LicenseRule(NamedTuple):
    """A rule matching a licence by its ordered ``sentences``. A ``?`` marks one as optional."""

    name: str
    category: str
    sentences: str


# "All rights reserved" conventionally precedes a BSD licence and does not restrict the grant.
_BSD_COMMON_SENTENCES = "rights_reserved? bsd_permission bsd_source bsd_binary"

# The first matching rule applies at each sentence, so longer rules are listed before shorter ones.
LICENSE_RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        f"{_BSD_COMMON_SENTENCES} bsd_advertising bsd_endorsement as_is?",
    ),
    LicenseRule(
        "BSD-3-Clause", "permissive", f"{_BSD_COMMON_SENTENCES} bsd_endorsement as_is?"
    ),
    LicenseRule("BSD-2-Clause", "permissive", f"{_BSD_COMMON_SENTENCES} as_is?"),
    LicenseRule("BSD-3-Clause", "permissive", "bsd3_grant"),
    LicenseRule("BSD-2-Clause", "permissive", "bsd2_grant"),
    LicenseRule("BSD", "permissive", "bsd_grant"),
    LicenseRule("MIT", "permissive", "mit_permission mit_notice as_is?"),
    LicenseRule("MIT-0", "permissive", "mit_permission as_is"),
    LicenseRule("MIT-0", "permissive", "mit0_grant"),
    LicenseRule("MIT", "permissive", "mit_grant"),
    LicenseRule("Zlib", "permissive", "zlib_permission zlib_origin"),
    LicenseRule("Zlib", "permissive", "zlib_grant"),
    LicenseRule("BSL-1.0", "permissive", "boost_grant"),
    LicenseRule("ISC", "permissive", "isc_permission as_is"),
    LicenseRule("ISC", "permissive", "isc_grant"),
    LicenseRule("Apache", "permissive", "apache_grant apache_copy?"),
    LicenseRule("AGPL", "copyleft", "agpl_grant gnu_no_warranty?"),
    LicenseRule("LGPL", "copyleft", "lgpl_grant gnu_no_warranty?"),
    LicenseRule("GPL", "copyleft", "gpl_grant gnu_no_warranty?"),
    LicenseRule("MPL", "copyleft", "mpl_grant"),
    LicenseRule("EPL", "copyleft", "epl_grant"),
    LicenseRule("EUPL", "copyleft", "eupl_grant"),
    LicenseRule("CDDL", "copyleft", "cddl_grant"),
    LicenseRule("GFDL", "copyleft", "gfdl_grant"),
    LicenseRule("ODbL", "copyleft", "odbl_grant"),
    LicenseRule("SSPL", "restricted", "sspl_grant"),
    LicenseRule("BUSL", "restricted", "busl_grant"),
    LicenseRule("CC-BY-NC-SA", "restricted", "cc_by_nc_sa_grant"),
    LicenseRule("CC-BY-NC-ND", "restricted", "cc_by_nc_nd_grant"),
    LicenseRule("CC-BY-NC", "restricted", "cc_by_nc_grant"),
    LicenseRule("CC-BY-ND", "restricted", "cc_by_nd_grant"),
    LicenseRule("CC-BY-SA", "copyleft", "cc_by_sa_grant"),
    LicenseRule("CC-BY", "permissive", "cc_by_grant"),
    LicenseRule("CC0-1.0", "public_domain", "cc0_grant"),
    LicenseRule("Unlicense", "public_domain", "unlicense_grant"),
    LicenseRule("Unlicense", "public_domain", "unlicense_release"),
    LicenseRule("Public-Domain", "public_domain", "dedication"),
    LicenseRule("Unknown", "unknown", "other_grant"),
    LicenseRule("Unknown", "unknown", "bsd_permission"),
    LicenseRule("Unknown", "unknown", "mit_permission"),
    LicenseRule("Unknown", "unknown", "isc_permission"),
    LicenseRule("Unknown", "unknown", "zlib_permission"),
    LicenseRule("All-Rights-Reserved", "proprietary", "rights_reserved"),
)
