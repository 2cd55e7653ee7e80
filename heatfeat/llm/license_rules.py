"""Licence sentence patterns, and the rules that map sequences of them to licences."""

from typing import NamedTuple

# Phrases that precede a licence name, such as "licensed under the terms of the".
_UNDER = (
    r"(?:(?:licensed|released|distributed|published|available|provided|modify it) under"
    r"|governed by|covered by|subject to|spdx license identifier|^ license)"
    r"(?: the terms(?: and conditions)? of)?(?: the| an?)?"
)
_VERSION = r"(?:version |v ?)?"
_CC = r"(?:cc by|creative commons attribution)"
_NON_COMMERCIAL = r"(?:nc|non ?commercial)"
_SHARE_ALIKE = r"(?:sa|share ?alike)"
_NO_DERIVATIVES = r"(?:nd|no ?deriv(?:ative)?s)"
_GPL = r"(?:gnu )?(?:general public license|gpl)"
_PUBLISHER = (
    r"(?: gpl)?(?: as published by the free software foundation)?(?: either)? ?"
)

# Regexes for normalised sentences, keyed by identifier. The first matching entry takes precedence.
SENTENCE_PATTERNS = {
    "denial": rf"(?:not|never|no longer|isn t) {_UNDER}",
    "apache_2": rf"{_UNDER} apache(?: software)?(?: license)? {_VERSION}2",
    "mit": rf"{_UNDER} (?:mit(?: style)? license|mit(?= $))",
    "bsd_3": rf"{_UNDER} (?:bsd 3 clause|3 clause bsd|new bsd)",
    "bsd_2": rf"{_UNDER} (?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "isc": rf"{_UNDER} (?:isc license|isc(?= $))",
    "mpl_2": rf"{_UNDER} (?:mozilla public license|mpl) {_VERSION}2",
    "agpl": rf"{_UNDER} (?:gnu )?(?:affero general public license|agpl(?:v3)?)",
    "lgpl": rf"{_UNDER} (?:gnu )?(?:(?:lesser|library) general public license|lgpl(?:v\d)?)",
    "gpl_3": rf"{_UNDER} {_GPL}{_PUBLISHER}{_VERSION}3",
    "gpl_2": rf"{_UNDER} {_GPL}{_PUBLISHER}{_VERSION}2",
    "gpl": rf"{_UNDER} {_GPL}",
    "cc_by_nc_sa": rf"{_UNDER} {_CC} {_NON_COMMERCIAL} {_SHARE_ALIKE}",
    "cc_by_nc_nd": rf"{_UNDER} {_CC} {_NON_COMMERCIAL} {_NO_DERIVATIVES}",
    "cc_by_nc": rf"{_UNDER} {_CC} {_NON_COMMERCIAL}",
    "cc_by_sa": rf"{_UNDER} {_CC} {_SHARE_ALIKE}",
    "cc_by_nd": rf"{_UNDER} {_CC} {_NO_DERIVATIVES}",
    "cc_by": rf"{_UNDER} {_CC}",
    "cc_zero": rf"{_UNDER} (?:cc0|creative commons zero)",
    "unencumbered": "free and unencumbered software released into the public domain",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "the above copyright notice and this permission notice shall be included",
    "isc_grant": "permission to use copy modify and(?: or)? distribute this software for any",
    "bsd_grant": "redistribution and use in source and binary forms",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software",
    "bsd_endorsing": "be used to endorse or promote products derived from this software",
    "as_is": r"software is provided(?: by(?: \S+){1,20}?)? as is",
    "no_warranty": "distributed in the hope that it will be useful",
    "other_terms": rf"{_UNDER}(?: \S+){{1,8}}? license",
    "rights_reserved": "all rights reserved",
    "copyright": r"copyright(?: c)? \d{4}",
}

# Prefilter: every pattern above requires one of these, so texts with none skip sentence splitting.
KEYWORDS = (
    "licen",
    "under",
    "governed",
    "covered",
    "subject",
    "software",
    "permission",
    "distribut",
    "reserved",
    "copyright",
)

# Licence families, ordered from least to most restrictive.
FAMILIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "unknown",
    "restricted",
    "proprietary",
)


class Rule(NamedTuple):
    """A licence, its family and the sentence identifiers to match in order (? marks optional)."""

    license: str
    family: str
    sequence: str


_BSD = "bsd_grant bsd_source bsd_binary"

# Rules are applied in order and consume the sentences they match, so a BSD-3-Clause text does not
# also match BSD-2-Clause.
RULES = (
    Rule("BSD-4-Clause", "permissive", f"{_BSD} bsd_advertising bsd_endorsing as_is?"),
    Rule("BSD-3-Clause", "permissive", f"{_BSD} bsd_endorsing as_is?"),
    Rule("BSD-3-Clause", "permissive", "bsd_3"),
    Rule("BSD-2-Clause", "permissive", f"{_BSD} as_is?"),
    Rule("BSD-2-Clause", "permissive", "bsd_2"),
    Rule("MIT", "permissive", "mit_grant mit_notice as_is?"),
    Rule("MIT", "permissive", "mit"),
    Rule("MIT-0", "permissive", "mit_grant as_is"),
    Rule("ISC", "permissive", "isc_grant as_is"),
    Rule("ISC", "permissive", "isc"),
    Rule("Apache-2.0", "permissive", "apache_2 other_terms?"),
    Rule("MPL-2.0", "copyleft", "mpl_2"),
    Rule("AGPL", "copyleft", "agpl no_warranty?"),
    Rule("LGPL", "copyleft", "lgpl no_warranty?"),
    Rule("GPL-3.0", "copyleft", "gpl_3 no_warranty?"),
    Rule("GPL-2.0", "copyleft", "gpl_2 no_warranty?"),
    Rule("GPL", "copyleft", "gpl no_warranty?"),
    Rule("CC-BY-NC-SA", "restricted", "cc_by_nc_sa"),
    Rule("CC-BY-NC-ND", "restricted", "cc_by_nc_nd"),
    Rule("CC-BY-NC", "restricted", "cc_by_nc"),
    Rule("CC-BY-ND", "restricted", "cc_by_nd"),
    Rule("CC-BY-SA", "copyleft", "cc_by_sa"),
    Rule("CC-BY", "permissive", "cc_by"),
    Rule("CC0-1.0", "public_domain", "cc_zero"),
    Rule("Unlicense", "public_domain", "unencumbered as_is?"),
    Rule("Unknown", "unknown", "other_terms"),
    Rule("Unknown", "unknown", "mit_grant"),
    Rule("Unknown", "unknown", "isc_grant"),
    Rule("Unknown", "unknown", "bsd_grant"),
    Rule("All-Rights-Reserved", "proprietary", "rights_reserved"),
)

# Common notices that are treated as part of a licence when they directly precede it.
PREAMBLE = ("copyright", "rights_reserved")
