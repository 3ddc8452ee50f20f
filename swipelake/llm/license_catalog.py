"""Sentence patterns and matching rules for the licence scanner.

Sentence patterns are phrases from licence texts and standard notices, in the scanner's normalised
form: lowercase words and digits separated by single spaces. Licences are named by SPDX identifier,
or by family when a notice specifies no version.
"""

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = (
    "public-domain",
    "permissive",
    "weak-copyleft",
    "copyleft",
    "no-derivatives",
    "non-commercial",
    "proprietary",
)

# Keywords that select candidate sentences. Every match of a pattern below must contain one before
# spelling and punctuation are normalised, so no keyword is longer than a single word.
KEYWORDS = (
    "licen|copyright|©|(c)|reserved|permission|redistribut|warrant|liable|acknowledg|domain|"
    "commons|gpl|gfdl|apache|bsd|cc0|released|confidential|applicable|advertising|endorse|provided"
).split("|")

# These are substrings of many common words, so they match only when not adjacent to a letter.
WHOLE_WORD_KEYWORDS = ("mit", "isc", "mpl", "epl", "cc")

# A candidate sentence containing one of these terms is tagged UNKNOWN if no pattern matches it.
LEGAL_TERMS_PATTERN = (
    "licensed under|license (?:agreement|terms|identifier)|under the .{1,60} license"
)

# A sentence naming a licence is a grant if it contains one of these terms or few other words.
GRANT_TERMS_PATTERN = "under|subject to|governed|covered|licensed|identifier|COPYRIGHT"

# Spelling normalisations, applied in this order before punctuation is removed.
SPELLING_REPLACEMENTS = {
    "licenc": "licens",
    r"©|\(c\)(?= *\d{4})": " copyright ",
    r"(?:\b|(?<=gpl))v(?:er)?\.? ?(?=\d)": " version ",
    r"(?<=\d)\+": " or later ",
    r"non[- ]commercial": "noncommercial",
    r"share[- ]alike": "sharealike",
    r"no[- ]?deriv(?:ative works|atives|s)": "noderivatives",
}

_FSF = "(?: as published by the free software foundation)?"
_CC = "(?:cc by|creative commons attribution)"
_NC = " (?:nc|noncommercial)"
_ND = " (?:nd|noderivatives)"
_SA = " (?:sa|sharealike)"


class LicenseFamily(NamedTuple):
    """A licence that a notice can grant by name, with an optional version."""

    name: str
    category: str
    pattern: str
    versions: tuple[str, ...] = ()


_CC_VERSIONS = ("4.0", "3.0", "2.5", "2.0")

# When one name is a substring of another, the longer name must come first.
FAMILIES = (
    LicenseFamily(
        "AGPL", "copyleft", f"(?:affero general public license|agpl){_FSF}", ("3.0",)
    ),
    LicenseFamily(
        "LGPL",
        "weak-copyleft",
        f"(?:(?:lesser|library) general public license|lgpl){_FSF}",
        ("3.0", "2.1", "2.0"),
    ),
    LicenseFamily(
        "GPL",
        "copyleft",
        f"(?:general public license(?: gpl)?|gpl){_FSF}",
        ("3.0", "2.0"),
    ),
    LicenseFamily(
        "GFDL", "copyleft", "(?:free documentation license|gfdl)", ("1.3", "1.2")
    ),
    LicenseFamily(
        "MPL", "weak-copyleft", "(?:mozilla public license|mpl)", ("2.0", "1.1")
    ),
    LicenseFamily(
        "EPL", "weak-copyleft", "(?:eclipse public license|epl)", ("2.0", "1.0")
    ),
    LicenseFamily(
        "Apache",
        "permissive",
        r"apache(?: software)?(?: license|(?= (?:version )?\d))",
        ("2.0",),
    ),
    LicenseFamily(
        "MIT",
        "permissive",
        "(?:mit license|(?<=under |under the |license |identifier )mit)",
    ),
    LicenseFamily("ISC", "permissive", "(?:isc license|(?<=license |identifier )isc)"),
    LicenseFamily(
        "BSD-3-Clause", "permissive", "(?:bsd 3 clause|(?:3 clause|new|modified) bsd)"
    ),
    LicenseFamily(
        "BSD-2-Clause", "permissive", "(?:bsd 2 clause|(?:2 clause|simplified) bsd)"
    ),
    LicenseFamily("BSD", "permissive", "bsd(?: style)? license"),
    LicenseFamily("CC-BY-NC-ND", "non-commercial", _CC + _NC + _ND, _CC_VERSIONS),
    LicenseFamily("CC-BY-NC-SA", "non-commercial", _CC + _NC + _SA, _CC_VERSIONS),
    LicenseFamily("CC-BY-NC", "non-commercial", _CC + _NC, _CC_VERSIONS),
    LicenseFamily("CC-BY-ND", "no-derivatives", _CC + _ND, _CC_VERSIONS),
    LicenseFamily("CC-BY-SA", "copyleft", _CC + _SA, _CC_VERSIONS),
    LicenseFamily("CC-BY", "permissive", _CC, _CC_VERSIONS),
    LicenseFamily("CC0-1.0", "public-domain", "(?:cc0|creative commons zero)"),
)

# Licences whose full texts cite other licences, as (identifier, category, dated title).
TITLES = (
    (
        "AGPL-3.0",
        "copyleft",
        "affero general public license version 3 19 november 2007",
    ),
    (
        "LGPL-3.0",
        "weak-copyleft",
        "lesser general public license version 3 29 june 2007",
    ),
    (
        "LGPL-2.1",
        "weak-copyleft",
        "lesser general public license version 2 1 february 1999",
    ),
    ("LGPL-2.0", "weak-copyleft", "library general public license version 2 june 1991"),
    ("GPL-3.0", "copyleft", "general public license version 3 29 june 2007"),
    ("GPL-2.0", "copyleft", "general public license version 2 june 1991"),
    ("GPL-1.0", "copyleft", "general public license version 1 february 1989"),
    ("GFDL-1.3", "copyleft", "free documentation license version 1 3 3 november 2008"),
    ("GFDL-1.2", "copyleft", "free documentation license version 1 2 november 2002"),
)

# Sentences that end these licences' terms or their "how to apply" sections.
_CLOSING_PATTERNS = (
    "in no event unless required by applicable law or agreed to in writing will any",
    "proxy can decide whether future versions of the gnu lesser general public license",
    "to sign a copyright disclaimer for the",
    "(?:lesser|library) general public license instead of this license",
    "under your choice of free software license such as the gnu general public license",
)

# Sentence patterns keyed by identifier, excluding licence family notices.
SENTENCE_PATTERNS = {
    **{f"TITLE_{name}": title for name, _, title in TITLES},
    "CLOSING": "|".join(_CLOSING_PATTERNS),
    "MPL_SECONDARY": "secondary license means either .{1,200} any later versions of those licenses",
    "MPL_PORTIONS": "portions created by .{0,100}are copyright",
    "COPYRIGHT": r"copyright (?:\d{4}|c|copyright)",
    "RIGHTS_RESERVED": "all rights reserved",
    "CONFIDENTIAL": "proprietary and confidential|confidential and proprietary",
    "NO_COPYING": "(?:no part of .{1,80} may|may not) be (?:reproduced|copied) .{0,200}permission",
    "MIT_GRANT": "permission is hereby granted free of charge to any person obtaining a copy",
    "MIT_NOTICE": "this permission notice .{0,40}shall be included in all copies",
    "ISC_GRANT": "permission to use copy modify and(?: or)? distribute this software for any",
    "BSD_GRANT": "redistribution and use in source and binary forms with or without modification",
    "BSD_SOURCE": "redistributions of source code must retain",
    "BSD_BINARY": "redistributions in binary form must reproduce",
    "BSD_ADVERTISING": "all advertising materials mentioning features or use of this software",
    "BSD_ENDORSEMENT": "be used to endorse or promote products derived from this software",
    "ZLIB_GRANT": "permission is granted to anyone to use this software for any purpose",
    "UNLICENSE": "free and unencumbered software released into the public domain",
    "DEDICATION": "(?:(?:released|placed|dedicated) (?:in|into|to)|work is in) the public domain",
    "AS_IS": "provided .{0,100}as is",
    "NO_LIABILITY": "in no event (?:shall|will) .{1,200} liable",
}

# Matches the "or later" clause that may directly follow a GNU licence notice.
OR_LATER_PATTERN = "(?<=> )(?:of the license )?or(?: at your option)?(?: any)? later"
GNU_FAMILIES = ("AGPL", "LGPL", "GPL", "GFDL")


class LicenseRule(NamedTuple):
    """A sequence of sentence identifiers that indicates a licence, with regex-style ``|?*``.

    ``...`` before an identifier skips any licence body text preceding that sentence.
    """

    license: str
    category: str
    sequence: str


# Rules are applied in this order, and each consumes the sentences it matches.
TEXT_RULES = (
    *(
        LicenseRule(name, category, f"TITLE_{name} ...CLOSING* MENTION*")
        for name, category, _ in TITLES
    ),
    LicenseRule("MPL-2.0", "weak-copyleft", "MPL_SECONDARY"),
    LicenseRule(
        "MPL-1.1",
        "weak-copyleft",
        "NOTICE_MPL-1.1 UNKNOWN|MENTION* MPL_PORTIONS COPYRIGHT? RIGHTS_RESERVED?",
    ),
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ADVERTISING BSD_ENDORSEMENT AS_IS? NO_LIABILITY?",
    ),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        "BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ENDORSEMENT AS_IS? NO_LIABILITY?",
    ),
    LicenseRule(
        "BSD-2-Clause",
        "permissive",
        "BSD_GRANT BSD_SOURCE BSD_BINARY AS_IS? NO_LIABILITY?",
    ),
    LicenseRule("MIT", "permissive", "MIT_GRANT MIT_NOTICE AS_IS? NO_LIABILITY?"),
    LicenseRule("MIT-0", "permissive", "MIT_GRANT AS_IS NO_LIABILITY?"),
    LicenseRule("ISC", "permissive", "ISC_GRANT AS_IS NO_LIABILITY?"),
    LicenseRule("Zlib", "permissive", "AS_IS NO_LIABILITY ZLIB_GRANT"),
    LicenseRule(
        "Unlicense", "public-domain", "UNLICENSE DEDICATION? AS_IS? NO_LIABILITY?"
    ),
    LicenseRule("LicenseRef-Public-Domain", "public-domain", "DEDICATION"),
)

# Applied last: "all rights reserved" in a copyright line just before a grant belongs to that grant.
RESERVATION_RULES = (
    LicenseRule("LicenseRef-Proprietary", "proprietary", "CONFIDENTIAL"),
    LicenseRule("LicenseRef-Proprietary", "proprietary", "NO_COPYING"),
    LicenseRule("LicenseRef-All-Rights-Reserved", "proprietary", "RIGHTS_RESERVED"),
)
