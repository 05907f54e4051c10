"""License sentence patterns and the rules that map them to licenses.

Sentence patterns match normalized text: lowercased, with "licence" replaced by "license", "v." by "version",
semicolons by "but", and any other sequence of non-alphanumeric characters by a single space, so that
"2.0" becomes "2 0". Uppercase words are markers inserted by the scanner.
"""

from __future__ import annotations

# Prefilter: only sentences containing one of these keywords are scanned.
LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "rights",
    "warrant",
    "distribut",
    "permission",
    "advertising",
    "misrepresented",
    "domain",
    "commons",
    "gpl",
    "cc0",
    "cc by",
    "cc-by",
    "released",
    "available under",
    "provided under",
    "published under",
    "governed by",
    "subject to",
    "commercial",
    "use only",
    "purposes only",
    "not use",
    "not be used",
)
# An unmatched sentence is reported as unknown only if it contains one of these terms.
LEGAL_WORDS = r"licens\w+|copyright\w*|warrant(?:y|ies)|redistribut\w+|public domain|creative commons|[al]?gpl"

# License categories, from most to least restrictive.
CATEGORIES = (
    "proprietary",
    "non_commercial",
    "no_derivatives",
    "copyleft",
    "weak_copyleft",
    "permissive",
    "public_domain",
)

_VERSION = r"(?:version )?"
_CC_BY = r"(?:cc by|creative commons attribution)"
_NC = r"(?:nc|non ?commercial)"
_ND = r"(?:nd|no ?deriv\w*)"
_SA = r"(?:sa|share ?alike)"
_GNU_VERSION = (
    rf"(?:as published by the free software foundation )?(?:either )?{_VERSION}"
)
_GPL = r"(?:gnu )?(?:general public license|gpl)"
_AGPL = r"(?:gnu )?(?:affero general public license|agpl)"
_LGPL = r"(?:gnu )?(?:(?:lesser|library) general public license|lgpl)"

# Maps each SPDX-style license name to its category and name pattern. Longer names come first.
LICENSES = {
    "CC-BY-NC-ND": ("non_commercial", rf"{_CC_BY} (?:{_NC} {_ND}|{_ND} {_NC})"),
    "CC-BY-NC-SA": ("non_commercial", rf"{_CC_BY} (?:{_NC} {_SA}|{_SA} {_NC})"),
    "CC-BY-NC": ("non_commercial", rf"{_CC_BY} {_NC}"),
    "CC-BY-ND": ("no_derivatives", rf"{_CC_BY} {_ND}"),
    "CC-BY-SA": ("copyleft", rf"{_CC_BY} {_SA}"),
    "CC-BY": ("permissive", _CC_BY),
    "CC0-1.0": ("public_domain", r"cc0|creative commons zero"),
    "AGPL-3.0": ("copyleft", rf"{_AGPL} {_GNU_VERSION}3"),
    "AGPL-1.0": ("copyleft", rf"{_AGPL} {_GNU_VERSION}1"),
    "AGPL": ("copyleft", _AGPL),
    "LGPL-3.0": ("weak_copyleft", rf"{_LGPL} {_GNU_VERSION}3"),
    "LGPL-2.1": ("weak_copyleft", rf"{_LGPL} {_GNU_VERSION}2 1"),
    "LGPL": ("weak_copyleft", _LGPL),
    "GPL-3.0": ("copyleft", rf"{_GPL} {_GNU_VERSION}3"),
    "GPL-2.0": ("copyleft", rf"{_GPL} {_GNU_VERSION}2"),
    "GPL": ("copyleft", _GPL),
    "GFDL": ("copyleft", r"(?:gnu )?(?:free documentation license|gfdl)"),
    "SSPL-1.0": ("copyleft", r"server side public license|sspl"),
    "EUPL": ("copyleft", r"european union public license|eupl"),
    "ODbL-1.0": ("copyleft", r"(?:open data commons )?open database license|odbl"),
    "BUSL-1.1": ("proprietary", r"business source license|busl"),
    "CDDL": ("weak_copyleft", r"common development and distribution license|cddl"),
    "OFL": ("weak_copyleft", r"(?:sil )?(?:open font license|ofl)"),
    "MPL-2.0": ("weak_copyleft", rf"(?:mozilla public license|mpl) {_VERSION}2"),
    "EPL": ("weak_copyleft", r"eclipse public license|epl"),
    "Apache-2.0": ("permissive", rf"apache (?:software )?(?:license )?{_VERSION}2"),
    "BSD-4-Clause": ("permissive", r"bsd 4 clause|4 clause bsd|original bsd"),
    "BSD-3-Clause": (
        "permissive",
        r"bsd 3 clause|(?:3 clause|new|modified|revised) bsd",
    ),
    "BSD-2-Clause": ("permissive", r"bsd 2 clause|(?:2 clause|simplified) bsd"),
    "0BSD": ("permissive", r"0bsd|bsd zero clause|zero clause bsd"),
    "BSL-1.0": ("permissive", r"boost software license|bsl 1 0"),
    "Zlib": ("permissive", r"zlib"),
    "MIT": ("permissive", r"mit"),
    "ISC": ("permissive", r"isc"),
    "Unlicense": ("public_domain", r"unlicense"),
}
UNNAMED_TERMS = {"All-Rights-Reserved": "proprietary", "Public-Domain": "public_domain"}

_GRANT_VERBS = (
    r"(?:licensed|released|distributed|published|provided|available|modify it)"
)
ANY_LICENSE = rf"\b(?:{'|'.join(pattern for _, pattern in LICENSES.values())})\b"
# "Governed by MIT" more likely refers to the institution than to the license.
_GRANT_PHRASE = rf"(?:{_GRANT_VERBS} under|(?:subject to|governed by)(?! (?:the )?mit\b(?! license)))"
_LICENSE_NAME_LOOKAHEAD = rf"(?=.{{0,200}}?{ANY_LICENSE}|(?:\w+ ){{1,6}}license)"
_LICENSE_REFERENCE = r"(?:the terms of )?(?:the|this|that|the same) license"
_PUBLIC_DOMAIN = "(?:is in|placed in|released into|dedicated to) the public domain"
_NEGATION = r"\b(?:not|never|no longer|neither|nor|none|nothing|no part|cannot) (?:(?!but )\w+ ){0,12}?"

# Applied in order to split a sentence into one clause per line. Every line but the first starts with a clause marker.
GRANT, DENIAL = "GRANT ", "DENIAL "
CLAUSE_MARKER_RULES = (
    (
        rf"{_NEGATION}(?:{_GRANT_PHRASE} {_LICENSE_NAME_LOOKAHEAD}|licensed under |(?:in|into|to) the public domain)",
        f"\n{DENIAL}",
    ),
    (
        rf"\b(?:formerly|previously) {_GRANT_PHRASE} {_LICENSE_NAME_LOOKAHEAD}",
        f"\n{DENIAL}",
    ),
    (rf"({DENIAL}.*?)\bbut (?:\w+ ){{0,3}}?(?={ANY_LICENSE})", f"$1\n{GRANT}"),
    (
        rf"\b(?:{_GRANT_PHRASE} {_LICENSE_NAME_LOOKAHEAD}|licensed under |^license |spdx license identifier )(?!{_LICENSE_REFERENCE})",
        f"\n{GRANT}",
    ),
)
# Stripped from a grant in order: known licenses, the subject of the next clause, trailing boilerplate, and
# stop words around license names. Any remaining letters indicate unknown terms or conditions.
KNOWN_WORDING = (
    rf"^{GRANT}|{ANY_LICENSE}|\bat your option\b|\bwith (?:\w+ ){{1,3}}exception\b",
    r"\b(?:but|and|while)(?: \w+){1,4} (?:is|are|was|were|has|have)(?: \w+){0,2} $",
    r"\b(?:found|see|(?:available )?(?:at )?https?|unless otherwise|you may not use this \w+ except in compliance)\b.*",
    r"\b(?:the|an?|and|or|but|either|both|of|under|terms|conditions|licenses?|version|only|any|later|public)\b",
    r"\b(?:international|unported|generic|universal)\b",
)
UNKNOWN_TERMS = "UnknownTerms"
UNKNOWN_CHOICE = "UnknownChoice"
# Maps each identifier that makes the terms ambiguous to the most restrictive category it reclassifies as unrecognized.
AMBIGUOUS_TERM_CATEGORIES = {
    UNKNOWN_TERMS: "non_commercial",
    UNKNOWN_CHOICE: "permissive",
    "Denial": "permissive",
    "NoTraining": "non_commercial",
    "LimitedUse": "no_derivatives",
    "NoRedistribution": "permissive",
    "StricterMention": "permissive",
}

_MAY_NOT = r"(?:(?:may|must|shall|do|can) not|cannot)"
_FORBIDDEN = r"(?:\w+ ){0,5}(?:prohibited|forbidden|not (?:allowed|permitted))"
_LIMITED_USE = r"(?:non ?commercial|research|academic|educational|personal|internal) (?:\w+ ){0,2}(?:use|purposes?)"
_TRAINING = r"(?:to train (?:\w+ ){0,3}(?:ai|models?)|for (?:\w+ ){0,2}(?:ai|learning|model) training)"
# Restrictions stated in a separate sentence from the grant they limit.
_RESTRICTIONS = {
    "NoTraining": [rf"{_MAY_NOT} (?:use|be used) (?:\w+ ){{0,4}}{_TRAINING}"],
    "LimitedUse": [
        rf"{_LIMITED_USE} only|(?:only|solely) (?:\w+ ){{0,2}}for {_LIMITED_USE}",
        rf"commercial (?:use|usage) {_FORBIDDEN}|(?:no|not for) commercial (?:use|purposes?)",
        rf"{_MAY_NOT} (?:use|be used) (?:\w+ ){{0,4}}commercial(?:ly)?",
    ],
    "NoRedistribution": [
        rf"{_MAY_NOT} (?:\w+ ){{0,3}}redistributed?|redistribution {_FORBIDDEN}"
    ],
}

# Maps sentence identifiers to patterns. The first matching pattern takes precedence.
SENTENCE_PATTERNS = {
    "Denial": DENIAL.strip(),
    **{
        f"Under:{name}": f"{GRANT}(?:{pattern})"
        for name, (_, pattern) in LICENSES.items()
    },
    UNKNOWN_TERMS: UNKNOWN_TERMS,
    UNKNOWN_CHOICE: UNKNOWN_CHOICE,
    "MitGrant": "permission is hereby granted free of charge to any person obtaining a copy",
    "MitNotice": "the above copyright notice and this permission notice (?:\\w+ ){0,4}shall be included",
    "IscGrant": "permission to use copy modify and (?:or )?distribute this software for any purpose",
    "BsdGrant": "redistribution and use in source and binary forms with or without modification are permitted",
    "BsdSource": "redistributions of source code must retain",
    "BsdBinary": "redistributions in binary form must reproduce",
    "BsdAdvertising": "all advertising materials mentioning features or use of this software",
    "BsdEndorsement": "be used to endorse or promote products derived from this software",
    "ZlibGrant": "permission is granted to anyone to use this software for any purpose",
    "ZlibOrigin": "the origin of this software must not be misrepresented",
    "ZlibAltered": "altered source versions must be plainly marked",
    "Unencumbered": "free and unencumbered software released into the public domain",
    "PublicDomain": _PUBLIC_DOMAIN,
    "NoWarranty": "provided (?:\\w+ ){0,7}as is|on an as is basis|without any warranty",
    "NoLiability": "in no event shall",
    "SeeLicense": "(?:obtain|received) a copy of the|see the (?:\\w+ ){0,4}license",
    "RightsReserved": "all rights reserved",
    **{name: "|".join(patterns) for name, patterns in _RESTRICTIONS.items()},
    "StricterMention": rf"{_GPL}|{_AGPL}|{_LGPL}|{_CC_BY} (?:{_NC}|{_ND}|{_SA})",
    "Copyright": r"copyright (?:c )?\d{4}",
}
UNKNOWN_SENTENCE = "Unknown"

# Licenses and the identifier sequences that detect them. Each rule consumes its sentences before the next is tried.
RULES = (
    (
        "BSD-4-Clause",
        ("BsdGrant", "BsdSource", "BsdBinary", "BsdAdvertising", "BsdEndorsement"),
    ),
    ("BSD-3-Clause", ("BsdGrant", "BsdSource", "BsdBinary", "BsdEndorsement")),
    ("BSD-2-Clause", ("BsdGrant", "BsdSource", "BsdBinary")),
    ("MIT", ("MitGrant", "MitNotice")),
    ("Zlib", ("ZlibGrant", "ZlibOrigin", "ZlibAltered")),
    ("ISC", ("IscGrant",)),
    ("Unlicense", ("Unencumbered",)),
    *((name, (f"Under:{name}",)) for name in LICENSES),
    ("Public-Domain", ("PublicDomain",)),
    ("All-Rights-Reserved", ("RightsReserved",)),
)
# Notices often start with this boilerplate and still grant rights, so a matching rule consumes it too.
PREAMBLE = "RightsReserved"
