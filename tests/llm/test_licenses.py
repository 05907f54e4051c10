"""Test license detection on public license notices. The copyright holders are fictional."""

import random
import re

from docintake.llm import jobs
from docintake.llm.licenses import scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    get_physical_plan,
    with_clashing_columns,
)
from tests.support.comparing import assert_rows, collect_rows
from tests.support.tables import read_stored_rows

BSD_OPENING = """/* Copyright (c) 2020 Example Ltd
 * All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE = " * 1. Redistributions of source code must retain the above\n *    copyright notice.\n"
BSD_BINARY = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_NAMES = """ * 3. Neither the name of Example Ltd nor the names of its contributors may be used to
 *    endorse or promote products derived from this software without specific prior written permission.
"""
BSD_WITH_BULLETS = BSD_OPENING + re.sub(
    r"\d\.", "-", BSD_SOURCE + BSD_BINARY + BSD_NAMES
)
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software, to deal in the Software without restriction, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""
GPL = """# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or (at your option) any later version."""
ZLIB = """Permission is granted to anyone to use this software for any purpose, subject to the following restrictions:

1. The origin of this software must not be misrepresented.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original."""
APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. Unless required by applicable law or agreed to in writing, software distributed
under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND."""

NOTICES = [
    (BSD_OPENING + BSD_SOURCE + BSD_BINARY + BSD_NAMES, ["BSD-3-Clause"], "permissive"),
    (BSD_WITH_BULLETS, ["BSD-3-Clause"], "permissive"),
    (BSD_OPENING + BSD_SOURCE + BSD_BINARY, ["BSD-2-Clause"], "permissive"),
    (BSD_BINARY + BSD_SOURCE, [], "unrecognised"),
    (MIT.replace("\n", "\r\n"), ["MIT"], "permissive"),
    (GPL, ["GPL-2.0"], "copyleft"),
    (
        GPL.replace("GNU", "GNU Lesser").replace("version 2", "version 2.1"),
        ["LGPL-2.1"],
        "weak_copyleft",
    ),
    (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    (
        "// SPDX-License-Identifier: Apache-2.0\nint main() {}",
        ["Apache-2.0"],
        "permissive",
    ),
    (
        "// SPDX-License-Identifier: MIT AND GPL-3.0-or-later\nint x;",
        ["MIT", "GPL-3.0"],
        "copyleft",
    ),
    (
        "# SPDX-License-Identifier: (Apache-2.0 WITH LLVM-exception OR 0BSD) AND BUSL-1.1",
        ["Apache-2.0", "0BSD", "BUSL-1.1"],
        "proprietary",
    ),
    ("SPDX-License-Identifier: LicenseRef-Made-Up OR EUPL-1.2", ["EUPL"], "copyleft"),
    ("Dual licensed under the MIT and GPL licenses.", ["MIT", "GPL"], "copyleft"),
    (
        "Licensed under either of Apache License, Version 2.0 or MIT license.",
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    (
        "Released under CC0 or, at your option, under the GFDL.",
        ["CC0-1.0", "GFDL"],
        "copyleft",
    ),
    ("This is not licensed under the MIT License or the GPL.", [], "unrecognised"),
    ("An essay on the MIT and GPL licences.", [], "unrecognised"),
    (
        "// Distributed under the Boost Software License, Version 1.0.",
        ["BSL-1.0"],
        "permissive",
    ),
    (ZLIB, ["Zlib"], "permissive"),
    ("Licence: GPLv3\nmore", ["GPL-3.0"], "copyleft"),
    (
        "Released under the MIT Licence. Art licensed under CC BY-NC-SA 4.0!",
        ["MIT", "CC-BY-NC-SA"],
        "non_commercial",
    ),
    (
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
        ["CC-BY-SA"],
        "copyleft",
    ),
    ("Licensed under CC BY 4.0. " * 3, ["CC-BY"], "permissive"),
    (
        "word " * 300_000 + "ALL### RIGHTS$$$ RESERVED.***",
        ["All-Rights-Reserved"],
        "proprietary",
    ),
    ("This file is in the public domain.", ["Public-Domain"], "public_domain"),
    ("This is not licensed under the MIT License.", [], "unrecognised"),
    ("Licensed under the Made-Up Licence.", [], "unrecognised"),
    (
        "Licensed under the MIT, GPL-3.0 and Apache-2.0 licenses.",
        ["MIT", "GPL-3.0", "Apache-2.0"],
        "copyleft",
    ),
    ("License: MIT/GPL-3.0", ["MIT", "GPL-3.0"], "copyleft"),
    (
        "The code is licensed under CC BY 4.0; the engine is licensed under the GPL.",
        ["CC-BY", "GPL"],
        "copyleft",
    ),
    (
        "SPDX-License-Identifier: MIT AND LicenseRef-Proprietary",
        ["MIT"],
        "unrecognised",
    ),
    ("SPDX-License-Identifier: AGPL-1.0-only", ["AGPL-1.0"], "copyleft"),
    ("This isn't licensed under the MIT License.", [], "unrecognised"),
    (
        "This is not licensed under the MIT License, but under the GPL.",
        ["GPL"],
        "copyleft",
    ),
    (
        "The docs are released under MIT. The code is not, and never was, licensed under MIT.",
        ["MIT"],
        "unrecognised",
    ),
    ("This work has not been released into the public domain.", [], "unrecognised"),
    (
        "Licensed under Creative Commons Attribution-NoDerivs-NonCommercial.",
        ["CC-BY-NC-ND"],
        "non_commercial",
    ),
    (
        "Published under the auspices of Harvard or MIT; all rights unclear.",
        ["MIT"],
        "unrecognised",
    ),
    (
        "This code is licensed under the MIT license found in the LICENSE file.",
        ["MIT"],
        "permissive",
    ),
    (
        "Licensed under the MIT License for non-commercial use only.",
        ["MIT"],
        "unrecognised",
    ),
    (
        "Released under CC BY 4.0; commercial use is prohibited.",
        ["CC-BY"],
        "unrecognised",
    ),
    *(
        (f"Licensed under the MIT License. {restriction}", ["MIT"], "unrecognised")
        for restriction in (
            "Commercial use is strictly prohibited.",
            "For non-commercial use only.",
            "For research purposes only.",
            "It may not be used for commercial purposes.",
            "You may not use this text to train AI models.",
            "Don't redistribute.",
            "Parts are GPL.",
            "The images are CC BY-NC 4.0.",
        )
    ),
    (
        "Licensed under the MIT License. Commercial use is welcome. Do not use tabs.",
        ["MIT"],
        "permissive",
    ),
    ("Licensed under CC BY-NC 4.0. No commercial use.", ["CC-BY-NC"], "non_commercial"),
    ("Licensed under the GPL. Not for commercial use.", ["GPL"], "unrecognised"),
    ("Formerly licensed under the MIT License.", [], "unrecognised"),
    (
        "Previously released under the MIT License, and now licensed under the GPL.",
        ["GPL"],
        "copyleft",
    ),
    ("The commercial district does not use the train.", [], "unstated"),
    (APACHE, ["Apache-2.0"], "permissive"),
    ("The laboratory is governed by MIT.", [], "unstated"),
    (
        "Released under the MIT License. The parser is subject to the EPL.",
        ["MIT", "EPL"],
        "weak_copyleft",
    ),
    ("The film was released under another title.", [], "unstated"),
    ("The film was released in May, and its rights were sold.", [], "unstated"),
    *((text, [], "unstated") for text in EDGE_CASE_TEXTS),
]


def test_detects_licenses_by_sentence_sequence(spark):
    scanned_df = scan_licenses(make_docs_df(spark, [text for text, _, _ in NOTICES]))
    expected = [(doc_id, *notice[1:]) for doc_id, notice in enumerate(NOTICES)]
    assert (
        sorted(collect_rows(scanned_df, "doc_id", "licenses", "license_category"))
        == expected
    )
    sentences = dict(collect_rows(scanned_df, "doc_id", "license_sentences"))
    assert sentences[2] == [
        "Copyright",
        "RightsReserved",
        "BsdGrant",
        "BsdSource",
        "BsdBinary",
    ]


def test_classifies_randomly_generated_notices(spark):
    # Ordered from most to least restrictive, followed by a fictional license.
    terms = [
        ("CC BY-NC 4.0", "CC-BY-NC", "non_commercial"),
        ("the GNU General Public License v2", "GPL-2.0", "copyleft"),
        ("the GNU Lesser General Public License", "LGPL", "weak_copyleft"),
        ("Apache-2.0", "Apache-2.0", "permissive"),
        ("the MIT licence", "MIT", "permissive"),
        ("CC0 1.0", "CC0-1.0", "public_domain"),
        ("the Example Reseller License", None, "unrecognised"),
    ]
    grants = [
        f"{verb} under" for verb in ("is licensed", "was released", "is available")
    ]
    negations = [
        f"{verb} under"
        for verb in (
            "isn't licensed",
            "has never been released",
            "is no longer distributed",
        )
    ]
    rng, texts, expected = random.Random(0), [], []
    for doc_id in range(600):
        verbs = rng.choices(grants * 2 + negations, k=rng.randint(1, 2))
        clauses = [(verb, rng.sample(terms, rng.randint(1, 3))) for verb in verbs]
        separator = rng.choice([", ", " and ", "/", " & ", " + "])
        clause_texts = (
            f"this part {verb} {separator.join(term[0] for term in clause_terms)}"
            for verb, clause_terms in clauses
        )
        texts.append(rng.choice([". ", "; ", ", but "]).join(clause_texts))
        granted = [
            term
            for verb, clause_terms in clauses
            if verb in grants
            for term in clause_terms
        ]
        category = (
            "unrecognised"
            if terms[-1] in granted or not granted
            else min(granted, key=terms.index)[2]
        )
        is_ambiguous = category in ("permissive", "public_domain") and set(verbs) & set(
            negations
        )
        names = list(dict.fromkeys(name for _, name, _ in granted if name))
        expected.append((doc_id, names, "unrecognised" if is_ambiguous else category))
    assert_rows(
        scan_licenses(make_docs_df(spark, texts)).select(
            "doc_id", "licenses", "license_category"
        ),
        expected,
    )


def test_handles_duplicate_rows_clashing_columns_and_empty_input(spark):
    docs = with_clashing_columns(
        make_docs_df(spark, [MIT]), "licenses", "license_sentences"
    )
    assert (
        collect_rows(scan_licenses(docs.union(docs)), "text", "licenses", "`a.b c`")
        == [(MIT, ["MIT"], "other")] * 2
    )
    assert scan_licenses(docs.limit(0)).isEmpty()


def test_scan_plan_has_no_python_udf_or_shuffle(spark):
    plan = get_physical_plan(
        scan_licenses(spark.range(10**12).selectExpr("string(id) AS text"))
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)


def test_job_detects_every_license_line_in_stored_documents(spark, data_dir):
    license_by_line = {
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License.": "MIT",
        "All rights reserved.": "All-Rights-Reserved",
    }
    docs = read_stored_rows(data_dir, "documents")
    expected = [
        (row["doc_id"], name)
        for row in docs
        for line, name in license_by_line.items()
        if line in row["text"]
    ]
    assert expected
    assert_rows(
        jobs.document_licenses(spark, data_dir).selectExpr(
            "doc_id", "explode(licenses)"
        ),
        expected,
    )
