"""Test license detection by ordered sentence matching. Holders and years are fictional."""

from pyspark.sql.functions import lit

from swipelake.llm import license_catalog as catalog
from swipelake.llm import licenses
from swipelake.llm.licenses import scan_licenses
from tests.comparing import plan_of
from tests.llm.corpus import collect_by_doc_id, make_numbered_docs, generate_prose

BSD = [
    "Copyright (c) Example Ltd.\nAll rights reserved.\n",
    "Redistribution and use in source and binary forms, with or without\nmodification, are "
    "permitted provided that the following conditions are met:",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must reproduce the above copyright notice.",
    "3. Neither the name of the holder nor the names of its contributors may be used to\nendorse "
    "or promote products derived from this software without specific prior written permission.",
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS "AS IS" AND ANY WARRANTIES ARE DISCLAIMED.',
]
MIT = [
    "Permission is hereby granted, free of charge, to any person obtaining a copy of it.",
    "The above copyright notice and this permission notice shall be included in all copies.",
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.',
]
GNU = (
    "You can redistribute it under the terms of the GNU {0}General Public License as published by "
    "the Free Software Foundation; either version {1} of the License, or any later version. See "
    "the GNU {0}General Public License for more details."
)

# Abridged full license text. It cites the GPL, and its appendix has a sample "or later" notice.
LGPL = [
    "GNU LESSER GENERAL PUBLIC LICENSE\n   Version 2.1, February 1999\n",
    "You may opt to apply the terms of the ordinary GNU General Public License, version 2.",
    "IN NO EVENT UNLESS REQUIRED BY APPLICABLE LAW OR AGREED TO IN WRITING WILL ANY COPYRIGHT "
    "HOLDER BE LIABLE TO YOU FOR DAMAGES.",
    GNU.format("Lesser ", 2.1),
    'You should also get your employer to sign a "copyright disclaimer" for the library.',
]
MPL = (
    '"Secondary License" means either the GNU General Public License, Version 2.0, the GNU Affero '
    "General Public License, Version 3.0, or any later versions of those licenses."
)
MPL_HEADER = [
    "The contents of this file are subject to the Mozilla Public License Version 1.1.",
    "Portions created by Example are Copyright (C) 1999 Example. All Rights Reserved.",
]


def to_block_comment(lines):
    return "/*\n * " + "\n".join(lines).replace("\n", "\n * ") + "\n */"


CASES = [
    ("Released under the MIT License.", ["MIT"], "permissive"),
    ("Licensed under the Apache License, Version 2.0.", ["Apache-2.0"], "permissive"),
    (
        "It is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0"],
        "copyleft",
    ),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "non-commercial"),
    ("All rights reserved.", ["LicenseRef-All-Rights-Reserved"], "proprietary"),
    (
        "Creative Commons Attribution-Share Alike 3.0 licence",
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    ("Subject to the Mozilla Public License, v. 2.0.", ["MPL-2.0"], "weak-copyleft"),
    ("SPDX-License-Identifier: MIT OR Apache-2.0", ["MIT", "Apache-2.0"], "permissive"),
    (
        "Dual licensed under the MIT license and GPLv2+.",
        ["MIT", "GPL-2.0-or-later"],
        "copyleft",
    ),
    (
        "This text is dedicated to the public domain.",
        ["LicenseRef-Public-Domain"],
        "public-domain",
    ),
    (GNU.format("", 2), ["GPL-2.0-or-later"], "copyleft"),
    (GNU.format("Lesser ", 2.1), ["LGPL-2.1-or-later"], "weak-copyleft"),
    (to_block_comment(LGPL), ["LGPL-2.1"], "weak-copyleft"),
    (
        to_block_comment([*LGPL, "The tools are under the GPLv3."]),
        ["LGPL-2.1", "GPL-3.0"],
        "copyleft",
    ),
    (
        to_block_comment([LGPL[0], "The tools are under the GPLv3."]),
        ["LGPL-2.1", "GPL-3.0"],
        "copyleft",
    ),
    (f"Mozilla Public License Version 2.0\n\n{MPL}", ["MPL-2.0"], "weak-copyleft"),
    (to_block_comment(MPL_HEADER), ["MPL-1.1"], "weak-copyleft"),
    (to_block_comment(BSD), ["BSD-3-Clause"], "permissive"),
    (to_block_comment(BSD[:4] + BSD[5:]), ["BSD-2-Clause"], "permissive"),
    (to_block_comment([BSD[3], BSD[2], BSD[1]]), [], "unknown"),
    (to_block_comment(MIT), ["MIT"], "permissive"),
    (to_block_comment([MIT[0], MIT[2]]), ["MIT-0"], "permissive"),
    (to_block_comment(MIT[::-1]), [], "unknown"),
    ("Licensed under the Example Community Terms.", [], "unknown"),
    (
        "This is not licensed under the GPL but under the MIT License.",
        ["MIT"],
        "permissive",
    ),
    ("Yesterday I read a long essay about the MIT License.", [], "unknown"),
    (
        "© 2021 The Example Project and its many friends, CC BY 4.0.",
        ["CC-BY-4.0"],
        "permissive",
    ),
    ("She reserved a table and showed her driving licence at MIT.", [], "none"),
    ("Er kam mit der Apache Bahn.", [], "none"),
]


def test_detects_notices_and_full_licenses_embedded_in_prose(spark):
    texts = [
        f"{generate_prose(n, 3000)}\n{case[0]}\n{generate_prose(-n)}"
        for n, case in enumerate(CASES)
    ]
    result_df = scan_licenses(make_numbered_docs(spark, texts))
    actual = collect_by_doc_id(result_df)
    for n, (text, *expected) in enumerate(CASES):
        assert [actual[n]["licenses"], actual[n]["category"]] == expected, text
    assert "Exchange" not in plan_of(result_df)


# Minimal phrases matching each license family and sentence in the catalog, excluding titles.
PHRASES = """
    Distributed under Apache 2.0; Text is available under the GFDL 1.3; Under MIT; identifier: ISC;
    MPL 2.0; EPL-1.0; AGPL; LGPL; GPLv3; New BSD; BSD-2-Clause; BSD license; CC_BY_NC_ND; CC0;
    CC–BY–NC–SA; CC  BY-NC; CC/BY/ND; CC\nBY-SA; Creative Commons Attribution; (c) 2020; © 2020;
    all rights reserved; proprietary and confidential; portions created by us are (c) 1999;
    secondary license means either this or any later versions of those licenses;
    in no event unless required by applicable law or agreed to in writing will any;
    may not be copied without permission; this permission notice shall be included in all copies;
    permission is hereby granted free of charge to any person obtaining a copy;
    permission to use copy modify and distribute this software for any;
    redistribution and use in source and binary forms with or without modification;
    redistributions of source code must retain; redistributions in binary form must reproduce;
    all advertising materials mentioning features or use of this software;
    be used to endorse or promote products derived from this software;
    permission is granted to anyone to use this software for any purpose;
    free and unencumbered software released into the public domain; placed in the public domain;
    provided as is; in no event shall we be liable
""".split(";")


def test_prefilter_preserves_all_catalog_matches(spark, monkeypatch):
    titles = [title for *_, title in catalog.TITLES]
    docs = make_numbered_docs(spark, [*PHRASES, *titles, *(case[0] for case in CASES)])
    actual = collect_by_doc_id(scan_licenses(docs))
    monkeypatch.setattr(licenses, "_has_cue", lambda text: lit(True))
    assert actual == collect_by_doc_id(scan_licenses(docs))
    assert [actual[n]["license"] for n in (0, 1)] == ["Apache-2.0", "GFDL-1.3"]

    matched_sentences = {
        name for n in range(len(PHRASES + titles)) for name in actual[n]["sentences"]
    }
    assert matched_sentences >= catalog.SENTENCE_PATTERNS.keys()
    for family in catalog.FAMILIES:
        notice = f"NOTICE_{family.name}"
        assert matched_sentences & {
            notice,
            *(f"{notice}-{version}" for version in family.versions),
        }, notice


def test_reports_matched_sentences_in_document_order(spark):
    text = f"{to_block_comment(BSD[:4])}\n\nSome parts are licensed under CC BY-ND 4.0. {MIT[1]}"
    assert collect_by_doc_id(scan_licenses(make_numbered_docs(spark, [text])))[0] == {
        "doc_id": 0,
        "license": "CC-BY-ND-4.0",
        "category": "no-derivatives",
        "licenses": ["BSD-2-Clause", "CC-BY-ND-4.0"],
        "sentences": [
            *("COPYRIGHT", "RIGHTS_RESERVED", "BSD_GRANT", "BSD_SOURCE", "BSD_BINARY"),
            *("NOTICE_CC-BY-ND-4.0", "MIT_NOTICE"),
        ],
        "unmatched": ["MIT_NOTICE"],
    }


def test_handles_thousands_of_copyright_notices(spark):
    actual = collect_by_doc_id(
        scan_licenses(make_numbered_docs(spark, ["Copyright 2020 Someone. " * 20_000]))
    )[0]
    assert (actual["category"], len(actual["unmatched"])) == ("unknown", 20_000)
